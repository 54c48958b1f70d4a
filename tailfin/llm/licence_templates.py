"""Text templates for common licences and licence notices, keyed by SPDX identifier.

Templates cover a licence's full text as well as its grant, header or notices, so it is still detected when followed by
other text. The longest texts are stored in ``licence_texts``. AGPL-3.0 has only its header and notices, and the
Creative Commons 4.0 licences have only their notices.
"""

from importlib.resources import files

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"""

_MIT_TERMS = """The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING
BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT
SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""

_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met:"""

_BSD_CLAUSES = """1. Redistributions of source code must retain the above copyright notice, this list of conditions and
the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

_ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY
SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE
USE OR PERFORMANCE OF THIS SOFTWARE."""

_ZLIB_DISCLAIMER = """This software is provided 'as-is', without any express or implied warranty. In no event will the
authors be held liable for any damages arising from the use of this software."""

_ZLIB_GRANT = """Permission is granted to anyone to use this software for any purpose, including commercial
applications, and to alter it and redistribute it freely, subject to the following restrictions:"""

_ZLIB_CLAUSES = """1. The origin of this software must not be misrepresented; you must not claim that you wrote the
original software. If you use this software in a product, an acknowledgment in the product documentation would be
appreciated but is not required. 2. Altered source versions must be plainly marked as such, and must not be
misrepresented as being the original software. 3. This notice may not be removed or altered from any source
distribution."""

_UNLICENSE_OPENING = (
    "This is free and unencumbered software released into the public domain."
)

_UNLICENSE_TERMS = """Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either
in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means. In
jurisdictions that recognize copyright laws, the author or authors of this software dedicate any and all copyright
interest in the software to the public domain. We make this dedication for the benefit of the public at large and to the
detriment of our heirs and successors. We intend this dedication to be an overt act of relinquishment in perpetuity of
all present and future rights to this software under copyright law. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY
OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A
PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE
OR THE USE OR OTHER DEALINGS IN THE SOFTWARE. For more information, please refer to <https://unlicense.org/>"""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at"""

_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at"""

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the {name}
as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version."""

_GNU_LICENCES = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}

_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

_NOTICE_SUBJECTS = ("work", "project", "software", "code", "library", "program", "file")
_NOTICE_VERBS = ("licensed", "released", "distributed")


def _build_notices(*names: str) -> list[str]:
    """Build the common one-sentence notices for each licence name."""
    prefixes = [verb.capitalize() for verb in _NOTICE_VERBS]
    prefixes += [
        f"This {subject} is {verb}"
        for subject in _NOTICE_SUBJECTS
        for verb in _NOTICE_VERBS
    ]
    return [f"{prefix} under {name}." for name in names for prefix in prefixes]


def _read_licence_text(identifier: str) -> str:
    return (files(__package__) / "licence_texts" / f"{identifier}.txt").read_text(
        encoding="utf-8"
    )


TEMPLATES: dict[str, list[str]] = {
    "MIT": [
        _MIT_GRANT,
        f"{_MIT_GRANT} {_MIT_TERMS}",
        *_build_notices("the MIT License"),
    ],
    "BSD-2-Clause": [
        f"{_BSD_GRANT} {_BSD_CLAUSES} {_BSD_DISCLAIMER}",
        *_build_notices("the BSD 2-Clause License"),
    ],
    "BSD-3-Clause": [
        _BSD_THIRD_CLAUSE,
        f"{_BSD_GRANT} {_BSD_CLAUSES} {_BSD_THIRD_CLAUSE} {_BSD_DISCLAIMER}",
        *_build_notices("the BSD 3-Clause License"),
    ],
    "LicenseRef-BSD-style": [_BSD_GRANT],
    "ISC": [
        _ISC_GRANT,
        f"{_ISC_GRANT} {_ISC_DISCLAIMER}",
        *_build_notices("the ISC License"),
    ],
    "Zlib": [
        _ZLIB_GRANT,
        f"{_ZLIB_DISCLAIMER} {_ZLIB_GRANT} {_ZLIB_CLAUSES}",
        *_build_notices("the zlib License"),
    ],
    "Apache-2.0": [
        _APACHE_HEADER,
        _read_licence_text("Apache-2.0"),
        *_build_notices("the Apache License, Version 2.0", "the Apache License 2.0"),
    ],
    "MPL-2.0": [
        _MPL_HEADER,
        _read_licence_text("MPL-2.0"),
        *_build_notices("the Mozilla Public License, Version 2.0"),
    ],
    "Unlicense": [_UNLICENSE_OPENING, f"{_UNLICENSE_OPENING} {_UNLICENSE_TERMS}"],
    "CC0-1.0": [_read_licence_text("CC0-1.0"), *_build_notices("CC0 1.0 Universal")],
    "LicenseRef-All-rights-reserved": ["All rights reserved."],
    **{
        identifier: [
            _GNU_HEADER.format(name=name, version=version),
            *([] if identifier == "AGPL-3.0" else [_read_licence_text(identifier)]),
            *_build_notices(f"the {name}, version {version}"),
        ]
        for identifier, (name, version) in _GNU_LICENCES.items()
    },
    **{
        f"CC-{code}-4.0": _build_notices(
            f"CC {code} 4.0", f"a Creative Commons {name} 4.0 International License"
        )
        for code, name in _CREATIVE_COMMONS.items()
    },
}
