"""Spark SQL expression strings for view definitions.

Only views defined as SQL text are re-resolved on every query and therefore reflect changes to the source table.
"""

import unicodedata
from collections.abc import Iterable

from tailfin.functions.text import ICU_NORMALIZER

# Maps each accented lowercase Latin letter to its ASCII base letter.
_UNACCENTED_LETTERS = {
    letter: plain
    for letter in map(chr, range(0x80, 0x2000))
    if letter.islower() and (plain := unicodedata.normalize("NFD", letter)[0]).isascii()
}


def fold_case_and_accents(text: str) -> str:
    """Build SQL that lowercases ``text`` and strips accents by decomposing it and removing combining marks."""
    decomposed = f"java_method('{ICU_NORMALIZER}', 'decompose', lower({text}), false)"
    return _strip_combining_marks(text, decomposed)


def fold_latin(text: str) -> str:
    """Like :func:`fold_case_and_accents`, but for Latin letters only, which is enough to compare with ASCII words.

    Uses only built-in functions, so it does not block code generation or predicate pushdown.
    """
    accented = "".join(_UNACCENTED_LETTERS)
    unaccented = "".join(_UNACCENTED_LETTERS.values())
    return _strip_combining_marks(
        text, f"translate(lower({text}), '{accented}', '{unaccented}')"
    )


def rounded_ratio(numerator: str, denominator: str, places: int, times: int = 1) -> str:
    """Build SQL for ``times * numerator / denominator``, rounded half up; null if the denominator is 0.

    Operands must be non-negative integers. The division uses wide integers because a double cannot distinguish
    an exact tie from a nearby value, and the scaled sums of a very large fleet overflow 64 bits.
    """
    scale = 10**places
    scaled_numerator = f"CAST({numerator} AS DECIMAL(20, 0)) * {2 * scale * times}"
    return f"(({scaled_numerator} + {denominator}) DIV (2 * nullif({denominator}, 0))) / {scale}D"


def percentage(part: str, total: str) -> str:
    """Build SQL for ``part`` as a percentage of ``total``, exact to two decimal places."""
    return rounded_ratio(part, total, places=2, times=100)


def first_match(
    rules: Iterable[tuple[str, str | int]], default: str | None = None
) -> str:
    """Build a CASE expression from ordered ``(condition, value)`` rules, falling back to ``default``."""
    branches = " ".join(
        f"WHEN {condition} THEN {value!r}" for condition, value in rules
    )
    return f"CASE {branches} ELSE {'NULL' if default is None else repr(default)} END"


def _strip_combining_marks(text: str, normalized: str) -> str:
    """Build SQL that lowercases ``text`` if it is ASCII, and otherwise strips combining marks from ``normalized``."""
    return rf"if(octet_length({text}) > length({text}), regexp_replace({normalized}, r'\pM', ''), lower({text}))"
