"""Tests for the licence scan, checked against a brute-force comparison of every passage with every template."""

import random
import re

from tailfin.llm import licences
from tailfin.llm.licence_templates import TEMPLATES
from tests.llm.corpora import make_df, sort_rows, make_edge_case_rows, make_prose
from tests.support import plan_of


def strip_copyright(text: str) -> str:
    return re.sub(
        r"(?im)^(?:[^\w\n©]|_)*(?:copyright|©)[ (c)©]*[0-9]{4}[^.\n]*", "", text
    )


def bigrams(text: str) -> set:
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(words, words[1:]))


def compute_expected_matches(
    text: str, templates: list[tuple[str, set]]
) -> list[tuple]:
    best_scores = {}
    for pattern in (r"\Z", r"\n[^\w\n]*\n", r"\n", r"[.!?]\s", r"[.!?]\s|\n"):
        for passage in map(bigrams, re.split(pattern, strip_copyright(text))):
            neg_dice, name = min(
                (-2 * len(passage & template) / (len(passage) + len(template)), name)
                for name, template in templates
            )
            if -neg_dice >= 0.85:
                best_scores[name] = max(best_scores.get(name, 0), -neg_dice)
    return sorted(best_scores.items(), key=lambda match: (-match[1], match[0]))


def test_pruned_scan_matches_brute_force(spark):
    rng, texts = random.Random(0), []
    template_texts = [text for variants in TEMPLATES.values() for text in variants]
    for seed, template_text in enumerate(template_texts * 2):
        perturbed_text = " ".join(
            word for word in template_text.split() if rng.random() > 0.05
        )
        texts.append(
            rng.choice(["\n", "\n\n", " "]).join(
                [make_prose(seed, 30), perturbed_text, rng.choice(template_texts)]
            )
        )
    rows = [*enumerate(texts), *make_edge_case_rows()]
    templates = [
        (name, bigrams(strip_copyright(text)))
        for name in TEMPLATES
        for text in TEMPLATES[name]
    ]
    expected = sort_rows(
        (row[0], compute_expected_matches(row[1] or "", templates)) for row in rows
    )
    actual = licences.scan_licences(make_df(spark, rows)).collect()
    assert (
        sort_rows(
            (row.doc_id, [tuple(match) for match in row.matches]) for row in actual
        )
        == expected
    )
    assert all(
        (row.licence, row.dice) == (row.matches or [(None, None)])[0] for row in actual
    )


def test_detects_licences_regardless_of_formatting(spark):
    header = "".join(f" * {line}\n" for line in TEMPLATES["MIT"][1].splitlines())
    expected = {
        f"/* Copyright (c) 2024 A Made-up Holder\n{header} */\n\n{make_prose(0, 900)}": "MIT",
        "LICENCED UNDER THE APACHE LICENCE -- VERSION 2.0": "Apache-2.0",
        "© 2021 Made-up Press. All rights reserved.": "LicenseRef-All-rights-reserved",
        f"{make_prose(1)} Licensed under CC BY-NC 4.0. {make_prose(2)}": "CC-BY-NC-4.0",
        "Licensed under the GNU General Public License, version 2.": "GPL-2.0",
        "The pilot was licensed under the rules of the time, and studied at MIT.": None,
    }
    result_df = licences.scan_licences(make_df(spark, list(enumerate(expected))))
    actual = dict(result_df.select("doc_id", "licence").collect())
    assert actual == dict(enumerate(expected.values()))


def test_detects_common_notices_and_full_licence_texts(spark):
    cases = [
        ("This project is licensed under the MIT License.", "MIT"),
        ("This project is licensed under the Apache License 2.0.", "Apache-2.0"),
        ("Distributed under the MIT License.", "MIT"),
        ("This software is released under the ISC License.", "ISC"),
        ("This library is distributed under the zlib License.", "Zlib"),
        ("This project is licensed under the Made-up License.", None),
    ]
    licence_ids = "Apache-2.0 CC0-1.0 GPL-2.0 GPL-3.0 ISC LGPL-2.1 LGPL-3.0 MPL-2.0 Unlicense Zlib".split()
    full_texts = [max(TEMPLATES[name], key=len) for name in licence_ids]
    cases += zip(full_texts, licence_ids)
    result_df = licences.scan_licences(
        make_df(spark, [(n, text) for n, (text, _) in enumerate(cases)])
    )
    assert [row.licence for row in sorted(result_df.collect())] == [
        name for _, name in cases
    ]
    assert all(len(text.split()) > 100 for text in full_texts)


def test_report_runs_without_shuffles_joins_or_python_udfs(spark, sample_dir):
    report_df = licences.licence_report(spark, sample_dir)
    assert not re.search("Exchange|Join|Python|Arrow", plan_of(report_df))
    expected_df = spark.read.parquet(f"{sample_dir}/documents.parquet").filter(
        "text RLIKE '(?i)license|rights reserved'"
    )
    assert {row.doc_id for row in report_df.collect() if row.licence} == {
        row.doc_id for row in expected_df.collect()
    }


def test_empty_input(no_documents):
    assert licences.scan_licences(no_documents).collect() == []
