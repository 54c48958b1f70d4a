"""Unit tests for column expressions on representative and edge-case values."""

import math
import sys
import unicodedata

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tailfin.catalogue.classification import guess_category
from tailfin.functions import formats, model_names, numbers, sql_text, text, years
from tailfin.functions.json_values import json_string, with_json

NBSP = "\N{NO-BREAK SPACE}"


@pytest.fixture
def check(spark):
    """Assert that an expression over column ``x`` maps each key of a dict to its value."""

    def assert_expression(expression, expected: dict):
        df = spark.createDataFrame(pa.table({"x": list(expected)}))
        assert (
            dict(zip(expected, df.select(expression).toArrow()[0].to_pylist()))
            == expected
        )

    return assert_expression


def test_text_functions_handle_whitespace_consistently(check):
    characters = [chr(code) for code in range(0x3100)] + ["\N{BOM}"]
    whitespace = {c for c in characters if c.isspace() and c not in "\x1c\x1d\x1e\x1f"}
    check(
        text.has_text("x"),
        {None: False, **{c: c not in whitespace for c in characters}},
    )
    check(
        text.strip("x"),
        {f"{c}a{c}": "a" if c in whitespace else f"{c}a{c}" for c in characters},
    )
    check(
        text.collapse_whitespace("x"),
        {f"a{c}{c}b": "a b" if c in whitespace else f"a{c}{c}b" for c in characters},
    )


def test_missing_value_placeholders_are_treated_as_null(check):
    missing = dict.fromkeys([None, "", "\n", "nan", " NaN\t", f"None{NBSP}"])
    cleaned = {**missing, "NAN": "NAN", "nan nan": "nan nan", "Air One\n": "Air One"}
    check(text.missing_as_null(text.collapse_whitespace("x")), cleaned)
    check(
        text.has_value("x"), {raw: value is not None for raw, value in cleaned.items()}
    )


def test_normalize_label(check):
    labels = {
        None: None,
        "Ｃôte–d'Ivoire ": "Côte-d'Ivoire",
        "ﬁji①": "fiji1",
        "a\N{SMALL EM DASH}b": "a-b",
    }
    check(text.normalize_label("x"), {**labels, "E\N{COMBINING ACUTE ACCENT}": "É"})


def test_case_and_accent_folding_matches_unicodedata(check):
    def fold(value: str) -> str:
        return "".join(
            c
            for c in unicodedata.normalize("NFD", value.lower())
            if unicodedata.category(c)[0] != "M"
        )

    values = [chr(code) for code in range(0x20, 0x500)] + [
        "ΟΔΟΣ",
        "한글",
        "Ｚé ",
        "Straße",
    ]
    check(
        F.expr(sql_text.fold_case_and_accents("x")),
        {None: None, **{value: fold(value) for value in values}},
    )
    latin = [
        letter
        for letter in map(chr, range(0xD800))
        if fold(letter).isascii() and fold(letter).isalnum()
    ]
    check(
        F.expr(sql_text.fold_latin("x")),
        {value: fold(value) for value in [*latin, "E\N{COMBINING CARON}"]},
    )


def test_try_parse_double(check):
    invalid = dict.fromkeys(
        [
            None,
            "",
            ".",
            "1,204",
            "9d",
            "1f",
            "0x1p3",
            "NaN",
            "inf",
            "1e999",
            "1 2",
            "１２",
        ]
    )
    check(
        numbers.try_parse_double("x"),
        {**invalid, f"{NBSP}12\n": 12, "-.5": -0.5, "+7.": 7, "1E-2": 0.01},
    )


def test_clamp_to_unit(check):
    check(
        numbers.clamp_to_unit("x"),
        {None: 0, math.nan: 0, -math.inf: 0, -0.1: 0, 0.3: 0.3, math.inf: 1},
    )


def test_ratios_round_half_up_at_any_magnitude(check):
    check(F.expr(sql_text.percentage("x", "28")), {0: 0, 1: 3.57, 4: 14.29, 28: 100})
    check(F.expr(sql_text.percentage("201", "x")), {20_000: 1.01, 20_001: 1.0, 0: None})
    divisor = sys.maxsize // 2015
    check(
        F.expr(sql_text.rounded_ratio("x", f"{divisor}L", 4)),
        {2015 * divisor: 2015, 2014 * divisor + divisor // 3: 2014.3333},
    )


def test_display_formats(check):
    x = F.col("x")
    check(
        formats.spaced_integer(x),
        {999: "999", 12_357: "12 357", 10**12: "1 000 000 000 000"},
    )
    check(
        formats.short_count(x),
        {
            999: "999",
            1_000: "1.0k",
            12_350: "12.4k",
            999_950: "1000.0k",
            1_250_000: "1.3M",
        },
    )
    check(
        formats.percent_text(x),
        {0.0: "0.00%", 7.5: "7.50%", 100.0: "100.00%", None: None},
    )


def test_year_extraction(check):
    no_match = dict.fromkeys(
        [
            None,
            "1899 2100",
            "19999",
            "a1999",
            "1999é",
            "_1999",
            "\N{MATHEMATICAL BOLD CAPITAL A}1999",
        ]
    )
    check(
        years.extract_standalone_year("x"),
        {**no_match, "+1994-05-00": 1994, "K1950 (2099) 1960": 2099},
    )
    phrases = {
        "First flew in 1987; INTRODUCED IN 1988": 1988,
        "first flight was in 19901": 1990,
        "in 1990": None,
    }
    check(
        years.extract_year_after_phrase("x"),
        {**phrases, "x" * 500_000 + " entered service in 2001": 2001},
    )


def test_search_candidates(check):
    candidates = model_names.search_candidates(
        F.col("x"), model_names.normalize_model_name("x")
    )
    expected = {
        "E175 (a (b) wing) (open": ["E175 (a (b) wing) (open", "E175 wing) (open"],
        "(only\na remark)": ["(only\na remark)"],
        "Airbus A330-900": ["Airbus A330-900", "Airbus A330neo"],
        "Boeing 777 - 200-": ["Boeing 777 - 200-", "Boeing 777  200"],
    }
    check(candidates, expected)


def test_normalize_model_name_scales_to_many_unclosed_parentheses(check):
    parentheses = "(" * 1_000_000
    check(
        model_names.normalize_model_name("x"),
        {f"Jet(a)(b)Two{parentheses}": f"Jet Two{parentheses}"},
    )


def test_category_rules_apply_in_order(check):
    by_code = {
        "C130": "general_aviation",
        "c17": "military_or_special",
        "B738": "airliner",
        "B738-X": "unknown",
    }
    check(guess_category("x", F.lit(None).cast("string")), by_code)
    check(
        guess_category(F.lit("R44"), "x"),
        {"Navy Cessna": "general_aviation", "ATR ": "helicopter"},
    )


def test_json_parsing_is_strict(spark):
    # Synthetic invalid documents.
    invalid = [
        None,
        "",
        '{"a":"x"',
        '{"a":"x"}}',
        '{"a":"x"},1]',
        '{"a":"x"} {}',
        "{'a':'x'}",
        '{"a":"x",}',
        '{"a":1}',
    ]
    expected = {
        **dict.fromkeys(invalid),
        ' {"a":"x"}\n': "x",
        '{"a":"first","a":"last"}': "last",
        '{"a":"1"}': "1",
    }
    df = with_json(
        spark.createDataFrame(pa.table({"x": list(expected)})), "json", F.col("x")
    )
    assert dict(df.select("x", json_string("json", "a")).collect()) == expected
