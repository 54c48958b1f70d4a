"""Small test corpora. All text is synthetic, including the toxic and low-quality samples."""

import random
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()}
)
PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """row tag digest kept words score label count shard host lane node rate copies length offset group_size
    identity payload content matches vocabulary n_words _salt a.b""".split()

_FUNCTION_WORDS = {
    "en": "the of and to a in is that for it",
    "de": "der die und in den von zu das mit sich",
}
_SYLLABLES = {
    "en": "th er on an re he ing ly ou st",
    "de": "ein sch ung keit ver ge ach lich zu pf",
}


def make_prose(seed: int, n_words: int = 120, lang: str = "en") -> str:
    """Generate text from function words and a 1,000-word synthetic vocabulary, with three sentences per line."""
    rng = random.Random(f"{lang}{seed}")
    content_words = [
        "".join(syllables) for syllables in product(_SYLLABLES[lang].split(), repeat=3)
    ]
    function_words = _FUNCTION_WORDS[lang].split()
    words = [
        rng.choice(function_words if rng.random() < 0.4 else content_words)
        for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[start : start + 10]).capitalize() + "."
        for start in range(0, n_words, 10)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


def make_low_quality_text(seed: int) -> str:
    """Generate all-caps, symbol-heavy, menu-like or repetitive text, depending on the seed."""
    words = make_prose(seed).split()
    return [
        " ".join(f"{word.upper()}!!" for word in words),
        " ".join(f"{word}$$$" for word in words),
        " | ".join(word for word in words if len(word) > 4),
        " ".join(words[:3] * 40),
    ][seed % 4]


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty and very long texts, special characters, and duplicate rows and ids."""
    return [
        (9001, None, "en"),
        (9002, "", None),
        (9003, " \t\r\n\x0b\x0c", "en"),
        (None, make_prose(9004), "en"),
        (None, None, None),
        (9005, make_prose(9005), "en"),
        (9005, make_prose(9005), "en"),
        (9005, make_prose(9006), "xx"),
        (-9007, "naïve ΟΔΟΣ 航空 \U0001f6eb é \x00 <|endoftext|> it's", "en"),
        (2**62, make_prose(9008, 60_000), "en"),
        (9009, "x" * 50_000, "de"),
    ]


def make_arrow_table(
    rows: list[tuple], schema: pa.Schema = DOCUMENT_SCHEMA
) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(
    spark: SparkSession, rows: list[tuple], schema: pa.Schema = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that collide with the operators' internal column names."""
    df = spark.createDataFrame(make_arrow_table(rows, schema)).repartition(3)
    return df.select(
        "*", *[F.lit(name).alias(name) for name in CONFLICTING_COLUMNS]
    ).checkpoint()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, using a null-safe sort."""
    return sort_rows(tuple(row) for row in df.select(*columns or ["*"]).collect())


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=repr)
