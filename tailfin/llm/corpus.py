"""Corpus table reader and text expressions shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tailfin.operators.columns import require_columns

_REQUIRED_COLUMNS = {
    "documents": ("doc_id", "text"),
    "pages": ("page_id", "url", "html"),
    "labels": ("doc_id",),
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``pages`` or ``labels`` Parquet table and check its required columns."""
    return require_columns(
        spark.read.parquet(f"{data_dir}/{name}.parquet"),
        _REQUIRED_COLUMNS[name],
        f"The table {name}",
    )


def fill_empty_string(column: str) -> Column:
    """Replace nulls in a string column with the empty string."""
    return F.coalesce(F.col(column), F.lit(""))


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty tokens."""
    return F.array_remove(F.split(text, r"\s++"), "")


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if it is reused or referenced inside lambdas."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def drop_first(items: Column, n: int) -> Column:
    """Drop the first ``n`` items of an array. Zipping with the original pairs each item with the one ``n`` ahead."""
    return F.slice(items, n + 1, F.size(items))


def array_sum(numbers: Column) -> Column:
    """Sum a numeric array as a double, returning 0 for an empty array."""
    return F.aggregate(numbers, F.lit(0.0), lambda acc, x: acc + x)


def pack_row_struct() -> Column:
    """Pack all input columns into the struct ``row`` to avoid name collisions. Select ``row.*`` to restore them."""
    return F.struct("*").alias("row")
