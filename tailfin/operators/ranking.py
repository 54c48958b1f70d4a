"""Counting, sorting and row numbering without moving a whole table to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tailfin.operators.columns import nested_literal
from tailfin.session import checkpoint

# monotonically_increasing_id stores the row index in this many low bits and the partition ID in the upper bits.
_INDEX_BITS = 33


def value_counts(df: DataFrame, column: Column | str) -> DataFrame:
    """Return the row count, ``n_rows``, for each distinct value of ``column``."""
    return df.groupBy(column).agg(F.count("*").alias("n_rows"))


def order_by_count_desc(tie_breaker: str) -> list[Column]:
    """Return the sort order for count reports: ``n_rows`` descending, then ``tie_breaker`` with nulls last."""
    return [F.desc("n_rows"), F.asc_nulls_last(tie_breaker)]


def top_rows(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top ``n`` rows, numbered in a leading ``place`` column. Each task emits only its local top ``n``."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(row_number.alias("place"), "*")


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add ``output_col``, a consecutive 1-based row number over the whole DataFrame in the given order.

    Rows are range-partitioned, numbered within each partition and offset by the cumulative partition
    counts. The checkpoint fixes the partition boundaries, so counts and rows agree even if tasks are
    retried. The result stays sorted and can be exported without another sort.
    """
    ranked_df = checkpoint(
        df.orderBy(*order_by).withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, _INDEX_BITS).cast("int")
    partition_sizes = dict(ranked_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    offsets_array = nested_literal(list(offsets), "array<bigint>")
    return ranked_df.withColumn(
        output_col,
        F.get(offsets_array, partition_id) + F.col(output_col) % (1 << _INDEX_BITS),
    )
