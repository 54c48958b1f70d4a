"""Deduplication by key with an explicit ordering, so the result does not depend on partitioning.

Both operators are aggregations. Map-side partial aggregation leaves one row per key before the
shuffle, so a key with millions of duplicates costs one shuffled row per task. Entire rows are
shuffled, so drop unneeded columns first.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **extra_aggs: Column,
) -> DataFrame:
    """Keep the row with the lowest ``order_by`` value per key. ``extra_aggs`` adds named per-key aggregates."""
    return _keep_one_per_key(F.min_by, df, keys, order_by, extra_aggs)


def keep_last(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **extra_aggs: Column,
) -> DataFrame:
    """Keep the row with the highest ``order_by`` value per key. ``extra_aggs`` adds named per-key aggregates."""
    return _keep_one_per_key(F.max_by, df, keys, order_by, extra_aggs)


def _keep_one_per_key(
    agg_func: Callable[..., Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    extra_aggs: dict[str, Column],
) -> DataFrame:
    values = F.struct(*[name for name in df.columns if name not in keys])
    selected_row = agg_func(
        values, order_by[0] if len(order_by) == 1 else F.struct(*order_by)
    ).alias("_picked")
    extra_cols = [aggregate.alias(name) for name, aggregate in extra_aggs.items()]
    # This is a sort-based aggregation. A leading hash resolves most comparisons in one step,
    # even when many keys share a prefix.
    grouped_df = df.groupBy(F.xxhash64(*keys), *keys).agg(selected_row, *extra_cols)
    return grouped_df.select(
        *[name if name in keys else f"_picked.{name}" for name in df.columns],
        *extra_aggs,
    )
