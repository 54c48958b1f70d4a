"""Skew-aware joins between a large DataFrame and a lookup table that may be too large to broadcast."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailfin.operators.columns import nested_literal, named
from tailfin.operators.sizes import (
    get_broadcast_threshold,
    estimate_size_in_bytes,
    checkpoint_and_measure_size,
)
from tailfin.session import checkpoint

SALT_COLUMN = "_salt"

# Fraction of rows sampled to detect hot keys. The join itself uses all rows.
_PROFILE_SAMPLE_FRACTION = 0.02
# Spark compares its broadcast threshold with compressed file sizes; measured sizes are larger by about this factor.
_COMPRESSION_RATIO = 8


@dataclass(frozen=True)
class LookupTable:
    """A lookup table with join key ``key``. Its size is measured at most once and reused across joins."""

    table: DataFrame
    key: str

    def join(self, df: DataFrame, key_profile: DataFrame | None = None) -> DataFrame:
        """Left-join the lookup table to ``df``, keeping tasks balanced regardless of key skew.

        Skew is not a concern if either side is within the session's broadcast threshold, based on
        Spark's estimate or, failing that, the lookup table's measured size. Otherwise both sides
        are shuffled, and hot keys (including null) are salted across several partitions.

        Hot keys are detected from ``key_profile``, a cheap-to-scan DataFrame with roughly the same key
        distribution as ``df``. If it is omitted, ``df`` is checkpointed to avoid computing it twice.
        """
        lookup_df = self.table
        threshold = get_broadcast_threshold(df.sparkSession)
        if (
            estimate_size_in_bytes(lookup_df) <= threshold
            or estimate_size_in_bytes(df) <= threshold
        ):
            return df.join(lookup_df, self.key, "left")
        if threshold > 0:
            lookup_df, size_bytes = self._measured
            if size_bytes <= _COMPRESSION_RATIO * threshold:
                return df.join(F.broadcast(lookup_df), self.key, "left")
        if key_profile is None:
            df = checkpoint(df)
        return salted_join(df, lookup_df, self.key, "left", key_profile)

    @cached_property
    def _measured(self) -> tuple[DataFrame, int]:
        return checkpoint_and_measure_size(self.table)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    key_profile: DataFrame | None = None,
) -> DataFrame:
    """Left-join ``lookup_df`` to ``df``; a one-off shorthand for :meth:`LookupTable.join`."""
    return LookupTable(lookup_df, join_key).join(df, key_profile)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    join_key: str,
    how: str = "inner",
    key_profile: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner or left join, salting the hot keys of ``left`` across several partitions.

    Detecting hot keys requires an extra scan of ``key_profile``, or of ``left`` if it is omitted.
    """
    key_hash = F.xxhash64(join_key)
    salt_counts = _hot_key_salt_counts(
        left if key_profile is None else key_profile, key_hash
    )
    left, right = salt_hot_keys(left, right, key_hash, salt_counts)
    return left.join(right, [join_key, SALT_COLUMN], how).drop(SALT_COLUMN)


def anti_join_aggregated(
    aggregated_df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``aggregated_df`` (grouped by ``keys``) that have no match in ``other_df``.

    Spark would push an anti join below the aggregation and shuffle every row of a hot key. With
    an outer join, both sides are reduced to one row per key first.
    """
    keys_df = other_df.groupBy(*keys).agg(F.lit(True).alias("_is_present"))
    return (
        aggregated_df.join(keys_df, list(keys), "left")
        .filter(F.col("_is_present").isNull())
        .drop("_is_present")
    )


def salt_hot_keys(
    left: DataFrame, right: DataFrame, key: Column, salt_counts: Mapping[int, int]
) -> tuple[DataFrame, DataFrame]:
    """Add :data:`SALT_COLUMN`, splitting each hot value of the integer ``key`` into ``salt_counts[value]`` buckets.

    Each left row gets one salt, hashed from its content so that task retries are deterministic.
    Matching right rows are replicated for every salt. ``salt_counts`` is broadcast, so callers
    must bound its size.
    """
    if not salt_counts:
        return left.withColumn(SALT_COLUMN, F.lit(0)), right.withColumn(
            SALT_COLUMN, F.lit(0)
        )
    hot_keys = [
        {"_hot": value, "_lanes": num_salts} for value, num_salts in salt_counts.items()
    ]
    hot_key_rows = F.inline(
        nested_literal(hot_keys, "array<struct<_hot: bigint, _lanes: int>>")
    )
    hot_keys_df = F.broadcast(left.sparkSession.range(0, 1, 1, 1).select(hot_key_rows))
    num_salts = F.coalesce("_lanes", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(hot_keys_df, key == F.col("_hot"), "left")
            .withColumn(SALT_COLUMN, salt)
            .drop("_hot", "_lanes")
        )

    return (
        add_salt(
            left, F.pmod(F.xxhash64(*map(named, left.columns)), num_salts).cast("int")
        ),
        add_salt(right, F.explode(F.sequence(F.lit(0), num_salts - 1))),
    )


def _hot_key_salt_counts(df: DataFrame, key_hash: Column) -> dict[int, int]:
    """Return the number of salts for each key that exceeds one bucket (a quarter of a shuffle partition).

    A key gets one salt per bucket it fills. The number of hot keys is bounded by the number of
    buckets, regardless of the row count.
    """
    num_buckets = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_counts_df = (
        df.sample(_PROFILE_SAMPLE_FRACTION, seed=0)
        .groupBy(key_hash.alias("key"))
        .count()
    )
    num_salts = F.ceil(
        num_buckets * F.col("count") / key_counts_df.agg(F.sum("count")).scalar()
    )
    salt_counts_df = key_counts_df.filter(F.col("count") > 1).select(
        "key", num_salts.alias("lanes")
    )
    return dict(salt_counts_df.filter(F.col("lanes") > 1).collect())
