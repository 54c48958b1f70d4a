"""Exact stratified train/test split that scales to any number of labels."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from tailfin.operators.columns import named
from tailfin.operators.joins import lookup_join
from tailfin.operators.ranking import with_global_row_number
from tailfin.session import checkpoint
from tailfin.settings import SEED

TEST_SHARE = Fraction(1, 5)

# Key hashes are bucketed by their top 16 bits.
_BUCKET_SHIFT = 48


def allocate_test_quotas(
    sizes_df: DataFrame, label: str, total: int, test_share: Fraction = TEST_SHARE
) -> DataFrame:
    """Return each label's ``quota`` of test rows.

    Allocates ``ceil(total * test_share)`` rows in proportion to ``size`` using the largest remainder method.
    """
    test_size = math.ceil(total * test_share)
    divisor = max(total, 1)
    numerator = F.col("size").cast("decimal(19)") * test_size
    remainder = numerator % divisor
    shares_df = sizes_df.select(
        label,
        ((numerator - remainder) / divisor).alias("sure"),
        remainder.alias("remainder"),
    )
    ranked_df = with_global_row_number(shares_df, [F.desc("remainder"), label], "rank")
    gets_extra_row = F.col("rank") <= test_size - ranked_df.agg(F.sum("sure")).scalar()
    return ranked_df.select(
        label, (F.col("sure").cast("long") + gets_extra_row.cast("long")).alias("quota")
    )


def split_by_label(
    df: DataFrame,
    key: str,
    label: str,
    seed: int = SEED,
    test_share: Fraction = TEST_SHARE,
) -> DataFrame:
    """Add a ``split`` column (train or test), stratified by ``label``. ``key`` must be unique.

    Within each label, the rows with the lowest key hashes form the test set. The cutoff is found
    by building a histogram of the hashes and ranking just one of its 65,536 buckets, which avoids
    a full sort however many rows a label has.
    """
    key_hash = F.xxhash64(F.lit(seed), key)
    sort_key = F.struct(key_hash.alias("hash"), F.col(key).alias("key"))
    hashed_df = df.select(
        label,
        F.shiftright(key_hash, _BUCKET_SHIFT).alias("bucket"),
        sort_key.alias("ticket"),
    )
    stats = Observation()
    histogram_df = checkpoint(
        hashed_df.groupBy(label, "bucket")
        .count()
        .observe(stats, F.sum("count").alias("total"))
    )
    sizes_df = histogram_df.groupBy(label).agg(F.sum("count").alias("size"))
    quotas_df = allocate_test_quotas(
        sizes_df, label, stats.get["total"] or 0, test_share
    )

    preceding_count = F.sum("count").over(
        Window.partitionBy(label).orderBy("bucket")
    ) - F.col("count")
    cutoff_buckets_df = (
        histogram_df.join(quotas_df, label)
        .withColumn("places", F.col("quota") - preceding_count)
        .filter(F.col("places").between(1, F.col("count")))
        .select(label, F.col("bucket").alias("last_bucket"), "places")
    )
    cutoffs_df = (
        lookup_join(hashed_df, cutoff_buckets_df, label, df)
        .filter(F.col("bucket") == F.col("last_bucket"))
        .withColumn(
            "place", F.row_number().over(Window.partitionBy(label).orderBy("ticket"))
        )
        .filter(F.col("place") == F.col("places"))
        .select(label, F.col("ticket").alias("_last_ticket"))
    )
    split_col = F.when(sort_key <= F.col("_last_ticket"), "test").otherwise("train")
    with_cutoff_df = lookup_join(df, checkpoint(cutoffs_df), label, df)
    return with_cutoff_df.select(*map(named, df.columns), split_col.alias("split"))
