"""DataFrame size estimation for broadcast join decisions."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tailfin.functions.numbers import fill_zero
from tailfin.operators.columns import named
from tailfin.session import checkpoint

_BYTES_PER_FIELD = 8
_UNITS = {"": 0, "k": 10, "m": 20, "g": 30, "t": 40, "p": 50}


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's auto-broadcast threshold in bytes; negative if auto-broadcast is disabled."""
    setting = (
        spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
        .strip()
        .lower()
        .removesuffix("b")
    )
    number = setting.rstrip("".join(_UNITS))
    return int(number) << _UNITS[setting[len(number) :]]


def estimate_size_in_bytes(df: DataFrame) -> int:
    """Return the optimiser's size estimate, as shown by ``explain("cost")``.

    This runs no job, but greatly overestimates the size after a filter or an aggregation.
    """
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def checkpoint_and_measure_size(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` and return it with its size in bytes, measured in the same pass."""
    row_bytes = sum(
        fill_zero(F.octet_length(named(name).cast("string"))) + _BYTES_PER_FIELD
        for name in df.columns
    )
    observation = Observation()
    checkpointed_df = checkpoint(
        df.observe(observation, fill_zero(F.sum(row_bytes)).alias("bytes"))
    )
    return checkpointed_df, observation.get["bytes"]
