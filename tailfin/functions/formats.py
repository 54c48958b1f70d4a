"""Human-readable formatting for numbers and timestamps."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def spaced_integer(number: Column) -> Column:
    """Format a number as an integer with a space as the thousands separator: ``12 357``."""
    return F.translate(F.format_number(F.round(number), 0), ",", " ")


def short_count(number: Column) -> Column:
    """Format a count as ``1.2M``, ``12.4k`` or plain digits, rounded half up."""
    count = number.cast("decimal(20, 0)")

    def abbreviate(unit: int, suffix: str) -> Column:
        return F.concat(F.round(count / unit, 1).cast("string"), F.lit(suffix))

    return (
        F.when(count >= 1_000_000, abbreviate(1_000_000, "M"))
        .when(count >= 1_000, abbreviate(1_000, "k"))
        .otherwise(count.cast("string"))
    )


def percent_text(percent: Column) -> Column:
    """Format a percentage with two decimal places: ``7.50%``."""
    return F.concat(percent.cast("decimal(22, 2)").cast("string"), F.lit("%"))


def utc_timestamp_literal() -> Column:
    """Return the current time (``2026-03-01T02:00:00Z``) as a literal, so it is stable across rows and task retries."""
    return F.lit(datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
