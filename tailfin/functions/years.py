"""Extract years from text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_YEAR_PATTERN = "((?:19|20)[0-9]{2})"

# Phrases that precede a model's year in an article, in priority order.
YEAR_PHRASES = (
    "entered service in",
    "introduced in",
    "first flight (?:was )?in",
    "first flew in",
    "maiden flight (?:was )?in",
)


def _extract_first_year(text: Column | str, pattern: str) -> Column:
    # Prepend a zero so that a non-match casts to 0; a failing cast would incur an exception per row.
    return F.nullifzero(
        F.concat(F.lit("0"), F.regexp_extract(text, pattern, 1)).cast("int")
    )


def extract_standalone_year(text: Column | str) -> Column:
    """Extract the first year from 1900 to 2099 that is not adjacent to a letter, digit or underscore."""
    return _extract_first_year(text, rf"(?:\A|[^\pL0-9_]){_YEAR_PATTERN}(?![\pL0-9_])")


def extract_year_after_phrase(text: Column | str) -> Column:
    """Extract the year following the highest-priority match in :data:`YEAR_PHRASES`, ignoring case."""
    return F.coalesce(
        *[
            _extract_first_year(text, f"(?iu){phrase} {_YEAR_PATTERN}")
            for phrase in YEAR_PHRASES
        ]
    )
