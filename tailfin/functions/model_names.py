"""Spellings of an aircraft model's name."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tailfin.functions.text import collapse_whitespace

# Maximum number of search terms that search_candidates returns per name.
MAX_CANDIDATES = 4


def normalize_model_name(name: Column | str) -> Column:
    """Remove text in parentheses, so that ``E175 (short wing)`` and ``E175`` are the same model."""
    # Each match starts where the previous one ended, so matching stops at the first unclosed parenthesis.
    return collapse_whitespace(F.regexp_replace(name, r"\G([^(]*+)\([^)]*+\)", "$1 "))


def search_candidates(name: Column, normalized_name: Column) -> Column:
    """Return the distinct, non-empty search terms for a model, most specific first."""
    family_alias = F.when(
        normalized_name.contains("Airbus") & normalized_name.contains("A330-900"),
        "Airbus A330neo",
    )
    without_hyphens = F.when(
        normalized_name.contains("Boeing") & normalized_name.contains("-"),
        F.trim(
            F.replace(F.translate(normalized_name, "-", " "), F.lit("  "), F.lit(" "))
        ),
    )
    candidates = F.array(name, normalized_name, family_alias, without_hyphens)
    return F.array_distinct(F.filter(candidates, lambda candidate: candidate != ""))


def title_key(title: Column | str) -> Column:
    """Convert an article title to its request key by replacing spaces with underscores."""
    return F.translate(title, " ", "_")
