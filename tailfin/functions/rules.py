"""Build a single CASE expression from an ordered list of rules, where the first match takes precedence."""

import operator
from collections.abc import Iterable
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_match(rules: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Return the value of the first matching ``(condition, value)`` rule, or ``default`` if none match."""
    first, *rest = rules
    return reduce(
        lambda case_expr, rule: case_expr.when(*rule), rest, F.when(*first)
    ).otherwise(default)


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    """Check whether the text contains any of the substrings."""
    return reduce(operator.or_, map(text.contains, substrings))
