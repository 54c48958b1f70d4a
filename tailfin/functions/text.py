"""Text cleaning expressions. Whitespace always means Unicode whitespace, including non-breaking spaces."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property.
WHITESPACE_CHARS = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# String representations of missing values written by upstream tools.
NULL_TOKENS = ("nan", "NaN", "None")

# Spark has no Unicode normalization function, but it bundles ICU, which java_method can call.
ICU_NORMALIZER = "com.ibm.icu.text.Normalizer"

_MISSING_VALUE_PATTERN = rf"(?U)\A\s*+(?:{'|'.join(NULL_TOKENS)})?\s*+\z"
# Printable ASCII words separated by single spaces. Most values match and can skip normalization.
_CLEAN_ASCII_PATTERN = r"\A[!-~]++(?: [!-~]++)*+\z"


def as_column(value: Column | str) -> Column:
    """Accept a column or its name, as Spark's built-in functions do, and return a column."""
    return F.col(value) if isinstance(value, str) else value


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITESPACE_CHARS))


def has_text(text: Column | str) -> Column:
    """Check whether the text contains a non-whitespace character. Null input returns false."""
    text = as_column(text)
    return text.isNotNull() & text.rlike(r"(?U)\S")


def collapse_whitespace(text: Column | str) -> Column:
    """Collapse each run of whitespace to one space and trim the result."""
    return F.trim(F.regexp_replace(text, r"(?U)\s+", " "))


def null_if_in(text: Column | str, tokens: Iterable[str]) -> Column:
    """Replace text that exactly matches one of ``tokens`` with null."""
    text = as_column(text)
    return F.when(~text.isin(*tokens), text)


def missing_as_null(trimmed_text: Column | str) -> Column:
    """Replace empty strings and :data:`NULL_TOKENS` with null."""
    return null_if_in(trimmed_text, ["", *NULL_TOKENS])


def has_value(text: Column | str) -> Column:
    """Cheaply check whether text would be non-null after :func:`collapse_whitespace` and :func:`missing_as_null`."""
    text = as_column(text)
    return text.isNotNull() & ~text.rlike(_MISSING_VALUE_PATTERN)


def normalize_label(text: Column | str) -> Column:
    """Normalize a label as a join key: apply NFKC, replace en and em dashes with hyphens, and collapse whitespace."""
    text = as_column(text)
    composed = F.java_method(F.lit(ICU_NORMALIZER), F.lit("compose"), text, F.lit(True))
    normalized = collapse_whitespace(F.translate(composed, "–—", "--"))
    return F.when(~text.rlike(_CLEAN_ASCII_PATTERN), normalized).otherwise(text)


def is_type_code(text: Column | str) -> Column:
    """Check whether the text is a well-formed type designator: three or four uppercase letters or digits."""
    return as_column(text).rlike(r"\A[A-Z0-9]{3,4}\z")
