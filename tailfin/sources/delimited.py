"""Parse CSV content stored as one file per row, using Spark string functions.

Spark's CSV reader applies one header to all files, whereas each of these files has its own. The
field patterns use possessive quantifiers to avoid backtracking and stack overflows on long fields.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tailfin.functions.text import strip

_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf"(?:{_QUOTED_PATTERN})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD_PATTERN = (
    rf"(?:\A\ufeff)?+({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"
)


def split_csv_records(text: Column | str) -> Column:
    """Split CSV text into records, dropping the byte-order mark and empty lines.

    A line break inside a quoted field does not start a new record. Unclosed quotes and quotes
    in the middle of a field are treated as literal text.
    """
    return F.array_remove(F.regexp_extract_all(text, F.lit(_RECORD_PATTERN)), "")


def extract_first_csv_record(text: Column | str) -> Column:
    """Return the first record, or an empty string, without splitting the rest (see :func:`split_csv_records`)."""
    return F.regexp_extract(
        text, rf"\A\ufeff?+(?:\r?\n)*+({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)", 1
    )


def split_csv_fields(record: Column | str) -> Column:
    """Split a CSV record into fields, preserving their quotes."""
    return F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD_PATTERN})")
    )


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a :func:`split_csv_fields` field and unescape the quotes inside them."""
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(is_quoted, unquoted).otherwise(field)


def split_lines(text: Column | str) -> Column:
    """Split text into lines on CRLF, CR or LF."""
    return F.split(text, r"\r\n|\r|\n")


def split_fields_lenient(line: Column | str) -> Column:
    """Split a line into trimmed, unquoted fields, treating every double quote as a quoting toggle."""
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(r',((?:[^",]++|"[^"]*+"?)*+)')
    )
    return F.transform(fields, lambda field: strip(F.replace(field, F.lit('"'))))
