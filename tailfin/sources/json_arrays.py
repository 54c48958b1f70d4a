"""Strict parsing of files containing a single JSON array of objects, regardless of file or element size.

Spark's JSON functions reject an entire file over one long key, string or number, or over deep nesting, and not all of
those limits are configurable. These files are parsed in Python in Arrow batches, returning only the requested strings.
"""

import json
import json.scanner
import sys
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def extract_string_fields(text: Column | str, *field_names: str) -> Column:
    """Extract the named fields from each array element, or return null if the text is not a valid JSON array.

    A field is null unless the element is an object and the value is a string. Duplicate keys use the last value.
    """

    def select_fields(parsed: Any) -> list[list[str | None]] | None:
        if not isinstance(parsed, list):
            return None
        return [
            [_get_string_field(element, name) for name in field_names]
            for element in parsed
        ]

    @F.arrow_udf("array<array<string>>")
    def parse_batch(docs: pa.Array) -> pa.Array:
        return pa.array(
            [select_fields(_parse_json(doc.as_py() or "")) for doc in docs],
            pa.list_(pa.list_(pa.string())),
        )

    return parse_batch(text)


def _get_string_field(element: Any, name: str) -> str | None:
    """Return a string field or None. Lone surrogates, allowed in JSON but not in UTF-8, are replaced with ``?``."""
    value = element.get(name) if isinstance(element, dict) else None
    return value.encode(errors="replace").decode() if isinstance(value, str) else None


def _parse_json(text: str) -> Any:
    # Parse integers as floats to avoid Python's integer digit limit; numeric values are never used.
    decoder = json.JSONDecoder(parse_int=float, parse_constant=_reject_constant)
    try:
        try:
            return decoder.decode(text)
        except RecursionError:
            return _parse_deeply_nested(decoder, text)
    except ValueError:
        return None


def _parse_deeply_nested(decoder: json.JSONDecoder, text: str) -> Any:
    """Decode with the pure-Python scanner, which handles any nesting depth without consuming the C stack."""
    decoder.scan_once = json.scanner.py_make_scanner(decoder)
    original_limit = sys.getrecursionlimit()
    sys.setrecursionlimit(original_limit + 2 * (text.count("[") + text.count("{")))
    try:
        return decoder.decode(text)
    finally:
        sys.setrecursionlimit(original_limit)


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")
