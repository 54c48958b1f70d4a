"""Strict, typed access to untrusted JSON. Malformed, missing or wrongly typed values are read as null.

A JSON value is a struct of two alternative representations. Most documents are parsed once into the variant ``fast``.
The variant parser rejects valid documents that have duplicate keys or exceed its fixed size limits. Those fall back to
the string ``slow`` and are parsed level by level with ``from_json``, whose limits can be raised. For duplicate keys,
the last value is used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailfin.functions.text import as_column
from tailfin.operators.columns import evaluate_once

_JSON_PARSER_OPTIONS = {
    **dict.fromkeys(["allowSingleQuotes", "allowNonNumericNumbers"], "false"),
    **dict.fromkeys(["maxNestingDepth", "maxNumLen", "maxStringLen"], str(2**31 - 1)),
}
# from_json returns every value type as text, so strings in ``slow``, including keys, are identified by this prefix.
_STRING_MARKER = "~"
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'


def with_json(df: DataFrame, name: str, text: Column) -> DataFrame:
    """Parse ``text`` into the JSON column ``name``, which reads as null unless the text is exactly one valid value."""
    # Spark ignores trailing content after the first value. Parsing "[text, checksum]" detects it:
    # the checksum is the second element only if nothing follows the value.
    checksum = F.xxhash64(text).cast("string")
    wrapped = F.concat(F.lit("["), text, F.lit(","), checksum, F.lit("]"))
    marked = F.regexp_replace(
        F.when(F.col("_fast").isNull(), wrapped),
        _JSON_STRING_PATTERN,
        f'"{_STRING_MARKER}$1"',
    )
    df = evaluate_once(df, "_fast", F.try_parse_json(wrapped))
    df = evaluate_once(df, "_slow", _parse_json_strict(marked, "array<string>"))
    is_single_value = F.try_variant_get("_fast", "$[1]", "string") == checksum
    fast = F.when(is_single_value, F.try_variant_get("_fast", "$[0]", "variant"))
    slow = F.when(F.get("_slow", 1) == checksum, F.get("_slow", 0))
    return df.withColumn(name, _json_value_struct(fast, slow)).drop("_fast", "_slow")


def json_string(value: Column | str, *path: str | int) -> Column:
    """Return the string at a ``path`` of keys and indices. Numbers and other types are not coerced to strings."""
    fast, slow = _get_at_path(value, path)
    unmarked = F.get(
        F.regexp_extract_all(slow, F.lit(rf"(?s)\A{_STRING_MARKER}(.*+)")), 0
    )
    return F.coalesce(
        F.when(F.schema_of_variant(fast) == "STRING", fast.cast("string")), unmarked
    )


def is_json_object(value: Column | str, *path: str | int) -> Column:
    """Check whether the value at ``path`` is an object."""
    fast, slow = _get_at_path(value, path)
    return F.coalesce(
        slow.startswith("{"), F.try_variant_get(fast, "$", "struct<>").isNotNull()
    )


def json_member(value: Column | str, *path: str | int, name: Column) -> Column:
    """Look up a member of the object at ``path``, using the column ``name`` as the key."""
    fast, slow = _get_at_path(value, path)
    entries = F.map_entries(_parse_json_strict(slow, "map<string, string>"))
    last_match = F.try_element_at(
        F.filter(
            entries, lambda entry: entry["key"] == F.concat(F.lit(_STRING_MARKER), name)
        ),
        F.lit(-1),
    )
    return _json_value_struct(
        F.try_element_at(F.try_variant_get(fast, "$", "map<string, variant>"), name),
        last_match["value"],
    )


def _get_at_path(
    value: Column | str, path: tuple[str | int, ...]
) -> tuple[Column, Column]:
    json_path, slow = "$", as_column(value)["slow"]
    for step in path:
        if isinstance(step, int):
            json_path = f"{json_path}[{step}]"
            slow = F.get(_parse_json_strict(slow, "array<string>"), step)
        else:
            json_path = f"{json_path}.{step}"
            slow = _parse_json_strict(slow, f"`{_STRING_MARKER}{step}` string")[
                _STRING_MARKER + step
            ]
    return F.try_variant_get(as_column(value)["fast"], json_path, "variant"), slow


def _parse_json_strict(text: Column, schema: str) -> Column:
    return F.from_json(text, schema, _JSON_PARSER_OPTIONS)


def _json_value_struct(fast: Column, slow: Column) -> Column:
    return F.struct(fast.alias("fast"), slow.alias("slow"))
