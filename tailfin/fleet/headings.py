"""Map source headers to the standard fleet columns.

Table headers are part of the schema and are mapped in Python. Headers of files ingested as rows
are data and are mapped with column expressions. Both use the same precedence: overrides apply
first, then each remaining column maps to the leftmost header that matches its name or an alias.
"""

import re
from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from tailfin.functions.text import WHITESPACE_CHARS, strip

# Standard column -> accepted header aliases.
COLUMN_ALIASES = {
    "airline_name": ("airline", "operator", "company", "carrier", "airlines"),
    "country": ("nation", "country_name", "state"),
    "aircraft_type": ("type", "aircraft", "model", "aircraft_model"),
    "registration": ("reg", "tail", "tail_number", "immatriculation", "immat"),
    "total_fleet_size": (
        "fleet_size",
        "fleet",
        "nb_aircraft",
        "aircraft_count",
        "count",
    ),
    "msn": ("manufacturer_serial_number", "serial", "serial_number"),
}
STANDARD_COLUMNS = tuple(COLUMN_ALIASES)
# A complete input has all expected columns; if a required column is missing, none of its rows are valid.
EXPECTED_COLUMNS = (
    "airline_name",
    "country",
    "aircraft_type",
    "registration",
    "total_fleet_size",
)
REQUIRED_COLUMNS = ("airline_name", "aircraft_type")

_ALIAS_TO_COLUMN = {
    name: column
    for column, aliases in COLUMN_ALIASES.items()
    for name in (column, *aliases)
}
_SEPARATOR = "[ /-]"

# Exact source header -> standard column.
ColumnOverrides = Mapping[str, str] | None


def resolve_columns(
    headers: Sequence[str], overrides: ColumnOverrides = None
) -> dict[str, str]:
    """Return a mapping from each matched standard column to its source header."""
    overrides = _validate_overrides(overrides)
    mapping = {}
    for header in sorted(headers, key=lambda header: header not in overrides):
        normalized = re.sub(
            _SEPARATOR, "_", header.strip(WHITESPACE_CHARS).lower()
        ).replace("__", "_")
        if column := overrides.get(header) or _ALIAS_TO_COLUMN.get(normalized):
            mapping.setdefault(column, header)
    return mapping


def normalize_header(header: Column | str) -> Column:
    """Trim and lowercase a header, replacing spaces, hyphens and slashes with underscores."""
    return F.replace(
        F.regexp_replace(F.lower(strip(header)), _SEPARATOR, "_"),
        F.lit("__"),
        F.lit("_"),
    )


def match_header_aliases(
    headers: Column | str, overrides: ColumnOverrides = None
) -> Column:
    """Map each header in a file to its standard column by alias; overridden or unknown headers map to null."""
    alias_map = F.create_map(*map(F.lit, chain.from_iterable(_ALIAS_TO_COLUMN.items())))
    overridden = list(_validate_overrides(overrides))
    return F.transform(
        headers,
        lambda header: F.when(
            ~header.isin(overridden),
            F.try_element_at(alias_map, normalize_header(header)),
        ),
    )


def column_positions(
    headers: Column | str,
    alias_matches: Column | str,
    overrides: ColumnOverrides = None,
) -> Column:
    """Return an array of the 1-based header positions of :data:`STANDARD_COLUMNS`, with null for missing columns."""

    def find_position(column: str) -> Column:
        alias_position = F.nullifzero(F.array_position(alias_matches, column))
        override_positions = [
            F.nullifzero(F.array_position(headers, header))
            for header, target in _validate_overrides(overrides).items()
            if target == column
        ]
        return (
            F.coalesce(F.array_min(F.array(*override_positions)), alias_position)
            if override_positions
            else alias_position
        ).cast("int")

    return F.array(*map(find_position, STANDARD_COLUMNS))


def _validate_overrides(overrides: ColumnOverrides) -> Mapping[str, str]:
    unknown = sorted(set((overrides or {}).values()) - set(STANDARD_COLUMNS))
    if unknown:
        raise ValueError(
            f"Headings can be forced to {list(STANDARD_COLUMNS)} only, not to {unknown}"
        )
    return overrides or {}
