"""Helpers for validating, selecting and casting DataFrame columns."""

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    IntegralType,
    NumericType,
    StringType,
    StructType,
)

from tailfin.errors import MissingColumnsError
from tailfin.functions.numbers import try_parse_double


def named(name: str) -> Column:
    """Reference a column by its exact ``name``, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def nested_literal(value: Sequence | Mapping, data_type: str) -> Column:
    """Convert a nested Python value to a single literal; ``F.lit`` would build one expression per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def require_columns(
    df: DataFrame, names: Iterable[str], dataset_name: str
) -> DataFrame:
    """Return ``df`` if it has all ``names``; otherwise raise an error listing the missing and available columns."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise MissingColumnsError(
            f"{dataset_name} lacks the columns {missing}; it has {df.columns}"
        )
    return df


def first_existing_column(df: DataFrame, candidates: Sequence[str]) -> str | None:
    """Return the first candidate column name that exists in ``df``, or ``None``."""
    return next((name for name in candidates if name in df.columns), None)


def select_existing_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select the given columns in order, skipping any that are missing from ``df``."""
    return df.select(*[name for name in names if name in df.columns])


def with_defaults(df: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Add the columns in ``defaults`` that are missing from ``df``."""
    missing = {
        name: value for name, value in defaults.items() if name not in df.columns
    }
    return df.withColumns(missing) if missing else df


def with_missing_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Add the columns in ``schema`` that are missing from ``df`` as typed nulls."""
    missing = [field for field in schema if field.name not in df.columns]
    return with_defaults(
        df, {field.name: F.lit(None).cast(field.dataType) for field in missing}
    )


def evaluate_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, but prevent downstream filters and lambdas from re-evaluating ``expr``.

    Spark inlines a regular column's expression into the filters that use it. A generator acts as
    an optimiser barrier, and exploding a single-element array preserves every row.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def as_number(df: DataFrame, name: str) -> Column:
    """Leniently parse a string column as double; leave other types unchanged to preserve predicate pushdown."""
    return (
        try_parse_double(name)
        if isinstance(df.schema[name].dataType, StringType)
        else F.col(name)
    )


def lenient_cast(df: DataFrame, name: str, target_type: DataType) -> Column:
    """Cast a column to ``target_type``; values that cannot be converted become null."""
    column = F.col(name)
    source_type = df.schema[name].dataType
    if source_type == target_type:
        return column
    if not (
        isinstance(source_type, StringType) and isinstance(target_type, NumericType)
    ):
        return column.try_cast(target_type)
    parsed = try_parse_double(column).try_cast(target_type)
    if not isinstance(target_type, IntegralType):
        return parsed
    # Cast integer strings directly, since a double cannot represent every 64-bit ID.
    return F.when(
        column.rlike(r"\A\s*+[+-]?[0-9]++\s*+\z"), column.try_cast(target_type)
    ).otherwise(parsed)


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast columns to the types declared in ``schema``, leaving undeclared columns unchanged."""
    source_types = {field.name: field.dataType for field in df.schema}
    casts = {
        field.name: lenient_cast(df, field.name, field.dataType)
        for field in schema
        if source_types.get(field.name, field.dataType) != field.dataType
    }
    return df.withColumns(casts) if casts else df
