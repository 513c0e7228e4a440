"""Conform DataFrames to the schema of a target table."""

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, raise_error, when
from pyspark.sql.types import FractionalType, IntegralType, StructField, StructType

from evenkeel.functions.columns import any_of, named
from evenkeel.functions.generated import is_generated_default
from evenkeel.operators.frames import project
from evenkeel.spec import TableSpec

# Catalogs report a constant default with a cast to the column's own type: 'draft'::stage_kind.
_TRAILING_CAST = re.compile(r"::[\w .\"\[\]]+$")


def drop_generated(
    df: DataFrame, spec: TableSpec, *, keep_key: bool = False
) -> DataFrame:
    """Drop the database-generated columns from ``df``."""
    columns_to_keep = {
        *spec.content_columns(df.columns),
        *(spec.key if keep_key else ()),
    }
    return project(df, (name for name in df.columns if name in columns_to_keep))


def cast_to_field(source_schema: StructType, field: StructField) -> Column:
    """Cast the source column to the type of ``field``, yielding null where the cast fails.

    Numbers are rounded half away from zero, and casting to a date drops the time of day.
    """
    value = named(field.name)
    source_type = source_schema[field.name].dataType
    if isinstance(source_type, FractionalType) and isinstance(
        field.dataType, IntegralType
    ):
        value = F.round(value)
    if not _is_same_type(source_schema[field.name], field):
        value = value.try_cast(field.dataType)
    return value.alias(field.name)


def overflow_conditions(
    source_schema: StructType, target_schema: StructType
) -> dict[str, Column]:
    """Map each shared column that changes type to a condition that is true if its cast fails."""
    return {
        field.name: named(field.name).isNotNull()
        & cast_to_field(source_schema, field).isNull()
        for field in target_schema
        if field.name in source_schema.names
        and not _is_same_type(source_schema[field.name], field)
    }


def cast_to_target_types(df: DataFrame, target_schema: StructType) -> DataFrame:
    """Cast each column of ``df`` to its target type, without adding or reordering columns."""
    if all(_is_same_type(field, target_schema[field.name]) for field in df.schema):
        return df
    return df.select(
        *(cast_to_field(df.schema, target_schema[name]) for name in df.columns)
    )


def conform_to_schema(
    df: DataFrame,
    target_schema: StructType,
    defaults: Mapping[str, str],
    *,
    overflow_flag: str | None = None,
) -> DataFrame:
    """Return ``df`` with the columns, column order and types of ``target_schema``.

    A missing column is filled with its constant default, while an explicit null stays null.
    A value that cannot be cast fails the query. With ``overflow_flag`` it becomes null instead,
    and an extra boolean column of that name flags the row.
    """
    source_schema = df.schema
    if (
        source_schema.simpleString() == target_schema.simpleString()
        and not overflow_flag
    ):
        return df
    overflows = overflow_conditions(source_schema, target_schema)

    def conform_column(field: StructField) -> Column:
        if field.name not in source_schema.names:
            return _default_value(field, defaults)
        if field.name not in overflows or overflow_flag:
            return cast_to_field(source_schema, field)
        error = raise_error(
            f"a value of {field.name} is no {field.dataType.simpleString()}"
        )
        return (
            when(overflows[field.name], error)
            .otherwise(cast_to_field(source_schema, field))
            .alias(field.name)
        )

    flag_columns = (
        [any_of(overflows.values()).alias(overflow_flag)] if overflow_flag else []
    )
    return df.select(*map(conform_column, target_schema), *flag_columns)


def constant_defaults(defaults: Mapping[str, str]) -> dict[str, str]:
    """Return the non-generated ``defaults`` as portable SQL expressions."""
    constants = {
        name: default
        for name, default in defaults.items()
        if not is_generated_default(default)
    }
    return {
        name: _TRAILING_CAST.sub("", default) for name, default in constants.items()
    }


def _default_value(field: StructField, defaults: Mapping[str, str]) -> Column:
    default_sql = constant_defaults(defaults).get(field.name, "NULL")
    return expr(default_sql).cast(field.dataType).alias(field.name)


def _is_same_type(left: StructField, right: StructField) -> bool:
    return left.dataType.simpleString() == right.dataType.simpleString()
