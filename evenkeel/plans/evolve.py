"""Evolve a drifted target schema to fit the source without data loss, and load missing keys."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StructType,
    TimestampNTZType,
)

from evenkeel.errors import SchemaError
from evenkeel.history import terms
from evenkeel.operators.conform import conform_to_schema
from evenkeel.operators.frames import local_frame
from evenkeel.plans.runner import DEFAULT_OPTIONS, RunOptions, TableTransfer, run_table
from evenkeel.plans.steps import completed
from evenkeel.plans.validated_load import sift_new_rows
from evenkeel.sources.base import Source
from evenkeel.sources.parquet_store import ParquetStore
from evenkeel.workspace import new_scratch_path

_CHANGES_SCHEMA = "column_name string, change string, old_type string, new_type string"

# Integer types, narrowest first, each mapped to the smallest decimal type Spark can read it as.
_INTEGER_DECIMAL_TYPES = {
    ByteType(): DecimalType(10),
    ShortType(): DecimalType(10),
    IntegerType(): DecimalType(10),
    LongType(): DecimalType(20),
}


def evolve_and_load(
    source: Source,
    target: ParquetStore,
    table: str,
    *,
    options: RunOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Evolve the target schema using ``merge_schemas`` and append new keys in a single commit.

    Existing rows are not rewritten, since Spark reads the old files with the widened types. Rows
    with a null or duplicate key, or that violate a target constraint, go to ``<table>_quarantine``.

    Returns:
        One row per ``column_name`` that was ``added`` or ``widened``, with its old and new type.
    """

    def load(transfer: TableTransfer) -> int:
        target_df = target.read(table)
        schema = merge_schemas(source.schema(table), target_df.schema)
        transfer.details["changes"] = _diff_schemas(target_df.schema, schema)
        target_df = conform_to_schema(target_df, schema, {})
        new_df = sift_new_rows(
            transfer, target_df, new_scratch_path(target.spark, "outcomes")
        )
        output_df, audit = completed(transfer, new_df, target_df)
        return target.append(table, output_df, audit=audit, schema=schema)

    result = run_table(source, target, table, terms.EVOLVING_LOAD, load, options)
    return local_frame(target.spark, result.details["changes"], _CHANGES_SCHEMA)


def merge_schemas(source: StructType, target: StructType) -> StructType:
    """Return the target columns, each with the wider of its two types, then source-only columns.

    Raises ``SchemaError`` if neither of a column's types can be safely widened to the other.
    """
    merged = StructType()
    for field in target:
        source_field = source[field.name] if field.name in source.names else field
        if _is_safe_widening(field.dataType, source_field.dataType):
            merged.add(field)
        elif _is_safe_widening(source_field.dataType, field.dataType):
            merged.add(field.name, source_field.dataType)
        else:
            type_names = " or ".join(
                f.dataType.simpleString() for f in (field, source_field)
            )
            raise SchemaError(f"{field.name} could lose values as {type_names}")
    for field in source.toNullable():
        if field.name not in target.names:
            merged.add(field)
    return merged


def _is_safe_widening(wide: DataType, narrow: DataType) -> bool:
    if wide.simpleString() == narrow.simpleString():
        return True
    if wide in _INTEGER_DECIMAL_TYPES and narrow in _INTEGER_DECIMAL_TYPES:
        return list(_INTEGER_DECIMAL_TYPES).index(wide) > list(
            _INTEGER_DECIMAL_TYPES
        ).index(narrow)
    match wide, _INTEGER_DECIMAL_TYPES.get(narrow, narrow):
        case (
            DecimalType(precision=precision, scale=scale),
            DecimalType() as narrow_decimal,
        ):
            return (
                scale >= narrow_decimal.scale
                and precision - scale >= narrow_decimal.precision - narrow_decimal.scale
            )
        case DoubleType(), _:
            return isinstance(narrow, (FloatType, ByteType, ShortType, IntegerType))
    return isinstance(wide, TimestampNTZType) and isinstance(narrow, DateType)


def _diff_schemas(
    old_schema: StructType, new_schema: StructType
) -> list[dict[str, str | None]]:
    old_types = {field.name: field.dataType.simpleString() for field in old_schema}
    return [
        {
            "column_name": field.name,
            "change": "widened" if field.name in old_types else "added",
            "old_type": old_types.get(field.name),
            "new_type": field.dataType.simpleString(),
        }
        for field in new_schema
        if field.dataType.simpleString() != old_types.get(field.name)
    ]
