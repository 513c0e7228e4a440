"""Lossless conversion of typed values to and from strings, for text-only sinks."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    from_json,
    lit,
    raise_error,
    to_json,
    try_parse_json,
    try_to_binary,
    when,
)
from pyspark.sql.types import (
    BinaryType,
    DataType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from evenkeel.functions.canonical import NESTED_TYPES
from evenkeel.functions.times import format_iso_instant, format_iso_local

# Spark's JSON defaults would drop null fields and truncate timestamps to milliseconds.
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "mode": "FAILFAST",
}


def to_text(value: Column, data_type: DataType) -> Column:
    """Serialize timestamps as ISO 8601, nested values as JSON and binary as hex; cast the rest."""
    if isinstance(data_type, TimestampNTZType):
        return format_iso_local(value)
    if isinstance(data_type, TimestampType):
        return format_iso_instant(value)
    if isinstance(data_type, BinaryType):
        return F.hex(value)
    if isinstance(data_type, (*NESTED_TYPES, VariantType)):
        return to_json(value, JSON_OPTIONS)
    return value.cast("string")


def from_text(text: Column, field: StructField) -> Column:
    """Deserialize ``to_text`` output. The query fails if a value is invalid for the field type."""
    if isinstance(field.dataType, StringType):
        return text
    message = (
        f"column {field.name} holds text that is no {field.dataType.simpleString()}"
    )
    parsed = coalesce(_parse(text, field.dataType), raise_error(message))
    return when(text.isNotNull(), parsed)


def _parse(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, BinaryType):
        return try_to_binary(text, lit("hex"))
    if isinstance(data_type, VariantType):
        return try_parse_json(text)
    if isinstance(data_type, NESTED_TYPES):
        return from_json(text, data_type, JSON_OPTIONS)
    return text.try_cast(data_type)
