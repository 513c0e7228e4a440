"""Normalize values to canonical forms for comparison."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    MapType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from evenkeel.functions.json_text import canonical_json
from evenkeel.functions.times import format_iso_instant, format_iso_local

# Floats are rounded to this many decimal places before comparison.
FLOAT_PLACES = 8

FLOAT_TYPES = (FloatType, DoubleType)
NESTED_TYPES = (ArrayType, MapType, StructType)


def round_float(value: Column) -> Column:
    """Round to ``FLOAT_PLACES``. NaN and infinities are preserved; negative zero becomes zero."""
    return F.round(value.cast("double"), FLOAT_PLACES)


def canonical_json_or_text(text: Column) -> Column:
    """Return canonical JSON, or the text unchanged if it is not valid JSON."""
    return coalesce(canonical_json(text), text)


def canonical_scalar(value: Column, data_type: DataType) -> Column:
    """Normalize a scalar so that it can be compared across systems.

    Dates and timestamps become ISO 8601 strings, decimals become exact strings, and floats are
    rounded. All other types, including strings, are unchanged.
    """
    if isinstance(data_type, TimestampNTZType):
        return format_iso_local(value)
    if isinstance(data_type, TimestampType):
        return format_iso_instant(value)
    if isinstance(data_type, (DateType, DecimalType)):
        return value.cast("string")
    if isinstance(data_type, FLOAT_TYPES):
        return round_float(value)
    return value
