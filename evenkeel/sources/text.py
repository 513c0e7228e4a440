"""Losslessly write and read typed rows as CSV or JSON files."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StringType, StructField, StructType

from evenkeel.functions.columns import named
from evenkeel.functions.text_codec import JSON_OPTIONS, from_text, to_text

FORMATS = ("json", "csv")

# RFC 4180: quotes are doubled and fields may span lines. Null is an empty field, and an empty
# string is a pair of quotes. Whitespace is not trimmed, and a fixed line separator preserves
# carriage returns inside values.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_text(df: DataFrame, path: str, text_format: str) -> None:
    """Write ``df`` to a folder that must not exist yet, one file per task."""
    if _is_json(text_format):
        df.write.options(**JSON_OPTIONS).json(path)
    else:
        encoded_cols = [
            to_text(named(f.name), f.dataType).alias(f.name) for f in df.schema
        ]
        padding_cols = [
            lit(None).cast("string").alias(name)
            for name in _get_padding_columns(df.schema)
        ]
        df.select(*encoded_cols, *padding_cols).write.options(**_CSV_OPTIONS).csv(path)


def read_text(
    spark: SparkSession, path: str, schema: StructType, text_format: str
) -> DataFrame:
    """Read files written by ``write_text``. A record that violates ``schema`` fails the query."""
    if _is_json(text_format):
        return spark.read.options(**JSON_OPTIONS).schema(schema).json(path)
    column_names = [*schema.names, *_get_padding_columns(schema)]
    raw_df = spark.read.options(**_CSV_OPTIONS).csv(
        path,
        schema=StructType([StructField(name, StringType()) for name in column_names]),
        # Fields equal to this are read as null, so use a sentinel that will not occur in the data.
        nullValue=uuid.uuid4().hex,
        # This defaults to the NUL character, which would then be dropped from quoted fields.
        charToEscapeQuoteEscaping='"',
        enforceSchema=False,
        mode="FAILFAST",
    )
    return raw_df.select(*(from_text(named(f.name), f).alias(f.name) for f in schema))


def _get_padding_columns(schema: StructType) -> list[str]:
    """Return a padding column name for a single-column schema.

    Without padding, nulls would be written as blank lines, which the CSV reader skips.
    """
    return [f"{schema.names[0]}_end"] if len(schema) == 1 else []


def _is_json(text_format: str) -> bool:
    if text_format not in FORMATS:
        raise ValueError(f"the format must be one of {FORMATS}, not {text_format!r}")
    return text_format == "json"
