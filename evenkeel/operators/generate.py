"""Populate generated columns as a database would, with serial numbers, UUIDs or timestamps."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    current_timestamp,
    expr,
    monotonically_increasing_id,
    shiftright,
    struct,
    try_add,
)
from pyspark.sql.types import NumericType

from evenkeel.functions.columns import named, coalesce_zero, unique_column_name
from evenkeel.functions.generated import is_generated_timestamp
from evenkeel.workspace import materialize

# Low bits that ``monotonically_increasing_id`` uses for the row index within a partition.
_ROW_BITS = 33


def with_generated_columns(
    df: DataFrame, stored: DataFrame, defaults: Mapping[str, str | None]
) -> DataFrame:
    """Add the generated columns of the ``stored`` table.

    ``defaults`` maps each generated column to its default, if any. Serial numbers continue from
    the stored maximum without gaps. Values that do not fit the column's type become null.
    """
    row_number_col = unique_column_name("number", [*df.columns, *defaults])
    unique_cols = [
        name
        for name, default in defaults.items()
        if not is_generated_timestamp(name, default)
    ]
    serial_cols = [
        name
        for name in unique_cols
        if isinstance(stored.schema[name].dataType, NumericType)
    ]

    def generate_value(name: str) -> Column:
        if name in serial_cols:
            return try_add(
                stored.agg(coalesce_zero(F.max(named(name)))).scalar(),
                named(row_number_col),
            )
        return expr("uuid()") if name in unique_cols else current_timestamp()

    generated_exprs = {
        name: generate_value(name).try_cast(stored.schema[name].dataType)
        for name in defaults
    }
    return (
        (numbered(df, row_number_col) if serial_cols else df)
        .withColumns(generated_exprs)
        .drop(row_number_col)
    )


def numbered(df: DataFrame, output_col: str) -> DataFrame:
    """Add ``output_col`` with consecutive row numbers starting at 1, in no particular order.

    Rows are materialized with their index within the partition, so task retries cannot renumber
    them. Only one row per partition is shuffled and broadcast.
    """
    indexed_df = materialize(
        df.withColumn(output_col, monotonically_increasing_id()), "numbered"
    )
    partition_id = shiftright(named(output_col), _ROW_BITS)
    row_index = named(output_col) % 2**_ROW_BITS
    counts_df = indexed_df.groupBy(partition_id.alias("partition")).count()
    offset = F.sum("count").over(Window.orderBy("partition")) - col("count")
    offset_col = unique_column_name("start", indexed_df.columns)
    offsets_df = counts_df.select(
        struct("partition", offset.alias("earlier")).alias(offset_col)
    )
    joined_df = indexed_df.join(
        broadcast(offsets_df), partition_id == col(offset_col)["partition"]
    )
    return joined_df.withColumn(
        output_col, col(offset_col)["earlier"] + row_index + 1
    ).drop(offset_col)
