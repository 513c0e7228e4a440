"""Helpers for creating and combining DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, first, lit, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from evenkeel.functions.columns import quoted

SOURCE = "source"
DEST = "dest"
SIDE = "side"


def project(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select ``columns`` so the scan can prune the rest. Return no rows if ``columns`` is empty."""
    selected_cols = [quoted(name) for name in columns]
    return df.select(*selected_cols) if selected_cols else df.select().limit(0)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def union_sides(
    source_df: DataFrame, dest_df: DataFrame, side_col: str = SIDE
) -> DataFrame:
    """Union both tables, with a leading ``side_col`` that identifies each row's origin.

    Grouping the result compares the sides in a single shuffle with map-side aggregation, whereas
    a full outer join would shuffle every row and could not split a hot key.
    """
    return union_all(
        df.select(lit(side).alias(side_col), "*")
        for side, df in ((SOURCE, source_df), (DEST, dest_df))
    )


def is_side(side: str, side_col: str = SIDE) -> Column:
    return col(quoted(side_col)) == side


def side_value(side: str, value: Column | str) -> Column:
    """Aggregate to the ``value`` of the group's single row on ``side``, or null if it has none."""
    value = col(value) if isinstance(value, str) else value
    return first(when(is_side(side), value), ignorenulls=True)


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with ``schema`` that the optimizer recognizes as empty."""
    null_cols = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*null_cols).limit(0)


def local_frame(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from job metadata records, filling missing fields with null.

    Converting through Arrow embeds the data in the plan, so reading it starts no Python worker.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(to_arrow_table(records, schema), schema)


def to_arrow_table(
    records: Iterable[Mapping[str, Any]], schema: StructType
) -> pa.Table:
    return pa.Table.from_pylist(list(records), to_arrow_schema(schema))
