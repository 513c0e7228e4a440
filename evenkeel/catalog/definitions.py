"""Build target column definitions that preserve source types, primary keys and defaults."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    substring_index,
    when,
)

from evenkeel.catalog.diff import COLUMN_KEY
from evenkeel.catalog.snapshot import PRIMARY_KEY, TABLE_KEY, Catalog
from evenkeel.functions.generated import generated_flag
from evenkeel.operators.frames import SOURCE, is_side
from evenkeel.operators.timeline import Timeline, running_sum

_SEQUENCE_PATTERN = r"nextval\('([^']+)'"


def build_target_column_definitions(
    catalog: Catalog, namespace: str, *, keep_generated: bool = True
) -> DataFrame:
    """Return the definition of each source table column in the target ``namespace``.

    Enum types and sequences are remapped to that namespace. Columns are numbered consecutively
    from 1.
    """
    source_columns = catalog.columns.where(is_side(SOURCE))
    if not keep_generated:
        metadata_cols = map(col, ("column_name", "column_default", "data_type"))
        source_columns = source_columns.where(~generated_flag(*metadata_cols))
    base_table_columns = source_columns.join(
        catalog.base_tables(SOURCE), TABLE_KEY, "left_semi"
    )
    order_by = ["ordinal_position", "column_name"]
    timeline = Timeline.of(
        base_table_columns, TABLE_KEY, order_by, sample_from=source_columns
    )
    primary_keys = (
        catalog.constraints.where(
            is_side(SOURCE) & (col("constraint_kind") == PRIMARY_KEY)
        )
        .groupBy(*COLUMN_KEY)
        .agg(lit(True).alias("in_key"))
    )
    numbered_columns = timeline.through(column_no=running_sum(lit(1))).rows
    return numbered_columns.join(primary_keys, COLUMN_KEY, "left").select(
        *COLUMN_KEY,
        col("column_no").cast("int"),
        _target_type(namespace).alias("target_type"),
        (col("is_nullable") == "NO").alias("not_null"),
        col("in_key").isNotNull().alias("in_key"),
        _target_default(namespace).alias("target_default"),
    )


def _target_type(namespace: str) -> Column:
    data_type = col("data_type")
    type_name = (
        when(data_type == "USER-DEFINED", concat(lit(f"{namespace}."), "udt_name"))
        .when(
            data_type == "ARRAY",
            concat(regexp_replace("udt_name", "^_", ""), lit("[]")),
        )
        .otherwise(data_type)
    )
    length, precision, scale = (
        nullif(size_col, lit(0)).cast("string")
        for size_col in (
            "character_maximum_length",
            "numeric_precision",
            "numeric_scale",
        )
    )
    numeric_size = coalesce(concat(precision, lit(","), scale), precision)
    size = when(data_type.contains("character"), length).when(
        data_type.contains("numeric"), numeric_size
    )
    return concat_ws("", type_name, concat(lit("("), size, lit(")")))


def _target_default(namespace: str) -> Column:
    sequence = regexp_extract("column_default", _SEQUENCE_PATTERN, 1)
    unqualified_name = substring_index(sequence, ".", -1)
    target_nextval = concat(
        lit(f"nextval('{namespace}."), unqualified_name, lit("'::regclass)")
    )
    return when(sequence != "", target_nextval).otherwise(
        nullif("column_default", lit(""))
    )
