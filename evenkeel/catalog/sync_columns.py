"""Identify the columns that a content sync copies and the columns that would make it fail."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    size,
    sort_array,
    struct,
    when,
)

from evenkeel.catalog.diff import COLUMN_KEY, enum_differences, filter_to_shared_tables
from evenkeel.catalog.snapshot import TABLE_KEY, Catalog
from evenkeel.functions.columns import all_matching_labels
from evenkeel.functions.generated import generated_flag
from evenkeel.operators.frames import DEST, SOURCE, is_side
from evenkeel.operators.skew import with_exists_flag


def generated_columns(catalog: Catalog) -> DataFrame:
    """Return each source table's ``dropped`` (generated) and ``kept`` columns, in ordinal order."""

    def collect_names(condition: Column) -> Column:
        collected = collect_list(
            when(condition, struct("ordinal_position", "column_name"))
        )
        return sort_array(collected)["column_name"]

    is_generated = col("generated")
    column_lists = (
        _source_columns(catalog)
        .groupBy(*TABLE_KEY)
        .agg(
            collect_names(is_generated).alias("dropped"),
            collect_names(~is_generated).alias("kept"),
        )
    )
    return (
        catalog.base_tables(SOURCE)
        .join(column_lists, TABLE_KEY, "left")
        .select(
            *TABLE_KEY, *(coalesce(n, array()).alias(n) for n in ("dropped", "kept"))
        )
        .withColumn("comparable", size("kept") > 0)
    )


def sync_blockers(catalog: Catalog) -> DataFrame:
    """Return the columns of shared tables that can fail the next sync, one row per ``blocker``.

    ``missing_column``: the target lacks a copied column. ``unfilled_column``: the target requires
    a column that is not copied and has no default. ``missing_label``: a copied column's enum has
    a label that the target's enum lacks.
    """
    incomplete_enums = enum_differences(catalog).where(
        (col("difference") == "labels_differ") & (size("missing_in_dest") > 0)
    )
    enum_key = {"source_db": col("source_db"), "enum_name": col("udt_name")}
    copied_columns = with_exists_flag(
        _source_columns(catalog).where(~col("generated")),
        incomplete_enums,
        enum_key,
        "short_enum",
    ).select(*COLUMN_KEY, "short_enum")
    is_required = (col("is_nullable") == "NO") & col("column_default").isNull()
    dest_columns = catalog.columns.where(is_side(DEST)).select(
        *COLUMN_KEY, is_required.alias("required")
    )

    is_copied = col("short_enum").isNotNull()
    is_in_dest = col("required").isNotNull()
    conditions = {
        "missing_column": ~is_in_dest,
        "unfilled_column": ~is_copied & col("required"),
        "missing_label": is_in_dest & col("short_enum"),
    }
    pairs = copied_columns.join(dest_columns, COLUMN_KEY, "full")
    blockers = pairs.select(
        *COLUMN_KEY, explode(all_matching_labels(conditions)).alias("blocker")
    )
    return filter_to_shared_tables(blockers, catalog)


def _source_columns(catalog: Catalog) -> DataFrame:
    is_generated = generated_flag(
        col("column_name"), col("column_default"), col("data_type")
    )
    return catalog.columns.where(is_side(SOURCE)).withColumn("generated", is_generated)
