"""Deduplicate and upsert rows into a keyed table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, min_by, struct, when

from evenkeel.functions.columns import (
    any_of,
    first_matching_label,
    named,
    unique_column_name,
)
from evenkeel.functions.content import Content
from evenkeel.operators.conform import conform_to_schema
from evenkeel.operators.reconcile import align_by_key

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"
TARGET_ONLY = "target_only"


def classify_upsert_rows(
    source_df: DataFrame,
    target_df: DataFrame,
    key: Sequence[str],
    content: Content,
    defaults: Mapping[str, str],
) -> DataFrame:
    """Return each unique ``key`` of either side with its ``action`` and any ``row`` to write.

    Rows with unchanged ``content`` keep all their existing values, and nothing is deleted. Columns
    missing from the source keep their value on update and take their default on insert.
    """
    source_row = col("_source")
    target_row = col("_dest")
    action = col("action")
    action_conditions = {
        INSERTED: target_row.isNull(),
        TARGET_ONLY: source_row.isNull(),
        UPDATED: any_of(content.differences(source_row, target_row).values()),
    }

    def merge_column(name: str) -> Column:
        use_source = target_row.isNull() | lit(name in source_df.columns)
        return (
            when(use_source, source_row[name]).otherwise(target_row[name]).alias(name)
        )

    key_struct = struct(*map(named, key)).alias("key")
    merged_row = when(
        action.isin(INSERTED, UPDATED), struct(*map(merge_column, target_df.columns))
    )
    return (
        align_by_key(
            conform_to_schema(source_df, target_df.schema, defaults),
            target_df,
            key,
            target_df.columns,
        )
        .select(
            key_struct,
            source_row,
            target_row,
            first_matching_label(action_conditions, UNCHANGED).alias("action"),
        )
        .select("key", action, merged_row.alias("row"))
    )


def deduplicate_by_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep the ``row`` with the smallest fingerprint per key; ``contested`` flags conflicts."""
    fingerprinted_df = df.select(
        struct(*map(named, key)).alias("key"),
        struct("*").alias("row"),
        Content.identical(df.schema).fingerprint.alias("print"),
    )
    return fingerprinted_df.groupBy("key").agg(
        min_by("row", "print").alias("row"),
        (F.min("print") < F.max("print")).alias("contested"),
    )


def get_latest_versions(
    df: DataFrame, key: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key according to ``order_cols``; nulls rank lowest.

    This uses an aggregate, so keys with many versions are reduced map-side before the shuffle.
    """
    latest_row = max_by(struct("*"), struct(*map(named, order_cols)))
    row_col = unique_column_name("_row", key)
    return (
        df.groupBy(*map(named, key))
        .agg(latest_row.alias(row_col))
        .select(f"{row_col}.*")
    )


def apply_upserts(
    stored: DataFrame, changes_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Upsert ``changes_df`` into ``stored``, comparing keys null-safely."""
    key_struct = struct(*map(named, key))
    changed_key_col = unique_column_name("_changed_key", stored.columns)
    changed_keys_df = changes_df.select(key_struct.alias(changed_key_col))
    return stored.join(
        changed_keys_df, key_struct == col(changed_key_col), "left_anti"
    ).unionByName(changes_df)
