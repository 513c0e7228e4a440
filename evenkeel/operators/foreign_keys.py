"""Referential integrity checks, run after loading because loads do not copy foreign keys.

As in SQL, a child row with a null in any foreign key column is exempt from the constraint.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_get, bit_or, coalesce, col, count_if, lit, when

from evenkeel.functions.columns import (
    any_null,
    first_matching_label,
    named,
    sum_or_zero,
    unique_column_name,
)
from evenkeel.operators.frames import union_all
from evenkeel.operators.skew import with_exists_flag
from evenkeel.spec import ForeignKey


def find_orphan_keys(
    child_df: DataFrame, foreign_key: ForeignKey, parent_df: DataFrame
) -> DataFrame:
    """Return keys missing from ``parent_df``, using its column names, with ``orphan_rows`` counts."""
    presence_df = _aggregate_key_presence(child_df, foreign_key, [parent_df])
    return presence_df.where(~_exists_in_parent(0)).select(
        *map(named, foreign_key.parent_columns), col("_child_rows").alias("orphan_rows")
    )


def check_foreign_key_readiness(
    child_df: DataFrame,
    foreign_key: ForeignKey,
    parent_df: DataFrame,
    source_parent_df: DataFrame,
) -> DataFrame:
    """Report in one row whether backfilling from ``source_parent_df`` would resolve all orphans.

    The ``verdict`` is ``holds`` if there are no orphans, ``curable`` if the source has every
    missing parent, and ``broken`` otherwise.
    """
    is_orphan = ~_exists_in_parent(0)
    exists_in_source = _exists_in_parent(1)
    totals_df = _aggregate_key_presence(
        child_df, foreign_key, [parent_df, source_parent_df]
    ).agg(
        lit(foreign_key.name).alias("fk_name"),
        sum_or_zero("_child_rows").alias("child_rows"),
        sum_or_zero("_child_rows", is_orphan).alias("orphan_rows"),
        sum_or_zero("_child_rows", is_orphan & exists_in_source).alias("curable_rows"),
        sum_or_zero("_child_rows", is_orphan & ~exists_in_source).alias("lost_rows"),
    )
    verdict_conditions = {
        "holds": col("orphan_rows") == 0,
        "curable": col("lost_rows") == 0,
    }
    return totals_df.withColumn(
        "verdict", first_matching_label(verdict_conditions, "broken")
    )


def with_foreign_key_violation(
    child_df: DataFrame,
    checks: Mapping[str, tuple[ForeignKey, DataFrame]],
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with the label of the first foreign key each row violates, or null."""
    df = child_df.withColumn(output_col, lit(None).cast("string"))
    has_parent_col = unique_column_name("_has_parent", df.columns)
    for label, (foreign_key, parent_df) in checks.items():
        join_keys = dict(
            zip(foreign_key.parent_columns, map(named, foreign_key.columns))
        )
        is_orphan = ~col(has_parent_col) & ~any_null(foreign_key.columns)
        df = (
            with_exists_flag(
                df, parent_df, join_keys, has_parent_col, sample_from=child_df
            )
            .withColumn(output_col, coalesce(output_col, when(is_orphan, label)))
            .drop(has_parent_col)
        )
    return df


def select_referenced_keys(child_df: DataFrame, foreign_key: ForeignKey) -> DataFrame:
    """Select the non-null key each child row references, using the parent's column names."""
    column_pairs = zip(foreign_key.columns, foreign_key.parent_columns)
    non_null_df = child_df.where(~any_null(foreign_key.columns))
    return non_null_df.select(
        *(named(child_col).alias(parent_col) for child_col, parent_col in column_pairs)
    )


def _aggregate_key_presence(
    child_df: DataFrame, foreign_key: ForeignKey, parent_dfs: Sequence[DataFrame]
) -> DataFrame:
    """Return each referenced key's child row count and a bitmask of the parent tables with it.

    This uses a single aggregation, so even a heavily skewed key shuffles only one row per task.
    """
    key_cols = [named(name) for name in foreign_key.parent_columns]
    key_dfs = [
        select_referenced_keys(child_df, foreign_key).withColumn("_parent_bit", lit(0))
    ]
    key_dfs += [
        parent_df.select(*key_cols, lit(1 << parent_index).alias("_parent_bit"))
        for parent_index, parent_df in enumerate(parent_dfs)
    ]
    return (
        union_all(key_dfs)
        .groupBy(*key_cols)
        .agg(
            count_if(col("_parent_bit") == 0).alias("_child_rows"),
            bit_or("_parent_bit").alias("_parent_bits"),
        )
        .where(col("_child_rows") > 0)
    )


def _exists_in_parent(parent_index: int) -> Column:
    return bit_get("_parent_bits", lit(parent_index)) == 1
