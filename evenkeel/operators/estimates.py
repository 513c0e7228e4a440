"""Cheaply estimate how a replica differs from its source, using sketches and samples."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
    struct,
    theta_difference,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    try_divide,
    when,
    xxhash64,
)

from evenkeel.functions.columns import named, sum_or_zero
from evenkeel.functions.content import Content
from evenkeel.operators.delta import prune_to_batch
from evenkeel.operators.digests import DIGEST_COLUMNS, with_digest
from evenkeel.operators.frames import DEST, SOURCE, is_side, project, union_sides
from evenkeel.operators.reconcile import compute_delta_size
from evenkeel.operators.scans import hash_to_uniform

# Sketch sizes as powers of two. The standard errors are about 0.4% and 0.8%.
THETA_ENTRIES_LOG2 = 16
HLL_REGISTERS_LOG2 = 14

# Per-task sketches are pre-aggregated into this many groups before the final single-task merge.
_MERGE_GROUPS = 256


def estimate_delta(
    source_df: DataFrame, dest_df: DataFrame, content: Content
) -> DataFrame:
    """Estimate how many distinct rows a sync would copy, using theta sketches of ``content``.

    Only the sketches are shuffled. The row counts are exact.
    """
    digest_dfs = (
        with_digest(project(df, content.names), content) for df in (source_df, dest_df)
    )
    hashes_df = union_sides(
        *(df.select(col(DIGEST_COLUMNS[0]).alias("content")) for df in digest_dfs)
    )
    partial_df = hashes_df.groupBy("side", _merge_group()).agg(
        count("*").alias("rows"),
        theta_sketch_agg("content", THETA_ENTRIES_LOG2).alias("sketch"),
    )

    def union_sketches(side: str) -> Column:
        return theta_union_agg(when(is_side(side), col("sketch")), THETA_ENTRIES_LOG2)

    sides = (SOURCE, DEST)
    merged_df = partial_df.agg(
        *(sum_or_zero("rows", is_side(side)).alias(f"{side}_rows") for side in sides),
        *(union_sketches(side).alias(side) for side in sides),
    )
    return merged_df.select(
        "source_rows",
        "dest_rows",
        *(theta_sketch_estimate(side).alias(f"{side}_distinct") for side in sides),
        theta_sketch_estimate(theta_difference(SOURCE, DEST)).alias("new_distinct"),
    )


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return exact row and null counts and an approximate distinct count for each column."""
    values = [named(name) for name in columns]
    sketches = [
        hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), HLL_REGISTERS_LOG2)
        for value in values
    ]
    partial_df = (
        project(df, columns)
        .groupBy(_merge_group())
        .agg(
            count("*").alias("rows"),
            array(*(count_if(value.isNull()) for value in values)).alias("nulls"),
            array(*sketches).alias("sketches"),
        )
    )
    profiles = [
        struct(
            lit(name).alias("column_name"),
            sum_or_zero("rows").alias("total_rows"),
            sum_or_zero(col("nulls")[i]).alias("null_rows"),
            hll_sketch_estimate(hll_union_agg(col("sketches")[i])).alias(
                "distinct_values"
            ),
        )
        for i, name in enumerate(columns)
    ]
    return partial_df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))


def profile_both_sides(source_df: DataFrame, dest_df: DataFrame) -> DataFrame:
    """Run ``profile_columns`` on the columns common to both tables, labeled by ``side``."""
    common_cols = [name for name in source_df.columns if name in dest_df.columns]
    return union_sides(
        profile_columns(source_df, common_cols), profile_columns(dest_df, common_cols)
    )


def estimate_missing_fraction(
    source_df: DataFrame,
    dest_df: DataFrame,
    key: Sequence[str],
    content: Content,
    *,
    fraction: float,
    seed: int = 0,
) -> DataFrame:
    """Estimate the fraction of source rows missing from ``dest_df``, using a random sample.

    Rows are sampled by a seeded hash of their unique ``key``, so the sample does not depend on
    file layout or partitioning.
    """
    sample_df = source_df.where(hash_to_uniform(lit(seed), *map(named, key)) < fraction)
    candidates_df = prune_to_batch(dest_df, sample_df, content.exact_names)
    return compute_delta_size(sample_df, candidates_df, content).select(
        source_df.agg(count("*")).scalar().alias("source_rows"),
        col("source_rows").alias("sampled_rows"),
        col("new_rows").alias("missing_rows"),
        try_divide("new_rows", "source_rows").alias("missing_share"),
    )


def _merge_group() -> Column:
    return (spark_partition_id() % _MERGE_GROUPS).alias("_merge_group")
