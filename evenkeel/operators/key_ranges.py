"""Split a table into key ranges of roughly equal size so that it can be copied in chunks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    spark_partition_id,
    when,
)

from evenkeel.functions.columns import named

# A KLL sketch of this size has a rank error under 0.05%, and is exact below this many rows.
SKETCH_SIZE = 8192

# Per-task sketches are pre-aggregated into this many groups before the final single-task merge.
_MERGE_GROUPS = 256


def compute_range_boundaries(df: DataFrame, key: str, num_ranges: int) -> list[int]:
    """Return the inclusive upper bound of the integer ``key`` for each range except the last.

    Boundaries are quantiles, so gaps in the key do not matter. The sketch preserves 64-bit values,
    whereas ``percentile_approx`` loses precision beyond 2**53.
    """
    keys_df = df.select(named(key).cast("bigint").alias("key")).dropna()
    partial_df = keys_df.groupBy(spark_partition_id() % _MERGE_GROUPS).agg(
        kll_sketch_agg_bigint("key", SKETCH_SIZE).alias("sketch")
    )
    ranks = array(*(lit(i / num_ranges) for i in range(1, num_ranges + 1)))
    merged_sketch = kll_merge_agg_bigint("sketch", SKETCH_SIZE)
    quantiles = when(
        count("*") > 0, kll_sketch_get_quantile_bigint(merged_sketch, ranks)
    )
    return sorted(set(partial_df.agg(quantiles).first()[0] or []))[:-1]


def compute_balanced_ranges(df: DataFrame, key: str, num_ranges: int) -> DataFrame:
    """Return up to ``num_ranges`` non-empty ranges with their number, bounds and exact row count."""
    value = named(key)
    boundary_flags = [
        (value > boundary).cast("int")
        for boundary in compute_range_boundaries(df, key, num_ranges)
    ]
    return (
        df.where(value.isNotNull())
        .groupBy(sum(boundary_flags, lit(1)).alias("range_no"))
        .agg(
            F.min(value).alias(f"low_{key}"),
            F.max(value).alias(f"high_{key}"),
            count("*").alias("range_rows"),
        )
    )
