"""Detect overlapping intervals without enumerating the pairs.

A self-join would emit O(n^2) rows for n intervals that all overlap. Overlap counts need only a
sweep line over the endpoints, and finding the smallest overlapping key takes O(n log n) rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    explode,
    inline,
    lit,
    posexplode,
    sequence,
    struct,
    when,
)

from evenkeel.functions.columns import named
from evenkeel.operators.skew import lookup
from evenkeel.operators.timeline import Timeline, running_sum
from evenkeel.workspace import materialize_with_metric


def overlaps(
    df: DataFrame, group_cols: Sequence[str], *, key: str, start: str, end: str
) -> DataFrame:
    """Return rows that overlap another in their group. Adjacent and empty intervals don't count.

    Returns:
        ``group_cols``, the unique ``key``, ``overlap_count`` and ``first_other_<key>``, the
        smallest key among the rows it overlaps.
    """
    spans_df, max_span = materialize_with_metric(
        _sweep_overlaps(df, group_cols, key, start, end),
        "overlaps",
        F.max(col("reach") - col("position")),
    )
    # An interval overlaps those that start at positions in (position, reach]. As in a segment tree,
    # it covers that range with a few aligned blocks of 2**level positions, and its own position is
    # in one block per level. Two intervals overlap if one covers a block containing the other.
    levels = sequence(lit(0), lit(max(max_span.bit_length() - 1, 0)))
    entries_df = (
        spans_df.withColumn("level", explode(levels))
        .select(*group_cols, key, "overlap_count", "level", inline(_blocks()))
        .where(col("block").isNotNull())
    )
    block_key = [*group_cols, "level", "block"]
    covers = col("covers")
    min_keys_df = entries_df.groupBy(*block_key).agg(
        F.min(when(covers, named(key))).alias("covering"),
        F.min(when(~covers, named(key))).alias("sitting"),
    )
    other_key = when(covers, col("sitting")).otherwise(col("covering"))
    return (
        lookup(entries_df, min_keys_df, block_key, null_safe=True)
        .groupBy(*group_cols, key, "overlap_count")
        .agg(F.min(other_key).alias(f"first_other_{key}"))
    )


def _sweep_overlaps(
    df: DataFrame, group_cols: Sequence[str], key: str, start: str, end: str
) -> DataFrame:
    """Return overlapping rows with their ``position`` in start order and their ``reach``.

    ``reach`` is the position of the last interval that starts before the row ends.
    """
    intervals_df = df.where(named(end) > named(start))
    # On ties, an end (0) sorts before a start (1), so adjacent intervals do not overlap.
    endpoints_df = intervals_df.select(
        *group_cols,
        key,
        posexplode(array(named(end), named(start))).alias("is_start", "moment"),
    )
    is_start = col("is_start")
    return (
        Timeline.of(
            endpoints_df,
            group_cols,
            ["moment", "is_start", key],
            sample_from=intervals_df,
        )
        .through(started=running_sum(is_start), ended=running_sum(1 - is_start))
        .rows.groupBy(*group_cols, key)
        .agg(
            F.min("started").alias("position"),
            F.max("started").alias("reach"),
            (F.max("started") - F.min("ended") - 1).alias("overlap_count"),
        )
        .where(col("overlap_count") > 0)
    )


def _blocks() -> Column:
    """Return a span's own block at one level and the two it may cover, which are null if unused."""

    def block_index(position: Column) -> Column:
        return call_function("shiftright", position, col("level"))

    def make_entry(block: Column, covers: bool) -> Column:
        return struct(block.alias("block"), lit(covers).alias("covers"))

    start_block = block_index(col("position"))
    stop_block = block_index(col("reach") + 1)
    first, last = start_block + 1, stop_block - 1
    # Aligned pairs of blocks between first and last are handled at the next level.
    return array(
        make_entry(start_block, False),
        make_entry(when((first <= last) & (first % 2 == 1), first), True),
        make_entry(when((first <= last) & (last % 2 == 0), last), True),
    )
