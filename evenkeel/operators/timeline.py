"""Running aggregates over ordered groups of any size.

A window function sorts each group in a single task, which fails when one database or run holds a
third of the history. This module range-partitions hot groups into consecutive slices instead. Each
slice gets its own window, and the aggregate of the preceding slices (one row per slice) is joined
back and merged in. Without hot groups, a plain window is used.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    greatest,
    lit,
    spark_partition_id,
    xxhash64,
)

from evenkeel.functions.columns import all_of, named, coalesce_zero
from evenkeel.operators.skew import detect_hot_keys, lookup
from evenkeel.settings import get_shuffle_partitions
from evenkeel.workspace import materialize

_SLICE = "_slice"
_UNSLICED = -1


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` with a ``merge`` function for partial results; both skip nulls."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.sum, lambda a, b: coalesce(a + b, a, b))


def running_max(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.max, greatest)


def least(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.min, F.least)


@dataclass(frozen=True)
class Timeline:
    """Rows grouped by ``keys`` and sorted by ``order``, to which running aggregates are added.

    To emulate ``lag``, pass ``before`` the ``running_max`` of a struct that starts with the order
    columns. To emulate ``lead``, pass ``after`` the ``least`` of the same struct.
    """

    frame: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    sliced: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        *,
        sample_from: DataFrame | None = None,
    ) -> Timeline:
        """Build a timeline. Pass ``sample_from`` if it is cheaper to sample for hot keys."""
        key_columns = [named(key) for key in keys]
        hot_keys = detect_hot_keys(
            df if sample_from is None else sample_from, key_columns
        )
        if hot_keys:
            df = _slice_hot_keys(
                df, xxhash64(*key_columns).isin(hot_keys), [*keys, *order_by]
            )
        return cls(df, tuple(keys), tuple(order_by), bool(hot_keys))

    @property
    def rows(self) -> DataFrame:
        return self.frame.drop(_SLICE)

    def before(self, **aggs: RunningAggregate) -> Timeline:
        """Add aggregates over the group's preceding rows; they are null in its first row."""
        return self._scan(aggs, asc, last=-1)

    def through(self, **aggs: RunningAggregate) -> Timeline:
        """Add aggregates over the group's rows up to and including the current one."""
        return self._scan(aggs, asc, last=Window.currentRow)

    def after(self, **aggs: RunningAggregate) -> Timeline:
        """Add aggregates over the group's following rows; they are null in its last row."""
        return self._scan(aggs, desc, last=-1)

    def _scan(
        self,
        aggs: dict[str, RunningAggregate],
        direction: Callable[[Column], Column],
        last: int,
    ) -> Timeline:
        partition_cols = [*self.keys, _SLICE] if self.sliced else self.keys
        window = (
            Window.partitionBy(*map(named, partition_cols))
            .orderBy(*(direction(named(name)) for name in self.order))
            .rowsBetween(Window.unboundedPreceding, last)
        )
        windowed_df = self.frame.withColumns(
            {name: agg.aggregate(agg.value).over(window) for name, agg in aggs.items()}
        )
        if self.sliced:
            windowed_df = self._carry_in(windowed_df, aggs, direction)
        return replace(self, frame=windowed_df)

    def _carry_in(
        self,
        windowed_df: DataFrame,
        aggs: dict[str, RunningAggregate],
        direction: Callable[[Column], Column],
    ) -> DataFrame:
        group_cols = [*self.keys, _SLICE]
        slice_totals_df = (
            self.frame.where(col(_SLICE) != _UNSLICED)
            .groupBy(*map(named, group_cols))
            .agg(*(agg.aggregate(agg.value).alias(name) for name, agg in aggs.items()))
        )
        preceding_slices = (
            Window.partitionBy(*map(named, self.keys))
            .orderBy(direction(col(_SLICE)))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carry_df = slice_totals_df.select(
            *(named(name).alias(f"_carry_{name}") for name in group_cols),
            *(
                agg.aggregate(col(name)).over(preceding_slices).alias(f"_carry_{name}")
                for name, agg in aggs.items()
            ),
        )
        same_slice = all_of(
            named(name).eqNullSafe(named(f"_carry_{name}")) for name in group_cols
        )
        # Safe to broadcast: slices are ranges, so the row count is at most slices plus hot groups.
        joined_df = windowed_df.join(broadcast(carry_df), same_slice, "left")
        merged_cols = {
            name: agg.merge(col(name), col(f"_carry_{name}"))
            for name, agg in aggs.items()
        }
        return joined_df.withColumns(merged_cols).drop(*carry_df.columns)


def with_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    *,
    unique: str,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Add ``output_col``, the exact median of the non-null ``value_col`` in each row's group.

    Also adds the group size as ``group_rows``. Spark's median holds a group's values in memory, so
    with hot groups the middle rows are found by rank instead, with ``unique`` as the tiebreaker.
    """
    timeline = Timeline.of(df, keys, [value_col, unique], sample_from=sample_from)
    if not timeline.sliced:
        window = Window.partitionBy(*keys)
        median = F.median(named(value_col)).over(window)
        group_size = count("*").over(window)
        return df.withColumns({output_col: median, "group_rows": group_size})
    ranked_df = (
        timeline.before(_below=running_sum(lit(1)))
        .after(_above=running_sum(lit(1)))
        .rows
    )
    rows_below = coalesce_zero("_below")
    rows_above = coalesce_zero("_above")
    medians_df = (
        ranked_df.where(F.abs(rows_below - rows_above) <= 1)
        .groupBy(*keys)
        .agg(
            avg(named(value_col)).alias(output_col),
            F.max(rows_below + 1 + rows_above).alias("group_rows"),
        )
    )
    return lookup(
        df.drop("group_rows"), medians_df, keys, null_safe=True, sample_from=sample_from
    )


def _slice_hot_keys(
    df: DataFrame, is_hot: Column, sort_columns: list[str]
) -> DataFrame:
    partitioned_df = df.where(is_hot).repartitionByRange(
        get_shuffle_partitions(df.sparkSession), *map(named, sort_columns)
    )
    # Range boundaries come from a sample, so materialize the slices before anything uses them.
    sliced_df = materialize(
        partitioned_df.withColumn(_SLICE, spark_partition_id()), "slices"
    )
    return df.where(~is_hot).withColumn(_SLICE, lit(_UNSLICED)).unionByName(sliced_df)
