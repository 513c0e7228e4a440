"""Detect patterns in attempt history: runs, crashes, failure streaks and duplicate loads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, greatest, lit, struct, when

from evenkeel.catalog.snapshot import TABLE_KEY
from evenkeel.functions.columns import first_matching_label
from evenkeel.functions.times import seconds
from evenkeel.history.summaries import outcome_totals
from evenkeel.history.terms import (
    COMPLETED,
    CONTENT_SYNC,
    FAILED,
    IN_PROGRESS,
    has_status,
)
from evenkeel.operators.intervals import overlaps
from evenkeel.operators.timeline import Timeline, running_max, least, with_median

START_ORDER = ["started_at", "id"]


def sessionize_runs(ledger: DataFrame, max_gap_s: int = 600) -> DataFrame:
    """Sessionize attempts into runs by database and mode, for a ledger that records no run id.

    A run begins when an attempt starts more than ``max_gap_s`` after all earlier ones have ended.
    """
    keys = ["source_db", "migration_type"]
    attempts = ledger.select(
        *keys,
        *START_ORDER,
        "status",
        "rows_migrated",
        greatest("started_at", "completed_at").alias("ended_at"),
    )
    busy_until = col("busy_until")
    is_new_run = busy_until.isNull() | (
        col("started_at") > busy_until + seconds(max_gap_s)
    )
    return (
        Timeline.of(attempts, keys, START_ORDER)
        .before(busy_until=running_max(col("ended_at")))
        .through(opener=running_max(when(is_new_run, struct(*START_ORDER))))
        .rows.groupBy(
            col("opener.id").alias("first_id"),
            *keys,
            col("opener.started_at").alias("started_at"),
        )
        .agg(F.max("ended_at").alias("ended_at"), *outcome_totals())
    )


def abandoned_attempts(ledger: DataFrame) -> DataFrame:
    """Label in-progress attempts as ``recovered`` (by a later success), ``retried`` or ``open``."""
    attempts = ledger.select(*TABLE_KEY, *START_ORDER, "status")
    # A marker row sorts after all attempts with the same start time, so only attempts that start
    # strictly later follow it.
    marker_flags = when(has_status(IN_PROGRESS), lit([False, True])).otherwise(
        lit([False])
    )
    with_markers = attempts.withColumn("is_marker", explode(marker_flags))

    def sort_key_if(condition: Column) -> Column:
        return when(condition, struct(*START_ORDER))

    states = {
        "recovered": col("success").isNotNull(),
        "retried": col("next").isNotNull(),
    }
    return (
        Timeline.of(
            with_markers,
            TABLE_KEY,
            ["started_at", "is_marker", "id"],
            sample_from=attempts,
        )
        .after(
            next=least(sort_key_if(~col("is_marker"))),
            success=least(sort_key_if(has_status(COMPLETED))),
        )
        .rows.where("is_marker")
        .select(
            "id",
            *TABLE_KEY,
            "started_at",
            col("next.id").alias("next_id"),
            col("success.id").alias("recovered_id"),
            first_matching_label(states, "open").alias("state"),
        )
    )


def failure_streaks(ledger: DataFrame) -> DataFrame:
    """Return each streak of consecutive failures per table, with its recovery time if any."""
    finished = ledger.where(has_status(COMPLETED, FAILED)).select(
        *TABLE_KEY, *START_ORDER, "status", "completed_at", "error_message"
    )
    success = when(has_status(COMPLETED), struct(*START_ORDER, "completed_at"))
    return (
        Timeline.of(finished, TABLE_KEY, START_ORDER)
        .after(recovery=least(success))
        .rows.where(has_status(FAILED))
        .groupBy(*TABLE_KEY, "recovery")
        .agg(
            count("*").alias("failures"),
            F.min(struct(*START_ORDER)).alias("first"),
            F.max(struct(*START_ORDER, "error_message")).alias("last"),
        )
        .select(
            col("first.id").alias("first_id"),
            *TABLE_KEY,
            "failures",
            col("first.started_at").alias("first_failed_at"),
            col("last.started_at").alias("last_failed_at"),
            col("last.error_message").alias("last_error"),
            col("recovery.completed_at").alias("recovered_at"),
        )
    )


def overlapping_attempts(ledger: DataFrame) -> DataFrame:
    """Find attempts that wrote to one target table concurrently and may have duplicated rows."""
    target_key = [*TABLE_KEY, "target_schema"]
    overlapping = overlaps(
        ledger, target_key, key="id", start="started_at", end="completed_at"
    )
    return overlapping.select("id", *TABLE_KEY, "overlap_count", "first_other_id")


def volume_outliers(
    ledger: DataFrame, min_syncs: int = 5, mad_threshold: float = 10.0
) -> DataFrame:
    """Find syncs that appended far more rows than the median for their table.

    Distance is measured in units of the median absolute deviation (MAD), which is robust to the
    outliers themselves. The MAD is floored at 1.
    """
    rows = col("rows_migrated")
    median = col("median_rows")
    syncs = ledger.where(
        (col("migration_type") == CONTENT_SYNC)
        & has_status(COMPLETED)
        & rows.isNotNull()
    ).select("id", *TABLE_KEY, rows)
    syncs_with_median = with_median(
        syncs, TABLE_KEY, "rows_migrated", "median_rows", unique="id"
    )
    distances = syncs_with_median.withColumn("distance", F.abs(rows - median))
    return (
        with_median(
            distances,
            TABLE_KEY,
            "distance",
            "deviation",
            unique="id",
            sample_from=syncs,
        )
        .where(col("group_rows") >= min_syncs)
        .where(rows - median > mad_threshold * greatest("deviation", lit(1)))
        .select(*syncs.columns, "median_rows", "deviation")
    )
