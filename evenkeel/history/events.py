"""Derive the state of attempts and runs from run events.

Events may be lost, late or duplicated. They are ordered by ``event_time``, then ``event_id``, and
most queries here need only the first or last event of a kind. Min and max are unaffected by
duplicates and are partially aggregated before the shuffle, so those queries skip deduplication.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    lit,
    max_by,
    sort_array,
    struct,
    try_divide,
    try_element_at,
    when,
)

from evenkeel.functions.columns import coalesce_zero, ratio_or_zero, sum_or_zero
from evenkeel.functions.times import seconds_between
from evenkeel.history.terms import (
    COMPLETED,
    FAILED,
    IN_PROGRESS,
    PROGRESS,
    RUN_FINISH,
    RUN_START,
    TABLE_FINISH,
    TABLE_START,
    has_event_kind,
)
from evenkeel.operators.timeline import Timeline, running_max, running_sum

EVENT_ORDER = ["event_time", "event_id"]

_MIB = 1024 * 1024


def first_event(kind: str, *fields: str) -> Column:
    """Aggregate to the time, id and ``fields`` of the first event of a kind, or null if none."""
    return F.min(when(has_event_kind(kind), struct(*EVENT_ORDER, *fields)))


def last_event(kind: str, *fields: str) -> Column:
    """Aggregate to the time, id and ``fields`` of the last event of a kind, or null if none."""
    return F.max(when(has_event_kind(kind), struct(*EVENT_ORDER, *fields)))


def outcome_columns(finish: Column) -> dict[str, Column]:
    """Derive ledger columns from an attempt's last finish event; a null event means in progress."""
    rows = when(finish["status"] == COMPLETED, finish["rows_processed"]).otherwise(0)
    return {
        "completed_at": finish["event_time"],
        "rows_migrated": when(finish.isNotNull(), rows),
        "status": _status(finish),
        "error_message": finish["error_message"],
    }


def progress_history(events: DataFrame) -> DataFrame:
    """Return each started attempt with its ``progress_counts`` in chronological order."""
    counts = collect_set(
        when(has_event_kind(PROGRESS), struct(*EVENT_ORDER, "rows_processed"))
    )
    attempts = events.groupBy("attempt_id").agg(
        first_event(TABLE_START, "table_name", "total_rows").alias("start"),
        sort_array(counts)["rows_processed"].alias("progress_counts"),
        _status(last_event(TABLE_FINISH, "status")).alias("status"),
    )
    latest_count = coalesce_zero(try_element_at("progress_counts", lit(-1)))
    return attempts.where(col("start").isNotNull()).select(
        "attempt_id",
        "start.table_name",
        "start.total_rows",
        "progress_counts",
        latest_count.alias("rows_processed"),
        ratio_or_zero(100.0 * latest_count, col("start.total_rows")).alias(
            "percent_done"
        ),
        "status",
    )


def current_attempts(events: DataFrame, *latest_fields: str) -> DataFrame:
    """Aggregate events into a ledger with one row per started attempt.

    Each of ``latest_fields`` is taken from the attempt's last start or finish event.
    """
    start_fields = ("run_id", "source_db", "table_name", "migration_type")
    start, finish = col("start"), col("finish")
    return (
        events.where(
            has_event_kind(TABLE_START, TABLE_FINISH) & col("attempt_id").isNotNull()
        )
        .groupBy("attempt_id")
        .agg(
            first_event(TABLE_START, *start_fields).alias("start"),
            last_event(TABLE_FINISH, "status", "rows_processed", "error_message").alias(
                "finish"
            ),
            *(max_by(name, struct(*EVENT_ORDER)).alias(name) for name in latest_fields),
        )
        .where(start.isNotNull())
        .select(
            "attempt_id",
            *(start[name].alias(name) for name in start_fields),
            start["event_time"].alias("started_at"),
            *(value.alias(name) for name, value in outcome_columns(finish).items()),
            *latest_fields,
        )
    )


def table_throughput(events: DataFrame) -> DataFrame:
    """Return each attempt's duration, throughput, progress and ETA. Values are not clamped."""
    start, finish = col("start"), col("finish")
    total_rows = coalesce_zero(start["total_rows"])
    processed = coalesce_zero("progress.rows_processed")
    duration = col("duration_s")
    rate = ratio_or_zero(processed, duration)
    eta = when(
        (total_rows > 0) & (processed > 0) & (rate > 0),
        try_divide(total_rows - processed, rate),
    )
    return (
        events.where(col("attempt_id").isNotNull())
        .groupBy("run_id", "attempt_id")
        .agg(
            first_event(TABLE_START, "table_name", "total_rows").alias("start"),
            last_event(PROGRESS, "rows_processed").alias("progress"),
            last_event(TABLE_FINISH, "status").alias("finish"),
        )
        .where(start.isNotNull())
        .withColumn("duration_s", _duration(start, finish, events))
        .select(
            "run_id",
            "attempt_id",
            start["table_name"].alias("table_name"),
            _status(finish).alias("status"),
            total_rows.alias("total_rows"),
            processed.alias("rows_processed"),
            duration,
            rate.alias("rows_per_s"),
            ratio_or_zero(100.0 * processed, total_rows).alias("percent_done"),
            eta.alias("eta_s"),
        )
    )


def run_throughput(events: DataFrame) -> DataFrame:
    """Return each run's progress, throughput, success rate and ETA."""
    is_attempt = col("attempt_id").isNotNull()
    attempts = events.groupBy("run_id", "attempt_id").agg(
        first_event(RUN_START, "total_tables").alias("start"),
        last_event(RUN_FINISH, "status").alias("finish"),
        when(is_attempt, last_event(TABLE_FINISH, "status")["status"]).alias("outcome"),
        when(
            is_attempt, last_event(PROGRESS, "rows_processed", "bytes_processed")
        ).alias("last"),
    )
    runs = attempts.groupBy("run_id").agg(
        F.min("start").alias("start"),
        F.max("finish").alias("finish"),
        count_if(col("outcome") == COMPLETED).alias("tables_completed"),
        count_if(col("outcome") == FAILED).alias("tables_failed"),
        sum_or_zero("last.rows_processed").alias("rows_processed"),
        sum_or_zero("last.bytes_processed").alias("bytes_processed"),
    )
    start = col("start")
    finish = col("finish")
    duration = col("duration_s")
    total_tables = coalesce_zero(start["total_tables"])
    completed = col("tables_completed")
    finished = completed + col("tables_failed")
    eta = try_divide((total_tables - completed) * duration, completed)
    return (
        runs.where(start.isNotNull())
        .withColumn("duration_s", _duration(start, finish, events))
        .select(
            "run_id",
            _status(finish).alias("status"),
            total_tables.alias("total_tables"),
            "tables_completed",
            "tables_failed",
            "rows_processed",
            "duration_s",
            ratio_or_zero(col("rows_processed"), duration).alias("rows_per_s"),
            ratio_or_zero(col("bytes_processed") / _MIB, duration).alias("mib_per_s"),
            ratio_or_zero(100.0 * completed, total_tables).alias("percent_done"),
            ratio_or_zero(100.0 * completed, finished).alias("success_rate"),
            when((total_tables > 0) & (completed > 0) & (duration > 0), eta).alias(
                "eta_s"
            ),
        )
    )


def progress_deltas(events: DataFrame) -> DataFrame:
    """Convert each attempt's cumulative counters to deltas, with running totals per run."""
    progress_events = events.where(
        has_event_kind(PROGRESS) & col("attempt_id").isNotNull()
    ).select(
        "run_id",
        "attempt_id",
        *EVENT_ORDER,
        coalesce_zero("rows_processed").alias("rows"),
        coalesce_zero("bytes_processed").alias("bytes"),
    )

    def build_timeline(df: DataFrame, keys: Sequence[str]) -> Timeline:
        return Timeline.of(df, keys, EVENT_ORDER, sample_from=progress_events)

    units = ("rows", "bytes")
    deltas = (
        build_timeline(progress_events.distinct(), ["run_id", "attempt_id"])
        .before(previous=running_max(struct(*EVENT_ORDER, *units)))
        .rows.withColumns(
            {f"{u}_delta": col(u) - coalesce_zero(f"previous.{u}") for u in units}
        )
    )
    running_totals = {
        f"run_{unit}": running_sum(col(f"{unit}_delta")) for unit in units
    }
    return (
        build_timeline(deltas, ["run_id"])
        .through(**running_totals)
        .rows.select(
            "event_id",
            "run_id",
            "attempt_id",
            "rows_delta",
            "bytes_delta",
            *running_totals,
        )
    )


def _status(finish: Column) -> Column:
    return when(finish.isNull(), IN_PROGRESS).otherwise(finish["status"])


def _duration(start: Column, finish: Column, events: DataFrame) -> Column:
    """Return the seconds from start to finish, or to the latest event overall if unfinished."""
    as_of = events.agg(F.max("event_time")).scalar()
    return seconds_between(start["event_time"], coalesce(finish["event_time"], as_of))
