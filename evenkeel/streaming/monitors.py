"""Maintain ledgers, totals and alerts from a stream of run events.

Each job is a stateful aggregation in update mode. Spark's state store holds the aggregate for
every attempt or hour, and each batch emits the full new state of the keys it updated. Upserting
that state is idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count_if, lit, when

from evenkeel.functions.columns import first_matching_label, sum_or_zero
from evenkeel.functions.times import hour_start, seconds
from evenkeel.history.events import first_event, last_event, outcome_columns
from evenkeel.history.terms import (
    COMPLETED,
    FAILED,
    PROGRESS,
    RUN_FINISH,
    TABLE_FINISH,
    TABLE_START,
    has_status,
    has_event_kind,
)
from evenkeel.operators.merge import apply_upserts
from evenkeel.sources.parquet_store import (
    ParquetStore,
    StreamBatch,
    build_striped_partition_expr,
)
from evenkeel.streaming.schedule import StreamRunner
from evenkeel.streaming.sinks import merge_batch, upsert_batch
from evenkeel.workspace import ScratchSpace

ATTEMPTS_SUFFIX = "_attempts"

# Flags ledger rows inserted by the stream, which an earlier start event may still correct.
FROM_EVENTS_COLUMN = "from_events"

_RUNS_PER_STRIPE = 10_000


def track_runs(
    events: DataFrame, store: ParquetStore, table: str, schedule: StreamRunner
) -> None:
    """Publish live totals per run: row counts and active, completed and failed table counts."""
    key_cols = ["run_id", "attempt_id"]
    attempts_df = events.groupBy(*key_cols).agg(
        first_event(TABLE_START, "total_rows")["total_rows"].alias("total_rows"),
        last_event(PROGRESS, "rows_processed")["rows_processed"].alias(
            "rows_processed"
        ),
        last_event(TABLE_FINISH, "status").alias("finish"),
        bool_or(has_event_kind(RUN_FINISH)).alias("ends_run"),
    )
    # The tables share a partitioning, so each attempts partition maps to one totals partition.
    partition_expr = build_striped_partition_expr("run_id", _RUNS_PER_STRIPE)
    attempts_table = table + ATTEMPTS_SUFFIX
    store.create_if_absent(
        attempts_table, attempts_df.schema, partition_by=partition_expr
    )
    store.create_if_absent(
        table, _aggregate_run_totals(attempts_df).schema, partition_by=partition_expr
    )

    def process_batch(batch_df: DataFrame, _: StreamBatch) -> None:
        if affected_partitions := upsert_batch(
            store, attempts_table, batch_df, key_cols
        ):
            totals_df = _aggregate_run_totals(
                store.read(attempts_table, affected_partitions)
            )
            store.replace_partitions(table, totals_df, affected_partitions)

    schedule.run(attempts_df, process_batch, "update")


def track_hours(
    events: DataFrame, store: ParquetStore, table: str, schedule: StreamRunner
) -> None:
    """Count started, completed and failed attempts and rows copied per hour and migration type."""
    key_cols = ["hour_start", "migration_type"]
    is_completed = has_event_kind(TABLE_FINISH) & has_status(COMPLETED)
    totals_df = (
        events.where(has_event_kind(TABLE_START, TABLE_FINISH))
        .dropDuplicates(["event_id"])
        .withColumn("hour_start", hour_start(col("event_time")))
        .groupBy(*key_cols)
        .agg(
            count_if(has_event_kind(TABLE_START)).alias("started"),
            count_if(is_completed).alias("completed"),
            count_if(has_event_kind(TABLE_FINISH) & has_status(FAILED)).alias("failed"),
            sum_or_zero("rows_processed", is_completed).alias("rows_copied"),
        )
    )
    store.create_if_absent(
        table, totals_df.schema, partition_by="trunc(date(hour_start), 'month')"
    )
    schedule.run(
        totals_df,
        lambda batch_df, _: upsert_batch(store, table, batch_df, key_cols),
        "update",
    )


def track_stalls(
    events: DataFrame,
    store: ParquetStore,
    table: str,
    schedule: StreamRunner,
    deadline_s: int = 600,
) -> None:
    """Maintain an alert for each attempt that is ``slow`` or still ``unfinished`` at its deadline.

    The latest event time serves as the current time. An attempt can become overdue without
    emitting an event, so attempts still within their deadline are kept on a watch list and
    re-evaluated in every batch. An alert is retracted if a late-arriving event shows that the
    attempt finished on time. Only partitions with changed alerts are rewritten.
    """
    start_event = first_event(TABLE_START, "run_id", "table_name")
    attempts_df = events.groupBy("attempt_id").agg(
        start_event["run_id"].alias("run_id"),
        start_event["table_name"].alias("table_name"),
        when(col("attempt_id").isNotNull(), start_event["event_time"]).alias(
            "started_at"
        ),
        first_event(TABLE_FINISH)["event_time"].alias("finished_at"),
        F.max("event_time").alias("last_heard"),
    )
    watch_list_table = table + ATTEMPTS_SUFFIX
    deadline = col("started_at") + seconds(deadline_s)
    is_slow = col("finished_at") > deadline
    is_open = col("finished_at").isNull() & deadline.isNotNull()

    def add_alert_state(df: DataFrame) -> DataFrame:
        alert_state = first_matching_label(
            {"slow": is_slow, "unfinished": is_open & (col("now") > deadline)}
        )
        with_now_df = df.withColumn("now", df.agg(F.max("last_heard")).scalar())
        return with_now_df.withColumn("state", alert_state)

    def process_batch(batch_df: DataFrame, _: StreamBatch) -> None:
        with ScratchSpace(store.spark, "stalls") as scratch:
            evaluated_df = scratch.store(
                add_alert_state(
                    apply_upserts(
                        store.read(watch_list_table), batch_df, ["attempt_id"]
                    )
                )
            )
            _update_alerts(store, table, evaluated_df.drop("last_heard", "now"))
            has_latest_event = col("last_heard") == col("now")
            watch_list_df = evaluated_df.where(
                (is_open & col("state").isNull()) | has_latest_event
            )
            store.replace(watch_list_table, watch_list_df.drop("now", "state"))

    alerts_df = attempts_df.drop("last_heard").withColumn("state", lit(""))
    store.create_if_absent(watch_list_table, attempts_df.schema)
    store.create_if_absent(
        table, alerts_df.schema, partition_by=build_striped_partition_expr("attempt_id")
    )
    schedule.run(attempts_df, process_batch, "update")


def track_ledger(
    events: DataFrame, store: ParquetStore, table: str, schedule: StreamRunner
) -> None:
    """Insert started attempts into a ledger created by ``write_ledger``, and update finished ones.

    A finish event that arrives before its start event is buffered in the streaming state.
    """
    attempts_df = (
        events.where(
            has_event_kind(TABLE_START, TABLE_FINISH) & col("attempt_id").isNotNull()
        )
        .groupBy(col("attempt_id").alias("id"))
        .agg(
            first_event(TABLE_START, "table_name", "source_db", "migration_type").alias(
                "_start"
            ),
            last_event(TABLE_FINISH, "status", "rows_processed", "error_message").alias(
                "_finish"
            ),
        )
    )

    def process_batch(batch_df: DataFrame, _: StreamBatch) -> None:
        merge_batch(
            store,
            table,
            batch_df,
            lambda ledger_df: _merge_attempts(ledger_df, batch_df),
        )

    schedule.run(attempts_df, process_batch, "update")


def write_ledger(ledger_df: DataFrame, store: ParquetStore, table: str) -> None:
    """Write a ledger for ``track_ledger``, partitioned so that recent IDs share few partitions."""
    store.replace(
        table,
        ledger_df.withColumn(FROM_EVENTS_COLUMN, lit(False)),
        partition_by=build_striped_partition_expr("id"),
    )


def _update_alerts(store: ParquetStore, table: str, evaluated_df: DataFrame) -> None:
    """Upsert alerts for the attempts in ``evaluated_df``, deleting those whose state is null."""
    key_cols = ["attempt_id"]
    is_alert = col("state").isNotNull()
    candidates_df = store.read(table, store.partitions_of(table, evaluated_df))
    existing_df = candidates_df.join(evaluated_df, key_cols, "left_semi")
    expected_df = evaluated_df.where(is_alert)
    changed_df = (
        existing_df.unionByName(expected_df)
        .groupBy(expected_df.columns)
        .count()
        .where(col("count") == 1)
    )
    if affected_partitions := store.partitions_of(table, changed_df):
        updates_df = evaluated_df.where(
            store.partition_label(table).isin(affected_partitions)
        )
        merged_df = apply_upserts(
            store.read(table, affected_partitions), updates_df, key_cols
        ).where(is_alert)
        store.replace_partitions(table, merged_df, affected_partitions)


def _aggregate_run_totals(attempts_df: DataFrame) -> DataFrame:
    is_attempt = col("attempt_id").isNotNull()
    finish_event = col("finish")
    return attempts_df.groupBy("run_id").agg(
        count_if(is_attempt & finish_event.isNull()).alias("tables_active"),
        count_if(is_attempt & (finish_event["status"] == COMPLETED)).alias(
            "tables_completed"
        ),
        count_if(is_attempt & (finish_event["status"] == FAILED)).alias(
            "tables_failed"
        ),
        sum_or_zero("total_rows", is_attempt).alias("total_rows"),
        sum_or_zero("rows_processed", is_attempt).alias("rows_processed"),
        bool_or("ends_run").alias("finished"),
    )


def _merge_attempts(stored: DataFrame, updates_df: DataFrame) -> DataFrame:
    start_event = col("_start")
    finish_event = col("_finish")
    should_apply_start = start_event.isNotNull() & coalesce(
        FROM_EVENTS_COLUMN, lit(True)
    )
    start_values = {
        name: start_event[name]
        for name in ("table_name", "source_db", "migration_type")
    }
    start_values |= {
        "started_at": start_event["event_time"],
        FROM_EVENTS_COLUMN: lit(True),
    }
    update_exprs = {
        name: when(should_apply_start, value).otherwise(col(name))
        for name, value in start_values.items()
    }
    update_exprs |= {
        name: when(should_apply_start | finish_event.isNotNull(), value).otherwise(
            col(name)
        )
        for name, value in outcome_columns(finish_event).items()
    }
    merged_df = stored.join(updates_df, "id", "full").withColumns(update_exprs)
    return merged_df.where(col(FROM_EVENTS_COLUMN).isNotNull()).select(*stored.columns)
