"""Queries that replay a table through a streaming job in micro-batches and read the output."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from evenkeel.functions.columns import sum_or_zero
from evenkeel.functions.content import Content
from evenkeel.operators.digests import DIGEST_COLUMNS, with_digest
from evenkeel.plans import release
from evenkeel.queries import dataset
from evenkeel.queries.dataset import (
    STOCK_KEY,
    WITH_CONTENT_SQL,
    create_empty_target,
    create_working_target,
)
from evenkeel.queries.runs import LEDGER_STATE_SQL, build_event_dedup_sql
from evenkeel.sources.parquet_store import ParquetStore, build_striped_partition_expr
from evenkeel.streaming import monitors, replicas
from evenkeel.streaming.feeds import replay_table
from evenkeel.streaming.schedule import StreamRunner

_MONEY_TYPE = "decimal(38,2)"

_ORPHAN_ROUTES = {
    "missing_account": dataset.ACTIVITY_ACCOUNT,
    "missing_stock": dataset.ACTIVITY_STOCK,
}
_HELD_ACTIVITY_TABLE = "activity" + release.HOLDING_SUFFIX


def stream_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Sync activity to its keyless replica by content, and aggregate the new rows per account."""
    target = create_working_target(spark, folder, "activity")
    spec = dataset.ACTIVITY
    start_version = target.version("activity")
    stream_df, runner = _replay_dataset_table(spark, folder, "src_activity")
    replicas.sync_by_content(
        stream_df, target, "activity", spec, runner, time_column="occurred_at"
    )
    appended_df = target.appended_since("activity", start_version)
    content = Content.of(appended_df.schema, json_columns=spec.json_columns)
    digest_counts_df = (
        with_digest(appended_df, content)
        .groupBy("account_id", "amount", *DIGEST_COLUMNS)
        .count()
    )
    return digest_counts_df.groupBy("account_id").agg(
        count("*").alias("new_contents"),
        sum_or_zero(col("amount").cast(_MONEY_TYPE)).alias("new_amount"),
        F.sum("count").alias("rows_appended"),
    )


# The number of duplicates appended depends on batch boundaries, so this gives the upper bound.
STREAM_SYNC_BOUNDS_SQL = f"""{WITH_CONTENT_SQL}
SELECT account_id, count(*) AS new_contents, coalesce(sum(amount), 0) AS new_amount,
    sum(copies)::BIGINT AS most_rows
FROM (SELECT account_id, amount, content, count(*) AS copies FROM new_activity GROUP BY ALL)
GROUP BY account_id
"""


def stream_key_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Stream accounts into their replica by key, and return the appended rows."""
    target = create_working_target(spark, folder, "accounts")
    start_version = target.version("accounts")
    stream_df, runner = _replay_dataset_table(spark, folder, "src_accounts")
    replicas.sync_by_key(stream_df, target, "accounts", dataset.ACCOUNTS, runner)
    return target.appended_since("accounts", start_version)


STREAM_KEY_DELTA_SQL = "SELECT * FROM src_accounts ANTI JOIN dst_accounts USING (id)"


def stream_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert an out-of-order stream of stock records, and return the latest record per key."""
    target = create_empty_target(spark)
    stream_df, runner = _replay_dataset_table(spark, folder, "src_stock")
    replicas.upsert_latest_records(
        stream_df,
        target,
        "stock",
        runner,
        key=STOCK_KEY,
        order=(
            "updated_at",
            "on_hand",
            "unit_cost",
            "counted_on",
            "title",
            "stock_state",
        ),
        partition_by=build_striped_partition_expr("item_no"),
    )
    return target.read("stock")


STREAM_UPSERT_SQL = """
SELECT * FROM src_stock WHERE item_no IS NOT NULL AND depot_code IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY item_no, depot_code
    ORDER BY updated_at DESC NULLS LAST, on_hand DESC NULLS LAST, unit_cost DESC NULLS LAST,
        counted_on DESC NULLS LAST, title DESC NULLS LAST, stock_state DESC NULLS LAST
) = 1
"""


def stream_hold_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Stream activity into the target, quarantine orphan rows, and aggregate by day and route."""
    target = _build_target_with_routed_activity(spark, folder)
    loaded_df = target.read("activity").withColumn("route", lit("loaded"))
    return (
        loaded_df.unionByName(target.read(_HELD_ACTIVITY_TABLE))
        .groupBy(col("occurred_at").cast("date").alias("occurred_on"), "route")
        .agg(
            count("*").alias("routed_rows"),
            sum_or_zero(col("amount").cast(_MONEY_TYPE)).alias("amount"),
        )
    )


STREAM_HOLD_ORPHANS_SQL = """
SELECT occurred_at::DATE AS occurred_on,
    CASE WHEN account_id IS NOT NULL AND p.id IS NULL THEN 'missing_account'
        WHEN item_no IS NOT NULL AND depot_code IS NOT NULL AND title IS NULL THEN 'missing_stock'
        ELSE 'loaded' END AS route,
    count(*) AS routed_rows, coalesce(sum(amount), 0) AS amount
FROM src_activity LEFT JOIN dst_stock USING (item_no, depot_code)
LEFT JOIN dst_accounts p ON p.id = account_id
GROUP BY 1, 2
"""


def release_held_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill missing parents, release quarantined activity, and return each row's final route."""
    source = dataset.open_source_database(spark, folder)
    target = _build_target_with_routed_activity(spark, folder)
    quarantined_df = target.read(_HELD_ACTIVITY_TABLE)
    start_version = target.version("activity")
    for foreign_key in _ORPHAN_ROUTES.values():
        release.copy_missing_parents(source, target, foreign_key.parent)
    release.release_held_rows(target, "activity", _ORPHAN_ROUTES)
    loaded_df = target.appended_since("activity", start_version).withColumn(
        "route", lit("loaded")
    )
    final_routes_df = loaded_df.unionByName(target.read(_HELD_ACTIVITY_TABLE))
    initial_routes_df = quarantined_df.select("id", col("route").alias("held_for"))
    return final_routes_df.join(initial_routes_df, "id").select(
        *quarantined_df.columns[:-1], "held_for", "route"
    )


RELEASE_HELD_ROWS_SQL = f"""
WITH found AS (
    SELECT *, account_id IS NULL OR account_id IN (SELECT id FROM dst_accounts) AS had_account,
        account_id IN (SELECT id FROM src_accounts) AS gains_account,
        item_no IS NULL OR depot_code IS NULL OR EXISTS (
            FROM dst_stock p WHERE p.item_no = a.item_no AND p.depot_code = a.depot_code
        ) AS had_stock,
        EXISTS (
            FROM ({dataset.JUDGED_STOCK_SQL}) p
            WHERE p.item_no = a.item_no AND p.depot_code = a.depot_code AND NOT invalid
        ) AS gains_stock
    FROM src_activity a
)
SELECT * EXCLUDE (had_account, gains_account, had_stock, gains_stock),
    if(had_account, 'missing_stock', 'missing_account') AS held_for,
    CASE WHEN NOT (had_account OR gains_account) THEN 'missing_account'
        WHEN had_stock OR gains_stock THEN 'loaded' ELSE 'missing_stock' END AS route
FROM found WHERE NOT (had_account AND had_stock)
"""


def stream_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Return each run's progress totals after all events have been processed."""
    return _run_monitor(spark, folder, monitors.track_runs)


STREAM_PROGRESS_SQL = f"""
SELECT run_id, count(attempt_id) FILTER (f.event_id IS NULL) AS tables_active,
    count(*) FILTER (f.status = 'completed') AS tables_completed,
    count(*) FILTER (f.status = 'failed') AS tables_failed,
    coalesce(sum(s.total_rows), 0)::BIGINT AS total_rows,
    coalesce(sum(p.rows_processed), 0)::BIGINT AS rows_processed, bool_or(ends_run) AS finished
FROM (
    SELECT run_id, attempt_id, bool_or(event_kind = 'run_finish') AS ends_run
    FROM run_events GROUP BY ALL
)
LEFT JOIN {build_event_dedup_sql("table_start", "run_id, attempt_id", "ASC")} s USING (run_id, attempt_id)
LEFT JOIN {build_event_dedup_sql("progress", "run_id, attempt_id", "DESC")} p USING (run_id, attempt_id)
LEFT JOIN {build_event_dedup_sql("table_finish", "run_id, attempt_id", "DESC")} f USING (run_id, attempt_id)
GROUP BY run_id
"""


def stream_hourly_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Count started, completed and failed attempts and copied rows per hour, late data included."""
    return _run_monitor(spark, folder, monitors.track_hours)


STREAM_HOURLY_OUTCOMES_SQL = """
SELECT date_trunc('hour', event_time) AS hour_start, migration_type,
    count(*) FILTER (event_kind = 'table_start') AS started,
    count(*) FILTER (event_kind = 'table_finish' AND status = 'completed') AS completed,
    count(*) FILTER (event_kind = 'table_finish' AND status = 'failed') AS failed,
    coalesce(sum(rows_processed) FILTER (event_kind = 'table_finish' AND status = 'completed'), 0)
        ::BIGINT AS rows_copied
FROM (SELECT DISTINCT * FROM run_events) WHERE event_kind IN ('table_start', 'table_finish')
GROUP BY 1, 2
"""


def stream_stalled_attempts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the final alerts for attempts that did not finish within ten minutes."""
    return _run_monitor(spark, folder, monitors.track_stalls)


STREAM_STALLED_ATTEMPTS_SQL = f"""
SELECT attempt_id, s.run_id, s.table_name, s.event_time AS started_at, f.event_time AS finished_at,
    if(f.event_id IS NULL, 'unfinished', 'slow') AS state
FROM {build_event_dedup_sql("table_start", "attempt_id", "ASC")} s
LEFT JOIN {build_event_dedup_sql("table_finish", "attempt_id", "ASC")} f USING (attempt_id)
WHERE attempt_id IS NOT NULL AND coalesce(f.event_time, (SELECT max(event_time) FROM run_events))
    > s.event_time + INTERVAL 600 SECOND
"""


def stream_ledger_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the stream of later run events into the exported ledger, and return the result."""
    store = create_empty_target(spark)
    monitors.write_ledger(dataset.load(spark, folder, "sync_ledger"), store, "ledger")
    stream_df, runner = _replay_dataset_table(spark, folder, "run_events")
    monitors.track_ledger(stream_df, store, "ledger", runner)
    return store.read("ledger").select(
        "id",
        "table_name",
        "source_db",
        "migration_type",
        "started_at",
        "completed_at",
        "rows_migrated",
        "status",
        "error_message",
    )


STREAM_LEDGER_UPSERT_SQL = f"""
SELECT id, l.table_name, l.source_db, l.migration_type, started_at,
    coalesce(f.event_time, completed_at) AS completed_at,
    CASE WHEN f.event_id IS NULL THEN rows_migrated WHEN f.status = 'completed' THEN rows_processed
        ELSE 0 END AS rows_migrated,
    if(f.event_id IS NULL, l.status, f.status) AS status,
    if(f.event_id IS NULL, l.error_message, f.error_message) AS error_message
FROM sync_ledger l LEFT JOIN {build_event_dedup_sql("table_finish", "attempt_id", "DESC")} f
    ON f.attempt_id = id
UNION ALL SELECT attempt_id, table_name, source_db, migration_type, started_at, completed_at,
    rows_migrated, status, error_message
FROM ({LEDGER_STATE_SQL}) WHERE attempt_id NOT IN (SELECT id FROM sync_ledger)
"""


def _replay_dataset_table(
    spark: SparkSession, folder: str, table: str
) -> tuple[DataFrame, StreamRunner]:
    return replay_table(spark, dataset.table_path(folder, table))


def _build_target_with_routed_activity(
    spark: SparkSession, folder: str
) -> ParquetStore:
    target = create_working_target(spark, folder, "accounts", "stock")
    stream_df, runner = _replay_dataset_table(spark, folder, "src_activity")
    replicas.quarantine_orphans(stream_df, target, "activity", _ORPHAN_ROUTES, runner)
    return target


def _run_monitor(
    spark: SparkSession, folder: str, monitor_fn: Callable[..., None]
) -> DataFrame:
    store = create_empty_target(spark)
    stream_df, runner = _replay_dataset_table(spark, folder, "run_events")
    monitor_fn(stream_df, store, "monitor", runner)
    return store.read("monitor")
