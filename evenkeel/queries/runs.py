"""Ledger, throughput and recovery queries over the run events of all databases."""

from pyspark.sql import DataFrame, SparkSession

from evenkeel.catalog.snapshot import Catalog
from evenkeel.history import events
from evenkeel.plans import recovery
from evenkeel.queries.catalogs import WITH_CATALOG_SQL
from evenkeel.queries.dataset import load
from evenkeel.workspace import new_scratch_path


def build_event_dedup_sql(event_kind: str, partition_by: str, direction: str) -> str:
    """Build a subquery for the first (``ASC``) or last (``DESC``) event of a kind per partition."""
    return f"""(
        FROM run_events WHERE event_kind = '{event_kind}' QUALIFY row_number() OVER (
            PARTITION BY {partition_by} ORDER BY event_time {direction}, event_id {direction}) = 1
    )"""


_DURATION_SQL = """date_diff('microsecond', s.event_time,
    coalesce(f.event_time, (SELECT max(event_time) FROM run_events))) / 1e6"""


def ledger_state(spark: SparkSession, folder: str) -> DataFrame:
    """Build the current ledger from start and finish events and write it as a table."""
    return recovery.write_ledger(
        load(spark, folder, "run_events"), new_scratch_path(spark, "ledger")
    )


LEDGER_STATE_SQL = f"""
SELECT attempt_id, s.run_id, s.source_db, s.table_name, s.migration_type,
    s.event_time AS started_at, f.event_time AS completed_at,
    CASE WHEN f.status = 'completed' THEN f.rows_processed WHEN f.event_id IS NOT NULL THEN 0 END
        AS rows_migrated,
    if(f.event_id IS NULL, 'in_progress', f.status) AS status, f.error_message
FROM {build_event_dedup_sql("table_start", "attempt_id", "ASC")} s
LEFT JOIN {build_event_dedup_sql("table_finish", "attempt_id", "DESC")} f USING (attempt_id)
WHERE attempt_id IS NOT NULL
"""


def table_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Return the duration, throughput, progress and ETA of each table attempt."""
    return events.table_throughput(load(spark, folder, "run_events"))


TABLE_THROUGHPUT_SQL = f"""
SELECT *, if(duration_s > 0, rows_processed / duration_s, 0) AS rows_per_s,
    if(total_rows > 0, 100 * rows_processed / total_rows, 0) AS percent_done,
    if(total_rows > 0 AND rows_per_s > 0, (total_rows - rows_processed) / rows_per_s, NULL) AS eta_s
FROM (
    SELECT run_id, attempt_id, s.table_name,
        if(f.event_id IS NULL, 'in_progress', f.status) AS status,
        coalesce(s.total_rows, 0) AS total_rows, coalesce(p.rows_processed, 0) AS rows_processed,
        {_DURATION_SQL} AS duration_s
    FROM {build_event_dedup_sql("table_start", "run_id, attempt_id", "ASC")} s
    LEFT JOIN {build_event_dedup_sql("progress", "run_id, attempt_id", "DESC")} p USING (run_id, attempt_id)
    LEFT JOIN {build_event_dedup_sql("table_finish", "run_id, attempt_id", "DESC")} f
        USING (run_id, attempt_id)
    WHERE attempt_id IS NOT NULL
)
"""


def run_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Return the progress, throughput, success rate and ETA of each run."""
    return events.run_throughput(load(spark, folder, "run_events"))


RUN_THROUGHPUT_SQL = f"""
WITH totals AS (
    SELECT run_id,
        count(*) FILTER (event_kind = 'table_finish' AND status = 'completed') AS completed,
        count(*) FILTER (event_kind = 'table_finish' AND status = 'failed') AS failed,
        sum(rows_processed) FILTER (event_kind = 'progress') AS row_sum,
        sum(bytes_processed) FILTER (event_kind = 'progress') AS byte_sum
    FROM ({build_event_dedup_sql("progress", "run_id, attempt_id", "DESC")}
        UNION ALL {build_event_dedup_sql("table_finish", "run_id, attempt_id", "DESC")})
    WHERE attempt_id IS NOT NULL GROUP BY run_id
)
SELECT * EXCLUDE (mib), if(duration_s > 0, rows_processed / duration_s, 0) AS rows_per_s,
    if(duration_s > 0, mib / duration_s, 0) AS mib_per_s,
    if(total_tables > 0, 100 * tables_completed / total_tables, 0) AS percent_done,
    if(tables_completed > 0, 100 * tables_completed / (tables_completed + tables_failed), 0)
        AS success_rate,
    if(total_tables > 0 AND tables_completed > 0 AND duration_s > 0,
        (total_tables - tables_completed) * duration_s / tables_completed, NULL) AS eta_s
FROM (
    SELECT run_id, if(f.event_id IS NULL, 'in_progress', f.status) AS status,
        coalesce(s.total_tables, 0) AS total_tables, coalesce(completed, 0) AS tables_completed,
        coalesce(failed, 0) AS tables_failed, coalesce(row_sum, 0)::BIGINT AS rows_processed,
        {_DURATION_SQL} AS duration_s, coalesce(byte_sum, 0) / 1048576 AS mib
    FROM {build_event_dedup_sql("run_start", "run_id", "ASC")} s
    LEFT JOIN {build_event_dedup_sql("run_finish", "run_id", "DESC")} f USING (run_id)
    LEFT JOIN totals USING (run_id)
)
"""


def progress_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """Convert cumulative row and byte counters to deltas, with running totals per run."""
    return events.progress_deltas(load(spark, folder, "run_events"))


PROGRESS_DELTAS_SQL = """
SELECT * EXCLUDE (event_time), (sum(rows_delta) OVER so_far)::BIGINT AS run_rows,
    (sum(bytes_delta) OVER so_far)::BIGINT AS run_bytes
FROM (
    SELECT event_id, run_id, attempt_id, event_time,
        coalesce(rows_processed, 0) - coalesce(lag(rows_processed) OVER own, 0) AS rows_delta,
        coalesce(bytes_processed, 0) - coalesce(lag(bytes_processed) OVER own, 0) AS bytes_delta
    FROM (SELECT DISTINCT * FROM run_events)
    WHERE event_kind = 'progress' AND attempt_id IS NOT NULL
    WINDOW own AS (PARTITION BY run_id, attempt_id ORDER BY event_time, event_id)
)
WINDOW so_far AS (PARTITION BY run_id ORDER BY event_time, event_id)
"""


def rerun_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Write a rerun plan of the tables left incomplete by each database's latest all-table run."""
    catalog = Catalog.read(spark, folder)
    run_events = load(spark, folder, "run_events")
    return recovery.write_rerun_plan(
        catalog, run_events, new_scratch_path(spark, "plan")
    )


RERUN_PLAN_SQL = f"""{WITH_CATALOG_SQL},
latest AS (
    SELECT source_db, last(run_id ORDER BY event_time, event_id) AS run_id FROM run_events
    WHERE event_kind = 'run_start' AND migration_type IN ('full_migration', 'incremental_sync')
    GROUP BY source_db
),
begun AS (
    SELECT DISTINCT run_id, table_name, true AS began
    FROM run_events WHERE event_kind IN ('table_start', 'progress')
)
SELECT t.source_db, table_name, run_id,
    CASE WHEN f.event_id IS NOT NULL THEN 'failed' WHEN began THEN 'interrupted'
        ELSE 'not_started' END AS reason,
    row_count AS source_rows
FROM source_tables t JOIN latest USING (source_db)
LEFT JOIN begun USING (run_id, table_name)
LEFT JOIN {build_event_dedup_sql("table_finish", "run_id, table_name", "DESC")} f USING (run_id, table_name)
WHERE f.status IS DISTINCT FROM 'completed'
"""
