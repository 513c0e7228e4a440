"""Queries over the ledger of table migration attempts across all databases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from evenkeel.catalog.snapshot import Catalog
from evenkeel.history import coverage, incidents, summaries
from evenkeel.plans import forecast, report
from evenkeel.queries.catalogs import WITH_CATALOG_SQL
from evenkeel.queries.dataset import load
from evenkeel.workspace import new_scratch_path

_TOTALS_SQL = """count(*) AS attempts, count(*) FILTER (status = 'completed') AS completed,
    count(*) FILTER (status = 'failed') AS failed,
    coalesce(sum(rows_migrated) FILTER (status = 'completed'), 0)::BIGINT AS total_rows"""


def _load_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "sync_ledger")


def history_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the ledger in one row: attempts, outcomes, rows, tables and source databases."""
    return summaries.summary(_load_ledger(spark, folder))


HISTORY_SUMMARY_SQL = f"""
SELECT {_TOTALS_SQL},
    count(DISTINCT table_name) AS unique_tables, count(DISTINCT source_db) AS source_databases
FROM sync_ledger
"""


def history_by_table(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate attempts, successes, migrated rows and the latest start time by table name."""
    return summaries.totals_by(_load_ledger(spark, folder), "table_name").drop("failed")


HISTORY_BY_TABLE_SQL = f"""
SELECT * EXCLUDE (failed)
FROM (SELECT table_name, {_TOTALS_SQL}, max(started_at) AS last_started_at
    FROM sync_ledger GROUP BY table_name)
"""


def history_recent(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 100 most recent attempts, formatted for reporting."""
    return summaries.recent_attempts(_load_ledger(spark, folder))


HISTORY_RECENT_SQL = """
SELECT (row_number() OVER (ORDER BY started_at DESC, id DESC))::INT AS rank_no, id, source_db,
    table_name, migration_type, status, started_at, coalesce(rows_migrated, 0) AS rows_migrated,
    coalesce(strftime(completed_at, '%Y-%m-%d %H:%M'), 'N/A') AS completed_text
FROM sync_ledger QUALIFY rank_no <= 100
"""


def last_success(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest completed attempt for each source database and table."""
    return summaries.latest_successful_attempts(_load_ledger(spark, folder))


LAST_SUCCESS_SQL = """
SELECT source_db, table_name, id, source_host, migration_type, completed_at, rows_migrated,
    target_schema
FROM sync_ledger WHERE status = 'completed'
QUALIFY row_number() OVER (
    PARTITION BY source_db, table_name ORDER BY completed_at DESC NULLS LAST, id DESC
) = 1
"""


def error_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Group failed attempts by normalized error message."""
    return summaries.error_classes(_load_ledger(spark, folder))


ERROR_CLASSES_SQL = """
SELECT regexp_replace(regexp_replace(split_part(coalesce(error_message, ''), chr(10), 1),
        '"[^"]*"', '?', 'g'), '[0-9]+', '#', 'g') AS error_class,
    count(*) AS failures, count(DISTINCT source_db) AS source_databases,
    min(started_at) AS first_seen, max(started_at) AS last_seen, min(id) AS example_id
FROM sync_ledger WHERE status = 'failed' GROUP BY 1
"""


def approx_duration_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate percentiles of table copy duration by source host and mode."""
    return summaries.duration_percentiles(_load_ledger(spark, folder))


def report_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the ledger as three JSON reports and compute each one's totals from its files."""
    reports = report.export_reports(
        _load_ledger(spark, folder), new_scratch_path(spark, "reports")
    )
    # Drop the all-zero placeholder summary for an empty ledger, which has no target schema.
    return report.report_totals(reports).where(col("attempts") > 0)


REPORT_EXPORT_SQL = f"""
SELECT unnest(['history', 'summary', 'by_table']) AS report, target_schema,
    unnest([attempts, 1, names]) AS records, attempts, completed, total_rows
FROM (SELECT target_schema, {_TOTALS_SQL}, count(DISTINCT table_name) AS names
    FROM sync_ledger GROUP BY target_schema)
"""


def ledger_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize attempts into runs based on the inactivity gaps between them."""
    return incidents.sessionize_runs(_load_ledger(spark, folder))


LEDGER_RUNS_SQL = f"""
WITH flagged AS (
    SELECT *, greatest(started_at, completed_at) AS ends, coalesce(
        started_at > max(greatest(started_at, completed_at)) OVER (
            PARTITION BY source_db, migration_type ORDER BY started_at, id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) + INTERVAL 600 SECOND, true) AS opens
    FROM sync_ledger
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY source_db, migration_type ORDER BY started_at, id)
        AS run_no
    FROM flagged
)
SELECT min(id) FILTER (opens) AS first_id, source_db, migration_type,
    min(started_at) AS started_at, max(ends) AS ended_at, {_TOTALS_SQL}
FROM numbered GROUP BY source_db, migration_type, run_no
"""


def abandoned_attempts(spark: SparkSession, folder: str) -> DataFrame:
    """Find attempts left in progress by a crash and report whether a later attempt succeeded."""
    return incidents.abandoned_attempts(_load_ledger(spark, folder))


ABANDONED_ATTEMPTS_SQL = """
SELECT a.id, a.source_db, a.table_name, a.started_at,
    first(b.id ORDER BY b.started_at, b.id) AS next_id,
    first(b.id ORDER BY b.started_at, b.id) FILTER (b.status = 'completed') AS recovered_id,
    CASE WHEN recovered_id IS NOT NULL THEN 'recovered' WHEN next_id IS NOT NULL THEN 'retried'
        ELSE 'open' END AS state
FROM sync_ledger a LEFT JOIN sync_ledger b
    ON a.source_db = b.source_db AND a.table_name = b.table_name AND b.started_at > a.started_at
WHERE a.status = 'in_progress' GROUP BY a.id, a.source_db, a.table_name, a.started_at
"""


def failure_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each table's streaks of consecutive failures with their recovery times."""
    return incidents.failure_streaks(_load_ledger(spark, folder))


FAILURE_STREAKS_SQL = """
WITH decided AS (
    SELECT *, count(*) FILTER (status = 'completed') OVER in_order AS successes,
        lead(completed_at) OVER in_order AS next_end, row_number() OVER in_order AS n
    FROM sync_ledger WHERE status IN ('completed', 'failed')
    WINDOW in_order AS (PARTITION BY source_db, table_name ORDER BY started_at, id)
)
SELECT first(id ORDER BY n) AS first_id, source_db, table_name, count(*) AS failures,
    min(started_at) AS first_failed_at, max(started_at) AS last_failed_at,
    last(error_message ORDER BY n) AS last_error, last(next_end ORDER BY n) AS recovered_at
FROM decided WHERE status = 'failed' GROUP BY source_db, table_name, successes
"""


def overlapping_attempts(spark: SparkSession, folder: str) -> DataFrame:
    """Find attempts that wrote to the same target table concurrently."""
    return incidents.overlapping_attempts(_load_ledger(spark, folder))


OVERLAPPING_ATTEMPTS_SQL = """
WITH spans AS (FROM sync_ledger WHERE completed_at > started_at)
SELECT a.id, a.source_db, a.table_name, count(*) AS overlap_count, min(b.id) AS first_other_id
FROM spans a JOIN spans b ON a.source_db = b.source_db AND a.table_name = b.table_name
    AND a.target_schema IS NOT DISTINCT FROM b.target_schema AND a.id <> b.id
    AND a.started_at < b.completed_at AND b.started_at < a.completed_at
GROUP BY ALL
"""


def sync_volume_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find syncs that appended far more rows than the median for their table."""
    return incidents.volume_outliers(_load_ledger(spark, folder))


SYNC_VOLUME_OUTLIERS_SQL = """
SELECT *, median(abs(rows_migrated - median_rows)) OVER same_table AS deviation
FROM (
    SELECT id, source_db, table_name, rows_migrated,
        median(rows_migrated) OVER (PARTITION BY source_db, table_name) AS median_rows
    FROM sync_ledger
    WHERE migration_type = 'incremental_sync' AND status = 'completed' AND rows_migrated IS NOT NULL
)
WINDOW same_table AS (PARTITION BY source_db, table_name)
QUALIFY count(*) OVER same_table >= 5 AND rows_migrated - median_rows > 10 * greatest(deviation, 1)
"""


def sync_eligibility(spark: SparkSession, folder: str) -> DataFrame:
    """Determine whether each source table can be synced incrementally or needs a full copy."""
    return coverage.sync_eligibility(
        Catalog.read(spark, folder), _load_ledger(spark, folder)
    )


SYNC_ELIGIBILITY_SQL = f"""{WITH_CATALOG_SQL}
SELECT source_db, table_name, id AS last_id,
    CASE WHEN id IS NULL THEN 'never_completed'
        WHEN source_host IS NOT DISTINCT FROM db_host THEN 'same_host' ELSE 'host_changed' END
        AS reason,
    reason = 'same_host' AS eligible
FROM source_tables LEFT JOIN ({LAST_SUCCESS_SQL}) USING (source_db, table_name)
"""


def table_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Report the time since each source table's last copy and whether it missed the daily sync."""
    return coverage.freshness(Catalog.read(spark, folder), _load_ledger(spark, folder))


TABLE_FRESHNESS_SQL = f"""{WITH_CATALOG_SQL},
successes AS (
    SELECT source_db, table_name, completed_at, date_diff('microsecond', lag(completed_at) OVER (
        PARTITION BY source_db, table_name ORDER BY completed_at), completed_at) / 1e6 AS gap,
        date_diff('microsecond', completed_at,
            (SELECT max(greatest(started_at, completed_at)) FROM sync_ledger)) / 1e6 AS age
    FROM sync_ledger WHERE status = 'completed' AND completed_at IS NOT NULL
)
SELECT source_db, table_name, max(completed_at) AS last_success_at, min(age) AS age_s,
    max(gap) AS longest_gap_s,
    CASE WHEN age_s IS NULL THEN 'never' WHEN age_s > 86400 THEN 'stale' ELSE 'fresh' END AS state
FROM source_tables LEFT JOIN successes USING (source_db, table_name) GROUP BY source_db, table_name
"""


def ledger_count_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each target table's row count with the loads recorded in the ledger."""
    return coverage.audit_row_counts(
        Catalog.read(spark, folder), _load_ledger(spark, folder)
    )


LEDGER_COUNT_AUDIT_SQL = f"""{WITH_CATALOG_SQL},
loads AS (
    SELECT source_db, table_name, target_schema AS table_schema, coalesce(rows_migrated, 0) AS n
    FROM sync_ledger WHERE status = 'completed'
    QUALIFY count(*) FILTER (migration_type IN ('full_migration', 'delete_recreate')) OVER (
        PARTITION BY source_db, table_name, target_schema ORDER BY started_at, id
        ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) = 0
)
SELECT source_db, table_name, sum(n)::BIGINT AS expected_rows, row_count AS actual_rows,
    CASE WHEN expected_rows IS NULL THEN 'untracked' WHEN row_count IS NULL THEN 'uncounted'
        WHEN row_count = expected_rows THEN 'match' WHEN row_count > expected_rows THEN 'surplus'
        ELSE 'shortfall' END AS verdict
FROM dest_tables LEFT JOIN loads USING (source_db, table_name, table_schema)
GROUP BY source_db, table_name, row_count
"""


def copy_rate_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save the per-table overhead and per-row time for each copy mode."""
    return forecast.fit_copy_rates(
        _load_ledger(spark, folder), new_scratch_path(spark, "rates")
    )


COPY_RATE_FIT_SQL = """
SELECT migration_type, count(*) AS attempts,
    if(count(DISTINCT n) > 1, regr_intercept(duration, n), NULL) AS overhead_s,
    if(count(DISTINCT n) > 1, regr_slope(duration, n), NULL) AS seconds_per_row
FROM (
    SELECT *, rows_migrated AS n,
        date_diff('microsecond', started_at, completed_at) / 1e6 AS duration
    FROM sync_ledger
)
WHERE status = 'completed' AND n IS NOT NULL AND duration >= 0 GROUP BY migration_type
"""


def duration_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest copy duration predictions on the last two weeks, training on earlier history."""
    output_path = new_scratch_path(spark, "forecast")
    backtest = forecast.forecast_durations(_load_ledger(spark, folder), output_path)
    return backtest.predictions.select("id", "actual_s", "predicted_s")


def failure_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the failure probability of each attempt in the last two weeks, as of its start."""
    backtest = forecast.forecast_failures(
        _load_ledger(spark, folder), new_scratch_path(spark, "forecast")
    )
    return backtest.predictions
