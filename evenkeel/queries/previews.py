"""Dry-run queries that preview the impact and risk of a copy or sync."""

from pyspark.sql import DataFrame, SparkSession

from evenkeel.catalog import impact
from evenkeel.catalog.snapshot import Catalog
from evenkeel.history import durations
from evenkeel.plans import dry_run, preview
from evenkeel.queries.catalogs import WITH_CATALOG_SQL
from evenkeel.queries.dataset import (
    JUDGED_STOCK_SQL,
    KEYED_SPECS,
    TARGET_SPECS,
    WITH_CONTENT_SQL,
    open_selected_tables,
    load,
    open_source_database,
)
from evenkeel.queries.dependencies import WITH_LINKS_SQL
from evenkeel.queries.ledger import COPY_RATE_FIT_SQL
from evenkeel.workspace import new_scratch_path


def impact_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Count the exact number of rows a sync would append to a target with no stock table yet."""
    files = {"accounts": "dst_accounts", "activity": "dst_activity"}
    source = open_source_database(spark, folder)
    target = open_selected_tables(spark, folder, files, TARGET_SPECS)
    return preview.preview_sync(source, target, new_scratch_path(spark, "preview"))


IMPACT_INCREMENTAL_SQL = f"""{WITH_CONTENT_SQL}
SELECT * EXCLUDE (columns_to_add), greatest(source_rows - dest_rows, 0) AS count_guess,
    columns_to_add,
    CASE WHEN action = 'create' THEN 'to_create'
        WHEN rows_to_insert + columns_to_add > 0 THEN 'to_modify' ELSE 'unchanged' END AS outcome
FROM (
    SELECT 'accounts' AS table_name, 'insert' AS action, count(*) AS source_rows,
        (SELECT count(*) FROM dst_accounts) AS dest_rows,
        (SELECT count(*) FROM new_accounts) AS rows_to_insert, 0 AS columns_to_add
    FROM src_accounts
    UNION ALL SELECT 'activity', 'insert', count(*), (SELECT count(*) FROM dst_activity),
        (SELECT count(*) FROM new_activity), 2
    FROM src_activity
    UNION ALL SELECT 'stock', 'create', count(*), 0, count(*), 0 FROM src_stock
)
"""


def impact_key_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the inserts and failures of a key-based copy of four tables, two of them new."""
    files = {table: f"src_{table}" for table in KEYED_SPECS} | {"lineitem": "lineitem"}
    source = open_selected_tables(spark, folder, files, KEYED_SPECS)
    files = {"accounts": "dst_accounts", "stock": "dst_stock"}
    target = open_selected_tables(spark, folder, files, TARGET_SPECS)
    impact_df = dry_run.dry_run_key_delta(
        source, target, new_scratch_path(spark, "dry-run")
    ).tables
    return impact_df.select(
        "table_name",
        "action",
        "source_rows",
        "dest_rows",
        "new_rows",
        "duplicate_rows",
        "invalid_rows",
        "forecast",
        "rows_to_insert",
    )


IMPACT_KEY_DELTA_SQL = f"""
WITH stock AS (
    SELECT *, NOT null_key AND count(*) OVER (PARTITION BY item_no, depot_code) > 1 AS shared
    FROM ({JUDGED_STOCK_SQL}) WHERE NOT present
)
SELECT *, if(duplicate_rows + invalid_rows = 0, 'would_complete', 'would_fail') AS forecast,
    if(forecast = 'would_fail', 0, new_rows) AS rows_to_insert
FROM (
    SELECT 'accounts' AS table_name, 'insert' AS action,
        (SELECT count(*) FROM src_accounts) AS source_rows,
        (SELECT count(*) FROM dst_accounts) AS dest_rows,
        count(*) AS new_rows, 0 AS duplicate_rows, 0 AS invalid_rows
    FROM src_accounts ANTI JOIN dst_accounts USING (id)
    UNION ALL SELECT 'activity', 'create', count(*), 0, count(*), 0, 0 FROM src_activity
    UNION ALL SELECT 'stock', 'insert', (SELECT count(*) FROM src_stock),
        (SELECT count(*) FROM dst_stock), count(*), count(*) FILTER (shared),
        count(*) FILTER (invalid)
    FROM stock
    UNION ALL SELECT 'lineitem', 'create', count(*), 0, NULL, NULL, NULL FROM lineitem
)
"""


def impact_full(spark: SparkSession, folder: str) -> DataFrame:
    """Preview a full copy of all databases: rows inserted and deleted, and risk level per table."""
    return preview.preview_full_copy(
        Catalog.read(spark, folder), new_scratch_path(spark, "preview")
    )


IMPACT_FULL_SQL = f"""{WITH_CATALOG_SQL}
SELECT source_db, table_name, if(in_dest, 'recreate', 'create') AS action,
    source_rows AS rows_to_insert, dest_rows AS rows_to_delete,
    source_rows - dest_rows AS net_change, coalesce(entries, 0) AS fk_entries,
    CASE WHEN source_rows > 10000000 OR dest_rows > 0 THEN 'high'
        WHEN source_rows > 1000000 OR entries > 5 THEN 'medium' ELSE 'low' END AS risk_level
FROM table_pairs LEFT JOIN (
    SELECT source_db, table_name, count(DISTINCT (constraint_name, column_name)) AS entries
    FROM catalog_constraints WHERE side = 'source' AND constraint_kind = 'foreign_key' GROUP BY ALL
) USING (source_db, table_name)
WHERE in_source
"""


def impact_incremental_by_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Preview a sync of all databases from catalogs: estimated new rows, schema changes, risk."""
    catalog = Catalog.read(spark, folder)
    return preview.preview_sync_by_counts(catalog, new_scratch_path(spark, "preview"))


IMPACT_INCREMENTAL_BY_COUNTS_SQL = f"""{WITH_CATALOG_SQL}
SELECT source_db, table_name, if(in_dest, 'insert', 'create') AS action,
    greatest(source_rows - dest_rows, 0) AS rows_to_insert,
    count(column_name) FILTER (d.side IS NULL) AS columns_to_add,
    count(column_name) FILTER (s.side IS NULL) AS columns_to_remove,
    count(column_name) FILTER (s.data_type <> d.data_type) AS columns_to_modify,
    CASE WHEN NOT in_dest THEN 'to_create'
        WHEN rows_to_insert + columns_to_add + columns_to_remove + columns_to_modify > 0
            THEN 'to_modify'
        ELSE 'unchanged' END AS outcome,
    CASE WHEN source_rows > 10000000 OR columns_to_modify > 0 THEN 'high'
        WHEN source_rows > 1000000 OR columns_to_remove > 0 THEN 'medium' ELSE 'low' END
        AS risk_level
FROM table_pairs LEFT JOIN column_pairs USING (source_db, table_name)
WHERE in_source GROUP BY source_db, table_name, in_dest, source_rows, dest_rows
"""


def impact_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Assess the overall risk of each database's full copy and whether it is safe to run."""
    report = preview.assess_risk(
        Catalog.read(spark, folder), new_scratch_path(spark, "risk")
    )
    return report.databases.drop("critical_warnings")


IMPACT_RISK_SQL = f"""{WITH_LINKS_SQL}
SELECT *,
    CASE WHEN has_cycle THEN 'critical' WHEN total_rows > 50000000 OR high_tables > 0 THEN 'high'
        WHEN medium_tables > 0 THEN 'medium' ELSE 'low' END AS risk_level,
    NOT has_cycle AND total_rows <= 50000000 AS is_safe
FROM (
    SELECT source_db, count(*) AS total_tables, count(*) FILTER (action = 'create') AS to_create,
        count(*) FILTER (risk_level = 'high') AS high_tables,
        count(*) FILTER (risk_level = 'medium') AS medium_tables,
        sum(rows_to_insert)::BIGINT AS total_rows,
        source_db IN (SELECT source_db FROM ancestors WHERE ancestor = table_name) AS has_cycle
    FROM ({IMPACT_FULL_SQL}) GROUP BY source_db
)
"""


def top_tables_by_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Return each database's ten largest high-risk and ten largest medium-risk tables."""
    return impact.largest_risky_tables(Catalog.read(spark, folder))


TOP_TABLES_BY_RISK_SQL = f"""
SELECT source_db, risk_level,
    (row_number() OVER (same_level ORDER BY rows_to_insert DESC, table_name))::INT AS rank_no,
    table_name, rows_to_insert AS source_rows, count(*) OVER same_level AS level_tables
FROM ({IMPACT_FULL_SQL}) WHERE risk_level <> 'low'
WINDOW same_level AS (PARTITION BY source_db, risk_level) QUALIFY rank_no <= 10
"""


def full_copy_times(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each database's full copy duration from historical copy rates in the ledger."""
    rates = durations.copy_rates(load(spark, folder, "sync_ledger"))
    return durations.estimate_full_copy_times(Catalog.read(spark, folder), rates)


FULL_COPY_TIMES_SQL = f"""{WITH_LINKS_SQL},
rate AS (
    SELECT max(greatest(overhead_s, 0)) AS overhead, max(seconds_per_row) AS slope,
        if(slope > 0, slope, NULL) AS per_row
    FROM ({COPY_RATE_FIT_SQL}) WHERE migration_type = 'full_migration'
),
blocked AS (
    FROM ancestors SEMI JOIN (FROM ancestors WHERE ancestor = table_name)
        USING (source_db, ancestor)
),
depths AS (
    SELECT source_db, table_name, 0 AS depth
    FROM source_tables ANTI JOIN links USING (source_db, table_name)
    UNION SELECT l.source_db, l.table_name, depth + 1
    FROM (FROM links ANTI JOIN blocked USING (source_db, table_name)) l
    JOIN depths d ON d.source_db = l.source_db AND d.table_name = parent
),
waves AS (
    SELECT source_db, count(*) AS n, sum(size) AS row_sum, sum(overhead + per_row * size) AS total,
        if(wave IS NULL, total, max(overhead + per_row * size)) AS span
    FROM rate, (
        SELECT source_db, table_name, coalesce(row_count, 0) AS size, max(depth) AS wave
        FROM source_tables LEFT JOIN depths USING (source_db, table_name) GROUP BY ALL
    )
    GROUP BY source_db, wave
)
SELECT source_db, sum(n)::BIGINT AS total_tables, sum(row_sum)::BIGINT AS total_rows,
    sum(total) AS sequential_s, sum(span) AS by_waves_s,
    sequential_s > 3600 AS needs_maintenance_window,
    (SELECT if(slope > 0, 'fitted', if(slope <= 0, 'slope_not_positive', 'no_fit')) FROM rate)
        AS rate_basis
FROM waves GROUP BY source_db
"""
