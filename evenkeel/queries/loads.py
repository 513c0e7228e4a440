"""Copy, sync and repair jobs, each run against a working copy of the target."""

from contextlib import suppress
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get_json_object, lit, when

from evenkeel.errors import RunStopped
from evenkeel.history.events import progress_history
from evenkeel.history.ledger import ledger_attempts, ledger_events
from evenkeel.operators.frames import local_frame, union_all
from evenkeel.plans import copy, evolve, repair, sync, verify
from evenkeel.plans import validated_load as validated
from evenkeel.plans.runner import STAGED, RunOptions
from evenkeel.queries import dataset
from evenkeel.queries.content import KEY_CONFLICTS_SQL
from evenkeel.queries.dataset import (
    JUDGED_STOCK_SQL,
    KEYED_SPECS,
    STOCK_KEY,
    WITH_CONTENT_SQL,
    open_selected_tables,
    create_empty_target,
    open_source_database,
    create_working_target,
)
from evenkeel.sources.parquet_store import ParquetStore
from evenkeel.spec import TableSpec
from evenkeel.workspace import new_scratch_path

_SYNC_COUNT_COLUMNS = (
    "source_rows",
    "dest_rows_before",
    "rows_inserted",
    "dest_rows_after",
)


def full_copy(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite each target table from the source. A key violation fails only that table."""
    target = create_working_target(spark, folder, *dataset.TARGET_SPECS)
    report = copy.full_copy(
        open_source_database(spark, folder, KEYED_SPECS), target
    ).report()
    return report.select(
        *("table_name", "status", col("rows_written").alias("rows_migrated")),
        "dest_rows",
        "dest_columns",
        "run_ok",
        "error_message",
    )


# Covers every result column except the error message.
FULL_COPY_COUNTS_SQL = """
WITH stock AS (
    SELECT count(*) AS n,
        n = count(DISTINCT (item_no, depot_code)) AND n = count(item_no) AND n = count(depot_code)
            AS ok
    FROM src_stock
)
SELECT 'accounts' AS table_name, 'completed' AS status, count(*) AS rows_migrated,
    count(*) AS dest_rows, 15 AS dest_columns, (SELECT ok FROM stock) AS run_ok
FROM src_accounts
UNION ALL SELECT 'activity', 'completed', count(*), count(*), 10, (SELECT ok FROM stock)
FROM src_activity
UNION ALL SELECT 'stock', if(ok, 'completed', 'failed'), if(ok, n, 0),
    if(ok, n, (SELECT count(*) FROM dst_stock)), 8, ok
FROM stock
"""


def copy_with_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the source and return the row counts logged to the ledger during each table write."""
    source = open_source_database(spark, folder, {})
    target = create_empty_target(spark)
    run = copy.full_copy(source, target, options=RunOptions(progress_rows=1000))
    progress_df = progress_history(ledger_events(target)).drop("attempt_id")
    return progress_df.join(
        run.report().select("table_name", "dest_rows"), "table_name"
    )


def full_copy_then_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Return accounts after a full copy and two daily syncs, tagged with the run that loaded them.

    The stale target's accounts simulate the source snapshot on the day of the full copy.
    """
    specs = {"accounts": replace(dataset.ACCOUNTS, not_null=("row_uuid", "created_at"))}
    initial_source, current_source = (
        open_selected_tables(spark, folder, {"accounts": f"{side}_accounts"}, specs)
        for side in ("dst", "src")
    )
    target = create_empty_target(spark)
    copy.full_copy(initial_source, target).raise_for_failure()
    run_dfs = [target.read("accounts")]
    for _ in range(2):
        previous_version = target.version("accounts")
        sync.incremental_sync(current_source, target).raise_for_failure()
        run_dfs.append(target.appended_since("accounts", previous_version))
    accounts_df = union_all(
        df.withColumn("run_no", lit(n)) for n, df in enumerate(run_dfs, start=1)
    )
    return accounts_df.withColumn("copied_id", when(col("run_no") == 1, col("id")))


# Covers every result column except the generated columns.
ACCOUNTS_BY_RUN_SQL = f"""{WITH_CONTENT_SQL}
SELECT * EXCLUDE (id, row_uuid, last_seen, created_at), 1 AS run_no, id AS copied_id
FROM dst_accounts
UNION ALL SELECT * EXCLUDE (id, row_uuid, last_seen, created_at, content), 2, NULL FROM new_accounts
"""


def initial_copy_and_verify(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the order database into a new namespace, then verify it against source and ledger."""
    source = open_selected_tables(
        spark, folder, {name: name for name in dataset.WAREHOUSE_TABLES}
    )
    target = create_empty_target(spark)
    copy.full_copy(source, target)
    return verify.verify_copy(source, target, new_scratch_path(spark, "verification"))


INITIAL_COPY_AND_VERIFY_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS table_name, count(*) AS source_rows, count(*) AS dest_rows,
        count(*) AS ledger_rows, 0::BIGINT AS differing_rows,
        if(count(*) > 0, 'Synced', 'Not Migrated') AS state
    FROM {name}
    """ for name in dataset.WAREHOUSE_TABLES)


def incremental_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Append missing rows to each target table. A constraint violation fails that table."""
    target = create_working_target(
        spark, folder, *dataset.TARGET_SPECS, keep_generated=False
    )
    report = sync.incremental_sync(open_source_database(spark, folder), target).report()
    return _to_sync_report(report).select(
        "table_name", "status", *_SYNC_COUNT_COLUMNS, "run_ok"
    )


INCREMENTAL_SYNC_SQL = f"""{WITH_CONTENT_SQL},
stock AS (
    SELECT count(*) AS n, count(*) FILTER (NOT present) AS new_rows,
        count(*) FILTER (invalid) = 0 AND NOT EXISTS ({KEY_CONFLICTS_SQL})
            AND new_rows = count(DISTINCT (item_no, depot_code)) FILTER (NOT present) AS ok
    FROM ({JUDGED_STOCK_SQL})
)
SELECT *, dest_rows_before + rows_inserted AS dest_rows_after, (SELECT ok FROM stock) AS run_ok
FROM (
    SELECT 'accounts' AS table_name, 'completed' AS status, count(*) AS source_rows,
        (SELECT count(*) FROM dst_accounts) AS dest_rows_before,
        (SELECT count(*) FROM new_accounts) AS rows_inserted
    FROM src_accounts
    UNION ALL SELECT 'activity', 'completed', count(*), (SELECT count(*) FROM dst_activity),
        (SELECT count(*) FROM new_activity)
    FROM src_activity
    UNION ALL SELECT 'stock', if(ok, 'completed', 'failed'), n, (SELECT count(*) FROM dst_stock),
        if(ok, new_rows, 0)
    FROM stock
)
"""


def content_sync_table(spark: SparkSession, folder: str) -> DataFrame:
    """Sync the keyless activity replica by row content and return the resulting table."""
    target = create_working_target(spark, folder, "activity")
    sync.sync_table(open_source_database(spark, folder), target, "activity")
    return target.read("activity")


CONTENT_SYNC_TABLE_SQL = f"""{WITH_CONTENT_SQL}
FROM dst_activity UNION ALL SELECT * EXCLUDE (id, created_at, content) FROM new_activity
"""


def daily_sync_rounds(spark: SparkSession, folder: str) -> DataFrame:
    """Run three daily syncs of accounts: an initial load, an incremental load and a no-op.

    The stale target's accounts simulate the source snapshot on the first day.
    """
    target = create_empty_target(spark)
    reports = [
        sync.incremental_sync(
            open_selected_tables(spark, folder, {"accounts": name}), target
        )
        .report()
        .withColumn("round_no", lit(day))
        for day, name in enumerate(
            ["dst_accounts", "src_accounts", "src_accounts"], start=1
        )
    ]
    return _to_sync_report(union_all(reports)).select(
        "round_no", "created", *_SYNC_COUNT_COLUMNS
    )


DAILY_SYNC_ROUNDS_SQL = f"""{WITH_CONTENT_SQL},
sizes AS (
    SELECT (SELECT count(*) FROM dst_accounts) AS earlier, count(*) AS later,
        (SELECT count(*) FROM new_accounts) AS added
    FROM src_accounts
)
SELECT 1 AS round_no, true AS created, earlier AS source_rows, 0::BIGINT AS dest_rows_before,
    earlier AS rows_inserted, earlier AS dest_rows_after
FROM sizes
UNION ALL SELECT 2, false, later, earlier, added, earlier + added FROM sizes
UNION ALL SELECT 3, false, later, earlier + added, 0, earlier + added FROM sizes
"""


def sync_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Interrupt a sync after it stages activity, restart it, and return the ledger attempts."""
    tables = ("accounts", "activity")
    source = open_selected_tables(
        spark, folder, {table: f"src_{table}" for table in tables}
    )
    location = create_working_target(
        spark, folder, *tables, keep_generated=False
    ).location

    def stop_after_staging_activity(table: str, stage: str) -> None:
        if (table, stage) == ("activity", STAGED):
            raise RunStopped

    table_counts = []
    run_options = (
        RunOptions(parallelism=1, on_progress=stop_after_staging_activity),
        RunOptions(),
    )
    for run_no, options in enumerate(run_options, start=1):
        # Reopen the store for each run so that it sees only persisted state.
        target = ParquetStore(spark, location)
        with suppress(RunStopped):
            sync.incremental_sync(
                source, target, options=options.labelled(run_no=run_no)
            )
        for table, row_count in target.counts().items():
            table_counts.append(
                {"run_no": run_no, "table_name": table, "dest_rows": row_count}
            )
    return (
        ledger_attempts(target)
        .withColumn("run_no", get_json_object("metadata", "$.run_no").cast("int"))
        .select("run_no", "table_name", "status", "rows_migrated")
        .join(
            local_frame(
                spark, table_counts, "run_no int, table_name string, dest_rows bigint"
            ),
            ["run_no", "table_name"],
        )
    )


SYNC_RESUME_SQL = f"""{WITH_CONTENT_SQL},
accounts AS (
    SELECT count(*) AS added, (SELECT count(*) FROM dst_accounts) AS had FROM new_accounts
),
activity AS (SELECT count(*) AS added, (SELECT count(*) FROM dst_activity) AS had FROM new_activity)
SELECT 1 AS run_no, 'accounts' AS table_name, 'completed' AS status, added AS rows_migrated,
    had + added AS dest_rows
FROM accounts
UNION ALL SELECT 1, 'activity', 'in_progress', NULL, had FROM activity
UNION ALL SELECT 2, 'accounts', 'completed', 0, had + added FROM accounts
UNION ALL SELECT 2, 'activity', 'completed', added, had + added FROM activity
"""


def table_recreate(spark: SparkSession, folder: str) -> DataFrame:
    """Recreate the target accounts table from the source, omitting generated columns."""
    source = open_source_database(spark, folder)
    target = create_working_target(spark, folder, "accounts")
    copy.copy_table(source, target, "accounts", "recreate", keep_generated=False)
    return target.read("accounts")


TABLE_RECREATE_SQL = (
    "SELECT * EXCLUDE (id, row_uuid, last_seen, created_at) FROM src_accounts"
)


def table_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Append source accounts whose id is missing from the target and return the resulting table."""
    source = open_source_database(spark, folder)
    target = create_working_target(spark, folder, "accounts")
    copy.copy_table(source, target, "accounts", "delta")
    return target.read("accounts")


TABLE_DELTA_SQL = (
    "FROM dst_accounts UNION ALL FROM src_accounts ANTI JOIN dst_accounts USING (id)"
)


def selected_tables_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Copy rows with new keys for four tables sequentially, skipping the rest after a failure."""
    files = {table: f"src_{table}" for table in ("accounts", "activity", "stock")}
    files["lineitem"] = "lineitem"
    source = open_selected_tables(spark, folder, files, KEYED_SPECS)
    target = create_working_target(spark, folder, "accounts", "stock")
    report = copy.copy_tables(source, target, list(files), "delta").report()
    return report.select(
        "table_name",
        "step_no",
        "status",
        col("rows_written").alias("rows_migrated"),
        "dest_rows",
    )


SELECTED_TABLES_DELTA_SQL = f"""
WITH stock AS (
    SELECT count(*) AS n,
        count(*) FILTER (invalid) = 0 AND n = count(DISTINCT (item_no, depot_code)) AS ok
    FROM ({JUDGED_STOCK_SQL}) WHERE NOT present
)
SELECT 'accounts' AS table_name, 1 AS step_no, 'completed' AS status, count(*) AS rows_migrated,
    count(*) + (SELECT count(*) FROM dst_accounts) AS dest_rows
FROM src_accounts ANTI JOIN dst_accounts USING (id)
UNION ALL SELECT 'activity', 2, 'completed', count(*), count(*) FROM src_activity
UNION ALL SELECT 'stock', 3, if(ok, 'completed', 'failed'), if(ok, n, 0),
    if(ok, n, 0) + (SELECT count(*) FROM dst_stock)
FROM stock
UNION ALL SELECT 'lineitem', 4, if(ok, 'failed', 'skipped'), if(ok, 0, NULL), NULL FROM stock
"""


def validated_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load valid new stock rows, quarantine invalid ones, and return each row's outcome."""
    source = open_source_database(spark, folder)
    target = create_working_target(spark, folder, "stock")
    outcomes = validated.validated_load(source, target, "stock")
    return outcomes.select(*STOCK_KEY, "updated_at", "outcome")


VALIDATED_LOAD_SQL = f"""
SELECT item_no, depot_code, updated_at,
    CASE WHEN null_key THEN 'null_key' WHEN title IS NULL THEN 'null_title'
        WHEN long_title THEN 'long_title' WHEN big_count OR big_cost THEN 'out_of_range'
        WHEN bad_label THEN 'bad_label' WHEN present THEN 'present'
        WHEN count(*) FILTER (NOT invalid) OVER (PARTITION BY item_no, depot_code) > 1
            THEN 'duplicate_key'
        ELSE 'loaded' END AS outcome
FROM ({JUDGED_STOCK_SQL})
"""


def evolve_and_load(spark: SparkSession, folder: str) -> DataFrame:
    """Evolve the target stock schema to fit the source, load missing keys, and return the table."""
    spec = TableSpec(key=STOCK_KEY, defaults=dataset.TARGET_STOCK.defaults)
    target = create_working_target(spark, folder, "stock", specs={"stock": spec})
    evolve.evolve_and_load(open_source_database(spark, folder), target, "stock")
    return target.read("stock")


EVOLVE_AND_LOAD_SQL = """
FROM dst_stock UNION ALL BY NAME (
    SELECT *, 'EUR' AS currency FROM src_stock ANTI JOIN dst_stock USING (item_no, depot_code)
    WHERE item_no IS NOT NULL AND depot_code IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY item_no, depot_code) = 1
)
"""


def replica_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert new and changed accounts and return the target table with each row's merge action."""
    source = open_source_database(spark, folder)
    target = create_working_target(spark, folder, "accounts")
    report_path = new_scratch_path(spark, "upsert")
    repair.upsert_table(source, target, "accounts", report_path=report_path)
    actions = spark.read.parquet(report_path).select(
        "key.id", col("action").alias("merge_action")
    )
    return target.read("accounts").join(actions, "id")


REPLICA_UPSERT_SQL = f"""{WITH_CONTENT_SQL}
SELECT s.* EXCLUDE (content), if(d.id IS NULL, 'inserted', 'updated') AS merge_action
FROM source_accounts s LEFT JOIN dest_accounts d ON s.id = d.id
WHERE s.content IS DISTINCT FROM d.content
UNION ALL SELECT d.* EXCLUDE (content), if(s.id IS NULL, 'target_only', 'unchanged')
FROM dest_accounts d LEFT JOIN source_accounts s ON s.id = d.id
WHERE s.id IS NULL OR s.content IS NOT DISTINCT FROM d.content
"""


def partition_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Partition the activity replica by day and rewrite only partitions that differ from source."""
    source = open_source_database(spark, folder)
    target = create_empty_target(spark)
    stale_df = dataset.load(spark, folder, "dst_activity")
    spec = dataset.TARGET_SPECS["activity"]
    target.replace("activity", stale_df, spec, partition_by="date(occurred_at)")
    report = repair.repair_partitions(
        source, target, "activity", new_scratch_path(spark, "repair")
    )
    return report.select(
        col("partition").cast("date").alias("occurred_on"), *report.columns[1:]
    )


PARTITION_REPAIR_SQL = f"""{WITH_CONTENT_SQL}
SELECT content.occurred_at::DATE AS occurred_on, sum(at_source)::BIGINT AS source_rows,
    sum(at_dest)::BIGINT AS dest_rows_before, bool_or(at_source <> at_dest) AS rewritten,
    source_rows AS dest_rows_after
FROM (
    SELECT content, count(id) AS at_source, count(*) - count(id) AS at_dest
    FROM (FROM source_activity UNION ALL BY NAME FROM dest_activity) GROUP BY content
)
GROUP BY 1
"""


def _to_sync_report(report: DataFrame) -> DataFrame:
    column_mapping = {"rows_written": "rows_inserted", "dest_rows": "dest_rows_after"}
    return report.withColumnsRenamed(column_mapping)
