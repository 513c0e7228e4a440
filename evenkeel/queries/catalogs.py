"""Queries that detect schema drift between source and target catalogs."""

from pyspark.sql import DataFrame, SparkSession

from evenkeel.catalog import diff, renames, sync_columns
from evenkeel.catalog.snapshot import TABLE_KEY, Catalog, column_overview
from evenkeel.plans import compare, preview
from evenkeel.queries.dataset import (
    ACCOUNT_ROLES,
    TARGET_STOCK,
    open_source_database,
    open_stale_target,
)
from evenkeel.spec import TableSpec
from evenkeel.workspace import new_scratch_path

# Shared CTEs that join source and target metadata for each table and each shared table's columns.
WITH_CATALOG_SQL = """
WITH RECURSIVE base AS (
    FROM catalog_tables WHERE table_type = 'BASE TABLE' AND table_name <> '_migration_metadata'
),
source_tables AS (FROM base WHERE side = 'source'),
dest_tables AS (FROM base WHERE side = 'dest'),
table_pairs AS (
    SELECT source_db, table_name, s.side IS NOT NULL AS in_source, d.side IS NOT NULL AS in_dest,
        coalesce(s.row_count, 0) AS source_rows, coalesce(d.row_count, 0) AS dest_rows
    FROM source_tables s FULL JOIN dest_tables d USING (source_db, table_name)
),
shared AS (FROM table_pairs WHERE in_source AND in_dest),
source_columns AS (
    SELECT *,
        lower(column_name)
            IN ('id', 'created_at', 'updated_at', 'created_on', 'updated_on', 'timestamp')
        OR regexp_matches(lower(coalesce(column_default, '')),
            'nextval|uuid_generate|now[(][)]|current_timestamp')
        OR contains(lower(data_type), 'serial') AS is_generated
    FROM catalog_columns WHERE side = 'source'
),
column_pairs AS (
    SELECT * FROM (
        SELECT source_db, table_name, column_name, s, d
        FROM source_columns s FULL JOIN (FROM catalog_columns WHERE side = 'dest') d
            USING (source_db, table_name, column_name)
    ) SEMI JOIN shared USING (source_db, table_name)
)
"""


def catalog_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Write a catalog snapshot of the source database and its target, and list its columns."""
    catalog = Catalog.of_stores(
        open_source_database(spark, folder), open_stale_target(spark, folder)
    )
    return column_overview(catalog.write(new_scratch_path(spark, "snapshot"))).drop(
        "source_db"
    )


def compare_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the source database with its target by columns, types and exact row counts."""
    source = open_source_database(spark, folder)
    target = open_stale_target(spark, folder)
    return compare.compare_stores(source, target, new_scratch_path(spark, "comparison"))


def compare_store_enums(spark: SparkSession, folder: str) -> DataFrame:
    """Compare source and target enums, inferring undeclared labels from the data."""

    def build_specs(**extra_stock_enums: str) -> dict[str, TableSpec]:
        enums = {
            "accounts": {"account_role": "role_kind"},
            "activity": {"action_name": "action_kind", "depot_code": "depot_kind"},
            "stock": {
                "stock_state": "state_kind",
                "depot_code": "depot_kind",
                **extra_stock_enums,
            },
        }
        return {table: TableSpec(enum_names=names) for table, names in enums.items()}

    source = open_source_database(spark, folder, build_specs())
    target = open_stale_target(spark, folder, build_specs(currency="currency_kind"))
    source.declare_enum("tier_kind", ("basic", "plus"))
    target.declare_enum("role_kind", ACCOUNT_ROLES["account_role"])
    target.declare_enum("state_kind", TARGET_STOCK.enums["stock_state"])
    return compare.compare_store_enums(source, target, new_scratch_path(spark, "enums"))


COMPARE_STORE_ENUMS_SQL = """
WITH enums(enum_name, used_by, presence) AS (
    VALUES ('role_kind', ['accounts.account_role'], NULL),
        ('state_kind', ['stock.stock_state'], NULL),
        ('action_kind', ['activity.action_name'], NULL),
        ('depot_kind', ['activity.depot_code', 'stock.depot_code'], NULL),
        ('currency_kind', ['stock.currency'], 'only_in_dest'),
        ('tier_kind', [], 'only_in_source')
),
mentions(enum_name, label, in_source, is_row) AS (
    SELECT 'role_kind', account_role, true, true FROM src_accounts
    UNION ALL SELECT 'state_kind', stock_state, true, true FROM src_stock
    UNION ALL SELECT 'action_kind', action_name, true, true FROM src_activity
    UNION ALL SELECT 'depot_kind', depot_code, true, true FROM src_activity
    UNION ALL SELECT 'depot_kind', depot_code, true, true FROM src_stock
    UNION ALL SELECT 'tier_kind', unnest(['basic', 'plus']), true, false
    UNION ALL SELECT 'role_kind', unnest(['admin', 'guest', 'member']), false, false
    UNION ALL SELECT 'state_kind', unnest(['active', 'held', 'retired']), false, false
    UNION ALL SELECT 'action_kind', action_name, false, false FROM dst_activity
    UNION ALL SELECT 'depot_kind', depot_code, false, false FROM dst_activity
    UNION ALL SELECT 'depot_kind', depot_code, false, false FROM dst_stock
    UNION ALL SELECT 'currency_kind', currency, false, false FROM dst_stock
),
labels AS (
    SELECT enum_name, label, bool_and(in_source) AS missing, NOT bool_or(in_source) AS extra,
        count(*) FILTER (is_row) AS holders
    FROM mentions WHERE label IS NOT NULL GROUP BY 1, 2
)
SELECT enum_name, used_by,
    coalesce(presence, if(bool_or(missing OR extra), 'labels_differ', 'identical')) AS difference,
    coalesce(list(label ORDER BY label) FILTER (missing), []) AS missing_in_dest,
    coalesce(list(label ORDER BY label) FILTER (extra), []) AS extra_in_dest,
    coalesce(sum(holders) FILTER (missing), 0)::BIGINT AS affected_rows
FROM enums LEFT JOIN labels USING (enum_name) GROUP BY enum_name, used_by, presence
"""


def target_definitions(spark: SparkSession, folder: str) -> DataFrame:
    """Generate a target definition for each source column in the ``migrated`` namespace."""
    path = new_scratch_path(spark, "definitions")
    return preview.write_definitions(Catalog.read(spark, folder), "migrated", path)


TARGET_DEFINITIONS_SQL = f"""{WITH_CATALOG_SQL}
SELECT source_db, table_name, column_name,
    (row_number() OVER (PARTITION BY source_db, table_name ORDER BY ordinal_position, column_name))
        ::INT AS column_no,
    CASE data_type WHEN 'USER-DEFINED' THEN 'migrated.' || udt_name
        WHEN 'ARRAY' THEN regexp_replace(udt_name, '^_', '') || '[]' ELSE data_type END
    || CASE WHEN contains(data_type, 'character')
            THEN if(character_maximum_length <> 0, '(' || character_maximum_length || ')', '')
        WHEN contains(data_type, 'numeric') AND numeric_precision <> 0
            THEN '(' || concat_ws(',', numeric_precision, nullif(numeric_scale, 0)) || ')'
        ELSE '' END AS target_type,
    is_nullable = 'NO' AS not_null,
    EXISTS (
        FROM catalog_constraints k WHERE k.side = 'source' AND constraint_kind = 'primary_key'
            AND k.source_db = c.source_db AND k.table_name = c.table_name
            AND k.column_name = c.column_name
    ) AS in_key,
    if(sequence <> '', 'nextval(''migrated.' || split_part(sequence, '.', -1) || '''::regclass)',
        nullif(column_default, '')) AS target_default
FROM (
    SELECT *, regexp_extract(column_default, 'nextval[(]''([^'']+)''', 1) AS sequence
    FROM source_columns SEMI JOIN source_tables USING (source_db, table_name)
) c
"""


def table_set_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each table exists in the source only, the target only, or both."""
    return diff.table_pairs(Catalog.read(spark, folder)).select(*TABLE_KEY, "presence")


TABLE_SET_DIFF_SQL = f"""{WITH_CATALOG_SQL}
SELECT source_db, table_name,
    CASE WHEN NOT in_dest THEN 'only_in_source' WHEN NOT in_source THEN 'only_in_dest'
        ELSE 'in_both' END AS presence
FROM table_pairs
"""


def count_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Return each table's source and target row counts and its migration state."""
    return diff.reconcile_row_counts(Catalog.read(spark, folder))


COUNT_RECONCILE_SQL = f"""{WITH_CATALOG_SQL}
SELECT source_db, table_name, source_rows, dest_rows,
    CASE WHEN source_rows = dest_rows AND dest_rows > 0 THEN 'Synced'
        WHEN dest_rows = 0 THEN 'Not Migrated' WHEN dest_rows < source_rows THEN 'Partial'
        ELSE 'More in Dest' END AS state
FROM table_pairs
"""


def column_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Find missing columns and type or nullability mismatches in tables present on both sides."""
    return diff.column_differences(Catalog.read(spark, folder))


COLUMN_DIFF_SQL = f"""{WITH_CATALOG_SQL}
SELECT source_db, table_name, column_name,
    CASE WHEN d.side IS NULL THEN 'missing_in_dest' WHEN s.side IS NULL THEN 'missing_in_source'
        ELSE 'type_mismatch' END AS difference,
    s.data_type AS source_value, d.data_type AS dest_value
FROM column_pairs WHERE s.data_type IS DISTINCT FROM d.data_type
UNION ALL
SELECT source_db, table_name, column_name, 'nullable_mismatch', s.is_nullable, d.is_nullable
FROM column_pairs WHERE s.is_nullable <> d.is_nullable
"""


def column_diff_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Find columns of the same type name that differ in length, precision, scale or UDT name."""
    return diff.strict_column_differences(Catalog.read(spark, folder))


COLUMN_DIFF_STRICT_SQL = f"""{WITH_CATALOG_SQL}
SELECT source_db, table_name, column_name, 'udt_name' AS attribute, s.udt_name AS source_value,
    d.udt_name AS dest_value, NULL::BOOLEAN AS narrower
FROM column_pairs WHERE s.data_type = d.data_type AND s.udt_name <> d.udt_name
""" + "".join(
    f"""
    UNION ALL SELECT source_db, table_name, column_name, '{size}', s.{size}::VARCHAR,
        d.{size}::VARCHAR, coalesce(d.{size} < s.{size}, s.{size} IS NULL)
    FROM column_pairs WHERE s.data_type = d.data_type AND s.{size} IS DISTINCT FROM d.{size}
    """ for size in ("character_maximum_length", "numeric_precision", "numeric_scale")
)


def constraint_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Find the indexes and foreign keys missing from target tables."""
    return diff.missing_constraints(Catalog.read(spark, folder))


CONSTRAINT_DIFF_SQL = f"""{WITH_CATALOG_SQL}
SELECT source_db, table_name, constraint_kind, constraint_name
FROM catalog_constraints SEMI JOIN shared USING (source_db, table_name)
WHERE side = 'source' AND (constraint_kind = 'foreign_key'
    OR constraint_kind = 'index' AND NOT ends_with(constraint_name, '_pkey'))
EXCEPT SELECT source_db, table_name, constraint_kind, constraint_name
FROM catalog_constraints WHERE side = 'dest'
"""


def enum_labels(spark: SparkSession, folder: str) -> DataFrame:
    """List each enum's labels in declaration order, so the enum can be recreated."""
    return diff.enum_labels(Catalog.read(spark, folder))


ENUM_LABELS_SQL = """
SELECT source_db, side, enum_name, list(enum_label ORDER BY sort_order, enum_label) AS labels,
    count(*)::INT AS label_count
FROM catalog_enums GROUP BY ALL
"""


def enum_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Find enums that exist on only one side or whose labels differ."""
    return diff.enum_differences(Catalog.read(spark, folder))


ENUM_DIFF_SQL = """
SELECT source_db, enum_name,
    CASE WHEN theirs = [] THEN 'only_in_source' WHEN ours = [] THEN 'only_in_dest'
        ELSE 'labels_differ' END AS difference,
    list_filter(ours, lambda x: NOT list_contains(theirs, x)) AS missing_in_dest,
    list_filter(theirs, lambda x: NOT list_contains(ours, x)) AS extra_in_dest
FROM (
    SELECT source_db, enum_name,
        coalesce(list(enum_label ORDER BY enum_label) FILTER (side = 'source'), []) AS ours,
        coalesce(list(enum_label ORDER BY enum_label) FILTER (side = 'dest'), []) AS theirs
    FROM catalog_enums GROUP BY ALL
)
WHERE ours <> theirs
"""


def compare_status(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each shared table as identical, different in schema, or different in row count."""
    return diff.table_status(Catalog.read(spark, folder))


COMPARE_STATUS_SQL = f"""{WITH_CATALOG_SQL}
SELECT source_db, table_name, source_rows, dest_rows, count(difference) AS column_findings,
    count(*) FILTER (constraint_kind = 'index') AS missing_indexes,
    count(*) FILTER (constraint_kind = 'foreign_key') AS missing_foreign_keys,
    CASE WHEN column_findings + missing_indexes + missing_foreign_keys > 0 THEN 'schema_diff'
        WHEN source_rows <> dest_rows THEN 'row_count_diff' ELSE 'identical' END AS status
FROM shared
LEFT JOIN (FROM ({COLUMN_DIFF_SQL}) UNION ALL BY NAME FROM ({CONSTRAINT_DIFF_SQL}))
    USING (source_db, table_name)
GROUP BY source_db, table_name, source_rows, dest_rows
"""


def compare_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Write a report of all catalog differences and return the totals per database."""
    report_path = new_scratch_path(spark, "comparison")
    return compare.compare_catalogs(Catalog.read(spark, folder), report_path).summary


COMPARE_SUMMARY_SQL = f"""{WITH_CATALOG_SQL}
SELECT source_db, count(*) FILTER (NOT in_dest) AS only_in_source,
    count(*) FILTER (NOT in_source) AS only_in_dest, count(status) AS compared,
    count(*) FILTER (status <> 'identical') AS differing,
    count(*) FILTER (status = 'identical') AS identical,
    coalesce(any_value(enums), 0) AS enum_differences,
    only_in_source + only_in_dest + differing + enum_differences > 0 AS has_differences
FROM (SELECT DISTINCT source_db FROM catalog_tables)
LEFT JOIN table_pairs USING (source_db)
LEFT JOIN ({COMPARE_STATUS_SQL}) USING (source_db, table_name)
LEFT JOIN (SELECT source_db, count(*) AS enums FROM ({ENUM_DIFF_SQL}) GROUP BY 1) USING (source_db)
GROUP BY source_db
"""


def generated_columns(spark: SparkSession, folder: str) -> DataFrame:
    """List the generated columns a sync drops and the columns it copies, per source table."""
    return sync_columns.generated_columns(Catalog.read(spark, folder))


GENERATED_COLUMNS_SQL = f"""{WITH_CATALOG_SQL}
SELECT source_db, table_name,
    coalesce(list(column_name ORDER BY ordinal_position, column_name) FILTER (is_generated), [])
        AS dropped,
    coalesce(list(column_name ORDER BY ordinal_position, column_name) FILTER (NOT is_generated), [])
        AS kept,
    len(kept) > 0 AS comparable
FROM source_tables LEFT JOIN source_columns USING (source_db, table_name)
GROUP BY source_db, table_name
"""


def sync_blockers(spark: SparkSession, folder: str) -> DataFrame:
    """Find columns that could cause the next content sync to fail, with the reason for each."""
    return sync_columns.sync_blockers(Catalog.read(spark, folder))


SYNC_BLOCKERS_SQL = f"""{WITH_CATALOG_SQL}
SELECT source_db, table_name, column_name, 'missing_column' AS blocker
FROM column_pairs WHERE NOT s.is_generated AND d.side IS NULL
UNION ALL SELECT source_db, table_name, column_name, 'unfilled_column'
FROM column_pairs
WHERE coalesce(s.is_generated, true) AND d.is_nullable = 'NO' AND d.column_default IS NULL
UNION ALL SELECT c.source_db, table_name, column_name, 'missing_label'
FROM column_pairs c JOIN ({ENUM_DIFF_SQL}) e ON e.source_db = c.source_db AND enum_name = s.udt_name
WHERE NOT s.is_generated AND d.side IS NOT NULL
    AND difference = 'labels_differ' AND len(missing_in_dest) > 0
"""


def column_rename_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest likely column renames by matching source-only and target-only columns."""
    return renames.suggest_renames(Catalog.read(spark, folder))
