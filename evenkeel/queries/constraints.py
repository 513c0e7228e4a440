"""Queries that validate source rows against the target's types, limits, keys and foreign keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from evenkeel.operators import checks, foreign_keys, hierarchy
from evenkeel.operators.conform import conform_to_schema
from evenkeel.operators.frames import union_all
from evenkeel.queries import dataset
from evenkeel.queries.dataset import (
    JUDGED_STOCK_SQL,
    STOCK_KEY,
    TARGET_STOCK,
    load,
    load_table_pair,
)

_FOREIGN_KEYS = [
    (table, fk)
    for table, spec in dataset.SOURCE_SPECS.items()
    for fk in spec.foreign_keys
]


def conform_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Conform source stock rows to the target schema, applying defaults and flagging overflows."""
    source_df, target_df, _ = load_table_pair(spark, folder, "stock")
    return conform_to_schema(
        source_df, target_df.schema, TARGET_STOCK.defaults, overflow_flag="overflowed"
    )


CONFORM_SCHEMA_SQL = f"""
SELECT item_no, depot_code, stock_state, title, if(big_count, NULL, on_hand)::INT AS on_hand,
    if(big_cost, NULL, round(unit_cost, 2))::DECIMAL(9, 2) AS unit_cost, 'EUR' AS currency,
    counted_on::DATE AS counted_on, big_count OR big_cost AS overflowed
FROM ({JUDGED_STOCK_SQL})
"""


def check_rows(spark: SparkSession, folder: str) -> DataFrame:
    """List source stock violations of the target's not-null, length and precision constraints."""
    source_df, target_df, _ = load_table_pair(spark, folder, "stock")
    rules = checks.value_rules(source_df.schema, target_df.schema, TARGET_STOCK)
    return checks.find_rule_violations(source_df, rules).select(
        *STOCK_KEY, "column_name", "rule_name"
    )


CHECK_ROWS_SQL = f"""
WITH s AS ({JUDGED_STOCK_SQL})
SELECT item_no, depot_code, 'item_no' AS column_name, 'not_null' AS rule_name
FROM s WHERE item_no IS NULL
UNION ALL SELECT item_no, depot_code, 'depot_code', 'not_null' FROM s WHERE depot_code IS NULL
UNION ALL SELECT item_no, depot_code, 'title', 'not_null' FROM s WHERE title IS NULL
UNION ALL SELECT item_no, depot_code, 'title', 'length' FROM s WHERE long_title
UNION ALL SELECT item_no, depot_code, 'on_hand', 'precision' FROM s WHERE big_count
UNION ALL SELECT item_no, depot_code, 'unit_cost', 'precision' FROM s WHERE big_cost
"""


def check_enum(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows for each account role and stock state missing from the target's enums."""
    enums = {"accounts": dataset.ACCOUNT_ROLES, "stock": TARGET_STOCK.enums}
    return union_all(
        checks.find_unknown_labels(load(spark, folder, f"src_{table}"), labels).select(
            lit(table).alias("table_name"), "*"
        )
        for table, labels in enums.items()
    )


CHECK_ENUM_SQL = """
SELECT 'accounts' AS table_name, 'account_role' AS column_name, account_role AS bad_label,
    count(*) AS bad_rows
FROM src_accounts WHERE account_role NOT IN ('admin', 'member', 'guest') GROUP BY account_role
UNION ALL SELECT 'stock', 'stock_state', stock_state, count(*)
FROM src_stock WHERE stock_state NOT IN ('active', 'held', 'retired') GROUP BY stock_state
"""


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """Find null and duplicate values in the source stock table's intended primary key."""
    return checks.find_key_violations(load(spark, folder, "src_stock"), STOCK_KEY)


CHECK_PRIMARY_KEY_SQL = """
SELECT item_no, depot_code,
    if(item_no IS NULL OR depot_code IS NULL, 'null_key', 'duplicate') AS problem,
    count(*) AS key_rows, count(DISTINCT s) AS distinct_rows
FROM src_stock s GROUP BY item_no, depot_code HAVING problem = 'null_key' OR key_rows > 1
"""


def fk_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Find the missing parent keys that prevent adding each foreign key to the target."""
    target_dfs = {
        table: load(spark, folder, f"dst_{table}") for table in dataset.TARGET_SPECS
    }
    return union_all(
        foreign_keys.find_orphan_keys(
            target_dfs[child], fk, target_dfs[fk.parent]
        ).select(
            lit(fk.name).alias("fk_name"),
            col(fk.parent_columns[0]).alias("parent_id"),
            (col("depot_code") if fk.parent == "stock" else lit(None)).alias(
                "depot_code"
            ),
            "orphan_rows",
        )
        for child, fk in _FOREIGN_KEYS
    )


_CHILD_ROWS_SQL = """
SELECT 'activity_account' AS fk_name, account_id AS parent_id, NULL::VARCHAR AS depot_code,
    account_id NOT IN (SELECT id FROM dst_accounts) AS orphan,
    account_id IN (SELECT id FROM src_accounts) AS at_source
FROM dst_activity WHERE account_id IS NOT NULL
UNION ALL SELECT 'account_sponsor', sponsor_id, NULL,
    sponsor_id NOT IN (SELECT id FROM dst_accounts), sponsor_id IN (SELECT id FROM src_accounts)
FROM dst_accounts WHERE sponsor_id IS NOT NULL
UNION ALL SELECT 'activity_stock', item_no, depot_code,
    NOT EXISTS (FROM dst_stock p WHERE p.item_no = a.item_no AND p.depot_code = a.depot_code),
    EXISTS (FROM src_stock p WHERE p.item_no = a.item_no AND p.depot_code = a.depot_code)
FROM dst_activity a WHERE item_no IS NOT NULL AND depot_code IS NOT NULL
"""

FK_ORPHANS_SQL = f"""
SELECT fk_name, parent_id, depot_code, count(*) AS orphan_rows
FROM ({_CHILD_ROWS_SQL}) WHERE orphan GROUP BY ALL
"""


def fk_readiness(spark: SparkSession, folder: str) -> DataFrame:
    """Check per foreign key whether backfilling parent rows would resolve the target's orphans."""
    target_dfs = {
        table: load(spark, folder, f"dst_{table}") for table in dataset.TARGET_SPECS
    }
    source_dfs = {
        table: load(spark, folder, f"src_{table}") for table in ("accounts", "stock")
    }
    return union_all(
        foreign_keys.check_foreign_key_readiness(
            target_dfs[child], fk, target_dfs[fk.parent], source_dfs[fk.parent]
        )
        for child, fk in _FOREIGN_KEYS
    )


FK_READINESS_SQL = f"""
SELECT fk_name, count(parent_id) AS child_rows, count(*) FILTER (orphan) AS orphan_rows,
    count(*) FILTER (orphan AND at_source) AS curable_rows,
    count(*) FILTER (orphan AND NOT at_source) AS lost_rows,
    CASE WHEN orphan_rows = 0 THEN 'holds' WHEN lost_rows = 0 THEN 'curable' ELSE 'broken' END
        AS verdict
FROM (VALUES ('activity_account'), ('activity_stock'), ('account_sponsor')) names(fk_name)
LEFT JOIN ({_CHILD_ROWS_SQL}) USING (fk_name) GROUP BY fk_name
"""


def row_load_order(spark: SparkSession, folder: str) -> DataFrame:
    """Assign source accounts to load waves so that each is loaded after its sponsor."""
    return hierarchy.compute_load_order(
        load(spark, folder, "src_accounts"), "id", "sponsor_id"
    )


ROW_LOAD_ORDER_SQL = """
WITH RECURSIVE placed AS (
    SELECT id, if(sponsor_id IS NULL, 'rooted', 'dangling') AS state,
        if(sponsor_id IS NULL, id, NULL) AS root_id, if(sponsor_id IS NULL, 0, NULL) AS wave
    FROM src_accounts WHERE sponsor_id IS NULL OR sponsor_id NOT IN (SELECT id FROM src_accounts)
    UNION ALL
    SELECT a.id, state, root_id, wave + 1 FROM src_accounts a JOIN placed p ON a.sponsor_id = p.id
)
SELECT id, coalesce(state, 'cyclic') AS state, root_id, wave
FROM src_accounts LEFT JOIN placed USING (id)
"""


def orphan_cascade(spark: SparkSession, folder: str) -> DataFrame:
    """Find target accounts that a cascading delete of orphans would remove, with activity counts."""
    activity_df = load(spark, folder, "dst_activity").select("account_id")
    accounts_df = load(spark, folder, "dst_accounts")
    orphans_df = hierarchy.find_cascading_orphans(
        accounts_df, "id", "sponsor_id", activity_df
    )
    return orphans_df.withColumnRenamed("child_rows", "activity_rows")


ORPHAN_CASCADE_SQL = """
WITH RECURSIVE removed AS (
    SELECT id, 1 AS round_no, sponsor_id AS missing_id
    FROM dst_accounts WHERE sponsor_id NOT IN (SELECT id FROM dst_accounts)
    UNION ALL
    SELECT a.id, round_no + 1, missing_id FROM dst_accounts a JOIN removed r ON a.sponsor_id = r.id
)
SELECT *, (SELECT count(*) FROM dst_activity WHERE account_id = id) AS activity_rows FROM removed
"""
