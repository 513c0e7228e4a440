"""Specs and loaders for the tables in a data folder, each stored as ``<name>.parquet``.

* ``src_accounts``, ``src_activity`` and ``src_stock`` form one source database.
* ``dst_accounts``, ``dst_activity`` and ``dst_stock`` form its stale target.
* ``catalog_tables``, ``catalog_columns``, ``catalog_constraints`` and ``catalog_enums`` are a
  catalog snapshot of a separate set of databases.
* ``sync_ledger`` and ``run_events`` hold the run history of those databases.
* ``WAREHOUSE_TABLES`` form an orders database with no declared keys or constraints.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from evenkeel.functions.content import Content
from evenkeel.operators.conform import drop_generated
from evenkeel.sources.parquet import ParquetSource
from evenkeel.sources.parquet_store import ParquetStore
from evenkeel.spec import ForeignKey, TableSpec
from evenkeel.workspace import new_scratch_path

WAREHOUSE_TABLES = (
    "region",
    "nation",
    "customer",
    "supplier",
    "part",
    "orders",
    "lineitem",
)

STOCK_KEY = ("item_no", "depot_code")
ACCOUNT_ROLES = {"account_role": ("admin", "member", "guest")}

ACCOUNT_SPONSOR = ForeignKey("account_sponsor", ("sponsor_id",), "accounts", ("id",))
ACTIVITY_ACCOUNT = ForeignKey("activity_account", ("account_id",), "accounts", ("id",))
ACTIVITY_STOCK = ForeignKey("activity_stock", STOCK_KEY, "stock", STOCK_KEY)

ACCOUNTS = TableSpec(
    key=("id",),
    defaults={"row_uuid": "uuid_generate_v4()", "last_seen": "now()"},
    json_columns=("profile",),
    foreign_keys=(ACCOUNT_SPONSOR,),
)
ACTIVITY = TableSpec(
    key=("id",),
    json_columns=("detail",),
    foreign_keys=(ACTIVITY_ACCOUNT, ACTIVITY_STOCK),
)
TARGET_STOCK = TableSpec(
    key=STOCK_KEY,
    not_null=("title",),
    max_length={"title": 60},
    enums={"stock_state": ("active", "held", "retired")},
    defaults={"currency": "'EUR'"},
)

SOURCE_SPECS = {"accounts": ACCOUNTS, "activity": ACTIVITY, "stock": TableSpec()}
TARGET_SPECS = {
    "accounts": ACCOUNTS,
    "activity": TableSpec(json_columns=("detail",)),
    "stock": TARGET_STOCK,
}

# For jobs that enforce the intended primary key on the source stock table.
KEYED_SPECS = {**SOURCE_SPECS, "stock": TableSpec(key=STOCK_KEY)}


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def load_table_pair(
    spark: SparkSession, folder: str, table: str
) -> tuple[DataFrame, DataFrame, Content]:
    """Return a table's source and target DataFrames and the ``Content`` used to compare them."""
    source_df = load(spark, folder, f"src_{table}")
    target_df = load(spark, folder, f"dst_{table}")
    spec = SOURCE_SPECS[table]
    content = Content.of(
        target_df.schema, spec.content_columns(source_df.columns), spec.json_columns
    )
    return source_df, target_df, content


def open_source_database(
    spark: SparkSession, folder: str, specs: Mapping[str, TableSpec] = SOURCE_SPECS
) -> ParquetSource:
    return ParquetSource.discover(
        spark, folder, prefix="src_", name="source", specs=specs
    )


def open_stale_target(
    spark: SparkSession, folder: str, specs: Mapping[str, TableSpec] = TARGET_SPECS
) -> ParquetSource:
    """Open the folder's target tables as a read-only source."""
    return ParquetSource.discover(
        spark, folder, prefix="dst_", name="target", specs=specs
    )


def open_selected_tables(
    spark: SparkSession,
    folder: str,
    files: Mapping[str, str],
    specs: Mapping[str, TableSpec] = SOURCE_SPECS,
) -> ParquetSource:
    """Open a subset of the folder's files as a source, with ``files`` keyed by table name."""
    paths = {table: table_path(folder, name) for table, name in files.items()}
    return ParquetSource(spark, paths, specs=specs)


def create_empty_target(spark: SparkSession) -> ParquetStore:
    return ParquetStore(spark, new_scratch_path(spark, "target"), name="target")


def create_working_target(
    spark: SparkSession,
    folder: str,
    *tables: str,
    keep_generated: bool = True,
    specs: Mapping[str, TableSpec] = TARGET_SPECS,
) -> ParquetStore:
    """Create a writable store seeded with the given tables from the stale target."""
    store = create_empty_target(spark)
    for table in tables:
        df = load(spark, folder, f"dst_{table}")
        spec = specs[table]
        schema = (df if keep_generated else drop_generated(df, spec)).schema
        path = table_path(folder, f"dst_{table}")
        store.adopt(table, path, schema, spec.restricted_to(schema.names))
    return store


def _normalize_json_sql(column: str) -> str:
    return f"coalesce(try(json_normalize({column}))::VARCHAR, {column})"


# Shared SQL fragments: the canonical expression for each compared accounts column, and CTEs that
# pack the compared columns of source and target accounts and activity into a `content` struct.
ACCOUNT_COLUMNS_SQL = {
    **{
        name: name
        for name in ("account_role", "avatar", "balance", "born", "display_name")
    },
    **{name: name for name in ("email", "is_active", "sponsor_id", "tags")},
    "profile": _normalize_json_sql("profile"),
    "score": "round(score, 8)",
}
_ACCOUNT_CONTENT_SQL = ", ".join(
    f"{name} := {expr}" for name, expr in ACCOUNT_COLUMNS_SQL.items()
)
_ACTIVITY_CONTENT_SQL = f"""account_id, action_name, item_no, depot_code, amount, occurred_at,
    latency := round(latency, 8), detail := {_normalize_json_sql("detail")}"""

WITH_CONTENT_SQL = f"""
WITH source_accounts AS (SELECT *, struct_pack({_ACCOUNT_CONTENT_SQL}) AS content FROM src_accounts),
dest_accounts AS (SELECT *, struct_pack({_ACCOUNT_CONTENT_SQL}) AS content FROM dst_accounts),
source_activity AS (SELECT *, struct_pack({_ACTIVITY_CONTENT_SQL}) AS content FROM src_activity),
dest_activity AS (SELECT *, struct_pack({_ACTIVITY_CONTENT_SQL}) AS content FROM dst_activity),
new_accounts AS (FROM source_accounts ANTI JOIN dest_accounts USING (content)),
new_activity AS (FROM source_activity ANTI JOIN dest_activity USING (content))
"""

# Source stock rows with a violation flag for each target constraint.
JUDGED_STOCK_SQL = """
SELECT *, null_key OR title IS NULL OR long_title OR big_count OR big_cost OR bad_label AS invalid
FROM (
    SELECT *, item_no IS NULL OR depot_code IS NULL AS null_key,
        coalesce(length(title) > 60, false) AS long_title,
        coalesce(on_hand NOT BETWEEN -2147483648 AND 2147483647, false) AS big_count,
        coalesce(abs(round(unit_cost::DECIMAL(30, 4), 2)) >= 10000000, false) AS big_cost,
        coalesce(stock_state NOT IN ('active', 'held', 'retired'), false) AS bad_label,
        EXISTS (FROM dst_stock d WHERE d.item_no = s.item_no AND d.depot_code = s.depot_code)
            AS present
    FROM src_stock s
)
"""
