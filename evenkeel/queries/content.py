"""Queries for canonical values, row fingerprints and deltas between the source and target."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, to_json, when

from evenkeel.functions.canonical import canonical_scalar
from evenkeel.functions.json_text import canonical_json
from evenkeel.operators import delta, reconcile
from evenkeel.operators.frames import union_sides
from evenkeel.operators.scans import ensure_parallelism
from evenkeel.queries.dataset import (
    JUDGED_STOCK_SQL,
    STOCK_KEY,
    WITH_CONTENT_SQL,
    load,
    load_table_pair,
)
from evenkeel.workspace import materialize


def canonical_scalars(spark: SparkSession, folder: str) -> DataFrame:
    """Return each source account's date, timestamp, decimal and float values in canonical form."""
    accounts_df = load(spark, folder, "src_accounts")
    column_aliases = {
        "id": "id",
        "born": "born_text",
        "created_at": "created_text",
        "last_seen": "last_seen_text",
        "balance": "balance_text",
        "score": "score",
        "display_name": "display_name",
        "is_active": "is_active",
    }
    return accounts_df.select(
        *(
            canonical_scalar(col(column), accounts_df.schema[column].dataType).alias(
                name
            )
            for column, name in column_aliases.items()
        )
    )


CANONICAL_SCALARS_SQL = """
SELECT id, born::VARCHAR AS born_text,
    replace(strftime(created_at, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS created_text,
    replace(strftime(make_timestamp(epoch_us(last_seen)), '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '')
        || '+00:00' AS last_seen_text,
    balance::VARCHAR AS balance_text,
    if(abs(score) < 1e15, round(score, 8), score) AS score, display_name, is_active
FROM src_accounts
"""


def canonical_nested(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's profile and tags as canonical JSON, with a count of each value."""
    source_df, target_df, _ = load_table_pair(spark, folder, "accounts")
    accounts_df = ensure_parallelism(
        union_sides(source_df, target_df).select("side", "id", "profile", "tags")
    )
    canonical = col("canonical")
    normalized_df = accounts_df.withColumn(
        "canonical", canonical_json(col("profile"))
    ).select(
        "side",
        "id",
        coalesce(canonical, "profile").alias("profile_json"),
        when(col("profile").isNotNull(), canonical.isNotNull()).alias("parsed"),
        to_json("tags").alias("tags_json"),
    )
    counts_df = reconcile.with_value_counts(
        materialize(normalized_df, "canonical"),
        profile_matches="profile_json",
        tags_matches="tags_json",
    )
    return counts_df.select(
        "side",
        "id",
        "profile_json",
        "parsed",
        "profile_matches",
        "tags_json",
        "tags_matches",
    )


CANONICAL_NESTED_SQL = f"""{WITH_CONTENT_SQL}
SELECT side, id, content.profile AS profile_json, json_valid(profile) AS parsed,
    if(profile IS NULL, NULL, count(*) OVER (PARTITION BY content.profile)) AS profile_matches,
    to_json(tags)::VARCHAR AS tags_json,
    if(tags IS NULL, NULL, count(*) OVER (PARTITION BY tags)) AS tags_matches
FROM (SELECT 'source' AS side, * FROM source_accounts UNION ALL SELECT 'dest', * FROM dest_accounts)
"""


def row_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's SHA-256 content fingerprint and its match count on each side."""
    source_df, target_df, content = load_table_pair(spark, folder, "accounts")
    return reconcile.count_fingerprint_matches(source_df, target_df, ["id"], content)


# Covers every output column except the digest.
FINGERPRINT_MATCHES_SQL = f"""{WITH_CONTENT_SQL}
SELECT side, id,
    count(*) FILTER (side = 'source') OVER (PARTITION BY content) AS source_matches,
    count(*) FILTER (side = 'dest') OVER (PARTITION BY content) AS dest_matches
FROM (SELECT 'source' AS side, * FROM source_accounts UNION ALL SELECT 'dest', * FROM dest_accounts)
"""


def delta_by_content(spark: SparkSession, folder: str) -> DataFrame:
    """Find source accounts with no content match in the target, regardless of id."""
    return delta.missing_by_content(*load_table_pair(spark, folder, "accounts"))


DELTA_BY_CONTENT_SQL = (
    f"{WITH_CONTENT_SQL} SELECT * EXCLUDE (content) FROM new_accounts"
)


def stale_target_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Find outdated and deleted rows that remain in the append-only activity replica."""
    source_df, target_df, content = load_table_pair(spark, folder, "activity")
    return delta.missing_by_content(target_df, source_df, content)


STALE_TARGET_ROWS_SQL = f"""{WITH_CONTENT_SQL}
SELECT * EXCLUDE (content) FROM dest_activity ANTI JOIN source_activity USING (content)
"""


def delta_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Find source stock rows whose composite key is missing from the target."""
    source_df, target_df, _ = load_table_pair(spark, folder, "stock")
    return delta.find_missing_by_key(source_df, target_df, STOCK_KEY, nullable=False)


DELTA_BY_KEY_SQL = (
    "SELECT * FROM src_stock ANTI JOIN dst_stock USING (item_no, depot_code)"
)


def key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find changed stock rows whose key exists in the target, which would fail a content sync."""
    source_df, target_df, content = load_table_pair(spark, folder, "stock")
    conflicts_df = delta.find_key_conflicts(source_df, target_df, STOCK_KEY, content)
    return conflicts_df.select(*STOCK_KEY, "updated_at", "changed_columns")


KEY_CONFLICTS_SQL = f"""
SELECT item_no, depot_code, updated_at, list_filter([
        if(s.counted_on::DATE IS DISTINCT FROM d.counted_on, 'counted_on', NULL),
        if(big_count OR s.on_hand IS DISTINCT FROM d.on_hand, 'on_hand', NULL),
        if(s.stock_state IS DISTINCT FROM d.stock_state, 'stock_state', NULL),
        if(s.title IS DISTINCT FROM d.title, 'title', NULL),
        if(big_cost OR round(s.unit_cost, 2) IS DISTINCT FROM d.unit_cost, 'unit_cost', NULL)
    ], lambda name: name IS NOT NULL) AS changed_columns
FROM ({JUDGED_STOCK_SQL}) s JOIN dst_stock d USING (item_no, depot_code)
WHERE len(changed_columns) > 0
"""
