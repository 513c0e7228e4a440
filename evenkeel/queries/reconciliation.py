"""Exact and approximate reconciliation of source and target rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, trunc

from evenkeel.functions.columns import floor_div
from evenkeel.functions.content import Content
from evenkeel.operators import estimates, key_filter, key_ranges, matching, reconcile
from evenkeel.queries.dataset import (
    ACCOUNT_COLUMNS_SQL,
    WITH_CONTENT_SQL,
    load,
    load_table_pair,
)
from evenkeel.workspace import materialize


def row_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Find missing, deleted and changed accounts and list the columns that differ."""
    source, dest, content = load_table_pair(spark, folder, "accounts")
    return reconcile.find_row_differences(source, dest, ["id"], content)


_CHANGED_SQL = ", ".join(
    f"if(s.id = d.id AND s.content.{name} IS DISTINCT FROM d.content.{name}, '{name}', NULL)"
    for name in sorted(ACCOUNT_COLUMNS_SQL)
)

ROW_RECONCILE_SQL = f"""{WITH_CONTENT_SQL}
SELECT coalesce(s.id, d.id) AS id,
    CASE WHEN d.id IS NULL THEN 'missing_in_dest' WHEN s.id IS NULL THEN 'missing_in_source'
        ELSE 'changed' END AS state,
    list_filter([{_CHANGED_SQL}], lambda name: name IS NOT NULL) AS changed_columns
FROM source_accounts s FULL JOIN dest_accounts d ON s.id = d.id
WHERE s.content IS DISTINCT FROM d.content
"""


def column_mismatch_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count mismatches per column for accounts present in both source and target."""
    source, dest, content = load_table_pair(spark, folder, "accounts")
    return reconcile.count_column_mismatches(source, dest, ["id"], content)


COLUMN_MISMATCH_COUNTS_SQL = WITH_CONTENT_SQL + " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS compared,
        count(*) FILTER (s.content.{name} IS DISTINCT FROM d.content.{name}) AS mismatches,
        count(*) FILTER (s.{name} IS NULL AND d.{name} IS NOT NULL) AS null_in_source_only,
        count(*) FILTER (d.{name} IS NULL AND s.{name} IS NOT NULL) AS null_in_dest_only
    FROM source_accounts s JOIN dest_accounts d USING (id)
    """ for name in ACCOUNT_COLUMNS_SQL)


def copy_count_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Find activity rows whose duplicate counts differ between source and target."""
    return reconcile.find_duplicate_count_mismatches(
        *load_table_pair(spark, folder, "activity"), example="id"
    )


COPY_COUNT_DIFF_SQL = f"""{WITH_CONTENT_SQL}
SELECT first_id, source_copies, dest_copies
FROM (
    SELECT content, min(id) AS first_id, count(*) AS source_copies FROM source_activity GROUP BY 1
)
JOIN (SELECT content, count(*) AS dest_copies FROM dest_activity GROUP BY 1) USING (content)
WHERE source_copies <> dest_copies
"""


def range_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Compare source and target account checksums in ranges of 100 ids to locate mismatches."""
    source, dest, content = load_table_pair(spark, folder, "accounts")
    content_with_key = Content.of(
        dest.schema, ["id", *content.names], content.json_columns
    )
    checksums = reconcile.compare_bucket_checksums(
        source, dest, content_with_key, floor_div(col("id"), 100)
    )
    return checksums.withColumnsRenamed({"bucket": "range_no", "equal": "ranges_match"})


# Covers every result column except the checksum values.
RANGE_MATCHES_SQL = f"""{WITH_CONTENT_SQL}
SELECT floor(id / 100)::BIGINT AS range_no, count(s.content) AS source_rows,
    count(d.content) AS dest_rows,
    bool_and(s.content IS NOT DISTINCT FROM d.content) AS ranges_match
FROM source_accounts s FULL JOIN dest_accounts d USING (id) GROUP BY 1
"""


def control_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compare activity row counts and amounts by month and action, with subtotals for sign-off."""
    month = trunc(col("occurred_at").cast("date"), "month")
    source, dest = (
        load(spark, folder, name).withColumn("month_start", month)
        for name in ("src_activity", "dst_activity")
    )
    levels = [("month", "month_start"), ("action", "action_name")]
    return reconcile.compute_control_totals(source, dest, levels, "amount")


CONTROL_TOTALS_SQL = """
SELECT ['action', 'month', 'all'][1 + grouping(month_start) + grouping(action_name)] AS total_level,
    month_start, action_name,
    count(*) FILTER (is_source) AS source_rows, count(*) FILTER (NOT is_source) AS dest_rows,
    coalesce(sum(amount) FILTER (is_source), 0) AS source_amount,
    coalesce(sum(amount) FILTER (NOT is_source), 0) AS dest_amount,
    source_rows = dest_rows AND source_amount = dest_amount AS balanced
FROM (
    SELECT *, date_trunc('month', occurred_at)::DATE AS month_start FROM (
        SELECT true AS is_source, * FROM src_activity
        UNION ALL BY NAME SELECT false AS is_source, * FROM dst_activity
    )
)
GROUP BY ROLLUP (month_start, action_name)
"""


def changed_row_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Match each stale row in the keyless activity replica to its likely newer version, if any."""
    source, dest, content = load_table_pair(spark, folder, "activity")
    return matching.match_changed_rows(
        source, dest, content, key="id", time_column="occurred_at"
    )


def approx_delta_size(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct activity rows to sync from source and target sketches."""
    return estimates.estimate_delta(*load_table_pair(spark, folder, "activity"))


EXACT_DELTA_SIZE_SQL = f"""{WITH_CONTENT_SQL}
SELECT (SELECT count(*) FROM src_activity) AS source_rows,
    (SELECT count(*) FROM dst_activity) AS dest_rows,
    (SELECT count(DISTINCT content) FROM source_activity) AS source_distinct,
    (SELECT count(DISTINCT content) FROM dest_activity) AS dest_distinct,
    (SELECT count(DISTINCT content) FROM new_activity) AS new_distinct
"""


def approx_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile nulls and approximate distinct counts per activity column in source and target."""
    source, dest, _ = load_table_pair(spark, folder, "activity")
    return estimates.profile_both_sides(source, dest)


def approx_missing_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find nearly all accounts missing from the target using a stored Bloom filter of its ids."""
    source, dest, _ = load_table_pair(spark, folder, "accounts")
    bloom_filter = materialize(key_filter.build_key_filter(dest, ["id"]), "key-filter")
    return key_filter.find_definitely_missing(
        source.select("id", "created_at"), ["id"], bloom_filter
    )


def sampled_verification(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the fraction of source activity rows missing from the target using a 10% sample."""
    source, dest, content = load_table_pair(spark, folder, "activity")
    return estimates.estimate_missing_fraction(
        source, dest, ["id"], content, fraction=0.1
    )


def balanced_key_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Split account ids into 16 ranges with roughly equal row counts, despite gaps in the ids."""
    return key_ranges.compute_balanced_ranges(
        load(spark, folder, "src_accounts"), "id", 16
    )
