"""Estimate the impact and risk of a copy on each target from catalog metadata."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    desc,
    greatest,
    lit,
    row_number,
    size,
    struct,
    when,
)

from evenkeel.catalog import dependencies, diff
from evenkeel.catalog.snapshot import TABLE_KEY, Catalog
from evenkeel.functions.columns import (
    all_matching_labels,
    any_of,
    first_matching_label,
    coalesce_zero,
)

# Exceeding these thresholds raises the risk level of a table or a full database copy.
MEDIUM_RISK_ROWS = 1_000_000
HIGH_RISK_ROWS = 10_000_000
UNSAFE_TOTAL_ROWS = 50_000_000
MEDIUM_RISK_FK_COUNT = 5

LOW = "low"
MEDIUM = "medium"
HIGH = "high"
CRITICAL = "critical"

CREATE = "create"
OUTCOMES = ("to_create", "to_modify", "unchanged")


def table_risk(source_rows: Column, *, high: Column, medium: Column) -> Column:
    """Return the highest risk level triggered by the row count, ``high`` or ``medium``."""
    levels = {
        HIGH: high | (source_rows > HIGH_RISK_ROWS),
        MEDIUM: medium | (source_rows > MEDIUM_RISK_ROWS),
    }
    return first_matching_label(levels, LOW)


def overall_risk(total_rows: Column) -> Column:
    """Aggregate a run's tables to their highest ``risk_level``, or high if the run is too large."""
    is_high_risk = (total_rows > UNSAFE_TOTAL_ROWS) | (_count_tables_at_risk(HIGH) > 0)
    return first_matching_label(
        {HIGH: is_high_risk, MEDIUM: _count_tables_at_risk(MEDIUM) > 0}, LOW
    )


def full_copy_impact(catalog: Catalog) -> DataFrame:
    """Return the number of rows a full copy would insert and delete in each target table."""
    fk_counts = (
        catalog.source_foreign_keys()
        .groupBy(*TABLE_KEY)
        .agg(
            count_distinct(struct("constraint_name", "column_name")).alias("fk_entries")
        )
    )
    inserted = col("source_rows")
    deleted = col("dest_rows")
    fk_entries = coalesce_zero("fk_entries")
    risk = table_risk(
        inserted, high=deleted > 0, medium=fk_entries > MEDIUM_RISK_FK_COUNT
    )
    return (
        _filter_source_tables(diff.table_pairs(catalog))
        .join(fk_counts, TABLE_KEY, "left")
        .select(
            *TABLE_KEY,
            _action("recreate"),
            inserted.alias("rows_to_insert"),
            deleted.alias("rows_to_delete"),
            (inserted - deleted).alias("net_change"),
            fk_entries.alias("fk_entries"),
            risk.alias("risk_level"),
        )
    )


def sync_impact(catalog: Catalog) -> DataFrame:
    """Return each table's column changes for a sync, with inserts estimated from row counts.

    The estimate misses updated rows; ``plans.preview.preview_sync`` measures them from the data.
    """
    estimated_inserts = greatest(col("source_rows") - col("dest_rows"), lit(0))
    changes = {
        "rows_to_insert": estimated_inserts,
        "columns_to_add": size(diff.MISSING_IN_DEST).cast("bigint"),
        "columns_to_remove": size(diff.MISSING_IN_SOURCE).cast("bigint"),
        "columns_to_modify": size(diff.TYPE_MISMATCH).cast("bigint"),
    }
    outcome = sync_outcome(
        col("presence") != diff.IN_BOTH, any_of(count > 0 for count in changes.values())
    )
    risk = table_risk(
        col("source_rows"),
        high=changes["columns_to_modify"] > 0,
        medium=changes["columns_to_remove"] > 0,
    )
    return _filter_source_tables(diff.with_column_changes(catalog)).select(
        *TABLE_KEY,
        _action("insert"),
        *(count.alias(name) for name, count in changes.items()),
        outcome.alias("outcome"),
        risk.alias("risk_level"),
    )


def sync_outcome(is_missing: Column, has_changes: Column) -> Column:
    to_create, to_modify, unchanged = OUTCOMES
    return first_matching_label(
        {to_create: is_missing, to_modify: has_changes}, unchanged
    )


def sync_totals(impact: DataFrame) -> DataFrame:
    """Aggregate ``sync_impact`` output per database."""
    return impact.groupBy("source_db").agg(
        F.count("*").alias("total_tables"),
        *(count_if(col("outcome") == outcome).alias(outcome) for outcome in OUTCOMES),
        F.sum("rows_to_insert").alias("total_rows"),
        overall_risk(F.sum("rows_to_insert")).alias("risk_level"),
    )


def database_risk(catalog: Catalog) -> DataFrame:
    """Return the overall risk and ``critical_warnings`` for a full copy of each database.

    A copy is safe if it has no warnings: no foreign key cycles and at most ``UNSAFE_TOTAL_ROWS``
    rows.
    """
    totals = (
        full_copy_impact(catalog)
        .groupBy("source_db")
        .agg(
            F.count("*").alias("total_tables"),
            count_if(col("action") == CREATE).alias("to_create"),
            _count_tables_at_risk(HIGH).alias("high_tables"),
            _count_tables_at_risk(MEDIUM).alias("medium_tables"),
            F.sum("rows_to_insert").alias("total_rows"),
            overall_risk(F.sum("rows_to_insert")).alias("risk_level"),
        )
    )
    cyclic_dbs = (
        dependencies.cycles(catalog)
        .groupBy("source_db")
        .agg(lit(True).alias("has_cycle"))
    )
    has_cycle = col("has_cycle").isNotNull()
    warnings = {
        "foreign keys form a cycle": has_cycle,
        f"more than {UNSAFE_TOTAL_ROWS:,} rows": col("total_rows") > UNSAFE_TOTAL_ROWS,
    }
    return totals.join(cyclic_dbs, "source_db", "left").select(
        *totals.drop("risk_level").columns,
        has_cycle.alias("has_cycle"),
        when(has_cycle, CRITICAL).otherwise(col("risk_level")).alias("risk_level"),
        (~any_of(warnings.values())).alias("is_safe"),
        all_matching_labels(warnings).alias("critical_warnings"),
    )


def largest_risky_tables(catalog: Catalog, limit: int = 10) -> DataFrame:
    """Return the largest tables per database and full-copy risk level, excluding low risk."""
    group_keys = ["source_db", "risk_level"]
    risky_tables = (
        full_copy_impact(catalog)
        .where(col("risk_level") != LOW)
        .select(*group_keys, "table_name", col("rows_to_insert").alias("source_rows"))
    )
    # Spark pushes the row_number limit below the shuffle, so each task emits only its local top N.
    size_window = Window.partitionBy(*group_keys).orderBy(
        desc("source_rows"), "table_name"
    )
    top_tables = risky_tables.withColumn(
        "rank_no", row_number().over(size_window)
    ).where(col("rank_no") <= limit)
    level_counts = risky_tables.groupBy(*group_keys).agg(
        F.count("*").alias("level_tables")
    )
    return top_tables.join(level_counts, group_keys).select(
        *group_keys, "rank_no", "table_name", "source_rows", "level_tables"
    )


def _filter_source_tables(pairs: DataFrame) -> DataFrame:
    return pairs.where(col("presence") != diff.ONLY_IN_DEST)


def _action(action_if_exists: str) -> Column:
    return (
        when(col("presence") == diff.IN_BOTH, action_if_exists)
        .otherwise(CREATE)
        .alias("action")
    )


def _count_tables_at_risk(level: str) -> Column:
    return count_if(col("risk_level") == level)
