"""Aggregations and lookups over a ledger with one row per table attempt."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    max_by,
    percentile_approx,
    regexp_replace,
    row_number,
    struct,
    substring_index,
)

from evenkeel.catalog.snapshot import TABLE_KEY
from evenkeel.functions.columns import coalesce_zero, sum_or_zero
from evenkeel.history.terms import (
    COMPLETED,
    FAILED,
    attempt_duration_seconds,
    has_status,
)

DURATION_QUANTILES = {"p50_s": 0.5, "p90_s": 0.9, "p99_s": 0.99}

# The relative rank error of the approximate quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def outcome_totals() -> list[Column]:
    """Return the ``attempts``, ``completed``, ``failed`` and ``total_rows`` aggregate expressions.

    ``total_rows`` includes only completed attempts.
    """
    return [
        count("*").alias("attempts"),
        count_if(has_status(COMPLETED)).alias("completed"),
        count_if(has_status(FAILED)).alias("failed"),
        sum_or_zero("rows_migrated", has_status(COMPLETED)).alias("total_rows"),
    ]


def totals_by(ledger: DataFrame, *keys: str) -> DataFrame:
    """Return ``outcome_totals`` and the latest start time, grouped by ``keys``."""
    last_started_at = F.max("started_at").alias("last_started_at")
    return ledger.groupBy(*keys).agg(*outcome_totals(), last_started_at)


def summary(ledger: DataFrame, *keys: str) -> DataFrame:
    """Return totals and distinct table and database counts by ``keys``, or one row without keys."""
    # Two distinct counts expand the input threefold, so pre-aggregate attempts by table first.
    return (
        totals_by(ledger, *keys, *TABLE_KEY)
        .groupBy(*keys)
        .agg(
            *(
                sum_or_zero(c).alias(c)
                for c in ("attempts", "completed", "failed", "total_rows")
            ),
            count_distinct("table_name").alias("unique_tables"),
            count_distinct("source_db").alias("source_databases"),
        )
    )


def recent_attempts(
    ledger: DataFrame, limit: int = 100, table: str | None = None
) -> DataFrame:
    """Return the most recent attempts formatted for reporting, optionally filtered to one table."""
    if table is not None:
        ledger = ledger.where(col("table_name") == table)
    newest_first = (desc("started_at"), desc("id"))
    completed_minute = substring_index(col("completed_at").cast("string"), ":", 2)
    # The unpartitioned window is safe because it only ranks the rows left after the limit.
    return (
        ledger.orderBy(*newest_first)
        .limit(limit)
        .select(
            row_number().over(Window.orderBy(*newest_first)).alias("rank_no"),
            "id",
            "source_db",
            "table_name",
            "migration_type",
            "status",
            "started_at",
            coalesce_zero("rows_migrated").alias("rows_migrated"),
            coalesce(completed_minute, lit("N/A")).alias("completed_text"),
        )
    )


def latest_successful_attempts(ledger: DataFrame) -> DataFrame:
    """Return the most recently completed attempt for each table, breaking ties by highest ID."""
    attempt = struct(
        "id",
        "source_host",
        "migration_type",
        "completed_at",
        "rows_migrated",
        "target_schema",
    )
    latest = max_by(attempt, struct("completed_at", "id"))
    return (
        ledger.where(has_status(COMPLETED))
        .groupBy(*TABLE_KEY)
        .agg(latest.alias("latest"))
        .select(*TABLE_KEY, "latest.*")
    )


def error_classes(ledger: DataFrame) -> DataFrame:
    """Group failures by the error's first line, masking quoted strings as ? and numbers as #."""
    first_line = substring_index(coalesce("error_message", lit("")), "\n", 1)
    pattern = regexp_replace(regexp_replace(first_line, '"[^"]*"', "?"), "[0-9]+", "#")
    return (
        ledger.where(has_status(FAILED))
        .groupBy(pattern.alias("error_class"))
        .agg(
            count("*").alias("failures"),
            count_distinct("source_db").alias("source_databases"),
            F.min("started_at").alias("first_seen"),
            F.max("started_at").alias("last_seen"),
            F.min("id").alias("example_id"),
        )
    )


def duration_percentiles(ledger: DataFrame) -> DataFrame:
    """Return approximate duration percentiles of completed attempts by host and migration type."""
    probabilities = list(DURATION_QUANTILES.values())
    quantiles = percentile_approx("duration", probabilities, _QUANTILE_ACCURACY)
    return (
        ledger.withColumn("duration", attempt_duration_seconds())
        .where(has_status(COMPLETED) & (col("duration") >= 0))
        .groupBy("source_host", "migration_type")
        .agg(
            count("*").alias("attempts"),
            F.max("duration").alias("max_s"),
            *(quantiles[i].alias(name) for i, name in enumerate(DURATION_QUANTILES)),
        )
    )
