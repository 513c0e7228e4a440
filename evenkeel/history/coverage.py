"""Reconcile run history with the catalogs: freshness, row counts and incomplete tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, struct, when

from evenkeel.catalog.snapshot import TABLE_KEY, Catalog
from evenkeel.functions.columns import first_matching_label, sum_or_zero
from evenkeel.functions.times import seconds_between
from evenkeel.history import terms
from evenkeel.history.events import last_event
from evenkeel.history.incidents import START_ORDER
from evenkeel.history.terms import COMPLETED, has_status, has_event_kind
from evenkeel.operators.frames import DEST, SOURCE
from evenkeel.operators.skew import lookup
from evenkeel.operators.timeline import Timeline, running_max


def sync_eligibility(catalog: Catalog, ledger: DataFrame) -> DataFrame:
    """Mark a source table as eligible for sync if its latest success came from its current host."""
    last_success = col("last")
    latest_successes = (
        ledger.where(has_status(COMPLETED))
        .groupBy(*TABLE_KEY)
        .agg(F.max(struct("completed_at", "id", "source_host")).alias("last"))
    )
    reasons = {
        "never_completed": last_success.isNull(),
        "same_host": last_success["source_host"].eqNullSafe(col("db_host")),
    }
    reason = first_matching_label(reasons, "host_changed")
    return (
        catalog.base_tables(SOURCE)
        .join(latest_successes, TABLE_KEY, "left")
        .select(*TABLE_KEY, last_success["id"].alias("last_id"), reason.alias("reason"))
        .withColumn("eligible", col("reason") == "same_host")
    )


def freshness(
    catalog: Catalog, ledger: DataFrame, max_age_s: float = 86_400
) -> DataFrame:
    """Return the time since each source table was last copied, as of the latest ledger entry."""
    completed_at = col("completed_at")
    successes = ledger.where(has_status(COMPLETED) & completed_at.isNotNull())
    gaps = (
        Timeline.of(
            successes.select(*TABLE_KEY, completed_at, "id"),
            TABLE_KEY,
            ["completed_at", "id"],
        )
        .before(previous=running_max(completed_at))
        .rows.groupBy(*TABLE_KEY)
        .agg(
            F.max(completed_at).alias("last_success_at"),
            F.max(seconds_between(col("previous"), completed_at)).alias(
                "longest_gap_s"
            ),
        )
    )
    as_of = ledger.agg(F.max(greatest("started_at", completed_at))).scalar()
    age = seconds_between(col("last_success_at"), as_of).alias("age_s")
    states = {"never": col("age_s").isNull(), "stale": col("age_s") > max_age_s}
    return (
        catalog.base_tables(SOURCE)
        .join(gaps, TABLE_KEY, "left")
        .select(*TABLE_KEY, "last_success_at", age, "longest_gap_s")
        .withColumn("state", first_matching_label(states, "fresh"))
    )


def audit_row_counts(catalog: Catalog, ledger: DataFrame) -> DataFrame:
    """Check each target table's row count against the rows loaded since it was last replaced."""
    target_key = [*TABLE_KEY, "table_schema"]
    loads = ledger.where(has_status(COMPLETED)).select(
        *TABLE_KEY,
        *START_ORDER,
        "rows_migrated",
        col("target_schema").alias("table_schema"),
        col("migration_type").isin(*terms.REPLACING_MODES).alias("replaces"),
    )
    expected_counts = (
        Timeline.of(loads, target_key, START_ORDER)
        .after(replaced=running_max(when(col("replaces"), True)))
        .rows.groupBy(*target_key)
        .agg(
            sum_or_zero("rows_migrated", col("replaced").isNull()).alias(
                "expected_rows"
            )
        )
    )
    expected = col("expected_rows")
    actual = col("row_count")
    verdicts = {
        "untracked": expected.isNull(),
        "uncounted": actual.isNull(),
        "surplus": actual > expected,
        "shortfall": actual < expected,
    }
    verdict = first_matching_label(verdicts, "match").alias("verdict")
    return (
        catalog.base_tables(DEST)
        .join(expected_counts, target_key, "left")
        .select(*TABLE_KEY, expected, actual.alias("actual_rows"), verdict)
    )


def incomplete_tables(catalog: Catalog, events: DataFrame) -> DataFrame:
    """Return the tables not completed by each database's latest full run, with the ``reason``."""
    is_full_run = col("migration_type").isin(*terms.WHOLE_DATABASE_MODES)
    latest_runs = (
        events.where(has_event_kind(terms.RUN_START) & is_full_run)
        .groupBy("source_db")
        .agg(last_event(terms.RUN_START, "run_id")["run_id"].alias("run_id"))
    )
    finish = last_event(terms.TABLE_FINISH, "status")
    outcomes = {"interrupted": finish.isNull(), "done": finish["status"] == COMPLETED}
    attempted_tables = (
        events.where(
            has_event_kind(terms.TABLE_START, terms.PROGRESS, terms.TABLE_FINISH)
        )
        .groupBy("run_id", "table_name")
        .agg(first_matching_label(outcomes, "failed").alias("reason"))
    )
    return (
        lookup(catalog.base_tables(SOURCE), latest_runs, ["source_db"])
        .where(col("run_id").isNotNull())
        .join(attempted_tables, ["run_id", "table_name"], "left")
        .fillna({"reason": "not_started"})
        .where(col("reason") != "done")
        .select(*TABLE_KEY, "run_id", "reason", col("row_count").alias("source_rows"))
    )
