"""Verify a target against its source. Missing columns and narrowed values fail verification."""

from dataclasses import dataclass
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, size, when

from evenkeel.catalog.diff import copy_state
from evenkeel.functions.content import Content
from evenkeel.history.ledger import ledger_attempts
from evenkeel.history.summaries import latest_successful_attempts
from evenkeel.operators.frames import local_frame, project
from evenkeel.operators.reconcile import (
    compare_bucket_checksums,
    count_matched_rows,
    align_types_for_comparison,
)
from evenkeel.plans.steps import resolve_comparison_content
from evenkeel.sources.base import Source
from evenkeel.threads import run_in_parallel
from evenkeel.workspace import save

_METRICS_SCHEMA = """table_name string, lost_columns array<string>, source_rows bigint, dest_rows bigint,
    matched_rows bigint"""


@dataclass(frozen=True)
class VerificationReport:
    """Persisted verification results, with one row per table."""

    tables: DataFrame

    @property
    def ok(self) -> bool:
        return self.tables.where(~col("verified")).isEmpty()


def verify_target(
    source: Source, target: Source, report_path: str, table: str | None = None
) -> VerificationReport:
    """Reconcile one table or all tables by row content, using the same comparison as a sync.

    Generated and target-only columns are ignored. A table is ``verified`` if every row on both
    sides is counted in ``matched_rows`` and it has no ``lost_columns``. If the target table does
    not exist, all content columns are reported as lost.
    """
    tables = source.tables() if table is None else [table]
    unmatched_counts = {
        f"{side}_only_rows": col(f"{side}_rows") - col("matched_rows")
        for side in ("source", "dest")
    }
    is_verified = sum(unmatched_counts.values(), size("lost_columns")) == 0
    report_df = _measure_tables(source, target, tables, exact=False).withColumns(
        unmatched_counts
    )
    return VerificationReport(
        save(report_df.withColumn("verified", is_verified), report_path)
    )


def verify_copy(source: Source, target: Source, report_path: str) -> DataFrame:
    """Write and return a report of source, target and ledger row counts for each source table.

    The three counts should be equal. ``ledger_rows`` is the count recorded by the table's latest
    successful attempt. ``differing_rows`` counts the rows on either side without an exact
    one-to-one match. Generated columns are compared if the target has them. If the target is
    missing any other column, all rows count as differing.
    """
    latest_attempts_df = latest_successful_attempts(
        ledger_attempts(target).where(col("source_db") == source.name)
    )
    matched_rows = when(size("lost_columns") == 0, col("matched_rows")).otherwise(0)
    report_df = (
        _measure_tables(source, target, source.tables(), exact=True)
        .join(latest_attempts_df, "table_name", "left")
        .select(
            "table_name",
            "source_rows",
            "dest_rows",
            col("rows_migrated").alias("ledger_rows"),
            (col("source_rows") + col("dest_rows") - 2 * matched_rows).alias(
                "differing_rows"
            ),
            copy_state(col("source_rows"), col("dest_rows")).alias("state"),
        )
    )
    return save(report_df, report_path)


def _measure_tables(
    source: Source, target: Source, tables: list[str], exact: bool
) -> DataFrame:
    def compute_metrics(table: str) -> dict[str, Any]:
        source_df = source.read(table)
        target_df = (
            target.read(table) if target.exists(table) else project(source_df, [])
        )
        missing_columns = set(
            source.spec(table).content_columns(source_df.columns)
        ) - set(target_df.columns)
        if exact:
            content = Content.identical(
                project(target_df, {*source_df.columns} & {*target_df.columns}).schema
            )
        else:
            content = resolve_comparison_content(
                source, target, table, source_df, target_df
            )
        counts = zip(
            ("source_rows", "dest_rows", "matched_rows"),
            _compute_match_counts(source_df, target_df, content),
        )
        return {
            "table_name": table,
            "lost_columns": sorted(missing_columns),
            **dict(counts),
        }

    return local_frame(
        source.spark,
        run_in_parallel(source.spark, compute_metrics, tables),
        _METRICS_SCHEMA,
    )


def _compute_match_counts(
    source_df: DataFrame, target_df: DataFrame, content: Content
) -> tuple[int, int, int]:
    """Return the source, target and matched row counts.

    Checksums need no shuffle, so row-level matching runs only if the checksums differ.
    """
    if not content.names:
        row_counts = source_df.count(), target_df.count()
        return *row_counts, min(row_counts)
    try:
        aligned = align_types_for_comparison(source_df, target_df, content)
    except AnalysisException:
        # A column has incompatible source and target types, so no rows can match.
        return source_df.count(), target_df.count(), 0
    totals = compare_bucket_checksums(*aligned, lit("all")).first()
    if not totals:
        return 0, 0, 0
    matched_rows = (
        totals.source_rows if totals.equal else count_matched_rows(*aligned).first()[0]
    )
    return totals.source_rows, totals.dest_rows, matched_rows
