"""Dry runs that report what a copy or sync would do without modifying the source or target."""

from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit

from evenkeel.catalog import impact
from evenkeel.catalog.definitions import build_target_column_definitions
from evenkeel.catalog.snapshot import Catalog
from evenkeel.operators.conform import cast_to_target_types
from evenkeel.operators.frames import local_frame, project
from evenkeel.operators.reconcile import compute_delta_size
from evenkeel.plans.steps import resolve_comparison_content
from evenkeel.sources.base import Source
from evenkeel.threads import run_in_parallel
from evenkeel.workspace import save

_METRICS_SCHEMA = """table_name string, action string, source_rows bigint, dest_rows bigint,
    rows_to_insert bigint, count_guess bigint, columns_to_add int"""


@dataclass(frozen=True)
class RiskReport:
    """A saved risk report with one row per database."""

    databases: DataFrame

    @property
    def all_safe(self) -> bool:
        return self.databases.where(~col("is_safe")).isEmpty()


def preview_full_copy(
    catalog: Catalog, report_path: str, table: str | None = None
) -> DataFrame:
    """Report the rows a full copy would add and remove, optionally filtered by table name."""
    tables = impact.full_copy_impact(catalog)
    if table is not None:
        tables = tables.where(col("table_name") == table)
    return save(tables, report_path)


def assess_risk(catalog: Catalog, report_path: str) -> RiskReport:
    """Report whether each database's full copy is safe to run, with warnings if it is not."""
    return RiskReport(save(impact.database_risk(catalog), report_path))


def write_definitions(
    catalog: Catalog, namespace: str, path: str, *, keep_generated: bool = True
) -> DataFrame:
    """Write and return the column definitions that a copy can use to create its target tables."""
    return save(
        build_target_column_definitions(
            catalog, namespace, keep_generated=keep_generated
        ),
        path,
    )


def preview_sync_by_counts(catalog: Catalog, folder: str) -> DataFrame:
    """Preview a sync from catalog metadata. Write ``tables`` and ``totals``; return ``tables``."""
    tables = save(impact.sync_impact(catalog), f"{folder}/tables")
    save(impact.sync_totals(tables), f"{folder}/totals")
    return tables


def preview_sync(
    source: Source, target: Source, report_path: str, table: str | None = None
) -> DataFrame:
    """Report the exact number of rows a content sync would append, for one table or all tables.

    ``count_guess`` is an estimate from the row count difference, so it misses changed rows.
    """
    tables = source.tables() if table is None else [table]
    metrics = run_in_parallel(
        source.spark, lambda name: _measure_table(source, target, name), tables
    )
    has_changes = (col("rows_to_insert") > 0) | (col("columns_to_add") > 0)
    report = local_frame(source.spark, metrics, _METRICS_SCHEMA).withColumns(
        {
            "count_guess": greatest(col("source_rows") - col("dest_rows"), lit(0)),
            "outcome": impact.sync_outcome(col("action") == impact.CREATE, has_changes),
        }
    )
    return save(report, report_path)


def _measure_table(source: Source, target: Source, table: str) -> dict[str, Any]:
    source_df = source.read(table)
    if not target.exists(table):
        source_count = source.count(table)
        insert_count = (
            source_count if source.spec(table).content_columns(source_df.columns) else 0
        )
        return _build_record(
            table, impact.CREATE, (source_count, 0, insert_count), columns_to_add=0
        )

    target_df = target.read(table)
    content = resolve_comparison_content(source, target, table, source_df, target_df)
    if content.names:
        comparison_df = cast_to_target_types(
            project(source_df, content.names), target_df.schema
        )
        row_counts = compute_delta_size(comparison_df, target_df, content).first()
    else:
        row_counts = (source.count(table), target.count(table), 0)
    return _build_record(
        table,
        "insert",
        row_counts,
        len(set(source_df.columns) - set(target_df.columns)),
    )


def _build_record(
    table: str, action: str, row_counts: tuple[int, ...], columns_to_add: int
) -> dict[str, Any]:
    counts = dict(zip(("source_rows", "dest_rows", "rows_to_insert"), row_counts))
    return {
        "table_name": table,
        "action": action,
        "columns_to_add": columns_to_add,
        **counts,
    }
