"""Dry-run a sync or key-based copy on live stores, running its validations without loading data."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, size, struct, when
from pyspark.sql.types import StructType

from evenkeel.catalog import impact
from evenkeel.errors import ConstraintError, SchemaError
from evenkeel.functions.columns import any_null, any_of, sum_or_zero
from evenkeel.operators import checks
from evenkeel.operators.conform import (
    cast_to_field,
    drop_generated,
    cast_to_target_types,
)
from evenkeel.operators.frames import local_frame, project
from evenkeel.plans.copy import find_new_rows_by_key
from evenkeel.plans.steps import (
    get_declared_key,
    require_new_keys,
    validate_table_constraints,
    get_columns_to_write,
)
from evenkeel.plans.sync import find_new_rows_by_content
from evenkeel.sources.base import Source
from evenkeel.threads import run_in_parallel
from evenkeel.workspace import ScratchSpace, save

WOULD_COMPLETE = "would_complete"
WOULD_FAIL = "would_fail"
UNREADABLE = "unreadable"

_FINDINGS_SCHEMA = """table_name string, action string, source_rows bigint, dest_rows bigint,
    new_rows bigint, duplicate_rows bigint, invalid_rows bigint, forecast string,
    rows_to_insert bigint, columns_to_add array<string>, columns_to_remove array<string>,
    columns_to_modify array<string>, failure_reason string, error_message string"""

Findings = dict[str, Any]


@dataclass(frozen=True)
class DryRunReport:
    """A saved dry-run report: ``tables`` has one row per table and ``totals`` has one for the run.

    A table's ``forecast`` is ``would_complete``, with the exact ``rows_to_insert`` that the job
    would append; ``would_fail``, with a ``failure_reason``; or ``unreadable``, with an
    ``error_message``. Its ``risk_level`` is derived from its row count and schema changes.
    """

    tables: DataFrame
    totals: DataFrame

    @property
    def ok(self) -> bool:
        return self.tables.where(col("forecast") != WOULD_COMPLETE).isEmpty()


def dry_run_sync(
    source: Source, target: Source, folder: str, tables: Sequence[str] | None = None
) -> DryRunReport:
    """Report what ``incremental_sync`` would do to ``tables`` (default: all source tables)."""
    findings = _simulate_tables(source, target, tables, _simulate_sync)
    return _write_report(findings.drop("duplicate_rows", "invalid_rows"), folder)


def dry_run_key_delta(
    source: Source, target: Source, folder: str, tables: Sequence[str] | None = None
) -> DryRunReport:
    """Report what a key-based copy of each of ``tables`` would do.

    Among the ``new_rows``, ``duplicate_rows`` counts those with a duplicate key and
    ``invalid_rows`` counts those that violate a target constraint.
    """
    return _write_report(
        _simulate_tables(source, target, tables, _simulate_key_delta), folder
    )


def _simulate_tables(
    source: Source,
    target: Source,
    tables: Sequence[str] | None,
    simulate_fn: Callable[[Source, Source, str, Findings], None],
) -> DataFrame:
    def simulate_table(table: str) -> Findings:
        findings = {"table_name": table}
        try:
            findings["source_rows"] = source.count(table)
            exists = target.exists(table)
            schema = source.schema(table)
            findings["action"] = "insert" if exists else impact.CREATE
            metrics = {"dest_rows": target.count(table) if exists else 0}
            metrics |= _diff_columns(schema, target.schema(table) if exists else schema)
            simulate_fn(source, target, table, metrics)
            outcome = {
                "forecast": WOULD_COMPLETE,
                "rows_to_insert": metrics["new_rows"],
            }
        except (ConstraintError, SchemaError) as error:
            outcome = {
                "forecast": WOULD_FAIL,
                "rows_to_insert": 0,
                "failure_reason": str(error),
            }
        except Exception as error:
            return findings | {"forecast": UNREADABLE, "error_message": str(error)}
        return findings | metrics | outcome

    records = run_in_parallel(
        source.spark, simulate_table, source.tables() if tables is None else tables
    )
    return local_frame(source.spark, records, _FINDINGS_SCHEMA)


def _simulate_sync(source: Source, target: Source, table: str, found: Findings) -> None:
    source_df = drop_generated(source.snapshot(table), source.spec(table))
    if not source_df.columns or not target.exists(table):
        validate_table_constraints(
            source_df, source.spec(table).restricted_to(source_df.columns)
        )
        found["new_rows"] = source_df.count()
        return
    target_df = target.read(table)
    key = target.spec(table).key
    new_df = find_new_rows_by_content(source, target, table, source_df, target_df)
    if not key or not set(key) <= set(new_df.columns):
        found["new_rows"] = new_df.count()
        return
    with ScratchSpace(source.spark, "dry-run") as scratch:
        keys_df, found["new_rows"] = scratch.store_counted(project(new_df, key))
        require_new_keys(keys_df, target_df, key)


def _simulate_key_delta(
    source: Source, target: Source, table: str, found: Findings
) -> None:
    new_df, spec = source.snapshot(table), source.spec(table)
    key, target_df = get_declared_key(table, spec), new_df.limit(0)
    if target.exists(table):
        target_df = target.read(table)
        new_df, spec = project(
            new_df, get_columns_to_write(spec, new_df, target_df)
        ), target.spec(table)
        new_df = find_new_rows_by_key(new_df, target_df, spec, key)

    is_invalid = any_of(
        rule.broken for rule in checks.all_rules(new_df.schema, target_df.schema, spec)
    )
    cast_key = struct(
        *(cast_to_field(new_df.schema, target_df.schema[name]) for name in key)
    )
    keyed_df = new_df.select(
        when(~any_null(key), cast_key).alias("key"), is_invalid.alias("invalid")
    )
    key_counts_df = keyed_df.groupBy("key").agg(
        count("*").alias("rows"), count_if("invalid").alias("invalid")
    )
    counts = key_counts_df.agg(
        sum_or_zero("rows").alias("new_rows"),
        sum_or_zero("rows", col("key").isNotNull() & (col("rows") > 1)).alias(
            "duplicate_rows"
        ),
        sum_or_zero("invalid").alias("invalid_rows"),
    ).first()
    found.update(counts.asDict())
    if counts.duplicate_rows or counts.invalid_rows:
        raise ConstraintError(
            f"{counts.duplicate_rows} new rows share a key and {counts.invalid_rows} break a rule"
        )
    if spec.key != key:
        require_new_keys(
            cast_to_target_types(new_df, target_df.schema), target_df, spec.key
        )


def _diff_columns(source: StructType, target: StructType) -> Findings:
    source_types, target_types = (
        {f.name: f.dataType.typeName() for f in schema} for schema in (source, target)
    )
    return {
        "columns_to_add": sorted(source_types.keys() - target_types),
        "columns_to_remove": sorted(target_types.keys() - source_types),
        "columns_to_modify": sorted(
            n
            for n in source_types.keys() & target_types
            if source_types[n] != target_types[n]
        ),
    }


def _write_report(findings: DataFrame, folder: str) -> DryRunReport:
    forecast = col("forecast")
    risk = impact.table_risk(
        col("source_rows"),
        high=(forecast == UNREADABLE) | (size("columns_to_modify") > 0),
        medium=size("columns_to_remove") > 0,
    )
    tables = save(findings.withColumn("risk_level", risk), f"{folder}/tables")
    totals = tables.agg(
        count("*").alias("total_tables"),
        *(count_if(forecast == name).alias(name) for name in (WOULD_FAIL, UNREADABLE)),
        sum_or_zero("rows_to_insert").alias("total_rows"),
        impact.overall_risk(sum_or_zero("rows_to_insert")).alias("risk_level"),
    )
    return DryRunReport(tables, save(totals, f"{folder}/totals"))
