"""Load the valid new rows of a table and quarantine invalid rows with a rejection reason."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from evenkeel.functions.columns import named, unique_column_name
from evenkeel.history import terms
from evenkeel.operators import checks
from evenkeel.operators.conform import cast_to_target_types
from evenkeel.operators.frames import project
from evenkeel.plans.runner import DEFAULT_OPTIONS, RunOptions, TableTransfer, run_table
from evenkeel.plans.steps import (
    completed,
    get_declared_key,
    quarantine_rows,
    get_columns_to_write,
)
from evenkeel.sources.base import Source, Store
from evenkeel.workspace import save, new_scratch_path


def validated_load(
    source: Source,
    target: Store,
    table: str,
    *,
    outcome_column: str = "outcome",
    reason_column: str = "reason",
    options: RunOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Append rows with new keys that satisfy the target's constraints.

    Invalid rows do not fail the load. They are written to ``<table>_quarantine`` with all their
    columns plus a ``reason_column``. The load is idempotent: reruns add no duplicates to either
    table.

    Returns:
        Every source row with its ``outcome_column``, as defined by ``checks.with_load_outcome``.
        The outcome and reason column names get a leading underscore if they collide with an
        existing column.
    """
    path = new_scratch_path(target.spark, "outcomes")
    validate_rows = partial(
        sift_new_rows, path=path, outcome=outcome_column, reason=reason_column
    )

    def append_valid_rows(transfer: TableTransfer) -> int:
        target_df = target.read(table)
        valid_df, audit = completed(
            transfer, validate_rows(transfer, target_df), target_df
        )
        return target.append(table, valid_df, audit=audit)

    run_table(source, target, table, terms.VALIDATED_LOAD, append_valid_rows, options)
    return target.spark.read.parquet(path)


def sift_new_rows(
    transfer: TableTransfer,
    stored: DataFrame,
    path: str,
    outcome: str = "outcome",
    reason: str = "reason",
) -> DataFrame:
    """Write row outcomes to ``path``, quarantine rejected rows and return the valid new rows."""
    source = transfer.source
    target = transfer.target
    table = transfer.table
    source_df = source.snapshot(table)
    spec = target.spec(table)
    spec = replace(spec, key=get_declared_key(table, spec, source.spec(table)))
    columns = get_columns_to_write(source.spec(table), source_df, stored)
    checks.validate_columns(columns, stored.schema, spec)
    outcome = unique_column_name(outcome, source_df.columns)
    reason = unique_column_name(reason, source_df.columns)
    outcomes_df = save(checks.with_load_outcome(source_df, stored, spec, outcome), path)

    rejected_df = outcomes_df.where(~named(outcome).isin(checks.LOADED, checks.PRESENT))
    rejected_df = rejected_df.withColumnRenamed(outcome, reason)
    transfer.details["quarantined"] = quarantine_rows(target, table, rejected_df)
    valid_df = outcomes_df.where(named(outcome) == checks.LOADED)
    return cast_to_target_types(project(valid_df, columns), stored.schema)
