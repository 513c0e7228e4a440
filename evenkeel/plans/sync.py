"""Append source rows that are missing from the target, matching rows by content.

Generated columns are neither compared nor copied; those present in the target get new values. The
sync is append-only, so a changed row is inserted alongside its old version, or fails the table's
sync if it would duplicate a target key.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from evenkeel.functions.content import Content
from evenkeel.history import terms
from evenkeel.operators.conform import drop_generated, cast_to_target_types
from evenkeel.operators.delta import missing_by_content
from evenkeel.plans.runner import (
    DEFAULT_OPTIONS,
    RunOptions,
    RunResult,
    TableResult,
    TableTransfer,
    run_table,
    run_tables,
)
from evenkeel.plans.steps import (
    resolve_comparison_content,
    completed,
    validate_and_replace,
    validate_against_target,
    require_new_keys,
    resolve_target_spec,
)
from evenkeel.sources.base import Source, Store

# Takes source rows, target rows and the columns to compare; returns rows missing from the target.
FindMissingFn = Callable[[DataFrame, DataFrame, Content], DataFrame]


def incremental_sync(
    source: Source,
    target: Store,
    tables: Sequence[str] | None = None,
    *,
    options: RunOptions = DEFAULT_OPTIONS,
) -> RunResult:
    """Sync ``tables`` (default: all source tables), continuing if a table fails.

    The sync is idempotent: rerunning it, even after a crash, creates no duplicates.
    """
    tables = source.tables() if tables is None else tables
    return run_tables(source, target, tables, terms.CONTENT_SYNC, _sync_table, options)


def sync_table(
    source: Source,
    target: Store,
    table: str,
    *,
    find_missing: FindMissingFn | None = None,
    options: RunOptions = DEFAULT_OPTIONS,
) -> TableResult:
    """Sync one table. A failure is recorded in the ledger and then raised."""
    transfer_fn = partial(_sync_table, find_missing=find_missing)
    return run_table(source, target, table, terms.CONTENT_SYNC, transfer_fn, options)


def find_new_rows_by_content(
    source: Source,
    target: Source,
    table: str,
    source_df: DataFrame,
    stored: DataFrame,
    find_missing: FindMissingFn | None = None,
) -> DataFrame:
    """Validate ``source_df`` and return the rows missing from ``stored``, cast to target types."""
    validate_against_target(
        source_df, stored, resolve_target_spec(source, target, table)
    )
    source_df = cast_to_target_types(source_df, stored.schema)
    find_missing = find_missing or partial(missing_by_content, is_batch=source.is_batch)
    return find_missing(
        source_df,
        stored,
        resolve_comparison_content(source, target, table, source_df, stored),
    )


def _sync_table(
    transfer: TableTransfer, find_missing: FindMissingFn | None = None
) -> int:
    source = transfer.source
    target = transfer.target
    table = transfer.table
    exists = target.exists(table)
    transfer.details["created"] = False
    if not source.is_batch:
        transfer.details["dest_rows_before"] = target.count(table) if exists else 0
    source_df = drop_generated(source.snapshot(table), source.spec(table))
    if not source_df.columns:
        return 0
    if not exists:
        rows_written = validate_and_replace(transfer, source_df)
        transfer.details["created"] = True
        return rows_written

    target_df = target.read(table)
    new_df = find_new_rows_by_content(
        source, target, table, source_df, target_df, find_missing
    )
    check_key = partial(require_new_keys, stored=target_df, key=target.spec(table).key)
    new_df, audit = completed(transfer, new_df, target_df, check_key)
    return target.append(table, new_df, audit=audit)
