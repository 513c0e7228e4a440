"""Copy tables in full, or incrementally by appending rows whose key is missing from the target."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count_if, lit

from evenkeel.errors import SchemaError
from evenkeel.functions.columns import unique_column_name
from evenkeel.functions.content import Content
from evenkeel.history import terms
from evenkeel.operators import checks
from evenkeel.operators.conform import drop_generated, cast_to_target_types
from evenkeel.operators.delta import (
    missing_by_content,
    find_missing_by_key,
    prune_to_batch,
)
from evenkeel.operators.frames import project
from evenkeel.operators.merge import deduplicate_by_key
from evenkeel.plans.runner import (
    DEFAULT_OPTIONS,
    RunOptions,
    RunResult,
    TableResult,
    TableTransfer,
    run_tables,
)
from evenkeel.plans.steps import (
    completed,
    get_declared_key,
    quarantine_rows,
    validate_and_replace,
    require_new_keys,
    resolve_target_spec,
    get_columns_to_write,
)
from evenkeel.sources.base import Source, Store
from evenkeel.spec import TableSpec

MODES = ("recreate", "delta")


def full_copy(
    source: Source,
    target: Store,
    tables: Sequence[str] | None = None,
    *,
    keep_generated: bool = True,
    options: RunOptions = DEFAULT_OPTIONS,
) -> RunResult:
    """Overwrite ``tables`` (by default, all source tables), continuing if one fails.

    Tables that exist only in the target are left unchanged.
    """
    tables = source.tables() if tables is None else tables
    transfer_fn = partial(_replace, keep_generated=keep_generated)
    options = options.labelled(keep_generated=keep_generated)
    return run_tables(source, target, tables, terms.FULL_COPY, transfer_fn, options)


def copy_tables(
    source: Source,
    target: Store,
    tables: Sequence[str],
    mode: str,
    *,
    keep_generated: bool = True,
    options: RunOptions = DEFAULT_OPTIONS,
) -> RunResult:
    """Copy ``tables`` in order, stopping at the first failure.

    The ``recreate`` mode overwrites each table. The ``delta`` mode appends rows whose key is
    missing from the target, and always keeps the key columns even if they are generated.
    """
    if mode not in MODES:
        raise ValueError(f"the mode must be one of {MODES}, not {mode!r}")
    ledger_mode, copy_fn = (
        (terms.RECREATE, _replace)
        if mode == "recreate"
        else (terms.KEY_DELTA, _append_new_keys)
    )
    transfer_fn = partial(copy_fn, keep_generated=keep_generated)
    options = options.labelled(keep_generated=keep_generated)
    return run_tables(
        source, target, tables, ledger_mode, transfer_fn, options, stop_on_failure=True
    )


def copy_table(
    source: Source,
    target: Store,
    table: str,
    mode: str,
    *,
    keep_generated: bool = True,
    options: RunOptions = DEFAULT_OPTIONS,
) -> TableResult:
    """Run ``copy_tables`` for one table. A failure is recorded in the ledger and then raised."""
    run = copy_tables(
        source, target, [table], mode, keep_generated=keep_generated, options=options
    )
    run.raise_for_failure()
    return run.tables[0]


def find_new_rows_by_key(
    df: DataFrame,
    stored: DataFrame,
    spec: TableSpec,
    key: Sequence[str],
    is_batch: bool = False,
) -> DataFrame:
    """Validate the columns against ``stored`` and return the rows whose key is missing from it."""
    checks.validate_columns(df.columns, stored.schema, spec)
    existing_df = prune_to_batch(stored, df, key) if is_batch else stored
    return find_missing_by_key(
        df, existing_df, key, nullable=not set(key) <= set(spec.required)
    )


def _replace(transfer: TableTransfer, keep_generated: bool) -> int:
    source_df = _read_source_rows(transfer, keep_generated, keep_key=False)
    if not source_df.columns:
        raise SchemaError(f"{transfer.table} has only generated columns")
    return validate_and_replace(transfer, source_df)


def _append_new_keys(transfer: TableTransfer, keep_generated: bool) -> int:
    target, table = transfer.target, transfer.table
    key = get_declared_key(table, transfer.source.spec(table))
    source_df = _read_source_rows(transfer, keep_generated, keep_key=True)
    if not target.exists(table):
        return validate_and_replace(transfer, source_df)

    target_df = target.read(table)
    spec = resolve_target_spec(transfer.source, target, table)
    source_df = project(
        source_df,
        get_columns_to_write(transfer.source.spec(table), source_df, target_df),
    )
    is_batch = transfer.source.is_batch
    new_df = find_new_rows_by_key(source_df, target_df, spec, key, is_batch)
    if is_batch:
        new_df, quarantine_conflicts = _deduplicate_with_quarantine(
            transfer, new_df, key
        )
    new_df, validate_rules = checks.observe_rules(
        new_df, checks.all_rules(new_df.schema, target_df.schema, spec)
    )

    def validate_staged(staged_df: DataFrame) -> None:
        validate_rules()
        if spec.key != key:
            require_new_keys(staged_df, target_df, spec.key)
        if is_batch:
            quarantine_conflicts()
        else:
            checks.require_unique(staged_df, key)

    new_df, audit = completed(
        transfer,
        cast_to_target_types(new_df, target_df.schema),
        target_df,
        validate_staged,
    )
    return target.append(table, new_df, audit=audit)


def _deduplicate_with_quarantine(
    transfer: TableTransfer, df: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, Callable[[], None]]:
    """Deduplicate by key so that a key delivered twice cannot permanently block a stream.

    Returns:
        The deduplicated rows, and a callback to run after they are written. The callback
        quarantines rows that differ from the row retained for their key, and records their count
        as the attempt's ``conflicting_rows``.
    """
    observation = Observation()
    deduped_df = deduplicate_by_key(df, key)

    def quarantine_conflicts() -> None:
        if observation.get["contested"]:
            conflicts_df = missing_by_content(
                df, deduped_df.select("row.*"), Content.identical(df.schema)
            )
            conflicts_df = conflicts_df.withColumn(
                unique_column_name("reason", df.columns), lit("duplicate_key")
            )
            quarantine_rows(transfer.target, transfer.table, conflicts_df)
            transfer.details["conflicting_rows"] = conflicts_df.count()

    observed_df = deduped_df.observe(
        observation, count_if("contested").alias("contested")
    )
    return observed_df.select("row.*"), quarantine_conflicts


def _read_source_rows(
    transfer: TableTransfer, keep_generated: bool, keep_key: bool
) -> DataFrame:
    source_df = transfer.source.snapshot(transfer.table)
    if keep_generated:
        return source_df
    return drop_generated(
        source_df, transfer.source.spec(transfer.table), keep_key=keep_key
    )
