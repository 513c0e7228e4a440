"""Run a transfer function for each table and record every attempt in the target's ledger."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from evenkeel.errors import SyncError
from evenkeel.history.ledger import RunRecorder
from evenkeel.history.terms import COMPLETED, FAILED
from evenkeel.operators.frames import local_frame
from evenkeel.sources.base import LEDGER_TABLE, Source, Store
from evenkeel.sources.progress import NO_PROGRESS, ProgressReporter
from evenkeel.threads import DEFAULT_PARALLELISM, run_in_parallel

logger = logging.getLogger(__name__)

STARTED = "started"
STAGED = "staged"
SKIPPED = "skipped"

_REPORT_SCHEMA = """
    table_name string, step_no int, status string, source_rows bigint, created boolean,
    dest_rows_before bigint, rows_written bigint, dest_rows bigint, dest_columns int,
    run_ok boolean, error_message string
"""


def _log_progress(table: str, stage: str) -> None:
    logger.info("%s: %s", table, stage)


@dataclass(frozen=True)
class RunOptions:
    """Execution settings for a job.

    Attributes:
        parallelism: Maximum number of tables processed concurrently.
        on_progress: Called with a table and its stage: ``started``, ``staged`` (its new rows are
            written but not yet visible), and then ``completed`` or ``failed``.
        labels: Stored with every attempt in the ledger's ``metadata``.
        progress_rows: Tables with more rows than this are copied in steps, with the cumulative row
            count recorded in the ledger after each step.
    """

    parallelism: int = DEFAULT_PARALLELISM
    on_progress: Callable[[str, str], None] = _log_progress
    labels: Mapping[str, Any] = field(default_factory=dict)
    progress_rows: int = 1_000_000

    def labelled(self, **labels: Any) -> RunOptions:
        return replace(self, labels={**self.labels, **labels})


DEFAULT_OPTIONS = RunOptions()


@dataclass(frozen=True)
class TableTransfer:
    """Context for transferring one table from a source to a target.

    The transfer function calls ``on_staged`` just before it commits, and records metrics for the
    ledger and the report in ``details``.
    """

    source: Source
    target: Store
    table: str
    on_staged: Callable[[], None]
    details: dict[str, Any] = field(default_factory=dict)
    progress: ProgressReporter = NO_PROGRESS


# Transfers one table and returns the number of rows written.
TransferFn = Callable[[TableTransfer], int]


@dataclass(frozen=True)
class TableResult:
    table_name: str
    status: str
    source_rows: int | None = None
    rows_written: int | None = None
    details: Mapping[str, Any] = field(default_factory=dict)
    error: Exception | None = None


@dataclass(frozen=True)
class RunResult:
    run_id: int
    target: Store
    tables: Sequence[TableResult]

    @property
    def ok(self) -> bool:
        return all(table.status == COMPLETED for table in self.tables)

    @property
    def rows_written(self) -> int:
        return sum(table.rows_written or 0 for table in self.tables)

    def raise_for_failure(self) -> None:
        """Raise the error from the first failed table, if any."""
        for table in self.tables:
            if table.error:
                raise table.error

    def report(self) -> DataFrame:
        """Return one row per table, reading ``dest_rows`` and ``dest_columns`` from the target."""

        def build_record(step: tuple[int, TableResult]) -> dict[str, Any]:
            step_no, table = step
            return {
                **table.details,
                **vars(table),
                **self._read_back(table),
                "step_no": step_no,
                "run_ok": self.ok,
                "error_message": table.error and str(table.error),
            }

        records = run_in_parallel(
            self.target.spark, build_record, enumerate(self.tables, start=1)
        )
        return local_frame(self.target.spark, records, _REPORT_SCHEMA)

    def _read_back(self, table: TableResult) -> dict[str, int]:
        name = table.table_name
        try:
            if self.target.exists(name):
                schema = self.target.schema(name)
                return {
                    "dest_rows": self.target.count(name),
                    "dest_columns": len(schema),
                }
        except Exception:
            # Ignore read errors for failed tables: an unreadable target may have caused the failure.
            if table.status != FAILED:
                raise
        return {}


def run_tables(
    source: Source,
    target: Store,
    tables: Sequence[str],
    mode: str,
    transfer_fn: TransferFn,
    options: RunOptions,
    *,
    stop_on_failure: bool = False,
) -> RunResult:
    """Run ``transfer_fn`` for each table. A failed table is left unchanged and the rest continue.

    With ``stop_on_failure``, tables run sequentially and those after a failure are skipped.
    """
    if source.location == target.location:
        raise SyncError(f"source and target are the same: {target.location}")
    if LEDGER_TABLE in tables or len(set(tables)) < len(tables):
        raise SyncError(
            f"tables must be distinct and may not include the ledger: {tables}"
        )
    recorder = RunRecorder(source, target, mode, len(tables), options.labels)

    def process_table(table: str) -> TableResult:
        transfer = TableTransfer(
            source, target, table, lambda: options.on_progress(table, STAGED)
        )
        options.on_progress(table, STARTED)
        result = _run_attempt(transfer, transfer_fn, recorder, options.progress_rows)
        options.on_progress(table, result.status)
        return result

    if stop_on_failure:
        results: list[TableResult] = []
        for table in tables:
            should_run = not results or results[-1].status == COMPLETED
            results.append(
                process_table(table) if should_run else TableResult(table, SKIPPED)
            )
    else:
        limits = (options.parallelism, source.max_parallelism, target.max_parallelism)
        results = run_in_parallel(
            target.spark, process_table, tables, min(filter(None, limits))
        )
    recorder.close()
    _compact_tables(
        target,
        [
            LEDGER_TABLE,
            *(result.table_name for result in results if result.rows_written),
        ],
    )
    return RunResult(recorder.run_id, target, results)


def run_table(
    source: Source,
    target: Store,
    table: str,
    mode: str,
    transfer_fn: TransferFn,
    options: RunOptions,
) -> TableResult:
    """Run ``transfer_fn`` for one table. A failure is recorded in the ledger and then raised."""
    run = run_tables(source, target, [table], mode, transfer_fn, options)
    run.raise_for_failure()
    return run.tables[0]


def _compact_tables(target: Store, tables: Sequence[str]) -> None:
    """Compact tables after a run. The data is already committed, so failures are only logged."""
    for table in tables:
        try:
            target.compact(table)
        except Exception:
            logger.exception("could not compact %s", table)


def _run_attempt(
    transfer: TableTransfer,
    transfer_fn: TransferFn,
    recorder: RunRecorder,
    rows_per_step: int,
) -> TableResult:
    table, details = transfer.table, transfer.details
    attempt_id = source_rows = None
    try:
        source_rows = transfer.source.count(table)
        attempt_id = recorder.start(table, source_rows)
        num_steps = (
            math.ceil(source_rows / rows_per_step) if transfer.source.is_stored else 1
        )
        progress = ProgressReporter(
            num_steps, partial(recorder.progress, attempt_id, table)
        )
        rows_written = transfer_fn(replace(transfer, progress=progress))
    except Exception as error:
        logger.warning("%s failed: %s", table, error)
        recorder.fail(attempt_id or recorder.start(table, None), table, error)
        return TableResult(table, FAILED, source_rows, 0, details, error)
    recorder.complete(attempt_id, table, rows_written, details)
    return TableResult(table, COMPLETED, source_rows, rows_written, details)
