"""The run ledger that jobs maintain in their target store.

The ledger is an append-only table of run events, so it needs no ``UPDATE`` and works in any store.
Its two views, events and attempts, have the schemas that the rest of this package analyses.
"""

from __future__ import annotations

import json
import threading
import time
from collections.abc import Mapping
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from evenkeel.history import terms
from evenkeel.history.events import current_attempts
from evenkeel.operators.frames import local_frame
from evenkeel.sources.base import LEDGER_TABLE, Source, Store

EVENT_SCHEMA = """
    event_id bigint, run_id bigint, event_kind string, event_time timestamp_ntz, source_db string,
    migration_type string, attempt_id bigint, table_name string, total_tables int,
    total_rows bigint, rows_processed bigint, bytes_processed bigint, status string,
    error_message string, source_host string, metadata string, target_schema string
"""


def ledger_events(target: Source) -> DataFrame:
    """Return all run events for a target, or an empty DataFrame if no job has run on it."""
    if not target.exists(LEDGER_TABLE):
        return local_frame(target.spark, [], EVENT_SCHEMA)
    return target.read(LEDGER_TABLE)


def ledger_attempts(target: Source) -> DataFrame:
    """Return the current state of each table attempt on a target, one row per attempt."""
    attempts = current_attempts(
        ledger_events(target), "source_host", "metadata", "target_schema"
    )
    return attempts.withColumnRenamed("attempt_id", "id")


class _IdGenerator:
    """Generates strictly increasing IDs from nanosecond timestamps, unique within a process."""

    def __init__(self) -> None:
        self._lock = threading.Lock()
        self._last = 0

    def next(self) -> int:
        with self._lock:
            self._last = max(self._last + 1, time.time_ns())
            return self._last


_ID_GENERATOR = _IdGenerator()


class RunRecorder:
    """Writes the events of one run. Threads may record different tables concurrently.

    The run's start and finish events are batched with those of its first and last table, so each
    attempt costs two writes and the run itself adds none.
    """

    def __init__(
        self,
        source: Source,
        target: Store,
        mode: str,
        total_tables: int,
        options: Mapping[str, Any],
    ) -> None:
        self.run_id = _ID_GENERATOR.next()
        self._target = target
        self._options = options
        self._schema = StructType.fromDDL(EVENT_SCHEMA)
        self._shared = {
            "run_id": self.run_id,
            "source_db": source.name,
            "source_host": source.host,
            "migration_type": mode,
            "target_schema": target.name,
        }
        self._lock = threading.Lock()
        self._unfinished = total_tables
        self._status = terms.COMPLETED
        self._closed = False
        self._held = [self._event(terms.RUN_START, total_tables=total_tables)]
        target.create_if_absent(LEDGER_TABLE, self._schema)

    def start(self, table: str, source_rows: int | None) -> int:
        """Record an attempt as in progress and return its ID."""
        attempt = {"attempt_id": _ID_GENERATOR.next(), "table_name": table}
        self._write(self._event(terms.TABLE_START, **attempt, total_rows=source_rows))
        return attempt["attempt_id"]

    def progress(self, attempt_id: int, table: str, row_count: int) -> None:
        attempt = {
            "attempt_id": attempt_id,
            "table_name": table,
            "rows_processed": row_count,
        }
        self._write(self._event(terms.PROGRESS, **attempt))

    def complete(
        self, attempt_id: int, table: str, row_count: int, details: Mapping[str, Any]
    ) -> None:
        attempt = {
            "attempt_id": attempt_id,
            "table_name": table,
            "rows_processed": row_count,
        }
        self._finish(
            self._event(terms.PROGRESS, **attempt),
            self._event(terms.TABLE_FINISH, details, **attempt, status=terms.COMPLETED),
        )

    def fail(self, attempt_id: int, table: str, error: Exception) -> None:
        self._status = terms.FAILED
        attempt = {"attempt_id": attempt_id, "table_name": table, "rows_processed": 0}
        outcome = {"status": terms.FAILED, "error_message": str(error)}
        self._finish(self._event(terms.TABLE_FINISH, **attempt, **outcome))

    def close(self) -> None:
        """Finish the run, even if it attempted fewer than ``total_tables`` tables."""
        if not self._closed:
            self._write(self._run_finish())

    def _finish(self, *events: dict[str, Any]) -> None:
        with self._lock:
            self._unfinished -= 1
            run_finish_events = [] if self._unfinished else [self._run_finish()]
        self._write(*events, *run_finish_events)

    def _run_finish(self) -> dict[str, Any]:
        self._closed = True
        return self._event(terms.RUN_FINISH, status=self._status)

    def _event(
        self, kind: str, details: Mapping[str, Any] | None = None, **fields: Any
    ) -> dict[str, Any]:
        return {
            **self._shared,
            **fields,
            "event_id": _ID_GENERATOR.next(),
            "event_kind": kind,
            "event_time": datetime.now(UTC).replace(tzinfo=None),
            "metadata": json.dumps({**self._options, **(details or {})}),
        }

    def _write(self, *events: dict[str, Any]) -> None:
        with self._lock:
            batch, self._held = [*self._held, *events], []
        self._target.append_records(LEDGER_TABLE, batch, self._schema)
