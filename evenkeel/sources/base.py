"""Base interfaces for reading and writing a namespace of tables."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from evenkeel.errors import MissingTableError
from evenkeel.operators.frames import empty_frame, local_frame, project
from evenkeel.sources.progress import NO_PROGRESS, ProgressReporter
from evenkeel.spec import EMPTY_SPEC, TableSpec
from evenkeel.threads import run_in_parallel

# The table in which a target stores its run history. It is never copied or compared.
LEDGER_TABLE = "_migration_metadata"

# Every append adds at least one file, so jobs that append often compact above this many loads.
MAX_SMALL_LOADS = 200

# Callback that validates staged rows before they are published, and raises to reject them.
Audit = Callable[[DataFrame], None]


class Source(ABC):
    """A readable namespace of tables.

    A table is reported as missing only if it does not exist. Any other error is raised, because
    treating an unreadable target as empty would load every row twice.

    Attributes:
        name: The name recorded for this namespace in the ledger.
        location: Identifies the namespace, so that a job can refuse to copy it onto itself.
        host: The server host, if any.
        is_batch: Whether its tables are small relative to their targets, like micro-batches. Jobs
            then prune the target scan to the data that can match.
        is_stored: Whether a snapshot is a plain file scan, which can be copied in chunks.
        max_parallelism: Maximum number of tables a job may read or write concurrently, if limited.
    """

    is_batch = False
    is_stored = True
    max_parallelism: int | None = None

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str,
        host: str | None = None,
        specs: Mapping[str, TableSpec] | None = None,
    ) -> None:
        self.spark = spark
        self.name = name
        self.location = location
        self.host = host
        self._specs = dict(specs or {})
        self._enums: dict[str, tuple[str, ...]] = {}

    def declare_enum(self, name: str, labels: Sequence[str]) -> None:
        """Register a namespace-level enum, whether or not any column uses it."""
        self._enums[name] = tuple(labels)

    def enums(self) -> dict[str, tuple[str, ...]]:
        """Return the labels of each namespace-level enum. A table's spec may declare more enums."""
        return dict(self._enums)

    def tables(self) -> list[str]:
        """Return all table names except the ledger, sorted by code point."""
        return sorted(name for name in self._table_names() if name != LEDGER_TABLE)

    def exists(self, table: str) -> bool:
        return table in self._table_names()

    def spec(self, table: str) -> TableSpec:
        """Return the caller-provided spec for the table, falling back to the stored spec."""
        return self._specs[table] if table in self._specs else self._stored_spec(table)

    def count(self, table: str) -> int:
        return self.read(table).count()

    def schema(self, table: str) -> StructType:
        return self.read(table).schema

    def keys(self, table: str, key: StructType) -> DataFrame:
        """Return the distinct ``key`` values, or an empty DataFrame if the table is missing."""
        if not self.exists(table):
            return empty_frame(self.spark, key)
        return project(self.read(table), key.names).distinct()

    def snapshot(self, table: str) -> DataFrame:
        """Like ``read``, for jobs that scan the rows more than once."""
        return self.read(table)

    def counts(self) -> dict[str, int]:
        """Return the exact row count of every table."""
        tables = self.tables()
        return dict(zip(tables, run_in_parallel(self.spark, self.count, tables)))

    @abstractmethod
    def read(self, table: str) -> DataFrame:
        """Read the table. Raises ``MissingTableError`` if it does not exist."""

    @abstractmethod
    def _table_names(self) -> Iterable[str]: ...

    def _stored_spec(self, table: str) -> TableSpec:
        return EMPTY_SPEC

    def _missing(self, table: str) -> MissingTableError:
        return MissingTableError(f"{self.name} has no table {table}")


class Store(Source):
    """A writable namespace of tables. Every write is atomic.

    Writes follow write-audit-publish: rows are staged, validated by ``audit``, and only then made
    visible. A table may have any number of readers but only one writing job at a time.
    """

    @abstractmethod
    def append(self, table: str, rows: DataFrame, *, audit: Audit | None = None) -> int:
        """Append ``rows`` and return the row count. Missing columns take their default values."""

    @abstractmethod
    def replace(
        self,
        table: str,
        rows: DataFrame,
        spec: TableSpec = EMPTY_SPEC,
        *,
        audit: Audit | None = None,
        progress: ProgressReporter = NO_PROGRESS,
    ) -> int:
        """Overwrite the table with ``rows``, creating the table and namespace if needed."""

    def generates(self, table: str) -> Collection[str]:
        """Return the columns the store generates itself: serial numbers, UUIDs or timestamps."""
        return ()

    def rewrite(
        self, table: str, rows: DataFrame, *, audit: Audit | None = None
    ) -> int:
        """Like ``replace``, but preserve the table's spec and layout."""
        return self.replace(table, rows, self.spec(table), audit=audit)

    def create_if_absent(
        self, table: str, schema: StructType, spec: TableSpec = EMPTY_SPEC
    ) -> bool:
        """Create an empty table if it does not exist, and return whether it was created."""
        if self.exists(table):
            return False
        self.replace(table, empty_frame(self.spark, schema), spec)
        return True

    def append_records(
        self, table: str, records: Iterable[Mapping[str, Any]], schema: StructType
    ) -> None:
        """Append a few job metadata records. ``schema`` must be the table's schema."""
        self.append(table, local_frame(self.spark, records, schema).coalesce(1))

    def compact(self, table: str, *, beyond_loads: int = MAX_SMALL_LOADS) -> None:
        """Compact small loads if there are more than ``beyond_loads``. A no-op for databases."""
