"""A writable namespace of Parquet tables with atomic writes.

A plain Parquet overwrite deletes before it writes, and a plain append exposes its files one at a
time. Here Spark writes each load to its own folder, and a small version file then lists the
folders that make up the table::

    <store>/<table>/load-<id>/part-*.parquet
    <store>/<table>/versions/<number>.json

Publishing never moves, changes or deletes data, so it is as cheap on an object store as on HDFS.
A DataFrame keeps reading the snapshot it was created from, so a job can read and write the same
table. An interrupted load is never referenced by a version file.
"""

import io
import uuid
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass, replace
from functools import cache, partial
from typing import Any
from urllib.parse import quote, unquote

import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, expr, lit, when
from pyspark.sql.types import StructType

from evenkeel.errors import SyncError
from evenkeel.functions.columns import quoted, unique_column_name
from evenkeel.operators.conform import conform_to_schema
from evenkeel.operators.frames import to_arrow_table, empty_frame, project, union_all
from evenkeel.sources.base import MAX_SMALL_LOADS, Audit, Store
from evenkeel.sources.files import HadoopFolder, escape_glob
from evenkeel.sources.progress import NO_PROGRESS, ProgressReporter
from evenkeel.sources.versions import TablePart, TableVersion, VersionLog
from evenkeel.spec import EMPTY_SPEC, TableSpec

# Compaction skips loads with at least this many rows.
_SMALL_LOAD_ROWS = 1_000_000

_LOAD_PREFIX = "load-"
_PARTITION_COLUMN = "_partition"
_NULL_PARTITION = "null"


@dataclass(frozen=True)
class StreamBatch:
    """Identifies a micro-batch of a streaming query."""

    query_id: str
    number: int


class ParquetStore(Store):
    """Tables stored with their specs under ``path``, which is created on the first write.

    A table may be partitioned by an SQL expression over its columns, such as
    ``date(occurred_at)``. A partition's label is the expression's value cast to a string.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        name: str | None = None,
        specs: Mapping[str, TableSpec] | None = None,
    ) -> None:
        self._folder = folder = HadoopFolder(spark, path)
        self._versions = cache(
            lambda table: VersionLog(folder, f"{_encode_table_name(table)}/versions")
        )
        super().__init__(
            spark, name or folder.uri.rpartition("/")[2], folder.uri, specs=specs
        )

    def exists(self, table: str) -> bool:
        return self.version(table) > 0

    def version(self, table: str) -> int:
        """Return the table's current version number, starting at 1, or 0 if it does not exist."""
        return self._versions(table).latest_number()

    def read(
        self,
        table: str,
        partitions: Collection[str] | None = None,
        *,
        version: int | None = None,
    ) -> DataFrame:
        """Read the table, optionally limited to ``partitions`` or as of ``version``."""
        snapshot = self._state(table, version)
        parts = (
            part
            for part in snapshot.parts
            if partitions is None or part.partition in partitions
        )
        return self._scan(table, snapshot.schema, parts)

    def appended_since(self, table: str, version: int) -> DataFrame:
        """Return the rows appended after ``version``, raising if any data was rewritten since."""
        if not set(self._state(table, version).parts).issubset(
            self._state(table).parts
        ):
            raise SyncError(f"{table} was rewritten after version {version}")
        return self.written_since(table, version)

    def written_since(self, table: str, version: int) -> DataFrame:
        """Return the rows in files added after ``version``, including rewritten rows."""
        snapshot = self._state(table)
        old_parts = set(self._state(table, version).parts)
        return self._scan(
            table,
            snapshot.schema,
            (part for part in snapshot.parts if part not in old_parts),
        )

    def last_batch(self, table: str, query_id: str) -> int:
        """Return the last batch number that ``query_id`` committed to the table, or -1 if none."""
        return (
            self._state(table).last_batches.get(query_id, -1)
            if self.exists(table)
            else -1
        )

    def partition_label(self, table: str) -> Column:
        return _build_partition_label(self._state(table).partition_by)

    def partitions_of(self, table: str, rows: DataFrame) -> set[str]:
        """Return the labels of the table partitions that ``rows`` belong to."""
        labels_df = rows.select(self.partition_label(table)).distinct()
        return {label for (label,) in labels_df.collect()}

    def create_if_absent(
        self,
        table: str,
        schema: StructType,
        spec: TableSpec = EMPTY_SPEC,
        *,
        partition_by: str | None = None,
    ) -> bool:
        empty_version = TableVersion(schema, spec, partition_by)
        return self._publish(table, lambda latest: None if latest else empty_version)

    def adopt(
        self, table: str, path: str, schema: StructType, spec: TableSpec = EMPTY_SPEC
    ) -> None:
        """Create a table over the ``schema`` columns of existing Parquet data, without copying it.

        The store never writes to ``path``, and its owner must not modify it.
        """
        initial_version = TableVersion(
            schema, spec, parts=(TablePart(HadoopFolder(self.spark, path).uri),)
        )
        if not self._publish(table, lambda latest: None if latest else initial_version):
            raise SyncError(f"{self.name} already has a table {table}")

    def replace(
        self,
        table: str,
        rows: DataFrame,
        spec: TableSpec = EMPTY_SPEC,
        *,
        audit: Audit | None = None,
        progress: ProgressReporter = NO_PROGRESS,
        partition_by: str | None = None,
        batch: StreamBatch | None = None,
    ) -> int:
        parts, row_count = self._stage(table, rows, partition_by, audit, progress)
        new_version = TableVersion(rows.schema, spec, partition_by, parts)
        self._publish(
            table,
            lambda latest: replace(
                new_version, last_batches=_merge_batch_ids(latest, batch)
            ),
        )
        return row_count

    def rewrite(
        self, table: str, rows: DataFrame, *, audit: Audit | None = None
    ) -> int:
        snapshot = self._state(table)
        return self.replace(
            table, rows, snapshot.spec, audit=audit, partition_by=snapshot.partition_by
        )

    def append(
        self,
        table: str,
        rows: DataFrame,
        *,
        audit: Audit | None = None,
        batch: StreamBatch | None = None,
        schema: StructType | None = None,
    ) -> int:
        """Append ``rows``, skipping the write if the streaming ``batch`` is already committed.

        The same commit can evolve the table to a new ``schema``, which must be compatible with
        its existing files.
        """
        if batch and self.last_batch(table, batch.query_id) >= batch.number:
            return 0
        return self._amend(table, rows, (), audit, batch, schema)

    def append_records(
        self, table: str, records: Iterable[Mapping[str, Any]], schema: StructType
    ) -> None:
        """Append ``records``, writing the file directly unless the table is partitioned.

        A Spark job would queue behind the copy jobs that these records describe.
        """
        if self._state(table).partition_by:
            super().append_records(table, records, schema)
            return
        part = TablePart(_generate_load_folder_name(), is_small=True)
        buffer = io.BytesIO()
        pq.write_table(to_arrow_table(records, schema), buffer)
        self._folder.write(
            f"{_encode_table_name(table)}/{part.folder}/part-0.parquet",
            buffer.getvalue(),
        )
        self._publish(
            table, lambda latest: replace(latest, parts=(*latest.parts, part))
        )

    def replace_partitions(
        self,
        table: str,
        rows: DataFrame,
        partitions: Collection[str],
        *,
        audit: Audit | None = None,
    ) -> int:
        """Overwrite ``partitions`` with ``rows``, leaving all other files unchanged."""
        return self._amend(table, rows, partitions, audit, None, None)

    def compact(self, table: str, *, beyond_loads: int = MAX_SMALL_LOADS) -> None:
        snapshot = self._state(table)
        small_parts = {part for part in snapshot.parts if part.is_small}
        if len(_get_load_folders(small_parts)) <= beyond_loads:
            return
        df = self._scan(table, snapshot.schema, sorted(small_parts))
        output_df = df if snapshot.partition_by else df.hint("rebalance")
        compacted_parts, _ = self._stage(table, output_df, snapshot.partition_by, None)

        def replace_small_parts(latest: TableVersion) -> TableVersion | None:
            other_parts = tuple(
                part for part in latest.parts if part not in small_parts
            )
            return (
                replace(latest, parts=other_parts + compacted_parts)
                if small_parts.issubset(latest.parts)
                else None
            )

        self._publish(table, replace_small_parts)

    def folders(self, table: str) -> list[str]:
        """Return the folders of plain Parquet files in the table's current version."""
        table_path = self._folder.resolve(_encode_table_name(table))
        names = (part.folder for part in self._state(table).parts)
        return [
            f"{table_path}/{name}" if name.startswith(_LOAD_PREFIX) else name
            for name in names
        ]

    def unused_folders(self, table: str) -> list[str]:
        """Return load folders not referenced by the current version, for the owner to expire."""
        referenced_folders = _get_load_folders(self._state(table).parts)
        return [
            self._folder.resolve(f"{_encode_table_name(table)}/{name}")
            for name in sorted(
                self._folder.names(_encode_table_name(table), _LOAD_PREFIX)
            )
            if name not in referenced_folders
        ]

    def _publish(
        self,
        table: str,
        update_fn: Callable[[TableVersion | None], TableVersion | None],
    ) -> bool:
        return self._versions(table).publish(update_fn)

    def _table_names(self) -> Iterable[str]:
        return filter(self.exists, map(unquote, self._folder.names()))

    def _stored_spec(self, table: str) -> TableSpec:
        return self._state(table).spec if self.exists(table) else EMPTY_SPEC

    def _state(self, table: str, version: int | None = None) -> TableVersion:
        version_number = self.version(table) if version is None else version
        if not version_number:
            raise self._missing(table)
        return self._versions(table).load(version_number)

    def _amend(
        self,
        table: str,
        rows: DataFrame,
        dropped_partitions: Collection[str],
        audit: Audit | None,
        batch: StreamBatch | None,
        schema: StructType | None,
    ) -> int:
        snapshot = self._state(table)
        schema = schema or snapshot.schema
        rows = conform_to_schema(rows, schema, self.spec(table).defaults)
        new_parts, row_count = self._stage(table, rows, snapshot.partition_by, audit)

        def build_next_version(latest: TableVersion) -> TableVersion:
            # Reject concurrent writes: overlapping syncs would both insert the same missing rows.
            if latest.parts != snapshot.parts:
                raise SyncError(f"another job changed {table} during this write")
            retained_parts = tuple(
                part
                for part in latest.parts
                if part.partition not in dropped_partitions
            )
            batch_ids = _merge_batch_ids(latest, batch)
            return replace(
                latest,
                schema=schema,
                parts=retained_parts + new_parts,
                last_batches=batch_ids,
            )

        if new_parts or dropped_partitions or batch or schema != snapshot.schema:
            self._publish(table, build_next_version)
        return row_count

    def _stage(
        self,
        table: str,
        rows: DataFrame,
        partition_by: str | None,
        audit: Audit | None,
        progress: ProgressReporter = NO_PROGRESS,
    ) -> tuple[tuple[TablePart, ...], int]:
        """Write and audit a new load, deleting it if it is empty or the write or audit fails."""
        load_folder = _generate_load_folder_name()
        staging_path = f"{_encode_table_name(table)}/{load_folder}"
        try:
            row_count = progress.write(
                rows, partial(_write, self._folder.resolve(staging_path), partition_by)
            )
            is_small = row_count < _SMALL_LOAD_ROWS
            if partition_by:
                parts = tuple(
                    TablePart(
                        f"{load_folder}/{name}",
                        unquote(name.partition("=")[2]),
                        is_small,
                    )
                    for name in self._folder.names(
                        staging_path,
                        unique_column_name(_PARTITION_COLUMN, rows.columns),
                    )
                )
            else:
                parts = (
                    (TablePart(load_folder, is_small=is_small),) if row_count else ()
                )
            if audit:
                audit(self._scan(table, rows.schema, parts))
        except Exception:
            self._folder.discard(staging_path)
            raise
        if not row_count:
            self._folder.discard(staging_path)
        return parts, row_count

    def _scan(
        self, table: str, schema: StructType, parts: Iterable[TablePart]
    ) -> DataFrame:
        table_path = self._folder.resolve(_encode_table_name(table))
        folders = [part.folder for part in parts]
        managed_paths = [
            escape_glob(f"{table_path}/{name}")
            for name in folders
            if name.startswith(_LOAD_PREFIX)
        ]
        # Scan external (adopted) data separately, since it may have its own partition folders.
        external_paths = [
            escape_glob(name) for name in folders if not name.startswith(_LOAD_PREFIX)
        ]
        scans = [
            self.spark.read.schema(schema).parquet(*paths)
            for paths in (external_paths, managed_paths)
            if paths
        ]
        df = union_all(scans) if scans else empty_frame(self.spark, schema)
        return df if df.columns == schema.names else project(df, schema.names)


def build_striped_partition_expr(
    column: str, width: int = 100_000, stripes: int = 1024
) -> str:
    """Build a partition expression that groups consecutive values of an integer column.

    Updates to recent sequential keys then touch few partitions, while sparse keys cannot create
    more than ``stripes`` partitions.
    """
    return f"pmod({quoted(column)} div {width}, {stripes})"


def _write(path: str, partition_by: str | None, rows: DataFrame) -> int:
    """Write ``rows`` and return the row count observed during the write."""
    partition_cols, observation = [], Observation()
    if partition_by:
        # Rebalancing writes few files per partition while still splitting skewed partitions.
        partition_cols = [unique_column_name(_PARTITION_COLUMN, rows.columns)]
        rows = rows.withColumn(
            partition_cols[0], _build_partition_label(partition_by)
        ).hint("rebalance", *partition_cols)
    rows.observe(observation, count("*").alias("rows")).write.parquet(
        path, "append", partition_cols
    )
    return observation.get["rows"]


def _merge_batch_ids(
    latest: TableVersion | None, batch: StreamBatch | None
) -> dict[str, int]:
    """Carry forward each query's last batch ID, so replays are still detected after later writes."""
    batch_ids = latest.last_batches if latest else {}
    return {**batch_ids, batch.query_id: batch.number} if batch else dict(batch_ids)


def _build_partition_label(partition_by: str | None) -> Column:
    if not partition_by:
        return lit("")
    label = expr(partition_by).cast("string")
    return when(label != "", label).otherwise(_NULL_PARTITION)


def _get_load_folders(parts: Iterable[TablePart]) -> set[str]:
    return {part.folder.partition("/")[0] for part in parts}


def _generate_load_folder_name() -> str:
    return f"{_LOAD_PREFIX}{uuid.uuid4().hex}"


def _encode_table_name(table: str) -> str:
    """Encode a table name as a folder name, escaping separators, globs and ``..``."""
    return quote(table, safe="").replace(".", "%2E")
