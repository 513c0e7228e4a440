"""A keyed merge-on-read table that appends row versions cheaply and merges them infrequently."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from evenkeel.functions.columns import named, unique_column_name
from evenkeel.operators.merge import get_latest_versions
from evenkeel.operators.scans import estimate_size_bytes
from evenkeel.settings import MERGE_BYTES
from evenkeel.sources.parquet_store import ParquetStore, StreamBatch
from evenkeel.streaming.sinks import append_batch, upsert_batch
from evenkeel.workspace import ScratchSpace

PENDING_SUFFIX = "_pending"


@dataclass(frozen=True)
class MergeOnReadTable:
    """A base ``table`` with one row per ``key``, plus unmerged versions in ``<table>_pending``.

    Each batch appends only its latest version per key. Pending rows are merged once they are as
    large as the base table, so merges write at most twice as much in total as the batches did.
    """

    store: ParquetStore
    table: str
    key: Sequence[str]
    order: Sequence[str]

    @property
    def pending(self) -> str:
        return self.table + PENDING_SUFFIX

    def read(self) -> DataFrame:
        """Return the latest version of each key by ``order``, including unmerged versions."""
        # A merge truncates the pending table last, so read it first to avoid missing rows.
        versions_df = self.store.read(self.pending).unionByName(
            self.store.read(self.table)
        )
        return get_latest_versions(versions_df, self.key, self.order)

    def add(self, df: DataFrame, batch: StreamBatch) -> None:
        append_batch(
            self.store,
            self.pending,
            get_latest_versions(df, self.key, self.order),
            batch,
        )
        pending_bytes, base_bytes = (
            estimate_size_bytes(self.store.read(t)) for t in (self.pending, self.table)
        )
        if pending_bytes >= max(base_bytes, MERGE_BYTES.of(self.store.spark)):
            self.merge()

    def merge(self) -> None:
        """Upsert newer pending versions, rewriting only the affected partitions. Idempotent."""
        if not self.store.folders(self.pending):
            return
        pending_df = self.store.read(self.pending)
        key_struct, order_struct = (
            struct(*map(named, names)) for names in (self.key, self.order)
        )
        base_key_col, base_order_col = (
            unique_column_name(name, pending_df.columns) for name in ("_key", "_rank")
        )
        base_df = self.store.read(self.table).select(
            key_struct.alias(base_key_col), order_struct.alias(base_order_col)
        )
        is_stale = (key_struct == col(base_key_col)) & (
            order_struct <= col(base_order_col)
        )
        latest_df = get_latest_versions(pending_df, self.key, self.order)
        with ScratchSpace(self.store.spark, "merge") as scratch:
            upserts_df = scratch.store(latest_df.join(base_df, is_stale, "left_anti"))
            upsert_batch(self.store, self.table, upserts_df, self.key)
        self.store.replace(self.pending, pending_df.limit(0))
