"""A persistent index of a target's row digests, so that a stream hashes each row only once."""

import hashlib
from collections.abc import Callable
from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import DataFrame

from evenkeel.errors import SyncError
from evenkeel.functions.columns import named
from evenkeel.functions.content import Content
from evenkeel.operators.delta import find_missing_by_digest, prune_to_batch
from evenkeel.operators.digests import DIGEST_COLUMNS, with_digest
from evenkeel.operators.frames import project
from evenkeel.plans.runner import RunOptions, TableResult
from evenkeel.plans.sync import sync_table
from evenkeel.sources.base import Source
from evenkeel.sources.parquet_store import ParquetStore, StreamBatch
from evenkeel.streaming.sinks import append_batch


@dataclass(frozen=True)
class DigestIndex:
    """Row digests of a target table, persisted in a separate ``store``.

    The index tracks which table version it covers and is refreshed before every use, so other
    jobs may write to the table between batches. If ``time_column`` is set, digests are sorted by
    it, and each batch reads only the digests in its own time range.
    """

    store: ParquetStore
    time_column: str | None = None

    def sync_table(
        self, source: Source, target: ParquetStore, table: str, *, options: RunOptions
    ) -> TableResult:
        """Run ``sync.sync_table``, comparing against the index instead of the target table."""
        compared_contents = []

        def find_missing(
            source_df: DataFrame, target_df: DataFrame, content: Content
        ) -> DataFrame:
            compared_contents.append(content)
            index_df = self._caught_up(target, table, content, target.appended_since)
            pruned_df = prune_to_batch(index_df, source_df, self._order(content))
            return find_missing_by_digest(source_df, pruned_df, content)

        result = sync_table(
            source, target, table, find_missing=find_missing, options=options
        )
        # The sync may compact the table but never deletes rows, so an incremental refresh is safe.
        for content in compared_contents:
            self._caught_up(target, table, content, target.written_since)
        return result

    def _caught_up(
        self,
        target: ParquetStore,
        table: str,
        content: Content,
        read_since: Callable[..., DataFrame],
    ) -> DataFrame:
        sort_cols = self._order(content)

        def compute_digests(df: DataFrame) -> DataFrame:
            digests_df = project(
                with_digest(project(df, content.names), content),
                [*sort_cols, *DIGEST_COLUMNS],
            )
            return (
                digests_df.sortWithinPartitions(*map(named, sort_cols))
                if sort_cols
                else digests_df
            )

        # Digests depend on the columns and their types, so each definition gets its own table.
        definition = (
            table,
            [f.simpleString() for f in content.fields],
            content.json_names,
            sort_cols,
        )
        index_table = hashlib.sha256(repr(definition).encode()).hexdigest()[:16]
        current_batch = StreamBatch(target.location, target.version(table))
        indexed_version = self.store.last_batch(index_table, target.location)
        new_df = None
        if indexed_version != current_batch.number:
            with suppress(SyncError):
                new_df = (
                    read_since(table, indexed_version) if indexed_version > 0 else None
                )
            if new_df is None:
                self.store.replace(
                    index_table,
                    compute_digests(target.read(table)),
                    batch=current_batch,
                )
            else:
                append_batch(
                    self.store, index_table, compute_digests(new_df), current_batch
                )
        return self.store.read(index_table)

    def _order(self, content: Content) -> list[str]:
        return [name for name in content.exact_names if name == self.time_column]
