"""Idempotent table sinks for micro-batches."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from evenkeel.operators.merge import apply_upserts
from evenkeel.sources.parquet_store import ParquetStore, StreamBatch


def append_batch(
    store: ParquetStore, table: str, df: DataFrame, batch: StreamBatch
) -> None:
    """Append ``df`` unless this batch was already written, then compact small files."""
    store.append(table, df, batch=batch)
    store.compact(table)


def merge_batch(
    store: ParquetStore,
    table: str,
    changes_df: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> set[str]:
    """Overwrite the partitions affected by ``changes_df`` with ``merge_fn(existing rows)``.

    The cost scales with the affected partitions, not the table size. Each row's partition must be
    determined by its key.

    Returns:
        The labels of the affected partitions.
    """
    affected_partitions = store.partitions_of(table, changes_df)
    if affected_partitions:
        store.replace_partitions(
            table, merge_fn(store.read(table, affected_partitions)), affected_partitions
        )
    return affected_partitions


def upsert_batch(
    store: ParquetStore, table: str, changes_df: DataFrame, key: Sequence[str]
) -> set[str]:
    """Upsert ``changes_df`` into the table, matching rows on ``key``."""
    return merge_batch(
        store,
        table,
        changes_df,
        lambda existing_df: apply_upserts(existing_df, changes_df, key),
    )
