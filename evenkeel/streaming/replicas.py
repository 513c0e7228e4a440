"""Incrementally sync target tables from streams of source rows."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import get_json_object, lit

from evenkeel.errors import MissingTableError
from evenkeel.functions.columns import any_null, named, unique_column_name
from evenkeel.history.ledger import ledger_events
from evenkeel.history.terms import COMPLETED, has_status
from evenkeel.operators.delta import prune_to_batch
from evenkeel.operators.foreign_keys import (
    select_referenced_keys,
    with_foreign_key_violation,
)
from evenkeel.plans.copy import copy_table
from evenkeel.plans.release import HOLDING_SUFFIX
from evenkeel.plans.runner import RunOptions, TableResult
from evenkeel.plans.steps import QUARANTINE_SUFFIX
from evenkeel.plans.sync import sync_table
from evenkeel.sources.base import Store
from evenkeel.sources.frames import FrameSource
from evenkeel.sources.parquet_store import ParquetStore, StreamBatch
from evenkeel.spec import ForeignKey, TableSpec
from evenkeel.streaming.digest_index import DigestIndex
from evenkeel.streaming.pending import MergeOnReadTable
from evenkeel.streaming.schedule import StreamRunner
from evenkeel.streaming.sinks import append_batch
from evenkeel.workspace import cached


def sync_by_content(
    stream: DataFrame,
    target: Store,
    table: str,
    spec: TableSpec,
    runner: StreamRunner,
    *,
    time_column: str | None = None,
    source_name: str = "stream",
) -> None:
    """Append rows whose content is not in the target, recording one ledger attempt per batch.

    For a Parquet target, row digests are stored under the checkpoint directory. If ``time_column``
    is set, each batch reads only the digests within its own time range.
    """
    job = sync_table
    if isinstance(target, ParquetStore):
        digest_store = ParquetStore(target.spark, f"{runner.checkpoint}/digests")
        job = DigestIndex(digest_store, time_column).sync_table
    _run_job_per_batch(stream, target, table, spec, runner, source_name, job)


def sync_by_key(
    stream: DataFrame,
    target: Store,
    table: str,
    spec: TableSpec,
    runner: StreamRunner,
    *,
    source_name: str = "stream",
) -> None:
    """Append rows whose key is not in the target, recording one ledger attempt per batch.

    If a batch has conflicting rows for a new key, the one with the smallest fingerprint is kept.
    The others go to ``<table>_quarantine``, and the ledger counts them as ``conflicting_rows``.
    """
    target.create_if_absent(table, stream.schema, spec.restricted_to(stream.columns))
    job = partial(copy_table, mode="delta")
    _run_job_per_batch(stream, target, table, spec, runner, source_name, job)


def upsert_latest_records(
    stream: DataFrame,
    target: ParquetStore,
    table: str,
    runner: StreamRunner,
    *,
    key: Sequence[str],
    order: Sequence[str],
    partition_by: str,
    merge_at_end: bool = True,
) -> MergeOnReadTable:
    """Upsert the latest record for each key according to ``order``, regardless of arrival order.

    Rows with a null in the key go to ``<table>_quarantine``. ``partition_by`` is an expression
    over the key; a merge rewrites only the affected partitions.

    While updates are pending, use ``MergeOnReadTable.read`` to get the current table. Jobs that run
    frequently on small inputs should defer the merge by disabling ``merge_at_end``.
    """
    quarantine_table = table + QUARANTINE_SUFFIX
    mor_table = MergeOnReadTable(target, table, key, order)
    target.create_if_absent(mor_table.pending, stream.schema)
    target.create_if_absent(
        table, stream.schema, TableSpec(tuple(key)), partition_by=partition_by
    )
    target.create_if_absent(quarantine_table, stream.schema)

    def process_batch(batch_df: DataFrame, batch: StreamBatch) -> None:
        append_batch(target, quarantine_table, batch_df.where(any_null(key)), batch)
        mor_table.add(batch_df.where(~any_null(key)), batch)

    runner.run(stream, process_batch)
    if merge_at_end:
        mor_table.merge()
    return mor_table


def quarantine_orphans(
    stream: DataFrame,
    target: ParquetStore,
    table: str,
    foreign_keys: Mapping[str, ForeignKey],
    runner: StreamRunner,
    *,
    route_column: str = "route",
) -> None:
    """Append rows whose parent rows exist in the target, and quarantine the orphans.

    Orphans are written to ``<table>_held`` with all their columns. ``route_column`` (prefixed with
    an underscore on a name collision) holds the label of the first violated key in
    ``foreign_keys``. Parent tables are reread for every batch, but a replayed batch uses the table
    versions from its first attempt; otherwise a row could end up in both tables or in neither.
    """
    if missing_parents := [
        key.parent for key in foreign_keys.values() if not target.exists(key.parent)
    ]:
        raise MissingTableError(
            f"{target.name} lacks the parent tables {missing_parents}"
        )
    holding_table = table + HOLDING_SUFFIX
    violation_column = unique_column_name(route_column, stream.columns)
    target.create_if_absent(table, stream.schema)
    target.create_if_absent(
        holding_table, stream.withColumn(violation_column, lit("")).schema
    )

    def process_batch(batch_df: DataFrame, batch: StreamBatch) -> None:
        current_versions = {
            key.parent: target.version(key.parent) for key in foreign_keys.values()
        }
        pinned_versions = runner.pin(target.spark, batch, current_versions)

        def read_parent(key: ForeignKey) -> DataFrame:
            parent_df = target.read(key.parent, version=pinned_versions[key.parent])
            return prune_to_batch(
                parent_df, select_referenced_keys(batch_df, key), key.parent_columns
            )

        checks = {label: (key, read_parent(key)) for label, key in foreign_keys.items()}
        is_orphan = named(violation_column).isNotNull()
        with cached(
            with_foreign_key_violation(batch_df, checks, violation_column)
        ) as checked_df:
            append_batch(target, holding_table, checked_df.where(is_orphan), batch)
            append_batch(
                target,
                table,
                checked_df.where(~is_orphan).drop(violation_column),
                batch,
            )

    runner.run(stream, process_batch)


def _run_job_per_batch(
    stream: DataFrame,
    target: Store,
    table: str,
    spec: TableSpec,
    runner: StreamRunner,
    source_name: str,
    job: Callable[..., TableResult],
) -> None:
    """Run ``job`` on each micro-batch.

    Only the first batch after the query starts can be a replay. If it already completed, it would
    find no new rows, so it is skipped to avoid a duplicate ledger entry.
    """
    batch_counter = count()

    def process_batch(batch_df: DataFrame, batch: StreamBatch) -> None:
        batch_label = f"{batch.query_id}/{batch.number}"
        if next(batch_counter) == 0 and _is_batch_recorded(target, batch_label):
            return
        source = FrameSource(
            target.spark,
            {table: batch_df},
            name=source_name,
            specs={table: spec},
            is_batch=True,
        )
        job(source, target, table, options=RunOptions(labels={"batch": batch_label}))

    runner.run(stream, process_batch)


def _is_batch_recorded(target: Store, batch_label: str) -> bool:
    matches_batch = get_json_object("metadata", "$.batch") == batch_label
    return (
        not ledger_events(target).where(matches_batch & has_status(COMPLETED)).isEmpty()
    )
