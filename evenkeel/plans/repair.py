"""Upsert changed rows and repair drifted partitions, which an append-only sync cannot do."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count, count_if

from evenkeel.history import terms
from evenkeel.operators import checks, merge
from evenkeel.operators.conform import conform_to_schema, cast_to_target_types
from evenkeel.operators.frames import project
from evenkeel.operators.reconcile import compare_bucket_checksums
from evenkeel.plans.runner import (
    DEFAULT_OPTIONS,
    RunOptions,
    TableResult,
    TableTransfer,
    run_table,
)
from evenkeel.plans.steps import (
    resolve_comparison_content,
    completed,
    get_declared_key,
    validate_against_target,
    get_columns_to_write,
)
from evenkeel.sources.base import Source, Store
from evenkeel.sources.parquet_store import ParquetStore
from evenkeel.workspace import save, new_scratch_path


def upsert_table(
    source: Source,
    target: Store,
    table: str,
    *,
    report_path: str | None = None,
    options: RunOptions = DEFAULT_OPTIONS,
) -> TableResult:
    """Upsert new and changed rows into a keyed target, writing as little as the store allows.

    Nothing is written if there are no changes, and insert-only changes are appended. Updates
    rewrite the partitions containing the old or new row versions. The ledger records the
    ``inserted`` and ``updated`` counts, with ``inserted`` as the number of rows written. The output
    of ``merge.classify_upsert_rows`` is saved to ``report_path``.
    """
    transfer_fn = partial(
        _upsert_table,
        report_path=report_path or new_scratch_path(target.spark, "upsert"),
    )
    return run_table(source, target, table, terms.UPSERT, transfer_fn, options)


def repair_partitions(
    source: Source,
    target: ParquetStore,
    table: str,
    report_path: str,
    *,
    options: RunOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Overwrite only the target partitions whose checksums differ from the source's.

    Returns:
        A report with one row per ``partition``. Its ``source_rows``, ``dest_rows_before`` and
        ``rewritten`` columns are saved to ``report_path`` before the target is modified;
        ``dest_rows_after`` is read back from the target afterwards.
    """
    transfer_fn = partial(_repair_partitions, report_path=report_path)
    run_table(source, target, table, terms.PARTITION_REPAIR, transfer_fn, options)
    by_partition = target.read(table).groupBy(
        target.partition_label(table).alias("partition")
    )
    return (
        target.spark.read.parquet(report_path)
        .join(
            by_partition.agg(count("*").alias("dest_rows_after")), "partition", "left"
        )
        .fillna(0, ["dest_rows_after"])
    )


def _upsert_table(transfer: TableTransfer, report_path: str) -> int:
    source = transfer.source
    target = transfer.target
    table = transfer.table
    source_df = source.snapshot(table)
    target_df = target.read(table)
    spec = target.spec(table)
    source_df = project(
        source_df, get_columns_to_write(source.spec(table), source_df, target_df)
    )
    key = get_declared_key(table, spec, source.spec(table))
    validate_against_target(source_df, target_df, replace(spec, key=key))
    source_df = cast_to_target_types(source_df, target_df.schema)
    checks.require_unique(source_df, key)

    content = resolve_comparison_content(source, target, table, source_df, target_df)
    observation = Observation()
    is_insert, is_update = (
        col("action") == action for action in (merge.INSERTED, merge.UPDATED)
    )
    metrics = count_if(is_insert).alias(merge.INSERTED), count_if(is_update).alias(
        merge.UPDATED
    )
    classified_df = merge.classify_upsert_rows(
        source_df, target_df, key, content, spec.defaults
    )
    classified_df = save(classified_df.observe(observation, *metrics), report_path)
    transfer.details.update(observation.get)
    if not any(observation.get.values()):
        return 0

    inserts_df = project(
        classified_df.where(is_insert).select("row.*"), source_df.columns
    )
    inserts_df, audit = completed(transfer, inserts_df, target_df)
    if not observation.get[merge.UPDATED]:
        return target.append(table, inserts_df, audit=audit)
    updates_df = classified_df.where(is_update).select("row.*")
    changes_df = updates_df.union(
        conform_to_schema(inserts_df, target_df.schema, spec.defaults)
    )
    if isinstance(target, ParquetStore):
        replaced_df = target_df.join(updates_df, list(key), "left_semi")
        affected_partitions = target.partitions_of(
            table, changes_df.unionByName(replaced_df)
        )
        merged_df = merge.apply_upserts(
            target.read(table, affected_partitions), changes_df, key
        )
        target.replace_partitions(table, merged_df, affected_partitions, audit=audit)
    else:
        target.rewrite(
            table, merge.apply_upserts(target_df, changes_df, key), audit=audit
        )
    return observation.get[merge.INSERTED]


def _repair_partitions(transfer: TableTransfer, report_path: str) -> int:
    source = transfer.source
    target = transfer.target
    table = transfer.table
    source_df = source.snapshot(table)
    target_df = target.read(table)
    spec = target.spec(table)
    source_df = project(
        source_df, get_columns_to_write(source.spec(table), source_df, target_df)
    )
    validate_against_target(source_df, target_df, spec)
    source_df = cast_to_target_types(source_df, target_df.schema)

    partition_col = target.partition_label(table)
    content = resolve_comparison_content(source, target, table, source_df, target_df)
    report = compare_bucket_checksums(
        source_df, target_df, content, partition_col
    ).select(
        col("bucket").alias("partition"),
        "source_rows",
        col("dest_rows").alias("dest_rows_before"),
        (~col("equal")).alias("rewritten"),
    )
    # Safe to collect: one small row per partition, and the store's version file already lists them.
    drifted_stats = save(report, report_path).where("rewritten").collect()
    drifted_partitions = {row["partition"] for row in drifted_stats}
    removed_count = sum(row["dest_rows_before"] for row in drifted_stats)
    transfer.details.update(
        partitions_rewritten=len(drifted_partitions), rows_removed=removed_count
    )
    if not drifted_partitions:
        return 0

    unchanged_df = target_df.where(~partition_col.isin(drifted_partitions))
    check_key = partial(checks.require_unique, key=spec.key, beside=unchanged_df)
    replacement_df, audit = completed(
        transfer,
        source_df.where(partition_col.isin(drifted_partitions)),
        target_df,
        check_key,
    )
    return target.replace_partitions(
        table, replacement_df, drifted_partitions, audit=audit
    )
