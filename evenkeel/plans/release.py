"""Load orphan rows quarantined by a stream once their parent rows have been copied."""

from collections.abc import Mapping

from evenkeel.functions.columns import any_of, named, unique_column_name
from evenkeel.history import terms
from evenkeel.operators import checks
from evenkeel.operators.conform import cast_to_target_types
from evenkeel.operators.foreign_keys import with_foreign_key_violation
from evenkeel.operators.frames import project
from evenkeel.operators.merge import deduplicate_by_key
from evenkeel.plans.copy import find_new_rows_by_key
from evenkeel.plans.runner import (
    DEFAULT_OPTIONS,
    RunOptions,
    TableResult,
    TableTransfer,
    run_table,
)
from evenkeel.plans.steps import completed, get_declared_key, get_columns_to_write
from evenkeel.sources.base import Source, Store
from evenkeel.sources.frames import FrameSource
from evenkeel.sources.parquet_store import ParquetStore, StreamBatch
from evenkeel.spec import ForeignKey
from evenkeel.workspace import ScratchSpace

HOLDING_SUFFIX = "_held"

# Route prefix for rows pending release from the holding table. The release batch ID follows it.
_RELEASING_PREFIX = "leaving "


def copy_missing_parents(
    source: Source, target: Store, table: str, *, options: RunOptions = DEFAULT_OPTIONS
) -> TableResult:
    """Append one valid source row, if one exists, for each key missing from the target."""

    def copy(transfer: TableTransfer) -> int:
        df, target_df, spec = (
            source.snapshot(table),
            target.read(table),
            target.spec(table),
        )
        key = get_declared_key(table, spec, source.spec(table))
        df = project(df, get_columns_to_write(source.spec(table), df, target_df))
        is_invalid = any_of(
            rule.broken for rule in checks.all_rules(df.schema, target_df.schema, spec)
        )
        new_df = find_new_rows_by_key(
            df.where(~is_invalid.eqNullSafe(True)), target_df, spec, key
        )
        deduplicated_df = deduplicate_by_key(
            cast_to_target_types(new_df, target_df.schema), key
        ).select("row.*")
        df, audit = completed(transfer, deduplicated_df, target_df)
        return target.append(table, df, audit=audit)

    return run_table(source, target, table, terms.KEY_DELTA, copy, options)


def release_held_rows(
    target: ParquetStore,
    table: str,
    routes: Mapping[str, ForeignKey],
    *,
    options: RunOptions = DEFAULT_OPTIONS,
) -> TableResult:
    """Revalidate the rows ``quarantine_orphans`` wrote to ``<table>_held`` and load the valid ones.

    Rows are first marked for release, then appended idempotently under their release batch ID, and
    only then deleted from the holding table. If interrupted at any point, the next release finishes
    the move, regardless of later changes to the parent tables. Nothing is written if no row's route
    has changed.
    """
    holding_table = table + HOLDING_SUFFIX
    # The holding table has the data columns plus one trailing route column.
    *data_columns, route_column = target.schema(holding_table).names
    is_releasing = named(route_column).startswith(_RELEASING_PREFIX)

    def move_marked_rows() -> int:
        held_df = target.read(holding_table)
        if not (
            marker_row := held_df.where(is_releasing)
            .select(named(route_column))
            .first()
        ):
            return 0
        batch = StreamBatch(
            terms.RELEASE_HELD_ROWS, int(marker_row[0].removeprefix(_RELEASING_PREFIX))
        )
        moved_count = target.append(
            table, project(held_df.where(is_releasing), data_columns), batch=batch
        )
        target.rewrite(holding_table, held_df.where(~is_releasing))
        return moved_count

    def release(transfer: TableTransfer) -> int:
        moved_count = move_marked_rows()
        held_df = target.read(holding_table)
        parents = {label: (fk, target.read(fk.parent)) for label, fk in routes.items()}
        new_route_column = unique_column_name("found", held_df.columns)
        marker = f"{_RELEASING_PREFIX}{target.version(holding_table)}"
        with ScratchSpace(target.spark, "release") as scratch:
            routed_df = scratch.store(
                with_foreign_key_violation(held_df, parents, new_route_column).fillna(
                    {new_route_column: marker}
                )
            )
            if routed_df.where(
                named(new_route_column) != named(route_column)
            ).isEmpty():
                return moved_count
            target.rewrite(
                holding_table,
                routed_df.drop(route_column).withColumnRenamed(
                    new_route_column, route_column
                ),
            )
        transfer.on_staged()
        return moved_count + move_marked_rows()

    source = FrameSource(
        target.spark, {table: target.read(holding_table)}, name=holding_table
    )
    return run_table(source, target, table, terms.RELEASE_HELD_ROWS, release, options)
