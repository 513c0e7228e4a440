"""Validation and write steps shared by copy and sync jobs."""

from dataclasses import replace

from pyspark.sql import DataFrame

from evenkeel.errors import SchemaError
from evenkeel.functions.content import Content
from evenkeel.functions.generated import is_generated, is_generated_default
from evenkeel.operators import checks
from evenkeel.operators.conform import constant_defaults
from evenkeel.operators.delta import missing_by_content, prune_to_batch
from evenkeel.operators.generate import with_generated_columns
from evenkeel.plans.runner import TableTransfer
from evenkeel.sources.base import Audit, Source, Store
from evenkeel.spec import TableSpec

QUARANTINE_SUFFIX = "_quarantine"


def get_declared_key(table: str, *specs: TableSpec) -> tuple[str, ...]:
    """Return the key of the first spec that declares one."""
    for spec in specs:
        if spec.key:
            return spec.key
    raise SchemaError(f"{table} declares no key")


def resolve_target_spec(source: Source, target: Source, table: str) -> TableSpec:
    """Return the target spec, inheriting the source's generated defaults where it has no default."""
    spec = target.spec(table)
    source_defaults = source.spec(table).defaults
    generated_defaults = {
        name: default
        for name, default in source_defaults.items()
        if is_generated_default(default)
    }
    return replace(spec, defaults=generated_defaults | dict(spec.defaults))


def resolve_comparison_content(
    source: Source, target: Source, table: str, source_df: DataFrame, stored: DataFrame
) -> Content:
    """Return the shared, non-generated columns used to compare source and ``stored`` rows."""
    spec = source.spec(table)
    shared_columns = [
        name
        for name in spec.content_columns(source_df.columns)
        if name in stored.columns
    ]
    return Content.of(
        stored.schema,
        shared_columns,
        spec.json_columns + target.spec(table).json_columns,
    )


def get_columns_to_write(
    spec: TableSpec, df: DataFrame, stored: DataFrame
) -> list[str]:
    """Return the columns of ``df``, excluding generated columns absent from ``stored``."""
    allowed_columns = {*spec.content_columns(df.columns), *stored.columns}
    return [name for name in df.columns if name in allowed_columns]


def validate_and_replace(transfer: TableTransfer, df: DataFrame) -> int:
    """Validate ``df`` and overwrite the target table, using the source spec for its columns."""
    spec = transfer.source.spec(transfer.table).restricted_to(df.columns)
    validate_table_constraints(df, spec)
    return transfer.target.replace(
        transfer.table,
        df,
        spec,
        audit=lambda _: transfer.on_staged(),
        progress=transfer.progress,
    )


def completed(
    transfer: TableTransfer,
    df: DataFrame,
    stored: DataFrame,
    audit: Audit | None = None,
) -> tuple[DataFrame, Audit]:
    """Prepare ``df`` for writing to the ``stored`` table.

    Returns:
        ``df`` with the generated columns that the target has but cannot populate itself, and the
        audit callback for the write. The callback checks NOT NULL constraints on the columns that
        the source did not provide, then runs the caller's ``audit``.
    """
    target, table = transfer.target, transfer.table
    spec = resolve_target_spec(transfer.source, target, table)
    missing_columns = [name for name in stored.columns if name not in df.columns]
    auto_filled_columns = (
        {*target.generates(table), *constant_defaults(spec.defaults)}
        if missing_columns
        else ()
    )
    generated_defaults = {
        name: spec.defaults.get(name)
        for name in missing_columns
        if is_generated(name, spec.defaults.get(name))
        and name not in auto_filled_columns
    }
    not_null_spec = TableSpec(
        not_null=(
            *generated_defaults,
            *(name for name in spec.required if name in missing_columns),
        )
    )

    def audit_staged_rows(staged: DataFrame) -> None:
        checks.validate_rules(
            staged, checks.value_rules(staged.schema, staged.schema, not_null_spec)
        )
        if audit:
            audit(staged)
        transfer.on_staged()

    return (
        with_generated_columns(df, stored, generated_defaults)
        if generated_defaults
        else df
    ), audit_staged_rows


def quarantine_rows(target: Store, table: str, rejected_df: DataFrame) -> int:
    """Append rejected rows to the quarantine table, skipping those already quarantined."""
    table += QUARANTINE_SUFFIX
    if not target.exists(table):
        return target.replace(table, rejected_df)
    quarantined_df = target.read(table)
    new_df = missing_by_content(
        rejected_df, quarantined_df, Content.identical(quarantined_df.schema)
    )
    return target.append(table, new_df)


def validate_table_constraints(df: DataFrame, spec: TableSpec) -> None:
    """Raise if ``df``, treated as a complete table, violates the constraints in ``spec``."""
    checks.validate_rules(df, checks.all_rules(df.schema, df.schema, spec))
    checks.require_unique(df, spec.key)


def validate_against_target(df: DataFrame, stored: DataFrame, spec: TableSpec) -> None:
    """Raise unless every row of ``df`` satisfies the ``stored`` table's schema and constraints."""
    checks.validate_columns(df.columns, stored.schema, spec)
    checks.validate_rules(df, checks.all_rules(df.schema, stored.schema, spec))


def require_new_keys(
    staged: DataFrame, stored: DataFrame, key: tuple[str, ...]
) -> None:
    """Raise if committing ``staged`` would duplicate a key. Database-generated keys are skipped.

    Validating rows after they are staged avoids computing an expensive delta twice.
    """
    if key and set(key) <= set(staged.columns):
        checks.require_unique(staged, key, beside=prune_to_batch(stored, staged, key))
