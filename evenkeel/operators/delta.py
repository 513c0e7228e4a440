"""Find rows that are present in one table but missing from another."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, size, struct, xxhash64
from pyspark.sql.types import DateType, DecimalType, IntegralType, TimestampNTZType

from evenkeel.functions.columns import (
    all_matching_labels,
    all_of,
    named,
    unique_column_name,
)
from evenkeel.functions.content import Content
from evenkeel.operators.conform import (
    cast_to_field,
    cast_to_target_types,
    overflow_conditions,
)
from evenkeel.operators.digests import DIGEST_COLUMNS, with_digest
from evenkeel.operators.frames import project
from evenkeel.operators.skew import with_exists_flag, detect_hot_keys, lookup
from evenkeel.settings import BROADCAST_ROWS

# Orderable types that cast to string losslessly and support data skipping on min/max statistics.
_RANGE_TYPES = (IntegralType, DecimalType, DateType, TimestampNTZType)


def missing_by_content(
    rows: DataFrame, other: DataFrame, content: Content, *, is_batch: bool = False
) -> DataFrame:
    """Return the ``rows`` with no match in ``other`` on ``content``, with values unchanged.

    This is an anti join, unlike ``EXCEPT`` or ``EXCEPT ALL``: unmatched duplicates are preserved,
    and a single match in ``other`` removes all of them. Only the distinct digests of ``other`` are
    shuffled. Set ``is_batch`` when ``rows`` is much smaller, to prune ``other`` first.
    """
    other = project(other, content.names)
    if is_batch:
        other = prune_to_batch(other, rows, content.exact_names)
    return find_missing_by_digest(
        rows, with_digest(other, content, is_large=not is_batch), content
    )


def find_missing_by_digest(
    rows: DataFrame, digests_df: DataFrame, content: Content
) -> DataFrame:
    """Like ``missing_by_content``, but compare against precomputed ``DIGEST_COLUMNS``."""
    hot_keys = detect_hot_keys(
        rows,
        DIGEST_COLUMNS,
        lambda sample_df: with_digest(sample_df, content, is_large=False),
    )
    exists_col = unique_column_name("_present", rows.columns)
    flagged_df = with_exists_flag(
        with_digest(rows, content), digests_df, DIGEST_COLUMNS, exists_col, hot=hot_keys
    )
    return flagged_df.where(~col(exists_col)).drop(exists_col, *DIGEST_COLUMNS)


def find_missing_by_key(
    rows: DataFrame, other: DataFrame, key: Sequence[str], *, nullable: bool = True
) -> DataFrame:
    """Return the ``rows`` whose key is not in ``other``, reading only its key columns.

    Keys are cast to the types of ``other`` and compared null-safely. Non-key columns are ignored,
    so updated rows are not returned. Pass ``nullable=False`` to save a shuffle when the key of
    ``other`` has no nulls.
    """
    join_keys = {name: cast_to_field(rows.schema, other.schema[name]) for name in key}
    exists_col = unique_column_name("_present", rows.columns)
    flagged_df = with_exists_flag(
        rows, other, join_keys, exists_col, null_safe=nullable
    )
    return flagged_df.where(~col(exists_col)).drop(exists_col)


def find_key_conflicts(
    source_df: DataFrame, target_df: DataFrame, key: Sequence[str], content: Content
) -> DataFrame:
    """Return source rows whose key exists in the target with different content.

    Appending these rows would create duplicate keys. ``content`` uses the target's types, and a
    source value that overflows its target type always counts as changed. The result has the
    source columns plus ``changed_columns``.
    """
    target_row_col = unique_column_name("_stored", source_df.columns)
    lookup_df = target_df.select(
        *map(named, key), struct(*map(named, content.names)).alias(target_row_col)
    )
    source_row = struct(
        *(cast_to_field(source_df.schema, field) for field in content.fields)
    )
    differences = content.differences(source_row, col(target_row_col))
    overflows = overflow_conditions(source_df.schema, target_df.schema)
    change_flags = {
        name: differences[name] | overflows.get(name, lit(False))
        for name in content.names
    }
    return (
        lookup(source_df, lookup_df, key)
        .where(col(target_row_col).isNotNull())
        .withColumn("changed_columns", all_matching_labels(change_flags))
        .where(size("changed_columns") > 0)
        .drop(target_row_col)
    )


def prune_to_batch(
    table_df: DataFrame, batch_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return a superset of the ``table_df`` rows that match ``batch_df`` on ``columns``.

    This avoids hashing and shuffling the whole target for a micro-batch. The batch's min/max
    bounds are pushed down to the scan. If the batch is small enough, its row hashes are also
    broadcast for a semi join.
    """
    if not columns:
        return table_df
    fields = [table_df.schema[name] for name in columns]
    batch_df = cast_to_target_types(project(batch_df, columns), table_df.schema)
    range_fields = [
        field for field in fields if isinstance(field.dataType, _RANGE_TYPES)
    ]
    batch_size, *column_stats = batch_df.agg(
        count("*"),
        *(
            struct(
                count(value), F.min(value).cast("string"), F.max(value).cast("string")
            )
            for value in (named(field.name) for field in range_fields)
        ),
    ).first()
    in_range = all_of(
        named(field.name).between(
            lit(low).cast(field.dataType), lit(high).cast(field.dataType)
        )
        for field, (non_null_count, low, high) in zip(range_fields, column_stats)
        if non_null_count == batch_size
    )
    if batch_size > BROADCAST_ROWS.of(table_df.sparkSession):
        return table_df.where(in_range)
    row_hash = xxhash64(*map(named, columns))
    batch_hash_col = unique_column_name("_batch_hash", table_df.columns)
    hashes_df = broadcast(batch_df.select(row_hash.alias(batch_hash_col)))
    return table_df.where(in_range).join(
        hashes_df, row_hash == col(batch_hash_col), "left_semi"
    )
