"""Reconcile a copy with its source using row-level comparison, checksums and control totals."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    concat_ws,
    count,
    count_if,
    equal_null,
    grouping_id,
    inline,
    least,
    lit,
    size,
    struct,
    when,
)
from pyspark.sql.types import BooleanType, DecimalType, StructField

from evenkeel.functions.columns import (
    all_matching_labels,
    any_of,
    first_matching_label,
    named,
    coalesce_zero,
    sum_or_zero,
    unique_column_name,
)
from evenkeel.functions.content import Content
from evenkeel.operators.conform import cast_to_field, overflow_conditions
from evenkeel.operators.digests import DIGEST_COLUMNS, with_digest
from evenkeel.operators.frames import (
    DEST,
    SIDE,
    SOURCE,
    is_side,
    project,
    side_value,
    union_sides,
)
from evenkeel.operators.scans import ensure_parallelism
from evenkeel.operators.skew import lookup
from evenkeel.workspace import materialize


def align_by_key(
    source_df: DataFrame, dest_df: DataFrame, key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Full outer join on the unique ``key`` into nullable ``_source`` and ``_dest`` structs."""

    def to_struct(df: DataFrame, name: str) -> DataFrame:
        return df.select(*map(named, key), struct(*map(named, columns)).alias(name))

    return to_struct(source_df, "_source").join(
        to_struct(dest_df, "_dest"), list(key), "full"
    )


def find_row_differences(
    source_df: DataFrame, dest_df: DataFrame, key: Sequence[str], content: Content
) -> DataFrame:
    """Return the keys that are ``missing_in_dest``, ``missing_in_source`` or ``changed``."""
    left, right = col("_source"), col("_dest")
    changed_columns = when(
        left.isNotNull() & right.isNotNull(),
        all_matching_labels(content.differences(left, right)),
    ).otherwise(array())
    state_conditions = {
        "missing_in_dest": right.isNull(),
        "missing_in_source": left.isNull(),
    }
    return (
        align_by_key(source_df, dest_df, key, content.names)
        .select(
            *map(named, key),
            first_matching_label(state_conditions, "changed").alias("state"),
            changed_columns.alias("changed_columns"),
        )
        .where((col("state") != "changed") | (size("changed_columns") > 0))
    )


def count_column_mismatches(
    source_df: DataFrame, dest_df: DataFrame, key: Sequence[str], content: Content
) -> DataFrame:
    """Count mismatches per column among the rows whose key exists on both sides."""
    left, right = col("_source"), col("_dest")
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("compared"),
            count_if(is_mismatch).alias("mismatches"),
            count_if(left[name].isNull() & right[name].isNotNull()).alias(
                "null_in_source_only"
            ),
            count_if(right[name].isNull() & left[name].isNotNull()).alias(
                "null_in_dest_only"
            ),
        )
        for name, is_mismatch in content.differences(left, right).items()
    ]
    joined_df = align_by_key(source_df, dest_df, key, content.names)
    matched_df = joined_df.where(left.isNotNull() & right.isNotNull())
    return matched_df.agg(array(*column_stats).alias("tallies")).select(
        inline("tallies")
    )


def count_by_content(
    source_df: DataFrame,
    dest_df: DataFrame,
    content: Content,
    *,
    example: str | None = None,
) -> DataFrame:
    """Return ``source_copies`` and ``dest_copies`` counts for each distinct row content.

    If ``example`` is given, ``first_<example>`` holds the minimum of that source column in each
    group. Only digests and counts are shuffled, after map-side aggregation.
    """

    def compute_digests(df: DataFrame, example_col: Column) -> DataFrame:
        projected_df = df.select(
            *map(named, content.names), example_col.alias("_example")
        )
        return with_digest(projected_df, content).select(*DIGEST_COLUMNS, "_example")

    df = union_sides(
        compute_digests(source_df, named(example) if example else lit(None)),
        compute_digests(dest_df, lit(None)),
    )
    min_aggs = [F.min("_example").alias(f"first_{example}")] if example else []
    return (
        df.groupBy(*DIGEST_COLUMNS)
        .agg(*min_aggs, *_side_counts("copies"))
        .drop(*DIGEST_COLUMNS)
    )


def find_duplicate_count_mismatches(
    source_df: DataFrame, dest_df: DataFrame, content: Content, example: str
) -> DataFrame:
    """Find rows present on both sides with different counts, which a content sync never repairs."""
    source_count = col("source_copies")
    dest_count = col("dest_copies")
    counts_df = count_by_content(source_df, dest_df, content, example=example)
    return counts_df.where(
        (source_count > 0) & (dest_count > 0) & (source_count != dest_count)
    )


def compute_delta_size(
    source_df: DataFrame, dest_df: DataFrame, content: Content
) -> DataFrame:
    """Return one row: ``source_rows``, ``dest_rows`` and the ``new_rows`` a sync would append."""
    return count_by_content(source_df, dest_df, content).agg(
        sum_or_zero("source_copies").alias("source_rows"),
        sum_or_zero("dest_copies").alias("dest_rows"),
        sum_or_zero("source_copies", col("dest_copies") == 0).alias("new_rows"),
    )


def count_matched_rows(
    source_df: DataFrame, dest_df: DataFrame, content: Content
) -> DataFrame:
    """Return one row with ``matched_rows``, the number of one-to-one matches between the sides."""
    matches = least("source_copies", "dest_copies")
    return count_by_content(source_df, dest_df, content).agg(
        sum_or_zero(matches).alias("matched_rows")
    )


def align_types_for_comparison(
    source_df: DataFrame, dest_df: DataFrame, content: Content
) -> tuple[DataFrame, DataFrame, Content]:
    """Return both sides in the target's types, and a ``Content`` where lossy casts never match.

    An extra column flags source rows that change in a round-trip cast through those types. This is
    equivalent to comparing in the wider type, and also works when neither type is wider.
    """
    source_df, dest_df = project(source_df, content.names), project(
        dest_df, content.names
    )
    cast_fields = [
        source_df.schema[name]
        for name in overflow_conditions(source_df.schema, dest_df.schema)
    ]
    if not cast_fields:
        return source_df, dest_df, content
    casts = {
        field.name: cast_to_field(source_df.schema, field) for field in dest_df.schema
    }
    round_trip = struct(
        *(casts[f.name].try_cast(f.dataType).alias(f.name) for f in cast_fields)
    )
    original = struct(*(named(field.name) for field in cast_fields))
    changes = replace(content, fields=tuple(cast_fields)).differences(
        original, round_trip
    )
    lossy_flag = StructField(
        unique_column_name("narrowed", content.names), BooleanType()
    )
    return (
        source_df.select(
            *casts.values(), any_of(changes.values()).alias(lossy_flag.name)
        ),
        dest_df.withColumn(lossy_flag.name, lit(False)),
        replace(content, fields=(*content.fields, lossy_flag)),
    )


def count_fingerprint_matches(
    source_df: DataFrame, dest_df: DataFrame, key: Sequence[str], content: Content
) -> DataFrame:
    """Return each row's ``side``, key and ``fingerprint``, with that fingerprint's count per side.

    If ``side`` or ``fingerprint`` collides with a key column, it gets a leading underscore.
    """
    side_col = unique_column_name(SIDE, key)
    hash_col = unique_column_name("fingerprint", key)
    side_dfs = (
        ensure_parallelism(project(df, dict.fromkeys([*key, *content.names]))).select(
            *map(named, key), content.fingerprint.alias(hash_col)
        )
        for df in (source_df, dest_df)
    )
    hashes_df = materialize(union_sides(*side_dfs, side_col), "prints")
    return lookup(
        hashes_df,
        hashes_df.groupBy(hash_col).agg(*_side_counts("matches", side_col)),
        [hash_col],
    )


def with_value_counts(df: DataFrame, **count_columns: str) -> DataFrame:
    """For each ``name=column``, add ``name`` with the value's frequency (null for null values)."""
    result_df = df
    for name, column in count_columns.items():
        counts_df = df.groupBy(named(column)).agg(count("*").alias(name))
        result_df = lookup(result_df, counts_df, [column], sample_from=df)
    return result_df


def compare_bucket_checksums(
    source_df: DataFrame, dest_df: DataFrame, content: Content, bucket: Column
) -> DataFrame:
    """Compare checksums per ``bucket``, such as a key range or a day, without shuffling full rows.

    The checksum is a sum of row hashes, so it is order-independent and, unlike XOR, detects
    duplicated rows.

    Returns:
        ``bucket``, ``source_rows``, ``dest_rows``, ``source_checksum`` and ``dest_checksum``
        (null for a side without rows), and whether they are ``equal``.
    """

    def hash_rows(df: DataFrame) -> DataFrame:
        bucketed_df = df.select(bucket.alias("_bucket"), *map(named, content.names))
        return with_digest(bucketed_df, content).select(
            col("_bucket").alias("bucket"), DIGEST_COLUMNS[0]
        )

    hash_sum = F.sum(col(DIGEST_COLUMNS[0]).cast("decimal(28,0)"))
    hashes_df = union_sides(hash_rows(source_df), hash_rows(dest_df))
    per_side_df = hashes_df.groupBy("bucket", "side").agg(
        count("*").alias("rows"), concat_ws(":", count("*"), hash_sum).alias("checksum")
    )
    comparison_df = per_side_df.groupBy("bucket").agg(
        *(
            coalesce_zero(side_value(side, "rows")).alias(f"{side}_rows")
            for side in (SOURCE, DEST)
        ),
        *(
            side_value(side, "checksum").alias(f"{side}_checksum")
            for side in (SOURCE, DEST)
        ),
    )
    return comparison_df.withColumn(
        "equal", equal_null("source_checksum", "dest_checksum")
    )


def compute_control_totals(
    source_df: DataFrame,
    dest_df: DataFrame,
    levels: Sequence[tuple[str, str]],
    amount_col: str,
) -> DataFrame:
    """Compute row counts and exact sums of the decimal ``amount_col`` per side, with subtotals.

    Args:
        levels: The ``(label, column)`` pair of each rollup level, from coarsest to finest. The
            grand total is labelled ``all`` and is present even for empty inputs.
    """
    dimensions = [column for _, column in levels]
    sum_type = DecimalType(38, source_df.schema[amount_col].dataType.scale)
    side_col = unique_column_name(SIDE, [*dimensions, amount_col])
    combined_df = union_sides(
        *(project(df, [*dimensions, amount_col]) for df in (source_df, dest_df)),
        side_col,
    )
    measures = _side_counts("rows", side_col) + [
        F.sum(when(is_side(side, side_col), named(amount_col).cast(sum_type))).alias(
            f"{side}_amount"
        )
        for side in (SOURCE, DEST)
    ]
    # Pre-aggregate at the finest grain so the rollup does not replicate every row once per level.
    # The row of zeros preserves the grand total when both tables are empty.
    zeros_df = combined_df.limit(0).agg(*measures)
    base_totals_df = combined_df.groupBy(*map(named, dimensions)).agg(*measures)
    level_labels = lit([*(label for label, _ in reversed(levels)), "all"])
    totals_df = (
        base_totals_df.unionByName(zeros_df, allowMissingColumns=True)
        .rollup(*map(named, dimensions))
        .agg(
            level_labels[bit_count(grouping_id())].alias("total_level"),
            *(sum_or_zero(name).alias(name) for name in zeros_df.columns),
        )
        .where(
            (col("total_level") == "all") | (col("source_rows") + col("dest_rows") > 0)
        )
    )
    counts_match = col("source_rows") == col("dest_rows")
    amounts_match = col("source_amount") == col("dest_amount")
    is_balanced = (counts_match & amounts_match).alias("balanced")
    return totals_df.select(
        "total_level", *map(named, dimensions), *zeros_df.columns, is_balanced
    )


def _side_counts(suffix: str, side_col: str = SIDE) -> list[Column]:
    return [
        count_if(is_side(side, side_col)).alias(f"{side}_{suffix}")
        for side in (SOURCE, DEST)
    ]
