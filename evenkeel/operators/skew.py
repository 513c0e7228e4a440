"""Skew-resistant joins for data where one key holds a large share of the rows.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. A
lookup table is usually an aggregate, which rules that out, so this module detects and salts hot
keys.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField

from evenkeel.functions.columns import all_of, named, unique_column_name
from evenkeel.operators.conform import cast_to_field
from evenkeel.operators.frames import project
from evenkeel.operators.scans import approximate_sample, estimate_input_rows
from evenkeel.settings import HOT_KEY_ROWS, get_shuffle_partitions

# Expected number of sampled rows for a key at the hot-key threshold.
_SAMPLES_PER_HOT_KEY = 100

# Regardless of its row count, a key is hot only above this fraction of an average partition.
_HOT_PARTITION_FRACTION = 0.2

# Any key outside the top 1,000 holds under 0.1% of the rows and is joined without salting.
_MAX_HOT_KEYS = 1000

JoinKeys = Sequence[str] | Mapping[str, Column]


def detect_hot_keys(
    df: DataFrame,
    keys: Sequence[Column | str],
    transform: Callable[[DataFrame], DataFrame] = lambda sample_df: sample_df,
) -> list[int]:
    """Return the ``xxhash64`` of each key with too many rows for one task, based on a sample.

    ``transform`` computes expensive key columns on the sample only. The detected keys affect only
    how rows are partitioned, never the query result.
    """
    threshold = HOT_KEY_ROWS.of(df.sparkSession)
    if estimate_input_rows(df) <= threshold:
        return []
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / threshold)
    hashes_df = transform(approximate_sample(df, fraction)).select(
        xxhash64(*keys).alias("key_hash")
    )
    # The rollup adds the total sample size as a row with a null hash.
    frequent_df = (
        hashes_df.rollup("key_hash").count().where(col("count") > threshold * fraction)
    )
    counts = dict(frequent_df.orderBy(desc("count")).take(1 + _MAX_HOT_KEYS))
    rows_per_partition = counts.pop(None, 0) / get_shuffle_partitions(df.sparkSession)
    return [
        key
        for key, count in counts.items()
        if count > _HOT_PARTITION_FRACTION * rows_per_partition
    ]


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: JoinKeys,
    *,
    null_safe: bool = False,
    sample_from: DataFrame | None = None,
    hot: list[int] | None = None,
) -> DataFrame:
    """Left join ``df`` to a ``lookup_df`` of any size that has at most one row per join key.

    Args:
        on: The join key column names if both sides share them, otherwise a mapping from each key
            column of ``lookup_df`` to an expression over ``df``.
        null_safe: Whether null keys match each other.
        sample_from: A DataFrame to sample for hot keys, if cheaper than computing ``df``.
        hot: The precomputed result of ``detect_hot_keys``, if available.

    Returns:
        The columns of ``df``, followed by the non-key columns of ``lookup_df``.
    """
    join_keys = (
        dict(on) if isinstance(on, Mapping) else {name: named(name) for name in on}
    )
    used_names = [*df.columns, *lookup_df.columns]
    *left_keys, left_salt = (
        unique_column_name(f"_probe_{i}", used_names) for i in range(len(join_keys) + 1)
    )
    *right_keys, right_salt = (
        unique_column_name(f"_entry_{i}", used_names) for i in range(len(join_keys) + 1)
    )
    left_df = df.withColumns(dict(zip(left_keys, join_keys.values())))
    right_df = lookup_df.withColumnsRenamed(dict(zip(join_keys, right_keys)))

    if hot is None:
        hot = detect_hot_keys(
            df if sample_from is None else sample_from, list(join_keys.values())
        )
    if hot:
        salt, exploded_salts = _salt_columns(
            left_df, left_keys, right_df, right_keys, hot
        )
        left_df = left_df.withColumn(left_salt, salt)
        right_df = right_df.withColumn(right_salt, exploded_salts)
        left_keys, right_keys = [*left_keys, left_salt], [*right_keys, right_salt]

    join_condition = all_of(
        col(left).eqNullSafe(col(right)) if null_safe else col(left) == col(right)
        for left, right in zip(left_keys, right_keys)
    )
    return left_df.join(right_df, join_condition, "left").drop(*left_keys, *right_keys)


def with_exists_flag(
    df: DataFrame,
    lookup_df: DataFrame,
    on: JoinKeys,
    flag_col: str,
    *,
    null_safe: bool = False,
    sample_from: DataFrame | None = None,
    hot: list[int] | None = None,
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether the row's key exists in ``lookup_df``.

    Filter on the flag instead of using a semi or anti join. Spark pushes those joins below the
    projection that computes the key, which would hash each row's content several times.
    """
    keys_df = project(lookup_df, on).distinct().withColumn(flag_col, lit(True))
    joined_df = lookup(
        df, keys_df, on, null_safe=null_safe, sample_from=sample_from, hot=hot
    )
    return joined_df.withColumn(flag_col, col(flag_col).isNotNull())


def _salt_columns(
    left_df: DataFrame,
    left_keys: list[str],
    right_df: DataFrame,
    right_keys: list[str],
    hot: list[int],
) -> tuple[Column, Column]:
    """Salt hot keys by partition ID on the left, and replicate them for every salt on the right."""
    num_salts = get_shuffle_partitions(left_df.sparkSession)

    def cast_to_left_type(left_key: str, right_key: str) -> Column:
        # Equal values are only guaranteed the same hash if their data types match.
        return cast_to_field(
            right_df.schema, StructField(right_key, left_df.schema[left_key].dataType)
        )

    is_hot_right_key = xxhash64(*map(cast_to_left_type, left_keys, right_keys)).isin(
        hot
    )
    salt = when(
        xxhash64(*left_keys).isin(hot), spark_partition_id() % num_salts
    ).otherwise(0)
    max_salt = when(is_hot_right_key, num_salts - 1).otherwise(0)
    return salt, explode(sequence(lit(0), max_salt))
