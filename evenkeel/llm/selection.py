"""Filter and sample the rows of a wide table without shuffling it."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    map_from_arrays,
    shiftrightunsigned,
    xxhash64,
)

from evenkeel.functions.columns import unique_column_name
from evenkeel.operators.scans import hash_to_uniform
from evenkeel.settings import BROADCAST_ROWS

MAX_CLASSES = 1000


def filter_to_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Semi-join ``rows`` with ``ids``, a single column that should be cheap to compute twice."""
    return rows.join(_broadcast_if_small(ids), ids.columns, "left_semi").to(rows.schema)


def without_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Anti-join ``rows`` with ``ids``. Rows with a null id are kept."""
    return rows.join(_broadcast_if_small(ids), ids.columns, "left_anti").to(rows.schema)


def doc_id_or_surrogate() -> Column:
    """Return ``doc_id``, or if null a surrogate key of at least 2**62 hashed from ``text``."""
    surrogate_id = shiftrightunsigned(xxhash64("text"), 2) + 2**62
    return coalesce(col("doc_id").cast("bigint"), surrogate_id)


def apply_filter_by_id(
    documents: DataFrame, filter_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``filter_fn`` to rows keyed by ``doc_id_or_surrogate``, then restore their ids."""
    original_id_col = unique_column_name("given_id", documents.columns)
    keyed = documents.withColumns(
        {original_id_col: col("doc_id"), "doc_id": doc_id_or_surrogate()}
    )
    return (
        filter_fn(keyed)
        .withColumn("doc_id", col(original_id_col))
        .drop(original_id_col)
    )


def sample_ids(rows: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Sample up to ``size`` rows by hashing their unique ``key``, independently of partitioning."""
    sort_key = hash_to_uniform(lit(seed), col(key))
    return _take_ordered(
        rows.where(sort_key <= size / max(rows.count(), 1)), sort_key, size
    )


def stratified_sample(
    rows: DataFrame, label_col: str, key: str, size: int, seed: int
) -> DataFrame:
    """Sample up to ``size`` rows, balanced across the values of the non-null ``label_col``."""
    counts = dict(rows.groupBy(label_col).count().take(MAX_CLASSES + 1))
    if len(counts) > MAX_CLASSES:
        raise ValueError(f"{label_col} has more than {MAX_CLASSES} values")
    if not counts:
        return rows.limit(0)
    rates = [size / len(counts) / count for count in counts.values()]
    rate = map_from_arrays(lit(list(counts)), lit(rates))[col(label_col)]
    sort_key = hash_to_uniform(lit(seed), col(label_col), col(key)) / rate
    return _take_ordered(rows.where(sort_key <= 1), sort_key, size)


def _take_ordered(rows: DataFrame, sort_key: Column, size: int) -> DataFrame:
    return rows.withColumn("_draw", sort_key).orderBy("_draw").limit(size).drop("_draw")


def _broadcast_if_small(ids: DataFrame) -> DataFrame:
    return broadcast(ids) if ids.count() <= BROADCAST_ROWS.of(ids.sparkSession) else ids
