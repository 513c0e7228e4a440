"""Apply vectorized Python functions to a DataFrame in Arrow batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from evenkeel.settings import get_shuffle_partitions
from evenkeel.shipping import ship_package

# Intermediate arrays are many times larger than their input. This limit keeps them in CPU cache.
MAX_SLICE_BYTES = 512 * 1024

Columns = Mapping[str, Any]
BatchFunction = Callable[[pa.RecordBatch], Columns]


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition, in slices of at most ``MAX_SLICE_BYTES`` or one row."""
    ship_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(
            batch_slice for batch in batches for batch_slice in slices(batch)
        ):
            yield pa.RecordBatch.from_pydict(dict(columns), arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def map_slices(df: DataFrame, func: BatchFunction, schema: str) -> DataFrame:
    """Apply ``func`` to each slice of ``df`` and return the resulting columns as a DataFrame."""
    return map_partitions(df, lambda batches: map(func, batches), schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Columns],
    schema: str,
) -> DataFrame:
    """Call ``func`` with batches of complete groups and the offsets of the group boundaries.

    This avoids the per-group overhead of ``applyInArrow``. The ``keys`` must be non-null integer
    columns, and the caller is responsible for bounding the group size.
    """

    def process_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pending: list[pa.RecordBatch] = []
        for batch in batches:
            if last_group_start := _group_offsets(batch, keys)[-2]:
                complete_groups = pa.concat_batches(
                    [*pending, batch[:last_group_start]]
                )
                yield func(complete_groups, _group_offsets(complete_groups, keys))
                pending = []
            pending.append(batch[last_group_start:])
        if pending:
            complete_groups = pa.concat_batches(pending)
            yield func(complete_groups, _group_offsets(complete_groups, keys))

    # An explicit partition count stops AQE from coalescing small but compute-heavy partitions.
    partitioned_df = df.repartition(get_shuffle_partitions(df.sparkSession), *keys)
    return map_partitions(
        partitioned_df.sortWithinPartitions(*keys), process_groups, schema
    )


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    if len(batch) > 1 and batch.nbytes > MAX_SLICE_BYTES:
        yield from slices(batch[: len(batch) // 2])
        yield from slices(batch[len(batch) // 2 :])
    elif len(batch):
        yield batch


def sanitize_utf8(name: str = "text") -> Column:
    """Replace invalid UTF-8 bytes in a text column with U+FFFD so that Python can decode it."""
    return make_valid_utf8(name).alias(name)


def column_to_numpy(batch: pa.RecordBatch | pa.Table, name: str) -> np.ndarray:
    return batch[name].to_numpy(zero_copy_only=False)


def _group_offsets(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    columns = [column_to_numpy(batch, key) for key in keys]
    key_changed = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.concatenate(([0], np.flatnonzero(key_changed) + 1, [len(batch)]))
