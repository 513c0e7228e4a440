"""Read Parquet folders as streaming sources."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from evenkeel.operators.scans import estimate_size_bytes, file_count
from evenkeel.settings import BATCH_BYTES, get_shuffle_partitions
from evenkeel.streaming.schedule import StreamRunner
from evenkeel.workspace import new_scratch_path

_MIN_PARTITIONS = 4
_BYTES_PER_PARTITION = 1024 * 1024


def read_folder_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files as they arrive in a folder, oldest first.

    Batches are limited by ``files_per_batch`` if it is set, or else by ``settings.BATCH_BYTES``.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)
    return reader.option("maxBytesPerTrigger", BATCH_BYTES.of(spark)).parquet(path)


def replay_table(
    spark: SparkSession, path: str, num_batches: int = 3
) -> tuple[DataFrame, StreamRunner]:
    """Replay all rows of a stored table as a stream, for a backfill.

    The stream has about ``num_batches`` batches, or more if needed to keep each one within
    ``settings.BATCH_BYTES``. Batches consist of whole files, so a table with too few files is
    first rewritten to the workspace as smaller ones. Otherwise it is streamed in place.

    Returns:
        The stream, and a new ``StreamRunner``, sized for the table, that processes it once.
    """
    df = spark.read.parquet(path)
    if file_count(df) < num_batches:
        path = new_scratch_path(spark, "feed")
        rows_per_file = max(1, math.ceil(df.count() / num_batches))
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
        df = spark.read.schema(df.schema).parquet(path)
    is_large = estimate_size_bytes(df) > num_batches * BATCH_BYTES.of(spark)
    files_per_batch = None if is_large else max(1, file_count(df) // num_batches)
    stream_df = read_folder_stream(spark, path, df.schema, files_per_batch)
    desired_partitions = max(
        _MIN_PARTITIONS, estimate_size_bytes(df) // _BYTES_PER_PARTITION
    )
    num_partitions = min(desired_partitions, get_shuffle_partitions(spark))
    return stream_df, StreamRunner(
        new_scratch_path(spark, "checkpoint"), partitions=num_partitions
    )
