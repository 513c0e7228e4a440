"""Size estimation, sampling and repartitioning of inputs before processing."""

import math
from contextlib import closing, suppress
from functools import lru_cache
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from evenkeel.settings import SAMPLE_FILES

# Below this size, repartitioning a scan costs more than the extra parallelism saves.
_MIN_REPARTITION_BYTES = 128 * 1024

_HASH_SPACE_SIZE = 2.0**64

# Above this many files, reading their footers sequentially takes longer than a Spark job.
_MIN_SAMPLE_FILES = 16


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the size shown by ``explain("cost")``, which is huge if unknown. Runs no Spark job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def file_count(df: DataFrame) -> int:
    """Return ``len(df.inputFiles())`` without fetching each file name from the JVM."""
    return len(df._jdf.inputFiles())


def estimate_input_bytes(df: DataFrame) -> int:
    """Sum the stored size of the plan's inputs, unaffected by joins; huge if any is unknown."""
    return sum(int(str(leaf.stats().sizeInBytes())) for leaf in _plan_leaves(df))


def estimate_input_rows(df: DataFrame) -> float:
    """Estimate input rows from plan statistics and a few Parquet footers; infinity if unknown."""
    files, total_rows = [], 0
    for leaf in _plan_leaves(df):
        if (row_count := leaf.stats().rowCount()).isDefined():
            total_rows += int(str(row_count.get()))
        elif leaf.nodeName() == "LocalRelation":
            total_rows += leaf.data().size()
        elif (
            leaf.nodeName() == "LogicalRelation"
            and 0 < file_count(df) <= _MIN_SAMPLE_FILES
        ):
            files = files or df.inputFiles()
        else:
            return math.inf
    return total_rows + sum(_footer_row_count(df.sparkSession, uri) for uri in files)


def hash_to_uniform(*columns: Column) -> Column:
    """Hash ``columns`` to a deterministic, uniformly distributed number between 0 and 1."""
    return xxhash64(*columns) / _HASH_SPACE_SIZE + 0.5


def approximate_sample(df: DataFrame, fraction: float) -> DataFrame:
    """Sample roughly ``fraction`` of the rows, for choosing an execution strategy.

    ``sample`` reads the whole input. For scans of many files, this reads only a random subset.
    """
    file_fraction = max(
        fraction, SAMPLE_FILES.of(df.sparkSession) / max(file_count(df), 1)
    )
    if file_fraction < 1:
        with suppress(AnalysisException):
            df = df.where(
                hash_to_uniform(df.metadataColumn("_metadata")["file_path"])
                < file_fraction
            )
            fraction /= file_fraction
    return df.sample(fraction=fraction, seed=0)


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan so that expensive per-row work downstream uses every core.

    Only shuffles if the scan would leave at least half the cores idle, such as one small file or a
    database read over a few connections.
    """
    if estimate_size_bytes(df) < _MIN_REPARTITION_BYTES:
        return df
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if 2 * df.rdd.getNumPartitions() <= num_cores else df
    )


def _plan_leaves(df: DataFrame) -> list[Any]:
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return [leaves.apply(i) for i in range(leaves.size())]


@lru_cache(maxsize=1024)
def _footer_row_count(spark: SparkSession, uri: str) -> float:
    def get_jvm_class(name: str) -> Any:
        return getattr(spark._jvm, name)

    path = get_jvm_class("org.apache.hadoop.fs.Path")(
        get_jvm_class("java.net.URI")(uri)
    )
    try:
        reader = get_jvm_class("org.apache.parquet.hadoop.ParquetFileReader").open(
            spark._jsc.hadoopConfiguration(), path
        )
    except Py4JJavaError:
        return math.inf
    with closing(reader):
        return reader.getRecordCount()
