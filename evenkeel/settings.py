"""Size thresholds for selecting execution strategies. None of them affects results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class IntSetting:
    """An integer setting that can be overridden in the session configuration under ``key``."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Skew threshold: a key with at most this many rows is not worth splitting across tasks.
HOT_KEY_ROWS = IntSetting("spark.evenkeel.hotKeyRows", 50_000)

# Maximum number of 8-byte hashes to broadcast.
BROADCAST_ROWS = IntSetting("spark.evenkeel.broadcastRows", 2_000_000)

# Maximum size of a broadcast Bloom filter of row signatures.
FILTER_BYTES = IntSetting("spark.evenkeel.filterBytes", 64 * 1024**2)

# Maximum bytes of row signatures that a task processes at a time in a neighbour search.
RUN_BYTES = IntSetting("spark.evenkeel.runBytes", 64 * 1024**2)

# Maximum size of a database's graph (tables plus foreign key edges) analysed in a single task.
GRAPH_TASK_ROWS = IntSetting("spark.evenkeel.graphTaskRows", 500_000)

# Bytes sampled from a large table to find repeated JSON strings.
JSON_SAMPLE_BYTES = IntSetting("spark.evenkeel.jsonSampleBytes", 4 * 1024 * 1024)

# Approximate number of files to sample per table.
SAMPLE_FILES = IntSetting("spark.evenkeel.sampleFiles", 2000)

# Maximum input bytes per micro-batch, unless a single file is larger.
BATCH_BYTES = IntSetting("spark.evenkeel.batchBytes", 4 * 1024**3)

# Minimum bytes of streamed row versions to accumulate before merging them into their table.
MERGE_BYTES = IntSetting("spark.evenkeel.mergeBytes", 256 * 1024**2)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode (a single JVM)."""
    return spark.sparkContext.master.partition("[")[0] == "local"
