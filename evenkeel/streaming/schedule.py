"""Run streaming queries with a configured trigger and checkpoint location."""

import json
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from evenkeel.settings import SHUFFLE_PARTITIONS
from evenkeel.sources.files import HadoopFolder
from evenkeel.sources.parquet_store import StreamBatch
from evenkeel.workspace import cached, materialized

# Spark sets this thread-local property while it runs a batch. The query ID is tied to the
# checkpoint, so batch IDs from a new checkpoint are not mistaken for old ones.
_QUERY_ID_PROPERTY = "sql.streaming.queryId"

# Without watermarks, state grows unbounded, so store it on disk rather than on the JVM heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamRunner:
    """Runs a streaming job, using the RocksDB state store unless the session configures another.

    Attributes:
        checkpoint: A directory on shared storage, unique to this job. Reusing it resumes the job.
        every: A processing-time trigger interval such as ``"1 minute"``. If unset, the job
            processes the available data and stops, which suits an external scheduler.
        partitions: Overrides the session's shuffle partition count. Every batch commits each
            state partition, and the count cannot be changed after the first run.
    """

    checkpoint: str
    every: str | None = None
    partitions: int | None = None

    def run(
        self,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, StreamBatch], None],
        output_mode: str = "append",
    ) -> None:
        """Call ``process_batch`` on each micro-batch, computed only once, until the query ends."""
        spark = stream.sparkSession

        def persist_and_process(batch_df: DataFrame, batch_id: int) -> None:
            batch = StreamBatch(
                spark.sparkContext.getLocalProperty(_QUERY_ID_PROPERTY), batch_id
            )
            # Stateful output is small; materializing it gives the join planner accurate size stats.
            is_stateful = output_mode == "update"
            with (
                materialized(batch_df, "batch", spark)
                if is_stateful
                else cached(batch_df)
            ) as persisted_df:
                process_batch(persisted_df, batch)

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = stream.writeStream.outputMode(output_mode).foreachBatch(
            persist_and_process
        )
        with _override_query_settings(spark, self.partitions):
            query = (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def pin(self, spark: SparkSession, batch: StreamBatch, value: Any) -> Any:
        """Store and return a JSON value for a batch. Retries get the first attempt's value."""
        checkpoint_dir = HadoopFolder(spark, self.checkpoint)
        pin_path = f"pinned/{batch.number}"
        checkpoint_dir.create_text(pin_path, json.dumps(value))
        return json.loads(checkpoint_dir.read_text(pin_path))


@contextmanager
def _override_query_settings(
    spark: SparkSession, partitions: int | None
) -> Iterator[None]:
    """Temporarily override the session config while a query starts and takes its own copy."""
    with _QUERY_START_LOCK:
        original_conf = {
            key: spark.conf.get(key, None)
            for key in (*_STATE_STORE_DEFAULTS, SHUFFLE_PARTITIONS)
        }
        overrides = {
            key: value
            for key, value in _STATE_STORE_DEFAULTS.items()
            if original_conf[key] is None
        }
        overrides |= {SHUFFLE_PARTITIONS: partitions} if partitions else {}
        for key, value in overrides.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key in overrides:
                if original_conf[key] is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, original_conf[key])
