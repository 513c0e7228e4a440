"""Store token ids in ORC files for parallel reads by training jobs and for document lookups.

Files and their rows are sorted by ``doc_id``. ORC stores the ids with integer run-length encoding,
in stripes that tasks read independently. Per-stripe min/max statistics, row indexes and a Bloom
filter on ``doc_id`` let a lookup skip most of the data. The files work with any ORC reader.
"""

from __future__ import annotations

import math
import os
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    spark_partition_id,
    xxhash64,
)

from evenkeel.llm.batches import Columns, map_partitions, map_slices, sanitize_utf8
from evenkeel.llm.ragged import RaggedArray
from evenkeel.llm.tokenizing import Encoder
from evenkeel.operators.scans import estimate_input_bytes
from evenkeel.settings import get_shuffle_partitions
from evenkeel.sources.files import HadoopFolder, escape_glob

_TOKENS_SCHEMA = (
    "doc_id bigint, shard int, offset bigint, n_tokens bigint, token_ids array<int>"
)
_SHARDS_SCHEMA = "shard int, start bigint, n_tokens bigint, documents bigint"

# Limits the size of the shards table, which is summed in a single task and broadcast by readers.
_MAX_SHARDS = 1_000_000


@dataclass(frozen=True)
class OrcLayout:
    """Sizing, indexing and compression options for the ORC files.

    Attributes:
        shard_bytes: Approximate size of the stored input that goes into one output file.
        stripe_bytes: Size of a stripe, the unit of parallel reading.
        index_rows: Number of rows per row index entry and per Bloom filter; at least 1000.
        false_positive_rate: False positive rate of the Bloom filters.
    """

    shard_bytes: int = 256 * 2**20
    stripe_bytes: int = 16 * 2**20
    index_rows: int = 1000
    false_positive_rate: float = 0.01
    compression: str = "zstd"

    def writer_options(self) -> dict[str, object]:
        return {
            "compression": self.compression,
            "orc.stripe.size": self.stripe_bytes,
            "orc.row.index.stride": self.index_rows,
            "orc.rows.between.memory.checks": self.index_rows,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.false_positive_rate,
        }


@dataclass(frozen=True)
class TokenFiles:
    """A tokenized corpus, stored as the ORC tables ``tokens`` and ``shards`` under ``path``.

    ``tokens`` has one file per shard, and each row's ``offset`` is its token offset in that shard.
    ``shards`` holds the ``start`` offset of each shard in the corpus. It is written last, so its
    presence marks the output as complete.
    """

    spark: SparkSession
    path: str

    def tokens(self) -> DataFrame:
        return self.spark.read.schema(_TOKENS_SCHEMA).orc(
            escape_glob(f"{self.path}/tokens")
        )

    def shards(self) -> DataFrame:
        return self.spark.read.schema(_SHARDS_SCHEMA).orc(
            escape_glob(f"{self.path}/shards")
        )

    def read(self) -> DataFrame:
        """Return ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``token_ids``."""
        shard_starts_df = broadcast(self.shards().select("shard", "start"))
        start = (col("start") + col("offset")).alias("start")
        return (
            self.tokens()
            .join(shard_starts_df, "shard")
            .select("doc_id", start, "n_tokens", "token_ids")
        )

    def lookup(self, doc_ids: Sequence[int]) -> DataFrame:
        """Return the rows for ``doc_ids``, with pushdown to ORC's indexes and Bloom filters."""
        return self.read().where(col("doc_id").isin(list(doc_ids)))

    def checksums(self) -> DataFrame:
        """Return the output of ``read`` with ``token_ids`` replaced by ``ids_crc32``.

        The CRC-32 is computed over the token ids as little-endian 32-bit integers.
        """
        schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
        return map_slices(self.read(), _compute_checksums, schema)


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    *,
    special_as_text: bool = False,
    layout: OrcLayout = OrcLayout(),
) -> TokenFiles:
    """Tokenize ``documents`` (``doc_id``, ``text``) and write them to a new directory.

    Each row is encoded as its token ids followed by ``end_id``; a null or empty text yields only
    ``end_id``. Rows with a null ``doc_id`` sort first. Rows with a duplicate ``doc_id`` are all
    written, ordered by a hash of their text. Other columns are ignored.

    Args:
        tokenizer_file: Path to a ``tokenizers`` JSON file on any file system that Spark supports.
        special_as_text: Whether to encode special token strings in the input as plain text.
    """
    spark = documents.sparkSession
    directory, _, file_name = tokenizer_file.rpartition("/")
    definition = spark.sparkContext.broadcast(
        HadoopFolder(spark, directory or ".").read_text(file_name)
    )
    # Sort before tokenizing, because range partitioning evaluates its input twice to find bounds.
    texts_df = documents.select(col("doc_id").cast("bigint"), "text")
    # Salt with the source partition id so that heavily duplicated rows can span several shards.
    texts_df = texts_df.withColumn("origin", spark_partition_id())
    sort_keys = ("doc_id", xxhash64("text"), "origin")
    sorted_df = texts_df.repartitionByRange(_shard_count(documents, layout), *sort_keys)
    sorted_df = sorted_df.sortWithinPartitions(*sort_keys).select(
        "doc_id", sanitize_utf8()
    )
    encode = partial(_encode_shard, definition, special_as_text, end_id)
    encoded_df = map_partitions(sorted_df, encode, _TOKENS_SCHEMA)
    encoded_df.write.options(**layout.writer_options()).orc(f"{path}/tokens")

    files = TokenFiles(spark, path)
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    (
        files.tokens()
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("n_tokens"), count("*").alias("documents"))
        .withColumn("start", coalesce(F.sum("n_tokens").over(preceding_shards), lit(0)))
        .write.orc(f"{path}/shards")
    )
    return files


def _shard_count(documents: DataFrame, layout: OrcLayout) -> int:
    spark = documents.sparkSession
    estimated_shards = math.ceil(estimate_input_bytes(documents) / layout.shard_bytes)
    if estimated_shards > _MAX_SHARDS:
        # Spark reports a huge default size for inputs that it cannot estimate.
        return min(get_shuffle_partitions(spark), _MAX_SHARDS)
    return max(estimated_shards, spark.sparkContext.defaultParallelism)


def _encode_shard(
    definition: Broadcast,
    special_as_text: bool,
    end_id: int,
    pieces: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    # Spark already runs one task per core, so tokenizer threads would only add CPU contention.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encoder = Encoder(definition.value, special_as_text)
    tokens_written = 0
    for batch in pieces:
        ids = encoder.encode(batch["text"])
        ids = RaggedArray.of_lengths(
            np.insert(ids.values, ids.offsets[1:], end_id), ids.lengths + 1
        )
        yield {
            "doc_id": batch["doc_id"],
            "shard": np.full(len(batch), TaskContext.get().partitionId(), np.int32),
            "offset": tokens_written + ids.offsets[:-1],
            "n_tokens": ids.lengths,
            "token_ids": ids.to_lists(),
        }
        tokens_written += len(ids.values)


def _compute_checksums(batch: pa.RecordBatch) -> Columns:
    ids = RaggedArray.of_lists(batch["token_ids"])
    return {
        "doc_id": batch["doc_id"],
        "start": batch["start"],
        "n_tokens": ids.lengths,
        "ids_crc32": [
            zlib.crc32(row) for row in ids.with_values(ids.values.astype("<u4"))
        ],
    }
