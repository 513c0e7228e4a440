"""Find the nearest rows in sort order that share a signature, for many signatures at once.

Sorting a copy of every row for each signature would shuffle the table many times over. Instead,
the rows are sorted once and each task searches runs of consecutive rows. Only the data needed to
resolve matches across runs is shuffled by signature: query rows missing a candidate on either side,
and each run's first and last candidate per signature. Results do not depend on run boundaries.
"""

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
)

from evenkeel.operators.timeline import Timeline, running_max, least
from evenkeel.settings import FILTER_BYTES, RUN_BYTES
from evenkeel.shipping import ship_package
from evenkeel.workspace import materialize

# A null `signature` marks a resolved query with its two neighbours. A null `question` marks a run's
# first and last candidate for a signature. If both are set, the row is an unresolved query.
_NEIGHBOUR_COLUMNS = ("signature", "question", "earlier", "later")

# Number of 8-byte words per Bloom filter segment. Each segment is built by a single task.
_PART_WORDS = 2**13


def with_position(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Materialize ``df`` with a ``position`` increasing in ``order_by``, which must be unique."""
    positioned_df = df.orderBy(*order_by).withColumn(
        "position", monotonically_increasing_id()
    )
    return materialize(positioned_df, "ordered")


def find_nearest_by_signature(
    df: DataFrame, is_query: Column, signatures: Sequence[Column]
) -> DataFrame:
    """Pair each query row with the previous and next candidate row for each of its signatures.

    Args:
        df: The result of ``with_position``. Every row that is not a query is a candidate.
        signatures: 64-bit row hashes, each computed with a different seed.

    Returns:
        The distinct position pairs, as ``question`` (the query) and ``answer`` (the candidate).
    """
    spark = df.sparkSession
    ship_package(spark)
    bloom_bc = spark.sparkContext.broadcast(
        _build_bloom_filter(df.where(is_query), signatures)
    )
    max_run_rows = max(1, RUN_BYTES.of(spark) // (8 * len(signatures)))

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _split_into_runs(batches, max_run_rows):
            positions = run[0].to_numpy()
            query_mask = run[1].to_numpy()
            for column in run.columns[2:]:
                hashes = column.to_numpy()
                indices = np.flatnonzero(_might_contain(bloom_bc.value, hashes))
                indices = indices[np.argsort(hashes[indices], kind="stable")]
                yield from _search_run(
                    hashes[indices], positions[indices], query_mask[indices]
                )

    signature_cols = (
        signature.alias(f"signature_{i}") for i, signature in enumerate(signatures)
    )
    neighbours_df = df.select(
        "position", is_query.alias("asking"), *signature_cols
    ).mapInArrow(
        search_partition, ", ".join(f"{name} long" for name in _NEIGHBOUR_COLUMNS)
    )
    neighbours_df = materialize(neighbours_df, "neighbours")
    bloom_bc.destroy()
    is_resolved = col("signature").isNull()
    return (
        neighbours_df.where(is_resolved)
        .select("question", "earlier", "later")
        .unionByName(_resolve_across_runs(neighbours_df.where(~is_resolved)))
        .select("question", explode(array("earlier", "later")).alias("answer"))
        .where(col("answer").isNotNull())
        .distinct()
    )


def _resolve_across_runs(neighbours_df: DataFrame) -> DataFrame:
    """Find the ``earlier`` and ``later`` candidate of each unresolved query across all runs."""
    positioned_df = neighbours_df.withColumn(
        "position", coalesce("question", "earlier")
    )
    return (
        Timeline.of(positioned_df, ["signature"], ["position"])
        .before(previous=running_max(col("later")))
        .after(following=least(col("earlier")))
        .rows.where(col("question").isNotNull())
        .select(
            "question",
            col("previous").alias("earlier"),
            col("following").alias("later"),
        )
    )


def _split_into_runs(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.Table]:
    """Split a task's rows, which may span several files, into runs of consecutive positions."""
    chunks, num_rows, next_pos = [], 0, None
    for batch in batches:
        positions = batch["position"].to_numpy()
        gaps = np.flatnonzero(np.diff(positions) != 1) + 1
        starts = np.union1d(gaps, np.arange(0, len(positions), max_rows))
        for start, end in zip(starts, [*starts[1:], len(positions)]):
            if chunks and (
                positions[start] != next_pos or num_rows + end - start > max_rows
            ):
                yield pa.Table.from_batches(chunks)
                chunks, num_rows = [], 0
            chunks.append(batch[start:end])
            num_rows = num_rows + end - start
            next_pos = positions[end - 1] + 1
    if chunks:
        yield pa.Table.from_batches(chunks)


def _search_run(
    hashes: np.ndarray, positions: np.ndarray, query_mask: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield ``_NEIGHBOUR_COLUMNS`` batches for a run sorted by signature, then by position."""
    queries = np.flatnonzero(query_mask)
    candidates = np.flatnonzero(~query_mask)
    cand_hashes = hashes[candidates]
    cand_pos = positions[candidates]
    # Whether each insertion point (before each candidate, or at the end) lies between equal hashes.
    same_hash = np.zeros(len(candidates) + 1, bool)
    same_hash[1:-1] = cand_hashes[:-1] == cand_hashes[1:]
    idx = np.searchsorted(candidates, queries)
    resolved = queries[same_hash[idx]]
    unresolved = queries[~same_hash[idx]]
    idx = idx[same_hash[idx]]
    for columns in (
        {
            "question": positions[resolved],
            "earlier": cand_pos[idx - 1],
            "later": cand_pos[idx],
        },
        {"question": positions[unresolved], "signature": hashes[unresolved]},
        {
            "signature": cand_hashes[~same_hash[:-1]],
            "earlier": cand_pos[~same_hash[:-1]],
            "later": cand_pos[~same_hash[1:]],
        },
    ):
        if num_rows := min(map(len, columns.values())):
            nulls = pa.nulls(num_rows, pa.int64())
            yield pa.record_batch(
                {name: columns.get(name, nulls) for name in _NEIGHBOUR_COLUMNS}
            )


def _build_bloom_filter(
    queries_df: DataFrame, signatures: Sequence[Column]
) -> np.ndarray:
    """Build a Bloom filter with one byte per query signature, up to ``FILTER_BYTES``.

    A saturated filter produces more false positives, but never false negatives.
    """
    num_bytes = min(
        queries_df.count() * len(signatures), FILTER_BYTES.of(queries_df.sparkSession)
    )
    num_words = max(1, math.ceil(num_bytes / (8 * _PART_WORDS))) * _PART_WORDS

    def build_segment(group: pa.Table) -> pa.Table:
        word_indices, bit_masks = _cells(group["signature"].to_numpy(), num_words)
        segment = np.zeros(_PART_WORDS, np.int64)
        np.bitwise_or.at(segment, word_indices % _PART_WORDS, bit_masks)
        return pa.table({"part": group["part"][:1], "words": [segment.tobytes()]})

    segments_df = (
        queries_df.select(explode(array(*signatures)).alias("signature"))
        .distinct()
        .withColumn("part", floor(pmod("signature", lit(num_words)) / _PART_WORDS))
        .groupBy("part")
        .applyInArrow(build_segment, "part long, words binary")
    )
    bloom = np.zeros((num_words // _PART_WORDS, _PART_WORDS), np.int64)
    for segment_id, segment_bytes in segments_df.collect():
        bloom[segment_id] = np.frombuffer(segment_bytes, np.int64)
    return bloom.ravel()


def _might_contain(bloom: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    word_indices, bit_masks = _cells(hashes, len(bloom))
    return bloom[word_indices] & bit_masks == bit_masks


def _cells(hashes: np.ndarray, num_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's Bloom filter word index and the mask of its three bits in that word."""
    bit1, bit2, bit3 = (1 << (hashes >> shift & 63) for shift in (46, 52, 58))
    return hashes % num_words, bit1 | bit2 | bit3
