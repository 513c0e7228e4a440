"""Detect documents that contain a benchmark item, even if its passages are reordered or edited.

A seed is a word n-gram of length ``min_match``. Documents and items are joined on their seeds, the
shared seeds give an upper bound on each pair's item coverage, and the pairs that could reach the
threshold are verified with greedy string tiling.

Only a size-capped Bloom filter is broadcast, so the benchmark can be arbitrarily large. The filter
drops nearly all corpus seeds before the shuffle and has no false negatives.
"""

from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    expr,
    flatten,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

from evenkeel.llm import words
from evenkeel.llm.batches import Columns, map_slices, column_to_numpy, sanitize_utf8
from evenkeel.llm.ragged import RaggedArray
from evenkeel.llm.selection import (
    apply_filter_by_id,
    doc_id_or_surrogate,
    filter_to_ids,
    without_ids,
)
from evenkeel.llm.string_tiling import Tiler
from evenkeel.operators.scans import ensure_parallelism
from evenkeel.workspace import ScratchSpace, materialize

# The Bloom filter has one 64-bit block per seed, up to 32 MiB. Past that, false positives increase.
_MAX_FILTER_BLOCKS = 2**22

# Offsets of the 6-bit fields in a seed's hash that select which bits to set within a block.
_FILTER_SHIFTS = (32, 38, 44, 50)

# A seed that occurs in more items than this is a common phrase, such as question boilerplate.
_COMMON_PHRASE_ITEMS = 8

# One document may contain an entire benchmark. Its text is read once per batch of this many items.
_ITEMS_PER_ROW = 256

_TILED_SCHEMA = (
    "doc_id bigint, item_id bigint, coverage double, "
    "tiles array<struct<item_start: int, doc_start: int, length: int>>"
)


@dataclass(frozen=True)
class TilingConfig:
    """Matching thresholds for contamination detection.

    A document is contaminated if its tiles cover at least ``min_coverage`` of an item's words.
    Words are lowercased alphanumeric runs. A tile spans at least ``min_match`` words, so shorter
    items never match.
    """

    min_match: int = 4
    min_coverage: float = 0.5

    def __post_init__(self) -> None:
        if not (self.min_match > 0 and 0 < self.min_coverage <= 1):
            raise ValueError(f"impossible parameters: {self}")


def find_benchmark_matches(
    documents: DataFrame, benchmark: DataFrame, rule: TilingConfig = TilingConfig()
) -> DataFrame:
    """Match documents (``doc_id``, ``text``) to the items (``item_id``, ``text``) they contain.

    Returns:
        ``doc_id``, ``item_id``, ``coverage`` and ``tiles`` (longest first, with zero-based word
        offsets). Items with identical text are deduplicated to the smallest id. Null and empty
        texts never match. A document with a null id gets one from ``doc_id_or_surrogate``. Other
        input columns are ignored.
    """
    texts = documents.select(doc_id_or_surrogate().alias("doc_id"), sanitize_utf8())
    unique_items = benchmark.groupBy(sanitize_utf8()).agg(
        F.min("item_id").cast("bigint").alias("item_id")
    )
    with ScratchSpace(documents.sparkSession, "decontamination") as scratch:
        schema = (
            "item bigint, item_id bigint, item_words array<bigint>, seeds array<bigint>"
        )
        keyed_items = unique_items.withColumn("item", xxhash64("item_id", "text"))
        items = scratch.store(
            map_slices(keyed_items, partial(_index_items, rule), schema)
        )
        pairs = scratch.store(_candidate_pairs(texts, items, rule, scratch))
        candidate_docs = filter_to_ids(texts, pairs.select("doc_id"))
        item_rank = row_number().over(Window.partitionBy("doc_id").orderBy("item"))
        docs_with_items = (
            pairs.join(items, "item")
            .withColumn("row", ceil(item_rank / _ITEMS_PER_ROW))
            .groupBy("doc_id", "row")
            .agg(collect_list(struct("item_id", "item_words")).alias("items"))
            .join(candidate_docs, "doc_id")
        )
        tiled = map_slices(
            docs_with_items, partial(_compute_tiles, rule), _TILED_SCHEMA
        )
        return materialize(tiled.where(col("coverage") >= rule.min_coverage), "matches")


def detect_contamination(
    documents: DataFrame, benchmark: DataFrame, rule: TilingConfig = TilingConfig()
) -> DataFrame:
    """Flag each row of ``documents`` as contaminated or clean. Rows sharing an id share a result.

    Returns:
        ``doc_id``, ``contaminated``, ``n_items``, and the ``item_id``, ``coverage`` and ``tiles``
        of the highest-coverage item, with ties broken by smallest id. Clean rows have coverage 0.
    """
    best_match = F.min(
        struct((-col("coverage")).alias("rank"), "item_id", "coverage", "tiles")
    )
    matches_by_doc = (
        find_benchmark_matches(documents, benchmark, rule)
        .groupBy("doc_id", "item_id")
        .agg(best_match.alias("best"))
        .groupBy("doc_id")
        .agg(count("*").alias("n_items"), F.min("best").alias("best"))
    )
    # Handle rows with an id separately so that their text column is never read.
    has_id = col("doc_id").isNotNull()
    return (
        documents.where(has_id)
        .select("doc_id", col("doc_id").cast("bigint").alias("known_as"))
        .union(documents.where(~has_id).select("doc_id", doc_id_or_surrogate()))
        .join(
            matches_by_doc.withColumnRenamed("doc_id", "known_as"), "known_as", "left"
        )
        .select(
            "doc_id",
            col("n_items").isNotNull().alias("contaminated"),
            coalesce("n_items", lit(0)).alias("n_items"),
            "best.item_id",
            coalesce("best.coverage", lit(0.0)).alias("coverage"),
            "best.tiles",
        )
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: TilingConfig = TilingConfig()
) -> DataFrame:
    """Drop rows that contain a benchmark item, even if their id is null. Preserves all columns."""
    contaminated_ids = find_benchmark_matches(documents, benchmark, rule).select(
        "doc_id"
    )
    return apply_filter_by_id(documents, partial(without_ids, ids=contaminated_ids))


def _index_items(rule: TilingConfig, batch: pa.RecordBatch) -> Columns:
    word_hashes = words.split_alphanumeric_words(batch["text"]).hashes()
    return {
        "item": batch["item"],
        "item_id": batch["item_id"],
        "item_words": word_hashes.to_lists(),
        "seeds": words.shingles(word_hashes, rule.min_match).to_lists(),
    }


def _candidate_pairs(
    texts: DataFrame, items: DataFrame, rule: TilingConfig, scratch: ScratchSpace
) -> DataFrame:
    """Return the (``doc_id``, ``item``) pairs whose shared seeds could reach ``min_coverage``."""
    index, num_seeds = scratch.store_counted(_build_seed_index(items, rule, scratch))
    bloom_filter = texts.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(index, num_seeds)
    )
    doc_seeds = map_slices(
        ensure_parallelism(texts),
        partial(_probe_bloom_filter, rule, bloom_filter),
        "doc_id long, seed long",
    )
    seeds_by_pair = doc_seeds.join(index, "seed").groupBy(
        "doc_id", "item", "n_words", "unindexed_words"
    )
    bounds = seeds_by_pair.agg(
        _count_covered_words(col("position"), rule).alias("covered")
    )
    max_coverage = (col("covered") + col("unindexed_words")) / col("n_words")
    return bounds.where(max_coverage >= rule.min_coverage).select("doc_id", "item")


def _build_seed_index(
    items: DataFrame, rule: TilingConfig, scratch: ScratchSpace
) -> DataFrame:
    """Build an inverted index from seeds to items.

    A common phrase would join every document that uses it to many items. Such seeds are omitted for
    items that cannot reach ``min_coverage`` through common phrases alone, and are assumed to match
    when computing the coverage upper bound.
    """
    seeds = items.select(
        "item",
        size("item_words").alias("n_words"),
        posexplode("seeds").alias("position", "seed"),
    )
    seed_counts = seeds.groupBy("seed").agg(count_distinct("item").alias("uses"))
    common_seeds = scratch.store(seed_counts.where(col("uses") > _COMMON_PHRASE_ITEMS))
    seeds = seeds.join(common_seeds, "seed", "left")
    is_common = col("uses").isNotNull()
    prunable_items = (
        seeds.where(is_common)
        .groupBy("item", "n_words")
        .agg(_count_covered_words(col("position"), rule).alias("unindexed_words"))
        .where(col("unindexed_words") / col("n_words") < rule.min_coverage)
    )
    seeds = seeds.join(prunable_items.drop("n_words"), "item", "left")
    indexed = seeds.where(~is_common | col("unindexed_words").isNull())
    return indexed.drop("uses").fillna({"unindexed_words": 0})


def _count_covered_words(position: Column, rule: TilingConfig) -> Column:
    """Return an aggregate that counts the item words covered by seeds starting at ``position``."""
    spans = transform(
        collect_set(position), lambda start: sequence(start, start + rule.min_match - 1)
    )
    return size(array_distinct(flatten(spans)))


def _build_bloom_filter(index: DataFrame, num_seeds: int) -> np.ndarray:
    """Build a blocked Bloom filter over the indexed seeds."""
    blocks = np.zeros(min(2 ** num_seeds.bit_length(), _MAX_FILTER_BLOCKS), np.int64)
    mask_sql = " | ".join(
        f"(1L << int((seed >> {shift}) & 63))" for shift in _FILTER_SHIFTS
    )
    block_index = col("seed").bitwiseAND(len(blocks) - 1).alias("block")
    block_masks = (
        index.groupBy(block_index).agg(bit_or(expr(mask_sql)).alias("bits")).toArrow()
    )
    blocks[column_to_numpy(block_masks, "block")] = column_to_numpy(block_masks, "bits")
    return blocks


def _probe_bloom_filter(
    rule: TilingConfig, blocks: Broadcast, batch: pa.RecordBatch
) -> Columns:
    seeds = words.shingles(
        words.split_alphanumeric_words(batch["text"]).hashes(), rule.min_match
    )
    for shift in _FILTER_SHIFTS:
        block = blocks.value[seeds.values & (len(blocks.value) - 1)]
        seeds = seeds.where((block >> (seeds.values >> shift & 63) & 1).astype(bool))
    seeds = seeds.distinct()
    return {"doc_id": batch["doc_id"].take(seeds.rows), "seed": seeds.values}


def _compute_tiles(rule: TilingConfig, batch: pa.RecordBatch) -> Columns:
    items = batch["items"].flatten()
    rows = batch["items"].value_parent_indices()
    patterns, tiles = RaggedArray.of_lists(items.field("item_words")), []
    doc_words = words.split_alphanumeric_words(batch["text"]).hashes()
    for row, group in groupby(zip(rows.to_pylist(), patterns), itemgetter(0)):
        tiler = Tiler(doc_words[row], rule.min_match)
        tiles += [tiler.tiles(pattern) for _, pattern in group]
    covered_words = np.array(
        [sum(tile.length for tile in item_tiles) for item_tiles in tiles]
    )
    return {
        "doc_id": batch["doc_id"].take(rows),
        "item_id": items.field("item_id"),
        "coverage": covered_words / patterns.lengths,
        "tiles": tiles,
    }
