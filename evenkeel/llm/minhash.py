"""Detect near-duplicate documents using MinHash LSH with tensored banding.

Standard banding computes ``k`` minhashes for each of ``L`` hash tables. Here each document gets two
collections of ``sqrt(L)`` half keys, of ``k / 2`` minhashes each, and every pair of a left and a
right half key is its key in one table (Andoni and Indyk 2006, Christiani 2019). For a similarity
of 0.8, 152 minhashes are therefore enough for 361 tables.

Shingle sets are stored only for documents that share a bucket, and no bucket is expanded into all
of its pairs:

1. Documents with identical shingle sets are deduplicated to one representative.
2. Table keys are built only from half keys that occur more than once. Most documents have none.
3. Each bucket member is verified against the member with the smallest id.
4. In buckets that still span several components, the remaining pairs are verified tile by tile.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    min_by,
    posexplode,
    struct,
    when,
)

from evenkeel.functions.columns import named
from evenkeel.llm import words
from evenkeel.llm.batches import Columns, map_groups, map_slices, column_to_numpy
from evenkeel.llm.components import (
    connected_components,
    with_component,
    with_representatives,
)
from evenkeel.llm.ragged import RaggedArray, lists_to_matrix, matrix_to_lists
from evenkeel.llm.selection import apply_filter_by_id, filter_to_ids, without_ids
from evenkeel.llm.tiles import TILE_KEY, TILE_SIZE, in_tiles
from evenkeel.operators.scans import ensure_parallelism
from evenkeel.workspace import ScratchSpace, materialize

_DIGEST = ("digest_high", "digest_low")
_TABLE_KEY = ["left_key", "right_key"]
_SKETCH = (
    "doc_id bigint, n_shingles bigint, digest_high bigint, digest_low bigint, "
    "half_keys array<bigint>"
)
_SET = (
    "doc_id bigint, n_shingles bigint, shingles array<bigint>, half_keys array<bigint>"
)

# When sizing tiles, this many shingles add the weight of one extra member to a document.
_SHINGLES_PER_MEMBER = 500

Count = Column | np.ndarray


@dataclass(frozen=True)
class TensoredMinHash:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Attributes:
        shingle_words: Number of words per shingle. A shorter text forms a single shingle.
        similarity: Minimum Jaccard similarity for two shingle sets to be linked.
        half_key_hashes: Number of minhashes per half key. Higher values produce fewer
            false-positive candidates.
        miss_rate: Maximum probability that a pair exactly at the threshold shares no bucket. The
            probability drops sharply for more similar pairs.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    half_key_hashes: int = 4
    miss_rate: float = 1e-4
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.similarity < 1
            and 0 < self.miss_rate < 1
            and self.shingle_words > 0
        ):
            raise ValueError(f"impossible parameters: {self}")

    @property
    def collection_size(self) -> int:
        """Number of half keys per side. A pair is missed if either side has no match."""
        mismatch_prob = 1 - self.similarity**self.half_key_hashes
        return math.ceil(math.log(self.miss_rate / 2) / math.log(mismatch_prob))

    def shingle_sets(self, texts: pa.Array) -> RaggedArray:
        word_hashes = words.split_on_whitespace(texts).hashes()
        return words.shingles(
            word_hashes, self.shingle_words, keep_short=True
        ).distinct()

    def half_keys(self, sets: RaggedArray) -> np.ndarray:
        """Return one row per shingle set: its left half keys followed by its right half keys."""
        shape = (self.half_key_hashes, 2 * self.collection_size)
        permutations = (
            np.random.default_rng(self.seed).integers(0, 2**32, shape, np.uint32) | 1
        )
        non_empty = np.flatnonzero(sets.lengths)
        values = sets.values.astype(np.uint32)
        starts = sets.offsets[non_empty]
        keys = np.tile(words.mix64(np.arange(1, shape[1] + 1)), (len(sets), 1))
        for multipliers in permutations:
            minhashes = [
                np.minimum.reduceat(values * multiplier, starts)
                for multiplier in multipliers
            ]
            keys[non_empty] = words.mix64(keys[non_empty] + np.stack(minhashes, axis=1))
        return keys

    def is_similar(self, overlap: Count, size_a: Count, size_b: Count) -> Count:
        """Test the Jaccard threshold in exact integer arithmetic, on columns or arrays of sizes."""
        threshold = Fraction(self.similarity).limit_denominator(10**6)
        return (
            overlap * threshold.denominator
            >= (size_a + size_b - overlap) * threshold.numerator
        )


def find_near_duplicate_groups(
    documents: DataFrame, scheme: TensoredMinHash = TensoredMinHash()
) -> DataFrame:
    """Group ``documents`` (``doc_id``, ``text``) into connected components of near duplicates.

    Text is tokenized on ASCII whitespace, and A to Z are lowercased. Every link is verified against
    the two full sets of 64-bit shingle hashes.

    Returns:
        One row per input row, with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in
        the group) and ``kept`` (whether the row has that id). Null or wordless texts have no
        shingles and are never linked, nor are rows with a null id. Rows that share an id belong to
        the same group. Other columns are ignored.
    """
    texts = documents.select(col("doc_id").cast("bigint"), "text")
    with ScratchSpace(documents.sparkSession, "minhash") as scratch:
        sketches = scratch.store(
            map_slices(
                ensure_parallelism(texts), partial(_compute_sketches, scheme), _SKETCH
            )
        )
        members = with_representatives(sketches, "doc_id", _DIGEST, scratch)
        representatives = members.where(col("doc_id") == col("representative"))
        representatives = scratch.store(representatives.select("doc_id", "half_keys"))
        half_key_sets = _shared_half_keys(representatives, scheme, scratch)
        components = _verified_components(half_key_sets, texts, scheme, scratch)
        groups = with_component(members, "representative", components).select(
            "doc_id",
            "n_shingles",
            coalesce("component", "doc_id").alias("component_id"),
        )
        is_first = col("doc_id").eqNullSafe(col("component_id"))
        return materialize(groups.withColumn("kept", is_first), "near-duplicates")


def drop_near_duplicates(
    documents: DataFrame, scheme: TensoredMinHash = TensoredMinHash()
) -> DataFrame:
    """Keep the row with the smallest id in each group, breaking ties by smallest text.

    All columns are preserved. Rows with a null id are also deduplicated, and rows with an id below
    2**62 take precedence over them.
    """
    return apply_filter_by_id(documents, partial(_keep_first_per_group, scheme))


def _keep_first_per_group(scheme: TensoredMinHash, documents: DataFrame) -> DataFrame:
    id_counts = (
        find_near_duplicate_groups(documents, scheme).groupBy("doc_id", "kept").count()
    )
    duplicate_ids = materialize(
        id_counts.where(~col("kept") | (col("count") > 1)), "duplicates"
    )
    repeated_id_rows = filter_to_ids(
        documents, duplicate_ids.where("kept").select("doc_id")
    )
    row_struct = struct(*map(named, documents.columns))
    first_rows = repeated_id_rows.groupBy("doc_id").agg(
        min_by(row_struct, struct("text")).alias("row")
    )
    return without_ids(documents, duplicate_ids.select("doc_id")).union(
        first_rows.select("row.*")
    )


def _compute_sketches(scheme: TensoredMinHash, batch: pa.RecordBatch) -> Columns:
    sets = scheme.shingle_sets(batch["text"])
    unlinkable = (sets.lengths == 0) | batch["doc_id"].is_null().to_numpy(
        zero_copy_only=False
    )
    rehashed = sets.with_values(words.mix64(sets.values))
    return {
        "doc_id": batch["doc_id"],
        "n_shingles": sets.lengths,
        "shingles": sets.to_lists(),
        "digest_high": pa.array(sets.reduce(np.add), mask=unlinkable),
        "digest_low": pa.array(rehashed.reduce(np.add), mask=unlinkable),
        "half_keys": matrix_to_lists(scheme.half_keys(sets)),
    }


def _shared_half_keys(
    sketches: DataFrame, scheme: TensoredMinHash, scratch: ScratchSpace
) -> DataFrame:
    """Return each document's ``left`` and ``right`` half keys that another document also has."""
    exploded = sketches.select(
        "doc_id", posexplode("half_keys").alias("position", "half_key")
    )
    shared_keys = (
        exploded.groupBy("half_key").count().where(col("count") > 1).select("half_key")
    )
    is_left = col("position") < scheme.collection_size
    half_key_sets = (
        exploded.join(scratch.store(shared_keys), "half_key", "left_semi")
        .groupBy("doc_id")
        .agg(
            collect_set(when(is_left, col("half_key"))).alias("left"),
            collect_set(when(~is_left, col("half_key"))).alias("right"),
        )
    )
    return ensure_parallelism(scratch.store(half_key_sets))


def _explode_bucket_keys(half_key_sets: DataFrame) -> DataFrame:
    per_left_key = half_key_sets.withColumn("left_key", explode("left"))
    return per_left_key.withColumn("right_key", explode("right"))


def _verified_components(
    half_key_sets: DataFrame,
    texts: DataFrame,
    scheme: TensoredMinHash,
    scratch: ScratchSpace,
) -> DataFrame:
    entries = _explode_bucket_keys(half_key_sets)
    buckets = entries.groupBy(_TABLE_KEY).agg(
        F.min("doc_id").alias("b"), F.count("*").alias("size")
    )
    collisions = entries.join(scratch.store(buckets.where(col("size") > 1)), _TABLE_KEY)
    pairs = collisions.select(col("doc_id").alias("a"), "b").where(col("a") != col("b"))
    pairs = scratch.store(pairs.distinct())
    candidate_ids = scratch.store(
        pairs.select("a").union(pairs.select("b")).toDF("doc_id").distinct()
    )
    sets = scratch.store(
        map_slices(
            filter_to_ids(texts, candidate_ids),
            partial(_compute_sketches, scheme),
            _SET,
        )
    )
    components = connected_components(_verify_pairs(pairs, sets, scheme), scratch)

    unresolved, count = scratch.store_counted(
        _unresolved_bucket_members(half_key_sets, components, sets, scratch)
    )
    if not count:
        return components
    extra_links = _find_cross_component_links(unresolved, count, sets, scheme, scratch)
    return connected_components(components.toDF("a", "b").union(extra_links), scratch)


def _verify_pairs(
    pairs: DataFrame, sets: DataFrame, scheme: TensoredMinHash
) -> DataFrame:
    for side in "ab":
        side_sets = sets.select("doc_id", "n_shingles", "shingles").toDF(
            side, f"size_{side}", f"set_{side}"
        )
        pairs = pairs.join(side_sets, side)
    overlap = F.size(array_intersect("set_a", "set_b")).cast("bigint")
    return pairs.where(scheme.is_similar(overlap, col("size_a"), col("size_b")))


def _unresolved_bucket_members(
    half_key_sets: DataFrame,
    components: DataFrame,
    sets: DataFrame,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the members of buckets that span several components and contain an unverified pair.

    Buckets with the same left key are merged into one ``bucket``, so each shingle set is shuffled
    once per left key rather than once per table.
    """
    with_sizes = half_key_sets.join(sets.select("doc_id", "n_shingles"), "doc_id")
    labelled = ensure_parallelism(
        scratch.store(with_component(with_sizes, "doc_id", components))
    )
    is_unresolved = (F.min("component") < F.max("component")) & (F.count("*") > 2)
    buckets = (
        _explode_bucket_keys(labelled)
        .groupBy(_TABLE_KEY)
        .agg(is_unresolved.alias("open"))
        .where("open")
    )
    members = labelled.withColumn("bucket", explode("left"))
    in_bucket = (col("bucket") == col("left_key")) & array_contains(
        "right", col("right_key")
    )
    return members.join(scratch.store(buckets), in_bucket, "left_semi").drop(
        "left", "right"
    )


def _find_cross_component_links(
    members: DataFrame,
    member_count: int,
    sets: DataFrame,
    scheme: TensoredMinHash,
    scratch: ScratchSpace,
) -> DataFrame:
    """Compare each member outside its bucket's largest component with the rest of the bucket."""
    per_component = members.groupBy("bucket", "component").agg(
        F.count("*").alias("members"), F.min("n_shingles").alias("least_size")
    )
    buckets = per_component.groupBy("bucket").agg(
        F.max(struct("members", "component"))["component"].alias("largest"),
        F.sum("members").alias("members"),
        F.min("least_size").alias("least_size"),
    )
    buckets = scratch.store(buckets)
    members = members.join(buckets, "bucket")
    is_hot_bucket = col("members") > TILE_SIZE.of(members.sparkSession)
    if not buckets.where(is_hot_bucket).isEmpty():
        members = scratch.store(
            _prune_hot_buckets(members, is_hot_bucket, sets, scheme)
        )

    outside_largest = (col("component") != col("largest")).alias("is_outsider")
    members = members.select(
        "bucket", "doc_id", "component", "n_shingles", outside_largest
    )
    weight = 1 + col("n_shingles") / _SHINGLES_PER_MEMBER
    tiles = in_tiles(
        members, member_count, "doc_id", col("is_outsider"), weight, scratch
    )
    find_links = partial(_find_links_in_tiles, scheme)
    return map_groups(
        tiles.join(sets, ["doc_id", "n_shingles"]),
        TILE_KEY,
        find_links,
        "a bigint, b bigint",
    )


def _prune_hot_buckets(
    members: DataFrame, is_hot_bucket: Column, sets: DataFrame, scheme: TensoredMinHash
) -> DataFrame:
    """Drop members of hot buckets that have too many unique shingles to match any other member.

    Pages generated from one template can fill a bucket without being near duplicates. This bound
    never drops a true match, and prunes such pages in linear rather than quadratic time.
    """
    hot_sets = filter_to_ids(
        sets.select("doc_id", "shingles"), members.where(is_hot_bucket).select("doc_id")
    )
    shingle_index = map_slices(
        hot_sets, _build_shingle_index, "shingle bigint, first bigint, last bigint"
    )
    unique_counts = (
        shingle_index.groupBy("shingle")
        .agg(F.min("first").alias("doc_id"), F.max("last").alias("last"))
        .where(col("doc_id") == col("last"))
        .groupBy("doc_id")
        .agg(F.count("*").alias("own"))
    )
    size = col("n_shingles")
    max_overlap = size - coalesce("own", lit(0))
    can_match = scheme.is_similar(
        max_overlap, size, greatest(max_overlap, "least_size")
    )
    return members.join(unique_counts, "doc_id", "left").where(
        ~is_hot_bucket | can_match
    )


def _build_shingle_index(batch: pa.RecordBatch) -> Columns:
    sets = RaggedArray.of_lists(batch["shingles"])
    postings = pa.table(
        {"shingle": sets.values, "id": column_to_numpy(batch, "doc_id")[sets.rows]}
    )
    id_ranges = postings.group_by("shingle", use_threads=False).aggregate(
        [("id", "min"), ("id", "max")]
    )
    column_mapping = {"shingle": "shingle", "first": "id_min", "last": "id_max"}
    return {
        name: column_to_numpy(id_ranges, column)
        for name, column in column_mapping.items()
    }


def _find_links_in_tiles(
    scheme: TensoredMinHash, batch: pa.RecordBatch, offsets: np.ndarray
) -> Columns:
    links = [
        link
        for start, end in pairwise(offsets)
        for link in _find_links_in_tile(scheme, batch[start:end])
    ]
    return {"a": [a for a, _ in links], "b": [b for _, b in links]}


def _find_links_in_tile(
    scheme: TensoredMinHash, tile: pa.RecordBatch
) -> list[tuple[int, int]]:
    """Return only links that merge two components, so there are fewer links than members."""
    ids = column_to_numpy(tile, "doc_id")
    outside_largest = column_to_numpy(tile, "is_outsider")
    component = column_to_numpy(tile, "component").copy()
    as_row = column_to_numpy(tile, "as_row")
    left, right = np.hsplit(
        lists_to_matrix(tile["half_keys"], 2 * scheme.collection_size), 2
    )
    sets = RaggedArray.of_lists(tile["shingles"])
    vocabulary, shingle_ids = np.unique(sets.values, return_inverse=True)
    sets = sets.with_values(shingle_ids)
    last_seen_in = np.full(len(vocabulary), -1)
    bucket, links = tile["bucket"][0].as_py(), []

    for i in np.flatnonzero(column_to_numpy(tile, "as_column")):
        is_candidate = (
            as_row & (component != component[i]) & (~outside_largest | (ids > ids[i]))
        )
        candidates = np.flatnonzero(is_candidate)
        # Verify a pair only under its first shared left key, and only if it shares a right key.
        first_shared = left[i][(left[candidates] == left[i]).argmax(axis=1)]
        candidates = candidates[
            (first_shared == bucket) & (right[candidates] == right[i]).any(axis=1)
        ]
        if not len(candidates):
            continue
        last_seen_in[sets[i]] = i
        candidate_sets = sets.take(candidates)
        overlap = candidate_sets.count(last_seen_in[candidate_sets.values] == i)
        matches = candidates[
            scheme.is_similar(overlap, sets.lengths[i], candidate_sets.lengths)
        ]
        matched_components = np.unique(component[matches])
        links += [(int(component[i]), other) for other in matched_components.tolist()]
        component[np.isin(component, matched_components)] = component[i]
    return links
