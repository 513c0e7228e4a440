"""Test word hashing, grouping, tiling, sampling and connected components against plain Python."""

import random
import re
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, collect_list, floor, lit, sqrt, when

from evenkeel.llm import words
from evenkeel.llm.batches import MAX_SLICE_BYTES, map_groups, slices
from evenkeel.llm.components import connected_components
from evenkeel.llm.selection import filter_to_ids, stratified_sample, without_ids
from evenkeel.llm.tiles import TILE_KEY, in_tiles
from evenkeel.workspace import ScratchSpace
from tests.llm.corpus import documents, reference_connected_components
from tests.support import to_multiset, frame, get_plan_text

TEXTS = st.lists(st.none() | st.text("aAbé É\t\n\x0b\x00 -“9漢\U0001f600", max_size=40))
HYPOTHESIS_SETTINGS = settings(deadline=None, database=None)


def spans_to_lists(spans):
    decoded_words = np.array([bytes(word).decode() for word in spans.content()], object)
    return [list(row) for row in spans.per_text(decoded_words)]


@HYPOTHESIS_SETTINGS
@given(TEXTS)
def test_word_splitting_matches_reference_regexes(texts):
    array = pa.array(["sliced off", *texts], pa.string())[1:]
    texts = [text or "" for text in texts]
    expected_words = [
        re.findall(r"[^\x20\x09-\x0d]+", text.replace("A", "a")) for text in texts
    ]
    assert spans_to_lists(words.split_on_whitespace(array)) == expected_words
    assert spans_to_lists(words.split_alphanumeric_words(array)) == [
        re.findall("漢|[abé9]+", t.lower()) for t in texts
    ]


@HYPOTHESIS_SETTINGS
@given(st.lists(st.text("aaaaaab\x00 ", max_size=60)), st.integers(1, 4))
def test_shingle_hashes_are_equal_iff_shingles_are_equal(texts, width):
    word_hashes = words.split_on_whitespace(pa.array(texts, pa.string())).hashes()
    shingle_hashes = words.shingles(word_hashes, width, keep_short=True).values.tolist()
    shingles = [
        tuple(tokens[start : start + width])
        for tokens in map(str.split, texts)
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    ]
    assert (
        len(set(shingles))
        == len(set(shingle_hashes))
        == len(set(zip(shingles, shingle_hashes, strict=True)))
    )


def test_slices_respect_byte_limit_unless_single_row():
    batch = pa.record_batch(
        {"text": ["x" * size for size in (9, 2 * MAX_SLICE_BYTES, *[9999] * 200)]}
    )
    chunks = list(slices(batch))
    assert pa.concat_batches(chunks) == batch
    assert all(len(chunk) == 1 or chunk.nbytes <= MAX_SLICE_BYTES for chunk in chunks)


def test_map_groups_keeps_groups_intact_across_batches(crowded_spark):
    df = crowded_spark.range(1000).select(floor(sqrt("id")).alias("key"))

    def count_group_rows(batch, offsets):
        return {"key": batch["key"].take(offsets[:-1]), "rows": np.diff(offsets)}

    counts_df = map_groups(df, ["key"], count_group_rows, "key long, rows long")
    assert to_multiset(counts_df) == to_multiset(df.groupBy("key").count())


def test_each_pair_in_bucket_is_in_exactly_one_bounded_tile(crowded_spark):
    members = [
        (bucket, n) for bucket, size in enumerate([1, 5, 200]) for n in range(size)
    ]
    with ScratchSpace(crowded_spark, "test") as scratch:
        df = frame(crowded_spark, members, "bucket long, n long")
        tiled_df = in_tiles(df, len(members), "n", col("n") % 4 == 0, lit(1), scratch)
        sides = (when(col(role), col("n")) for role in ("as_row", "as_column"))
        tiles = tiled_df.groupBy(*TILE_KEY).agg(*map(collect_list, sides)).collect()
    pair_counts = Counter(
        (tile[0], *pair) for tile in tiles for pair in product(*tile[3:])
    )
    column_members = [(bucket, n) for bucket, n in members if n % 4 == 0]
    assert pair_counts == Counter(
        (x, a, b) for (x, a), (y, b) in product(members, column_members) if x == y
    )
    assert max(len(side) for tile in tiles for side in tile[3:]) <= 24


def test_connected_components_of_chains_stars_and_random_edges(either_spark):
    rng = random.Random(0)
    edges = [
        *pairwise(rng.sample(range(-150, 0), 150)),
        *((999, n) for n in range(1000, 1100)),
    ]
    edges += [(rng.randrange(200), rng.randrange(200)) for _ in range(90)] + [
        (2**62, 2**62)
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    with ScratchSpace(either_spark, "test") as scratch:
        components_df = connected_components(
            frame(either_spark, edges, "a long, b long"), scratch
        )
        assert to_multiset(components_df) == to_multiset(expected.items())


def test_ids_are_broadcast_only_within_threshold(spark, crowded_spark):
    for session, expect_broadcast in ((spark, True), (crowded_spark, False)):
        docs_df = documents(session, [(n, "x") for n in (None, *range(9))])
        ids_df = session.range(5).toDF("doc_id")
        matched_df = filter_to_ids(docs_df, ids_df)
        unmatched_df = without_ids(docs_df, ids_df)
        assert (
            matched_df.count(),
            to_multiset(matched_df) + to_multiset(unmatched_df),
        ) == (5, to_multiset(docs_df))
        assert (
            "strategy=broadcast" in get_plan_text(matched_df, "extended")
        ) == expect_broadcast


def test_stratified_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    df = spark.range(5000).withColumn(
        "kind", when(col("id") < 30, "rare").otherwise("usual")
    )
    sample_df, repartitioned_sample_df = (
        stratified_sample(d, "kind", "id", 100, 0) for d in (df, df.repartition(7))
    )
    kind_counts = to_multiset(sample_df.select("kind"))
    assert to_multiset(sample_df) == to_multiset(repartitioned_sample_df)
    assert kind_counts["rare",] == 30 and 30 < kind_counts["usual",] <= 70
    with pytest.raises(ValueError, match="more than"):
        stratified_sample(df, "id", "id", 100, 0)
