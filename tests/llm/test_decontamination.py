"""Test greedy string tiling and benchmark matching against brute-force references."""

import random
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from evenkeel.llm.decontamination import (
    find_benchmark_matches,
    detect_contamination,
    drop_contaminated,
)
from evenkeel.llm.string_tiling import Tiler
from evenkeel.llm.words import mix64
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, edited, random_words
from tests.support import to_multiset, index_by_key, frame

BENCHMARK_SCHEMA = "item_id long, text string"


def reference_tiles(pattern, text, min_length):
    pattern = [*pattern, None]
    text = [*text, None]
    tiles = []
    while True:
        longest = (0, 0, 0)
        for pattern_start, text_start in product(range(len(pattern)), range(len(text))):
            length = 0
            while (
                None is not pattern[pattern_start + length] == text[text_start + length]
            ):
                length += 1
            longest = (
                (pattern_start, text_start, length) if length > longest[2] else longest
            )
        pattern_start, text_start, length = longest
        if length < min_length:
            return tiles
        tiles.append(longest)
        pattern[pattern_start : pattern_start + length] = text[
            text_start : text_start + length
        ] = [None] * length


def compute_tiles(pattern, text, min_length):
    pattern, text = (mix64(np.array(tokens, np.int64)) for tokens in (pattern, text))
    return Tiler(text, min_length).tiles(pattern)


@settings(deadline=None, database=None, max_examples=300)
@given(*[st.lists(st.integers(1, 3), max_size=30)] * 2, st.integers(1, 4))
def test_tiles_are_selected_longest_first_without_overlap(pattern, text, min_length):
    assert compute_tiles(pattern, text, min_length) == reference_tiles(
        pattern, text, min_length
    )


def test_repetitive_sequence_matches_as_single_tile():
    assert compute_tiles([1] * 5000, [2] + [1] * 300_000, 4) == [(0, 1, 5000)]


def test_matches_equal_brute_force_pairwise_tiling(either_spark):
    rng = random.Random(0)
    common_prefix = "which of the following is true".split()
    items = [common_prefix + random_words(rng, rng.randrange(3, 20)) for _ in range(12)]
    items += [random_words(rng, 24) for _ in range(4)] + [["too", "short"], ["la"] * 12]
    texts = [common_prefix, ["la"] * 5, ["la"] * 6, ["too", "short"]]
    for _ in range(60):
        item = rng.choice(items[:16])
        split_index = rng.randrange(len(item))
        mutated = edited(rng, item, rng.randrange(5))
        texts.append(
            mutated[split_index:]
            + random_words(rng, 3)
            + mutated[rng.randrange(split_index + 1) : split_index]
        )
    expected = [
        (doc_id, item_id, covered / len(item))
        for (doc_id, text), (item_id, item) in product(
            enumerate(texts), enumerate(items)
        )
        if 2 * (covered := sum(tile[2] for tile in reference_tiles(item, text, 4)))
        >= len(item)
    ]
    matches_df = find_benchmark_matches(
        documents(either_spark, enumerate(map(" ".join, texts))),
        frame(either_spark, enumerate(map(" ".join, items)), BENCHMARK_SCHEMA),
    )
    assert len(expected) > 40
    assert to_multiset(matches_df.drop("tiles")) == to_multiset(expected)


def test_detects_reformatted_and_reordered_passages_among_edge_case_rows(spark):
    # Synthetic question, not taken from a real benchmark.
    item = "Ärger über Zäune kostet viel Zeit. How many fences can one neighbour paint?"
    first, second = item.split(". ")
    contaminated = [
        (1, f"{second} Well. {first}"),
        (2, "filler " * 200_000 + item.upper()),
    ]
    contaminated += [(3, "“" + re.sub(" ", " –\n", item) + "”")] * 2 + [(None, item)]
    clean = [
        (None, first),
        (4, "how many fences can you see"),
        *enumerate(EDGE_CASE_TEXTS, 10),
    ]
    docs_df = documents(spark, contaminated + clean)
    benchmark_df = frame(
        spark, [(8, item), (7, item), (None, None), (9, "")], BENCHMARK_SCHEMA
    )

    result_df = detect_contamination(docs_df, benchmark_df)
    assert to_multiset(result_df.where("contaminated").drop("tiles")) == to_multiset(
        (doc_id, True, 1, 7, 1.0) for doc_id, _ in contaminated
    )
    assert result_df.where("NOT contaminated AND coverage = 0").count() == len(clean)
    tiles = index_by_key(result_df.where("doc_id = 1"), "doc_id")[1]["tiles"]
    assert [tuple(tile.values()) for tile in tiles] == [(6, 0, 7), (0, 8, 6)]
    assert to_multiset(drop_contaminated(docs_df, benchmark_df)) == to_multiset(
        documents(spark, clean)
    )


def test_documents_containing_entire_benchmark_match_every_item(spark):
    rng = random.Random(0)
    items = [" ".join(random_words(rng, 40)) for _ in range(1500)]
    docs_df = documents(spark, [(1, "\n".join(items)), (2, "\n".join(items[::-1]))])
    matches_df = find_benchmark_matches(
        docs_df, frame(spark, enumerate(items), BENCHMARK_SCHEMA)
    )
    assert to_multiset(
        matches_df.selectExpr("doc_id", "item_id", "coverage", "tiles[0].doc_start")
    ) == to_multiset(
        row
        for n in range(1500)
        for row in ((1, n, 1.0, 40 * n), (2, n, 1.0, 40 * (1499 - n)))
    )


@pytest.mark.parametrize(
    "texts, items", [([], [(1, "a b c d")]), ([(1, "a b c d")], [])]
)
def test_empty_inputs_produce_no_matches(spark, texts, items):
    result_df = detect_contamination(
        documents(spark, texts), frame(spark, items, BENCHMARK_SCHEMA)
    )
    assert [row.contaminated for row in result_df.collect()] == [False] * len(texts)
