"""Tests for MinHash near-duplicate grouping against a brute-force baseline."""

import random
import re
import string
from itertools import combinations

import pyarrow as pa
import pytest

from evenkeel.llm import minhash
from evenkeel.llm.minhash import (
    TensoredMinHash,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    reference_connected_components,
    random_words,
)
from tests.support import to_multiset

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def expected_groups(texts, shingle_width, threshold_percent):
    def build_shingles(text):
        words = re.findall(
            r"[^\x20\x09-\x0d]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
        )
        return {
            tuple(words[i : i + shingle_width])
            for i in range(max(len(words) - shingle_width + 1, bool(words)))
        }

    shingle_sets = {doc_id: build_shingles(text) for doc_id, text in texts}
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(shingle_sets.items(), 2)
        if x and 100 * len(x & y) >= threshold_percent * len(x | y)
    ]
    components = reference_connected_components(shingle_sets, edges)
    return [
        (n, len(shingles), components[n], components[n] == n)
        for n, shingles in shingle_sets.items()
    ]


def make_near_duplicate_corpus():
    """Build exact duplicates, near-threshold variants, a chain of edits and templated pages."""
    rng = random.Random(0)
    base, template, revision = (random_words(rng, 100) for _ in range(3))
    texts = [base] * 40 + [edited(rng, base, rng.randrange(1, 6)) for _ in range(60)]
    texts += [template + random_words(rng, rng.randrange(6, 16)) for _ in range(40)]
    texts += [revision := edited(rng, revision, 2) for _ in range(30)]
    long_doc = random_words(rng, 100_000)
    texts += [long_doc, edited(rng, long_doc, 500), long_doc[:60_000]]
    texts = [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS * 2,
        "A b",
        "a  B\n",
        "a b a",
        "É",
        "é",
    ]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize(
    "session, width, percent",
    [("spark", 3, 85), ("spark", 5, 80), ("crowded_spark", 3, 85)],
)
def test_groups_match_brute_force(request, session, width, percent):
    texts = make_near_duplicate_corpus()
    df = documents(request.getfixturevalue(session), texts)
    result_df = find_near_duplicate_groups(df, TensoredMinHash(width, percent / 100))
    assert to_multiset(result_df) == to_multiset(expected_groups(texts, width, percent))


def test_links_pairs_at_threshold_but_not_below(spark):
    texts = []
    for pair in range(200):
        words = [f"{pair}-{n}" for n in range(100)]
        texts += [" ".join(words), " ".join(words[: 85 - pair % 2])]
    result_df = find_near_duplicate_groups(
        documents(spark, enumerate(texts)), TensoredMinHash(1, 0.85)
    )
    assert to_multiset(result_df.where("NOT kept").select("doc_id")) == to_multiset(
        zip(range(1, 400, 4))
    )


def test_templated_pages_skip_pairwise_comparison(crowded_spark, monkeypatch):
    rng = random.Random(0)
    tiled_counts = []
    original_in_tiles = minhash.in_tiles

    def spy_in_tiles(members, *args):
        tiled_counts.append(members.count())
        return original_in_tiles(members, *args)

    monkeypatch.setattr(minhash, "in_tiles", spy_in_tiles)
    template = random_words(rng, 100)
    pages = [(n, " ".join(template + random_words(rng, 14))) for n in range(300)]
    assert (
        find_near_duplicate_groups(documents(crowded_spark, pages))
        .where("kept")
        .count()
        == 300
    )
    assert tiled_counts[0] < 30


def test_tables_outnumber_minhashes_and_half_key_collision_rate_matches_theory():
    scheme = TensoredMinHash(shingle_words=1)
    assert scheme.collection_size**2 > 2 * (
        2 * scheme.collection_size * scheme.half_key_hashes
    )
    text_batches = (
        pa.array([" ".join(f"{pair}-{n}" for n in span) for pair in range(500)])
        for span in (range(90), range(10, 100))
    )
    left_keys, right_keys = (
        scheme.half_keys(scheme.shingle_sets(texts)) for texts in text_batches
    )
    assert (left_keys == right_keys).mean() == pytest.approx(0.8**4, abs=0.015)


def test_deduplication_keeps_one_full_row_per_group(spark):
    expected_rows = [
        (1, "one two three"),
        (3, None),
        (4, None),
        (5, "again"),
        (None, "own"),
        (None, "more"),
    ]
    duplicate_rows = [
        (2, "One two three"),
        (2, "One two three"),
        (5, "again"),
        (5, "other text"),
    ]
    duplicate_rows += [(None, "one two three"), (None, "own")]
    deduplicated_df = drop_near_duplicates(
        documents(spark, duplicate_rows + expected_rows)
    )
    assert deduplicated_df.columns == documents(spark, []).columns
    assert to_multiset(deduplicated_df) == to_multiset(documents(spark, expected_rows))


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
