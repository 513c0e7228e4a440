"""Tests for lattice decoding and for embedding deduplication against a brute-force baseline."""

import numpy as np
import pytest

from evenkeel.llm import embedding_dedup
from evenkeel.llm.embedding_dedup import LatticeSearch, find_near_duplicate_vectors
from evenkeel.llm.lattice import (
    ROOTS,
    LatticeHashTables,
    nearest_lattice_points,
    probes_home_cell,
)
from tests.llm.corpus import reference_connected_components
from tests.support import to_multiset, index_by_key, frame

HIGH_RECALL_SEARCH = LatticeSearch(recall=0.999999)


def embeddings(spark, rows, element_type="float"):
    schema = f"vec_id long, embedding array<{element_type}>, label int, bucket int, copies int"
    return frame(spark, [(*row, 0, 0, 0) for row in rows], schema)


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_to_cosine(rng, vectors, cosine):
    """Return unit vectors whose cosine similarity to the input vectors is exactly ``cosine``."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_decoding_returns_nearest_lattice_points():
    points = np.random.default_rng(0).normal(scale=3, size=(2000, 8))
    nearest = nearest_lattice_points(points)
    assert len({tuple(root) for root in ROOTS}) == 240 and set(
        (ROOTS**2).sum(axis=1)
    ) == {2}
    assert (nearest.sum(axis=1) % 2 == 0).all() and (
        nearest % 1 == nearest[:, :1] % 1
    ).all()
    assert ((points - nearest) @ ROOTS.T <= 1).all()


@pytest.mark.parametrize("size", [10**4, 10**6, 10**9])
def test_hash_tables_have_high_recall_and_few_false_positives(size):
    rng = np.random.default_rng(0)
    tables = LatticeHashTables.sized_for(size, 0.9, 0.95, 6, 0)
    vectors = normalize_vectors(rng.normal(size=(600, 64)))
    base, near, far = (
        tables.cells(rotate_to_cosine(rng, vectors, cosine))
        for cosine in (1.0, 0.9, 0.0)
    )
    recall = (
        (probes_home_cell(base, near) | probes_home_cell(near, base)).any(axis=1).mean()
    )
    assert recall > max(0.92, (base[..., 0] == near[..., 0]).any(axis=1).mean())
    assert probes_home_cell(base, far).mean() < 0.005


def test_links_pairs_just_above_threshold_but_not_just_below(spark):
    rng = np.random.default_rng(0)
    vectors = normalize_vectors(rng.normal(size=(1500, 64)))
    neighbors = [
        rotate_to_cosine(rng, vectors[:1000], 0.9001),
        rotate_to_cosine(rng, vectors[1000:], 0.8999),
    ]
    df = embeddings(spark, enumerate(np.vstack([vectors, *neighbors]).tolist()))
    linked_rows = find_near_duplicate_vectors(df).where("n_links > 0").collect()
    assert len(linked_rows) >= 0.97 * 2000
    assert all(
        row.n_links == 1 and row.component_id == row.vec_id % 1500 < 1000
        for row in linked_rows
    )


def test_links_and_components_match_brute_force(either_spark):
    rng = np.random.default_rng(1)
    base = normalize_vectors(rng.normal(size=(50, 24)))
    chain = [normalize_vectors(rng.normal(size=(1, 24)))]
    for _ in range(25):
        chain.append(rotate_to_cosine(rng, chain[-1], 0.93))
    loose_cluster = rotate_to_cosine(rng, np.repeat(base[:1], 70, axis=0), 0.95)
    tight_clusters = rotate_to_cosine(
        rng, np.repeat(np.vstack([base[:1], loose_cluster[:1]]), 25, axis=0), 0.99
    )
    vectors = np.vstack(
        [
            base,
            loose_cluster,
            tight_clusters,
            *chain,
            *[loose_cluster[:2]] * 20,
            7 * base[1:3],
        ]
    )
    vectors = rng.permutation(vectors.astype(np.float32))
    adjacency = (
        normalize_vectors(vectors.astype(float))
        @ normalize_vectors(vectors.astype(float)).T
        >= 0.9
    )
    components = reference_connected_components(
        range(len(adjacency)), np.argwhere(adjacency).tolist()
    )

    df = embeddings(either_spark, enumerate(vectors.tolist()))
    result_df = find_near_duplicate_vectors(df, HIGH_RECALL_SEARCH)
    assert to_multiset(result_df) == to_multiset(
        (n, adjacency[n].sum() - 1, components[n], components[n] == n)
        for n in components
    )


def test_large_near_duplicate_cluster_skips_pairwise_comparison(spark, monkeypatch):
    rng = np.random.default_rng(2)
    tiled_counts = []
    original_in_tiles = embedding_dedup.in_tiles

    def spy_in_tiles(members, count, *args):
        tiled_counts.append(count)
        return original_in_tiles(members, count, *args)

    monkeypatch.setattr(embedding_dedup, "in_tiles", spy_in_tiles)
    vectors = normalize_vectors(rng.normal(size=(9000, 64)))
    vectors[:3000] = rotate_to_cosine(rng, np.repeat(vectors[:1], 3000, axis=0), 0.99)
    result_df = find_near_duplicate_vectors(
        embeddings(spark, enumerate(vectors.tolist()))
    )
    assert to_multiset(
        result_df.where("n_links > 0").select("n_links", "component_id")
    ) == {(2999, 0): 3000}
    assert tiled_counts[-1] < 3000


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    linked_rows = [
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (21, [1e300, 1e300]),
        (22, [1e-300, 1e-300]),
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (None, [1.0, 1.0]),
        (19, [1.0, 1.0, 0.0]),
        *linked_rows,
    ]
    result_df = find_near_duplicate_vectors(embeddings(spark, rows, "double"))
    expected = [(n, 0, n, True) for n, _ in rows[:-4]] + [
        (n, 2, 20, n == 20) for n, _ in linked_rows
    ]
    assert to_multiset(result_df) == to_multiset(expected)
    assert (
        index_by_key(find_near_duplicate_vectors(embeddings(spark, [])), "vec_id") == {}
    )
