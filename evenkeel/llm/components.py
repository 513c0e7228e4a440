"""Exact-duplicate grouping, and connected components over edges between rows."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from evenkeel.llm.batches import Columns, map_partitions, column_to_numpy
from evenkeel.settings import IntSetting
from evenkeel.workspace import ScratchSpace

# Maximum number of edges (16 bytes each) for which a single task computes the components.
MAX_EDGES_PER_TASK = IntSetting("spark.evenkeel.llm.taskLinks", 1_000_000)


def with_representatives(
    df: DataFrame, key: str, digest_cols: Sequence[str], scratch: ScratchSpace
) -> DataFrame:
    """Add ``representative`` (minimum ``key`` with the same digest) and ``copies`` (group size).

    Both are null when the digest is null. The groups are aggregated map-side and materialized,
    which lets adaptive query execution split the join when a digest is heavily skewed.
    """
    digest_groups = df.groupBy(*digest_cols).agg(
        F.min(key).alias("representative"), count("*").alias("copies")
    )
    duplicate_groups = scratch.store(digest_groups.where(col("copies") > 1))
    has_digest = col(digest_cols[0]).isNotNull()
    singleton_defaults = {
        "representative": coalesce("representative", when(has_digest, col(key))),
        "copies": coalesce("copies", when(has_digest, 1)),
    }
    return (
        df.join(duplicate_groups, list(digest_cols), "left")
        .withColumns(singleton_defaults)
        .drop(*digest_cols)
    )


def connected_components(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return each ``node`` in ``edges`` (``a``, ``b``) with its ``component``.

    A component is labelled by its minimum node ID. Randomized contraction shrinks the node count by
    a constant factor per iteration, regardless of graph shape, until the remaining edges fit in a
    single task. Each iteration is materialized.
    """
    max_edges = MAX_EDGES_PER_TASK.of(edges.sparkSession)
    edges, edge_count = scratch.store_counted(edges.select("a", "b"))
    merge_maps = []
    while edge_count > max_edges:
        merge_maps.append(scratch.store(_random_merges(edges, seed=len(merge_maps))))
        edges, edge_count = scratch.store_counted(
            _contract_edges(edges, merge_maps[-1])
        )

    schema = "node bigint, component bigint"
    labels = scratch.store(
        map_partitions(edges.coalesce(1), _label_components_locally, schema)
    )
    if not merge_maps:
        return labels
    for merge_map in reversed(merge_maps):
        labels = scratch.store(
            with_component(merge_map, "into", labels).select("node", "component")
        )
    min_nodes = scratch.store(
        labels.groupBy("component").agg(F.min("node").alias("least"))
    )
    components = labels.join(min_nodes, "component").select(
        "node", col("least").alias("component")
    )
    return scratch.store(components)


def with_component(df: DataFrame, node_col: str, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each node in ``node_col``. An isolated node is its own component."""
    lookup_df = components.select(col("node").alias(node_col), "component")
    return df.join(lookup_df, node_col, "left").withColumn(
        "component", coalesce("component", node_col)
    )


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union the edges ``(a, b)`` into ``labels``, mapping each index to its component's minimum."""
    labels = labels.copy()
    while (is_unmerged := labels[a] != labels[b]).any():
        a = labels[a[is_unmerged]]
        b = labels[b[is_unmerged]]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while ((compressed_labels := labels[labels]) != labels).any():
            labels = compressed_labels
    return labels


def _label_components_locally(pieces: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    if endpoints := [
        np.stack((column_to_numpy(batch, "a"), column_to_numpy(batch, "b")))
        for batch in pieces
    ]:
        nodes, node_indices = np.unique(
            np.hstack(endpoints).ravel(), return_inverse=True
        )
        labels = merge_labels(np.arange(len(nodes)), *node_indices.reshape(2, -1))
        yield {"node": nodes, "component": nodes[labels]}


def _random_merges(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node ``into`` whichever of itself and its neighbours has the lowest seeded hash."""
    priorities = [
        struct(xxhash64(lit(seed), endpoint), col(endpoint).alias("into"))
        for endpoint in "ab"
    ]
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), least(*priorities).alias("low")
    )
    return candidates.groupBy("node").agg(F.min("low")["into"].alias("into"))


def _contract_edges(edges: DataFrame, merge_map: DataFrame) -> DataFrame:
    for endpoint in "ab":
        edges = edges.join(merge_map.toDF(endpoint, f"new_{endpoint}"), endpoint)
    endpoints = least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias(
        "b"
    )
    return edges.where(col("new_a") != col("new_b")).select(*endpoints).distinct()
