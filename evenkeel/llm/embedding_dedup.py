"""Near-duplicate embeddings, found by E8 lattice hashing and verified by exact cosine.

1. Equal vectors are reduced to one, which remembers how many it stands for. Large ``cliques`` of
   near copies are counted by their size, and their members meet only vectors from outside.
2. Each vector is entered in its home cell and its probed cells in every table, with only a short
   sketch. Entries that meet no similar sketch there are dropped, as nearly all are.
3. The other entries get their vectors, and visitors are compared with residents.

Cells of any size are worked through in tiles. Pairs never leave a task: it returns counts per
vector and just enough links to connect them. A pair counts only in the first table where it meets.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    exists,
    forall,
    lit,
    mode,
    posexplode,
    size,
    when,
    xxhash64,
)

from evenkeel.functions.columns import coalesce_zero
from evenkeel.llm.batches import Columns, map_groups, map_partitions, column_to_numpy
from evenkeel.llm.cliques import NO_CLIQUE, Cliques
from evenkeel.llm.components import (
    connected_components,
    merge_labels,
    with_component,
    with_representatives,
)
from evenkeel.llm.lattice import SKETCH_WORDS, LatticeHashTables, probes_home_cell
from evenkeel.llm.ragged import RaggedArray, matrix_to_lists
from evenkeel.llm.selection import sample_ids
from evenkeel.llm.tiles import TILE_KEY, in_tiles
from evenkeel.operators.scans import ensure_parallelism
from evenkeel.workspace import ScratchSpace, materialize

_SKETCH = [f"sketch_{word}" for word in range(SKETCH_WORDS)]
_HASHED = (
    "vec_id bigint, copies bigint, clique bigint, cells array<bigint>, "
    + ", ".join(f"{word} bigint" for word in _SKETCH)
)

# The core of a cell is the clique, if any, that has the most entries in it.
_ENTRY = ("vec_id", "bucket", "place", "clique", "core")

# In a tile, a vector counts once more for every so many components.
_COMPONENTS_PER_MEMBER = 2048

_PAIRS_AT_ONCE = 2**17

Pairs = tuple[np.ndarray, np.ndarray]
JoinSides = list[tuple[RaggedArray, RaggedArray]]


@dataclass(frozen=True)
class LatticeSearch:
    """Vectors are linked from ``cosine`` up.

    Attributes:
        recall: The chance of finding a pair at exactly that cosine; closer ones have a better one.
        probes: The neighbouring cells that a vector visits in each table.
        clique_sample: The most vectors that are collected to look for the centres of cliques.
    """

    cosine: float = 0.9
    recall: float = 0.995
    probes: int = 6
    clique_sample: int = 2048
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.cosine < 1 and 0 < self.recall < 1 and 0 <= self.probes < 240):
            raise ValueError(f"impossible parameters: {self}")


def find_near_duplicate_vectors(
    embeddings: DataFrame, search: LatticeSearch = LatticeSearch()
) -> DataFrame:
    """Link the rows of ``embeddings`` (``vec_id``, ``embedding``) by cosine in double precision.

    Returns:
        For each input row ``vec_id``, ``n_links`` (the other vectors linked directly),
        ``component_id`` (the least id that links lead to) and ``kept`` (whether that is its own).
        A vector that is null, empty or zero, has a null or non-finite component, or has no id,
        links with nothing, and none links with one of another length. Rows that share an id count
        as one vector, their greatest usable one. Other columns are ignored.
    """
    given = embeddings.select(col("vec_id").cast("bigint"), "embedding")
    usable = given.where(col("vec_id").isNotNull() & _is_valid_vector(col("embedding")))
    with ScratchSpace(embeddings.sparkSession, "lattice") as scratch:
        vectors = scratch.store(
            usable.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))
        )
        digest = {
            f"digest_{seed}": xxhash64(lit(seed), "embedding") for seed in range(2)
        }
        digests = vectors.withColumns(digest).drop("embedding")
        members = scratch.store(
            with_representatives(digests, "vec_id", list(digest), scratch)
        )
        firsts = members.where(col("vec_id") == col("representative")).drop(
            "representative"
        )
        found = scratch.store(
            _find_similar_vectors(vectors.join(firsts, "vec_id"), search, scratch)
        )

        joins = (
            found.where(col("vec_id") != col("root"))
            .select("vec_id", "root")
            .distinct()
        )
        components = connected_components(joins.toDF("a", "b"), scratch)
        counts = found.groupBy(col("vec_id").alias("representative")).sum("links")
        linked = with_component(members, "representative", components).join(
            scratch.store(counts.toDF("representative", "links")),
            "representative",
            "left",
        )
        result = given.join(linked, "vec_id", "left").select(
            "vec_id",
            (coalesce_zero("links") + coalesce_zero(col("copies") - 1)).alias(
                "n_links"
            ),
            coalesce("component", "vec_id").alias("component_id"),
        )
        is_first = col("vec_id").eqNullSafe(col("component_id"))
        return materialize(result.withColumn("kept", is_first), "near-vectors")


def _is_valid_vector(vector: Column) -> Column:
    # NaN sorts above infinity, and a null component makes the answer null.
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    return is_finite & exists(vector, lambda value: value != 0)


def _find_similar_vectors(
    vectors: DataFrame, search: LatticeSearch, scratch: ScratchSpace
) -> DataFrame:
    """Per task and linked ``vec_id``, its ``links`` there and a ``root`` that it is joined to."""
    vectors, count = scratch.store_counted(vectors)
    cosine, seed = search.cosine, search.seed
    tables = LatticeHashTables.sized_for(
        count, cosine, search.recall, search.probes, seed
    )
    sample = sample_ids(vectors, "vec_id", search.clique_sample, seed).toArrow()[
        "embedding"
    ]
    by_length = _group_by_dimension(_normalize_vectors(sample.combine_chunks()))
    cliques = Cliques.found_in((units for _, units in by_length), cosine)
    hashed = map_partitions(
        ensure_parallelism(vectors), partial(_hash_vectors, tables, cliques), _HASHED
    )
    hashed = scratch.store(hashed)

    in_cliques = hashed.where(col("clique") != NO_CLIQUE)
    totals = in_cliques.groupBy("clique").agg(
        F.sum("copies").alias("members"), F.min("vec_id").alias("root")
    )
    # There are fewer cliques than sampled vectors.
    within = in_cliques.join(broadcast(totals), "clique")
    within = within.select("vec_id", col("members") - col("copies"), "root")
    return _search_cells(hashed, vectors, count, tables, scratch).union(within)


def _search_cells(
    hashed: DataFrame,
    vectors: DataFrame,
    count: int,
    tables: LatticeHashTables,
    scratch: ScratchSpace,
) -> DataFrame:
    cells = posexplode("cells").alias("place", "bucket")
    entries = hashed.select("vec_id", "clique", *_SKETCH, cells)
    core = col("core")
    cores = entries.where(col("clique") != NO_CLIQUE).groupBy("bucket")
    cores = scratch.store(cores.agg(mode("clique").alias("core")))
    entries = entries.join(cores, "bucket", "left").fillna({"core": NO_CLIQUE})
    # Every pair to compare has a resident. Beside a core it also has an outsider, and they are few.
    is_home = col("place") % (1 + tables.probes) == 0
    is_column = when(core == NO_CLIQUE, is_home).otherwise(col("clique") != core)

    count *= tables.tables * (1 + tables.probes)
    sketched = in_tiles(entries, count, "vec_id", is_column, lit(1), scratch)
    schema = entries.select(*_ENTRY).schema.toNullable().toDDL()
    promising = map_groups(
        sketched, TILE_KEY, partial(_filter_by_sketch, tables), schema
    ).distinct()
    promising, count = scratch.store_counted(promising)
    weight = 1 + size("embedding") / _COMPONENTS_PER_MEMBER
    tiles = in_tiles(
        promising.join(vectors, "vec_id"), count, "vec_id", is_column, weight, scratch
    )
    schema = "vec_id bigint, links bigint, root bigint"
    return map_groups(tiles, TILE_KEY, partial(_verify_candidates, tables), schema)


def _normalize_vectors(lists: pa.Array) -> RaggedArray:
    vectors = RaggedArray.of_lists(lists)
    values = vectors.values.astype(np.float64)
    values /= vectors.with_values(np.abs(values)).reduce(np.maximum)[vectors.rows]
    values /= np.sqrt(vectors.with_values(values**2).reduce(np.add))[vectors.rows]
    return vectors.with_values(values)


def _assign_cells(tables: LatticeHashTables, units: RaggedArray) -> np.ndarray:
    cells = np.empty((len(units), tables.tables, 1 + tables.probes), np.int64)
    for rows, matrix in _group_by_dimension(units):
        cells[rows] = tables.cells(matrix)
    return cells


def _group_by_dimension(units: RaggedArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for length in np.unique(units.lengths):
        rows = np.flatnonzero(units.lengths == length)
        yield rows, units.take(rows).values.reshape(-1, length)


def _hash_vectors(
    tables: LatticeHashTables, cliques: Cliques, pieces: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for piece in pieces:
        for rows, units in _group_by_dimension(_normalize_vectors(piece["embedding"])):
            yield {
                "vec_id": piece["vec_id"].take(rows),
                "copies": piece["copies"].take(rows),
                "clique": cliques.of(units),
                "cells": matrix_to_lists(tables.cells(units).reshape(len(rows), -1)),
                **dict(zip(_SKETCH, tables.sketches(units).T)),
            }


def _build_join_sides(
    tables: LatticeHashTables, batch: pa.RecordBatch, offsets: np.ndarray
) -> JoinSides:
    """Twice over, some visitors of each tile and the residents that they are to meet there."""
    tiles = RaggedArray(np.arange(len(batch)), offsets)
    as_row, as_column, core = (
        column_to_numpy(batch, name) for name in ("as_row", "as_column", "core")
    )
    is_home = column_to_numpy(batch, "place") % (1 + tables.probes) == 0
    in_core = (core != NO_CLIQUE) & (column_to_numpy(batch, "clique") == core)
    sides = (as_row, as_column & is_home), (as_column, as_row & in_core & is_home)
    return [
        (tiles.where(visitors), tiles.where(residents)) for visitors, residents in sides
    ]


def _exclude_clique_pairs(batch: pa.RecordBatch, a: np.ndarray, b: np.ndarray) -> Pairs:
    """The pairs of different entries that no clique accounts for."""
    clique = column_to_numpy(batch, "clique")
    is_open = (a != b) & ((clique[a] != clique[b]) | (clique[a] == NO_CLIQUE))
    return a[is_open], b[is_open]


def _filter_by_sketch(
    tables: LatticeHashTables, batch: pa.RecordBatch, offsets: np.ndarray
) -> Columns:
    """The entries that meet one with a similar sketch in their tile."""
    sketches = [column_to_numpy(batch, word).view(np.uint64) for word in _SKETCH]
    is_promising = np.zeros(len(batch), bool)
    for a, b in _iter_candidate_pairs(_build_join_sides(tables, batch, offsets)):
        differing = sum(np.bitwise_count(word[a] ^ word[b]) for word in sketches)
        is_close = differing <= tables.sketch_distance
        is_promising[
            np.concatenate(_exclude_clique_pairs(batch, a[is_close], b[is_close]))
        ] = True
    return {name: batch[name].filter(is_promising) for name in _ENTRY}


def _iter_candidate_pairs(sides: JoinSides) -> Iterator[Pairs]:
    """The positions of every visitor and resident that share a tile, a few at a time."""
    for visitors, residents in sides:
        through = np.cumsum(residents.lengths[visitors.rows]) // _PAIRS_AT_ONCE
        for some in np.split(
            np.arange(len(through)), np.flatnonzero(np.diff(through)) + 1
        ):
            met = residents.take(visitors.rows[some])
            yield np.repeat(visitors.values[some], met.lengths), met.values


def _verify_candidates(
    tables: LatticeHashTables, batch: pa.RecordBatch, offsets: np.ndarray
) -> Columns:
    ids, first, vector_of = np.unique(column_to_numpy(batch, "vec_id"), True, True)
    units = _normalize_vectors(batch["embedding"])
    cells = _assign_cells(tables, units.take(first))
    copies = column_to_numpy(batch, "copies")[first]
    table_of = column_to_numpy(batch, "place") // (1 + tables.probes)
    links = np.zeros(len(ids), np.int64)
    labels = np.arange(len(ids))
    for a, b in _iter_similar_pairs(
        units, _build_join_sides(tables, batch, offsets), tables.cosine
    ):
        a, b = _exclude_clique_pairs(batch, a, b)
        a, b = _deduplicate_pairs(cells, vector_of[a], vector_of[b], table_of[a])
        np.add.at(links, a, copies[b])
        np.add.at(links, b, copies[a])
        labels = merge_labels(labels, a, b)
    linked = np.flatnonzero(links)
    return {"vec_id": ids[linked], "links": links[linked], "root": ids[labels[linked]]}


def _iter_similar_pairs(
    units: RaggedArray, sides: JoinSides, cosine: float
) -> Iterator[Pairs]:
    """The positions of the visitors and residents of a tile that reach ``cosine``."""
    pending, count = [], 0
    for visitors, residents in sides:
        for tile in np.flatnonzero(visitors.lengths * residents.lengths):
            rows, columns = visitors[tile], residents[tile]
            first = min(rows[0], columns[0])
            last = max(rows[-1], columns[-1])
            matrix = units.values[units.offsets[first] : units.offsets[last + 1]]
            matrix = matrix.reshape(last + 1 - first, -1)
            a, b = np.nonzero(
                matrix[rows - first] @ matrix[columns - first].T >= cosine
            )
            pending.append(np.stack((rows[a], columns[b])))
            count += len(a)
            if count >= _PAIRS_AT_ONCE:
                yield tuple(np.hstack(pending))
                pending, count = [], 0
    if pending:
        yield tuple(np.hstack(pending))


def _deduplicate_pairs(
    cells: np.ndarray, a: np.ndarray, b: np.ndarray, met_in: np.ndarray
) -> Pairs:
    """Of visits by ``a`` to ``b``, those at which the pair is counted.

    That is in its first table and, if the two visit each other there, in the visit by the lesser.
    """
    open_pairs, counted = np.flatnonzero(a != b), []
    for table in range(cells.shape[1]):
        visitor = cells[a[open_pairs], table]
        resident = cells[b[open_pairs], table]
        is_returned = probes_home_cell(resident, visitor)
        is_here = met_in[open_pairs] == table
        counted.append(
            open_pairs[is_here & (~is_returned | (a[open_pairs] < b[open_pairs]))]
        )
        open_pairs = open_pairs[
            ~(is_here | is_returned | probes_home_cell(visitor, resident))
        ]
    counted = np.concatenate(counted)
    return a[counted], b[counted]
