"""Single-task versions of the ``dependencies`` analyses, for a database or size-checked subgraph."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from heapq import heapify, heappop, heappush
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from evenkeel.shipping import ship_package

# Per-table values, such as row counts, and the graph's adjacency sets.
Values = Mapping[str, Any]
Links = Mapping[str, set[str]]
Analysis = Callable[[Values, Links], Iterator[tuple]]

# Maximum number of distances held in memory at once, at four bytes each.
_MAX_DISTANCES_PER_BATCH = 2**25
_UNREACHABLE = 2**30


def in_tasks(
    graph_df: DataFrame,
    analysis: Analysis,
    result_ddl: str,
    *group_cols: str,
    value: str = "row_count",
) -> DataFrame:
    """Run ``analysis`` per database and ``group_cols``, returning the ``result_ddl`` columns per table.

    In ``graph_df``, vertex rows hold a table's ``value`` and edge rows have a non-null ``parent``.
    """
    spark_schema = StructType.fromDDL(
        f"source_db string, table_name string, {result_ddl}"
    )
    arrow_schema = to_arrow_schema(spark_schema)

    def analyze_group(group: pa.Table) -> pa.Table:
        rows = list(
            zip(*(group[name].to_pylist() for name in ("table_name", "parent", value)))
        )
        values = {
            table: table_value for table, parent, table_value in rows if parent is None
        }
        parents = {table: set() for table in values}
        for table, parent, _ in rows:
            if table in values and parent in values:
                parents[table].add(parent)
        database = group["source_db"][0].as_py()
        results = [(database, *row) for row in analysis(values, parents)]
        return (
            pa.table(list(zip(*results)), schema=arrow_schema)
            if results
            else arrow_schema.empty_table()
        )

    ship_package(graph_df.sparkSession)
    return graph_df.groupBy("source_db", *group_cols).applyInArrow(
        analyze_group, spark_schema
    )


def load_order(sizes: Values, parents: Links) -> Iterator[tuple]:
    waves = {
        table: wave
        for table, wave, _ in _topological_sort(dict.fromkeys(sizes), parents)
    }
    for position, table in enumerate(
        [*waves, *sorted(sizes.keys() - waves.keys())], start=1
    ):
        yield table, position, table not in waves, waves.get(table)


def remaining_turns(last_parents: Values, parents: Links) -> Iterator[tuple]:
    """Finish ``large_graphs.load_order``, yielding each table's relative wave, sort key and rank."""
    blocked = set(last_parents)
    for rank, (table, wave, sort_key) in enumerate(
        _topological_sort(last_parents, parents)
    ):
        blocked.remove(table)
        yield table, wave, sort_key, rank
    yield from ((table, None, [table], 0) for table in blocked)


def cycles(sizes: Values, parents: Links) -> Iterator[tuple]:
    """Find the tables in cycles, using Kosaraju's strongly connected components algorithm."""
    children, visited = _reverse_edges(parents), set()
    for root in reversed(_postorder(sizes, parents, set())):
        component = _postorder([root], children, visited)
        if len(component) > 1 or (component and root in parents[root]):
            component_id = min(component)
            yield from (
                (table, component_id, len(component), table in parents[table])
                for table in component
            )


def dependents(sizes: Values, parents: Links) -> Iterator[tuple]:
    """Count each table's dependents, including only those with a non-null size.

    Distances from a batch of tables propagate to parents together, as one vector per table.
    """
    totals = {table: np.zeros(4, np.int64) for table in sizes}
    sized_tables = [
        table for table in _postorder(sizes, parents, set()) if sizes[table] is not None
    ]
    batch_size = max(_MAX_DISTANCES_PER_BATCH // max(len(sizes), 1), 1)
    for start in range(0, len(sized_tables), batch_size):
        batch = sized_tables[start : start + batch_size]
        tables, distances = _ancestor_distances(batch, parents)
        distances *= distances < _UNREACHABLE
        is_dependent = distances > 0
        row_counts = np.array([sizes[table] for table in batch], np.int64)
        batch_totals = (
            (distances == 1).sum(1),
            is_dependent.sum(1),
            np.einsum("ij,j->i", is_dependent, row_counts),
        )
        for table, sums, depth in zip(
            tables, np.column_stack(batch_totals), distances.max(1).tolist()
        ):
            totals[table][:3] += sums
            totals[table][3] = max(totals[table][3], depth)
    return ((table, *metrics.tolist()) for table, metrics in totals.items())


def linked_groups(sizes: Values, parents: Links) -> Iterator[tuple]:
    children, visited = _reverse_edges(parents), set()
    neighbours = {table: parents[table] | children[table] for table in sizes}
    for root in sorted(sizes):
        component = _postorder([root], neighbours, visited)
        total_rows = sum(map(sizes.get, component))
        yield from ((table, root, len(component), total_rows) for table in component)


def _topological_sort(
    last_parents: Values, parents: Links
) -> Iterator[tuple[str, int, list[str]]]:
    """Yield each table not blocked by a cycle with its wave and sort key, smallest ready name first.

    When the sort keys of parents outside this subgraph are given, a table's key is truncated after
    its first name from the subgraph. All tables sharing that key are also in the subgraph, so their
    order here breaks the tie.
    """

    def heap_entry(table: str) -> tuple[list[str], str]:
        if last_parents[table] is None:
            return [], table
        parent_key = max(
            [last_parents[table], *(sort_keys[parent] for parent in parents[table])]
        )
        if parent_key and parent_key[-1] in parents and table < parent_key[-1]:
            return parent_key, table
        return [name for name in parent_key if name > table] + [table], table

    children = _reverse_edges(parents)
    waves = {}
    sort_keys = {}
    in_degree = {table: len(table_parents) for table, table_parents in parents.items()}
    ready = [heap_entry(table) for table, count in in_degree.items() if not count]
    heapify(ready)
    while ready:
        sort_key, table = heappop(ready)
        sort_keys[table] = sort_key
        waves[table] = max((waves[parent] + 1 for parent in parents[table]), default=0)
        yield table, waves[table], sort_key
        for child in children[table]:
            in_degree[child] -= 1
            if not in_degree[child]:
                heappush(ready, heap_entry(child))


def _ancestor_distances(
    batch: list[str], parents: Links
) -> tuple[list[str], np.ndarray]:
    """Return the tables reachable from ``batch`` and their shortest distances from each table in it.

    Children are visited before their parents, so an acyclic graph needs only one pass.
    """
    tables = _postorder(batch, parents, set())
    distances = np.full((len(tables), len(batch)), _UNREACHABLE, np.int32)
    distances_to = dict(zip(tables, distances))
    for column, table in enumerate(batch):
        distances_to[table][column] = 0
    visit_order = tables
    changed = set(batch)
    visited = set()
    while changed:
        visit_order = visit_order[::-1]
        for table in filter(changed.__contains__, visit_order):
            changed.remove(table)
            visited.add(table)
            new_distances = distances_to[table] + 1
            for parent in parents[table]:
                if (
                    parent not in visited
                    or (new_distances < distances_to[parent]).any()
                ):
                    np.minimum(
                        distances_to[parent], new_distances, out=distances_to[parent]
                    )
                    changed.add(parent)
    return tables, distances


def _postorder(roots: Iterable[str], edges: Links, visited: set[str]) -> list[str]:
    """Return the tables reachable from ``roots`` in DFS postorder, skipping those ``visited``."""
    order, stack = [], [(None, iter(roots))]
    while stack:
        for table in stack[-1][1]:
            if table not in visited:
                visited.add(table)
                stack.append((table, iter(edges[table])))
                break
        else:
            order.append(stack.pop()[0])
    return order[:-1]


def _reverse_edges(edges: Links) -> Links:
    reversed_edges = {table: set() for table in edges}
    for table, targets in edges.items():
        for target in targets:
            reversed_edges[target].add(table)
    return reversed_edges
