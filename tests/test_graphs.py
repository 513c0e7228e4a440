"""Test foreign key graphs, row hierarchies and interval overlaps against brute-force references."""

import random
from itertools import pairwise, product

import pytest

from evenkeel import settings
from evenkeel.catalog import dependencies, large_graphs
from evenkeel.catalog.snapshot import SCHEMAS, Catalog
from evenkeel.operators.frames import local_frame
from evenkeel.operators.hierarchy import resolve_parent_chains
from evenkeel.operators.intervals import overlaps
from evenkeel.queries.dependencies import WITH_LINKS_SQL, execution_order, fk_dependents
from tests.support import to_multiset, counted_jobs, frame, run_sql


def compute_shortest_distances(tables, links):
    """Return the shortest path length (at least one edge) for each reachable pair of tables."""
    distances = dict.fromkeys(links, 1)
    for via, start, end in product(tables, repeat=3):
        if (start, via) in distances and (via, end) in distances:
            candidate = distances[start, via] + distances[via, end]
            distances[start, end] = min(
                distances.get((start, end), candidate), candidate
            )
    return distances


def expected_load_order(sizes, links):
    levels = {}
    while ready := [
        t
        for t in sizes
        if t not in levels and all(p in levels for c, p in links if c == t)
    ]:
        levels[min(ready)] = max(
            (levels[p] + 1 for c, p in links if c == min(ready)), default=0
        )
    order = [*levels, *sorted(set(sizes) - set(levels))]
    return [
        (t, n, t not in levels, levels.get(t)) for n, t in enumerate(order, start=1)
    ]


def expected_cycles(sizes, links):
    distances = compute_shortest_distances(sizes, links)
    components = {
        t: [u for u in sizes if (t, u) in distances and (u, t) in distances]
        for t in sizes
    }
    return [
        (t, min(members), len(members), (t, t) in links)
        for t, members in components.items()
        if members
    ]


def expected_dependents(sizes, links):
    distances = compute_shortest_distances(sizes, links)
    for table in sizes:
        descendants = {c: n for (c, p), n in distances.items() if p == table != c}
        depths = list(descendants.values())
        yield table, depths.count(1), len(descendants), sum(
            sizes[c] for c in descendants
        ), max([0, *depths])


def expected_linked_groups(sizes, links):
    distances = compute_shortest_distances(sizes, links | {(p, c) for c, p in links})
    components = {t: [u for u in sizes if u == t or (t, u) in distances] for t in sizes}
    return [
        (t, min(members), len(members), sum(sizes[u] for u in members))
        for t, members in components.items()
    ]


def expected_for_fleet(graphs, reference_fn):
    return to_multiset(
        (name, *row) for name, graph in graphs.items() for row in reference_fn(*graph)
    )


def random_fleet():
    """Generate random graphs ranging from edgeless to dense. Odd-numbered graphs are acyclic."""
    rng, graphs = random.Random(0), {}
    for i in range(40):
        names = rng.sample([*"abcdefgAB", "\uff5e", "\U0001f600"], rng.randint(1, 8))
        sizes = {name: rng.choice([0, 3, 2**40]) for name in names}
        links = {
            (rng.choice(names), rng.choice(names)) for _ in range(rng.randrange(12))
        }
        if i % 2:
            links = {(c, p) for c, p in links if names.index(c) > names.index(p)}
        graphs[str(i)] = (sizes, links)
    return graphs


def make_catalog(spark, graphs):
    """Build a catalog with every edge duplicated, invalid edges added, and zero row counts as null."""
    parts = {"tables": [], "constraints": []}
    for database, (sizes, links) in graphs.items():
        common_fields = {"source_db": database, "side": "source"}
        parts["tables"] += [
            common_fields
            | {
                "table_name": name,
                "table_type": "BASE TABLE",
                "row_count": size or None,
            }
            for name, size in sizes.items()
        ]
        invalid_links = [
            (min(sizes), None),
            (min(sizes), "unlisted"),
            ("unlisted", min(sizes)),
        ]
        parts["constraints"] += [
            common_fields
            | {
                "constraint_kind": "foreign_key",
                "table_name": c,
                "foreign_table_name": p,
            }
            for c, p in [*links, *links, *invalid_links]
        ]
    return Catalog(lambda part: local_frame(spark, parts[part], SCHEMAS[part]))


@pytest.mark.parametrize("task_rows", [10_000, 6], ids=["in_tasks", "by_joins"])
@pytest.mark.parametrize(
    "analysis, expected",
    [
        (dependencies.load_order, expected_load_order),
        (dependencies.cycles, expected_cycles),
        (dependencies.dependents, expected_dependents),
        (dependencies.linked_groups, expected_linked_groups),
    ],
)
def test_analysis_matches_brute_force_on_random_graphs(
    spark, monkeypatch, analysis, expected, task_rows
):
    monkeypatch.setattr(large_graphs, "TABLES_PER_SHARE", task_rows // 2)
    session = spark.newSession()
    session.conf.set(settings.GRAPH_TASK_ROWS.key, task_rows)
    graphs = random_fleet()
    assert to_multiset(analysis(make_catalog(session, graphs))) == expected_for_fleet(
        graphs, expected
    )


def chain(length):
    """Build a path graph where each table references the previous one, with descending names."""
    names = [f"{i:06d}" for i in range(length, 0, -1)]
    return names, {
        "chain": (dict.fromkeys(names, 1), {(c, p) for p, c in pairwise(names)})
    }


@pytest.mark.parametrize("length, task_rows", [(25_000, 500_000), (300, 298)])
def test_dependents_on_long_chain_avoids_one_job_per_level(spark, length, task_rows):
    session, (names, graphs) = spark.newSession(), chain(length)
    session.conf.set(settings.GRAPH_TASK_ROWS.key, task_rows)
    with counted_jobs(spark) as jobs:
        actual = to_multiset(dependencies.dependents(make_catalog(session, graphs)))
    assert actual == to_multiset(
        ("chain", name, min(n, 1), n, n, n) for n, name in enumerate(names[::-1])
    )
    assert len(jobs) < 100


def test_load_order_of_chain_just_over_task_limit_finishes_in_single_task(spark):
    session, (names, graphs) = spark.newSession(), chain(300)
    session.conf.set(settings.GRAPH_TASK_ROWS.key, 596)
    with counted_jobs(spark) as jobs:
        actual = to_multiset(dependencies.load_order(make_catalog(session, graphs)))
    assert actual == to_multiset(
        ("chain", name, n + 1, False, n) for n, name in enumerate(names)
    )
    assert len(jobs) < 100


def test_join_based_cycle_detection_handles_skewed_hub(spark):
    session = spark.newSession()
    session.conf.set(settings.GRAPH_TASK_ROWS.key, 4)
    session.conf.set(settings.HOT_KEY_ROWS.key, 4)
    sizes = dict.fromkeys(map(str, range(30)), 1)
    links = {(name, "7") for name in sizes} | {("7", "3")}
    catalog = make_catalog(session, {"hub": (sizes, links)})
    expected = expected_for_fleet({"hub": (sizes, links)}, expected_cycles)
    assert to_multiset(dependencies.cycles(catalog)) == expected


@pytest.mark.parametrize("data", ["sample_folder", "empty_folder"])
def test_execution_order_and_dependents_match_brute_force_on_dataset(
    request, spark, data
):
    folder, graphs = request.getfixturevalue(data), {}
    tables_sql = (
        "SELECT source_db, table_name, coalesce(row_count, 0) FROM source_tables"
    )
    for database, table, size in to_multiset(
        run_sql(folder, WITH_LINKS_SQL + tables_sql)
    ):
        graphs.setdefault(database, ({}, set()))[0][table] = size
    for database, *link in to_multiset(run_sql(folder, WITH_LINKS_SQL + "FROM links")):
        graphs[database][1].add(tuple(link))
    assert to_multiset(execution_order(spark, folder)) == expected_for_fleet(
        graphs, expected_load_order
    )
    assert to_multiset(fk_dependents(spark, folder)) == expected_for_fleet(
        graphs, expected_dependents
    )


def test_parent_chain_resolution_matches_sequential_traversal(any_spark):
    rng = random.Random(0)
    parents = {n: n - 1 for n in range(1, 70)} | {
        0: None,
        100: 100,
        101: 102,
        102: 101,
        103: -1,
    }
    parents |= {
        n: rng.choice([5, 5, 69, 100, 102, 103, n - 1, n + 1]) for n in range(104, 300)
    }

    def traverse(node):
        visited = []
        while node in parents and node not in visited:
            if parents[node] is None:
                return "rooted", node, len(visited)
            visited.append(node)
            node = parents[node]
        return (
            ("cyclic", None, None)
            if node in visited
            else ("dangling", node, len(visited))
        )

    resolved_df = resolve_parent_chains(
        frame(any_spark, parents.items(), "id long, parent long"), "id", "parent"
    )
    assert to_multiset(resolved_df) == to_multiset(
        (node, *traverse(node)) for node in parents
    )


def test_interval_overlaps_match_pairwise_comparison(any_spark):
    rng = random.Random(0)
    intervals = []
    for key in rng.sample(range(-500, 500), 400):
        group, start = rng.choice([None, "a", "a", str(key % 9)]), rng.randrange(100)
        intervals.append((key, group, start, start + rng.choice([-1, 0, 1, 3, 60])))
    expected = []
    for key, group, start, end in intervals:
        overlapping_ids = {
            k for k, g, s, e in intervals if g == group and max(s, start) < min(e, end)
        } - {key}
        expected += (
            [(group, key, len(overlapping_ids), min(overlapping_ids))]
            if overlapping_ids
            else []
        )
    intervals_df = frame(any_spark, intervals, "id int, grp string, start int, end int")
    assert to_multiset(
        overlaps(intervals_df, ["grp"], key="id", start="start", end="end")
    ) == to_multiset(expected)
