"""Distributed versions of the ``dependencies`` analyses, using iterative joins for any graph size.

Each iteration is materialized to the workspace. Level-by-level iteration stops as soon as every
database's remaining graph fits in a single task.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bool_or,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from evenkeel.catalog import small_graphs
from evenkeel.catalog.snapshot import TABLE_KEY
from evenkeel.functions.columns import coalesce_zero
from evenkeel.operators.frames import union_all
from evenkeel.operators.skew import with_exists_flag, lookup
from evenkeel.operators.timeline import Timeline, running_sum
from evenkeel.settings import GRAPH_TASK_ROWS, get_shuffle_partitions
from evenkeel.workspace import materialize, materialize_with_metric

# Counting dependents is quadratic in a deep graph, so limit the number of tables per shard.
TABLES_PER_SHARE = 4096


@dataclass(frozen=True)
class Graph:
    """Vertices (``tables``, with ``row_count``) and distinct edges (``links``) to a ``parent``."""

    tables: DataFrame
    links: DataFrame

    @classmethod
    def of(cls, entries: DataFrame) -> Graph:
        is_table = col("parent").isNull()
        tables = materialize(
            entries.where(is_table).select(*TABLE_KEY, "row_count"), "tables"
        )
        raw_links = entries.where(~is_table).select(*TABLE_KEY, "parent")
        links = raw_links.distinct()
        for endpoint in ("table_name", "parent"):
            flagged = with_exists_flag(
                links,
                tables,
                _table_lookup_keys(endpoint),
                "known",
                sample_from=raw_links,
            )
            links = flagged.where("known").drop("known")
        return cls(tables, materialize(links, "links"))


def load_order(graph: Graph) -> DataFrame:
    """Compute the lexicographic topological order using a sort key instead of a sequential scan.

    A table's sort key (``turn``) is the key of its last parent, with names smaller than its own
    removed and its own name appended. It therefore sorts ahead of exactly those tables it would
    precede in a name-ordered ready queue. Keys are propagated wave by wave and sorted once.
    """
    parent_counts = graph.links.groupBy(*TABLE_KEY).count()
    pending = graph.tables.join(parent_counts, TABLE_KEY, "left").select(
        *TABLE_KEY,
        coalesce_zero("count").alias("waits_for"),
        array().cast("array<string>").alias("last_parent"),
    )
    name = col("table_name")
    is_ready = col("waits_for") == 0
    sort_key = array_append(F.filter("last_parent", lambda x: x > name), name)
    waves = [graph.tables.limit(0).withColumns({"wave": lit(0), "rank": lit(0)})]
    for wave in count():
        pending, ready_count = materialize_with_metric(
            pending, "waves", count_if(is_ready)
        )
        if not ready_count:
            waves.append(pending.select(*TABLE_KEY, array(name).alias("turn")))
            break
        if _fits_in_single_task(pending, 1 + col("waits_for")):
            links = graph.links.join(pending, TABLE_KEY, "left_semi")
            links = with_exists_flag(
                links, pending, _table_lookup_keys("parent"), "open"
            ).where("open")
            remaining_waves = small_graphs.in_tasks(
                pending.unionByName(links, allowMissingColumns=True),
                small_graphs.remaining_turns,
                "wave int, turn array<string>, rank int",
                value="last_parent",
            )
            waves.append(remaining_waves.withColumn("wave", col("wave") + wave))
            break
        scheduled = pending.where(is_ready).select(*TABLE_KEY, sort_key.alias("turn"))
        waves.append(scheduled.withColumn("wave", lit(wave)))
        resolved_deps = (
            lookup(graph.links, scheduled, _table_lookup_keys("parent"))
            .where(col("turn").isNotNull())
            .groupBy(*TABLE_KEY)
            .agg(F.count("*").alias("placed"), F.max("turn").alias("turn"))
        )
        waiting = pending.where(~is_ready).join(resolved_deps, TABLE_KEY, "left")
        pending = waiting.select(
            *TABLE_KEY,
            (col("waits_for") - coalesce_zero("placed")).alias("waits_for"),
            greatest("last_parent", "turn").alias("last_parent"),
        )
    schedule = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), waves)
    schedule = materialize(
        schedule.withColumn("blocked", col("wave").isNull()), "turns"
    )
    timeline = Timeline.of(schedule, ["source_db"], ["blocked", "turn", "rank"])
    return timeline.through(load_position=running_sum(lit(1))).rows


def cycles(graph: Graph) -> DataFrame:
    """Find cycles as strongly connected components, using bidirectional min-label propagation.

    A table whose minimum ancestor is also its minimum descendant belongs to that table's component.
    Tables in one component share both labels, so edges between tables with different labels are
    dropped before the next iteration.
    """
    is_self_loop = col("table_name") == col("parent")
    labels = col("labels")
    parent_labels = col("parents_labels")
    is_resolved = labels["up"] == labels["down"]
    members = [
        graph.links.where(is_self_loop).select(
            *TABLE_KEY, *_component_columns(col("table_name"), True)
        )
    ]
    links = graph.links.where(~is_self_loop)
    remaining = True
    while remaining:
        min_labels = _min_labels_both_directions(links)
        members.append(
            min_labels.where(is_resolved).select(
                *TABLE_KEY, *_component_columns(labels["up"], False)
            )
        )
        labelled_links = lookup(
            lookup(links, min_labels, TABLE_KEY),
            min_labels.withColumnRenamed("labels", "parents_labels"),
            _table_lookup_keys("parent"),
            sample_from=links,
        )
        unresolved_links = labelled_links.where(
            (labels == parent_labels) & ~is_resolved
        ).select(*links.columns)
        links, remaining = materialize_with_metric(
            unresolved_links, "cycles", F.count("*")
        )
    components = (
        union_all(members)
        .groupBy(*TABLE_KEY)
        .agg(
            F.min("label").alias("cycle_group"),
            bool_or("is_loop").alias("self_reference"),
        )
    )
    with_sizes = _with_group_totals(
        components, "cycle_group", F.count("*").alias("group_size")
    )
    return with_sizes.where((col("group_size") > 1) | col("self_reference"))


def dependents(graph: Graph) -> DataFrame:
    """Count dependents by hash-partitioning the tables into shards (the ``share`` column).

    Each task counts one shard's tables toward all of their ancestors, so it needs the edges
    upstream of that shard. The lowest levels are traversed with joins until the remaining edges are
    few enough to replicate to every shard. The transitive closure is never materialized, and a hub
    table produces only one row per shard.
    """
    shard_counts = graph.tables.groupBy("source_db").agg(
        ceil(F.count("*") / TABLES_PER_SHARE).alias("shares")
    )
    shard = pmod(xxhash64("table_name"), "shares").alias("share")
    sharded_tables = lookup(graph.tables, shard_counts, ["source_db"]).select(
        *TABLE_KEY, shard, "row_count"
    )
    visited = sharded_tables.drop("row_count")
    upper_links = graph.links
    visited_count = None
    while not _fits_in_single_task(upper_links, lit(1)):
        referenced_tables = upper_links.select(
            "source_db", col("parent").alias("table_name")
        ).distinct()
        upper_links = materialize(
            upper_links.join(referenced_tables, TABLE_KEY, "left_semi"), "upper"
        )
        parents = visited.join(graph.links, TABLE_KEY).select(
            "source_db", "parent", "share"
        )
        previous_count = visited_count
        visited, visited_count = materialize_with_metric(
            visited.union(parents).distinct(), "above", F.count("*")
        )
        if visited_count == previous_count:
            upper_links = upper_links.limit(0)

    all_shards = explode(sequence(lit(0), col("shares") - 1)).alias("share")
    replicated_links = lookup(upper_links, shard_counts, ["source_db"]).select(
        *TABLE_KEY, "parent", all_shards
    )
    links = replicated_links.unionByName(visited.join(graph.links, TABLE_KEY))
    endpoints = explode(array("table_name", "parent")).alias("table_name")
    tables = (
        sharded_tables.unionByName(
            links.select("source_db", endpoints, "share"), allowMissingColumns=True
        )
        .groupBy(*TABLE_KEY, "share")
        .agg(F.max("row_count").alias("row_count"))
    )
    entries = tables.unionByName(links, allowMissingColumns=True)
    entries = entries.repartition(
        get_shuffle_partitions(entries.sparkSession), "source_db", "share"
    )
    sum_cols = ("direct_dependents", "all_dependents", "dependent_rows")
    result_schema = ", ".join(f"{name} bigint" for name in (*sum_cols, "max_depth"))
    return (
        small_graphs.in_tasks(entries, small_graphs.dependents, result_schema, "share")
        .groupBy(*TABLE_KEY)
        .agg(
            *(F.sum(name).alias(name) for name in sum_cols),
            F.max("max_depth").alias("max_depth"),
        )
    )


def linked_groups(graph: Graph) -> DataFrame:
    labels = _min_reachable_labels(graph.links.unionByName(_reverse_edges(graph.links)))
    labelled_tables = graph.tables.join(labels, TABLE_KEY, "left")
    return _with_group_totals(
        labelled_tables.withColumn("group_name", coalesce("label", "table_name")),
        "group_name",
        F.count("*").alias("group_tables"),
        F.sum("row_count").alias("group_rows"),
    )


def _fits_in_single_task(rows: DataFrame, entries_per_row: Column) -> bool:
    sizes = rows.groupBy("source_db").agg(F.sum(entries_per_row).alias("entries"))
    return sizes.where(col("entries") > GRAPH_TASK_ROWS.of(rows.sparkSession)).isEmpty()


def _component_columns(label: Column, is_self_loop: bool) -> list[Column]:
    return [label.alias("label"), lit(is_self_loop).alias("is_loop")]


def _min_labels_both_directions(links: DataFrame) -> DataFrame:
    """Return a ``labels`` struct per table: its minimum ancestor (``up``) and descendant (``down``).

    The reversed graph is keyed as a separate database so both directions run in the same iterations.
    """
    bidirectional_links = union_all(
        directed_links.withColumn(
            "source_db", struct("source_db", lit(is_up).alias("is_up"))
        )
        for directed_links, is_up in ((links, True), (_reverse_edges(links), False))
    )
    is_up = col("source_db.is_up")
    labels = struct(
        max_by("label", is_up).alias("up"), min_by("label", is_up).alias("down")
    )
    return (
        _min_reachable_labels(bidirectional_links)
        .groupBy(col("source_db.source_db").alias("database"), "table_name")
        .agg(labels.alias("labels"))
        .withColumnRenamed("database", "source_db")
    )


def _min_reachable_labels(links: DataFrame) -> DataFrame:
    """Set each linked table's ``label`` to the minimum name reachable from it, including its own.

    In each iteration, a table takes the minimum of its own label, its parents' labels and, to
    converge faster, the label of the table its current label names (pointer jumping).
    """
    tables = links.select(
        "source_db", explode(array("table_name", "parent")).alias("label")
    )
    labels = tables.distinct().select(
        "source_db", col("label").alias("table_name"), "label"
    )
    current_label = when(col("parent") == col("table_name"), col("label"))
    changed = True
    while changed:
        shortcut_links = labels.select(
            *TABLE_KEY, explode(array("table_name", "label")).alias("parent")
        )
        updated_labels = (
            lookup(
                links.unionByName(shortcut_links),
                labels.drop("previous"),
                _table_lookup_keys("parent"),
            )
            .groupBy(*TABLE_KEY)
            .agg(F.min("label").alias("label"), F.min(current_label).alias("previous"))
        )
        labels, changed = materialize_with_metric(
            updated_labels, "labels", count_if(col("label") != col("previous"))
        )
    return labels.drop("previous")


def _with_group_totals(rows: DataFrame, label: str, *agg_exprs: Column) -> DataFrame:
    rows = materialize(rows, "groups")
    group_keys = ["source_db", label]
    return lookup(rows, rows.groupBy(*group_keys).agg(*agg_exprs), group_keys)


def _table_lookup_keys(column: str) -> dict[str, Column]:
    """Return the join keys for the table named by ``column`` within the same database."""
    return {"source_db": col("source_db"), "table_name": col(column)}


def _reverse_edges(links: DataFrame) -> DataFrame:
    return links.select("source_db", "parent", "table_name").toDF(*TABLE_KEY, "parent")
