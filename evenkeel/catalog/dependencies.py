"""Foreign key graph analysis per source database: load order, cycles, dependents and components.

A fleet typically consists of many small graphs, which need only one shuffle by database. Graph
sizes are checked first, and any graph too large for a single task is sharded or reduced with joins.
Edges are ignored unless both endpoints are source base tables.
"""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from evenkeel.catalog import large_graphs, small_graphs
from evenkeel.catalog.snapshot import TABLE_KEY, Catalog
from evenkeel.functions.columns import coalesce_zero
from evenkeel.operators.frames import SOURCE
from evenkeel.operators.skew import with_exists_flag
from evenkeel.settings import GRAPH_TASK_ROWS


def load_order(catalog: Catalog) -> DataFrame:
    """Topologically sort each database's tables, parents first, breaking ties by name.

    Tables in the same ``wave`` can be loaded in parallel. Tables in or downstream of a cycle are
    ``blocked``: they have a null wave and sort last.
    """
    result_schema = "load_position int, blocked boolean, wave int"
    return _analyse_graphs(
        catalog, small_graphs.load_order, large_graphs.load_order, result_schema
    )


def cycles(catalog: Catalog) -> DataFrame:
    """Return the tables that are part of a cycle, grouped by strongly connected component."""
    result_schema = "cycle_group string, group_size int, self_reference boolean"
    return _analyse_graphs(
        catalog, small_graphs.cycles, large_graphs.cycles, result_schema
    )


def dependents(catalog: Catalog) -> DataFrame:
    """Count the other tables and rows that depend on each table, with the maximum depth."""
    result_schema = "direct_dependents long, all_dependents long, dependent_rows long, max_depth int"
    analyses = small_graphs.dependents, large_graphs.dependents
    return _analyse_graphs(
        catalog, *analyses, result_schema, large_graphs.TABLES_PER_SHARE
    )


def linked_groups(catalog: Catalog) -> DataFrame:
    """Group tables into weakly connected components, each of which can be copied independently."""
    result_schema = "group_name string, group_tables long, group_rows long"
    return _analyse_graphs(
        catalog, small_graphs.linked_groups, large_graphs.linked_groups, result_schema
    )


def _analyse_graphs(
    catalog: Catalog,
    local_analysis: small_graphs.Analysis,
    distributed_analysis: Callable[[large_graphs.Graph], DataFrame],
    result_schema: str,
    max_entries: float = math.inf,
) -> DataFrame:
    entries = _graph_entries(catalog)
    limit = min(GRAPH_TASK_ROWS.of(entries.sparkSession), max_entries)
    oversized_dbs = entries.groupBy("source_db").count().where(col("count") > limit)
    if oversized_dbs.isEmpty():
        return small_graphs.in_tasks(entries, local_analysis, result_schema)
    entries = with_exists_flag(entries, oversized_dbs, ["source_db"], "oversized")
    small_df = small_graphs.in_tasks(
        entries.where(~col("oversized")), local_analysis, result_schema
    )
    large_df = distributed_analysis(large_graphs.Graph.of(entries.where("oversized")))
    return small_df.unionByName(
        large_df.select(*(col(f.name).cast(f.dataType) for f in small_df.schema))
    )


def _graph_entries(catalog: Catalog) -> DataFrame:
    """Return one row per table (with ``row_count``) and one per edge (with ``parent``)."""
    tables = catalog.base_tables(SOURCE).select(
        *TABLE_KEY, coalesce_zero("row_count").alias("row_count")
    )
    parent = col("foreign_table_name")
    links = catalog.source_foreign_keys().where(parent.isNotNull())
    return tables.unionByName(
        links.select(*TABLE_KEY, parent.alias("parent")), allowMissingColumns=True
    )
