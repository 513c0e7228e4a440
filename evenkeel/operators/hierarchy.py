"""Traverse hierarchies in self-referencing tables, such as accounts and their sponsors."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, least, lit, struct, when

from evenkeel.functions.columns import named, coalesce_zero
from evenkeel.operators.frames import union_all
from evenkeel.operators.skew import lookup
from evenkeel.workspace import materialize_with_metric

ROOTED = "rooted"
DANGLING = "dangling"
CYCLIC = "cyclic"


def resolve_parent_chains(df: DataFrame, key: str, parent_col: str) -> DataFrame:
    """Follow ``parent_col`` from every row to the end of its chain. ``key`` must be unique.

    Uses pointer jumping: each iteration doubles the distance covered, so a chain of n rows takes
    about log2(n) joins. Resolved rows are not rewritten. Depths within a chain are consecutive, so
    once an iteration resolves no rows, all remaining rows must lead to a cycle.

    Returns:
        ``node``; ``state``, which is ``rooted``, ``dangling`` or ``cyclic``; ``end``, the root or
        the missing parent; ``steps``, the distance to it. The last two are null for cyclic rows.
    """
    is_root = named(parent_col).isNull()
    current_df = df.select(
        named(key).alias("node"),
        when(is_root, ROOTED).alias("state"),
        coalesce(named(parent_col), named(key)).alias("end"),
        when(is_root, 0).otherwise(1).cast("bigint").alias("steps"),
    )
    is_unresolved = col("state").isNull()
    resolved_dfs: list[DataFrame] = []
    should_continue = True
    while should_continue:
        next_df = _jump_pointers(
            current_df.where(is_unresolved), union_all([*resolved_dfs, current_df])
        )
        resolved_dfs.append(current_df.where(~is_unresolved))
        current_df, should_continue = materialize_with_metric(
            next_df, "chains", least(count_if(is_unresolved), count_if(~is_unresolved))
        )
    return union_all([*resolved_dfs, current_df]).select(
        "node",
        coalesce("state", lit(CYCLIC)).alias("state"),
        *(when(~is_unresolved, col(name)).alias(name) for name in ("end", "steps")),
    )


def compute_load_order(df: DataFrame, key: str, parent_col: str) -> DataFrame:
    """Assign each row a topological level (``wave``) so that parents load before their children.

    Only ``rooted`` rows have a ``root_id`` and a ``wave``; the others have no valid load order.
    """
    is_rooted = col("state") == ROOTED
    return resolve_parent_chains(df, key, parent_col).select(
        col("node").alias(key),
        "state",
        when(is_rooted, col("end")).alias("root_id"),
        when(is_rooted, col("steps").cast("int")).alias("wave"),
    )


def find_cascading_orphans(
    df: DataFrame, key: str, parent_col: str, child_keys_df: DataFrame
) -> DataFrame:
    """Find the orphans and their descendants to delete before ``parent_col`` can be a foreign key.

    Args:
        child_keys_df: A single column from another table that references ``key``.

    Returns:
        The key; ``round_no``, 1 for an orphan and one more for each level below it;
        ``missing_id``, the missing ancestor; ``child_rows``, the number of rows in
        ``child_keys_df`` that reference the key.
    """
    dangling_df = resolve_parent_chains(df, key, parent_col).where(
        col("state") == DANGLING
    )
    child_counts_df = child_keys_df.toDF("node").groupBy("node").count()
    return dangling_df.join(child_counts_df, "node", "left").select(
        col("node").alias(key),
        col("steps").cast("int").alias("round_no"),
        col("end").alias("missing_id"),
        coalesce_zero("count").alias("child_rows"),
    )


def _jump_pointers(unresolved_df: DataFrame, nodes_df: DataFrame) -> DataFrame:
    ancestors_df = nodes_df.select(
        "node", struct("state", "end", "steps").alias("ancestor")
    )
    ancestor = col("ancestor")
    return lookup(unresolved_df, ancestors_df, {"node": col("end")}).select(
        "node",
        when(ancestor.isNull(), DANGLING).otherwise(ancestor["state"]).alias("state"),
        coalesce(ancestor["end"], col("end")).alias("end"),
        (col("steps") + coalesce_zero(ancestor["steps"])).alias("steps"),
    )
