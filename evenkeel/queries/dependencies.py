"""Queries on the foreign key dependency graph of each source database in the catalog."""

from pyspark.sql import DataFrame, SparkSession

from evenkeel.catalog import dependencies
from evenkeel.catalog.snapshot import Catalog
from evenkeel.queries.catalogs import WITH_CATALOG_SQL

# Shared CTEs for the foreign key edges between source tables and their transitive closure.
WITH_LINKS_SQL = f"""{WITH_CATALOG_SQL},
links AS (
    SELECT DISTINCT source_db, table_name, foreign_table_name AS parent
    FROM catalog_constraints c SEMI JOIN source_tables USING (source_db, table_name)
    WHERE side = 'source' AND constraint_kind = 'foreign_key' AND EXISTS (
        FROM source_tables p WHERE p.source_db = c.source_db AND p.table_name = foreign_table_name
    )
),
ancestors AS (
    SELECT source_db, table_name, parent AS ancestor FROM links
    UNION SELECT a.source_db, a.table_name, parent
    FROM ancestors a JOIN links l ON l.source_db = a.source_db AND l.table_name = ancestor
)
"""


def execution_order(spark: SparkSession, folder: str) -> DataFrame:
    """Topologically sort each database's tables, parents first, into parallel load waves."""
    return dependencies.load_order(Catalog.read(spark, folder))


def fk_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """Find tables whose foreign keys form circular dependencies."""
    return dependencies.cycles(Catalog.read(spark, folder))


FK_CYCLES_SQL = f"""{WITH_LINKS_SQL}
SELECT a.source_db, a.table_name, min(a.ancestor) AS cycle_group, count(*)::INT AS group_size,
    (a.source_db, a.table_name) IN (SELECT (source_db, parent) FROM links WHERE parent = table_name)
        AS self_reference
FROM ancestors a JOIN ancestors b
    ON a.source_db = b.source_db AND a.table_name = b.ancestor AND a.ancestor = b.table_name
GROUP BY a.source_db, a.table_name
"""


def fk_dependents(spark: SparkSession, folder: str) -> DataFrame:
    """Count the tables and rows that depend on each table, directly or transitively."""
    return dependencies.dependents(Catalog.read(spark, folder))


def fk_table_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group each database's tables into connected components that can be copied independently."""
    return dependencies.linked_groups(Catalog.read(spark, folder))


FK_TABLE_GROUPS_SQL = f"""{WITH_LINKS_SQL},
labels AS (
    SELECT source_db, table_name, table_name AS origin FROM source_tables
    UNION SELECT source_db, parent, origin FROM labels
    JOIN (FROM links UNION SELECT source_db, parent, table_name FROM links)
        USING (source_db, table_name)
    WHERE origin < parent
)
SELECT source_db, table_name, group_name, count(*) OVER members AS group_tables,
    (sum(coalesce(row_count, 0)) OVER members)::BIGINT AS group_rows
FROM (SELECT source_db, table_name, min(origin) AS group_name FROM labels GROUP BY ALL)
JOIN source_tables USING (source_db, table_name)
WINDOW members AS (PARTITION BY source_db, group_name)
"""
