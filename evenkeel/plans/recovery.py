"""Persist run state so that interrupted runs can be resumed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from evenkeel.catalog.snapshot import Catalog
from evenkeel.history.coverage import incomplete_tables
from evenkeel.history.events import current_attempts
from evenkeel.workspace import save


def write_ledger(events: DataFrame, path: str) -> DataFrame:
    """Write and return the ledger derived from ``events``, with one row per attempt."""
    return save(current_attempts(events), path)


def write_rerun_plan(catalog: Catalog, events: DataFrame, path: str) -> DataFrame:
    """Write and return the tables left incomplete by each database's latest full run."""
    return save(incomplete_tables(catalog, events), path)


def read_planned_tables(spark: SparkSession, path: str, source_db: str) -> list[str]:
    """Read one database's tables from a rerun plan, for ``full_copy`` or ``incremental_sync``."""
    plan = spark.read.parquet(path).where(col("source_db") == source_db)
    return sorted(name for (name,) in plan.select("table_name").collect())
