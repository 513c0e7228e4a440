"""Copy, sync and reconcile tables with Spark.

This module exports the public API for running jobs. The underlying operators are in
``evenkeel.operators``, ``evenkeel.catalog``, ``evenkeel.history`` and ``evenkeel.streaming``.
"""

from evenkeel.catalog.snapshot import Catalog
from evenkeel.errors import (
    ConstraintError,
    MissingTableError,
    RunStopped,
    SchemaError,
    SyncError,
)
from evenkeel.functions.content import Content
from evenkeel.history.ledger import ledger_attempts, ledger_events
from evenkeel.plans.compare import compare_catalogs, compare_store_enums, compare_stores
from evenkeel.plans.copy import copy_table, copy_tables, full_copy
from evenkeel.plans.dry_run import dry_run_key_delta, dry_run_sync
from evenkeel.plans.evolve import evolve_and_load
from evenkeel.plans.preview import assess_risk, preview_full_copy, preview_sync
from evenkeel.plans.release import copy_missing_parents, release_held_rows
from evenkeel.plans.repair import repair_partitions, upsert_table
from evenkeel.plans.report import export_reports
from evenkeel.plans.runner import RunOptions, RunResult
from evenkeel.plans.sync import incremental_sync, sync_table
from evenkeel.plans.validated_load import validated_load
from evenkeel.plans.verify import verify_copy, verify_target
from evenkeel.sources.catalog_store import CatalogStore
from evenkeel.sources.frames import FrameSource
from evenkeel.sources.parquet import ParquetSource
from evenkeel.sources.parquet_store import ParquetStore
from evenkeel.sources.spark_catalog import CatalogSource
from evenkeel.spec import ForeignKey, TableSpec

__all__ = [
    "Catalog",
    "CatalogSource",
    "CatalogStore",
    "ConstraintError",
    "Content",
    "ForeignKey",
    "FrameSource",
    "MissingTableError",
    "ParquetSource",
    "ParquetStore",
    "RunOptions",
    "RunResult",
    "RunStopped",
    "SchemaError",
    "SyncError",
    "TableSpec",
    "assess_risk",
    "compare_catalogs",
    "compare_store_enums",
    "compare_stores",
    "copy_missing_parents",
    "copy_table",
    "copy_tables",
    "dry_run_key_delta",
    "dry_run_sync",
    "evolve_and_load",
    "export_reports",
    "full_copy",
    "incremental_sync",
    "ledger_attempts",
    "ledger_events",
    "preview_full_copy",
    "preview_sync",
    "release_held_rows",
    "repair_partitions",
    "sync_table",
    "upsert_table",
    "validated_load",
    "verify_copy",
    "verify_target",
]
