"""Scratch space on storage shared by all executors.

Intermediate results are written under ``spark.checkpoint.dir``, so they survive executor loss.
They are read lazily and must outlive the call that created them, so configure a retention policy
on that directory.
"""

from __future__ import annotations

import itertools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from evenkeel.settings import is_local
from evenkeel.sources.files import HadoopFolder


class ScratchSpace:
    """Context manager that holds a job's intermediate tables and deletes them on exit."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._folder = HadoopFolder(spark, new_scratch_path(spark, label))
        self._numbers = itertools.count()

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.discard()

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` to a scratch table that is deleted when the context exits."""
        return save(rows, self._folder.resolve(str(next(self._numbers))))

    def store_counted(self, rows: DataFrame) -> tuple[DataFrame, int]:
        observation = Observation()
        materialized_df = self.store(
            rows.observe(observation, count("*").alias("rows"))
        )
        return materialized_df, observation.get["rows"]


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared scratch directory."""
    return (
        f"{_get_shared_folder(spark).rstrip('/')}/evenkeel/{label}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, truncating the lineage.

    Unlike a checkpoint, the table gives downstream steps column pruning and accurate size
    statistics.
    """
    return save(rows, new_scratch_path(rows.sparkSession, label))


def materialize_with_metric(
    rows: DataFrame, label: str, metric: Column
) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and also return ``metric``, observed during the write (0 if null)."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, metric.alias("value")), label
    )
    return materialized_df, observation.get["value"] or 0


@contextmanager
def materialized(
    rows: DataFrame, label: str, spark: SparkSession
) -> Iterator[DataFrame]:
    """Yield ``rows`` as a scratch table read through ``spark``, and delete it on exit."""
    path = new_scratch_path(spark, label)
    try:
        rows.write.parquet(path)
        yield spark.read.schema(rows.schema).parquet(path)
    finally:
        HadoopFolder(spark, path).discard()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` and unpersist on exit. Lost partitions can still be recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def save(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as Parquet to a path that must not exist yet, and read them back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _get_local_folder()


@cache
def _get_local_folder() -> str:
    return tempfile.mkdtemp(prefix="evenkeel-")
