"""Helpers for building small inputs and comparing results."""

import io
import math
import uuid
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.types import StructType

from evenkeel.operators.frames import local_frame
from evenkeel.sources.frames import FrameSource


def frame(spark, rows, schema):
    """Create a DataFrame from tuples whose values follow the column order of a DDL schema."""
    column_names = StructType.fromDDL(schema).names
    return local_frame(
        spark, [dict(zip(column_names, row, strict=True)) for row in rows], schema
    )


def make_source(spark, specs=None, **tables):
    """Create a ``FrameSource`` from tables passed as ``name=(rows, schema)``."""
    dataframes = {name: frame(spark, *table) for name, table in tables.items()}
    return FrameSource(spark, dataframes, specs=specs)


def to_multiset(rows):
    """Convert a DataFrame, Arrow table or tuples to a multiset of rows, treating NaNs as equal."""
    if hasattr(rows, "toArrow"):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return Counter(map(_to_comparable, rows))


def index_by_key(df, *key):
    """Collect DataFrame rows as dictionaries indexed by ``key``, which must be unique."""
    records = df.toArrow().to_pylist()
    records_by_key = {
        r[key[0]] if len(key) == 1 else tuple(r[k] for k in key): r for r in records
    }
    assert len(records_by_key) == len(records)
    return records_by_key


def run_sql(data_dir, statement):
    """Run a SQL statement in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(statement).to_arrow_table()


def get_plan_text(df, mode="simple"):
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


@contextmanager
def counted_jobs(spark):
    """Yield a list that is populated on exit with the IDs of the Spark jobs run in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    job_ids += sc.statusTracker().getJobIdsForGroup(job_group)


def list_data_files(directory):
    """Map each Parquet file under ``directory``, recursively, to its modification time."""
    return {
        path: path.stat().st_mtime_ns for path in Path(directory).rglob("*.parquet")
    }


def _to_comparable(value):
    if isinstance(value, float):
        # Round because different engines sum floats in different orders.
        return "NaN" if math.isnan(value) else float(f"{value:.10g}")
    if isinstance(value, dict):
        return _to_comparable(sorted(value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(map(_to_comparable, value))
    return value
