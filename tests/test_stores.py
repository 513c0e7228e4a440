"""Tests for Parquet stores and sources, the Spark catalog source, text I/O and scratch space."""

import random
import shutil
import tempfile
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from evenkeel.errors import MissingTableError, RunStopped, SyncError
from evenkeel.operators.frames import project
from evenkeel.sources.parquet import ParquetSource
from evenkeel.sources.parquet_store import ParquetStore, StreamBatch
from evenkeel.sources.spark_catalog import CatalogSource
from evenkeel.sources.text import FORMATS, read_text, write_text
from evenkeel.spec import ForeignKey, TableSpec
from evenkeel.threads import run_in_parallel
from evenkeel.workspace import ScratchSpace, new_scratch_path
from tests.support import to_multiset, list_data_files, frame


def make_failing_audit(error):
    def audit(_):
        raise error

    return audit


def test_tables_and_specs_persist_after_reopening_store(spark, store):
    spec = TableSpec(
        ("id",),
        enums={"s": ("a",)},
        foreign_keys=(ForeignKey("fk", ("id",), "p", ("id",)),),
    )
    names = ["..", "T", "_t", "a/b c", "bücher[1]*", "t"]
    for row_count, name in enumerate(names):
        assert store.replace(name, spark.range(row_count), spec) == row_count
    reopened = ParquetStore(spark, store.location)
    assert reopened.counts() == {
        name: row_count for row_count, name in enumerate(names)
    }
    assert reopened.spec("t") == spec


def test_append_fills_defaults_and_rejects_out_of_range_values(spark, store):
    spec = TableSpec(defaults={"stage": "'draft'::stage_kind", "no": "nextval('s')"})
    assert store.create_if_absent(
        "t", StructType.fromDDL("stage string, no long, id int"), spec
    )
    assert store.append("t", spark.range(1)) == 1
    assert not store.create_if_absent("t", StructType.fromDDL("other int"))
    with pytest.raises(Exception, match="a value of id is no int"):
        store.append("t", spark.range(2**31 - 2, 2**31 + 1))
    assert to_multiset(store.read("t")) == to_multiset([("draft", None, 0)])


def test_empty_rejected_and_failed_writes_leave_table_unchanged(spark, store, tmp_path):
    store.replace("t", spark.range(3))
    files = list_data_files(tmp_path)
    assert store.append("t", spark.range(3).where("id > 5")) == 0
    with pytest.raises(ValueError):
        store.replace("t", spark.range(9), audit=make_failing_audit(ValueError()))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        store.append("t", spark.range(1).selectExpr("1 div id AS id"))
    assert (store.version("t"), list_data_files(tmp_path)) == (1, files)


def test_uncommitted_files_and_old_versions_are_ignored_but_retained(spark, store):
    store.replace("t", spark.range(3))
    snapshot_df = store.read("t")
    with pytest.raises(RunStopped):
        store.append("t", spark.range(9), audit=make_failing_audit(RunStopped()))
    store.replace("t", snapshot_df.where("id > 0"))
    assert (snapshot_df.count(), store.count("t"), len(store.unused_folders("t"))) == (
        3,
        2,
        2,
    )


def test_adopted_files_are_read_in_place_and_never_modified(spark, store, tmp_path):
    path = tmp_path / "existing"
    spark.range(3).withColumn("dropped", lit(1)).write.partitionBy("id").parquet(
        str(path)
    )
    files = list_data_files(path)
    store.adopt("t", str(path), spark.range(0).schema)
    store.append("t", spark.range(3, 5))
    assert to_multiset(store.appended_since("t", 1)) == to_multiset([(3,), (4,)])
    store.compact("t", beyond_loads=0)
    assert (to_multiset(store.read("t")), list_data_files(path)) == (
        to_multiset(zip(range(5))),
        files,
    )
    with pytest.raises(SyncError):
        store.adopt("t", str(path), spark.range(0).schema)


def test_replace_partitions_overwrites_or_clears_only_listed_partitions(spark, store):
    df = frame(
        spark,
        [("a/{b}=%", 1), ("keep", 2), (None, 3), ("gone", 4)],
        "part string, n int",
    )
    store.replace("t", df, partition_by="part")
    unchanged_files = store.read("t", ["keep"]).inputFiles()
    updates_df = frame(
        spark, [("a/{b}=%", 10), (None, 30), ("new", 50)], "part string, n int"
    )
    store.replace_partitions(
        "t", updates_df, store.partitions_of("t", updates_df) | {"gone"}
    )
    assert to_multiset(store.read("t")) == to_multiset(updates_df) + to_multiset(
        [("keep", 2)]
    )
    assert store.read("t", ["keep"]).inputFiles() == unchanged_files


def test_append_fails_on_concurrent_modification(spark, store):
    store.replace("t", spark.range(1))
    with pytest.raises(SyncError, match="another job"):
        store.append(
            "t", spark.range(1, 3), audit=lambda _: store.append("t", spark.range(1, 3))
        )
    assert to_multiset(store.read("t")) == to_multiset(zip(range(3)))
    assert store.read("t", version=1).count() == 1


def test_compaction_skips_large_loads(spark, store):
    store.replace("t", spark.range(1_000_000))
    large_load_files = set(store.read("t").inputFiles())
    for _ in range(3):
        store.append("t", spark.range(5))
    store.compact("t", beyond_loads=3)
    assert store.appended_since("t", 1).count() == 15
    store.compact("t", beyond_loads=2)
    assert len(set(store.read("t").inputFiles()) ^ large_load_files) == 1
    assert store.count("t") == 1_000_015
    with pytest.raises(SyncError, match="rewritten"):
        store.appended_since("t", 2)


def test_stream_batch_append_is_idempotent(spark, store):
    store.create_if_absent("t", spark.range(0).schema)
    batches = [("q", 0), ("q", 0), ("q", 1), ("other", 0), ("q", 1)]
    row_counts = [
        store.append("t", spark.range(2), batch=StreamBatch(*batch))
        for batch in batches
    ]
    assert (row_counts, store.count("t")) == ([2, 0, 2, 2, 0], 6)


def test_concurrent_appends_all_commit_and_compact_into_one_file(spark, store):
    schema = spark.range(0).schema
    store.create_if_absent("t", schema)

    def append_record(record_id):
        ParquetStore(spark, store.location).append_records(
            "t", [{"id": record_id}], schema
        )

    run_in_parallel(spark, append_record, range(20))
    store.compact("t", beyond_loads=0)
    assert to_multiset(store.read("t")) == to_multiset(zip(range(20)))
    assert len(store.read("t").inputFiles()) == 1


def test_missing_tables_are_distinguished_from_corrupt_tables(spark, store, tmp_path):
    spark.range(2).write.parquet(str(tmp_path / "in" / "ok [1].parquet"))
    # Synthetic test data: this file is intentionally corrupt.
    (tmp_path / "in" / "corrupt.parquet").write_text("not parquet")
    (tmp_path / "in" / "_SUCCESS").touch()
    source = ParquetSource.discover(spark, str(tmp_path / "in"))
    assert (source.tables(), source.count("ok [1]")) == (["corrupt", "ok [1]"], 2)
    with pytest.raises(Exception, match="corrupt.parquet"):
        source.count("corrupt")
    for namespace in (source, store):
        with pytest.raises(MissingTableError):
            namespace.read("absent")
    with pytest.raises(FileNotFoundError):
        ParquetSource.discover(spark, str(tmp_path / "absent"))


def test_empty_projection_and_missing_table_keys_return_no_rows(spark, store):
    store.replace("t", frame(spark, [(1, 1), (1, 2)], "id long, n int"))
    key_schema = StructType.fromDDL("id long")
    assert project(store.read("t"), []).count() == 0
    assert (
        to_multiset(store.keys("t", key_schema)),
        to_multiset(store.keys("absent", key_schema)),
    ) == ({(1,): 1}, {})


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with ScratchSpace(spark, "test") as scratch:
        df, row_count = scratch.store_counted(spark.range(3))
        assert df.count() == row_count == 3
    with pytest.raises(Exception, match="FILE_NOT_EXIST"):
        df.collect()


def test_copied_store_reads_from_new_location(spark, store, tmp_path):
    store.replace("t", spark.range(3))
    copied_store = ParquetStore(
        spark, str(shutil.copytree(tmp_path / "target", tmp_path / "copy"))
    )
    assert all("/copy/" in path for path in copied_store.read("t").inputFiles())


def test_catalog_source_lists_tables_but_not_views(spark, tmp_path):
    spark.sql(f"CREATE DATABASE shop LOCATION '{tmp_path}'")
    spark.range(3).write.saveAsTable("shop.orders")
    spark.sql("CREATE VIEW shop.latest AS SELECT * FROM shop.orders")
    assert CatalogSource(spark, "shop").counts() == {"orders": 3}


@pytest.mark.parametrize("text_format", FORMATS)
def test_text_formats_round_trip_all_types(strained_spark, tmp_path, text_format):
    schema = """`a.b` double, f float, d decimal(38,9), day date, local timestamp_ntz, at timestamp,
        span interval day to second, raw binary, flag boolean, list array<double>,
        lookup map<string,timestamp>, pair struct<x:binary,y:timestamp_ntz>"""
    naive_ts = datetime(2025, 3, 9, 2, 30, 0, 120)
    utc_ts = datetime(2025, 11, 2, 6, 30, 0, 1, UTC)
    times = (date(1, 1, 1), naive_ts, utc_ts, timedelta(days=-1, microseconds=5))
    nested = (
        [None, float("nan")],
        [("a", utc_ts), ("b", None)],
        {"x": b"\x00", "y": naive_ts},
    )
    rows = [
        (0.1 + 0.2, 0.1, Decimal("0.000000001"), *times, b"\x00\xff", True, *nested),
        (
            float("-inf"),
            float("nan"),
            Decimal(-(10**28)),
            *times,
            b"",
            False,
            [],
            [],
            {},
        ),
        (None,) * 12,
    ]
    original_df = frame(strained_spark, rows, schema)
    path = str(tmp_path / "out")
    write_text(original_df, path, text_format)
    restored_df = read_text(strained_spark, path, original_df.schema, text_format)
    assert to_multiset(restored_df) == to_multiset(original_df)
    assert restored_df.where(col("`a.b`") == 0.1 + 0.2).count() == 1


@pytest.mark.parametrize("columns", [1, 2])
def test_csv_round_trips_arbitrary_strings(spark, tmp_path, columns):
    rng = random.Random(0)
    tokens = [*'",\\\n\r \t#\x00\ufeffé', '""', "\r\n", "NULL"]
    texts = [
        None,
        None,
        *("".join(rng.choices(tokens, k=rng.randrange(4))) for _ in range(2000)),
    ]
    rows = [(text, *rng.choices(texts, k=columns - 1)) for text in texts]
    original_df = frame(spark, rows, ", ".join(f"c{n} string" for n in range(columns)))
    write_text(original_df, str(tmp_path / "out"), "csv")
    assert to_multiset(
        read_text(spark, str(tmp_path / "out"), original_df.schema, "csv")
    ) == to_multiset(rows)


# Synthetic test data: these CSV files are intentionally malformed.
@pytest.mark.parametrize(
    "text",
    [
        "n,tags\nx,[]\n",
        "n,tags\n1,[1\n",
        "n,tags\n1\n",
        "n,tags\n1,[],2\n",
        "n,other\n1,[]\n",
    ],
)
def test_csv_read_fails_on_schema_mismatch(spark, tmp_path, text):
    (tmp_path / "part.csv").write_text(text)
    df = read_text(
        spark, str(tmp_path), StructType.fromDDL("n int, tags array<int>"), "csv"
    )
    with pytest.raises(Exception, match="is no int|MALFORMED|FAILED_READ_FILE"):
        df.collect()


def test_scratch_path_requires_shared_directory_on_cluster():
    def make_session(master, config):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=config, sparkContext=context)

    assert new_scratch_path(make_session("local[2]", {}), "x").startswith(
        tempfile.gettempdir()
    )
    shared_path = new_scratch_path(
        make_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}), "x"
    )
    assert shared_path.startswith("hdfs:///shared/evenkeel/x-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_session("yarn", {}), "x")
