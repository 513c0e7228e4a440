"""Tests for streaming jobs across restarts. Each restart also replays the last micro-batch."""

import json
import os
import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

import evenkeel
from evenkeel import ForeignKey, MissingTableError, TableSpec, ledger_attempts, settings
from evenkeel.operators.frames import to_arrow_table
from evenkeel.queries import streams
from evenkeel.queries.dataset import load
from evenkeel.sources.parquet_store import StreamBatch, build_striped_partition_expr
from evenkeel.streaming import digest_index, monitors, replicas
from evenkeel.streaming.feeds import replay_table, read_folder_stream
from evenkeel.streaming.schedule import StreamRunner
from tests.support import to_multiset, list_data_files, frame, run_sql


class FileStreamFixture:
    """A file stream source with one file per micro-batch, plus its query's checkpoint."""

    def __init__(self, spark, folder, schema):
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._inbox = folder / "inbox"
        self._commits = folder / "checkpoint" / "commits"
        self._inbox.mkdir()
        self.stream = read_folder_stream(
            spark, str(self._inbox), self._schema, files_per_batch=1
        )
        self.schedule = StreamRunner(str(folder / "checkpoint"), partitions=2)

    def deliver(self, *rows):
        """Write a batch and delete the previous batch's commit to simulate a pre-commit crash."""
        batch_id = len(list(self._inbox.iterdir()))
        records = [dict(zip(self._schema.names, row)) for row in rows]
        path = self._inbox / f"{batch_id}.parquet"
        pq.write_table(to_arrow_table(records, self._schema), path)
        # Spark orders files by modification time, so files written together need distinct mtimes.
        os.utime(path, (path.stat().st_mtime + batch_id,) * 2)
        for name in (f"{batch_id - 1}", f".{batch_id - 1}.crc"):
            (self._commits / name).unlink(missing_ok=True)


def test_content_sync_records_each_batch_once(spark, store, tmp_path):
    source = FileStreamFixture(spark, tmp_path, "id long, name string")
    store.replace("t", frame(spark, [("old",)], "name string"))
    for batch in ([(1, "a"), (2, "a"), (3, "old")], [(4, "a"), (5, None)]):
        source.deliver(*batch)
        replicas.sync_by_content(
            source.stream, store, "t", TableSpec(), source.schedule
        )
    assert to_multiset(store.read("t")) == to_multiset(zip(["old", "a", "a", None]))
    assert to_multiset(ledger_attempts(store).select("rows_migrated")) == to_multiset(
        [(2,), (1,)]
    )


def test_key_sync_creates_target_and_inserts_out_of_order_keys(spark, store, tmp_path):
    source = FileStreamFixture(spark, tmp_path, "id long, name string")
    for batch in ([(9, "a"), (9, "a")], [(9, "changed"), (1, "late"), (1, "late")]):
        source.deliver(*batch)
        replicas.sync_by_key(
            source.stream, store, "t", TableSpec(("id",)), source.schedule
        )
    assert to_multiset(store.read("t")) == to_multiset([(9, "a"), (1, "late")])


def test_key_sync_quarantines_and_counts_conflicting_rows(spark, tmp_path):
    conflicting_rows = [(1, "a"), (1, "b"), (1, "c")]
    results = []
    for name, rows in (
        ("forwards", conflicting_rows),
        ("backwards", conflicting_rows[::-1]),
    ):
        (tmp_path / name).mkdir()
        store = evenkeel.ParquetStore(spark, str(tmp_path / name / "target"))
        source = FileStreamFixture(spark, tmp_path / name, "id long, reason string")
        source.deliver(*rows, (2, "z"), (2, "z"))
        replicas.sync_by_key(
            source.stream, store, "t", TableSpec(("id",)), source.schedule
        )
        results.append(to_multiset(store.read("t")))
        quarantined_rows = to_multiset(store.read("t_quarantine").drop("_reason"))
        assert results[-1] + quarantined_rows == to_multiset(
            [*conflicting_rows, (2, "z")]
        )
        assert (
            json.loads(ledger_attempts(store).first().metadata)["conflicting_rows"] == 2
        )
    assert results[0] == results[1]


def test_content_sync_hashes_each_target_row_once(spark, store, tmp_path, monkeypatch):
    source = FileStreamFixture(spark, tmp_path, "n long")
    hashed_counts = []
    with_digest = digest_index.with_digest

    def spy_with_digest(df, content):
        hashed_counts.append(df.count())
        return with_digest(df, content)

    def run_sync():
        args = source.stream, store, "t", TableSpec(), source.schedule
        replicas.sync_by_content(*args, time_column="n")

    monkeypatch.setattr(digest_index, "with_digest", spy_with_digest)
    store.replace("t", spark.range(-500, 0).toDF("n"))
    for batch_id in range(10):
        source.deliver(*zip(range(20 * batch_id - 30, 20 * batch_id + 20)))
    run_sync()
    assert hashed_counts == [500] + [20] * 10
    assert to_multiset(store.read("t")) == to_multiset(zip(range(-500, 200)))

    store.rewrite("t", store.read("t").where("n <> 7"))
    source.deliver((7,), (8,))
    run_sync()
    assert to_multiset(store.read("t")) == to_multiset(zip(range(-500, 200)))


def test_upsert_with_deferred_merge_writes_only_incoming_rows(spark, store, tmp_path):
    source = FileStreamFixture(spark, tmp_path, "id long, version int")
    options = {
        "key": ["id"],
        "order": ["version"],
        "partition_by": build_striped_partition_expr("id"),
    }
    for batch_id in range(10):
        source.deliver(
            *((n, batch_id) for n in range(20 * batch_id, 20 * batch_id + 30))
        )
    upsert_table = replicas.upsert_latest_records(
        source.stream, store, "t", source.schedule, **options, merge_at_end=False
    )
    rows_written = sum(
        pq.read_metadata(path).num_rows for path in list_data_files(tmp_path / "target")
    )
    expected = to_multiset((n, min(n // 20, 9)) for n in range(210))
    assert (rows_written, to_multiset(upsert_table.read())) == (300, expected)

    upsert_table.merge()
    merged_version = store.version("t")
    upsert_table.add(
        frame(spark, [(25, 0), (45, 2)], "id long, version int"), StreamBatch("late", 0)
    )
    upsert_table.merge()
    assert (to_multiset(store.read("t")), store.version("t")) == (
        expected,
        merged_version,
    )


def test_batch_replay_after_rewrite_is_noop(spark, store):
    store.create_if_absent("t", spark.range(0).schema)
    store.append("t", spark.range(3), batch=StreamBatch("query", 0))
    store.rewrite("t", store.read("t"))
    assert store.append("t", spark.range(3), batch=StreamBatch("query", 0)) == 0


def test_held_rows_are_released_exactly_once_after_interruption(
    spark, store, tmp_path, monkeypatch
):
    source = FileStreamFixture(spark, tmp_path, "parent long, route string")
    original_rewrite = store.rewrite
    foreign_keys = {"no_parent": ForeignKey("fk", ("parent",), "parents", ("id",))}
    rows = [(0, "north"), (1, "east"), (1, "east"), (2, "south"), (3, "west")]
    source.deliver(*rows)
    store.replace("parents", spark.range(1))
    replicas.quarantine_orphans(
        source.stream, store, "t", foreign_keys, source.schedule
    )

    def fail_rewrite_after_load(table, df):
        if store.count("t") > 1:
            raise evenkeel.RunStopped
        return original_rewrite(table, df)

    store.replace("parents", spark.range(2))
    with monkeypatch.context() as patch, pytest.raises(evenkeel.RunStopped):
        patch.setattr(store, "rewrite", fail_rewrite_after_load)
        evenkeel.release_held_rows(store, "t", foreign_keys)
    store.replace("parents", spark.range(3))
    assert evenkeel.release_held_rows(store, "t", foreign_keys).rows_written == 1
    assert to_multiset(store.read("t")) == to_multiset(rows[:4])
    assert to_multiset(store.read("t_held")) == {(3, "west", "no_parent"): 1}
    versions = store.version("t"), store.version("t_held")
    assert evenkeel.release_held_rows(store, "t", foreign_keys).rows_written == 0
    assert (store.version("t"), store.version("t_held")) == versions


def test_upsert_ignores_stale_versions(spark, store, tmp_path):
    source = FileStreamFixture(spark, tmp_path, "id long, version int")
    partition_files = []
    options = {
        "key": ["id"],
        "order": ["version"],
        "partition_by": build_striped_partition_expr("id", width=10),
    }
    for batch in (
        [(1, 5), (2, None), (10, 1)],
        [(1, 4), (None, 1)],
        [(2, 0), (2, 0), (None, 1)],
    ):
        source.deliver(*batch)
        replicas.upsert_latest_records(
            source.stream, store, "t", source.schedule, **options
        )
        partition_files.append(store.read("t", ["1"]).inputFiles())
    assert to_multiset(store.read("t")) == to_multiset([(1, 5), (2, 0), (10, 1)])
    assert to_multiset(store.read("t_quarantine")) == {(None, 1): 2}
    # Neither the last batch nor the replayed previous batch has a key in this partition.
    assert partition_files[1] == partition_files[2]


def test_row_is_routed_once_when_parent_arrives_mid_batch(
    spark, store, tmp_path, monkeypatch
):
    source = FileStreamFixture(spark, tmp_path, "parent long")
    original_append = store.append
    foreign_keys = {"no_parent": ForeignKey("fk", ("parent",), "parents", ("id",))}
    source.deliver((0,), (1,), (None,))
    with pytest.raises(MissingTableError):
        replicas.quarantine_orphans(
            source.stream, store, "t", foreign_keys, source.schedule
        )
    store.replace("parents", spark.range(1))

    def fail_target_append(table, df, **options):
        if table == "t":
            raise OSError("lost")
        return original_append(table, df, **options)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(store, "append", fail_target_append)
        replicas.quarantine_orphans(
            source.stream, store, "t", foreign_keys, source.schedule
        )
    store.append("parents", spark.range(1, 2))
    replicas.quarantine_orphans(
        source.stream, store, "t", foreign_keys, source.schedule
    )
    assert to_multiset(store.read("t")) == to_multiset([(0,), (None,)])
    assert to_multiset(store.read("t_held")) == to_multiset([(1, "no_parent")])


@pytest.mark.parametrize(
    "track, statement",
    [
        (monitors.track_runs, streams.STREAM_PROGRESS_SQL),
        (monitors.track_hours, streams.STREAM_HOURLY_OUTCOMES_SQL),
        (monitors.track_stalls, streams.STREAM_STALLED_ATTEMPTS_SQL),
        (monitors.track_ledger, streams.STREAM_LEDGER_UPSERT_SQL),
    ],
    ids=["runs", "hours", "stalls", "ledger"],
)
def test_monitors_are_unaffected_by_arrival_order_and_restarts(
    spark, store, tmp_path, awkward_folder, track, statement
):
    events_df = load(spark, awkward_folder, "run_events")
    source = FileStreamFixture(spark, tmp_path, events_df.schema)
    rows = events_df.collect()
    random.Random(0).shuffle(rows)
    if track is monitors.track_ledger:
        monitors.write_ledger(load(spark, awkward_folder, "sync_ledger"), store, "t")
    for batch in (rows[:150], rows[100:]):
        source.deliver(*batch)
        track(source.stream, store, "t", source.schedule)
    expected = run_sql(awkward_folder, statement)
    assert to_multiset(store.read("t").select(expected.column_names)) == to_multiset(
        expected
    )


def test_stall_alert_fires_on_event_time_and_clears_on_late_finish(
    spark, store, tmp_path
):
    schema = """event_id long, event_kind string, attempt_id long, event_time timestamp_ntz,
        run_id long, table_name string"""
    source = FileStreamFixture(spark, tmp_path, schema)
    alerts = []
    events = [("table_start", 1, 0), ("run_start", None, 601), ("table_finish", 1, 600)]
    for event_id, (kind, attempt_id, offset_seconds) in enumerate(
        [*events, ("table_start", 2, 0)]
    ):
        source.deliver(
            (
                event_id,
                kind,
                attempt_id,
                datetime(2025, 1, 1) + timedelta(seconds=offset_seconds),
            )
        )
        monitors.track_stalls(source.stream, store, "alerts", source.schedule)
        alerts.append(
            list(to_multiset(store.read("alerts").select("attempt_id", "state")))
        )
    assert alerts == [[], [(1, "unfinished")], [], [(2, "unfinished")]]

    # An attempt exactly at its deadline is not overdue, and existing alerts are not rewritten.
    version_before = store.version("alerts")
    source.deliver((9, "table_start", 3, datetime(2025, 1, 1, 0, 0, 1)))
    monitors.track_stalls(source.stream, store, "alerts", source.schedule)
    assert store.version("alerts") == version_before
    assert list(tmp_path.glob("checkpoint/state/0/0/*.changelog"))


def test_replay_table_respects_batch_byte_limit(spark, tmp_path):
    spark.range(12_000, numPartitions=12).write.parquet(str(tmp_path / "t"))
    session, row_counts = spark.newSession(), []
    max_file_bytes = max(path.stat().st_size for path in list_data_files(tmp_path))
    session.conf.set(settings.BATCH_BYTES.key, 2 * max_file_bytes)
    stream, runner = replay_table(session, str(tmp_path / "t"))
    runner.run(stream, lambda batch_df, _: row_counts.append(batch_df.count()))
    assert row_counts == [2000] * 6


@pytest.mark.parametrize("files", [1, 6])
def test_replay_table_emits_all_rows_across_multiple_batches(spark, tmp_path, files):
    spark.range(90, numPartitions=files).write.parquet(str(tmp_path / "t"))
    batches = []
    stream, runner = replay_table(spark, str(tmp_path / "t"))
    runner.run(stream, lambda batch_df, _: batches.append(batch_df.collect()))
    assert len(batches) == 3
    assert (runner.partitions, spark.conf.get("spark.sql.shuffle.partitions")) == (
        4,
        "8",
    )
    assert to_multiset(row for batch in batches for row in batch) == to_multiset(
        zip(range(90))
    )


@pytest.mark.parametrize("data", ["sample_folder", "awkward_folder", "empty_folder"])
def test_stream_sync_delivers_at_least_once_with_bounded_duplicates(
    request, spark, data
):
    folder = request.getfixturevalue(data)
    inserted_counts = {
        row[:3]: row[3] for row in to_multiset(streams.stream_sync(spark, folder))
    }
    upper_bounds = {
        row[:3]: row[3]
        for row in to_multiset(run_sql(folder, streams.STREAM_SYNC_BOUNDS_SQL))
    }
    assert inserted_counts.keys() == upper_bounds.keys()
    assert all(
        key[1] <= count <= upper_bounds[key] for key, count in inserted_counts.items()
    )
