"""Tests for the copy, sync, repair, compare and report jobs on small namespaces."""

import json
from datetime import date
from decimal import Decimal

import pytest
from pyspark import TaskContext

import evenkeel
from evenkeel import (
    ConstraintError,
    RunOptions,
    RunStopped,
    SchemaError,
    SyncError,
    TableSpec,
)
from evenkeel.history.events import progress_history, run_throughput
from evenkeel.history.summaries import recent_attempts
from evenkeel.operators.reconcile import count_fingerprint_matches
from evenkeel.plans import recovery
from evenkeel.queries import catalogs, loads
from evenkeel.queries.dataset import load
from evenkeel.sources.text import FORMATS
from tests.support import to_multiset, index_by_key, list_data_files, frame, make_source

USERS_SCHEMA = "id long, name string"
ID_KEY_SPECS = {"users": TableSpec(("id",))}


def attempts(store, *columns):
    return to_multiset(
        evenkeel.ledger_attempts(store).select("status", "rows_migrated", *columns)
    )


def test_full_copy_continues_after_failure_and_preserves_existing_tables(spark, store):
    for table in ("bad", "target_only"):
        store.replace(table, spark.range(7))
    source = make_source(
        spark,
        dict.fromkeys(("bad", "null_key", "users"), TableSpec(("id",))),
        bad=([(1, "a"), (1, "a")], USERS_SCHEMA),
        null_key=([(None, "a")], USERS_SCHEMA),
        users=([(1, "a"), (2, "a")], USERS_SCHEMA),
    )
    run = evenkeel.full_copy(source, store)
    assert not run.ok
    assert store.counts() == {"bad": 7, "target_only": 7, "users": 2}
    assert attempts(store) == {("failed", 0): 2, ("completed", 2): 1}
    progress = run_throughput(evenkeel.ledger_events(store)).first()
    assert progress[:6] == (run.run_id, "failed", 3, 1, 2, 2)

    assert evenkeel.full_copy(source, store, keep_generated=False).ok
    assert to_multiset(store.read("bad")) == {("a",): 2}


def test_unreadable_table_fails_instead_of_counting_as_empty(spark, store, tmp_path):
    for name in ("a", "b"):
        frame(spark, [("x",)], "name string").write.parquet(str(tmp_path / "in" / name))
    # Write a synthetic, deliberately corrupt file.
    (tmp_path / "in" / "c").write_text("not parquet")
    source = evenkeel.ParquetSource.discover(spark, str(tmp_path / "in"))
    store.adopt("b", str(tmp_path / "in" / "c"), source.read("b").schema)
    report = evenkeel.incremental_sync(source, store).report()
    assert to_multiset(
        report.select("table_name", "status", "dest_rows")
    ) == to_multiset(
        [("a", "completed", 1), ("b", "failed", None), ("c", "failed", None)]
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        evenkeel.compare_stores(source, store, str(tmp_path / "report"))


def test_sync_appends_changed_rows_and_matches_preview(spark, store, tmp_path):
    initial_source = make_source(
        spark, ID_KEY_SPECS, users=([(1, "a"), (2, "b")], USERS_SCHEMA)
    )
    evenkeel.sync_table(initial_source, store, "users")
    source = make_source(
        spark, ID_KEY_SPECS, users=([(1, "A"), (7, "b"), (8, "A")], USERS_SCHEMA)
    )
    preview = evenkeel.preview_sync(
        source, store, str(tmp_path / "preview"), "users"
    ).first()
    assert (preview.rows_to_insert, preview.count_guess, store.count("users")) == (
        2,
        1,
        2,
    )
    assert [
        evenkeel.incremental_sync(source, store).rows_written for _ in range(2)
    ] == [2, 0]
    assert to_multiset(store.read("users")) == to_multiset(zip("abAA"))
    assert store.version("users") == 2


def test_sync_handles_empty_generated_only_and_mismatched_tables(spark, store):
    store.replace("wider", frame(spark, [], "other string"))
    store.replace(
        "strict", frame(spark, [], "name string, n int"), TableSpec(not_null=("n",))
    )
    source = make_source(
        spark,
        empty=([], USERS_SCHEMA),
        generated=([(1,)], "id long"),
        strict=([(1, "a")], USERS_SCHEMA),
        wider=([(1, "a")], USERS_SCHEMA),
    )
    results = evenkeel.incremental_sync(source, store).tables
    assert [(r.rows_written, type(r.error)) for r in results] == [
        *[(0, type(None))] * 2,
        *[(0, SchemaError)] * 2,
    ]
    assert store.counts() == {"empty": 0, "strict": 0, "wider": 0}


def test_sync_compares_in_target_types_and_enforces_constraints(spark, store):
    spec = TableSpec(("code",), defaults={"unit": "'kg'"}, enums={"code": ("a", "b")})
    store.replace(
        "t", frame(spark, [], "code string, cost decimal(4,1), unit string"), spec
    )

    def sync_rows(*rows):
        source = make_source(spark, t=(rows, "code string, cost double"))
        return evenkeel.sync_table(source, store, "t").rows_written

    assert [sync_rows(("a", 1.26)), sync_rows(("a", 1.31))] == [1, 0]
    for rows in ([("a", 2.0)], [("b", 1.0)] * 2, [("b", 1e9)], [("c", 1.0)]):
        with pytest.raises(ConstraintError):
            sync_rows(*rows)
    assert to_multiset(store.read("t").select("code", "unit")) == {("a", "kg"): 1}


def test_stopped_run_leaves_in_progress_attempt_and_commits_no_rows(spark, store):
    source = make_source(spark, users=([(1, "a"), (2, "a")], USERS_SCHEMA))
    stages = []

    def stop_after_staging(_, stage):
        stages.append(stage)
        if stages == ["started", "staged"]:
            raise RunStopped

    with pytest.raises(RunStopped):
        evenkeel.incremental_sync(
            source, store, options=RunOptions(on_progress=stop_after_staging)
        )
    assert store.tables() == []
    evenkeel.incremental_sync(
        source, store, options=RunOptions(on_progress=stop_after_staging)
    )
    assert stages[2:] == ["started", "staged", "completed"]
    assert attempts(store) == to_multiset([("in_progress", None), ("completed", 2)])


def test_restart_copies_only_incomplete_tables(spark, store, tmp_path):
    source = make_source(spark, **dict.fromkeys("abc", ([(1, "a")], USERS_SCHEMA)))
    plan_path = str(tmp_path / "plan")

    def stop_after_staging(table, stage):
        if (table, stage) == ("b", "staged"):
            raise RunStopped

    with pytest.raises(RunStopped):
        evenkeel.full_copy(source, store, options=RunOptions(1, stop_after_staging))
    catalog = evenkeel.Catalog.of_stores(source, store)
    events = evenkeel.ledger_events(store)
    pending_df = recovery.write_rerun_plan(catalog, events, plan_path).select(
        "table_name", "reason"
    )
    assert to_multiset(pending_df) == to_multiset(
        [("b", "interrupted"), ("c", "not_started")]
    )
    evenkeel.full_copy(
        source, store, recovery.read_planned_tables(spark, plan_path, source.name)
    )
    assert [store.version(table) for table in "abc"] == [1, 1, 1]


def test_task_retries_do_not_lose_or_duplicate_rows(spark, store):
    # Every task fails on its first attempt, after emitting its rows.
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    df = spark.range(3000).toDF("n").mapInArrow(fail_once, "n long")
    store.replace("t", spark.range(1000).toDF("n"))
    source = evenkeel.FrameSource(spark, {"t": df})
    assert evenkeel.sync_table(source, store, "t").rows_written == 2000
    assert to_multiset(store.read("t")) == to_multiset(zip(range(3000)))


def test_key_delta_preserves_generated_key_and_is_idempotent(spark, store):
    def copy_delta(*rows):
        source = make_source(
            spark, ID_KEY_SPECS, users=(rows, f"{USERS_SCHEMA}, created_at date")
        )
        return evenkeel.copy_table(
            source, store, "users", "delta", keep_generated=False
        )

    next_batch = [(1, "changed", None), (2, "b", None)]
    assert [
        copy_delta(*rows).rows_written
        for rows in ([(1, "a", None)], next_batch, next_batch)
    ] == [1, 1, 0]
    assert to_multiset(store.read("users")) == to_multiset([(1, "a"), (2, "b")])


def test_key_delta_enforces_constraints_only_on_new_rows(spark, store):
    spec = TableSpec(("id",), max_length={"name": 1})
    store.replace(
        "users", frame(spark, [(1, "a")], USERS_SCHEMA), spec, partition_by="name"
    )

    def copy_delta(*rows):
        source = make_source(
            spark, ID_KEY_SPECS, users=(rows, f"{USERS_SCHEMA}, updated_at date")
        )
        return evenkeel.copy_table(source, store, "users", "delta").rows_written

    existing_key_row = (1, "too long", None)
    assert [
        copy_delta(),
        copy_delta(existing_key_row),
        copy_delta(existing_key_row, (2, "b", None)),
    ] == [0, 0, 1]
    for rows in (
        [(3, "too long", None)],
        [(None, "a", None)],
        [(3, "a", None), (3, "b", None)],
    ):
        with pytest.raises(ConstraintError):
            copy_delta(*rows)
    assert store.count("users") == 2


def test_copy_tables_stops_at_first_table_without_key(spark, store):
    source = make_source(
        spark,
        ID_KEY_SPECS,
        **dict.fromkeys(("users", "log", "z"), ([(1, "a")], USERS_SCHEMA)),
    )
    run = evenkeel.copy_tables(source, store, ["users", "log", "z"], "delta")
    assert [table.status for table in run.tables] == ["completed", "failed", "skipped"]
    assert attempts(store, "migration_type", "error_message") == to_multiset(
        [
            ("completed", 1, "delta_only", None),
            ("failed", 0, "delta_only", "log declares no key"),
        ]
    )
    assert run_throughput(evenkeel.ledger_events(store)).first().status == "failed"
    with pytest.raises(SchemaError):
        run.raise_for_failure()


def test_full_copy_rejects_same_source_and_target(spark, store):
    with pytest.raises(SyncError, match="the same"):
        evenkeel.full_copy(evenkeel.ParquetStore(spark, store.location + "/"), store)


def test_upsert_reports_change_counts_and_is_idempotent(spark, store):
    store.replace(
        "users",
        frame(spark, [(1, "a"), (2, "b"), (3, "c")], USERS_SCHEMA),
        ID_KEY_SPECS["users"],
    )
    source = make_source(
        spark, users=([(1, "a"), (2, None), (4, "d"), (5, "e")], USERS_SCHEMA)
    )
    changes = [evenkeel.upsert_table(source, store, "users").details for _ in range(2)]
    assert changes == [{"inserted": 2, "updated": 1}, {"inserted": 0, "updated": 0}]
    assert json.dumps(changes[0]) in {
        metadata for *_, metadata in attempts(store, "metadata")
    }
    assert to_multiset(store.read("users").select("name")) == to_multiset(
        zip(["a", None, "c", "d", "e"])
    )
    with pytest.raises(ConstraintError):
        evenkeel.upsert_table(
            make_source(spark, users=([(9, "a"), (9, "b")], USERS_SCHEMA)),
            store,
            "users",
        )


def test_upsert_writes_only_changed_partitions(spark, store, tmp_path):
    target_rows = [(1, "a"), (2, "b"), (3, "c")]
    store.replace(
        "users",
        frame(spark, target_rows, USERS_SCHEMA),
        ID_KEY_SPECS["users"],
        partition_by="name",
    )

    def upsert_and_diff_files(*rows):
        before = set(store.read("users").inputFiles())
        evenkeel.upsert_table(
            make_source(spark, users=(rows, USERS_SCHEMA)), store, "users"
        )
        after = set(store.read("users").inputFiles())
        return len(before - after), len(after - before)

    assert (upsert_and_diff_files(*target_rows), store.version("users")) == ((0, 0), 1)
    assert [upsert_and_diff_files((4, "a")), upsert_and_diff_files((2, "d"))] == [
        (0, 1),
        (1, 1),
    ]
    assert to_multiset(store.read("users")) == to_multiset(
        [(1, "a"), (2, "d"), (3, "c"), (4, "a")]
    )


def test_sync_rounds_decimals_when_casting_to_integer(spark, store):
    store.replace("t", frame(spark, [(2,)], "n int"))
    values = [(Decimal(text),) for text in ("7.50", "2.90", "2.49", "-0.50")]
    evenkeel.sync_table(make_source(spark, t=(values, "n decimal(9,2)")), store, "t")
    assert to_multiset(store.read("t")) == to_multiset(zip([2, 8, 3, -1]))


def test_source_columns_do_not_collide_with_metadata_columns(spark, store):
    schema = "side string, outcome string, reason string"
    rows = [("a", "b", "c"), (None, "d", "e")]
    store.replace("t", frame(spark, [], schema), TableSpec(("side",)))
    source = make_source(spark, t=(rows, schema))
    outcomes = evenkeel.validated_load(source, store, "t")
    assert outcomes.columns[-1] == "_outcome" and to_multiset(
        outcomes.drop("_outcome")
    ) == to_multiset(rows)
    assert to_multiset(store.read("t")) == to_multiset(rows[:1])
    assert to_multiset(store.read("t_quarantine").select("reason", "_reason")) == {
        ("e", "null_key"): 1
    }
    dfs = source.read("t"), store.read("t")
    matches = count_fingerprint_matches(
        *dfs, ["side"], evenkeel.Content.of(dfs[0].schema)
    )
    assert to_multiset(matches.select("_side", "side", "dest_matches")) == to_multiset(
        [("source", "a", 1), ("source", None, 0), ("dest", "a", 1)]
    )


@pytest.mark.parametrize("files", [1, 64])
def test_concurrent_reader_sees_progress_of_running_copy(spark, store, tmp_path, files):
    df = spark.range(3000, numPartitions=files).selectExpr("1 AS n")
    df.write.parquet(str(tmp_path / "in" / "t"))
    observed = []

    def capture_progress(_, stage):
        if stage == "staged":
            reader_store = evenkeel.ParquetStore(spark, store.location)
            observed.append(reader_store.exists("t"))
            observed.append(
                progress_history(evenkeel.ledger_events(reader_store)).first()
            )

    source = evenkeel.ParquetSource.discover(spark, str(tmp_path / "in"))
    evenkeel.full_copy(
        source,
        store,
        options=RunOptions(on_progress=capture_progress, progress_rows=1000),
    )
    assert (observed[0], observed[1].status, store.count("t")) == (
        False,
        "in_progress",
        3000,
    )
    assert 0 < observed[1].progress_counts[0] <= observed[1].rows_processed < 3000


def test_sample_database_progress_is_monotonic_and_reaches_total(spark, sample_folder):
    tables = loads.copy_with_progress(spark, sample_folder).collect()
    assert [table.status for table in tables] == ["completed"] * 3
    for _, total, counts, rows_processed, percent, _, stored_count in tables:
        assert 0 < counts[0] < counts[-1] == total == rows_processed == stored_count
        assert counts == sorted(counts) and percent == 100


def test_shared_unused_and_empty_enums_are_compared_by_name(spark, tmp_path):
    specs = {"t": TableSpec(enum_names={"a": "mood", "b": "mood", "c": "blank"})}
    schema = "a string, b string, c string"
    source = make_source(
        spark, specs, t=([("sad", "mad", None)] * 2 + [("ok", "", None)], schema)
    )
    target = make_source(spark, specs, t=([("ok", "OK", None)], schema))
    target.declare_enum("spare", ["x"])
    assert to_multiset(
        evenkeel.compare_store_enums(source, target, str(tmp_path))
    ) == to_multiset(
        [
            ("mood", ["t.a", "t.b"], "labels_differ", ["", "mad", "sad"], ["OK"], 3),
            ("blank", ["t.c"], "identical", [], [], 0),
            ("spare", [], "only_in_dest", [], ["x"], 0),
        ]
    )


def test_upsert_preserves_partitioning_and_target_only_columns(spark, store):
    spec = TableSpec(("id",), defaults={"note": "'new'"})
    target_df = frame(spark, [(1, "a", "mine")], f"{USERS_SCHEMA}, note string")
    store.replace("users", target_df, spec, partition_by="id")
    evenkeel.upsert_table(
        make_source(spark, users=([(1, "b"), (2, "c")], USERS_SCHEMA)), store, "users"
    )
    assert to_multiset(store.read("users", ["1", "2"])) == to_multiset(
        [(1, "b", "mine"), (2, "c", "new")]
    )


def test_validated_load_is_idempotent(spark, store):
    spec = TableSpec(("id",), max_length={"name": 1}, defaults={"unit": "'kg'"})
    store.replace(
        "users", frame(spark, [(1, "a", None)], f"{USERS_SCHEMA}, unit string"), spec
    )
    rejected = [
        (None, "n", "null_key"),
        (4, "long", "long_name"),
        *[(3, "c", "duplicate_key")] * 2,
    ]
    source = make_source(
        spark, users=([(1, "x"), (2, "b"), *(r[:2] for r in rejected)], USERS_SCHEMA)
    )
    for _ in range(2):
        evenkeel.validated_load(source, store, "users")
        assert to_multiset(store.read("users")) == to_multiset(
            [(1, "a", None), (2, "b", "kg")]
        )
        assert to_multiset(store.read("users_quarantine")) == to_multiset(rejected)


def test_repair_rewrites_only_mismatched_partitions(spark, store, tmp_path):
    days = [date(2025, 1, n) for n in range(1, 6)]
    schema = "day date, name string"
    target_rows = [
        (days[0], "same"),
        (days[1], "a"),
        (days[1], "a"),
        (days[2], "purged"),
        (None, "old"),
    ]
    source_rows = [
        (days[0], "same"),
        (days[1], "b"),
        (days[1], "b"),
        (days[3], "new"),
        (None, "new"),
    ]
    store.replace("t", frame(spark, target_rows, schema), partition_by="day")
    unchanged_files = store.read("t", ["2025-01-01"]).inputFiles()
    source = make_source(spark, t=(source_rows, schema))
    reports = [
        evenkeel.repair_partitions(source, store, "t", str(tmp_path / n)) for n in "12"
    ]
    assert [report.where("rewritten").count() for report in reports] == [4, 0]
    assert to_multiset(store.read("t")) == to_multiset(source_rows)
    assert store.read("t", ["2025-01-01"]).inputFiles() == unchanged_files


def test_verify_copy_detects_content_mismatch_when_row_counts_match(
    spark, store, tmp_path
):
    source = make_source(spark, a=([(0.3,), (0.3,), (None,)], "x double"))
    evenkeel.full_copy(source, store)
    store.replace("a", frame(spark, [(0.3,), (0.1 + 0.2,), (None,)], "x double"))
    source = evenkeel.FrameSource(
        spark, {"a": source.read("a"), "uncopied": spark.range(4)}
    )
    assert to_multiset(
        evenkeel.verify_copy(source, store, str(tmp_path / "report"))
    ) == to_multiset(
        [("a", 3, 3, 3, 2, "Synced"), ("uncopied", 4, 0, None, 4, "Not Migrated")]
    )


@pytest.mark.parametrize("counts", [True, False])
def test_live_store_comparison_is_read_only(spark, store, tmp_path, counts):
    one_row = ([(1, "a")], USERS_SCHEMA)
    evenkeel.full_copy(
        make_source(
            spark, same=one_row, short=([], USERS_SCHEMA), retyped=one_row, old=one_row
        ),
        store,
    )
    specs = {
        "same": TableSpec(enums={"name": ("a",)}, indexes=("by_name", "same_pkey"))
    }
    source = make_source(
        spark,
        specs,
        same=one_row,
        short=one_row,
        new=one_row,
        retyped=([], "id int, x int"),
    )
    files_before = list_data_files(tmp_path / "target")

    tables = evenkeel.compare_stores(
        source, store, str(tmp_path / "tables"), count_rows=counts
    )
    assert {
        name: row["status"] for name, row in index_by_key(tables, "table_name").items()
    } == {
        "same": "identical",
        "short": "row_count_diff" if counts else "identical",
        "retyped": "schema_diff",
        "new": "only_in_source",
        "old": "only_in_dest",
    }
    evenkeel.Catalog.of_stores(source, store).write(str(tmp_path / "snapshot"))
    catalog = evenkeel.Catalog.read(spark, str(tmp_path / "snapshot"))
    comparison = evenkeel.compare_catalogs(
        catalog, str(tmp_path / "all"), compare_counts=counts
    )
    assert comparison.has_differences
    assert to_multiset(comparison.findings.select("subject")) == to_multiset(
        zip(["enum", "index", *["column"] * 3, *["table"] * (4 if counts else 2)])
    )
    assert list_data_files(tmp_path / "target") == files_before


def test_sample_database_snapshot_and_comparison(spark, sample_folder):
    snapshot = catalogs.catalog_snapshot(spark, sample_folder)
    columns = index_by_key(snapshot, "side", "table_name", "column_name")
    row_count = load(spark, sample_folder, "dst_stock").count()
    assert len(columns) == 64
    assert list(columns["dest", "stock", "depot_code"].values())[3:] == [
        2,
        "string",
        2,
        row_count,
    ]
    assert columns["source", "stock", "depot_code"]["key_position"] is None
    assert columns["source", "accounts", "balance"]["data_type"] == "decimal(30,2)"
    comparison = catalogs.compare_stores(spark, sample_folder)
    assert to_multiset(comparison.drop("source_rows", "dest_rows")) == to_multiset(
        [
            ("accounts", [], [], [], "row_count_diff"),
            ("activity", ["created_at", "id"], [], [], "schema_diff"),
            (
                "stock",
                ["updated_at"],
                ["currency"],
                ["counted_on", "on_hand"],
                "schema_diff",
            ),
        ]
    )


@pytest.mark.parametrize("text_format", FORMATS)
def test_exported_history_matches_ledger(
    strained_spark, awkward_folder, tmp_path, text_format
):
    ledger = load(strained_spark, awkward_folder, "sync_ledger")
    reports = evenkeel.export_reports(ledger, str(tmp_path), text_format)
    assert to_multiset(reports["history"]) == to_multiset(ledger)


def test_reports_summarize_store_ledger(spark, store, tmp_path):
    def export_summary(folder):
        reports = evenkeel.export_reports(
            evenkeel.ledger_attempts(store), str(tmp_path / folder)
        )
        return to_multiset(reports["summary"])

    assert export_summary("before") == to_multiset([(None, 0, 0, 0, 0, 0, 0)])
    row_counts = {"a": 7, "b": 1, "c": 2, "d": 398, "e": 3}
    source = evenkeel.FrameSource(
        spark, {name: spark.range(num_rows) for name, num_rows in row_counts.items()}
    )
    evenkeel.full_copy(source, store, options=RunOptions(parallelism=1))
    assert export_summary("after") == to_multiset([("target", 5, 5, 0, 411, 5, 1)])
    ledger = evenkeel.ledger_attempts(store)
    assert [
        row.table_name for row in sorted(recent_attempts(ledger, 3).collect())
    ] == list("edc")
    assert [
        row.rows_migrated for row in recent_attempts(ledger, table="d").collect()
    ] == [398]
