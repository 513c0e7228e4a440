"""Tests that verification rejects lossy copies and that dry runs predict actual job results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

import evenkeel
from evenkeel import TableSpec
from evenkeel.cli import main
from tests.support import to_multiset, index_by_key, list_data_files, frame, make_source

MIDNIGHT = datetime(2025, 3, 9)
NOON = datetime(2025, 3, 9, 12)

# Each case is (source value, source type, target value, target type, expected match).
COPY_CASES = {
    "overflowed": (2**40, "long", None, "int", False),
    "narrow_but_whole": (7, "long", 7, "int", True),
    "cut": (Decimal("1.2345"), "decimal(9,4)", Decimal("1.23"), "decimal(9,2)", False),
    "same_digits": (
        Decimal("1.23"),
        "decimal(9,4)",
        Decimal("1.23"),
        "decimal(9,2)",
        True,
    ),
    "gained_digits": (5, "int", Decimal("5.4"), "decimal(9,1)", False),
    "blurred": (2**60 + 1, "long", float(2**60), "double", False),
    "lost_time": (NOON, "timestamp_ntz", date(2025, 3, 9), "date", False),
    "midnight": (MIDNIGHT, "timestamp_ntz", date(2025, 3, 9), "date", True),
    "nulls": (None, "long", None, "int", True),
    "unrelated": ([1], "array<int>", 1, "int", False),
}


def test_verify_target_compares_values_losslessly(strained_spark, tmp_path):
    source, target = (
        make_source(
            strained_spark,
            **{
                n: ([(c[offset],)], f"x {c[offset + 1]}") for n, c in COPY_CASES.items()
            },
        )
        for offset in (0, 2)
    )
    report = evenkeel.verify_target(source, target, str(tmp_path / "report"))
    assert to_multiset(report.tables.select("table_name", "verified")) == to_multiset(
        (name, case[-1]) for name, case in COPY_CASES.items()
    )
    assert not report.ok
    assert evenkeel.verify_target(source, target, str(tmp_path / "one"), "nulls").ok


@pytest.mark.parametrize("identical", [[], ["--identical"]])
@pytest.mark.parametrize(
    "copied, status",
    [
        (["cost", "note"], 0),
        (["id", "cost"], 1),
        (["cast(cost AS decimal(9,2)) cost", "note"], 1),
    ],
    ids=["generated column dropped", "column lost", "value narrowed"],
)
def test_verify_command(spark, store, tmp_path, identical, copied, status):
    df = frame(
        spark, [(1, Decimal("1.2345"), "a")], "id long, cost decimal(9,4), note string"
    )
    df.write.parquet(str(tmp_path / "shop" / "t"))
    store.replace("t", df.selectExpr(*copied))
    args = [
        str(tmp_path / "shop"),
        f"store:{store.location}",
        "--output",
        str(tmp_path / "o"),
    ]
    assert main(["verify", *args, *identical], spark) == status


@pytest.mark.parametrize("by_key_alone", [False, True], ids=["sync", "delta"])
def test_dry_run_predicts_job_results_and_handles_unreadable_table(
    spark, store, tmp_path, by_key_alone
):
    schema = "code string, n long"
    keyed_spec = TableSpec(("code",))
    tables = {
        "grows": [("a", 1), ("b", 2), ("c", 3)],
        "edited": [("a", 9), ("b", 2)],
        "too_large": [("b", 2**40), (None, 1), (None, 1)],
        "repeats": [("b", 1), ("b", 2), ("c", 3)],
        "absent": [("a", 1)],
        "absent_and_bad": [("a", 1), ("a", 1)],
        "corrupt": [("a", 1)],
    }
    for table in list(tables)[:4]:
        target_schema = "code string, n int" if table == "too_large" else schema
        store.replace(table, frame(spark, [("a", 1)], target_schema), keyed_spec)
    # Synthetic test data: this file is intentionally corrupt.
    (tmp_path / "corrupt").write_text("not parquet")
    store.adopt("corrupt", str(tmp_path / "corrupt"), store.schema("grows"))
    source_tables = {table: (rows, schema) for table, rows in tables.items()}
    source = make_source(spark, dict.fromkeys(tables, keyed_spec), **source_tables)
    files = list_data_files(tmp_path)

    dry_run = evenkeel.dry_run_key_delta if by_key_alone else evenkeel.dry_run_sync
    report = dry_run(source, store, str(tmp_path / "report"))
    forecasts = index_by_key(report.tables, "table_name")
    assert list_data_files(tmp_path / "target") == files and not store.exists("absent")
    assert not report.ok and report.totals.first().risk_level == "high"
    assert [t for t in tables if forecasts[t]["error_message"]] == ["corrupt"]
    assert [t for t in tables if forecasts[t]["risk_level"] == "high"] == [
        "too_large",
        "corrupt",
    ]
    assert (forecasts["corrupt"]["forecast"], forecasts["corrupt"]["dest_rows"]) == (
        "unreadable",
        None,
    )
    if by_key_alone:
        violation_counts = [
            (forecasts[t]["duplicate_rows"], forecasts[t]["invalid_rows"])
            for t in list(tables)[2:4]
        ]
        assert violation_counts == [(0, 3), (2, 0)]
        results = [
            evenkeel.copy_tables(source, store, [t], "delta").tables[0] for t in tables
        ]
    else:
        results = evenkeel.incremental_sync(source, store).tables
    assert {r.table_name: r.rows_written for r in results if not r.error} == {
        t: row["rows_to_insert"]
        for t, row in forecasts.items()
        if row["forecast"] == "would_complete"
    }
