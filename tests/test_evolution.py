"""Tests for in-place schema evolution and for reading a store through the Spark catalog."""

import uuid
from datetime import date, datetime
from decimal import Decimal

import pytest

import evenkeel
from evenkeel import CatalogStore, ParquetStore, SchemaError, TableSpec
from tests.support import to_multiset, list_data_files, frame, make_source

NARROW_SCHEMA = (
    "code string, n int, cost decimal(4,2), unit string, day date, wide long"
)
WIDE_SCHEMA = (
    "day timestamp_ntz, note string, code string, n long, cost decimal(9,4), wide int"
)
SPEC = TableSpec(("code",), defaults={"unit": "'kg'"})
OLD_ROW = ("a", 1, Decimal("1.25"), None, date(2025, 3, 9), 2**40)


@pytest.fixture
def shown(strained_spark, tmp_path):
    return CatalogStore(
        strained_spark, str(tmp_path / "it's [a] store"), f"db_{uuid.uuid4().hex}"
    )


def test_evolves_schema_and_inserts_new_keys_in_one_commit_without_rewrite(
    strained_spark, shown, tmp_path
):
    shown.replace("t", frame(strained_spark, [OLD_ROW], NARROW_SCHEMA), SPEC)
    original_files = list_data_files(tmp_path)
    dst_gap_ts = datetime(2025, 3, 9, 2, 30)
    rows = [
        (dst_gap_ts, "x", code, 2**40, Decimal("123.4567"), 1)
        for code in ("a", "b", "c", "c", None)
    ]
    source = make_source(strained_spark, t=(rows, WIDE_SCHEMA))
    changes = [evenkeel.evolve_and_load(source, shown, "t") for _ in range(2)]

    assert to_multiset(changes[0].select("column_name", "change")) == to_multiset(
        [("n", "widened"), ("cost", "widened"), ("day", "widened"), ("note", "added")]
    )
    assert (changes[1].count(), shown.version("t"), shown.count("t_quarantine")) == (
        0,
        2,
        3,
    )
    expected = [
        ("a", 1, Decimal("1.25"), None, datetime(2025, 3, 9), 2**40, None),
        ("b", 2**40, Decimal("123.4567"), "kg", dst_gap_ts, 1, "x"),
    ]
    assert (
        to_multiset(shown.read("t"))
        == to_multiset(strained_spark.table(shown.qualified("t")))
        == to_multiset(expected)
    )
    assert original_files.items() <= list_data_files(tmp_path).items()


@pytest.mark.parametrize(
    "column", ["cost decimal(4,3)", "n string", "wide double", "day timestamp"]
)
def test_lossy_type_change_fails_without_modifying_target(spark, store, column):
    store.replace("t", frame(spark, [OLD_ROW], NARROW_SCHEMA), SPEC)
    source = make_source(spark, t=([("b", None)], f"code string, {column}"))
    with pytest.raises(SchemaError, match="could lose"):
        evenkeel.evolve_and_load(source, store, "t")
    assert (store.version("t"), store.tables()) == (1, ["t"])


def test_new_sessions_read_only_committed_rows_through_catalog(spark, shown):
    def read_from_catalog():
        return to_multiset(spark.newSession().table(f"{shown.name}.t"))

    def failing_audit(_):
        assert read_from_catalog() == to_multiset(df)
        raise ValueError

    schema = "`a part` string, `a.list` array<struct<`x y`: int>>"
    df = frame(spark, [("a,{b}`*", [{"x y": 1}]), ("keep", None), (None, [])], schema)
    shown.create_if_absent("t", df.schema, partition_by="`a part`")
    assert read_from_catalog() == {}
    shown.append("t", df)
    with pytest.raises(ValueError):
        shown.append("t", df, audit=failing_audit)
    shown.replace_partitions("t", df.limit(0), ["null"])
    assert read_from_catalog() == to_multiset(df.dropna(subset="`a part`"))

    ParquetStore(spark, shown.location).replace("t", spark.range(2))
    CatalogStore(spark, shown.location, shown.name)
    assert read_from_catalog() == to_multiset(zip(range(2)))
    with pytest.raises(SchemaError):
        shown.replace("No such name", df)
