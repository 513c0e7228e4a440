"""Tests for loading into a target that retains generated columns, as it does after a full copy."""

from datetime import date
from functools import partial

import pytest

import evenkeel
from evenkeel import ConstraintError, TableSpec
from evenkeel.operators.generate import numbered
from tests.support import to_multiset, frame, make_source

USERS_SCHEMA = "id int, token string, name string, created_at date"
DAY = date(2025, 1, 1)


@pytest.mark.parametrize("defaults", [{}, {"id": "nextval('users_id_seq'::regclass)"}])
def test_sync_after_full_copy_preserves_primary_key_integrity(spark, store, defaults):
    spec = TableSpec(
        ("id",), ("created_at",), defaults={"token": "uuid_generate_v4()", **defaults}
    )
    initial_rows = [(7, "t7", "x", DAY)]
    updated_rows = [
        *initial_rows,
        (1, "t1", "y", DAY),
        (8, "t8", "y", DAY),
        (9, "t9", "z", DAY),
    ]
    sources = [
        make_source(spark, {"users": spec}, users=(rows, USERS_SCHEMA))
        for rows in (initial_rows, updated_rows)
    ]
    assert evenkeel.full_copy(sources[0], store).ok
    assert [
        evenkeel.sync_table(sources[1], store, "users").rows_written for _ in "12"
    ] == [3, 0]

    rows = sorted(store.read("users").collect())
    assert (rows[0], [row.id for row in rows]) == (initial_rows[0], [7, 8, 9, 10])
    assert sorted(row.name for row in rows) == list("xyyz")
    assert len({row.token for row in rows} - {None}) == 4
    assert all(row.created_at > DAY for row in rows[1:])


def test_sync_writes_nothing_on_serial_overflow(spark, store):
    store.replace(
        "t", frame(spark, [(2**31 - 2, "a")], "id int, name string"), TableSpec(("id",))
    )
    with pytest.raises(ConstraintError, match="not_null of id in 1 rows"):
        evenkeel.sync_table(
            make_source(spark, t=(zip("bc"), "name string")), store, "t"
        )
    assert store.count("t") == 1


def test_sync_fails_when_not_null_column_defaults_to_null(spark, store):
    spec = TableSpec(not_null=("unit",), defaults={"unit": "NULL::text"})
    store.replace("t", frame(spark, [], "name string, unit string"), spec)
    with pytest.raises(ConstraintError, match="not_null of unit"):
        evenkeel.sync_table(make_source(spark, t=([("a",)], "name string")), store, "t")


@pytest.mark.parametrize(
    "job",
    [
        partial(evenkeel.copy_table, mode="delta"),
        evenkeel.upsert_table,
        evenkeel.validated_load,
    ],
    ids=["delta", "upsert", "validated"],
)
def test_keyed_loads_populate_generated_columns_missing_from_source(spark, store, job):
    spec = TableSpec(("id",), ("created_at",))
    store.replace("users", frame(spark, [(1, "t1", "x", DAY)], USERS_SCHEMA), spec)
    rows = [(1, "t1", "edited"), (2, "t2", "y")]
    job(
        make_source(
            spark, {"users": spec}, users=(rows, USERS_SCHEMA.rpartition(",")[0])
        ),
        store,
        "users",
    )
    assert [row.created_at > DAY for row in sorted(store.read("users").collect())] == [
        False,
        True,
    ]


def test_row_numbers_are_contiguous_across_partitions(spark):
    df = (
        spark.range(0, 1000, numPartitions=7)
        .where("id % 3 = 0 AND id > 200")
        .toDF("start")
    )
    assert to_multiset(numbered(df, "count").select("count")) == to_multiset(
        zip(range(1, df.count() + 1))
    )
