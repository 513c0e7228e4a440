"""Tests that user columns are preserved when their names collide with internal helper columns."""

import pytest

import evenkeel
from evenkeel.functions.content import Content
from evenkeel.operators.delta import find_key_conflicts
from evenkeel.operators.foreign_keys import with_foreign_key_violation
from evenkeel.spec import ForeignKey, TableSpec
from tests.support import to_multiset, frame, make_source

INTERNAL_COLUMN_NAMES = """_present _partition _source _dest _stored _row _changed_key _form_0 _probe_0 _entry_0
    _probe_1 _entry_1 _probe_2 _batch_hash _key _rank _has_parent""".split()
SCHEMA = ", ".join(["code int", *(f"{name} string" for name in INTERNAL_COLUMN_NAMES)])
KEYED_SPEC = TableSpec(key=("code",))


def row(code, version="a"):
    return (code, *(f"{name} {version}" for name in INTERNAL_COLUMN_NAMES))


@pytest.mark.parametrize(
    "job, arguments, version",
    [
        (evenkeel.sync_table, (), "a"),
        (evenkeel.copy_table, ("delta",), "a"),
        (evenkeel.upsert_table, (), "b"),
    ],
    ids=["sync", "key_delta", "upsert"],
)
def test_load_preserves_colliding_columns(
    strained_spark, tmp_path, job, arguments, version
):
    target = evenkeel.ParquetStore(strained_spark, str(tmp_path))
    target.replace("t", frame(strained_spark, [row(1)], SCHEMA), KEYED_SPEC)
    rows = [row(1, version), row(2)]
    job(
        make_source(strained_spark, {"t": KEYED_SPEC}, t=(rows, SCHEMA)),
        target,
        "t",
        *arguments,
    )
    assert to_multiset(target.read("t")) == to_multiset(rows)


def test_sync_of_skewed_duplicates_preserves_colliding_columns(
    strained_spark, tmp_path
):
    target = evenkeel.ParquetStore(strained_spark, str(tmp_path))
    target.replace("t", frame(strained_spark, [row(1)], SCHEMA))
    evenkeel.sync_table(
        make_source(strained_spark, t=([row(2)] * 9, SCHEMA)), target, "t"
    )
    assert to_multiset(target.read("t")) == to_multiset([row(1), *[row(2)] * 9])


def test_partitioned_table_preserves_colliding_columns(spark, store):
    store.replace("t", frame(spark, [row(1), row(2)], SCHEMA), partition_by="code")
    assert to_multiset(store.read("t", ["2"])) == to_multiset([row(2)])


def test_rejects_reserved_digest_column_name(spark, store):
    store.replace("t", frame(spark, [(1,)], "_digest_0 int"))
    with pytest.raises(evenkeel.SchemaError, match="reserved"):
        evenkeel.sync_table(make_source(spark, t=([(2,)], "_digest_0 int")), store, "t")


def test_foreign_key_check_preserves_colliding_columns(spark):
    child_df = frame(spark, [row(1), row(2)], SCHEMA)
    parent_df = frame(spark, [row(1)], SCHEMA)
    checks = {"orphan": (ForeignKey("fk", ("code",), "parents", ("code",)), parent_df)}
    result_df = with_foreign_key_violation(child_df, checks, "problem")
    assert to_multiset(result_df) == to_multiset([(*row(1), None), (*row(2), "orphan")])


def test_key_conflicts_preserve_colliding_columns(spark):
    source_df, dest_df = (frame(spark, [row(1, version)], SCHEMA) for version in "ab")
    conflicts_df = find_key_conflicts(
        source_df, dest_df, ["code"], Content.of(dest_df.schema)
    )
    assert to_multiset(conflicts_df) == to_multiset(
        [(*row(1), sorted(INTERNAL_COLUMN_NAMES))]
    )
