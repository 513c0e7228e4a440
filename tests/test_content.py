"""Tests for row equality by fingerprint, digest and column-wise comparison."""

import re
from datetime import UTC, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, parse_json, struct

from evenkeel.functions.columns import any_of, floor_div
from evenkeel.functions.content import Content
from evenkeel.functions.generated import is_generated
from evenkeel.operators.delta import (
    missing_by_content,
    find_missing_by_key,
    prune_to_batch,
)
from evenkeel.operators.digests import DIGEST_COLUMNS, with_digest
from evenkeel.queries.dataset import load_table_pair
from evenkeel.settings import JSON_SAMPLE_BYTES
from tests.support import to_multiset, frame, get_plan_text

NAN = float("nan")
LONG_DECIMALS = [Decimal("12345678901234567890.01"), Decimal("12345678901234567890.02")]

# Maps each schema to groups of rows. Two rows are equal if and only if they are in the same group.
EQUIVALENCE_GROUPS = {
    "a string, b string": [
        [("a", None)],
        [(None, "a")],
        [(None, None), (None, None)],
        [("", None)],
        [("\x1b0", None)],
        [("ab", "c")],
        [("a", "bc")],
        [("a\x1b,b", "c")],
        [("a", "b\x1b,c")],
        [("A", "bc")],
        [("a ", "bc")],
    ],
    "x double": [
        [(0.3,), (0.1 + 0.2,)],
        [(1.0,)],
        [(1.00000001,)],
        [(0.0,), (-0.0,), (-1e-12,)],
        [(NAN,), (NAN,)],
        [(None,)],
        [(1e31,)],
        [(2e31,)],
        [(float("inf"),)],
    ],
    "x decimal(30,2)": [[(value,)] for value in LONG_DECIMALS],
    "x timestamp_ntz": [
        [(datetime(2025, 3, 9, h, 30, 0, n),)] for h in (2, 3) for n in (1, 2)
    ],
    "x binary": [[(None,)], [(b"",)], [(b"\x00",)]],
    "doc string": [
        [('{"b":1,"a":{"z":1,"y":2}}',), ('{"a": {"y": 2, "z": 1}, "b": 1}',)],
        [("[1,2]",)],
        [("[2,1]",)],
        [('{"a":',), ('{"a":',)],
        [('{"a": ',)],
        [("null",)],
        [(None,)],
    ],
    "x array<string>": [
        [(v,)] for v in (None, [], [""], [None], ["", ""], ["a", None], [None, "a"])
    ],
    "x array<array<double>>": [
        [(v,)] for v in ([[0.3]], [[0.1 + 0.2]], [[], [0.3]], [[0.3], []])
    ],
    "x map<string,int>": [
        [([("a", 1), ("b", None)],), ([("b", None), ("a", 1)],)],
        [([("a", 1)],)],
        [([],)],
        [(None,)],
    ],
    "`x.y` struct<a:int,b:int>": [[(v,)] for v in (None, {}, {"a": 1}, {"b": 1})],
}


@pytest.mark.parametrize("schema", EQUIVALENCE_GROUPS)
def test_row_equality_matches_equivalence_groups(strained_spark, schema):
    rows = [
        (group, *row)
        for group, members in enumerate(EQUIVALENCE_GROUPS[schema])
        for row in members
    ]
    rows = frame(strained_spark, rows, f"grp int, {schema}")
    content = Content.of(rows.schema, rows.columns[1:], ["doc"])
    rows = with_digest(rows, content)
    row_struct = struct("*", content.fingerprint.alias("print"))
    left, right = col("l"), col("r")
    comparisons_df = (
        rows.select(row_struct.alias("l"))
        .join(rows.select(row_struct.alias("r")))
        .select(
            *(left[name] == right[name] for name in ("grp", "print", *DIGEST_COLUMNS)),
            ~any_of(content.differences(left, right).values()),
        )
    )
    assert set(to_multiset(comparisons_df)) == {(True,) * 5, (False,) * 5}


def test_fingerprint_ignores_column_order_and_time_zone(spark, strained_spark):
    utc_ts = datetime(2025, 11, 2, 6, 30, tzinfo=UTC)
    naive_ts = datetime(2025, 3, 9, 2, 30)
    original_df = frame(spark, [(utc_ts, naive_ts)], "a timestamp, b timestamp_ntz")
    reordered_df = frame(
        strained_spark, [(naive_ts, utc_ts)], "b timestamp_ntz, a timestamp"
    )
    fingerprints = {
        df.select(Content.of(df.schema).fingerprint).first()[0]
        for df in (original_df, reordered_df)
    }
    assert len(fingerprints) == 1
    assert re.fullmatch("[0-9a-f]{64}", fingerprints.pop())


def test_variants_are_compared_by_value(spark):
    json_df = frame(
        spark, [('{"a":1,"b":2}',), ('{"b":2,"a":1.0}',), ("[1]",)], "text string"
    )
    variant_df = json_df.select(parse_json("text").alias("value"))
    assert sorted(
        to_multiset(
            variant_df.select(Content.of(variant_df.schema).fingerprint)
        ).values()
    ) == [1, 2]


def test_broadcast_lookup_of_frequent_json_preserves_digests(spark, sample_folder):
    sampling_session = spark.newSession()
    sampling_session.conf.set(JSON_SAMPLE_BYTES.key, 50_000)

    def compute_digests(session):
        _, df, content = load_table_pair(session, sample_folder, "activity")
        return with_digest(df, content)

    assert "BroadcastHashJoin" in get_plan_text(compute_digests(sampling_session))
    assert "Join" not in get_plan_text(compute_digests(spark))
    assert to_multiset(compute_digests(sampling_session)) == to_multiset(
        compute_digests(spark)
    )


def test_missing_by_content_uses_anti_join_semantics_for_duplicates(any_spark):
    source_df = frame(
        any_spark, [("new",)] * 9 + [("known",)] * 9 + [(None,)], "x string"
    )
    dest_df = frame(
        any_spark, [("known",), ("only here",), (None,), (None,)], "x string"
    )
    assert to_multiset(
        missing_by_content(source_df, dest_df, Content.of(dest_df.schema))
    ) == {("new",): 9}


def test_key_comparison_is_null_safe_and_uses_destination_types(any_spark):
    rows = [(1, "a")] * 9 + [(1, None), (None, "a"), (2, "a")]
    source_df = frame(any_spark, rows, "n long, s string")
    dest_df = frame(any_spark, [(1, "a"), (1, None)], "n int, s string")
    assert to_multiset(
        find_missing_by_key(source_df, dest_df, ["n", "s"])
    ) == to_multiset([(None, "a"), (2, "a")])


@pytest.mark.parametrize("batch", [[], [3], [3, None], [2, 3, 4, 5, 6, 7]])
def test_pruning_keeps_all_rows_matching_batch_keys(any_spark, batch):
    table_df = frame(any_spark, [(None,), *zip(range(10))], "n int")
    retained_rows = to_multiset(
        prune_to_batch(table_df, frame(any_spark, zip(batch), "n long"), ["n"])
    )
    assert set(zip(batch)) <= set(retained_rows)
    assert (9,) not in retained_rows


def test_floor_division_is_exact_at_int64_limits(spark):
    values = [-(2**63), -101, -100, -1, 0, 99, 2**63 - 1]
    quotients_df = frame(spark, zip(values), "n long").select(floor_div(col("n"), 100))
    assert to_multiset(quotients_df) == to_multiset((value // 100,) for value in values)


@pytest.mark.parametrize(
    "name, default, generated",
    [
        ("ID", None, True),
        ("Created_At", None, True),
        ("token", "uuid_generate_v4()", True),
        ("number", "NEXTVAL('s')", True),
        ("due", "(now() + '30 days'::interval)", True),
        ("user_id", None, False),
        ("created_at_local", None, False),
        ("public_ref", "gen_random_uuid()", False),
        ("day", "CURRENT_DATE", False),
    ],
)
def test_detects_generated_columns(name, default, generated):
    assert is_generated(name, default) == generated
