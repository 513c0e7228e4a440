"""Test that run-based neighbour search matches a full sort per signature with far less shuffle."""

from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, timestamp_seconds, when, xxhash64

from evenkeel import settings
from evenkeel.functions.content import Content
from evenkeel.operators.matching import match_changed_rows
from evenkeel.operators.neighbours import (
    _split_into_runs,
    find_nearest_by_signature,
    with_position,
)
from evenkeel.operators.timeline import Timeline
from tests.support import to_multiset


def reference_neighbours(rows):
    """Return the expected (query, neighbour) position pairs for (position, is_query, *signatures) rows."""
    pairs = set()
    for descending in (False, True):
        nearest = defaultdict(lambda: None)
        for position, is_query, *signatures in sorted(rows, reverse=descending):
            if is_query:
                pairs |= {(position, nearest[signature]) for signature in signatures}
            else:
                nearest |= dict.fromkeys(signatures, position)
    return [pair for pair in pairs if pair[1] is not None]


@pytest.mark.parametrize("cramped", [False, True])
def test_neighbours_are_independent_of_run_and_filter_size(spark, cramped):
    session = spark.newSession()
    if cramped:
        session.conf.set(settings.RUN_BYTES.key, 3000)
        session.conf.set(settings.FILTER_BYTES.key, 1)
        session.conf.set(settings.HOT_KEY_ROWS.key, 100)
        session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = with_position(session.range(40_000), ["id"])
    is_query = (xxhash64("id") % 3 == 0) | ~col("id").between(8000, 39_000)
    signatures = [
        xxhash64(lit(cardinality), pmod(F.hash("id"), lit(cardinality)))
        for cardinality in (1, 7, 499, 20_011, 10**9)
    ]
    expected = reference_neighbours(
        to_multiset(df.select("position", is_query, *signatures))
    )
    assert to_multiset(
        find_nearest_by_signature(df, is_query, signatures)
    ) == to_multiset(expected)


def test_runs_split_at_gaps_and_size_limit_but_not_at_batch_boundaries():
    batches = [
        pa.record_batch({"position": p})
        for p in ([20, 21], [22, 1, 2], [3, 4, 5, 6, 7, 9])
    ]
    runs = [run["position"].to_pylist() for run in _split_into_runs(batches, 4)]
    assert runs == [[20, 21, 22], [1, 2], [3, 4, 5, 6], [7], [9]]


def test_matching_many_stale_rows_avoids_sorting_source_per_signature(
    spark, monkeypatch
):
    session = spark.newSession()
    sorted_row_counts = []
    original_timeline_of = Timeline.of
    session.conf.set(settings.BROADCAST_ROWS.key, 100)

    def spy_timeline_of(df, *columns):
        sorted_row_counts.append(df.count())
        return original_timeline_of(df, *columns)

    monkeypatch.setattr(Timeline, "of", spy_timeline_of)
    value_cols = [
        pmod(xxhash64("id"), lit(n)).alias(f"of_{n}") for n in (3, 31, 9973, 10**9)
    ]
    source = session.range(4000).select(
        "id", timestamp_seconds("id").alias("at"), *value_cols
    )
    edited_col = when(col("id") % 20 == 0, -1).otherwise(col("of_31"))
    dest = source.withColumn("of_31", edited_col).drop("id")
    matches = match_changed_rows(
        source, dest, Content.of(dest.schema), key="id", time_column="at"
    )
    expected = [(key, ["of_31"]) for key in range(0, 4000, 20)]
    assert to_multiset(matches.select("source_id", "changed_columns")) == to_multiset(
        expected
    )
    assert 0 < sum(sorted_row_counts) < 4000
