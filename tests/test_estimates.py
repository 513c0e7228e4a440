"""Tests that sketch- and sample-based estimates stay within their error bounds."""

import math
from itertools import pairwise

import pytest
from pyspark.sql.functions import col

from evenkeel.functions.content import Content
from evenkeel.operators import estimates
from evenkeel.operators.key_filter import build_key_filter, find_definitely_missing
from evenkeel.operators.key_ranges import compute_balanced_ranges
from evenkeel.queries import ledger, reconciliation
from evenkeel.queries.dataset import WITH_CONTENT_SQL
from evenkeel.workspace import save
from tests.support import to_multiset, index_by_key, list_data_files, run_sql


@pytest.fixture(params=["sample_folder", "awkward_folder", "empty_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_delta_size_within_tolerance(spark, folder):
    (exact,) = run_sql(folder, reconciliation.EXACT_DELTA_SIZE_SQL).to_pylist()
    estimate = reconciliation.approx_delta_size(spark, folder).first().asDict()
    assert estimate == pytest.approx(exact, rel=0.03)
    assert [estimate[n] for n in ("source_rows", "dest_rows")] == list(exact.values())[
        :2
    ]


def test_delta_estimate_within_tolerance_beyond_sketch_capacity(spark):
    source_df = spark.range(100_000, 900_000)
    dest_df = spark.range(700_000)
    estimate = estimates.estimate_delta(
        source_df, dest_df, Content.of(source_df.schema)
    ).first()
    assert estimate[2:] == pytest.approx((800_000, 700_000, 200_000), rel=0.03)


def test_approx_column_profile_within_tolerance(spark, folder):
    profiles = index_by_key(
        reconciliation.approx_column_profile(spark, folder), "side", "column_name"
    )
    assert len(profiles) == 16
    for (side, column), profile in profiles.items():
        table = "src_activity" if side == "source" else "dst_activity"
        counts_sql = (
            f"SELECT count(*), count({column}), count(DISTINCT {column}) FROM {table}"
        )
        ((row_count, non_null_count, distinct_count),) = to_multiset(
            run_sql(folder, counts_sql)
        )
        assert (profile["total_rows"], profile["null_rows"]) == (
            row_count,
            row_count - non_null_count,
        )
        assert profile["distinct_values"] == pytest.approx(distinct_count, rel=0.05)


def test_approx_duration_percentiles_within_rank_error(spark, folder):
    exact = run_sql(
        folder,
        """SELECT source_host, migration_type,
            list_sort(list(date_diff('microsecond', started_at, completed_at) / 1e6)) AS durations
        FROM sync_ledger WHERE status = 'completed' AND completed_at >= started_at GROUP BY ALL""",
    ).to_pylist()
    percentiles_df = ledger.approx_duration_percentiles(spark, folder)
    groups = index_by_key(percentiles_df, "source_host", "migration_type")
    assert len(groups) == len(exact)
    for group in exact:
        actual = groups[group["source_host"], group["migration_type"]]
        durations = group["durations"]
        size = len(durations)
        assert (actual["attempts"], actual["max_s"]) == (size, durations[-1])
        for name, quantile in {"p50_s": 0.5, "p90_s": 0.9, "p99_s": 0.99}.items():
            min_rank = math.floor((quantile - 0.005) * size)
            max_rank = math.ceil((quantile + 0.005) * size)
            assert (
                durations[max(min_rank, 1) - 1]
                <= actual[name]
                <= durations[min(max_rank, size) - 1]
            )


def test_approx_missing_keys_within_tolerance(spark, folder):
    missing_sql = (
        "SELECT id, created_at FROM src_accounts ANTI JOIN dst_accounts USING (id)"
    )
    exact = to_multiset(run_sql(folder, missing_sql))
    actual = to_multiset(reconciliation.approx_missing_keys(spark, folder))
    assert actual <= exact
    assert len(exact) - len(actual) <= max(3, len(exact) / 100)


@pytest.mark.parametrize("keys", [1, 3000, 300_000])
def test_key_filter_is_compact_with_low_false_positive_rate(spark, tmp_path, keys):
    ids_df = spark.range(2 * keys).select((col("id") * 3**20).alias("id"))
    key_filter = save(
        build_key_filter(ids_df.where("id % 2 = 0"), ["id"]), str(tmp_path / "filter")
    )
    missing_df = find_definitely_missing(ids_df, ["id"], key_filter)
    assert (
        sum(path.stat().st_size for path in list_data_files(tmp_path))
        <= 4 * keys + 4096
    )
    assert missing_df.where("id % 2 = 0").isEmpty()
    assert missing_df.count() >= 0.997 * keys


def test_sampled_verification_within_sampling_error(spark, folder):
    counts_sql = (
        "SELECT count(*), (SELECT count(*) FROM new_activity) FROM src_activity"
    )
    ((row_count, missing_count),) = to_multiset(
        run_sql(folder, WITH_CONTENT_SQL + counts_sql)
    )
    actual = reconciliation.sampled_verification(spark, folder).first()
    assert actual.source_rows == row_count
    assert abs(actual.sampled_rows - row_count / 10) <= 1.5 * math.sqrt(row_count)
    if row_count:
        assert actual.missing_share == actual.missing_rows / actual.sampled_rows
        assert abs(actual.missing_share - missing_count / row_count) <= 2.5 / math.sqrt(
            actual.sampled_rows
        )
    else:
        assert actual.missing_share is None


def test_sample_depends_on_seed_but_not_partitioning(any_spark):
    source_df = any_spark.range(5000)
    dest_df = any_spark.range(2000)

    def estimate(df, seed):
        content = Content.of(df.schema)
        return estimates.estimate_missing_fraction(
            df, dest_df, ["id"], content, fraction=0.1, seed=seed
        )

    assert (
        to_multiset(estimate(source_df, 1))
        == to_multiset(estimate(source_df.repartition(3), 1))
        != to_multiset(estimate(source_df, 2))
    )


@pytest.mark.parametrize("rows", [0, 1, 5, 16, 17, 31, 200_000])
def test_key_ranges_are_balanced_despite_large_id_gaps(spark, rows):
    ids_df = spark.range(rows).select((col("id") + col("id") % 2 * 2**62).alias("id"))
    ranges = sorted(compute_balanced_ranges(ids_df, "id", 16).collect())
    assert [key_range.range_no for key_range in ranges] == list(
        range(1, min(rows, 16) + 1)
    )
    assert sum(key_range.range_rows for key_range in ranges) == rows
    assert all(
        abs(key_range.range_rows - rows / 16) <= 0.002 * rows + 1
        for key_range in ranges
    )
    assert all(lower.high_id < upper.low_id for lower, upper in pairwise(ranges))


def test_key_range_row_counts_match_source_accounts(spark, sample_folder):
    ids = [
        account_id
        for (account_id,) in to_multiset(
            run_sql(sample_folder, "SELECT id FROM src_accounts")
        )
    ]
    for key_range in reconciliation.balanced_key_ranges(spark, sample_folder).collect():
        assert key_range.range_rows == sum(
            key_range.low_id <= account_id <= key_range.high_id for account_id in ids
        )
