"""Test the physical plans of performance-critical queries with automatic broadcast joins disabled."""

import re

import pytest

from evenkeel.queries import (
    catalogs,
    constraints,
    content,
    ledger,
    previews,
    reconciliation,
    runs,
)
from tests.support import get_plan_text


@pytest.fixture(scope="module")
def plan_of(spark, sample_folder):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.files.maxPartitionBytes", 1024)
    session.conf.set("spark.sql.maxMetadataStringLength", 1000)
    return lambda query: get_plan_text(query(session, sample_folder))


@pytest.mark.parametrize(
    "query, shuffles",
    [
        (constraints.check_rows, 0),
        (constraints.conform_schema, 0),
        (constraints.fk_orphans, 3),
        (content.delta_by_content, 2),
        (content.delta_by_key, 2),
        (reconciliation.copy_count_diff, 1),
        (reconciliation.row_reconcile, 2),
        (catalogs.count_reconcile, 1),
        (ledger.last_success, 1),
        (ledger.ledger_runs, 1),
        (ledger.failure_streaks, 1),
        (ledger.sync_volume_outliers, 1),
        (ledger.history_recent, 0),
        (runs.table_throughput, 1),
    ],
)
def test_query_avoids_python_udfs_and_extra_shuffles(plan_of, query, shuffles):
    plan = plan_of(query)
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|RoundRobin", plan)
    assert plan.count("Exchange hashpartitioning") == shuffles


def test_json_is_parsed_once_per_side(plan_of):
    # This fragment belongs to the single regex that selects how a JSON string is parsed.
    assert plan_of(content.delta_by_content).count("u[dDfF]") == 2


def test_key_delta_prunes_target_scan_to_key_columns(plan_of):
    assert "ReadSchema: struct<item_no:bigint,depot_code:string>" in plan_of(
        content.delta_by_key
    )


def test_status_filter_is_pushed_down_to_scan(plan_of):
    assert re.search(
        r"PushedFilters: .*EqualTo\(status,completed\)", plan_of(ledger.last_success)
    )


def test_top_tables_limit_is_applied_before_shuffle(plan_of):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial", plan_of(previews.top_tables_by_risk)
    )
