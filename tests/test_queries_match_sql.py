"""Test that every query with a reference SQL statement matches DuckDB's result.

Each query runs on the sample tables, on edge-case rows with the hot-key code paths forced, and on
empty tables. Spark is mostly idle at this data size, so the selected cases run concurrently.
"""

import inspect
import re
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from evenkeel import queries
from evenkeel.queries import content, loads, reconciliation
from tests.support import to_multiset, run_sql

# Each case is (query, reference SQL, columns the reference SQL omits).
CASES = [
    (content.row_fingerprint, content.FINGERPRINT_MATCHES_SQL, ("fingerprint",)),
    (loads.full_copy, loads.FULL_COPY_COUNTS_SQL, ("error_message",)),
    (
        loads.full_copy_then_sync,
        loads.ACCOUNTS_BY_RUN_SQL,
        ("id", "row_uuid", "last_seen", "created_at"),
    ),
    (
        reconciliation.range_checksums,
        reconciliation.RANGE_MATCHES_SQL,
        ("source_checksum", "dest_checksum"),
    ),
]
CASES += [
    (query, statement, ())
    for name, query in queries.by_name().items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
]

SESSION_FIXTURES = {
    "sample_folder": "spark",
    "awkward_folder": "strained_spark",
    "empty_folder": "spark",
}


def family(data_type):
    """Return the type family, ignoring width and precision, which Spark and DuckDB infer differently."""
    if pa.types.is_list(data_type):
        return [family(data_type.value_type)]
    return re.match("[a-z]+", str(data_type))[0], bool(getattr(data_type, "tz", None))


@pytest.fixture(scope="module")
def results(request):
    def run_query(query, spark, folder):
        return query(spark, folder).toArrow()

    pool, futures = ThreadPoolExecutor(6), {}
    for item in request.session.items:
        if item.module is request.module:
            query, data = item.callspec.params["query"], item.callspec.params["data"]
            inputs = map(request.getfixturevalue, (SESSION_FIXTURES[data], data))
            futures[query, data] = pool.submit(run_query, query, *inputs)
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", SESSION_FIXTURES)
@pytest.mark.parametrize(
    "query, statement, left_out", CASES, ids=[c[0].__name__ for c in CASES]
)
def test_query_matches_reference_sql(
    request, results, data, query, statement, left_out
):
    expected = run_sql(request.getfixturevalue(data), statement)
    actual = results[query, data].result().drop_columns(list(left_out))
    assert actual.column_names == expected.column_names
    assert list(map(family, actual.schema.types)) == list(
        map(family, expected.schema.types)
    )
    assert to_multiset(actual) == to_multiset(expected)
