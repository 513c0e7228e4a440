"""Hand-computed tests for threshold boundaries and tie-breaking."""

from datetime import datetime, timedelta

from evenkeel.catalog import impact
from evenkeel.catalog.definitions import build_target_column_definitions
from evenkeel.catalog.snapshot import SCHEMAS, Catalog
from evenkeel.history.coverage import freshness
from evenkeel.history.durations import copy_rates, estimate_full_copy_times
from evenkeel.history.incidents import sessionize_runs
from evenkeel.history.summaries import latest_successful_attempts
from evenkeel.operators.frames import local_frame
from tests.support import to_multiset

MICROSECOND = 1e-6
LEDGER_SCHEMA = """id long, table_name string, source_db string, source_host string, migration_type string,
    started_at timestamp_ntz, completed_at timestamp_ntz, rows_migrated long, status string,
    target_schema string"""


def make_ledger(spark, *attempts):
    """Build a ledger of completed full copies from ``(table, start_s, end_s[, rows])`` tuples."""

    def to_timestamp(offset_s):
        return (
            None
            if offset_s is None
            else datetime(2025, 1, 1) + timedelta(seconds=offset_s)
        )

    common_fields = {
        "source_db": "db",
        "migration_type": "full_migration",
        "status": "completed",
    }
    field_names = ("id", "table_name", "started_at", "completed_at", "rows_migrated")
    records = [
        common_fields
        | dict(
            zip(
                field_names,
                (attempt_id, table, to_timestamp(start), to_timestamp(end), *rows),
            )
        )
        for attempt_id, (table, start, end, *rows) in enumerate(attempts, start=1)
    ]
    return local_frame(spark, records, LEDGER_SCHEMA)


def make_catalog(spark, tables, **parts):
    """Build a catalog from ``(source_db, side, table_name, row_count)`` tuples in ``tables``."""
    field_names = ("source_db", "side", "table_name", "row_count")
    parts["tables"] = [
        dict(zip(field_names, table), table_type="BASE TABLE") for table in tables
    ]
    return Catalog(lambda part: local_frame(spark, parts.get(part, []), SCHEMAS[part]))


def test_gap_of_exactly_ten_minutes_does_not_split_run(spark):
    attempts = [
        ("a", 0, 50),
        ("b", 10, 20),
        ("c", 650, None),
        ("d", 1250 + MICROSECOND, 0),
    ]
    runs_df = sessionize_runs(make_ledger(spark, *attempts))
    assert to_multiset(runs_df.select("first_id", "attempts")) == to_multiset(
        [(1, 3), (4, 1)]
    )


def test_table_is_fresh_for_exactly_one_day(spark):
    ledger_df = make_ledger(
        spark, ("a", 0, 0), ("b", 0, MICROSECOND), ("c", 86_400 + MICROSECOND, None)
    )
    freshness_df = freshness(
        make_catalog(spark, [("db", "source", name, 1) for name in "abc"]), ledger_df
    )
    assert to_multiset(freshness_df.select("table_name", "state")) == to_multiset(
        zip("abc", ("stale", "fresh", "never"))
    )


def test_latest_successful_attempt_breaks_ties_by_highest_id(spark):
    ledger_df = make_ledger(spark, ("a", 5, 9), ("a", 1, 9), ("a", 20, None))
    assert to_multiset(latest_successful_attempts(ledger_df).select("id")) == {(2,): 1}


def test_risk_level_increases_only_above_each_threshold(spark):
    row_counts = {
        "a": 10**6,
        "b": 10**6 + 1,
        "c": 10**7,
        "d": 10**7 + 1,
        "e": 0,
        "f": 0,
        "g": 0,
    }
    tables = [("db", "source", *table) for table in row_counts.items()] + [
        ("db", "dest", "g", 1)
    ]
    tables += [
        (db, "source", str(n), 10**6) for db in ("at", "over") for n in range(50)
    ]
    foreign_keys = [
        {
            "source_db": "db",
            "side": "source",
            "table_name": table,
            "constraint_kind": "foreign_key",
        }
        | {"constraint_name": str(i)}
        for table, count in (("e", 5), ("f", 6))
        for i in range(count)
    ]
    catalog = make_catalog(
        spark, [*tables, ("over", "source", "one more", 1)], constraints=foreign_keys
    )
    impact_df = impact.full_copy_impact(catalog).where("source_db = 'db'")
    assert to_multiset(impact_df.select("table_name", "risk_level")) == to_multiset(
        zip(row_counts, "low medium medium high low medium high".split())
    )
    assert to_multiset(
        impact.database_risk(catalog).select("source_db", "risk_level", "is_safe")
    ) == to_multiset(
        [("db", "high", True), ("at", "low", True), ("over", "high", False)]
    )


def test_copy_time_estimate_requires_fit_with_positive_slope(spark):
    catalog = make_catalog(spark, [("db", "source", "a", 1000)])
    cases = {
        (101.0, "fitted"): [("a", 0, 2, 10), ("a", 0, 3, 20)],
        (None, "slope_not_positive"): [("a", 0, 3, 10), ("a", 0, 2, 20)],
        (None, "no_fit"): [("a", 0, 3, 10)],
    }
    for expected, attempts in cases.items():
        estimates_df = estimate_full_copy_times(
            catalog, copy_rates(make_ledger(spark, *attempts))
        )
        assert to_multiset(estimates_df.select("sequential_s", "rate_basis")) == {
            expected: 1
        }


def test_column_definitions_preserve_type_modifiers_and_requalify_sequences_and_enums(
    spark,
):
    field_names = (
        """column_name data_type udt_name character_maximum_length numeric_precision
        numeric_scale column_default""".split()
    )
    expected_types = {
        (
            "id",
            "integer",
            "int4",
            None,
            32,
            0,
            "nextval('a.b.s'::regclass) + 1",
        ): "integer",
        (
            "code",
            "character varying",
            "varchar",
            4,
            None,
            None,
            "",
        ): "character varying(4)",
        ("any", "character", "bpchar", 0, None, None, None): "character",
        ("cost", "numeric", "numeric", None, 12, 2, "0"): "numeric(12,2)",
        ("whole", "numeric", "numeric", None, 12, 0, None): "numeric(12)",
        ("tags", "ARRAY", "__odd", None, None, None, None): "_odd[]",
        ("mood", "USER-DEFINED", "mood_kind", None, None, None, None): "new.mood_kind",
    }
    common_fields = {"source_db": "db", "side": "source", "table_name": "t"}
    column_records = [
        common_fields | dict(zip(field_names, column), ordinal_position=2 * n)
        for n, column in enumerate(expected_types)
    ]
    catalog = make_catalog(spark, [("db", "source", "t", 0)], columns=column_records)
    definitions = (
        build_target_column_definitions(catalog, "new").orderBy("column_no").collect()
    )
    assert [row.target_type for row in definitions] == list(expected_types.values())
    defaults = [row.target_default for row in definitions[:4]]
    assert defaults == ["nextval('new.s'::regclass)", None, None, "0"]
    non_generated_df = build_target_column_definitions(
        catalog, "new", keep_generated=False
    ).where("column_no = 1")
    assert non_generated_df.first().column_name == "code"
