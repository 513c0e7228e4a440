"""Test forecasts on held-out attempts and detection of injected column renames and row edits."""

import math
import random
from datetime import datetime, timedelta

import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, make_dt_interval

from evenkeel.catalog.renames import suggest_renames
from evenkeel.catalog.snapshot import SCHEMAS, Catalog
from evenkeel.functions.content import Content
from evenkeel.history import failures
from evenkeel.history.durations import DurationModel
from evenkeel.operators.frames import local_frame
from evenkeel.operators.matching import match_changed_rows
from evenkeel.plans.forecast import forecast_durations, forecast_failures
from evenkeel.queries import catalogs, content, ledger, reconciliation
from evenkeel.queries.dataset import load
from tests.support import to_multiset, index_by_key, frame, run_sql

START = datetime(2025, 1, 1)


def test_duration_model_beats_both_baselines_and_can_be_reloaded(
    spark, sample_folder, tmp_path
):
    backtest = forecast_durations(
        load(spark, sample_folder, "sync_ledger"), str(tmp_path)
    )
    metrics = backtest.quality.first()
    predictions = backtest.predictions
    errors = [
        abs(math.log(row.predicted_s / row.actual_s)) for row in predictions.collect()
    ]
    assert metrics.model_error == pytest.approx(sum(errors) / len(errors))
    assert metrics.model_error <= 0.7 * min(
        metrics.median_guess_error, metrics.assumed_rate_error
    )
    reloaded = DurationModel.load(spark, str(tmp_path / "model"))
    assert to_multiset(
        reloaded.predict(predictions.drop("predicted_s"))
    ) == to_multiset(predictions)


def test_failure_model_ranks_failures_first_and_can_be_reloaded(
    spark, sample_folder, tmp_path
):
    attempts = load(spark, sample_folder, "sync_ledger")
    backtest = forecast_failures(attempts, str(tmp_path))
    scored = backtest.predictions.collect()
    positives, negatives = (
        [r.failure_probability for r in scored if r.failed == f] for f in (True, False)
    )
    auc = sum((p > n) + (p == n) / 2 for p in positives for n in negatives) / (
        len(positives) * len(negatives)
    )
    assert auc > 0.75
    assert backtest.quality.first().area_under_roc == pytest.approx(auc)
    reloaded = LogisticRegressionModel.load(str(tmp_path / "model"))
    examples = failures.build_failure_examples(attempts)
    assert to_multiset(scored) <= to_multiset(
        failures.predict_failures(reloaded, examples)
    )


def test_failure_features_use_only_previously_finished_attempts(any_spark):
    rows = [(1, 0, 10, "failed"), (2, 5, 6, "completed"), (3, 10, 30, "completed")]
    rows += [(4, 11, None, "completed"), (5, 12, 1, "completed"), (6, 13, 14, "failed")]
    minutes_df = frame(
        any_spark, rows, "id long, started_at int, completed_at int, status string"
    )
    attempts = minutes_df.withColumns(
        {name: lit("x") for name in ("source_db", "table_name", "migration_type")}
        | {
            n: lit(START) + make_dt_interval(mins=n)
            for n in ("started_at", "completed_at")
        }
    )
    features = to_multiset(
        failures.build_failure_examples(attempts).select(
            "id", "is_first", "last_failed"
        )
    )
    assert features == to_multiset(
        [(1, 1, 0), (2, 1, 0), (3, 0, 0), (4, 0, 1), (5, 0, 1), (6, 0, 0)]
    )


@pytest.mark.parametrize(
    "forecast, column, highest",
    [
        (forecast_durations, "predicted_s", 1e9),
        (forecast_failures, "failure_probability", 1),
    ],
)
def test_forecast_handles_empty_training_set(
    spark, awkward_folder, tmp_path, forecast, column, highest
):
    backtest = forecast(
        load(spark, awkward_folder, "sync_ledger"), str(tmp_path), holdout_days=99
    )
    values = [value for (value,) in to_multiset(backtest.predictions.select(column))]
    assert values
    assert all(0 < value <= highest for value in values)


@pytest.mark.parametrize(
    "query",
    [
        ledger.duration_forecast,
        ledger.failure_forecast,
        catalogs.column_rename_suggestions,
        reconciliation.changed_row_matching,
    ],
)
def test_empty_tables_produce_empty_results(spark, empty_folder, query):
    assert query(spark, empty_folder).collect() == []


def get_rename_suggestions(spark, columns_by_db):
    catalog_rows = {"tables": [], "columns": []}
    for database, columns_per_side in columns_by_db.items():
        for side, names in zip(("source", "dest"), columns_per_side):
            table = {"source_db": database, "side": side, "table_name": "t"}
            catalog_rows["tables"].append(table | {"table_type": "BASE TABLE"})
            catalog_rows["columns"] += [
                table
                | {
                    "column_name": name,
                    "ordinal_position": position,
                    "udt_name": "text",
                }
                for position, name in enumerate(names.split())
            ]
    return suggest_renames(
        Catalog(lambda part: local_frame(spark, catalog_rows[part], SCHEMAS[part]))
    )


def test_detects_adjacent_moved_and_ambiguous_renames(spark):
    columns_by_db = {
        f"apart {n}": ("forename a surname", "given a family") for n in range(5)
    }
    columns_by_db |= {
        "adjacent": ("a forename surname", "a given family"),
        "swapped": ("a forename surname", "a family given"),
        "moved": ("surname a b", "a b family"),
        "unheard of": ("a one two b", "a uno dos b"),
        "prefix": ("price a", "a x_price"),
        "ambiguous": ("price a", "a price_list x_price"),
    }
    suggestions = get_rename_suggestions(spark, columns_by_db).where(
        "source_db NOT LIKE 'apart%'"
    )
    assert set(
        to_multiset(suggestions.select("source_db", "source_column", "dest_column"))
    ) == {
        *((db, "forename", "given") for db in ("adjacent", "swapped")),
        *((db, "surname", "family") for db in ("adjacent", "swapped", "moved")),
        *((db, "price", "x_price") for db in ("prefix", "ambiguous")),
        ("unheard of", "one", "uno"),
        ("unheard of", "two", "dos"),
    }


def test_distinguishes_renames_from_commonly_dropped_and_added_columns(any_spark):
    columns_by_db = {f"drops {n}": ("id a b", "a b") for n in range(4)}
    columns_by_db |= {f"adds {n}": ("a b", "tenant a b") for n in range(4)}
    columns_by_db |= {
        "drops and adds": ("id a b", "tenant a b"),
        "prefix": ("a price b", "a x_price b"),
        "suffix, moved": ("note a b", "a b note_old"),
        "case": ("a größe", "a GRÖSSE"),
        "neighbours": ("a cost tax", "a x_cost x_tax"),
        "new word": ("a surname b", "a family b"),
        "shared word": ("seen_at a b", "a b sent_at"),
    }
    suggestions = get_rename_suggestions(any_spark, columns_by_db)
    actual = suggestions.select(
        "source_column", "dest_column", "pattern", "pattern_databases"
    )
    assert set(to_multiset(actual)) == {
        ("price", "x_price", "{} -> x_{}", 2),
        ("cost", "x_cost", "{} -> x_{}", 2),
        ("tax", "x_tax", "{} -> x_{}", 2),
        ("note", "note_old", "{} -> {}_old", 1),
        ("größe", "GRÖSSE", "{} -> {}", 1),
        ("surname", "family", None, 1),
    }


def get_row_matches(spark, source_rows, dest_rows):
    schema = ", ".join([*(f"{name} string" for name in "abcdef"), "at timestamp_ntz"])
    source_df = frame(
        spark, [(key, *row) for key, row in enumerate(source_rows)], f"id int, {schema}"
    )
    dest_df = frame(spark, dest_rows, schema)
    return match_changed_rows(
        source_df, dest_df, Content.of(dest_df.schema), key="id", time_column="at"
    )


def test_matches_edited_and_time_shifted_rows_but_not_unrelated_rows(any_spark):
    rng = random.Random(0)

    def random_row():
        values = [
            str(rng.randrange(cardinality))
            for cardinality in (3, 30, 10**6, 10**6, 10**6)
        ]
        return [
            *values,
            rng.choice([None, "x"]),
            START + timedelta(seconds=rng.uniform(0, 1e7)),
        ]

    source = [random_row() for _ in range(400)]
    dest = []
    expected = []
    for key in range(120):
        shift, row = rng.choice([0, 61, -3600, 10**7]), list(source[key])
        edited_indices = rng.sample(
            range(6), rng.randint(0, 2) if shift else rng.randint(1, 5)
        )
        dest.append(
            ["old" if n in edited_indices else value for n, value in enumerate(row[:6])]
        )
        dest[-1].append(row[6] - timedelta(seconds=shift))
        changed_columns = ["abcdef"[n] for n in edited_indices] + ["at"] * bool(shift)
        expected.append((key, sorted(changed_columns), shift))
    dest += [random_row() for _ in range(30)] + source[:200]
    matches = get_row_matches(any_spark, source + source[:9], dest)
    assert to_multiset(
        matches.select("source_id", "changed_columns", "time_shift_s")
    ) == to_multiset(expected + [(None, None, None)] * 30)


def test_matches_single_row_despite_time_shift_two_edits_or_null_timestamp(spark):
    dest = [
        (*"abcdef", START - timedelta(seconds=61)),
        (*"XYcdef", START),
        (*"abcdef", None),
    ]
    matches = get_row_matches(
        spark, [(*"abcdef", START)], [*dest, (*"UVWXYZ", START + timedelta(days=2))]
    )
    assert to_multiset(matches.select("verdict", "changed_columns")) == to_multiset(
        [
            ("changed", ["at"]),
            ("changed", ["a", "b"]),
            ("changed", ["at"]),
            ("deleted", None),
        ]
    )


def test_matches_stale_activity_unless_it_predates_source(spark, sample_folder):
    stale_sql = f"""SELECT occurred_at < (SELECT min(occurred_at)::DATE FROM src_activity), count(*)
        FROM ({content.STALE_TARGET_ROWS_SQL}) GROUP BY 1"""
    counts_by_purged = dict(to_multiset(run_sql(sample_folder, stale_sql)).keys())
    matches = reconciliation.changed_row_matching(spark, sample_folder)
    verdicts = index_by_key(
        matches.groupBy("verdict").agg(F.sum("stale_copies").alias("n")), "verdict"
    )
    assert (verdicts["deleted"]["n"], verdicts["changed"]["n"]) == (
        counts_by_purged[True],
        counts_by_purged[False],
    )
