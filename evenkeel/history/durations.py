"""Estimate copy durations from the ledger instead of from assumed rates."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    exp,
    greatest,
    lit,
    log,
    log1p,
    percentile_approx,
    regr_intercept,
    regr_slope,
    when,
)

from evenkeel.catalog.dependencies import load_order
from evenkeel.catalog.snapshot import TABLE_KEY, Catalog
from evenkeel.functions.columns import first_matching_label, coalesce_zero
from evenkeel.history.terms import (
    COMPLETED,
    FULL_COPY,
    REPLACING_MODES,
    attempt_duration_seconds,
    has_status,
)
from evenkeel.operators.frames import SOURCE, local_frame
from evenkeel.operators.skew import lookup
from evenkeel.workspace import save

# The baseline that a model must outperform: a fixed rate plus a per-table overhead.
ASSUMED_ROWS_PER_S = 5000
ASSUMED_REPLACE_OVERHEAD_S = 2
ASSUMED_APPEND_OVERHEAD_S = 1

# A copy that takes longer than this should be scheduled in a maintenance window.
MAINTENANCE_WINDOW_S = 3600

# Knots of the piecewise linear curve, in log row count.
_KNOTS = (0, 4, 6, 8, 10, 12)

# Above roughly this size, per-row cost rather than fixed overhead dominates the copy time.
_LARGE_TABLE_ROWS = 3000

# Shrinks a table's effect toward zero until it has many more attempts than this.
_PRIOR_ATTEMPTS = 2

_EFFECT_KEY = [*TABLE_KEY, "is_large"]


def copy_rates(ledger: DataFrame) -> DataFrame:
    """Regress duration on row count for each mode to estimate the overhead and time per row."""
    duration = attempt_duration_seconds()
    rows = col("rows_migrated")
    has_variance = F.max(rows) > F.min(rows)
    return (
        ledger.where(has_status(COMPLETED) & rows.isNotNull() & (duration >= 0))
        .groupBy("migration_type")
        .agg(
            count("*").alias("attempts"),
            when(has_variance, regr_intercept(duration, rows)).alias("overhead_s"),
            when(has_variance, regr_slope(duration, rows)).alias("seconds_per_row"),
        )
    )


def estimate_full_copy_times(catalog: Catalog, rates: DataFrame) -> DataFrame:
    """Estimate each database's full copy duration from the fitted ``copy_rates``.

    ``sequential_s`` assumes one table at a time. ``by_waves_s`` assumes that the tables in a wave
    run in parallel and that those blocked by a dependency cycle run sequentially. ``rate_basis``
    is ``fitted``, or the reason the estimates are null: ``no_fit`` or ``slope_not_positive``.
    """
    overhead = col("overhead_s")
    per_row = col("seconds_per_row")
    full_copy_rates = rates.where(col("migration_type") == FULL_COPY)
    rate = full_copy_rates.select(array(greatest(overhead, lit(0.0)), per_row)).scalar()
    basis = first_matching_label(
        {"fitted": rate[1] > 0, "slope_not_positive": rate[1] <= 0}, "no_fit"
    )
    tables = catalog.base_tables(SOURCE).select(
        *TABLE_KEY, coalesce_zero("row_count").alias("rows")
    )
    wave_s = when(col("blocked"), F.sum("seconds")).otherwise(F.max("seconds"))
    waves = (
        tables.join(load_order(catalog), TABLE_KEY)
        .withColumn("seconds", when(rate[1] > 0, rate[0] + rate[1] * col("rows")))
        .groupBy("source_db", "blocked", "wave")
        .agg(
            count("*").alias("total_tables"),
            F.sum("rows").alias("total_rows"),
            F.sum("seconds").alias("sequential_s"),
            wave_s.alias("by_waves_s"),
        )
    )
    sum_columns = ("total_tables", "total_rows", "sequential_s", "by_waves_s")
    totals = [F.sum(name).alias(name) for name in sum_columns]
    needs_window = (F.sum("sequential_s") > MAINTENANCE_WINDOW_S).alias(
        "needs_maintenance_window"
    )
    return (
        waves.groupBy("source_db")
        .agg(*totals, needs_window)
        .withColumn("rate_basis", basis)
    )


def timed_attempts(ledger: DataFrame) -> DataFrame:
    """Return the completed attempts that have a row count and a positive duration ``actual_s``."""
    with_duration = ledger.withColumn("actual_s", attempt_duration_seconds())
    is_valid = (
        has_status(COMPLETED) & (col("rows_migrated") >= 0) & (col("actual_s") > 0)
    )
    return with_duration.where(is_valid).select(
        "id", *TABLE_KEY, "migration_type", "started_at", "rows_migrated", "actual_s"
    )


@dataclass(frozen=True)
class DurationModel:
    """Models log duration as a piecewise linear ``curve`` in log rows plus ``table_effects``.

    The curve has about a dozen coefficients regardless of the number of tables. Per-table effects,
    such as wide rows or a slow host, are stored in a DataFrame that is joined, never broadcast.
    """

    curve: LinearRegressionModel
    table_effects: DataFrame

    @classmethod
    def fit(cls, attempts: DataFrame) -> DurationModel:
        # Add one synthetic attempt so that the model can be fitted on an empty ledger.
        prior_row = {"rows_migrated": 0, "actual_s": float(ASSUMED_APPEND_OVERHEAD_S)}
        prior = local_frame(
            attempts.sparkSession, [prior_row], "rows_migrated long, actual_s double"
        )
        examples = _with_features(attempts.unionByName(prior, allowMissingColumns=True))
        examples = examples.withColumn("label", log("actual_s"))
        curve = LinearRegression(solver="normal", regParam=0.001).fit(examples)
        effect = F.sum(col("label") - col("prediction")) / (
            count("*") + _PRIOR_ATTEMPTS
        )
        effects = (
            curve.transform(examples).groupBy(*_EFFECT_KEY).agg(effect.alias("effect"))
        )
        return cls(curve, effects)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> DurationModel:
        curve = LinearRegressionModel.load(f"{path}/curve")
        return cls(curve, spark.read.parquet(f"{path}/table_effects"))

    def save(self, path: str) -> DurationModel:
        """Save the model to a new directory and return the saved model."""
        self.curve.save(f"{path}/curve")
        return DurationModel(
            self.curve, save(self.table_effects, f"{path}/table_effects")
        )

    def predict(self, attempts: DataFrame) -> DataFrame:
        """Add ``predicted_s`` based on each attempt's table, mode and row count."""
        base_predictions = self.curve.transform(_with_features(attempts)).drop(
            "features"
        )
        predicted_s = exp(col("prediction") + coalesce_zero("effect"))
        with_effects = lookup(base_predictions, self.table_effects, _EFFECT_KEY)
        return with_effects.select(*attempts.columns, predicted_s.alias("predicted_s"))


def duration_errors(predictions: DataFrame, training: DataFrame) -> DataFrame:
    """Return the mean absolute log error of the model, training median and fixed-rate baseline."""
    overhead = when(_is_replacing_mode(), ASSUMED_REPLACE_OVERHEAD_S).otherwise(
        ASSUMED_APPEND_OVERHEAD_S
    )
    estimates = {
        "model": col("predicted_s"),
        "median_guess": training.agg(percentile_approx("actual_s", 0.5)).scalar(),
        "assumed_rate": col("rows_migrated") / ASSUMED_ROWS_PER_S + overhead,
    }
    errors = {
        f"{n}_error": F.abs(log(estimate / col("actual_s")))
        for n, estimate in estimates.items()
    }
    return predictions.withColumns(errors).agg(
        count("*").alias("attempts"), *(avg(name).alias(name) for name in errors)
    )


def _with_features(attempts: DataFrame) -> DataFrame:
    hinges = [greatest(log1p("rows_migrated") - knot, lit(0.0)) for knot in _KNOTS]
    interactions = [
        when(_is_replacing_mode(), value).otherwise(0.0)
        for value in (lit(1.0), *hinges)
    ]
    return attempts.withColumns(
        {
            "features": array_to_vector(array(*hinges, *interactions)),
            "is_large": col("rows_migrated") > _LARGE_TABLE_ROWS,
        }
    )


def _is_replacing_mode() -> Column:
    return col("migration_type").isin(*REPLACING_MODES)
