"""Train and save forecasting models on ledger history, and backtest them on a recent holdout."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, make_dt_interval

from evenkeel.history import durations, failures
from evenkeel.workspace import materialize, save

HOLDOUT_DAYS = 14


@dataclass(frozen=True)
class Backtest:
    """The saved ``predictions`` for the holdout attempts and one row of ``quality`` metrics."""

    predictions: DataFrame
    quality: DataFrame


def fit_copy_rates(ledger: DataFrame, path: str) -> DataFrame:
    """Write and return each mode's overhead per table and time per row."""
    return save(durations.copy_rates(ledger), path)


def forecast_durations(
    ledger: DataFrame, folder: str, holdout_days: int = HOLDOUT_DAYS
) -> Backtest:
    """Train and backtest a duration model. ``DurationModel.load`` reads ``<folder>/model``."""
    attempts = durations.timed_attempts(ledger)
    is_holdout = _is_held_out(ledger, holdout_days)
    train_df = attempts.where(~is_holdout)
    model = durations.DurationModel.fit(train_df).save(f"{folder}/model")
    predictions = save(
        model.predict(attempts.where(is_holdout)), f"{folder}/predictions"
    )
    quality = save(
        durations.duration_errors(predictions, train_df), f"{folder}/quality"
    )
    return Backtest(predictions, quality)


def forecast_failures(
    ledger: DataFrame, folder: str, holdout_days: int = HOLDOUT_DAYS
) -> Backtest:
    """Train a failure classifier. ``LogisticRegressionModel.load`` reads ``<folder>/model``."""
    examples = materialize(failures.build_failure_examples(ledger), "examples")
    is_holdout = _is_held_out(ledger, holdout_days)
    model = failures.fit_failure_model(examples.where(~is_holdout))
    model.save(f"{folder}/model")
    scored_df = failures.predict_failures(model, examples.where(is_holdout))
    predictions = save(scored_df, f"{folder}/predictions")
    return Backtest(
        predictions,
        save(failures.evaluate_failure_predictions(predictions), f"{folder}/quality"),
    )


def _is_held_out(ledger: DataFrame, days: int) -> Column:
    """Return a predicate for attempts that started within the ledger's last ``days`` days."""
    cutoff = F.max("started_at") - make_dt_interval(lit(days))
    (cutoff_str,) = ledger.agg(cutoff.cast("string")).first()
    return col("started_at") > lit(cutoff_str).cast("timestamp_ntz")
