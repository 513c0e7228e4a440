"""Predict an attempt's failure probability from ledger features available at its start time."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    exp,
    greatest,
    lit,
    log,
    posexplode,
    struct,
    try_divide,
    when,
)

from evenkeel.catalog.snapshot import TABLE_KEY
from evenkeel.functions.columns import coalesce_zero
from evenkeel.history.terms import COMPLETED, FAILED, REPLACING_MODES, has_status
from evenkeel.operators.frames import local_frame
from evenkeel.operators.timeline import (
    RunningAggregate,
    Timeline,
    running_max,
    running_sum,
)

FEATURES = (
    "last_failed",
    "is_first",
    "table_log_odds",
    "database_log_odds",
    "replaces",
)

# Pseudo-counts that smooth the log odds and act as the prior for a new table or database.
_PRIOR_FAILURES = 0.25
_PRIOR_SUCCESSES = 4.0


def build_failure_examples(ledger: DataFrame) -> DataFrame:
    """Return each finished attempt's ``id``, ``started_at``, ``failed`` label and ``FEATURES``.

    Each attempt adds two events to the timeline: one at its start and one with its outcome at its
    end. Features aggregate only the outcomes before the start event, which prevents label leakage.
    """
    finished = ledger.where(has_status(COMPLETED, FAILED))
    ended_at = when(
        col("completed_at").isNotNull(), greatest("started_at", "completed_at")
    )
    events = finished.select(
        "id",
        *TABLE_KEY,
        has_status(FAILED).alias("failed"),
        col("migration_type").isin(*REPLACING_MODES).alias("replaces"),
        posexplode(array("started_at", ended_at)).alias("is_answer", "moment"),
    ).where(col("moment").isNotNull())

    order_by = ["moment", "is_answer", "id"]
    is_outcome = col("is_answer") == 1

    def count_outcomes(scope: str) -> dict[str, RunningAggregate]:
        return {
            f"{scope}_failures": running_sum((is_outcome & col("failed")).cast("int")),
            f"{scope}_successes": running_sum(
                (is_outcome & ~col("failed")).cast("int")
            ),
        }

    last_outcome = running_max(when(is_outcome, struct("moment", "id", "failed")))
    table_history = (
        Timeline.of(events, TABLE_KEY, order_by)
        .before(last=last_outcome, **count_outcomes("table"))
        .rows
    )
    database_timeline = Timeline.of(
        table_history, ["source_db"], order_by, sample_from=events
    )
    return (
        database_timeline.before(**count_outcomes("database"))
        .rows.where(~is_outcome)
        .select(
            *("id", col("moment").alias("started_at"), "failed"),
            coalesce_zero(col("last.failed").cast("double")).alias("last_failed"),
            col("last").isNull().cast("double").alias("is_first"),
            _log_odds("table"),
            _log_odds("database"),
            col("replaces").cast("double"),
        )
    )


def fit_failure_model(examples: DataFrame) -> LogisticRegressionModel:
    # Add one all-zero example per class so that the model can be fitted when a class is missing.
    dummy_rows = [
        {"failed": failed, **dict.fromkeys(FEATURES, 0.0)} for failed in (False, True)
    ]
    examples = examples.select("failed", *FEATURES)
    examples = examples.unionByName(
        local_frame(examples.sparkSession, dummy_rows, examples.schema)
    )
    training = examples.select(
        _feature_vector(), col("failed").cast("double").alias("label")
    )
    return LogisticRegression(regParam=0.001, maxIter=15, tol=1e-4).fit(training)


def predict_failures(model: LogisticRegressionModel, examples: DataFrame) -> DataFrame:
    """Score examples with a column expression, which unlike ``transform`` stays in codegen."""
    terms = [
        float(weight) * col(name) for name, weight in zip(FEATURES, model.coefficients)
    ]
    probability = 1 / (1 + exp(-sum(terms, lit(model.intercept))))
    return examples.select("id", "failed", probability.alias("failure_probability"))


def evaluate_failure_predictions(predictions: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC, with ties counted as half, and the Brier score."""
    probability = col("failure_probability")
    failed = col("failed")
    points = predictions.groupBy(probability.alias("score"), lit(0).alias("curve")).agg(
        count_if(failed).alias("failures"),
        count_if(~failed).alias("successes"),
        F.sum((probability - failed.cast("double")) ** 2).alias("squared_error"),
    )
    points = (
        Timeline.of(points, ["curve"], ["score"])
        .through(up_to=running_sum(col("successes")))
        .rows
    )
    successes_below = col("up_to") - col("successes") / 2
    failures = coalesce_zero(F.sum("failures"))
    successes = coalesce_zero(F.sum("successes"))
    return points.withColumn("wins", col("failures") * successes_below).agg(
        (failures + successes).alias("attempts"),
        failures.alias("failures"),
        try_divide(F.sum("wins"), failures.cast("double") * successes).alias(
            "area_under_roc"
        ),
        try_divide(F.sum("squared_error"), failures + successes).alias("brier_score"),
    )


def _log_odds(scope: str) -> Column:
    failures = coalesce_zero(f"{scope}_failures") + _PRIOR_FAILURES
    successes = coalesce_zero(f"{scope}_successes") + _PRIOR_SUCCESSES
    return log(failures / successes).alias(f"{scope}_log_odds")


def _feature_vector() -> Column:
    return array_to_vector(array(*FEATURES)).alias("features")
