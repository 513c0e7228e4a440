"""A document quality classifier learned by co-training (Blum and Mitchell 1998).

One classifier uses only a document's text and the other only its page metadata. In each round
both score the whole unlabelled corpus, and each is refitted with the other's high-confidence
predictions as pseudo-labels. Their scores are calibrated and combined using only true labels, so an
uninformative view gets little weight.

The texts are read once. Scoring runs in the JVM over a materialized feature table, and only
fixed-size samples are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat_ws,
    exp,
    floor,
    inline,
    lit,
    log2,
    pmod,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import NumericType

from evenkeel.functions.columns import named
from evenkeel.llm import quality_features
from evenkeel.llm.batches import Columns, map_slices, column_to_numpy
from evenkeel.llm.logistic import LogisticModel, fit_logistic
from evenkeel.llm.ragged import RaggedArray, lists_to_matrix, matrix_to_lists
from evenkeel.llm.selection import apply_filter_by_id, stratified_sample, without_ids
from evenkeel.llm.training import clean_labels, sample_labelled_rows
from evenkeel.operators.scans import ensure_parallelism
from evenkeel.workspace import ScratchSpace, materialize

CONTENT, METADATA = VIEWS = ("content", "metadata")

_METADATA_SLOTS = 128
_FEATURES_SCHEMA = (
    "doc_id bigint, has_words boolean, content array<float>, metadata array<int>"
)

# Word buckets and metadata slots are numerous and mostly noise, so they get more regularization.
_PENALTIES = {
    CONTENT: np.repeat(
        [1.0, 30.0], [quality_features.NUM_STATISTICS, quality_features.WORD_BUCKETS]
    ),
    METADATA: 30.0,
}

# Lower bound on the standard deviation, so standardization does not amplify near-constant features.
_MIN_FEATURE_SCALE = 0.05


@dataclass(frozen=True)
class CoTrainingOptions:
    """Options for training and applying the classifier.

    Attributes:
        metadata: The columns of the metadata view. Numeric values are bucketed on a log scale.
        max_labelled: The maximum number of labelled documents to train on.
        exchanges: The number of rounds in which the views exchange pseudo-labels.
        pseudo_labels: The increase in the pseudo-label limit per round.
        confidence: The minimum calibrated probability for a prediction to become a pseudo-label.
        threshold: The minimum score required to keep a document.
    """

    metadata: Sequence[str] = ("source", "lang", "n_chars")
    max_labelled: int = 20_000
    exchanges: int = 3
    pseudo_labels: int = 2_000
    confidence: float = 0.95
    threshold: float = 0.5
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """Calibrated ``views``, their ``combination`` and the pseudo-label count each ``received``."""

    views: Mapping[str, LogisticModel]
    combination: LogisticModel
    received: Mapping[str, int]

    def view_log_odds(self, view: str) -> Column:
        weights = lit(self.views[view].weights)
        if view == CONTENT:
            terms = zip_with(view, weights, lambda value, weight: value * weight)
        else:
            terms = transform(view, lambda slot: weights[slot])
        return aggregate(
            terms, lit(self.views[view].bias), lambda acc, term: acc + term
        )

    def scores(self, features: DataFrame) -> DataFrame:
        log_odds_df = features.withColumns(
            {view: self.view_log_odds(view) for view in VIEWS}
        )
        weighted = (
            col(view) * w for view, w in zip(VIEWS, self.combination.weights.tolist())
        )
        combined = _sigmoid(sum(weighted, lit(self.combination.bias)))
        return log_odds_df.select(
            "doc_id",
            when(col("has_words"), combined).otherwise(0.0).alias("score"),
            *(_sigmoid(col(view)).alias(f"{view}_score") for view in VIEWS),
        )


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    options: CoTrainingOptions = CoTrainingOptions(),
) -> DataFrame:
    """Train on ``labels`` (``doc_id``, ``quality`` of 0 or 1) and score all ``documents``.

    Returns:
        One row per input row with ``doc_id``, ``score`` (the probability of good quality), the
        per-view ``content_score`` and ``metadata_score``, and ``kept``. A text that is null or has
        no words scores 0. Null metadata is treated as a separate category. Null and conflicting
        labels are ignored, and without any labels every text scores 0.5. Other columns are ignored.
    """
    with ScratchSpace(documents.sparkSession, "quality") as scratch:
        features = scratch.store(extract_document_features(documents, options))
        scores = co_train(features, labels, options).scores(features)
        is_kept = col("score") >= options.threshold
        return materialize(scores.withColumn("kept", is_kept), "quality-scores")


def drop_low_quality(
    documents: DataFrame,
    labels: DataFrame,
    options: CoTrainingOptions = CoTrainingOptions(),
) -> DataFrame:
    """Drop every id that has a row scoring below the threshold, preserving all columns.

    Rows with a null id are keyed by a hash of their text instead.
    """

    def filter_by_quality(df: DataFrame) -> DataFrame:
        rejected = score_quality(df, labels, options).where(~col("kept"))
        return without_ids(df, rejected.select("doc_id"))

    return apply_filter_by_id(documents, filter_by_quality)


def extract_document_features(
    documents: DataFrame, options: CoTrainingOptions
) -> DataFrame:
    """Compute both views of each document: content features and hashed metadata slots."""
    slots = array(*(_metadata_slot(documents, name) for name in options.metadata))
    inputs = documents.select(
        col("doc_id").cast("bigint"), "text", slots.cast("array<int>").alias(METADATA)
    )
    return map_slices(ensure_parallelism(inputs), _featurize_batch, _FEATURES_SCHEMA)


def co_train(
    features: DataFrame, labels: DataFrame, options: CoTrainingOptions
) -> QualityModel:
    """Fit both views on the materialized output of ``extract_document_features``.

    Pseudo-labels are resampled in each round, so early errors do not persist.
    """
    with ScratchSpace(features.sparkSession, "co-training") as scratch:
        true_labels = scratch.store(clean_labels(labels, "quality", features))
        labelled = sample_labelled_rows(
            features, true_labels, options.max_labelled, options.seed
        )
        labelled = labelled.toArrow().sort_by("doc_id")
        unlabelled = without_ids(features, true_labels.select("doc_id")).where(
            "has_words"
        )
        model = _fit_model(labelled, dict.fromkeys(VIEWS, labelled[:0]))
        for round_number in range(1, options.exchanges + 1):
            size = round_number * options.pseudo_labels
            model = _fit_model(
                labelled, _sample_pseudo_labels(unlabelled, model, size, options)
            )
        return model


def _sample_pseudo_labels(
    unlabelled: DataFrame, model: QualityModel, size: int, options: CoTrainingOptions
) -> dict[str, pa.Table]:
    """For each view, sample documents that the other view classifies with high confidence."""
    predictions = (
        struct(lit(student).alias("pupil"), model.view_log_odds(teacher).alias("odds"))
        for teacher, student in (VIEWS, VIEWS[::-1])
    )
    confident = (
        unlabelled.select("*", inline(array(*predictions)))
        .where(F.abs("odds") >= math.log(options.confidence / (1 - options.confidence)))
        .withColumn("label", (col("odds") > 0).cast("int"))
        .withColumn("lesson", concat_ws(":", "pupil", "label"))
    )
    sample = stratified_sample(
        confident, "lesson", "doc_id", size, options.seed
    ).toArrow()
    return {
        view: sample.filter(column_to_numpy(sample, "pupil") == view) for view in VIEWS
    }


def _fit_model(
    labelled: pa.Table, pseudo_labelled: Mapping[str, pa.Table]
) -> QualityModel:
    labels = column_to_numpy(labelled, "label")
    fitted = {view: _fit_view(view, labelled, pseudo_labelled[view]) for view in VIEWS}
    log_odds = np.column_stack([loo_log_odds for _, loo_log_odds in fitted.values()])
    # If the views were independent given the label, the combined log odds would be their sum
    # minus the prior log odds.
    prior_log_odds = math.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    combination, _ = fit_logistic(
        log_odds, labels, 10.0, LogisticModel(np.ones(2), -prior_log_odds)
    )
    views = {view: model for view, (model, _) in fitted.items()}
    return QualityModel(
        views, combination, {view: len(pseudo_labelled[view]) for view in VIEWS}
    )


def _fit_view(
    view: str, labelled: pa.Table, pseudo_labelled: pa.Table
) -> tuple[LogisticModel, np.ndarray]:
    """Return one view's calibrated model and its leave-one-out log odds for the labelled rows."""
    features = np.vstack(
        (_feature_matrix(view, labelled), _feature_matrix(view, pseudo_labelled))
    )
    if not len(features):
        return LogisticModel(np.zeros(features.shape[1]), 0.0), np.zeros(0)
    labels = np.concatenate(
        (column_to_numpy(labelled, "label"), column_to_numpy(pseudo_labelled, "label"))
    )
    mean = features.mean(axis=0)
    scale = np.maximum(features.std(axis=0), _MIN_FEATURE_SCALE)
    features -= mean
    features /= scale
    raw_model, loo_log_odds = fit_logistic(features, labels, _PENALTIES[view])

    loo_log_odds = loo_log_odds[: len(labelled), None]
    labels = labels[: len(labelled)]
    calibrator, _ = fit_logistic(
        loo_log_odds, labels, 10.0, LogisticModel(np.ones(1), 0.0)
    )
    weights = calibrator.weights[0] * raw_model.weights / scale
    bias = calibrator.weights[0] * raw_model.bias + calibrator.bias - weights @ mean
    return LogisticModel(weights, float(bias)), calibrator.log_odds(loo_log_odds)


def _feature_matrix(view: str, table: pa.Table) -> np.ndarray:
    if view == CONTENT:
        return lists_to_matrix(table[view], quality_features.NUM_FEATURES).astype(
            np.float64
        )
    slots = RaggedArray.of_lists(table[view].combine_chunks())
    matrix = np.zeros((len(table), _METADATA_SLOTS))
    np.add.at(matrix, (slots.rows, slots.values), 1)
    return matrix


def _metadata_slot(documents: DataFrame, name: str) -> Column:
    value = named(name)
    if isinstance(documents.schema[name].dataType, NumericType):
        value = floor(2 * log2(1 + F.abs(value.cast("double"))))
    return pmod(xxhash64(lit(name), value), lit(_METADATA_SLOTS))


def _featurize_batch(batch: pa.RecordBatch) -> Columns:
    features, has_words = quality_features.extract_content_features(batch["text"])
    return {
        "doc_id": batch["doc_id"],
        "has_words": has_words,
        CONTENT: matrix_to_lists(features),
        METADATA: batch[METADATA],
    }


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
