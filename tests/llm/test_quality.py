"""Tests for the co-trained quality classifier on documents with held-out labels."""

import random

import numpy as np
import pytest

from evenkeel.llm import quality
from evenkeel.llm.logistic import fit_logistic, sigmoid
from evenkeel.llm.quality import CoTrainingOptions, drop_low_quality, score_quality
from evenkeel.workspace import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.support import to_multiset, index_by_key, frame

LABEL_SCHEMA = "doc_id long, quality int"
ONE_EXCHANGE = CoTrainingOptions(exchanges=1)


def random_prose_words(rng, count):
    return [
        "".join(rng.choices("etaoinshrdlu", k=rng.randrange(2, 8)))
        for _ in range(count)
    ]


def corpus(size):
    """Generate synthetic prose where every third document is spam, mostly from two sources."""
    rng, rows = random.Random(0), []
    for doc_id in range(size):
        words = random_prose_words(rng, rng.randrange(20, 200))
        spam_texts = [
            " | ".join(words),
            "!! ".join(words).upper(),
            " ".join(words[:3] * 30),
        ]
        is_high_quality = doc_id % 3 > 0
        sources = (
            ("news", "wiki")
            if is_high_quality == (rng.random() > 0.01)
            else ("spam", "farm")
        )
        text = " ".join(words) + "." if is_high_quality else rng.choice(spam_texts)
        rows.append((doc_id, text, "en", rng.choice(sources)))
    return rows


def make_labels(spark, count, extra_rows=()):
    return frame(
        spark, [*((n, int(n % 3 > 0)) for n in range(count)), *extra_rows], LABEL_SCHEMA
    )


def test_scores_unlabelled_documents_accurately_and_confidently(spark):
    scores_df = score_quality(documents(spark, corpus(900)), make_labels(spark, 150))
    held_out = scores_df.where("doc_id >= 150").collect()
    assert len(held_out) == 750
    assert np.mean([row.kept == (row.doc_id % 3 > 0) for row in held_out]) >= 0.99
    assert np.mean([(row.score - (row.doc_id % 3 > 0)) ** 2 for row in held_out]) < 0.01


def test_metadata_view_learns_new_source_from_text_view_pseudo_labels(spark):
    rows = [
        (n, text, lang, "unheard of" if n >= 300 and n % 3 == 0 else source)
        for n, text, lang, source in corpus(900)
    ]
    features_df = materialize(
        quality.extract_document_features(documents(spark, rows), ONE_EXCHANGE), "test"
    )
    mean_scores = []
    for exchanges in (0, 2):
        options = CoTrainingOptions(
            exchanges=exchanges, pseudo_labels=200, max_labelled=250
        )
        model = quality.co_train(features_df, make_labels(spark, 300), options)
        new_source_df = model.scores(features_df).where(
            "doc_id >= 300 AND doc_id % 3 = 0"
        )
        mean_scores.append(
            np.mean([row.metadata_score for row in new_source_df.collect()])
        )
    assert mean_scores[1] < 0.15 and mean_scores[0] > 0.3
    assert min(model.received.values()) > 0 and sum(model.received.values()) <= 400


def test_quality_filter_handles_edge_case_rows(crowded_spark):
    long_row = (
        100,
        " ".join(random_prose_words(random.Random(1), 150_000)),
        "en",
        "news",
    )
    rows = (
        corpus(90)
        + corpus(3)
        + [long_row, (None, corpus(2)[1][1]), *enumerate(EDGE_CASE_TEXTS[:3], 200)]
    )
    low_quality_null_id_rows = [(None, corpus(1)[0][1]), (None, None)]
    labels_df = make_labels(
        crowded_spark, 80, [(None, 1), (85, None), (1, 0), (999, 1), (200, 1)]
    )
    filtered_df = drop_low_quality(
        documents(crowded_spark, rows + low_quality_null_id_rows),
        labels_df,
        ONE_EXCHANGE,
    )
    expected = [row for row in rows if row[0] is None or (row[0] % 3 and row[0] < 200)]
    assert to_multiset(filtered_df) == to_multiset(documents(crowded_spark, expected))


def test_keeps_all_non_blank_texts_without_labels(spark):
    df = documents(spark, enumerate(EDGE_CASE_TEXTS))
    scores_df = score_quality(df, make_labels(spark, 0), ONE_EXCHANGE)
    actual = [
        (row["score"], row["kept"])
        for _, row in sorted(index_by_key(scores_df, "doc_id").items())
    ]
    assert actual == [(0.0, False)] * 3 + [(0.5, True)] * 5
    assert (
        score_quality(
            documents(spark, []), make_labels(spark, 9), ONE_EXCHANGE
        ).collect()
        == []
    )


def test_leave_one_out_log_odds_approximate_exact_refits():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(80, 5))
    labels = (rng.random(80) < sigmoid(2 * features[:, 0])).astype(int)
    refit_log_odds = [
        fit_logistic(np.delete(features, row, 0), np.delete(labels, row))[0].log_odds(
            features[row]
        )
        for row in range(80)
    ]
    assert fit_logistic(features, labels)[1] == pytest.approx(refit_log_odds, abs=0.06)
