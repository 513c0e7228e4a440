"""Tests for the byte network's gradients, windowing and accuracy on held-out synthetic text."""

import random

import numpy as np
import pyarrow as pa
import pytest

from evenkeel.llm.byte_network import (
    PADDING,
    Architecture,
    ByteNetwork,
    initialize_network,
)
from evenkeel.llm.language import identify_language, text_windows, train_language_model
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.support import to_multiset

# The first two languages have identical letter frequencies and differ only in letter order.
SYLLABLES = {"ab": "ka to ni su", "ba": "ko tu na si", "cy": "жа до ри му"}


def random_sentence(rng, language, num_words):
    return " ".join(
        "".join(rng.choices(SYLLABLES[language].split(), k=3)) for _ in range(num_words)
    )


def corpus(ids):
    rng = random.Random(ids[0])
    languages = rng.choices(list(SYLLABLES), weights=[8, 1, 1], k=len(ids))
    return [
        (n, random_sentence(rng, language, rng.randrange(2, 60)), language)
        for n, language in zip(ids, languages)
    ]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [
        (None, "kato", "ab"),
        (900, "ka ka", None),
        (901, None, "xx"),
        (902, "123", "yy"),
    ]
    train_df = documents(spark, corpus(range(600)) + edge_case_rows)
    return train_language_model(
        train_df, max_documents=200, shape=Architecture(steps=120)
    )


def test_identifies_language_of_held_out_texts(spark, model):
    held_out = corpus(range(1000, 1300))
    result_df = identify_language(
        documents(spark, [(n, text, "ab") for n, text, _ in held_out]), model
    )
    assert model.languages == ("ab", "ba", "cy")
    assert to_multiset(result_df.drop("score")) == to_multiset(
        (n, language) for n, _, language in held_out
    )
    assert result_df.where("score NOT BETWEEN 0.5 AND 1").isEmpty()


def test_scores_full_text_and_marks_text_without_letters_undetermined(spark, model):
    rng = random.Random(0)
    long_text = (
        random_sentence(rng, "ab", 20_000) + random_sentence(rng, "ba", 80_000).upper()
    )
    texts = [*EDGE_CASE_TEXTS[:3], "12 !? \U0001f600"]
    result_df = identify_language(
        documents(spark, [(None, t) for t in texts] + [(1, long_text)] * 2), model
    )
    assert to_multiset(result_df.where("doc_id IS NULL")) == {(None, "und", 0.0): 4}
    assert [row[1:] for row in result_df.where("doc_id = 1").collect()] == [
        ("ba", pytest.approx(0.8, abs=0.02))
    ] * 2


def test_empty_training_set_predicts_undetermined(spark, model):
    empty_model = train_language_model(documents(spark, []))
    assert to_multiset(
        identify_language(documents(spark, [(1, "ka")]), empty_model)
    ) == {(1, "und", 0.0): 1}
    assert identify_language(documents(spark, []), model).collect() == []


def test_windows_cover_all_ngrams_without_crossing_text_boundaries():
    architecture = Architecture(window=8, widths=(3,))
    texts = ["abcdefghijklmnopqrstuvwxyz"[:length] for length in range(27)]
    for text, windows in zip(
        texts, text_windows(pa.array(texts), architecture), strict=True
    ):
        decoded = [
            bytes(window).rstrip(bytes([PADDING])).decode() for window in windows
        ]
        assert all(window in text for window in decoded)
        assert all(
            any(text[i : i + 3] in window for window in decoded)
            for i in range(len(text))
        )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    architecture = Architecture(window=12, filters_per_width=3)
    network = ByteNetwork(
        *(
            param.astype(np.float64)
            for param in initialize_network(3, architecture, rng)
        )
    )
    windows = rng.integers(20, size=(6, 12), dtype=np.uint8)
    classes = rng.integers(3, size=6)

    def compute_loss(name, step):
        perturbed = network._replace(**{name: getattr(network, name) + step})
        return -np.log(perturbed.probabilities(windows)[np.arange(6), classes]).mean()

    for name, gradient in network.gradients(windows, classes)._asdict().items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        step *= network.kernel != 0 if name == "kernel" else 1
        central_difference = (compute_loss(name, step) - compute_loss(name, -step)) / 2
        assert (gradient * step).sum() == pytest.approx(central_difference, rel=1e-4)
