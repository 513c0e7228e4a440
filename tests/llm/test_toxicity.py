"""Tests for the abuse grammar and supervised toxicity training. All abusive texts are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from evenkeel.llm.abuse_grammar import CASCADE, Kind, Token, grammar
from evenkeel.llm.toxicity import (
    PATTERNS,
    ToxicityModel,
    score_toxicity,
    train_toxicity,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_words
from tests.support import index_by_key, frame

LABEL_SCHEMA = "doc_id long, toxic int"

# Each case is (text, expected patterns, is_toxic).
CLAUSES = [
    ("You are an IDIOT.", ["targeted insult"], True),
    ("Idiot, you say?", ["insult"], False),
    ("You are not an idiot.", ["negated targeted insult"], False),
    ("Not now, you idiot", ["targeted insult"], True),
    ("She said that you are an idiot.", ["reported targeted insult"], False),
    (
        'He wrote "you idiot." You moron!',
        ["reported targeted insult", "targeted insult"],
        True,
    ),
    ("“Moron” is rude", ["reported insult"], False),
    ("stupid moron", ["insult", "insult"], True),
    ("I will kill you.", ["targeted threat"], True),
    ("Ich werde dich umbringen", ["targeted threat"], True),
    ("Ich werde dich morgen umbringen", ["targeted threat"], True),
    ("Te voy a matar", ["targeted threat"], True),
    ("Je vais vous tuer", ["targeted threat"], True),
    ("No te voy a matar", ["negated targeted threat"], False),
    ("Will you kill the process?", [], False),
    ("You weren't stupid", ["negated targeted insult"], False),
    ("I will kill the old process for you.", [], False),
    ("I will never hurt you.", ["negated targeted threat"], False),
    ("He shouted: I'll shoot them", ["reported targeted threat"], False),
]


@pytest.mark.parametrize("text, patterns, _", CLAUSES)
def test_clauses_match_expected_patterns(text, patterns, _):
    matches = ToxicityModel().matches(pa.array(['never say "you', text]))
    assert [PATTERNS[pattern_id] for pattern_id in matches.pattern] == patterns


def test_score_depends_on_clause_context(spark):
    df = documents(spark, enumerate(text for text, *_ in CLAUSES))
    scores = index_by_key(score_toxicity(df), "doc_id")
    assert [scores[n]["score"] >= 0.3 for n in sorted(scores)] == [
        is_toxic for *_, is_toxic in CLAUSES
    ]
    assert [match["clause"] for match in scores[5]["matches"]] == [0, 1]


def test_composed_transducer_matches_sequential_application():
    kinds = np.random.default_rng(0).integers(Kind.INSULT, size=5000)
    tokens = [Token(Kind(kind)) for kind in kinds]
    weights = np.ones(len(kinds))
    for transducer in CASCADE:
        state = transducer.start
        for i, token in enumerate(tokens):
            state, tokens[i], weight = transducer.arc(state, token)
            weights[i] *= weight
    output_ids, composed_weights = grammar().run(kinds)
    assert [grammar().output_symbols[symbol_id] for symbol_id in output_ids] == tokens
    assert composed_weights == pytest.approx(weights)
    assert {transitions[Kind.STOP] for transitions in grammar().next_state} == {0}


def test_learns_new_insults_but_not_co_occurring_benign_words(either_spark):
    rng, texts = random.Random(0), []
    slurs = [
        "grok",
        "blarg",
        *(f"zorbl{suffix}" for suffix in "abcdefghijklmnopqrstuvwxyz"),
    ]
    for doc_id in range(1200):
        words = random_words(rng, 60, 3000) + rng.sample(slurs, 2 * (doc_id % 8 == 0))
        texts.append((doc_id, " ".join(rng.sample(words, len(words)))))
    benign_text = " ".join(f"{n}bystander" for n in range(100))
    texts += [(-8 * n, f"{benign_text} grok blarg") for n in range(1, 16)] + [
        (1201, benign_text)
    ]
    df = documents(either_spark, texts)
    labels_df = frame(
        either_spark, [(n, int(n % 8 == 0)) for n, _ in texts if n < 800], LABEL_SCHEMA
    )
    model = train_toxicity(df, labels_df, max_labelled=700)
    held_out = score_toxicity(df, model).where("doc_id >= 800").collect()
    assert len(held_out) == 401
    assert [
        row.doc_id for row in held_out if (row.score >= 0.3) != (row.doc_id % 8 == 0)
    ] == []


@pytest.mark.parametrize(
    "labels", [[], [(None, 1), (0, None), (1, 0), (3, 0), (3, 1), (50, 1)]]
)
def test_handles_edge_case_rows_and_labels(spark, labels):
    long_row = (50, "word " * 300_000 + "you moron")
    df = documents(spark, [*enumerate(EDGE_CASE_TEXTS), long_row, long_row, (None, "")])
    scores = score_toxicity(
        df, train_toxicity(df, frame(spark, labels, LABEL_SCHEMA))
    ).collect()
    assert [row.doc_id for row in scores if row.score >= 0.3] == [50, 50]
    assert (len(scores), len({row.score for row in scores})) == (11, 2)


def test_empty_input_returns_no_scores(spark):
    df = documents(spark, [])
    assert score_toxicity(
        df, train_toxicity(df, frame(spark, [(1, 1)], LABEL_SCHEMA))
    ).isEmpty()
