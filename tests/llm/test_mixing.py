"""Tests for water-filling against hand-computed targets and for sampling against the plan."""

import random
import re
from collections import Counter

import pytest

from evenkeel.llm.mixing import (
    assign_cyclic_weights,
    compute_document_sizes,
    plan_mixture,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.support import to_multiset, frame, get_plan_text

SIZE_SCHEMA = "doc_id int, source string, size long"
WEIGHT_SCHEMA = "source string, weight double"


@pytest.mark.parametrize(
    "scale, targets",
    [
        (0.1, [50, 25, 25, 0]),
        # Redistributing the excess from a pushes b over its cap, so c gets the excess from both.
        (0.8, [200, 240, 360, 0]),
        (3.0, [200, 240, 1400, 0]),
    ],
)
def test_redistributes_excess_until_no_source_exceeds_its_cap(spark, scale, targets):
    totals = {"a": 100, "b": 120, "c": 700, "unweighted": 80}
    rows = [(name, 5) for name, total in totals.items() for _ in range(total // 5)]
    sizes_df = frame(spark, [(n, *row) for n, row in enumerate(rows)], SIZE_SCHEMA)
    weights_df = frame(
        spark, [("a", 2), ("b", 1), ("c", 1), ("absent", 9)], WEIGHT_SCHEMA
    )
    report_df = plan_mixture(sizes_df, weights_df, scale=scale, max_epochs=2).report(
        sizes_df
    )
    source_totals = sorted(report_df.groupBy("source", "target").sum("taken").collect())
    assert [target for _, target, _ in source_totals] == pytest.approx(targets)
    assert [sampled_size for *_, sampled_size in source_totals] == targets


def test_sample_approximates_targets_and_is_deterministic_per_seed(either_spark):
    rng = random.Random(0)
    sources = ["hot"] * 5 + ["Z", "a", "a", "é", "\U0001f600", None]
    rows = [
        (n, "w " * int(rng.lognormvariate(3, 1.2)), None, rng.choice(sources))
        for n in range(900)
    ]
    rows += (
        rows[:5]
        + [(None, text, None, "a") for text in EDGE_CASE_TEXTS]
        + [(999, "", None, "blank")]
    )

    def build_mixture(df, seed):
        sizes_df = compute_document_sizes(df)
        weights_df = assign_cyclic_weights(sizes_df, (3, 1, 2))
        return (
            plan_mixture(sizes_df, weights_df, scale=1.2, max_epochs=2, seed=seed),
            sizes_df,
        )

    df = documents(either_spark, rows)
    mixture, sizes_df = build_mixture(df, 0)
    expected_weights = {
        "Z": 3,
        "a": 1,
        "blank": 2,
        "hot": 3,
        "é": 1,
        "\U0001f600": 2,
        None: 3,
    }
    assert to_multiset(mixture.sources.select("source", "weight")) == to_multiset(
        expected_weights.items()
    )

    report = mixture.report(sizes_df).collect()
    sampled_sizes = Counter()
    repetitions = Counter()
    for row in report:
        assert row.taken == row.repetitions * row.size <= 2 * row.size
        sampled_sizes[row.source, row.target] += row.taken
        repetitions[row.doc_id,] += row.repetitions
    assert len(report) == len(rows)
    assert sum(target for _, target in sampled_sizes) == pytest.approx(
        1.2 * sum(r.size for r in report)
    )
    assert all(
        word_count == pytest.approx(target, rel=0.01)
        for (_, target), word_count in sampled_sizes.items()
    )

    sample_df = mixture.sample(df)
    assert to_multiset(sample_df.select("doc_id")) == +repetitions and set(
        to_multiset(sample_df)
    ) <= set(to_multiset(df))
    assert not re.search("Python|Arrow|hashpartitioning", get_plan_text(sample_df))
    assert to_multiset(
        build_mixture(df.repartition(5), 0)[0].sample(df)
    ) == to_multiset(sample_df)
    assert to_multiset(build_mixture(df, 1)[0].sample(df)) != to_multiset(sample_df)


def test_document_size_counts_words_split_on_ascii_whitespace(spark):
    sizes_df = compute_document_sizes(
        documents(spark, enumerate([*EDGE_CASE_TEXTS, "w\x0b" * 300_000]))
    )
    assert [row.size for row in sorted(sizes_df.collect())] == [
        0,
        0,
        0,
        1,
        1,
        1,
        4,
        1,
        300_000,
    ]


def test_empty_input_returns_empty_mixture(spark):
    sizes_df = compute_document_sizes(documents(spark, []))
    mixture = plan_mixture(
        sizes_df, assign_cyclic_weights(sizes_df, [1]), scale=1, max_epochs=1
    )
    assert mixture.report(sizes_df).collect() == []
