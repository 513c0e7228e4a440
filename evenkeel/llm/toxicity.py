"""Score texts for toxicity by matching their clauses against a weighted finite-state grammar.

``abuse_grammar`` defines the weight of each clause. Training on labels adds more abusive words and
a per-pattern weight adjustment, so the model can adapt to a corpus where, for example, quoted abuse
also counts as toxic. Without labels the grammar is used as is. Scoring is one pass with no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property, partial
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from evenkeel.llm import words
from evenkeel.llm.abuse_grammar import CLASS_MARKS, CLASS_WORDS, Kind, grammar
from evenkeel.llm.batches import Columns, map_slices, column_to_numpy, sanitize_utf8
from evenkeel.llm.lexicon import WordList, learn_lexicon
from evenkeel.llm.logistic import LogisticModel, fit_logistic, sigmoid
from evenkeel.llm.ragged import RaggedArray, lists_to_matrix, matrix_to_lists
from evenkeel.llm.training import clean_labels, sample_labelled_rows
from evenkeel.operators.scans import ensure_parallelism
from evenkeel.workspace import ScratchSpace

# Common insults in English, German, French and Spanish, recognized without any training.
COMMON_INSULTS = (
    """asshole bastard dumbass idiot idiots imbecile jerk moron morons stupid
    arschloch dummkopf trottel vollidiot
    abruti connard crétin imbécile
    cabrón estúpido gilipollas idiota imbécil""".split()
)

# A pattern's index encodes its four components as bits, most significant first.
_PATTERN_COMPONENTS = (
    ("", "reported"),
    ("", "negated"),
    ("", "targeted"),
    ("insult", "threat"),
)
PATTERNS = tuple(
    " ".join(filter(None, components)) for components in product(*_PATTERN_COMPONENTS)
)

# Without training, one targeted insult or two untargeted insults classify a text as toxic.
_DEFAULT_CLASSIFIER = LogisticModel(np.array([6.0] + [0.0] * len(PATTERNS)), -4.0)
_PENALTY = 0.2

_SCORES_SCHEMA = (
    "doc_id bigint, score double, "
    "matches array<struct<clause: int, pattern: string, weight: double>>"
)


class Matches(NamedTuple):
    """The text index, zero-based clause index, pattern and features of each insult or threat.

    ``evidence`` is the feature vector: the grammar weight followed by the one-hot encoded pattern,
    all scaled by the strength of the matched word.
    """

    text: np.ndarray
    clause: np.ndarray
    pattern: np.ndarray
    evidence: np.ndarray


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """The strength of each abusive ``WordList`` entry and a classifier over the match features."""

    insults: Mapping[bytes, float] = field(
        default_factory=lambda: {word.encode(): 1.0 for word in COMMON_INSULTS}
    )
    calibration: LogisticModel = _DEFAULT_CLASSIFIER

    def matches(self, texts: pa.Array) -> Matches:
        kinds, strengths = self._classified(texts)
        is_clause_end = (kinds.values == Kind.STOP) | (kinds.values == Kind.PAUSE)
        candidate_positions = _find_candidate_sentences(kinds.values)
        output_ids, weights = grammar().run(kinds.values[candidate_positions])
        kind, negated, reported, targeted = np.array(grammar().output_symbols)[
            output_ids
        ].T

        match_indices = np.flatnonzero((kind == Kind.INSULT) | (kind == Kind.THREAT))
        clause_ends = np.flatnonzero(is_clause_end[candidate_positions])
        clause_ends = clause_ends[np.searchsorted(clause_ends, match_indices)]
        is_threat = kind[match_indices] == Kind.THREAT
        pattern = (
            8 * reported[match_indices]
            + 4 * negated[match_indices]
            + 2 * targeted[clause_ends]
            + is_threat
        )
        features = np.column_stack(
            (
                weights[match_indices] * weights[clause_ends],
                np.eye(len(PATTERNS))[pattern],
            )
        )

        positions = candidate_positions[match_indices]
        all_ends = np.flatnonzero(is_clause_end)
        text_index = np.searchsorted(kinds.offsets, positions, side="right") - 1
        clause_index = np.searchsorted(all_ends, positions) - np.searchsorted(
            all_ends, kinds.offsets[text_index]
        )
        return Matches(
            text_index, clause_index, pattern, features * strengths[positions, None]
        )

    @cached_property
    def _vocabulary(self) -> tuple[WordList, np.ndarray, np.ndarray]:
        """The known words, kinds and strengths, with a trailing default for unknown words."""
        known_words = [
            (word.encode(), kind, 1.0)
            for kind in CLASS_WORDS
            for word in CLASS_WORDS[kind].split()
        ]
        sorted_insults = sorted(
            self.insults, key=lambda entry: (-self.insults[entry], entry)
        )
        known_words += [
            (entry, Kind.ABUSE, self.insults[entry]) for entry in sorted_insults
        ]
        entries, kinds, strengths = zip(*known_words)
        return (
            WordList(entries),
            np.array([*kinds, Kind.WORD]),
            np.array([*strengths, 1.0]),
        )

    def _classified(self, texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
        """Return the kind and strength of each token, appending ``Kind.STOP`` to every text."""
        entries, kinds, strengths = self._vocabulary
        spans = words.split_alphanumeric_words(texts)
        entry_indices = entries.find(spans)
        byte_kinds = _classify_punctuation(spans.texts)
        is_punctuation = byte_kinds >= 0
        byte_kinds[spans.starts] = kinds[entry_indices]
        tokens = spans.texts.with_values(byte_kinds).where(byte_kinds >= 0)
        token_strengths = np.ones(len(tokens.values))
        token_strengths[~is_punctuation[byte_kinds >= 0]] = strengths[entry_indices]
        terminated_kinds = np.insert(tokens.values, tokens.offsets[1:], Kind.STOP)
        token_strengths = np.insert(token_strengths, tokens.offsets[1:], 1.0)
        return (
            RaggedArray.of_lengths(terminated_kinds, tokens.lengths + 1),
            token_strengths,
        )


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_labelled: int = 20_000,
    max_words: int = 20_000,
    seed: int = 0,
) -> ToxicityModel:
    """Learn up to ``max_words`` lexicon entries and the weights from up to ``max_labelled`` texts.

    ``labels`` has the columns ``doc_id`` and ``toxic`` (0 or 1). Null and conflicting labels are
    ignored. Unless both classes are present, the untrained model is returned.
    """
    texts_df = documents.select("doc_id", sanitize_utf8())
    with ScratchSpace(documents.sparkSession, "toxicity") as scratch:
        labels_df = scratch.store(clean_labels(labels, "toxic", texts_df))
        sample_df = ensure_parallelism(
            scratch.store(sample_labelled_rows(texts_df, labels_df, max_labelled, seed))
        )
        model = ToxicityModel(
            {**ToxicityModel().insults, **learn_lexicon(sample_df, max_words)}
        )
        schema = "doc_id bigint, label int, evidence array<double>"
        examples = (
            map_slices(sample_df, partial(_compute_evidence, model), schema)
            .toArrow()
            .sort_by("doc_id")
        )
    if len(examples["label"].unique()) < 2:
        return model
    features = lists_to_matrix(examples["evidence"], 1 + len(PATTERNS))
    calibration, _ = fit_logistic(
        features, column_to_numpy(examples, "label"), _PENALTY, _DEFAULT_CLASSIFIER
    )
    return ToxicityModel(model.insults, calibration)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Score each row's ``text``, returning ``doc_id``, ``score`` (0 to 1) and ``matches``.

    Each match has its ``clause``, its ``pattern`` and the ``weight`` that it adds to the log odds.
    All texts without a match, including null and empty ones, get the same low score. Other columns
    are ignored.
    """
    texts_df = documents.select(col("doc_id").cast("bigint"), sanitize_utf8())
    return map_slices(
        ensure_parallelism(texts_df), partial(_score, model), _SCORES_SCHEMA
    )


def _classify_punctuation(texts: RaggedArray) -> np.ndarray:
    """Return the kind of the punctuation mark starting at each byte, or -1 if there is none."""
    kind_by_code_point = np.full(0x10000, -1, np.int8)
    for kind, marks in CLASS_MARKS.items():
        kind_by_code_point[list(map(ord, marks))] = kind
    byte_kinds = kind_by_code_point[np.minimum(texts.values, 0x7F)]
    starts, _, code_points = words.decode_multibyte_chars(texts.values)
    byte_kinds[starts] = kind_by_code_point[code_points]
    # A STOP already closes a quotation, so a quote mark right after it must not open a new one.
    closing_quotes = (
        np.flatnonzero((byte_kinds[1:] == Kind.QUOTE) & (byte_kinds[:-1] == Kind.STOP))
        + 1
    )
    closing_quotes = closing_quotes[texts.values[closing_quotes - 1] != ord("\n")]
    byte_kinds[np.setdiff1d(closing_quotes, texts.offsets)] = -1
    return byte_kinds


def _find_candidate_sentences(kinds: np.ndarray) -> np.ndarray:
    """Return the token positions of sentences with an abusive or violent word; only these match."""
    boundaries = np.concatenate(([0], np.flatnonzero(kinds == Kind.STOP) + 1))
    trigger_positions = np.flatnonzero((kinds == Kind.ABUSE) | (kinds == Kind.VIOLENCE))
    sentence_indices = np.unique(
        np.searchsorted(boundaries, trigger_positions, side="right") - 1
    )
    return RaggedArray(np.arange(len(kinds)), boundaries).take(sentence_indices).values


def _group_by_text(values: np.ndarray, matches: Matches, num_texts: int) -> RaggedArray:
    return RaggedArray.of_lengths(
        values, np.bincount(matches.text, minlength=num_texts)
    )


def _compute_evidence(model: ToxicityModel, batch: pa.RecordBatch) -> Columns:
    matches = model.matches(batch["text"])
    totals = _group_by_text(matches.evidence, matches, len(batch)).reduce(np.add)
    return {
        "doc_id": batch["doc_id"],
        "label": batch["label"],
        "evidence": matrix_to_lists(totals),
    }


def _score(model: ToxicityModel, batch: pa.RecordBatch) -> Columns:
    matches = model.matches(batch["text"])
    weights = _group_by_text(
        matches.evidence @ model.calibration.weights, matches, len(batch)
    )
    patterns = pa.array(PATTERNS).take(matches.pattern)
    fields = matches.clause.astype(np.int32), patterns, weights.values
    match_structs = pa.StructArray.from_arrays(fields, ("clause", "pattern", "weight"))
    return {
        "doc_id": batch["doc_id"],
        "score": sigmoid(weights.reduce(np.add) + model.calibration.bias),
        "matches": pa.ListArray.from_arrays(weights.offsets, match_structs),
    }
