"""Vectorized word list matching, and lexicon learning from labelled texts."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, log, when

from evenkeel.llm import words
from evenkeel.llm.batches import Columns, map_slices, column_to_numpy
from evenkeel.llm.ragged import RaggedArray

# Stem lengths in bytes. A stem matches any longer word that has it as a prefix.
STEM_BYTES = (4, 5, 6, 7)
STEM_MARKER = b"*"

_FILTER_SLOTS = 2**18

# Candidate thresholds: the fraction of a word's documents that are positive, and its log-likelihood
# ratio.
_MIN_PRECISION = 0.5
_MIN_EVIDENCE = 5.0

# Each positive document splits one unit of credit among its top candidates. A word is kept if it
# receives at least _MIN_CREDIT per document that contains it.
_CANDIDATES_PER_DOCUMENT = 64
_MIN_CREDIT = 0.04
_CREDIT_PASSES = 3


class WordList:
    """A list of UTF-8 entries, each a lowercase word or a stem followed by ``STEM_MARKER``."""

    def __init__(self, entries: Sequence[bytes]) -> None:
        self.entries = tuple(entries)
        forms = [entry.removesuffix(STEM_MARKER) for entry in entries]
        lengths = np.array([len(form) for form in forms], np.int64)
        form_bytes = RaggedArray.of_lengths(
            np.frombuffer(b"".join(forms), np.uint8), lengths
        )
        spans = words.Spans(form_bytes, form_bytes.offsets[:-1], lengths)
        is_stem = np.array([entry.endswith(STEM_MARKER) for entry in entries], bool)
        keys = np.where(is_stem, spans.hashes(True).values, spans.hashes(False).values)
        self._order = np.argsort(keys)
        self._keys = keys[self._order]
        self._stem_bytes = np.unique(lengths[is_stem]).tolist()

    def find(self, spans: words.Spans) -> np.ndarray:
        """Return the index of each word's first matching entry, or ``len(entries)`` if none."""
        occupied = np.zeros(_FILTER_SLOTS, bool)
        occupied[self._keys & (_FILTER_SLOTS - 1)] = True
        entry_indices = np.full(len(spans.starts), len(self.entries))
        for word_indices, forms, is_stem in _iter_word_forms(spans, self._stem_bytes):
            keys = forms.hashes(is_stem).values
            candidates = np.flatnonzero(occupied[keys & (_FILTER_SLOTS - 1)])
            positions = np.minimum(
                np.searchsorted(self._keys, keys[candidates]), len(self._keys) - 1
            )
            is_match = self._keys[positions] == keys[candidates]
            np.minimum.at(
                entry_indices,
                word_indices[candidates[is_match]],
                self._order[positions[is_match]],
            )
        return entry_indices


def learn_lexicon(labelled: DataFrame, max_entries: int) -> dict[bytes, float]:
    """Return the entries in ``text`` that predict ``label`` 1, mapped to their smoothed precision.

    ``labelled`` must be a materialized sample of bounded size. A rare word can look predictive just
    because it occurs in one positive text or its duplicates. To correct for this, each positive
    text splits one unit of credit among its candidates in proportion to their total credit, and
    candidates with too little credit are pruned.
    """
    num_texts, num_positive = labelled.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    if not 0 < num_positive < num_texts:
        return {}
    counts = (
        map_slices(
            labelled, _count_entries, "entry binary, texts bigint, positive bigint"
        )
        .groupBy("entry")
        .agg(F.sum("texts").alias("texts"), F.sum("positive").alias("positive"))
    )
    base_rate = num_positive / num_texts
    precision = col("positive") / col("texts")
    evidence = col("texts") * (
        _log_likelihood_term(precision, base_rate)
        + _log_likelihood_term(1 - precision, 1 - base_rate)
    )
    candidates = (
        counts.withColumn("evidence", evidence)
        .where(
            (precision > max(base_rate, _MIN_PRECISION)) & (evidence >= _MIN_EVIDENCE)
        )
        .orderBy(desc("evidence"), F.length("entry"), "entry")
        .limit(max_entries)
        .toArrow()
    )
    if not len(candidates):
        return {}
    word_list = WordList(candidates["entry"].to_pylist())
    doc_entries = map_slices(
        labelled.where("label = 1"), partial(_top_entries, word_list), "e array<long>"
    )
    doc_entries = RaggedArray.of_lists(doc_entries.toArrow()["e"].combine_chunks())
    total_credit = column_to_numpy(candidates, "evidence")
    for _ in range(_CREDIT_PASSES):
        weights = doc_entries.with_values(total_credit[doc_entries.values])
        credits = weights.values / weights.reduce(np.add)[doc_entries.rows]
        total_credit = np.bincount(doc_entries.values, credits, len(total_credit))
    text_counts = column_to_numpy(candidates, "texts")
    positive_counts = column_to_numpy(candidates, "positive")
    selected = np.flatnonzero(total_credit >= _MIN_CREDIT * (text_counts + 1))
    return {
        word_list.entries[i]: float(positive_counts[i] / (text_counts[i] + 1))
        for i in selected
    }


def _iter_word_forms(
    spans: words.Spans, stem_bytes: Sequence[int]
) -> Iterator[tuple[np.ndarray, words.Spans, bool]]:
    """Yield ``(word_indices, forms, is_stem)`` for whole words, then for each stem length."""
    yield np.arange(len(spans.starts)), spans, False
    for length in stem_bytes:
        word_indices = np.flatnonzero(spans.lengths > length)
        yield word_indices, spans.take(word_indices).cut_to(length), True


def _count_entries(batch: pa.RecordBatch) -> Columns:
    labels = column_to_numpy(batch, "label")
    entries = []
    text_counts = []
    positive_counts = []
    for _, forms, is_stem in _iter_word_forms(
        words.split_alphanumeric_words(batch["text"]), STEM_BYTES
    ):
        _, first_indices, form_ids = np.unique(forms.hashes().values, True, True)
        distinct_ids = forms.per_text(form_ids).distinct()
        text_counts.append(
            np.bincount(distinct_ids.values, minlength=len(first_indices))
        )
        positive_counts.append(
            np.bincount(
                distinct_ids.values[labels[distinct_ids.rows] == 1],
                minlength=len(first_indices),
            )
        )
        entry_bytes = forms.take(first_indices).content()
        if is_stem:
            marked_bytes = np.insert(
                entry_bytes.values, entry_bytes.offsets[1:], ord(STEM_MARKER)
            )
            entry_bytes = RaggedArray.of_lengths(marked_bytes, entry_bytes.lengths + 1)
        entries.append(entry_bytes.to_texts().cast(pa.binary()))
    return {
        "entry": pa.concat_arrays(entries),
        "texts": np.concatenate(text_counts),
        "positive": np.concatenate(positive_counts),
    }


def _top_entries(entries: WordList, batch: pa.RecordBatch) -> Columns:
    spans = words.split_alphanumeric_words(batch["text"])
    matches = spans.per_text(entries.find(spans))
    matches = matches.where(matches.values < len(entries.entries)).distinct()
    ranks = np.arange(len(matches.values)) - matches.offsets[matches.rows]
    return {"e": matches.where(ranks < _CANDIDATES_PER_DOCUMENT).to_lists()}


def _log_likelihood_term(observed: Column, expected: float) -> Column:
    return when(observed > 0, observed * log(observed / expected)).otherwise(0.0)
