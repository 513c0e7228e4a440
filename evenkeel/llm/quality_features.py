"""Text features for the quality classifier: composition, repetition and a hashed bag of words."""

import numpy as np
import pyarrow as pa

from evenkeel.llm import words
from evenkeel.llm.ragged import RaggedArray

WORD_BUCKETS = 64

_BYTE_CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t",
    b"\n",
    b".",
    b",;:",
    b"!?",
    b"\"'()-",
    b"|/\\<>[]{}=_~^`",
    b"#$%&*+@",
)
_CLASS_OF_BYTE = np.array(
    [
        next((i for i, c in enumerate(_BYTE_CLASSES, 1) if byte in c), 0)
        for byte in range(256)
    ]
)
_NGRAM_SIZES = (1, 2, 4, 8)
_SHORT_WORD_BYTES = 3
_LONG_WORD_BYTES = 24

NUM_STATISTICS = 2 * (1 + len(_BYTE_CLASSES)) + len(_NGRAM_SIZES) + 8
NUM_FEATURES = NUM_STATISTICS + WORD_BUCKETS


def extract_content_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return ``NUM_FEATURES`` features for each full text and a mask of the texts with words."""
    data = RaggedArray.of_texts(texts)
    spans = words.split_on_whitespace(texts)
    word_hashes = spans.hashes()
    line_hashes = words.runs(data, data.values != ord("\n")).hashes()
    class_counts = _histogram(data, _CLASS_OF_BYTE[data.values], 1 + len(_BYTE_CLASSES))
    ratios = np.column_stack(
        (
            _share(class_counts, data.lengths[:, None]),
            np.minimum(_share(class_counts, word_hashes.lengths[:, None]), 1),
            *(_duplicate_ratio(words.shingles(word_hashes, n)) for n in _NGRAM_SIZES),
            _duplicate_ratio(line_hashes),
            _share(word_hashes.count(word_hashes.repeats()), word_hashes.lengths),
            _share(word_hashes.count(spans.lengths == 1), word_hashes.lengths),
            _share(
                word_hashes.count(spans.lengths <= _SHORT_WORD_BYTES),
                word_hashes.lengths,
            ),
            _share(
                word_hashes.count(spans.lengths >= _LONG_WORD_BYTES),
                word_hashes.lengths,
            ),
        )
    )
    bytes_per_word = _share(data.lengths, word_hashes.lengths)
    words_per_line = _share(word_hashes.lengths, line_hashes.lengths)
    sizes = np.column_stack((word_hashes.lengths, bytes_per_word, words_per_line))
    term_freqs = _share(
        _histogram(word_hashes, word_hashes.values % WORD_BUCKETS, WORD_BUCKETS),
        sizes[:, :1],
    )
    features = np.column_stack((np.sqrt(ratios), np.log1p(sizes), np.sqrt(term_freqs)))
    return features.astype(np.float32), word_hashes.lengths > 0


def _histogram(items: RaggedArray, bins: np.ndarray, n_bins: int) -> np.ndarray:
    return np.bincount(
        items.rows * n_bins + bins, minlength=len(items) * n_bins
    ).reshape(-1, n_bins)


def _duplicate_ratio(items: RaggedArray) -> np.ndarray:
    return _share(items.lengths - items.distinct().lengths, items.lengths)


def _share(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
