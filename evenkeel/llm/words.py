"""Vectorized word splitting and hashing that works directly on UTF-8 bytes."""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass, replace
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from evenkeel.llm.ragged import RaggedArray, gather, ranges

SEPARATOR, LETTER, WORD_BY_ITSELF = range(3)

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)

# Scripts written without spaces between words: Thai and Lao, kana, and Han characters.
_UNSPACED_SCRIPT_RANGES = ((0x0E00, 0x0EFF), (0x3040, 0x30FF), (0x3400, 0x9FFF))


@dataclass(frozen=True, eq=False)
class Spans:
    """Ordered, non-empty byte ranges within ``texts``."""

    texts: RaggedArray
    starts: np.ndarray
    lengths: np.ndarray

    def per_text(self, values: np.ndarray) -> RaggedArray:
        """Group ``values``, one per span, by text."""
        return RaggedArray(values, np.searchsorted(self.starts, self.texts.offsets))

    def take(self, indices: np.ndarray) -> Spans:
        return Spans(self.texts, self.starts[indices], self.lengths[indices])

    def cut_to(self, max_length: int) -> Spans:
        return replace(self, lengths=np.minimum(self.lengths, max_length))

    def content(self) -> RaggedArray:
        return gather(self.texts.values, self.starts, self.lengths)

    def hashes(self, seed: int = 0) -> RaggedArray:
        """Return a 64-bit hash of each span, computed over 8-byte blocks."""
        padded = np.concatenate((self.texts.values, np.zeros(8, np.uint8)))
        uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
        hashes = uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(self.lengths, 8)]
        hashes = mix64(
            hashes + (self.lengths + (seed << 32)).view(np.uint64) * _GOLDEN_RATIO_64
        )

        long_spans = np.flatnonzero(self.lengths > 8)
        block_indices = ranges(
            np.ones_like(long_spans), (self.lengths[long_spans] - 1) // 8
        )
        span_indices = long_spans[block_indices.rows]
        byte_offsets = 8 * block_indices.values
        blocks = uint64_view[self.starts[span_indices] + byte_offsets]
        blocks &= _LOW_BYTE_MASKS[
            np.minimum(self.lengths[span_indices] - byte_offsets, 8)
        ]
        blocks += (
            hashes[span_indices].view(np.uint64)
            + byte_offsets.view(np.uint64) * _GOLDEN_RATIO_64
        )
        hashes[long_spans] = block_indices.with_values(mix64(blocks)).reduce(np.add)
        return self.per_text(hashes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit integers and return signed values."""
    values = values.view(np.uint64)
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values.view(np.int64)


def is_ascii_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def is_ascii_alphanumeric(data: np.ndarray) -> np.ndarray:
    lower = data | 0x20
    return ((lower >= ord("a")) & (lower <= ord("z"))) | (
        (data >= ord("0")) & (data <= ord("9"))
    )


def split_on_whitespace(texts: pa.Array) -> Spans:
    """Split texts on ASCII whitespace, lowercasing ASCII letters only."""
    lowercased = RaggedArray.of_texts(pc.ascii_lower(texts))
    return runs(lowercased, ~is_ascii_space(lowercased.values))


def split_alphanumeric_words(texts: pa.Array) -> Spans:
    """Split texts into lowercase runs of letters and digits in any script, dropping punctuation.

    In scripts that are written without spaces, each character counts as a word.
    """
    lowercased = RaggedArray.of_texts(pc.utf8_lower(texts))
    starts, widths, code_points = decode_multibyte_chars(lowercased.values)
    kinds = character_kinds(code_points)
    is_word_byte = is_ascii_alphanumeric(lowercased.values) | (
        lowercased.values >= 0x80
    )
    is_word_byte[
        ranges(starts[kinds == SEPARATOR], widths[kinds == SEPARATOR]).values
    ] = False
    is_standalone = kinds == WORD_BY_ITSELF
    return runs(
        lowercased,
        is_word_byte,
        np.concatenate((starts[is_standalone], (starts + widths)[is_standalone])),
    )


def runs(
    texts: RaggedArray, mask: np.ndarray, split_points: np.ndarray | None = None
) -> Spans:
    """Return the maximal runs of bytes in ``mask``, split at text ends and ``split_points``."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[:-1] & mask[1:]
    continues_run[texts.offsets] = False
    if split_points is not None:
        continues_run[split_points] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    return Spans(texts, starts, np.flatnonzero(mask & ~continues_run[1:]) + 1 - starts)


def decode_multibyte_chars(
    data: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each non-ASCII character's offset, byte width and code point (capped at U+FFFF)."""
    starts = np.flatnonzero(data >= 0xC0)
    first, second, third = (
        data.take(starts + i, mode="clip").astype(np.int64) for i in range(3)
    )
    widths = np.minimum(2 + (first >= 0xE0) + (first >= 0xF0), len(data) - starts)
    two_byte_value = (first & 0x1F) << 6 | second & 0x3F
    code_points = np.select(
        [widths == 2, widths == 3],
        [two_byte_value, two_byte_value << 6 | third & 0x3F],
        0xFFFF,
    )
    return starts, widths, np.minimum(code_points, 0xFFFF)


def character_kinds(code_points: np.ndarray) -> np.ndarray:
    return _kind_table()[code_points]


def shingles(
    words: RaggedArray, width: int, *, keep_short: bool = False
) -> RaggedArray:
    """Hash every sliding window of ``width`` consecutive values in each row, in order.

    With ``keep_short``, a non-empty row shorter than ``width`` yields one shingle of all its values.
    """
    if keep_short:
        pad_lengths = np.where(
            words.lengths > 0, np.maximum(width - words.lengths, 0), 0
        )
        padded = np.insert(words.values, np.repeat(words.offsets[1:], pad_lengths), 0)
        words = RaggedArray.of_lengths(padded, words.lengths + pad_lengths)
    values = words.values.view(np.uint64)
    hashes = values.copy()
    is_full_window = np.ones(len(values), bool)
    for step in range(1, width):
        hashes *= _MULTIPLIERS[0]
        hashes[:-step] += values[step:]
        is_full_window[words.offsets[1:][words.lengths >= step] - step] = False
    return words.with_values(mix64(hashes)).where(is_full_window)


@cache
def _kind_table() -> np.ndarray:
    is_word_char = np.array(
        [
            unicodedata.category(chr(code_point))[0] in "LMN"
            for code_point in range(0x10000)
        ]
    )
    kinds = np.full(len(is_word_char), LETTER, np.uint8)
    for first, last in _UNSPACED_SCRIPT_RANGES:
        kinds[first : last + 1] = WORD_BY_ITSELF
    return np.where(is_word_char, kinds, SEPARATOR)
