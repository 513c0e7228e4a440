"""Greedy string tiling with running Karp-Rabin matching (Wise 1993)."""

from __future__ import annotations

from copy import copy
from typing import NamedTuple

import numpy as np

from evenkeel.llm.ragged import gather, ranges

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 2**64)


class Tile(NamedTuple):
    """A matching span of the pattern and the text, with zero-based token offsets."""

    pattern_start: int
    text_start: int
    length: int


class _TokenSequence:
    """A token sequence whose unmarked windows of any length are hashed in linear time."""

    def __init__(self, tokens: np.ndarray) -> None:
        self.tokens = tokens
        self._unmarked = np.arange(len(tokens))
        self._sums = np.zeros(len(tokens) + 1, np.uint64)
        np.cumsum(
            tokens.view(np.uint64) * _powers(_BASE, len(tokens)), out=self._sums[1:]
        )
        self._shifts = _powers(_INVERSE_BASE, len(tokens))

    def __len__(self) -> int:
        return len(self._unmarked)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and Karp-Rabin hash of every unmarked window."""
        ends = self._unmarked[length - 1 :] + 1
        starts = self._unmarked[: len(ends)]
        starts = starts[ends - starts == length]
        return (
            starts,
            (self._sums[starts + length] - self._sums[starts]) * self._shifts[starts],
        )

    def mark(self, start: int, length: int) -> None:
        outside_span = (self._unmarked < start) | (self._unmarked >= start + length)
        self._unmarked = self._unmarked[outside_span]

    def within(self, starts: np.ndarray, length: int) -> _TokenSequence:
        """Return a copy with every token outside the given windows marked."""
        restricted = copy(self)
        restricted._unmarked = np.unique(
            ranges(starts, np.full(len(starts), length)).values
        )
        return restricted


class Tiler:
    """Tiles one text with any number of patterns. Tokens must be well-mixed 64-bit integers.

    The text is indexed once, so the cost per pattern scales with its overlap with the text.
    """

    def __init__(self, text: np.ndarray, min_length: int) -> None:
        self._text = _TokenSequence(text)
        self._min_length = min_length
        _, seed_hashes = self._text.windows(min_length)
        self._places = np.argsort(seed_hashes)
        self._seeds = seed_hashes[self._places]

    def tiles(self, pattern: np.ndarray) -> list[Tile]:
        """Repeatedly tile the longest match of unmarked tokens, down to the minimum length.

        Ties are broken by earliest position in the pattern, then in the text. Match lengths are
        found by binary search, so repetitive sequences cost no more than others. Tokens are
        compared before a tile is added, to rule out hash collisions.
        """
        pattern_seq = _TokenSequence(pattern)
        min_length = self._min_length
        seed_hashes = np.unique(pattern_seq.windows(min_length)[1])
        lo, hi = (
            np.searchsorted(self._seeds, seed_hashes, side)
            for side in ("left", "right")
        )
        text_seq = self._text.within(
            gather(self._places, lo, hi - lo).values, min_length
        )

        tiles = []
        max_length = min(len(pattern_seq), len(text_seq))
        while (
            length := _longest_match(pattern_seq, text_seq, min_length, max_length)
        ) >= min_length:
            tiles += _mark_matches(pattern_seq, text_seq, length)
            max_length = min(length - 1, len(pattern_seq), len(text_seq))
        return tiles


def _longest_match(
    pattern: _TokenSequence, text: _TokenSequence, min_length: int, max_length: int
) -> int:
    best_length = min_length - 1
    while best_length < max_length:
        length = (best_length + max_length + 1) // 2
        if _isin_sorted(text.windows(length)[1], pattern.windows(length)[1]).any():
            best_length = length
        else:
            max_length = length - 1
    return best_length


def _mark_matches(
    pattern: _TokenSequence, text: _TokenSequence, length: int
) -> list[Tile]:
    (pattern_starts, pattern_hashes), (text_starts, text_hashes) = pattern.windows(
        length
    ), text.windows(length)
    has_match = _isin_sorted(pattern_hashes, text_hashes)
    tiles = []
    for pattern_start, window_hash in zip(
        pattern_starts[has_match].tolist(), pattern_hashes[has_match]
    ):
        if tiles and pattern_start < tiles[-1].pattern_start + length:
            continue
        window_tokens = pattern.tokens[pattern_start : pattern_start + length]
        for text_start in text_starts[text_hashes == window_hash]:
            if np.array_equal(
                window_tokens, text.tokens[text_start : text_start + length]
            ):
                tiles.append(Tile(pattern_start, int(text_start), length))
                pattern.mark(pattern_start, length)
                text.mark(text_start, length)
                non_overlapping = np.abs(text_starts - text_start) >= length
                text_starts = text_starts[non_overlapping]
                text_hashes = text_hashes[non_overlapping]
                break
    return tiles


def _isin_sorted(values: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    if not len(candidates):
        return np.zeros(len(values), bool)
    candidates = np.sort(candidates)
    return candidates.take(np.searchsorted(candidates, values), mode="clip") == values


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
