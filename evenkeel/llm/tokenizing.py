"""Encode texts with a ``tokenizers`` vocabulary, caching the token ids of frequent words.

A byte-level BPE tokenizer pre-tokenizes its input with a fixed regex and never merges across the
splits. Texts are therefore split into pieces at positions where that regex is guaranteed to split,
only cache misses are sent to the tokenizer, and the ids are reassembled with array operations. The
result is identical to encoding each text whole, which is the fallback for all other tokenizers.
"""

import json
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from evenkeel.llm import words
from evenkeel.llm.ragged import RaggedArray, gather

_PUNCTUATION = b".,;:!?)"

# Concatenate up to this many uncached pieces to amortize the tokenizer's per-text overhead.
_PIECES_PER_TEXT = 64


class Encoder:
    """Encodes texts as token ids. Each task uses its own instance.

    Args:
        definition: Contents of a tokenizer's JSON file.
        special_as_text: Whether to encode special token strings in the input as plain text.
        slots: Cache capacity in pieces; each slot takes 40 bytes.
    """

    def __init__(
        self, definition: str, special_as_text: bool = False, slots: int = 2**21
    ) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = special_as_text
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _token_bytes(json.loads(definition))
        self._keys = np.zeros((slots, 2), np.int64)
        self._places = np.zeros((slots, 2), np.int32)
        self._pool = np.empty(4 * slots, np.int32)
        self._used = 0

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return each text's token ids without adding special tokens. A null text yields no ids."""
        text_bytes = RaggedArray.of_texts(texts)
        if self._token_bytes is None:
            return self._encode_whole(text_bytes)
        is_start = np.append(_find_safe_splits(text_bytes.values), True)
        is_start[text_bytes.offsets] = True
        boundaries = np.flatnonzero(is_start)
        ids = self._encode_pieces(
            words.Spans(text_bytes, boundaries[:-1], np.diff(boundaries))
        )
        return RaggedArray(
            ids.values, ids.offsets[np.searchsorted(boundaries, text_bytes.offsets)]
        )

    def _encode_pieces(self, pieces: words.Spans) -> RaggedArray:
        """Encode pieces via a direct-mapped cache keyed by 128-bit hash, evicting on collision."""
        if self._used > 3 * len(self._keys):
            self._keys[:], self._used = 0, 0
        hash_high = pieces.hashes(0).values
        hash_low = pieces.hashes(1).values
        slots = hash_high % len(self._keys)
        cached_keys = self._keys.take(slots, axis=0)
        pool_spans = self._places.take(slots, axis=0)
        misses = np.flatnonzero(
            (cached_keys[:, 0] != hash_high) | (cached_keys[:, 1] != hash_low)
        )
        while len(misses):
            _, first_indices, inverse = np.unique(
                hash_high[misses], return_index=True, return_inverse=True
            )
            unique_misses = misses[first_indices]
            pool_spans[misses] = self._add_to_pool(
                self._encode_new(pieces.take(unique_misses).content())
            )[inverse]
            to_cache = unique_misses[
                np.unique(slots[unique_misses], return_index=True)[1]
            ]
            self._keys[slots[to_cache]] = np.column_stack(
                (hash_high[to_cache], hash_low[to_cache])
            )
            self._places[slots[to_cache]] = pool_spans[to_cache]
            misses = misses[hash_low[misses] != hash_low[unique_misses][inverse]]
        return gather(self._pool, pool_spans[:, 0], pool_spans[:, 1])

    def _encode_new(self, pieces: RaggedArray) -> RaggedArray:
        """Encode concatenated pieces, then split the ids per piece using token byte lengths."""
        is_boundary = ~np.append(_find_safe_splits(pieces.values), False)[
            pieces.offsets
        ]
        is_boundary[::_PIECES_PER_TEXT] = True
        ids = self._encode_whole(
            RaggedArray(pieces.values, pieces.offsets[is_boundary])
        ).values
        token_ends = np.cumsum(self._token_bytes[ids])
        return RaggedArray(
            ids, np.searchsorted(token_ends, pieces.offsets, side="right")
        )

    def _encode_whole(self, texts: RaggedArray) -> RaggedArray:
        strings = texts.to_texts().to_pylist()
        encodings = self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        return RaggedArray.of_lengths(ids, np.fromiter(map(len, encodings), np.int64))

    def _add_to_pool(self, ids: RaggedArray) -> np.ndarray:
        start = self._used
        end = self._used + len(ids.values)
        if end > len(self._pool):
            self._pool = np.resize(self._pool, end)
        self._pool[start:end], self._used = ids.values, end
        return np.column_stack((start + ids.offsets[:-1], ids.lengths))


def _find_safe_splits(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes before which the byte-level regex splits in any context.

    These are whitespace after a visible character, and punctuation after a letter or digit.
    """
    is_visible_char_end = (data > 0x20) & (data < 0x7F)
    starts, widths, code_points = words.decode_multibyte_chars(data)
    is_visible_char_end[starts + widths - 1] = (
        words.character_kinds(code_points) != words.SEPARATOR
    )
    is_punctuation = np.logical_or.reduce([data == mark for mark in _PUNCTUATION])
    is_split = np.zeros(len(data), bool)
    is_split[1:] = is_visible_char_end[:-1] & words.is_ascii_space(data[1:])
    is_split[1:] |= words.is_ascii_alphanumeric(data[:-1]) & is_punctuation[1:]
    return is_split


def _token_bytes(definition: dict) -> np.ndarray | None:
    """Return the byte length of each token by id, or None if the tokenizer needs whole texts."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    added_tokens = definition["added_tokens"]
    added_token_bytes = RaggedArray.of_texts(
        pa.array([token["content"] for token in added_tokens], pa.string())
    )
    is_splittable = (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and not _find_safe_splits(added_token_bytes.values).any()
    )
    if not is_splittable:
        return None
    length_by_id = {token_id: len(token) for token, token_id in model["vocab"].items()}
    length_by_id |= {
        token["id"]: length
        for token, length in zip(added_tokens, added_token_bytes.lengths)
    }
    lookup_table = np.zeros(max(length_by_id) + 1, np.int64)
    lookup_table[list(length_by_id)] = list(length_by_id.values())
    return lookup_table
