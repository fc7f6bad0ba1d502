"""Cache tokenization results per distinct word to avoid tokenizing every occurrence.

Tokens never span the boundary between a word and the whitespace or punctuation after it. Texts can
therefore be split at those boundaries and the per-word results concatenated.
"""

import string
from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa

from opslake.llm import batches

SPACES = " \t\n\v\f\r"
PUNCTUATION = string.punctuation
SLOT_BITS = 21
_KEY_BYTES = 24
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64
)
_KEY_MASKS = (np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, np.uint8) * 0xFF).view(np.uint64)

# Returns the concatenated values for all words and the number of values per word.
Converter = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def make_word_converter(convert_word: Callable[[str], Sequence[int]]) -> Converter:
    """Wrap a per-word function as a batch `Converter`."""

    def convert_batch(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        results = list(map(convert_word, words.to_numpy(zero_copy_only=False)))
        values = np.fromiter(chain.from_iterable(results), np.int32)
        return values, np.fromiter(map(len, results), np.int64)

    return convert_batch


def _find_word_boundaries(
    data: np.ndarray, text_offsets: np.ndarray, is_separator: np.ndarray
) -> np.ndarray:
    """Return split offsets: text boundaries, whitespace run starts and punctuation after ASCII letters."""
    positions = np.flatnonzero(is_separator.take(data))
    prev1, prev2, prev3 = (data.take(positions - lag, mode="clip") for lag in (1, 2, 3))
    # In UTF-8, all non-ASCII whitespace has a lead byte of C2, E1, E2 or E3.
    after_word = (prev1 > 0x20) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    after_letter = (prev1 | 0x20 >= ord("a")) & (prev1 | 0x20 <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[positions] = after_letter | (
        after_word & (data.take(positions) <= 0x20)
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _pack_keys(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Pack each word into three uint64s: its zero-padded bytes, with its length in the last byte."""
    padded = np.concatenate((data, np.zeros(_KEY_BYTES, np.uint8)))
    windows = np.ndarray(len(data), f"V{_KEY_BYTES}", padded, strides=(1,))
    lengths = np.minimum(lengths, _KEY_BYTES)
    keys = windows[starts].view(np.uint64).reshape(-1, 3) & _KEY_MASKS.take(
        lengths, axis=0
    )
    keys.view(np.uint8)[:, -1] = lengths
    return keys


class WordCache:
    """Converts words, each with its leading separator, and caches the results.

    The cache is a fixed-size, direct-mapped hash table, so lookups are vectorized over a whole
    slice of words. A word that has been evicted, or is too long to fit in a key, is simply
    converted again.
    """

    def __init__(
        self,
        converter: Converter,
        separators: str = SPACES + PUNCTUATION,
        slot_bits: int = SLOT_BITS,
    ):
        self._convert = converter
        self._shift = np.uint64(64 - slot_bits)
        self._is_separator = np.isin(np.arange(256), list(separators.encode()))
        # Each entry holds a key, plus the offset and size of its result in `_numbers`.
        self._table = np.zeros((1 << slot_bits, 4), np.uint64)
        self._numbers = np.empty(5 << slot_bits, np.int32)
        self._used = 0

    def _learn(self, words: pa.Array) -> np.ndarray:
        dict_encoded = words.dictionary_encode()
        values, sizes = self._convert(dict_encoded.dictionary.cast(pa.string()))
        offsets = self._used + batches.sizes_to_offsets(sizes)
        if offsets[-1] > len(self._numbers):
            self._numbers = np.resize(self._numbers, offsets[-1])
        self._numbers[self._used : offsets[-1]], self._used = values, offsets[-1]
        return (offsets[:-1] << 32 | sizes)[dict_encoded.indices.to_numpy()]

    def apply(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Convert non-null texts, returning the concatenated int32 values and per-text offsets."""
        if self._used > 4 * len(self._table):
            self._table[:], self._used = 0, 0
        data, text_offsets = batches.flatten_bytes(texts)
        word_offsets = _find_word_boundaries(data, text_offsets, self._is_separator)
        lengths = np.diff(word_offsets)
        keys = _pack_keys(data, word_offsets[:-1], lengths)
        slots = (keys @ _HASH_MULTIPLIERS >> self._shift).view(np.int64)
        entries = self._table.take(slots, axis=0)
        is_miss = lengths >= _KEY_BYTES
        for cached_part, key_part in zip(entries.T, keys.T):
            is_miss |= cached_part != key_part
        if len(misses := np.flatnonzero(is_miss)):
            entries[misses, :3] = keys[misses]
            entries[misses, 3] = self._learn(
                batches.to_binary_array(data, word_offsets).take(misses)
            )
            self._table[slots[misses]] = entries[misses]
        packed_ranges = entries[:, 3].astype(np.int64)
        sizes = packed_ranges & 0xFFFFFFFF
        values = self._numbers.take(batches.concat_ranges(packed_ranges >> 32, sizes))
        return (
            values,
            batches.sizes_to_offsets(sizes)[
                np.searchsorted(word_offsets, text_offsets)
            ],
        )
