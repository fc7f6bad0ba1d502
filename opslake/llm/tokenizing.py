"""Produce the same token IDs as a `tokenizers` BPE tokenizer at a fraction of the cost per word.

Previously seen words come from a cache. On a cache miss, plain (letters-only) words use vectorized
BPE merges, provided the tokenizer's only preprocessing is to strip and lowercase them. All other
words fall back to the library.
"""

import json
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from opslake.llm import batches
from opslake.llm.word_memo import (
    PUNCTUATION,
    SPACES,
    Converter,
    WordCache,
    make_word_converter,
)

LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PLAIN_WORD_PATTERN = f"^[{SPACES}]?[{LETTERS}]{{1,24}}$"
_NO_MERGE = 2**30


class ByteMerges:
    """Applies the merge rules of a byte-level BPE model, vectorized over a batch of words."""

    def __init__(self, model: dict, byte_to_char: dict[int, str]):
        vocabulary = model["vocab"]
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        pairs = np.array(
            [vocabulary[left] << 32 | vocabulary[right] for left, right in merges]
        )
        self._ranks = np.argsort(pairs)
        self._pairs = pairs[self._ranks]
        self._merged = np.array([vocabulary[left + right] for left, right in merges])
        self._inner, self._final = np.zeros((2, 256), np.int64)
        for byte, char in byte_to_char.items():
            self._inner[byte] = vocabulary[char]
            self._final[byte] = vocabulary[char + (model["end_of_word_suffix"] or "")]

    def _rank(self, ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the merge rank of the symbol pair starting at each of `positions`."""
        pairs = ids[positions] << 32 | ids.take(positions + 1, mode="clip")
        indices = np.minimum(np.searchsorted(self._pairs, pairs), len(self._pairs) - 1)
        return np.where(self._pairs[indices] == pairs, self._ranks[indices], _NO_MERGE)

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words by repeatedly merging each word's lowest-rank pair, leftmost on ties."""
        data, offsets = batches.flatten_bytes(words)
        ids = self._inner[data]
        ids[offsets[1:] - 1] = self._final[data[offsets[1:] - 1]]
        ranks = self._rank(ids, np.arange(len(ids)))
        while len(ids):
            ranks[offsets[1:] - 1] = _NO_MERGE
            best_merges = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ids)), offsets[:-1]
            )
            has_merge = best_merges >> 32 < _NO_MERGE
            if not has_merge.any():
                break
            positions = best_merges[has_merge] & 0xFFFFFFFF
            ids[positions] = self._merged[ranks[positions]]
            ids = np.delete(ids, positions + 1)
            ranks = np.delete(ranks, positions + 1)
            offsets = offsets - batches.sizes_to_offsets(has_merge)
            positions -= np.arange(len(positions))
            changed_positions = np.concatenate((positions - 1, positions))
            ranks[changed_positions] = self._rank(ids, changed_positions)
        return ids, np.diff(offsets)


def _build_plain_word_converter(tokenizer: Tokenizer, model: dict) -> Converter | None:
    """Build the fast path for plain words, or return None if it cannot match the tokenizer on a probe."""
    lowercase = LETTERS.lower()
    probe_words = [space + LETTERS for space in ("", *SPACES)]
    pre_tokenizer = tokenizer.pre_tokenizer
    pre_tokens = pre_tokenizer.pre_tokenize_str(lowercase) if pre_tokenizer else []
    is_byte_level = [len(text) for text, _ in pre_tokens] == [len(lowercase.encode())]
    has_unsupported_options = model.get("continuing_subword_prefix") or model.get(
        "ignore_merges"
    )
    if not is_byte_level or has_unsupported_options or not model.get("merges"):
        return None
    merges = ByteMerges(model, dict(zip(lowercase.encode(), pre_tokens[0][0])))

    def encode_plain_words(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return merges.encode(pc.utf8_lower(pc.ascii_ltrim_whitespace(words)))

    expected_ids = tokenizer.encode("".join(probe_words), add_special_tokens=False).ids
    return (
        encode_plain_words
        if encode_plain_words(pa.array(probe_words))[0].tolist() == expected_ids
        else None
    )


def dispatch_by_pattern(
    pattern: str, on_match: Converter, fallback: Converter
) -> Converter:
    """Return a converter that routes matching words to `on_match` and the rest to `fallback`."""

    def encode(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        is_match = pc.match_substring_regex(words, pattern).to_numpy(
            zero_copy_only=False
        )
        results = fallback(words.filter(~is_match)), on_match(words.filter(is_match))
        ids, sizes = map(np.concatenate, zip(*results))
        positions = np.argsort(np.argsort(is_match, kind="stable"))
        return (
            ids[
                batches.concat_ranges(
                    batches.sizes_to_offsets(sizes)[positions], sizes[positions]
                )
            ],
            sizes[positions],
        )

    return encode


def word_encoder(tokenizer_json: str) -> WordCache:
    """Build a caching encoder that maps texts to token IDs without adding special tokens."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    config = json.loads(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    fast_path = _build_plain_word_converter(tokenizer, config["model"])
    added_token_chars = "".join(token["content"] for token in config["added_tokens"])

    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    def can_split_before(separator: str) -> bool:
        prefixes = "a1.;" if separator in SPACES else "a"
        suffix = f"{separator}b"
        is_boundary = all(
            encode(prefix + suffix) == encode(prefix) + encode(suffix)
            for prefix in prefixes
        )
        return is_boundary and separator not in added_token_chars

    separators = "".join(filter(can_split_before, SPACES + PUNCTUATION))
    fallback = make_word_converter(encode)
    return WordCache(
        (
            dispatch_by_pattern(_PLAIN_WORD_PATTERN, fast_path, fallback)
            if fast_path
            else fallback
        ),
        separators,
    )
