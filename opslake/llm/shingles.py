"""Build word shingle sets, represented as sorted 64-bit hashes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from opslake.llm import batches

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes and the offsets of each text in it."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    tokens = token_lists.flatten().cast(pa.large_binary())
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    offsets = batches.sizes_to_offsets(is_word)[token_lists.offsets.to_numpy()]
    return hashes[encoded.indices.to_numpy()[is_word]], offsets


def _hash_windows(word_hashes: np.ndarray, width: int) -> np.ndarray:
    hashes = np.zeros(max(len(word_hashes) - width + 1, 0), np.uint64)
    for offset in range(width):
        hashes += word_hashes[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return hashes.view(np.int64)


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each non-null text, in ascending order.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    `width` words produces a single shingle of all its words. A text with no words produces none.
    """
    word_hashes, offsets = _hash_words(texts)
    window_hashes = _hash_windows(word_hashes, width)
    shingle_sets = []
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        if end - start >= width:
            shingles = np.sort(window_hashes[start : end - width + 1])
            shingle_sets.append(shingles[batches.is_run_start(shingles)])
        else:
            shingle_sets.append(
                _hash_windows(word_hashes[start:end], max(end - start, 1))
            )
    return shingle_sets
