"""Tokenizer wrappers that verify tokens decode to the original text byte for byte."""

import json
import re
from collections.abc import Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from tokenizers import Tokenizer

from opslake.llm import batches
from opslake.llm.tokenizing import LETTERS, ByteMerges, dispatch_by_pattern
from opslake.llm.word_memo import (
    PUNCTUATION,
    SPACES,
    Converter,
    WordCache,
    make_word_converter,
)

# Byte-level vocabularies map these bytes to themselves and the rest to U+0100 and above.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_SHIFTED_CHAR_TO_BYTE = dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 0x100)
)
# Appending this normaliser message to a SentencePiece model disables its automatic leading space.
_NO_DUMMY_PREFIX = b"\x1a\x02\x18\x00"
_PLAIN_WORD_PATTERN = f"^ ?[{LETTERS}]{{1,24}}$"
# Matches a byte before which `WordCache` may split: never after possible multibyte whitespace.
_WORD_START_PATTERN = re.compile(
    rb"(?s)(?<=[A-Za-z]).|(?<=[^\0- ])(?<!\xc2.)(?<![\xe1-\xe3]..)[\0- ]"
)
_DECODE_MISMATCH = -1
_CACHE_SLOT_BITS = 20


class ValidatingEncoder:
    """Encodes texts word by word and validates that the token ids decode back to the input.

    Texts are split only before separators that never occur at a word boundary inside a token.
    """

    def __init__(self, tokens: Sequence[bytes], convert: Converter):
        self.sizes = np.fromiter(map(len, tokens), np.int32)
        self._tokens = pa.array(tokens, pa.binary())
        self._convert = convert
        unsafe_bytes = set(
            chain.from_iterable(map(_WORD_START_PATTERN.findall, tokens))
        )
        separators = [
            char for char in SPACES + PUNCTUATION if char.encode() not in unsafe_bytes
        ]
        self._memo = WordCache(self._checked, "".join(separators), _CACHE_SLOT_BITS)

    def _checked(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, counts = self._convert(words)
        offsets = batches.sizes_to_offsets(counts)
        decoded = pc.binary_join(
            batches.to_list_array(self._tokens.take(ids), offsets), b""
        )
        is_mismatch = pc.not_equal(decoded, words.cast(pa.binary())).to_numpy(
            zero_copy_only=False
        )
        return (
            np.insert(ids, offsets[:-1][is_mismatch], _DECODE_MISMATCH),
            counts + is_mismatch,
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode non-null texts into flattened ids, per-text token counts and round-trip flags."""
        ids, offsets = self._memo.apply(texts)
        is_lossless = np.ones(len(texts), bool)
        is_lossless[
            np.searchsorted(offsets, np.flatnonzero(ids == _DECODE_MISMATCH), "right")
            - 1
        ] = False
        return ids, np.diff(offsets), is_lossless


def _build_byte_level_encoder(tokenizer_json: str) -> ValidatingEncoder:
    """Build an encoder that uses batched BPE for plain words if a sample matches the library."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    model = json.loads(tokenizer_json)["model"]
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True
    entries = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
    tokens = [
        entry.translate(_SHIFTED_CHAR_TO_BYTE).encode("latin-1", "replace")
        for entry in entries
    ]
    convert = make_word_converter(
        lambda word: tokenizer.encode(word, add_special_tokens=False).ids
    )
    if model.get("merges") and not model.get("ignore_merges"):
        alphabet = {
            _SHIFTED_CHAR_TO_BYTE.get(code, code): chr(code)
            for code in (*_PRINTABLE_BYTES, *_SHIFTED_CHAR_TO_BYTE)
        }
        merges = ByteMerges(model, alphabet)
        sample = pa.array([LETTERS, f" {LETTERS}"])
        if np.array_equal(merges.encode(sample)[0], convert(sample)[0]):
            convert = dispatch_by_pattern(_PLAIN_WORD_PATTERN, merges.encode, convert)
    return ValidatingEncoder(tokens, convert)


def _build_sentencepiece_encoder(model: bytes) -> ValidatingEncoder:
    processor = sentencepiece.SentencePieceProcessor(
        model_proto=model + _NO_DUMMY_PREFIX
    )

    def decode_token(token_id: int) -> bytes:
        piece = processor.id_to_piece(token_id)
        if processor.is_byte(token_id):
            return bytes([int(piece.strip("<>"), 16)])
        return piece.replace("\N{LOWER ONE EIGHTH BLOCK}", " ").encode()

    def encode_words(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = processor.encode(
            words.to_numpy(zero_copy_only=False).tolist(), num_threads=1
        )
        return np.fromiter(chain.from_iterable(ids), np.int32), np.fromiter(
            map(len, ids), np.int64
        )

    return ValidatingEncoder(
        list(map(decode_token, range(processor.get_piece_size()))), encode_words
    )


def load_encoder(tokenizer_file: bytes) -> ValidatingEncoder:
    """Load a byte-level `tokenizers` file or a SentencePiece model. No leading space is added."""
    is_json = tokenizer_file.lstrip(b" \t\r").startswith(b"{")
    return (
        _build_byte_level_encoder(tokenizer_file.decode())
        if is_json
        else _build_sentencepiece_encoder(tokenizer_file)
    )
