"""Byte-level BPE tokenization using a SentencePiece model serialised directly from a rank file.

Each byte maps to a unique character, each token becomes a piece scored by its negative rank, and
normalisation is disabled. SentencePiece merges the highest-scoring pair first (leftmost on ties),
which reproduces the merge order defined by the ranks. No training is required.
"""

import base64
import struct
from collections.abc import Sequence

import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from opslake.llm import batches
from opslake.llm.word_memo import WordCache, make_word_converter

# Pre-tokenization pattern of the public byte-level vocabularies. Merges never span pre-tokens.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# U+0100 to U+01FF are all letters, so SentencePiece treats none of them as special characters.
_BYTE_TO_CHARACTER = {byte: 0x100 + byte for byte in range(256)}
_CHARACTER_TO_BYTE = {character: byte for byte, character in _BYTE_TO_CHARACTER.items()}
_SLICE_IDS = 512 * 1024

# Protobuf field numbers and enum values of the SentencePiece model format.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TEXT = 1
_PIECE_SCORE = 2
_PIECE_TYPE = 3
_UNKNOWN = 2
_MODEL_TYPE, _BPE = 3, 2
_NAME = 1
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_SPACES = 4
_ESCAPE_SPACES = 5


def _encode_varint(value: int) -> bytes:
    if value < 0x80:
        return bytes([value])
    return bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)


def _encode_protobuf_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode a single field in the protobuf wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _token_to_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_CHARACTER)


def _piece_to_token(piece: str) -> bytes:
    return piece.translate(_CHARACTER_TO_BYTE).encode("latin-1")


def parse_rank_file(rank_file: bytes) -> list[bytes]:
    """Parse `<base64 token> <rank>` lines and return the tokens in rank order."""
    lines = (line.split() for line in rank_file.splitlines() if line.strip())
    tokens_by_rank = {int(rank): base64.b64decode(token) for token, rank in lines}
    if sorted(tokens_by_rank) != list(range(len(tokens_by_rank))):
        raise ValueError("the ranks must run from 0 without gaps")
    return [tokens_by_rank[rank] for rank in range(len(tokens_by_rank))]


def serialise_model(tokens: Sequence[bytes]) -> bytes:
    """Serialise a SentencePiece BPE model with ranks as token IDs. Every byte must have a token."""
    if sum(len(token) == 1 for token in set(tokens)) < 256:
        raise ValueError(
            "a byte-level vocabulary needs a token for each of the 256 bytes"
        )
    pieces = [
        _encode_protobuf_field(_PIECE_TEXT, _token_to_piece(token).encode())
        + _encode_protobuf_field(_PIECE_SCORE, float(-rank))
        for rank, token in enumerate(tokens)
    ]
    pieces.append(
        _encode_protobuf_field(_PIECE_TEXT, b"<unk>")
        + _encode_protobuf_field(_PIECE_TYPE, _UNKNOWN)
    )
    disabled_flags = (_ADD_DUMMY_PREFIX, _REMOVE_EXTRA_SPACES, _ESCAPE_SPACES)
    normalizer_spec = _encode_protobuf_field(_NAME, b"identity") + b"".join(
        _encode_protobuf_field(flag, 0) for flag in disabled_flags
    )
    return (
        b"".join(_encode_protobuf_field(_PIECES, piece) for piece in pieces)
        + _encode_protobuf_field(_TRAINER, _encode_protobuf_field(_MODEL_TYPE, _BPE))
        + _encode_protobuf_field(_NORMALIZER, normalizer_spec)
    )


class Codec:
    """Encodes and decodes Arrow arrays using a model from `serialise_model`."""

    def __init__(self, model: bytes):
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [
            self._processor.id_to_piece(rank)
            for rank in range(self._processor.unk_id())
        ]
        self._ranks = {piece: rank for rank, piece in enumerate(pieces)}
        self._tokens = pa.array(map(_piece_to_token, pieces), pa.large_binary())
        self._pre_tokens = regex.compile(SPLIT_PATTERN).findall
        self._memo = WordCache(make_word_converter(self._encode_word))

    def _encode_word(self, word: str) -> list[int]:
        ids = []
        for pre_token in self._pre_tokens(word):
            piece = _token_to_piece(pre_token.encode())
            # Emit an in-vocabulary pre-token directly, even if no sequence of merges produces it.
            ids += (
                [self._ranks[piece]]
                if piece in self._ranks
                else self._processor.encode(piece)
            )
        return ids

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each non-null text as a list of token IDs."""
        return batches.to_list_array(*self._memo.apply(texts))

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token IDs to bytes."""
        data, token_offsets = batches.flatten_bytes(
            self._tokens.take(id_lists.flatten())
        )
        list_offsets = batches.sizes_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        return batches.to_binary_array(data, token_offsets[list_offsets])


def with_token_ids(df: DataFrame, model: bytes, text_col: str = "text") -> DataFrame:
    """Tokenize the full text into an `ids` column using a model from `serialise_model`.

    Null or empty text produces an empty array. Rows are encoded independently without a shuffle,
    so duplicates are preserved and empty input produces empty output. An existing `ids` column is
    overwritten; all other columns are unchanged.
    """
    get_codec = batches.cache_per_worker(df.sparkSession, Codec, model)
    encode_udf = batches.sliced_udf(
        lambda texts: get_codec().encode(texts), "array<int>"
    )
    return df.withColumn("ids", encode_udf(batches.sanitize_text(text_col)))


def with_decoded_bytes(df: DataFrame, model: bytes, ids_col: str = "ids") -> DataFrame:
    """Decode token IDs into a binary `decoded` column, whose values may end mid-character.

    Null arrays and null IDs decode to empty bytes. An out-of-vocabulary ID fails the job.
    An existing `decoded` column is overwritten; all other columns are unchanged.
    """
    get_codec = batches.cache_per_worker(df.sparkSession, Codec, model)
    decode_udf = batches.sliced_udf(
        lambda id_lists: get_codec().decode(id_lists), "binary", _SLICE_IDS
    )
    return df.withColumn("decoded", decode_udf(col(ids_col)))


def with_round_trip(df: DataFrame, model: bytes, text_col: str = "text") -> DataFrame:
    """Combine `with_token_ids` and `with_decoded_bytes`, using one worker per task, not two."""
    get_codec = batches.cache_per_worker(df.sparkSession, Codec, model)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = get_codec().encode(texts)
        return pa.StructArray.from_arrays(
            [ids, get_codec().decode(ids)], ["ids", "decoded"]
        )

    round_trip = batches.sliced_udf(
        encode_and_decode, "ids array<int>, decoded binary"
    )(batches.sanitize_text(text_col))
    return df.withColumns({name: round_trip[name] for name in ("ids", "decoded")})
