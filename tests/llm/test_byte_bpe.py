"""Tests that byte-level BPE matches tiktoken and round-trips losslessly."""

from hashlib import sha256

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from pyspark.errors import PythonException

from opslake.llm import byte_bpe
from opslake.llm.corpus import read_documents, tokenizer_file
from opslake.llm.jobs import BYTE_RANKS, byte_bpe_round_trip
from opslake.llm.word_memo import WordCache, make_word_converter
from tests.comparison import assert_rows, collect_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    EDGE_CASE_TEXT_STRATEGY,
    prose,
    create_texts_df,
)

BYTES = [bytes([byte]) for byte in range(256)]


def build_tiktoken_encoder(tokens):
    ranks = {token: rank for rank, token in enumerate(tokens)}
    pattern = byte_bpe.SPLIT_PATTERN
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def tokens():
    return byte_bpe.parse_rank_file(tokenizer_file(BYTE_RANKS))


@pytest.fixture(scope="module")
def model(tokens):
    return byte_bpe.serialise_model(tokens)


@pytest.fixture(scope="module")
def encoders(tokens, model):
    return byte_bpe.Codec(model), build_tiktoken_encoder(tokens)


@settings(max_examples=1500, deadline=None)
@given(text=EDGE_CASE_TEXT_STRATEGY)
def test_token_ids_match_tiktoken(encoders, text):
    codec, tiktoken_encoder = encoders
    assert codec.encode(pa.array([text]))[
        0
    ].as_py() == tiktoken_encoder.encode_ordinary(text)


@pytest.mark.parametrize(
    "extra, text, expected",
    [
        ([b"bc", b"ab"], "abc", [97, 256]),
        ([b"aa"], "aaa", [256, 97]),
        ([b"xyz"], "xyz", [256]),
        ([b"xyz"], "xyzz", [120, 121, 122, 122]),
    ],
)
def test_merges_lowest_rank_then_leftmost_and_preserves_whole_tokens(
    extra, text, expected
):
    codec = byte_bpe.Codec(byte_bpe.serialise_model(BYTES + extra))
    assert codec.encode(pa.array([text]))[0].as_py() == expected
    assert build_tiktoken_encoder(BYTES + extra).encode_ordinary(text) == expected


def test_round_trips_edge_case_texts(spark, model, encoders):
    texts = [None, *EDGE_CASE_TEXTS, "twice", "twice", prose(1, 3000) * 100]
    texts_df = create_texts_df(spark, texts, ids="taken", decoded=1, other=7)
    result_df = byte_bpe.with_decoded_bytes(
        byte_bpe.with_token_ids(texts_df, model), model
    )
    coalesced_texts = [text or "" for text in texts]
    expected = [
        (encoders[1].encode_ordinary(text), text.encode(), 7)
        for text in coalesced_texts
    ]
    assert collect_rows(result_df, "ids", "decoded", "other") == expected
    assert (
        collect_rows(
            byte_bpe.with_round_trip(texts_df, model), "ids", "decoded", "other"
        )
        == expected
    )
    assert byte_bpe.with_token_ids(texts_df.limit(0), model).collect() == []


def test_decode_skips_null_ids_and_rejects_out_of_range_ids(spark):
    model = byte_bpe.serialise_model(BYTES)
    ids_df = spark.createDataFrame(
        [(None,), ([104, None, 105],), ([0xC3],)], "ids array<int>"
    )
    decoded_df = byte_bpe.with_decoded_bytes(ids_df, model)
    assert collect_rows(decoded_df, "decoded") == [(b"",), (b"hi",), (b"\xc3",)]
    with pytest.raises(PythonException, match="out of bounds"):
        byte_bpe.with_decoded_bytes(
            spark.sql("SELECT array(256) AS ids"), model
        ).collect()


def test_rejects_invalid_vocabularies():
    with pytest.raises(ValueError, match="256 bytes"):
        byte_bpe.serialise_model(BYTES[1:])
    with pytest.raises(ValueError, match="without gaps"):
        byte_bpe.parse_rank_file(b"YQ== 0\nYg== 2\n")


def test_word_cache_collisions_do_not_change_results():
    cache = WordCache(make_word_converter(str.encode), slot_bits=5)
    similar_words = " ".join(
        prefix + suffix for prefix in ("a", "a" * 21, "a" * 22) for suffix in "\0ab"
    )
    for seed in range(20):
        texts = pa.array(["skipped", similar_words, prose(seed % 3, seed), ""])[1:]
        values, offsets = cache.apply(texts)
        encoded_texts = [
            bytes(values[start:end].tolist())
            for start, end in zip(offsets, offsets[1:])
        ]
        assert [encoded.decode() for encoded in encoded_texts] == texts.to_pylist()


def test_job_digests_match_tiktoken(spark, small_data, encoders):
    def build_expected_row(doc_id, text):
        ids = encoders[1].encode_ordinary(text)
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text)
        )
        return doc_id, len(ids), *digests

    documents = collect_rows(read_documents(spark, small_data), "doc_id", "text")
    assert_rows(
        byte_bpe_round_trip(spark, small_data),
        [build_expected_row(*row) for row in documents],
    )
