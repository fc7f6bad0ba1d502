"""Tests that token counts match the SentencePiece and Hugging Face unigram encoders."""

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec
from tokenizers.models import Unigram

from opslake.llm.corpus import read_documents, tokenizer_file
from opslake.llm.jobs import UNIGRAM_VOCABULARY, unigram_token_counts
from opslake.llm.token_counts import UnigramCounter, with_token_counts
from tests.comparison import collect_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    EDGE_CASE_TEXT_STRATEGY,
    prose,
    create_texts_df,
)


def sentencepiece_counter(model):
    proto = ModelProto.FromString(model)
    proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
    processor = SentencePieceProcessor(model_proto=proto.SerializeToString())
    return lambda text: len(processor.encode(text or ""))


def tokenizers_counter(model):
    """Return a token counting function backed by Hugging Face `tokenizers`.

    Reserved pieces get the lowest score because the library would otherwise match them in the text.
    """
    pieces = ModelProto.FromString(model).pieces
    processor = SentencePieceProcessor(model_proto=model)
    min_score = min(piece.score for piece in pieces)
    vocab = [
        (entry.piece, entry.score if entry.type == entry.NORMAL else min_score)
        for entry in pieces
    ]
    unigram = Unigram(vocab, processor.unk_id(), byte_fallback=True)
    return lambda text: len(unigram.tokenize(processor.normalize(text or "")))


def build_small_model(scores):
    model = ModelProto()
    model.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)
    for piece, score in scores.items():
        model.pieces.add(piece=piece, score=score)
    model.normalizer_spec.add_dummy_prefix = False
    return model.SerializeToString()


@pytest.fixture(scope="module")
def model():
    return tokenizer_file(UNIGRAM_VOCABULARY)


@pytest.fixture(scope="module")
def counters(model):
    return UnigramCounter(model), tokenizers_counter(model)


@settings(max_examples=1000, deadline=None)
@given(text=EDGE_CASE_TEXT_STRATEGY)
def test_counts_match_tokenizers_library(counters, text):
    assert counters[0].count(pa.array([text])).tolist() == [counters[1](text)]


@settings(max_examples=400, deadline=None)
@given(
    scores=strategies.dictionaries(
        strategies.text("ab▁", min_size=1, max_size=4),
        strategies.integers(-4, -1),
        min_size=1,
    ),
    text=strategies.text("aabb cé\n", max_size=16),
)
def test_tie_breaking_and_unknown_runs_match_sentencepiece(scores, text):
    model = build_small_model(scores)
    expected = sentencepiece_counter(model)(text)
    assert UnigramCounter(model).count(pa.array([text])).tolist() == [expected]


def test_counts_match_sentencepiece_within_its_precision_limits(model):
    clamped_proto = ModelProto.FromString(model)
    for piece in clamped_proto.pieces:
        piece.score = max(piece.score, -40_000)
    clamped_model = clamped_proto.SerializeToString()
    texts = [*EDGE_CASE_TEXTS, "then the thin " * 50, prose(1, 500)]
    expected = list(map(sentencepiece_counter(clamped_model), texts))
    assert UnigramCounter(clamped_model).count(pa.array(texts)).tolist() == expected


def test_tie_break_prefers_longest_last_piece_over_fewer_tokens():
    scores = {"a": -1, "b": -1, "cd": -1, "abc": -2, "d": -1, "c": -5}
    assert UnigramCounter(build_small_model(scores)).count(
        pa.array(["abcd"])
    ).tolist() == [3]


def test_counts_tokens_in_edge_case_rows(spark, model, counters):
    texts = [None, *EDGE_CASE_TEXTS, "twice", "twice", prose(2, 40_000)]
    df = create_texts_df(spark, texts, n_tokens="taken", other=7)
    counts_df = with_token_counts(df, model)
    assert collect_rows(counts_df, "n_tokens", "other") == [
        (counters[1](text), 7) for text in texts
    ]
    assert with_token_counts(df.limit(0), model).collect() == []


def test_job_counts_tokens_in_every_document(spark, usual_data, counters):
    documents = collect_rows(read_documents(spark, usual_data), "doc_id", "text")
    token_counts = dict(
        collect_rows(unigram_token_counts(spark, usual_data), "doc_id", "n_tokens")
    )
    assert token_counts == {doc_id: counters[1](text) for doc_id, text in documents}
