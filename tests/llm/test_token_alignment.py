"""Tests for token alignment against a reference that intersects the libraries' token boundaries."""

import hashlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from opslake.llm import jobs
from opslake.llm.alignment_summary import summarize_alignment
from opslake.llm.byte_bpe import parse_rank_file
from opslake.llm.corpus import read_documents, tokenizer_file
from opslake.llm.token_alignment import TokenizerPair, find_leaf_groups
from opslake.llm.token_bytes import load_encoder
from tests.comparison import assert_rows, collect_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    EDGE_CASE_TEXT_STRATEGY,
    prose,
    create_texts_df,
)


@pytest.fixture(scope="module")
def stated():
    return [tokenizer_file(name) for name in jobs.ALIGNED_TOKENIZERS]


@pytest.fixture(scope="module")
def spellers(stated):
    return [load_encoder(tokenizer_bytes) for tokenizer_bytes in stated]


@pytest.fixture(scope="module")
def plain_groups(stated):
    """Return a reference aligner that splits a text into groups of (A token IDs, B token IDs)."""
    a = Tokenizer.from_buffer(stated[0])
    b = sentencepiece.SentencePieceProcessor(None, stated[1])
    a.encode_special_tokens = True
    a_bytes = parse_rank_file(tokenizer_file("byte_bpe_50k.tiktoken"))
    b_bytes = [
        (
            bytes.fromhex(piece[3:5])
            if b.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in enumerate(map(b.id_to_piece, range(b.get_piece_size())))
    ]

    def align_tokens(text):
        ids = a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text or "")
        tokens = [
            [vocab[token_id] for token_id in side]
            for vocab, side in zip((a_bytes, b_bytes), ids)
        ]
        if not text or any(b"".join(side) != f" {text}".encode() for side in tokens):
            return []
        offsets = [list(accumulate(map(len, side), initial=0)) for side in tokens]
        common_offsets = set(offsets[0]) & set(offsets[1])
        group_bounds = [
            [i for i, offset in enumerate(side) if offset in common_offsets]
            for side in offsets
        ]
        grouped_ids = [
            [side[i:j] for i, j in zip(bounds, bounds[1:])]
            for side, bounds in zip(ids, group_bounds)
        ]
        return list(zip(*grouped_ids))

    return align_tokens


def reference_summaries(texts, align_tokens):
    alignments = [align_tokens(text) for text in texts]
    link_counts = Counter((a[-1], b[-1]) for groups in alignments for a, b in groups)
    max_counts = {b: count for (_, b), count in reversed(link_counts.most_common())}
    for groups in alignments:
        links = [(link_counts[a[-1], b[-1]], max_counts[b[-1]]) for a, b in groups]
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        )
        yield (
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            len(links),
            sum(count == max_count for count, max_count in links),
            sum(count for count, _ in links),
            serialized and hashlib.sha256(serialized.encode()).hexdigest(),
        )


@given(*[strategies.sets(strategies.integers(1, 59))] * 2, strategies.booleans())
def test_leaf_groups_end_at_all_common_token_boundaries(a, b, mostly_disjoint):
    b = b - {stop for stop in a if stop % 17} if mostly_disjoint else b
    a_stops, b_stops = (np.array([*sorted(stops), 60]) for stops in (a, b))
    leaves = find_leaf_groups(
        a_stops, b_stops, np.array([[0], [len(a_stops)], [0], [len(b_stops)]])
    )
    for stops, group_ends in zip((a_stops, b_stops), leaves):
        assert sorted(stops[np.concatenate(group_ends) - 1]) == sorted(a & b | {60})


@settings(max_examples=200, deadline=None)
@given(strategies.lists(EDGE_CASE_TEXT_STRATEGY.filter(bool), min_size=1, max_size=4))
def test_word_encoding_matches_full_text_tokenization(spellers, plain_groups, texts):
    encoded = [
        encoder.encode(pa.array([f" {text}" for text in texts])) for encoder in spellers
    ]
    for i, groups in enumerate(map(plain_groups, texts)):
        assert all(is_lossless[i] for *_, is_lossless in encoded) == bool(groups)
        for (ids, counts, _), side in zip(encoded, zip(*groups)):
            assert np.split(ids, np.cumsum(counts))[i].tolist() == sum(side, [])


def test_cached_words_are_not_reencoded(spellers, monkeypatch):
    for encoder in spellers:
        encoder.encode(pa.array([" known words, twice"]))
        monkeypatch.setattr(encoder, "_convert", None)
        assert encoder.encode(pa.array([" twice known, words"]))[2].all()


def test_aligns_edge_case_long_and_duplicate_texts(spark, stated, plain_groups):
    texts = [
        None,
        *EDGE_CASE_TEXTS,
        "<|endoftext|> <s> <0x41>",
        "tie tie",
        "tie tie",
        prose(1, 90_000),
    ]
    documents_df = create_texts_df(spark, texts, alignment="clash", pair=1)
    pair = TokenizerPair(spark, *stated)
    aligned_df = pair.with_alignment(documents_df, pair.link_counts(documents_df))
    assert aligned_df.columns == documents_df.columns
    summaries_df = aligned_df.select(
        "doc_id", summarize_alignment("alignment").alias("summary")
    )
    expected = reference_summaries(texts, plain_groups)
    assert_rows(
        summaries_df.select("doc_id", "summary.*"),
        [(i, *s) for i, s in enumerate(expected)],
    )


def test_accepts_link_counts_from_another_corpus(spark, stated, plain_groups):
    pair = TokenizerPair(spark, *stated)
    documents_df = create_texts_df(spark, ["Unalignable words"])
    empty_counts = pair.link_counts(documents_df.limit(0))
    ((alignment,),) = collect_rows(
        pair.with_alignment(documents_df, empty_counts), "alignment"
    )
    for side, groups in zip("ab", zip(*plain_groups("Unalignable words"))):
        assert alignment[f"{side}_ids"] == sum(groups, [])
        assert alignment[f"{side}_ends"] == list(accumulate(map(len, groups)))
    assert not any(alignment["link_counts"] + alignment["is_best"])
    assert pair.with_alignment(documents_df.limit(0), empty_counts).collect() == []


def test_job_reports_every_document(spark, small_data, plain_groups):
    doc_ids, texts = zip(
        *collect_rows(read_documents(spark, small_data), "doc_id", "text")
    )
    expected = [
        (doc_id, *row)
        for doc_id, row in zip(doc_ids, reference_summaries(texts, plain_groups))
    ]
    assert_rows(jobs.token_alignments(spark, small_data), expected)
