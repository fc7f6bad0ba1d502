"""Tests that fingerprints estimate the Jaccard similarity of the full phrase sets."""

import pytest
from hypothesis import given, strategies

from opslake.llm.fingerprints import (
    fingerprint_to_hex,
    estimate_jaccard_similarity,
    extract_phrases,
    signature,
    with_fingerprints,
)
from opslake.llm.neighbours import with_next_text
from tests.comparison import assert_rows, collect_rows
from tests.datasets import create_df
from tests.llm.samples import EDGE_CASE_TEXTS, prose, create_texts_df


def test_extracts_shortest_unseen_phrases():
    assert extract_phrases("abaabbaba") == {"a", "b", "aa", "bb", "ab"}
    assert extract_phrases("") == set()


def test_estimate_approximates_exact_jaccard_similarity(spark):
    base, other = prose(1, 900), prose(2, 900, "east")
    pairs = [
        (base, base[:prefix_len] + other[prefix_len:])
        for prefix_len in range(0, len(base), 600)
    ]
    pairs += [("abcabc", "abcx"), (base, base), ("", "a")]
    pairs_df = spark.createDataFrame(pairs, "first string, second string")
    fingerprints_df = with_fingerprints(pairs_df, {"left": "first", "right": "second"})
    for (first, second), (estimate,) in zip(
        pairs,
        collect_rows(
            fingerprints_df.select(estimate_jaccard_similarity("left", "right"))
        ),
    ):
        union = extract_phrases(first) | extract_phrases(second)
        exact = len(extract_phrases(first) & extract_phrases(second)) / len(union)
        assert estimate == pytest.approx(exact, abs=0.13 if len(union) > 128 else 1e-12)


def test_signature_does_not_truncate_long_text():
    prefix = prose(3, 60_000)
    assert (
        signature(prefix).tolist()
        != signature(prefix + prose(4, 20_000, "north")).tolist()
    )


def test_fingerprints_match_signatures_for_edge_case_texts(spark):
    texts = [None, *EDGE_CASE_TEXTS, "twice", "twice", prose(5, 100_000)]
    texts_df = create_texts_df(spark, texts, fingerprint="taken", other=7)
    fingerprints_df = with_fingerprints(texts_df)
    self_similarity = estimate_jaccard_similarity("fingerprint", "fingerprint")
    actual = collect_rows(
        fingerprints_df.select(
            "fingerprint", fingerprint_to_hex("fingerprint"), self_similarity, "other"
        )
    )
    for text, (hashes, hex_string, similarity, other) in zip(
        texts, actual, strict=True
    ):
        assert hashes == signature(text or "").tolist()
        assert hex_string == "".join(f"{value + 2**31:08x}" for value in hashes)
        assert (similarity, other) == (1.0, 7)
    assert with_fingerprints(texts_df.limit(0)).collect() == []


@given(strategies.text("ab é😀", max_size=200))
def test_phrases_match_lz78_trie_nodes(text):
    children, phrases, node = {}, [""], 0
    for character in text:
        if (node, character) in children:
            node = children[node, character]
        else:
            children[node, character] = len(phrases)
            phrases.append(phrases[node] + character)
            node = 0
    assert extract_phrases(text) == set(phrases[1:])
    assert "".join(phrases) + phrases[node] == text


def test_pairs_each_document_with_next_text_by_id(spark):
    rows = [(n * n, str(n)) for n in range(100)] + [
        (49, "7"),
        (49, "!"),
        (None, "x"),
        (-1, None),
    ]
    next_text_by_id = {None: "", -1: "0", 36: "!", 99 * 99: ""}
    expected = [
        (
            doc_id,
            text or "",
            (
                next_text_by_id[doc_id]
                if doc_id in next_text_by_id
                else str(round(doc_id**0.5) + 1)
            ),
        )
        for doc_id, text in rows
    ]
    documents_df = create_df(spark, "doc_id long, text string", rows)
    assert_rows(with_next_text(documents_df), expected)
    assert_rows(
        with_next_text(documents_df.filter("doc_id IS NULL")), [(None, "x", "")]
    )
