"""Tests for source divergence against a dense reference implementation using Python integers."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

from opslake.llm import divergence, jobs
from opslake.llm.corpus import read_documents
from opslake.llm.term_counts import VOCABULARY_SCHEMA
from opslake.llm.vector_sums import (
    BLOCK_SIZE,
    VECTOR_SCHEMA,
    compute_partial_sums,
    merge_partial_sums,
)
from tests.comparison import assert_rows, collect_rows
from tests.datasets import create_df
from tests.llm.samples import EDGE_CASE_TEXTS, prose

SCHEMA = "lang string, source string, text string"


def reference_audit(rows, min_documents=3, top_terms=200):
    term_freqs = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for lang, source, text in rows:
        lowercased = (text or "").encode().lower().decode()
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowercased)
        term_freqs[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))
    for lang, source_counts in term_freqs.items():
        vocab = [
            term
            for term, doc_freq in doc_freqs[lang].items()
            if doc_freq >= min_documents
        ]
        distributions = {}
        for source, counts in {
            **source_counts,
            None: sum(source_counts.values(), Counter()),
        }.items():
            total = sum(counts[term] + 1 for term in vocab)
            distributions[source] = {
                term: 1 + 10**9 * (counts[term] + 1) // total for term in vocab
            }
        baseline = distributions.pop(None)
        for source, p in distributions.items():
            overrepresented = [
                term
                for term in vocab
                if source_counts[source][term] and p[term] > baseline[term]
            ]
            terms = {
                term: (p[term] - baseline[term]) ** 2 // baseline[term]
                for term in overrepresented
            }
            pair_divergences = {
                other_source: sum((p[term] - q[term]) ** 2 // q[term] for term in vocab)
                for other_source, q in distributions.items()
                if other_source != source
            }
            for part, values, limit in (
                ("pair", pair_divergences, None),
                ("term", terms, top_terms),
            ):
                ranked = sorted(
                    values.items(), key=lambda entry: (-entry[1], entry[0].encode())
                )
                for rank, (item, value) in enumerate(ranked[:limit], 1):
                    yield lang, source, part, item, value, rank


@pytest.mark.parametrize("vocabulary_bytes", [divergence.VOCABULARY_BYTES, 300_000])
def test_edge_cases_match_reference_with_single_or_split_vocabulary(
    spark, vocabulary_bytes
):
    rows = [("south", f"s{seed % 35}", prose(seed, 75)) for seed in range(40)]
    rows += [
        (None, source, text) for source in (None, "", "b") for text in EDGE_CASE_TEXTS
    ]
    rows += [(None, "ties", "\uffff 😀 Zebra zebra_É é")] * 3
    rows += [("south", "silent", None), ("south", "long", prose(1, 12_000))]
    rows += [
        ("rare", "a", "once"),
        ("rare", "b", "twice"),
        ("none", "a", "1"),
        ("none", None, ""),
    ]
    documents_df = create_df(spark, SCHEMA, rows).withColumns(
        {"term": lit(1), "part": lit(2)}
    )
    audit_df = divergence.compute_source_divergence(
        documents_df, top_terms=7, vocabulary_bytes=vocabulary_bytes
    )
    assert_rows(audit_df, reference_audit(rows, top_terms=7))


@pytest.mark.parametrize("min_documents", [1, 2, 3])
def test_aggregates_document_frequency_across_batches(spark, configure, min_documents):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "1"})
    rows = [("l", "a", "one one one two three all"), ("l", "b", "two three all all")]
    rows += [("l", "b", "three three all"), ("l", "c", "all")]
    audit_df = divergence.compute_source_divergence(
        create_df(spark, SCHEMA, rows), min_documents
    )
    assert_rows(audit_df, reference_audit(rows, min_documents))


def test_sums_long_vectors_in_blocks(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    vectors = [
        (source, 0, [1, 2 * BLOCK_SIZE + n % 2], [1, n])
        for source in "ab"
        for n in range(20)
    ]
    sums_df = merge_partial_sums(
        compute_partial_sums(
            create_df(spark, VECTOR_SCHEMA, [*vectors, ("c", 0, [], [])])
        )
    )
    expected_blocks = [(0, [1], [20]), (2, [0, 1], [90, 100])]
    assert_rows(
        sums_df, [(source, *block) for source in "ab" for block in expected_blocks]
    )


def test_empty_input_returns_empty_result(spark):
    audit_df = divergence.compute_source_divergence(create_df(spark, SCHEMA, []))
    assert audit_df.collect() == []
    assert audit_df.dtypes[-2:] == [("value", "bigint"), ("rank", "int")]


def test_large_term_counts_do_not_overflow(spark, monkeypatch):
    sums_df = create_df(
        spark, VECTOR_SCHEMA, [("a", 0, [0], [10**14]), ("b", 0, [1], [3 * 10**14])]
    )
    vocabulary_df = create_df(spark, VOCABULARY_SCHEMA, [("l", 0, ["x", "y"])])
    monkeypatch.setattr(divergence, "term_counts", lambda *_: (sums_df, vocabulary_df))
    audit_df = divergence.compute_source_divergence(
        create_df(spark, SCHEMA, [("l", "a", ""), ("l", "b", "")])
    )
    squared_diff = (10**9 - 1) ** 2
    assert (
        collect_rows(audit_df.filter("part = 'pair'"), "value")
        == [(squared_diff + squared_diff // 10**9,)] * 2
    )


def test_job_audits_all_documents(spark, small_data):
    rows = collect_rows(read_documents(spark, small_data), "lang", "source", "text")
    assert_rows(jobs.source_divergence(spark, small_data), reference_audit(rows))
