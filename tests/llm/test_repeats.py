"""Tests for suffix sorting and repeated substring removal against brute-force references."""

import hashlib
from collections import Counter
from itertools import groupby
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql.functions import create_map, lit

from opslake.llm import batches, jobs
from opslake.llm.collection_bwt import StringCollection, Rows
from opslake.llm.corpus import read_documents
from opslake.llm.passages import CHUNK_BYTES
from opslake.llm.repeats import remove_repeats
from opslake.sources import files
from opslake.sources.workspace import shared_folder
from tests.comparison import assert_rows, collect_rows
from tests.datasets import create_df
from tests.llm.samples import EDGE_CASE_TEXTS, prose, create_texts_df

BYTE_LIST_STRATEGY = strategies.lists(strategies.sampled_from(b"\0a\xff"), max_size=48)


def reference_remove_repeats(texts, length):
    """Yield the removed spans and remaining bytes of each text by counting all sliding windows."""
    contents = [(text or "").encode() for text in texts]
    window_starts = [range(len(content) - length + 1) for content in contents]
    window_counts = Counter(
        text[i : i + length]
        for text, starts in zip(contents, window_starts)
        for i in starts
    )
    for content, starts in zip(contents, window_starts):
        is_removed = np.zeros(len(content), bool)
        for i in starts:
            is_removed[i : i + length] |= window_counts[content[i : i + length]] > 1
        runs = [
            list(run)
            for removed, run in groupby(range(len(content)), is_removed.item)
            if removed
        ]
        spans = [{"start": run[0], "stop": run[-1] + 1} for run in runs]
        yield spans, np.frombuffer(content, np.uint8)[~is_removed].tobytes()


def assert_removal_matches_reference(spark, texts, length, **options):
    cleaned_df = remove_repeats(
        create_texts_df(spark, texts), length, **options
    ).orderBy("doc_id")
    assert collect_rows(cleaned_df, "removed", "kept") == list(
        reference_remove_repeats(texts, length)
    )


@settings(max_examples=60, deadline=None)
@given(
    strategies.lists(BYTE_LIST_STRATEGY, min_size=1),
    strategies.sampled_from([1, 2, 4, 8]),
)
def test_bwt_matches_naive_suffix_sort(tmp_path_factory, byte_lists, width):
    strings = [bytes(values[: len(values) // width * width]) for values in byte_lists]
    lengths = np.array([len(string) // width for string in strings])
    words = np.frombuffer(b"".join(strings), f">u{width}")
    collection = StringCollection(words, batches.sizes_to_offsets(lengths), width)
    temp_dir = tmp_path_factory.mktemp("columns")
    rows = Rows.joined(collection.transform(temp_dir.as_uri(), block_rows=5))

    suffixes = [text[i:] for text in strings for i in range(0, len(text) + 1, width)]
    prev_symbols = [
        text[i - width : i] for text in strings for i in range(0, len(text) + 1, width)
    ]
    suffix_array = sorted(range(len(suffixes)), key=suffixes.__getitem__)
    sorted_suffixes = [suffixes[i] for i in suffix_array]
    assert rows.suffix.tolist() == suffix_array
    assert rows.lcp.tolist() == [
        len(commonprefix(pair))
        for pair in zip([b"", *sorted_suffixes], sorted_suffixes)
    ]
    assert collection.alphabet[rows.symbol].tolist() == [
        int.from_bytes(prev_symbols[i]) for i in suffix_array
    ]
    assert not list(temp_dir.iterdir())


@pytest.mark.parametrize("length", [2, 11, 37])
def test_removes_only_repeats_from_small_alphabet_texts(spark, length):
    rng = Random(length)
    fragments = [
        "".join(rng.choices("ab\0é", k=rng.randint(1, length))) for _ in range(12)
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 9))) for _ in range(40)]
    assert_removal_matches_reference(spark, [*texts, "xyz"], length)


def test_removal_is_byte_exact_when_keys_are_split(spark):
    source, rng = prose(1, 4000), Random(2)
    shared_passages = [
        source[i * 500 : i * 500 + size] for i, size in enumerate(range(370, 410))
    ]
    edited_texts = [
        source[:i] + "#" + source[i:1500] for i in rng.sample(range(1500), 20)
    ]
    texts = [
        f"{prose(seed, 30)}{passage}{seed}"
        for seed, passage in enumerate(shared_passages * 3, 10)
    ]
    texts += [
        *edited_texts,
        "ab " * 500,
        ("-" * 70 + "\n") * 12,
        None,
        *EDGE_CASE_TEXTS,
    ]
    long_text = prose(3, 30_000).replace("ñ", "n").replace("Ñ", "N")
    texts += [long_text, long_text[CHUNK_BYTES - 200 : CHUNK_BYTES + 500]]
    assert_removal_matches_reference(spark, texts, 400, passages_per_key=2)


def test_matches_do_not_cross_document_boundaries(spark):
    text = prose(4, 100)[:500]
    assert_removal_matches_reference(spark, [text[:250], text[250:], text], 400)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    existing_paths = set(files.children(spark, shared_folder(spark)))
    duplicate_text = prose(5, 100)
    unique_text = prose(6, 100)
    rows = [
        (1, duplicate_text, 0, 0),
        (1, duplicate_text, 0, 0),
        (None, unique_text, 0, 0),
        (1, None, None, None),
    ]
    documents_df = create_df(
        spark, "doc_id long, text string, owner int, kept int", rows
    )
    cleaned_df = remove_repeats(
        documents_df.withColumn("bytes", create_map(lit(1), lit(2)))
    )
    assert cleaned_df.columns == ["doc_id", "text", "owner", "kept", "bytes", "removed"]
    assert_rows(
        cleaned_df.select("doc_id", "owner", "kept"),
        [(1, 0, b""), (1, 0, b""), (None, 0, unique_text.encode()), (1, None, b"")],
    )
    assert len(set(files.children(spark, shared_folder(spark))) - existing_paths) == 1
    assert remove_repeats(documents_df.limit(0)).count() == 0


def test_job_reports_every_document(spark, small_data):
    doc_ids, texts = zip(
        *collect_rows(read_documents(spark, small_data), "doc_id", "text")
    )
    expected = [
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, text, (spans, remaining) in zip(
            doc_ids, texts, reference_remove_repeats(texts, 400)
        )
        for size in [len(text.encode())]
    ]
    assert any(0 < removed_bytes < size for _, size, removed_bytes, *_ in expected)
    assert_rows(jobs.removed_repeats(spark, small_data), expected)
