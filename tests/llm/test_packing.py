"""Tests that packing places each token once and uses no more sequences than best-fit decreasing."""

import math
import struct
from collections import defaultdict
from itertools import permutations
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from pyspark.errors import PySparkException
from pyspark.sql.functions import create_map, lit
from tokenizers import Tokenizer

from opslake.llm import packing
from opslake.llm.bin_evolution import Island
from opslake.llm.corpus import read_documents, tokenizer_file
from opslake.llm.jobs import PACKING_TOKENIZER, packed_sequences, training_sequences
from opslake.llm.tokenizing import word_encoder
from tests.comparison import assert_rows, collect_rows
from tests.datasets import create_df
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    EDGE_CASE_TEXT_STRATEGY,
    prose,
    create_texts_df,
)
from tests.test_lost_executors import losing_shuffle_output


@pytest.fixture(scope="module")
def tokenizer_json():
    return tokenizer_file(PACKING_TOKENIZER).decode()


@pytest.fixture(scope="module", params=[PACKING_TOKENIZER, "byte_bpe_50k.json"])
def encoders(request):
    config_json = tokenizer_file(request.param).decode()
    return word_encoder(config_json), Tokenizer.from_str(config_json)


def tokenize_and_chunk(tokenizer_json, documents, capacity):
    tokenizer = Tokenizer.from_str(tokenizer_json)
    for doc_id, text in documents:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), struct.pack(
                f"<{len(chunk)}I", *chunk
            )


def validate_and_count_sequences(packed_df, capacity):
    """Assert that sequences are contiguous from offset 0 and within capacity; return their count."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_rows(packed_df, "sequence_id", "offset", "length")
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def generate_triplet_lengths(num_bins):
    """Generate triplets that exactly fill `num_bins` bins of 1000, an optimum best fit misses."""
    rng = np.random.default_rng(0)
    first = rng.integers(380, 490, num_bins)
    second = rng.integers(250, (1000 - first) // 2)
    return np.concatenate((first, second, 1000 - first - second))


@settings(max_examples=500, deadline=None)
@given(text=EDGE_CASE_TEXT_STRATEGY | strategies.text("aaeinostTÑßÿ  \n,", max_size=80))
def test_word_encoder_matches_full_text_tokenization(encoders, text):
    expected = encoders[1].encode(text, add_special_tokens=False).ids
    assert encoders[0].apply(pa.array([text]))[0].tolist() == expected


@settings(max_examples=150, deadline=None)
@given(lengths=strategies.lists(strategies.integers(1, 30), min_size=1, max_size=40))
def test_offspring_are_valid_packings(lengths):
    island = Island(np.array(lengths), 30, seed=[1])
    child = island.cross(island.founder(0), island.founder(3))
    for offspring in (child, island.mutate(child)):
        bin_loads = np.bincount(offspring, lengths)
        assert bin_loads.min() > 0 and bin_loads.max() <= 30
    assert island.evolve([], size=3, generations=5)[0].max() <= island.founder(0).max()


def test_island_model_beats_best_fit_decreasing(spark, many_partitions):
    lengths = generate_triplet_lengths(200)
    baseline_bins = Island(lengths, 1000, seed=[0]).founder(0).max() + 1
    conflicting_cols = {name: lit(7) for name in ("row", "piece", "offset", "shard")}
    conflicting_cols["tie"] = create_map(lit("any"), lit("map"))
    pieces_df = spark.createDataFrame(pa.table({"length": lengths})).withColumns(
        conflicting_cols
    )
    packed_df = packing.pack_pieces(
        pieces_df, 1000, packing.EvolutionConfig(shard_pieces=300, generations=60)
    )
    assert 200 <= validate_and_count_sequences(packed_df, 1000) < baseline_bins - 10
    assert_rows(
        packed_df.select("length", "row"), [(length, 7) for length in lengths.tolist()]
    )


def test_chunks_and_assembles_edge_case_documents(spark, tokenizer_json):
    texts = [None, *EDGE_CASE_TEXTS, "a " * 63, "a " * 64, "a " * 127, prose(1, 20_000)]
    df = create_texts_df(spark, texts, length="taken")
    df = df.union(df.filter("doc_id = 4")).union(spark.sql("SELECT NULL, 'no id', ''"))
    expected = list(
        tokenize_and_chunk(
            tokenizer_json, [*enumerate(texts), (4, "a"), (None, "no id")], 64
        )
    )
    packed_df = packing.pack_pieces(packing.chunk_documents(df, tokenizer_json, 64), 64)
    assert_rows(packed_df.drop("sequence_id", "offset"), expected)
    sequences = dict(
        collect_rows(packing.assemble_sequences(packed_df), "sequence_id", "ids")
    )
    assert len(sequences) == validate_and_count_sequences(packed_df, 64)
    for sequence_id, offset, ids in collect_rows(
        packed_df, "sequence_id", "offset", "ids"
    ):
        assert sequences[sequence_id][4 * offset :].startswith(ids)


def test_handles_empty_input_and_rejects_invalid_lengths(spark, tokenizer_json):
    assert (
        packing.build_packing_plan(
            create_texts_df(spark, ["a"]).limit(0), tokenizer_json
        ).collect()
        == []
    )
    with pytest.raises(PySparkException, match="from 1 to 10"):
        packing.pack_pieces(spark.range(9, 12).toDF("length"), capacity=10)


def test_job_sequence_count_is_near_lower_bound(spark, usual_data, tokenizer_json):
    documents = collect_rows(read_documents(spark, usual_data), "doc_id", "text")
    expected = [
        (*row, crc32(ids))
        for *row, ids in tokenize_and_chunk(tokenizer_json, documents, 2048)
    ]
    with losing_shuffle_output(spark) as count_stage_retries:
        packed_df = packed_sequences(spark, usual_data)
    assert count_stage_retries() > 0
    assert_rows(packed_df.drop("sequence_id", "offset"), expected)
    assert (
        validate_and_count_sequences(packed_df, 2048)
        <= math.ceil(sum(row[3] for row in expected) / 2048) + 1
    )


def test_small_inputs_match_brute_force_optimum():
    def count_next_fit_bins(lengths):
        bins, remaining = 0, 0
        for length in lengths:
            bins, remaining = (
                (bins, remaining - length)
                if length <= remaining
                else (bins + 1, 100 - length)
            )
        return bins

    cases = [
        [44, 44, 33, 33, 23, 23],
        *np.random.default_rng(1).integers(15, 60, (25, 7)).tolist(),
    ]
    for lengths in cases:
        best = Island(np.array(lengths), 100, seed=[0]).evolve(
            [], size=4, generations=36
        )[0]
        assert best.max() + 1 == min(map(count_next_fit_bins, permutations(lengths)))


def test_best_packing_migrates_to_next_island(spark):
    schema = "shard long, island int, lengths array<int>, population array<array<int>>"
    islands_df = create_df(
        spark, schema, [(0, n, [5], [[n], [n + 10]]) for n in range(3)]
    )
    assert_rows(
        packing._migrate_best_packings(islands_df, ring_size=3, tasks=2).select(
            "island", "population"
        ),
        [(0, [[0], [2], [10]]), (1, [[0], [1], [11]]), (2, [[1], [2], [12]])],
    )


def test_training_sequences_contain_every_token(spark, small_data, tokenizer_json):
    documents = collect_rows(read_documents(spark, small_data), "doc_id", "text")
    actual = [
        (doc_id, ids[4 * start : 4 * stop])
        for _, ids, doc_ids, offsets in collect_rows(
            training_sequences(spark, small_data)
        )
        for doc_id, start, stop in zip(doc_ids, offsets, [*offsets[1:], 2048])
    ]
    expected = [
        (doc_id, ids)
        for doc_id, *_, ids in tokenize_and_chunk(tokenizer_json, documents, 2048)
    ]
    assert sorted(actual) == sorted(expected)
