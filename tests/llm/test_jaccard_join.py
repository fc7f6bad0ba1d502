"""Tests that the Jaccard similarity join matches a brute-force all-pairs comparison."""

import re
from itertools import combinations
from random import Random

import numpy as np
from hypothesis import given, settings, strategies

from opslake.llm import jaccard_join, jobs
from opslake.llm.components import find_component_roots
from opslake.llm.corpus import read_documents
from opslake.llm.jaccard_join import PartitionLimits, find_near_duplicate_groups
from opslake.llm.set_relations import (
    Family,
    compute_intersection_sizes,
    probe_posting_lists,
)
from opslake.sources.workspace import stage
from tests.comparison import assert_rows, collect_rows
from tests.llm.samples import EDGE_CASE_TEXTS, create_texts_df, generate_words

SETS_STRATEGY = strategies.lists(
    strategies.sets(strategies.integers(0, 15), min_size=1), min_size=1, max_size=6
)


def shingles(text, width):
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_jaccard_join(texts, width=5, percent=80):
    sets = [shingles(text, width) for text in texts]
    roots, link_counts = list(range(len(sets))), [0] * len(sets)
    for a, b in combinations(range(len(sets)), 2):
        overlap = len(sets[a] & sets[b])
        if overlap and 100 * overlap >= percent * (
            len(sets[a]) + len(sets[b]) - overlap
        ):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            min_root, max_root = sorted((roots[a], roots[b]))
            roots = [min_root if root == max_root else root for root in roots]
    return list(zip(range(len(sets)), map(len, sets), roots, link_counts))


def generate_near_duplicates(seed):
    """Generate groups of texts by mutating earlier versions; all groups share a base passage."""
    rng, texts = Random(seed), []
    for group in range(12):
        versions = [
            generate_words(0, 12) + generate_words(100 + group, rng.randint(10, 120))
        ]
        for _ in range(60 if group == 0 else rng.randint(0, 12)):
            version = list(rng.choice(versions))
            index = rng.randrange(len(version))
            version[index : index + rng.randint(0, 2)] = generate_words(
                index, rng.randint(0, 2)
            )
            versions.append(version)
        texts += map(" ".join, versions)
    rng.shuffle(texts)
    return texts


def test_links_and_groups_match_brute_force_on_edge_cases(spark):
    numbers = [str(number) for number in range(60_000)]
    texts = generate_near_duplicates(1) + [
        None,
        None,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A b",
        " a\tB ",
        "É",
        "é",
    ]
    # Sharing 8 of 10 shingles exactly meets the 80% threshold; 7 of 9 falls below it.
    texts += [" ".join(numbers[100:][:size]) for size in (14, 12)]
    texts += [" ".join(numbers[200:][:size]) for size in (13, 11)]
    texts += [" ".join(numbers), " ".join(numbers[5000:]), " ".join(numbers[:30_000])]
    conflicting_columns = dict.fromkeys(
        ("size", "digest", "set_id", "variant", "component_id"), 1
    )
    assert_rows(
        find_near_duplicate_groups(
            create_texts_df(spark, texts, **conflicting_columns)
        ),
        brute_force_jaccard_join(texts),
    )


def test_splitting_posting_lists_and_families_preserves_links(
    spark, many_partitions, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    texts = generate_near_duplicates(2)
    small_limits = PartitionLimits(
        bucket_shingles=700, family_sets=4, family_shingles=250, list_entries=6
    )
    groups_df = find_near_duplicate_groups(
        create_texts_df(spark, texts), width=3, percent=65, sizes=small_limits
    )
    assert_rows(groups_df, brute_force_jaccard_join(texts, width=3, percent=65))


def test_deduplicates_documents_by_id(spark):
    long_text = " ".join(generate_words(1, 30))
    rows = [
        (5, long_text),
        (5, long_text),
        (5, "shorter"),
        (-(2**63), long_text),
        (None, long_text),
        (7, "shorter"),
    ]
    documents_df = spark.createDataFrame(rows, "doc_id long, text string")
    expected = [(5, 26, -(2**63), 1), (-(2**63), 26, -(2**63), 1), (7, 1, 7, 0)]
    assert_rows(find_near_duplicate_groups(documents_df), expected)
    assert find_near_duplicate_groups(documents_df.limit(0)).collect() == []


@settings(max_examples=300, deadline=None)
@given(left=SETS_STRATEGY, right=SETS_STRATEGY)
def test_intersection_sizes_match_brute_force(left, right):
    def build_family(sets):
        ids = np.arange(len(sets))
        return Family.of(ids, ids, ids, [np.array(list(elements)) for elements in sets])

    expected = [[len(left_set & right_set) for right_set in right] for left_set in left]
    assert (
        compute_intersection_sizes(build_family(left), build_family(right)).tolist()
        == expected
    )


def test_block_skipping_matches_brute_force_filtering():
    rng = Random(3)
    sizes = [rng.randint(20, 40) for _ in range(300)]
    postings = sorted(
        (rng.randrange(3), size, rng.randrange(size // 5 + 1)) for size in sizes
    )

    def is_candidate_pair(left, right):
        max_overlap = min(left[1] - left[2], right[1] - right[2])
        return left[0] == right[0] and 180 * max_overlap >= 80 * (left[1] + right[1])

    candidate_batches = probe_posting_lists(*np.array(postings).T, percent=80)
    actual = sorted(
        pair for later, earlier in candidate_batches for pair in zip(earlier, later)
    )
    pairs = combinations(range(len(postings)), 2)
    assert actual == [
        (a, b) for a, b in pairs if is_candidate_pair(postings[a], postings[b])
    ]


def test_finds_component_roots_for_chain_and_star_graphs(spark):
    chain = Random(4).sample(range(150), 150)
    edges = [*zip(chain, chain[1:]), *((999, node) for node in range(500, 900)), (7, 7)]
    roots_df = find_component_roots(
        spark.createDataFrame(edges, "a long, b long"), "a", "b", stage
    )
    nodes_by_root = {0: range(1, 150), 500: [*range(501, 900), 999]}
    assert_rows(
        roots_df,
        [(node, root) for root, nodes in nodes_by_root.items() for node in nodes],
    )


def test_skipping_connected_families_preserves_groups(spark):
    texts = generate_near_duplicates(2)
    small_limits = PartitionLimits(family_sets=3, partners_at_once=1)
    groups_df = find_near_duplicate_groups(
        create_texts_df(spark, texts), sizes=small_limits, count_links=False
    )
    assert_rows(groups_df, [row[:3] for row in brute_force_jaccard_join(texts)])


def test_large_near_duplicate_group_avoids_all_pairs_comparison(spark, monkeypatch):
    original_verify = jaccard_join._verified
    pair_counts = []

    def count_and_verify(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard_join, "_verified", count_and_verify)
    near_duplicates_df = create_texts_df(
        spark,
        [" ".join([*generate_words(1, 60), str(number)]) for number in range(1000)],
    )
    groups_df = find_near_duplicate_groups(
        near_duplicates_df, sizes=PartitionLimits(family_sets=10), count_links=False
    )
    assert_rows(groups_df.select("component_id").distinct(), [(0,)])
    assert sum(pair_counts) < 2 * 1000 / 10


def test_job_groups_all_documents(spark, small_data):
    ids, texts = zip(
        *sorted(collect_rows(read_documents(spark, small_data), "doc_id", "text"))
    )
    expected = [
        (ids[i], size, ids[root])
        for i, size, root, _ in brute_force_jaccard_join(texts)
    ]
    assert_rows(jobs.near_duplicates(spark, small_data), expected)
