"""Exact Jaccard similarity self-join on word shingles, using set-relation skipping.

1. Deduplicate identical shingle sets, keeping a count of the copies.
2. Prune sets with too many unique shingles to reach the threshold. This removes most sets.
3. Sort each remaining set by ascending shingle frequency, and group sets that are likely to be
   similar into clusters (called families in the schema).
4. Build an inverted index of the set prefixes and probe it with block skipping to find candidate
   cluster pairs.
5. Verify each candidate pair in one step, using the two pivots and the members' differences.

Long posting lists and large clusters are split into partitions that are compared pairwise, so no
link is missed and task size stays bounded despite hot shingles or large duplicate groups. Links
are counted, never materialized. Shingles are compared by their 64-bit hashes.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    mode,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from opslake.functions import is_true
from opslake.llm import batches
from opslake.llm.bloom import BloomFilter
from opslake.llm.components import find_component_roots
from opslake.llm.set_relations import Family, summarize_links, probe_posting_lists
from opslake.llm.shingles import build_shingle_sets
from opslake.operators.joins import skew_join
from opslake.sources.workspace import Stager, stage, temporary_stages

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80


@dataclass(frozen=True)
class PartitionLimits:
    """Per-task size limits. Larger inputs are partitioned further; results are unaffected."""

    bucket_shingles: int = 2_000_000
    family_sets: int = 1024
    family_shingles: int = 500_000
    list_entries: int = 4096
    partners_at_once: int = 4


def _describe(texts: DataFrame, width: int) -> DataFrame:
    """Return the `size`, `digest` and source text `variant` of each id's largest shingle set."""

    def compute_set_metadata(texts: pa.Array) -> pa.Array:
        sets = build_shingle_sets(texts, width)
        return pa.array(
            [
                {"size": len(shingles), "digest": xxhash.xxh3_128_digest(shingles)}
                for shingles in sets
            ]
        )

    metadata_col = batches.sliced_udf(
        compute_set_metadata, "size bigint, digest binary"
    )("text")
    doc_metadata = texts.select("doc_id", "variant", metadata_col.alias("set"))
    deduplicated = doc_metadata.groupBy("doc_id").agg(
        F.max(struct("set.*", "variant")).alias("set")
    )
    return deduplicated.select("doc_id", "set.*")


def _count_shared_shingles(
    texts: DataFrame, width: int, bucket_count: int
) -> DataFrame:
    """Return `shared`, an upper bound per id on its shingles that occur in another document.

    Shingles are deduplicated within each slice of documents before the shuffle, so hot shingles do
    not skew the buckets. Only the bucket id and 32 bits of each hash are shuffled; a collision can
    only raise the bound.
    """

    def bucket_batches(
        row_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in row_batches:
            for row_slice in batches.iter_slices(batch["text"]):
                sets = build_shingle_sets(batch["text"][row_slice], width)
                yield _bucket_shingles(
                    batch["doc_id"][row_slice].to_numpy(), sets, bucket_count
                )

    def count_shared_in_bucket(bucket: pa.Table) -> pa.Table:
        singletons, singleton_doc_ids, repeated, repeated_doc_ids, counts = (
            _flatten_bucket(bucket)
        )
        order = np.argsort(all_hashes := np.concatenate((singletons, repeated)))
        shared_indices = order[~_is_singleton(all_hashes[order])]
        matched_ids = singleton_doc_ids[
            shared_indices[shared_indices < len(singletons)]
        ]
        ids, totals = _sum_by_id(
            np.append(matched_ids, repeated_doc_ids),
            np.append(np.ones_like(matched_ids), counts),
        )
        return pa.table(
            _partition_into_buckets(
                bucket_count, (_hash_ids(ids), {"ids": ids, "counts": totals})
            )
        )

    def sum_partial_counts(bucket: pa.Table) -> pa.Table:
        return pa.table(
            list(_sum_by_id(*_flatten_bucket(bucket))), ["set_id", "shared"]
        )

    bucketed = texts.select("doc_id", "text").mapInArrow(
        bucket_batches,
        "bucket bigint, marks array<int>, owners array<bigint>, repeated array<int>, "
        "sharers array<bigint>, counts array<bigint>",
    )
    partial_counts = bucketed.groupBy("bucket").applyInArrow(
        count_shared_in_bucket, "bucket bigint, ids array<bigint>, counts array<bigint>"
    )
    return partial_counts.groupBy("bucket").applyInArrow(
        sum_partial_counts, "set_id bigint, shared bigint"
    )


def _is_singleton(sorted_values: np.ndarray) -> np.ndarray:
    is_run_start = batches.is_run_start(sorted_values)
    return is_run_start & np.roll(is_run_start, -1)


def _hash_ids(ids: np.ndarray) -> np.ndarray:
    return ids * 0x9E3779B1 >> 16


def _sum_by_id(ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    unique_ids, inverse_indices = np.unique(ids, return_inverse=True)
    return unique_ids, np.bincount(inverse_indices, counts).astype(np.int64)


def _partition_into_buckets(
    bucket_count: int, *keyed_columns: tuple[np.ndarray, dict[str, np.ndarray]]
) -> pa.RecordBatch:
    """Partition column values by key, returning one row per `bucket` with a list per column."""
    bucket_dtype = np.min_scalar_type(bucket_count)
    assignments = [
        (keys % bucket_count).astype(bucket_dtype) for keys, _ in keyed_columns
    ]
    buckets = np.unique(np.concatenate(assignments))
    output_columns = {"bucket": buckets.astype(np.int64)}
    for bucket_ids, (_, columns) in zip(assignments, keyed_columns):
        order = np.argsort(bucket_ids, kind="stable")
        offsets = np.append(np.searchsorted(bucket_ids[order], buckets), len(order))
        output_columns |= {
            name: batches.to_list_array(values[order], offsets)
            for name, values in columns.items()
        }
    return pa.record_batch(output_columns)


def _flatten_bucket(bucket: pa.Table) -> list[np.ndarray]:
    return [
        pc.list_flatten(column).to_numpy()
        for column in bucket.drop_columns("bucket").columns
    ]


def _bucket_shingles(
    ids: np.ndarray, sets: Sequence[np.ndarray], bucket_count: int
) -> pa.RecordBatch:
    """Pre-aggregate the shingles in a slice of documents and partition them into buckets.

    `marks` holds the shingles found in exactly one document of the slice, and `owners` holds those
    documents' ids. `repeated` holds the remaining shingles, `sharers` the ids of the documents that
    contain them, and `counts` the number of repeated shingles in each of those documents.
    """
    shingles = np.concatenate(sets)
    doc_ids = np.repeat(ids, [len(shingle_set) for shingle_set in sets])
    order = np.argsort(shingles)
    is_singleton = np.empty(len(order), bool)
    is_singleton[order] = _is_singleton(shingles[order])
    singletons = shingles[is_singleton]
    repeated = np.unique(shingles[~is_singleton])
    repeated_doc_ids, counts = np.unique(doc_ids[~is_singleton], return_counts=True)
    return _partition_into_buckets(
        bucket_count,
        (
            singletons >> 32,
            {"marks": singletons.astype(np.int32), "owners": doc_ids[is_singleton]},
        ),
        (repeated >> 32, {"repeated": repeated.astype(np.int32)}),
        (_hash_ids(repeated_doc_ids), {"sharers": repeated_doc_ids, "counts": counts}),
    )


def _build_ordered_sets(
    texts: DataFrame, candidates: DataFrame, width: int, store: Stager
) -> DataFrame:
    """Return candidates with the `shingles` they share with other candidates, rarest first."""
    shingles_udf = batches.sliced_udf(
        lambda texts: pa.array(build_shingle_sets(texts, width), pa.list_(pa.int64())),
        "array<bigint>",
    )
    join_keys = ["set_id", "variant"]
    # The Bloom filter drops most non-candidate texts before the join shuffles them.
    bloom = BloomFilter.of(candidates, "set_id", store=store)
    probed = bloom.with_possible_hit(texts.withColumnRenamed("doc_id", "set_id"))
    candidate_texts = probed.filter("possible_hit").join(candidates, join_keys, "semi")
    sets = store(
        candidate_texts.dropDuplicates(join_keys).select(
            "set_id", shingles_udf("text").alias("shingles")
        )
    )
    postings = sets.select("set_id", explode("shingles").alias("shingle"))
    frequencies = store(postings.groupBy("shingle").count().filter(col("count") > 1))
    shingles_by_frequency = sort_array(collect_list(struct("count", "shingle")))[
        "shingle"
    ]
    shared_postings = skew_join(postings, frequencies, ["shingle"])
    ordered_sets = shared_postings.groupBy("set_id").agg(
        shingles_by_frequency.alias("shingles")
    )
    return ordered_sets.join(candidates.drop("variant"), "set_id")


def _with_clusters(sets: DataFrame, sizes: PartitionLimits) -> DataFrame:
    """Add the cluster id `family`. Sets with the same min and max hash are likely to be similar."""
    sets = sets.withColumn(
        "kin", xxhash64(array_min("shingles"), array_max("shingles"))
    )
    load_factor = greatest(
        count("*") / sizes.family_sets, F.sum(size("shingles")) / sizes.family_shingles
    )
    partition_counts = (
        sets.groupBy("kin")
        .agg(ceil(load_factor).alias("parts"))
        .filter(col("parts") > 1)
    )
    cluster_id = xxhash64("kin", pmod(xxhash64("set_id"), "parts"))
    return (
        skew_join(sets, partition_counts, ["kin"], "left")
        .withColumn("family", cluster_id)
        .drop("kin", "parts")
    )


def _pack_clusters(members: DataFrame) -> DataFrame:
    """Return one row per `family`, with its member count and its `sets` encoded as a `Family`."""
    schema_ddl = f"family bigint, members int, sets {Family.SCHEMA}"
    arrow_schema = batches.parse_arrow_schema(schema_ddl)

    def pack_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        cluster_ids = batch["family"].to_numpy()
        metadata_columns = [
            batch[name].to_numpy() for name in ("set_id", "size", "copies")
        ]
        shingles = batch["shingles"].to_numpy(zero_copy_only=False)
        run_starts = np.flatnonzero(batches.is_run_start(cluster_ids))
        packed_rows = []
        for run in map(slice, run_starts, [*run_starts[1:], len(cluster_ids)]):
            cluster = Family.of(
                *(column[run] for column in metadata_columns), shingles[run]
            )
            packed_rows.append(
                dict(
                    family=cluster_ids[run.start],
                    members=len(cluster.ids),
                    sets=vars(cluster),
                )
            )
        yield pa.RecordBatch.from_pylist(packed_rows, arrow_schema)

    return batches.map_groups(members, ["family"], ["set_id"], pack_batch, schema_ddl)


def _build_tiled_index(
    members: DataFrame, percent: int, sizes: PartitionLimits, store: Stager
) -> DataFrame:
    """Build the inverted prefix index. Long posting lists get one tile per pair of partitions."""
    unique_count = (col("size") - size("shingles")).alias("own")
    prefix_length = size("shingles") - ceil(percent * col("size") / 100) + 1
    prefix = F.slice("shingles", 1, prefix_length.cast("int"))
    postings = store(
        members.select(
            "family", "size", unique_count, posexplode(prefix).alias("at", "shingle")
        )
        .groupBy("shingle", "family", "size")
        .agg(F.min(col("own") + col("at")).alias("position"))
    )
    partition_counts = (
        postings.groupBy("shingle")
        .agg(
            count("*").alias("entries"),
            (F.min("family") < F.max("family")).alias("mixed"),
        )
        .filter("mixed")
        .select("shingle", ceil(col("entries") / sizes.list_entries).alias("parts"))
    )
    partition = pmod(xxhash64("family", "size"), "parts")

    def compute_tile_id(other_partition: Column) -> Column:
        return least(partition, other_partition) * col("parts") + greatest(
            partition, other_partition
        )

    tile_ids = transform(sequence(lit(0), col("parts") - 1), compute_tile_id)
    return (
        skew_join(postings, partition_counts, ["shingle"])
        .withColumn("tile", explode(tile_ids))
        .drop("parts")
    )


def _find_candidate_pairs(index: DataFrame, percent: int) -> DataFrame:
    """Return distinct (`left`, `right`) cluster pairs that survive pruning in any posting list."""

    def probe_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        shingles, tile_ids, cluster_ids, sizes, positions = (
            batch[name].to_numpy()
            for name in ("shingle", "tile", "family", "size", "position")
        )
        posting_list_ids = np.cumsum(batches.is_run_start(shingles, tile_ids))
        for pair_indices in probe_posting_lists(
            posting_list_ids, sizes, positions, percent
        ):
            left, right = np.sort(cluster_ids[np.array(pair_indices)], axis=0)
            pairs = pa.table({"left": left, "right": right}).filter(left != right)
            distinct_pairs = pairs.group_by(
                ["left", "right"], use_threads=False
            ).aggregate([])
            yield from distinct_pairs.to_batches()

    group_keys = ["shingle", "tile"]
    sort_keys = ["size", "position"]
    return batches.map_groups(
        index, group_keys, sort_keys, probe_batch, "left bigint, right bigint"
    ).distinct()


def _verified(pairs: DataFrame, families: DataFrame, percent: int) -> DataFrame:
    """Verify the given cluster pairs and return their `summarize_links` rows."""

    def select_join_side(side: str) -> DataFrame:
        return families.select(
            col("family").alias(side), col("sets").alias(f"{side}_sets")
        )

    def verify_batches(
        row_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in row_batches:
            summaries = [
                summarize_links(Family.read(left), Family.read(right), percent)
                for left, right in zip(batch["left_sets"], batch["right_sets"])
            ]
            yield pa.record_batch(
                list(np.vstack(summaries).T), ["set_id", "hub", "links"]
            )

    with_left_sets = skew_join(pairs, select_join_side("left"), ["left"])
    with_both_sets = skew_join(
        with_left_sets, select_join_side("right"), ["right"]
    ).repartition("left", "right")
    return with_both_sets.mapInArrow(
        verify_batches, "set_id bigint, hub bigint, links bigint"
    )


def _add_self_pairs(pairs: DataFrame, families: DataFrame) -> DataFrame:
    self_pairs = families.filter(col("members") > 1).select("family", "family")
    return pairs.select("left", "right").union(self_pairs)


def _with_priority(
    pairs: DataFrame, families: DataFrame, max_neighbors: int
) -> DataFrame:
    """Add `is_urgent`: one cluster is the other's largest neighbor, or neither exceeds `max_neighbors`."""
    cluster_sizes = families.select(col("family").alias("right"), "members")
    neighbor_stats = (
        skew_join(pairs.union(pairs.select("right", "left")), cluster_sizes, ["right"])
        .groupBy("left")
        .agg(count("*") <= max_neighbors, F.max(struct("members", "right"))["right"])
    )
    for side in ("left", "right"):
        pairs = skew_join(
            pairs, neighbor_stats.toDF(side, f"{side}_few", f"{side}_best"), [side]
        )
    is_urgent = "(left_few AND right_few) OR left_best = right OR right_best = left"
    return pairs.selectExpr("left", "right", f"{is_urgent} AS is_urgent")


def _split_unconnected_pairs(
    pairs: DataFrame, members: DataFrame, roots: DataFrame, store: Stager
) -> tuple[DataFrame, DataFrame]:
    """Split each paired cluster into the sets in its most common component and the remaining sets.

    Return the subcluster pairs not yet known to be connected, and the subcluster members.
    """
    paired_clusters = pairs.select(
        explode(array("left", "right")).alias("family")
    ).distinct()
    members = members.join(paired_clusters, "family", "semi").join(
        roots, "set_id", "left"
    )
    members = members.withColumn("root", coalesce("root", "set_id"))
    main_roots = store(
        members.groupBy("family").agg(mode("root", deterministic=True).alias("main"))
    )
    root = when(col("root") == col("main"), col("root"))
    split_members = members.join(main_roots, "family").withColumn("root", root)
    split_members = split_members.withColumn("half", xxhash64("family", isnull("root")))
    subclusters = store(split_members.select("family", "half", "root").distinct())
    for side in ("left", "right"):
        pairs = skew_join(
            pairs, subclusters.toDF(side, f"{side}_half", f"{side}_root"), [side]
        )
    unconnected_pairs = pairs.filter(~is_true(col("left_root") == col("right_root")))
    unconnected_pairs = store(
        unconnected_pairs.selectExpr("left_half AS left", "right_half AS right")
    )
    return unconnected_pairs, split_members.withColumn("family", col("half"))


def _find_set_roots(links: DataFrame, store: Stager) -> DataFrame:
    return find_component_roots(links, "set_id", "hub", store).withColumnRenamed(
        "node", "set_id"
    )


def _find_spanning_roots(
    pairs: DataFrame,
    members: DataFrame,
    families: DataFrame,
    percent: int,
    max_neighbors: int,
    store: Stager,
) -> DataFrame:
    """Find connected component roots, skipping comparisons between already connected sets."""
    pairs = store(_with_priority(store(pairs), families, max_neighbors))
    priority_pairs = _add_self_pairs(pairs.filter("is_urgent"), families)
    roots = _find_set_roots(_verified(priority_pairs, families, percent), store)
    if (deferred_pairs := pairs.filter("NOT is_urgent")).isEmpty():
        return roots
    unconnected_pairs, split_members = _split_unconnected_pairs(
        deferred_pairs, members, roots, store
    )
    if unconnected_pairs.isEmpty():
        return roots
    additional_links = _verified(
        unconnected_pairs, store(_pack_clusters(split_members)), percent
    )
    return _find_set_roots(additional_links.drop("links").union(roots), store)


def find_near_duplicate_groups(
    documents: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    width: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
    sizes: PartitionLimits = PartitionLimits(),
    count_links: bool = True,
) -> DataFrame:
    """Link and group documents whose shingle sets have a Jaccard similarity of at least `percent`%.

    Return one row per integer id with `doc_id`, `n_shingles`, `component_id` (the smallest id in
    its connected component) and `n_links` (the number of other documents linked to it, including
    exact duplicates). See `build_shingle_sets` for how the sets are built. A text that is null or
    has no words has no links.

    Rows with a null id are dropped. Rows with the same id are treated as one document, using the
    largest of their sets. Empty input produces empty output, and other columns are ignored.

    Counting links is quadratic in the size of a near-duplicate group. If `count_links` is false,
    `n_links` is omitted and clusters already known to be connected are not compared; the resulting
    groups are the same.
    """
    if not (0 < percent <= 100 and width > 0):
        raise ValueError("percent must be from 1 to 100, and width at least 1")
    texts = documents.select(
        col(doc_id).cast("bigint").alias("doc_id"),
        batches.sanitize_text(text).alias("text"),
        xxhash64(text).alias("variant"),
    ).dropna(subset="doc_id")
    spark = documents.sparkSession
    with batches.slice_sized_batches(spark), temporary_stages(spark) as store:
        doc_metadata = store(_describe(texts, width))
        sets = store(
            doc_metadata.filter(col("size") > 0)
            .groupBy("digest", "size")
            .agg(
                F.min("doc_id").alias("set_id"),
                min_by("variant", "doc_id").alias("variant"),
                count("*").alias("copies"),
            )
        )
        total_shingles = doc_metadata.agg(F.sum("size")).first()[0] or 1
        shared_counts = _count_shared_shingles(
            texts, width, math.ceil(total_shingles / sizes.bucket_shingles)
        )
        candidates = store(
            sets.join(shared_counts, "set_id")
            .filter(100 * col("shared") >= percent * col("size"))
            .select("set_id", "variant", "size", "copies")
        )
        ordered_sets = _build_ordered_sets(texts, candidates, width, store)
        ordered_sets = store(
            ordered_sets.filter(100 * size("shingles") >= percent * col("size"))
        )
        members = store(_with_clusters(ordered_sets, sizes))
        pairs = _find_candidate_pairs(
            _build_tiled_index(members, percent, sizes, store), percent
        )
        families = store(_pack_clusters(members))
        if count_links:
            links = store(
                _verified(_add_self_pairs(pairs, families), families, percent)
            )
            set_results = links.drop("hub").unionByName(
                _find_set_roots(links, store), allowMissingColumns=True
            )
            return stage(_build_document_results(doc_metadata, sets, set_results))
        roots = _find_spanning_roots(
            pairs, members, families, percent, sizes.partners_at_once, store
        )
        set_results = roots.withColumn("links", lit(0))
        return stage(
            _build_document_results(doc_metadata, sets, set_results).drop("n_links")
        )


def _build_document_results(
    doc_metadata: DataFrame, sets: DataFrame, set_results: DataFrame
) -> DataFrame:
    totals = set_results.groupBy("set_id").agg(
        F.sum("links").alias("links"), F.min("root").alias("root")
    )
    results_by_digest = sets.join(totals, "set_id", "left").select(
        "digest",
        coalesce("root", "set_id").alias("root"),
        (coalesce("links", lit(0)) + col("copies") - 1).alias("links"),
    )
    return skew_join(doc_metadata, results_by_digest, ["digest"], "left").select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("root", "doc_id").alias("component_id"),
        coalesce("links", lit(0)).alias("n_links"),
    )
