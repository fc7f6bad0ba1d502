"""Pack documents into fixed-capacity training sequences, splitting only oversized documents.

Pieces are sorted by length and assigned round-robin to shards of bounded size, so every shard has
the same length distribution. Each shard is packed by an island-model grouping genetic algorithm.
Islands evolve in separate tasks, and between epochs each migrates its best packing to the next
island in a ring.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    crc32,
    explode,
    first,
    flatten,
    lit,
    min_by,
    monotonically_increasing_id,
    raise_error,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from opslake.functions import named
from opslake.llm import batches
from opslake.llm.bin_evolution import Island
from opslake.llm.tokenizing import word_encoder
from opslake.operators.ordered import number_rows
from opslake.sources.workspace import stage, temporary_stages

CAPACITY = 2048
PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
# Keep slices small: word lookup uses many times the slice size in memory.
_SLICE_BYTES = 512 * 1024
_ISLANDS_PER_TASK = 32
_ISLAND_SCHEMA = "shard bigint, island int, lengths array<int>, population array<array<int>>, cost double"


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm settings per shard of `shard_pieces` pieces; `generations` is per epoch."""

    shard_pieces: int = 4096
    islands: int = 3
    population: int = 4
    epochs: int = 3
    generations: int = 12
    seed: int = 0


def chunk_documents(
    documents: DataFrame,
    tokenizer_json: str,
    capacity: int = CAPACITY,
    eos_token_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each full text, append `eos_token_id`, and split it every `capacity` tokens.

    Returns rows of `PIECE_SCHEMA`: `piece` is a zero-based index, `start` is the token offset in
    the document, and `ids` holds little-endian uint32 token ids. A null or empty text yields only
    the EOS token. Every row is processed, including duplicates and rows with a null id. Other
    columns are ignored.
    """
    get_encoder = batches.cache_per_worker(
        documents.sparkSession, word_encoder, tokenizer_json
    )
    schema = batches.parse_arrow_schema(PIECE_SCHEMA)

    def chunk_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, bounds = get_encoder().apply(batch["text"])
        ids = np.insert(ids, bounds[1:], eos_token_id).astype("<u4")
        token_counts = np.diff(bounds) + 1
        piece_counts = -(-token_counts // capacity)
        doc_idx = np.repeat(np.arange(len(token_counts)), piece_counts)
        piece_idx = batches.concat_ranges(np.zeros_like(piece_counts), piece_counts)
        lengths = np.minimum(token_counts[doc_idx] - piece_idx * capacity, capacity)
        packed_ids = batches.to_binary_array(
            ids.view(np.uint8), 4 * batches.sizes_to_offsets(lengths)
        )
        columns = [
            batch["doc_id"].take(doc_idx),
            piece_idx,
            piece_idx * capacity,
            lengths,
            packed_ids,
        ]
        return pa.record_batch(columns, schema=schema)

    def chunk_partition(
        row_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in row_batches:
            for row_slice in batches.iter_slices(batch["text"], _SLICE_BYTES):
                yield chunk_batch(batch[row_slice])

    texts = documents.select(
        col(id_col).cast("bigint").alias("doc_id"),
        batches.sanitize_text(text_col).alias("text"),
    )
    return texts.mapInArrow(chunk_partition, PIECE_SCHEMA)


def _evolve_islands(
    islands: DataFrame, capacity: int, config: EvolutionConfig, epoch: int
) -> DataFrame:
    """Run one epoch on every island. Seeds are fixed per island, so retries are deterministic."""
    schema = batches.parse_arrow_schema(_ISLAND_SCHEMA)

    def evolve_partition(
        row_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in row_batches:
            for row in batch.to_struct_array():
                island_key = {name: row[name].as_py() for name in ("shard", "island")}
                lengths = row["lengths"].values.to_numpy()
                island = Island(
                    lengths, capacity, [config.seed, epoch, *island_key.values()]
                )
                initial_population = [
                    packing.values.to_numpy() for packing in row["population"]
                ]
                best = island.evolve(
                    initial_population, config.population, config.generations
                )
                population = [packing.astype(np.int32) for packing in best]
                state = {
                    "lengths": lengths,
                    "population": population,
                    "cost": island.cost(best[0]),
                }
                yield pa.RecordBatch.from_pylist([island_key | state], schema)

    return islands.mapInArrow(evolve_partition, _ISLAND_SCHEMA)


def _migrate_best_packings(islands: DataFrame, ring_size: int, tasks: int) -> DataFrame:
    """Copy each island's best packing into the population of the next island in the ring."""
    elites = islands.withColumns(
        {
            "island": (col("island") + 1) % ring_size,
            "population": F.slice("population", 1, 1),
        }
    )
    return (
        islands.unionByName(elites)
        .repartition(tasks, "shard", "island")
        .groupBy("shard", "island")
        .agg(
            first("lengths").alias("lengths"),
            sort_array(flatten(collect_list("population"))).alias("population"),
        )
    )


def _compute_placements(shards: DataFrame) -> DataFrame:
    """Compute the `sequence_id` and `offset` of each `row` from its shard's `packing`.

    A sequence's id is the id of its first row.
    """

    def assign_placements(
        row_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in row_batches:
            for shard in zip(*batch.columns):
                row_ids, lengths, packing = (
                    column.values.to_numpy() for column in shard
                )
                order = np.argsort(packing, kind="stable")
                offsets = batches.sizes_to_offsets(lengths[order])[:-1]
                first_idx = np.flatnonzero(batches.is_run_start(packing[order]))[
                    packing[order]
                ]
                columns = [
                    row_ids[order],
                    row_ids[order][first_idx],
                    offsets - offsets[first_idx],
                ]
                yield pa.record_batch(columns, ["row", "sequence_id", "offset"])

    packings = shards.select("rows", "lengths", "packing")
    return packings.mapInArrow(
        assign_placements, "row bigint, sequence_id bigint, offset bigint"
    )


def _plan_placements(
    items: DataFrame, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Bin-pack materialized `items` by `length`; return each `row`'s `sequence_id` and `offset`."""
    with temporary_stages(items.sparkSession) as stage_temp:
        numbered = number_rows(items, ["length", "tie", "row"], "number", stage_temp)
        shard_count = max(1, math.ceil(numbered.count() / config.shard_pieces))
        sorted_items = sort_array(
            collect_list(struct("number", "row", "length")), asc=False
        )
        shards = stage_temp(
            numbered.groupBy((col("number") % shard_count).alias("shard"))
            .agg(sorted_items.alias("items"))
            .selectExpr("shard", "items.row AS rows", "items.length AS lengths")
        )
        # Island rows are small but CPU-intensive, so data size must not drive the partition count.
        island_count = shard_count * config.islands
        cores = items.sparkSession.sparkContext.defaultParallelism
        tasks = max(min(island_count, cores), island_count // _ISLANDS_PER_TASK)
        islands = shards.select(
            "shard",
            explode(sequence(lit(0), lit(config.islands - 1))).alias("island"),
            "lengths",
            array().cast("array<array<int>>").alias("population"),
        ).repartition(tasks, "shard", "island")
        islands = stage_temp(_evolve_islands(islands, capacity, config, epoch=0))
        for epoch in range(1, config.epochs):
            migrated = _migrate_best_packings(islands, config.islands, tasks)
            islands = stage_temp(_evolve_islands(migrated, capacity, config, epoch))
        best_packing = min_by(col("population")[0], struct("cost", "island"))
        best_per_shard = islands.groupBy("shard").agg(best_packing.alias("packing"))
        return stage(_compute_placements(shards.join(best_per_shard, "shard")))


def pack_pieces(
    pieces: DataFrame,
    capacity: int = CAPACITY,
    config: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """Add `sequence_id` and `offset` to rows with a `length`; offsets are contiguous from 0.

    Every row is placed exactly once, and duplicates are placed separately. Within a shard the
    result never uses more sequences than best-fit decreasing. The job fails if a length is null or
    outside 1 to `capacity`. Ties in length are broken by a hash of the columns, and empty input
    gives empty output. Other columns pass through; existing `sequence_id` and `offset` columns are
    overwritten.
    """
    length = col("length")
    validated_length = when(length.between(1, capacity), length.cast("int")).otherwise(
        raise_error(lit(f"every length must be from 1 to {capacity}"))
    )
    hashable_cols = [
        name for name, dtype in pieces.dtypes if not re.search("map<|variant", dtype)
    ]
    with batches.slice_sized_batches(pieces.sparkSession):
        staged = stage(
            pieces.select(
                struct("*").alias("piece"),
                validated_length.alias("length"),
                xxhash64(*map(named, hashable_cols)).alias("tie"),
                monotonically_increasing_id().alias("row"),
            )
        )
    plan = _plan_placements(
        staged.filter(length < capacity).drop("piece"), capacity, config
    )
    passthrough_cols = [
        name for name in pieces.columns if name.lower() not in ("sequence_id", "offset")
    ]
    return staged.join(plan, "row", "left").select(
        *(col("piece")[name].alias(name) for name in passthrough_cols),
        coalesce("sequence_id", "row").alias("sequence_id"),
        coalesce("offset", lit(0)).alias("offset"),
    )


def build_packing_plan(
    documents: DataFrame, tokenizer_json: str, capacity: int = CAPACITY
) -> DataFrame:
    """Chunk and pack documents, replacing each piece's token ids with an `ids_crc32` checksum."""
    pieces = chunk_documents(documents, tokenizer_json, capacity)
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: concatenated `ids` and its pieces' `doc_ids` and `offsets`."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def build_training_sequences(
    documents: DataFrame, tokenizer_json: str, capacity: int = CAPACITY
) -> DataFrame:
    """Chunk, pack and assemble documents into training sequences; see `assemble_sequences`."""
    pieces = chunk_documents(documents, tokenizer_json, capacity)
    return assemble_sequences(pack_pieces(pieces, capacity))
