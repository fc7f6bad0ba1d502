"""Sum sparse vectors by group, like `Summarizer.sum`, but without converting them to dense.

A vector is stored as one row per `block` of `BLOCK_SIZE` dimensions, with the ascending `indices`
in that block and their integer `counts`. Row and task sizes therefore do not grow with the length
of the vectors.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from opslake.llm import batches

BLOCK_SIZE = 1 << 15
VECTOR_SCHEMA = "source string, block bigint, indices array<int>, counts array<bigint>"
_COLUMNS = ["source", "block", "indices", "counts"]
_SLICE_ENTRIES = 512 * 1024


def _sum_vectors(vectors: pa.RecordBatch) -> pa.RecordBatch:
    """Sum into one row per source and block, in order. Out-of-range indices move to later blocks."""
    sources = vectors["source"].dictionary_encode()
    blocks = np.int64(vectors["block"].to_numpy())
    indices = vectors["indices"].flatten().to_numpy()
    blocks_per_source = blocks.max() + indices.max(initial=0) // BLOCK_SIZE + 1
    block_starts = (
        sources.indices.to_numpy() * blocks_per_source + blocks
    ) * BLOCK_SIZE
    flat_indices = np.repeat(block_starts, vectors["indices"].value_lengths()) + indices
    order = np.argsort(flat_indices)
    run_starts = np.flatnonzero(
        batches.is_run_start(flat_indices := flat_indices.take(order))
    )
    counts = np.add.reduceat(
        vectors["counts"].flatten().to_numpy().take(order), run_starts
    )
    row_ids, local_indices = np.divmod(flat_indices.take(run_starts), BLOCK_SIZE)
    offsets = np.append(np.flatnonzero(batches.is_run_start(row_ids)), len(row_ids))
    source_ids, block_ids = np.divmod(row_ids[offsets[:-1]], blocks_per_source)
    list_arrays = [
        batches.to_list_array(values, offsets)
        for values in (np.int32(local_indices), np.int64(counts))
    ]
    return pa.record_batch(
        [sources.dictionary.take(source_ids), block_ids, *list_arrays], _COLUMNS
    )


def _slice_batches(
    record_batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in record_batches:
        yield from (
            batch[row_slice]
            for row_slice in batches.iter_slices(batch["indices"], _SLICE_ENTRIES)
        )


def compute_partial_sums(vectors: DataFrame) -> DataFrame:
    """Sum `VECTOR_SCHEMA` rows per batch slice, without a shuffle, and split them into blocks."""
    return vectors.select(_COLUMNS).mapInArrow(
        lambda record_batches: map(_sum_vectors, _slice_batches(record_batches)),
        VECTOR_SCHEMA,
    )


def merge_partial_sums(partial_sums_df: DataFrame) -> DataFrame:
    """Merge partial sums, already split into blocks, into one row per `source` and `block`."""

    def sum_sorted_batches(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in _slice_batches(record_batches):
            sums = _sum_vectors(pa.concat_batches([*pending, batch]))
            yield sums[:-1]
            pending = [sums[-1:].cast(batch.schema)]
        yield from map(_sum_vectors, pending)

    partitioned_df = partial_sums_df.select(_COLUMNS).repartition("source", "block")
    return partitioned_df.sortWithinPartitions("source", "block").mapInArrow(
        sum_sorted_batches, VECTOR_SCHEMA
    )
