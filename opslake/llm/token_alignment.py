"""Align the tokens that two tokenizers, A and B, produce for the same texts.

A split point is a byte offset at which both tokenizers end a token. The tokens between adjacent
split points form a group, and the group's last A and B tokens, which end at the same offset, form a
link. Groups enable distillation between models with different vocabularies, and link counts show
which token ids correspond to each other.

Split points are found by divide and conquer, vectorized over all intervals at each recursion depth.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, octet_length, when

from opslake.functions import named
from opslake.llm import batches
from opslake.llm.token_bytes import load_encoder

ALIGNMENT_SCHEMA = (
    "struct<a_ids: array<int>, b_ids: array<int>, a_ends: array<int>, b_ends: array<int>, "
    "link_counts: array<bigint>, is_best: array<boolean>>"
)
_SLICE_BYTES = 512 * 1024


def _find_central_splits(
    a_offsets: np.ndarray, b_offsets: np.ndarray, start: np.ndarray, stop: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the A and B token indices of the most central split point in each interval.

    Each interval must span at least two A tokens. The A index is 0 if there is no split point.
    A's end offsets near the midpoint are binary-searched in B's, doubling the probes each round.
    """
    mid = (start + stop) // 2
    offset = a_offsets.take(mid - 1)
    b_split = np.searchsorted(b_offsets, offset) + 1
    is_shared = b_offsets.take(b_split - 1) == offset
    a_split = mid * is_shared
    pending = np.flatnonzero(~is_shared)
    num_probed = 1
    while len(pending := pending[stop[pending] - start[pending] > num_probed + 1]):
        steps = np.arange(num_probed, 2 * num_probed + 1)
        probes = mid[pending, None] + (steps + 1) // 2 * (steps % 2 * 2 - 1)
        probes = np.clip(probes, start[pending, None] + 1, stop[pending, None] - 1)
        b_indices = np.searchsorted(b_offsets, offset := a_offsets.take(probes - 1))
        is_shared = b_offsets.take(b_indices) == offset
        has_split = is_shared.any(axis=1)
        nearest = (has_split, is_shared.argmax(axis=1)[has_split])
        resolved = pending[has_split]
        a_split[resolved], b_split[resolved] = probes[nearest], b_indices[nearest] + 1
        pending = pending[~has_split]
        num_probed = 2 * num_probed + 1
    return a_split, b_split


def find_leaf_groups(
    a_offsets: np.ndarray, b_offsets: np.ndarray, intervals: np.ndarray
) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Split `intervals` into groups and return their A and B end indices, in no particular order.

    `a_offsets` and `b_offsets` are the byte offsets at which tokens end. The four rows of
    `intervals` are the start and exclusive stop token indices for A, followed by those for B.
    """
    a_start, a_stop, b_start, b_stop = intervals
    candidates = np.flatnonzero((a_stop - a_start > 1) & (b_stop - b_start > 1))
    a_split, b_split = _find_central_splits(
        a_offsets, b_offsets, a_start[candidates], a_stop[candidates]
    )
    matches = np.flatnonzero(a_split)
    if not len(matches):
        return [a_stop], [b_stop]
    parents = candidates[matches]
    children = intervals.take(np.repeat(parents, 2), axis=1)
    children[1, ::2] = children[0, 1::2] = a_split[matches]
    children[3, ::2] = children[2, 1::2] = b_split[matches]
    a_ends, b_ends = find_leaf_groups(a_offsets, b_offsets, children)
    return [np.delete(a_stop, parents), *a_ends], [np.delete(b_stop, parents), *b_ends]


@dataclass(frozen=True)
class _AlignedTokens:
    """One tokenizer's flattened token `ids`, with text offsets (`bounds`) and group `ends`."""

    ids: np.ndarray
    bounds: np.ndarray
    ends: np.ndarray


class _Aligner:
    def __init__(self, a_tokenizer: bytes, b_tokenizer: bytes):
        self._spellers = load_encoder(a_tokenizer), load_encoder(b_tokenizer)

    def align(self, texts: pa.Array) -> list[_AlignedTokens]:
        encoded = [encoder.encode(texts) for encoder in self._spellers]
        is_lossless = encoded[0][2] & encoded[1][2]
        ids = [
            token_ids[np.repeat(is_lossless, counts)]
            for token_ids, counts, _ in encoded
        ]
        a, b = text_offsets = [
            batches.sizes_to_offsets(counts * is_lossless) for _, counts, _ in encoded
        ]
        byte_offsets = [
            np.cumsum(encoder.sizes.take(token_ids))
            for encoder, token_ids in zip(self._spellers, ids)
        ]
        intervals = np.stack((a[:-1], a[1:], b[:-1], b[1:]))[:, a[:-1] < a[1:]]
        ends = [
            np.sort(np.concatenate(chunks))
            for chunks in find_leaf_groups(*byte_offsets, intervals)
        ]
        return list(map(_AlignedTokens, ids, text_offsets, ends))


def _pack_id_pairs(a_ids: np.ndarray, b_ids: np.ndarray) -> np.ndarray:
    return a_ids.astype(np.int64) << 32 | b_ids


def _build_links(a: _AlignedTokens, b: _AlignedTokens) -> pa.Array:
    return pa.array(_pack_id_pairs(a.ids.take(a.ends - 1), b.ids.take(b.ends - 1)))


def _prepend_space(text_col: str) -> Column:
    sanitized = batches.sanitize_text(named(text_col))
    return when(
        octet_length(named(text_col)) > 0, concat(lit(" "), sanitized)
    ).otherwise("")


def _flag_best_links(counts: pa.Table) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Return the packed id pairs, their counts, and whether each is the maximum for its B id."""
    a_ids, b_ids, links = (
        counts[name].to_numpy() for name in ("a_id", "b_id", "links")
    )
    max_links = np.zeros(b_ids.max(initial=0) + 1, np.int64)
    np.maximum.at(max_links, b_ids, links)
    return (
        pa.array(_pack_id_pairs(a_ids, b_ids)),
        pa.array(links),
        pa.array(links == max_links[b_ids]),
    )


class TokenizerPair:
    """Two tokenizers, each given as a byte-level `tokenizers` file or a SentencePiece model.

    Both encode the full text with a leading space and treat special tokens as plain text. A text
    produces no tokens if it is null or empty, or if either tokenizer fails to round-trip it
    exactly. Duplicate rows are counted each time they occur, and empty input produces empty output.
    """

    def __init__(self, spark: SparkSession, a_tokenizer: bytes, b_tokenizer: bytes):
        self._aligner: Callable[[], _Aligner] = batches.cache_per_worker(
            spark, _Aligner, a_tokenizer, b_tokenizer
        )

    def link_counts(self, documents: DataFrame, text_col: str = "text") -> DataFrame:
        """Count the `links` for each (`a_id`, `b_id`) pair across all documents."""
        get_aligner = self._aligner

        def count_links(
            text_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in text_batches:
                for chunk in batches.iter_slices(batch[0], _SLICE_BYTES):
                    counts = pc.value_counts(
                        _build_links(*get_aligner().align(batch[0][chunk]))
                    )
                    yield pa.record_batch(counts.flatten(), ["pair", "links"])

        partial_counts = documents.select(_prepend_space(text_col)).mapInArrow(
            count_links, "pair bigint, links bigint"
        )
        totals = partial_counts.groupBy("pair").agg(F.sum("links").alias("links"))
        return totals.selectExpr(
            "int(shiftright(pair, 32)) AS a_id",
            "int(pair & 4294967295) AS b_id",
            "links",
        )

    def with_alignment(
        self, documents: DataFrame, link_counts: DataFrame, text_col: str = "text"
    ) -> DataFrame:
        """Add or replace the `alignment` column without a shuffle, preserving all other columns.

        The struct holds `a_ids` and `b_ids`, plus these values per group: `a_ends` and `b_ends`,
        its exclusive end token indices; `link_counts`, the count of its link's id pair, or 0 if
        unseen; and `is_best`, whether that count is the maximum for its B id, including ties.

        The counts are broadcast. One token of a link is always a suffix of the other, so the number
        of pairs is roughly bounded by the bytes in both vocabularies, regardless of corpus size.
        """
        get_aligner = self._aligner
        get_link_stats = batches.cache_per_worker(
            documents.sparkSession, _flag_best_links, link_counts.toArrow()
        )

        def align(texts: pa.Array) -> pa.Array:
            a, b = sides = get_aligner().align(texts)
            pairs, counts, is_best = get_link_stats()
            pair_indices = pc.index_in(_build_links(a, b), pairs)
            group_offsets = np.searchsorted(a.ends, a.bounds, "right")
            text_starts = [
                np.repeat(side.bounds[:-1], np.diff(group_offsets)) for side in sides
            ]
            group_fields = {
                "a_ends": (a.ends - text_starts[0]).astype(np.int32),
                "b_ends": (b.ends - text_starts[1]).astype(np.int32),
                "link_counts": counts.take(pair_indices).fill_null(0),
                "is_best": is_best.take(pair_indices).fill_null(False),
            }
            arrays = [batches.to_list_array(side.ids, side.bounds) for side in sides]
            arrays += [
                batches.to_list_array(values, group_offsets)
                for values in group_fields.values()
            ]
            return pa.StructArray.from_arrays(arrays, ["a_ids", "b_ids", *group_fields])

        alignment = batches.sliced_udf(align, ALIGNMENT_SCHEMA, _SLICE_BYTES)(
            _prepend_space(text_col)
        )
        return documents.withColumn("alignment", alignment)
