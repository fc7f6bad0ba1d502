"""Remove every long byte substring that occurs more than once in a corpus.

The suffixes of a whole corpus do not fit on one machine, so it is partitioned into `passages` such
that identical windows share a key. A key that occurs once cannot be part of a repeat, so the bytes
of most passages are never shuffled. The remaining passages are deduplicated, keeping an occurrence
count, and grouped into small collections. Sorting each collection's suffixes (see
`collection_bwt`) then identifies the repeated windows.

A skewed key with too many passages, such as that of a common line, is split recursively on longer
substrings of their windows until the skew is resolved. No passages are dropped in the process.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    get,
    inline,
    isnull,
    lit,
    lpad,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema

from opslake.functions import let, named
from opslake.llm import batches
from opslake.llm.collection_bwt import StringCollection, Rows
from opslake.llm.passages import LOCATION_SCHEMA, CHUNK_BYTES, Windows
from opslake.operators.joins import skew_join
from opslake.sources import files
from opslake.sources.workspace import scratch_space, shared_folder, stage

REPEAT_BYTES = 400
SYMBOL_BYTES = 8
PASSAGES_PER_KEY = 1024
_CELLS_PER_SPLIT = 8
_TEXT_COLUMNS = ("owner", "bytes", "copies")


def _align_passages(
    passages: pa.RecordBatch, width: int
) -> tuple[StringCollection, np.ndarray, np.ndarray]:
    """Pad passages to align anchors on symbol boundaries, so identical windows are encoded alike.

    Returns the collection and, for each position in its text, the passage index and the byte offset
    within that passage.
    """
    data, bounds = batches.flatten_bytes(passages["bytes"])
    sizes = np.diff(bounds)
    left_pad = -passages["lead"].to_numpy() % width
    right_pad = -(left_pad + sizes) % width
    run_lengths = np.column_stack((left_pad, sizes, right_pad)).ravel()
    is_data = np.repeat(np.tile([False, True, False], len(sizes)), run_lengths)
    padded = np.zeros(len(is_data), np.uint8)
    padded[is_data] = data
    symbol_counts = (left_pad + sizes + right_pad) // width
    collection = StringCollection(
        padded.view(f">u{width}"), batches.sizes_to_offsets(symbol_counts), width
    )
    passage_idx = np.repeat(np.arange(len(sizes)), symbol_counts + 1)
    offsets = (
        batches.concat_ranges(np.zeros_like(symbol_counts), symbol_counts + 1) * width
        - left_pad[passage_idx]
    )
    return collection, passage_idx, offsets


@dataclass(frozen=True)
class _PassageSorter:
    """Finds repeats in one task's passages by suffix sorting, spilling to `folder`."""

    windows: Windows
    folder: str

    def repeated_windows(self, passages: pa.RecordBatch) -> np.ndarray:
        """Return a mask over the passage bytes that marks the start of each repeated window.

        A window that starts mid-symbol consists of that symbol's trailing bytes, stored in the
        Burrows-Wheeler transform, followed by a prefix of a sorted suffix.
        """
        length = self.windows.length
        width = min(SYMBOL_BYTES, self.windows.anchor_bytes)
        collection, passage_idx, offsets = _align_passages(passages, width)
        bounds = batches.flatten_bytes(passages["bytes"])[1]
        overrun = offsets - (np.diff(bounds) - length)[passage_idx]
        rows = Rows.joined(collection.transform(self.folder))
        rows = rows.only(
            np.flatnonzero(((offsets >= 0) & (overrun < width))[rows.suffix])
        )
        passage_idx = passage_idx[rows.suffix]
        offsets = offsets[rows.suffix]
        overrun = overrun[rows.suffix]
        copies = passages["copies"].to_numpy()[passage_idx]
        prev_symbols = collection.alphabet[rows.symbol]
        is_repeated = np.zeros(bounds[-1], bool)
        positions = bounds[passage_idx] + offsets
        for shift in range(width):
            valid_idx = np.flatnonzero((offsets >= shift) & (overrun <= shift))
            block_ids = np.cumsum(rows.lcp < length - shift)[valid_idx]
            prefixes = prev_symbols[valid_idx] & np.uint64(256**shift - 1)
            order = np.lexsort((prefixes, block_ids))
            window_ids = np.cumsum(batches.is_run_start(block_ids, prefixes[order]))
            valid_idx = valid_idx[order]
            is_repeated[positions[valid_idx] - shift] = (
                np.bincount(window_ids, copies[valid_idx])[window_ids] > 1
            )
        return is_repeated

    def spans_in(self, passages: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        bounds = batches.flatten_bytes(passages["bytes"])[1]
        edges = np.flatnonzero(np.diff(self.repeated_windows(passages), prepend=False))
        passage_idx = np.searchsorted(bounds, edges[::2], "right") - 1
        run_starts, run_stops = (edges.reshape(-1, 2).T - bounds[passage_idx]).astype(
            np.int32
        )
        spans = {"start": run_starts, "stop": run_stops + (self.windows.length - 1)}
        yield pa.record_batch(
            {"passage": passages["passage"].take(passage_idx), **spans}
        )


@dataclass(frozen=True)
class _RepeatFinder:
    sorter: _PassageSorter
    passages_per_key: int

    def _shared_places(self, texts: DataFrame, cell_size: int | None) -> DataFrame:
        windows = self.sorter.windows

        def locate_passages(
            text_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in text_batches:
                slices = batches.iter_slices(batch["bytes"], CHUNK_BYTES)
                table = pa.concat_tables(
                    windows.places(batch[row_slice], cell_size) for row_slice in slices
                )
                yield from table.combine_chunks().to_batches()

        locations = stage(
            texts.mapInArrow(locate_passages, from_arrow_schema(LOCATION_SCHEMA))
        )
        key_counts = locations.groupBy("key").agg(F.sum("copies").alias("copies"))
        return stage(
            skew_join(locations, key_counts.where(col("copies") > 1), ["key"], "semi")
        )

    def spans(self, texts: DataFrame, cell_size: int | None = None) -> DataFrame:
        """Return the `owner`, `start` and `stop` of each run of repeated windows in a passage."""
        locations = self._shared_places(texts, cell_size)
        passages = stage(_extract_distinct_passages(texts, locations))
        next_cell_size = -(
            -(cell_size or self.sorter.windows.offsets) // _CELLS_PER_SPLIT
        )
        passage_counts = passages.groupBy("key").count()
        skewed_keys = stage(
            passage_counts.where(col("count") > self.passages_per_key).select("key")
        )
        # At a cell size of 1 each key identifies a single window, so it cannot be split further.
        should_split = cell_size != 1 and not skewed_keys.isEmpty()
        unskewed_passages = (
            skew_join(passages, skewed_keys, ["key"], "anti")
            if should_split
            else passages
        )
        repeats = batches.map_groups(
            unskewed_passages,
            ["key"],
            [],
            self.sorter.spans_in,
            "passage binary, start int, stop int",
        )
        if should_split:
            skewed_passages = skew_join(passages, skewed_keys, ["key"], "semi")
            repeats = repeats.union(
                self.spans(
                    skewed_passages.withColumnRenamed("passage", "owner"),
                    next_cell_size,
                )
            )
        occurrences = skew_join(locations, stage(repeats), ["passage"]).withColumn(
            "at", explode("starts")
        )
        return occurrences.selectExpr(
            "owner", "at + start AS start", "at + stop AS stop"
        )


def _extract_distinct_passages(texts: DataFrame, locations: DataFrame) -> DataFrame:
    """Return each distinct passage with its total `copies` and its `bytes` from one source text."""
    source = F.min(struct("owner", col("starts")[0].alias("start"))).alias("source")
    passage_cols = ("passage", "key", "size", "lead")
    distinct_passages = locations.groupBy(*passage_cols).agg(
        F.sum("copies").alias("copies"), source
    )
    passage_list = collect_list(struct(*passage_cols, "copies", "source.start")).alias(
        "wanted"
    )
    passages_by_owner = stage(
        distinct_passages.groupBy("source.owner").agg(passage_list)
    )
    return (
        skew_join(texts.select("owner", "bytes"), passages_by_owner, ["owner"])
        .select("bytes", inline("wanted"))
        .selectExpr(
            "passage",
            "key",
            "lead",
            "copies",
            "substr(bytes, start + 1, size) AS bytes",
        )
        .dropDuplicates(["passage"])
    )


def _hash_document(identity: Sequence[str], text: str) -> Column:
    """Return a 128-bit hash of a row's identity columns and text."""
    values = [*map(named, identity), coalesce(named(text), lit(""))]
    halves = (F.hex(xxhash64(lit(seed), *values)) for seed in (1, 2))
    return unhex(concat(*(lpad(half, 16, "0") for half in halves)))


def _merge_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping spans. Spans must be sorted, and none may contain another."""
    first_spans = F.filter(
        spans, lambda span, i: (i == 0) | (span.start > get(spans, i - 1).stop)
    )
    last_spans = F.filter(
        spans, lambda span, i: coalesce(span.stop < get(spans, i + 1).start, lit(True))
    )
    return zip_with(
        first_spans,
        last_spans,
        lambda first, last: struct(first.start.alias("start"), last.stop.alias("stop")),
    )


def _remove_spans(content: Column, spans: Column) -> Column:
    starts = array_prepend(spans.stop, 0)
    stops = array_append(spans.start, F.length(content))
    gaps = zip_with(
        starts, stops, lambda start, stop: content.substr(start + 1, stop - start)
    )
    return array_join(gaps.cast("array<string>"), "").cast("binary")


def remove_repeats(
    documents: DataFrame,
    length: int = REPEAT_BYTES,
    text: str = "text",
    identity: Sequence[str] = ("doc_id",),
    passages_per_key: int = PASSAGES_PER_KEY,
) -> DataFrame:
    """Add `removed` (`start` and `stop` of each repeated span) and `kept` (the remaining bytes).

    A UTF-8 byte is removed if it is part of a `length`-byte substring that also occurs at another
    position, in the same text or a different one. All occurrences are removed, so no tie-breaking
    is needed. `kept` is binary because a span may start or end mid-character. Null texts are
    treated as empty, and texts shorter than `length` are unchanged. Duplicate rows count as repeats
    of each other, and each gets its own output row. Empty input gives empty output. Other columns
    pass through; existing `removed` and `kept` columns are overwritten.

    `identity` is only used to distribute duplicate texts across tasks, and may be null or
    non-unique. `documents` is scanned three times, so pass a materialized DataFrame. Texts and
    passages with the same 128-bit digest are assumed to be identical.
    """
    spark = documents.sparkSession
    windows = Windows(length)
    texts = documents.select(
        struct("*").alias("row"), _hash_document(identity, text).alias("owner")
    )
    content = coalesce(col("row")[text], lit("")).cast("binary")
    spill_dir = files.OwnedFolder(spark, shared_folder(spark), "suffixes")
    finder = _RepeatFinder(
        _PassageSorter(windows, files.qualify_path(spark, spill_dir.path)),
        passages_per_key,
    )
    try:
        with scratch_space(spark) as persist_result:
            spans = finder.spans(
                texts.select("owner", content, lit(1)).toDF(*_TEXT_COLUMNS)
            )
            sorted_spans = sort_array(collect_list(struct("start", "stop")))
            removed_spans = persist_result(
                spans.groupBy("owner").agg(
                    let(sorted_spans, _merge_spans).alias("removed")
                )
            )
    finally:
        spill_dir.remove()
    spans = coalesce("removed", array())
    remaining_bytes = when(isnull("removed"), content).otherwise(
        _remove_spans(content, spans)
    )
    result = col("row").withField("removed", spans).withField("kept", remaining_bytes)
    return (
        skew_join(texts, removed_spans, ["owner"], "left")
        .select(result.alias("row"))
        .select("row.*")
    )
