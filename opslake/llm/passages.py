"""Split texts into passages so that identical byte windows always share a grouping key.

A window's anchor is its minimizer: the short substring with the lowest hash, leftmost on ties. A
passage is a run of consecutive windows with the same anchor. Every window therefore belongs to
exactly one passage, and identical windows have the same anchor at the same offset, wherever they
occur.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from opslake.llm import batches

LOCATION_SCHEMA = pa.schema(
    {
        "owner": pa.binary(),
        "passage": pa.binary(),
        "key": pa.int64(),
        "size": pa.int32(),
        "lead": pa.int32(),
        "starts": pa.list_(pa.int32()),
        "copies": pa.int64(),
    }
)
# Hashing makes many passes over the data, so chunks are sized to fit in the CPU cache.
CHUNK_BYTES = 128 * 1024
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_POSITION_MASK = np.uint64(2**31 - 1)


class PassageSpans(NamedTuple):
    """Per-passage arrays: `text` index, `start` and `size` in it, anchor offset `lead`, `key`."""

    text: np.ndarray
    start: np.ndarray
    size: np.ndarray
    lead: np.ndarray
    key: np.ndarray


def _hash_substrings(data: np.ndarray, size: int) -> np.ndarray:
    """Hash every substring of `size` bytes. `size` must be a power of two."""
    hashes, covered = data.astype(np.uint64), 1
    while covered < size:
        doubled = hashes[:-covered] * np.uint64(pow(_HASH_MULTIPLIER, covered, 2**64))
        hashes = np.add(doubled, hashes[covered:], out=doubled)
        covered = covered * 2
    return hashes * np.uint64(_HASH_MULTIPLIER)


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


@dataclass(frozen=True)
class Windows:
    """Groups sliding windows of `length` bytes into keyed passages."""

    length: int

    def __post_init__(self) -> None:
        if self.length < 2:
            raise ValueError(
                f"a repeat must be at least 2 bytes long, not {self.length}"
            )

    @property
    def anchor_bytes(self) -> int:
        """Anchor length. Longer anchors reduce chance matches but increase passage overlap."""
        return 1 << max(self.length.bit_length() - 3, 0)

    @property
    def offsets(self) -> int:
        """Number of possible anchor offsets within a window."""
        return self.length - self.anchor_bytes + 1

    def by_anchor(self, data: np.ndarray, bounds: np.ndarray) -> PassageSpans:
        """Split texts into passages keyed by anchor hash. Long texts are processed in chunks."""

        def process_chunk(offset: int) -> PassageSpans:
            chunk = data[offset : offset + CHUNK_BYTES + self.length - 1]
            spans = self._in_stretch(chunk, np.clip(bounds - offset, 0, len(chunk)))
            return spans._replace(
                start=spans.start + np.maximum(offset - bounds[spans.text], 0)
            )

        chunk_spans = map(process_chunk, range(0, max(len(data), 1), CHUNK_BYTES))
        return PassageSpans(*map(np.concatenate, zip(*chunk_spans)))

    def _in_stretch(self, data: np.ndarray, bounds: np.ndarray) -> PassageSpans:
        hashes = _hash_substrings(data, self.anchor_bytes)
        sort_keys = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        minimizers = _sliding_minima(sort_keys, self.offsets)
        start_limits = np.maximum(bounds[1:] - self.length + 1, bounds[:-1])
        edges = np.union1d(
            np.flatnonzero(batches.is_run_start(minimizers)), [*bounds, *start_limits]
        )
        text_idx = np.searchsorted(bounds, edges[:-1], "right") - 1
        in_bounds = edges[:-1] < start_limits[text_idx]
        text_idx = text_idx[in_bounds]
        starts = edges[:-1][in_bounds]
        window_counts = np.diff(edges)[in_bounds]
        anchor_pos = (minimizers[starts] & _POSITION_MASK).astype(np.int64)
        sizes = window_counts + self.length - 1
        keys = hashes[anchor_pos].view(np.int64)
        return PassageSpans(
            text_idx, starts - bounds[text_idx], sizes, anchor_pos - starts, keys
        )

    def by_cell(
        self,
        data: np.ndarray,
        bounds: np.ndarray,
        anchor_offsets: np.ndarray,
        cell_size: int,
    ) -> PassageSpans:
        """Split passages wherever the anchor's window offset crosses a multiple of `cell_size`.

        Each piece is keyed by a hash of the substring common to all windows in its cell. For small
        cells, that substring covers nearly the whole window.
        """
        last_offsets = anchor_offsets - (np.diff(bounds) - self.length)
        piece_counts = anchor_offsets // cell_size - last_offsets // cell_size + 1
        text_idx = np.repeat(np.arange(len(anchor_offsets)), piece_counts)
        cell_min = (
            batches.concat_ranges(last_offsets // cell_size, piece_counts) * cell_size
        )
        cell_max = np.minimum(cell_min + cell_size, self.offsets) - 1
        anchor_pos = (bounds[:-1] + anchor_offsets)[text_idx]
        view = data.data
        key_ranges = np.column_stack(
            (anchor_pos - cell_min, anchor_pos - cell_max + self.length, cell_min)
        ).tolist()
        keys = [
            xxhash.xxh3_64_intdigest(view[start:stop], seed)
            for start, stop, seed in key_ranges
        ]
        first_offsets = np.minimum(cell_max, anchor_offsets[text_idx])
        sizes = (
            first_offsets - np.maximum(cell_min, last_offsets[text_idx]) + self.length
        )
        return PassageSpans(
            text_idx,
            anchor_offsets[text_idx] - first_offsets,
            sizes,
            first_offsets,
            np.array(keys, np.uint64).view(np.int64),
        )

    def places(self, texts: pa.RecordBatch, cell_size: int | None) -> pa.Table:
        """Return a `LOCATION_SCHEMA` row for each distinct passage of each text.

        `texts` must have `owner`, `bytes` and `copies` columns. If `cell_size` is set, the texts
        are themselves passages and must also have a `lead` column.
        """
        data, bounds = batches.flatten_bytes(texts["bytes"])
        if cell_size:
            spans = self.by_cell(data, bounds, texts["lead"].to_numpy(), cell_size)
        else:
            spans = self.by_anchor(data, bounds)
        starts = bounds[spans.text] + spans.start
        view = data.data
        byte_ranges = zip(starts.tolist(), (starts + spans.size).tolist())
        digests = [
            xxhash.xxh3_128_digest(view[start:stop]) for start, stop in byte_ranges
        ]
        grouped = (
            pa.table({**spans._asdict(), "passage": pa.array(digests, pa.binary())})
            .group_by(["text", "passage", "key", "size", "lead"], use_threads=False)
            .aggregate([("start", "list"), ("start", "count")])
        )
        text_idx = grouped["text"].to_numpy()
        copies = (
            grouped["start_count"].to_numpy() * texts["copies"].to_numpy()[text_idx]
        )
        passage_cols = grouped.select(
            ["passage", "key", "size", "lead", "start_list"]
        ).columns
        return pa.table(
            [texts["owner"].take(text_idx), *passage_cols, copies],
            LOCATION_SCHEMA.names,
        ).cast(LOCATION_SCHEMA)
