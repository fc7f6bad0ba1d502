"""Build the Burrows-Wheeler transform (BWT) and LCP array of a string collection, column by column.

Each iteration extends every string's suffix one symbol to the left and inserts the new suffix. The
last-to-first (LF) mapping gives its position, and range minimum queries give its longest common
prefix (LCP) with each neighbour, so suffixes are never compared directly. Rows are stored in
external files: each iteration sequentially reads one and writes the next. See Cox, Garofalo, Rosone
and Sciortino, "Lightweight LCP construction for very large collections of strings", 2016.

A symbol is a word of one to eight bytes, but LCP values are measured in bytes. Every iteration
scans all rows, so eight-byte words need 1/64 of the work of single-byte words.
"""

from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

from opslake.llm import task_files

END = 0
BLOCK_ROWS = 128 * 1024


class Rows(NamedTuple):
    """Sorted suffixes: preceding symbol, LCP with the previous row in bytes, and start offset."""

    symbol: np.ndarray
    lcp: np.ndarray
    suffix: np.ndarray

    @classmethod
    def joined(cls, blocks: Iterable["Rows"]) -> "Rows":
        """Concatenate consecutive blocks."""
        return cls(*map(np.concatenate, zip(*blocks)))

    def only(self, indices: np.ndarray) -> "Rows":
        """Select rows by ascending `indices` and recompute the LCP values between them."""
        range_starts = np.concatenate(([0], indices[:-1] + 1))
        lcp = np.minimum.reduceat(self.lcp[: indices[-1] + 1], range_starts)
        return Rows(self.symbol.take(indices), lcp, self.suffix.take(indices))


class _Insertions(NamedTuple):
    rows: Rows
    places: np.ndarray
    lcp_below: np.ndarray


def _range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return the minimum of each non-empty range from two covering 2^k windows (sparse table)."""
    levels = np.frexp(stops - starts)[1] - 1
    minima = np.empty(len(starts), values.dtype)
    for level in range(levels.max(initial=-1) + 1):
        length = 1 << level
        queries = np.flatnonzero(levels == level)
        minima[queries] = np.minimum(
            values[starts[queries]], values[stops[queries] - length]
        )
        values = np.minimum(values[:-length], values[length:])
    return minima


def _write_through_blocks(
    blocks: Iterator[Rows], filesystem: FileSystem, path: str, max_rows: int
) -> Iterator[Rows]:
    """Write each block to a file in batches of at most `max_rows` rows, then yield it unchanged."""
    schema = pa.record_batch((first_block := next(blocks))._asdict()).schema
    with (
        task_files.open_for_overwrite(filesystem, path) as file,
        pa.ipc.new_stream(file, schema) as writer,
    ):
        for block in chain([first_block], blocks):
            num_chunks = -(-len(block.lcp) // max_rows)
            for chunk in zip(*(np.array_split(column, num_chunks) for column in block)):
                writer.write_batch(pa.record_batch(list(chunk), schema))
            yield block


def _read_blocks(filesystem: FileSystem, path: str) -> Iterator[Rows]:
    with filesystem.open_input_stream(path) as file:
        for batch in pa.ipc.open_stream(file):
            yield Rows(*(column.to_numpy() for column in batch.columns))


def _merged(
    blocks: Iterable[Rows], num_old_rows: int, insertions: _Insertions
) -> Iterator[Rows]:
    """Insert each new row into its successor's block, since it changes the successor's LCP."""
    old_rows_before = insertions.places - np.arange(len(insertions.places))
    start = 0
    for block in blocks:
        stop = start + len(block.lcp)
        first, last = np.searchsorted(
            old_rows_before, (start, stop + (stop == num_old_rows))
        )
        positions = insertions.places[first:last] - (start + first)
        # A trailing padding row absorbs the LCP update when the last suffix has no successor.
        is_old = np.ones(len(block.lcp) + len(positions) + 1, bool)
        is_old[positions] = is_old[-1] = False
        merged = Rows(*(np.empty(len(is_old), column.dtype) for column in block))
        for column, old_values, new_values in zip(merged, block, insertions.rows):
            column[is_old], column[positions] = old_values, new_values[first:last]
        merged.lcp[positions + 1] = insertions.lcp_below[first:last]
        yield Rows(*(column[:-1] for column in merged))
        start = stop


class StringCollection:
    """Concatenated strings of `width`-byte big-endian words, delimited by `offsets`.

    `text` holds the symbols, with `END` terminating each string. `alphabet` maps symbols to words.
    """

    def __init__(self, words: np.ndarray, offsets: np.ndarray, width: int):
        unique_words, ranks = np.unique(words.astype(np.uint64), return_inverse=True)
        self.width = width
        self.alphabet = np.insert(unique_words, END, 0)
        self.text = np.insert(ranks.astype(np.int32) + 1, offsets[1:], END)
        self._ends = np.flatnonzero(self.text == END).astype(np.int32)
        self._lengths = np.diff(offsets)
        self._to_end = np.repeat(self._ends, self._lengths + 1) - np.arange(
            len(self.text)
        )

    def transform(
        self, scratch_dir: str, block_rows: int = BLOCK_ROWS
    ) -> Iterator[Rows]:
        """Yield all sorted suffixes in blocks, breaking ties by input string order."""
        filesystem, scratch_dir = task_files.resolve_filesystem(scratch_dir)
        lcp = np.zeros(
            len(self._ends), np.min_scalar_type(self._lengths.max() * self.width)
        )
        blocks = iter([Rows(self.text[self._ends - 1], lcp, self._ends)])
        counts = np.zeros(len(self.alphabet), np.int32)
        counts[END] = len(self._ends)
        with (
            task_files.draft_file(filesystem, scratch_dir) as even_path,
            task_files.draft_file(filesystem, scratch_dir) as odd_path,
        ):
            for depth in range(self._lengths.max()):
                path, num_old_rows = odd_path if depth % 2 else even_path, counts.sum()
                candidate_rows = self._related(
                    _write_through_blocks(blocks, filesystem, path, block_rows), depth
                )
                insertions = self._extend(candidate_rows, depth, counts)
                blocks = _merged(
                    _read_blocks(filesystem, path), num_old_rows, insertions
                )
            yield from blocks

    def _related(self, blocks: Iterable[Rows], depth: int) -> Rows:
        """Select rows whose symbol occurs in the next column, plus the last row of each block."""
        in_column = np.zeros(len(self.alphabet), bool)
        in_column[self.text[self._ends[self._lengths > depth] - depth - 1]] = True

        def filter_block(block: Rows) -> Rows:
            is_selected = in_column.take(block.symbol)
            is_selected[-1] = True
            return block.only(np.flatnonzero(is_selected))

        return Rows.joined(map(filter_block, blocks))

    def _extend(
        self, candidate_rows: Rows, depth: int, counts: np.ndarray
    ) -> _Insertions:
        """Extend suffixes of length `depth` one symbol left and update first-symbol `counts`."""
        sorted_keys = np.sort(
            candidate_rows.symbol.astype(np.int64) << 32
            | np.arange(len(candidate_rows.symbol))
        )
        symbols = sorted_keys >> 32
        order = sorted_keys & 0xFFFFFFFF
        suffixes = candidate_rows.suffix.take(order)
        active_indices = np.flatnonzero(
            (self._to_end.take(suffixes) == depth) & (symbols != END)
        )
        first_symbols = symbols[active_indices]
        new_suffixes = suffixes[active_indices] - 1
        run_starts = np.searchsorted(symbols, first_symbols)
        counts[first_symbols] = (
            np.searchsorted(symbols, first_symbols, "right") - run_starts
        )
        segment_ends = np.cumsum(counts, dtype=np.int32)
        positions = (
            segment_ends[first_symbols - 1] + active_indices - run_starts
        ).astype(np.int32)

        def compute_neighbour_lcp(direction: int) -> np.ndarray:
            neighbour_symbols = np.searchsorted(
                segment_ends, positions + direction, "right"
            ) % len(counts)
            lcp = self._common_bytes(first_symbols, neighbour_symbols)
            matches = np.flatnonzero(neighbour_symbols == first_symbols)
            pair_starts = active_indices[matches] + min(direction, 0)
            lcp[matches] += _range_minima(
                candidate_rows.lcp, order[pair_starts] + 1, order[pair_starts + 1] + 1
            )
            return lcp

        new_rows = Rows(
            self.text[new_suffixes - 1], compute_neighbour_lcp(-1), new_suffixes
        )
        return _Insertions(new_rows, positions, compute_neighbour_lcp(1))

    def _common_bytes(
        self, symbols: np.ndarray, other_symbols: np.ndarray
    ) -> np.ndarray:
        powers = np.array([256**exponent for exponent in range(self.width)], np.uint64)
        trailing_bytes = np.searchsorted(
            powers, self.alphabet[symbols] ^ self.alphabet[other_symbols], "right"
        )
        return np.where(other_symbols == END, 0, self.width - trailing_bytes)
