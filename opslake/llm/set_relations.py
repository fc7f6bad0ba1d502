"""Index-level and answer-level skipping, applied within each task of the Jaccard join.

Both follow Wang et al., "Leveraging Set Relations in Exact Set Similarity Join", 2017.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa

from opslake.llm import batches

_STEP = 1 << 20


def probe_posting_lists(
    list_ids: np.ndarray, sizes: np.ndarray, positions: np.ndarray, percent: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield candidate pairs of entries in the same posting list that can still meet the threshold.

    Each entry records a set's size and the zero-based position of the list's shingle in that set.
    Entries must be sorted by list, size and position, so each list splits into blocks by set size.
    The size filter skips whole blocks of sets that are too small. The scan of a block stops at the
    first position with too few shingles remaining, since later entries have even fewer.
    """
    is_block_start = batches.is_run_start(list_ids, sizes)
    block_ids = np.cumsum(is_block_start) - 1
    block_starts = np.flatnonzero(is_block_start)
    block_keys = list_ids[is_block_start] << 32 | sizes[is_block_start]
    entry_keys = block_ids << 32 | positions
    first_blocks = np.searchsorted(
        block_keys, list_ids << 32 | -(-percent * sizes // 100)
    )
    block_counts = block_ids - first_blocks + 1
    for span in batches.spans(block_counts, _STEP):
        probes = np.repeat(np.arange(span.start, span.stop), block_counts[span])
        blocks = batches.concat_ranges(first_blocks[span], block_counts[span])
        starts = block_starts[blocks]
        min_overlap = -(-percent * (sizes[probes] + sizes[starts]) // (100 + percent))
        ends = np.searchsorted(
            entry_keys, (blocks << 32) + sizes[starts] - min_overlap, side="right"
        )
        can_match = sizes[probes] - positions[probes] >= min_overlap
        pair_counts = np.maximum(np.minimum(ends, probes) - starts, 0) * can_match
        for chunk in batches.spans(pair_counts, _STEP):
            yield np.repeat(probes[chunk], pair_counts[chunk]), batches.concat_ranges(
                starts[chunk], pair_counts[chunk]
            )


@dataclass(frozen=True)
class Family:
    """A group of sets, delta-encoded against one member (the pivot).

    `shingles` is the sorted union of the sets, and `in_pivot` flags those in the pivot. Member
    `delta_members[k]` differs from the pivot at `shingles[delta_places[k]]`. `sizes` includes
    shingles omitted because they occur in no other set. `copies` is the document count of each set.
    """

    ids: np.ndarray
    sizes: np.ndarray
    copies: np.ndarray
    shingles: np.ndarray
    in_pivot: np.ndarray
    delta_members: np.ndarray
    delta_places: np.ndarray

    SCHEMA = (
        "struct<ids: array<bigint>, sizes: array<bigint>, copies: array<bigint>, "
        "shingles: array<bigint>, in_pivot: array<tinyint>, "
        "delta_members: array<int>, delta_places: array<int>>"
    )

    @classmethod
    def of(
        cls,
        ids: np.ndarray,
        sizes: np.ndarray,
        copies: np.ndarray,
        sets: Sequence[np.ndarray],
    ) -> "Family":
        """Build a family whose pivot is the member with the fewest differences from the others."""
        shingles, indices, counts = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        members = np.split(indices, np.cumsum([len(member) for member in sets])[:-1])
        pivot = max(members, key=lambda member: (2 * counts[member] - len(sets)).sum())
        deltas = [np.setxor1d(member, pivot, assume_unique=True) for member in members]
        delta_members = np.repeat(
            np.arange(len(sets)), [len(delta) for delta in deltas]
        )
        in_pivot = np.bincount(pivot, minlength=len(shingles)).astype(np.int8)
        delta_arrays = delta_members.astype(np.int32), np.concatenate(deltas).astype(
            np.int32
        )
        return cls(ids, sizes, copies, shingles, in_pivot, *delta_arrays)

    @classmethod
    def read(cls, record: Mapping[str, pa.ListScalar]) -> "Family":
        """Deserialize a family from an Arrow struct matching `SCHEMA`."""
        return cls(*(record[field.name].values.to_numpy() for field in fields(cls)))

    @property
    def _signs(self) -> np.ndarray:
        """The sign of each delta: 1 if it adds a shingle to the pivot, -1 if it removes one."""
        return 1 - 2 * self.in_pivot[self.delta_places]

    def gains(self, indices: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Return each member's overlap with the flagged shingles at `indices`, less the pivot's."""
        weights = np.bincount(indices, mask, len(self.shingles))
        return np.bincount(
            self.delta_members, self._signs * weights[self.delta_places], len(self.ids)
        )

    def differs_at(self, indices: np.ndarray) -> np.ndarray:
        """Return whether any member differs from the pivot at each shingle index."""
        return np.bincount(self.delta_places, minlength=len(self.shingles))[indices] > 0

    def delta_matrix(self, indices: np.ndarray) -> np.ndarray:
        """Return the delta signs at the sorted `indices`, with one row per member."""
        columns = np.searchsorted(indices, self.delta_places)
        is_selected = indices.take(columns, mode="clip") == self.delta_places
        matrix = np.zeros((len(self.ids), len(indices)), np.float32)
        matrix[self.delta_members[is_selected], columns[is_selected]] = self._signs[
            is_selected
        ]
        return matrix


def compute_intersection_sizes(left: Family, right: Family) -> np.ndarray:
    """Return exact intersection sizes, with `left` members as rows and `right` members as columns.

    Only the two pivots are intersected. All other sizes are derived from that result using the
    members' deltas, so their cost is independent of how much the sets overlap.
    """
    _, left_idx, right_idx = np.intersect1d(
        left.shingles, right.shingles, assume_unique=True, return_indices=True
    )
    left_pivot = left.in_pivot[left_idx]
    right_pivot = right.in_pivot[right_idx]
    pivot_overlaps = np.count_nonzero(left_pivot & right_pivot) + right.gains(
        right_idx, left_pivot
    )
    overlaps = pivot_overlaps + left.gains(left_idx, right_pivot)[:, None].astype(float)
    # Add the cross term for shingles where both members differ from their pivots.
    shared_deltas = np.flatnonzero(
        left.differs_at(left_idx) & right.differs_at(right_idx)
    )
    chunk_size = max(1, _STEP // max(overlaps.shape))
    for start in range(0, len(shared_deltas), chunk_size):
        chunk = shared_deltas[start : start + chunk_size]
        overlaps += (
            left.delta_matrix(left_idx[chunk]) @ right.delta_matrix(right_idx[chunk]).T
        )
    return overlaps.astype(np.int64)


def summarize_links(left: Family, right: Family, percent: int) -> np.ndarray:
    """Return (set id, component label, linked document count) for each set that has a link.

    The label is the smallest id reachable through the links between the two families, so the rows
    preserve the connected components without listing every edge.
    """
    overlaps = compute_intersection_sizes(left, right)
    adjacency = (100 + percent) * overlaps >= percent * (
        left.sizes[:, None] + right.sizes
    )
    sentinel = np.iinfo(np.int64).max
    left_labels, right_labels = left.ids, right.ids
    while True:
        right_labels = np.minimum(
            right_labels,
            np.where(adjacency, left_labels[:, None], sentinel).min(axis=0),
        )
        new_labels = np.minimum(
            left_labels, np.where(adjacency, right_labels, sentinel).min(axis=1)
        )
        if np.array_equal(new_labels, left_labels):
            break
        left_labels = new_labels
    adjacency &= left.ids[:, None] != right.ids
    rows = np.column_stack((left.ids, left_labels, adjacency @ right.copies))
    if left.ids[0] != right.ids[0]:
        rows = np.vstack(
            (rows, np.column_stack((right.ids, right_labels, left.copies @ adjacency)))
        )
    return rows[rows[:, 2] > 0]
