"""Summary counts and a digest for auditing the alignments produced by `token_alignment`."""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from opslake.functions import ColumnOrName
from opslake.llm import batches

SUMMARY_SCHEMA = (
    "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, "
    "groups_sha256 string"
)


def _flatten_field(
    alignments: pa.StructArray, field: str
) -> tuple[np.ndarray, np.ndarray]:
    list_array = alignments.field(field)
    return list_array.flatten().to_numpy(False), batches.sizes_to_offsets(
        list_array.value_lengths().to_numpy()
    )


def format_groups(alignments: pa.StructArray) -> list[memoryview]:
    """Serialize each alignment as `a1,a2|b1;a3|b2,b3`, with decimal token ids."""
    sides = []
    for side in "ab":
        ids, offsets = _flatten_field(alignments, f"{side}_ids")
        ends, group_offsets = _flatten_field(alignments, f"{side}_ends")
        sides.append(
            (ids, offsets, ends + np.repeat(offsets[:-1], np.diff(group_offsets)))
        )
    (a_ids, a_offsets, a_ends), (b_ids, b_offsets, b_ends) = sides
    group_ends = a_ends + b_ends
    b_starts = group_ends - np.diff(b_ends, prepend=0)
    is_side_boundary = np.zeros(len(a_ids) + len(b_ids) + 1, bool)
    is_side_boundary[b_starts] = is_side_boundary[group_ends] = True
    is_b = np.logical_xor.accumulate(is_side_boundary[:-1])
    ids = np.empty(len(is_b), np.int32)
    ids[np.flatnonzero(~is_b)], ids[np.flatnonzero(is_b)] = a_ids, b_ids
    id_strings = pa.array(np.arange(ids.max(initial=0) + 1)).cast(pa.string())
    buffer, byte_offsets = batches.flatten_bytes(
        pc.binary_join_element_wise(id_strings, "", ",").take(ids)
    )
    buffer = buffer.copy()
    buffer[byte_offsets[b_starts] - 1], buffer[byte_offsets[group_ends] - 1] = b"|;"
    offsets = byte_offsets[a_offsets + b_offsets].tolist()
    return [buffer.data[start:stop][:-1] for start, stop in zip(offsets, offsets[1:])]


def _summarize_batches(alignment_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for alignments in alignment_batches:
        link_counts, group_offsets = _flatten_field(alignments, "link_counts")
        is_best, _ = _flatten_field(alignments, "is_best")
        serialized = format_groups(alignments)
        summary = {
            "n_a": alignments.field("a_ids").value_lengths().cast(pa.int64()),
            "n_b": alignments.field("b_ids").value_lengths().cast(pa.int64()),
            "n_groups": np.diff(group_offsets),
            "n_links": np.diff(group_offsets),
            "n_best": np.diff(batches.sizes_to_offsets(is_best)[group_offsets]),
            "count_sum": np.diff(batches.sizes_to_offsets(link_counts)[group_offsets]),
            "groups_sha256": [
                hashlib.sha256(text).hexdigest() if text else "" for text in serialized
            ],
        }
        yield pa.StructArray.from_arrays(list(summary.values()), list(summary))


def summarize_alignment(alignment: ColumnOrName) -> Column:
    """Summarize an alignment as `SUMMARY_SCHEMA`; zeros and an empty digest if it has no tokens.

    Tokens are never empty, so each group has one link. When applied directly to the output of
    `with_alignment`, this runs in the same Python worker, so the ids never pass through the JVM.
    """
    return arrow_udf(_summarize_batches, SUMMARY_SCHEMA)(alignment)
