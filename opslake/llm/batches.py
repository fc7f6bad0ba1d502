"""Run vectorized code over Arrow batches in slices of bounded size."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from opslake.functions import ColumnOrName

Built = TypeVar("Built")

SLICE_SIZE = 2 * 1024 * 1024
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# Spark closes a batch only after a row reaches the limit, so leave headroom in the slice for it.
_BATCH_BYTES = SLICE_SIZE * 7 // 8


@contextmanager
def slice_sized_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches to the slice size, unless the session already sets a limit.

    By default a batch can reach 64 MB, and each task holds three copies outside the JVM heap:
    the Arrow vectors, the serialized message, and the Python worker's copy. Rows are never split.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is not None:
        yield
        return
    spark.conf.set(BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.unset(BATCH_BYTES_CONFIG_KEY)


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Built], *args: Any
) -> Callable[[], Built]:
    """Broadcast plain, fixed-size `args` and return a getter that runs `factory` once per worker."""
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["arguments"])
        return cache["built"]

    return get_or_create


def parse_arrow_schema(ddl: str) -> pa.Schema:
    """Parse a DDL string (`name type, ...`) into an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def sanitize_text(text: ColumnOrName) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, as tasks expect."""
    return make_valid_utf8(coalesce(text, lit("")))


def spans(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totaling at most `max_size`; an oversized entry gets its own."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(ends):
        max_end = ends[start] - sizes[start] + max_size
        stop = max(start + 1, int(np.searchsorted(ends, max_end, side="right")))
        yield slice(start, stop)
        start = stop


def iter_slices(values: pa.Array, max_size: int = SLICE_SIZE) -> Iterator[slice]:
    """Yield slices of up to `max_size` string bytes or list elements, never splitting a value."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return spans(length_fn(values).fill_null(0).to_numpy() + 1, max_size)


def sliced_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, max_size: int = SLICE_SIZE
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies `func` to its input column one slice at a time."""

    def process_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for row_slice in iter_slices(values, max_size):
                yield func(values[row_slice])

    return arrow_udf(process_slices, return_type)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null strings and their offsets in that buffer."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, values.offset * 8
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of `flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments of these sizes, plus the final end offset."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `start ... start + size - 1`."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and every row that differs from the previous one."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    func: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply `func` to sorted batches of complete groups, which need bounded size and numeric keys.

    Unlike `applyInArrow`, this processes many small groups in a single call.
    """

    def process_groups(
        row_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in row_batches:
            batch = pa.concat_batches([*pending, batch])
            last_group_start = np.flatnonzero(
                is_run_start(*(batch[key].to_numpy() for key in keys))
            )[-1]
            if last_group_start:
                yield from func(batch[:last_group_start])
            pending = [batch[last_group_start:]]
        for batch in pending:
            yield from func(batch)

    sorted_df = df.repartition(*keys).sortWithinPartitions(*keys, *order_by)
    return sorted_df.mapInArrow(process_groups, schema)
