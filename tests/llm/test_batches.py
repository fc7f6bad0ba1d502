"""Tests that tasks process texts in size-limited batches, regardless of partition size."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, repeat

from opslake.llm import batches
from opslake.llm.packing import CAPACITY, pack_pieces


def test_packing_limits_arrow_batches_to_slice_size(spark):
    def measure_batches(record_batches):
        for batch in record_batches:
            yield pa.record_batch(
                {"length": [CAPACITY], "n": [len(batch)], "size": [batch.nbytes]}
            )

    texts_df = spark.range(2000, numPartitions=1).select(repeat(lit("word "), 1000))
    packed_df = pack_pieces(
        texts_df.mapInArrow(measure_batches, "length bigint, n bigint, size bigint")
    )
    row_count, max_batch_bytes = packed_df.agg(F.sum("n"), F.max("size")).first()
    assert row_count == 2000 and max_batch_bytes <= batches.SLICE_SIZE


def test_preserves_session_batch_size_config(spark, configure):
    with pytest.raises(KeyError), batches.slice_sized_batches(spark):
        raise KeyError
    assert spark.conf.get(batches.BATCH_BYTES_CONFIG_KEY, None) is None
    configure({batches.BATCH_BYTES_CONFIG_KEY: "9000000"})
    with batches.slice_sized_batches(spark):
        assert spark.conf.get(batches.BATCH_BYTES_CONFIG_KEY) == "9000000"
    assert spark.conf.get(batches.BATCH_BYTES_CONFIG_KEY) == "9000000"
