import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F
from tallyroll.llm.batches import (
    BATCH_BYTES,
    BATCH_BYTES_CONFIG_KEY,
    map_texts,
    prepare_workers,
)
from tallyroll.session import changed_settings


def test_batch_size_is_bounded_without_splitting_texts(spark):
    def measure_batch(texts: pa.Array) -> pa.Array:
        buffer_sizes = pa.array([texts.get_total_buffer_size()] * len(texts))
        return pa.StructArray.from_arrays(
            [pc.binary_length(texts), buffer_sizes], ["size", "held"]
        )

    def collect_sizes(num_rows: int, text_size: int) -> list:
        df = spark.range(num_rows, numPartitions=1).select(
            F.repeat(F.char(F.col("id") % 26 + 97), text_size).alias("text")
        )
        return [
            row[0]
            for row in df.select(
                map_texts(measure_batch, "size int, held long", F.col("text"))
            ).collect()
        ]

    assert max(row.held for row in collect_sizes(400, 50_000)) < 2 * BATCH_BYTES
    assert [row.size for row in collect_sizes(2, 3 * BATCH_BYTES)] == [
        3 * BATCH_BYTES
    ] * 2


def test_prepare_workers_preserves_configured_batch_size(spark):
    with changed_settings(spark, {BATCH_BYTES_CONFIG_KEY: "12345"}):
        prepare_workers(spark)
        assert spark.conf.get(BATCH_BYTES_CONFIG_KEY) == "12345"
