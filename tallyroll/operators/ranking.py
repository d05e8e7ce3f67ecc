"""Global row numbering for large tables, using a single distributed sort."""

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyroll.storage.scratch import materialize


def with_position(frame: DataFrame, *order: Column) -> DataFrame:
    """Add ``position``, a 1-based row number by ``order``, which must have no ties.

    An unpartitioned window would send every row through one task. Instead, each range partition of a
    distributed sort numbers its own rows, which are then offset by the sizes of the earlier partitions.
    """
    return _compute_global_positions(materialize(_sort_and_add_row_ids(frame, order)))


@contextmanager
def sorted_with_position(frame: DataFrame, *order: Column) -> Iterator[DataFrame]:
    """Add ``position`` as in ``with_position``, preserving the sort order for writes within the context."""
    with keeping_order(_sort_and_add_row_ids(frame, order)) as indexed:
        yield _compute_global_positions(indexed)


@contextmanager
def keeping_order(ordered: DataFrame) -> Iterator[DataFrame]:
    """Persist a sorted DataFrame for multiple writes. A table would lose the order, as Spark reads files by size."""
    try:
        yield ordered.persist()
    finally:
        ordered.unpersist()


def _sort_and_add_row_ids(frame: DataFrame, order: tuple[Column, ...]) -> DataFrame:
    id_columns = {
        "_range": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    return frame.orderBy(*order).withColumns(id_columns)


def _compute_global_positions(indexed: DataFrame) -> DataFrame:
    # One row per shuffle partition, so the collected and broadcast data does not grow with the row count.
    partition_sizes = indexed.groupBy("_range").agg(
        F.count("*").alias("_rows"), F.max("_serial").alias("_last")
    )
    partitions = partition_sizes.toArrow().sort_by("_range")
    partitions = partitions.append_column(
        "_end", pc.cumulative_sum(partitions["_rows"])
    )
    offsets = indexed.sparkSession.createDataFrame(partitions)
    position = F.col("_end") - (F.col("_last") - F.col("_serial"))
    return (
        indexed.join(F.broadcast(offsets), "_range")
        .withColumn("position", position)
        .drop("_serial", *offsets.columns)
    )
