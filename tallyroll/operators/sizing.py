"""DataFrame size estimation and partition sizing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Spark's minimum file split size.
_MIN_SPLIT_BYTES = 4 * 2**20

# Up to this size, sorting or grouping a table in a single task is faster than a shuffle.
_TINY_TABLE_BYTES = 2 * _MIN_SPLIT_BYTES


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: the input file size for a scan, but far more for a join."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def scanned_bytes(df: DataFrame) -> int:
    """Return the total size of the tables that ``df`` scans."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )


def broadcast_limit(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasting is off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def is_broadcastable(df: DataFrame) -> bool:
    """Check whether Spark will broadcast ``df`` automatically."""
    return estimated_bytes(df) <= broadcast_limit(df.sparkSession)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_size(df: DataFrame, *columns: str, bytes_per_task: int) -> DataFrame:
    """Repartition by ``columns`` before a step that costs far more per byte than a scan.

    Spark sizes tasks by input bytes, which would give such a step too little parallelism.
    """
    spark = df.sparkSession
    num_partitions = min(
        scanned_bytes(df) // bytes_per_task, get_shuffle_partitions(spark)
    )
    # Partition by a hash: with the raw columns, Spark would reuse an earlier shuffle on them and coalesce it.
    return df.repartition(
        max(num_partitions, spark.sparkContext.defaultParallelism), F.xxhash64(*columns)
    )


def use_all_cores(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition a scan that is too small to give every core a task; return a larger one unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    is_large = scanned_bytes(df) >= num_cores * _MIN_SPLIT_BYTES
    return df if is_large else df.repartition(num_cores, *columns)


def is_tiny(df: DataFrame) -> bool:
    """Check whether a materialized table is small enough to process in a single task.

    Always false if the table exceeds the broadcast threshold or AQE partition coalescing is disabled.
    """
    spark = df.sparkSession
    coalesce_enabled = (
        spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled") == "true"
    )
    return coalesce_enabled and scanned_bytes(df) <= min(
        _TINY_TABLE_BYTES, broadcast_limit(spark)
    )


def coalesce_if_tiny(df: DataFrame) -> DataFrame:
    """Coalesce a tiny materialized table to one partition, so sorting or grouping it needs no extra job."""
    return df.coalesce(1) if is_tiny(df) else df


def bytes_per_file(df: DataFrame) -> float:
    """Return the average bytes that ``df`` reads per input file, based on ``estimated_bytes``."""
    return estimated_bytes(df) / max(len(df._jdf.inputFiles()), 1)
