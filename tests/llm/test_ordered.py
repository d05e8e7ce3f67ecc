from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from tallyroll.llm.ordered import RangePartitioner, with_exclusive_prefix_sum


def test_prefix_sum_is_computed_per_group_on_skewed_data(spark):
    rows = [
        (i, "hot" if i % 3 else [None, "a", "b", "c"][i % 4], i % 7)
        for i in range(3000)
    ]
    df = spark.createDataFrame(rows, "at long, name string, value long").repartition(5)
    result_df = with_exclusive_prefix_sum(
        df, "before", F.col("value"), [F.col("at")], within=F.col("name")
    )
    running_totals, expected = defaultdict(int), {}
    for i, name, value in rows:
        expected[i] = running_totals[name]
        running_totals[name] += value
    assert {row.at: row.before for row in result_df.collect()} == expected


def test_range_partitions_are_ordered_and_balanced(spark):
    df = spark.range(20_000)
    partitioner = RangePartitioner(df, F.col("id"))
    partition_stats = (
        df.groupBy(partitioner.number_of(F.col("id")).alias("number"))
        .agg(F.min("id"), F.count("*"))
        .collect()
    )
    partition_ids, min_ids, counts = zip(*sorted(partition_stats), strict=True)
    assert list(partition_ids) == list(range(partitioner.last + 1))
    assert list(min_ids) == sorted(min_ids)
    assert max(counts) < 20_000 / 8


def test_range_partitions_are_balanced_by_weight(spark):
    df = spark.range(20_000).withColumn(
        "bytes", F.when(F.col("id") >= 19_800, 1000).otherwise(1)
    )
    partition_id = RangePartitioner(df, F.col("id"), F.col("bytes")).number_of(
        F.col("id")
    )
    assert (
        max(total for _, total in df.groupBy(partition_id).sum("bytes").collect())
        < 220_000 / 8
    )


def test_prefix_sum_preserves_decimal_precision(spark):
    step = Decimal("1.000000000001")
    result_df = with_exclusive_prefix_sum(
        spark.range(2000), "before", F.lit(step).cast("decimal(18, 12)"), [F.col("id")]
    )
    assert all(row.before == row.id * step for row in result_df.collect())
