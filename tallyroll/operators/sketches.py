"""Approximate aggregations using Spark's built-in mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyroll.functions.identifiers import is_valid_id
from tallyroll.functions.times import entry_month
from tallyroll.operators.programs import pair_programs
from tallyroll.operators.records import filter_valid_ids

# 2^14 registers give a standard error of 0.8% and use at most 16 KiB.
_HLL_BITS = 14

# 2^18 hashes keep an overlap's standard error under 0.2% of the union and use a few MiB.
_THETA_BITS = 18

# The relative rank error is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 10_000


def monthly_sketches(records: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the valid IDs per program and month."""
    return (
        filter_valid_ids(records)
        .groupBy("source", entry_month().alias("month_start"))
        .agg(F.hll_sketch_agg("id", _HLL_BITS).alias("sketch"))
    )


def estimate_totals(sketches: DataFrame) -> DataFrame:
    """Estimate distinct participants per program and month, per program, per month and overall.

    The overall row is returned even for empty input.
    """
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("participants")
    grouped = sketches.groupingSets(
        [["source", "month_start"], ["source"], ["month_start"]],
        "source",
        "month_start",
    )
    return grouped.agg(estimate).unionByName(
        sketches.agg(estimate), allowMissingColumns=True
    )


def program_sketches(records: DataFrame) -> DataFrame:
    """Build a theta ``sketch`` of the valid IDs per program. Unlike HyperLogLog, it supports intersection."""
    return (
        filter_valid_ids(records)
        .groupBy("source", _merge_salt())
        .agg(F.theta_sketch_agg("id", _THETA_BITS).alias("sketch"))
        .groupBy("source")
        .agg(F.theta_union_agg("sketch", _THETA_BITS).alias("sketch"))
    )


def estimate_overlap(sketches: DataFrame) -> DataFrame:
    overlap = F.theta_sketch_estimate(F.theta_intersection("sketch_1", "sketch_2"))
    return pair_programs(sketches).select(
        "source_1", "source_2", overlap.alias("shared")
    )


def find_frequent_ids(records: DataFrame, one_in: int = 5000) -> DataFrame:
    """Find heavy hitters: every ID with a frequency of at least ``1 / one_in``, and none below half that.

    A frequent-items sketch with ``m`` counters has an error below ``3.5 / m`` of all entries, so
    ``16 * one_in`` counters keep each estimate within a quarter of the threshold.
    """
    num_counters = 16 * one_in
    partial_sketches = records.groupBy(_merge_salt()).agg(
        F.call_function(
            "approx_top_k_accumulate", F.col("id"), F.lit(num_counters)
        ).alias("sketch"),
        F.count("*").alias("entries"),
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(num_counters)
    )
    # Spark cannot combine zero sketches. Grouping by a constant skips the aggregation on empty input.
    return (
        partial_sketches.groupBy(F.lit("all"))
        .agg(
            F.call_function(
                "approx_top_k_estimate", merged_sketch, F.lit(2 * one_in)
            ).alias("top"),
            F.sum("entries").alias("total"),
        )
        .select("total", F.inline("top").alias("id", "entries"))
        .filter(F.col("entries") >= 0.75 * F.col("total") / one_in)
        .select("id", "entries", is_valid_id("id").alias("is_valid"))
    )


def attendance_quantiles(
    records: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute approximate percentiles of entries per participant for each program."""
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = (
        filter_valid_ids(records)
        .groupBy("source", "id")
        .count()
        .groupBy("source")
        .agg(
            F.percentile_approx("count", fractions, _QUANTILE_ACCURACY).alias("entries")
        )
        .withColumn("percentile", F.lit(list(percentiles)))
    )
    return quantiles.select("source", F.inline(F.arrays_zip("percentile", "entries")))


def _merge_salt() -> Column:
    """Return a salt for merging large sketches in two stages, so no task receives one from every input split."""
    return (F.spark_partition_id() % 512).alias("lane")
