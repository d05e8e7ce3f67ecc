"""Deterministic stratified sampling with exact sample sizes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyroll.operators.joins import join_skewed
from tallyroll.storage.scratch import materialize

# The hash range is split into 2^12 bands.
_BAND_BITS = 12


def sample_stratified(
    df: DataFrame, key: str, stratum: str, one_in: int, seed: int = 0
) -> DataFrame:
    """Sample one in ``one_in`` rows from each stratum, rounded up, and add ``stratum_size``.

    ``df`` must be materialized and ``key`` must be unique. The rows with the lowest key hashes are
    selected. To avoid sorting a whole stratum, row counts per hash band locate the cutoff band:
    all lower bands are included in full, and only the cutoff band is ranked.
    """
    hashed = df.withColumn("_lot", F.xxhash64(F.lit(seed), key)).withColumn(
        "_band", F.shiftright("_lot", 64 - _BAND_BITS)
    )
    stratum_window = Window.partitionBy(stratum)
    stratum_size = F.sum("count").over(stratum_window)
    preceding_count = F.sum("count").over(stratum_window.orderBy("_band")) - F.col(
        "count"
    )
    cutoffs = (
        hashed.groupBy(stratum, F.col("_band"))
        .count()
        .withColumns(
            {
                "stratum_size": stratum_size,
                "_places": F.ceil(stratum_size / one_in) - preceding_count,
            }
        )
        .filter(F.col("_places").between(1, F.col("count")))
        .select(stratum, "stratum_size", "_places", F.col("_band").alias("_cut"))
    )
    joined = join_skewed(
        hashed, materialize(cutoffs), [stratum], "inner", spread_by=key
    )
    cutoff_sample = (
        joined.filter(F.col("_band") == F.col("_cut"))
        .withColumn("_rank", F.row_number().over(stratum_window.orderBy("_lot", key)))
        .filter(F.col("_rank") <= F.col("_places"))
    )
    columns = [*df.columns, "stratum_size"]
    return (
        joined.filter(F.col("_band") < F.col("_cut"))
        .select(columns)
        .union(cutoff_sample.select(columns))
    )
