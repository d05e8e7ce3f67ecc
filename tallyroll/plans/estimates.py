"""Fast approximate aggregations with a small, known error, and sampling for manual verification."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroll.functions.ordering import roster_order
from tallyroll.operators import sketches
from tallyroll.operators.participants import id_counts
from tallyroll.operators.records import filter_valid_ids
from tallyroll.operators.sampling import sample_stratified
from tallyroll.sources.dataset import load_records
from tallyroll.storage.outputs import Outputs
from tallyroll.storage.scratch import frees_scratch, materialize


@frees_scratch
def approx_unique_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store a sketch per program and month, and estimate all distinct counts from the sketches alone.

    A null program or month marks a total across that dimension.
    """
    table = Outputs(spark, out_dir).table("monthly_sketches")
    stored_sketches = table.replace(
        sketches.monthly_sketches(load_records(spark, data_dir))
    )
    return sketches.estimate_totals(stored_sketches)


@frees_scratch
def approx_program_overlap(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store a sketch per program, and estimate pairwise participant overlap from the sketches alone."""
    table = Outputs(spark, out_dir).table("program_sketches")
    stored_sketches = table.replace(
        sketches.program_sketches(load_records(spark, data_dir))
    )
    return sketches.estimate_overlap(stored_sketches)


@frees_scratch
def frequent_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs that occur in at least 1 in 5,000 records, such as placeholders that pass validation."""
    return sketches.find_frequent_ids(load_records(spark, data_dir))


@frees_scratch
def approx_attendance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of records per participant in each program."""
    return sketches.attendance_quantiles(load_records(spark, data_dir))


@frees_scratch
def verification_sample(
    spark: SparkSession, data_dir: str, *, seed: int = 0
) -> DataFrame:
    """Return a reproducible 5% sample of valid IDs, stratified by each ID's first program."""
    first_source = F.min_by("source", roster_order()).alias("source")
    participants = materialize(
        id_counts(filter_valid_ids(load_records(spark, data_dir)), first_source)
    )
    sample = sample_stratified(participants, "id", "source", one_in=20, seed=seed)
    return sample.select("id", "source", "stratum_size", "occurrences")
