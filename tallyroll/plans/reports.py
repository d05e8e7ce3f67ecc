"""Exact counts of unique participants, overall and by program."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroll.functions.identifiers import is_valid_id
from tallyroll.operators import corrections as passes
from tallyroll.operators import history, programs, review_effect, summaries
from tallyroll.operators.alerts import ids_in_review
from tallyroll.operators.participants import (
    classify_participants,
    count_names_per_id,
    id_counts,
    filter_single_program,
    filter_multi_program,
    count_id_name_pairs,
    build_participants,
    report_order,
)
from tallyroll.operators.ranking import sorted_with_position
from tallyroll.operators.records import normalize_entries
from tallyroll.operators.sizing import use_all_cores
from tallyroll.sources.dataset import (
    load_corrections,
    load_decisions,
    load_records,
    load_rosters,
    load_repartitioned_records,
)
from tallyroll.stages import Workspace
from tallyroll.storage.scratch import frees_scratch, materialize
from tallyroll.vocabulary import PROGRAM_SEPARATOR


def unique_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records, distinct IDs and valid IDs without running an audit."""
    return id_counts(load_records(spark, data_dir)).agg(
        F.zeroifnull(F.sum("occurrences")).alias("entries"),
        F.count("*").alias("unique_ids"),
        F.count_if(is_valid_id("id")).alias("valid_ids"),
    )


@frees_scratch
def participant_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one classified row per participant. No audit is run, so none is marked as in review."""
    return classify_participants(
        build_participants(load_repartitioned_records(spark, data_dir))
    )


@frees_scratch
def multi_program_detail(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the participants in more than one program, sorted by ID and numbered."""
    multi_program = filter_multi_program(
        build_participants(load_repartitioned_records(spark, data_dir))
    )
    with sorted_with_position(multi_program, report_order()) as numbered:
        return Workspace(spark, out_dir).multi_program.replace(numbered)


@frees_scratch
def single_program_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the participants in exactly one program, regardless of attendance count."""
    return filter_single_program(
        build_participants(load_repartitioned_records(spark, data_dir))
    ).select(
        "id",
        F.col("programs").alias("source"),
        "primary_name",
        "occurrences",
        "name_count",
    )


@frees_scratch
def participation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unique participant count and the multi-program and single-program shares."""
    program_counts = (
        load_records(spark, data_dir)
        .groupBy("id")
        .agg(F.count_distinct("source").alias("program_count"))
    )
    return summaries.program_split(
        program_counts.agg(*summaries.participation_count_aggs())
    )


@frees_scratch
def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize data quality as the shares of participants confirmed, in review and pending."""
    name_counts = count_names_per_id(
        count_id_name_pairs(load_repartitioned_records(spark, data_dir))
    )
    return summaries.status_shares(
        _audit_participants(name_counts).agg(*summaries.status_count_aggs())
    )


@frees_scratch
def program_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each program's unique participants: in total, exclusive to the program, and by status."""
    participants = build_participants(
        load_repartitioned_records(spark, data_dir), programs.attendance()
    )
    return programs.compute_program_reach(_audit_participants(participants))


@frees_scratch
def program_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of shared valid IDs and the Jaccard similarity for each pair of programs."""
    return programs.compute_program_overlap(load_records(spark, data_dir))


@frees_scratch
def program_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid IDs by the exact set of programs they appear in."""
    return programs.count_program_combinations(load_records(spark, data_dir)).select(
        F.array_join("sources", PROGRAM_SEPARATOR).alias("programs"),
        F.size("sources").cast("long").alias("program_count"),
        "participants",
        "entries",
    )


@frees_scratch
def unique_count_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct valid IDs by program, town and year, with all subtotals.

    ``totals_mask`` is a bitmask of the rolled-up dimensions: 4 for program, 2 for town and 1 for year.
    """
    return programs.cube(load_records(spark, data_dir))


@frees_scratch
def new_and_returning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid IDs per program and month: active, new to the program, new overall and cumulative."""
    return programs.count_monthly_participants(load_records(spark, data_dir))


@frees_scratch
def unique_count_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much overcounting each stage removes, from raw IDs to fully corrected IDs."""
    rosters = use_all_cores(load_rosters(spark, data_dir), "row_ord")
    lineage = _build_id_lineage(
        normalize_entries(rosters.withColumn("raw_id", F.col("id"))), data_dir
    )
    stage_columns = {
        "raw": "raw_id",
        "cleaned": "old_id",
        "decided": "decided_id",
        "backfilled": "id",
    }
    return review_effect.counts_by_stage(lineage, stage_columns)


@frees_scratch
def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerun the audit after correction, and count the IDs for each status transition."""
    return review_effect.count_status_transitions(
        _build_id_lineage(load_repartitioned_records(spark, data_dir), data_dir)
    )


@frees_scratch
def unique_count_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lower and upper bounds on the reported count, depending on the review outcome."""
    return review_effect.compute_count_bounds(
        load_repartitioned_records(spark, data_dir)
    )


@frees_scratch
def unique_count_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unique count as of each month end, using the records and review responses known by then."""
    sheets = load_decisions(spark, data_dir), load_corrections(spark, data_dir)
    return history.compute_monthly_counts(load_records(spark, data_dir), *sheets)


def _audit_participants(participants: DataFrame) -> DataFrame:
    materialized = materialize(participants)
    return classify_participants(materialized, ids_in_review(materialized))


def _build_id_lineage(records: DataFrame, data_dir: str) -> DataFrame:
    spark = records.sparkSession
    decision_rules = passes.decision_rules(load_decisions(spark, data_dir))
    correction_rules = passes.build_correction_rules(load_corrections(spark, data_dir))
    return passes.apply_rules_with_lineage(records, decision_rules, correction_rules)
