"""Individual audit checks, and reports for triaging the review queues."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroll.functions.ordering import roster_order
from tallyroll.functions.text import trim
from tallyroll.operators import alerts, id_quality, shared_ids, typos
from tallyroll.operators.participants import (
    rank_by_frequency,
    id_counts,
    build_id_usage,
    name_lists,
    profile_ids,
)
from tallyroll.operators.records import filter_invalid_ids
from tallyroll.sources.dataset import (
    load_decisions,
    load_records,
    load_repartitioned_records,
    load_table,
)
from tallyroll.stages import Workspace
from tallyroll.storage.scratch import frees_scratch, materialize
from tallyroll.storage.sheets import IfExists


@frees_scratch
def id_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ID with its entry count, names and programs, ranked by descending frequency."""
    ranks = rank_by_frequency(id_counts(load_records(spark, data_dir)))
    return profile_ids(
        build_id_usage(load_repartitioned_records(spark, data_dir)), ranks
    ).select(
        "id", "occurrences", "names", "name_count", "programs", "id_length", "position"
    )


def singleton_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs that occur exactly once, each with the ``row_ord`` of its entry."""
    counts = id_counts(load_records(spark, data_dir), F.min("row_ord").alias("row_ord"))
    return alerts.filter_singleton_ids(counts).select("id", "row_ord")


@frees_scratch
def typo_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each singleton ID with every other ID at an edit distance of one or two."""
    counts = id_counts(
        load_repartitioned_records(spark, data_dir), F.min("name").alias("primary_name")
    )
    return alerts.typo_alerts(materialize(counts))


@frees_scratch
def shared_id_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag IDs used under more than one name, e.g. when siblings share an identity document."""
    names = (
        load_repartitioned_records(spark, data_dir)
        .groupBy("id", "name")
        .agg(F.min(roster_order()).alias("first"))
    )
    return alerts.as_shared_id_alerts(alerts.filter_shared_ids(name_lists(names)))


@frees_scratch
def invalid_id_records(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    if_exists: IfExists = IfExists.REFUSE,
) -> DataFrame:
    """Write every entry with a missing or malformed ID to CSV files for field staff to complete."""
    invalid_records = filter_invalid_ids(load_records(spark, data_dir))
    sheet = Workspace(spark, out_dir).invalid_sheet
    sheet.write(invalid_records, if_exists)
    return sheet.read(invalid_records.schema)


@frees_scratch
def program_id_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each program's entries without a usable ID, broken down by reason."""
    return id_quality.summarize_quality_by_program(load_records(spark, data_dir))


@frees_scratch
def id_format_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs that are invalid only because of a prefix or punctuation, with each repaired ID's frequency."""
    return id_quality.find_repairable_ids(load_records(spark, data_dir))


@frees_scratch
def missing_id_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest an ID for each unidentified entry, based on entries with the same name and birth date."""
    suggestions = id_quality.suggest_ids(load_records(spark, data_dir))
    return suggestions.select("row_ord", "suggested_id", "support", "candidates")


@frees_scratch
def namesake_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names within a program for which a name-based correction would merge different people."""
    return id_quality.find_names_with_multiple_ids(
        load_repartitioned_records(spark, data_dir)
    )


@frees_scratch
def shared_id_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify shared IDs by whether their names are spelling variants or may be different people."""
    return shared_ids.triage_shared_ids(load_records(spark, data_dir))


@frees_scratch
def typo_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count suspected typos by program and kind to show where data entry errors occur."""
    return typos.count_typo_kinds_by_program(load_records(spark, data_dir))


@frees_scratch
def typo_best_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most likely correct ID for each suspect ID."""
    return typos.find_best_matches(load_repartitioned_records(spark, data_dir))


@frees_scratch
def typo_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster valid IDs connected by typo alerts so they can be reviewed together."""
    return typos.build_typo_clusters(load_records(spark, data_dir))


@frees_scratch
def review_priority(
    spark: SparkSession, data_dir: str, *, per_program: int = 20
) -> DataFrame:
    """Return the highest-priority undecided typo alerts for each program."""
    records = load_records(spark, data_dir)
    return typos.get_top_priority_alerts(
        records, load_decisions(spark, data_dir), per_program
    )


@frees_scratch
def edit_distance_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each school roster row to every known ID within two edits of its ID."""
    school_roster = _select_roster_ids(load_table(spark, data_dir, "school_roster"))
    return typos.match_roster(school_roster, load_records(spark, data_dir)).select(
        "row_ord",
        F.col("matched_id").alias("right_id"),
        F.col("id").alias("left_id"),
        "distance",
        F.col("matched_entries").alias("right_entries"),
    )


@frees_scratch
def roster_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each canteen roster row as invalid, known, probably mistyped or new."""
    canteen_roster = _select_roster_ids(load_table(spark, data_dir, "canteen_roster"))
    screened = typos.screen_roster(canteen_roster, load_records(spark, data_dir))
    return screened.select("row_ord", "id", "verdict", "matched_id", "distance")


def _select_roster_ids(roster: DataFrame) -> DataFrame:
    return roster.select("row_ord", trim("identificacion").alias("id"))
