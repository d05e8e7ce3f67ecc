"""Classify, match, prioritize and cluster typo alerts for analyst review."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyroll.functions.identifiers import is_valid_id, slip_kind
from tallyroll.functions.text import blank_as_null
from tallyroll.operators.alerts import (
    MAX_TYPO_EDITS,
    join_id_details,
    filter_singleton_ids,
    typo_pairs,
)
from tallyroll.operators.components import connected_components
from tallyroll.operators.corrections import trim_cells
from tallyroll.operators.edit_distance import FuzzyMatchSpec, near_pairs
from tallyroll.operators.joins import join_skewed
from tallyroll.operators.participants import (
    count_names_per_id,
    id_counts,
    count_id_name_pairs,
)
from tallyroll.operators.records import filter_valid_ids
from tallyroll.session import run_concurrently
from tallyroll.storage.scratch import materialize


def unordered_pair() -> Column:
    """Return an order-independent key for the two IDs of an alert or decision."""
    return F.sort_array(F.array("id_1", "id_2"))


def count_typo_kinds_by_program(records: DataFrame) -> DataFrame:
    """Count typo alerts and distinct suspect IDs per program and typo kind."""
    alerts = typo_pairs(_count_ids_with_program(records), of_suspect=["source"])
    kind = slip_kind(F.col("id_1"), F.col("id_2"), F.col("distance"))
    return alerts.groupBy(F.col("source_1").alias("source"), kind.alias("kind")).agg(
        F.count("*").alias("alerts"), F.count_distinct("id_1").alias("suspect_ids")
    )


def find_best_matches(records: DataFrame) -> DataFrame:
    """Return the best match for each suspect ID, ranked by same name, then fewest edits, then most entries."""
    names = materialize(count_id_name_pairs(records))
    counts = materialize(
        count_names_per_id(names, F.min(blank_as_null("name")).alias("name"))
    )
    alerts = join_id_details(
        typo_pairs(counts, of_target=["occurrences"]),
        filter_singleton_ids(counts).select("id", "name"),
        1,
    )
    alerts = alerts.join(
        names.toDF("id_2", "name_1", "entries"), ["id_2", "name_1"], "left"
    )
    same_name = F.col("entries").isNotNull()
    best_match = F.min_by(
        F.struct("id_2", "distance", same_name.alias("same_name")),
        F.struct(~same_name, "distance", -F.col("occurrences_2"), "id_2"),
    )
    return (
        alerts.groupBy("id_1")
        .agg(best_match.alias("best"), F.count("*").alias("candidates"))
        .select("id_1", "best.*", "candidates")
    )


def get_top_priority_alerts(
    records: DataFrame, decisions: DataFrame, per_program: int
) -> DataFrame:
    """Return the top undecided typo alerts per program, ranked by fewest edits, then most target entries."""
    counts = _count_ids_with_program(records)
    decided = trim_cells(decisions).filter(F.col("decision") != "")
    # Avoid an anti join: Spark would push it into the fuzzy search, where a pair has one row per shared signature.
    alerts = (
        typo_pairs(counts, of_suspect=["source"], of_target=["occurrences"])
        .join(
            decided.select(unordered_pair().alias("pair")).distinct(),
            unordered_pair() == F.col("pair"),
            "left",
        )
        .filter(F.col("pair").isNull())
        .withColumnsRenamed({"source_1": "source", "occurrences_2": "target_entries"})
    )
    # Spark applies the rank limit in each task before the shuffle, so a large program does not cause skew.
    priority_window = Window.partitionBy("source").orderBy(
        "distance", F.desc("target_entries"), "id_1", "id_2"
    )
    return (
        alerts.withColumn("position", F.row_number().over(priority_window))
        .filter(F.col("position") <= per_program)
        .select("source", "position", "id_1", "id_2", "distance", "target_entries")
    )


def find_typo_components(counts: DataFrame) -> DataFrame:
    """Return the connected ``component`` of each valid ``id`` linked to another valid ID by a typo alert."""
    alerts = typo_pairs(filter_valid_ids(counts), of_target=["occurrences"])
    # Two singleton IDs produce an alert in each direction; deduplicate these to a single edge.
    edges = alerts.filter(
        (F.col("occurrences_2") != 1) | (F.col("id_1") < F.col("id_2"))
    ).select("id_1", "id_2")
    return connected_components(edges).withColumnRenamed("node", "id")


def build_typo_clusters(records: DataFrame) -> DataFrame:
    """Cluster valid IDs connected by typo alerts, using each cluster's most frequent ID as its ``cluster_id``."""
    counts = materialize(id_counts(filter_valid_ids(records)))
    members = materialize(find_typo_components(counts).join(counts, "id"))
    clusters = members.groupBy("component").agg(
        F.min_by("id", F.struct(-F.col("occurrences"), "id")).alias("cluster_id"),
        F.count("*").alias("cluster_size"),
    )
    return join_skewed(members, clusters, ["component"], spread_by="id").drop(
        "component"
    )


def match_roster(
    roster: DataFrame, records: DataFrame, max_dist: int = MAX_TYPO_EDITS
) -> DataFrame:
    """Join each roster row to every ID in ``records`` within ``max_dist`` edits of its ``id``.

    Adds the columns ``matched_id``, ``matched_entries`` and ``distance``.
    """
    matches = materialize(_find_similar_ids(roster, records, max_dist))
    return join_skewed(roster, matches, ["id"], "inner", spread_by="row_ord")


def screen_roster(roster: DataFrame, records: DataFrame) -> DataFrame:
    """Classify each roster row's ``id`` against the valid IDs in ``records`` and add its closest match."""
    matches = _find_similar_ids(
        filter_valid_ids(roster), filter_valid_ids(records), MAX_TYPO_EDITS
    )
    sort_key = F.struct("distance", -F.col("matched_entries"), "matched_id")
    best_matches = (
        matches.groupBy("id")
        .agg(F.min(sort_key).alias("best"))
        .select("id", "best.matched_id", "best.distance")
    )
    verdict = (
        F.when(~is_valid_id("id"), "invalid")
        .when(F.col("distance") == 0, "known")
        .when(F.col("distance") > 0, "near")
        .otherwise("new")
    )
    screened = join_skewed(
        roster, materialize(best_matches), ["id"], spread_by="row_ord"
    )
    return screened.withColumn("verdict", verdict)


def _find_similar_ids(
    roster: DataFrame, records: DataFrame, max_dist: int
) -> DataFrame:
    roster_ids, known_ids = run_concurrently(
        lambda: materialize(roster.select("id").distinct()),
        lambda: materialize(id_counts(records)),
    )
    pairs = near_pairs(roster_ids, known_ids, FuzzyMatchSpec("id", max_dist))
    return pairs.toDF("id", "matched_id", "matched_entries", "distance")


def _count_ids_with_program(records: DataFrame) -> DataFrame:
    """Count entries per ID and add the minimum ``source``, which for a singleton ID is its only program."""
    return materialize(id_counts(records, F.min("source").alias("source")))
