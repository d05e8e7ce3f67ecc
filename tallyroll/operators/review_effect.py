"""Measure how review has changed the participant count, and how much it could still change."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyroll.functions.identifiers import is_unverifiable, is_valid_id
from tallyroll.operators.alerts import MAX_TYPO_EDITS, ids_differ
from tallyroll.operators.edit_distance import FuzzyMatchSpec, having_neighbour
from tallyroll.operators.participants import (
    count_names_per_id,
    count_id_name_pairs,
    status,
)
from tallyroll.operators.typos import find_typo_components
from tallyroll.storage.scratch import materialize

_SIDES = ("before", "after")


def counts_by_stage(entries: DataFrame, id_columns: dict[str, str]) -> DataFrame:
    """Count distinct IDs and invalid entries per stage. ``id_columns`` maps each stage to its ID column."""
    stage_ids = entries.select(
        *(F.col(column).alias(stage) for stage, column in id_columns.items())
    )
    ids = (
        stage_ids.unpivot([], list(id_columns), "stage", "id")
        .groupBy("id")
        .agg(
            *(F.count_if(F.col("stage") == stage).alias(stage) for stage in id_columns)
        )
    )
    stage_metrics = [
        F.struct(
            F.lit(stage).alias("stage"),
            F.count_if(F.col(stage) > 0).alias("unique_ids"),
            F.zeroifnull(F.sum(F.when(~is_valid_id("id"), F.col(stage)))).alias(
                "invalid_entries"
            ),
        )
        for stage in id_columns
    ]
    return ids.agg(F.array(*stage_metrics).alias("figures")).select(F.inline("figures"))


def count_status_transitions(traced_records: DataFrame) -> DataFrame:
    """Count IDs by their status before and after the corrected records are re-audited.

    Both audits share a single scan of the entries and a single fuzzy ID search.
    """
    ids = materialize(
        traced_records.select(
            "name", F.col("old_id").alias("before"), F.col("id").alias("after")
        )
        .unpivot("name", list(_SIDES), "side", "id")
        .groupBy("id", "name")
        .agg(*(F.count_if(F.col("side") == side).alias(side) for side in _SIDES))
        .groupBy("id")
        .agg(
            *(F.sum(side).alias(f"entries_{side}") for side in _SIDES),
            *(F.count_if(F.col(side) > 0).alias(f"names_{side}") for side in _SIDES),
        )
    )
    statuses = [
        F.when(F.col(f"entries_{side}") == 0, "absent")
        .otherwise(status((F.col(f"names_{side}") > 1) | F.col(f"mistyped_{side}")))
        .alias(f"status_{side}")
        for side in _SIDES
    ]
    return (
        ids.join(_find_suspected_typos(ids), "id", "left")
        .groupBy(statuses)
        .agg(F.count("*").alias("n"))
    )


def compute_count_bounds(records: DataFrame) -> DataFrame:
    """Return one row with the reported count and its lower and upper bounds after review.

    The lower bound assumes every typo alert is a real typo and every unidentified entry belongs to
    someone already counted. The upper bound counts every name under an ID, and every unidentified
    entry, as a separate person.
    """
    ids = materialize(count_names_per_id(count_id_name_pairs(records)))
    is_valid = is_valid_id("id")
    # Each component has one representative ID. Count the others via a union, as a join would shuffle all IDs.
    merged_ids = (
        find_typo_components(ids)
        .filter(F.col("component") != F.col("id"))
        .select("component")
    )
    max_participants = F.when(is_valid, F.col("name_count")).otherwise(
        F.col("occurrences")
    )
    return ids.unionByName(merged_ids, allowMissingColumns=True).agg(
        F.count("occurrences").alias("reported"),
        F.count_if(is_valid).alias("valid_ids"),
        (F.count_if(is_valid) - F.count("component")).alias("low_count"),
        F.zeroifnull(F.sum(max_participants)).alias("high_count"),
    )


def _find_suspected_typos(ids: DataFrame) -> DataFrame:
    """Find IDs that have exactly one entry and a fuzzy match on the same side (before or after review)."""
    entry_counts = F.array(*(f"entries_{side}" for side in _SIDES))
    suspects = (
        ids.filter(~is_unverifiable("id"))
        .select("id", F.posexplode(entry_counts).alias("side", "entries"))
        .filter(F.col("entries") == 1)
        .drop("entries")
    )
    targets = ids.select(
        "id", *((F.col(f"entries_{side}") > 0).alias(side) for side in _SIDES)
    )
    on_same_side = F.when(F.col("side_1") == 0, F.col("before_2")).otherwise(
        F.col("after_2")
    )
    matched = having_neighbour(
        suspects,
        targets,
        FuzzyMatchSpec("id", MAX_TYPO_EDITS),
        ids_differ() & on_same_side,
    )
    return matched.groupBy("id").agg(
        *(
            F.bool_or(F.col("side") == index).alias(f"mistyped_{side}")
            for index, side in enumerate(_SIDES)
        )
    )
