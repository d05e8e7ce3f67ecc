"""Incremental maintenance of stored tables. Each merge writes only the changed rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroll.operators import alerts, edits, feedback
from tallyroll.operators.joins import join_null_safe, join_skewed
from tallyroll.operators.participants import (
    count_names_per_id,
    build_id_usage,
    count_id_name_pairs,
    build_participants,
    aggregate_participants,
)
from tallyroll.operators.records import RECORD_COLUMNS, normalize_entries
from tallyroll.session import run_concurrently
from tallyroll.sources.dataset import (
    load_decisions,
    load_records,
    load_rosters,
    load_repartitioned_records,
    load_table,
)
from tallyroll.storage.outputs import Outputs
from tallyroll.storage.scratch import frees_scratch, materialize
from tallyroll.storage.tables import Table, compute_changeset
from tallyroll.vocabulary import SHARED_ID_ALERT, TYPO_ALERT

REVIEW_QUEUE_SCHEMA = (
    "id_1 string, id_2 string, distance bigint, alert_type string, decision string, "
    "correct_id string, comments string, decided_at timestamp_ntz, decision_row bigint, state string"
)


def merge_edits(roster: Table, roster_edits: DataFrame) -> None:
    """Merge edits into a stored editable roster, ignoring already applied or stale edits."""
    roster.merge(
        edits.get_effective_edits(roster.read(), roster_edits).select("after.*")
    )


@frees_scratch
def roster_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Initialize the roster table if needed, upsert the edits, and return the non-deleted rows."""
    roster = Outputs(spark, out_dir).table("roster", keys=["row_ord"])
    if not roster.exists():
        roster.replace(edits.add_edit_metadata(load_rosters(spark, data_dir)))
    merge_edits(roster, load_table(spark, data_dir, "roster_edits"))
    return edits.filter_not_deleted(roster.read()).select(
        "row_ord", *edits.EDITED_COLUMNS, "birth_date"
    )


@frees_scratch
def participant_table_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update the stored participant table from the roster edits.

    Only the old and new IDs of edited entries are recomputed. ``change`` compares each
    participant with the table's first version, which is built from the unedited rosters.
    """
    table = Outputs(spark, out_dir).table("merged_participants", keys=["id"])
    records = load_repartitioned_records(spark, data_dir).select(*RECORD_COLUMNS)

    def initialize_table() -> None:
        if not table.exists():
            table.replace(
                build_participants(records).withColumn("change", F.lit("same"))
            )

    roster_edits = _load_edits(spark, data_dir)
    _, (affected_ids, recomputed) = run_concurrently(
        initialize_table,
        lambda: _recompute_affected_participants(records, roster_edits),
    )
    updated = _add_change_type(recomputed, table.matching(affected_ids, before=1))
    table.merge(compute_changeset(table.matching(affected_ids), updated, table.keys))
    return table.read()


@frees_scratch
def typo_alert_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typo alerts opened or closed by the roster edits, without rerunning the full audit."""
    records = load_records(spark, data_dir).select("row_ord", "id")
    effective_edits = edits.get_effective_edits(
        edits.add_edit_metadata(records), _load_edits(spark, data_dir)
    )
    baseline_counts = records.withColumn("occurrences", F.lit(1))
    counts = edits.apply_count_deltas(
        baseline_counts, edits.to_signed_deltas(effective_edits)
    )
    return alerts.typo_alert_changes(materialize(counts))


@frees_scratch
def alert_queue_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge current alerts and returned decisions into the review queue, preserving existing decisions.

    An alert that no longer fires is kept as ``stale`` if it has a decision, and deleted otherwise.
    """
    queue = Outputs(spark, out_dir).table(
        "review_queue", feedback.ALERT_KEYS, REVIEW_QUEUE_SCHEMA
    )
    ids = materialize(
        count_names_per_id(
            count_id_name_pairs(load_repartitioned_records(spark, data_dir))
        )
    )
    typo_alerts = alerts.typo_pairs(ids).withColumn("alert_type", F.lit(TYPO_ALERT))
    shared_id_alerts = alerts.filter_shared_ids(ids).select(
        "id", "id", F.lit(0), F.lit(SHARED_ID_ALERT)
    )
    latest_decisions = feedback.get_latest_decisions(
        load_decisions(spark, data_dir), queue.read()
    )
    refreshed = feedback.join_alerts_with_decisions(
        typo_alerts.union(shared_id_alerts), latest_decisions
    )
    queue.merge(compute_changeset(queue.read(), refreshed, queue.keys))
    return queue.read().select(*queue.keys, "decision", "state")


def _load_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_entries(load_table(spark, data_dir, "roster_edits"))


def _recompute_affected_participants(
    records: DataFrame, roster_edits: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the IDs affected by the edits and the recomputed participant rows for those that remain.

    IDs from stale edits are included, since an earlier merge may have applied those edits.
    """
    replaced = records.join(
        roster_edits.select("row_ord").distinct(), "row_ord", "left_semi"
    )
    affected_ids = materialize(
        replaced.select("id").union(roster_edits.select("id")).distinct()
    )
    edited = edits.apply_edits(records, roster_edits)
    entries = join_skewed(
        edited,
        affected_ids,
        ["id"],
        "left_semi",
        spread_by="row_ord",
        sample_from=records,
    )
    return affected_ids, materialize(aggregate_participants(build_id_usage(entries)))


def _add_change_type(recomputed: DataFrame, baseline: DataFrame) -> DataFrame:
    row = F.struct(*recomputed.columns)
    change_type = (
        F.when(F.col("was").isNull(), "added")
        .when(F.col("was") == row, "same")
        .otherwise("changed")
    )
    joined = join_null_safe(
        recomputed, baseline.select("id", row.alias("was")), ["id"], "left"
    )
    return joined.withColumn("change", change_type).drop("was")
