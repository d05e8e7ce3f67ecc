"""Report the outcome of the decisions and corrections submitted by analysts and field staff."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyroll.functions.identifiers import is_valid_id
from tallyroll.operators.alerts import ANSWER_COLUMNS, ids_in_review
from tallyroll.operators.corrections import (
    backfill,
    build_correction_rules,
    decision_rules,
    get_correction_join_keys,
    get_replacements,
    trace_decisions,
    trim_cells,
    with_corrected_id,
    with_replacement,
)
from tallyroll.operators.joins import join_null_safe, join_skewed
from tallyroll.operators.participants import (
    classify_participants,
    id_counts,
    build_participants,
)
from tallyroll.operators.programs import attendance
from tallyroll.operators.records import union_by_name, filter_invalid_ids
from tallyroll.storage.scratch import materialize
from tallyroll.vocabulary import IN_REVIEW

ALERT_KEYS = ("id_1", "id_2")
_DECISION_STAMP = ("decided_at", "decision_row")


def summarize_rules(decisions: DataFrame) -> DataFrame:
    """Return each distinct replacement with its ``sheet_rows`` count and whether it conflicts with another."""
    keys = ["decision", "old_id"]
    rules = (
        get_replacements(decisions)
        .groupBy(*keys, "new_id")
        .agg(F.count("*").alias("sheet_rows"))
    )
    conflict_flags = rules.groupBy(keys).agg((F.count("*") > 1).alias("conflict"))
    return join_skewed(rules, conflict_flags, keys, spread_by="new_id")


def validate_decisions(decisions: DataFrame, records: DataFrame) -> DataFrame:
    """Return a ``verdict`` and the number of changed ``entries`` for each ``decision_row``."""
    keys = ["pass_no", "old_id"]
    rules = materialize(decision_rules(decisions))
    traced = trace_decisions(id_counts(records), rules, spread_by="id")
    entry_counts = (
        traced.select(F.posexplode(F.array("old_id", "kept_id")), "occurrences")
        .groupBy((F.col("pos") + 1).alias("pass_no"), F.col("col").alias("old_id"))
        .agg(F.sum("occurrences").alias("holders"))
    )
    rule_stats = materialize(
        join_null_safe(rules.drop("new_id"), entry_counts, keys, "left")
    )
    verdict = (
        F.when(F.col("decision").isNull(), "undecided")
        .when(F.col("pass_no").isNull(), "no_rule")
        .when(F.col("new_id").isNull(), "no_target")
        .when(F.col("targets") > 1, "conflict")
        .when(F.col("old_id") == F.col("new_id"), "no_change")
        .when(F.col("holders").isNull(), "unused")
        .otherwise("applied")
    )
    return join_skewed(
        with_replacement(decisions), rule_stats, keys, spread_by="decision_row"
    ).select(
        "decision_row",
        verdict.alias("verdict"),
        F.when(verdict == "applied", F.col("holders")).otherwise(0).alias("entries"),
    )


def validate_corrections(corrections: DataFrame, records: DataFrame) -> DataFrame:
    """Return the ``outcome`` and affected entry counts for each corrected name and program."""
    keys = get_correction_join_keys(corrections)
    rules = materialize(build_correction_rules(corrections))
    is_changed = F.col("new_id").isNotNull() & ~F.col("id").eqNullSafe(F.col("new_id"))
    count_aggs = {
        "matched": F.count("*"),
        "changed": F.count_if(is_changed),
        "valid_overwritten": F.count_if(is_changed & is_valid_id("id")),
    }
    match_counts = (
        join_skewed(records, rules, keys, "inner", spread_by="row_ord")
        .groupBy(keys)
        .agg(*(count.alias(column) for column, count in count_aggs.items()))
    )
    outcome = (
        F.when(F.col("targets") == 0, "unusable")
        .when(F.col("targets") > 1, "conflict")
        .when(F.col("matched") == 0, "unmatched")
        .otherwise("applied")
    )
    return (
        join_null_safe(rules, match_counts, keys, "left")
        .fillna(0, list(count_aggs))
        .select(
            *keys,
            "targets",
            "matched",
            outcome.alias("outcome"),
            "changed",
            "valid_overwritten"
        )
    )


def count_corrections(corrections: DataFrame) -> DataFrame:
    """Count submitted rows and rows with a usable ID per program."""
    source = (
        F.col("source")
        if "source" in corrections.columns
        else F.lit(None).cast("string")
    )
    return (
        with_corrected_id(corrections)
        .groupBy(source.alias("source"))
        .agg(F.count("*").alias("sheet_rows"), F.count("new_id").alias("usable_rows"))
    )


def summarize_progress_by_program(
    records: DataFrame, decisions: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Count the IDs in review and unidentified entries per program, and how many of each are resolved.

    An ID is resolved by any decision that references it, and an entry by a single valid ID for its name.
    """
    participants = materialize(build_participants(records, attendance()))
    decided_rows = trim_cells(decisions).filter(F.col("decision") != "")
    decided_ids = decided_rows.select(
        F.explode(F.array(*ALERT_KEYS)).alias("id"), F.lit(1).alias("ids_decided")
    )
    review_ids = (
        classify_participants(participants, ids_in_review(participants))
        .filter(F.col("status") == IN_REVIEW)
        .join(decided_ids.distinct(), "id", "left")
        .select(F.explode("attendance.source").alias("source"), "ids_decided")
        .withColumn("ids_in_review", F.lit(1))
    )
    entries = backfill(
        filter_invalid_ids(records), build_correction_rules(corrections)
    ).select(
        "source",
        F.lit(1).alias("invalid_entries"),
        F.when(is_valid_id("id"), 1).alias("entries_identified"),
    )
    count_columns = (
        "ids_in_review",
        "ids_decided",
        "invalid_entries",
        "entries_identified",
    )
    return (
        union_by_name([review_ids, entries])
        .groupBy("source")
        .agg(*(F.count(column).alias(column) for column in count_columns))
    )


def get_latest_decisions(*sheets: DataFrame) -> DataFrame:
    """Return the latest non-null decision for each ID pair across all sheets."""
    columns = (*ANSWER_COLUMNS, *_DECISION_STAMP)
    decisions = trim_cells(
        union_by_name([sheet.select(*ALERT_KEYS, *columns) for sheet in sheets])
    )
    return (
        decisions.filter(F.col("decision").isNotNull())
        .groupBy(*ALERT_KEYS)
        .agg(F.max_by(F.struct(*columns), F.struct(*_DECISION_STAMP)).alias("latest"))
        .select(*ALERT_KEYS, "latest.*")
    )


def join_alerts_with_decisions(alerts: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return current alerts as ``open`` or ``decided``, and decisions without a matching alert as ``stale``."""
    state = (
        F.when(F.col("decision").isNull(), "open")
        .when(F.col("alert_type").isNull(), "stale")
        .otherwise("decided")
    )
    return join_null_safe(alerts, decisions, ALERT_KEYS, "full").withColumn(
        "state", state
    )
