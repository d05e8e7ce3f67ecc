"""Report the outcome of every returned answer, so that an empty or corrupted sheet is never mistaken for success.

The rows of both sheets are unioned as *answers*. Each gets the first of the ``OUTCOMES`` that applies:

* ``no_rule``: it requests no change;
* ``rounded``: its target is a number that a spreadsheet has rounded, which would merge different people;
* ``conflict``: other answers in the same pass map its ID or name to a different target;
* ``unmatched``: it matches no queued alert, its IDs differ from its alert's, or it matches no entry when its pass starts;
* ``no_change``: the matching entries need no change;
* ``applied``: it changes entries. This is the only outcome that does.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyroll.functions.spreadsheets import is_rounded
from tallyroll.operators.corrections import (
    ID_COLUMNS_BY_PASS,
    get_correction_join_keys,
    resolve_targets,
    with_corrected_id,
    with_replacement,
)
from tallyroll.operators.joins import join_null_safe, join_skewed
from tallyroll.operators.reconciliation import ALTERED, UNMATCHED
from tallyroll.operators.records import union_by_name
from tallyroll.storage.scratch import materialize

DECISIONS = "decisions"
CORRECTIONS = "corrections"
NO_RULE = "no_rule"
ROUNDED = "rounded"
CONFLICT = "conflict"
NO_CHANGE = "no_change"
APPLIED = "applied"
OUTCOMES = (NO_RULE, ROUNDED, CONFLICT, UNMATCHED, NO_CHANGE, APPLIED)

# Outcomes that need manual review, and the rejection reasons for rows that match no alert.
REJECTED_OUTCOMES = (ROUNDED, CONFLICT, UNMATCHED)
NOT_IN_QUEUE = "not_in_queue"
IDS_ALTERED = "ids_altered"

NOTHING_TO_APPLY = "this sheet holds nothing to apply"

_PASSES_BY_SHEET = {DECISIONS: (1, 2), CORRECTIONS: (3,)}


def union_answers(decisions: DataFrame, corrections: DataFrame) -> DataFrame:
    """Union both sheets, adding ``sheet``, ``pass_no``, ``new_id`` and, where already known, ``outcome``.

    Decisions processed by ``reconcile_decisions`` carry the stored IDs, which are always trusted.
    Corrections flagged by ``mark_unedited`` request no change.
    """
    new_id = F.col("new_id")
    raw_outcome = F.when(new_id.isNull() | (new_id == ""), NO_RULE).when(
        is_rounded(new_id), ROUNDED
    )
    is_unmatched = F.col("pass_no").isNotNull() & F.col("state").isin(
        UNMATCHED, ALTERED
    )
    reconciled_outcome = F.when(is_unmatched, UNMATCHED).when(new_id.isNull(), NO_RULE)
    edit_outcome = F.when(F.col("is_unedited"), NO_RULE).otherwise(raw_outcome)
    decision_columns = {
        "sheet": F.lit(DECISIONS),
        "outcome": reconciled_outcome if "state" in decisions.columns else raw_outcome,
    }
    correction_columns = {
        "sheet": F.lit(CORRECTIONS),
        "pass_no": F.lit(3),
        "outcome": (
            edit_outcome if "is_unedited" in corrections.columns else raw_outcome
        ),
    }
    return union_by_name(
        [
            with_replacement(decisions).withColumns(decision_columns),
            with_corrected_id(corrections).withColumns(correction_columns),
        ]
    )


def build_rules(answers: DataFrame) -> DataFrame:
    """Build the rules for all three passes from the answers that have no outcome yet."""
    return resolve_targets(
        answers.filter(F.col("outcome").isNull()), _rule_keys(answers)
    )


def split_rules(rules: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into the decision rules and correction rules expected by ``corrections.apply_rules_with_lineage``."""
    is_decision = F.col("pass_no").isin(*_PASSES_BY_SHEET[DECISIONS])
    return rules.filter(is_decision).drop(
        *get_correction_join_keys(rules)
    ), rules.filter(~is_decision).drop("pass_no", "old_id")


def evaluate_answers(
    answers: DataFrame, rules: DataFrame, lineage: DataFrame, spread_by: str
) -> DataFrame:
    """Fill in every ``outcome`` and add ``entries``, the number of entries changed by the answer's rule.

    Duplicate answers each report the full count. ``lineage`` only needs to contain the entries that
    match a rule with a target.
    """
    keys = _rule_keys(answers)

    def build_pass_struct(pass_no: int) -> Column:
        is_decision_pass = F.lit(pass_no in _PASSES_BY_SHEET[DECISIONS])
        return F.struct(
            F.lit(pass_no).alias("pass_no"),
            F.when(is_decision_pass, F.col(ID_COLUMNS_BY_PASS[pass_no - 1])).alias(
                "old_id"
            ),
            *(
                F.when(~is_decision_pass, F.col(column)).alias(column)
                for column in get_correction_join_keys(answers)
            ),
            _is_changed_by(pass_no).alias("is_changed"),
        )

    pass_rows = lineage.select(
        "row_ord", F.inline(F.array(*map(build_pass_struct, (1, 2, 3))))
    )
    matched = join_skewed(
        pass_rows, rules.select(keys), keys, "left_semi", spread_by="row_ord"
    )
    change_counts = matched.groupBy(keys).agg(F.count_if("is_changed").alias("entries"))
    rule_stats = materialize(
        join_null_safe(rules.drop("new_id"), change_counts, keys, "left")
    )
    entries = F.col("entries")
    rule_outcome = (
        F.when(F.col("targets") > 1, CONFLICT)
        .when(entries.isNull(), UNMATCHED)
        .when(entries == 0, NO_CHANGE)
    )
    is_unresolved = F.col("outcome").isNull()
    return (
        join_skewed(
            answers.filter(is_unresolved), rule_stats, keys, spread_by=spread_by
        )
        .unionByName(answers.filter(~is_unresolved), allowMissingColumns=True)
        .withColumn("outcome", F.coalesce("outcome", rule_outcome, F.lit(APPLIED)))
        .withColumn(
            "entries", F.when(F.col("outcome") == APPLIED, entries).otherwise(0)
        )
        .drop("targets", "is_unedited")
    )


def get_rejected_answers(evaluated: DataFrame) -> DataFrame:
    """Return the answers whose change could not be applied or that match no alert, with a rejection ``reason``."""
    state = F.col("state") if "state" in evaluated.columns else F.lit(None)
    outcome = F.col("outcome")
    state_reason = F.when(state == UNMATCHED, NOT_IN_QUEUE).when(
        state == ALTERED, IDS_ALTERED
    )
    reason = state_reason.when(outcome.isin(*REJECTED_OUTCOMES), outcome)
    return (
        evaluated.select(reason.alias("reason"), "*")
        .filter(F.col("reason").isNotNull())
        .drop("outcome", "entries")
    )


def receipt(evaluated: DataFrame, lineage: DataFrame) -> DataFrame:
    """Count ``sheet_rows`` and distinct ``entries_changed`` per ``sheet`` and ``outcome``, including zero counts.

    A ``notice`` is set for any sheet with no applied rows.
    """
    changed_by = [
        F.when(_is_changed_by(*passes), sheet)
        for sheet, passes in _PASSES_BY_SHEET.items()
    ]
    changed_entries = lineage.select(
        F.explode(F.array(*changed_by)).alias("sheet")
    ).dropna()
    combined = union_by_name([evaluated.select("sheet", "outcome"), changed_entries])

    def build_summary_row(sheet: str, outcome: str) -> Column:
        row_count, changed_count = (
            F.count_if((F.col("sheet") == sheet) & F.col("outcome").eqNullSafe(value))
            for value in (outcome, None)
        )
        return F.struct(
            F.lit(sheet).alias("sheet"),
            F.lit(outcome).alias("outcome"),
            row_count.alias("sheet_rows"),
            (changed_count if outcome == APPLIED else F.lit(0)).alias(
                "entries_changed"
            ),
        )

    summary = combined.agg(
        F.array(
            *(
                build_summary_row(sheet, outcome)
                for sheet in _PASSES_BY_SHEET
                for outcome in OUTCOMES
            )
        ).alias("lines")
    )
    has_no_applied_rows = (F.col("outcome") == APPLIED) & (F.col("sheet_rows") == 0)
    return summary.select(F.inline("lines")).withColumn(
        "notice", F.when(has_no_applied_rows, NOTHING_TO_APPLY)
    )


def _rule_keys(answers: DataFrame) -> list[str]:
    return ["pass_no", "old_id", *get_correction_join_keys(answers)]


def _is_changed_by(*passes: int) -> Column:
    before, after = (
        [ID_COLUMNS_BY_PASS[pass_no + offset] for pass_no in passes]
        for offset in (-1, 0)
    )
    return F.array(*before) != F.array(*after)
