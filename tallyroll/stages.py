"""The three stages of a review cycle: audit, correct and report.

Manual review of the queues between stages can take days. Each stage therefore persists everything
the next one needs in a ``Workspace``, so the next stage can run in a separate Spark application.
"""

import logging
from contextlib import nullcontext
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyroll.errors import ConflictingRulesError
from tallyroll.operators import corrections as passes
from tallyroll.operators import receipts, summaries
from tallyroll.operators.alerts import (
    alert_queue,
    format_review_queue,
    expand_alert_names,
    shared_id_alerts,
    get_shared_id_names,
    typo_alerts,
    filter_shared_ids,
)
from tallyroll.operators.participants import (
    classify_participants,
    classify_and_sort_participants,
    build_id_usage,
    filter_multi_program,
    is_name_row,
    build_participants,
    report_order,
    aggregate_participants,
)
from tallyroll.operators.prefilter import split_by_keys
from tallyroll.operators.ranking import keeping_order
from tallyroll.operators.records import union_by_name, filter_invalid_ids
from tallyroll.operators.sizing import is_tiny, coalesce_if_tiny, use_all_cores
from tallyroll.session import run_concurrently
from tallyroll.sources import grids
from tallyroll.storage import filesystem
from tallyroll.storage.outputs import Outputs
from tallyroll.storage.scratch import materialize, scratch_scope
from tallyroll.storage.sheets import IfExists
from tallyroll.storage.tables import Table

STAGES = ("audit", "correct", "report")

log = logging.getLogger(__name__)


class Workspace(Outputs):
    """The output folder of one review cycle."""

    def __init__(self, spark: SparkSession, out_dir: str | None = None):
        super().__init__(spark, out_dir)

        self.records = self._table_of_entries("records")
        self.alerts = self.table("alerts")
        self.alert_names = self.table("alert_names")
        self.audit_counts = self.table("audit_counts")
        self.alert_sheet = self.sheet("alert_queue")
        self.names_sheet = self.sheet("alert_queue_names")
        self.invalid_sheet = self.sheet("invalid_id_queue")

        self.decision_files = self.table("decision_files")
        self.correction_files = self.table("correction_files")
        self.malformed_decisions = self.table("malformed_decisions")
        self.malformed_corrections = self.table("malformed_corrections")
        self.corrected_records = self._table_of_entries("corrected_records")
        self.conflicts = self.table("conflicts")
        self.change_log = self.table("id_changes")
        self.answers = self.table("answers")
        self.answers_set_aside = self.table("answers_set_aside")
        self.receipt = self.table("receipt")

        self.participants = self.table("participants")
        self.multi_program = self.table("multi_program")
        self.summary = self.table("summary")
        self.program_split = self.table("program_split")
        self.status_shares = self.table("status_shares")
        self.participant_sheet = self.sheet("deliverables/participants")
        self.multi_program_sheet = self.sheet("deliverables/multi_program")
        self.summary_sheet = self.sheet("deliverables/summary")
        self.receipt_sheet = self.sheet("deliverables/receipt")

    def check_queues(self, if_exists: IfExists) -> None:
        """Check that both queues are writable, to fail fast before doing any work or modifying either one."""
        self.alert_sheet.check_writable(if_exists)
        self.invalid_sheet.check_writable(if_exists)

    def is_complete(self, stage: str) -> bool:
        """Return whether ``stage`` has completed since its upstream stages last completed."""
        completed_stages = self._finished_stages()
        last_run = {name: index for index, name in enumerate(completed_stages)}
        runs = [last_run.get(name, -1) for name in STAGES[: STAGES.index(stage) + 1]]
        return runs[0] >= 0 and runs == sorted(runs)

    def mark_complete(self, stage: str) -> None:
        """Record that every output of ``stage`` has been written."""
        sequence_number = len(self._finished_stages())
        filesystem.touch(
            self.spark, f"{self.path}/finished_stages/{sequence_number:06d}-{stage}"
        )

    def _table_of_entries(self, name: str) -> Table:
        """Return a table for full roster data, using Zstandard as it compresses far better than Spark's default."""
        return Table(self.spark, f"{self.path}/{name}", codec="zstd")

    def _finished_stages(self) -> list[str]:
        markers = filesystem.children(self.spark, f"{self.path}/finished_stages")
        return [marker.rpartition("-")[2] for marker in sorted(markers)]


class ReturnedSheets(NamedTuple):
    """The two review queues, as completed by analysts and field staff."""

    decisions: DataFrame
    corrections: DataFrame


def audit(
    records: DataFrame, workspace: Workspace, if_exists: IfExists = IfExists.REFUSE
) -> DataFrame:
    """Write the records, their alerts and their distinct ID count, and export both review queues.

    Returns the uncorrected participant table, which can be passed directly to ``report``.
    """
    workspace.check_queues(if_exists)
    stored_df = workspace.records.replace(records)
    participants = _write_alerts(stored_df, workspace)
    entry_count = F.zeroifnull(F.sum("occurrences")).alias("entries")
    counts = coalesce_if_tiny(participants).agg(
        entry_count, F.count("*").alias("unique_ids")
    )
    run_concurrently(
        lambda: _export_review_queues(stored_df, workspace, if_exists),
        lambda: workspace.audit_counts.replace(counts),
    )
    workspace.mark_complete("audit")
    return participants


def correct(
    records: DataFrame,
    sheets: ReturnedSheets,
    workspace: Workspace,
    *,
    strict: bool = False,
    only_invalid: bool = False,
    log_changes: bool = False,
) -> DataFrame:
    """Apply both review sheets, and return the stored corrected records.

    Keys with conflicting targets are skipped and written to the conflicts table; with ``strict`` they fail
    the stage. With ``only_invalid``, field staff corrections never overwrite valid IDs. With
    ``log_changes``, every ID change is also written to the change log.
    """
    id_rules, name_rules = run_concurrently(
        lambda: materialize(passes.decision_rules(sheets.decisions)),
        lambda: materialize(passes.build_correction_rules(sheets.corrections)),
    )
    conflicts = _check_conflicts(id_rules, name_rules, workspace, strict)
    lineage = passes.apply_rules_with_lineage(
        records, id_rules, name_rules, only_invalid
    )
    writes = {
        workspace.corrected_records: passes.drop_lineage_columns(lineage),
        workspace.conflicts: conflicts,
    }
    if log_changes:
        writes[workspace.change_log] = passes.change_log(lineage)
    run_concurrently(*(partial(table.replace, df) for table, df in writes.items()))
    workspace.mark_complete("correct")
    return workspace.corrected_records.read()


def correct_with_receipt(
    records: DataFrame,
    sheets: ReturnedSheets,
    workspace: Workspace,
    *,
    strict: bool,
    only_invalid: bool,
) -> DataFrame:
    """Like ``correct``, but for sheets read from files. Returns the stored receipt; see ``operators.receipts``.

    Rounded IDs are never applied. Also writes every answer with its outcome, the rejected answers and
    the ID change log. Logs a warning for any sheet with no applied rows.
    """
    answers = materialize(receipts.union_answers(*sheets))
    rules = materialize(receipts.build_rules(coalesce_if_tiny(answers)))
    id_rules, name_rules = receipts.split_rules(rules)
    conflicts = _check_conflicts(id_rules, name_rules, workspace, strict)
    matched_df, unmatched_df = passes.apply_rules_with_lineage_split(
        records, id_rules, name_rules, only_invalid
    )
    lineage, *_ = run_concurrently(
        lambda: materialize(
            matched_df.select(
                "row_ord",
                *passes.get_correction_join_keys(rules),
                *passes.ID_COLUMNS_BY_PASS,
            )
        ),
        lambda: workspace.corrected_records.replace(
            passes.drop_lineage_columns(matched_df.unionByName(unmatched_df))
        ),
        lambda: workspace.conflicts.replace(conflicts),
    )
    evaluated_df = workspace.answers.replace(
        receipts.evaluate_answers(answers, rules, lineage, spread_by="record_no")
    )
    receipt, *_ = run_concurrently(
        lambda: workspace.receipt.replace(receipts.receipt(evaluated_df, lineage)),
        lambda: workspace.answers_set_aside.replace(
            receipts.get_rejected_answers(evaluated_df)
        ),
        lambda: workspace.change_log.replace(passes.change_log(lineage)),
    )
    workspace.receipt_sheet.write(receipt, IfExists.REPLACE)
    _log_receipt(receipt, workspace)
    workspace.mark_complete("correct")
    return receipt


def report(
    participants: DataFrame,
    alerts: DataFrame | None,
    workspace: Workspace,
    as_sheets: bool = False,
) -> None:
    """Classify a stored participant table against ``alerts``, and write the deliverables.

    Participants are sorted once, and counts are observed during the write. With ``as_sheets``, the three
    staff-facing deliverables are also exported as CSV.
    """
    if is_single_file := is_tiny(participants):
        sorted_df = (
            classify_participants(participants, alerts)
            .coalesce(1)
            .orderBy(report_order())
        )
    else:
        sorted_df = classify_and_sort_participants(participants, alerts)
    # A single file preserves row order when read back, so nothing needs caching for the later writes.
    with (
        nullcontext(sorted_df) if is_single_file else keeping_order(sorted_df)
    ) as ordered_df:
        observation = Observation()
        stored_df = workspace.participants.replace(
            ordered_df.observe(
                observation,
                *summaries.participation_count_aggs(),
                *summaries.status_count_aggs(),
            )
        )
        classified_df = stored_df.coalesce(1) if is_single_file else ordered_df
        counts = workspace.spark.range(1, numPartitions=1).select(
            *(
                F.lit(count).cast("long").alias(name)
                for name, count in observation.get.items()
            )
        )
        multi_program_df = filter_multi_program(classified_df).drop("status")
        metrics = summaries.build_summary_metrics(counts)
        tables = {
            workspace.multi_program: multi_program_df,
            workspace.summary: metrics,
            workspace.program_split: summaries.program_split(counts),
            workspace.status_shares: summaries.status_shares(counts),
        }
        sheets = {
            workspace.participant_sheet: classified_df,
            workspace.multi_program_sheet: multi_program_df,
            workspace.summary_sheet: metrics.drop("position"),
        }
        run_concurrently(
            *(partial(table.replace, df) for table, df in tables.items()),
            *(
                partial(sheet.write, df, IfExists.REPLACE)
                for sheet, df in sheets.items()
                if as_sheets
            ),
        )
    workspace.mark_complete("report")


def write_corrected_reports(workspace: Workspace, as_sheets: bool = False) -> None:
    """Run ``report`` on the stored corrected records, using the alerts that were sent to the analysts."""
    with scratch_scope():
        participants = materialize(
            build_participants(workspace.corrected_records.read())
        )
        report(
            participants,
            coalesce_if_tiny(workspace.alerts.read()),
            workspace,
            as_sheets,
        )


def run_full_cycle(
    records: DataFrame,
    sheets: ReturnedSheets | None,
    workspace: Workspace,
    if_exists: IfExists,
) -> None:
    """Write the queues and the deliverables in one run, correcting the records if ``sheets`` is provided.

    There is no manual review step, so the stages overlap and the uncorrected records are not stored.
    """
    workspace.check_queues(if_exists)
    repartitioned_df = use_all_cores(records, "row_ord")
    with scratch_scope():
        if sheets is None:
            participants = _write_alerts(repartitioned_df, workspace)
        else:
            _, participants = run_concurrently(
                lambda: _write_alerts(repartitioned_df, workspace),
                lambda: materialize(
                    build_participants(correct(repartitioned_df, sheets, workspace))
                ),
            )
        run_concurrently(
            lambda: _export_review_queues(records, workspace, if_exists),
            lambda: report(
                participants, coalesce_if_tiny(workspace.alerts.read()), workspace
            ),
        )


def _check_conflicts(
    id_rules: DataFrame, name_rules: DataFrame, workspace: Workspace, strict: bool
) -> DataFrame:
    """Return the keys with multiple targets in any pass. With ``strict``, write them and raise if there are any."""
    conflicts = union_by_name(
        [
            passes.conflicts(id_rules),
            passes.conflicts(name_rules).withColumn("pass_no", F.lit(3)),
        ]
    )
    if strict and (example := conflicts.first()):
        workspace.conflicts.replace(conflicts)
        raise ConflictingRulesError(
            f"the sheets contradict themselves, as in {example}; see {workspace.conflicts.path}"
        )
    return conflicts


def _log_receipt(receipt: DataFrame, workspace: Workspace) -> None:
    for sheet, outcome, sheet_rows, entries_changed, notice in receipt.collect():
        if notice:
            log.warning("%s: %s", sheet, notice)
        elif outcome == receipts.APPLIED:
            log.info(
                "%s: %d rows applied, %d entries changed",
                sheet,
                sheet_rows,
                entries_changed,
            )
        elif outcome in receipts.REJECTED_OUTCOMES and sheet_rows:
            log.warning(
                "%s: %d rows %s; see %s",
                sheet,
                sheet_rows,
                outcome,
                workspace.answers_set_aside.path,
            )


def _write_alerts(records: DataFrame, workspace: Workspace) -> DataFrame:
    """Write the alerts, and return the participant table they were derived from.

    A placeholder ID has too many names to read in one cell, so the names of all shared IDs are also
    written to ``alert_names`` as rows.
    """
    usage, participants = _materialize_usage_and_participants(records)

    def process_shared_ids() -> DataFrame:
        names = workspace.alert_names.replace(get_shared_id_names(usage, participants))
        return materialize(shared_id_alerts(coalesce_if_tiny(names)))

    workspace.alerts.replace(
        alert_queue(
            *run_concurrently(lambda: typo_alerts(participants), process_shared_ids)
        )
    )
    return participants


def _materialize_usage_and_participants(
    records: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Materialize ``build_id_usage`` rows covering at least the names of all shared IDs, and the participant table."""
    if is_tiny(records):
        usage = materialize(build_id_usage(records))
        return usage, materialize(aggregate_participants(usage))
    participants = materialize(build_participants(records))
    shared_id_records, _ = split_by_keys(
        records, filter_shared_ids(participants).select("id")
    )
    return (
        materialize(build_id_usage(shared_id_records).filter(is_name_row())),
        participants,
    )


def _export_review_queues(
    records: DataFrame, workspace: Workspace, if_exists: IfExists
) -> None:
    alerts = coalesce_if_tiny(workspace.alerts.read())
    names = coalesce_if_tiny(expand_alert_names(alerts, workspace.alert_names.read()))
    names = names.orderBy(F.asc_nulls_last("id_1"), "position").drop("position")
    invalid_df = filter_invalid_ids(records)
    if "other_cells" in invalid_df.columns:
        invalid_df = grids.add_extra_columns(
            invalid_df, grids.collect_extra_headings(invalid_df, "other_cells.heading")
        )
    run_concurrently(
        lambda: workspace.alert_sheet.write(format_review_queue(alerts), if_exists),
        lambda: workspace.names_sheet.write(names, IfExists.REPLACE),
        lambda: workspace.invalid_sheet.write(invalid_df, if_exists),
    )
