"""Jobs that run the review cycle, stage by stage or end to end."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tallyroll import stages
from tallyroll.operators.alerts import ids_in_review
from tallyroll.operators.participants import build_participants
from tallyroll.session import run_concurrently
from tallyroll.sources import workbooks
from tallyroll.sources.dataset import (
    load_corrections,
    load_decisions,
    load_records,
    load_repartitioned_records,
    load_workbooks_and_programs,
)
from tallyroll.stages import STAGES, ReturnedSheets, Workspace
from tallyroll.storage.scratch import frees_scratch, materialize
from tallyroll.storage.sheets import IfExists

log = logging.getLogger(__name__)


@frees_scratch
def audit_rosters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    if_exists: IfExists = IfExists.REFUSE,
) -> DataFrame:
    """Clean and store the rosters, write both review queues, and return the alert queue."""
    workspace = Workspace(spark, out_dir)
    stages.audit(load_repartitioned_records(spark, data_dir), workspace, if_exists)
    return workspace.alerts.read().drop("alert_key")


@frees_scratch
def correct_records(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Apply analyst decisions, then field staff ID corrections, and store the corrected records."""
    records = load_repartitioned_records(spark, data_dir)
    sheets = _load_returned_sheets(spark, data_dir)
    corrected = stages.correct(
        records, sheets, Workspace(spark, out_dir), strict=strict
    )
    return corrected.select("row_ord", "source", "name", "id")


@frees_scratch
def id_change_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the corrected records and a log of every ID change, and return the change log."""
    workspace = Workspace(spark, out_dir)
    records = load_repartitioned_records(spark, data_dir)
    sheets = _load_returned_sheets(spark, data_dir)
    stages.correct(records, sheets, workspace, log_changes=True)
    return workspace.change_log.read()


@frees_scratch
def report_participants(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_sheets: bool = False,
) -> DataFrame:
    """Write the reports for the uncorrected rosters, and return the participant table."""
    workspace = Workspace(spark, out_dir)
    participants = materialize(
        build_participants(load_repartitioned_records(spark, data_dir))
    )
    stages.report(participants, ids_in_review(participants), workspace, as_sheets)
    return workspace.participants.read()


@frees_scratch
def executive_summary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    corrected: bool = False,
    if_exists: IfExists = IfExists.REFUSE,
) -> DataFrame:
    """Write the review queues and reports from raw rosters, and return the six summary metrics.

    With ``corrected``, the returned sheets are applied before counting. Participants are always
    classified using the alerts from the uncorrected rosters, since those are what analysts received.
    """
    workspace = Workspace(spark, out_dir)
    sheets = _load_returned_sheets(spark, data_dir) if corrected else None
    stages.run_full_cycle(load_records(spark, data_dir), sheets, workspace, if_exists)
    return workspace.summary.read()


def corrected_summary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    if_exists: IfExists = IfExists.REFUSE,
) -> DataFrame:
    """Run the cycle end to end, and return the six summary metrics after correction."""
    return executive_summary(
        spark, data_dir, out_dir, corrected=True, if_exists=if_exists
    )


def run_stages(
    spark: SparkSession, data_dir: str, out_dir: str, until: str = "report"
) -> list[str]:
    """Run the incomplete stages up to and including ``until``, and return their names.

    After the audit, each stage reads only stored tables. An exported review queue is never
    overwritten, even if the audit that wrote it did not finish.
    """
    workspace = Workspace(spark, out_dir)
    requested_stages = STAGES[: STAGES.index(until) + 1]
    pending_stages = [
        stage for stage in requested_stages if not workspace.is_complete(stage)
    ]
    if "audit" in pending_stages:
        stages.audit(
            load_repartitioned_records(spark, data_dir), workspace, IfExists.KEEP
        )
    if "correct" in pending_stages:
        stages.correct(
            workspace.records.read(), _load_returned_sheets(spark, data_dir), workspace
        )
    if "report" in pending_stages:
        stages.write_corrected_reports(workspace)
    return pending_stages


@frees_scratch
def resume_review_cycle(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the audit, resume the cycle from its stored output, and return the corrected participants.

    Stages that a previous run completed in ``out_dir`` are skipped.
    """
    workspace = Workspace(spark, out_dir)
    run_stages(spark, data_dir, workspace.path, until="audit")
    run_stages(spark, data_dir, workspace.path)
    return workspace.participants.read().drop("programs", "name_count")


@frees_scratch
def workbook_count_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    strict: bool = False,
    if_exists: IfExists = IfExists.REFUSE,
) -> DataFrame:
    """Write the review queues and reports from program workbooks, and return the summary metrics.

    A program without a workbook logs a warning or, with ``strict``, fails the run.
    """
    workspace = Workspace(spark, out_dir)
    workspace.check_queues(if_exists)
    workbook_files, programs = load_workbooks_and_programs(spark, data_dir)
    for missing in workbooks.missing_workbooks(workbook_files, programs, strict):
        log.warning("no workbook has been delivered: %s", missing)
    grid = workbooks.decode(workbooks.with_program(workbook_files, programs))
    records, _ = run_concurrently(
        lambda: workspace.records.replace(workbooks.as_records(grid)),
        lambda: workspace.table("rejected_files").replace(
            workbooks.rejected_files(grid)
        ),
    )
    stages.run_full_cycle(records, None, workspace, if_exists)
    return workspace.summary.read()


def _load_returned_sheets(spark: SparkSession, data_dir: str) -> ReturnedSheets:
    return ReturnedSheets(
        load_decisions(spark, data_dir), load_corrections(spark, data_dir)
    )
