"""File-based review cycle for teams that use workbooks and fill in the review queues manually."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyroll import stages
from tallyroll.errors import RosterError
from tallyroll.operators.field_answers import reconcile_corrections
from tallyroll.operators.reconciliation import reconcile_decisions
from tallyroll.operators.records import union_by_name, tag_source
from tallyroll.session import run_concurrently
from tallyroll.sources import workbooks
from tallyroll.sources.returned import (
    CORRECTION_COLUMNS,
    DECISION_COLUMNS,
    read_returned_sheet,
)
from tallyroll.stages import ReturnedSheets, Workspace
from tallyroll.storage.scratch import frees_scratch
from tallyroll.storage.sheets import IfExists


@frees_scratch
def start_review(
    spark: SparkSession,
    out_dir: str,
    rosters: Sequence[str],
    *,
    if_exists: IfExists = IfExists.REFUSE,
) -> DataFrame:
    """Audit roster workbooks, export the review queues, and return the uncorrected summary metrics.

    Each path in ``rosters`` is one program's workbook or folder of workbooks; the programs are labelled
    ``Base 1``, ``Base 2`` and so on. A missing file or an invalid roster fails the run.
    """
    workspace = Workspace(spark, out_dir)
    workspace.check_queues(if_exists)
    workbook_dfs = [
        tag_source(workbooks.store_from_folder(spark, path), f"Base {ordinal}", ordinal)
        for ordinal, path in enumerate(rosters, start=1)
    ]
    grid = workbooks.decode(union_by_name(workbook_dfs))
    if rejected := workbooks.rejected_files(grid).first():
        raise RosterError(
            f"{rejected.folder}/{rejected.file_name} is no roster: {rejected.reason}"
        )
    participants = stages.audit(workbooks.as_records(grid), workspace, if_exists)
    stages.report(participants, workspace.alerts.read(), workspace, as_sheets=True)
    return workspace.summary.read()


@frees_scratch
def finish_review(
    spark: SparkSession,
    out_dir: str,
    *,
    decisions: str | None = None,
    corrections: str | None = None,
    strict: bool = False,
    only_invalid: bool = True,
    restore_digits: bool = True,
) -> DataFrame:
    """Apply the filled-in queues to the audited records, and return the corrected summary metrics.

    Runs ``correct_from_files``, then writes the reports and also exports them as CSV files.
    Rerun it as more responses arrive.
    """
    options = {
        "strict": strict,
        "only_invalid": only_invalid,
        "restore_digits": restore_digits,
    }
    correct_from_files(
        spark, out_dir, decisions=decisions, corrections=corrections, **options
    )
    workspace = Workspace(spark, out_dir)
    stages.write_corrected_reports(workspace, as_sheets=True)
    return workspace.summary.read()


@frees_scratch
def correct_from_files(
    spark: SparkSession,
    out_dir: str,
    *,
    decisions: str | None = None,
    corrections: str | None = None,
    strict: bool = False,
    only_invalid: bool = True,
    restore_digits: bool = True,
) -> DataFrame:
    """Apply the filled-in queues to the stored records, and return a receipt covering all responses.

    The queues are read from their export paths, unless ``decisions`` or ``corrections`` points to
    other CSV or .xlsx files. Malformed records, rounded IDs and decisions whose IDs do not match their
    alert are rejected. By default, field staff corrections only replace invalid IDs.

    Each decision takes its IDs from the stored alert, regardless of spreadsheet reformatting, and unedited rows
    have no effect. Garbled names in field corrections are repaired and, with ``restore_digits``, digits dropped
    from an ID are restored from the same person's other records. This reconciliation is skipped only if the
    records were stored without an audit.
    """
    workspace = Workspace(spark, out_dir)
    records = workspace.records.read()
    decisions, corrections = (
        decisions or workspace.alert_sheet.path,
        corrections or workspace.invalid_sheet.path,
    )
    decision_outputs = workspace.malformed_decisions, workspace.decision_files
    correction_outputs = workspace.malformed_corrections, workspace.correction_files
    decisions_df, corrections_df = run_concurrently(
        lambda: read_returned_sheet(
            spark, decisions, *DECISION_COLUMNS, *decision_outputs
        ),
        lambda: read_returned_sheet(
            spark, corrections, *CORRECTION_COLUMNS, *correction_outputs
        ),
    )
    if workspace.alerts.exists():
        decisions_df = reconcile_decisions(decisions_df, workspace.alerts.read())
        corrections_df = reconcile_corrections(corrections_df, records, restore_digits)
    sheets = ReturnedSheets(decisions_df, corrections_df)
    return stages.correct_with_receipt(
        records, sheets, workspace, strict=strict, only_invalid=only_invalid
    )
