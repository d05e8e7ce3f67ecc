"""Readers for returned review sheets, in the various formats that spreadsheet applications save.

Inputs may be workbooks or comma-, semicolon- or tab-delimited files in UTF-8 or Windows-1252, and their columns
may have been reordered or dropped. Columns are matched by their Spanish or English heading, and every cell is
read as a trimmed string.

Every record is either loaded or quarantined. The job fails if a file cannot be reconciled.
"""

import logging
from collections.abc import Mapping, Sequence
from functools import partial
from urllib.parse import unquote, urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroll.errors import (
    MalformedRecordError,
    MissingColumnError,
    MissingInputError,
    FileReconciliationError,
)
from tallyroll.operators.records import union_by_name
from tallyroll.operators.sizing import coalesce_if_tiny
from tallyroll.session import run_concurrently
from tallyroll.sources import csv_records, grids, workbooks
from tallyroll.sources.dataset import read_files_recursively
from tallyroll.storage.scratch import materialize
from tallyroll.storage.sheets import Sheet
from tallyroll.storage.tables import Table
from tallyroll.vocabulary import COLUMN_HEADERS

# Source metadata columns attached to every loaded row.
ORIGIN_COLUMNS = ("file", "record_no", "separator")

# The (required, optional) columns of each sheet.
DECISION_COLUMNS = ("id_1", "id_2", "decision"), (
    "alert_key",
    "decision_row",
    "alert_type",
    "correct_id",
    "comments",
)
CORRECTION_COLUMNS = ("name", "id"), ("source", "row_ord")

_WORKBOOK_EXTENSIONS = "xlsx xlsm"

# These spreadsheet formats raise an error, because skipping such a file would silently lose its answers.
_UNSUPPORTED_EXTENSIONS = "xls xlsb ods fods numbers"

log = logging.getLogger(__name__)


def read_decisions(
    spark: SparkSession,
    path: str,
    quarantine: Table | None = None,
    account: Table | None = None,
) -> DataFrame:
    """Read the alert queue completed by analysts."""
    return read_returned_sheet(
        spark, path, *DECISION_COLUMNS, quarantine, account
    ).drop(*ORIGIN_COLUMNS)


def read_corrections(
    spark: SparkSession,
    path: str,
    quarantine: Table | None = None,
    account: Table | None = None,
) -> DataFrame:
    """Read the invalid-ID queue completed by field staff. The program and row number columns are optional."""
    return read_returned_sheet(
        spark, path, *CORRECTION_COLUMNS, quarantine, account
    ).drop(*ORIGIN_COLUMNS)


def read_returned_sheet(
    spark: SparkSession,
    path: str,
    required: Sequence[str],
    optional: Sequence[str] = (),
    quarantine: Table | None = None,
    account: Table | None = None,
) -> DataFrame:
    """Read a .csv, .tsv, .xlsx or .xlsm file, a folder of them, or the latest version of a ``Sheet``.

    Each row includes ``ORIGIN_COLUMNS``: its file, its position after the header, and the file's delimiter (null
    for workbooks). The job fails if a file lacks a ``required`` column, uses an unsupported spreadsheet format or
    UTF-16, or has a duplicate of a requested heading, since either column could hold the answers. An ``optional``
    column is returned if any file has it, and is null for the other files.

    Records with an unclosed or stray quote, or whose field count differs from the header's, are written to
    ``quarantine`` with their file, position, first line, raw text and reason. Without that table they fail the job.
    ``account`` receives a manifest with one row per file: lines read and used, and records found, loaded and
    quarantined.

    Record-like lines inside a quoted cell may be real records enclosed by two stray quotes. The cell is loaded
    unchanged with a warning, and the manifest reports ``enclosed_lines`` and the line of the first affected record.
    """
    sheet = Sheet(spark, path)
    columns = [*required, *optional]
    folder = sheet.latest_folder() if sheet.exists() else path
    aliases = {column: (COLUMN_HEADERS[column], column) for column in columns}
    file_types = csv_records.EXTENSIONS, _WORKBOOK_EXTENSIONS, _UNSUPPORTED_EXTENSIONS
    csv_df, workbook_df, unsupported_df = (
        read_files_recursively(spark, folder, exts) for exts in file_types
    )
    if unsupported := unsupported_df.inputFiles():
        raise FileReconciliationError(
            f"{unquote(min(unsupported))} cannot be read; save it as .xlsx or .csv instead"
        )
    csv_files = csv_df.inputFiles()
    workbook_files = workbook_df.inputFiles()
    readers = []
    if csv_files:
        readers.append(
            lambda: materialize(csv_records.read_records(spark, folder, aliases))
        )
    if workbook_files:
        readers.append(lambda: _read_workbook_grid(workbook_df, aliases))
    if not readers:
        raise MissingInputError(f"no .csv or .xlsx file at {path}")

    grid = union_by_name(run_concurrently(*readers))
    records = grid.filter(~grids.is_header()).withColumnRenamed("row_no", "record_no")
    malformed_df = records.select(
        "file", "record_no", "line_no", "record", "reason"
    ).filter(F.col("reason").isNotNull())
    writes = [
        partial(
            account.replace if account else materialize,
            _build_file_manifest(coalesce_if_tiny(grid), aliases),
        )
    ]
    manifest, *_ = run_concurrently(
        *writes, *([partial(quarantine.replace, malformed_df)] if quarantine else [])
    )

    present_columns, num_quarantined = _validate_files(
        manifest, [*csv_files, *workbook_files], required, optional
    )
    if num_quarantined and not quarantine:
        file, record_no, _, record, reason = malformed_df.first()
        raise MalformedRecordError(
            f"record {record_no} of {unquote(file)} is malformed ({reason}): {record[:200]}"
        )
    if num_quarantined:
        log.warning(
            "%d records of %s are malformed and left out; see %s",
            num_quarantined,
            path,
            quarantine.path,
        )
    return records.filter(F.col("reason").isNull()).select(
        *present_columns, *ORIGIN_COLUMNS
    )


def _read_workbook_grid(
    df: DataFrame, aliases: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Decode workbooks into a grid like that of CSV files, with the CSV-only columns set to null.

    A workbook has no lines or malformed records: it either decodes in full or is unreadable.
    """
    grid = workbooks.decode(
        df.select(F.col("_metadata.file_path").alias("file_id"), "content"),
        aliases,
        required=(),
    )
    null_columns = {
        **dict.fromkeys(
            ("separator", "encoding", "record", "reason"), F.lit(None).cast("string")
        ),
        **dict.fromkeys(
            ("lines_read", "lines", "line_no", "enclosed"), F.lit(None).cast("long")
        ),
    }
    return (
        grid.withColumnRenamed("file_id", "file")
        .withColumns(null_columns)
        .drop("other_cells")
    )


def _build_file_manifest(
    grid: DataFrame, aliases: Mapping[str, Sequence[str]]
) -> DataFrame:
    is_record = ~grids.is_header()
    is_malformed = F.col("reason").isNotNull()
    missing_columns = [
        F.when(grids.position_of(*headings).isNull(), column)
        for column, headings in aliases.items()
    ]
    has_header = F.col("headings").isNotNull() & ~is_malformed
    record_counts = [
        F.max(column) for column in ("row_count", "row_no") if column in grid.columns
    ]
    enclosed_lines = F.when(~is_malformed, F.col("enclosed"))
    matched = F.filter(
        "headings",
        lambda heading: heading.isin(
            [name for names in aliases.values() for name in names]
        ),
    )
    duplicate_headings = F.filter(
        matched, lambda heading, index: F.array_position(matched, heading) <= index
    )
    return grid.groupBy("file", "separator", "encoding", "lines_read").agg(
        F.sum("lines").alias("lines_used"),
        F.coalesce(*record_counts).alias("records"),
        F.count_if(is_record & ~is_malformed).alias("loaded"),
        F.count_if(is_record & is_malformed).alias("quarantined"),
        F.max(F.when(has_header, F.array_compact(F.array(*missing_columns)))).alias(
            "missing_columns"
        ),
        F.min(F.array_min(duplicate_headings)).alias("repeated_heading"),
        F.zeroifnull(F.sum(enclosed_lines)).alias("enclosed_lines"),
        F.min(F.when(enclosed_lines > 0, F.col("line_no"))).alias(
            "first_enclosing_line"
        ),
    )


def _validate_files(
    manifest: DataFrame,
    input_files: list[str],
    required: Sequence[str],
    optional: Sequence[str],
) -> tuple[list[str], int]:
    """Raise if any file is invalid. Otherwise return the columns present in any file and the quarantined count."""

    def first_file_where(condition: Column) -> Column:
        return F.min(F.when(condition, F.col("file")))

    def first_file_and_value(column: str) -> Column:
        return F.min(
            F.when(
                F.col(column).isNotNull(),
                F.struct("file", F.col(column).alias("value")),
            )
        )

    error_checks = {
        "is in UTF-16; save it as .xlsx or as CSV in UTF-8 instead": F.col("encoding")
        == csv_records.UTF_16,
        "has no header that can be read": F.col("missing_columns").isNull(),
        "has lines that belong to no record; was it saved meanwhile?": F.col(
            "lines_read"
        )
        != F.col("lines_used"),
        "has records that were neither loaded nor quarantined": F.expr(
            "records != loaded + quarantined"
        ),
    }
    missing_checks = {
        column: F.array_contains("missing_columns", column)
        for column in (*required, *optional)
    }
    (
        num_files,
        num_quarantined,
        duplicate,
        num_enclosed,
        enclosing,
        invalid_files,
        missing_in,
        presence,
    ) = (
        coalesce_if_tiny(manifest)
        .agg(
            F.count("*"),
            F.sum("quarantined"),
            first_file_and_value("repeated_heading"),
            F.sum("enclosed_lines"),
            first_file_and_value("first_enclosing_line"),
            F.array(*map(first_file_where, error_checks.values())),
            F.array(*map(first_file_where, missing_checks.values())),
            F.array(
                *(F.bool_or(~is_missing) for is_missing in missing_checks.values())
            ),
        )
        .first()
    )

    for message, file in zip(error_checks, invalid_files, strict=True):
        if file:
            raise FileReconciliationError(f"{unquote(file)} {message}")
    if duplicate:
        raise FileReconciliationError(
            f"{unquote(duplicate.file)} has several columns headed {duplicate.value}"
        )
    if num_enclosed:
        location = f"the record at line {enclosing.value} of {unquote(enclosing.file)}"
        log.warning(
            "%d lines within quoted cells look like records; check for stray quotes in %s",
            num_enclosed,
            location,
        )
    if num_files < len(input_files):
        read_paths = {
            urlparse(row.file).path for row in manifest.select("file").collect()
        }
        empty_file = min(
            file for file in input_files if urlparse(file).path not in read_paths
        )
        raise FileReconciliationError(f"{unquote(empty_file)} is empty")
    for column, file, is_present in zip(
        missing_checks, missing_in, presence, strict=True
    ):
        if file and column in required:
            raise MissingColumnError(
                f"{unquote(file)} has no column {column!r} ({COLUMN_HEADERS[column]})"
            )
        if file and is_present:
            log.warning(
                "%s has no column %r, though other files do; it is read as null",
                unquote(file),
                column,
            )
    return [
        column
        for column, is_present in zip(missing_checks, presence, strict=True)
        if is_present
    ], num_quarantined
