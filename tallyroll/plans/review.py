"""Jobs that process the review sheets returned by analysts and field staff, one sheet at a time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyroll.functions.text import blank_as_null
from tallyroll.operators import chains, feedback, field_answers, shared_ids
from tallyroll.operators import corrections as passes
from tallyroll.operators.records import union_by_name
from tallyroll.sources.dataset import (
    load_corrections,
    load_decisions,
    load_records,
    load_repartitioned_records,
    load_table,
)
from tallyroll.sources.returned import read_corrections, read_returned_sheet
from tallyroll.storage.outputs import Outputs
from tallyroll.storage.scratch import frees_scratch, materialize
from tallyroll.storage.sheets import IfExists
from tallyroll.storage.tables import Table

DECISION_SHEET_SCHEMA = (
    "decision_row bigint, id_1 string, id_2 string, alert_type string, "
    "decision string, correct_id string, comments string"
)


@frees_scratch
def decision_sheet_round_trip(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    if_exists: IfExists = IfExists.REFUSE,
) -> DataFrame:
    """Export the decision sheet to CSV and read it back, preserving every identifier."""
    sheet = Outputs(spark, out_dir).sheet("decision_sheet")
    schema = StructType.fromDDL(DECISION_SHEET_SCHEMA)
    sheet.write(load_decisions(spark, data_dir).select(schema.names), if_exists)
    return passes.trim_cells(sheet.read(schema))


@frees_scratch
def remap_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID remapping rules derived from analyst decisions, with conflicts flagged."""
    return feedback.summarize_rules(load_decisions(spark, data_dir))


@frees_scratch
def apply_decisions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Remap mistyped IDs using analyst decisions, and write conflicting IDs to ``conflicts``."""
    rules = materialize(passes.decision_rules(load_decisions(spark, data_dir)))
    Outputs(spark, out_dir).table("conflicts").replace(passes.conflicts(rules))
    remapped = passes.trace_decisions(load_records(spark, data_dir), rules)
    return remapped.select("row_ord", "old_id", "id")


@frees_scratch
def decision_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each row of the decision sheet was applied, with the reason if it was not."""
    return feedback.validate_decisions(
        load_decisions(spark, data_dir), load_records(spark, data_dir)
    )


@frees_scratch
def resolve_decision_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each remapped ID transitively to its final ID, flagging cycles and conflicts."""
    return chains.resolve_chains(load_decisions(spark, data_dir))


@frees_scratch
def apply_decision_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remap each entry to the final ID in its decision chain instead of applying a single hop.

    If the chain reaches a conflict or a cycle, the entry keeps its ID and ``state`` gives the reason.
    """
    remapped = chains.apply_chains(
        load_records(spark, data_dir), load_decisions(spark, data_dir)
    )
    return remapped.select("row_ord", "old_id", "id", "state")


@frees_scratch
def split_shared_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign analyst-provided IDs to people who share an ID, returning one row per entry."""
    remapped = shared_ids.split(
        load_records(spark, data_dir), load_decisions(spark, data_dir)
    )
    return remapped.select("row_ord", "name", "old_id", "id", "outcome")


@frees_scratch
def split_by_named_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split IDs like ``split_shared_ids``, also using the owner names provided by analysts."""
    owners = load_table(spark, data_dir, "shared_id_owners")
    remapped = shared_ids.split(
        load_records(spark, data_dir), load_decisions(spark, data_dir), owners
    )
    return remapped.select("row_ord", "name", "old_id", "id", "outcome")


def fill_in_ids(
    records: DataFrame,
    corrections: DataFrame,
    outputs: Outputs,
    only_invalid: bool = False,
) -> DataFrame:
    """Backfill IDs and return each entry's old and new ID. Names mapped to multiple IDs are written to ``conflicts``.

    Corrections are joined on name and program, or on name alone if they have no program column.
    """
    rules = materialize(passes.build_correction_rules(corrections))
    outputs.table("conflicts").replace(passes.conflicts(rules))
    backfilled = passes.backfill(
        records.withColumn("old_id", F.col("id")), rules, only_invalid
    )
    return backfilled.select("row_ord", "old_id", "id")


@frees_scratch
def backfill_ids(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill entry IDs from field corrections, matching on name and program."""
    records = load_records(spark, data_dir)
    corrections = load_corrections(spark, data_dir)
    return fill_in_ids(records, corrections, Outputs(spark, out_dir))


@frees_scratch
def backfill_invalid_only(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill like ``backfill_ids``, but never overwrite the valid ID of someone with the same name."""
    records = load_records(spark, data_dir)
    corrections = load_corrections(spark, data_dir)
    return fill_in_ids(records, corrections, Outputs(spark, out_dir), only_invalid=True)


@frees_scratch
def correction_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run field corrections, reporting conflicts, unmatched rows and valid IDs that would be overwritten."""
    corrections = load_corrections(spark, data_dir)
    return feedback.validate_corrections(corrections, load_records(spark, data_dir))


@frees_scratch
def found_id_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate IDs from field staff against the rosters (e.g. confirmed, missing digits, under another name, new)."""
    return field_answers.validate_returned_ids(
        load_corrections(spark, data_dir), load_records(spark, data_dir)
    )


@frees_scratch
def review_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize progress on both review queues per program to identify backlogs."""
    sheets = load_decisions(spark, data_dir), load_corrections(spark, data_dir)
    return feedback.summarize_progress_by_program(
        load_repartitioned_records(spark, data_dir), *sheets
    )


@frees_scratch
def count_returned_corrections(
    spark: SparkSession, path: str, out_dir: str | None = None
) -> DataFrame:
    """Count usable corrections per program in the files returned by field staff, and write the totals."""
    outputs = Outputs(spark, out_dir)
    counts = materialize(
        feedback.count_corrections(
            read_corrections(spark, path, *_get_quarantine_and_manifest_tables(outputs))
        )
    )
    totals = (
        F.zeroifnull(F.sum(column)).alias(column)
        for column in ("sheet_rows", "usable_rows")
    )
    outputs.table("correction_total").replace(counts.agg(*totals))
    return counts


@frees_scratch
def ingest_returned_decisions(
    spark: SparkSession, path: str, out_dir: str | None = None
) -> DataFrame:
    """Load the numbered rows of returned decision files into one table, and quarantine malformed records.

    Empty cells become null, and ``separator`` holds the delimiter of the row's source file.
    """
    outputs = Outputs(spark, out_dir)
    text_columns = ["id_1", "id_2", "decision", "correct_id", "comments"]
    rows = read_returned_sheet(
        spark,
        path,
        ["decision_row", *text_columns],
        (),
        *_get_quarantine_and_manifest_tables(outputs),
    )
    exprs = {
        "decision_row": F.col("decision_row").try_cast("long"),
        **{name: blank_as_null(name) for name in text_columns},
    }
    return (
        outputs.table("returned_decisions")
        .replace(rows.withColumns(exprs))
        .drop("file", "record_no")
    )


@frees_scratch
def recover_records(
    spark: SparkSession, path: str, columns: Sequence[str], out_dir: str | None = None
) -> DataFrame:
    """Write and return every record in either queue's returned files, keyed by ``file`` and ``record_no``.

    ``state`` is "loaded" (``columns`` are strings, or null if empty) or "quarantined" (``columns`` are all null).
    """
    outputs = Outputs(spark, out_dir)
    quarantine, manifest = _get_quarantine_and_manifest_tables(outputs)
    loaded = read_returned_sheet(spark, path, columns, (), quarantine, manifest).select(
        "file",
        "record_no",
        F.lit("loaded").alias("state"),
        *(blank_as_null(name).alias(name) for name in columns),
    )
    quarantined = quarantine.read().select(
        "file", "record_no", F.lit("quarantined").alias("state")
    )
    return outputs.table("returned_records").replace(
        union_by_name([loaded, quarantined])
    )


def _get_quarantine_and_manifest_tables(outputs: Outputs) -> tuple[Table, Table]:
    """Return the quarantine table for malformed records and the file manifest table."""
    return outputs.table("malformed_records"), outputs.table("returned_files")
