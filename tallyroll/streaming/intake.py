"""Streaming ingestion of roster entries and workbooks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroll.functions.identifiers import is_valid_id
from tallyroll.operators.records import normalize_entries, union_by_name
from tallyroll.session import run_concurrently
from tallyroll.sources import grids, workbooks
from tallyroll.sources.dataset import load_table
from tallyroll.storage.outputs import Outputs
from tallyroll.streaming.runner import (
    Pace,
    deduplicate_stream,
    read_stream,
    run_foreach_batch,
)

# Deduplication key: entries that match on all of these columns are resends of the same entry.
COPY_KEYS = ("source", "name", "id", "recorded_at")

_ACCOUNT_COUNTS = ("files", "rejected", "entries", "unique_ids")


def stream_roster_intake(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: Pace = Pace(),
) -> DataFrame:
    """Normalize incoming entries, append them to the records table and queue those without a valid ID."""
    outputs = Outputs(spark, out_dir)
    records_table = outputs.table("arrived_records")
    invalid_ids_table = outputs.table("arrived_invalid_ids")

    def process_batch(batch_df: DataFrame, version: int) -> None:
        invalid_ids_table.append(
            records_table.append(batch_df, version).filter("queued").drop("queued"),
            version,
        )

    entries_df = normalize_entries(read_stream(spark, data_dir, "roster_rows", pace))
    run_foreach_batch(
        entries_df.withColumn("queued", ~is_valid_id("id")),
        process_batch,
        outputs,
        "intake",
        pace,
    )
    return records_table.read().select("row_ord", "source", "name", "id", "queued")


def stream_drop_resent(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: Pace = Pace(),
) -> DataFrame:
    """Deduplicate and store entries, so that a resent typo still counts as a single occurrence."""
    outputs = Outputs(spark, out_dir)
    deliveries_table = outputs.table("first_deliveries")

    def process_batch(batch_df: DataFrame, version: int) -> None:
        if deliveries_table.has_version(version):
            # A stateful batch must be evaluated even on replay, when its output is already committed.
            batch_df.write.format("noop").mode("append").save()
        deliveries_table.append(batch_df, version)

    deduplicated_df = deduplicate_stream(
        normalize_entries(read_stream(spark, data_dir, "roster_rows", pace)), COPY_KEYS
    )
    run_foreach_batch(
        deduplicated_df, process_batch, outputs, "drop_resent", pace, stateful=True
    )
    return deliveries_table.read().select(*COPY_KEYS, "row_ord")


def stream_workbook_arrivals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: Pace = Pace(),
) -> DataFrame:
    """Ingest workbooks as they arrive and maintain delivery counts per program."""
    outputs = Outputs(spark, out_dir)
    programs_df = load_table(spark, data_dir, "programs")
    entries_table = outputs.table("workbook_entries")
    rejected_table = outputs.table("rejected_workbooks")
    ids_table = outputs.table(
        "workbook_ids", schema="source string, id string", lookup=["source", "id"]
    )
    counts_ddl = ", ".join(f"{column} bigint" for column in _ACCOUNT_COUNTS)
    counts_table = outputs.table("deliveries", schema=f"source string, {counts_ddl}")

    def process_batch(batch_df: DataFrame, version: int) -> None:
        grid_df = workbooks.decode(workbooks.with_program(batch_df, programs_df))
        entries_df = workbooks.entries(grid_df)
        new_ids_df, *_ = run_concurrently(
            lambda: ids_table.append_unseen(
                entries_df.select("source", "id").distinct(), version
            ),
            lambda: entries_table.append(entries_df, version),
            lambda: rejected_table.append(workbooks.rejected_files(grid_df), version),
        )
        counts_table.replace(
            _update_delivery_counts(
                counts_table.read(before=version), grid_df, new_ids_df
            ),
            version,
        )

    files_df = read_stream(spark, data_dir, "roster_workbooks", pace)
    run_foreach_batch(files_df, process_batch, outputs, "workbook_arrivals", pace)
    return counts_table.read()


def _update_delivery_counts(
    account: DataFrame, grid_df: DataFrame, new_ids_df: DataFrame
) -> DataFrame:
    batch_counts_df = grid_df.filter(grids.is_header()).select(
        "source",
        F.lit(1).cast("long").alias("files"),
        (~grids.is_roster()).cast("long").alias("rejected"),
        F.col("row_count").alias("entries"),
    )
    return (
        union_by_name(
            [
                account,
                batch_counts_df,
                new_ids_df.select("source", F.lit(1).alias("unique_ids")),
            ]
        )
        .groupBy("source")
        .agg(*(F.zeroifnull(F.sum(column)).alias(column) for column in _ACCOUNT_COUNTS))
    )
