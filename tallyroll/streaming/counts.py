"""Streaming counts maintained incrementally across inserts, updates and deletes, without a full recompute."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyroll.functions.identifiers import is_valid_id
from tallyroll.functions.times import entry_time
from tallyroll.operators import edits
from tallyroll.operators.participants import (
    build_id_usage,
    is_name_row,
    usage_merge_aggs,
    aggregate_participants,
)
from tallyroll.operators.programs import attendance
from tallyroll.operators.records import (
    RECORD_COLUMNS,
    filter_valid_ids,
    normalize_entries,
    union_by_name,
)
from tallyroll.operators.sizing import use_all_cores
from tallyroll.session import run_concurrently
from tallyroll.sources.dataset import load_records
from tallyroll.storage.outputs import Outputs
from tallyroll.storage.scratch import materialize
from tallyroll.storage.tables import REMOVED
from tallyroll.streaming.runner import (
    Pace,
    deduplicate_stream,
    read_stream,
    run_foreach_batch,
)

# Entries received more than this interval after their event time are counted separately as late.
LATE_AFTER = "INTERVAL 720 HOURS"

_PARTICIPANT_SCHEMA = (
    "id string, primary_name string, occurrences bigint, programs string, program_count bigint, "
    "name_count bigint, "
    "attendance array<struct<source: string, first: decimal(38, 0), occurrences: bigint>>"
)
_DAILY_COUNTS = ("entries", "participants", "invalid_entries", "late_entries")
_PROGRAM_COUNTS = ("entries", "participants", "multi_program")


def stream_participant_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: Pace = Pace()
) -> DataFrame:
    """Incrementally update the participant table from entries that may arrive out of order."""
    outputs = Outputs(spark, out_dir)
    participants_table = outputs.table(
        "live_participants", ["id"], _PARTICIPANT_SCHEMA, lookup=["id"]
    )
    names_table = outputs.table(
        "participant_names", schema="id string, name string", lookup=["id", "name"]
    )

    def process_batch(batch_df: DataFrame, version: int) -> None:
        usage_df = materialize(
            build_id_usage(normalize_entries(use_all_cores(batch_df, "row_ord")))
        )
        new_names_df = names_table.append_unseen(
            usage_df.filter(is_name_row()).select("id", "name"), version
        )
        existing_df = participants_table.matching(usage_df.select("id"), before=version)
        participants_table.merge(
            _merge_usage(existing_df, usage_df, new_names_df), version
        )

    entries_df = read_stream(spark, data_dir, "roster_rows", pace).select(
        *RECORD_COLUMNS
    )
    run_foreach_batch(entries_df, process_batch, outputs, "participant_table", pace)
    return participants_table.read().drop("attendance")


def stream_daily_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: Pace = Pace()
) -> DataFrame:
    """Count entries and distinct valid IDs per program and day, reporting late entries separately."""
    outputs = Outputs(spark, out_dir)
    keys = ["source", "entry_date"]
    counts_table = outputs.table("daily_counts", keys)
    entries_df = normalize_entries(
        read_stream(spark, data_dir, "roster_rows", pace)
    ).select(
        "row_ord",
        "source",
        "id",
        entry_time().cast("date").alias("entry_date"),
        (F.col("received_at") > entry_time() + F.expr(LATE_AFTER)).alias("is_late"),
    )
    is_on_time = ~F.col("is_late")
    entry_counts_df = entries_df.select(
        *keys,
        is_on_time.cast("long").alias("entries"),
        (is_on_time & ~is_valid_id("id")).cast("long").alias("invalid_entries"),
        (~is_on_time).cast("long").alias("late_entries"),
    )
    deduplicated_df = deduplicate_stream(
        filter_valid_ids(entries_df.filter(is_on_time)), [*keys, "id"]
    )
    participant_counts_df = deduplicated_df.select(
        *keys, F.lit(1).alias("participants")
    )
    counts_df = (
        union_by_name([entry_counts_df, participant_counts_df])
        .groupBy(keys)
        .agg(*map(_sum_or_zero, _DAILY_COUNTS))
    )

    def process_batch(batch_df: DataFrame, version: int) -> None:
        # A stateful batch must be evaluated even on replay, when its output is already committed.
        counts_table.merge(materialize(batch_df), version)

    run_foreach_batch(
        counts_df, process_batch, outputs, "daily_counts", pace, stateful=True
    )
    return counts_table.read()


def stream_program_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: Pace = Pace()
) -> DataFrame:
    """Maintain entry and distinct ID counts per program as rows are inserted, updated and deleted."""
    outputs = Outputs(spark, out_dir)
    roster_table = outputs.table("edited_roster", ["row_ord"])
    members_table = outputs.table("program_members", ["id", "source"])
    totals_table = outputs.table("program_counts")
    if not totals_table.exists():
        records_df = load_records(spark, data_dir).select("row_ord", "source", "id")
        initial_counts_df = records_df.groupBy(members_table.keys).agg(
            F.count("*").alias("occurrences")
        )
        members_df, _ = run_concurrently(
            lambda: members_table.replace(initial_counts_df, 0),
            lambda: roster_table.replace(edits.add_edit_metadata(records_df), 0),
        )
        totals_table.replace(
            _aggregate_program_totals(
                [_compute_count_contributions(members_df, "occurrences")]
            ),
            0,
        )

    def process_batch(batch_df: DataFrame, version: int) -> None:
        effective_edits_df = materialize(
            edits.get_effective_edits(roster_table.read(before=version), batch_df)
        )
        deltas_df = edits.to_signed_deltas(effective_edits_df)
        existing_df = members_table.matching(deltas_df.select("id"), before=version)
        counts_df = materialize(
            edits.apply_count_deltas(existing_df, deltas_df, members_table.keys)
        )
        new_count = F.col("after")
        updated_df = counts_df.select(
            *members_table.keys,
            new_count.alias("occurrences"),
            (new_count == 0).alias(REMOVED),
        )
        contribution_dfs = [
            totals_table.read(version),
            _compute_count_contributions(counts_df, "after"),
            _compute_count_contributions(counts_df, "before", -1),
        ]
        run_concurrently(
            lambda: roster_table.merge(effective_edits_df.select("after.*"), version),
            lambda: members_table.merge(updated_df, version),
            lambda: totals_table.replace(
                _aggregate_program_totals(contribution_dfs), version
            ),
        )

    edits_df = normalize_entries(
        read_stream(spark, data_dir, "roster_edits", pace)
    ).drop("name")
    run_foreach_batch(edits_df, process_batch, outputs, "program_counts", pace)
    return totals_table.read()


def _sum_or_zero(column: str) -> Column:
    return F.zeroifnull(F.sum(column)).alias(column)


def _merge_usage(
    participants_df: DataFrame, usage_df: DataFrame, new_names_df: DataFrame
) -> DataFrame:
    """Expand stored participants into usage rows and re-aggregate them with the batch's usage rows."""
    program_usage_df = participants_df.select("id", F.inline("attendance"))
    name_usage_df = participants_df.select(
        "id",
        F.col("primary_name").alias("name"),
        F.array_min("attendance.first").alias("first"),
        "name_count",
    )
    name_counts_df = new_names_df.select("id", F.lit(1).alias("name_count"))
    combined_df = union_by_name(
        [usage_df.drop("name_count"), name_counts_df, program_usage_df, name_usage_df]
    )
    return aggregate_participants(
        combined_df.groupBy("id", "source").agg(*usage_merge_aggs()), attendance()
    )


def _compute_count_contributions(
    members_df: DataFrame, count_column: str, sign: int = 1
) -> DataFrame:
    """Return each ID's signed contribution to a program's totals, given its entry count in ``count_column``."""
    program_count = F.count("*").over(Window.partitionBy("id"))
    return members_df.filter(F.col(count_column) > 0).select(
        "source",
        (F.col(count_column) * sign).alias("entries"),
        F.lit(sign).alias("participants"),
        F.when(program_count > 1, sign).alias("multi_program"),
    )


def _aggregate_program_totals(contribution_dfs: list[DataFrame]) -> DataFrame:
    totals_df = (
        union_by_name(contribution_dfs)
        .groupBy("source")
        .agg(*map(_sum_or_zero, _PROGRAM_COUNTS))
    )
    return totals_df.filter(F.col("entries") > 0)
