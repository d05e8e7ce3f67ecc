"""Tests for the shuffle volume and storage size of roster entries when broadcast joins are disabled."""

from collections.abc import Callable
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from tallyroll import stages
from tallyroll.learning import matching
from tallyroll.operators import corrections, feedback, joins, review_effect
from tallyroll.operators.participants import build_participants
from tallyroll.plans import reports, review
from tallyroll.session import changed_settings
from tallyroll.sources.dataset import load_corrections, load_decisions, load_records
from tallyroll.stages import Workspace
from tallyroll.storage.scratch import materialize
from tallyroll.vocabulary import CONFIRMED, IN_REVIEW, KEEP_FIRST, KEEP_SECOND, PENDING
from tests.support import (
    to_multiset,
    make_correction_rows,
    make_decision_rows,
    roster_rows,
    rows,
    write_tables,
)

NUM_ENTRIES = 4000


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    # All names and IDs are synthetic.
    reviewed = [
        (1, "ANA", "11111"),
        (1, "EVA", None),
        (1, None, "0"),
        (2, "LUZ", "44444"),
    ]
    entries = [
        *reviewed,
        *(
            (1, f"PERSONA {n}", str(10**6 + n))
            for n in range(len(reviewed), NUM_ENTRIES)
        ),
    ]
    decisions = [
        ("22222", "11111", KEEP_FIRST),
        ("22222", "33333", KEEP_SECOND),
        ("55555", None, KEEP_FIRST),
    ]
    return write_tables(
        tmp_path_factory.mktemp("entries"),
        roster_rows=roster_rows(*entries),
        alert_decisions=make_decision_rows(*decisions, ("44444", "88888", KEEP_SECOND)),
        id_corrections=make_correction_rows(
            (None, "Base 1", "66666"), ("LUZ", "Base 2", "77777")
        ),
    )


@pytest.fixture(autouse=True)
def unspread(monkeypatch):
    """Skip the initial repartition across all cores, matching how large rosters are read."""
    monkeypatch.setattr(
        "tallyroll.sources.dataset.use_all_cores", lambda rosters, *_: rosters
    )


def measure_shuffle_records[T](spark, action: Callable[[], T]) -> tuple[T, int]:
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setJobGroup(job_group, job_group)
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    stage_attempts = (
        status_store.lastStageAttempt(stage)
        for stage in stage_ids
        if tracker.getStageInfo(stage)
    )
    return result, sum(stage.shuffleWriteRecords() for stage in stage_attempts)


def test_entries_matching_no_rule_are_not_shuffled(spark, no_broadcast, data_dir):
    input_dfs = [
        load(spark, data_dir)
        for load in (load_records, load_decisions, load_corrections)
    ]
    actual, num_shuffled = measure_shuffle_records(
        spark, lambda: rows(corrections.correct(*input_dfs), "row_ord", "id")
    )
    expected = [
        "33333",
        "55555",
        "66666",
        "77777",
        *(str(10**6 + n) for n in range(4, NUM_ENTRIES)),
    ]
    assert sorted(actual) == list(enumerate(expected, start=1))
    assert 0 < num_shuffled < NUM_ENTRIES / 4


def test_rule_matches_when_source_column_types_differ(spark, no_broadcast, data_dir):
    records_df = spark.sql("values (1L, 'ANA', 7L, '0') t(row_ord, name, source, id)")
    corrections_df = spark.sql("values ('ANA', 7, '12345') t(name, source, id)")
    assert rows(
        corrections.correct(
            records_df, load_decisions(spark, data_dir), corrections_df
        ),
        "id",
    ) == [("12345",)]


def test_correct_with_receipt_shuffles_only_reviewed_entries(
    spark, no_broadcast, data_dir, out_dir
):
    sheets = (
        load(spark, data_dir).withColumn("record_no", F.lit(1))
        for load in (load_decisions, load_corrections)
    )
    inputs = (
        load_records(spark, data_dir),
        stages.ReturnedSheets(*sheets),
        Workspace(spark, out_dir),
    )
    receipt_df, num_shuffled = measure_shuffle_records(
        spark,
        lambda: stages.correct_with_receipt(*inputs, strict=False, only_invalid=False),
    )
    outcome_counts = rows(
        receipt_df.filter("sheet_rows > 0"),
        "sheet",
        "outcome",
        "sheet_rows",
        "entries_changed",
    )
    assert sorted(outcome_counts) == [
        ("corrections", "applied", 2, 2),
        ("decisions", "applied", 4, 3),
    ]
    assert 0 < num_shuffled < NUM_ENTRIES / 4


def test_build_participants_shuffles_non_skewed_entries_once(
    spark, no_broadcast, data_dir
):
    records_df = load_records(spark, data_dir)
    actual, num_shuffled = measure_shuffle_records(
        spark, lambda: rows(build_participants(records_df))
    )
    assert to_multiset(actual) == to_multiset(
        rows(records_df.selectExpr("id", "name", "1 a", "source", "1 b", "1 c"))
    )
    assert NUM_ENTRIES <= num_shuffled < 1.25 * NUM_ENTRIES


def test_hot_key_rows_are_not_shuffled_to_one_partition(spark, no_broadcast):
    skewed_df = spark.range(20_000, numPartitions=4).select(
        F.when(F.col("id") % 2 == 0, F.col("id")).alias("key")
    )
    counts_df = joins.reduce_by_key(
        skewed_df, "key", lambda df: df.groupBy("key", F.spark_partition_id()).count()
    )
    counts = rows(counts_df, "key", "count")
    assert sum(count for _, count in counts) == 20_000
    assert [count for key, count in counts if key is None] == [2500] * 4


def test_compare_typo_alerts_reshuffles_only_entries_with_alerts(
    spark, no_broadcast, data_dir, monkeypatch
):
    alerts_df = spark.sql("values ('1000010', '1000011', 1L) t(id_1, id_2, distance)")
    monkeypatch.setattr(matching, "typo_pairs", lambda _: alerts_df)
    records_df = load_records(spark, data_dir)
    actual, num_shuffled = measure_shuffle_records(
        spark, lambda: rows(matching.compare_typo_alerts(records_df), "id_1", "slip")
    )
    assert actual == [("1000010", "last_character")]
    assert NUM_ENTRIES <= num_shuffled < 1.25 * NUM_ENTRIES


def test_participants_are_shuffled_once_to_be_classified_and_sorted(
    spark, no_broadcast, data_dir, out_dir
):
    participants_df = materialize(build_participants(load_records(spark, data_dir)))
    workspace = Workspace(spark, out_dir)
    alerts_df = spark.sql(
        "values ('11111'), ('11111'), ('98765'), ('0'), (null) t(id_1)"
    )
    _, num_shuffled = measure_shuffle_records(
        spark, lambda: stages.report(participants_df, alerts_df, workspace)
    )
    unconfirmed_statuses = {"11111": IN_REVIEW, "0": PENDING, None: PENDING}
    expected = [
        (*row, unconfirmed_statuses.get(row[0], CONFIRMED))
        for row in rows(participants_df)
    ]
    assert to_multiset(rows(workspace.participants.read())) == to_multiset(expected)
    assert NUM_ENTRIES <= num_shuffled < 1.25 * NUM_ENTRIES


def test_stored_entries_use_higher_compression_unless_session_sets_codec(
    spark, data_dir, out_dir
):
    def write_and_measure_bytes() -> int:
        stored_df = Workspace(spark, out_dir).records.replace(
            load_records(spark, data_dir)
        )
        return sum(
            Path(file.removeprefix("file:")).stat().st_size
            for file in stored_df.inputFiles()
        )

    with changed_settings(spark, {"spark.sql.parquet.compression.codec": "snappy"}):
        snappy_bytes = write_and_measure_bytes()
    assert write_and_measure_bytes() < 0.75 * snappy_bytes


def test_status_transitions_shuffles_entries_only_to_count_them(
    spark, no_broadcast, data_dir, monkeypatch
):
    monkeypatch.setattr(
        review_effect,
        "having_neighbour",
        lambda candidates_df, *_: candidates_df.limit(0),
    )
    actual, num_shuffled = measure_shuffle_records(
        spark, lambda: rows(reports.status_transitions(spark, data_dir))
    )
    status_changes = [
        ("absent", CONFIRMED, 4),
        (CONFIRMED, "absent", 2),
        (PENDING, "absent", 2),
    ]
    assert to_multiset(actual) == to_multiset(
        [(CONFIRMED, CONFIRMED, NUM_ENTRIES - 4), *status_changes]
    )
    assert NUM_ENTRIES <= num_shuffled < 2.25 * NUM_ENTRIES


def test_audit_shuffles_names_of_unshared_ids_once(
    spark, no_broadcast, data_dir, out_dir, monkeypatch
):
    empty_alerts_df = spark.sql(
        "values ('', '', '', 1L, '') t(id_1, id_2, names, distance, alert_type)"
    ).limit(0)
    monkeypatch.setattr(stages, "typo_alerts", lambda _: empty_alerts_df)
    records_df = load_records(spark, data_dir).replace("44444", "11111", "id")
    workspace = Workspace(spark, out_dir)
    _, num_shuffled = measure_shuffle_records(
        spark, lambda: stages.audit(records_df, workspace)
    )
    assert rows(workspace.alerts.read(), "id_1", "names") == [("11111", "ANA | LUZ")]
    assert NUM_ENTRIES <= num_shuffled < 1.25 * NUM_ENTRIES


def test_program_reach_shuffles_entries_once(
    spark, no_broadcast, data_dir, monkeypatch
):
    monkeypatch.setattr(
        reports,
        "ids_in_review",
        lambda ids_df: ids_df.selectExpr("id AS id_1").limit(0),
    )
    actual, num_shuffled = measure_shuffle_records(
        spark, lambda: rows(reports.program_reach(spark, data_dir))
    )
    assert sorted(row[:2] for row in actual) == [
        ("Base 1", NUM_ENTRIES - 1),
        ("Base 2", 1),
    ]
    assert NUM_ENTRIES <= num_shuffled < 1.25 * NUM_ENTRIES


def test_review_progress_shuffles_entries_once(
    spark, no_broadcast, data_dir, monkeypatch
):
    monkeypatch.setattr(
        feedback,
        "ids_in_review",
        lambda ids_df: ids_df.selectExpr("id AS id_1").limit(0),
    )
    actual, num_shuffled = measure_shuffle_records(
        spark, lambda: rows(review.review_progress(spark, data_dir))
    )
    assert actual == [("Base 1", 0, 0, 2, 1)]
    assert NUM_ENTRIES <= num_shuffled < 1.25 * NUM_ENTRIES
