"""Tests for the shuffle volume of typo alert jobs when broadcast joins are disabled."""

import random

import pytest

from tallyroll.operators import edit_distance, typos
from tallyroll.operators.components import connected_components
from tallyroll.plans import (
    audit,
    audit_sql,
    cycle,
    cycle_sql,
    reports,
    reports_sql,
    upkeep,
    upkeep_sql,
)
from tallyroll.vocabulary import KEEP_FIRST
from tests.support import (
    to_multiset,
    make_decision_rows,
    roster_rows,
    rows,
    fetch_sql_rows,
    write_tables,
)
from tests.test_shuffled_entries import measure_shuffle_records

# All 100 IDs are near matches, and each of the 99 that occur once is paired with the other 99.
NUM_ALERTS = 99 * 99

NUM_SCATTERED_IDS = 1000


@pytest.fixture(scope="module")
def dense_dir(tmp_path_factory) -> str:
    # All names and IDs are synthetic.
    entries = [
        (1 + n % 2, f"PERSONA {n % 40}", f"1234567890{n:02d}")
        for n in [*range(100), 77]
    ]
    decisions = [
        ("123456789077", "123456789007", KEEP_FIRST),
        ("123456789017", None, KEEP_FIRST),
    ]
    folder = tmp_path_factory.mktemp("dense")
    return write_tables(
        folder,
        roster_rows=roster_rows(*entries),
        alert_decisions=make_decision_rows(*decisions),
    )


@pytest.fixture
def scattered_dir(tmp_path, monkeypatch) -> str:
    """Write a dataset where 10% of IDs have a near match, and force the search used for millions of IDs."""
    monkeypatch.setattr(edit_distance, "_narrowest_piece", lambda *_: 4)
    # All names and IDs are synthetic.
    ids = random.Random(0).sample(range(10**10, 10**11), NUM_SCATTERED_IDS - 50)
    entries = [
        (1, f"PERSONA {n}", str(id_))
        for n, id_ in enumerate([*ids, *(n + 1 for n in ids[:50]), *ids[40:60]])
    ]
    decisions = [
        (str(ids[0]), str(ids[0] + 1), KEEP_FIRST),
        (str(ids[1]), str(ids[2]), KEEP_FIRST),
    ]
    return write_tables(
        tmp_path,
        roster_rows=roster_rows(*entries),
        alert_decisions=make_decision_rows(*decisions),
    )


def test_review_priority_shuffles_alerts_only_to_join_decisions(
    spark, no_broadcast, dense_dir
):
    actual, num_shuffled = measure_shuffle_records(
        spark, lambda: rows(audit.review_priority(spark, dense_dir))
    )
    assert to_multiset(actual) == to_multiset(
        fetch_sql_rows(dense_dir, audit_sql.REVIEW_PRIORITY)
    )
    assert 0 < num_shuffled < 1.5 * NUM_ALERTS


def test_typo_kinds_aggregates_alerts_map_side(spark, no_broadcast, dense_dir):
    actual, num_shuffled = measure_shuffle_records(
        spark, lambda: rows(audit.typo_kinds(spark, dense_dir))
    )
    assert to_multiset(actual) == to_multiset(
        fetch_sql_rows(dense_dir, audit_sql.TYPO_KINDS)
    )
    assert 0 < num_shuffled < NUM_ALERTS / 2


def test_typo_clusters_deduplicates_symmetric_edges(spark, dense_dir, monkeypatch):
    captured_edges = []

    def spy_connected_components(edges):
        captured_edges.extend(rows(edges))
        return connected_components(edges)

    monkeypatch.setattr(typos, "connected_components", spy_connected_components)
    assert to_multiset(rows(audit.typo_clusters(spark, dense_dir))) == to_multiset(
        fetch_sql_rows(dense_dir, audit_sql.TYPO_CLUSTERS)
    )
    assert (
        len(captured_edges)
        == len({frozenset(edge) for edge in captured_edges})
        == 100 * 99 // 2
    )


def test_alert_queue_refresh_does_not_shuffle_a_row_per_id_prefix(
    spark, no_broadcast, scattered_dir
):
    actual, num_shuffled = measure_shuffle_records(
        spark, lambda: rows(upkeep.alert_queue_refresh(spark, scattered_dir))
    )
    assert to_multiset(actual) == to_multiset(
        fetch_sql_rows(scattered_dir, upkeep_sql.ALERT_QUEUE_REFRESH)
    )
    assert 0 < num_shuffled < 10 * NUM_SCATTERED_IDS


def test_quality_summary_does_not_shuffle_a_row_per_id_prefix(
    spark, no_broadcast, scattered_dir
):
    actual, num_shuffled = measure_shuffle_records(
        spark, lambda: rows(reports.quality_summary(spark, scattered_dir))
    )
    assert to_multiset(actual) == to_multiset(
        fetch_sql_rows(scattered_dir, reports_sql.QUALITY_SUMMARY)
    )
    assert 0 < num_shuffled < 10 * NUM_SCATTERED_IDS


def test_typo_best_match_shuffles_alerts_only_to_compare_names(
    spark, no_broadcast, dense_dir
):
    actual, num_shuffled = measure_shuffle_records(
        spark, lambda: rows(audit.typo_best_match(spark, dense_dir))
    )
    assert to_multiset(actual) == to_multiset(
        fetch_sql_rows(dense_dir, audit_sql.TYPO_BEST_MATCH)
    )
    assert 0 < num_shuffled < 2.5 * NUM_ALERTS


def test_unique_count_range_does_not_shuffle_a_row_per_id_prefix(
    spark, no_broadcast, scattered_dir
):
    actual, num_shuffled = measure_shuffle_records(
        spark, lambda: rows(reports.unique_count_range(spark, scattered_dir))
    )
    assert to_multiset(actual) == to_multiset(
        fetch_sql_rows(scattered_dir, reports_sql.UNIQUE_COUNT_RANGE)
    )
    assert 0 < num_shuffled < 10 * NUM_SCATTERED_IDS


def test_unique_count_range_shuffle_scales_with_ids_not_edges(
    spark, no_broadcast, dense_dir
):
    actual, num_shuffled = measure_shuffle_records(
        spark, lambda: rows(reports.unique_count_range(spark, dense_dir))
    )
    assert (
        actual
        == fetch_sql_rows(dense_dir, reports_sql.UNIQUE_COUNT_RANGE)
        == [(100, 100, 1, 100)]
    )
    assert 0 < num_shuffled < NUM_ALERTS / 2


def test_report_participants_does_not_shuffle_a_row_per_id_prefix(
    spark, no_broadcast, scattered_dir
):
    actual, num_shuffled = measure_shuffle_records(
        spark, lambda: rows(cycle.report_participants(spark, scattered_dir))
    )
    assert to_multiset(actual) == to_multiset(
        fetch_sql_rows(scattered_dir, cycle_sql.REPORT_PARTICIPANTS)
    )
    assert 0 < num_shuffled < 10 * NUM_SCATTERED_IDS
