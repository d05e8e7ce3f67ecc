"""Test approximate aggregations and sampling against exact results."""

import random
from collections import Counter
from math import ceil

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyroll.operators import sketches
from tallyroll.plans import estimates, estimates_sql, reports_sql
from tests.support import to_multiset, roster_rows, rows, fetch_sql_rows, write_tables


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_unique_counts_are_within_five_percent(spark, data_dir):
    exact = {
        row[:2]: row[2]
        for row in fetch_sql_rows(data_dir, estimates_sql.EXACT_UNIQUE_COUNTS)
    }
    estimated = {
        row[:2]: row[2] for row in rows(estimates.approx_unique_counts(spark, data_dir))
    }
    assert estimated == pytest.approx(exact, rel=0.05, abs=2)


def test_unique_counts_return_zero_total_without_participants(spark, tmp_path):
    data_dir = write_tables(tmp_path, roster_rows=roster_rows((1, "Ana", "0")))
    assert rows(estimates.approx_unique_counts(spark, data_dir)) == [(None, None, 0)]


def test_overlap_of_small_programs_is_exact(spark, data_dir):
    exact = [row[:3] for row in fetch_sql_rows(data_dir, reports_sql.PROGRAM_OVERLAP)]
    assert to_multiset(
        rows(estimates.approx_program_overlap(spark, data_dir))
    ) == to_multiset(exact)


def test_overlap_error_for_large_programs_is_within_one_percent_of_union(spark):
    def create_program_df(source: str, start: int):
        ids_df = spark.range(start, start + 800_000)
        return ids_df.select(F.lit(source).alias("source"), F.col("id").cast("string"))

    sketches_df = sketches.program_sketches(
        create_program_df("a", 10**6).union(create_program_df("b", 10**6 + 200_000))
    )
    [(_, _, overlap)] = rows(sketches.estimate_overlap(sketches_df.checkpoint()))
    assert overlap == pytest.approx(600_000, abs=10_000)


def test_frequent_ids_are_exact_for_small_table(spark, data_dir):
    exact = fetch_sql_rows(data_dir, estimates_sql.EXACT_ID_COUNTS)
    total = sum(entry_count for _, entry_count, _ in exact)
    estimated = set(rows(estimates.frequent_ids(spark, data_dir)))
    assert {row for row in exact if row[1] >= total / 5000} <= estimated
    assert estimated <= {row for row in exact if row[1] >= total / 10000}


def test_finds_frequent_ids_when_cardinality_exceeds_sketch_capacity(spark):
    row_id, total = F.col("id"), 100_000
    identifier = (
        F.when(row_id % 100 == 0, "just frequent")
        .when(row_id % 250 == 1, "just rare")
        .when(row_id % 10 != 2, row_id.cast("string"))
    )
    frequent_df = sketches.find_frequent_ids(
        spark.range(total).select(identifier.alias("id")), one_in=100
    )
    expected = {"just frequent": total / 100, None: total / 10}
    assert dict(rows(frequent_df, "id", "entries")) == pytest.approx(
        expected, abs=total / 400
    )


def test_quantiles_are_within_rank_error_bound(spark, data_dir):
    exact = dict(fetch_sql_rows(data_dir, estimates_sql.SORTED_ATTENDANCE))
    estimated = rows(estimates.approx_attendance_quantiles(spark, data_dir))
    assert len(estimated) == 3 * len(exact)
    for source, percentile, entry_count in estimated:
        count = len(exact[source])
        ranks = [
            rank
            for rank, value in enumerate(exact[source], start=1)
            if value == entry_count
        ]
        assert (
            min(abs(rank - count * percentile / 100) for rank in ranks)
            <= 0.002 * count + 1
        )


def test_samples_five_percent_of_each_program(spark, data_dir):
    population = set(fetch_sql_rows(data_dir, estimates_sql.SAMPLING_FRAME))
    sample = rows(estimates.verification_sample(spark, data_dir))
    assert len(set(sample)) == len(sample) and set(sample) <= population
    assert Counter(row[1] for row in sample) == {
        row[1]: ceil(row[2] / 20) for row in population
    }
