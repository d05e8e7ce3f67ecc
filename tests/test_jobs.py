"""Test every job against its reference SQL on sample, edge-case and empty tables."""

from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import pytest

from tallyroll.cli import discover_jobs
from tallyroll.session import changed_settings
from tests.support import (
    to_multiset,
    assert_efficient_plan,
    get_physical_plan,
    rows,
    run_selected_cases,
    run_sql,
    write_tables,
)

JOBS = discover_jobs()


def get_reference_sql(job_name: str) -> str | None:
    """Return the job's reference query from its companion ``_sql`` module, or None if it has none."""
    module = f"{JOBS[job_name].__module__}_sql"
    return (
        getattr(import_module(module), job_name.upper(), None)
        if find_spec(module)
        else None
    )


def check_job(spark, job_name: str, data_dir: str) -> list[tuple]:
    result_df = JOBS[job_name](spark, data_dir)
    actual = rows(result_df)
    assert_efficient_plan(result_df)
    if sql := get_reference_sql(job_name):
        columns, expected = run_sql(data_dir, sql)
        assert result_df.columns == columns
        assert to_multiset(actual) == to_multiset(expected)
    return actual


@pytest.fixture(scope="module")
def on_sample(request, spark, sample_dir):
    return run_selected_cases(
        request, "test_sample_tables", lambda name: check_job(spark, name, sample_dir)
    )


@pytest.fixture(scope="module")
def on_awkward(request, spark, awkward_dir):
    """Run jobs on edge-case data with auto-broadcast disabled, in a time zone with daylight saving time."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.session.timeZone": "America/New_York",
    }
    with changed_settings(spark, settings):
        return run_selected_cases(
            request,
            "test_awkward_tables",
            lambda name: check_job(spark, name, awkward_dir),
        )


@pytest.fixture(scope="module")
def on_empty(request, spark, tmp_path_factory):
    empty_dir = write_tables(tmp_path_factory.mktemp("empty"))
    return run_selected_cases(
        request, "test_empty_tables", lambda name: check_job(spark, name, empty_dir)
    )


@pytest.mark.parametrize("name", [name for name in JOBS if get_reference_sql(name)])
def test_sample_tables(on_sample, name):
    assert on_sample[name].result()


@pytest.mark.parametrize("name", JOBS)
def test_awkward_tables(on_awkward, name):
    assert on_awkward[name].result()


@pytest.mark.parametrize("name", JOBS)
def test_empty_tables(on_empty, name):
    assert len(on_empty[name].result()) <= 6


@pytest.mark.parametrize(
    ("job", "columns_read", "shuffles"),
    [
        ("apply_decisions", "row_ord:bigint,id:string", 0),
        ("backfill_ids", "row_ord:bigint,source:string,name:string,id:string", 0),
        ("program_id_quality", "source:string,id:string", 1),
        ("program_combinations", "source:string,id:string", 2),
    ],
)
def test_jobs_prune_columns_and_avoid_extra_shuffles(
    spark, sample_dir, job, columns_read, shuffles
):
    plan = get_physical_plan(JOBS[job](spark, sample_dir))
    assert f"ReadSchema: struct<{columns_read}>" in plan
    assert plan.count(") Exchange") == shuffles


@pytest.mark.parametrize("job", ["executive_summary", "typo_clusters"])
def test_jobs_clean_up_unreferenced_scratch_tables(spark, awkward_dir, job):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_dirs = set(checkpoint_dir.glob("scratch-*"))
    result_df = JOBS[job](spark, awkward_dir)
    remaining_tables = {
        path.name for path in set(checkpoint_dir.glob("scratch-*")) - existing_dirs
    }
    assert remaining_tables <= {
        Path(file).parent.name for file in result_df.inputFiles()
    }


@pytest.mark.parametrize(
    ("job", "budget"),
    [("executive_summary", 25), ("audit_rosters", 21), ("typo_alerts", 10)],
)
def test_spark_job_count_is_within_budget(spark, data_root, job, budget):
    sc = spark.sparkContext
    job_group = f"budget of {job}"
    sc.setJobGroup(job_group, job_group)
    try:
        JOBS[job](spark, str(data_root / "sf0.1")).write.format("noop").mode(
            "append"
        ).save()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert budget / 2 < len(sc.statusTracker().getJobIdsForGroup(job_group)) <= budget
