from datetime import date, datetime
from itertools import product
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyroll.errors import MissingInputError, ReviewFilesExistError, RosterError
from tallyroll.session import run_concurrently
from tallyroll.storage import filesystem, tables
from tallyroll.storage.scratch import (
    frees_scratch,
    materialize,
    scratch_scope,
    shared_folder,
)
from tallyroll.storage.sheets import IfExists, Sheet
from tallyroll.storage.tables import REMOVED, Table, compute_changeset
from tallyroll.storage.versions import SNAPSHOT, iter_committed_versions
from tests.support import to_multiset, get_physical_plan, rows, spark_working_in


def create_key_value_df(spark, values: dict):
    columns = {"key": list(values), "value": list(values.values())}
    return spark.createDataFrame(
        pa.table(columns, pa.schema({"key": pa.string(), "value": pa.int64()}))
    )


def test_materialize_writes_to_session_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        [scoped_df] = run_concurrently(lambda: materialize(spark.range(3)))
        paths = [Path(file.removeprefix("file://")) for file in scoped_df.inputFiles()]
        assert all(path.exists() for path in paths)
    assert not any(path.exists() for path in paths)
    assert outer_df.count() == 3


def test_frees_scratch_keeps_only_files_referenced_by_result(spark):
    files = []

    @frees_scratch
    def double_ids():
        intermediate_df = materialize(spark.range(3))
        files.extend(intermediate_df.inputFiles())
        return materialize(intermediate_df).select(F.col("id") * 2)

    assert sorted(rows(double_ids())) == [(0,), (2,), (4,)]
    assert files and not any(
        Path(file.removeprefix("file://")).exists() for file in files
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RosterError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=sc))


def test_reading_unwritten_table_raises_unless_it_has_a_schema(spark, out_dir):
    with pytest.raises(MissingInputError):
        Table(spark, out_dir).read()
    assert Table(spark, out_dir, schema="key string").read().dtypes == [
        ("key", "string")
    ]


def test_joins_with_unwritten_table_are_optimized_away(spark, out_dir):
    empty_df = Table(spark, out_dir, ["key"], "key string, value bigint").read()
    assert "Join" not in get_physical_plan(
        compute_changeset(empty_df, create_key_value_df(spark, {"a": 1}), ["key"])
    )


def test_read_skips_versions_before_latest_snapshot(spark, out_dir, monkeypatch):
    for version_number in range(500):
        Path(out_dir, f"v{version_number:06d}-changes-old").mkdir(parents=True)
        Path(out_dir, f"v{version_number:06d}-changes-old", "_SUCCESS").touch()
    table = Table(spark, out_dir, ["key"])
    table.replace(create_key_value_df(spark, {"a": 1}))
    table.merge(create_key_value_df(spark, {"b": 2}))
    Path(out_dir, "v000502-whole-unfinished").mkdir()

    exists_spy = Mock(wraps=filesystem.exists)
    monkeypatch.setattr(filesystem, "exists", exists_spy)
    assert dict(rows(table.read())) == {"a": 1, "b": 2}
    assert [Path(call.args[1]).parent.name[:7] for call in exists_spy.mock_calls] == [
        "v000502",
        "v000501",
        "v000500",
    ]


def test_failed_write_preserves_previous_version(spark, out_dir):
    table = Table(spark, out_dir, ["key"])
    table.replace(create_key_value_df(spark, {"a": 1}))
    failing_df = table.read().withColumn("value", F.raise_error("stopped").cast("long"))
    with pytest.raises(PySparkException):
        table.merge(failing_df)
    # Simulate the partial output left by a power failure mid-write.
    uncommitted_dir = Path(out_dir, "v000001-whole-0badf00d")
    uncommitted_dir.mkdir()
    (uncommitted_dir / "part-0.parquet").write_bytes(b"PAR1")

    assert rows(Table(spark, out_dir, ["key"]).read()) == [("a", 1)]
    table.replace(create_key_value_df(spark, {"b": 2}))
    assert rows(Table(spark, out_dir, ["key"]).read()) == [("b", 2)]


def test_merges_insert_update_delete_and_compact(spark, out_dir):
    table, expected = Table(spark, out_dir, ["key"]), {"kept": 0, None: 0}
    table.replace(create_key_value_df(spark, expected))
    history = [dict(expected)]
    for step in range(1, 11):
        changes = {
            [None, "a", "b"][step % 3]: step if step % 4 else None,
            f"new {step}": step,
        }
        table.merge(
            create_key_value_df(spark, changes).withColumn(
                REMOVED, F.col("value").isNull()
            )
        )
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
        history.append(expected)

    reopened = Table(spark, out_dir, ["key"])
    assert to_multiset(rows(reopened.read())) == to_multiset(expected.items())
    for version_number in (1, 5, 9):
        assert to_multiset(rows(reopened.read(before=version_number))) == to_multiset(
            history[version_number - 1].items()
        )
    assert [version.kind for version in iter_committed_versions(spark, out_dir)].count(
        SNAPSHOT
    ) == 2


def test_write_with_explicit_version_is_idempotent(spark, out_dir):
    table = Table(spark, out_dir, schema="key string, value bigint")
    table.append(create_key_value_df(spark, {"a": 1, None: 1}), 1)
    for _ in range(2):
        assert rows(
            table.append_unseen(create_key_value_df(spark, {None: 1, "b": 1}), 2)
        ) == [("b", 1)]
    assert table.read().count() == 3


def test_lookup_tables_are_bucketed_on_compaction_and_pruned_on_read(
    spark, out_dir, monkeypatch
):
    monkeypatch.setattr(tables, "_BYTES_PER_BUCKET", 1000)
    table = Table(spark, out_dir, schema="key string, value bigint", lookup=["key"])
    for version_number in (*range(1, 11), 10):
        batch = {None: 0, **{f"{version_number}-{i}": i for i in range(20)}}
        assert table.append_unseen(
            create_key_value_df(spark, batch), version_number
        ).count() == 20 + (version_number == 1)

    assert [version.kind for version in iter_committed_versions(spark, out_dir)].count(
        SNAPSHOT
    ) == 1
    assert table.read().count() == 201
    matched_df = table.matching(
        create_key_value_df(spark, {"3-7": 0, None: 0, "10-1": 0}).select("key")
    )
    assert to_multiset(rows(matched_df)) == to_multiset(
        [("3-7", 7), (None, 0), ("10-1", 1)]
    )
    buckets_read = [
        sum("bucket=" in file for file in df.inputFiles())
        for df in (matched_df, table.read())
    ]
    assert buckets_read[0] <= 3 < buckets_read[1]


def test_changeset_excludes_unchanged_rows(spark):
    old_df = create_key_value_df(spark, {"same": 1, "blank": None, "gone": 1, None: 1})
    new_df = create_key_value_df(
        spark, {"same": 1, "blank": None, "new": None, None: 2}
    )
    assert to_multiset(rows(compute_changeset(old_df, new_df, ["key"]))) == to_multiset(
        [("gone", None, True), ("new", None, False), (None, 2, False)]
    )


def test_sheet_round_trips_arbitrary_text(spark, out_dir):
    fragments = ["", " ", '"', ",", "\\", "\n", "\r", "#", "0", "ñ", "\ufeff"]
    texts = [None, "NA", "null", "\\N", "1e5", "a\0b", "\0", "x" * 40_000]
    texts += map("".join, product(fragments, repeat=3))
    table = pa.table(
        {
            "first": texts,
            "day": [date(1959, 2, 16)] * len(texts),
            "time": [datetime(2024, 3, 10, 2, 30, 0, 123456)] * len(texts),
            "last": texts[::-1],
        }
    )
    df = spark.createDataFrame(table).withColumn(
        "local_time", F.col("time").cast("timestamp_ntz")
    )
    df = df.select("first", "day", "time", "local_time", "last")
    sheet = Sheet(spark, out_dir)
    sheet.write(df)
    assert to_multiset(rows(sheet.read(df.schema))) == to_multiset(rows(df))


def test_sheet_overwrite_requires_replace_mode_and_retains_previous_version(
    spark, out_dir
):
    sheet = Sheet(spark, out_dir)
    schema = "key string, value bigint"
    sheet.write(create_key_value_df(spark, {"first": 1}))
    original_df = sheet.read(schema)
    with pytest.raises(ReviewFilesExistError):
        sheet.write(create_key_value_df(spark, {"refused": 2}))
    sheet.write(create_key_value_df(spark, {"skipped": 3}), IfExists.KEEP)
    assert rows(sheet.read(schema)) == [("first", 1)]
    sheet.write(create_key_value_df(spark, {"second": 4}), IfExists.REPLACE)
    assert rows(sheet.read(schema)) == [("second", 4)]
    assert rows(original_df) == [("first", 1)]


def test_resolve_arrow_uri_qualifies_paths_like_spark(spark, tmp_path):
    expected = {
        "s3a://corpus/s3a:": "s3://corpus/s3a:",
        "hdfs://host/a b": "hdfs://host/a%20b",
        "/a/../b": "file:///b",
    }
    expected["out"] = f"file://{tmp_path}/out"
    with spark_working_in(spark, tmp_path):
        assert {
            path: filesystem.resolve_arrow_uri(spark, path) for path in expected
        } == expected
