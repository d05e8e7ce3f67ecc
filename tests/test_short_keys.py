"""Tests for the large-scale short-key fuzzy join: shuffle size and correctness against brute force."""

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyroll.operators import edit_distance, short_keys
from tallyroll.operators.edit_distance import (
    FuzzyMatchSpec,
    having_neighbour,
    near_pairs,
)
from tallyroll.operators.short_keys import ShortKeyJoin
from tallyroll.session import changed_settings
from tests.support import to_multiset, rows
from tests.test_edit_distance import (
    ALL_SHORT_KEYS,
    brute_force_matches,
    keys,
    add_typos,
)


@pytest.fixture
def filled_up(monkeypatch):
    """Force keys of up to 11 characters through the join strategy normally used for millions of keys."""
    monkeypatch.setattr(edit_distance, "_narrowest_piece", lambda *_: 4)


def list_shuffle_files(spark) -> set[Path]:
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        file
        for local_dir in local_dirs
        for file in Path(local_dir).glob("*/shuffle_*.data")
    }


@pytest.mark.parametrize("search", [near_pairs, having_neighbour])
def test_deletion_variants_are_not_shuffled(spark, no_broadcast, filled_up, search):
    values = [
        str(number) for number in random.Random(0).sample(range(10**10, 10**11), 5000)
    ]
    keys_df = keys(spark, values)
    existing_files = list_shuffle_files(spark)
    result_df = search(keys_df, keys_df, FuzzyMatchSpec("key"))
    assert {row[0] for row in rows(result_df)} == set(values)
    assert sum(
        file.stat().st_size for file in list_shuffle_files(spark) - existing_files
    ) < 600 * len(values)


@pytest.mark.parametrize("max_dist", [0, 1, 2, 3])
def test_join_matches_brute_force_for_all_short_keys(spark, max_dist):
    values = [*ALL_SHORT_KEYS, "\0", "0\0", "\0\0\0\0", "0\0ñ\0\0\0", "İİİİ"]
    keys_df = keys(spark, [*values, None])
    result_df = ShortKeyJoin("key", max_dist, (), 8).near_pairs(keys_df, keys_df, None)
    assert to_multiset(rows(result_df)) == brute_force_matches(values, values, max_dist)


def test_no_missing_or_duplicate_pairs_across_short_and_long_keys(spark, filled_up):
    rng = random.Random(1)
    base_keys = [
        "".join(rng.choices("0123456789", k=length)) for length in range(10, 20)
    ]
    left, right = (
        [add_typos(rng, key, rng.randint(0, 3)) for key in base_keys for _ in range(9)]
        for _ in range(2)
    )
    join_args = (keys(spark, left), keys(spark, right), FuzzyMatchSpec("key"))
    expected = brute_force_matches(left, right, 2)
    assert to_multiset(rows(near_pairs(*join_args))) == expected
    assert to_multiset(rows(having_neighbour(*join_args))) == to_multiset(
        {pair[:1] for pair in expected}
    )


def test_skewed_groups_with_shared_prefix_are_split(spark, monkeypatch):
    monkeypatch.setattr(short_keys, "_SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(short_keys, "_MOST_GROUP_VARIANTS", 1000)
    values = [
        "",
        "C",
        "CC-",
        "CC-1",
        *(f"CC-1{number}" for number in random.Random(2).sample(range(10**4), 200)),
    ]
    keys_df = keys(spark, values)
    join = ShortKeyJoin("key", 2, (), 11)
    assert join._plan(join._side(keys_df, 1))[0]
    assert to_multiset(
        rows(join.near_pairs(keys_df, keys_df, None))
    ) == brute_force_matches(values, values, 2)


def test_having_neighbour_finds_single_qualifying_match_among_many_candidates(spark):
    values = [f"100{number:03d}" for number in range(1000)]
    keys_df = keys(spark, values)
    result_df = ShortKeyJoin("key", 2, (), 8).having_neighbour(
        keys_df, keys_df, F.col("key_2") == "100987"
    )
    assert set(rows(result_df)) == {
        pair[:1] for pair in brute_force_matches(values, ["100987"], 2)
    }


def test_pairs_respect_blocking_key_and_preserve_columns(spark):
    keys_df = spark.sql(
        "values ('ANA', 1, 1), ('ANNA', 1, 2), ('ANA', 2, 3), ('ANA', null, 4) t(key, day, n)"
    )
    result_df = ShortKeyJoin("key", 2, ["day"], 8).near_pairs(
        keys_df, keys_df, F.col("n_1") <= F.col("n_2")
    )
    assert sorted(rows(result_df, "n_1", "n_2", "distance")) == [
        (1, 1, 0),
        (1, 2, 1),
        (2, 2, 0),
        (3, 3, 0),
    ]


def test_keys_are_shuffled_in_compressed_batches(spark, no_broadcast):
    values = [
        str(number) for number in random.Random(3).sample(range(10**10, 10**11), 10_000)
    ]
    keys_df = keys(spark, values)
    existing_files = list_shuffle_files(spark)
    result_df = ShortKeyJoin("key", 2, (), 11).near_pairs(keys_df, keys_df, None)
    assert to_multiset(
        row[:1] for row in rows(result_df) if row[2] == 0
    ) == to_multiset(zip(values))
    assert (
        0
        < sum(
            file.stat().st_size for file in list_shuffle_files(spark) - existing_files
        )
        < 250 * len(values)
    )


def test_no_keys_are_dropped_across_batches_and_buckets(spark, monkeypatch):
    monkeypatch.setattr(short_keys, "_SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(short_keys, "_BUCKET_VARIANTS", 200)
    monkeypatch.setattr(short_keys, "_BYTES_PACKED_AT_ONCE", 5000)
    values = [str(number) for number in random.Random(4).sample(range(10**5), 300)]
    left, right = values[:200], values[100:]
    with changed_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        actual = rows(
            ShortKeyJoin("key", 2, (), 8).near_pairs(
                keys(spark, left), keys(spark, right), None
            )
        )
    assert to_multiset(actual) == brute_force_matches(left, right, 2)


def test_key_with_invalid_utf8_still_matches(spark):
    # The corrupted key is synthetic test data.
    keys_df = spark.sql("values ('12345'), (cast(x'3132ff3435' as string)) t(key)")
    result_df = ShortKeyJoin("key", 2, (), 8).near_pairs(keys_df, keys_df, None)
    assert sorted(rows(result_df, "distance")) == [(0,), (0,), (1,), (1,)]
