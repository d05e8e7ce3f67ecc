"""Test the signature-based edit distance join against brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyroll.operators import edit_distance, joins
from tallyroll.operators.edit_distance import (
    FuzzyMatchSpec,
    having_neighbour,
    add_stable_signatures,
    near_pairs,
)
from tallyroll.operators.sizing import is_broadcastable
from tallyroll.session import changed_settings
from tallyroll.storage.scratch import materialize
from tests.support import to_multiset, levenshtein, get_physical_plan, rows

ALL_SHORT_KEYS = [
    "".join(key) for length in range(5) for key in product("0ñ🎉", repeat=length)
]


def keys(spark, values):
    return spark.createDataFrame(pa.table({"key": pa.array(list(values), pa.string())}))


def brute_force_matches(left, right, max_dist):
    distances = (
        (a, b, levenshtein(a, b))
        for a in left
        for b in right
        if abs(len(a) - len(b)) <= max_dist
    )
    return to_multiset(pair for pair in distances if pair[2] <= max_dist)


def get_max_pairs_per_signature(df) -> int:
    blocking = edit_distance._choose_blocking(df, df, FuzzyMatchSpec("key"))
    left_counts, right_counts = (
        Counter(
            row[-1]
            for row in rows(
                edit_distance._generate_signatures(
                    df, blocking, FuzzyMatchSpec("key"), is_left
                )
            )
        )
        for is_left in (True, False)
    )
    return max(
        count * right_counts[signature] for signature, count in left_counts.items()
    )


def add_typos(rng, key, num_edits):
    for _ in range(num_edits):
        position = rng.randrange(len(key) + 1)
        key = (
            key[:position]
            + rng.choice(["", "0", "ñ"])
            + key[position + rng.randint(0, 1) :]
        )
    return key


@pytest.mark.parametrize("max_dist", [0, 1, 2, 3])
def test_matches_brute_force_for_all_short_keys(spark, max_dist):
    df = keys(spark, [*ALL_SHORT_KEYS, None])
    pairs_df = near_pairs(df, df, FuzzyMatchSpec("key", max_dist))
    assert to_multiset(rows(pairs_df)) == brute_force_matches(
        ALL_SHORT_KEYS, ALL_SHORT_KEYS, max_dist
    )


@pytest.mark.parametrize(
    ("max_dist", "crowded_block"),
    [(1, 10**9), (2, 10**9), (4, 10**9), (1, 0), (2, 0), (2, 150)],
)
def test_matches_brute_force_across_key_lengths_and_signature_types(
    spark, monkeypatch, max_dist, crowded_block
):
    monkeypatch.setattr(edit_distance, "CROWDED_BLOCK", crowded_block)
    rng = random.Random(max_dist)
    base_keys = [
        "".join(rng.choices("0123456789🎉", k=length)) for length in [*range(1, 30), 90]
    ]
    left, right = (
        {
            add_typos(rng, base_key, rng.randint(0, max_dist))
            for base_key in base_keys
            for _ in range(7)
        }
        for _ in range(2)
    )
    pairs_df = near_pairs(
        keys(spark, left), keys(spark, right), FuzzyMatchSpec("key", max_dist)
    )
    assert to_multiset(rows(pairs_df)) == brute_force_matches(left, right, max_dist)


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(st.sets(st.text("01^$", max_size=12), min_size=60, max_size=120))
def test_matches_brute_force_for_arbitrary_keys(spark, values):
    df = keys(spark, values)
    assert to_multiset(
        rows(near_pairs(df, df, FuzzyMatchSpec("key")))
    ) == brute_force_matches(values, values, 2)


@pytest.mark.parametrize(
    ("template", "crowded_block"),
    [
        ("{}" + "x" * 300, edit_distance.CROWDED_BLOCK),
        ("EXPEDIENTE-2024-{}-SEDE-NORTE", 1000),
    ],
    ids=["long tail", "both ends"],
)
def test_splits_blocks_with_common_affixes_without_losing_matches(
    spark, no_broadcast, monkeypatch, template, crowded_block
):
    rng = random.Random(5)
    serials = {add_typos(rng, f"{rng.randrange(10**5):05d}", 1) for _ in range(600)}
    monkeypatch.setattr(edit_distance, "CROWDED_BLOCK", crowded_block)
    df = keys(spark, map(template.format, serials))
    expected = [
        (template.format(left), template.format(right), distance)
        for left, right, distance in brute_force_matches(serials, serials, 2)
    ]
    assert to_multiset(rows(near_pairs(df, df, FuzzyMatchSpec("key")))) == to_multiset(
        expected
    )
    assert get_max_pairs_per_signature(df) < len(serials) ** 2 / 50


@pytest.mark.parametrize("place", [0, 100, 200], ids=["start", "middle", "end"])
def test_long_keys_with_common_substring_produce_small_blocks(spark, place):
    rng = random.Random(place)
    serials = ("".join(rng.choices("0123456789", k=200)) for _ in range(10_000))
    df = materialize(
        keys(
            spark,
            (serial[:place] + "EXPEDIENTE" * 10 + serial[place:] for serial in serials),
        )
    )
    assert get_max_pairs_per_signature(df) <= 10


@pytest.mark.parametrize("max_recuts", [0, 2], ids=["tiles", "pieces of pieces"])
def test_splits_blocks_with_long_remainders_without_losing_matches(
    spark, monkeypatch, max_recuts
):
    monkeypatch.setattr(edit_distance, "CROWDED_BLOCK", 100)
    monkeypatch.setattr(edit_distance, "_MAX_RECUTS", max_recuts)
    monkeypatch.setattr(joins, "TILE_SIDE", 10)
    rng = random.Random(9)
    base_keys = [
        "EXPEDIENTE-2024-N" + "".join(rng.choices("0123456789", k=25))
        for _ in range(25)
    ]
    values = {
        add_typos(rng, base_key, rng.randint(0, 2))
        for base_key in base_keys
        for _ in range(6)
    }
    df = keys(spark, values)
    assert to_multiset(
        rows(near_pairs(df, df, FuzzyMatchSpec("key")))
    ) == brute_force_matches(values, values, 2)
    assert get_max_pairs_per_signature(df) <= 500


@pytest.mark.parametrize(
    "template",
    ["{:04d}", "10000{:05d}", "{:03d}0000000"],
    ids=["short", "ending", "start"],
)
@pytest.mark.parametrize(
    "crowded_block", [10**9, 500, 0], ids=["pieces", "split", "deletions"]
)
def test_consecutive_ids_produce_unique_pairs_without_aggregation(
    spark, no_broadcast, monkeypatch, template, crowded_block
):
    monkeypatch.setattr(edit_distance, "CROWDED_BLOCK", crowded_block)
    values = [template.format(number) for number in range(230)]
    pairs_df = near_pairs(
        keys(spark, values), keys(spark, values), FuzzyMatchSpec("key")
    )
    assert "Aggregate" not in get_physical_plan(pairs_df)
    assert to_multiset(rows(pairs_df)) == brute_force_matches(values, values, 2)


def test_detects_oversized_block_spread_across_many_partitions(spark, monkeypatch):
    monkeypatch.setattr(edit_distance, "CROWDED_BLOCK", 4000)
    rng = random.Random(4)
    serials = ["".join(rng.choices("0123456789", k=30)) for _ in range(8000)]
    df = keys(
        spark,
        (
            "EXPEDIENTE" + serial[10:] if i % 29 == 0 else serial
            for i, serial in enumerate(serials)
        ),
    )
    [oversized_blocks_df] = edit_distance._choose_blocking(
        *[df.repartition(100)] * 2, FuzzyMatchSpec("key")
    ).splits
    assert oversized_blocks_df.count() == 1

    monkeypatch.setattr(edit_distance, "_crowded_blocks", None)
    assert not edit_distance._choose_blocking(
        *[keys(spark, serials)] * 2, FuzzyMatchSpec("key")
    ).splits


def test_stable_signatures_have_no_false_negatives(spark):
    rng = random.Random(3)
    base_keys = ["".join(rng.choices("0123456789", k=length)) for length in range(26)]
    values = {
        add_typos(rng, base_key, rng.randint(0, 2))
        for base_key in base_keys
        for _ in range(8)
    }
    index_df, probe_df = (
        add_stable_signatures(keys(spark, values), FuzzyMatchSpec("key"), is_probe)
        for is_probe in (False, True)
    )
    candidate_pairs = rows(
        probe_df.toDF("probe", "signature").join(index_df, "signature"), "probe", "key"
    )
    assert {pair[:2] for pair in brute_force_matches(values, values, 2)} <= set(
        candidate_pairs
    )


def test_having_neighbour_returns_keys_with_fuzzy_match(spark):
    df = keys(spark, ["12345", "12354", "99999", "7" * 40, "7" * 38, "8" * 40, None])
    matched_df = having_neighbour(
        df, df, FuzzyMatchSpec("key"), F.col("key_1") != F.col("key_2")
    )
    assert {key for (key,) in rows(matched_df)} == {
        "12345",
        "12354",
        "7" * 40,
        "7" * 38,
    }


def test_having_neighbour_scales_to_dense_id_range(spark):
    df = spark.range(10**6, 10**6 + 50_000).select(
        F.col("id").cast("string").alias("key")
    )
    matched_df = having_neighbour(
        df, df, FuzzyMatchSpec("key"), F.col("key_1") != F.col("key_2")
    )
    assert matched_df.count() == 50_000


def test_matches_within_groups_and_preserves_columns(spark):
    df = spark.createDataFrame(
        pa.table(
            {
                "key": ["ANA", "ANNA", "ANA", "ANA"],
                "day": [1, 1, 2, None],
                "n": [1, 2, 3, 4],
            }
        )
    )
    pairs_df = near_pairs(
        df, df, FuzzyMatchSpec("key", within=["day"]), F.col("n_1") <= F.col("n_2")
    )
    assert sorted(rows(pairs_df, "n_1", "n_2", "distance")) == [
        (1, 1, 0),
        (1, 2, 1),
        (2, 2, 0),
        (3, 3, 0),
    ]


def test_signatures_are_broadcast_only_below_size_threshold(spark):
    df = keys(spark, ALL_SHORT_KEYS)
    assert "BroadcastHashJoin" in get_physical_plan(
        near_pairs(df, df, FuzzyMatchSpec("key"))
    )
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        assert is_broadcastable(df)
        plan = get_physical_plan(near_pairs(df, df, FuzzyMatchSpec("key")))
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert "Cartesian" not in plan and "Python" not in plan
