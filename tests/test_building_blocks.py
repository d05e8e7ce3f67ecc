"""Test the generic DataFrame operators against plain Python reference implementations."""

import random
from collections import Counter
from datetime import timedelta
from math import ceil

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyroll.operators import joins
from tallyroll.operators.as_of import with_next_event
from tallyroll.operators.components import connected_components
from tallyroll.operators.joins import join_null_safe, join_skewed, join_salted
from tallyroll.operators.ranking import with_position
from tallyroll.operators.sampling import sample_stratified
from tallyroll.session import changed_settings
from tests.support import NOON, to_multiset, rows


@pytest.fixture
def uncoalesced(spark):
    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def skewed_rows(spark):
    """Build a skewed DataFrame where half of the rows have a null key and a quarter have key 1."""
    row_id = F.col("id")
    key = F.when(row_id % 4 == 1, 1).when(row_id % 4 == 3, row_id)
    return spark.range(20_000).select(row_id.alias("row"), key.alias("key"))


def lookup_rows(spark):
    return spark.createDataFrame(
        pa.table({"key": [None, 3, 7, 7, -1], "value": list("abcde")})
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_skewed_join_matches_null_safe_join(spark, no_broadcast, how):
    input_dfs = skewed_rows(spark), lookup_rows(spark)
    salted_df = join_skewed(*input_dfs, ["key"], how, spread_by="row")
    assert to_multiset(rows(salted_df)) == to_multiset(
        rows(join_null_safe(*input_dfs, ["key"], how))
    )


def test_skewed_join_distributes_hot_keys_across_partitions(
    spark, no_broadcast, uncoalesced
):
    joined_df = join_skewed(
        skewed_rows(spark), lookup_rows(spark), ["key"], spread_by="row"
    )
    partition_sizes = Counter(
        partition
        for partition, _ in rows(joined_df.select(F.spark_partition_id(), "value"))
    )
    assert max(partition_sizes.values()) < 20_000 / 4


def test_skewed_join_samples_table_once_per_join_key(spark, no_broadcast):
    def count_planning_jobs(job_group: str) -> int:
        spark.sparkContext.setJobGroup(job_group, job_group)
        join_skewed(
            skewed_rows(spark).filter("row > 5"),
            lookup_rows(spark),
            ["key"],
            spread_by="row",
        )
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))

    assert count_planning_jobs("first join") > count_planning_jobs("second join") == 0


@pytest.mark.parametrize("sizes", [(600, 600), (3, 6000), (6000, 3)])
def test_salted_join_handles_skew_on_either_side(
    spark, uncoalesced, monkeypatch, sizes
):
    monkeypatch.setattr(joins, "TILE_SIDE", 50)
    left, right = (
        spark.range(-2, size).select(
            F.least("id", F.lit(0)).alias("key"), F.col("id").alias(name)
        )
        for size, name in zip(sizes, "ab")
    )
    joined = rows(
        join_salted(left, right, ["key"], spread_by=("a", "b")).select(
            "a", "b", F.spark_partition_id()
        )
    )
    assert len(joined) == len({row[:2] for row in joined}) == sizes[0] * sizes[1] + 2
    assert (
        max(Counter(partition for *_, partition in joined).values()) < len(joined) / 4
    )


def test_positions_are_consecutive_across_partitions(spark, uncoalesced):
    values = random.Random(1).sample(range(10**6), 5000)
    df = spark.createDataFrame(pa.table({"value": [*values, None]})).repartition(5)
    ranked_df = with_position(df, F.desc_nulls_last("value"))
    expected = enumerate([*sorted(values, reverse=True), None], start=1)
    assert dict(rows(ranked_df, "position", "value")) == dict(expected)


@pytest.mark.parametrize("small_remainder", [0, 10**6])
def test_connected_components_handles_chains_stars_and_self_loops(
    spark, small_remainder
):
    rng = random.Random(2)
    node_ids = [f"n{number}" for number in rng.sample(range(10**6), 900)]
    chain = node_ids[:300]
    star = node_ids[300:600]
    random_nodes = node_ids[600:]
    edges = [
        *zip(chain, chain[1:]),
        *((node, star[0]) for node in star),
        ("alone", "alone"),
    ]
    edges += [tuple(rng.sample(random_nodes, 2)) for _ in range(150)] * 2

    component_by_node = {}
    for src, dst in edges:
        merged = component_by_node.get(src, {src}) | component_by_node.get(dst, {dst})
        component_by_node.update(dict.fromkeys(merged, merged))

    edges_df = spark.createDataFrame(pa.table(dict(zip("xy", map(list, zip(*edges))))))
    components_df = (
        connected_components(edges_df, small_remainder)
        .groupBy("component")
        .agg(F.collect_list("node"))
    )
    nodes_by_component = dict(rows(components_df))
    assert all(component in nodes for component, nodes in nodes_by_component.items())
    expected = {
        tuple(sorted(members))
        for members in component_by_node.values()
        if len(members) > 1
    }
    assert {tuple(sorted(nodes)) for nodes in nodes_by_component.values()} == expected


def test_next_event_is_earliest_at_or_after_timestamp(spark):
    rng = random.Random(4)

    def generate_events(count):
        return [
            (
                rng.choice(["a", "b", None]),
                NOON + timedelta(minutes=7 * rng.randrange(300)),
                index,
            )
            for index in range(count)
        ]

    queries = generate_events(300)
    events = generate_events(90)
    input_dfs = [
        spark.createDataFrame(pa.table(dict(zip(columns, map(list, zip(*records))))))
        for columns, records in (
            (["key", "asked", "row"], queries),
            (["key", "at", "value"], events),
        )
    ]
    result_df = with_next_event(*input_dfs, ["key"], "asked", "at", "row")
    assert dict(rows(result_df, "row", "event.value")) == {
        row: min(
            (
                (ts, n)
                for event_key, ts, n in events
                if event_key == key and ts >= query_ts
            ),
            default=[None],
        )[-1]
        for key, query_ts, row in queries
    }


def test_stratified_sample_is_exact_size_uniform_and_deterministic(spark):
    sizes = {"large": 60_001, "small": 20, "single": 1}
    row_id = F.col("id")
    stratum = (
        F.when(row_id < 60_001, "large")
        .when(row_id < 60_021, "small")
        .otherwise("single")
    )
    df = spark.range(sum(sizes.values())).withColumn("stratum", stratum)

    sample = rows(sample_stratified(df, "id", "stratum", 20))
    assert Counter(row[1:] for row in set(sample)) == {
        item: ceil(item[1] / 20) for item in sizes.items()
    }
    for predicate in (lambda key: key % 2, lambda key: key < 30_000):
        assert sum(predicate(row[0]) for row in sample) / len(sample) == pytest.approx(
            0.5, abs=0.04
        )
    assert to_multiset(
        rows(sample_stratified(df.repartition(3), "id", "stratum", 20))
    ) == to_multiset(sample)
    assert to_multiset(
        rows(sample_stratified(df, "id", "stratum", 20, seed=1))
    ) != to_multiset(sample)
