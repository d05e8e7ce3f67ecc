"""Test that reducing each partition's edges to a spanning forest preserves connected components."""

import random
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyroll.functions import forests
from tallyroll.operators.components import connected_components
from tests.support import rows
from tests.test_shuffled_entries import measure_shuffle_records


def sparsify_edges(edges, size):
    table = pa.table({"a": [a for a, _ in edges], "b": [b for _, b in edges]})
    return [
        tuple(edge.values())
        for batch in forests.thinned(table.to_batches(10), size)
        for edge in batch.to_pylist()
    ]


def find_connected_components(edges):
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


@pytest.mark.parametrize("size", [1, 1000, 10**6])
@pytest.mark.parametrize("count", [0, 120, 2000])
def test_preserves_components_for_any_buffer_size(size, count):
    rng = random.Random(count)
    edges = [tuple(map(str, rng.sample(range(300), 2))) for _ in range(count)]
    sparse_edges = sparsify_edges(edges, size)
    assert find_connected_components(sparse_edges) == find_connected_components(edges)
    assert len(sparse_edges) <= len(edges)


def test_reduces_complete_graph_to_spanning_tree_across_batches():
    assert len(sparsify_edges(list(combinations(range(100), 2)), size=4000)) == 99


def test_dense_graph_is_sparsified_before_shuffle(spark, no_broadcast):
    edges_df = (
        spark.range(200 * 200)
        .selectExpr("id div 200 a", "int(id % 200) b")
        .filter("a % 2 = b % 2")
    )
    actual, shuffle_record_count = measure_shuffle_records(
        spark, lambda: rows(connected_components(edges_df))
    )
    assert find_connected_components(actual) == {
        frozenset(range(start, 200, 2)) for start in (0, 1)
    }
    assert 0 < shuffle_record_count < 20 * 200


def test_chain_spanning_partitions_forms_single_component(spark):
    edges_df = spark.range(60).select("id", F.col("id") + 1).repartition(8, "id")
    actual = rows(connected_components(edges_df, small_remainder=0))
    assert sorted(node for node, _ in actual) == list(range(61))
    assert len({component for _, component in actual}) == 1
