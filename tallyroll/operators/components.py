"""Compute connected components by iterative graph contraction.

Each iteration assigns every node to the node with the smallest hash among itself and its neighbours, then
rewrites the edges to connect the resulting groups. Using a new hash per iteration shrinks any graph, including
long chains, by a constant factor (Bögeholz, Brand and Todor, "In-database Connected Component
Analysis", 2020). Adjacency lists are never collected, so a high-degree node is only a hot join key.

A dense graph has far more edges than nodes. Each task therefore first reduces its own edges to a forest
(Lattanzi, Moseley, Suri and Vassilvitskii, "Filtering", 2011), and only that is materialized and shuffled.
"""

from functools import partial
from itertools import count

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyroll.functions import forests
from tallyroll.operators.joins import join_skewed
from tallyroll.storage.scratch import drop_scratch_tables, frees_scratch, materialize

# Pickle these functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(forests)

# Once at most this many edges remain, a single task can finish in under a second,
# whereas each further contraction would take several Spark jobs.
MAX_SINGLE_TASK_EDGES = 200_000

# Bytes of edges that a task buffers before sparsifying them.
_SPARSIFY_BATCH_BYTES = 32 * 2**20


@frees_scratch
def connected_components(
    edges: DataFrame, small_remainder: int = MAX_SINGLE_TASK_EDGES
) -> DataFrame:
    """Label each ``node`` in a two-column edge list with its ``component``, identified by one of its nodes.

    Edges are undirected. Nodes that only have self-loops are omitted.
    """
    edges = materialize(
        _sparsify_edges(edges.toDF("a", "b").filter(F.col("a") != F.col("b")))
    )
    levels = []
    for iteration in count():
        assignments = materialize(_hook_to_min_neighbour(edges, iteration))
        levels.append(assignments)
        edges, prev_edges = materialize(_contract_edges(edges, assignments)), edges
        drop_scratch_tables(prev_edges)
        num_edges = edges.count()
        if num_edges <= small_remainder:
            break
    labels = materialize(_label_in_single_task(edges)) if num_edges else levels.pop()
    for assignments in reversed(levels):
        labels = materialize(
            _relabel(assignments, "component", labels, spread_by="node")
        )
    return labels


def _sparsify_edges(edges: DataFrame) -> DataFrame:
    """Reduce each partition to about one edge per node, preserving the connected components."""
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return ordered.mapInArrow(
        partial(forests.thinned, size=_SPARSIFY_BATCH_BYTES), ordered.schema
    )


def _hook_to_min_neighbour(edges: DataFrame, iteration: int) -> DataFrame:
    ranked_endpoints = [
        F.struct(
            F.xxhash64(F.lit(iteration), endpoint).alias("rank"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in ("a", "b")
    ]
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(*ranked_endpoints).alias("best"),
    )
    return candidates.groupBy("node").agg(F.min("best")["node"].alias("component"))


def _contract_edges(edges: DataFrame, assignments: DataFrame) -> DataFrame:
    """Replace each endpoint with its assigned group, dropping self-loops and duplicate edges."""
    partly_relabelled = _relabel(
        edges.withColumn("origin", F.col("a")), "a", assignments, spread_by="b"
    )
    return (
        _relabel(
            partly_relabelled, "b", assignments, spread_by="origin", sample_from=edges
        )
        .filter(F.col("a") != F.col("b"))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame, **join_kwargs) -> DataFrame:
    """Replace each node in ``column`` with its component from ``labels``, leaving unmatched nodes unchanged."""
    labelled = join_skewed(df, labels.toDF(column, "label"), [column], **join_kwargs)
    return labelled.withColumn(column, F.coalesce("label", column)).drop("label")


def _label_in_single_task(edges: DataFrame) -> DataFrame:
    """Label the remaining graph in a single task. The caller must check that it is small enough."""
    labels = edges.coalesce(1).mapInArrow(
        lambda batches: iter([forests.find_component_roots(batches)]), edges.schema
    )
    return labels.toDF("node", "component")
