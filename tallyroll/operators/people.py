"""Entity resolution and golden records: identify people using more than their ID."""

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import combinations
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyroll.functions.identifiers import is_valid_id
from tallyroll.functions.ordering import roster_order
from tallyroll.functions.text import blank_as_null, trim
from tallyroll.operators.components import connected_components
from tallyroll.operators.edit_distance import FuzzyMatchSpec, near_pairs
from tallyroll.operators.joins import join_skewed, join_salted
from tallyroll.operators.records import filter_valid_ids
from tallyroll.operators.sizing import use_all_cores
from tallyroll.storage.scratch import materialize

_HASH_COLUMNS = ("high", "low")


def build_golden_records(
    records: DataFrame, voted: Sequence[str] = ("name", "birth_date")
) -> DataFrame:
    """Return the most frequent value of each ``voted`` column, the latest phone and the entry count per ID.

    Votes are pre-aggregated by ID and value, so IDs with many entries do not cause skew. Ties go
    to the value seen first, and a blank name or phone is never chosen.
    """
    cleaned = records.withColumns(
        {"name": blank_as_null("name"), "phone": blank_as_null(trim("phone"))}
    )
    dated_phone = F.when(
        F.col("phone").isNotNull(), F.struct("received_at", "row_ord", "phone")
    )
    # Grouping sets would reshuffle records that are already partitioned by ID.
    exploded = cleaned.withColumn("_ballot", F.explode(F.lit(list(range(len(voted))))))
    column_index = F.col("_ballot")
    candidates = (
        F.when(column_index == index, F.col(column)).alias(column)
        for index, column in enumerate(voted)
    )
    votes = exploded.groupBy("id", column_index, *candidates).agg(
        F.count("*").alias("votes"),
        F.min(roster_order()).alias("first"),
        F.max(dated_phone).alias("latest"),
        F.when(column_index == 0, F.count("*")).alias("occurrences"),
    )

    def get_most_frequent(column: str) -> Column:
        rank = F.when(F.col(column).isNotNull(), F.struct(-F.col("votes"), "first"))
        return F.min_by(column, rank).alias(column)

    return votes.groupBy("id").agg(
        *map(get_most_frequent, voted),
        F.max("latest")["phone"].alias("phone"),
        F.sum("occurrences").alias("occurrences"),
    )


def find_ids_with_similar_names(records: DataFrame, max_dist: int = 2) -> DataFrame:
    """Find pairs of valid IDs that have entries with the same birth date and names within ``max_dist`` edits."""
    keys = ["birth_date", "name"]
    complete_records = filter_valid_ids(records).filter(
        F.col("birth_date").isNotNull() & (F.col("name") != "")
    )
    profiles = materialize(complete_records.select(*keys, "id").distinct())
    names = materialize(profiles.groupBy(keys).count())
    match_spec = FuzzyMatchSpec("name", max_dist, within=["birth_date"])
    fuzzy_matches = near_pairs(
        names.select(keys),
        names.select(keys),
        match_spec,
        F.col("name_1") < F.col("name_2"),
    )
    exact_matches = names.filter(F.col("count") > 1).select(*keys, "name", F.lit(0))
    name_pairs = fuzzy_matches.select(
        "birth_date_1", "name_1", "name_2", "distance"
    ).union(exact_matches)
    name_pairs = materialize(name_pairs.toDF(*keys, "other_name", "distance"))

    left = materialize(
        join_skewed(
            use_all_cores(profiles, "id"), name_pairs, keys, "inner", spread_by="id"
        )
    )
    right = profiles.toDF("birth_date", "other_name", "other_id")
    return (
        join_salted(
            left, right, ["birth_date", "other_name"], spread_by=("id", "other_id")
        )
        .filter(F.col("id") != F.col("other_id"))
        .groupBy(
            F.least("id", "other_id").alias("id_1"),
            F.greatest("id", "other_id").alias("id_2"),
        )
        .agg(F.min("distance").alias("name_distance"))
        .withColumn("id_distance", F.levenshtein("id_1", "id_2").cast("long"))
    )


def resolve_entities(records: DataFrame) -> DataFrame:
    """Cluster entries into people, linking those that match on two of valid ID, name and birth date.

    Entries that match on all three become one node. Nodes that share a pair of values are each
    linked to the first such node, so the number of edges grows linearly rather than quadratically.
    """
    attributes = {
        "id": F.when(is_valid_id("id"), F.col("id")),
        "name": blank_as_null("name"),
        "birth_date": F.col("birth_date"),
    }
    entries = records.withColumns(attributes).select("row_ord", *attributes)
    is_linkable = (
        sum(F.col(attribute).isNotNull().cast("int") for attribute in attributes) >= 2
    )
    nodes = materialize(
        build_distinct_profiles(entries.filter(is_linkable), list(attributes))
    )
    edges = build_star_edges(nodes, combinations(attributes, 2))
    return assign_person_keys(entries, nodes, list(attributes), edges).drop(*attributes)


def build_distinct_profiles(entries: DataFrame, attributes: list[str]) -> DataFrame:
    """Deduplicate on ``attributes``, with the first ``row_ord`` as ``node`` and the row count as ``entries``."""
    return entries.groupBy(attributes).agg(
        F.min("row_ord").alias("node"), F.count("*").alias("entries")
    )


def build_star_edges(
    nodes: DataFrame, blocking_keys: Iterable[Sequence[str]]
) -> DataFrame:
    """Build an edge from each ``node`` to the ``first`` node that matches it on a blocking key."""
    members = _hash_blocking_keys(nodes, blocking_keys)
    first_nodes = (
        members.groupBy(*_HASH_COLUMNS)
        .agg(F.min("node").alias("first"), F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    edges = join_skewed(
        members, materialize(first_nodes), _HASH_COLUMNS, "inner", spread_by="node"
    )
    return edges.select("node", "first").filter(F.col("node") != F.col("first"))


def generate_candidate_pairs(
    nodes: DataFrame, blocking_keys: Iterable[Sequence[str]]
) -> DataFrame:
    """Return the distinct pairs with ``node_1 < node_2`` that match on a blocking key. Block size is not capped."""
    members = _hash_blocking_keys(nodes, blocking_keys)
    left, right = (
        members.withColumnRenamed("node", alias) for alias in ("node_1", "node_2")
    )
    pairs = join_salted(left, right, _HASH_COLUMNS, spread_by=("node_1", "node_2"))
    return (
        pairs.filter(F.col("node_1") < F.col("node_2"))
        .select("node_1", "node_2")
        .distinct()
    )


def assign_person_keys(
    entries: DataFrame, nodes: DataFrame, attributes: list[str], edges: DataFrame
) -> DataFrame:
    """Add ``person_key`` and ``person_entries``: the first entry and entry count of each connected component.

    An entry whose attributes are not in ``nodes`` (from ``build_distinct_profiles``) is a singleton.
    """
    node_components = materialize(
        nodes.join(connected_components(edges), "node", "left").withColumn(
            "component", F.coalesce("component", "node")
        )
    )
    people = node_components.groupBy("component").agg(
        F.min("node").alias("person_key"), F.sum("entries").alias("person_entries")
    )
    person_lookup = join_skewed(
        node_components, people, ["component"], spread_by="node"
    )
    return join_skewed(entries, person_lookup, attributes, spread_by="row_ord").select(
        *entries.columns,
        F.coalesce("person_key", "row_ord").alias("person_key"),
        F.coalesce("person_entries", F.lit(1)).alias("person_entries"),
    )


def _hash_blocking_keys(
    nodes: DataFrame, blocking_keys: Iterable[Sequence[str]]
) -> DataFrame:
    """Return each ``node`` with the ``_HASH_COLUMNS`` of each blocking key, skipping keys that contain a null.

    Keys are represented as two independent 64-bit hashes, giving a collision probability of
    one in 10^14 among a trillion distinct values.
    """

    def hash_key(index: int, columns: Sequence[str]) -> Column:
        is_complete = reduce(and_, (F.col(column).isNotNull() for column in columns))
        hash_parts = (F.xxhash64(F.lit(2 * index + part), *columns) for part in (0, 1))
        return F.when(is_complete, F.struct(*hash_parts))

    hashes = F.array(
        *(hash_key(index, columns) for index, columns in enumerate(blocking_keys))
    )
    return nodes.select("node", F.inline(hashes).alias(*_HASH_COLUMNS)).dropna()
