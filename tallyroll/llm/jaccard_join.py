"""A self-join on the Jaccard similarity of word n-grams, using MinHash LSH banding.

1. Identical texts are deduplicated, keeping a count of their copies.
2. Band hashes are shuffled. Texts that share one, a *bucket*, are candidates. An oversized bucket is split
   by the texts' rarest n-grams (see ``prefix_filter``), which separates pages that only share a template.
3. Candidates are assigned to bounded-size *blocks* by their largest bucket, which co-locates similar texts.
   A *tile* is a pair of blocks that share a bucket. Each bucket's block list is sharded into *lanes*,
   so list sizes do not grow with the bucket.
4. One task per tile verifies its candidates on their full n-gram sets. A bounded-size Bloom filter excludes
   non-candidates from the shuffle that fetches the texts, and duplicate rows are dropped map-side.

As a result, no bucket is capped, an oversized bucket is spread over many tasks, every candidate pair is verified
exactly once, and a text is shuffled once per tile rather than once per pair. Tiles emit link counts and a
spanning forest; only ``similar_pairs`` produces a row per pair.

Counting a group's links takes time proportional to their number. ``drop_near_duplicates`` only needs
connectivity, so it first compares each oversized bucket against one anchor block, then skips the tiles
within the resulting components. Its cost is therefore linear in the size of a large near-duplicate cluster.

Words are case-sensitive and separated by ASCII whitespace. A text of fewer than n words is one n-gram, so all
null, empty and blank texts match each other. Every row counts as a document, regardless of its ``doc_id``.
"""

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tallyroll.llm.batches import map_texts
from tallyroll.llm.bloom import BloomFilter
from tallyroll.llm.corpus import (
    eager_shuffle_cleanup,
    packed_row,
    row_hash,
    unpack_row,
    text_or_empty,
)
from tallyroll.llm.minhash import Banding, hash_ngrams, pairwise_jaccard
from tallyroll.llm.prefix_filter import find_circles
from tallyroll.operators.components import connected_components
from tallyroll.operators.joins import join_skewed
from tallyroll.operators.sizing import get_shuffle_partitions, use_all_cores
from tallyroll.storage.scratch import materialize, scratch_scope


@dataclass(frozen=True)
class JoinSettings:
    """Similarity join settings. Texts are linked if their word ``n``-gram similarity is at least ``threshold``.

    With ``code_points``, each character counts as a word, which suits scripts written without spaces.
    A pair exactly at the threshold is found with probability ``recall`` (higher for more similar pairs), using
    at most ``max_hashes`` MinHashes. The block and lane sizes bound a task's memory and never change the result.
    """

    n: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    max_hashes: int = 160
    block_texts: int = 512
    block_grams: int = 500_000
    lane_texts: int = 65_536
    code_points: bool = False

    @property
    def banding(self) -> Banding:
        return Banding.for_recall(self.threshold, self.recall, self.max_hashes)


def cluster_near_duplicates(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``n_links`` for each input row.

    ``n_links`` counts the other rows similar to this one, including exact duplicates. A cluster is a connected
    component of linked rows, and its ``class_id`` is its smallest ``doc_id``.
    """
    spark = documents.sparkSession
    with scratch_scope() as persist, eager_shuffle_cleanup(spark):
        signatures = _compute_signatures(documents, settings)
        texts = _distinct_texts(signatures)
        placed = _place(_candidates(documents, texts, settings), settings)
        clusters = _assign_clusters(
            texts, _build_tile_forests(documents, texts, placed, settings)
        )
        labelled = join_skewed(
            signatures.select("doc_id", "digest"),
            clusters,
            ["digest"],
            spread_by="doc_id",
        )
        return persist(
            labelled.select(
                "doc_id", F.col("leader.doc_id").alias("class_id"), "n_links"
            )
        )


def drop_near_duplicates(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep exactly one row per cluster: the one with the smallest ``doc_id``, nulls last.

    Rows that a Bloom filter identifies as unlinked bypass the shuffle.
    """
    spark = documents.sparkSession
    with scratch_scope() as persist, eager_shuffle_cleanup(spark):
        texts = _distinct_texts(_compute_signatures(documents, settings))
        clusters = materialize(
            _assign_clusters(
                texts, _build_connectivity_forests(documents, texts, settings)
            )
        )
        linked_filter = BloomFilter(
            clusters.filter("n_links > 0").select("digest"), persist
        )
        survivor_keys = persist(
            clusters.filter("digest = leader.digest").select(
                F.col("leader").alias("holder")
            )
        )
    candidates, unlinked = linked_filter.split(
        documents.select(packed_row(), _row_key(_digest())), F.col("holder.digest")
    )
    row_number = F.row_number().over(
        Window.partitionBy("holder").orderBy(row_hash(F.col("row")))
    )
    survivors = (
        candidates.withColumn("repeat", row_number)
        .filter("repeat = 1")
        .join(survivor_keys, "holder")
    )
    return unpack_row(unlinked.select("row").union(survivors.select("row")))


def similar_pairs(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return ``doc_id_1``, ``doc_id_2`` and ``jaccard`` once for each linked pair of distinct texts.

    Each text is represented by its smallest ``doc_id``, and its other IDs are paired only with that one.
    """

    def find_tile_pairs(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc_id")
        jaccard = _verify_pairs(tile, settings)
        left, right = np.nonzero(np.triu(jaccard))
        ids = tile["doc_id"]
        return pa.table(
            [ids.take(left), ids.take(right), jaccard[left, right]], names=columns
        )

    spark = documents.sparkSession
    columns = ["doc_id_1", "doc_id_2", "jaccard"]
    with scratch_scope() as persist, eager_shuffle_cleanup(spark):
        signatures = _compute_signatures(documents, settings)
        texts = _distinct_texts(signatures)
        tiles = _tiles(
            documents,
            texts,
            _place(_candidates(documents, texts, settings), settings),
            settings,
        )
        pairs = tiles.applyInArrow(
            find_tile_pairs, "doc_id_1 long, doc_id_2 long, jaccard double"
        )
        canonical_ids = texts.select("digest", F.col("holder.doc_id").alias("first_id"))
        id_mapping = join_skewed(
            signatures.select("doc_id", "digest"),
            canonical_ids,
            ["digest"],
            spread_by="doc_id",
        )
        exact_duplicates = id_mapping.filter(
            ~F.col("doc_id").eqNullSafe(F.col("first_id"))
        )
        return persist(
            pairs.union(exact_duplicates.select("first_id", "doc_id", F.lit(1.0)))
        )


def _digest() -> Column:
    return F.unhex(F.substring(F.sha2(text_or_empty(), 256), 1, 32))


def _row_key(digest: Column) -> Column:
    """Build a row key that distinguishes texts sharing an ID and sorts by ``doc_id``, nulls last."""
    return F.struct(
        F.col("doc_id").isNull().alias("lacks_id"), "doc_id", digest.alias("digest")
    ).alias("holder")


def _compute_signatures(documents: DataFrame, settings: JoinSettings) -> DataFrame:
    banding = settings.banding

    def minhash_batch(texts: pa.Array) -> pa.Array:
        ngrams, offsets = hash_ngrams(texts, settings.n, settings.code_points)
        buckets = pa.FixedSizeListArray.from_arrays(
            banding.buckets(ngrams, offsets).ravel(), banding.bands
        )
        fields = [buckets.cast(pa.list_(pa.int64())), np.diff(offsets)]
        return pa.StructArray.from_arrays(fields, ["buckets", "grams"])

    signature = map_texts(
        minhash_batch, "buckets array<long>, grams long", text_or_empty()
    ).alias("signature")
    signatures = use_all_cores(documents, "doc_id").select(
        "doc_id", _digest().alias("digest"), signature
    )
    return materialize(signatures.select("doc_id", "digest", "signature.*"))


def _distinct_texts(signatures: DataFrame) -> DataFrame:
    return materialize(
        signatures.groupBy("digest").agg(
            F.min(_row_key(F.col("digest"))).alias("holder"),
            F.count("*").alias("copies"),
            F.first("buckets").alias("buckets"),
            F.first("grams").alias("grams"),
        )
    )


def _candidates(
    documents: DataFrame, texts: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Return one row per text and shared ``bucket``, with the bucket size in the ``texts`` column."""
    members = _filter_shared_buckets(
        texts.select("digest", "grams", F.explode("buckets").alias("bucket"))
    )
    is_oversized = F.col("texts") > settings.block_texts
    if members.filter(is_oversized).isEmpty():
        return members
    row_keys = materialize(
        texts.join(members.filter(is_oversized), "digest", "semi").select("holder")
    )
    texts_to_rebucket = _with_texts(row_keys, documents).select("holder.digest", "text")
    prefix_groups = find_circles(
        texts_to_rebucket, settings.n, settings.threshold, settings.code_points
    )
    group_members = members.filter(is_oversized).join(prefix_groups, "digest")
    rebucketed = materialize(
        group_members.select(
            "digest", "grams", F.xxhash64("bucket", "circle").alias("bucket")
        )
    )
    return members.filter(~is_oversized).unionByName(_filter_shared_buckets(rebucketed))


def _filter_shared_buckets(members: DataFrame) -> DataFrame:
    shared_buckets = materialize(
        members.groupBy("bucket").agg(F.count("*").alias("texts")).filter("texts > 1")
    )
    return materialize(
        join_skewed(members, shared_buckets, ["bucket"], "inner", spread_by="digest")
    )


def _with_texts(row_keys: DataFrame, documents: DataFrame) -> DataFrame:
    """Join in the ``text`` for each ``holder`` key, deduplicating the documents on that key first."""
    texts = documents.select(
        _row_key(_digest()), text_or_empty().cast("binary").alias("text")
    )
    prefiltered, _ = BloomFilter(row_keys.select("holder")).split(
        texts, F.col("holder")
    )
    return prefiltered.dropDuplicates(["holder"]).join(row_keys, "holder")


def _place(
    members: DataFrame, settings: JoinSettings, groups: DataFrame | None = None
) -> DataFrame:
    """Add each text's ``block``, ``crowd`` (the size of its largest bucket) and anchor flag ``is_host`` (all true).

    Texts in a ``group`` already known to be connected get dedicated blocks.
    """
    block_keys = members.groupBy("digest", "grams").agg(
        F.max(F.struct("texts", "bucket"))["bucket"].alias("home"),
        F.max("texts").alias("crowd"),
        F.collect_list("bucket").alias("shared"),
    )
    if groups is None:
        block_keys = block_keys.withColumn("group", F.lit(None).cast("binary"))
    else:
        block_key = F.when(F.col("group").isNull(), F.col("home")).otherwise(
            F.xxhash64("group")
        )
        block_keys = block_keys.join(groups, "digest", "left").withColumn(
            "home", block_key
        )
    load_factor = F.greatest(
        F.count("*") / settings.block_texts, F.sum("grams") / settings.block_grams
    )
    hot_keys = materialize(
        block_keys.groupBy("home")
        .agg(F.ceil(load_factor).alias("blocks"))
        .filter("blocks > 1")
    )
    block = F.xxhash64(
        "home", F.pmod(F.xxhash64("digest"), F.coalesce("blocks", F.lit(1)))
    ).alias("block")
    joined = join_skewed(block_keys, hot_keys, ["home"], spread_by="digest")
    placed = materialize(
        joined.select(
            "digest", block, "group", "crowd", F.explode("shared").alias("bucket")
        )
    )
    return placed.withColumn("is_host", F.lit(True))


def _mark_largest_block_as_anchor(placed: DataFrame) -> DataFrame:
    return _with_bucket_mode(placed, "block").withColumn(
        "is_host", F.col("block") == F.col("commonest")
    )


def _mark_anchors_outside_main_group(placed: DataFrame) -> DataFrame:
    is_outside = F.col("group").isNull() | (F.col("group") != F.col("commonest"))
    return _with_bucket_mode(placed, "group").withColumn("is_host", is_outside)


def _with_bucket_mode(placed: DataFrame, column: str) -> DataFrame:
    """Add ``commonest``, the most frequent non-null value of ``column`` in each bucket."""
    counts = placed.filter(F.col(column).isNotNull()).groupBy("bucket", column).count()
    modes = materialize(
        counts.groupBy("bucket").agg(
            F.max(F.struct("count", column))[column].alias("commonest")
        )
    )
    return materialize(join_skewed(placed, modes, ["bucket"], spread_by="digest"))


def _assign_candidate_blocks(placed: DataFrame, lanes: int) -> DataFrame:
    """List the blocks to compare against (``met``) for each text and ``lane``.

    Within a bucket, anchors are compared against all blocks, and other texts only against anchor blocks.
    A block has the same lane in every bucket, so it is listed once per text however many buckets they share.
    """
    block_sets = placed.groupBy(
        "bucket", F.pmod("block", F.lit(lanes)).alias("lane")
    ).agg(
        F.collect_set("block").alias("present"),
        F.collect_set(F.when(F.col("is_host"), F.col("block"))).alias("hosts"),
    )
    blocks_by_role = F.stack(
        F.lit(2), F.lit(True), "present", F.lit(False), "hosts"
    ).alias("is_host", "met")
    candidate_blocks = (
        materialize(block_sets)
        .select("bucket", "lane", blocks_by_role)
        .filter(F.size("met") > 0)
    )
    return (
        join_skewed(
            placed, candidate_blocks, ["bucket", "is_host"], "inner", spread_by="digest"
        )
        .groupBy("digest", "block", "lane")
        .agg(F.array_distinct(F.flatten(F.collect_list("met"))).alias("met"))
    )


def _tiles(
    documents: DataFrame, texts: DataFrame, placed: DataFrame, settings: JoinSettings
) -> GroupedData:
    """Return the candidates with their texts, grouped by tile."""
    [(max_bucket_size,)] = placed.agg(F.max("crowd")).collect()
    lanes = ceil((max_bucket_size or 1) / settings.lane_texts)
    candidates = materialize(
        _assign_candidate_blocks(placed, lanes).join(texts, "digest")
    )
    fetched = _with_texts(candidates, documents)
    if lanes > 1:
        # Repartition so that no single task replicates a text to every tile of a very large bucket.
        fetched = fetched.repartition(
            get_shuffle_partitions(documents.sparkSession), F.xxhash64("digest", "lane")
        )
    doc_id = F.col("holder.doc_id").cast("long").alias("doc_id")
    exploded = fetched.select(
        doc_id,
        "digest",
        "copies",
        "buckets",
        "text",
        "block",
        F.explode("met").alias("other"),
    )
    return exploded.withColumn("tile", F.sort_array(F.array("block", "other"))).groupBy(
        "tile"
    )


def _verify_pairs(tile: pa.Table, settings: JoinSettings) -> np.ndarray:
    """Return the similarity matrix, with 0 for unlinked pairs. A two-block tile only links cross-block pairs."""
    num_texts = len(tile)
    blocks = tile["block"].to_numpy()
    is_candidate = np.zeros((num_texts, num_texts), bool)
    for band in (
        tile["buckets"].combine_chunks().flatten().to_numpy().reshape(num_texts, -1).T
    ):
        is_candidate |= band[:, None] == band
    if tile["block"][0] != tile["other"][0]:
        is_candidate &= blocks[:, None] != blocks
    np.fill_diagonal(is_candidate, False)
    jaccard = pairwise_jaccard(
        *hash_ngrams(tile["text"].combine_chunks(), settings.n, settings.code_points)
    )
    return np.where(is_candidate & (jaccard >= settings.threshold), jaccard, 0)


def _build_tile_forests(
    documents: DataFrame, texts: DataFrame, placed: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Return the ``links`` count and component ``root`` of each linked ``digest`` within each tile."""

    def build_forest(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("digest")
        adjacency = _verify_pairs(tile, settings) > 0
        columns = [
            tile["digest"],
            tile["digest"].take(_find_tile_roots(adjacency)),
            adjacency @ tile["copies"].to_numpy(),
        ]
        return pa.table(columns, names=["digest", "root", "links"]).filter(
            adjacency.any(axis=1)
        )

    tiles = _tiles(documents, texts, placed, settings)
    return materialize(
        tiles.applyInArrow(build_forest, "digest binary, root binary, links long")
    )


def _build_connectivity_forests(
    documents: DataFrame, texts: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Build forests with the same connectivity as verifying every tile. Their link counts are not meaningful."""
    members = _candidates(documents, texts, settings)
    oversized = members.filter(F.col("texts") > settings.block_texts)
    if oversized.isEmpty():
        return _build_tile_forests(
            documents, texts, _place(members, settings), settings
        )
    anchor_forests = _build_tile_forests(
        documents,
        texts,
        _mark_largest_block_as_anchor(_place(oversized, settings)),
        settings,
    )
    components = _find_components(anchor_forests).withColumnRenamed(
        "component", "group"
    )
    large_components = materialize(
        components.groupBy("group")
        .count()
        .filter(F.col("count") > settings.block_texts)
    )
    groups = join_skewed(
        components, large_components, ["group"], "left_semi", spread_by="digest"
    )
    placed = _mark_anchors_outside_main_group(_place(members, settings, groups))
    return anchor_forests.union(_build_tile_forests(documents, texts, placed, settings))


def _find_components(forests: DataFrame) -> DataFrame:
    return connected_components(forests.select("digest", "root")).withColumnRenamed(
        "node", "digest"
    )


def _assign_clusters(texts: DataFrame, forests: DataFrame) -> DataFrame:
    """Return ``n_links`` and the cluster representative (``leader``) for each ``digest``."""
    link_counts = forests.groupBy("digest").agg(F.sum("links").alias("links"))
    linked = materialize(
        link_counts.join(_find_components(forests), "digest").join(
            texts.select("digest", "holder"), "digest"
        )
    )
    representatives = materialize(
        linked.groupBy("component").agg(F.min("holder").alias("leader"))
    )
    assignments = join_skewed(
        linked.drop("holder"), representatives, ["component"], spread_by="digest"
    )
    return texts.join(assignments, "digest", "left").select(
        "digest",
        F.coalesce("leader", "holder").alias("leader"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )


def _find_tile_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return, for each text in a tile, the smallest index in its connected component."""
    roots = np.arange(len(adjacency))
    while True:
        min_roots = np.where(adjacency, roots, roots[:, None]).min(axis=1)
        if (min_roots == roots).all():
            return roots
        roots = min_roots[min_roots]
