"""Build a trie of conversation prefixes: the turns that a prefix cache or tree-packed batch would share.

1. Each turn's role and text are hashed to a 128-bit key, so no text is shuffled.
2. Each conversation is split into *segments* (the ``strand`` column) of at most ``TURNS_PER_SEGMENT`` turns; most
   have one. A segment begins with its *prefix key*, the key of the node where it starts. No row or task ever
   holds an entire long conversation.
3. The segments are sorted and split into *shards* of adjacent prefixes. A hot prefix, such as a first turn or
   a whole conversation shared by a third of the data, simply spans several shards.
4. Each shard is packed into a double-array trie and traversed (see ``trie_shards``), which finalizes most nodes.
   Upper nodes that may be shared with other shards are merged by summing their counts.
"""

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyroll.errors import require_columns
from tallyroll.llm import trie_shards
from tallyroll.llm.corpus import eager_shuffle_cleanup, text_or_empty
from tallyroll.llm.ordered import RangePartitioner, with_exclusive_prefix_sum
from tallyroll.operators.joins import join_null_safe, join_skewed
from tallyroll.operators.records import union_by_name
from tallyroll.operators.sizing import get_shuffle_partitions
from tallyroll.storage.scratch import materialize, scratch_scope

TURNS_PER_SEGMENT = 64
TURNS_PER_SHARD = 200_000

ROOT = bytes(trie_shards.KEY_BYTES)

_NODE_ATTRIBUTE_COLUMNS = ("parent", "turn_key", "depth", "size")
_COUNT_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_SEGMENT_KEYS = ["conv_id", "strand"]
_DIGESTS_PER_BATCH = 10_000


class Trie(NamedTuple):
    """``nodes`` has one row per distinct conversation prefix, including the empty prefix (``ROOT``):

    * ``node`` and ``parent``, its key and its parent's; its ``depth``; ``turn_key`` and ``size``, the key of its
      last turn and the length of that turn's text in code points;
    * ``n_convs``, the number of conversations with this prefix; their minimum ``conv_id``; and ``parent_conv_id``;
    * ``n_children``; and, for the subtree rooted at the node, ``n_leaves`` and ``saved_tokens``: the code points
      saved by storing each node's text only once.

    ``ends`` lists the ``conv_ids`` that end at each ``node``, in ascending order. Very long lists are split
    across several rows with non-overlapping id ranges.
    """

    nodes: DataFrame
    ends: DataFrame


def build_trie(
    turns: DataFrame,
    conv_ids: DataFrame | None = None,
    strand_turns: int = TURNS_PER_SEGMENT,
    shard_turns: int = TURNS_PER_SHARD,
) -> Trie:
    """Build the trie from rows of ``conv_id``, ``turn``, ``role`` and ``text``. Other columns are ignored.

    ``conv_ids`` may include conversations with no turns; they end at the root. With no conversations, there is
    no root. A null role or text is treated as empty. Turns are ordered by ``turn``, nulls first, with ties broken
    by key; duplicate rows count as repeated turns. Rows with a null ``conv_id`` form one conversation, which is
    a node's minimum ``conv_id`` only if the node has no other. ``strand_turns`` and ``shard_turns`` set the
    segment and shard sizes and do not affect any counts.
    """
    if min(strand_turns, shard_turns) < 1:
        raise ValueError("strands and shards must hold at least one turn")
    require_columns(turns, ("conv_id", "turn", "role", "text"), "the table of turns")
    describe_shards = partial(
        trie_shards.describe, strand_turns=strand_turns, shard_turns=shard_turns
    )
    with scratch_scope() as keep, eager_shuffle_cleanup(turns.sparkSession):
        segments = _with_prefix_keys(
            materialize(_strands(turns, conv_ids, strand_turns)), strand_turns
        )
        partial_nodes = keep(
            _range_sort_with_boundaries(segments).mapInArrow(
                describe_shards, from_arrow_schema(trie_shards.PARTIAL_NODE_SCHEMA)
            )
        )
    ends = partial_nodes.where(F.size("ends") > 0).select(
        "node", F.col("ends").alias("conv_ids")
    )
    return Trie(
        _finalize_nodes(partial_nodes, materialize(_merge_shared_nodes(partial_nodes))),
        ends,
    )


def with_turn_texts(nodes: DataFrame, turns: DataFrame) -> DataFrame:
    """Add the ``role`` and ``text`` of each node's last turn (null for the root) to form a conversation tree."""
    texts = turns.select(
        _turn_key(), _role().alias("role"), text_or_empty().alias("text")
    ).distinct()
    return join_skewed(nodes, texts, ["turn_key"], spread_by="node")


def end_digests(ends: DataFrame) -> DataFrame:
    """Compute ``ends_sha256`` per ``node``: the SHA-256 of its ids in ``Trie.ends``, ascending and comma-separated.

    Hashing is sequential, so one task reads all of a node's id lists, holding only one at a time.
    """

    def compute_digests(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[bytes, str]]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["node"].to_pylist(), batch["ids"].to_pylist())
        )
        for node, node_rows in groupby(rows, itemgetter(0)):
            digest = hashlib.sha256(next(node_rows)[1])
            for _, ids in node_rows:
                digest.update(b"," + ids)
            yield node, digest.hexdigest()

    def compute_digest_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in batched(compute_digests(batches), _DIGESTS_PER_BATCH):
            yield pa.record_batch(list(map(list, zip(*rows))), ["node", "ends_sha256"])

    ids = F.array_join(F.col("conv_ids").cast("array<string>"), ",").cast("binary")
    id_lists = ends.select(
        "node", F.array_min("conv_ids").alias("first"), ids.alias("ids")
    ).dropna()
    sorted_id_lists = id_lists.repartition("node").sortWithinPartitions("node", "first")
    return sorted_id_lists.mapInArrow(
        compute_digest_batches, "node binary, ends_sha256 string"
    )


def _role() -> Column:
    return F.coalesce(F.col("role"), F.lit(""))


def _hash_key(*columns: Column) -> Column:
    return F.unhex(
        F.left(
            F.sha2(F.concat_ws(":", *columns), 256), F.lit(2 * trie_shards.KEY_BYTES)
        )
    )


def _turn_key() -> Column:
    return _hash_key(F.octet_length(_role()), _role(), text_or_empty()).alias(
        "turn_key"
    )


def _strands(
    turns: DataFrame, conv_ids: DataFrame | None, strand_turns: int
) -> DataFrame:
    """Collect the turn ``keys`` and ``sizes`` of each segment. ``strand`` is its index within the conversation."""
    conv_id = F.col("conv_id").cast("long").alias("conv_id")
    size = F.length(text_or_empty()).alias("size")
    # Duplicate rows are interchangeable, so a nondeterministic tie-breaker is safe.
    serial = F.monotonically_increasing_id().alias("serial")
    keyed_turns = materialize(turns.select(conv_id, "turn", _turn_key(), size, serial))
    order = [F.col("turn"), F.col("turn_key"), F.col("serial")]
    segmented_turns = with_exclusive_prefix_sum(
        keyed_turns, "position", F.lit(1), order, within=F.col("conv_id")
    ).select(
        "conv_id",
        F.floor(F.col("position") / strand_turns).alias("strand"),
        F.struct("position", "turn_key", "size").alias("turn"),
    )
    if conv_ids is not None:
        segmented_turns = union_by_name(
            [segmented_turns, conv_ids.select(conv_id, F.lit(0).alias("strand"))]
        )
    sorted_turns = F.sort_array(F.collect_list("turn"))
    return segmented_turns.groupBy(_SEGMENT_KEYS).agg(
        sorted_turns["turn_key"].alias("keys"), sorted_turns["size"].alias("sizes")
    )


def _with_prefix_keys(segments: DataFrame, strand_turns: int) -> DataFrame:
    """Prepend the prefix key to each segment's ``path`` and flag whether it ``continues`` past its last node (``tip``)."""
    is_long = (F.col("strand") > 0) | (F.size("keys") == strand_turns)
    # The window processes only two hashes per segment rather than all its turns.
    window = Window.partitionBy("conv_id").orderBy("strand")
    hash_columns = {
        f"half_{i}": F.xxhash64(F.lit(i), "strand", "keys") for i in range(2)
    }
    end_key = _hash_key(*(F.bit_xor(column).over(window) for column in hash_columns))
    links = (
        segments.where(is_long)
        .withColumns(hash_columns)
        .select(*_SEGMENT_KEYS, end_key.alias("tip"))
        .withColumns(
            {
                "stem": F.lag("tip").over(window),
                "continues": F.lead("tip").over(window).isNotNull(),
            }
        )
    )
    linked_segments = materialize(
        join_null_safe(segments.where(is_long), links, _SEGMENT_KEYS)
    )
    return union_by_name([segments.where(~is_long), linked_segments]).select(
        *_SEGMENT_KEYS,
        F.array_prepend("keys", F.coalesce("stem", F.lit(ROOT))).alias("path"),
        F.array_prepend("sizes", 0).alias("sizes"),
        F.coalesce("continues", F.lit(False)).alias("continues"),
        "tip",
    )


def _range_sort_with_boundaries(segments: DataFrame) -> DataFrame:
    """Range-partition and sort the segments, copying each range's first row to the previous range as a sentinel."""
    order = ["path", "continues", "conv_id"]
    key = F.struct(*order)
    range_id = F.col("home")
    is_sentinel = F.col("is_fence")
    partitioner = RangePartitioner(segments, key, weight=F.size("sizes"))
    is_range_start = F.get(partitioner.bounds, range_id - 1) == key
    return (
        segments.withColumn("home", partitioner.number_of(key))
        .withColumn(
            "is_fence",
            F.explode(
                F.when(is_range_start, F.lit([False, True])).otherwise(F.lit([False]))
            ),
        )
        .withColumn("range", range_id - is_sentinel.cast("int"))
        .repartitionById(get_shuffle_partitions(segments.sparkSession), "range")
        .sortWithinPartitions("range", *order)
    )


def _merge_shared_nodes(partial_nodes: DataFrame) -> DataFrame:
    """Sum each shared node's counts across shards, and add counts from later segments to the nodes of earlier ones."""
    segments = partial_nodes.where(F.col("strand").isNotNull())
    window = (
        Window.partitionBy("conv_id")
        .orderBy(F.desc("strand"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    descendant_counts = segments.select(
        *_SEGMENT_KEYS,
        *(
            F.sum(column).over(window).alias(column)
            for column in ("n_leaves", "saved_tokens")
        ),
    )
    increments = join_null_safe(
        segments.select(*_SEGMENT_KEYS, "along"), descendant_counts, _SEGMENT_KEYS
    ).withColumn("node", F.explode("along"))
    return (
        union_by_name([partial_nodes.where("is_shared"), increments])
        .groupBy("node")
        .agg(
            *(F.max(column).alias(column) for column in _NODE_ATTRIBUTE_COLUMNS),
            F.min("conv_id").alias("conv_id"),
            *(F.sum(column).alias(column) for column in _COUNT_COLUMNS),
        )
    )


def _finalize_nodes(partial_nodes: DataFrame, shared_nodes: DataFrame) -> DataFrame:
    """Return all nodes, adding ``parent_conv_id`` to children of shared nodes, for which it is known only after merging."""
    local_nodes = partial_nodes.where(~F.col("is_shared"))
    unresolved = shared_nodes.unionByName(
        local_nodes.where("has_shared_parent").select(shared_nodes.columns)
    )
    parents = shared_nodes.select("node", "conv_id").toDF("parent", "parent_conv_id")
    resolved = join_skewed(unresolved, parents, ["parent"], spread_by="node")
    columns = [
        "node",
        *_NODE_ATTRIBUTE_COLUMNS,
        "conv_id",
        "parent_conv_id",
        *_COUNT_COLUMNS,
    ]
    return resolved.select(columns).union(
        local_nodes.where(~F.col("has_shared_parent")).select(columns)
    )
