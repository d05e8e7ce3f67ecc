"""Exact deduplication that handles heavy hitters separately to avoid skew, using only built-in functions.

Misra-Gries summaries identify candidate heavy-hitter digests. One exact aggregation verifies them and selects
their survivors, which are broadcast so that their duplicates are resolved without a shuffle. Only the other
digests are shuffled, and none of those can account for more than 1 / (``num_counters`` + 1) of the rows.

Texts are duplicates if they are identical after removing ASCII whitespace. The survivor is the row with the
most code points, then the smallest ``doc_id``, nulls last. Exactly one row per group is kept, even when
entire rows are duplicated.
"""

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyroll.llm.corpus import (
    WHITESPACE,
    packed_row,
    row_hash,
    unpack_row,
    text_or_empty,
)
from tallyroll.operators.sizing import get_shuffle_partitions, use_all_cores
from tallyroll.storage.scratch import materialize, scratch_scope

_MIN_COUNTERS = 256
_SUMMARIES_PER_MERGE = 16


def mark_exact_duplicates(
    documents: DataFrame, num_counters: int | None = None
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    ``num_counters`` bounds the broadcast size and never changes the result. The default ensures that no
    shuffled digest fills more than half an average partition.
    """
    digests = _materialize_digests(documents)
    joined = digests.join(
        F.broadcast(_select_heavy_hitter_survivors(digests, num_counters)),
        "digest",
        "left",
    )
    digest_window = Window.partitionBy("digest")
    infrequent = joined.filter(F.col("winner").isNull()).withColumns(
        {
            "winner": F.min(_survivor_sort_key()).over(digest_window),
            "group_size": F.count("*").over(digest_window),
        }
    )
    return infrequent.unionByName(joined.filter(F.col("winner").isNotNull())).select(
        "merit.doc_id",
        F.col("winner.merit.doc_id").alias("keep_id"),
        "group_size",
        (F.col("serial") == F.col("winner.serial")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    documents: DataFrame, num_counters: int | None = None
) -> DataFrame:
    """Return the deduplicated rows. Duplicates of heavy hitters are dropped before any text is shuffled."""
    with scratch_scope() as persist:
        survivors = persist(
            _select_heavy_hitter_survivors(
                _materialize_digests(documents), num_counters
            )
        )
    candidates = (
        use_all_cores(documents, "doc_id")
        .select(packed_row(), *_digest_and_priority())
        .join(F.broadcast(survivors), "digest", "left")
        .filter(F.col("winner").isNull() | (F.col("merit") == F.col("winner.merit")))
    )
    priority_window = Window.partitionBy("digest").orderBy(
        "merit", row_hash(F.col("row"))
    )
    return unpack_row(
        candidates.withColumn("rank", F.row_number().over(priority_window)).filter(
            "rank = 1"
        )
    )


def misra_gries(items: DataFrame, num_counters: int) -> DataFrame:
    """Summarize rows of ``item`` and a unique ``serial`` as at most ``num_counters`` rows of ``item`` and ``weight``.

    For n input rows, each weight underestimates the item's count by at most n / (``num_counters`` + 1), so every
    item more frequent than that is included. Bounded-size blocks are summarized, then merged by tree reduction
    (Agarwal et al., "Mergeable Summaries", 2012).
    """
    num_blocks = max(ceil(items.count() / num_counters), 1)
    summaries = items.select(
        F.xxhash64("serial").alias("block"), "item", F.lit(1).alias("weight")
    )
    while True:
        num_blocks = ceil(num_blocks / _SUMMARIES_PER_MERGE)
        summaries = _merge_summaries(
            summaries.withColumn("block", F.pmod("block", F.lit(num_blocks))),
            num_counters,
        )
        if num_blocks == 1:
            return summaries.drop("block")


def _merge_summaries(summaries: DataFrame, num_counters: int) -> DataFrame:
    """Sum the counters in each block, then decrement them all until at most ``num_counters`` remain positive."""
    block_window = (
        Window.partitionBy("block")
        .orderBy(F.desc("weight"))
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    decrement = F.coalesce(
        F.nth_value("weight", num_counters + 1).over(block_window), F.lit(0)
    )
    totals = (
        summaries.repartition("block")
        .groupBy("block", "item")
        .agg(F.sum("weight").alias("weight"))
    )
    return totals.withColumn("weight", F.col("weight") - decrement).filter(
        F.col("weight") > 0
    )


def _select_heavy_hitter_survivors(
    digests: DataFrame, num_counters: int | None
) -> DataFrame:
    """Return ``winner`` and ``group_size`` for each verified heavy-hitter digest, at most ``num_counters`` rows."""
    num_counters = num_counters or max(
        _MIN_COUNTERS, 2 * get_shuffle_partitions(digests.sparkSession)
    )
    items = digests.withColumn("item", F.xxhash64("digest"))
    return materialize(
        items.join(F.broadcast(misra_gries(items, num_counters)), "item", "semi")
        .groupBy("digest")
        .agg(
            F.min(_survivor_sort_key()).alias("winner"),
            F.count("*").alias("group_size"),
        )
        .filter(F.col("group_size") > digests.count() // (num_counters + 1))
    )


def _materialize_digests(documents: DataFrame) -> DataFrame:
    """Materialize the digests so that the ``serial`` IDs, which distinguish duplicate rows, remain stable."""
    row_id = F.monotonically_increasing_id().alias("serial")
    return materialize(
        use_all_cores(documents, "doc_id").select(*_digest_and_priority(), row_id)
    )


def _digest_and_priority() -> tuple[Column, Column]:
    digest = F.unhex(F.sha2(F.regexp_replace(text_or_empty(), WHITESPACE, ""), 256))
    priority = F.struct(
        (-F.length(text_or_empty())).alias("shortness"),
        F.col("doc_id").isNull().alias("lacks_id"),
        "doc_id",
    )
    return digest.alias("digest"), priority.alias("merit")


def _survivor_sort_key() -> Column:
    return F.struct("merit", "serial")
