"""An exact Levenshtein distance join, implemented as an equi-join on signatures.

Two keys within ``k`` edits are guaranteed to share a signature, and only keys that share one are
compared. There are two signature schemes:

* *Segments.* If a key is split into ``k + 1`` segments, at least one is unaffected by the edits (Li, Deng,
  Wang and Feng, "Pass-Join", 2011). Each segment identifies a block. A key has few segments regardless of
  its length, but many keys may share one.
* *Deletion variants.* Both keys reduce to the same string after deleting up to ``k`` characters (Bocek, Hunt
  and Stiller, "Fast Similarity Search in Large Dictionaries", 2007). A key has dozens of variants, but
  each retains most of the key, so false positives are rare.

Segments are used unless there are enough keys of a given length to saturate their blocks, as with millions
of IDs. Those keys are handled by ``operators.short_keys``, which generates deletion variants after the
shuffle. A block that is still oversized, for example because long keys share boilerplate, is split on what
remains of its keys after removing the segment and their common prefix and suffix: by deletion variants if
the remainder is short, otherwise by segmenting again. Any remaining oversized block is tiled (salted on both
sides), so it is never processed by a single task.

Oversized blocks are detected with hash bucket counters aggregated map-side, so signatures are shuffled only
for the join. Matching keys share several signatures, but only the *canonical* one emits the pair (see
``functions.edits``), so no shuffle is needed to deduplicate the pairs.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from math import factorial, inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyroll.functions import edits
from tallyroll.functions.text import common_prefix_length, within_edit_distance
from tallyroll.operators.joins import (
    LANES,
    explode_salt_pairs,
    join_skewed,
    salt_bucket_aggs,
)
from tallyroll.operators.short_keys import ShortKeyJoin
from tallyroll.operators.sizing import (
    broadcast_limit,
    bytes_per_file,
    estimated_bytes,
    scanned_bytes,
    repartition_by_size,
)
from tallyroll.session import run_concurrently
from tallyroll.storage.scratch import materialize

# A block is oversized when each of its keys would be compared against more than this many characters.
CROWDED_BLOCK = 30_000

# Once all blocks reach this fraction of CROWDED_BLOCK, deletion variants are cheaper than the comparisons.
_FILLED_UP_SHARE = 0.1

# A block that needs few comparisons can still be too large for one task.
_LARGE_BLOCK_KEYS = 200_000

# Segment width bounds: keys below the first always use deletion variants; keys at or above the second never do.
_NARROW_PIECE, _WIDE_PIECE = 2, 6

# Smallest expected alphabet size for keys: the decimal digits.
_ALPHABET = 10

# Each re-segmentation multiplies a key's signatures, so after this many a block is tiled instead.
_MAX_RECUTS = 2

# Each key can fan out to dozens of signatures, so repartition into small tasks unless the files are already smaller.
_KEY_BYTES_PER_TASK = 2 * 2**20
_KEY_BYTES_PER_SMALL_FILE = 2**19

# Stored bytes per counter. Blocks share counters, and this keeps a typical one far below the oversized threshold.
_BYTES_PER_COUNTER = 2**11
_FEWEST_COUNTERS, _MOST_COUNTERS = 2**10, 2**40

_DELETE, _RECUT, _TILE = "delete", "recut", "tile"

# Every character takes four bytes in this encoding, so deleting one does not require scanning the string.
_FIXED_WIDTH = "UTF-32"


@dataclass(frozen=True)
class FuzzyMatchSpec:
    """Rows match if their ``key`` values are at most ``max_dist`` edits apart and their ``within`` columns are equal."""

    key: str
    max_dist: int = 2
    within: Sequence[str] = ()


@dataclass(frozen=True)
class _BlockingPlan:
    """The minimum segment width, the oversized blocks to split at each level, and a size bound for the left side.

    If ``short_keys`` is set, that join handles the right keys that are too short to segment.
    """

    narrowest: int
    splits: Sequence[DataFrame] = ()
    left_bytes: float = inf
    short_keys: ShortKeyJoin | None = None


def near_pairs(
    left: DataFrame,
    right: DataFrame,
    nearness: FuzzyMatchSpec,
    where: Column | None = None,
) -> DataFrame:
    """Return all pairs of left and right rows that match under ``nearness`` and satisfy ``where``.

    Each side should be a materialized table of distinct keys with at most a few small extra columns, since
    these are copied to every signature. The result has the columns suffixed ``_1`` and ``_2``, plus ``distance``.
    """
    plan = _choose_blocking(left, right, nearness)
    distance = F.levenshtein(
        f"{nearness.key}_1", f"{nearness.key}_2", nearness.max_dist
    ).cast("long")
    columns = [
        *(f"{column}_1" for column in left.columns),
        *(f"{column}_2" for column in right.columns),
    ]
    matches, is_canonical = run_concurrently(
        lambda: _join_on_signatures(left, right, plan, nearness, where, "inner"),
        lambda: _is_canonical_match(plan, nearness),
    )
    # A filter would be pushed into the join condition and break code generation, so use explode instead.
    pairs = matches.select(
        *columns, F.explode(F.when(is_canonical, F.array(distance))).alias("distance")
    )
    return (
        pairs.unionByName(plan.short_keys.near_pairs(left, right, where))
        if plan.short_keys
        else pairs
    )


def having_neighbour(
    left: DataFrame,
    right: DataFrame,
    nearness: FuzzyMatchSpec,
    where: Column | None = None,
) -> DataFrame:
    """Return the left rows that ``near_pairs`` would match, using a semi join to avoid enumerating pairs."""
    plan = _choose_blocking(left, right, nearness)
    matches = _join_on_signatures(left, right, plan, nearness, where, "left_semi")
    matches = matches.select(
        *(F.col(f"{column}_1").alias(column) for column in left.columns)
    )
    if plan.short_keys:
        matches = matches.union(plan.short_keys.having_neighbour(left, right, where))
    return matches.distinct()


def add_stable_signatures(
    keys: DataFrame, nearness: FuzzyMatchSpec, to_probe: bool = False
) -> DataFrame:
    """Add a ``signature`` column that is independent of the other keys and can therefore be persisted.

    A stored key shares at least one signature with the probe signatures (``to_probe``) of any matching key.
    """
    signatures = _generate_signatures(
        keys, _BlockingPlan(_WIDE_PIECE), nearness, is_left=to_probe
    )
    return signatures.select(
        *signatures.columns[: len(keys.columns)], signatures.columns[-1]
    ).toDF(*keys.columns, "signature")


def _join_on_signatures(
    left: DataFrame,
    right: DataFrame,
    plan: _BlockingPlan,
    nearness: FuzzyMatchSpec,
    where: Column | None,
    how: str,
) -> DataFrame:
    left_key = F.col(f"{nearness.key}_1")
    right_key = F.col(f"{nearness.key}_2")
    bigrams_1 = F.col("_bigrams_1")
    bigrams_2 = F.col("_bigrams_2")
    condition = [
        F.col("_signature_1") == F.col("_signature_2"),
        *(F.col(f"{column}_1") == F.col(f"{column}_2") for column in nearness.within),
        # An edit removes at most two bigrams, so this cheap check prunes most candidates.
        F.bit_count(bigrams_1.bitwiseAND(F.bitwise_not(bigrams_2)))
        <= 2 * nearness.max_dist,
        F.bit_count(bigrams_2.bitwiseAND(F.bitwise_not(bigrams_1)))
        <= 2 * nearness.max_dist,
        F.lit(True) if where is None else where,
        (left_key == right_key)
        | within_edit_distance(left_key, right_key, nearness.max_dist),
    ]
    # Spark's size estimate ignores the fan-out, so choose the join strategy from the measured size.
    can_broadcast = how == "inner" and plan.left_bytes <= broadcast_limit(
        left.sparkSession
    )
    # On a small table, building these query plans takes longer than executing them.
    left_signatures, right_signatures = run_concurrently(
        lambda: _generate_signatures(left, plan, nearness, is_left=True),
        lambda: _generate_signatures(right, plan, nearness, is_left=False),
    )
    return left_signatures.hint("broadcast" if can_broadcast else "merge").join(
        right_signatures, condition, how
    )


def _is_canonical_match(plan: _BlockingPlan, nearness: FuzzyMatchSpec) -> Column:
    """Check that a pair joined on its first shared placement at every level and on its canonical deletion variant."""
    text_columns = [
        nearness.key,
        *(f"_text{depth}" for depth in range(1, len(plan.splits) + 1)),
    ]
    left_texts, right_texts = (
        [F.col(f"{name}_{side}") for name in text_columns] for side in (1, 2)
    )
    unedited = edits.unedited_characters(
        F.coalesce(*left_texts[::-1]), F.coalesce(*right_texts[::-1]), nearness.max_dist
    )
    block = F.col("_deleting_in_1")
    is_canonical = block.isNull() | (
        F.col("_signature_1") == F.xxhash64(block, F.encode(unedited, _FIXED_WIDTH))
    )
    for depth in reversed(range(len(text_columns))):
        placement = F.col(f"_place{depth}_1")
        is_first = edits.is_first_matching_placement(
            placement, left_texts[depth], right_texts[depth], nearness.max_dist
        )
        is_canonical = (placement.isNull() | is_first) & is_canonical
    return is_canonical


def _choose_blocking(
    left: DataFrame, right: DataFrame, nearness: FuzzyMatchSpec
) -> _BlockingPlan:
    columns = [nearness.key, *nearness.within]
    is_left = F.col("_is_left")
    keys = left.select(*columns, F.lit(True).alias("_is_left")).union(
        right.select(*columns, F.lit(False))
    )
    plan = _BlockingPlan(_narrowest_piece(keys, nearness))
    if plan.narrowest > _NARROW_PIECE:
        # Include the next width too, since most left keys of both widths would otherwise go through both joins.
        min_width = min(plan.narrowest + 1, _WIDE_PIECE)
        max_length = min_width * (nearness.max_dist + 1) - 1
        short_keys = ShortKeyJoin(
            nearness.key, nearness.max_dist, nearness.within, max_length
        )
        plan = _BlockingPlan(min_width, short_keys=short_keys)
    segments = _split_initial_segments(
        _exclude_short_key_rows(keys, plan, is_left), nearness, plan, is_left
    )
    splits = []
    while True:
        buckets = _find_oversized_buckets(segments, nearness, len(left.columns))
        totals, *oversized = buckets.orderBy("_counter").take(2) or [{"_left_bytes": 0}]
        if (
            not oversized
            or (blocks := _crowded_blocks(segments, buckets, nearness)).isEmpty()
        ):
            return replace(
                plan, splits=splits, left_bytes=inf if splits else totals["_left_bytes"]
            )
        segments = materialize(
            join_skewed(
                segments, blocks, ["_block"], "left_semi", spread_by=nearness.key
            )
        )
        splits.append(
            materialize(
                _plan_block_splits(
                    segments, blocks, nearness, may_recut=len(splits) < _MAX_RECUTS
                )
            )
        )
        segments = _split(
            segments,
            splits[-1].filter(F.col("_how") == _RECUT),
            nearness,
            is_left,
            "inner",
        )


def _narrowest_piece(keys: DataFrame, nearness: FuzzyMatchSpec) -> int:
    """Count keys per segment width to find the minimum width at which uniform keys do not saturate their blocks."""
    if estimated_bytes(keys) <= CROWDED_BLOCK * _ALPHABET**_NARROW_PIECE:
        return _NARROW_PIECE
    num_segments = nearness.max_dist + 1
    width = F.col("_width")
    num_groups = (
        F.approx_count_distinct(F.xxhash64(*nearness.within))
        if nearness.within
        else F.lit(1)
    )
    [(max_saturated_width,)] = (
        keys.withColumn("_width", (F.length(nearness.key) / num_segments).cast("int"))
        .filter(width.between(_NARROW_PIECE, _WIDE_PIECE - 1))
        .groupBy("_width")
        .agg(
            (_comparisons_per_key() / num_groups / F.pow(_ALPHABET, width)).alias(
                "_load"
            )
        )
        .agg(
            F.max(
                F.when(
                    F.col("_load") * width * num_segments
                    > _FILLED_UP_SHARE * CROWDED_BLOCK,
                    width,
                )
            )
        )
        .collect()
    )
    return max_saturated_width + 1 if max_saturated_width else _NARROW_PIECE


def _exclude_short_key_rows(
    df: DataFrame, plan: _BlockingPlan, is_left: Column
) -> DataFrame:
    """Filter out rows whose matches are all covered by the short-key join."""
    if not (short_keys := plan.short_keys):
        return df
    return df.filter(
        F.length(short_keys.key) + F.when(is_left, short_keys.max_dist).otherwise(0)
        > short_keys.longest
    )


def _split_initial_segments(
    df: DataFrame, nearness: FuzzyMatchSpec, plan: _BlockingPlan, is_left: Column
) -> DataFrame:
    initial_columns = {
        "_text": F.col(nearness.key),
        "_block": F.xxhash64(F.lit(0), *nearness.within),
        "_deletes": F.lit(False),
    }
    segments = _cut(
        df.dropna(subset=nearness.key).withColumns(initial_columns),
        F.lit(True),
        nearness,
        plan.narrowest,
        is_left,
    )
    return segments.filter(~F.col("_deletes")) if plan.short_keys else segments


def _cut(
    df: DataFrame,
    condition: Column,
    nearness: FuzzyMatchSpec,
    min_width: int,
    is_left: Column,
) -> DataFrame:
    """Explode rows matching ``condition`` into one row per segment of ``_text``, with the segment's ``_block`` and
    the remainder as ``_text``. Text too short to segment stays whole, with ``_place`` null and ``_deletes`` true.

    Right-side text is segmented by its own length. Left-side text probes the segments of every length
    that a match could have, at every position that edits could have shifted them to.
    """
    text = F.col("_text")
    k = nearness.max_dist
    width = F.col("_width")
    block = F.col("_block")
    widths = [
        edits.segment_width(F.length(text) + F.when(is_left, delta).otherwise(0), k)
        for delta in (-k, 0, k)
    ]
    usable_widths = F.array_distinct(
        F.array(
            *(
                F.when(condition & (candidate >= min_width), candidate)
                for candidate in widths
            )
        )
    )
    num_placements = (
        F.when(width.isNull(), 1)
        .when(is_left, len(edits.segment_placements(k)))
        .otherwise(k + 1)
    )
    segment_index, start = edits.locate_segment(text, width, F.col("_place"), k)
    segment = F.substring(text, start, width)
    exploded = df.withColumn("_width", F.explode(usable_widths)).withColumn(
        "_place", F.explode(F.sequence(F.lit(0), num_placements - 1))
    )
    return exploded.withColumns(
        {
            "_block": F.when(
                condition, F.xxhash64(block, segment_index, segment)
            ).otherwise(block),
            "_text": F.when(width.isNull(), text).otherwise(
                F.overlay(text, F.lit(""), start, width)
            ),
            "_deletes": F.col("_deletes") | condition & width.isNull(),
            "_place": F.when(width.isNotNull(), F.col("_place")),
        }
    ).drop("_width")


def _comparisons_per_key() -> Column:
    return F.count_if("_is_left") / F.count("*") * F.count_if(~F.col("_is_left"))


def _add_bucket(segments: DataFrame) -> DataFrame:
    num_buckets = min(
        max(scanned_bytes(segments) // _BYTES_PER_COUNTER, _FEWEST_COUNTERS),
        _MOST_COUNTERS,
    )
    return segments.withColumn("_counter", F.pmod("_block", F.lit(num_buckets)))


def _find_oversized_buckets(
    segments: DataFrame, nearness: FuzzyMatchSpec, num_left_columns: int
) -> DataFrame:
    """Return each ``_counter`` that may hold an oversized block, plus a null rollup row bounding the left signatures' size.

    A bucket sums over its blocks, and on average a key is compared with at most a quarter of its block's characters.
    No oversized block is therefore missed, regardless of how its rows are distributed across tasks.
    """
    k = nearness.max_dist
    length = F.length(nearness.key)
    is_segment = ~F.col("_deletes")
    num_variants = F.when(is_segment, 1).otherwise(F.pow(length + k, k) / factorial(k))
    row_bytes = F.octet_length(nearness.key) + 8 * (num_left_columns + 6)
    is_oversized = (F.sum(F.when(is_segment, length)) > 4 * CROWDED_BLOCK) | (
        F.count_if(is_segment) > _LARGE_BLOCK_KEYS
    )
    left_bytes = F.sum(F.when(F.col("_is_left"), num_variants * row_bytes).otherwise(0))
    bucket_stats = (
        _add_bucket(segments)
        .rollup("_counter")
        .agg(is_oversized.alias("_is_full"), left_bytes.alias("_left_bytes"))
    )
    return bucket_stats.filter(F.col("_counter").isNull() | F.col("_is_full"))


def _crowded_blocks(
    segments: DataFrame, buckets: DataFrame, nearness: FuzzyMatchSpec
) -> DataFrame:
    """Compute exact block sizes within ``buckets`` and materialize the oversized blocks with their load and salt counts."""
    bucketed = _add_bucket(segments).filter(~F.col("_deletes"))
    oversized_buckets = materialize(buckets.select("_counter"))
    candidates = join_skewed(
        bucketed, oversized_buckets, ["_counter"], "left_semi", spread_by=nearness.key
    )
    load = _comparisons_per_key()
    is_expensive = load * F.avg(F.length(nearness.key)) > CROWDED_BLOCK
    block_stats = candidates.groupBy("_block").agg(
        load.alias("_load"),
        is_expensive.alias("_is_busy"),
        (is_expensive | (F.count("*") > _LARGE_BLOCK_KEYS)).alias("_is_crowded"),
        *salt_bucket_aggs(F.col("_is_left")),
    )
    return materialize(block_stats.filter("_is_crowded"))


def _plan_block_splits(
    segments: DataFrame, blocks: DataFrame, nearness: FuzzyMatchSpec, may_recut: bool
) -> DataFrame:
    """Return each oversized block's split strategy (``_how``) and common prefix and suffix lengths (``_head``, ``_tail``)."""
    text = F.col("_text")
    k = nearness.max_dist
    prefix_length = F.col("_head")
    suffix_length = F.col("_tail")
    common_prefix = common_prefix_length(F.min(text), F.max(text))
    common_suffix = common_prefix_length(F.min(F.reverse(text)), F.max(F.reverse(text)))
    affixes = segments.groupBy("_block").agg(
        common_prefix.alias("_head"),
        F.least(common_suffix, F.min(F.length(text)) - common_prefix).alias("_tail"),
        F.avg(F.length(text)).alias("_length"),
    )
    num_variants = F.pow(
        F.col("_length") - prefix_length - suffix_length, k
    ) / factorial(k)
    has_few_variants = num_variants < F.least(
        "_load",
        F.lit((_WIDE_PIECE * (k + 1)) ** k / factorial(k) if may_recut else inf),
    )
    strategy = (
        F.when(~F.col("_is_busy"), _TILE)
        .when(has_few_variants, _DELETE)
        .otherwise(_RECUT if may_recut else _TILE)
    )
    salt_counts = [
        F.when(strategy == _TILE, F.col(column)).alias(column) for column in LANES
    ]
    return affixes.join(blocks, "_block").select(
        "_block", prefix_length, suffix_length, strategy.alias("_how"), *salt_counts
    )


def _split(
    df: DataFrame,
    splits: DataFrame,
    nearness: FuzzyMatchSpec,
    is_left: Column,
    join_type: str,
) -> DataFrame:
    """Apply ``splits``. ``_split_text`` holds the text used for re-segmentation or for deletion variants."""
    text, prefix_length, suffix_length, strategy = map(
        F.col, ("_text", "_head", "_tail", "_how")
    )
    planned = join_skewed(df, splits, ["_block"], join_type, spread_by=nearness.key)
    stripped = explode_salt_pairs(planned, is_left, nearness.key).withColumns(
        {
            "_text": F.coalesce(
                F.substring(
                    text,
                    prefix_length + 1,
                    F.length(text) - prefix_length - suffix_length,
                ),
                text,
            ),
            "_block": F.when(strategy == _TILE, F.xxhash64("_block", *LANES)).otherwise(
                F.col("_block")
            ),
            "_deletes": F.col("_deletes") | strategy.eqNullSafe(_DELETE),
        }
    )
    stripped = stripped.withColumn("_split_text", F.when(strategy != _TILE, text)).drop(
        "_head", "_tail", *LANES
    )
    return _cut(
        stripped, strategy.eqNullSafe(_RECUT), nearness, _NARROW_PIECE, is_left
    ).drop("_how")


def _generate_signatures(
    side: DataFrame, plan: _BlockingPlan, nearness: FuzzyMatchSpec, is_left: bool
) -> DataFrame:
    """Return the columns of ``side``, the provenance columns that ``_is_canonical_match`` needs, and the signature."""
    suffix = "_1" if is_left else "_2"
    df = _exclude_short_key_rows(side, plan, F.lit(is_left))
    if (
        bytes_per_file(side) > _KEY_BYTES_PER_SMALL_FILE
        or plan.splits
        or plan.narrowest > _NARROW_PIECE
    ):
        df = repartition_by_size(
            df, nearness.key, *nearness.within, bytes_per_task=_KEY_BYTES_PER_TASK
        )
    df = df.withColumn("_bigrams", _bigram_bitmask(F.col(nearness.key)))
    df = _split_initial_segments(df, nearness, plan, F.lit(is_left)).withColumnRenamed(
        "_place", "_place0"
    )
    text_columns, placement_columns = [], ["_place0"]
    for depth, splits in enumerate(plan.splits, start=1):
        text_columns = [*text_columns, f"_text{depth}"]
        placement_columns = [*placement_columns, f"_place{depth}"]
        df = _split(df, splits, nearness, F.lit(is_left), "left")
        df = df.withColumnsRenamed(
            {"_split_text": text_columns[-1], "_place": placement_columns[-1]}
        )
    df = df.withColumn("_deleting_in", F.when(F.col("_deletes"), F.col("_block")))
    output_columns = [
        *side.columns,
        "_bigrams",
        *text_columns,
        *([*placement_columns, "_deleting_in"] if is_left else []),
    ]
    text = F.when(F.col("_deletes"), F.col("_text")).otherwise("")
    return _explode_deletion_variants(df, text, nearness.max_dist).select(
        *(F.col(column).alias(column + suffix) for column in output_columns),
        F.xxhash64("_block", "_variant").alias("_signature" + suffix),
    )


def _bigram_bitmask(key: Column) -> Column:
    """Hash the bigrams of a key, including start and end markers, into a 64-bit mask."""
    bigrams = F.regexp_extract_all(
        F.concat(F.lit("^"), key, F.lit("$")), F.lit("(?s)(?=(..))."), 1
    )
    zero = F.lit(0).cast("long")
    one = F.lit(1).cast("long")
    mask = F.aggregate(
        bigrams,
        zero,
        lambda acc, bigram: acc.bitwiseOR(
            F.call_function("shiftleft", one, F.hash(bigram))
        ),
    )
    # If this were nullable, the join would push a null filter down to the scan and compute it twice.
    return F.coalesce(mask, zero)


def _explode_deletion_variants(
    df: DataFrame, text: Column, max_deletions: int
) -> DataFrame:
    """Return one row per distinct ``_variant`` of ``text`` with up to ``max_deletions`` characters deleted."""
    variant = F.col("_variant")
    position = F.col("_at")
    char_bytes = 4
    df = df.withColumns({"_variant": F.encode(text, _FIXED_WIDTH), "_at": F.lit(1)})
    # The position just past the end is a no-op, and only the first of a run of equal characters is deleted.
    positions = F.explode(
        F.sequence(position, F.length(variant) + 1, F.lit(char_bytes))
    )
    is_run_start = F.substring(variant, position, char_bytes) != F.substring(
        variant, position - char_bytes, char_bytes
    )
    shortened = F.overlay(variant, F.lit(b""), position, char_bytes)
    for _ in range(max_deletions):
        df = df.withColumn("_at", positions).filter((position == 1) | is_run_start)
        df = df.withColumn("_variant", shortened)
    return df
