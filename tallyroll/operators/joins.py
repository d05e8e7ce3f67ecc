"""Null-safe and skew-aware equi-joins."""

import threading
from collections import OrderedDict
from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyroll.operators.sizing import (
    is_broadcastable,
    is_tiny,
    scanned_bytes,
    get_shuffle_partitions,
)
from tallyroll.storage.scratch import materialize

# Approximate maximum number of rows per side in a pair of salt buckets.
TILE_SIDE = 1000
LANES = ("_left_lane", "_right_lane")

_SALT = "_salt"

# Sampling only affects how rows are distributed across tasks; every row still takes part in the join.
_SAMPLE_FRACTION = 0.02
_FEWEST_SAMPLED_ROWS = 4

# Any key outside the top 1,000 accounts for less than 0.1% of the rows.
_MAX_HOT_KEYS = 1000

# Stored input bytes per task for multi-step aggregations, sized to avoid spilling.
_BYTES_PER_REDUCER = 8 * 2**20

# Cache the hot keys of recently sampled DataFrames to avoid rescanning a table that is joined again.
_REMEMBERED_SAMPLES = 64
_sample_cache: OrderedDict[tuple[int, int], dict[int, float]] = OrderedDict()
_sample_cache_lock = threading.Lock()


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named columns using null-safe equality. Each key column appears once in the result."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    joined = left.join(right.withColumnsRenamed(right_aliases), condition, how)
    if how == "full":
        joined = joined.withColumns(
            {key: F.coalesce(key, alias) for key, alias in right_aliases.items()}
        )
    return joined.drop(*right_aliases.values())


def join_skewed(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    spread_by: str,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Run a left, inner, semi or anti ``join_null_safe`` that stays balanced when ``df`` has hot keys.

    If ``lookup`` is under the session's broadcast threshold, broadcasting is left to Spark. Otherwise,
    the rows of each hot key are salted by ``spread_by``, a column that varies within the key, and that
    key's lookup rows are replicated for every salt. ``sample_from`` is an optional DataFrame with the
    same keys as ``df`` that is cheaper to sample.
    """
    if is_broadcastable(lookup):
        return join_null_safe(df, lookup, keys, how)
    num_salts = _salts_per_key(df if sample_from is None else sample_from, keys)
    salted = df.withColumn(_SALT, F.pmod(F.xxhash64(spread_by), num_salts).cast("int"))
    replicated = lookup.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return join_null_safe(salted, replicated, [*keys, _SALT], how).drop(_SALT)


def join_salted(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: tuple[str, str],
) -> DataFrame:
    """Run an inner join that handles hot keys on either or both sides. Null keys never match.

    The rows of a hot key are hashed into salt buckets by ``spread_by`` (one column per side), and each
    pair of left and right buckets is joined separately. Both sides are scanned twice.
    """
    tagged_keys = left.select(*keys, F.lit(True).alias("_is_left")).union(
        right.select(*keys, F.lit(False))
    )
    bucket_counts = tagged_keys.groupBy(*keys).agg(*salt_bucket_aggs(F.col("_is_left")))
    hot_keys = materialize(bucket_counts.filter(F.greatest(*LANES) > 1))
    if hot_keys.isEmpty():
        return left.hint("merge").join(right, list(keys))
    left, right = (
        explode_salt_pairs(
            join_skewed(side, hot_keys, keys, spread_by=column), F.lit(is_left), column
        )
        for side, column, is_left in zip(
            (left, right), spread_by, (True, False), strict=True
        )
    )
    return left.hint("merge").join(right, [*keys, *LANES]).drop(*LANES)


def reduce_by_key(
    df: DataFrame, key: str, aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute ``aggregate(df)``, a multi-step aggregation in which every step groups by at least ``key``.

    Rows of non-skewed keys are shuffled once and go through all steps in the same task.
    Only rows of hot keys are shuffled at every step, which keeps them distributed across tasks.
    """
    if is_tiny(df):
        return aggregate(df)
    is_hot = _salts_per_key(df, [key]) > 1
    num_partitions = max(
        scanned_bytes(df) // _BYTES_PER_REDUCER,
        df.sparkSession.sparkContext.defaultParallelism,
    )
    return aggregate(df.filter(~is_hot).repartition(num_partitions, key)).union(
        aggregate(df.filter(is_hot))
    )


def salt_bucket_aggs(is_left: Column) -> list[Column]:
    """Return aggregates, named by ``LANES``, for the number of salt buckets a key needs on each side."""
    counts = (
        F.greatest(F.ceil(F.count_if(side) / TILE_SIDE), F.lit(1))
        for side in (is_left, ~is_left)
    )
    return [
        count.alias(salt_column)
        for count, salt_column in zip(counts, LANES, strict=True)
    ]


def explode_salt_pairs(df: DataFrame, is_left: Column, spread_by: str) -> DataFrame:
    """Salt each row for its own side and replicate it for every salt of the other side.

    Expects the bucket counts from ``salt_bucket_aggs``, treating null as 1.
    """
    for salt_column, is_own_side in zip(LANES, (is_left, ~is_left), strict=True):
        num_salts = F.coalesce(salt_column, F.lit(1))
        own_salt = F.array(F.pmod(F.xxhash64(spread_by), num_salts))
        all_salts = F.sequence(F.lit(0), num_salts - 1)
        df = df.withColumn(
            salt_column, F.explode(F.when(is_own_side, own_salt).otherwise(all_salts))
        )
    return df


def _salts_per_key(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return the number of salts each key needs so that no bucket exceeds a quarter of a partition."""
    key_hash = F.xxhash64(*keys)
    fractions = _estimate_hot_key_fractions(df.select(key_hash.alias("key_hash")))
    num_buckets = 4 * get_shuffle_partitions(df.sparkSession)
    salt_counts = {
        key: ceil(num_buckets * fraction)
        for key, fraction in fractions.items()
        if num_buckets * fraction > 1
    }
    if not salt_counts:
        return F.lit(1)
    salt_count_map = F.map_from_arrays(
        F.lit(list(salt_counts)).cast("array<long>"), F.lit(list(salt_counts.values()))
    )
    return F.when(key_hash.isin(*salt_counts), salt_count_map[key_hash]).otherwise(1)


def _estimate_hot_key_fractions(hashes: DataFrame) -> dict[int, float]:
    """Estimate from a sample the fraction of rows for each of the most frequent key hashes."""
    cache_key = hashes.semanticHash(), scanned_bytes(hashes)
    if (fractions := _sample_cache.get(cache_key)) is not None:
        return fractions
    top_counts = (
        hashes.sample(_SAMPLE_FRACTION, seed=0)
        .rollup("key_hash")
        .agg(F.count("*").alias("rows"))
        .filter(F.col("rows") >= _FEWEST_SAMPLED_ROWS)
        .orderBy(F.desc("rows"), F.asc_nulls_first("key_hash"))
        .take(_MAX_HOT_KEYS + 1)
    )
    fractions = {row.key_hash: row.rows / top_counts[0].rows for row in top_counts[1:]}
    with _sample_cache_lock:
        _sample_cache[cache_key] = fractions
        if len(_sample_cache) > _REMEMBERED_SAMPLES:
            _sample_cache.popitem(last=False)
    return fractions
