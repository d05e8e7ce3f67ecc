"""Levenshtein distance join for large sets of short keys with too many deletion variants to shuffle.

Similar keys share a deletion variant, and therefore its prefix. A key has dozens of variants but few distinct
prefixes: ten three-character prefixes for two edits. Each key is shuffled to one *group* per prefix, and variants
are generated and matched only within that group. A group that is too large for one task, e.g. when many keys share
a prefix, is split by extending the prefix one character at a time until it fits. To avoid duplicates, a pair that
occurs in several groups is kept in only one canonical group. Keys are shuffled in compressed batches, grouped by
source and destination task.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from math import ceil

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyroll.functions import deletions, edits, packing
from tallyroll.functions.text import within_edit_distance
from tallyroll.operators.sizing import use_all_cores
from tallyroll.storage.scratch import materialize

# Pickle the matching code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(deletions)
cloudpickle.register_pickle_by_value(packing)

_FIRST_DEPTH = 3

# Groups above _MOST_GROUP_VARIANTS are split. Small groups are combined into buckets, and buckets into tasks.
_MOST_GROUP_VARIANTS = 2**23
_BUCKET_VARIANTS = 2**18
_TASK_VARIANTS = 2**23

# Bytes of keys that a task buffers before packing them.
_BYTES_PACKED_AT_ONCE = 64 * 2**20

# The sample only determines how groups are split and assigned to tasks; the join still processes every key.
_SAMPLE_FRACTION = 0.005

# An existence check stops at this many neighbours, and reruns without a limit if the caller's predicate rejects all.
_ENOUGH_NEIGHBOURS = 4

_PADDING = "\0"
_PLACEMENT = ("_is_left", "_group", "_depth", "_deleted")


@dataclass(frozen=True)
class ShortKeyJoin:
    """Joins right keys of up to ``longest`` characters with all left keys. See ``operators.edit_distance``."""

    key: str
    max_dist: int
    within: Sequence[str]
    longest: int

    def near_pairs(
        self, left: DataFrame, right: DataFrame, predicate: Column | None
    ) -> DataFrame:
        left_key = F.col(f"{self.key}_1")
        right_key = F.col(f"{self.key}_2")
        same_prefix = F.left(left_key, F.col("_depth")) == F.left(
            right_key, F.col("_depth")
        )
        canonical_key = F.when(same_prefix, left_key).otherwise(
            edits.unedited_characters(left_key, right_key, self.max_dist)
        )
        is_canonical_group = F.encode(
            F.rpad(canonical_key, F.col("_depth"), _PADDING), "UTF-32"
        ) == F.col("_start")
        distance = F.array(
            F.levenshtein(left_key, right_key, self.max_dist).cast("long")
        )
        return (
            self._candidates(left, right)
            .withColumn(
                "distance",
                F.explode(
                    F.when(self._is_match(predicate) & is_canonical_group, distance)
                ),
            )
            .drop("_start", "_depth", "_stopped")
        )

    def having_neighbour(
        self, left: DataFrame, right: DataFrame, predicate: Column | None
    ) -> DataFrame:
        """Return the left rows that have at least one match. The result may contain duplicates."""
        columns = [f"{column}_1" for column in left.columns]
        first_pass = materialize(
            self._candidates(left, right, _ENOUGH_NEIGHBOURS)
            .withColumn("_found", F.coalesce(self._is_match(predicate), F.lit(False)))
            .filter("_found or _stopped")
            .groupBy(columns)
            .agg(F.bool_or("_found").alias("_found"))
            .toDF(*left.columns, "_found")
        )
        matched, unresolved = (
            first_pass.filter(F.col("_found") == is_found).drop("_found")
            for is_found in (True, False)
        )
        if unresolved.isEmpty():
            return matched
        return matched.union(
            self._candidates(unresolved, right)
            .filter(self._is_match(predicate))
            .select(columns)
        )

    def _is_match(self, predicate: Column | None) -> Column:
        condition = F.lit(True) if predicate is None else predicate
        for column in self.within:
            condition &= F.col(f"{column}_1") == F.col(f"{column}_2")
        return condition & within_edit_distance(
            f"{self.key}_1", f"{self.key}_2", self.max_dist
        )

    def _candidates(
        self, left: DataFrame, right: DataFrame, neighbour_limit: int | None = None
    ) -> DataFrame:
        """Return candidate pairs with both sides' suffixed columns, one row per shared prefix (``_start``)."""
        max_dist = self.max_dist
        key_1 = f"{self.key}_1"
        key_2 = f"{self.key}_2"
        left = left.filter(F.length(self.key) <= self.longest + max_dist)
        right = right.filter(F.length(self.key) <= self.longest)
        left_columns = [*(f"{column}_1" for column in left.columns), "_start", "_depth"]
        right_columns = [f"{column}_2" for column in right.columns]
        keys = self._side(left, 1).unionByName(
            self._side(right, 2), allowMissingColumns=True
        )
        source_columns = {
            name: "_key" if name in (key_1, key_2) else name
            for name in (*left_columns, *right_columns)
        }
        split_groups, num_variants = self._plan(keys)
        num_tasks = max(
            ceil(num_variants / _TASK_VARIANTS),
            left.sparkSession.sparkContext.defaultParallelism,
        )
        buckets_per_task = ceil(num_variants / num_tasks / _BUCKET_VARIANTS)
        assign_groups = self._grouping(split_groups)

        def pack_for_shuffle(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows in packing.rebatch_by_size(
                assign_groups(batches), _BYTES_PACKED_AT_ONCE
            ):
                bucket_ids = rows["_group"].to_numpy() % (num_tasks * buckets_per_task)
                for task_id, partition in packing.partition_by_range(
                    rows, bucket_ids, buckets_per_task
                ):
                    yield pa.record_batch(
                        {
                            "_task": pa.array([task_id], "int32"),
                            "_parcel": [packing.pack(partition, "_key")],
                        }
                    )

        def generate_candidates(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = packing.unpack(
                payload for batch in batches for payload in batch["_parcel"].to_pylist()
            )
            for _, bucket in packing.partition_by_range(
                rows, rows["_group"].to_numpy() % buckets_per_task, 1
            ):
                placement = (bucket[name].to_numpy(False) for name in _PLACEMENT)
                for (
                    left_indices,
                    right_indices,
                    stopped_early,
                ) in deletions.candidate_pairs(
                    bucket["_key"], *placement, max_dist, neighbour_limit
                ):
                    arrays = {
                        name: bucket[source_columns[name]].take(left_indices)
                        for name in left_columns
                    }
                    arrays |= {
                        name: bucket[source_columns[name]].take(right_indices)
                        for name in right_columns
                    }
                    yield pa.record_batch(
                        {**arrays, "_stopped": pa.array(stopped_early)}
                    )

        schema_template = keys.withColumns({"_start": F.lit(b""), "_depth": F.lit(0)})
        output_columns = [
            F.col(source).alias(name) for name, source in source_columns.items()
        ]
        schema = schema_template.select(
            *output_columns, F.lit(True).alias("_stopped")
        ).schema.toNullable()
        payloads = self._seeded(use_all_cores(keys, "_key")).mapInArrow(
            pack_for_shuffle, "_task int, _parcel binary"
        )
        return (
            payloads.repartitionById(num_tasks, F.col("_task"))
            .groupBy("_task")
            .applyInArrow(generate_candidates, schema)
        )

    def _side(self, side: DataFrame, number: int) -> DataFrame:
        for column in self.within:
            side = side.filter(F.col(column).isNotNull())
        return side.select(
            F.col(self.key).alias("_key"),
            F.lit(number == 1).alias("_is_left"),
            *self.within,
            *(
                F.col(column).alias(f"{column}_{number}")
                for column in side.columns
                if column != self.key
            ),
        )

    def _plan(self, keys: DataFrame) -> tuple[list[list[int]], float]:
        """Return the groups to split at each successive depth and the estimated total variant count."""
        suffix_length = F.greatest(
            F.length("_key") - F.col("_depth") - F.col("_deleted"), F.lit(0)
        )
        num_combinations = num_variants = F.lit(1.0)
        for extra_deletions in range(self.max_dist):
            num_combinations = (
                num_combinations
                * (suffix_length - extra_deletions)
                / (extra_deletions + 1)
            )
            num_variants += F.when(
                F.col("_deleted") + extra_deletions < self.max_dist, num_combinations
            ).otherwise(0)
        sample = materialize(
            self._seeded(keys).select("_key", "_group").sample(_SAMPLE_FRACTION, seed=0)
        )
        split_groups = []
        schema = "_key string, _group long, _start binary, _depth int, _deleted int"
        estimated_load = F.sum(num_variants / _SAMPLE_FRACTION).alias("_load")
        while True:
            group_loads = (
                sample.mapInArrow(self._grouping(split_groups), schema)
                .rollup("_group")
                .agg(estimated_load)
            )
            oversized_groups = dict(
                group_loads.filter(
                    F.col("_group").isNull() | (F.col("_load") > _MOST_GROUP_VARIANTS)
                ).collect()
            )
            total_variants = oversized_groups.pop(None, 1)
            if not oversized_groups or _FIRST_DEPTH + len(split_groups) > self.longest:
                return split_groups, total_variants
            split_groups.append(list(oversized_groups))

    def _seeded(self, keys: DataFrame) -> DataFrame:
        """Assign each key an initial ``_group`` by hashing only the ``within`` columns."""
        return keys.withColumn("_group", F.xxhash64(F.lit(0), *self.within)).drop(
            *self.within
        )

    def _grouping(self, divided: Sequence[Sequence[int]]) -> Callable:
        return partial(
            deletions.in_groups,
            max_dist=self.max_dist,
            first_depth=_FIRST_DEPTH,
            divided=divided,
        )
