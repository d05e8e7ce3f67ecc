"""A reproducible shuffle into equal shards, in built-in functions only.

Rows are numbered once, and a keyed Feistel network permutes the numbers. Shard and slot follow from the
permuted number by arithmetic, and the network runs backwards too, so a loader can tell which row is in
any slot without an index. The network permutes a rectangle just larger than the table; a number that
lands outside is sent through again, which is cycle walking (Black and Rogaway, "Ciphers with Arbitrary
Finite Domains", 2002).
"""

from collections.abc import Callable
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyroll.llm.corpus import packed_row, materialize_with_tie_breakers, unpack_row
from tallyroll.llm.ordered import with_exclusive_prefix_sum
from tallyroll.operators.sizing import get_shuffle_partitions
from tallyroll.storage.scratch import scratch_scope

_ROUNDS = 8

# A walk cannot be longer than the rectangle has spare cells. With more than this many, under one cell
# in 24 is spare, and so long a walk has a chance below 1e-33. It would raise an error.
_MAX_CYCLE_WALK_STEPS = 24


class FeistelPermutation:
    """A bijection of 0 .. ``size`` - 1 that depends on ``size`` and ``seed`` alone."""

    def __init__(self, size: int, seed: int = 0):
        self.size, self.seed = max(size, 1), seed
        self._height = isqrt(self.size - 1) + 1
        self._width = -(-self.size // self._height)

    def forward(self, number: Column) -> Column:
        def one_round(cell: Column, turn: Column) -> Column:
            left = _divide(cell, self._width)
            right = cell % self._width
            return (
                right * self._height
                + (left + self._scramble(right, turn)) % self._height
            )

        return self._walk(number, list(range(_ROUNDS)), one_round)

    def backward(self, number: Column) -> Column:
        def undo_round(cell: Column, turn: Column) -> Column:
            right = _divide(cell, self._height)
            mixed = cell % self._height
            return (
                F.pmod(mixed - self._scramble(right, turn), F.lit(self._height))
                * self._width
                + right
            )

        return self._walk(number, list(reversed(range(_ROUNDS))), undo_round)

    def _scramble(self, half: Column, turn: Column) -> Column:
        return F.pmod(F.xxhash64(F.lit(self.seed), turn, half), F.lit(self._height))

    def _walk(
        self, number: Column, turns: list[int], step: Callable[[Column, Column], Column]
    ) -> Column:
        def network(cell: Column) -> Column:
            return F.aggregate(F.lit(turns), cell, step)

        spare = self._height * self._width - self.size
        return F.aggregate(
            F.array_repeat(F.lit(0), min(spare, _MAX_CYCLE_WALK_STEPS)),
            network(number.cast("long")),
            lambda cell, _: F.when(cell < self.size, cell).otherwise(network(cell)),
            lambda cell: F.when(
                cell >= self.size, F.raise_error("choose another seed")
            ).otherwise(cell),
        )


def assign_shards(documents: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add ``row_number`` (from 0, by ``doc_id``), ``shard`` and ``slot`` (from 0, without gaps).

    The shards' row counts are at most one apart. Rows without a ``doc_id`` are numbered last, rows
    that share one by a hash of their content, and every repeat of a row gets a slot of its own.
    """
    return _place(documents, shards, seed)[0]


def row_number_at(
    shard: Column, slot: Column, rows: int, shards: int, seed: int = 0
) -> Column:
    """Which of ``rows`` rows ``assign_shards`` puts into a slot."""
    return FeistelPermutation(rows, seed).backward(slot * shards + shard)


def write_shards(documents: DataFrame, path: str, shards: int, seed: int = 0) -> None:
    """Write a new folder with a subfolder per shard, whose files by name hold its rows in slot order."""
    with scratch_scope():
        placed, count = _place(documents, shards, seed)
        # Slots are dense, so a row's file follows by arithmetic, without the sampling pass of a sort.
        files_per_shard = -(-get_shuffle_partitions(documents.sparkSession) // shards)
        slots_per_file = count // (shards * files_per_shard) + 1
        file = (
            F.col("shard") * files_per_shard + _divide(F.col("slot"), slots_per_file)
        ).cast("int")
        in_files = placed.repartitionById(
            shards * files_per_shard, file
        ).sortWithinPartitions("shard", "slot")
        in_files.write.partitionBy("shard").parquet(path)


def _place(documents: DataFrame, shards: int, seed: int) -> tuple[DataFrame, int]:
    """The result of ``assign_shards`` and its number of rows. ``documents`` is computed only once."""
    if shards < 1:
        raise ValueError("there must be at least one shard")
    rows = materialize_with_tie_breakers(documents.select(packed_row(), "doc_id"))
    count = rows.count()
    order = [F.col("doc_id").isNull(), F.col("doc_id"), F.col("tie"), F.col("serial")]
    numbered = with_exclusive_prefix_sum(rows, "row_number", F.lit(1), order)
    place = FeistelPermutation(count, seed).forward(F.col("row_number"))
    placed = numbered.withColumn("place", place).withColumns(
        {
            "shard": (F.col("place") % shards).cast("int"),
            "slot": _divide(F.col("place"), shards),
        }
    )
    return unpack_row(placed, "row_number", "shard", "slot"), count


def _divide(number: Column, divisor: int) -> Column:
    return F.call_function("div", number, F.lit(divisor).cast("long"))
