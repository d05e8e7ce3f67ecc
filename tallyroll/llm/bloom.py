"""A Bloom filter in built-in functions, which keeps rows out of a shuffle that has no use for them.

A key sets a few bits within one 64-bit word (Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient
Bloom Filters", 2007). Building the filter is therefore one aggregate, and asking it is one broadcast join.
It never denies a key that it holds, null included, so an exact join behind it gives the same result as without it.
"""

from collections.abc import Callable
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyroll.storage.scratch import materialize

# No more rows than this are broadcast, each of two numbers.
MAX_WORDS = 2**20

# With these, about one absent key in 200 gets through.
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4

# A fuller filter would let most absent keys through, and is not built.
_MOST_KEYS_PER_WORD = 32


class BloomFilter:
    """The values of the one column of ``keys``, which is read twice. ``store`` writes the filter's words."""

    def __init__(
        self, keys: DataFrame, store: Callable[[DataFrame], DataFrame] = materialize
    ):
        count, key = keys.count(), keys[0]
        self.size = min(max(ceil(count / _KEYS_PER_WORD), 1), MAX_WORDS)
        words = keys.groupBy(self._word(key).alias("_word")).agg(
            F.bit_or(_bit_mask(key)).alias("_bits")
        )
        self.words = store(words) if count <= self.size * _MOST_KEYS_PER_WORD else None

    def split(self, rows: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
        """The rows whose ``key`` may be among the keys, and those whose key surely is not. None is shuffled."""
        if self.words is None:
            return rows, rows.filter(F.lit(False))
        probed = rows.join(
            F.broadcast(self.words), self._word(key) == F.col("_word"), "left"
        )
        may_be_held = F.zeroifnull("_bits").bitwiseAND(_bit_mask(key)) == _bit_mask(key)
        return probed.filter(may_be_held).drop("_word", "_bits"), probed.filter(
            ~may_be_held
        ).drop("_word", "_bits")

    def _word(self, key: Column) -> Column:
        return F.shiftrightunsigned(F.xxhash64(key), 6 * _BITS_PER_KEY) % self.size


def _bit_mask(key: Column) -> Column:
    """The bits of ``key`` in its word, each placed by six bits of its hash."""
    places = (
        F.shiftright(F.xxhash64(key), 6 * at).bitwiseAND(63).cast("int")
        for at in range(_BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), place) for place in places
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
