"""Running totals over a whole table, or over groups of any size, in built-in functions only."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tallyroll.operators.sizing import get_shuffle_partitions

_RANGES_PER_PARTITION = 4
_SAMPLES_PER_RANGE = 8


class RangePartitioner:
    """Cuts the values of ``key`` into ranges of about equal ``weight``, a few per shuffle partition.

    ``keys`` is a sorted list of keys that occur, ``bounds`` the same as an array, and range n begins at
    the nth of them. They come from a sample, which decides only how evenly the work is spread.
    """

    def __init__(self, frame: DataFrame, key: Column, weight: Column | int = 1):
        keys = frame.select(
            key.alias("key"), F.lit(weight).cast("long").alias("weight")
        )
        [(total,)] = keys.agg(F.sum("weight")).collect()
        wanted = (
            get_shuffle_partitions(frame.sparkSession)
            * _RANGES_PER_PARTITION
            * _SAMPLES_PER_RANGE
        )
        sample = keys.filter(
            F.pmod(F.xxhash64("key"), F.lit(total or 1)) < F.col("weight") * wanted
        )
        bounds = F.filter(
            F.sort_array(F.collect_set("key")),
            lambda _, at: at % _SAMPLES_PER_RANGE == 1,
        )
        [(self.keys, listed)] = sample.agg(bounds, F.to_json(bounds)).collect()
        self.bounds = F.sort_array(
            F.from_json(F.lit(listed), ArrayType(keys.schema["key"].dataType))
        )
        self.last = len(self.keys)

    def number_of(self, key: Column) -> Column:
        """The range that holds ``key``, from 0 to ``last``, by binary search."""

        def advance(found: Column, step: Column) -> Column:
            return F.when(
                F.get(self.bounds, found + step - 1) <= key, found + step
            ).otherwise(found)

        steps = [2**power for power in range(self.last.bit_length(), -1, -1)]
        return F.aggregate(F.lit(steps), F.lit(0), advance)


def with_exclusive_prefix_sum(
    frame: DataFrame,
    name: str,
    value: Column,
    order: Sequence[Column],
    within: Column | int = 0,
    weight: Column | int = 1,
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the earlier rows, by ``order``, with the same ``within``.

    A plain window would send each group through one task. Here the groups are laid end to end and cut
    into ``Ranges``. Each sums its own rows, and the one group that reaches into it from before starts
    at its total so far. ``frame`` is read several times but shuffled once. Ties come in any order.
    """
    group, number = F.lit(within), F.col("_range")
    key = F.struct(
        group.alias("group"),
        *(part.alias(f"part_{at}") for at, part in enumerate(order)),
    )
    ranges = RangePartitioner(frame, key, weight)
    ranged = frame.withColumn("_range", ranges.number_of(key))

    def crosses(bound: Column) -> Column:
        return group.eqNullSafe(F.get(ranges.bounds, bound)["group"])

    # One row per range, so what is collected does not grow with the rows or the groups.
    passed_on = (
        ranged.filter(crosses(number)).groupBy(number).agg(F.sum(value).alias("total"))
    )
    totals = dict(passed_on.collect())
    so_far = Counter()
    carried = [0]
    for at, bound in enumerate(ranges.keys):
        so_far[bound.group] += totals.get(at, 0)
        carried.append(so_far[bound.group])
    offsets = F.split(F.lit(" ".join(map(str, carried))), " ").cast(
        ArrayType(passed_on.schema["total"].dataType)
    )

    earlier = (
        Window.partitionBy(number, group)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = F.when(crosses(number - 1), F.get(offsets, number)).otherwise(0)
    return ranged.withColumn(
        name, offset + F.zeroifnull(F.sum(value).over(earlier))
    ).drop("_range")
