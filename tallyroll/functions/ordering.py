"""Roster sort key and ordered string aggregation."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exceeds the bigint range, so all rows of one program sort before those of the next.
_PROGRAM_ORDER_STRIDE = Decimal(2 * 10**19)


def roster_order() -> Column:
    """Return a sort key that orders entries across rosters by program, then by row.

    The key is numeric rather than a struct so that Spark can find a group's first entry without sorting.
    """
    return F.col("source_ord") * F.lit(_PROGRAM_ORDER_STRIDE) + F.col("row_ord")


def concat_ordered(value: Column, order: Column, separator: str) -> Column:
    """Aggregate a group's non-null values into a delimited string, sorted by ``order``."""
    items = F.when(
        value.isNotNull(), F.struct(order.alias("order"), value.alias("value"))
    )
    return F.array_join(F.sort_array(F.collect_list(items))["value"], separator)
