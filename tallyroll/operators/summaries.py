"""Summary metrics for a participant table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyroll.functions.numbers import percent
from tallyroll.vocabulary import CONFIRMED, HEADLINE_METRICS, IN_REVIEW, PENDING

_PARTICIPATION_COLUMNS = ("total", "multi_program", "single_program")
_STATUSES = (CONFIRMED, IN_REVIEW, PENDING)


def participation_count_aggs() -> list[Column]:
    """Return aggregate expressions that count total, multi-program and single-program participants."""
    program_count = F.col("program_count")
    counts = F.count("*"), F.count_if(program_count > 1), F.count_if(program_count == 1)
    return [
        count.alias(name)
        for count, name in zip(counts, _PARTICIPATION_COLUMNS, strict=True)
    ]


def status_count_aggs() -> list[Column]:
    """Return aggregate expressions that count classified participants by status."""
    return [F.count_if(F.col("status") == status).alias(status) for status in _STATUSES]


def program_split(counts: DataFrame) -> DataFrame:
    """Return the counts from a ``participation_count_aggs`` row with multi- and single-program percentages."""
    total, multi, single = map(F.col, _PARTICIPATION_COLUMNS)
    multi_pct = percent(multi, total, 1)
    single_pct = percent(single, total, 1)
    return counts.select(
        total,
        multi,
        multi_pct.alias("multi_pct"),
        single,
        single_pct.alias("single_pct"),
    )


def status_shares(counts: DataFrame) -> DataFrame:
    """Unpivot a ``status_count_aggs`` row into a count and percentage per status, omitting zero counts."""
    unpivoted = counts.withColumn("total", sum(map(F.col, _STATUSES))).unpivot(
        "total", list(_STATUSES), "status", "n"
    )
    return unpivoted.filter("n > 0").select(
        "status", "n", percent(F.col("n"), F.col("total"), 2).alias("pct")
    )


def build_summary_metrics(counts: DataFrame) -> DataFrame:
    """Unpivot a row of participation and status counts into the six ordered summary metrics, including zeros."""
    return counts.select(
        F.posexplode(F.array(*_PARTICIPATION_COLUMNS, *_STATUSES)).alias("index", "n")
    ).select(
        (F.col("index") + 1).alias("position"),
        F.lit(list(HEADLINE_METRICS))[F.col("index")].alias("metric"),
        "n",
    )
