"""Distinct participant counts by program. Distinct counts are not additive, so each is computed separately.

The number of programs is small regardless of the number of entries. Arrays and windows here hold one
element per program, or per program and month, and never one per entry or participant.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyroll.functions.text import trim, upper
from tallyroll.functions.times import entry_month
from tallyroll.operators.records import filter_valid_ids
from tallyroll.storage.scratch import materialize
from tallyroll.vocabulary import CONFIRMED, IN_REVIEW, PENDING


def attendance() -> Column:
    """Return an aggregate for ``aggregate_participants`` that collects the program rows of ``build_id_usage``."""
    program = F.when(
        F.col("source").isNotNull(), F.struct("source", "first", "occurrences")
    )
    return F.collect_list(program).alias("attendance")


def compute_program_reach(classified: DataFrame) -> DataFrame:
    """Count each program's entries and its participants by status. Requires the ``attendance`` column."""
    statuses = {"confirmed": CONFIRMED, "in_review": IN_REVIEW, "pending": PENDING}
    return (
        classified.select("status", "program_count", F.inline("attendance"))
        .groupBy("source")
        .agg(
            F.sum("occurrences").alias("entries"),
            F.count("*").alias("participants"),
            F.count_if(F.col("program_count") == 1).alias("exclusive"),
            *(
                F.count_if(F.col("status") == status).alias(name)
                for name, status in statuses.items()
            ),
        )
    )


def count_program_combinations(records: DataFrame) -> DataFrame:
    """Count ``participants`` and ``entries`` for each distinct set of attended ``sources``."""
    return (
        filter_valid_ids(records)
        .groupBy("id")
        .agg(
            F.sort_array(F.collect_set("source")).alias("sources"),
            F.count("*").alias("entries"),
        )
        .groupBy("sources")
        .agg(F.count("*").alias("participants"), F.sum("entries").alias("entries"))
    )


def pair_programs(per_program: DataFrame) -> DataFrame:
    """Expand one row per ``source`` into one row per program pair, with columns suffixed ``_1`` and ``_2``."""
    all_sources = per_program.agg(
        F.sort_array(F.collect_list("source")).alias("sources")
    )
    pairs = _explode_program_pairs(all_sources).filter(
        F.col("source_1") != F.col("source_2")
    )
    for side in (1, 2):
        suffixed = per_program.toDF(
            *(f"{column}_{side}" for column in per_program.columns)
        )
        pairs = pairs.join(suffixed, f"source_{side}")
    return pairs


def compute_program_overlap(records: DataFrame) -> DataFrame:
    """Compute the shared participant count and Jaccard similarity of each program pair.

    Pairs are generated per program combination rather than per participant.
    """
    pair_counts = materialize(
        _explode_program_pairs(count_program_combinations(records))
        .groupBy("source_1", "source_2")
        .agg(F.sum("participants").alias("shared"))
    )
    sizes = pair_counts.filter(F.col("source_1") == F.col("source_2")).select(
        "source_1", "shared"
    )
    shared = F.zeroifnull("shared")
    jaccard = shared / (F.col("size_1") + F.col("size_2") - shared)
    return (
        pair_programs(sizes.toDF("source", "size"))
        .join(pair_counts, ["source_1", "source_2"], "left")
        .select(
            "source_1", "source_2", shared.alias("shared"), jaccard.alias("jaccard")
        )
    )


def cube(records: DataFrame) -> DataFrame:
    """Count participants and entries by program, town and year, including all subtotals."""
    dimensions = ["source", "town", "entry_year"]
    return (
        filter_valid_ids(records)
        .withColumns({"town": upper(trim("town")), "entry_year": F.year("recorded_at")})
        .groupBy(*dimensions, "id")
        .count()
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("totals_mask"),
            F.count_distinct("id").alias("participants"),
            F.sum("count").alias("entries"),
        )
        .select("totals_mask", *dimensions, "participants", "entries")
    )


def count_monthly_participants(records: DataFrame) -> DataFrame:
    """Count active, new-to-program, new-overall and cumulative participants per program and month."""
    month = F.col("month_start")
    activity = (
        filter_valid_ids(records)
        .select("id", "source", entry_month().alias("month_start"))
        .distinct()
    )
    first_months = {
        "first_overall": F.min(month).over(Window.partitionBy("id")),
        "first_in_program": F.min(month).over(Window.partitionBy("id", "source")),
    }
    cumulative_window = Window.partitionBy("source").orderBy(month)
    return (
        activity.withColumns(first_months)
        .groupBy("source", month)
        .agg(
            F.count("*").alias("active"),
            F.count_if(month == F.col("first_in_program")).alias("new_to_program"),
            F.count_if(month == F.col("first_overall")).alias("new_overall"),
        )
        .withColumn("cumulative", F.sum("new_to_program").over(cumulative_window))
    )


def _explode_program_pairs(df: DataFrame) -> DataFrame:
    """Explode a sorted ``sources`` array, pairing each program with itself and with every later one."""
    remaining_sources = F.slice("sources", F.col("index") + 1, F.size("sources"))
    return (
        df.select("*", F.posexplode("sources").alias("index", "source_1"))
        .withColumn("source_2", F.explode(remaining_sources))
        .drop("sources", "index")
    )
