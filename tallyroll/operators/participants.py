"""Aggregate records into participants, with one row per distinct ID.

Null and each placeholder count as one ID, so entries and names can be heavily skewed towards a single
ID. Entries are therefore pre-aggregated by ID and name, and by ID and program. After that, only counts
and the short list of programs are combined per ID. For non-skewed IDs, both steps run in one task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyroll.functions.identifiers import is_unverifiable
from tallyroll.functions.ordering import concat_ordered, roster_order
from tallyroll.operators.joins import reduce_by_key
from tallyroll.operators.ranking import with_position
from tallyroll.vocabulary import (
    CONFIRMED,
    IN_REVIEW,
    NAME_SEPARATOR,
    PENDING,
    PROGRAM_SEPARATOR,
    UNKNOWN_NAME,
)

# Maximum number of names sorted and concatenated in a single group.
NAMES_PER_SLICE = 100_000


def id_counts(records: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Count the entries per ID as ``occurrences``, along with any ``extra_aggs``."""
    return records.groupBy("id").agg(F.count("*").alias("occurrences"), *extra_aggs)


def count_id_name_pairs(records: DataFrame) -> DataFrame:
    """Count the ``entries`` for each distinct (ID, name) pair."""
    return records.groupBy("id", "name").agg(F.count("*").alias("entries"))


def count_names_per_id(pair_counts: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate ``count_id_name_pairs`` into the per-ID ``occurrences`` and ``name_count`` needed for a status."""
    return pair_counts.groupBy("id").agg(
        F.sum("entries").alias("occurrences"),
        F.count("*").alias("name_count"),
        *extra_aggs,
    )


def build_id_usage(records: DataFrame) -> DataFrame:
    """Return one row per (ID, name) pair and one per (ID, program) pair.

    ``first`` is the pair's first occurrence in roster order. Name rows have a ``name_count`` of 1
    and a null ``source``; program rows hold their entry count in ``occurrences``.
    """
    is_name = F.col("_is_name")
    # Grouping sets would reshuffle records that are already partitioned by ID.
    exploded = records.withColumn("_is_name", F.explode(F.lit([True, False])))
    exploded = exploded.withColumns(
        {
            "name": F.when(is_name, F.col("name")),
            "source": F.when(~is_name, F.col("source")),
        }
    )
    usage = exploded.groupBy("id", "name", "source", is_name).agg(
        F.min(roster_order()).alias("first"),
        F.when(is_name, 0).otherwise(F.count("*")).alias("occurrences"),
        is_name.cast("long").alias("name_count"),
    )
    return usage.drop("_is_name")


def is_name_row() -> Column:
    """Return whether a ``build_id_usage`` row is a name row rather than a program row."""
    return F.col("source").isNull()


def usage_merge_aggs() -> list[Column]:
    """Return aggregates that merge ``build_id_usage`` rows with the same ID and source."""
    return [
        F.min_by("name", "first").alias("name"),
        F.min("first").alias("first"),
        F.sum("occurrences").alias("occurrences"),
        F.sum("name_count").alias("name_count"),
    ]


def aggregate_participants(usage: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate ``build_id_usage`` rows into the participant table. The primary name comes from the first entry."""
    return usage.groupBy("id").agg(
        F.min_by("name", F.when(is_name_row(), F.col("first"))).alias("primary_name"),
        F.sum("occurrences").alias("occurrences"),
        concat_ordered(F.col("source"), F.col("first"), PROGRAM_SEPARATOR).alias(
            "programs"
        ),
        F.count("source").alias("program_count"),
        F.sum("name_count").alias("name_count"),
        *extra_aggs,
    )


def build_participants(records: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Build the participant table, passing any ``extra_aggs`` to ``aggregate_participants``.

    Scans ``records`` up to three times.
    """
    return reduce_by_key(
        records,
        "id",
        lambda df: aggregate_participants(build_id_usage(df), *extra_aggs),
    )


def filter_multi_program(participants: DataFrame) -> DataFrame:
    return participants.filter(F.col("program_count") > 1)


def filter_single_program(participants: DataFrame) -> DataFrame:
    return participants.filter(F.col("program_count") == 1)


def report_order() -> Column:
    return F.asc_nulls_last("id")


def status(is_flagged: Column) -> Column:
    """Return the verification status of a participant's ID, given whether it is the ``id_1`` of an alert."""
    return (
        F.when(is_unverifiable("id"), PENDING)
        .when(is_flagged, IN_REVIEW)
        .otherwise(CONFIRMED)
    )


def classify_participants(
    participants: DataFrame, alerts: DataFrame | None = None
) -> DataFrame:
    """Add ``status``. Only an alert's ``id_1`` is marked as in review; without alerts, no ID is."""
    if alerts is None:
        return participants.withColumn("status", status(F.lit(False)))
    flagged_ids = alerts.select("id_1").distinct()
    joined = participants.join(flagged_ids, F.col("id") == F.col("id_1"), "left")
    return joined.withColumn("status", status(F.col("id_1").isNotNull())).drop("id_1")


def classify_and_sort_participants(
    participants: DataFrame, alerts: DataFrame | None = None
) -> DataFrame:
    """Add ``status`` as in ``classify_participants`` and sort by ``report_order``.

    The flagged IDs are unioned in before the sort, which avoids the extra shuffle of a join.
    """
    if alerts is None:
        return classify_participants(participants).orderBy(report_order())
    flagged_ids = (
        alerts.select(F.col("id_1").alias("id"))
        .distinct()
        .withColumn("_is_flag", F.lit(True))
    )
    combined = participants.withColumn("_is_flag", F.lit(False)).unionByName(
        flagged_ids, allowMissingColumns=True
    )
    is_flagged = F.bool_or("_is_flag").over(Window.partitionBy("id"))
    classified = combined.repartitionByRange(report_order()).withColumn(
        "status", status(is_flagged)
    )
    return (
        classified.filter(~F.col("_is_flag")).drop("_is_flag").orderBy(report_order())
    )


def name_slice() -> Column:
    """Return the start of the slice of ``NAMES_PER_SLICE`` roster rows in which a name first appears."""
    return F.col("first") - F.pmod("first", NAMES_PER_SLICE)


def name_list_agg() -> Column:
    """Return an aggregate over name rows that concatenates the names in order of first appearance."""
    name = F.when(is_name_row(), F.coalesce("name", F.lit(UNKNOWN_NAME)))
    return concat_ordered(name, F.col("first"), NAME_SEPARATOR)


def name_lists(names: DataFrame) -> DataFrame:
    """Return the concatenated ``names`` and ``name_count`` per ``id``, from rows with ``name`` and ``first``.

    Each slice is sorted and concatenated separately to distribute the work across tasks; the final
    aggregation only concatenates the slices.
    """
    slice_names = concat_ordered(
        F.coalesce("name", F.lit(UNKNOWN_NAME)), F.col("first"), NAME_SEPARATOR
    )
    slices = names.groupBy("id", name_slice().alias("slice")).agg(
        slice_names.alias("names"), F.count("*").alias("size")
    )
    all_names = concat_ordered(F.col("names"), F.col("slice"), NAME_SEPARATOR)
    return slices.groupBy("id").agg(
        all_names.alias("names"), F.sum("size").alias("name_count")
    )


def profile_ids(usage: DataFrame, positions: DataFrame) -> DataFrame:
    """Extend ``aggregate_participants`` with ``id_length``, ``names`` (as in ``name_lists``) and ``position``."""
    slice_key = F.when(is_name_row(), name_slice()).alias("slice")
    slices = usage.groupBy("id", "source", slice_key).agg(
        *usage_merge_aggs(), name_list_agg().alias("names")
    )
    names = concat_ordered(
        F.when(is_name_row(), F.col("names")), F.col("first"), NAME_SEPARATOR
    )
    # Union the positions into the final aggregation, since a join would shuffle the names again.
    combined = slices.unionByName(
        positions.select("id", "position"), allowMissingColumns=True
    )
    profile = aggregate_participants(
        combined, names.alias("names"), F.max("position").alias("position")
    )
    return profile.withColumn("id_length", F.length("id").cast("long"))


def rank_by_frequency(counts: DataFrame) -> DataFrame:
    """Add ``position``, ordered by descending entry count and then by ID."""
    return with_position(counts, F.desc("occurrences"), report_order())
