"""Data quality reports and suggested repairs for invalid IDs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyroll.functions.identifiers import ID_CLASSES, id_class, is_valid_id, plain_id
from tallyroll.operators.joins import join_skewed
from tallyroll.operators.participants import id_counts
from tallyroll.operators.records import filter_valid_ids, filter_invalid_ids


def summarize_quality_by_program(records: DataFrame) -> DataFrame:
    """Return entry counts by ID class and the share of invalid entries for each program."""
    return (
        records.withColumn("id_class", id_class(F.col("id")))
        .groupBy("source")
        .agg(
            F.count("*").alias("entries"),
            *(
                F.count_if(F.col("id_class") == class_name).alias(class_name)
                for class_name in ID_CLASSES
            ),
        )
        .withColumn(
            "invalid_share", (F.col("entries") - F.col("valid")) / F.col("entries")
        )
    )


def find_repairable_ids(records: DataFrame) -> DataFrame:
    """Find invalid IDs that are valid once non-digits are stripped, and count existing entries with the stripped ID."""
    repairable = (
        id_counts(filter_invalid_ids(records))
        .select(
            "id",
            plain_id("id").alias("plain_id"),
            F.col("occurrences").alias("entries"),
        )
        .filter(is_valid_id("plain_id"))
    )
    valid_id_counts = id_counts(filter_valid_ids(records)).toDF(
        "plain_id", "known_entries"
    )
    return join_skewed(
        repairable, valid_id_counts, ["plain_id"], spread_by="id"
    ).fillna(0, "known_entries")


def suggest_ids(records: DataFrame) -> DataFrame:
    """Return each unidentified entry with the most frequent valid ID for its name and birth date.

    ``support`` counts the matching entries with ``suggested_id``, and ``candidates`` counts the distinct candidate IDs.
    """
    keys = ["name", "birth_date"]
    reference_records = filter_valid_ids(records).filter(
        (F.col("name") != "") & F.col("birth_date").isNotNull()
    )
    suggestions = (
        reference_records.groupBy(*keys, "id")
        .agg(F.count("*").alias("entries"))
        .groupBy(keys)
        .agg(
            F.min_by("id", F.struct(-F.col("entries"), "id")).alias("suggested_id"),
            F.max("entries").alias("support"),
            F.count("*").alias("candidates"),
        )
    )
    with_suggestions = join_skewed(
        filter_invalid_ids(records), suggestions, keys, spread_by="row_ord"
    )
    return with_suggestions.fillna(0, ["support", "candidates"])


def find_names_with_multiple_ids(records: DataFrame) -> DataFrame:
    """Find names with more than one valid ID within a program."""
    valid_id = F.when(is_valid_id("id"), F.col("id")).alias("valid_id")
    return (
        records.groupBy("name", "source", valid_id)
        .count()
        .groupBy("name", "source")
        .agg(
            F.count("valid_id").alias("valid_ids"),
            F.sum("count").alias("entries"),
            F.sum(F.nvl2("valid_id", F.lit(0), "count")).alias("invalid_entries"),
        )
        .filter(F.col("valid_ids") > 1)
    )
