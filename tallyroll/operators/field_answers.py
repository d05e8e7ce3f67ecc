"""Repair corrections from field staff and validate them against the rosters.

A correction is a name and the ID found for it, and a spreadsheet can corrupt both. A name saved in another code
page would match no entry, or the wrong person's. An ID saved as a number would double-count the participant. Values
are restored only from unambiguous stored entries, and the submitted value is kept in a separate column.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyroll.functions.identifiers import is_placeholder, is_valid_id
from tallyroll.functions.spreadsheets import (
    as_number,
    is_round_trip_variant,
    is_rounded,
)
from tallyroll.operators.corrections import get_correction_join_keys, with_corrected_id
from tallyroll.operators.joins import join_null_safe, join_skewed
from tallyroll.operators.reconciliation import (
    INTACT,
    RESTORED,
    mark_unedited,
    trim_and_salt,
)
from tallyroll.operators.records import (
    filter_valid_ids,
    union_by_name,
    filter_invalid_ids,
)
from tallyroll.storage.scratch import materialize


def reconcile_corrections(
    corrections: DataFrame, records: DataFrame, restore_digits: bool = True
) -> DataFrame:
    """Add ``is_unedited`` to the returned field queue and repair its edited rows.

    Edited rows get ``returned_name``, ``returned_id`` and a ``state`` of ``INTACT`` or ``RESTORED``. If
    ``restore_digits`` is false, their IDs are left as submitted.
    """
    exported = filter_invalid_ids(records)
    flagged = materialize(mark_unedited(corrections, exported))
    edited = restore_names(flagged.filter("NOT is_unedited"), exported)
    if restore_digits:
        edited = restore_ids(materialize(edited), records)
    else:
        edited = edited.withColumn("returned_id", F.col("id"))
    state = F.when(
        F.expr("name <=> returned_name AND id <=> returned_id"), INTACT
    ).otherwise(RESTORED)
    return union_by_name(
        [edited.withColumn("state", state), flagged.filter("is_unedited")]
    )


def restore_names(corrections: DataFrame, exported: DataFrame) -> DataFrame:
    """Restore each name from ``exported`` by ``row_ord``, keeping the submitted value as ``returned_name``.

    The name is unchanged if ``row_ord`` is unknown, or if a spreadsheet round trip cannot explain the
    difference, which means the row was overwritten with another person.
    """
    df = corrections.withColumn("returned_name", F.col("name"))
    if "row_ord" not in df.columns:
        return df
    names = exported.select("row_ord", F.col("name").alias("_stored"))
    joined = join_skewed(trim_and_salt(df), names, ["row_ord"], spread_by="_lane")
    stored_name = F.col("_stored")
    returned_name = F.col("name")
    name = F.when(
        is_round_trip_variant(stored_name, returned_name), stored_name
    ).otherwise(returned_name)
    return joined.withColumn("name", name).drop("_stored", "_lane")


def restore_ids(corrections: DataFrame, records: DataFrame) -> DataFrame:
    """Restore the digits each ``id`` lost to numeric conversion, keeping the submitted value as ``returned_id``.

    This requires exactly one valid ID under the same name, in any program, that converts to that number. An ID
    already recorded for the name is therefore unchanged. Placeholder IDs and entries without a name are ignored.
    """
    keys = ["name", "returned_id"]
    df = trim_and_salt(corrections).withColumn("returned_id", F.col("id"))
    known_ids = filter_valid_ids(records).select(
        "row_ord", "name", as_number(F.col("id")).alias("returned_id"), "id"
    )
    lookup_keys = materialize(df.filter(F.col("name") != "").select(keys).distinct())
    candidates = join_skewed(
        known_ids, lookup_keys, keys, "left_semi", spread_by="row_ord"
    ).filter(~is_placeholder("id"))
    unique_id = F.when(F.min("id") == F.max("id"), F.min("id")).alias("_original")
    original_ids = materialize(
        candidates.groupBy(keys).agg(unique_id).filter("_original != returned_id")
    )
    joined = join_skewed(df, original_ids, keys, spread_by="_lane")
    return joined.withColumn("id", F.coalesce("_original", "id")).drop(
        "_original", "_lane"
    )


def validate_returned_ids(corrections: DataFrame, records: DataFrame) -> DataFrame:
    """Return the resolved ``id``, its existing entry counts and a ``verdict`` per name, program and ``returned_id``.

    ``own_entries`` counts entries with that valid ID and the same name; ``other_entries`` counts those with a different
    or missing name. Verdicts in order of precedence: "rounded"; "restored"; "invalid" (including placeholders);
    "confirmed" (by an entry with that name); "other_name" (applying it would merge two names); and "new".
    """
    keys = get_correction_join_keys(corrections)
    submitted = (
        with_corrected_id(corrections)
        .select(*keys, F.col("new_id").alias("id"))
        .filter("id IS NOT NULL")
    )
    deduplicated = materialize(
        submitted.groupBy(*keys, "id").agg(F.count("*").alias("sheet_rows"))
    )
    restored = materialize(trim_and_salt(restore_ids(deduplicated, records)))

    entries = filter_valid_ids(records).select("row_ord", "name", "id")
    matched = join_skewed(
        entries,
        restored.select("id").distinct(),
        ["id"],
        "left_semi",
        spread_by="row_ord",
    )
    counts_by_name = materialize(
        matched.groupBy("id", "name").agg(F.count("*").alias("named"))
    )
    counts_by_id = counts_by_name.groupBy("id").agg(F.sum("named").alias("held"))
    with_counts = join_null_safe(
        join_skewed(restored, counts_by_id, ["id"], spread_by="_lane"),
        counts_by_name.filter("name != ''"),
        ["id", "name"],
        "left",
    )

    same_name_count = F.zeroifnull("named")
    other_name_count = F.zeroifnull("held") - F.zeroifnull("named")
    verdict = (
        F.when(is_rounded(F.col("id")), "rounded")
        .when(F.col("id") != F.col("returned_id"), RESTORED)
        .when(~is_valid_id("id") | is_placeholder("id"), "invalid")
        .when(same_name_count > 0, "confirmed")
        .when(other_name_count > 0, "other_name")
        .otherwise("new")
    )
    counts = same_name_count.alias("own_entries"), other_name_count.alias(
        "other_entries"
    )
    return with_counts.select(
        *keys, "returned_id", "id", "sheet_rows", *counts, verdict.alias("verdict")
    )
