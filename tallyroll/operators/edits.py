"""Apply inserts, updates and deletes to roster entries.

An *editable roster* stores the version of the last edit applied to each entry, and keeps deleted
entries as tombstones. This makes it safe for edits to arrive out of order or more than once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EDITED_COLUMNS = ("source", "source_ord", "name", "id")


def add_edit_metadata(rosters: DataFrame) -> DataFrame:
    return rosters.withColumns(
        {
            "edited_at": F.lit(None).cast("timestamp_ntz"),
            "edit_id": F.lit(None).cast("long"),
            "is_deleted": F.lit(False),
        }
    )


def filter_not_deleted(df: DataFrame) -> DataFrame:
    """Remove tombstones and edit metadata from an editable roster or a set of edits."""
    return df.filter(~F.col("is_deleted")).drop("edited_at", "edit_id", "is_deleted")


def get_latest_edits(edits: DataFrame) -> DataFrame:
    """Return the latest edit for each entry."""
    latest = F.max_by(F.struct(*edits.columns), _edit_version())
    return edits.groupBy("row_ord").agg(latest.alias("latest")).select("latest.*")


def get_effective_edits(roster: DataFrame, edits: DataFrame) -> DataFrame:
    """Return the editable roster's entries changed by ``edits``, as ``before`` (null for inserts) and ``after`` structs."""
    # Filter to the edited entries first to keep the rest of the roster out of the outer join.
    affected = roster.join(edits.select("row_ord").distinct(), "row_ord", "left_semi")
    existing = affected.select("row_ord", F.struct(*roster.columns).alias("before"))
    after = F.struct(
        *(
            column if column in edits.columns else f"before.{column}"
            for column in roster.columns
        )
    )
    return (
        get_latest_edits(edits)
        .join(existing, "row_ord", "left")
        .filter(
            F.col("before.edit_id").isNull()
            | (_edit_version() > _edit_version("before."))
        )
        .select("before", after.alias("after"))
    )


def to_signed_deltas(effective_edits: DataFrame) -> DataFrame:
    """Convert ``get_effective_edits`` output to removed and added entries, with ``occurrences`` of -1 or 1."""
    removed = F.col("before").withField("occurrences", F.lit(-1))
    added = F.col("after").withField("occurrences", F.lit(1))
    return filter_not_deleted(effective_edits.select(F.inline(F.array(removed, added))))


def apply_count_deltas(
    counts: DataFrame, deltas: DataFrame, keys: Sequence[str] = ("id",)
) -> DataFrame:
    """Return each key's total ``occurrences`` in ``counts``, ``before`` and ``after`` applying ``deltas``."""
    combined = counts.select(
        *keys, F.col("occurrences").alias("before"), "occurrences"
    ).union(deltas.select(*keys, F.lit(0), "occurrences"))
    return combined.groupBy(*keys).agg(
        F.sum("before").alias("before"), F.sum("occurrences").alias("after")
    )


def apply_edits(rosters: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply all ``edits`` to unedited rosters and return ``row_ord`` and ``EDITED_COLUMNS``."""
    latest_edits = get_latest_edits(edits)
    unchanged = rosters.select("row_ord", *EDITED_COLUMNS).join(
        latest_edits, "row_ord", "left_anti"
    )
    return unchanged.unionByName(filter_not_deleted(latest_edits))


def _edit_version(prefix: str = "") -> Column:
    return F.struct(f"{prefix}edited_at", f"{prefix}edit_id")
