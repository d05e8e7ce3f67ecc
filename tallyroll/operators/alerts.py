"""Generate alerts for IDs that need analyst review.

A typo alert pairs an ID seen only once (``id_1``) with another ID within a small edit distance (``id_2``).
Two similar IDs that are both seen once produce two alerts, so that neither is treated as confirmed. A
shared-ID alert pairs an ID with itself when it has been used under multiple names.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyroll.functions.identifiers import is_unverifiable
from tallyroll.functions.spreadsheets import truncate_list_to_cell
from tallyroll.operators.edit_distance import (
    FuzzyMatchSpec,
    having_neighbour,
    near_pairs,
)
from tallyroll.operators.joins import join_skewed
from tallyroll.operators.participants import is_name_row, name_lists
from tallyroll.vocabulary import (
    TRUNCATED_NAMES_SUFFIX,
    NAME_SEPARATOR,
    SHARED_ID_ALERT,
    TYPO_ALERT,
    UNKNOWN_NAME,
)

MAX_TYPO_EDITS = 2

ANSWER_COLUMNS = ("decision", "correct_id", "comments")

# Long enough to make a key collision unlikely among 10^12 alerts.
_KEY_DIGITS = 24


def filter_singleton_ids(counts: DataFrame) -> DataFrame:
    """Return the IDs that occur in exactly one record. Only these are treated as possible typos."""
    return counts.filter(F.col("occurrences") == 1)


def filter_shared_ids(participants: DataFrame) -> DataFrame:
    return participants.filter(F.col("name_count") > 1)


def typo_pairs(
    counts: DataFrame,
    max_dist: int = MAX_TYPO_EDITS,
    *,
    of_suspect: Sequence[str] = (),
    of_target: Sequence[str] = (),
) -> DataFrame:
    """Return ``id_1``, ``id_2`` and ``distance`` for every typo alert, given materialized ID occurrence counts.

    The small columns in ``of_suspect`` and ``of_target`` are passed through with the suffixes ``_1`` and ``_2``.
    Unlike ``join_id_details``, this avoids shuffling the alerts, which grow faster than the number of IDs.
    """
    suspects = filter_singleton_ids(counts).select("id", *of_suspect)
    targets = counts.select("id", *of_target)
    return near_pairs(suspects, targets, FuzzyMatchSpec("id", max_dist), ids_differ())


def join_id_details(pairs: DataFrame, id_details: DataFrame, side: int) -> DataFrame:
    """Join ``id_details`` on the first or second ID of each pair, suffixing its columns with ``side``."""
    suffixed = id_details.toDF(*(f"{column}_{side}" for column in id_details.columns))
    return pairs.join(suffixed, f"id_{side}")


def typo_alerts(participants: DataFrame, max_dist: int = MAX_TYPO_EDITS) -> DataFrame:
    """Build typo alerts from materialized participants, each with the name from the suspect ID's record."""
    suspects = filter_singleton_ids(participants).select("id", "primary_name")
    return join_id_details(typo_pairs(participants, max_dist), suspects, 1).select(
        "id_1",
        "id_2",
        F.coalesce("primary_name_1", F.lit(UNKNOWN_NAME)).alias("names"),
        "distance",
        F.lit(TYPO_ALERT).alias("alert_type"),
    )


def as_shared_id_alerts(shared_ids: DataFrame) -> DataFrame:
    """Convert rows of ``id`` and ``names`` to shared-ID alerts."""
    return shared_ids.select(
        F.col("id").alias("id_1"),
        F.col("id").alias("id_2"),
        "names",
        F.lit(0).cast("long").alias("distance"),
        F.lit(SHARED_ID_ALERT).alias("alert_type"),
    )


def get_shared_id_names(usage: DataFrame, participants: DataFrame) -> DataFrame:
    """Return one row per shared ``id`` and ``name``, with the roster ``position`` of its first record."""
    shared_ids = filter_shared_ids(participants).select("id")
    names = join_skewed(
        usage.filter(is_name_row()), shared_ids, ["id"], "left_semi", spread_by="name"
    )
    return names.select("id", F.col("first").alias("position"), "name")


def shared_id_alerts(names: DataFrame) -> DataFrame:
    """Build one alert per ID from the output of ``get_shared_id_names``."""
    return as_shared_id_alerts(name_lists(names.withColumnRenamed("position", "first")))


def alert_queue(typo_alerts_df: DataFrame, shared_alerts_df: DataFrame) -> DataFrame:
    """Union both alert types, adding null answer columns and an alert key."""
    queue = typo_alerts_df.unionByName(shared_alerts_df)
    return with_alert_key(
        queue.withColumns(
            {column: F.lit(None).cast("string") for column in ANSWER_COLUMNS}
        )
    )


def with_alert_key(alerts: DataFrame) -> DataFrame:
    """Add ``alert_key``, a hash of the ID pair that is stable across audits and that spreadsheets read as text."""
    digest = F.upper(F.sha2(F.to_json(F.array("id_1", "id_2")), 256))
    return alerts.withColumn(
        "alert_key", F.concat(F.lit("K"), digest.substr(1, _KEY_DIGITS))
    )


def format_review_queue(queue: DataFrame) -> DataFrame:
    """Format the queue for export, with typo alerts first.

    Name lists too long for a cell are truncated, with a reference to the output of ``expand_alert_names``.
    """
    truncated = queue.withColumn(
        "names",
        truncate_list_to_cell(F.col("names"), NAME_SEPARATOR, TRUNCATED_NAMES_SUFFIX),
    )
    return truncated.orderBy(F.desc("alert_type"), F.asc_nulls_last("id_1"), "id_2")


def expand_alert_names(queue: DataFrame, names: DataFrame) -> DataFrame:
    """Return one row per queued ``id_1`` and ``name``, with its ``position`` from ``get_shared_id_names``.

    Each row has the ``alert_key`` of one of that ID's alerts, so it can be looked up even if the ID is shown rounded.
    """
    is_shared = F.col("alert_type") == SHARED_ID_ALERT
    grouped_suspects = queue.filter(~is_shared).groupBy(
        "id_1", F.col("names").alias("name")
    )
    shared_id_names = with_alert_key(
        names.withColumns({"id_1": F.col("id"), "id_2": F.col("id")})
    ).fillna(UNKNOWN_NAME, "name")
    return shared_id_names.select("id_1", "name", "alert_key", "position").unionByName(
        grouped_suspects.agg(F.min("alert_key").alias("alert_key")),
        allowMissingColumns=True,
    )


def ids_in_review(participants: DataFrame) -> DataFrame:
    """Return the ``id_1`` values that determine a status, without building the full alerts."""
    suspects = (
        filter_singleton_ids(participants).filter(~is_unverifiable("id")).select("id")
    )
    possible_typos = having_neighbour(
        suspects,
        participants.select("id"),
        FuzzyMatchSpec("id", MAX_TYPO_EDITS),
        ids_differ(),
    )
    return possible_typos.union(filter_shared_ids(participants).select("id")).toDF(
        "id_1"
    )


def typo_alert_changes(counts: DataFrame) -> DataFrame:
    """Return the typo alerts ``opened`` or ``closed`` by a change to the records.

    ``counts`` is a materialized table of record counts per ``id``, ``before`` and ``after`` the change. Only IDs
    that were added, were removed, or whose count changed to or from 1 are searched for neighbours.
    """
    capped_counts = counts.select(
        "id",
        *(
            F.least(snapshot, F.lit(2)).cast("byte").alias(snapshot)
            for snapshot in ("before", "after")
        ),
    )
    changed_ids = capped_counts.filter(F.col("before") != F.col("after"))
    pairs = near_pairs(
        changed_ids, capped_counts, FuzzyMatchSpec("id", MAX_TYPO_EDITS), ids_differ()
    )

    def build_alert_change(suspect_side: int, target_side: int) -> Column:
        is_active = {
            snapshot: (F.col(f"{snapshot}_{suspect_side}") == 1)
            & (F.col(f"{snapshot}_{target_side}") > 0)
            for snapshot in ("before", "after")
        }
        change = F.when(is_active["after"], "opened").otherwise("closed")
        return F.struct(
            F.col(f"id_{suspect_side}").alias("id_1"),
            F.col(f"id_{target_side}").alias("id_2"),
            "distance",
            F.when(is_active["before"] != is_active["after"], change).alias("change"),
        )

    # Emit the reverse alert only for unchanged neighbours, since changed ones emit their own.
    reverse_alert = F.when(
        F.col("before_2") == F.col("after_2"), build_alert_change(2, 1)
    )
    return pairs.select(
        F.inline(F.array(build_alert_change(1, 2), reverse_alert))
    ).filter(F.col("change").isNotNull())


def ids_differ() -> Column:
    return F.col("id_1") != F.col("id_2")
