"""Streaming jobs that incrementally update the alert queues as entries arrive."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyroll.operators.alerts import (
    MAX_TYPO_EDITS,
    typo_alert_changes,
    filter_shared_ids,
)
from tallyroll.operators.edit_distance import FuzzyMatchSpec, add_stable_signatures
from tallyroll.operators.edits import apply_count_deltas
from tallyroll.operators.participants import id_counts
from tallyroll.operators.records import (
    filter_valid_ids,
    normalize_entries,
    union_by_name,
)
from tallyroll.operators.sizing import use_all_cores
from tallyroll.session import run_concurrently
from tallyroll.storage.outputs import Outputs
from tallyroll.storage.scratch import materialize
from tallyroll.storage.tables import REMOVED
from tallyroll.streaming.runner import Pace, read_stream, run_foreach_batch

_HOLDER_SCHEMA = (
    "id string, earliest array<struct<received_at: timestamp_ntz, row_ord: bigint, name: string>>, "
    "name_count bigint"
)


def stream_typo_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: Pace = Pace()
) -> DataFrame:
    """Open typo alerts as IDs arrive, and close alerts whose suspect ID occurs again.

    Each ID's signatures are indexed on its first occurrence. A batch probes the index for IDs whose
    status changes, and compares them only with IDs in the batch and the candidates found in the index.
    """
    outputs = Outputs(spark, out_dir)
    match_spec = FuzzyMatchSpec("id", MAX_TYPO_EDITS)
    counts_table = outputs.table(
        "id_counts", ["id"], "id string, occurrences bigint", lookup=["id"]
    )
    signatures_table = outputs.table(
        "id_signatures", schema="id string, signature bigint", lookup=["signature"]
    )
    alerts_table = outputs.table("live_typo_alerts", ["id_1", "id_2"])

    def update_alerts(changed_df: DataFrame, version: int) -> None:
        probes_df = add_stable_signatures(
            changed_df.filter("before < 2").select("id"), match_spec, to_probe=True
        )
        matched_df = (
            signatures_table.matching(probes_df.select("signature"), before=version)
            .select("id")
            .distinct()
        )
        candidates_df = counts_table.matching(
            materialize(matched_df.join(changed_df, "id", "left_anti")), before=version
        )
        alert_changes_df = typo_alert_changes(
            changed_df.union(
                materialize(candidates_df).select("id", "occurrences", "occurrences")
            )
        )
        alerts_table.merge(
            alert_changes_df.withColumn(REMOVED, F.col("change") == "closed").drop(
                "change"
            ),
            version,
        )

    def process_batch(batch_df: DataFrame, version: int) -> None:
        deltas_df = materialize(id_counts(batch_df))
        changed_df = materialize(
            apply_count_deltas(
                counts_table.matching(deltas_df.select("id"), version), deltas_df
            )
        )
        run_concurrently(
            lambda: update_alerts(changed_df, version),
            lambda: counts_table.merge(
                changed_df.select("id", F.col("after").alias("occurrences")), version
            ),
            lambda: signatures_table.append(
                add_stable_signatures(
                    changed_df.filter("before = 0").select("id"), match_spec
                ),
                version,
            ),
        )

    ids_df = (
        normalize_entries(read_stream(spark, data_dir, "roster_rows", pace))
        .select("id")
        .dropna()
    )
    run_foreach_batch(ids_df, process_batch, outputs, "typo_alerts", pace)
    return alerts_table.read()


def stream_shared_id_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: Pace = Pace()
) -> DataFrame:
    """Open an alert as soon as a valid ID appears under a second name.

    State per ID is bounded: its row stores only the distinct name count and the two earliest names.
    """
    outputs = Outputs(spark, out_dir)
    names_table = outputs.table(
        "holder_names", schema="id string, name string", lookup=["id", "name"]
    )
    holders_table = outputs.table("id_holders", ["id"], _HOLDER_SCHEMA, lookup=["id"])
    alerts_table = outputs.table("live_shared_id_alerts", ["id"])

    def process_batch(batch_df: DataFrame, version: int) -> None:
        occurrences_df = materialize(
            _get_first_occurrences(use_all_cores(batch_df, "row_ord"))
        )
        new_names_df = names_table.append_unseen(
            occurrences_df.select("id", "name"), version
        )
        existing_df = holders_table.matching(
            occurrences_df.select("id"), before=version
        )
        updated_df = materialize(
            _merge_name_occurrences(existing_df, occurrences_df, new_names_df)
        )
        alerts_df = filter_shared_ids(updated_df).select(
            "id",
            F.get("earliest.name", 0).alias("first_name"),
            F.get("earliest.name", 1).alias("second_name"),
            F.get("earliest.row_ord", 1).alias("raised_by"),
            "name_count",
        )
        run_concurrently(
            lambda: holders_table.merge(updated_df, version),
            lambda: alerts_table.merge(alerts_df, version),
        )

    valid_df = filter_valid_ids(
        normalize_entries(read_stream(spark, data_dir, "roster_rows", pace))
    )
    id_names_df = valid_df.select("id", "name", "received_at", "row_ord")
    run_foreach_batch(id_names_df, process_batch, outputs, "shared_id_alerts", pace)
    return alerts_table.read()


def _get_first_occurrences(entries_df: DataFrame) -> DataFrame:
    first_occurrence = F.min(F.struct("received_at", "row_ord")).alias("first")
    return (
        entries_df.groupBy("id", "name")
        .agg(first_occurrence)
        .select("id", "name", "first.*")
    )


def _merge_name_occurrences(
    holders_df: DataFrame, occurrences_df: DataFrame, new_names_df: DataFrame
) -> DataFrame:
    # Spark pushes the window limit below the shuffle, so each task emits at most two names per ID.
    arrival_window = Window.partitionBy("id").orderBy("received_at", "row_ord")
    earliest_df = (
        _get_first_occurrences(
            union_by_name(
                [occurrences_df, holders_df.select("id", F.inline("earliest"))]
            )
        )
        .withColumn("place", F.row_number().over(arrival_window))
        .filter(F.col("place") <= 2)
        .select("id", F.struct("received_at", "row_ord", "name").alias("sighting"))
    )
    count_dfs = [
        holders_df.select("id", "name_count"),
        new_names_df.select("id", F.lit(1).alias("name_count")),
    ]
    return (
        union_by_name([earliest_df, *count_dfs])
        .groupBy("id")
        .agg(
            F.sort_array(F.collect_list("sighting")).alias("earliest"),
            F.sum("name_count").alias("name_count"),
        )
    )
