"""Streaming jobs that process analyst decisions and ID corrections from field staff."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroll.operators import corrections as passes
from tallyroll.operators.as_of import with_next_event
from tallyroll.operators.joins import join_skewed
from tallyroll.operators.records import (
    filter_valid_ids,
    normalize_entries,
    union_by_name,
    filter_invalid_ids,
)
from tallyroll.session import run_concurrently
from tallyroll.sources.dataset import load_records
from tallyroll.storage.outputs import Outputs
from tallyroll.storage.scratch import materialize
from tallyroll.storage.tables import Table, compute_changeset
from tallyroll.streaming.runner import Pace, read_stream, run_foreach_batch

# A correction matches an entry only if it is submitted within this interval after the entry is received.
ANSWER_WITHIN = "INTERVAL 720 HOURS"

# Each rule stores its min and max target ID, and applies only while they are equal (no conflict).
_RULE_SCHEMA = "pass_no int, old_id string, lowest string, highest string"

_PERSON = ("name", "source")
_ANSWER_SCHEMA = "name string, source string, submitted_at timestamp_ntz, id string"
_REQUEST_SCHEMA = (
    "row_ord bigint, name string, source string, received_at timestamp_ntz, "
    "answer struct<submitted_at: timestamp_ntz, id: string>"
)


def stream_apply_decisions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: Pace = Pace()
) -> DataFrame:
    """Incrementally update the corrected entries table as decisions arrive.

    Each batch updates only the rules it references, resolves only the IDs those rules affect, and
    writes only the entries whose corrected ID changes. A decision that conflicts with an earlier one
    reverts the earlier correction.
    """
    outputs = Outputs(spark, out_dir)
    id_keys = ["old_id"]
    entries_table = outputs.table(
        "entries_by_id", schema="row_ord bigint, old_id string", lookup=id_keys
    )
    rules_table = outputs.table(
        "decision_rules", ["pass_no", "old_id"], _RULE_SCHEMA, lookup=id_keys
    )
    first_pass_table = outputs.table(
        "first_hops", schema="old_id string, new_id string", lookup=["new_id"]
    )
    mappings_table = outputs.table(
        "id_moves", id_keys, "old_id string, id string", lookup=id_keys
    )
    corrected_table = outputs.table("corrected_entries", ["row_ord"])
    if not entries_table.exists():
        entries_table.replace(
            load_records(spark, data_dir).select(
                "row_ord", F.col("id").alias("old_id")
            ),
            0,
        )

    def process_batch(batch_df: DataFrame, version: int) -> None:
        replacements_df = materialize(batch_df.distinct())
        second_pass_df = replacements_df.filter("pass_no = 2").select(
            F.col("old_id").alias("new_id")
        )
        upstream_ids_df = first_pass_table.matching(
            second_pass_df, before=version
        ).select(id_keys)
        affected_df, *_ = run_concurrently(
            lambda: materialize(
                replacements_df.select(id_keys).union(upstream_ids_df).distinct()
            ),
            lambda: rules_table.merge(
                _merge_rule_targets(
                    rules_table.matching(
                        replacements_df.select(rules_table.keys), version
                    ),
                    replacements_df,
                ),
                version,
            ),
            lambda: first_pass_table.append(
                replacements_df.filter("pass_no = 1").drop("pass_no"), version
            ),
        )
        changes_df = materialize(
            compute_changeset(
                mappings_table.matching(affected_df, version),
                _resolve_final_ids(affected_df, rules_table),
                id_keys,
            )
        )
        remapped_df = join_skewed(
            entries_table.read(around=changes_df),
            changes_df,
            id_keys,
            "inner",
            spread_by="row_ord",
        )
        run_concurrently(
            lambda: corrected_table.merge(remapped_df, version),
            lambda: mappings_table.merge(changes_df, version),
        )

    decisions_df = passes.get_replacements(
        read_stream(spark, data_dir, "alert_decisions", pace)
    )
    run_foreach_batch(
        decisions_df.select("pass_no", "old_id", "new_id"),
        process_batch,
        outputs,
        "decisions",
        pace,
    )
    return corrected_table.read()


def stream_correction_turnaround(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: Pace = Pace()
) -> DataFrame:
    """Match each entry lacking a valid ID to the first valid correction submitted within ``ANSWER_WITHIN``.

    Either side may arrive first. A stream-stream join would pair every entry and correction that share
    a placeholder name, so both sides are stored and an as-of join selects a single match.
    """
    outputs = Outputs(spark, out_dir)
    requests_table = outputs.table("id_requests", ["row_ord"], _REQUEST_SCHEMA)
    answers_table = outputs.table("id_answers", schema=_ANSWER_SCHEMA, lookup=_PERSON)

    def process_batch(batch_df: DataFrame, version: int) -> None:
        batch_df = materialize(batch_df)
        is_request = F.col("row_ord").isNotNull()
        new_answers_df = answers_table.append(
            batch_df.filter(~is_request).select(*_PERSON, "submitted_at", "id"), version
        )
        new_requests_df = batch_df.filter(is_request).select(
            "row_ord", *_PERSON, "received_at"
        )
        affected_df = _find_affected_requests(
            requests_table.read(before=version), new_answers_df
        )
        requests_df = union_by_name(
            [affected_df, new_requests_df.withColumn("is_new", F.lit(True))]
        )
        keys_df = batch_df.select(*_PERSON).distinct()
        candidates_df = join_skewed(
            answers_table.read(around=keys_df),
            keys_df,
            _PERSON,
            "left_semi",
            spread_by="submitted_at",
        )
        requests_table.merge(_match_first_answers(requests_df, candidates_df), version)

    invalid_df = filter_invalid_ids(
        normalize_entries(read_stream(spark, data_dir, "roster_rows", pace))
    )
    corrections_df = filter_valid_ids(
        passes.trim_cells(read_stream(spark, data_dir, "id_corrections", pace))
    )
    combined_df = union_by_name(
        [invalid_df.select("row_ord", *_PERSON, "received_at"), corrections_df]
    )
    run_foreach_batch(combined_df, process_batch, outputs, "turnaround", pace)
    # Subtracting timestamps yields an interval, which casts to whole seconds in any session time zone.
    wait_seconds = (F.col("answer.submitted_at") - F.col("received_at")).cast("long")
    return requests_table.read().select(
        "row_ord",
        F.col("answer.id").alias("new_id"),
        wait_seconds.alias("wait_seconds"),
    )


def _merge_rule_targets(rules_df: DataFrame, replacements_df: DataFrame) -> DataFrame:
    combined_df = rules_df.union(
        replacements_df.select("pass_no", "old_id", "new_id", "new_id")
    )
    return combined_df.groupBy("pass_no", "old_id").agg(
        F.min("lowest").alias("lowest"), F.max("highest").alias("highest")
    )


def _resolve_final_ids(ids: DataFrame, rules_table: Table) -> DataFrame:
    """Apply both correction passes and return each remapped ``old_id`` with its final ``id``."""
    mappings_df = ids.withColumn("id", F.col("old_id"))
    for pass_no in (1, 2):
        rules_df = rules_table.matching(
            mappings_df.select(
                F.lit(pass_no).alias("pass_no"), F.col("id").alias("old_id")
            )
        )
        replacements_df = rules_df.filter("lowest = highest").select(
            F.col("old_id").alias("id"), "lowest"
        )
        joined_df = join_skewed(
            mappings_df, replacements_df, ["id"], spread_by="old_id"
        )
        mappings_df = materialize(
            joined_df.select("old_id", F.coalesce("lowest", "id").alias("id"))
        )
    return mappings_df.filter(~F.col("id").eqNullSafe(F.col("old_id")))


def _find_affected_requests(
    requests_df: DataFrame, new_answers_df: DataFrame
) -> DataFrame:
    """Return the stored requests whose earliest answer could be in ``new_answers_df``."""
    time_ranges_df = new_answers_df.groupBy(*_PERSON).agg(
        F.min("submitted_at").alias("earliest"), F.max("submitted_at").alias("latest")
    )
    cutoff_time = F.coalesce(
        "answer.submitted_at", F.col("received_at") + F.expr(ANSWER_WITHIN)
    )
    return (
        join_skewed(requests_df, time_ranges_df, _PERSON, "inner", spread_by="row_ord")
        .filter(
            (F.col("received_at") <= F.col("latest"))
            & (F.col("earliest") <= cutoff_time)
        )
        .select(*requests_df.columns, F.lit(False).alias("is_new"))
    )


def _match_first_answers(requests_df: DataFrame, answers_df: DataFrame) -> DataFrame:
    """Match each request to its earliest on-time answer, returning only new or changed requests."""
    matched_df = with_next_event(
        requests_df, answers_df, _PERSON, "received_at", "submitted_at", "row_ord"
    )
    is_on_time = F.col("event.submitted_at") <= F.col("received_at") + F.expr(
        ANSWER_WITHIN
    )
    answer = F.when(is_on_time, F.col("event"))
    return matched_df.filter(
        F.col("is_new") | ~answer.eqNullSafe(F.col("answer"))
    ).select("row_ord", *_PERSON, "received_at", answer.alias("answer"))
