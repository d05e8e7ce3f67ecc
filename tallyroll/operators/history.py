"""Point-in-time unique counts as of the end of each month.

Recomputing each month would process every entry once per month. Instead, each rule has one validity interval:
from the month of its first target until a second target conflicts with it. Each pass therefore splits an
entry's interval into at most three, and the counts are running sums over the interval boundaries.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyroll.operators import corrections as passes
from tallyroll.operators.joins import join_skewed
from tallyroll.operators.records import union_by_name
from tallyroll.session import run_concurrently
from tallyroll.storage.scratch import materialize

_METRICS = ("entries", "uncorrected_ids", "unique_ids", "multi_program")
_MAX_DATE = date.max


def compute_monthly_counts(
    records: DataFrame, decisions: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Compute ``_METRICS`` as of the end of each month in which any data arrived."""
    correction_keys = passes.get_correction_join_keys(corrections)
    first_seen, id_rules, name_rules = run_concurrently(
        lambda: materialize(
            records.groupBy("id", "name", "source").agg(
                F.min(_month_start("received_at")).alias("since")
            )
        ),
        lambda: _build_rule_intervals(
            passes.with_replacement(decisions), ["pass_no", "old_id"], "decided_at"
        ),
        lambda: _build_rule_intervals(
            passes.with_corrected_id(corrections), correction_keys, "submitted_at"
        ),
    )
    intervals = first_seen.withColumns(
        {"until": F.lit(_MAX_DATE), "lane": F.xxhash64("id", "name")}
    )
    for pass_no in (1, 2):
        rules = (
            id_rules.filter(F.col("pass_no") == pass_no)
            .drop("pass_no")
            .withColumnRenamed("old_id", "id")
        )
        intervals = _apply_rules_to_intervals(intervals, rules, ["id"], first_seen)
    intervals = _apply_rules_to_intervals(
        intervals, name_rules, correction_keys, first_seen
    )

    one = F.lit(1).cast("long")
    deltas = [
        records.select(_month_start("received_at"), one.alias("entries")),
        decisions.select(_month_start("decided_at")),
        corrections.select(_month_start("submitted_at")),
        first_seen.groupBy("id").agg(
            F.min("since").alias("month_start"), one.alias("uncorrected_ids")
        ),
        _compute_participant_deltas(intervals),
    ]
    monthly = (
        union_by_name(deltas)
        .groupBy("month_start")
        .agg(*(F.sum(name).alias(name) for name in _METRICS))
    )
    # An unpartitioned window is safe here because there is only one row per month.
    cumulative_window = Window.orderBy("month_start")
    return monthly.withColumns(
        {name: F.zeroifnull(F.sum(name).over(cumulative_window)) for name in _METRICS}
    )


def _month_start(timestamp_column: str) -> Column:
    return F.trunc(F.col(timestamp_column).cast("date"), "month").alias("month_start")


def _build_rule_intervals(
    sheet: DataFrame, keys: Sequence[str], timestamp_column: str
) -> DataFrame:
    """Return each key's first target, valid from ``rule_since`` (inclusive) to ``rule_until`` (exclusive)."""
    targets = (
        sheet.dropna(subset="new_id")
        .groupBy(*keys, "new_id")
        .agg(F.min(_month_start(timestamp_column)).alias("month"))
    )
    rank = F.col("turn")
    return materialize(
        targets.withColumn(
            "turn",
            F.row_number().over(Window.partitionBy(*keys).orderBy("month", "new_id")),
        )
        .filter(rank <= 2)
        .groupBy(*keys)
        .agg(
            F.min_by("new_id", rank).alias("new_id"),
            F.min("month").alias("rule_since"),
            F.min(F.when(rank == 2, F.col("month")).otherwise(F.lit(_MAX_DATE))).alias(
                "rule_until"
            ),
        )
    )


def _apply_rules_to_intervals(
    intervals: DataFrame, rules: DataFrame, keys: Sequence[str], first_seen: DataFrame
) -> DataFrame:
    """Split each interval into the parts before, during and after its rule's validity interval."""
    since = F.col("since")
    until = F.col("until")
    old_id = F.col("id")
    rule_start, rule_end = (
        F.least(F.greatest(bound, since), until)
        for bound in ("rule_since", "rule_until")
    )
    parts = [
        (old_id, since, rule_start),
        (F.col("new_id"), rule_start, rule_end),
        (old_id, rule_end, until),
    ]
    subintervals = F.array(
        *(
            F.struct(part_id.alias("id"), start.alias("since"), end.alias("until"))
            for part_id, start, end in parts
        )
    )
    joined = join_skewed(
        intervals, rules, keys, spread_by="lane", sample_from=first_seen
    )
    return joined.select("name", "source", "lane", F.inline(subintervals)).filter(
        since < until
    )


def _compute_participant_deltas(intervals: DataFrame) -> DataFrame:
    """Compute each ID's monthly deltas to the two corrected counts. Window partitions have at most one row per month."""

    def threshold_delta(threshold: int, *keys: str) -> Column:
        running_total = F.sum("step").over(
            Window.partitionBy(*keys).orderBy("month_start")
        )
        return (running_total >= threshold).cast("long") - (
            running_total - F.col("step") >= threshold
        ).cast("long")

    boundaries = F.explode(F.create_map("since", F.lit(1), "until", F.lit(-1))).alias(
        "month_start", "step"
    )
    return (
        intervals.select("id", "source", boundaries)
        .filter(F.col("month_start") < _MAX_DATE)
        .groupBy("id", "source", "month_start")
        .agg(F.sum("step").alias("step"))
        .repartition("id")
        .withColumn("step", threshold_delta(1, "id", "source"))
        .groupBy("id", "month_start")
        .agg(F.sum("step").alias("step"))
        .select(
            "month_start",
            threshold_delta(1, "id").alias("unique_ids"),
            threshold_delta(2, "id").alias("multi_program"),
        )
    )
