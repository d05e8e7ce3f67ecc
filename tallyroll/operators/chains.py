"""Resolve transitive ID replacements, where A was replaced by B and B later by C."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyroll.operators.corrections import get_replacements, resolve_targets
from tallyroll.operators.joins import join_skewed
from tallyroll.operators.records import union_by_name
from tallyroll.storage.scratch import materialize

RESOLVED = "resolved"
CONFLICT = "conflict"
LOOP = "loop"


def resolve_chains(decisions: DataFrame) -> DataFrame:
    """Resolve each replaced ID to its ``final_id``, or flag it as leading to a conflict or a loop.

    Uses pointer jumping: each iteration joins the pending paths to the paths of the IDs they have reached,
    doubling their length. If an iteration completes no path, the remaining ones all lead to cycles.
    """
    edges = get_replacements(decisions).filter(F.col("old_id") != F.col("new_id"))
    first_hops = resolve_targets(edges, ["old_id"]).select(
        F.col("old_id").alias("id"),
        F.when(F.col("targets") > 1, CONFLICT).alias("state"),
        F.col("new_id").alias("reached"),
        F.lit(1).cast("long").alias("hops"),
    )
    is_pending = F.col("state").isNull()
    paths = materialize(first_hops)
    completed = []
    prev_pending_count = None
    while (pending_count := paths.filter(is_pending).count()) not in (
        0,
        prev_pending_count,
    ):
        extended = _extend_walks(
            paths.filter(is_pending), union_by_name([*completed, paths])
        )
        completed.append(paths.filter(~is_pending))
        paths = materialize(extended)
        prev_pending_count = pending_count
    is_resolved = F.col("state") == RESOLVED
    return union_by_name([*completed, paths]).select(
        "id",
        F.coalesce("state", F.lit(LOOP)).alias("state"),
        F.when(is_resolved, F.col("reached")).alias("final_id"),
        F.when(is_resolved, F.col("hops")).alias("hops"),
    )


def apply_chains(records: DataFrame, decisions: DataFrame) -> DataFrame:
    """Replace each record's ID with the final ID of its chain, adding ``old_id`` and the chain's ``state``."""
    joined = join_skewed(
        records, resolve_chains(decisions), ["id"], spread_by="row_ord"
    )
    id_columns = {"old_id": F.col("id"), "id": F.coalesce("final_id", "id")}
    return joined.withColumns(id_columns).drop("final_id", "hops")


def _extend_walks(pending_paths: DataFrame, all_paths: DataFrame) -> DataFrame:
    next_paths = all_paths.select(
        F.col("id").alias("reached"),
        F.struct("state", "reached", "hops").alias("onward"),
    )
    return join_skewed(pending_paths, next_paths, ["reached"], spread_by="id").select(
        "id",
        F.when(F.col("onward").isNull(), RESOLVED)
        .otherwise(F.col("onward.state"))
        .alias("state"),
        F.coalesce("onward.reached", "reached").alias("reached"),
        (F.col("hops") + F.zeroifnull("onward.hops")).alias("hops"),
    )
