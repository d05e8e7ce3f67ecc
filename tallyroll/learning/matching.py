"""Record pairs for model training and scoring: verified pairs, typo alerts and duplicate candidates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyroll.functions.identifiers import slip_kind
from tallyroll.learning.comparisons import (
    COMPARISON_FIELDS,
    compare,
    standardize,
    join_pair_attributes,
)
from tallyroll.learning.scorecard import score
from tallyroll.operators.alerts import typo_pairs
from tallyroll.operators.corrections import trim_cells
from tallyroll.operators.joins import join_null_safe, reduce_by_key
from tallyroll.operators.participants import id_counts
from tallyroll.operators.people import (
    assign_person_keys,
    build_golden_records,
    build_distinct_profiles,
    generate_candidate_pairs,
)
from tallyroll.operators.prefilter import split_by_keys
from tallyroll.operators.sizing import is_broadcastable
from tallyroll.operators.typos import unordered_pair
from tallyroll.storage.scratch import materialize
from tallyroll.vocabulary import DIFFERENT_PEOPLE, KEEP_FIRST, KEEP_SECOND

ALERT_COMPARISONS = ("slip", "name", "birth_date", "sex", "town", "phone")

# Blocking keys: records are compared if they match on any one key, regardless of their other fields.
BLOCKS = (
    ("id",),
    ("birth_date", "sorted_name"),
    ("birth_date", "given_name", "town"),
    ("birth_date", "last_name", "town"),
    ("birth_date", "phone"),
    ("phone", "given_name"),
)

# A false positive permanently merges two people, so the threshold is set above 0.5.
LINK_THRESHOLD = 0.8


def compare_entry_pairs(pairs: DataFrame, records: DataFrame) -> DataFrame:
    """Compare the records ``row_ord_1`` and ``row_ord_2``. Pairs that reference a missing record are dropped."""
    paired_row_ords = pairs.select(
        F.explode(F.array("row_ord_1", "row_ord_2")).alias("row_ord")
    ).distinct()
    paired_records = records.select("row_ord", *COMPARISON_FIELDS).join(
        paired_row_ords, "row_ord"
    )
    return compare(
        join_pair_attributes(pairs, materialize(standardize(paired_records)), "row_ord")
    )


def compare_typo_alerts(records: DataFrame) -> DataFrame:
    """Return all typo alerts, comparing the suspect ID's record with the other ID's golden record."""
    alerts = materialize(typo_pairs(materialize(id_counts(records))))
    alert_ids = alerts.select(F.explode(F.array("id_1", "id_2")).alias("id")).distinct()
    # Prefilter false positives are harmless: they only add profiles that no alert joins to.
    alert_records = (
        join_null_safe(records, alert_ids, ["id"], "semi")
        if is_broadcastable(alert_ids)
        else split_by_keys(records, alert_ids)[0]
    )
    golden_records = reduce_by_key(
        alert_records,
        "id",
        lambda df: build_golden_records(
            df, voted=["name", "birth_date", "sex", "town"]
        ),
    )
    profiles = materialize(standardize(golden_records.withColumn("key", F.col("id"))))
    keyed_alerts = alerts.withColumns({"key_1": F.col("id_1"), "key_2": F.col("id_2")})
    # Relatives are often issued consecutive IDs, so a different last digit gets its own category.
    id_prefixes = [F.left(id_col, F.length(id_col) - 1) for id_col in ("id_1", "id_2")]
    base_typo_kind = slip_kind(F.col("id_1"), F.col("id_2"), F.col("distance"))
    typo_kind = F.when(id_prefixes[0] == id_prefixes[1], "last_character").otherwise(
        base_typo_kind
    )
    return compare(join_pair_attributes(keyed_alerts, profiles, "key")).withColumn(
        "slip", typo_kind
    )


def label_alerts(alerts: DataFrame, decisions: DataFrame) -> DataFrame:
    """Add ``label`` from analyst decisions: true for a match, false for a non-match, null if absent or conflicting."""
    decision = F.col("decision")
    is_match = F.count_if(decision.isin(KEEP_FIRST, KEEP_SECOND)) > 0
    is_non_match = F.count_if(decision == DIFFERENT_PEOPLE) > 0
    labels = (
        trim_cells(decisions)
        .groupBy(unordered_pair().alias("pair"))
        .agg(F.when(is_match != is_non_match, is_match).alias("label"))
    )
    return (
        alerts.withColumn("pair", unordered_pair())
        .join(labels, "pair", "left")
        .drop("pair")
    )


def resolve_with_model(
    records: DataFrame, model: DataFrame, threshold: float = LINK_THRESHOLD
) -> DataFrame:
    """Assign each record a ``person_key``, linking pairs that ``model`` scores at or above ``threshold``.

    Every pair of distinct profiles sharing a blocking key in ``BLOCKS`` is scored, so the clusters do not
    depend on record order. A record with no ID and at most one of name, birth date and phone is too
    sparse to match and becomes a singleton cluster.
    """
    standardized = materialize(
        standardize(records.select("row_ord", *COMPARISON_FIELDS))
    )
    is_linkable = F.col("id").isNotNull() | (
        sum(
            F.col(field).isNotNull().cast("int")
            for field in ("name", "birth_date", "phone")
        )
        >= 2
    )
    nodes = materialize(
        build_distinct_profiles(
            standardized.filter(is_linkable), list(COMPARISON_FIELDS)
        )
    )
    name_tokens = F.split("name", " ")
    blocking_columns = {
        "given_name": F.element_at(name_tokens, 1),
        "last_name": F.element_at(name_tokens, -1),
        "sorted_name": F.array_join(F.sort_array(name_tokens), " "),
    }
    candidates = generate_candidate_pairs(nodes.withColumns(blocking_columns), BLOCKS)
    scored = score(
        compare(join_pair_attributes(materialize(candidates), nodes, "node")), model
    )
    links = scored.filter(F.col("score") >= threshold).select("node_1", "node_2")
    return assign_person_keys(standardized, nodes, list(COMPARISON_FIELDS), links)
