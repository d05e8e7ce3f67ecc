"""Entity resolution for IDs used under multiple names: distinguish spelling variants from different people."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyroll.functions.identifiers import is_valid_id
from tallyroll.functions.text import (
    blank_as_null,
    clean_name,
    fold_name,
    within_edit_distance,
    strip_accents,
    words,
)
from tallyroll.operators.corrections import resolve_targets, trim_cells
from tallyroll.operators.joins import join_skewed
from tallyroll.operators.participants import count_id_name_pairs
from tallyroll.operators.records import filter_valid_ids
from tallyroll.storage.scratch import materialize

MAX_SPELLING_EDITS = 2

# Reasons for matching a name to the owner of a correct ID, from lowest to highest priority.
_LIKE_NAMED, _NAMED, _LIKE_KNOWN, _KNOWN = range(4)


def triage_shared_ids(records: DataFrame) -> DataFrame:
    """Classify each valid shared ID by counting the normalized names that do not fuzzy-match its main name."""
    spellings = materialize(
        _count_spellings(filter_valid_ids(records))
        .groupBy("id", "folded")
        .agg(F.sum("entries").alias("entries"), F.count("*").alias("names"))
    )
    shared_ids = (
        spellings.groupBy("id")
        .agg(
            F.sum("names").alias("name_count"),
            _most_frequent_spelling().alias("main_name"),
        )
        .filter(F.col("name_count") > 1)
    )
    mismatch_count = F.count_if(
        ~within_edit_distance("folded", "main_name", MAX_SPELLING_EDITS)
    )
    verdict = F.when(mismatch_count == 0, "spelling").otherwise("check_people")
    return (
        join_skewed(spellings, shared_ids, ["id"], "inner", spread_by="folded")
        .groupBy("id", "name_count", "main_name")
        .agg(mismatch_count.alias("far_names"), verdict.alias("verdict"))
    )


def split(
    records: DataFrame, decisions: DataFrame, owners: DataFrame | None = None
) -> DataFrame:
    """Reassign people from a shared ID to the ``correct_id`` an analyst entered on its alert.

    Each correct ID is assigned to at most one person. ``owners`` optionally maps a ``decision_row``
    to the ``name`` the analyst intended. The ``outcome`` column gives the result for each entry:

    * ``moved_by_name``: this person already appears under the correct ID;
    * ``moved_by_analyst``: there is no such match, but the analyst named this person;
    * ``moved_by_elimination``: neither applies, but there are exactly two people and one correct ID,
      and this person has fewer entries under the shared ID;
    * ``kept``: this person has the most entries under the shared ID among those remaining;
    * ``unresolved``: anyone else, including both people in a tie; left unchanged for the analyst;
    * null: the entry has no name, or its ID has no such correction.
    """
    is_correction = (
        (F.col("id_1") == F.col("id_2"))
        & (F.col("id_1") != F.col("correct_id"))
        & is_valid_id("id_1")
        & is_valid_id("correct_id")
    )
    split_decisions = (
        trim_cells(decisions)
        .filter(is_correction)
        .withColumnsRenamed({"id_1": "id", "correct_id": "new_id"})
    )
    corrections = materialize(split_decisions.select("id", "new_id").distinct())
    affected_ids = (
        corrections.select("id").union(corrections.select("new_id")).distinct()
    )
    entries = join_skewed(
        records, affected_ids, ["id"], "left_semi", spread_by="row_ord"
    )
    names = materialize(
        _aggregate_name_attributes(
            entries, ["id"], blank_as_null(clean_name("sex")), F.year("birth_date")
        )
    )
    spellings = materialize(_aggregate_by_spelling(names, ["id"]))

    target_spellings = join_skewed(
        spellings.withColumnRenamed("id", "new_id"),
        corrections,
        ["new_id"],
        "inner",
        spread_by="folded",
    )
    candidates = _match_spellings_to_evidence(
        spellings, target_spellings, _KNOWN, _LIKE_KNOWN
    )
    if owners is not None:
        named_decisions = split_decisions.join(
            owners.select("decision_row", clean_name("name").alias("name")).distinct(),
            "decision_row",
        )
        owner_names = _aggregate_name_attributes(
            named_decisions,
            ["id", "new_id"],
            F.lit(None).cast("string"),
            F.lit(None).cast("int"),
        )
        owner_spellings = materialize(
            _aggregate_by_spelling(owner_names, ["id", "new_id"])
        )
        candidates = candidates.union(
            _match_spellings_to_evidence(
                spellings, owner_spellings, _NAMED, _LIKE_NAMED
            )
        )
    matched = materialize(
        _resolve_matched_spellings(
            spellings, materialize(_select_best_matches(candidates))
        )
    )
    unmatched = _resolve_unmatched_spellings(
        spellings.join(matched, ["id", "folded"], "left_anti"),
        matched,
        corrections,
        spellings,
    )

    outcomes = (
        names.select("id", "name", "folded")
        .distinct()
        .join(matched.unionByName(unmatched), ["id", "folded"])
    )
    joined = join_skewed(
        records,
        materialize(outcomes.drop("folded")),
        ["id", "name"],
        spread_by="row_ord",
    )
    return joined.withColumns(
        {"old_id": F.col("id"), "id": F.coalesce("new_id", "id")}
    ).drop("new_id")


def _count_spellings(records: DataFrame) -> DataFrame:
    return count_id_name_pairs(records.filter(F.col("name") != "")).withColumn(
        "folded", fold_name("name")
    )


def _most_frequent_spelling() -> Column:
    return F.min_by("folded", F.struct(-F.col("entries"), "folded"))


def _aggregate_name_attributes(
    entries: DataFrame, keys: list[str], sex: Column, birth_year: Column
) -> DataFrame:
    grouped = entries.filter(F.col("name") != "").groupBy(
        *keys, "name", sex.alias("sex"), birth_year.alias("born")
    )
    given_name = F.get(words(strip_accents("name")), 0)
    return grouped.agg(F.count("*").alias("entries")).withColumns(
        {"folded": fold_name("name"), "given": given_name}
    )


def _aggregate_by_spelling(names: DataFrame, keys: list[str]) -> DataFrame:
    """Build a ``spelling`` struct per normalized name: entry count and typical given name, sex and birth year."""
    attribute_aggs = [
        F.max(F.when(F.col(attribute).isNotNull(), F.struct("entries", attribute)))[
            attribute
        ].alias(attribute)
        for attribute in ("given", "sex", "born")
    ]
    spelling = F.struct(F.sum("entries").alias("entries"), "folded", *attribute_aggs)
    return names.groupBy(*keys, "folded").agg(spelling.alias("spelling"))


def _may_be_same_person(left: Column, right: Column) -> Column:
    """Check whether one spelling is a token subset or fuzzy match of the other, with no sex or birth year conflict."""
    left_words = words(left["folded"])
    right_words = words(right["folded"])
    is_subset = (
        F.least(
            F.size(F.array_except(left_words, right_words)),
            F.size(F.array_except(right_words, left_words)),
        )
        == 0
    )
    has_conflict = F.coalesce(
        (left["sex"] != right["sex"]) | (left["born"] != right["born"]), F.lit(False)
    )
    return (
        is_subset
        | within_edit_distance(left["folded"], right["folded"], MAX_SPELLING_EDITS)
    ) & ~has_conflict


def _is_same_person(left: Column, right: Column) -> Column:
    """Check whether two spellings are compatible and each contains the other's given name.

    Given names must match exactly, because those of twins may differ by a single letter.
    """
    return (
        _may_be_same_person(left, right)
        & F.array_contains(words(left["folded"]), right["given"])
        & F.array_contains(words(right["folded"]), left["given"])
    )


def _match_spellings_to_evidence(
    spellings: DataFrame, evidence: DataFrame, exact_reason: int, fuzzy_reason: int
) -> DataFrame:
    """Match each ID's spellings against the ``evidence`` for its corrections.

    Exact matches use every spelling in the evidence; fuzzy matches use only the most frequent one.
    """
    references = evidence.withColumnRenamed("spelling", "shown")
    top_references = references.groupBy("id", "new_id").agg(
        F.max("shown").alias("shown")
    )
    fuzzy_candidates = join_skewed(
        spellings, top_references, ["id"], "inner", spread_by="folded"
    )
    matches_by_reason = {
        exact_reason: spellings.join(references, ["id", "folded"]),
        fuzzy_reason: fuzzy_candidates.filter(
            _is_same_person(F.col("spelling"), F.col("shown"))
        ),
    }
    exact_candidates, fuzzy_candidates = (
        matches.select(
            "id",
            "new_id",
            F.struct(F.lit(reason).alias("reason"), "shown.entries").alias("claim"),
            "spelling",
        )
        for reason, matches in matches_by_reason.items()
    )
    return exact_candidates.union(fuzzy_candidates)


def _select_best_matches(candidates: DataFrame) -> DataFrame:
    """Select the top-ranked candidates per correction. If different people tie, they all get a null ``new_id``."""
    correction_window = Window.partitionBy("id", "new_id")
    is_unambiguous = F.bool_and(
        _is_same_person(F.col("spelling"), F.col("best.spelling"))
    ).over(correction_window)
    return (
        candidates.withColumn(
            "best", F.max(F.struct("claim", "spelling")).over(correction_window)
        )
        .filter(F.col("claim") == F.col("best.claim"))
        .withColumn("new_id", F.when(is_unambiguous, F.col("new_id")))
        .select("id", "new_id", "claim.reason", F.col("spelling").alias("claimant"))
    )


def _resolve_matched_spellings(
    spellings: DataFrame, best_matches: DataFrame
) -> DataFrame:
    """Assign ``new_id`` and ``outcome`` to every spelling of a matched person.

    Spellings that match multiple correct IDs are left unresolved.
    """
    new_id = F.when(F.min("new_id") == F.max("new_id"), F.min("new_id"))
    moved_outcome = F.when(F.max("reason") >= _LIKE_KNOWN, "moved_by_name").otherwise(
        "moved_by_analyst"
    )
    return (
        join_skewed(spellings, best_matches, ["id"], "inner", spread_by="folded")
        .filter(_is_same_person(F.col("spelling"), F.col("claimant")))
        .groupBy("id", "folded")
        .agg(
            new_id.alias("new_id"),
            F.when(new_id.isNull(), "unresolved")
            .otherwise(moved_outcome)
            .alias("outcome"),
        )
    )


def _resolve_unmatched_spellings(
    unmatched: DataFrame,
    matched: DataFrame,
    corrections: DataFrame,
    spellings: DataFrame,
) -> DataFrame:
    """Assign ``new_id`` and ``outcome`` to the unmatched spellings.

    Each ID's spellings are clustered into the two main people (``person`` 1 and 2) and a remainder (0).
    """
    person = F.col("person")
    spelling = F.col("spelling")
    clustered = unmatched.withColumn("person", F.lit(0))
    for cluster_id in (1, 2):
        representatives = (
            clustered.filter(person == 0)
            .groupBy("id")
            .agg(F.max(spelling).alias(f"leader_{cluster_id}"))
        )
        is_member = (person == 0) & _is_same_person(
            spelling, F.col(f"leader_{cluster_id}")
        )
        clustered = join_skewed(
            clustered,
            representatives,
            ["id"],
            spread_by="folded",
            sample_from=spellings,
        )
        clustered = materialize(
            clustered.withColumn(
                "person", F.when(is_member, cluster_id).otherwise(person)
            )
        )

    other_count, first_count, second_count = (
        F.sum(F.when(person == cluster_id, spelling["entries"]).otherwise(0))
        for cluster_id in range(3)
    )
    has_two_people = (
        ~_may_be_same_person(F.max("leader_1"), F.max("leader_2"))
        & (second_count > 0)
        & (other_count == 0)
    )
    id_summary = clustered.groupBy("id").agg(
        F.when(first_count > second_count, 1)
        .when(second_count > first_count, 2)
        .alias("holder"),
        has_two_people.alias("are_two"),
    )
    matched_ids = matched.select("id", F.lit(True).alias("is_taken")).distinct()
    id_summary = id_summary.join(resolve_targets(corrections, ["id"]), "id").join(
        matched_ids, "id", "left"
    )
    should_reassign = (
        F.col("are_two") & F.col("is_taken").isNull() & (person != F.col("holder"))
    )
    new_id = F.when(should_reassign, F.col("new_id"))
    outcome = F.when(new_id.isNotNull(), "moved_by_elimination").when(
        person == F.col("holder"), "kept"
    )
    return join_skewed(
        clustered,
        id_summary,
        ["id"],
        "inner",
        spread_by="folded",
        sample_from=spellings,
    ).select(
        "id",
        "folded",
        new_id.alias("new_id"),
        outcome.otherwise("unresolved").alias("outcome"),
    )
