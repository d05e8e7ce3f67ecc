"""Apply analyst decisions and field corrections to record IDs.

Each ID goes through three passes, each of which replaces it at most once:

1. a keep-first decision replaces ``id_2`` with ``id_1``;
2. a keep-second decision replaces ``id_1`` with ``id_2``;
3. a field correction assigns its ID to the records matching its name and program.

Each sheet is first reduced to one rule per key. A key with multiple distinct targets is a
conflict and is not applied, so no pass can duplicate or drop a record.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tallyroll.errors import require_columns
from tallyroll.functions.identifiers import is_valid_id
from tallyroll.functions.text import trim
from tallyroll.operators.joins import join_skewed
from tallyroll.operators.prefilter import split_by_keys
from tallyroll.operators.sizing import is_broadcastable
from tallyroll.storage.scratch import materialize
from tallyroll.vocabulary import EMPTY_ANSWERS, KEEP_FIRST, KEEP_SECOND

# Lineage columns holding a record's ID before the first pass and after each of the three passes.
ID_COLUMNS_BY_PASS = ("old_id", "kept_id", "decided_id", "id")


def trim_cells(sheet: DataFrame) -> DataFrame:
    """Trim the whitespace left by manual editing from all string columns."""
    string_columns = [
        field.name for field in sheet.schema if isinstance(field.dataType, StringType)
    ]
    return sheet.withColumns(
        {column: trim(F.col(f"`{column}`")) for column in string_columns}
    )


def with_replacement(decisions: DataFrame) -> DataFrame:
    """Trim the decision sheet and add ``pass_no``, ``old_id`` and ``new_id``.

    All three are null for a row that keeps neither ID.
    """
    require_columns(decisions, ["id_1", "id_2", "decision"], "the decision sheet")

    def choose_by_decision(if_keep_first, if_keep_second):
        decision = F.col("decision")
        return F.when(decision == KEEP_FIRST, if_keep_first).when(
            decision == KEEP_SECOND, if_keep_second
        )

    return trim_cells(decisions).withColumns(
        {
            "pass_no": choose_by_decision(1, 2),
            "old_id": choose_by_decision(F.col("id_2"), F.col("id_1")),
            "new_id": choose_by_decision(F.col("id_1"), F.col("id_2")),
        }
    )


def get_replacements(decisions: DataFrame) -> DataFrame:
    """Return the rows of ``with_replacement`` that have a non-null ``new_id``."""
    return with_replacement(decisions).filter(F.col("new_id").isNotNull())


def decision_rules(decisions: DataFrame) -> DataFrame:
    """Build one rule per ``pass_no`` and ``old_id``. ``new_id`` is null if there are multiple ``targets``."""
    return resolve_targets(get_replacements(decisions), ["pass_no", "old_id"])


def get_correction_join_keys(corrections: DataFrame) -> list[str]:
    """Return the join keys for corrections: ``name``, plus ``source`` (the program) if the sheet has it."""
    return ["name", "source"] if "source" in corrections.columns else ["name"]


def with_corrected_id(corrections: DataFrame) -> DataFrame:
    """Trim the correction sheet and add ``new_id``: the corrected ID, or null if none was found."""
    require_columns(corrections, ["name", "id"], "the correction sheet")
    corrected_id = F.when(~F.col("id").isin(*EMPTY_ANSWERS), F.col("id"))
    return trim_cells(corrections).withColumn("new_id", corrected_id)


def build_correction_rules(corrections: DataFrame) -> DataFrame:
    """Build one rule per name and program. ``new_id`` is null unless ``targets`` is exactly 1."""
    return resolve_targets(
        with_corrected_id(corrections), get_correction_join_keys(corrections)
    )


def resolve_targets(df: DataFrame, keys: list[str]) -> DataFrame:
    """Count the distinct ``targets`` per key, setting ``new_id`` only when there is exactly one."""
    num_targets = F.count_distinct("new_id")
    return df.groupBy(keys).agg(
        num_targets.alias("targets"),
        F.when(num_targets == 1, F.min("new_id")).alias("new_id"),
    )


def conflicts(rules: DataFrame) -> DataFrame:
    """Return the keys that have multiple distinct targets."""
    return rules.filter(F.col("targets") > 1).drop("new_id")


def id_moves(rules: DataFrame) -> DataFrame:
    """Map each ``old_id`` that a decision rule applies to onto its ``kept_id`` and ``decided_id``."""
    rules = materialize(_filter_rules_with_target(rules))
    return _apply_decision_passes(rules.select("old_id").distinct(), rules, "old_id")


def trace_decisions(
    records: DataFrame, rules: DataFrame, spread_by: str = "row_ord"
) -> DataFrame:
    """Run the first two passes, writing the result to ``id`` and the lineage to ``ID_COLUMNS_BY_PASS``."""
    with_old_id = records.withColumn("old_id", F.col("id"))
    if is_broadcastable(rules):
        with_lineage = _apply_decision_passes(with_old_id, rules, spread_by)
    else:
        # Compose both passes into one mapping first, so the records are shuffled once instead of twice.
        id_mapping = materialize(id_moves(rules))
        with_lineage = join_skewed(
            with_old_id, id_mapping, ["old_id"], spread_by=spread_by
        ).withColumns(
            {
                column: F.coalesce(column, "old_id")
                for column in ("kept_id", "decided_id")
            }
        )
    return with_lineage.withColumn("id", F.col("decided_id"))


def backfill(
    records: DataFrame,
    rules: DataFrame,
    only_invalid: bool = False,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Run the third pass. Valid IDs on records with a matching name are also overwritten, unless ``only_invalid``."""
    join_keys = get_correction_join_keys(rules)
    corrected_ids = _filter_rules_with_target(rules).select(
        *join_keys, F.col("new_id").alias("_found")
    )
    joined = join_skewed(
        records, corrected_ids, join_keys, spread_by="row_ord", sample_from=sample_from
    )
    new_id = (
        F.when(~is_valid_id("id"), F.col("_found")) if only_invalid else F.col("_found")
    )
    return joined.withColumn("id", F.coalesce(new_id, "id")).drop("_found")


def apply_rules_with_lineage(
    records: DataFrame,
    id_rules: DataFrame,
    name_rules: DataFrame,
    only_invalid: bool = False,
) -> DataFrame:
    """Run all three passes with the given decision and correction rules, keeping ``ID_COLUMNS_BY_PASS``."""
    candidates, unmatched = apply_rules_with_lineage_split(
        records, id_rules, name_rules, only_invalid
    )
    return candidates.unionByName(unmatched)


def apply_rules_with_lineage_split(
    records: DataFrame,
    id_rules: DataFrame,
    name_rules: DataFrame,
    only_invalid: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Return the rows of ``apply_rules_with_lineage`` as two DataFrames.

    The first includes every record that matches a rule with a target. If the rules are too large to
    broadcast, only that DataFrame is shuffled for the joins.
    """
    if is_broadcastable(id_rules) and is_broadcastable(name_rules):
        with_lineage = backfill(
            trace_decisions(records, id_rules),
            name_rules,
            only_invalid,
            sample_from=records,
        )
        return with_lineage, with_lineage.filter(F.lit(False))
    id_candidates, unmatched = split_by_keys(
        records, _filter_rules_with_target(id_rules).select(F.col("old_id").alias("id"))
    )
    unmatched = unmatched.withColumns(
        dict.fromkeys(ID_COLUMNS_BY_PASS[:-1], F.col("id"))
    )
    name_candidates, unmatched = split_by_keys(
        unmatched,
        _filter_rules_with_target(name_rules).select(
            get_correction_join_keys(name_rules)
        ),
    )
    candidates = trace_decisions(id_candidates, id_rules).unionByName(name_candidates)
    return (
        backfill(candidates, name_rules, only_invalid, sample_from=records),
        unmatched,
    )


def drop_lineage_columns(df: DataFrame) -> DataFrame:
    return df.drop(*ID_COLUMNS_BY_PASS[:-1])


def correct(
    records: DataFrame, decisions: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Apply the decision and correction sheets to the records."""
    return drop_lineage_columns(
        apply_rules_with_lineage(
            records, decision_rules(decisions), build_correction_rules(corrections)
        )
    )


def change_log(lineage_df: DataFrame) -> DataFrame:
    """Return one row per record and pass that changed its ID."""
    pass_structs = [
        F.struct(
            F.lit(pass_no).alias("pass_no"),
            F.col(ID_COLUMNS_BY_PASS[pass_no - 1]).alias("old_id"),
            F.col(ID_COLUMNS_BY_PASS[pass_no]).alias("new_id"),
        )
        for pass_no in (1, 2, 3)
    ]
    transitions = lineage_df.select("row_ord", F.inline(F.array(*pass_structs)))
    return transitions.filter(~F.col("old_id").eqNullSafe(F.col("new_id")))


def _filter_rules_with_target(rules: DataFrame) -> DataFrame:
    return rules.filter(F.col("new_id").isNotNull())


def _apply_decision_passes(
    df: DataFrame, rules: DataFrame, spread_by: str
) -> DataFrame:
    for pass_no in (1, 2):
        input_column, output_column = ID_COLUMNS_BY_PASS[pass_no - 1 : pass_no + 1]
        id_mapping = (
            _filter_rules_with_target(rules)
            .filter(F.col("pass_no") == pass_no)
            .select("old_id", "new_id")
        )
        df = join_skewed(
            df,
            id_mapping.toDF(input_column, output_column),
            [input_column],
            spread_by=spread_by,
        )
        df = df.withColumn(output_column, F.coalesce(output_column, input_column))
    return df
