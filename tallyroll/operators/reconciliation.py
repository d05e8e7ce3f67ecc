"""Reconcile returned sheets against the exported queues.

Spreadsheets strip leading zeros from IDs and round long ones, so the IDs on a returned alert are never applied.
Instead, its non-numeric key is used to look up the stored alert and its original IDs. The returned IDs still serve
as validation: if they are different numbers altogether, the analyst's decision was not about the alert with that key.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyroll.errors import require_columns
from tallyroll.functions.spreadsheets import (
    as_saved,
    is_different_number,
    is_rounded,
    without_leading_zeros,
)
from tallyroll.functions.text import blank_as_null, upper
from tallyroll.operators.corrections import get_correction_join_keys, trim_cells
from tallyroll.operators.joins import join_skewed
from tallyroll.storage.scratch import materialize

INTACT = "intact"
RESTORED = "restored"
ALTERED = "altered"
UNMATCHED = "unmatched"

_RETURNED_ID_COLUMNS = {"id_1": "returned_1", "id_2": "returned_2"}


def reconcile_decisions(decisions: DataFrame, alerts: DataFrame) -> DataFrame:
    """Set each row's ``id_1`` and ``id_2`` from its alert, moving the returned IDs to ``returned_1`` and ``returned_2``.

    ``state`` records whether the IDs were ``INTACT`` or have been ``RESTORED``. A row whose ``alert_key`` is empty
    or not in ``alerts`` is ``UNMATCHED`` and has null IDs. If the sheet has no ``alert_key`` column, a row is
    matched on its returned IDs, provided that exactly one alert could have produced them.

    A row is ``ALTERED`` if spreadsheet formatting cannot explain one of its numbers: it was overwritten, or some
    columns were sorted without the key. Its decision must not be applied to the stored IDs.
    """
    require_columns(decisions, _RETURNED_ID_COLUMNS, "the decision sheet")
    returned_ids = {
        returned: blank_as_null(column)
        for column, returned in _RETURNED_ID_COLUMNS.items()
    }
    df = trim_and_salt(decisions).withColumns(returned_ids).drop(*_RETURNED_ID_COLUMNS)
    if "alert_key" in df.columns:
        df = df.withColumn("alert_key", upper("alert_key"))
        lookup = alerts.select("alert_key", *_RETURNED_ID_COLUMNS)
    else:
        lookup = materialize(_build_unambiguous_id_variants(alerts))
    join_keys = lookup.drop(*_RETURNED_ID_COLUMNS).columns
    is_intact = F.struct(*_RETURNED_ID_COLUMNS) == F.struct(
        *_RETURNED_ID_COLUMNS.values()
    )
    id_1_differs, id_2_differs = (
        is_different_number(F.col(column), F.col(returned))
        for column, returned in _RETURNED_ID_COLUMNS.items()
    )
    state = (
        F.when(F.col("_found").isNull(), UNMATCHED)
        .when(is_intact, INTACT)
        .when(id_1_differs | id_2_differs, ALTERED)
        .otherwise(RESTORED)
    )
    joined = join_skewed(
        df, lookup.withColumn("_found", F.lit(True)), join_keys, spread_by="_lane"
    )
    return joined.withColumn("state", state).drop("_found", "_lane")


def mark_unedited(corrections: DataFrame, exported: DataFrame) -> DataFrame:
    """Add ``is_unedited`` to a returned field queue, flagging rows whose ID is unchanged from ``exported``.

    An unedited row is not an answer, and would conflict with a correction on another row for the same person.
    Rows are matched on ``row_ord``, falling back to name and program where it is missing. An ID that has only
    had its leading zeros stripped by a spreadsheet counts as unedited.
    """
    returned = trim_and_salt(corrections)
    id_variants = F.explode(F.array("id", without_leading_zeros(F.col("id")))).alias(
        "id"
    )

    def add_unedited_flag(df: DataFrame, keys: list[str]) -> DataFrame:
        unedited = exported.select(
            *keys, id_variants, F.lit(True).alias("is_unedited")
        ).distinct()
        joined = join_skewed(df, unedited, [*keys, "id"], spread_by="_lane")
        return joined.fillna(False, "is_unedited").drop("_lane")

    if "row_ord" not in returned.columns:
        return add_unedited_flag(returned, get_correction_join_keys(returned))
    returned = returned.withColumn("row_ord", F.col("row_ord").try_cast("long"))
    flagged_by_row_ord = add_unedited_flag(
        returned.filter("row_ord IS NOT NULL"), ["row_ord"]
    )
    return flagged_by_row_ord.union(
        add_unedited_flag(
            returned.filter("row_ord IS NULL"), get_correction_join_keys(returned)
        )
    )


def trim_and_salt(sheet: DataFrame) -> DataFrame:
    """Trim the sheet's cells and add ``_lane``, a row hash used to salt skewed joins."""
    return trim_cells(sheet).withColumn("_lane", F.xxhash64(F.struct("*")))


def _build_unambiguous_id_variants(alerts: DataFrame) -> DataFrame:
    """Return the spreadsheet variants (text or numeric) of each alert's ID pair that are unique to that alert."""

    def format_with_decimal_comma(cell):
        return F.when(
            is_rounded(as_saved(cell)), F.translate(as_saved(cell), ".", ",")
        ).otherwise(as_saved(cell))

    variants = [
        F.struct(
            *(
                blank_as_null(formatter(F.col(column))).alias(returned)
                for column, returned in _RETURNED_ID_COLUMNS.items()
            )
        )
        for formatter in (
            blank_as_null,
            without_leading_zeros,
            as_saved,
            format_with_decimal_comma,
        )
    ]
    exploded = alerts.select(
        F.struct(*_RETURNED_ID_COLUMNS).alias("ids"),
        F.inline(F.array_distinct(F.array(*variants))),
    )
    variant_counts = exploded.groupBy(*_RETURNED_ID_COLUMNS.values()).agg(
        F.count("*").alias("alerts"), F.min("ids").alias("ids")
    )
    return variant_counts.filter("alerts = 1").select(
        *_RETURNED_ID_COLUMNS.values(), "ids.*"
    )
