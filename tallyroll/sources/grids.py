"""Helpers for selecting columns by heading from files with different headers.

Workbooks and CSV files are both decoded into a *grid*: a DataFrame with the columns that identify the
file, ``row_no`` and the row's cells. Row 0 of every file is the header row and holds its ``headings``.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyroll.errors import RosterError
from tallyroll.functions.text import blank_as_null
from tallyroll.vocabulary import COLUMN_HEADERS, NAME_SEPARATOR

ROSTER_COLUMNS = {"name": [COLUMN_HEADERS["name"]], "id": [COLUMN_HEADERS["id"]]}
ROSTER_HEADINGS = (COLUMN_HEADERS["name"], COLUMN_HEADERS["id"])

# Spreadsheets are limited to 16,384 columns.
_MAX_OTHER_HEADINGS = 16_000


def is_header() -> Column:
    return F.col("row_no") == 0


def position_of(*headings: str) -> Column:
    """Return the leftmost 1-based position of the first of ``headings`` present in the file, or null if none is."""
    return F.coalesce(
        *(F.nullifzero(F.array_position("headings", heading)) for heading in headings)
    )


def missing_roster_headings() -> Column:
    """Return the required roster headings that are missing from the file."""
    return F.array_except(
        F.lit(list(ROSTER_HEADINGS)), F.coalesce("headings", F.array())
    )


def is_roster() -> Column:
    return F.size(missing_roster_headings()) == 0


def collect_extra_headings(df: DataFrame, headings: str) -> list[str]:
    """Collect the distinct values of the array column ``headings``, excluding the name, ID and source headings."""
    exploded_df = df.select(F.explode(headings).alias("heading"))
    extra_df = exploded_df.filter(
        ~F.col("heading").isin(*ROSTER_HEADINGS, COLUMN_HEADERS["source"])
    ).distinct()
    extra_headings = [
        heading
        for (heading,) in extra_df.orderBy("heading").take(_MAX_OTHER_HEADINGS + 1)
    ]
    if len(extra_headings) > _MAX_OTHER_HEADINGS:
        raise RosterError(
            "the workbooks have more different headings than a spreadsheet has columns"
        )
    return extra_headings


def add_extra_columns(df: DataFrame, headings: list[str]) -> DataFrame:
    """Extract a column from ``other_cells`` for each of ``headings``, using the leftmost cell for duplicates.

    A heading that collides with an existing column name (case-insensitive) gets a numeric suffix. Cells
    without a heading stay in ``other_cells``, concatenated into one string.
    """
    # Reserve the translated headers too: returned sheets are read by them, so extra columns must not collide.
    used_names = {
        name.lower()
        for column in df.columns
        for name in (column, COLUMN_HEADERS.get(column, column))
    }
    cells, columns = F.col("other_cells"), []
    for heading in headings:
        base_name = " ".join(heading.split())
        candidates = (
            base_name if suffix == 1 else f"{base_name} ({suffix})"
            for suffix in count(1)
        )
        name = next(name for name in candidates if name.lower() not in used_names)
        used_names.add(name.lower())
        columns.append(
            F.get(
                cells["value"],
                F.array_position(cells["heading"], heading).cast("int") - 1,
            ).alias(name)
        )
    unlabeled_values = F.array_join(
        F.filter(cells, lambda cell: cell["heading"].isNull())["value"], NAME_SEPARATOR
    )
    return df.select(
        *df.drop("other_cells").columns,
        blank_as_null(unlabeled_values).alias("other_cells"),
        *columns,
    )
