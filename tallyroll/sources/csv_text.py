"""Parsing for CSV files that each have their own header.

Spark's CSV reader applies one schema to all files and cannot read text stored in a column. These files are
split into records and fields with regular expressions instead, which keeps the work in the JVM.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyroll.functions.text import blank_as_null, trim
from tallyroll.operators.sizing import use_all_cores
from tallyroll.sources import grids

# RFC 4180 patterns. Possessive quantifiers avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+[^,\n]*+'
_RECORD_PATTERN = rf"(?!\r?\n|\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_BOM_PATTERN = r"\A\x{FEFF}"


def decode(files: DataFrame) -> DataFrame:
    """Parse each file's ``content`` into a grid of ``cells``, skipping empty lines.

    Cells are trimmed. An unquoted empty field becomes null, and ``""`` becomes an empty string.
    """
    metadata_columns = files.drop("content").columns
    text = F.regexp_replace("content", _BOM_PATTERN, "")
    rows = (
        files.withColumn(
            "records", F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0)
        )
        .withColumn("headings", _parse_fields(F.get("records", 0)))
        .select(
            *metadata_columns,
            "headings",
            F.posexplode_outer("records").alias("row_no", "record"),
        )
    )
    return use_all_cores(rows, *metadata_columns, "row_no").select(
        *metadata_columns,
        F.zeroifnull("row_no").cast("long").alias("row_no"),
        "headings",
        _parse_fields(F.col("record")).alias("cells"),
    )


def is_malformed() -> Column:
    """Return whether a record's field count differs from that of its file's header."""
    return F.size("cells") != F.size("headings")


def entries(grid: DataFrame) -> DataFrame:
    """Return well-formed roster records as ``name``, ``id`` and ``other_cells`` (heading/value pairs)."""
    roster_positions = F.array(*map(grids.position_of, grids.ROSTER_HEADINGS)).cast(
        "array<int>"
    )
    name, identifier = (
        blank_as_null(F.try_element_at("cells", F.col("_picked")[index]))
        for index in (0, 1)
    )
    labelled_cells = F.arrays_zip(
        F.col("headings").alias("heading"), F.col("cells").alias("value")
    )
    other_cells = F.filter(
        labelled_cells,
        lambda cell, index: (cell["value"] != "")
        & ~F.array_contains("_picked", index + 1),
    )
    return (
        grid.filter(~grids.is_header() & grids.is_roster() & ~is_malformed())
        .withColumn("_picked", roster_positions)
        .withColumns({"name": name, "id": identifier, "other_cells": other_cells})
        .drop("headings", "cells", "_picked")
        .withColumnRenamed("row_no", "record_no")
    )


def malformed_records(grid: DataFrame) -> DataFrame:
    return grid.filter(grids.is_roster() & is_malformed()).withColumnRenamed(
        "row_no", "record_no"
    )


def rejected_files(grid: DataFrame) -> DataFrame:
    """Return the files that are not rosters, with their ``missing_headings``."""
    rejected = grid.filter(grids.is_header() & ~grids.is_roster()).drop(
        "row_no", "cells"
    )
    return rejected.withColumn("missing_headings", grids.missing_roster_headings())


def cell_of(field: Column) -> Column:
    """Unquote, unescape and trim a CSV field."""
    unquoted = F.regexp_replace(field, r'(?s)\A"(.*)"', "$1")
    unescaped = F.replace(unquoted, F.lit('""'), F.lit('"'))
    return trim(
        F.when(field.startswith('"'), unescaped).otherwise(blank_as_null(field))
    )


def _parse_fields(record: Column) -> Column:
    comma_prefixed = F.concat(F.lit(","), F.regexp_replace(record, r"\r\z", ""))
    return F.transform(
        F.regexp_extract_all(comma_prefixed, F.lit(f",({_FIELD_PATTERN})"), 1), cell_of
    )
