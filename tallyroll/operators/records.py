"""Normalize rosters into records, with one cleaned row per entry, tagged with its program.

Records have ``name``, ``id``, ``source``, ``source_ord`` and ``row_ord``; any other columns are passed
through. The two ordinals define the roster order, which Spark would not otherwise preserve.
"""

from collections import defaultdict
from collections.abc import Collection, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tallyroll.errors import require_columns
from tallyroll.functions.identifiers import MIN_ID_LENGTH, is_valid_id
from tallyroll.functions.numbers import as_text
from tallyroll.functions.ordering import roster_order
from tallyroll.functions.text import clean_name, trim
from tallyroll.vocabulary import COLUMN_HEADERS

RECORD_COLUMNS = ("name", "id", "source", "source_ord", "row_ord")


def normalize_entries(entries: DataFrame) -> DataFrame:
    """Normalize names and IDs, so that case and whitespace do not split one person into several."""
    return entries.withColumns({"name": clean_name("name"), "id": trim("id")})


def tag_source(roster: DataFrame, label: str, ordinal: int) -> DataFrame:
    """Tag a roster's rows with their program's ``source`` and ``source_ord``, overwriting any existing values."""
    return roster.withColumns(
        {"source": F.lit(label), "source_ord": F.lit(ordinal).cast("long")}
    )


def union_rosters(rosters: Mapping[str, DataFrame]) -> DataFrame:
    """Union labelled rosters, numbered in the order given, into normalized records.

    Columns are aligned by name and are null where a roster lacks them. Names, IDs and any column
    whose type differs between rosters are cast to string.
    """
    tagged = [
        tag_source(_standardize_headers(roster, label), label, ordinal)
        for ordinal, (label, roster) in enumerate(rosters.items(), start=1)
    ]
    types_by_column = defaultdict(set)
    for roster in tagged:
        for field in roster.schema:
            types_by_column[field.name.lower()].add(field.dataType.simpleString())
    string_columns = {
        "name",
        "id",
        *(column for column, types in types_by_column.items() if len(types) > 1),
    }
    return normalize_entries(
        union_by_name(
            [cast_columns_to_string(roster, string_columns) for roster in tagged]
        )
    )


def cast_columns_to_string(df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Cast ``columns``, given in lower case, to string, skipping any that are missing or already strings."""
    casts = {
        field.name: as_text(F.col(f"`{field.name}`"), field.dataType)
        for field in df.schema
        if field.name.lower() in columns and field.dataType != StringType()
    }
    return df.withColumns(casts) if casts else df


def union_by_name(dfs: list[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def filter_valid_ids(records: DataFrame) -> DataFrame:
    """Return the entries that have a valid ID."""
    return records.filter(is_valid_id("id"))


def filter_invalid_ids(
    records: DataFrame, min_length: int = MIN_ID_LENGTH
) -> DataFrame:
    """Return the entries whose ID is missing or malformed, for field staff to complete."""
    return records.filter(~is_valid_id("id", min_length))


def deduplicate_per_program(records: DataFrame) -> DataFrame:
    """Keep the first entry per program and valid ID, and every entry without a valid ID.

    ``entries`` is the number of input entries that each output row represents.
    """
    first_entries = (
        filter_valid_ids(records)
        .groupBy("source", "id")
        .agg(
            F.min_by(F.struct("*"), roster_order()).alias("first"),
            F.count("*").alias("entries"),
        )
        .select("first.*", "entries")
    )
    return first_entries.unionByName(
        filter_invalid_ids(records).withColumn("entries", F.lit(1).cast("long"))
    )


def _standardize_headers(roster: DataFrame, label: str) -> DataFrame:
    columns_by_header = {
        COLUMN_HEADERS[column].lower(): column for column in ("name", "id", "source")
    }
    renames = {
        header: columns_by_header[header.lower()]
        for header in roster.columns
        if header.lower() in columns_by_header
        and columns_by_header[header.lower()] not in roster.columns
    }
    renamed = roster.withColumnsRenamed(renames)
    return require_columns(renamed, ["name", "id", "row_ord"], f"roster {label!r}")
