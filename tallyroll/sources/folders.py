"""Reader for rosters delivered as one folder of files per program."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyroll.errors import MissingInputError, require_columns
from tallyroll.functions.numbers import as_text
from tallyroll.operators.records import union_by_name, tag_source
from tallyroll.session import run_concurrently
from tallyroll.storage import filesystem
from tallyroll.storage.sheets import csv_reader


@dataclass(frozen=True)
class RosterFolder:
    """Location of one program's roster, stored as CSV with a header or in any self-describing format."""

    label: str
    ordinal: int
    path: str
    file_format: str = "parquet"


def read_folders(
    spark: SparkSession, folders: Sequence[RosterFolder], schema: StructType
) -> DataFrame:
    """Read and union all folders, conforming rows to ``schema`` and tagging them with their program.

    Types are not inferred and strings are not trimmed. Schema columns missing from a folder are filled
    with null, except for name and ID. A missing name column, ID column or folder raises an error.
    """
    for folder in folders:
        if not filesystem.exists(spark, folder.path):
            raise MissingInputError(
                f"roster {folder.label!r} not found at {folder.path}"
            )
    if not folders:
        return tag_source(spark.createDataFrame([], schema), "", 0)
    return union_by_name(
        run_concurrently(
            *(partial(_read_folder, spark, folder, schema) for folder in folders)
        )
    )


def _read_folder(
    spark: SparkSession, folder: RosterFolder, schema: StructType
) -> DataFrame:
    roster = _build_reader(spark, folder).load(folder.path)
    require_columns(roster, ["name", "id"], f"roster {folder.label!r}")
    if folder.file_format == "csv":
        # Spark applies a CSV schema by position, so order the declared fields to match the header.
        fields = [
            schema[field.name] if field.name in schema.names else field
            for field in roster.schema
        ]
        roster = (
            _build_reader(spark, folder).schema(StructType(fields)).load(folder.path)
        )
    roster = roster.withColumn("id", as_text(F.col("id"), roster.schema["id"].dataType))
    return tag_source(roster.to(schema), folder.label, folder.ordinal)


def _build_reader(spark: SparkSession, folder: RosterFolder) -> DataFrameReader:
    return (
        csv_reader(spark)
        if folder.file_format == "csv"
        else spark.read.format(folder.file_format)
    )
