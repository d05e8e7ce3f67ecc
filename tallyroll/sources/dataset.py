"""Loaders for the input tables in a data directory. Each is a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tallyroll.errors import MissingInputError, require_columns
from tallyroll.operators.records import (
    RECORD_COLUMNS,
    normalize_entries,
    cast_columns_to_string,
)
from tallyroll.operators.sizing import use_all_cores
from tallyroll.storage import filesystem

# Always cast to string when present, even if a spreadsheet has converted them to numbers.
_ID_COLUMNS = ("id", "id_1", "id_2", "correct_id")


def table_path(spark: SparkSession, data_dir: str, table_name: str) -> str:
    path = f"{data_dir.rstrip('/')}/{table_name}.parquet"
    if not filesystem.exists(spark, path):
        raise MissingInputError(f"input {table_name!r} not found at {path}")
    return path


def load_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return cast_columns_to_string(
        spark.read.parquet(table_path(spark, data_dir, table_name)), _ID_COLUMNS
    )


def load_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw rows of all rosters and check for the required columns."""
    rosters = load_table(spark, data_dir, "roster_rows")
    return require_columns(rosters, RECORD_COLUMNS, "input 'roster_rows'")


def load_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rows of all rosters with normalized names and IDs."""
    return normalize_entries(load_rosters(spark, data_dir))


def load_repartitioned_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``load_records``, but repartitioned across all cores for jobs with expensive per-row work."""
    return normalize_entries(use_all_cores(load_rosters(spark, data_dir), "row_ord"))


def load_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the alert decisions returned by analysts."""
    return load_table(spark, data_dir, "alert_decisions")


def load_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the invalid-ID corrections returned by field staff."""
    return load_table(spark, data_dir, "id_corrections")


def load_workbooks_and_programs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the delivered workbooks and the programs table that lists the expected ones."""
    return load_table(spark, data_dir, "roster_workbooks"), load_table(
        spark, data_dir, "programs"
    )


def read_files_recursively(
    spark: SparkSession,
    path: str,
    extensions: str,
    file_format: str = "binaryFile",
    **options: str,
) -> DataFrame:
    """Read the files at or below ``path`` that match ``extensions`` (case-insensitive, e.g. "csv tsv").

    Skips files starting with ``~$``, which are the lock files a spreadsheet application creates for open workbooks.
    """
    if not filesystem.exists(spark, path):
        raise MissingInputError(f"{path} not found")
    extension_globs = (
        "".join(f"[{char.lower()}{char.upper()}]" for char in ext)
        for ext in extensions.split()
    )
    pattern = "{[!~]*,~,~[!$]*}.{" + ",".join(extension_globs) + "}"
    return spark.read.load(
        path, file_format, recursiveFileLookup=True, pathGlobFilter=pattern, **options
    )
