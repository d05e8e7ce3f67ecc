"""CSV sheets for manual review, written so that identifiers are preserved exactly."""

from enum import Enum
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructField, StructType

from tallyroll.errors import MissingInputError, ReviewFilesExistError
from tallyroll.storage.versions import (
    SNAPSHOT,
    get_latest_version,
    get_next_version_number,
    write_version,
)
from tallyroll.vocabulary import COLUMN_HEADERS

# Without a leading BOM, spreadsheet applications decode UTF-8 files using the local code page.
BYTE_ORDER_MARK = "\ufeff"

# RFC 4180 quoting and no trimming. An empty cell is null, and "" is the empty string.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_WRITE_OPTIONS = {
    # Each file has to open in a spreadsheet, and is read back by a single task.
    "maxRecordsPerFile": 200_000,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    # Disable Hadoop's local checksum files, which would make reads fail once a sheet has been edited.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}


class IfExists(Enum):
    """Write behavior when a sheet has already been exported."""

    REFUSE = "refuse"
    KEEP = "keep"
    REPLACE = "replace"


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a CSV writer that preserves strings exactly and serializes nested columns as JSON."""
    json_columns = {
        field.name: F.to_json(field.name)
        for field in df.schema
        if isinstance(field.dataType, (ArrayType, MapType, StructType))
    }
    return (
        df.withColumns(json_columns)
        .write.format("csv")
        .options(**_CSV_DIALECT, **_WRITE_OPTIONS)
    )


def csv_reader(spark: SparkSession) -> DataFrameReader:
    """Return a reader for ``csv_writer`` output that fails fast on malformed records."""
    # Spark reads "" as null unless nullValue is a string that never occurs in the data.
    return spark.read.format("csv").options(
        **_CSV_DIALECT,
        multiLine=True,
        nullValue=uuid4().hex,
        enforceSchema=False,
        mode="FAILFAST",
    )


class Sheet:
    """A folder of CSV files with Spanish headings. Replacing it adds a new version, so answers are never lost."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def exists(self) -> bool:
        return get_latest_version(self.spark, self.path) is not None

    def latest_folder(self) -> str:
        latest = get_latest_version(self.spark, self.path)
        if not latest:
            raise MissingInputError(f"no finished sheet in {self.path}")
        return latest.path

    def check_writable(self, if_exists: IfExists) -> None:
        if if_exists is IfExists.REFUSE and self.exists():
            raise ReviewFilesExistError(
                f"{self.path} has been handed out; ask to overwrite it"
            )

    def write(self, df: DataFrame, if_exists: IfExists = IfExists.REFUSE) -> None:
        self.check_writable(if_exists)
        if not (if_exists is IfExists.KEEP and self.exists()):
            first_heading, *other_headings = _translate_headers(df.columns)
            writer = csv_writer(
                df.toDF(BYTE_ORDER_MARK + first_heading, *other_headings)
            )
            write_version(
                writer,
                self.path,
                get_next_version_number(self.spark, self.path),
                SNAPSHOT,
            )

    def read(self, schema: StructType | str) -> DataFrame:
        """Read the latest version as it was exported. Use ``sources.returned`` for files saved by reviewers."""
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        fields = [
            StructField(heading, field.dataType)
            for heading, field in zip(_translate_headers(schema.names), schema)
        ]
        return (
            csv_reader(self.spark)
            .schema(StructType(fields))
            .load(self.latest_folder())
            .toDF(*schema.names)
        )


def _translate_headers(columns: list[str]) -> list[str]:
    """Map columns to Spanish headings, keeping any name that has no translation or would collide with a column."""
    used_names = {column.lower() for column in columns}
    headings = (COLUMN_HEADERS.get(column, column) for column in columns)
    return [
        column if heading.lower() in used_names else heading
        for column, heading in zip(columns, headings)
    ]
