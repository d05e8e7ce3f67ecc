"""Shared helpers for corpus operators: text and word definitions, and pass-through of input columns."""

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroll.errors import require_columns
from tallyroll.operators.joins import join_skewed
from tallyroll.session import changed_settings
from tallyroll.sources.dataset import table_path
from tallyroll.storage.scratch import materialize

WHITESPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def load_input(
    spark: SparkSession, data_dir: str, table: str, *required: str
) -> DataFrame:
    return require_columns(
        spark.read.parquet(table_path(spark, data_dir, table)),
        required,
        f"input {table!r}",
    )


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_input(spark, data_dir, "documents", "doc_id", "text")


def load_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_input(spark, data_dir, "labels", "doc_id", "quality")


def load_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_input(
        spark, data_dir, "conversations", "conv_id", "turn", "role", "text"
    )


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def packed_row() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    return F.struct("*").alias("row")


def row_hash(row: Column) -> Column:
    """Hash a row for use as a final tie-breaker. Supports columns of any type."""
    return F.xxhash64(row.cast("string"))


def materialize_with_tie_breakers(df: DataFrame) -> DataFrame:
    """Materialize ``df`` with ``tie``, the hash of ``row``, and a unique ``serial`` to distinguish duplicates.

    Ordering by both lets any number of duplicate rows be split across tasks. Duplicates are identical, so
    results do not depend on which one gets which serial.
    """
    return materialize(
        df.withColumns(
            {"tie": row_hash(F.col("row")), "serial": F.monotonically_increasing_id()}
        )
    )


def join_salted_by_partition(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run ``join_skewed`` on data where a hot key's rows may be exact duplicates.

    Rows are salted by their input partition ID, which is stable across task retries.
    """
    salted = df.withColumn("_origin", F.spark_partition_id())
    return join_skewed(
        salted, lookup, keys, how, spread_by="_origin", sample_from=df
    ).drop("_origin")


def unpack_row(df: DataFrame, *added_columns: str) -> DataFrame:
    """Select the fields of ``row`` followed by ``added_columns``, which replace any fields of the same name."""
    passthrough_columns = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in added_columns
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in passthrough_columns),
        *added_columns,
    )


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context in which shuffle files are deleted when a query ends, without waiting for garbage collection.

    Intended for queries whose result is written to a table, since their shuffle output is never reused.
    """
    return changed_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )
