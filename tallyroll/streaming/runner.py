"""Helpers for reading input tables as streams and running streaming queries."""

import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyroll.session import changed_settings
from tallyroll.sources.dataset import table_path
from tallyroll.storage import filesystem
from tallyroll.storage.outputs import Outputs
from tallyroll.storage.scratch import scratch_scope

SCHEMAS = {
    "roster_rows": (
        "row_ord bigint, source string, source_ord bigint, name string, id string, "
        "birth_date date, sex string, town string, phone string, notes string, "
        "recorded_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "roster_workbooks": (
        "file_id bigint, folder string, file_name string, modified_at timestamp_ntz, content binary"
    ),
    "roster_edits": (
        "edit_id bigint, edited_at timestamp_ntz, row_ord bigint, source string, "
        "source_ord bigint, name string, id string, is_deleted boolean"
    ),
    "alert_decisions": "id_1 string, id_2 string, decision string",
    "id_corrections": "name string, source string, id string, submitted_at timestamp_ntz",
}

# State is unbounded without a watermark, so keep it off the heap. Session settings take precedence.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_query_start_lock = threading.Lock()

_DEDUP_SALT_BUCKETS = 256


@dataclass(frozen=True)
class Pace:
    """Micro-batch size limits and an optional interval to poll for new files, e.g. ``every="1 minute"``."""

    bytes_per_batch: int = 256 * 2**30
    files_per_batch: int | None = None
    every: str | None = None


def read_stream(
    spark: SparkSession, data_dir: str, table_name: str, trigger_config: Pace
) -> DataFrame:
    """Read an input table as a file stream using its declared schema."""
    path = table_path(spark, data_dir, table_name)
    if not filesystem.is_folder(spark, path):
        # The file source accepts a directory or glob pattern, but not a single file path.
        parent_dir, _, file_name = path.rpartition("/")
        path = f"{parent_dir}/{{{file_name}}}"
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if trigger_config.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", trigger_config.files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", trigger_config.bytes_per_batch)
    # By default, Spark ignores files more than a week older than the newest file.
    return reader.option("maxFileAge", "36500d").parquet(path)


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate the stream, keeping the first entry processed for each key.

    Rows are first deduplicated within salt buckets derived from ``row_ord``. This spreads a hot key
    across many tasks and limits skew in the final deduplication.
    """
    salted_df = stream_df.withColumn(
        "_lane", F.pmod(F.xxhash64("row_ord"), _DEDUP_SALT_BUCKETS)
    )
    return (
        salted_df.dropDuplicates([*keys, "_lane"])
        .drop("_lane")
        .dropDuplicates(list(keys))
    )


def run_query(
    writer: DataStreamWriter,
    outputs: Outputs,
    name: str,
    trigger_config: Pace,
    stateful: bool,
) -> None:
    """Run a streaming query until it finishes or is stopped, checkpointing under the output directory."""
    trigger_options = (
        {"processingTime": trigger_config.every}
        if trigger_config.every
        else {"availableNow": True}
    )
    # A streaming query copies the session configuration when it starts.
    with _query_start_lock, changed_settings(
        outputs.spark, _get_state_store_conf(outputs.spark) if stateful else {}
    ):
        query = writer.trigger(**trigger_options).start(
            checkpointLocation=f"{outputs.path}/progress/{name}"
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    outputs: Outputs,
    name: str,
    trigger_config: Pace,
    stateful: bool = False,
) -> None:
    """Call ``process_batch`` with each micro-batch and its version, starting at 1 (0 is the initial snapshot)."""

    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch_df, batch_id + 1)

    writer = stream_df.writeStream.foreachBatch(process_batch_with_cleanup).outputMode(
        "update"
    )
    run_query(writer, outputs, name, trigger_config, stateful)


def _get_state_store_conf(spark: SparkSession) -> dict[str, str]:
    settings = {
        key: value
        for key, value in _ROCKSDB_STATE_STORE_CONF.items()
        if spark.conf.get(key, None) is None
    }
    if spark.sparkContext.master.startswith("local"):
        # Each shuffle partition opens its own state store, and Spark never coalesces these partitions.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return settings
