"""Versioned Parquet tables that support replace, append and merge without rewriting existing files."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from tallyroll.errors import MissingInputError
from tallyroll.operators.joins import join_null_safe
from tallyroll.operators.sizing import scanned_bytes
from tallyroll.storage import filesystem
from tallyroll.storage.versions import (
    DELTA,
    SNAPSHOT,
    Version,
    iter_committed_versions,
    get_latest_version,
    get_next_version_number,
    write_version,
)

REMOVED = "_removed"
_VERSION = "_version"
_MERGE_FIELDS = (StructField(REMOVED, BooleanType()), StructField(_VERSION, LongType()))

# Compact a table once it has this many deltas and their total size reaches this fraction of the base
# version. This bounds write amplification: bytes rewritten stay proportional to bytes merged.
_COMPACTION_MERGES = 8
_COMPACTION_SHARE = 0.25

_BYTES_PER_BUCKET = 128 * 2**20


def compute_changeset(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the minimal upserts and deletes that ``Table.merge`` needs to turn ``old`` into ``new``."""
    value_columns = [column for column in new.columns if column not in keys]
    before_df = old.select(*keys, F.struct(*value_columns).alias("_before"))
    after_df = new.select(*keys, F.struct(*value_columns).alias("_after"))
    return (
        join_null_safe(after_df, before_df, keys, "full")
        .filter(~F.col("_before").eqNullSafe(F.col("_after")))
        .select(*keys, "_after.*", F.col("_after").isNull().alias(REMOVED))
    )


class Table:
    """A merge-on-read table stored as its latest snapshot plus subsequent deltas.

    Streaming jobs use the batch number as the version and read ``before`` that number. A batch
    replayed after a restart therefore sees the same state, and its committed writes are skipped.
    Concurrent writers are not supported. With a declared ``schema``, an unwritten table reads as empty.

    If ``lookup`` columns are given, snapshots are partitioned into buckets by their hash,
    so lookups can prune buckets that cannot contain a match.

    Files are compressed with ``codec`` unless the session configures its own.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        schema: str | None = None,
        lookup: Sequence[str] = (),
        codec: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self._schema = StructType.fromDDL(schema) if schema else None
        self._lookup = lookup
        self._codec = codec

    def exists(self) -> bool:
        return get_latest_version(self.spark, self.path) is not None

    def has_version(self, number: int) -> bool:
        return get_next_version_number(self.spark, self.path) > number

    def read(
        self, before: int | None = None, around: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table, or its state prior to version ``before``.

        Passing ``around`` enables bucket pruning: rows whose ``lookup`` values are not in it may be omitted.
        """
        return self._resolve(self._current(before), around, narrow=False)

    def matching(self, lookup_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return rows that match ``lookup_df`` on all its columns, which must be keys in a keyed table.

        Rows are filtered before deltas are merged, so a small ``lookup_df`` avoids shuffling the rest.
        """
        return self._resolve(self._current(before), lookup_df, narrow=True)

    def replace(
        self, df: DataFrame, number: int | None = None, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``df`` as a new snapshot and return the rows read back from storage."""
        self._schema = df.schema
        writer = (
            df.write.partitionBy(*partition_by)
            if partition_by
            else self._whole_writer(df)
        )
        return self._load([self._write(writer, number, SNAPSHOT)])

    def append(self, df: DataFrame, number: int | None = None) -> DataFrame:
        """Append ``df`` to an unkeyed table and return the appended rows read back from storage.

        Tables with ``lookup`` columns are compacted first, so a replayed batch can still read its own delta.
        """
        self._schema = df.schema
        if self._lookup:
            self._compact(before=number)
        return self._load([self._write(df.write, number, DELTA)])

    def append_unseen(self, df: DataFrame, number: int) -> DataFrame:
        """Append and return rows not present in earlier versions. ``df`` must already be deduplicated."""
        existing_df = self.matching(df, before=number)
        return self.append(
            join_null_safe(df, existing_df, df.columns, "left_anti"), number
        )

    def merge(self, changes_df: DataFrame, number: int | None = None) -> None:
        """Upsert one row per key, deleting keys whose ``REMOVED`` column is true."""
        if number is None:
            number = get_next_version_number(self.spark, self.path)
        if REMOVED not in changes_df.columns:
            changes_df = changes_df.withColumn(REMOVED, F.lit(False))
        if not self._current(before=number):
            self.replace(_drop_tombstones(changes_df), number)
            return
        self._schema = changes_df.drop(REMOVED).schema
        self._write(
            changes_df.withColumn(_VERSION, F.lit(number).cast("long")).write,
            number,
            DELTA,
        )
        self._compact()

    def _write(self, writer: DataFrameWriter, number: int | None, kind: str) -> str:
        if number is None:
            number = get_next_version_number(self.spark, self.path)
        elif (
            existing := get_latest_version(self.spark, self.path, before=number + 1)
        ) and existing.number == number:
            return existing.path
        return write_version(self._as_parquet(writer), self.path, number, kind)

    def _as_parquet(self, writer: DataFrameWriter) -> DataFrameWriter:
        if self._codec and not self.spark.conf.get(
            "spark.sql.parquet.compression.codec", None
        ):
            writer = writer.option("compression", self._codec)
        return writer.format("parquet")

    def _current(self, before: int | None = None) -> list[Version]:
        """Return the latest snapshot, if any, and all subsequent deltas, oldest first."""
        versions = []
        for version in iter_committed_versions(self.spark, self.path, before):
            versions.append(version)
            if version.kind == SNAPSHOT:
                break
        return versions[::-1]

    def _resolve(
        self, versions: list[Version], lookup_df: DataFrame | None, narrow: bool
    ) -> DataFrame:
        def read_paths(
            paths: list[str], extra_fields: Sequence[StructField] = ()
        ) -> DataFrame:
            df = self._load(paths, extra_fields)
            return (
                join_null_safe(df, lookup_df.distinct(), lookup_df.columns, "left_semi")
                if narrow
                else df
            )

        if not versions:
            return self._empty()
        base_paths = self._folders(versions[0], lookup_df)
        delta_paths = [version.path for version in versions[1:]]
        if not (self.keys and delta_paths):
            return read_paths([*base_paths, *delta_paths])
        changes_df = read_paths(delta_paths, _MERGE_FIELDS)
        if len(delta_paths) > 1:
            latest_change = F.max_by(
                F.struct(*changes_df.drop(*self.keys).columns), _VERSION
            ).alias("latest")
            changes_df = (
                changes_df.groupBy(self.keys)
                .agg(latest_change)
                .select(*self.keys, "latest.*")
            )
        unchanged_df = join_null_safe(
            read_paths(base_paths), changes_df.select(self.keys), self.keys, "left_anti"
        )
        return unchanged_df.unionByName(_drop_tombstones(changes_df))

    def _bucket(self, num_buckets: int) -> Column:
        return F.concat_ws(
            "-", F.pmod(F.xxhash64(*self._lookup), num_buckets), F.lit(num_buckets)
        ).alias("bucket")

    def _whole_writer(self, df: DataFrame) -> DataFrameWriter:
        num_buckets = ceil(scanned_bytes(df) / _BYTES_PER_BUCKET) if self._lookup else 1
        if num_buckets <= 1:
            return df.write
        return (
            df.select("*", self._bucket(num_buckets))
            .hint("rebalance", "bucket")
            .write.partitionBy("bucket")
        )

    def _folders(self, version: Version, lookup_df: DataFrame | None) -> list[str]:
        can_prune = self._lookup and lookup_df is not None
        child_paths = filesystem.children(self.spark, version.path) if can_prune else []
        if not (
            bucket_paths := [
                path
                for path in child_paths
                if path.rpartition("/")[2].startswith("bucket=")
            ]
        ):
            return [version.path]
        buckets_df = lookup_df.select(
            self._bucket(int(bucket_paths[0].rpartition("-")[2]))
        ).distinct()
        target_buckets = {bucket for (bucket,) in buckets_df.collect()}
        return [
            path for path in bucket_paths if path.rpartition("=")[2] in target_buckets
        ] or bucket_paths[:1]

    def _empty(self) -> DataFrame:
        if self._schema is None:
            raise MissingInputError(f"no finished table in {self.path}")
        null_columns = [
            F.lit(None).cast(field.dataType).alias(field.name) for field in self._schema
        ]
        return self.spark.range(1).filter(F.lit(False)).select(null_columns)

    def _load(
        self, paths: list[str], extra_fields: Sequence[StructField] = ()
    ) -> DataFrame:
        reader = self.spark.read.option("recursiveFileLookup", bool(self._lookup))
        if self._schema is not None:
            reader = reader.schema(StructType([*self._schema, *extra_fields]))
        return reader.parquet(*paths)

    def _compact(self, before: int | None = None) -> None:
        versions = self._current(before)
        if len(versions) <= _COMPACTION_MERGES:
            return
        base_size, *delta_sizes = (
            filesystem.size_in_bytes(self.spark, version.path) for version in versions
        )
        if sum(delta_sizes) >= _COMPACTION_SHARE * base_size:
            writer = self._as_parquet(self._whole_writer(self.read(before)))
            write_version(writer, self.path, versions[-1].number, SNAPSHOT)


def _drop_tombstones(changes_df: DataFrame) -> DataFrame:
    return changes_df.filter(~F.col(REMOVED)).drop(REMOVED, _VERSION)
