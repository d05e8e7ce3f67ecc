"""Append-only, versioned output directories.

Each write goes to a new numbered subdirectory and is committed only once Spark writes its
``_SUCCESS`` marker. Partial writes are therefore never read and cannot corrupt earlier versions.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from math import inf
from uuid import uuid4

from pyspark.sql import DataFrameWriter, SparkSession

from tallyroll.storage import filesystem

SNAPSHOT = "whole"
DELTA = "changes"

_VERSION_PATH_PATTERN = re.compile(
    rf".*/v(?P<number>\d+)-(?P<kind>{SNAPSHOT}|{DELTA})-\w+"
)


@dataclass(frozen=True, order=True)
class Version:
    number: int
    kind: str
    path: str


def iter_committed_versions(
    spark: SparkSession, table_dir: str, before: int | None = None
) -> Iterator[Version]:
    """Yield one committed version per number, newest first, limited to numbers below ``before`` if given.

    A snapshot takes precedence over a delta with the same number. ``table_dir`` is listed once,
    and ``_SUCCESS`` markers are checked lazily as the caller iterates.
    """
    matches = map(
        _VERSION_PATH_PATTERN.fullmatch, filesystem.children(spark, table_dir)
    )
    upper_bound = inf if before is None else before
    for version in sorted(
        (Version(int(m["number"]), m["kind"], m[0]) for m in matches if m), reverse=True
    ):
        if version.number < upper_bound and filesystem.exists(
            spark, f"{version.path}/_SUCCESS"
        ):
            upper_bound = version.number
            yield version


def get_latest_version(
    spark: SparkSession, table_dir: str, before: int | None = None
) -> Version | None:
    return next(iter_committed_versions(spark, table_dir, before), None)


def get_next_version_number(spark: SparkSession, table_dir: str) -> int:
    latest = get_latest_version(spark, table_dir)
    return latest.number + 1 if latest else 0


def write_version(
    writer: DataFrameWriter, table_dir: str, number: int, kind: str
) -> str:
    """Write the given version using ``writer`` and return its path."""
    path = f"{table_dir}/v{number:06d}-{kind}-{uuid4().hex[:8]}"
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").save(path)
    return path
