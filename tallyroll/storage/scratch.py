"""Intermediate tables, written to the cluster's shared storage so that they survive executor loss."""

import tempfile
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from tallyroll.errors import RosterError
from tallyroll.storage.filesystem import TemporaryFolder

_lock = threading.Lock()

# Scratch tables created in the innermost scope.
_scope: ContextVar[list[TemporaryFolder]] = ContextVar("scratch")


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    with _lock:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if not sc.master.startswith("local"):
                raise RosterError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyroll-"))
            checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to a scratch table and read it back, truncating its lineage.

    Unlike a cached DataFrame, the table survives executor loss, supports column pruning, and gives
    Spark accurate size statistics for planning downstream joins. It is deleted when the enclosing
    ``scratch_scope`` or the application exits.
    """
    return _write(frame, _scope.get([]))


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the tables materialized in the block on exit.

    Yields a function that materializes a DataFrame in the parent scope, so that it outlives the block.
    """
    parent_scope, scope = _scope.get([]), []
    token = _scope.set(scope)
    try:
        yield lambda frame: _write(frame, parent_scope)
    finally:
        _scope.reset(token)
        for folder in scope:
            folder.remove()


def frees_scratch[**P](function: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate ``function`` to delete its scratch tables on return, except those that its result reads."""

    @wraps(function)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        parent_scope = _scope.get([])
        with scratch_scope():
            result = function(*args, **kwargs)
            parent_scope.extend(_pop_from_scope(result))
        return result

    return wrapper


def drop_scratch_tables(frame: DataFrame) -> None:
    """Immediately delete the scratch tables in the innermost scope that ``frame`` reads."""
    for folder in _pop_from_scope(frame):
        folder.remove()


def _write(frame: DataFrame, scope: list[TemporaryFolder]) -> DataFrame:
    spark = frame.sparkSession
    folder = TemporaryFolder(spark, shared_folder(spark))
    scope.append(folder)
    frame.write.parquet(folder.path, mode="append")
    return spark.read.schema(frame.schema).parquet(folder.path)


def _pop_from_scope(frame: DataFrame) -> list[TemporaryFolder]:
    scope = _scope.get([])
    input_folder_names = (
        {file.split("/")[-2] for file in frame.inputFiles()} if scope else set()
    )
    popped = [folder for folder in scope if folder.name in input_folder_names]
    scope[:] = [folder for folder in scope if folder not in popped]
    return popped
