import os
from collections import deque
from functools import partialmethod
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tallyroll.session import build_session, changed_settings
from tests import made_up
from tests.support import assert_efficient_plan, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.log.level": "OFF",
        # The tests run thousands of tiny jobs; these settings reduce their startup overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.default.parallelism": "4",
        "spark.buffer.pageSize": "1m",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    return build_session("local[*]", settings)


@pytest.fixture(scope="session", autouse=True)
def written_plans():
    """Validate the query plan of every ``save`` and ``parquet`` write, and record the most recent plans."""
    plans = deque(maxlen=500)

    def validate_and_write(writer, original_write, *args, **kwargs):
        plans.append(assert_efficient_plan(writer._df))
        return original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        for name in ("save", "parquet"):
            patch.setattr(
                DataFrameWriter,
                name,
                partialmethod(validate_and_write, getattr(DataFrameWriter, name)),
            )
        yield plans


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **made_up.generate_edge_case_tables()
    )


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins so small tables use the same join strategies as large ones."""
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
