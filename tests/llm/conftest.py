import pytest

from tallyroll.llm.batches import prepare_workers
from tallyroll.session import changed_settings
from tests.llm.corpora import (
    create_corpus_df,
    make_edge_case_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="session", autouse=True)
def prepared_workers(spark):
    prepare_workers(spark)


@pytest.fixture
def odd_documents(spark):
    return with_conflicting_columns(create_corpus_df(spark, make_edge_case_rows()))


@pytest.fixture
def no_documents(spark):
    return create_corpus_df(spark, [])


@pytest.fixture
def one_row_mostly(spark):
    """Yield 3,000 rows, 90% identical, with AQE coalescing disabled so small partitions behave like large ones."""
    rows = [(None, "not found") if i % 10 else (i, f"page {i}") for i in range(3000)]
    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield create_corpus_df(spark, rows)
