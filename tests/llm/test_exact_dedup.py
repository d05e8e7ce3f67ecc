import random
from collections import Counter

import duckdb
import pytest

from tallyroll.llm import jobs_sql
from tallyroll.llm.exact_dedup import (
    drop_exact_duplicates,
    mark_exact_duplicates,
    misra_gries,
)
from tests.llm.corpora import (
    assert_columns_preserved,
    to_multiset,
    create_corpus_df,
    generate_text,
)


def run_reference_sql(documents) -> Counter:
    connection = duckdb.connect().register(
        "documents", documents.select("doc_id", "text").toArrow()
    )
    return to_multiset(connection.sql(jobs_sql.EXACT_DUPLICATES).fetchall())


def check(documents, counters=None) -> None:
    expected = run_reference_sql(documents)
    assert to_multiset(mark_exact_duplicates(documents, counters)) == expected
    expected_ids = to_multiset(
        (doc_id,) for doc_id, _, _, is_kept, _ in expected.elements() if is_kept
    )
    assert (
        to_multiset(drop_exact_duplicates(documents, counters).select("doc_id"))
        == expected_ids
    )


@pytest.mark.parametrize("counters", [3, 20])
def test_misra_gries_counts_are_within_error_bounds(spark, counters):
    rng = random.Random(counters)
    items = [int(rng.paretovariate(0.7)) for _ in range(4000)]
    df = spark.createDataFrame(list(enumerate(items)), "serial long, item long")
    summary = dict(misra_gries(df, counters).collect())
    assert 0 < len(summary) <= counters
    for item, count in Counter(items).items():
        assert count - len(items) / (counters + 1) <= summary.get(item, 0) <= count


@pytest.mark.parametrize("counters", [1, 8, None])
def test_heavy_hitter_split_does_not_change_result(spark, counters):
    rng = random.Random(1)
    texts = [
        generate_text(rng.choice([0, rng.randrange(5), rng.randrange(400)]), 6)
        for _ in range(900)
    ]
    whitespace_variants = [
        text.replace(" ", rng.choice([" ", "", "\t", "\r\n", " "]), 1) for text in texts
    ]
    check(create_corpus_df(spark, enumerate(whitespace_variants)), counters)


@pytest.mark.parametrize("counters", [1, None])
def test_edge_case_rows(odd_documents, counters):
    check(odd_documents, counters)
    assert_columns_preserved(
        drop_exact_duplicates(odd_documents, counters), odd_documents
    )


def test_empty_input(no_documents):
    check(no_documents)
