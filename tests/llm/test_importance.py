"""Test importance resampling against a reference implementation that hashes one feature at a time."""

import hashlib
import random
import re
import tracemalloc
import zlib
from collections import Counter
from math import floor, log

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from pyspark.sql import functions as F

from tallyroll.llm import importance
from tallyroll.llm.crc import BLOCK, crc32_of_spans
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    to_multiset,
    create_corpus_df,
    get_max_partition_fraction,
    make_edge_case_rows,
    generate_text,
)

RESULT_COLUMNS = ("doc_id", "n_features", "weight", "score", "rank")


def reference_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_ngram_hashes(text: str | None) -> list[int]:
    words = reference_words(text)
    return [
        zlib.crc32(b" ".join(words[i : i + n]))
        for n in (1, 2, 3)
        for i in range(len(words) - n + 1)
    ]


def reference_sample(documents, targets, percent: int = 5) -> Counter:
    doc_features = [
        [crc % 10_000 for crc in reference_ngram_hashes(text)]
        for _, text, *_ in documents
    ]
    source_counts = Counter(bucket for features in doc_features for bucket in features)
    target_counts = Counter(
        crc % 10_000 for text in targets for crc in reference_ngram_hashes(text)
    )
    source_total = source_counts.total() + 10_000
    target_total = target_counts.total() + 10_000
    ratios = {
        bucket: (target_counts[bucket] + 1)
        * source_total
        / ((source_counts[bucket] + 1) * target_total)
        for bucket in source_counts
    }
    eligible, ineligible = [], []
    for (doc_id, text, *_), features in zip(documents, doc_features, strict=True):
        id_hash = int(
            hashlib.sha256(b"42" if doc_id is None else b"42:%d" % doc_id).hexdigest()[
                :8
            ],
            16,
        )
        weight = sum(floor(1000 * log(ratios[bucket])) for bucket in features)
        score = weight + floor(-1000 * log(-log((id_hash + 0.5) / 2**32)))
        (eligible if len(reference_words(text)) >= 20 else ineligible).append(
            (doc_id, len(features), weight, score)
        )
    eligible.sort(key=lambda row: (-row[3], row[0] is None, row[0] or 0))
    sample_size = percent * len(eligible) // 100
    return to_multiset(
        (*row, rank if rank <= sample_size else None)
        for rank, row in enumerate(eligible + ineligible, start=1)
    )


def run_importance_sampling(documents, target_df, percent: int = 5):
    return importance.draw(
        importance.with_importance_weights(
            documents, importance.fit_log_ratios(documents, target_df)
        ),
        percent,
    )


def test_crc32_matches_zlib_across_span_lengths():
    rng = random.Random(1)
    data = rng.randbytes(300_000)
    lengths = [
        *range(5 * BLOCK),
        *(rng.randrange(len(data)) for _ in range(20)),
        len(data),
    ]
    starts = np.array([rng.randint(0, len(data) - length) for length in lengths])
    actual = crc32_of_spans(np.frombuffer(data, np.uint8), starts, starts + lengths)
    assert actual.tolist() == [
        zlib.crc32(data[start : start + length])
        for start, length in zip(starts, lengths)
    ]


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(EDGE_CASE_TEXTS)
def test_features_match_reference_ngram_hashes(texts):
    word_buffer = importance._WordBuffer(pa.array(texts, pa.string()))
    actual = Counter(
        pair
        for rows, hashes in word_buffer.features()
        for pair in zip(rows.tolist(), hashes.tolist())
    )
    assert actual == Counter(
        (row, crc)
        for row, text in enumerate(texts)
        for crc in reference_ngram_hashes(text)
    )


@pytest.mark.parametrize(
    "text",
    ["ab c " * 10**6, f"a {'x' * 5 * 10**6} b"],
    ids=["many words", "one long word"],
)
def test_long_text_is_fully_hashed_with_bounded_memory(text):
    texts = pa.array([text])
    tracemalloc.start()
    hash_sum = sum(
        int(hashes.sum(dtype=np.int64))
        for _, hashes in importance._WordBuffer(texts).features()
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert hash_sum == sum(reference_ngram_hashes(text)) and peak_bytes < 20 * len(text)


@pytest.mark.parametrize("percent", [0, 50, 100])
def test_edge_case_rows(spark, odd_documents, percent):
    targets = [generate_text(3, 40), None, "", "É is not é, but IT'S it's"]
    result_df = run_importance_sampling(
        odd_documents, create_corpus_df(spark, enumerate(targets)), percent
    )
    assert to_multiset(result_df.select(*RESULT_COLUMNS)) == reference_sample(
        make_edge_case_rows(), targets, percent
    )


def test_score_ties_are_broken_by_lowest_doc_id(spark):
    df = spark.range(200).select(
        F.nullif("id", F.lit(0)).alias("doc_id"), F.lit(20).alias("n_words")
    )
    tied_df = importance.draw(
        df.withColumn("weight", -importance._gumbel_noise(importance.SEED))
    )
    assert to_multiset(
        tied_df.dropna(subset="rank").select("doc_id", "rank")
    ) == to_multiset((rank, rank) for rank in range(1, 11))


def test_ranking_spreads_duplicate_rows_across_partitions(one_row_mostly):
    ranked_df = importance.draw(
        one_row_mostly.withColumns({"n_words": F.lit(20), "weight": F.lit(0)}), 100
    )
    assert sorted(row.rank for row in ranked_df.collect()) == list(range(1, 3001))
    assert get_max_partition_fraction(ranked_df) < 0.5


def test_resampling_selects_documents_similar_to_target(spark, odd_documents):
    rows = [
        (i, generate_text(i, 30) + (" sum of two primes" * 5 if i % 10 == 0 else ""))
        for i in range(300)
    ]
    target_df = create_corpus_df(spark, [(1, "sum of two primes " * 5000)])
    assert to_multiset(
        importance.resample(create_corpus_df(spark, rows), target_df, 10).drop("source")
    ) == to_multiset(rows[::10])
    assert_columns_preserved(
        importance.resample(odd_documents, target_df, 50), odd_documents
    )


def test_empty_source_or_target(spark, no_documents):
    rows = [(i, generate_text(i, 25)) for i in range(40)]
    assert run_importance_sampling(
        no_documents, create_corpus_df(spark, rows)
    ).isEmpty()
    assert to_multiset(
        run_importance_sampling(create_corpus_df(spark, rows), no_documents).select(
            *RESULT_COLUMNS
        )
    ) == reference_sample(rows, [])
