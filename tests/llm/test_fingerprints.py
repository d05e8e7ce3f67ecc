import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyroll.llm import fingerprints
from tallyroll.llm.fingerprints import (
    containment,
    merge_sketches_by_group,
    resemblance,
    sketch,
    with_sketches,
)
from tests.llm.corpora import (
    create_corpus_df,
    make_edge_case_rows,
    generate_text,
    spark_xxhash64,
    words_of,
)

UNBOUNDED = 10**6


def get_shingles(text) -> set:
    words = words_of(text)
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def reference_sketch(text: str, k: int = 64) -> list[int]:
    return sorted(
        spark_xxhash64(*(np.int64(spark_xxhash64(word.encode())) for word in shingle))
        for shingle in get_shingles(text)
    )[:k]


def reference_resemblance(first: str, second: str, k: int = 64) -> float:
    a = reference_sketch(first, k)
    b = reference_sketch(second, k)
    cutoff = min((hashes[-1] for hashes in (a, b) if len(hashes) == k), default=2**63)
    return (
        len({*a} & {*b}) / sum(hash_value <= cutoff for hash_value in {*a, *b})
        if a or b
        else 1.0
    )


def estimate_similarity_metrics(spark, pairs, k):
    pairs_df = spark.createDataFrame(pairs, "first string, second string")
    sketches_df = pairs_df.select(
        sketch(F.col("first"), k).alias("a"), sketch(F.col("second"), k).alias("b")
    )
    a, b = F.col("a"), F.col("b")
    return sketches_df.select(
        resemblance(a, b, k), containment(a, b, k), fingerprints.distinct_shingles(a, k)
    ).collect()


def compute_exact_similarity_metrics(first, second):
    a, b = get_shingles(first), get_shingles(second)
    return len(a & b) / len(a | b), len(a & b) / len(a), len(a)


def test_metrics_are_exact_for_small_sets(spark):
    pairs = [
        (generate_text(1, 30), generate_text(1, 20) + " " + generate_text(2, 40)),
        ("a b", "a\n b "),
        ("a b", "a b c"),
        ("a b", ""),
    ]
    assert estimate_similarity_metrics(spark, pairs, 64) == [
        compute_exact_similarity_metrics(*pair) for pair in pairs
    ]
    assert estimate_similarity_metrics(spark, [("", " ")], 64) == [(1.0, 1.0, 0.0)]


def test_metrics_are_within_tolerance_for_large_sets(spark):
    pairs = [
        (
            f"{generate_text(i, 500 * i)} {generate_text(99, 3000 - 500 * i)}",
            generate_text(i, 4000),
        )
        for i in range(7)
    ]
    for (jaccard, containment_score, cardinality), pair in zip(
        estimate_similarity_metrics(spark, pairs, 512), pairs, strict=True
    ):
        expected = compute_exact_similarity_metrics(*pair)
        assert (jaccard, containment_score) == pytest.approx(expected[:2], abs=0.08)
        assert cardinality == pytest.approx(expected[2], rel=0.15)


def test_resemblance_matches_reference(spark):
    pairs = [
        (
            f"{generate_text(i, 30 * i)} {generate_text(99, 50)}",
            generate_text(i, 20 + 25 * i),
        )
        for i in range(20)
    ]
    assert [row[0] for row in estimate_similarity_metrics(spark, pairs, 64)] == [
        reference_resemblance(*pair) for pair in pairs
    ]


def test_texts_without_spaces_are_compared_by_code_points(spark):
    text = "".join(chr(0x4E00 + i * 37 % 5003) for i in range(5000))
    first, second = (
        sketch(F.lit(variant), word=fingerprints.CODE_POINT)
        for variant in (text, f"{text[:99]}、{text[100:]}")
    )
    assert spark.range(1).select(resemblance(first, second)).first()[0] > 0.95


def test_sketch_contains_bottom_k_hashes_of_full_text(odd_documents):
    rows = (
        with_sketches(odd_documents)
        .withColumn("all", sketch(F.col("text"), UNBOUNDED))
        .collect()
    )
    assert len(rows) == len(make_edge_case_rows())
    for row in rows:
        assert len(row.all) == len(get_shingles(row.text))
        assert row.sketch == sorted(row.all)[:64] == reference_sketch(row.text)


def test_merged_sketch_contains_bottom_k_hashes_of_group(spark):
    rows = [
        (i, generate_text(i % 40, 50), ["hot", "hot", None][i % 3]) for i in range(90)
    ] + [(90, None, "blank")]
    sketches_df = with_sketches(create_corpus_df(spark, rows)).withColumn(
        "all", sketch(F.col("text"), UNBOUNDED)
    )
    expected = {}
    for row in sketches_df.collect():
        expected[row.source] = sorted({*expected.get(row.source, []), *row.all})[:64]
    assert dict(merge_sketches_by_group(sketches_df, "source").collect()) == expected


def test_sketch_to_hex(spark):
    hashes = F.lit([-1, 10]).cast("array<long>")
    assert (
        spark.range(1).select(fingerprints.sketch_to_hex(hashes)).first()[0]
        == "f" * 16 + "0" * 15 + "a"
    )


def test_empty_input(no_documents):
    assert merge_sketches_by_group(with_sketches(no_documents), "source").count() == 0
