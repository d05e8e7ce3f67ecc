import pytest
from pyspark.sql import functions as F

from tallyroll.llm import bloom
from tallyroll.llm.bloom import BloomFilter


def split(spark, bloom_filter: BloomFilter) -> tuple[set, set]:
    probe_df = spark.range(20_000).select(F.nullifzero("id").alias("id"))
    positives, negatives = (
        [row.id for row in df.collect()]
        for df in bloom_filter.split(probe_df, F.col("id"))
    )
    assert len(positives) + len(negatives) == len({*positives, *negatives}) == 20_000
    return set(positives), set(negatives)


@pytest.mark.parametrize("count", [0, 1, 2000])
def test_no_false_negatives_and_few_false_positives(spark, count):
    positives, _ = split(
        spark, BloomFilter(spark.range(count).select(F.nullifzero("id").alias("key")))
    )
    assert positives >= {i or None for i in range(count)}
    assert len(positives) <= count + 200


def test_filter_size_never_exceeds_max_words(spark, monkeypatch):
    monkeypatch.setattr(bloom, "MAX_WORDS", 100)
    capped_filter = BloomFilter(spark.range(1, 2000))
    saturated_filter = BloomFilter(spark.range(1, 4000))
    positives, negatives = split(spark, capped_filter)
    assert (
        capped_filter.words.count() == 100
        and negatives
        and positives >= set(range(1, 2000))
    )
    assert saturated_filter.words is None and not split(spark, saturated_filter)[1]
