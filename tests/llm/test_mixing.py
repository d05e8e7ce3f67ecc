import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tallyroll.llm.mixing import mix, plan_mix, weights_by_name, round_robin_weights
from tests.llm.corpora import (
    assert_columns_preserved,
    to_multiset,
    create_corpus_df,
    get_max_partition_fraction,
    make_edge_case_rows,
    generate_text,
    spark_xxhash64,
    words_of,
)

ROUND_ROBIN_WEIGHTS = round_robin_weights((5, 2, 1))


def reference_targets(sizes: dict) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        budget = sum(sizes.values()) - sum(capped_targets.values())
        targets = {
            source: budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped_weights
            if targets[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return targets | capped_targets
        capped_targets |= newly_capped


def assert_plan_meets_targets(plan_rows: list) -> None:
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for row in plan_rows:
        assert row.size == len(words_of(row.text))
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.size * row.copies
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], row.size)
    targets = reference_targets(sizes)
    for row in plan_rows:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        rate = row.target / row.source_size if row.size else 0
        assert math.floor(rate) <= row.copies <= math.ceil(rate) <= 3
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= max_doc_sizes[source]
        for source in sizes
    )


@pytest.fixture(scope="module")
def uneven(spark):
    rng = random.Random(0)
    sources = ["hot"] * 30 + ["a", "b", "b", "c", "c", "c", None, None, "Z", "é"]
    return create_corpus_df(
        spark,
        [
            (i, generate_text(i, rng.randint(1, 90)), rng.choice(sources))
            for i in range(1500)
        ],
    )


def test_each_source_is_within_one_document_of_target(uneven):
    assert_plan_meets_targets(plan_mix(uneven, ROUND_ROBIN_WEIGHTS).collect())


def test_mix_matches_plan_regardless_of_partitioning(uneven):
    planned_copies = {
        (row.doc_id,): row.copies
        for row in plan_mix(uneven, ROUND_ROBIN_WEIGHTS).collect()
        if row.copies
    }
    assert (
        to_multiset(mix(uneven.repartition(7), ROUND_ROBIN_WEIGHTS).select("doc_id"))
        == planned_copies
    )
    assert (
        to_multiset(mix(uneven, ROUND_ROBIN_WEIGHTS, seed=1).select("doc_id"))
        != planned_copies
    )


def test_mix_samples_row_fraction_with_named_weights(uneven):
    mixed_df = mix(
        uneven, weights_by_name({"hot": 1, None: 3}), size=F.lit(1), share=0.08
    )
    assert to_multiset(mixed_df.select("source")) == {("hot",): 30, (None,): 90}


def test_edge_case_rows(odd_documents):
    plan_rows = plan_mix(odd_documents, ROUND_ROBIN_WEIGHTS).collect()
    assert len(plan_rows) == len(make_edge_case_rows())
    assert_plan_meets_targets(plan_rows)
    assert_columns_preserved(mix(odd_documents, ROUND_ROBIN_WEIGHTS), odd_documents)


def test_duplicate_rows_are_spread_across_partitions(one_row_mostly):
    plan_df = plan_mix(one_row_mostly, ROUND_ROBIN_WEIGHTS, share=0.5)
    assert get_max_partition_fraction(plan_df) < 0.5
    assert to_multiset(plan_df.select("copies")) == {(0,): 1500, (1,): 1500}
    assert to_multiset(
        plan_mix(one_row_mostly.repartition(7), ROUND_ROBIN_WEIGHTS, share=0.5)
    ) == to_multiset(plan_df)


def test_empty_input_or_null_text(spark, no_documents):
    assert mix(no_documents, ROUND_ROBIN_WEIGHTS).count() == 0
    assert to_multiset(
        plan_mix(create_corpus_df(spark, [(1, None)]), ROUND_ROBIN_WEIGHTS).select(
            "target", "copies"
        )
    ) == {(0.0, 0): 1}


def test_copies_match_reference_systematic_sample(uneven):
    seed, expected = np.int32(7), {}
    rows = sorted(
        (len(words_of(row.text)), spark_xxhash64(seed, np.int64(row.doc_id)), *row)
        for row in uneven.collect()
    )
    sizes = {
        source: sum(row[0] for row in rows if row[-1] == source)
        for source in {row[-1] for row in rows}
    }
    rates = {
        source: target / sizes[source]
        for source, target in reference_targets(sizes).items()
    }
    cumulative = {
        source: spark_xxhash64(seed, *([source.encode()] if source else []))
        % 10**12
        / 10**12
        for source in sizes
    }
    for _, _, doc_id, _, source in rows:
        expected[doc_id] = math.floor(cumulative[source] + rates[source]) - math.floor(
            cumulative[source]
        )
        cumulative[source] += rates[source]
    assert (
        dict(
            plan_mix(uneven, ROUND_ROBIN_WEIGHTS, seed=7)
            .select("doc_id", "copies")
            .collect()
        )
        == expected
    )
