import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyroll.llm import jaccard_join
from tallyroll.llm.jaccard_join import (
    JoinSettings,
    drop_near_duplicates,
    similar_pairs,
    cluster_near_duplicates,
)
from tallyroll.llm.minhash import Banding, hash_ngrams
from tallyroll.llm.prefix_filter import find_circles
from tallyroll.session import changed_settings
from tests.llm.corpora import (
    assert_columns_preserved,
    to_multiset,
    create_corpus_df,
    make_edge_case_rows,
    generate_text,
    words_of,
)

SMALL_BLOCKS = JoinSettings(block_texts=16, lane_texts=20)


def reference_similar_pairs(texts: list) -> dict:
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for words in map(words_of, texts)
    ]
    similarities = {}
    for (first, a), (second, b) in combinations(enumerate(shingle_sets), 2):
        if 5 * min(len(a), len(b)) >= 4 * max(len(a), len(b)) and 9 * len(
            a & b
        ) >= 4 * (len(a) + len(b)):
            similarities[first, second] = len(a & b) / len(a | b)
    return similarities


def reference_clusters(rows: list):
    """Return the expected cluster report and the IDs retained after deduplication."""
    clusters = [frozenset([i]) for i in range(len(rows))]
    degrees = [0] * len(rows)
    for first, second in reference_similar_pairs([row[1] for row in rows]):
        degrees[first] += 1
        degrees[second] += 1
        merged = clusters[first] | clusters[second]
        for i in merged:
            clusters[i] = merged
    cluster_ids = {
        cluster: min(
            (rows[i][0] for i in cluster), key=lambda doc_id: (doc_id is None, doc_id)
        )
        for cluster in clusters
    }
    report = to_multiset(
        (row[0], cluster_ids[cluster], degree)
        for row, cluster, degree in zip(rows, clusters, degrees, strict=True)
    )
    return report, to_multiset((cluster_id,) for cluster_id in cluster_ids.values())


def edited(text: str, num_edits: int, seed: int) -> str:
    words = text.split()
    for i in random.Random(seed).sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}"
    return " ".join(words)


@pytest.fixture(scope="module")
def rows():
    """Return a near-threshold cluster (a third of the rows), an edit chain, exact duplicates, short texts and singletons."""
    texts = [edited(generate_text(0, 150), 1 + seed % 3, seed) for seed in range(120)]
    texts.append(generate_text(1, 200))
    for seed in range(25):
        texts.append(edited(texts[-1], 3, seed))
    texts += [texts[3]] * 30 + [
        "a b",
        "a  b",
        "a b c",
        generate_text(2, 14),
        generate_text(2, 12),
    ]
    texts += [
        f"{generate_text(0, 40)} {generate_text(seed, 60)}" for seed in range(10, 190)
    ]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    "threshold, recall", [(0.8, 0.999), (0.5, 0.9), (0.95, 0.99), (1.0, 0.99)]
)
def test_banding_uses_fewest_bands_for_target_recall(threshold, recall):
    banding = Banding.for_recall(threshold, recall, 160)
    assert banding.bands * banding.rows <= 160
    assert (
        Banding(banding.bands - 1, banding.rows).recall(threshold)
        < recall
        <= banding.recall(threshold)
    )


def test_band_collision_rate_matches_theory():
    banding = JoinSettings().banding
    texts = [
        generate_text(seed, num_words)
        for seed in range(3000)
        for num_words in (104, 84)
    ]
    buckets = banding.buckets(*hash_ngrams(pa.array(texts), 5))
    collisions = buckets[::2] == buckets[1::2]
    assert collisions.mean() == pytest.approx(0.8**banding.rows, abs=0.01)
    assert collisions.any(axis=1).mean() >= 0.997
    assert len(np.unique(buckets[::2])) == buckets[::2].size


@pytest.mark.parametrize(
    "settings", [JoinSettings(), SMALL_BLOCKS], ids=["one block", "many blocks"]
)
def test_clusters_match_brute_force(spark, rows, settings, no_broadcast):
    assert (
        to_multiset(cluster_near_duplicates(create_corpus_df(spark, rows), settings))
        == reference_clusters(rows)[0]
    )


def test_skewed_bucket_is_split_into_small_tiles(spark, rows):
    documents = create_corpus_df(spark, rows)
    texts_df = jaccard_join._distinct_texts(
        jaccard_join._compute_signatures(documents, SMALL_BLOCKS)
    )
    assignments_df = jaccard_join._place(
        jaccard_join._candidates(documents, texts_df, SMALL_BLOCKS), SMALL_BLOCKS
    )
    assert (
        jaccard_join._tiles(documents, texts_df, assignments_df, SMALL_BLOCKS)
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 48
    )


@pytest.mark.parametrize("hosts", [1, 400])
def test_lanes_bound_candidate_lists_of_skewed_bucket_without_losing_pairs(
    spark, hosts
):
    assignments_df = spark.range(400).selectExpr(
        "id AS digest",
        "xxhash64(id) AS block",
        f"id < {hosts} AS is_host",
        "explode(array(1, 2)) AS bucket",
    )
    sizes_df = jaccard_join._assign_candidate_blocks(assignments_df, lanes=40).select(
        F.size("met").alias("size")
    )
    max_size, num_pairs = sizes_df.agg(F.max("size"), F.sum("size")).first()
    assert max_size <= 25
    assert num_pairs == hosts * 400 + (400 - hosts) * hosts


@pytest.fixture
def visits(monkeypatch) -> list[int]:
    """Record the number of text replicas that each similarity search sends to its tiles."""
    replica_counts = []
    original_tiles = jaccard_join._tiles

    def record_replica_count(*args):
        tiles = original_tiles(*args)
        replica_counts.append(tiles.count().agg(F.sum("count")).first()[0] or 0)
        return tiles

    monkeypatch.setattr(jaccard_join, "_tiles", record_replica_count)
    return replica_counts


@pytest.mark.parametrize("count", [4000, 16_000])
def test_pages_sharing_only_a_template_are_not_compared(spark, visits, count):
    pages = [
        f"{generate_text(0, 80)} {generate_text(seed, 20)}"
        for seed in range(1, count + 1)
    ]
    near_duplicates = [f"{page} again" for page in pages[: count // 4]]
    clusters_df = cluster_near_duplicates(
        create_corpus_df(spark, enumerate(pages + near_duplicates))
    )
    assert to_multiset(clusters_df) == to_multiset(
        (i, i % count, int(i % count < len(near_duplicates)))
        for i in range(count + len(near_duplicates))
    )
    assert sum(visits) < 4 * count


def test_prefix_filter_assigns_similar_pairs_to_same_group(spark):
    rng = random.Random(1)
    templates = [generate_text(seed, 54).split() for seed in range(60)]
    text_specs = [
        (words[: rng.choice([44, 49, 54])], rng.randrange(9))
        for words in templates
        for _ in range(4)
    ]
    texts = sorted(
        {
            " ".join(
                [*prefix, generate_text(rng.randrange(100, 103), suffix_len)]
            ).strip()
            for prefix, suffix_len in text_specs
        }
    )
    group_ids = dict(
        find_circles(
            spark.createDataFrame(list(enumerate(texts)), ["digest", "text"]), 5, 0.8
        ).collect()
    )
    similarities = reference_similar_pairs(texts)
    assert 0.8 in similarities.values() and all(
        group_ids[first] == group_ids[second] for first, second in similarities
    )
    assert len(group_ids) < len(texts) and len(set(group_ids.values())) > 40


def test_dedup_skips_most_tiles_of_large_cluster_without_changing_result(
    spark, rows, visits
):
    cluster_rows = [
        (1000 + seed, edited(generate_text(7, 200), 1, seed)) for seed in range(3000)
    ]
    deduped_df = drop_near_duplicates(
        create_corpus_df(spark, rows + cluster_rows), SMALL_BLOCKS
    )
    assert to_multiset(deduped_df.select("doc_id")) == reference_clusters(rows)[
        1
    ] + to_multiset([(1000,)])
    assert sum(visits) < len(cluster_rows) ** 2 / SMALL_BLOCKS.block_texts / 5


def test_similar_pairs_match_brute_force(spark, rows):
    first_ids = {text: doc_id for doc_id, text in reversed(rows)}
    similarities = reference_similar_pairs([text for _, text in rows])
    expected = [
        (*pair, jaccard)
        for pair, jaccard in similarities.items()
        if set(pair) <= set(first_ids.values())
    ]
    expected += [
        (first_ids[text], doc_id, 1.0)
        for doc_id, text in rows
        if first_ids[text] != doc_id
    ]
    assert to_multiset(
        similar_pairs(create_corpus_df(spark, rows), SMALL_BLOCKS)
    ) == to_multiset(expected)


def test_edge_case_rows(odd_documents):
    expected_report, expected_ids = reference_clusters(make_edge_case_rows())
    assert to_multiset(cluster_near_duplicates(odd_documents)) == expected_report
    deduped_df = drop_near_duplicates(odd_documents)
    assert to_multiset(deduped_df.select("doc_id")) == expected_ids
    assert_columns_preserved(deduped_df, odd_documents)


def test_similar_pairs_on_edge_case_rows(odd_documents):
    assert to_multiset(similar_pairs(odd_documents)) == to_multiset(
        [(1, 2, 1.0), (1, 3, 1.0), (6, None, 1.0)]
    )


def count_shuffled_rows(df, column: str) -> int:
    """Execute ``df`` and count the rows written by shuffles containing ``column`` or a ``first`` aggregation buffer."""
    with changed_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    count = 0
    for node in nodes:
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Exchange" and {column, "first"} & set(
            node.schema().fieldNames()
        ):
            count += node.metrics().apply("shuffleRecordsWritten").value()
    return count


def test_singleton_texts_and_duplicate_rows_are_not_shuffled(spark, no_broadcast):
    singletons = [(i, generate_text(i, 30)) for i in range(2, 1002)]
    documents = create_corpus_df(
        spark,
        [(0, generate_text(0, 200))] * 3000
        + [(1, edited(generate_text(0, 200), 1, 1)), *singletons],
    )
    row_keys_df = (
        documents.filter("doc_id < 2")
        .select(jaccard_join._row_key(jaccard_join._digest()))
        .distinct()
    )
    texts_df = jaccard_join._with_texts(row_keys_df, documents)
    deduped_df = drop_near_duplicates(documents)
    assert (
        2 <= count_shuffled_rows(texts_df, "text") < 30
        and 2 <= count_shuffled_rows(deduped_df, "row") < 30
    )
    assert to_multiset(texts_df.select("holder.doc_id")) == to_multiset([(0,), (1,)])
    assert to_multiset(deduped_df.select("doc_id", "text")) == to_multiset(
        [(0, generate_text(0, 200)), *singletons]
    )


def test_empty_input(no_documents):
    assert (
        cluster_near_duplicates(no_documents).collect()
        == similar_pairs(no_documents).collect()
        == []
    )


def test_texts_without_spaces_are_clustered_by_code_points(spark):
    rng = random.Random(5)
    alphabet = [*map(chr, range(0x4E00, 0x4F00)), *"aé😀"]
    originals = ["".join(rng.choices(alphabet, k=300)) for _ in range(10)]
    texts = [
        f"{text[:i]}、\n{text[i + 1 :]}" for text in originals for i in (0, 99, 299)
    ] + [None, " ", "漢", "字"]
    expected_report, expected_ids = reference_clusters(
        [(i, " ".join(text or "")) for i, text in enumerate(texts)]
    )
    assert len(expected_ids) == 13
    assert (
        to_multiset(
            cluster_near_duplicates(
                create_corpus_df(spark, enumerate(texts)),
                JoinSettings(code_points=True),
            )
        )
        == expected_report
    )
