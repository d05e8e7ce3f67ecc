import hashlib
from pathlib import Path

import pytest

import corpus_pipeline
from tallyroll.llm.corpus import load_documents, load_labels
from tallyroll.storage.scratch import materialize
from tests.llm.corpora import assert_columns_preserved, to_multiset, words_of
from tests.llm.test_jaccard_join import reference_clusters


def apply_stages(spark, docs, data_dir: str) -> list:
    results = []
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, data_dir))
        results.append(docs)
    return results


@pytest.fixture(scope="module")
def stages(spark, sample_dir):
    return apply_stages(spark, load_documents(spark, sample_dir), sample_dir)


def test_stages_preserve_schema_and_return_subset_of_input(spark, sample_dir, stages):
    for input_df, output_df in zip(
        [load_documents(spark, sample_dir), *stages], stages[:-1], strict=False
    ):
        assert output_df.dtypes == input_df.dtypes
        assert set(to_multiset(output_df)) < set(to_multiset(input_df))


def test_quality_classifier_matches_labels(spark, sample_dir, stages):
    retained_ids = {row.doc_id for row in stages[0].collect()}
    is_correct = [
        (row.doc_id in retained_ids) == row.quality
        for row in load_labels(spark, sample_dir).collect()
    ]
    assert sum(is_correct) >= 0.99 * len(is_correct)


def test_dedup_stages_keep_one_document_per_group(stages):
    texts = ["".join(words_of(row.text)) for row in stages[1].collect()]
    assert sorted(texts) == sorted(
        {"".join(words_of(row.text)) for row in stages[0].collect()}
    )
    assert (
        to_multiset(stages[2].select("doc_id"))
        == reference_clusters(stages[1].select("doc_id", "text").collect())[1]
    )


def test_run_encodes_mixed_documents(spark, sample_dir, stages):
    expected = to_multiset(
        (row.doc_id, hashlib.sha256(row.text.encode()).hexdigest())
        for row in stages[3].collect()
    )
    assert max(expected.values()) in (2, 3)
    assert (
        to_multiset(
            corpus_pipeline.run(spark, sample_dir).select("doc_id", "decoded_sha256")
        )
        == expected
    )


def test_failed_run_resumes_after_last_completed_stage(
    spark, sample_dir, out_dir, monkeypatch
):
    def downsample(spark, docs, data_dir):
        return docs.filter("doc_id % 2 = 0").selectExpr("doc_id div 2 AS doc_id")

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", downsample), ("second", downsample), ("third", None)],
    )
    with pytest.raises(TypeError):
        corpus_pipeline.run(spark, sample_dir, out_dir)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", None), ("second", None), ("third", downsample)],
    )
    assert (
        corpus_pipeline.run(spark, "gone", out_dir).count()
        == load_documents(spark, sample_dir).count() / 8
    )

    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_dirs = set(checkpoint_dir.glob("scratch-*"))
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, downsample) for name in ("first", "second", "third")],
    )
    assert (
        corpus_pipeline.run(spark, sample_dir).count()
        and len(set(checkpoint_dir.glob("scratch-*")) - existing_dirs) == 1
    )


def test_edge_case_rows(spark, odd_documents, tmp_path):
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    *filtered_dfs, encoded_df = apply_stages(spark, odd_documents, str(tmp_path))
    assert [docs.count() for docs in filtered_dfs[:3]] == [10, 8, 8]
    assert_columns_preserved(filtered_dfs[-1], odd_documents)
    assert encoded_df.count() == filtered_dfs[-1].count()


def test_empty_input(spark, no_documents, sample_dir):
    assert [docs.count() for docs in apply_stages(spark, no_documents, sample_dir)] == [
        0
    ] * 5
