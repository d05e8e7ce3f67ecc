import random
import tracemalloc
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from tallyroll.llm import crf, line_features, quality
from tallyroll.llm.crf import fit_chains, forward_backward
from tallyroll.llm.line_features import (
    FEATURES,
    extract_line_features,
    with_neighbour_features,
)
from tallyroll.llm.quality import fit_quality, filter_by_quality, score_quality
from tests.llm.corpora import (
    assert_columns_preserved,
    create_corpus_df,
    make_edge_case_rows,
    generate_text,
    words_of,
)

LABELS_SCHEMA = "doc_id long, quality int"


def sentence(seed: int) -> str:
    return generate_text(seed, 12 + seed % 30).capitalize() + "."


def junk(seed: int) -> str:
    """Generate deliberately corrupted, low-quality text."""
    words = generate_text(seed, 30).split()
    return [" ### ".join(words), " ".join(words[:1] * 40)][seed % 2]


@pytest.fixture(scope="module")
def model(spark):
    rng, rows = random.Random(0), []
    for i in range(400):
        body = [
            (sentence if i % 4 else junk)(rng.randrange(10**6))
            for _ in range(rng.randint(2, 8))
        ]
        rows.append((i, "\n".join([sentence(i)] * rng.randrange(2) + body)))
    return fit_quality(
        create_corpus_df(spark, rows),
        spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(400)], LABELS_SCHEMA),
    )


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 1, 6, 2, 6])
    emissions = rng.normal(0, 2, lengths.sum())
    transitions = rng.normal(0, 2, (2, 2))
    marginals = []
    expected_transitions = np.zeros((2, 2))
    log_normalizer = 0
    for chain in np.split(emissions, np.cumsum(lengths)[:-1]):
        label_sequences = np.array(list(product((0, 1), repeat=len(chain))))
        weights = np.exp(
            [
                chain @ labels + sum(transitions[pair] for pair in pairwise(labels))
                for labels in label_sequences
            ]
        )
        marginals.extend(weights @ label_sequences / weights.sum())
        log_normalizer += np.log(weights.sum())
        for labels, weight in zip(
            label_sequences, weights / weights.sum(), strict=True
        ):
            np.add.at(expected_transitions, (labels[:-1], labels[1:]), weight)
    posterior = forward_backward(emissions, transitions, lengths)
    assert posterior.marginals == pytest.approx(marginals)
    assert posterior.transitions == pytest.approx(expected_transitions)
    assert posterior.log_normalizer == pytest.approx(log_normalizer)


def test_forward_backward_is_stable_on_long_chain_with_extreme_emissions():
    emissions = np.resize([900.0, -900.0, 0.0], 300_000)
    posterior = forward_backward(emissions, np.zeros((2, 2)), np.array([300_000]))
    assert np.allclose(posterior.marginals, np.resize([1, 0, 0.5], 300_000))
    assert posterior.log_normalizer == pytest.approx(100_000 * (900 + np.log(2)))


def test_crf_outperforms_independent_predictions_on_autocorrelated_labels():
    rng = np.random.default_rng(1)
    labels = np.cumsum(rng.random(4000) < 0.05) % 2
    features = (labels + rng.normal(0, 1, 4000))[:, None]

    def held_out_accuracy(lengths):
        crf_model = fit_chains(features[:2000], labels[:2000], lengths, ridge=0.1)
        return np.mean(
            (crf_model.marginals(features[2000:], lengths) > 0.5) == labels[2000:]
        )

    assert (
        held_out_accuracy(np.full(40, 50)) > held_out_accuracy(np.ones(2000, int)) + 0.1
    )


def test_line_features():
    lines = extract_line_features(pa.array(["go go go go\nA b.", "", "x\n"]))
    assert (lines.sizes.tolist(), lines.per_text.tolist()) == (
        [12, 5, 1, 2, 1],
        [2, 1, 2],
    )
    features_by_name = dict(zip(FEATURES, lines.features.T, strict=True))
    assert features_by_name["stuttered_words"].tolist() == [0.5, 0, 0, 0, 0]
    assert features_by_name["ends_sentence"].tolist() == [0, 1, 0, 0, 0]
    assert features_by_name["blank"].tolist() == [0, 0, 1, 0, 1]
    current, previous, following = np.split(with_neighbour_features(lines), 3, axis=1)
    assert (
        (previous[1] == current[0]).all()
        and not following[1].any()
        and not previous[2].any()
    )


def test_lines_are_scored_individually_and_weighted_by_length(spark, model):
    lines = [sentence(1), sentence(2), junk(3), junk(4), junk(5), sentence(6)]
    row = score_quality(create_corpus_df(spark, [(0, "\n".join(lines))]), model).first()
    assert [score > 0.5 for score in row.line_scores] == [
        True,
        True,
        False,
        False,
        False,
        True,
    ]
    sizes = [len(line.encode()) + 1 for line in lines]
    assert row.good_share == pytest.approx(np.average(row.line_scores, weights=sizes))


def reference_score(model, text: str) -> float:
    """Compute the expected score by featurizing each line separately and summing over all label sequences."""
    lines = text.split("\n")
    padding = np.zeros(len(FEATURES))
    features = [
        padding,
        *(extract_line_features(pa.array([line])).features[0] for line in lines),
        padding,
    ]
    emissions = [
        model.lines.evidence(np.concatenate(window))
        for window in zip(features[1:], features, features[2:])
    ]
    label_sequences = np.array(list(product((0, 1), repeat=len(lines))))
    weights = np.exp(
        [
            labels @ emissions
            + sum(map(model.lines.transitions.item, pairwise(labels)))
            for labels in label_sequences
        ]
    )
    good_share = np.average(
        weights @ label_sequences / weights.sum(),
        weights=[len(line.encode()) + 1 for line in lines],
    )
    return bool(text.split()) / (
        1 + np.exp(-model.curve.weights[0] * (good_share - 0.5) - model.curve.bias)
    )


@pytest.mark.parametrize("at_once", [1, 3, 10**6])
def test_scores_match_reference_for_any_chunk_size(model, monkeypatch, at_once):
    monkeypatch.setattr(crf, "_ITEMS_AT_ONCE", at_once)
    monkeypatch.setattr(line_features, "_BYTES_AT_ONCE", 100 * at_once)
    rng = random.Random(5)
    line_generators = [sentence, junk, lambda seed: generate_text(seed, seed % 4)]
    texts = [
        "\n".join(rng.choice(line_generators)(rng.randrange(999)) for _ in range(i % 9))
        for i in range(30)
    ]
    scores = quality._score_batch(model, pa.array(texts)).field("score").to_pylist()
    assert scores == pytest.approx(
        [reference_score(model, text) for text in texts], abs=1e-6
    )


def test_two_million_lines_are_scored_in_bounded_memory(model):
    texts = pa.array(["Yes.\n" * 2_000_000])
    tracemalloc.start()
    scored = quality._score_batch(model, texts)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert len(scored.field("line_scores")[0]) == 2_000_001 and peak_bytes < 200 * 2**20


def test_training_sample_respects_max_lines(spark):
    documents_df = create_corpus_df(
        spark, [(i, "\n".join(map(sentence, range(1 + i)))) for i in range(60)]
    )
    labels_df = spark.createDataFrame([(i, i % 2) for i in range(60)], LABELS_SCHEMA)
    sample = quality._sample_training_data(
        documents_df, labels_df, max_documents=100, max_lines=200
    )
    assert 140 < len(sample["sizes"].combine_chunks().flatten()) <= 200


def test_filters_out_long_document_with_low_quality_suffix(spark, model):
    clean_prefix = "\n".join(map(sentence, range(500)))
    documents_df = create_corpus_df(
        spark,
        [(0, clean_prefix), (1, "\n".join([clean_prefix, *map(junk, range(3000))]))],
    )
    assert [row.doc_id for row in filter_by_quality(documents_df, model).collect()] == [
        0
    ]


def test_handles_edge_case_rows(spark, odd_documents, model):
    rows = score_quality(odd_documents, model).collect()
    assert len(rows) == len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert {row.score for row in rows if not words_of(row.text)} == {0}
    assert_columns_preserved(filter_by_quality(odd_documents, model), odd_documents)
    labels_df = spark.createDataFrame(
        [(None, 1), (1, None), (2, 1), (5, 0), (5, 1), (6, 1), (99, 0)], LABELS_SCHEMA
    )
    filtered_df = filter_by_quality(
        odd_documents, fit_quality(odd_documents, labels_df)
    )
    assert {5, 6} & {row.doc_id for row in filtered_df.collect()} == {6}


def test_non_blank_text_scores_one_half_without_training_labels(
    spark, odd_documents, no_documents
):
    untrained_model = fit_quality(
        no_documents, spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert {
        row.score
        for row in score_quality(odd_documents, untrained_model).collect()
        if words_of(row.text)
    } == {0.5}
    assert score_quality(no_documents, untrained_model).collect() == []
