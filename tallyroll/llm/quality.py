"""Document quality scoring with a line-level conditional random field (CRF).

The CRF labels each line good or bad from its own features and those of its neighbours. A document's
``good_share`` is the length-weighted mean of its lines' forward-backward marginals. Its ``score`` is
``good_share`` after logistic calibration, and estimates the probability of label 1.

Training labels are document-level. All lines of a good document are labelled good. A bad document may have
a harmless header or footer, so an initial model that scores lines independently infers which ones are bad.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyroll.llm.batches import map_texts, lengths_to_offsets
from tallyroll.llm.corpus import WORD, text_or_empty
from tallyroll.llm.crf import ChainModel, fit_chains, chunked_marginals
from tallyroll.llm.line_features import (
    FEATURES,
    LineFeatures,
    extract_line_features,
    project_line_features,
    with_neighbour_features,
)
from tallyroll.storage.scratch import materialize, scratch_scope

THRESHOLD = 0.3

_LINE_RIDGE = 0.1
_CALIBRATION_RIDGE = 0.01
_SCORE_FIELDS = {
    "score": "double",
    "good_share": "double",
    "line_scores": "array<float>",
}


class QualityModel(NamedTuple):
    lines: ChainModel
    curve: ChainModel


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 10_000,
    max_lines: int = 150_000,
) -> QualityModel:
    """Fit a quality model on the documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    Training uses a deterministic sample of whole documents, capped at ``max_documents`` documents and
    ``max_lines`` total lines. Only their line features are collected to the driver. Null labels and ids
    are ignored, conflicting labels resolve to the minimum, and duplicate rows count once. With no
    labels, every text that contains words scores 0.5.
    """
    with scratch_scope():
        sample = _sample_training_data(documents, labels, max_documents, max_lines)
    is_good = sample["quality"].to_numpy() == 1
    sizes = sample["sizes"].combine_chunks()
    features = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    lines = LineFeatures(
        features,
        sizes.flatten().to_numpy(),
        sizes.value_lengths().to_numpy().astype(np.int64),
    )

    context_features = with_neighbour_features(lines)
    crf = fit_chains(
        context_features,
        _infer_line_labels(lines, is_good),
        lines.per_text,
        _LINE_RIDGE,
    )
    good_fractions = _good_byte_fractions(
        crf.marginals(context_features, lines.per_text), lines
    )
    return QualityModel(
        crf,
        fit_chains(
            good_fractions[:, None] - 0.5,
            is_good,
            _singleton_lengths(good_fractions),
            _CALIBRATION_RIDGE,
        ),
    )


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, ``good_share`` and ``line_scores`` (the probability that each line is good).

    Scores depend only on the text, so null or duplicate ``doc_id`` values have no effect. A text without
    words (null, empty or blank) scores 0. Memory use is about 80 bytes per line, for texts of any length.
    """
    scores = _score_column(model)
    return documents.withColumns({name: scores[name] for name in _SCORE_FIELDS})


def filter_by_quality(
    documents: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose quality score is at least ``threshold``."""
    return documents.filter(_score_column(model)["score"] >= threshold)


def _score_column(model: QualityModel) -> Column:
    return map_texts(
        partial(_score_batch, model),
        ", ".join(map(" ".join, _SCORE_FIELDS.items())),
        text_or_empty(),
    )


def _score_batch(model: QualityModel, texts: pa.Array) -> pa.Array:
    lines = project_line_features(texts, model.lines.weights)
    marginals = chunked_marginals(
        lines.features + model.lines.bias, model.lines.transitions, lines.per_text
    )
    good_fractions = _good_byte_fractions(marginals, lines)
    has_words = pc.match_substring_regex(texts, WORD).to_numpy(False)
    scores = (
        model.curve.marginals(
            good_fractions[:, None] - 0.5, _singleton_lengths(good_fractions)
        )
        * has_words
    )
    line_scores = _to_list_array(marginals.astype(np.float32), lines.per_text)
    return pa.StructArray.from_arrays(
        [scores.round(9), good_fractions.round(9), line_scores], list(_SCORE_FIELDS)
    )


def _good_byte_fractions(marginals: np.ndarray, lines: LineFeatures) -> np.ndarray:
    doc_starts = lengths_to_offsets(lines.per_text)[:-1]
    return np.add.reduceat(marginals * lines.sizes, doc_starts) / np.add.reduceat(
        lines.sizes, doc_starts
    )


def _infer_line_labels(lines: LineFeatures, is_good: np.ndarray) -> np.ndarray:
    """Infer line labels from document labels.

    In a bad document, lines flagged by a per-line model are labelled bad. If none is flagged, all are bad.
    """
    inherited_labels = np.repeat(is_good, lines.per_text)
    features = lines.features.astype(np.float64)
    predicted_good = (
        fit_chains(
            features,
            inherited_labels,
            _singleton_lengths(inherited_labels),
            _LINE_RIDGE,
        ).evidence(features)
        > 0
    )
    has_bad_line = np.logical_or.reduceat(
        ~predicted_good, lengths_to_offsets(lines.per_text)[:-1]
    )
    return inherited_labels | predicted_good & np.repeat(has_bad_line, lines.per_text)


def _sample_training_data(
    documents: DataFrame, labels: DataFrame, max_documents: int, max_lines: int
) -> pa.Table:
    def extract_features(texts: pa.Array) -> pa.Array:
        lines = extract_line_features(texts)
        features = _to_list_array(
            lines.features.ravel(), lines.per_text * len(FEATURES)
        )
        return pa.StructArray.from_arrays(
            [features, _to_list_array(lines.sizes, lines.per_text)],
            ["features", "sizes"],
        )

    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    valid_labels = valid_labels.join(documents.select("doc_id"), "doc_id", "semi")
    # Pre-filter by hash so that each task does not send ``max_documents`` rows to the final limit task.
    hashed_labels = valid_labels.withColumn(
        "draw", F.pmod(F.xxhash64("doc_id"), F.lit(max(valid_labels.count(), 1)))
    )
    sampled_labels = (
        hashed_labels.filter(F.col("draw") < 2 * max_documents)
        .orderBy("draw", "doc_id")
        .limit(max_documents)
    )
    texts = documents.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )

    sort_key = F.struct("draw", "doc_id", F.xxhash64("text")).alias("turn")
    with_line_counts = texts.select(
        sort_key,
        "quality",
        "text",
        (F.regexp_count("text", F.lit("\n")) + 1).alias("n_lines"),
    )
    candidates = materialize(
        with_line_counts.filter(F.col("n_lines") <= max_lines).dropDuplicates(["turn"])
    )
    # Apply the line budget using only line counts, then extract features for just the selected texts.
    ordered = candidates.select("turn", "n_lines").orderBy("turn").limit(max_documents)
    within_budget = ordered.withColumn(
        "fits", F.sum("n_lines").over(Window.orderBy("turn")) <= max_lines
    ).filter("fits")
    lines = map_texts(
        extract_features, "features array<float>, sizes array<long>", F.col("text")
    ).alias("lines")
    with_features = candidates.join(F.broadcast(within_budget), "turn", "semi").select(
        "turn", "quality", lines
    )
    return with_features.select("turn", "quality", "lines.*").toArrow().sort_by("turn")


def _singleton_lengths(items: np.ndarray) -> np.ndarray:
    """Return a chain length of 1 per item, so that items are modelled independently."""
    return np.ones(len(items), np.int64)


def _to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )
