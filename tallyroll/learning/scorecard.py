"""Fitting and scoring for scorecard models, which sum one log-odds weight per comparison.

Pairs with the same comparison levels are interchangeable, so Spark aggregates them to a count per
*pattern* of levels in a single pass. The levels limit the number of patterns to a few thousand,
and models are fitted on those counts without rescanning the pairs.

A model is stored as a table with columns ``fold``, ``comparison``, ``level`` and ``weight``.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroll.learning.comparisons import UNKNOWN

FOLDS = 5

# Sentinel fold for the model fitted on all the data, which is used to score new pairs.
ALL_FOLDS = -1

_PRIOR = "prior"
_RIDGE = 1.0
_MAX_STEPS = 500
_TOLERANCE = 1e-8


def assign_fold(left: Column, right: Column) -> Column:
    """Assign a pair to a fold regardless of order, so a reversed pair cannot leak its label across folds."""
    hashes = F.sort_array(F.array(F.xxhash64(left), F.xxhash64(right)))
    return F.pmod(F.xxhash64(hashes), FOLDS).cast("int")


def fit_supervised(
    pairs: DataFrame, comparisons: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Fit logistic regressions on ``label`` and return the model and its cross-validated metrics.

    The weights for each ``fold`` are fitted on the other folds only. Metrics use these out-of-fold
    predictions, so they estimate performance on unseen pairs.
    """
    patterns = _count_patterns(
        pairs.where(F.col("label").isNotNull()), ["fold", "label", *comparisons]
    )
    design = _build_design_matrix(patterns, comparisons)
    features = design.to_numpy(float)
    labels = patterns["label"].to_numpy(float)
    counts = patterns["count"].to_numpy(float)
    weights, cv_scores = {}, np.zeros(len(patterns))
    for fold in (ALL_FOLDS, *range(FOLDS)):
        held_out = patterns["fold"].to_numpy() == fold
        weights[fold] = _fit_logistic_regression(features, labels, counts * ~held_out)
        cv_scores[held_out] = _sigmoid(features[held_out] @ weights[fold])
    spark = pairs.sparkSession
    return _to_model_df(spark, design, weights), spark.createDataFrame(
        _compute_quality_metrics(cv_scores, labels, counts)
    )


def fit_unsupervised(pairs: DataFrame, comparisons: Sequence[str]) -> DataFrame:
    """Fit the Fellegi-Sunter model by expectation-maximization.

    Pairs are modelled as a mixture of matches and non-matches. Each level's weight is its
    log-likelihood ratio, log(m / u). Unknown levels contribute no weight.
    """
    patterns = _count_patterns(pairs, comparisons)
    design = _build_design_matrix(patterns, comparisons, without=UNKNOWN)
    features = design.to_numpy(float)
    counts = patterns["count"].to_numpy(float)
    names, levels = (design.columns.get_level_values(i).to_numpy() for i in (0, 1))
    same_comparison = (names[:, None] == names).astype(float)

    def compute_log_frequencies(class_probs: np.ndarray) -> np.ndarray:
        level_counts = features.T @ (class_probs * counts) + 0.5
        return np.log(
            np.where(
                names == _PRIOR,
                level_counts,
                level_counts / (same_comparison @ level_counts),
            )
        )

    # The initial weights only break the symmetry between classes: pairs that mostly agree are matches.
    weights = np.select(
        [names == _PRIOR, np.isin(levels, ["equal", "near"])], [0.0, 1.0], -2.0
    )
    for _ in range(_MAX_STEPS):
        match_probs = _sigmoid(features @ weights)
        prev_weights = weights
        weights = compute_log_frequencies(match_probs) - compute_log_frequencies(
            1 - match_probs
        )
        if np.abs(weights - prev_weights).max() < _TOLERANCE:
            break
    return _to_model_df(pairs.sparkSession, design, {ALL_FOLDS: weights})


def score(pairs: DataFrame, model: DataFrame) -> DataFrame:
    """Add the match probability as ``score``, using the weights for each pair's ``fold``.

    Falls back to ``ALL_FOLDS`` if there is no ``fold`` column. Levels unseen in training contribute no weight.
    """
    weights_by_fold = (
        model.toArrow().to_pandas().pivot(index=["comparison", "level"], columns="fold")
    )
    fold = F.col("fold") if "fold" in pairs.columns else F.lit(ALL_FOLDS)
    terms = []
    for (comparison, level), weights in weights_by_fold.iterrows():
        condition = F.lit(True) if comparison == _PRIOR else F.col(comparison) == level
        terms.append(
            F.when(condition, F.lit(weights.to_numpy())[fold - ALL_FOLDS]).otherwise(
                0.0
            )
        )
    return pairs.withColumn("score", 1 / (1 + F.exp(-sum(terms))))


def _count_patterns(pairs: DataFrame, columns: Sequence[str]) -> pd.DataFrame:
    pattern_counts = pairs.groupBy(*columns).count().toArrow().to_pandas()
    return pattern_counts.sort_values(list(columns), ignore_index=True)


def _build_design_matrix(
    patterns: pd.DataFrame, comparisons: Sequence[str], without: str = ""
) -> pd.DataFrame:
    """One-hot encode each comparison's observed levels except ``without``, with an intercept for the prior."""
    columns = {(_PRIOR, ""): np.ones(len(patterns), bool)}
    for comparison in comparisons:
        for level in sorted(set(patterns[comparison]) - {without}):
            columns[comparison, level] = patterns[comparison].to_numpy() == level
    return pd.DataFrame(columns)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(log_odds / 2))


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit by Newton's method with a ridge penalty, using ``counts`` as sample weights."""
    weights = np.zeros(features.shape[1])
    for _ in range(_MAX_STEPS):
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (counts * (probs - labels)) + _RIDGE * weights
        hessian = features.T * (counts * probs * (1 - probs)) @ features
        step = np.linalg.solve(hessian + _RIDGE * np.eye(len(weights)), gradient)
        weights -= step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < _TOLERANCE:
            break
    return weights


def _compute_quality_metrics(
    scores: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> pa.Table:
    _, rank = np.unique(scores, return_inverse=True)
    positives = np.bincount(rank, counts * labels)
    negatives = np.bincount(rank, counts * (1 - labels))
    ratios = {
        "roc_area": (
            positives @ (np.cumsum(negatives) - negatives / 2),
            positives.sum() * negatives.sum(),
        ),
        "accuracy": (counts @ ((scores >= 0.5) == labels), counts.sum()),
        "squared_error": (counts @ (scores - labels) ** 2, counts.sum()),
    }
    metrics = {
        name: pa.array([numerator / denominator if denominator else None], pa.float64())
        for name, (numerator, denominator) in ratios.items()
    }
    return pa.table({"labelled_pairs": [int(counts.sum())], **metrics})


def _to_model_df(
    spark: SparkSession, design: pd.DataFrame, weights: dict[int, np.ndarray]
) -> DataFrame:
    rows = [
        {"fold": fold, "comparison": comparison, "level": level, "weight": weight}
        for fold, fold_weights in weights.items()
        for (comparison, level), weight in zip(design.columns, fold_weights)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows)).coalesce(1)
