"""Jobs that train entity resolution models. Each job stores its model for scoring new pairs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroll.learning import matching, scorecard
from tallyroll.learning.comparisons import COMPARISON_FIELDS
from tallyroll.session import run_concurrently
from tallyroll.sources.dataset import (
    load_decisions,
    load_records,
    load_repartitioned_records,
    load_table,
)
from tallyroll.storage.outputs import Outputs
from tallyroll.storage.scratch import frees_scratch, materialize


@frees_scratch
def learn_alert_decisions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train on past decisions to score how likely each typo alert's IDs are to belong to one person.

    Scores are out-of-fold: an alert's weights are fitted without its own label or the reversed pair's.
    """
    feature_columns = matching.ALERT_COMPARISONS
    alerts = matching.compare_typo_alerts(load_records(spark, data_dir))
    fold = scorecard.assign_fold(F.col("id_1"), F.col("id_2")).alias("fold")
    labelled = matching.label_alerts(alerts, load_decisions(spark, data_dir))
    features = materialize(
        labelled.select("id_1", "id_2", "label", fold, *feature_columns)
    )
    model = _train(features, feature_columns, Outputs(spark, out_dir), "alert")
    return scorecard.score(features, model).select("id_1", "id_2", "label", "score")


@frees_scratch
def learn_record_match(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train on the pairs verified by field staff, and score all pairs, labelled or not.

    Scores are out-of-fold: a pair's weights are fitted without any label for the same two records.
    """
    features = _load_labelled_pairs(spark, data_dir)
    model = _train(features, COMPARISON_FIELDS, Outputs(spark, out_dir), "match")
    return scorecard.score(features, model).select(
        "pair_id",
        F.col("label").alias("same_person"),
        "score",
        (F.col("score") >= 0.5).alias("predicted"),
    )


@frees_scratch
def learn_match_without_labels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit unsupervised field agreement weights on the unlabelled pairs, and score those pairs."""
    pairs = load_table(spark, data_dir, "match_labels").select(
        "pair_id", "row_ord_1", "row_ord_2"
    )
    features = matching.compare_entry_pairs(pairs, load_records(spark, data_dir))
    features = materialize(features.select("pair_id", *COMPARISON_FIELDS))
    weights = scorecard.fit_unsupervised(features, COMPARISON_FIELDS)
    model = Outputs(spark, out_dir).table("match_weights").replace(weights)
    return scorecard.score(features, model).select("pair_id", "score")


@frees_scratch
def learned_person_resolution(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster all records by person with a trained matcher, including records without an ID.

    Stores and returns each record's ``person_key``, and stores the number of people as ``headcount``.
    """
    outputs = Outputs(spark, out_dir)
    model = _train(
        _load_labelled_pairs(spark, data_dir), COMPARISON_FIELDS, outputs, "match"
    )
    resolved = matching.resolve_with_model(
        load_repartitioned_records(spark, data_dir), model
    )
    people = outputs.table("people").replace(
        resolved.select("row_ord", "id", "person_key", "person_entries")
    )
    headcount = people.agg(
        F.count("*").alias("entries"),
        F.count_if(F.col("row_ord") == F.col("person_key")).alias("people"),
        F.count_distinct(F.when(F.col("id").isNotNull(), F.col("person_key"))).alias(
            "people_with_id"
        ),
    )
    outputs.table("headcount").replace(headcount)
    return people.drop("id")


def _load_labelled_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = load_table(spark, data_dir, "match_labels")
    features = matching.compare_entry_pairs(pairs, load_records(spark, data_dir))
    # Assign folds by record content so that scores do not depend on roster row order.
    fold = scorecard.assign_fold(F.col("traits_1"), F.col("traits_2")).alias("fold")
    return materialize(
        features.select(
            "pair_id", F.col("same_person").alias("label"), fold, *COMPARISON_FIELDS
        )
    )


def _train(
    features: DataFrame, feature_columns: Sequence[str], outputs: Outputs, name: str
) -> DataFrame:
    """Fit a model, store it with its held-out evaluation metrics, and return the stored model."""
    model, metrics = scorecard.fit_supervised(features, feature_columns)
    stored_model, _ = run_concurrently(
        lambda: outputs.table(f"{name}_model").replace(model),
        lambda: outputs.table(f"{name}_model_quality").replace(metrics),
    )
    return stored_model
