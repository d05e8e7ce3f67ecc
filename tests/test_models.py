"""Tests for the learned models, evaluated on held-out labels."""

import random
from collections import defaultdict
from datetime import date
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from tallyroll.learning import matching, scorecard
from tallyroll.learning.comparisons import COMPARISON_FIELDS
from tallyroll.plans import models, models_sql
from tallyroll.sources.dataset import load_records
from tallyroll.storage.outputs import Outputs
from tests import made_up
from tests.support import (
    to_multiset,
    create_table_df,
    roc_area,
    roster_rows,
    rows,
    fetch_sql_rows,
    write_tables,
)


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def write_tables_with_labels(folder, data_dir: str, pairs: list[dict]) -> str:
    return write_tables(
        folder, roster_rows=read_table_rows(data_dir, "roster_rows"), match_labels=pairs
    )


@pytest.fixture(scope="module")
def population_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("population"), **made_up.population()[0]
    )


@pytest.fixture(params=["population_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_match_model_predicts_labelled_pairs_and_reports_metrics(
    spark, data_dir, out_dir
):
    labelled = rows(
        models.learn_record_match(spark, data_dir, out_dir).filter(
            "same_person IS NOT NULL"
        )
    )
    auc = roc_area((label, score) for _, label, score, _ in labelled)
    accuracy = sum(label == predicted for _, label, _, predicted in labelled) / len(
        labelled
    )
    assert auc >= 0.96 and accuracy >= 0.94
    metrics_df = Outputs(spark, out_dir).table("match_model_quality").read()
    assert rows(metrics_df, "roc_area", "accuracy") == [
        pytest.approx((auc, accuracy), abs=1e-4)
    ]


def test_score_is_independent_of_own_label_and_pair_order(
    spark, population_dir, tmp_path
):
    before = dict(
        rows(models.learn_record_match(spark, population_dir), "pair_id", "score")
    )
    pairs = read_table_rows(population_dir, "match_labels")
    positive = next(pair for pair in pairs if pair["same_person"])
    swapped = {
        "row_ord_1": positive["row_ord_2"],
        "row_ord_2": positive["row_ord_1"],
        "same_person": False,
    }
    pairs += [{**swapped, "pair_id": -i} for i in range(1, 300)]

    rescored_df = models.learn_record_match(
        spark, write_tables_with_labels(tmp_path, population_dir, pairs)
    )
    after = dict(rows(rescored_df, "pair_id", "score"))
    assert (
        after[-1]
        == after[positive["pair_id"]]
        == pytest.approx(before[positive["pair_id"]])
    )
    assert {pair_id: after[pair_id] for pair_id in before} != pytest.approx(before)


def test_persisted_model_scores_new_pairs(spark, sample_dir, tmp_path, out_dir):
    models.learn_record_match(spark, sample_dir, out_dir)
    entries = roster_rows(
        (1, "Ana María Paz", "1234567890"),
        (2, " ana maria paz", "1.234.567.890"),
        (1, "Luis Vega Soto", "5550001112"),
    )
    pairs = [
        {"pair_id": row_ord, "row_ord_1": 1, "row_ord_2": row_ord}
        for row_ord in (2, 3, 99)
    ]
    records_df = load_records(spark, write_tables(tmp_path, roster_rows=entries))
    comparisons_df = matching.compare_entry_pairs(
        create_table_df(spark, "match_labels", pairs), records_df
    )
    model_df = Outputs(spark, out_dir).table("match_model").read()
    scores = dict(rows(scorecard.score(comparisons_df, model_df), "pair_id", "score"))
    assert scores.keys() == {2, 3} and scores[2] > 0.9 and scores[3] < 0.1


@pytest.mark.parametrize(
    ("filler", "phone"),
    [("0", " "), ("00000", "000-000"), ("SIN DOCUMENTO", "no tiene")],
)
def test_blanks_and_placeholders_compare_as_unknown(spark, filler, phone):
    records_df = create_table_df(
        spark, "roster_rows", roster_rows(*[(1, "", filler, {"phone": phone})] * 2)
    )
    pair_df = create_table_df(spark, "match_labels", [{"row_ord_1": 1, "row_ord_2": 2}])
    assert rows(
        matching.compare_entry_pairs(pair_df, records_df), *COMPARISON_FIELDS
    ) == [("unknown",) * len(COMPARISON_FIELDS)]


def test_unsupervised_model_finds_matches(spark, data_dir, tmp_path, out_dir):
    pairs = read_table_rows(data_dir, "match_labels")
    labels = {pair["pair_id"]: pair["same_person"] for pair in pairs}
    unlabelled = [{**pair, "same_person": None} for pair in pairs]
    scored = rows(
        models.learn_match_without_labels(
            spark, write_tables_with_labels(tmp_path, data_dir, unlabelled), out_dir
        )
    )
    assert (
        roc_area(
            (labels[pair_id], score)
            for pair_id, score in scored
            if labels[pair_id] is not None
        )
        >= 0.95
    )
    weights_df = Outputs(spark, out_dir).table("match_weights").read()
    weights = dict(rows(weights_df.filter("comparison = 'name'"), "level", "weight"))
    assert weights["equal"] > 0 > weights["different"]


def test_alert_model_predicts_analyst_decisions(spark, data_dir, out_dir):
    scored = rows(models.learn_alert_decisions(spark, data_dir, out_dir))
    assert to_multiset(row[:3] for row in scored) == to_multiset(
        fetch_sql_rows(data_dir, models_sql.LABELLED_ALERTS)
    )
    labelled = [(label, score) for *_, label, score in scored if label is not None]
    assert roc_area(labelled) >= 0.88
    assert (
        sum((score - label) ** 2 for label, score in labelled) / len(labelled) <= 0.08
    )
    metrics = rows(
        Outputs(spark, out_dir).table("alert_model_quality").read(),
        "labelled_pairs",
        "roc_area",
    )
    assert metrics == [pytest.approx((len(labelled), roc_area(labelled)), abs=1e-3)]


def test_all_pairs_in_block_are_scored_regardless_of_row_order(spark):
    weights = [
        ("prior", "", -2.0),
        ("id", "equal", 2.0),
        ("name", "near", 3.0),
        ("name", "surname", -3.0),
    ]
    schema = "fold int, comparison string, level string, weight double"
    model_df = spark.createDataFrame(
        [(scorecard.ALL_FOLDS, *weight) for weight in weights], schema
    )
    entries = roster_rows(
        (
            1,
            "LUIS PAZ RUIZ",
            "7340019265",
            {"sex": "M", "birth_date": date(1970, 5, 6)},
        ),
        (1, "ANA PAZ RUIZ", "7340019265", {"sex": "F", "town": "Alto"}),
        (1, "ANNA PAZ RUIZ", "7340019265", {"sex": "F", "town": "Alto"}),
        (
            1,
            "OLIVIA PAZ RUIZ",
            "7340019265",
            {"sex": "F", "town": "Alto", "birth_date": date(2001, 2, 3)},
        ),
        (1, "OLIBIA PAZ RUIZ", "7340019265", {"sex": "F", "town": "Alto"}),
    )
    pairs = [
        {"row_ord_1": first, "row_ord_2": second}
        for first, second in combinations(range(1, 6), 2)
    ]
    records_df = create_table_df(spark, "roster_rows", entries)
    scored_df = scorecard.score(
        matching.compare_entry_pairs(
            create_table_df(spark, "match_labels", pairs), records_df
        ),
        model_df,
    )
    links = rows(
        scored_df.filter(scored_df.score >= matching.LINK_THRESHOLD),
        "row_ord_1",
        "row_ord_2",
    )
    assert sorted(links) == [(2, 3), (4, 5)]

    for sign in (1, -1):
        clusters = defaultdict(set)
        renumbered_df = records_df.withColumn("row_ord", records_df.row_ord * sign)
        for row_ord, person_key in rows(
            matching.resolve_with_model(renumbered_df, model_df),
            "row_ord",
            "person_key",
        ):
            clusters[person_key].add(abs(row_ord))
        assert sorted(clusters.values(), key=min) == [{1}, {2, 3}, {4, 5}]


def test_entity_resolution_precision_and_recall_on_held_out_labels(
    spark, sample_dir, tmp_path
):
    pairs = read_table_rows(sample_dir, "match_labels")
    random.Random(7).shuffle(pairs)
    resolved_df = models.learned_person_resolution(
        spark, write_tables_with_labels(tmp_path, sample_dir, pairs[::2])
    )
    person_keys = dict(rows(resolved_df, "row_ord", "person_key"))
    outcomes = [
        (
            pair["same_person"],
            person_keys[pair["row_ord_1"]] == person_keys[pair["row_ord_2"]],
        )
        for pair in pairs[1::2]
        if pair["same_person"] is not None
        and {pair["row_ord_1"], pair["row_ord_2"]} <= person_keys.keys()
    ]
    true_positives = outcomes.count((True, True))
    assert true_positives / sum(predicted for _, predicted in outcomes) >= 0.96
    assert true_positives / sum(label for label, _ in outcomes) >= 0.88


def test_headcount_is_close_to_ground_truth(spark, population_dir, out_dir):
    _, ground_truth = made_up.population()
    resolved_df = models.learned_person_resolution(spark, population_dir, out_dir)
    [(entry_count, person_count, with_id_count)] = rows(
        Outputs(spark, out_dir).table("headcount").read()
    )
    assert entry_count == len(ground_truth)
    assert with_id_count < person_count == len(set(rows(resolved_df, "person_key")))
    assert person_count == pytest.approx(len(set(ground_truth)), rel=0.03)
