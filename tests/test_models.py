"""Test the ML models against NumPy reference implementations and held-out labels."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr

from ledger_risk.models import behaviour, bots, liquidations
from ledger_risk.models.classifier import Classifier
from ledger_risk.plans import models
from ledger_risk.plans.inputs import DEFAULT_CUTOFF, load_events
from ledger_risk.plans.sql import SqlCatalog
from ledger_risk.rules import DEFAULT_WEIGHTS, FEATURES
from ledger_risk.scoring.backtest import build_backtest_population
from ledger_risk.scoring.features import wallet_features
from ledger_risk.sources.tables import read_table
from tests.builders import (
    event,
    make_events_df,
    make_df,
    utc_datetime,
    collect_sorted_rows,
    write_data_dir,
)
from tests.compare import run_sql


@pytest.fixture(scope="module")
def vectors(data_dir):
    """Compute standardised behaviour vectors for the sample data without Spark."""
    features = run_sql(SqlCatalog().statement("wallet_features"), data_dir).to_pandas()
    log_features = np.log1p(features.set_index("wallet").clip(lower=0))
    return (log_features - log_features.mean()) / log_features.std(ddof=0)


def area_under_curve(probabilities: pd.Series, labels: pd.Series) -> float:
    is_positive = labels.astype(bool)
    return (probabilities.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def k_means_cost(points: np.ndarray, seed: int) -> float:
    rng = np.random.default_rng(seed)
    centroids = points[[rng.integers(len(points))]]
    while len(centroids) < 6:
        sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
        centroids = np.vstack(
            [centroids, rng.choice(points, p=sq_distances / sq_distances.sum())]
        )
    for _ in range(30):
        sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        centroids = (
            pd.DataFrame(points).groupby(sq_distances.argmin(axis=1)).mean().to_numpy()
        )
    return sq_distances.min(axis=1).sum()


def test_segments_converge_with_low_k_means_cost(spark, data_dir, vectors):
    segments = models.wallet_segments(spark, data_dir).toPandas().set_index("wallet")
    points = vectors.loc[segments.index]
    centroids = points.groupby(segments.segment).mean()
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert len(segments) == len(vectors) and list(centroids.index) == list(range(6))
    assert list(segments.distance) == pytest.approx(
        distances[range(len(segments)), segments.segment]
    )
    assert (distances.argmin(axis=1) == segments.segment).mean() >= 0.97
    best_cost = min(k_means_cost(points.to_numpy(), seed) for seed in range(50))
    assert (segments.distance**2).sum() <= 1.4 * best_cost


def test_anomaly_scores_are_squared_mahalanobis_distances(spark, data_dir, vectors):
    precision = np.linalg.inv(vectors.cov(ddof=0) + 0.01 * np.eye(13))
    expected = (vectors * (vectors.to_numpy() @ precision)).sum(axis=1).sort_index()
    assert collect_sorted_rows(models.anomalous_wallets(spark, data_dir)) == [
        (wallet, pytest.approx(score, rel=1e-9), score > 34.5)
        for wallet, score in expected.items()
    ]


def test_similar_wallets_are_approximate_nearest_neighbours(spark, data_dir, vectors):
    distance_matrix = np.linalg.norm(
        vectors.to_numpy()[:, None] - vectors.to_numpy(), axis=2
    )
    distances = pd.DataFrame(distance_matrix, vectors.index, vectors.index)
    sorted_distances = pd.DataFrame(np.sort(distance_matrix), vectors.index)
    actual = collect_sorted_rows(models.similar_wallets(spark, data_dir))
    assert len(actual) == 5 * len(vectors)
    for wallet, rank, neighbour, distance in actual:
        assert distance == pytest.approx(distances.at[wallet, neighbour], abs=1e-9)
        assert (
            wallet != neighbour
            and distance <= 1.15 * sorted_distances.at[wallet, rank] + 1e-9
        )


def test_identical_wallets_share_a_segment_and_are_not_anomalous(spark):
    vectors_df = behaviour.build_behaviour_vectors(
        wallet_features(make_events_df(spark, map(event, "ab")))
    )
    assert collect_sorted_rows(behaviour.segment_wallets(vectors_df)) == [
        ("a", 0, 0),
        ("b", 0, 0),
    ]
    assert collect_sorted_rows(behaviour.score_anomalies(vectors_df)) == [
        ("a", 0, False),
        ("b", 0, False),
    ]


def test_learned_weights_minimise_regularised_log_loss(spark, data_dir):
    coefficients = models.learned_weights(spark, data_dir).toPandas().set_index("term")
    assert coefficients.default_weight.dropna().to_dict() == DEFAULT_WEIGHTS
    borrowers = build_backtest_population(load_events(spark, data_dir), DEFAULT_CUTOFF)
    labels_df = borrowers.features.select("wallet", "liquidated_later")
    examples = (
        borrowers.normalized.join(labels_df, "wallet").toPandas().assign(intercept=1.0)
    )
    inputs = examples[coefficients.index]
    weights = coefficients.learned_weight
    residuals = 1 / (1 + np.exp(-inputs @ weights)) - ~examples.liquidated_later
    gradient = inputs.T @ residuals / len(
        inputs
    ) + 0.001 * weights * coefficients.index.isin(FEATURES)
    assert gradient.abs().max() < 1e-7


def test_models_handle_single_class_labels(spark, tmp_path):
    ledger = [event("a", action="borrow"), event("b", action="borrow", amount=5)]
    input_dir = write_data_dir(tmp_path, ledger_events=ledger)
    assert models.learned_weights(spark, input_dir).isEmpty()
    predictions = collect_sorted_rows(
        models.liquidation_model(spark, input_dir), "probability"
    )
    assert predictions == [(pytest.approx(0, abs=0.05),)] * 2


def test_liquidation_model_predicts_the_next_quarter(spark, large_data_dir):
    predictions = models.liquidation_model(spark, large_data_dir).toPandas()
    assert area_under_curve(predictions.probability, predictions.liquidated_later) > 0.7
    assert (
        0.5 < predictions.probability.mean() / predictions.liquidated_later.mean() < 2
    )


def test_classifier_separates_very_large_feature_values(spark, tmp_path):
    rows = [(1e18, False), (1e24, True)] * 20
    classifier = Classifier(["total"], "outcome")
    classifier.train(
        make_df(spark, rows, "total double, outcome boolean"), str(tmp_path / "model")
    )
    totals_df = make_df(spark, [(1e18,), (1e24,), (float("inf"),)], "total double")
    predictions_df = classifier.predict(totals_df, str(tmp_path / "model"))
    prob_low, prob_high, prob_inf = dict(collect_sorted_rows(predictions_df)).values()
    assert prob_low < 0.2 and 0.8 < prob_high <= prob_inf


def test_models_handle_amounts_in_base_units(spark, large_data_dir, monkeypatch):
    def load_events_in_base_units(*args):
        return load_events(*args).withColumn("amount", col("amount") * 1e18)

    monkeypatch.setattr(models, "load_events", load_events_in_base_units)
    borrowers = models.liquidation_model(spark, large_data_dir).toPandas()
    assert area_under_curve(borrowers.probability, borrowers.liquidated_later) > 0.7
    held_out = (
        models.bot_classifier(spark, large_data_dir).where("split = 'test'").toPandas()
    )
    assert area_under_curve(held_out.probability, held_out.is_bot) > 0.8


def test_events_after_cutoff_do_not_leak_into_predictions(spark, data_dir, tmp_path):
    def train_and_predict(events_df):
        args = (events_df, DEFAULT_CUTOFF, str(tmp_path / "model"))
        liquidations.train_liquidation_model(*args)
        return dict(collect_sorted_rows(liquidations.predict_liquidations(*args)))

    events_df = load_events(spark, data_dir)
    pre_cutoff_df = events_df.where(col("event_time") < DEFAULT_CUTOFF)
    assert train_and_predict(events_df) == pytest.approx(
        train_and_predict(pre_cutoff_df), rel=1e-9
    )


def test_bot_classifier_ranks_held_out_wallets(spark, large_data_dir):
    predictions = models.bot_classifier(spark, large_data_dir).toPandas()
    held_out = predictions[predictions.split == "test"]
    assert predictions.wallet.is_unique and predictions.probability.between(0, 1).all()
    assert set(held_out.wallet.str[-1]) == set("0123")
    assert area_under_curve(held_out.probability, held_out.is_bot) > 0.8


def test_held_out_labels_do_not_leak_into_predictions(spark, data_dir, tmp_path):
    def train_and_predict(wallets_df):
        model_dir = str(tmp_path / "model")
        bots.train_bot_classifier(wallets_df, model_dir)
        return dict(
            collect_sorted_rows(
                bots.predict_bots(wallets_df, model_dir), "wallet", "probability"
            )
        )

    labels_df = read_table(spark, data_dir, "wallet_labels")
    wallets_df = bots.with_labels(
        bots.build_behaviour_features(load_events(spark, data_dir)), labels_df
    )
    flipped_df = wallets_df.withColumn("is_bot", expr("is_bot != (split = 'test')"))
    assert train_and_predict(wallets_df) == pytest.approx(
        train_and_predict(flipped_df), rel=1e-9
    )


def test_latest_non_null_label_is_used(spark):
    rows = [
        ("A", True, 1),
        ("a", False, 2),
        ("a", None, 3),
        ("b", False, 1),
        ("b", True, 1),
    ]
    labels_df = make_df(
        spark,
        [(w, is_bot, utc_datetime(ts)) for w, is_bot, ts in rows],
        "wallet_labels",
    )
    assert collect_sorted_rows(bots.get_latest_labels(labels_df)) == [
        ("a", False),
        ("b", True),
    ]
