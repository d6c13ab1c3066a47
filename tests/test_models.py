"""Tests for model training, reproducibility, and save/load round trips."""

import threading
import time
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from riskframe.models import boosting, network
from riskframe.models.base import TrainingData
from riskframe.models.boosting import BoostedTrees, BoostingSettings, best_iteration
from riskframe.models.layers import Architecture
from riskframe.models.network import Network, NetworkSettings, next_learning_rate
from riskframe.models.registry import load_model, save_model
from riskframe.sources.scratch import materialize
from tests.support import average_precision, make_df, roc_auc, sigmoid

# Hyperparameters suited to the small synthetic dataset below.
FAST_TRAINING_PARAMS = {"batch_size": 64, "learning_rate": 0.004}


@pytest.fixture(scope="module")
def data(spark):
    """Generate fraud labels from a linear term and a quadratic term that a linear model cannot capture."""
    rng = np.random.default_rng(0)
    x = rng.normal(size=(3000, 4))
    labels = (
        rng.random(3000) < sigmoid(1.5 * x[:, 0] + 1.5 * x[:, 1] ** 2 - 4)
    ).astype(int)
    df = materialize(
        make_df(spark, payment_id=range(3000), y_true=labels, features=x.tolist())
    )
    return TrainingData(
        df.where("payment_id < 2000"), df.where("payment_id >= 2000"), list("wxyz"), 42
    )


def predict_validation_split(model, data):
    predictions = model.score(data.valid, "p").orderBy("payment_id").toPandas()
    return predictions["y_true"].to_numpy(), predictions["p"].to_numpy()


def test_boosting_stops_early_only_when_patience_is_exhausted():
    losses = [*range(30, 18, -1), 25, 26, 10, 10, 11, 12, 1]
    assert [best_iteration(losses, patience) for patience in (2, 3, 4)] == [12, 15, 19]


def test_doubling_tree_count_finds_same_best_iteration_as_single_fit(data, monkeypatch):
    settings = BoostingSettings(
        40, depth=2, learning_rate=0.15, stop_on="valid", patience=6
    )
    tree_counts = []
    for initial_trees in (1, 40):
        monkeypatch.setattr(boosting, "FIRST_GUESS_TREES", initial_trees)
        tree_counts.append(BoostedTrees.fit(data, settings).n_trees)
    assert tree_counts[0] == tree_counts[1] > 10


def test_early_stopping_truncates_ensemble_to_best_iteration(spark, data, tmp_path):
    settings = BoostingSettings(
        60, depth=5, learning_rate=0.5, stop_on="valid", patience=4
    )
    model = BoostedTrees.fit(data, settings)
    assert 1 < model.n_trees < 56

    # Refitting with a fixed tree count and a different validation set must produce identical trees.
    fixed_settings = replace(settings, max_trees=model.n_trees)
    refit_model = BoostedTrees.fit(replace(data, valid=data.train), fixed_settings)
    save_model(spark, model, data.feature_names, str(tmp_path))
    np.testing.assert_allclose(
        predict_validation_split(load_model(spark, str(tmp_path)), data)[1],
        predict_validation_split(refit_model, data)[1],
    )


def balanced(labels):
    return len(labels) / (2 * np.bincount(labels))[labels]


def test_sharded_training_stops_early_and_returns_best_epoch(data, monkeypatch):
    monkeypatch.setattr("riskframe.models.network.ROWS_PER_SHARD", (500, 500))
    settings = NetworkSettings(
        (16,), batch_size=32, learning_rate=0.1, patience=4, plateau_epochs=2
    )
    results_by_epoch = {}

    def evaluate_epoch(model):
        precision = average_precision(*predict_validation_split(model, data))
        results_by_epoch[int(model.best_epoch)] = model, precision
        return precision

    best_model = Network.fit(data, settings, evaluate_epoch)
    epoch_models, precisions = zip(
        *(results_by_epoch[epoch] for epoch in sorted(results_by_epoch)), strict=True
    )
    assert best_model is epoch_models[np.argmax(precisions)] is epoch_models[-5]
    learning_rates = [model.figures["learning_rate"] for model in epoch_models]
    assert learning_rates == [
        next_learning_rate(settings, precisions[:n_epochs])
        for n_epochs in range(len(epoch_models))
    ]
    assert learning_rates[-1] <= 0.05
    assert roc_auc(*predict_validation_split(best_model, data)) > 0.85


def test_learning_rate_halves_every_six_epochs_on_plateau():
    precisions = [0.2, 0.3, *[0.30002] * 100]
    learning_rates = [
        next_learning_rate(NetworkSettings((4,)), precisions[:n_epochs])
        for n_epochs in (0, 7, 8, 13, 14, 100)
    ]
    assert learning_rates == [0.001, 0.001, 0.0005, 0.0005, 0.00025, 1e-6]


def test_epoch_reports_weighted_loss_and_gradient_norm(data):
    model = Network.fit(data, NetworkSettings((4,), batch_size=2000, max_epochs=1))
    train_pdf = data.train.toPandas()
    initial_parameters = model.architecture.initial_parameters(data.seed)
    labels = train_pdf["y_true"].to_numpy()
    weights = np.where(labels == 1, (labels == 0).sum() / labels.sum(), 1)
    p, gradient_fn = model.architecture.forward(
        initial_parameters.astype(float), np.stack(train_pdf["features"])
    )
    loss = np.mean(-weights * np.log(np.where(labels == 1, p, 1 - p)))
    grad_norm = np.linalg.norm(gradient_fn((p - labels) * weights / 2000))
    assert (model.figures["train_loss"], model.figures["grad_norm"]) == pytest.approx(
        (loss, grad_norm), 1e-4
    )


def test_network_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    architecture = Architecture(
        [0.5] * 3, [2.0] * 3, [5, 4], cross_layers=2, cross_rank=2
    )
    parameters = rng.normal(0, 0.5, len(architecture.initial_parameters(0)))
    x = rng.normal(size=(20, 3))
    labels = rng.integers(0, 2, 20)

    def compute_loss(perturbed_parameters):
        p, _ = architecture.forward(perturbed_parameters, x)
        return -np.log(np.where(labels == 1, p, 1 - p)).sum()

    probability, gradient_fn = architecture.forward(parameters, x)
    numerical_gradient = [
        (compute_loss(parameters + h) - compute_loss(parameters - h)) / 2e-6
        for h in np.eye(len(parameters)) * 1e-6
    ]
    np.testing.assert_allclose(
        gradient_fn(probability - labels), numerical_gradient, atol=1e-5
    )
