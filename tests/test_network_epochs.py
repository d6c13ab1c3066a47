"""Tests that batched reads, averaging and prediction leave per-epoch results unchanged."""

import threading
import time

import numpy as np
import pytest

from riskframe.models import network
from riskframe.models.base import TrainingData
from riskframe.models.layers import Architecture
from riskframe.models.network import Network, NetworkSettings
from riskframe.sources.scratch import materialize
from tests.support import average_precision, make_df

X = np.random.default_rng(0).normal(size=(600, 3))
LABELS = (X[:, 0] > 1).astype(int)


@pytest.fixture(scope="module")
def data(spark):
    df = materialize(
        make_df(
            spark, payment_id=range(len(X)), y_true=LABELS, features=X.tolist()
        ).coalesce(1)
    )
    return TrainingData(df, df, list("xyz"), 42)


@pytest.mark.parametrize("cross_layers", [0, 2])
def test_batched_prediction_matches_forward_pass(cross_layers):
    architecture = Architecture([0.5] * 3, [2.0] * 3, [5, 4], cross_layers, 2)
    parameters = np.random.default_rng(1).normal(
        0, 0.5, len(architecture.initial_parameters(0))
    )
    np.testing.assert_allclose(
        architecture.predict(parameters, X),
        architecture.forward(parameters, X)[0],
        rtol=1e-12,
    )


def test_parameter_averaging_is_independent_of_chunk_size(data, monkeypatch):
    monkeypatch.setattr(network, "ROWS_PER_SHARD", (200, 200))
    models = []
    for chunk_size in (7, 10_000):
        monkeypatch.setattr(network, "PIECE_LENGTH", chunk_size)
        models.append(
            Network.fit(
                data,
                NetworkSettings((4,), max_epochs=2),
                lambda model: int(model.best_epoch),
            )
        )
    np.testing.assert_array_equal(models[0].parameters, models[1].parameters)
    assert (models[0].best_epoch, models[0].figures["n_train_rows"]) == ("2", len(X))


def test_arrow_batch_size_changes_block_count_but_not_optimizer_state(spark, data):
    config_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    settings = NetworkSettings((4,), 1, dropout=0.1)
    single_block_optimizer = network._OptimizerState(data, settings)
    original_batch_size = spark.conf.get(config_key)
    spark.conf.set(config_key, 250)
    try:
        multi_block_optimizer = network._OptimizerState(data, settings)
    finally:
        spark.conf.set(config_key, original_batch_size)
    assert (
        single_block_optimizer.shards.count(),
        multi_block_optimizer.shards.count(),
    ) == (1, 3)
    assert [
        optimizer.run_epoch(0.01)["n_train_rows"]
        for optimizer in (single_block_optimizer, multi_block_optimizer)
    ] == [len(X)] * 2
    np.testing.assert_array_equal(
        single_block_optimizer.state, multi_block_optimizer.state
    )
