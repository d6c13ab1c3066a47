"""Tests that logistic regression is fitted on partitions of bounded size."""

import numpy as np
import pytest

from riskframe.models import linear
from riskframe.models.base import TrainingData
from riskframe.models.linear import LogisticModel, LogisticSettings
from riskframe.sources.scratch import materialize
from tests.support import make_df, sigmoid


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(500, 3))
    labels = (rng.random(500) < sigmoid(x[:, 0] - x[:, 1])).astype(int)
    return materialize(
        make_df(
            spark, payment_id=range(500), y_true=labels, features=x.tolist()
        ).coalesce(1)
    )


@pytest.fixture
def partition_sizes(monkeypatch):
    """Capture the row count of each input partition in the most recent fit."""
    sizes = []
    original_fit = linear.LogisticRegression.fit

    def fit_spy(estimator, df):
        sizes[:] = df.rdd.glom().map(len).collect()
        return original_fit(estimator, df)

    monkeypatch.setattr(linear.LogisticRegression, "fit", fit_spy)
    return sizes


def fit_parameters(df):
    model = LogisticModel.fit(TrainingData(df, df, list("xyz"), 42), LogisticSettings())
    return *model.coefficients, model.intercept


def test_splitting_large_partition_does_not_change_model(
    rows, partition_sizes, monkeypatch
):
    baseline_params = fit_parameters(rows)
    monkeypatch.setattr(linear, "MOST_ROWS_PER_TASK", 100)
    assert fit_parameters(rows) == pytest.approx(baseline_params, abs=1e-6)
    assert sum(partition_sizes) == 500 and max(partition_sizes) < 150


def test_largest_partition_determines_split_count_under_skew(
    rows, partition_sizes, monkeypatch
):
    monkeypatch.setattr(linear, "MOST_ROWS_PER_TASK", 300)
    fit_parameters(
        rows.filter("payment_id < 10").union(rows.filter("payment_id >= 10"))
    )
    assert sum(partition_sizes) == 500 and max(partition_sizes) <= 300
