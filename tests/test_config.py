"""Tests that invalid or target-leaking configuration is rejected before any job runs."""

from dataclasses import replace

import pytest

from riskframe.config import ColumnRule, Economics, Feature, FeatureSet, MetricSettings
from riskframe.errors import ConfigError
from riskframe.models.registry import Recipes
from riskframe.queries.common import CONTRACT, FEATURES, POLICY

TIME_FEATURE = Feature("fecha", "datetime", ("hour",))


def test_packaged_config_is_consistent():
    FEATURES.check(CONTRACT)
    assert POLICY.economics.break_even == 0.2
    for version in ("v1", "v2"):
        specs = Recipes.load("v1", version)
        assert all(
            isinstance(specs.describe(name), dict) for name in specs.hyperparameters
        )


@pytest.mark.parametrize(
    ("settings", "complaint"),
    [
        ({"role": "numeric", "availability": "post_decision"}, "leak"),
        ({"role": "id_like"}, "identifier"),
        ({"role": "weather"}, "role must be"),
        ({"role": "numeric", "transforms": ("log1p", "log1p")}, "twice"),
        ({"role": "numeric", "transforms": ("one_hot",)}, "forbids"),
        (
            {"role": "categorical_low", "transforms": ("one_hot", "count_encoder")},
            "nothing can follow",
        ),
    ],
)
def test_rejects_invalid_features(settings, complaint):
    with pytest.raises(ConfigError, match=complaint):
        Feature("a", **settings)


@pytest.mark.parametrize(
    ("features", "complaint"),
    [
        ((TIME_FEATURE, Feature("fraude", "binary")), "target"),
        ((TIME_FEATURE, Feature("zip", "numeric")), "unknown"),
        ((TIME_FEATURE, TIME_FEATURE), "twice"),
        ((Feature("a", "numeric"),), "timestamp"),
        ((Feature("fecha", "numeric"),), "datetime"),
        (
            (TIME_FEATURE, Feature("g", "categorical_low", ("missing_token",))),
            "ends in text",
        ),
        (
            (TIME_FEATURE, Feature("j", "categorical_high", ("standard_scaler",))),
            "needs numbers",
        ),
    ],
)
def test_rejects_features_that_violate_data_contract(features, complaint):
    with pytest.raises(ConfigError, match=complaint):
        FeatureSet("test", features).check(CONTRACT)


@pytest.mark.parametrize(
    "build",
    [
        lambda: ColumnRule("a", "int128"),
        lambda: ColumnRule("g", "string", minimum=0),
        lambda: replace(CONTRACT, target="chargeback"),
        lambda: replace(CONTRACT, test_days=0),
        lambda: replace(POLICY, threshold_policy="gut_feeling"),
        lambda: Economics(0.25, 0.0),
        lambda: MetricSettings.load("v99"),
        lambda: Recipes.load("v99", "v1"),
    ],
)
def test_rejects_other_invalid_settings(build):
    with pytest.raises(ConfigError):
        build()


def test_local_config_dir_adds_versions_and_rejects_misspelled_keys(tmp_path):
    (tmp_path / "evaluation").mkdir()
    config_text = "thresholds = [0.3]\ntop_k_percent = [1.0]\ncalibration_bins = 5\n"
    (tmp_path / "evaluation" / "v2.toml").write_text(config_text)
    (tmp_path / "evaluation" / "v3.toml").write_text(config_text.replace("bins", "bin"))
    assert MetricSettings.load("v2", str(tmp_path)).thresholds == (0.3,)
    assert MetricSettings.load("v1", str(tmp_path)) == MetricSettings.load()
    with pytest.raises(ConfigError, match="calibration_bin"):
        MetricSettings.load("v3", str(tmp_path))
