"""Versioned settings. Each config type has a directory with one TOML file per version."""

from riskframe.config.data import ColumnRule, DataContract
from riskframe.config.evaluation import (
    Economics,
    MetricSettings,
    PromotionPolicy,
    ThresholdRules,
)
from riskframe.config.exploration import ExplorationSettings
from riskframe.config.features import Feature, FeatureSet
from riskframe.config.loading import read_settings

__all__ = [
    "ColumnRule",
    "DataContract",
    "Economics",
    "ExplorationSettings",
    "Feature",
    "FeatureSet",
    "MetricSettings",
    "PromotionPolicy",
    "ThresholdRules",
    "read_settings",
]
