"""Versioned feature sets: model input columns and the transforms applied to each."""

from dataclasses import dataclass, replace
from typing import Self

from riskframe.config.data import DataContract
from riskframe.config.loading import read_settings, record
from riskframe.errors import ConfigError

# Allowed transforms for each feature role.
ROLE_TRANSFORMS = {
    "numeric": (
        "passthrough",
        "missing_indicator",
        "median_imputer",
        "clip_quantiles",
        "log1p",
        "standard_scaler",
        "robust_scaler",
    ),
    "categorical_low": (
        "passthrough",
        "missing_token",
        "rare_category",
        "one_hot",
        "ordinal_encoder",
        "frequency_encoder",
        "count_encoder",
    ),
    "categorical_high": (
        "passthrough",
        "missing_token",
        "ordinal_encoder",
        "frequency_encoder",
        "hashing_encoder",
        "target_encoder_oof",
        "standard_scaler",
    ),
    "binary": ("passthrough", "missing_as_category", "explicit_binary_map"),
    "datetime": ("hour", "day_of_week", "is_weekend", "cyclic_hour", "cyclic_day"),
    "id_like": (),
}

_STRING_OUTPUT_TRANSFORMS = {"missing_token", "missing_as_category", "rare_category"}
_INDICATOR_OUTPUT_TRANSFORMS = {"one_hot", "hashing_encoder"}


@dataclass(frozen=True)
class Feature:
    """An input column and its chain of transforms."""

    name: str
    role: str
    transforms: tuple[str, ...] = ()
    enabled: bool = True
    availability: str = "pre_decision"
    note: str | None = None

    def __post_init__(self) -> None:
        if self.role not in ROLE_TRANSFORMS:
            self._refuse(f"the role must be one of {sorted(ROLE_TRANSFORMS)}")
        if self.availability != "pre_decision":
            self._refuse(
                "a column that is known only after the decision would leak the outcome"
            )
        if self.enabled and self.role == "id_like":
            self._refuse("an identifier cannot be enabled")
        if len(set(self.transforms)) < len(self.transforms):
            self._refuse("a transform is listed twice")
        if forbidden := set(self.transforms) - set(ROLE_TRANSFORMS[self.role]):
            self._refuse(f"the role {self.role} forbids {sorted(forbidden)}")
        if _INDICATOR_OUTPUT_TRANSFORMS & set(self.transforms[:-1]):
            self._refuse("nothing can follow a transform that gives indicators")

    def check_input(self, column_type: str) -> None:
        """Validate that the transform chain accepts this column type and produces numeric output."""
        if (self.role == "datetime") != (column_type == "timestamp_ntz"):
            self._refuse("timestamps, and only they, take the role datetime")
        is_string = column_type == "string" or self.role.startswith("categorical")
        for transform in self.transforms:
            if transform == "passthrough":
                continue
            if is_string and transform in ROLE_TRANSFORMS["numeric"]:
                self._refuse(f"{transform} needs numbers")
            is_string = transform in _STRING_OUTPUT_TRANSFORMS
        if is_string and self.enabled:
            self._refuse("the chain ends in text; add an encoder")

    def _refuse(self, reason: str) -> None:
        raise ConfigError(f"feature {self.name}: {reason}")


@dataclass(frozen=True)
class FeatureSet:
    """A versioned set of features, in model input order."""

    version: str
    features: tuple[Feature, ...]

    @classmethod
    def load(cls, version: str = "v1", root: str | None = None) -> Self:
        specs = read_settings("features", version, root)
        return cls(
            version,
            tuple(record(Feature, spec, name=name) for name, spec in specs.items()),
        )

    @property
    def enabled(self) -> list[Feature]:
        return [feature for feature in self.features if feature.enabled]

    def without(self, name: str) -> Self:
        """Return a copy with the named feature disabled and the version unchanged."""
        features = (
            replace(f, enabled=False) if f.name == name else f for f in self.features
        )
        return replace(self, features=tuple(features))

    def check(self, contract: DataContract) -> None:
        """Validate the features against the data contract and check for target leakage."""
        names = [feature.name for feature in self.features]
        if contract.target in names:
            raise ConfigError(f"the target {contract.target} cannot be a feature")
        if unknown := set(names) - set(contract.names):
            raise ConfigError(f"unknown columns: {sorted(unknown)}")
        if len(set(names)) < len(names):
            raise ConfigError("a column is listed twice")
        if contract.timestamp not in names:
            raise ConfigError(
                f"list the timestamp {contract.timestamp}, enabled or not"
            )
        for feature in self.features:
            feature.check_input(contract.column(feature.name).type)
