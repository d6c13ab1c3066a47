"""Settings for evaluation metrics, profit calculation, decision thresholds and model promotion."""

from dataclasses import dataclass
from typing import Self

from riskframe.config.loading import read_settings, record
from riskframe.errors import ConfigError

PROFIT_POLICY = "economic_profit"
COUNT_POLICIES = (
    "cost_based",
    "recall_at_fpr",
    "recall_at_precision",
    "default_argmax_f1",
)
CALIBRATIONS = ("auto", "platt", "temperature", "isotonic")


@dataclass(frozen=True)
class MetricSettings:
    """Operating points reported in every metric record."""

    thresholds: tuple[float, ...]
    top_k_percent: tuple[float, ...]
    calibration_bins: int

    @classmethod
    def load(cls, version: str = "v1", root: str | None = None) -> Self:
        return record(cls, read_settings("evaluation", version, root))


@dataclass(frozen=True)
class Economics:
    """Fraction of an approved payment's amount gained if it is legitimate, or lost if it is fraud."""

    gain_rate: float
    loss_rate: float

    def __post_init__(self) -> None:
        if self.gain_rate < 0 or self.loss_rate <= 0:
            raise ConfigError(
                "the gain rate cannot be negative and the loss rate must be positive"
            )

    @property
    def break_even(self) -> float:
        """The fraud probability at which an approval has zero expected profit."""
        return self.gain_rate / (self.gain_rate + self.loss_rate)


@dataclass(frozen=True)
class ThresholdRules:
    """Parameters for threshold policies based on error counts rather than payment amounts."""

    false_positive_cost: float = 1.0
    false_negative_cost: float = 1.0
    max_fpr: float = 0.05
    min_precision: float = 0.5


@dataclass(frozen=True)
class PromotionPolicy:
    """Calibration, threshold and evaluation settings applied to the selected run before publishing."""

    threshold_policy: str
    calibration: str
    economics: Economics
    threshold_rules: ThresholdRules
    segment_columns: tuple[str, ...]
    min_segment_support: int
    bootstrap_resamples: int
    bootstrap_alpha: float
    stability_days: int
    bootstrap_resolution: int = 1000

    def __post_init__(self) -> None:
        if self.threshold_policy not in (PROFIT_POLICY, *COUNT_POLICIES):
            raise ConfigError(f"unknown threshold policy {self.threshold_policy!r}")
        if self.calibration not in CALIBRATIONS:
            raise ConfigError(f"calibration must be one of {CALIBRATIONS}")

    @classmethod
    def load(cls, version: str = "v1", root: str | None = None) -> Self:
        settings = read_settings("promotion", version, root)
        return record(
            cls,
            settings,
            economics=record(Economics, settings.get("economics", {})),
            threshold_rules=record(ThresholdRules, settings.get("threshold_rules", {})),
        )
