"""Settings for exploratory data analysis: column profiling and per-feature analyst assessments."""

from dataclasses import dataclass
from typing import Self

from riskframe.config.loading import read_settings, record


@dataclass(frozen=True)
class ExplorationSettings:
    """Columns grouped by profile type, profiling thresholds and analyst assessments."""

    numeric: tuple[str, ...]
    categorical: tuple[str, ...]
    segments: tuple[str, ...]
    deciles: tuple[str, ...]
    market: str
    entity: str
    recent_days: int
    top_markets: int
    min_support: int
    default_verdict: dict[str, str]
    verdicts: dict[str, dict[str, str]]

    @classmethod
    def load(cls, version: str = "v1", root: str | None = None) -> Self:
        return record(cls, read_settings("exploration", version, root))

    def verdict(self, feature: str) -> dict[str, str]:
        """Return the analyst's ``decision`` and ``risk`` for a feature, falling back to the defaults."""
        return self.default_verdict | self.verdicts.get(feature, {})
