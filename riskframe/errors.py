"""Exceptions for expected job failures."""


class RiskframeError(Exception):
    """Base class for expected errors, so callers can distinguish them from unexpected failures."""


class ConfigError(RiskframeError):
    """A setting is unknown, incomplete or not allowed."""


class UnfitData(RiskframeError):
    """The data is unsuitable for the job, e.g. a split is empty or has only one class."""


class MissingArtifact(RiskframeError):
    """A dataset, feature cache, run or bundle expected from an upstream job is missing."""


class ParityError(RiskframeError):
    """A saved model or calibrator does not reproduce the original's output."""
