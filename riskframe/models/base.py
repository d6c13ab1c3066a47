"""Shared training data containers and the base interface for fitted models."""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from riskframe.errors import UnfitData
from riskframe.functions.sql import literal
from riskframe.operators.profiling.overview import class_counts
from riskframe.operators.runs.histories import FINAL_EPOCH
from riskframe.sources.scratch import checkpoint


@dataclass(frozen=True)
class ClassBalance:
    """Row counts per class, and sample weights that balance the two classes."""

    legitimate: int
    frauds: int

    @classmethod
    def of(cls, df: DataFrame, label: str = "y_true") -> Self:
        n_rows, n_frauds = class_counts(df, label)
        return cls(n_rows - n_frauds, n_frauds)

    @property
    def n_rows(self) -> int:
        return self.legitimate + self.frauds

    @property
    def prevalence(self) -> float | None:
        return self.frauds / self.n_rows if self.n_rows else None

    @property
    def ratio(self) -> float:
        """Ratio of legitimate rows to fraud rows."""
        return max(self.legitimate, 1) / max(self.frauds, 1)

    def balanced_weight(self, label: str = "y_true") -> str:
        """Return a SQL expression for class-balanced weights that sum to the row count."""
        weights = (
            self.n_rows / (2 * max(count, 1))
            for count in (self.frauds, self.legitimate)
        )
        return f"if({label} = 1, {', '.join(map(literal, weights))})"

    def ratio_weight(self, label: str = "y_true") -> str:
        """Return a SQL expression that weights fraud rows by ``ratio`` and legitimate rows by 1."""
        return f"if({label} = 1, {literal(self.ratio)}, 1D)"

    def require(self, min_rows_per_class: int, split: str) -> None:
        """Raise ``UnfitData`` if either class has fewer than ``min_rows_per_class`` rows."""
        if min(self.legitimate, self.frauds) < min_rows_per_class:
            raise UnfitData(
                f"{split} needs {min_rows_per_class} or more rows of each class: {self}"
            )


@dataclass(frozen=True)
class TrainingData:
    """The TRAIN and VALID splits, with columns ``payment_id``, ``y_true`` and the ``features`` array.

    TEST is excluded to prevent leakage into training. ``core_share`` is the fraction of the cluster
    available to one fit when several run concurrently; it does not affect the fitted model.
    """

    train: DataFrame
    valid: DataFrame
    feature_names: list[str]
    seed: int
    core_share: float = 1.0

    @cached_property
    def train_balance(self) -> ClassBalance:
        return ClassBalance.of(self.train)

    @cached_property
    def valid_balance(self) -> ClassBalance:
        return ClassBalance.of(self.valid)

    @property
    def both(self) -> DataFrame:
        """Union of the training and validation rows, tagged with a ``split`` column."""
        train_df = self.train.selectExpr(
            "payment_id", "y_true", "features", "'train' AS split"
        )
        return train_df.union(
            self.valid.selectExpr(*train_df.columns[:-1], "'valid' AS split")
        )

    def sharded(self, df: DataFrame, n_shards: int) -> DataFrame:
        """Shuffle rows into balanced, checkpointed partitions by seeded hash, independent of file layout."""
        hashed_df = df.selectExpr("*", f"xxhash64({self.seed}, payment_id) AS _draw")
        return checkpoint(
            hashed_df.repartition(n_shards, "_draw")
            .sortWithinPartitions("_draw")
            .drop("_draw")
        )


class Model(ABC):
    """Base class for fitted models."""

    best_epoch: str = FINAL_EPOCH

    @abstractmethod
    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add ``output_col`` with the fraud probability predicted from each row's ``features``."""

    @abstractmethod
    def export(self, spark: SparkSession, model_dir: str) -> dict:
        """Write any large artifacts under ``model_dir`` and return the remaining JSON-serializable state."""

    @classmethod
    @abstractmethod
    def restore(cls, spark: SparkSession, model_dir: str, state: dict) -> Self:
        """Load a model saved by ``export``."""

    def details(self, epoch: str) -> dict:
        """Return metadata to record alongside an epoch's metrics in the training history."""
        return {}

    def feature_weights(self) -> tuple[str, list[float]] | None:
        """Return the weight type and one weight per feature, or None if the model exposes no weights."""
        return None


def as_matrix(list_array: pa.ListArray) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a NumPy matrix with one row per list."""
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def as_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a NumPy matrix to an Arrow list array; the inverse of ``as_matrix``."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )
