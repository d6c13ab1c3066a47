"""No-skill baseline and logistic regression models."""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from typing import Self

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.errors import UnfitData
from riskframe.functions.numeric import chunked_sum, sigmoid
from riskframe.functions.sql import array_of, literal, to_named_columns
from riskframe.models.base import Model, TrainingData
from riskframe.operators.runs.importance import COEFFICIENT

CONSTANT_FEATURE_TOLERANCE = 1e-9

# MLlib caches partitions uncompressed, so a single Parquet input split can expand to gigabytes.
MOST_ROWS_PER_TASK = 500_000


@dataclass(frozen=True)
class PriorSettings:
    """Empty settings; the baseline has no hyperparameters."""


@dataclass(frozen=True)
class PriorModel(Model):
    """Baseline that predicts the TRAIN fraud rate for every payment."""

    prevalence: float

    @classmethod
    def fit(cls, data: TrainingData, settings: PriorSettings) -> Self:
        if not data.train_balance.n_rows:
            raise UnfitData("TRAIN is empty")
        return cls(data.train_balance.prevalence)

    def score(self, df: DataFrame, output: str) -> DataFrame:
        return df.select("*", *to_named_columns(**{output: literal(self.prevalence)}))

    def export(self, spark: SparkSession, folder: str) -> dict:
        return asdict(self)

    @classmethod
    def restore(cls, spark: SparkSession, folder: str, state: dict) -> Self:
        return cls(**state)


@dataclass(frozen=True)
class LogisticSettings:
    """Hyperparameters for minimising |w|^2 / 2 plus ``inverse_penalty`` times the summed log loss."""

    inverse_penalty: float = 1.0
    max_iterations: int = 1000
    balanced: bool = True


@dataclass(frozen=True)
class LogisticModel(Model):
    """L2-regularised logistic regression that scores with a plain column expression."""

    coefficients: list[float]
    intercept: float
    iterations: int = 0

    @classmethod
    def fit(cls, data: TrainingData, settings: LogisticSettings) -> Self:
        balance = data.train_balance
        balance.require(1, "TRAIN")
        weight = balance.balanced_weight() if settings.balanced else "1D"
        features_col = array_to_vector(F.expr(_zero_constant_features(data))).alias(
            "features"
        )
        train_df = _limit_partition_size(data).select(
            features_col, *to_named_columns(label="y_true", weight=weight)
        )
        # MLlib regularises the mean loss, and the sample weights sum to the row count.
        model = LogisticRegression(
            weightCol="weight",
            regParam=1 / (settings.inverse_penalty * balance.n_rows),
            standardization=False,
            maxIter=settings.max_iterations,
            tol=1e-10,
        ).fit(train_df)
        return cls(
            model.coefficients.toArray().tolist(),
            model.intercept,
            model.summary.totalIterations,
        )

    def score(self, df: DataFrame, output: str) -> DataFrame:
        inputs = [f"features[{i}]" for i in range(len(self.coefficients))]
        return df.select("*", *to_named_columns(**{output: self.probability(inputs)}))

    def probability(self, inputs: Sequence[str]) -> str:
        """Return a SQL expression that computes the predicted probability from ``inputs``."""
        terms = (
            f"{literal(w)} * {x}"
            for w, x in zip(self.coefficients, inputs, strict=True)
        )
        return sigmoid(chunked_sum([literal(self.intercept), *terms]))

    def details(self, epoch: str) -> dict:
        return {"iterations": self.iterations}

    def feature_weights(self) -> tuple[str, list[float]]:
        return COEFFICIENT, self.coefficients

    def export(self, spark: SparkSession, folder: str) -> dict:
        return asdict(self)

    @classmethod
    def restore(cls, spark: SparkSession, folder: str, state: dict) -> Self:
        return cls(**state)


def _limit_partition_size(data: TrainingData) -> DataFrame:
    """Split every TRAIN partition into as many slices as the largest needs to fit the per-task row limit.

    Each slice is a separate filtered scan, because MLlib would execute a shuffle three times.
    """
    if data.train_balance.n_rows <= MOST_ROWS_PER_TASK:
        return data.train
    (max_partition_rows,) = (
        data.train.groupBy(F.spark_partition_id())
        .count()
        .selectExpr("max(count)")
        .first()
    )
    n_slices = math.ceil(max_partition_rows / MOST_ROWS_PER_TASK)
    slices = (
        data.train.filter(f"pmod(xxhash64(payment_id), {n_slices}) = {i}")
        for i in range(n_slices)
    )
    return reduce(DataFrame.union, slices)


def _zero_constant_features(data: TrainingData) -> str:
    """Return a SQL feature array with constant features set to zero, which is also their optimal coefficient.

    MLlib divides by each feature's standard deviation, and fails to converge if that is only rounding error.
    """
    inputs = [f"features[{i}]" for i in range(len(data.feature_names))]
    ranges = data.train.selectExpr(*(f"max({x}) - min({x})" for x in inputs)).first()
    return array_of(
        x if span > CONSTANT_FEATURE_TOLERANCE else "0D"
        for x, span in zip(inputs, ranges, strict=True)
    )
