"""Ensembles that combine the predicted probabilities of several member models."""

from abc import abstractmethod
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass, replace
from functools import partial, reduce
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from riskframe.concurrency import run_in_parallel
from riskframe.errors import ConfigError
from riskframe.functions.sql import array_of, literal, to_named_columns, quoted
from riskframe.models.base import Model, TrainingData
from riskframe.models.linear import LogisticModel, LogisticSettings
from riskframe.operators.evaluation.ranking import ranking_metrics
from riskframe.operators.ordering import number_rows
from riskframe.operators.reshape import unpivot
from riskframe.sources.scratch import materialize

Members = Mapping[str, Model]
FitMembers = Callable[[TrainingData], Members]


@dataclass(frozen=True)
class EnsembleSettings:
    """Member model names and the number of cross-validation folds used for stacking."""

    members: tuple[str, ...]
    folds: int = 5

    def __post_init__(self) -> None:
        if not self.members or self.folds < 2:
            raise ConfigError("an ensemble needs members and at least two folds")


@dataclass(frozen=True)
class Ensemble(Model):
    """Base class for models that blend the probabilities of fitted members."""

    members: Members

    @abstractmethod
    def blend(self, probabilities: list[str]) -> str:
        """Return a SQL expression that combines the member probabilities into one."""

    def score_with_members(self, df: DataFrame, output: str) -> DataFrame:
        """Add a probability column named after each member, plus the blended ``output`` column."""
        blend_expr = self.blend([*map(quoted, self.members)])
        return _with_member_scores(df, self.members).select(
            "*", *to_named_columns(**{output: blend_expr})
        )

    def score(self, df: DataFrame, output: str) -> DataFrame:
        return self.score_with_members(df, output).drop(*self.members)


@dataclass(frozen=True)
class VotingEnsemble(Ensemble):
    """Soft-voting ensemble that weights each member by its average precision on VALID."""

    weights: dict[str, float]

    @classmethod
    def fit(
        cls, data: TrainingData, settings: EnsembleSettings, fit_members: FitMembers
    ) -> Self:
        data.valid_balance.require(1, "VALID")
        members = fit_members(data)
        scores_df = unpivot(
            _with_member_scores(data.valid, members),
            {name: quoted(name) for name in members},
            ["y_true"],
            name="member",
            value="y_score",
        )
        ap_scores = dict(
            ranking_metrics(scores_df, ["member"])
            .select("member", "average_precision")
            .collect()
        )
        return cls(members, {name: ap_scores[name] for name in members})

    def blend(self, probabilities: list[str]) -> str:
        votes = zip(self.weights.values(), probabilities, strict=True)
        weighted_sum = " + ".join(
            f"{literal(weight)} * {probability}" for weight, probability in votes
        )
        return f"least(({weighted_sum}) / {literal(sum(self.weights.values()))}, 1D)"

    def details(self, epoch: str) -> dict:
        return {"voting_weights": self.weights}

    def export(self, spark: SparkSession, folder: str) -> dict:
        return {"weights": self.weights}

    @classmethod
    def restore(cls, spark: SparkSession, folder: str, state: dict) -> Self:
        return cls(**state)


@dataclass(frozen=True)
class StackingEnsemble(Ensemble):
    """Ensemble with a logistic regression meta-learner fitted on the members' out-of-fold predictions."""

    combiner: LogisticModel

    @classmethod
    def fit(
        cls, data: TrainingData, settings: EnsembleSettings, fit_members: FitMembers
    ) -> Self:
        data.train_balance.require(settings.folds, "TRAIN")
        folds_df = stratified_folds(data.train, settings.folds, data.seed)
        # The folds run concurrently and share the cluster, so each uses fewer, longer tasks.
        base_data = replace(data, core_share=data.core_share / settings.folds)
        fold_datasets = [
            replace(base_data, train=folds_df.filter(f"fold <> {n}"))
            for n in range(settings.folds)
        ]
        members, *members_by_fold = run_in_parallel(
            folds_df.sparkSession,
            [partial(fit_members, dataset) for dataset in (data, *fold_datasets)],
        )
        features = array_of(map(quoted, members))
        out_of_fold_dfs = [
            _with_member_scores(
                folds_df.filter(f"fold = {n}"), fold_members
            ).selectExpr("payment_id", "y_true", f"{features} AS features")
            for n, fold_members in enumerate(members_by_fold)
        ]
        predictions_df = materialize(reduce(DataFrame.union, out_of_fold_dfs))
        combiner_data = replace(data, train=predictions_df, feature_names=list(members))
        return cls(
            members, LogisticModel.fit(combiner_data, LogisticSettings(balanced=False))
        )

    @property
    def weights(self) -> dict[str, float]:
        return dict(zip(self.members, self.combiner.coefficients, strict=True))

    def blend(self, probabilities: list[str]) -> str:
        return self.combiner.probability(probabilities)

    def details(self, epoch: str) -> dict:
        return {"stacking_meta_coefficients": self.weights}

    def export(self, spark: SparkSession, folder: str) -> dict:
        return {"combiner": asdict(self.combiner)}

    @classmethod
    def restore(cls, spark: SparkSession, folder: str, state: dict) -> Self:
        return cls(state["members"], LogisticModel(**state["combiner"]))


def stratified_folds(df: DataFrame, n_folds: int, seed: int) -> DataFrame:
    """Add a stratified ``fold`` column by assigning each class's rows round-robin in seeded random order."""
    sort_keys = [f"xxhash64('folds', {seed}, payment_id)", "payment_id"]
    numbered_df = number_rows(df, ["y_true"], sort_keys, "turn")
    return materialize(
        numbered_df.selectExpr(*df.columns, f"int(turn % {n_folds}) AS fold")
    )


def _with_member_scores(df: DataFrame, members: Members) -> DataFrame:
    for name, member in members.items():
        df = member.score(df, name)
    return df
