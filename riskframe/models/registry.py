"""Model registry: resolve models and their settings by name, and train, save and load them."""

import threading
from collections import defaultdict
from dataclasses import asdict, dataclass
from functools import partial
from typing import Self

from pyspark.sql import SparkSession

from riskframe.concurrency import run_in_parallel
from riskframe.config.loading import read_settings, record
from riskframe.errors import ConfigError, MissingArtifact
from riskframe.models.base import Model, TrainingData
from riskframe.models.boosting import BoostedTrees, BoostingSettings
from riskframe.models.ensembles import (
    Ensemble,
    EnsembleSettings,
    StackingEnsemble,
    VotingEnsemble,
)
from riskframe.models.linear import (
    LogisticModel,
    LogisticSettings,
    PriorModel,
    PriorSettings,
)
from riskframe.models.network import EpochCallback, Network, NetworkSettings
from riskframe.sources.storage import read_json, write_json

# Model version -> model name -> (model class, settings dataclass that validates its hyperparameters).
MODEL_VERSIONS = {
    "v1": {
        "dummy": (PriorModel, PriorSettings),
        "logistic_regression": (LogisticModel, LogisticSettings),
        "gradient_boosting": (BoostedTrees, BoostingSettings),
        "hist_gradient_boosting": (BoostedTrees, BoostingSettings),
        "early_stopped_boosting": (BoostedTrees, BoostingSettings),
        "mlp": (Network, NetworkSettings),
        "dcnv2": (Network, NetworkSettings),
    }
}

_MODEL_CLASSES = {
    cls.__name__: cls
    for models in MODEL_VERSIONS.values()
    for cls, _ in models.values()
}

# Each fit caches its own copy of TRAIN, so all trainers and ensembles in an application share one limit.
MAX_CONCURRENT_FITS = 6
_fit_semaphore = threading.BoundedSemaphore(MAX_CONCURRENT_FITS)


@dataclass(frozen=True)
class Recipes:
    """A model version paired with a versioned set of hyperparameters."""

    model_version: str
    hyperparameters: dict[str, dict]

    @classmethod
    def load(
        cls, model_version: str, hyperparameters_version: str, root: str | None = None
    ) -> Self:
        if model_version not in MODEL_VERSIONS:
            raise ConfigError(f"unknown model version {model_version!r}")
        return cls(
            model_version,
            read_settings("hyperparameters", hyperparameters_version, root),
        )

    def resolve(self, name: str) -> tuple[type[Model], object]:
        """Return a model's class and validated settings. Networks and ensembles cannot be ensemble members."""
        models = MODEL_VERSIONS[self.model_version]
        if name not in models or name not in self.hyperparameters:
            available = sorted(models.keys() & self.hyperparameters.keys())
            raise ConfigError(
                f"unknown model {name!r}; available: {', '.join(available)}"
            )
        model_cls = models[name][0]
        settings = record(models[name][1], self.hyperparameters[name])
        for member in getattr(settings, "members", ()):
            if member in models and issubclass(models[member][0], Network | Ensemble):
                raise ConfigError(f"{member} cannot be a member of {name}")
            self.resolve(member)
        return model_cls, settings

    def describe(self, name: str) -> dict:
        """Return all of a model's settings, including defaults and the settings of its members."""
        settings = asdict(self.resolve(name)[1])
        members = {
            member: self.describe(member) for member in settings.get("members", ())
        }
        return settings | ({"members": members} if members else {})


class Trainer:
    """Fits models on one dataset and caches them so that ensembles can share members."""

    def __init__(self, data: TrainingData, specs: Recipes):
        self.data, self.recipes = data, specs
        self._fitted: dict[str, Model] = {}
        self._locks: dict[str, threading.Lock] = defaultdict(threading.Lock)

    def fit(self, name: str, callback: EpochCallback | None = None) -> Model:
        """Return the fitted model, blocking if another thread is already training it.

        Networks are always retrained and invoke ``callback`` after each epoch. Other models invoke it once.
        """
        model_cls, settings = self.recipes.resolve(name)
        if model_cls is Network:
            with _fit_semaphore:
                return Network.fit(self.data, settings, callback)
        with self._locks[name]:
            if name not in self._fitted:
                self._fitted[name] = self._fit_once(model_cls, settings)
        if callback:
            callback(self._fitted[name])
        return self._fitted[name]

    def _fit_once(self, model_cls: type[Model], settings: object) -> Model:
        if issubclass(model_cls, Ensemble):
            return model_cls.fit(
                self.data, settings, partial(self._fit_members, settings)
            )
        with _fit_semaphore:
            return model_cls.fit(self.data, settings)

    def _fit_members(
        self, settings: EnsembleSettings, data: TrainingData
    ) -> dict[str, Model]:
        if data is not self.data:
            # Hold one permit per fold at a time, or the last folds would queue, then run alone on few cores.
            trainer = Trainer(data, self.recipes)
            return {name: trainer.fit(name) for name in settings.members}
        fit_tasks = [partial(self.fit, name) for name in settings.members]
        return dict(
            zip(
                settings.members,
                run_in_parallel(data.train.sparkSession, fit_tasks),
                strict=True,
            )
        )


def save_model(
    spark: SparkSession, model: Model, feature_names: list[str], folder: str
) -> None:
    """Save a model and any members. ``model.json`` is written last as the completion marker."""
    members = model.members if isinstance(model, Ensemble) else {}
    run_in_parallel(
        spark,
        [
            partial(save_model, spark, m, feature_names, f"{folder}/{name}")
            for name, m in members.items()
        ],
    )
    manifest = {
        "kind": type(model).__name__,
        "feature_names": feature_names,
        "members": [*members],
    }
    write_json(
        spark, f"{folder}/model.json", manifest | {"state": model.export(spark, folder)}
    )


def load_model(spark: SparkSession, folder: str) -> Model:
    """Load a model of any type written by ``save_model``."""
    manifest = read_json(spark, f"{folder}/model.json")
    if manifest is None:
        raise MissingArtifact(f"no model in {folder}")
    state = manifest["state"]
    member_names = manifest["members"]
    if member_names:
        members = run_in_parallel(
            spark,
            [partial(load_model, spark, f"{folder}/{name}") for name in member_names],
        )
        state["members"] = dict(zip(member_names, members, strict=True))
    return _MODEL_CLASSES[manifest["kind"]].restore(spark, folder, state)
