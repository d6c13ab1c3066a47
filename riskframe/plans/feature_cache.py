"""Cache of model-ready features, fitted once on TRAIN and shared by all runs with the same inputs."""

from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from functools import cache, cached_property, partial
from importlib.resources import files

from pyspark.sql import DataFrame

from riskframe import __version__
from riskframe.concurrency import run_in_parallel
from riskframe.config import FeatureSet
from riskframe.errors import MissingArtifact, UnfitData
from riskframe.functions.sql import is_in, to_named_columns, quoted
from riskframe.models.base import TrainingData
from riskframe.operators.features.categories import fold_expr
from riskframe.operators.features.fitted import FittedFeatures
from riskframe.operators.features.fitting import fit_features
from riskframe.operators.fingerprint import digest
from riskframe.operators.splitting import SPLITS, TRAIN, VALID
from riskframe.plans.dataset import Dataset
from riskframe.plans.workspace import Workspace
from riskframe.sources.feature_matrix import FeatureMatrix
from riskframe.sources.storage import (
    publish_json,
    read_published_json,
    unique_name,
    write_table,
)


@dataclass(frozen=True)
class FeatureCache:
    """A fully built feature cache. ``reused`` is True on a cache hit."""

    workspace: Workspace
    metadata: dict
    reused: bool

    @property
    def cache_id(self) -> str:
        return self.metadata["cache_id"]

    @property
    def folder(self) -> str:
        cache_root = self.workspace.cache_folder(
            self.metadata["feature_version"], self.cache_id
        )
        return f"{cache_root}/{self.metadata['build']}"

    @cached_property
    def features(self) -> FittedFeatures:
        return FittedFeatures.load(self.workspace.spark, f"{self.folder}/features")

    @cached_property
    def table(self) -> DataFrame:
        """The cached table: row key, label, ``dataset_type`` and one column per transformed feature."""
        return self.workspace.spark.read.parquet(f"{self.folder}/matrix")

    def matrix(self, *splits: str) -> DataFrame:
        """Return ``payment_id``, ``dataset_type``, ``y_true`` and the ``features`` array for the given splits."""
        contract = self.workspace.contract
        columns = {
            "payment_id": quoted(contract.row_key),
            "y_true": quoted(contract.target),
        }
        return self.table.filter(is_in("dataset_type", splits)).select(
            "dataset_type", *to_named_columns(**columns, features=self.features.vector)
        )

    def named_matrix(self, *splits: str) -> FeatureMatrix:
        """Return the matrix for the given splits with its feature names, as a bundle expects."""
        return FeatureMatrix(self.matrix(*splits), self.features.names)

    def check(self) -> None:
        """Read back every split and raise if its row count does not match the metadata."""
        for split, stats in _compute_split_stats(
            self.matrix(*SPLITS), "y_true"
        ).items():
            if stats["n_rows"] != self.metadata["splits"][split]["n_rows"]:
                raise MissingArtifact(
                    f"{split} of feature cache {self.cache_id} is damaged; force a rebuild"
                )

    def training_data(self, seed: int) -> TrainingData:
        """Return the TRAIN and VALID splits in the format that models expect."""
        train_df, valid_df = (
            self.matrix(split).drop("dataset_type") for split in (TRAIN, VALID)
        )
        return TrainingData(train_df, valid_df, self.features.names, seed)


def find_feature_cache(
    workspace: Workspace, dataset: Dataset, features: FeatureSet
) -> FeatureCache:
    """Open the cache that exactly matches this data, split, configuration and code version."""
    return open_feature_cache(
        workspace, features.version, _cache_id(workspace, dataset, features)
    )


def open_feature_cache(
    workspace: Workspace, feature_version: str, cache_id: str
) -> FeatureCache:
    """Open a cache by ID, such as the one that a run was trained on."""
    cache_root = workspace.cache_folder(feature_version, cache_id)
    metadata = read_published_json(workspace.spark, f"{cache_root}/metadata")
    if metadata is None:
        raise MissingArtifact(
            f"no feature cache {feature_version}/{cache_id}; build it first"
        )
    return FeatureCache(workspace, metadata, reused=True)


def build_feature_cache(
    workspace: Workspace, dataset: Dataset, features: FeatureSet, *, force: bool = False
) -> FeatureCache:
    """Reuse the matching cache, or fit on TRAIN, transform all splits and store them.

    The metadata is written last, so an interrupted build is treated as a cache miss.
    """
    spark = workspace.spark
    contract = workspace.contract
    features.check(contract)
    cache_id = _cache_id(workspace, dataset, features)
    cache_root = workspace.cache_folder(features.version, cache_id)
    if not force and (metadata := read_published_json(spark, f"{cache_root}/metadata")):
        return FeatureCache(workspace, metadata, reused=True)

    split_stats = _compute_split_stats(dataset.rows, contract.target)
    if not split_stats[TRAIN]["n_rows"]:
        raise UnfitData("TRAIN is empty")
    fitted = fit_features(dataset.split(TRAIN), features.enabled, contract)
    fold = f"if(dataset_type = '{TRAIN}', {fold_expr(contract.row_key)}, NULL)"
    build_id = unique_name("build")

    def write_split(split: str) -> None:
        # A single partitioned write would sort all the wide rows first, and spill on large datasets.
        features_df = fitted.transform(
            dataset.split(split), [contract.row_key, contract.target], fold
        )
        write_table(features_df, f"{cache_root}/{build_id}/matrix/dataset_type={split}")

    save_state = partial(fitted.save, spark, f"{cache_root}/{build_id}/features")
    run_in_parallel(
        spark, [*(partial(write_split, split) for split in SPLITS), save_state]
    )
    input_schema = {
        f.name: {"type": contract.column(f.name).type, "role": f.role}
        for f in features.enabled
    }
    metadata = {
        "cache_id": cache_id,
        "feature_version": features.version,
        "build": build_id,
        "created_at": datetime.now(UTC),
        "dataset_hash": dataset.content_hash,
        "splits": split_stats,
        "n_features": len(fitted.names),
        "feature_names": fitted.names,
        "input_schema": input_schema,
    }
    publish_json(spark, f"{cache_root}/metadata", metadata)
    return FeatureCache(
        workspace, read_published_json(spark, f"{cache_root}/metadata"), reused=False
    )


def _compute_split_stats(df: DataFrame, label: str) -> dict[str, dict]:
    stats_expr = f"struct(count(*) AS n_rows, avg({quoted(label)}) AS prevalence)"
    split_stats = (
        df.groupBy("dataset_type").agg(*to_named_columns(figures=stats_expr)).collect()
    )
    defaults = {split: {"n_rows": 0, "prevalence": None} for split in SPLITS}
    return defaults | {split: stats.asDict() for split, stats in split_stats}


def _cache_id(workspace: Workspace, dataset: Dataset, features: FeatureSet) -> str:
    settings = asdict(workspace.contract), asdict(features)
    return digest(
        dataset.content_hash, *settings, _code_version(), workspace.spark.version
    )[:16]


@cache
def _code_version() -> str:
    """Hash the package version and transform source code, so that changes invalidate the cache."""
    packages = (files("riskframe.operators.features"), files("riskframe.functions"))
    sources = [
        file
        for package in packages
        for file in package.iterdir()
        if file.name.endswith(".py")
    ]
    return digest(
        __version__, sorted(file.read_text(encoding="utf-8") for file in sources)
    )
