"""Storage layout for the artifacts shared between jobs."""

from dataclasses import dataclass
from functools import cached_property
from typing import Self
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from riskframe.config import DataContract
from riskframe.errors import MissingArtifact
from riskframe.sources.score_log import ScoreLog
from riskframe.sources.scratch import create_scratch_folder
from riskframe.sources.storage import glob_exists, unique_name
from riskframe.sources.tables import SCHEMAS


@dataclass(frozen=True)
class Workspace:
    """A root folder on shared storage, with an optional local folder of additional config versions."""

    spark: SparkSession
    root: str
    config_root: str | None = None
    data_version: str = "v1"

    @classmethod
    def temporary(cls, spark: SparkSession) -> Self:
        """Create an empty workspace in the session's shared scratch space."""
        return cls(spark, create_scratch_folder(spark, "workspace"))

    @cached_property
    def contract(self) -> DataContract:
        return DataContract.load(self.data_version, self.config_root)

    @property
    def dataset_folder(self) -> str:
        return f"{self.root}/dataset"

    @property
    def score_log(self) -> ScoreLog:
        return ScoreLog(self.spark, f"{self.root}/scores")

    @property
    def current_promotion(self) -> str:
        """Path prefix of the published document that points to the production bundle."""
        return f"{self.root}/promoted/current"

    def new_folder(self, subfolder: str) -> str:
        """Return a unique folder path for one job's output, such as a batch of decisions."""
        return f"{self.root}/{subfolder}/{unique_name('job')}"

    def cache_folder(self, feature_version: str, cache_id: str) -> str:
        return f"{self.root}/features/{feature_version}/{cache_id}"

    def run_folder(self, run_id: str) -> str:
        return f"{self.root}/runs/{_folder_name(run_id)}"

    def promotion_folder(self, run_id: str) -> str:
        return f"{self.root}/promoted/{_folder_name(run_id)}"

    def runs(self) -> DataFrame:
        """Read the metadata of all completed runs."""
        reader = self.spark.read.schema(
            f"{SCHEMAS['runs']}, dataset_hash string, inputs_hash string"
        )
        return reader.json(self._run_files("metadata.json"), multiLine=True).dropna(
            subset="run_id"
        )

    def histories(self) -> DataFrame:
        """Read each run's training history as ``history_json``."""
        return self.spark.read.text(
            self._run_files("history.json"), wholetext=True
        ).selectExpr(
            "url_decode(url_decode(split_part(_metadata.file_path, '/', -2))) AS run_id",
            "value AS history_json",
        )

    def weights(self) -> DataFrame:
        """Read the feature weights of all runs whose models expose them."""
        return self.spark.read.schema(SCHEMAS["run_weights"]).parquet(
            self._run_files("weights")
        )

    def _run_files(self, artifact_name: str) -> str:
        pattern = f"{self.root}/runs/*/{artifact_name}"
        if not glob_exists(self.spark, pattern):
            raise MissingArtifact(f"no run in {self.root} has {artifact_name}")
        return pattern


def _folder_name(run_id: str) -> str:
    """Percent-encode an arbitrary run ID as a single safe path segment."""
    return quote(run_id, safe="").replace(".", "%2E")
