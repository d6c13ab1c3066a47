"""A model-ready feature table and its feature names."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from riskframe.errors import ConfigError, MissingArtifact
from riskframe.functions.sql import array_of
from riskframe.sources.storage import read_json, write_json, write_table


@dataclass(frozen=True)
class FeatureMatrix:
    """A DataFrame with a ``features`` array column whose elements correspond to ``names``."""

    rows: DataFrame
    names: Sequence[str]

    def arranged(self, names: Sequence[str]) -> DataFrame:
        """Return the rows with ``features`` restricted to the given names, in the given order."""
        index_by_name = {name: index for index, name in enumerate(self.names)}
        if missing := [name for name in names if name not in index_by_name]:
            raise ConfigError(f"the feature table lacks the model's inputs {missing}")
        features_expr = array_of(f"features[{index_by_name[name]}]" for name in names)
        return self.rows.selectExpr(
            "* EXCEPT (features)", f"{features_expr} AS features"
        )

    def save(self, folder: str) -> None:
        """Write the table partitioned by ``dataset_type``. Metadata is written last to mark it complete."""
        write_table(self.rows, f"{folder}/rows", "dataset_type")
        metadata = {
            "feature_names": list(self.names),
            "schema": self.rows.schema.toDDL(),
        }
        write_json(self.rows.sparkSession, f"{folder}/matrix.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a feature table written by ``save``."""
        metadata = read_json(spark, f"{folder}/matrix.json")
        if metadata is None:
            raise MissingArtifact(f"no feature table in {folder}")
        return cls(
            spark.read.schema(metadata["schema"]).parquet(f"{folder}/rows"),
            metadata["feature_names"],
        )
