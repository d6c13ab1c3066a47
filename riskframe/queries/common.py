"""The packaged settings, and the declaration of what a query returns."""

import logging
from collections.abc import Callable
from functools import wraps
from typing import Concatenate

from pyspark.sql import DataFrame, SparkSession

from riskframe.config import (
    DataContract,
    ExplorationSettings,
    FeatureSet,
    MetricSettings,
    PromotionPolicy,
)
from riskframe.errors import UnfitData
from riskframe.functions.sql import to_named_columns, quoted
from riskframe.operators.reshape import constant_table
from riskframe.session import apply_jit_method_limit
from riskframe.sources.scratch import create_scratch_folder
from riskframe.sources.storage import write_csv, write_table

log = logging.getLogger(__name__)

Query = Callable[Concatenate[SparkSession, str, ...], DataFrame]

CONTRACT = DataContract.load()
FEATURES = FeatureSet.load()
METRICS = MetricSettings.load()
POLICY = PromotionPolicy.load()
EXPLORATION = ExplorationSettings.load()
SEED = 42


def output_schema(schema: str) -> Callable[[Query], Query]:
    """Declare a query's columns. Data that cannot carry the job gives a warning and no rows."""
    columns = dict(field.replace("`", "").split() for field in schema.split(","))
    typed = {
        name: f"CAST({quoted(name)} AS {data_type})"
        for name, data_type in columns.items()
    }

    def declare(query: Query) -> Query:
        @wraps(query)
        def run(spark: SparkSession, folder: str, **options: object) -> DataFrame:
            try:
                return query(apply_jit_method_limit(spark), folder, **options).select(
                    to_named_columns(**typed)
                )
            except UnfitData as reason:
                log.warning("%s gives no rows: %s", query.__name__, reason)
                return constant_table(spark, [], schema)

        return run

    return declare


def stored(rows: DataFrame, label: str, *, also_csv: bool = False) -> DataFrame:
    """Keep a result as a table in a new scratch folder, and continue from the stored rows."""
    folder = create_scratch_folder(rows.sparkSession, label)
    table = write_table(rows, f"{folder}/table")
    if also_csv:
        write_csv(table, f"{folder}/csv")
    log.info("stored %s", folder)
    return table
