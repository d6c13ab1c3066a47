"""Read a data folder's input tables, each stored as ``<name>.parquet``, with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.config import DataContract
from riskframe.sources.storage import is_folder

SCHEMAS = {
    "payments": DataContract.load().schema,
    "extract_lines": "file_name string, line_no bigint, line_text string",
    "score_requests": "request_id bigint, received_at timestamp_ntz, payload string",
    "runs": """run_id string, model string, model_version string, hyperparameters_version string,
        feature_version string, random_state bigint, feature_cache_id string,
        hyperparameters string, created_at timestamp_ntz""",
    "run_histories": "run_id string, history_json string",
    "run_weights": "run_id string, feature string, weight_kind string, weight double",
    "run_scores": """run_id string, epoch string, split string, payment_id bigint, y_true bigint,
        y_score double, export_score double""",
    "bundle_features": """feature string, input_column string, kind string, fallback double,
        low double, high double, centre double, spread double""",
    "bundle_codes": "feature string, category string, coded_as double",
    "bundle_trees": """tree_id bigint, node_features array<string>, node_cuts array<double>,
        leaf_margins array<double>""",
    "bundle_weights": "feature string, weight double",
    "bundle_inputs": """position int, name string, type string, null_tolerance double, minimum double,
        maximum double, values array<double>""",
    "bundle_rule": """threshold double, method string, slope double, intercept double, lowest double,
        highest double, values array<double>""",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table stored as a single Parquet file or a folder of Parquet files."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a table as a stream of its existing and newly arriving files."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    path = f"{folder}/{name}.parquet"
    # The file source requires a folder or a glob, so a single file is passed as a glob.
    return reader.parquet(
        path if is_folder(spark, path) else f"{folder}/{{{name}}}.parquet"
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work.

    A table with at most one partition per core may be a single row group. Larger tables are unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() <= parallelism else df
    )
