"""I/O helpers for small files and output folders on any Hadoop-compatible file system.

Jobs never overwrite a table or a JSON document. They write to a new folder and then publish a new
version of the document that points to it, so an interrupted job leaves the previous result in effect.
"""

import json
import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession


def hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def is_folder(spark: SparkSession, path: str) -> bool:
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.isDirectory(jvm_path)


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, jvm_path = hadoop_path(spark, path)
    file_system.mkdirs(jvm_path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern."""
    file_system, jvm_path = hadoop_path(spark, pattern)
    return bool(file_system.globStatus(jvm_path))


def find(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, jvm_path = hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(jvm_path) or ()
    )


def unique_name(label: str) -> str:
    """Return a unique folder name built from the label, a UTC timestamp and a random suffix."""
    return f"{label}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    file_system, jvm_path = hadoop_path(spark, path)
    stream = file_system.create(jvm_path)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a UTF-8 file, or return None if it does not exist."""
    file_system, jvm_path = hadoop_path(spark, path)
    if not file_system.exists(jvm_path):
        return None
    stream = file_system.open(jvm_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: dict) -> None:
    """Write a JSON document, serializing dates and timestamps as ISO 8601 strings."""
    text = json.dumps(document, indent=2, default=lambda value: value.isoformat())
    write_text(spark, path, text + "\n")


def read_json(spark: SparkSession, path: str) -> dict | None:
    """Read a JSON document, or return None if it is missing or malformed, e.g. after a partial write."""
    text = read_text(spark, path)
    try:
        return json.loads(text) if text else None
    except json.JSONDecodeError:
        return None


def publish_json(spark: SparkSession, stem: str, document: dict) -> None:
    """Write the next version of a JSON document as ``<stem>.<version>.<random>.json``."""
    existing_paths = find(spark, f"{stem}.*.*.json")
    version = int(existing_paths[-1].split(".")[-3]) + 1 if existing_paths else 1
    write_json(spark, f"{stem}.{version:09d}.{uuid.uuid4().hex[:8]}.json", document)


def read_published_json(spark: SparkSession, stem: str) -> dict | None:
    """Return the latest complete version, or None. An unversioned ``<stem>.json`` counts as the oldest."""
    paths = [*reversed(find(spark, f"{stem}.*.*.json")), f"{stem}.json"]
    return next(filter(None, (read_json(spark, path) for path in paths)), None)


def write_table(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a new Parquet table and read it back with the same columns and types."""
    rows.write.partitionBy(*partition_by).parquet(path)
    stored_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return stored_df.select(rows.columns) if partition_by else stored_df


def write_csv(rows: DataFrame, path: str) -> None:
    """Write CSV files with headers to a new folder, preserving string values exactly."""
    rows.write.csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
