"""Intermediate results stored in the cluster's shared checkpoint folder to survive executor loss."""

import tempfile
import threading
from contextvars import ContextVar
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from riskframe.errors import ConfigError
from riskframe.sources.storage import hadoop_path, unique_name, write_table

_lock = threading.RLock()
_intermediate_folders: dict[str, str] = {}
_tracked_paths: ContextVar[list[str]] = ContextVar("recorded")


class IntermediateTableTracker:
    """Tracks the tables this thread materializes in a ``with`` block so they can be deleted early."""

    def __init__(self, spark: SparkSession):
        self._spark, self._paths = spark, []

    def __enter__(self) -> Self:
        self._token = _tracked_paths.set(self._paths)
        return self

    def __exit__(self, *_: object) -> None:
        _tracked_paths.reset(self._token)

    def free(self) -> None:
        """Delete the tracked tables. Anything derived from them must already be written or collected."""
        while self._paths:
            file_system, jvm_path = hadoop_path(self._spark, self._paths.pop())
            file_system.delete(jvm_path, True)


def shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may leave it unset."""
    sc = spark.sparkContext
    with _lock:
        root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        if root is None:
            if not sc.master.startswith("local"):
                raise ConfigError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            root = tempfile.mkdtemp(prefix="riskframe-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
    return root.rstrip("/")


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path on shared storage for a job with no explicit output folder."""
    return f"{shared_root(spark)}/riskframe/{unique_name(label)}"


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to a shared Parquet table and read it back, so it is computed only once.

    This truncates the lineage and lets downstream steps read only the columns they need.
    """
    path = f"{_intermediate_folder(df.sparkSession)}/{unique_name('table')}"
    _tracked_paths.get([]).append(path)
    return write_table(df, path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Truncate the lineage while preserving partitioning and row order, which seeded training relies on."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def _intermediate_folder(spark: SparkSession) -> str:
    """Get or create this application's intermediate folder, which is deleted on exit."""
    app_id = spark.sparkContext.applicationId
    with _lock:
        if app_id not in _intermediate_folders:
            folder = create_scratch_folder(spark, "intermediate")
            file_system, jvm_path = hadoop_path(spark, folder)
            file_system.mkdirs(jvm_path)
            file_system.deleteOnExit(jvm_path)
            _intermediate_folders[app_id] = folder
        return _intermediate_folders[app_id]
