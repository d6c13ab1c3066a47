"""Spark session configuration. Settings tune performance or enforce limits, and never affect results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression costs milliseconds per call.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# On wide tables, whole-stage codegen emits methods too large to JIT-compile, which run two to five times
# slower. Matching the JVM's method size limit makes Spark fall back to many small methods for such stages.
JIT_METHOD_LIMIT = ("spark.sql.codegen.hugeMethodLimit", "8000")

# A job fails if it exceeds one of these limits. Override each with ``spark.riskframe.<name>``.
LIMITS = {
    "maxOneHotLevels": 1_000,
    "maxTableFeatures": 5_000,
    "maxTableTrees": 5_000,
    "maxCalibrationScans": 8,
}


def limit(spark: SparkSession, name: str) -> int:
    """Return the named limit from the session config, falling back to its default in ``LIMITS``."""
    return int(spark.conf.get(f"spark.riskframe.{name}", str(LIMITS[name])))


def apply_jit_method_limit(spark: SparkSession) -> SparkSession:
    """Apply ``JIT_METHOD_LIMIT`` to a running session, unless the option is already set."""
    key, value = JIT_METHOD_LIMIT
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, value)
    return spark


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, use the one passed to spark-submit."""
    builder = SparkSession.builder.appName("riskframe").config(
        map={**DEFAULT_SPARK_CONF, **(conf or {})}
    )
    if master:
        builder = builder.master(master)
    return apply_jit_method_limit(builder.getOrCreate())
