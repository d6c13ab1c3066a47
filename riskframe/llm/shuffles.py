"""Checkpointing for intermediate results, and salted joins for skewed keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.sql import to_named_columns
from riskframe.sources.scratch import materialize

SALT_COLUMN = "_salt"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_and_release_shuffles(df: DataFrame) -> DataFrame:
    """Write the DataFrame to the shared checkpoint directory and let Spark clean up its shuffle files."""
    conf = df.sparkSession.conf
    if conf.get(_SHUFFLE_CLEANUP_CONF) == "true":
        return materialize(df)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, "false")


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def checkpoint_with_salt(df: DataFrame) -> DataFrame:
    """Checkpoint with the ``SALT_COLUMN`` required by ``with_group_aggregates`` and ``salted_left_join``.

    The salt is derived from the partition id, so it spreads even identical rows, and each task adds few
    salt values per key. Checkpointing keeps the salt stable across readers and retries.
    """
    return checkpoint_and_release_shuffles(
        df.withColumn(SALT_COLUMN, F.spark_partition_id() % get_shuffle_partitions(df))
    )


def with_group_aggregates(
    salted_df: DataFrame, group_key: str, having: str = "true", **aggregates: str
) -> DataFrame:
    """Add group aggregates to each row, like a window function, without shuffling a whole group to one task.

    Rows with a null key and groups that fail ``having`` are dropped.
    """
    aggregates_df = (
        salted_df.groupBy(group_key)
        .agg(
            F.collect_set(SALT_COLUMN).alias(SALT_COLUMN),
            *to_named_columns(**aggregates)
        )
        .filter(having)
    )
    return salted_df.join(
        aggregates_df.withColumn(SALT_COLUMN, F.explode(SALT_COLUMN)),
        [group_key, SALT_COLUMN],
    ).drop(SALT_COLUMN)


def salted_left_join(
    salted_df: DataFrame, lookup_df: DataFrame, join_key: str
) -> DataFrame:
    """Left-join a lookup table of any size with one row per key, replicating each row across its key's salts."""
    matched_df = (
        salted_df.groupBy(join_key)
        .agg(F.collect_set(SALT_COLUMN).alias(SALT_COLUMN))
        .join(lookup_df, join_key)
    )
    return salted_df.join(
        matched_df.withColumn(SALT_COLUMN, F.explode(SALT_COLUMN)),
        [join_key, SALT_COLUMN],
        "left",
    ).drop(SALT_COLUMN)
