"""Tests for salted joins, connected components and Arrow rebatching."""

import random
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import functions as F

from riskframe.llm import batches
from riskframe.llm.components import connected_components
from riskframe.llm.shuffles import (
    salted_left_join,
    checkpoint_with_salt,
    with_group_aggregates,
)
from tests.llm.support import smallest_reachable


def test_salting_spreads_hot_key_across_partitions_without_losing_rows(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    salted_df = checkpoint_with_salt(
        session.range(0, 3000, 1, 8).selectExpr("if(id % 3 = 0, -1, id) AS key")
    )
    aggregated = (
        with_group_aggregates(salted_df, "key", size="count(*)")
        .withColumn("task", F.spark_partition_id())
        .toPandas()
    )
    assert aggregated["size"].value_counts().to_dict() == {1: 2000, 1000: 1000}
    assert aggregated[aggregated["key"] == -1]["task"].value_counts().max() <= 500
    joined_df = salted_left_join(
        salted_df,
        session.createDataFrame([(-1, "hot")], "key bigint, name string"),
        "key",
    )
    assert dict(joined_df.groupBy("name").count().collect()) == {
        "hot": 1000,
        None: 2000,
    }


def test_connected_components_on_path_star_and_random_graphs(spark, stored_plans):
    rng = random.Random(0)
    edges = [*pairwise(range(64)), *((199, leaf) for leaf in range(100, 199)), (5, 5)]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(70)]
    expected = {
        node: root
        for node, root in smallest_reachable(list(range(300)), edges).items()
        if root != node
    }
    actual = connected_components(
        spark.createDataFrame(edges * 2, "a bigint, b bigint")
    ).collect()
    assert sorted(actual) == sorted(expected.items())
    assert len(stored_plans) < 40


def test_rebatching_splits_only_at_group_boundaries():
    groups = [1, 1, 2, 2, 2, 2, 2, 3, 4, 4, 5]
    input_batches = [
        pa.record_batch({"group": groups[start : start + 2]})
        for start in range(0, 11, 2)
    ]
    rebatched = [
        batch["group"].to_pylist()
        for batch in batches.rebatch_by_group(input_batches, "group", 3)
    ]
    assert rebatched == [[1, 1, 2, 2, 2, 2, 2], [3, 4, 4], [5]]


def test_cache_size_is_bounded(monkeypatch):
    monkeypatch.setattr(batches, "MEMO_ENTRIES", 3)
    cache = batches.BoundedCache(len)
    assert [cache["x" * size] for size in (1, 2, 3, 4, 500)] == [1, 2, 3, 4, 500]
    assert list(cache) == ["xxxx"]
