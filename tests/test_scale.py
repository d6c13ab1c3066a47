"""Tests for query plan and scratch storage behavior that matters at cluster scale."""

from types import SimpleNamespace

import pytest

from riskframe.errors import ConfigError
from riskframe.queries import exploration, metrics, runs, serving, thresholds
from riskframe.sources.scratch import IntermediateTableTracker, materialize, shared_root
from riskframe.sources.storage import glob_exists
from tests.support import get_executed_plan


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample_folder):
    daily_plan = get_executed_plan(exploration.daily_series(spark, sample_folder))
    assert "ReadSchema: struct<fecha:timestamp_ntz,fraude:bigint>" in daily_plan
    assert "EqualTo(split,valid)" in get_executed_plan(
        thresholds.threshold_policies(spark, sample_folder)
    )


def test_large_groups_are_sorted_within_range_partitions(
    spark, sample_folder, as_if_huge
):
    plan = get_executed_plan(metrics.ranking_metrics(spark, sample_folder))
    sorts_by_score = [
        line for line in plan.splitlines() if "Sort [" in line and "y_score" in line
    ]
    assert sorts_by_score
    assert all("_range" in line for line in sorts_by_score)
    assert "SinglePartition" not in plan


def test_top_n_per_run_applies_partial_limit_before_shuffle(spark, sample_folder):
    assert "row_number(), 20, Partial" in get_executed_plan(
        runs.feature_importance(spark, sample_folder)
    )


def test_serving_model_scores_without_python_udfs(spark, sample_folder):
    assert "Python" not in get_executed_plan(
        serving.bundle_backtest(spark, sample_folder)
    )


def test_intermediate_tables_are_written_to_shared_storage(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files
    assert all(shared_root(spark).removeprefix("file:") in file for file in files)


def test_tracker_deletes_only_tables_created_in_its_context(spark):
    before_df = materialize(spark.range(3))
    with IntermediateTableTracker(spark) as tracker:
        tracked_df = materialize(before_df)
    after_df = materialize(tracked_df)
    tracker.free()
    assert [
        glob_exists(spark, df.inputFiles()[0])
        for df in (before_df, tracked_df, after_df)
    ] == [True, False, True]


def test_cluster_without_checkpoint_dir_raises_config_error():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(sparkContext=spark_context, conf={}))
