"""Tests that queries match their DuckDB SQL equivalents on sample and edge-case data."""

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

import riskframe.queries
from riskframe.queries.equivalents import has_equivalent_sql
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    force_large_input_paths,
    capture_materialized_plans,
    collect_records,
    run_equivalent_sql,
)

_MODULES = [
    importlib.import_module(module.name)
    for module in pkgutil.iter_modules(riskframe.queries.__path__, "riskframe.queries.")
]
QUERIES = {
    name: query
    for module in _MODULES
    for name, query in vars(module).items()
    if has_equivalent_sql(name)
    and getattr(query, "__module__", None) == module.__name__
}

# Queries that split sorted data into key ranges or choose a join strategy by lookup table size.
SIZE_DEPENDENT_QUERIES = [
    "batch_score",
    "candidate_curves",
    "economic_gain_curve",
    "feature_cache_build",
    "frozen_threshold_test",
    "metrics_by_top_k",
    "ordinal_encode",
    "rank_correlation_pairs",
    "ranking_metrics",
    "stream_score",
    "temporal_stability",
    "winner_selection",
]

FORBIDDEN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def run_queries_concurrently(spark, names, folder):
    """Run the queries concurrently; return their plans and one future per query for tests to check."""

    def run_query(name):
        result_df = QUERIES[name](spark, folder)
        plans.append(get_executed_plan(result_df))
        return collect_records(result_df), run_equivalent_sql(name, folder)

    with pytest.MonkeyPatch.context() as monkeypatch, ThreadPoolExecutor(6) as pool:
        plans = capture_materialized_plans(monkeypatch)
        return {name: pool.submit(run_query, name) for name in names} | {
            "all plans": plans
        }


def check(future):
    actual, expected = future.result()
    assert actual
    assert_same_rows(actual, expected)


@pytest.fixture(scope="module", params=["sample_folder", "awkward_folder"])
def outcomes(request, spark):
    return run_queries_concurrently(
        spark, QUERIES, request.getfixturevalue(request.param)
    )


@pytest.fixture(scope="module")
def outcomes_as_if_huge(spark, awkward_folder):
    with pytest.MonkeyPatch.context() as monkeypatch:
        force_large_input_paths(monkeypatch)
        return run_queries_concurrently(spark, SIZE_DEPENDENT_QUERIES, awkward_folder)


def test_plans_have_no_cross_joins_or_row_at_a_time_udfs(outcomes, outcomes_as_if_huge):
    plans = outcomes["all plans"] + outcomes_as_if_huge["all plans"]
    assert len(plans) > 2 * len(QUERIES)
    assert not [
        plan for plan in plans for operator in FORBIDDEN_OPERATORS if operator in plan
    ]
