"""Tests for running sums, lookups, quantiles and fingerprints, including skewed inputs."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskframe.operators import quantiles
from riskframe.operators.fingerprint import fingerprint
from riskframe.operators.lookup import Lookup
from riskframe.operators.ordering import KeyRanges, number_rows, running_sums
from riskframe.operators.quantiles import DECILES, SortedColumn, sorted_columns
from tests.awkward import EDGE_CASE_STRINGS
from tests.support import assert_same_rows, make_df, get_executed_plan, collect_records


def test_running_sums_accumulate_across_ranges(spark, as_if_huge):
    rng = np.random.default_rng(0)
    groups = rng.choice(["hot", "hot", "hot", "warm", "cold"], 600)
    input_pdf = pd.DataFrame(
        {"g": groups, "key": rng.normal(size=600), "n": rng.integers(0, 9, 600)}
    )
    sums = (
        running_sums(make_df(spark, **input_pdf), ["g"], "key", ["n"])
        .toPandas()
        .sort_values("key")
    )
    by_group = sums.groupby("g")["n"]
    assert len(sums) == len(input_pdf)
    assert sums["n_before"].tolist() == (by_group.cumsum() - sums["n"]).tolist()
    assert sums["n_total"].tolist() == by_group.transform("sum").tolist()


def test_ranges_stay_balanced_with_skewed_keys(spark, as_if_huge):
    keys = np.concatenate([0.5 + np.arange(1500) * 1e-13, np.geomspace(1, 1e200, 500)])
    df = make_df(spark, key=keys)
    sizes_df = (
        df.selectExpr(f"{KeyRanges.of(df, [], 'key').number} AS r").groupBy("r").count()
    )
    assert max(size for _, size in sizes_df.collect()) <= 50


def test_number_rows_orders_strings_by_code_point(spark, as_if_huge):
    texts = [
        first + second for first in EDGE_CASE_STRINGS for second in EDGE_CASE_STRINGS
    ]
    numbered_df = number_rows(make_df(spark, text=texts), [], ["text"], "place")
    assert sorted((rank, text) for text, rank in numbered_df.collect()) == list(
        enumerate(sorted(texts), 1)
    )


def test_small_lookup_uses_broadcast_join(spark):
    lookup = Lookup(make_df(spark, key=["a", "b"], code=[1, 2]), ["key"])
    assert "BroadcastHashJoin" in get_executed_plan(
        lookup.join(make_df(spark, key=["a"]))
    )


def test_lookup_size_check_uses_uncompressed_size(spark):
    wide_df = spark.range(100).selectExpr("id AS key", "repeat('x', 1000000) AS text")
    assert not Lookup(wide_df, ["key"]).is_small


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_large_lookup_matches_plain_join(spark, as_if_huge, how):
    df = make_df(spark, key=["hot"] * 300 + [None] * 100 + [str(i) for i in range(200)])
    lookup_df = make_df(spark, key=["hot", *map(str, range(100))], code=range(101))
    joined_df = Lookup(lookup_df, ["key"]).join(df, how)
    assert "Broadcast" not in get_executed_plan(joined_df)
    assert_same_rows(
        collect_records(joined_df), collect_records(df.join(lookup_df, "key", how))
    )


def test_salted_join_spreads_duplicate_rows_across_partitions(spark, as_if_huge):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    df = session.range(8000, numPartitions=8).selectExpr(
        "if(id < 0, 'cold', 'hot') AS key"
    )
    joined_df = Lookup(make_df(session, key=["hot"], code=[1]), ["key"]).join(df)
    sizes = (
        joined_df.selectExpr("spark_partition_id() AS reducer")
        .groupBy("reducer")
        .count()
        .collect()
    )
    assert sum(size for _, size in sizes) == 8000
    assert max(size for _, size in sizes) <= 4000


@pytest.mark.parametrize("sigmas", [5.0, 0.0], ids=["brackets hold", "brackets miss"])
def test_quantiles_are_exact_regardless_of_sample(spark, monkeypatch, sigmas):
    monkeypatch.setattr(quantiles, "SAMPLE_ROWS", (2000, 2000))
    monkeypatch.setattr(quantiles, "BRACKET_SIGMAS", sigmas)
    rng, size = np.random.default_rng(1), 30_001
    pdf = pd.DataFrame(
        {
            "unique": rng.lognormal(size=size),
            "mostly_zero": rng.normal(size=size) * (rng.random(size) < 0.3),
            "scarce": np.where(np.arange(size) < 3, rng.random(size), np.nan),
            "absent": np.nan,
        }
    )
    levels = (0.0, 0.01, 0.3, 0.5, 0.99, 1.0)
    actual = sorted_columns(make_df(spark, **pdf), list(pdf), levels)
    for name in ("unique", "mostly_zero", "scarce"):
        assert [actual[name].quantile(q) for q in levels] == pytest.approx(
            pdf[name].quantile(levels), 1e-12
        )
    assert (actual["absent"].quantile(0.5), actual["absent"].n_missing) == (None, size)


@settings(database=None)
@given(
    values=st.lists(st.integers(-5, 5)),
    n_missing=st.integers(1, 20),
    fill=st.integers(-6, 6),
)
def test_imputed_sorted_column_matches_numpy_quantiles(values, n_missing, fill):
    filled = SortedColumn(len(values), n_missing, sorted(values).__getitem__).filled(
        fill
    )
    expected = np.quantile(values + [fill] * n_missing, DECILES)
    assert [filled.quantile(level) for level in DECILES] == pytest.approx(expected)


def test_fingerprint_depends_on_content_not_order(spark):
    df = make_df(spark, x=[1, None, 3], y=[None, 2, 3])
    assert fingerprint(df) == fingerprint(
        df.orderBy("y").select("y", "x").repartition(3)
    )
    assert fingerprint(df) != fingerprint(
        make_df(spark, x=[None, 2, 3], y=[1, None, 3])
    )
    assert fingerprint(df) != fingerprint(df.union(df))
