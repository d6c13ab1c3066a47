"""Tests comparing reports directly with NumPy and pandas results, without reference SQL."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from riskframe.operators.profiling.association import rank_correlations
from riskframe.queries import exploration, features, metrics, runs
from tests.awkward import history
from tests.support import average_precision, make_df, get_executed_plan, write_tables

DECILES = np.arange(11) / 10


@pytest.fixture(scope="module")
def payments(sample_folder):
    return pd.read_parquet(f"{sample_folder}/payments.parquet")


def collect_report_rows(report_df, expected_count):
    rows = report_df.collect()
    assert len(rows) == expected_count
    return rows


def test_psi_drift(spark, sample_folder, payments):
    is_baseline = payments["fecha"] < payments["fecha"].median()
    for row in collect_report_rows(exploration.psi_drift(spark, sample_folder), 11):
        period_values = [
            payments.loc[mask, row.column_name].dropna()
            for mask in (is_baseline, ~is_baseline)
        ]
        edges = [
            -np.inf,
            *np.unique(np.quantile(period_values[0], DECILES))[1:-1],
            np.inf,
        ]
        baseline, current = (
            np.maximum(np.histogram(values, edges)[0] / len(values), 1e-6)
            for values in period_values
        )
        assert row.psi == pytest.approx(
            np.sum((current - baseline) * np.log(current / baseline))
        )


def test_target_association(spark, sample_folder, payments):
    for row in collect_report_rows(
        exploration.target_association(spark, sample_folder), 6
    ):
        observed = pd.crosstab(
            payments[row.column_name].map(repr), payments["fraude"]
        ).to_numpy()
        expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / observed.sum()
        deviations = np.maximum(
            np.abs(observed - expected) - 0.5 * (observed.shape == (2, 2)), 0
        )
        chi_square = (deviations**2 / expected).sum()
        assert row[1:] == pytest.approx(
            (len(observed), chi_square, np.sqrt(chi_square / observed.sum()))
        )


def test_rank_correlations(spark, sample_folder, payments):
    expected = payments.corr("spearman", numeric_only=True)
    for row in collect_report_rows(
        exploration.rank_correlation_pairs(spark, sample_folder), 55
    ):
        assert row.rho == pytest.approx(
            expected.loc[row.first_column, row.second_column], abs=1e-9
        )


def test_extra_correlation_columns_add_no_shuffles_without_broadcast(spark, as_if_huge):
    pdf = pd.DataFrame(
        np.random.default_rng(0).integers(0, 30, (60, 6)), columns=list("uvwxyz")
    )
    df = make_df(spark, **pdf)
    expected = pdf.corr("spearman")
    single_pair_df = rank_correlations(df, ["u", "v"])
    all_pairs_df = rank_correlations(df, list(pdf))
    assert get_executed_plan(single_pair_df).count("Exchange") == get_executed_plan(
        all_pairs_df
    ).count("Exchange")
    assert all(
        row.rho == pytest.approx(expected.loc[row[0], row[1]])
        for row in collect_report_rows(all_pairs_df, 15)
    )


def test_outliers(spark, sample_folder, payments):
    for row in collect_report_rows(
        exploration.tukey_outliers(spark, sample_folder), 11
    ):
        values = payments[row.column_name].dropna()
        q1, q3 = values.quantile([0.25, 0.75])
        is_outlier, is_extreme = (
            ~values.between(q1 - k * (q3 - q1), q3 + k * (q3 - q1)) for k in (1.5, 3)
        )
        assert row[1:6] == pytest.approx(
            (q1, q3, is_outlier.sum(), is_outlier.mean(), is_extreme.mean())
        )
        outlier_fraud_rate = payments.loc[values.index[is_outlier], "fraude"].mean()
        assert row.lift == (
            pytest.approx(outlier_fraud_rate / payments["fraude"].mean())
            if is_outlier.any()
            else None
        )


@pytest.mark.parametrize("by_class", [False, True], ids=["all rows", "by class"])
def test_histograms(spark, sample_folder, payments, by_class):
    query = (
        exploration.histograms_by_class if by_class else exploration.numeric_histograms
    )
    report_pdf = query(spark, sample_folder).orderBy("bin_no").toPandas()
    for column in ("b", "c", "k", "monto"):
        values = payments[column].dropna()
        bounds = values.quantile([0.01, 0.99]).tolist()
        trimmed_values = values[values.between(*bounds)]
        spacing_fn = (
            np.geomspace
            if values.min() > 0 and values.max() > 50 * values.median()
            else np.linspace
        )
        edges = spacing_fn(
            *(bounds if by_class else (trimmed_values.min(), trimmed_values.max())), 40
        )
        bins = report_pdf[report_pdf["column_name"] == column]
        if by_class:
            bins = bins[bins["fraude"] == 1]
            trimmed_values = trimmed_values[payments["fraude"] == 1]
        assert (
            bins["n_rows"].tolist() == np.histogram(trimmed_values, edges)[0].tolist()
        )
        np.testing.assert_allclose(
            bins["density"], np.histogram(trimmed_values, edges, density=True)[0]
        )
        np.testing.assert_allclose(bins["bin_low"], edges[:-1])


def test_rates_by_decile(spark, sample_folder, payments):
    report_pdf = (
        exploration.rate_by_decile(spark, sample_folder).orderBy("bin_no").toPandas()
    )
    for column in ("monto", "score"):
        deciles = pd.qcut(payments[column], DECILES, duplicates="drop")
        expected = payments.groupby(deciles, observed=True)["fraude"].agg(
            ["size", "mean"]
        )
        bins = report_pdf[report_pdf["column_name"] == column]
        np.testing.assert_allclose(bins[["n_rows", "fraud_rate"]], expected)


def test_target_encoding(spark, sample_folder, payments):
    deduplicated_pdf = payments.drop_duplicates().sort_values("payment_id")
    train_pdf = deduplicated_pdf[
        deduplicated_pdf["fecha"] < deduplicated_pdf["fecha"].max() - timedelta(days=14)
    ]
    groups = train_pdf.groupby("j")["fraude"]
    global_mean = train_pdf["fraude"].mean()
    expected = (
        deduplicated_pdf["j"]
        .map((groups.sum() + 10 * global_mean) / (groups.size() + 10))
        .fillna(global_mean)
    )
    encoded_pdf = (
        features.target_encode_full(spark, sample_folder)
        .orderBy("payment_id")
        .toPandas()
    )
    np.testing.assert_allclose(encoded_pdf["j_encoded"], expected)


def test_weekly_average_precision(spark, sample_folder, payments):
    scores_pdf = pd.read_parquet(f"{sample_folder}/run_scores.parquet").query(
        "split == 'valid'"
    )
    scores_pdf = scores_pdf.merge(payments[["payment_id", "fecha"]].drop_duplicates())
    expected = {}
    for run_key, run_pdf in scores_pdf.groupby(["run_id", "epoch"]):
        for week_start, week_pdf in (
            run_pdf.set_index("fecha").sort_index().resample("7D")
        ):
            labels = week_pdf["y_true"].to_numpy()
            scores = week_pdf["y_score"].to_numpy()
            precision = (
                average_precision(labels, scores) if len(set(labels)) == 2 else None
            )
            expected[*run_key, week_start.date()] = pytest.approx(
                (len(week_pdf), labels.sum(), precision)
            )
    weekly_rows = metrics.temporal_stability(spark, sample_folder).collect()
    assert {row[:3]: row[3:] for row in weekly_rows} == expected


def test_early_stopping_replay(spark, tmp_path):
    metrics_by_run = {
        "late peak": {1: 0.1, 2: 0.3, **dict.fromkeys(range(3, 13), 0.3), 13: 0.9},
        "just in time": {1: 0.1, 11: 0.2, 20: 0.1},
        "single fit": {"final": 0.5},
    }
    histories = [
        {"run_id": run_id, "history_json": history(epoch_metrics)}
        for run_id, epoch_metrics in metrics_by_run.items()
    ]
    replay_rows = runs.early_stop_replay(
        spark, write_tables(tmp_path, run_histories=histories)
    ).collect()
    assert set(replay_rows) == {
        ("late peak", 13, True, 12, 2, 0.3),
        ("just in time", 3, False, 20, 11, 0.2),
    }
