"""Tests for metrics against hand-computed values, and approximate metrics against exact results."""

import json
from pathlib import Path

import numpy as np
import pytest

from riskframe.config import MetricSettings, ThresholdRules
from riskframe.errors import MissingArtifact, ParityError
from riskframe.operators.evaluation import thresholds
from riskframe.operators.evaluation.alignment import (
    alignment_report,
    require_score_parity,
)
from riskframe.operators.evaluation.approximate import (
    ALLOWED_ERROR,
    approx_ranking_metrics,
)
from riskframe.operators.evaluation.ranking import ranking_metrics, top_k_metrics
from riskframe.operators.evaluation.records import metric_records, records_by_split
from riskframe.sources.score_log import ScoreLog
from tests.support import assert_same_rows, average_precision, make_df, collect_records

RUN_KEY = ["run_id"]


def make_score_log(spark, labels, scores, run_id="run", **extra_cols):
    return make_df(
        spark,
        run_id=run_id,
        payment_id=range(len(labels)),
        y_true=labels,
        y_score=scores,
        **extra_cols,
    )


def noisy_scores(size, seed):
    rng = np.random.default_rng(seed)
    scores = rng.beta(1, 6, size)
    return (rng.random(size) < scores).astype(int), scores


def test_metric_record_matches_hand_computed_values(spark):
    scores_df = make_score_log(
        spark, [0, 0, 0, 0, 1], [0.2, 0.9, 0.1, 0.6, 0.4], split="valid"
    )
    metrics_df = metric_records(
        scores_df, [*RUN_KEY, "split"], MetricSettings((0.5,), (20.0, 100.0), 5)
    )
    record = json.loads(records_by_split(metrics_df, RUN_KEY).toJSON().first())[
        "record"
    ]["valid"]
    expected = {
        "average_precision": 1 / 3,
        "roc_auc": 0.5,
        "gini": 0,
        "ks": 0.5,
        "brier": 0.316,
    }
    expected |= {"tp": 0, "fp": 2, "tn": 2, "fn": 1, "balanced_accuracy": 0.25}
    assert {name: record[name] for name in expected} == pytest.approx(expected)
    assert record["by_threshold"]["0.5"]["fpr"] == 0.5
    assert [record["by_top_k"][k]["recall_at_k"] for k in ("20", "100")] == [0, 1]


def test_top_k_rounds_half_to_even_and_breaks_ties_by_key(spark):
    scores_df = make_score_log(spark, [0, 0, 1, 1, 1, 0, 0, 0, 0, 0], [0.5] * 10)
    top_k_rows = (
        top_k_metrics(scores_df, RUN_KEY, [1, 25, 35]).orderBy("k_percent").collect()
    )
    assert [(row.n_top, row.n_top_frauds) for row in top_k_rows] == [
        (1, 0),
        (2, 0),
        (4, 2),
    ]


def test_policies_fall_back_when_no_threshold_qualifies(spark):
    metrics_df = thresholds.threshold_table(
        make_score_log(spark, [0, 0, 0, 1], [1.0, 1.0, 0.2, 0.5]), RUN_KEY
    )
    selected_df = thresholds.choose_thresholds(
        metrics_df, RUN_KEY, ThresholdRules(false_negative_cost=5.0)
    )
    assert dict(selected_df.select("policy", "threshold").collect()) == {
        "cost_based": 0.21,
        "default_argmax_f1": 0.21,
        "recall_at_fpr": 0.99,
        "recall_at_precision": 0.01,
    }


def test_approx_ranking_metrics_stay_within_error_bounds_for_skewed_scores(spark):
    labels, scores = noisy_scores(40_000, seed=2)
    cases = {
        "spread": scores,
        "tied": scores.round(1),
        "near_zero": scores**40,
        "near_one": 1 - (1 - scores) * 1e-9,
        "in_one_bin": 0.5 + scores * 1e-9,
    }
    run_ids = np.repeat(list(cases), len(labels))
    log_df = make_score_log(
        spark,
        np.tile(labels, len(cases)),
        np.concatenate(list(cases.values())),
        run_ids,
    )
    exact = {row.run_id: row for row in ranking_metrics(log_df, RUN_KEY).collect()}
    estimates = approx_ranking_metrics(log_df, RUN_KEY).collect()
    assert len(estimates) == len(cases)
    for row in estimates:
        assert row.n_frauds == labels.sum()
        assert all(
            abs(row[name] - exact[row.run_id][name]) <= tol
            for name, tol in ALLOWED_ERROR.items()
        )


def test_alignment_report_counts_invalid_amounts_and_label_mismatches(spark):
    amounts = [1.0, None, float("nan"), float("inf"), -1.0, None]
    matched_df = make_df(
        spark, y_true=[1, 0, 0, 0, 0, 0], label=[0, 0, 0, 0, 0, None], amount=amounts
    )
    assert tuple(alignment_report(matched_df, []).first()) == (6, 1, 1, 4, False)


@pytest.mark.parametrize("copy", ["x + 0.01", "double('nan')", "double(NULL)"])
def test_parity_check_fails_on_mismatched_nan_or_null_scores(spark, copy):
    df = make_df(spark, x=[0.1, 0.9])
    require_score_parity(df, "x", "x + 0.00001", "a faithful copy")
    with pytest.raises(ParityError):
        require_score_parity(df, "x", copy, "a bad copy")


def test_score_log_write_replaces_entire_run_and_preserves_others(spark, tmp_path):
    def make_run_df(run_id, epoch, scores):
        return make_score_log(
            spark, [0] * len(scores), scores, run_id, epoch=epoch, split="valid"
        )

    log = ScoreLog(spark, str(tmp_path))
    log.deliver(
        make_run_df("a/b=c", "01", [0.1, 0.2]).union(make_run_df("other", "1", [0.3]))
    )
    original_files = {
        file: file.read_bytes() for file in Path(tmp_path).rglob("*.parquet")
    }
    assert [row.y_score for row in log.load("other", "1", "valid").collect()] == [0.3]
    assert log.load("a/b=c", "01", "valid").count() == 2

    replacement_df = log.deliver(make_run_df("a/b=c", "2", [0.9]))
    assert_same_rows(
        collect_records(log.read().filter("run_id <> 'other'")),
        collect_records(replacement_df),
    )
    assert log.read().count() == 2
    assert all(file.read_bytes() == content for file, content in original_files.items())
    with pytest.raises(MissingArtifact):
        log.load("unknown", "1", "valid")
