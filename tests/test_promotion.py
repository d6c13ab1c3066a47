"""Tests for promoting logged runs: metrics, eligibility checks, and one-time evaluation on the TEST split."""

import json
from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from riskframe.queries.runs import (
    challenger_comparison,
    promote_winner,
    promotion_rerun,
    winner_selection,
)
from tests.awkward import bundle_tables, history, make_payments, run, make_score_rows
from tests.support import (
    average_precision,
    fit_reference_logistic,
    roc_auc,
    sigmoid,
    write_tables,
)

SPLITS = {"valid": range(100, 300), "test": range(100)}


def score(row):
    return (row["score"] + row["k"]) / 91


def write_run_catalog(folder, transform_score_row=lambda row: row):
    """Write a catalog of three runs. The top run has no test scores, so 'trees' should be promoted."""
    scores = make_score_rows("best", "final", "valid", SPLITS["valid"], score)
    for split, payment_ids in SPLITS.items():
        scores += make_score_rows("trees", "final", split, payment_ids, score)
        scores += make_score_rows("net", "2", split, payment_ids, score)
    metrics_by_run = {
        "best": {"final": 0.9},
        "trees": {"final": 0.8},
        "net": {1: 0.1, 2: 0.7},
    }
    return write_tables(
        folder,
        **bundle_tables(),
        payments=make_payments() * 2,
        runs=[run(run_id, run_id) for run_id in metrics_by_run],
        run_histories=[
            {"run_id": run_id, "history_json": history(epoch_metrics)}
            for run_id, epoch_metrics in metrics_by_run.items()
        ],
        run_scores=[
            transformed_row
            for row in scores
            if (transformed_row := transform_score_row(row))
        ],
    )


def reference_promotion(loss_rate=1):
    """Return payments with calibrated probability ``p`` and ``earnings``, and the profit-maximizing threshold."""
    payments_pdf = pd.DataFrame(make_payments())
    valid_pdf = payments_pdf.loc[SPLITS["valid"]]
    (slope,), intercept = fit_reference_logistic(
        score(valid_pdf).to_numpy(), valid_pdf["fraude"].to_numpy()
    )
    payments_pdf["p"] = sigmoid(slope * score(payments_pdf) + intercept)
    payments_pdf["earnings"] = payments_pdf["monto"] * np.where(
        payments_pdf["fraude"], -loss_rate, 0.25
    )
    valid_pdf = payments_pdf.loc[SPLITS["valid"]]
    candidates = sorted({0, 0.2, 1, *valid_pdf["p"]})
    return payments_pdf, max(
        candidates,
        key=lambda threshold: round(
            valid_pdf["earnings"][valid_pdf["p"] < threshold].sum(), 6
        ),
    )


def test_promotion_metrics_match_reference_implementation(spark, tmp_path):
    payments_pdf, threshold = reference_promotion()
    results = promote_winner(spark, write_run_catalog(tmp_path)).collect()
    assert [result.split for result in results] == ["valid", "test"]
    for result in results:
        split_pdf = payments_pdf.loc[SPLITS[result.split]]
        labels = split_pdf["fraude"].to_numpy()
        p = split_pdf["p"].to_numpy()
        approved = split_pdf["p"] < threshold
        model_metrics = (
            average_precision(labels, p),
            roc_auc(labels, p),
            np.mean((p - labels) ** 2),
        )
        business_metrics = (
            approved.sum(),
            split_pdf["earnings"][approved].sum(),
            split_pdf["earnings"].sum(),
        )
        assert result[1:4] == ("trees", "final", "platt")
        assert result[4:] == pytest.approx(
            (threshold, len(split_pdf), *model_metrics, *business_metrics)
        )


def test_reruns_report_stored_test_metrics(spark, tmp_path):
    attempts = (
        promotion_rerun(spark, write_run_catalog(tmp_path)).orderBy("attempt").collect()
    )
    assert [attempt.reused for attempt in attempts] == [False, True, False, False]
    for attempt, loss_rate in zip(attempts, (1, 1, 1, 4), strict=True):
        payments_pdf, threshold = reference_promotion(loss_rate)
        test_pdf = payments_pdf.loc[SPLITS["test"]]
        expected_earnings = (
            test_pdf["earnings"][test_pdf["p"] < threshold].sum(),
            test_pdf["earnings"].sum(),
        )
        assert (*attempt[2:4], *attempt[-2:]) == pytest.approx(
            (loss_rate, threshold, *expected_earnings)
        )
