"""Tests for model queries with packaged settings: quality, formulas, label leakage and small datasets."""

import numpy as np
import pandas as pd
import pytest
from riskframe.queries.serving import extract_to_decisions
from tests import awkward
from tests.support import average_precision, write_tables

MEMBERS = ("logistic", "histogram", "early_stopped")


def make_minimal_payments():
    """Return five TRAIN payments per class and forty payments in each later week."""
    train = [awkward.make_payment(2 * i, days_back=20 + i) for i in range(10)]
    return train + [
        awkward.make_payment(100 + i, i % 2 * 10 + i / 100, fraude=i // 2 % 2)
        for i in range(80)
    ]


def compute_validation_metric(metric_fn, pdf, column="probability"):
    validation_pdf = pdf[pdf["dataset_type"] == "VALID"]
    return metric_fn(
        validation_pdf["fraude"].to_numpy(), validation_pdf[column].to_numpy()
    )


def test_extract_to_decisions_returns_one_decision_per_valid_request(spark, tmp_path):
    requests = (
        awkward.requests([*(awkward.payload(key) for key in (*range(20), 0)), "cut"])
        * 2
    )
    lines = awkward.make_archived_lines(
        {"all.csv": awkward.csv_lines(awkward.make_payments())}
    )
    result = extract_to_decisions(
        spark, write_tables(tmp_path, extract_lines=lines, score_requests=requests)
    )
    result = result.toPandas().set_index("request_id").sort_index()
    assert result.index.tolist() == list(range(21)) and result.loc[0].equals(
        result.loc[20]
    )
    assert result["decision"].equals(result["fraud_probability"] >= result["threshold"])
    log_odds = np.log(result["fraud_probability"] / (1 - result["fraud_probability"]))
    assert log_odds.corr(result["raw_score"]) == pytest.approx(1)
    no_extracts_folder = write_tables(
        tmp_path / "none", extract_lines=[], score_requests=requests
    )
    assert extract_to_decisions(spark, no_extracts_folder).isEmpty()
