"""Tests comparing approximate and sampled data profiles with exact results."""

import numpy as np
import pandas as pd
import pytest

from riskframe.operators.profiling.overview import sample_rows
from riskframe.queries import exploration
from riskframe.queries.features import approx_fit_quantiles
from tests.support import make_df, collect_records, run_equivalent_sql


@pytest.fixture(params=["larger", "awkward"])
def folder(request, data_root, awkward_folder):
    return awkward_folder if request.param == "awkward" else str(data_root / "sf0.01")


def test_density_curves_approximate_exact_kde(spark, folder):
    exact_pdf = pd.DataFrame(run_equivalent_sql("exact_density_curves", folder))
    approx_pdf = exploration.density_curves(spark, folder).toPandas()
    joined_pdf = approx_pdf.merge(exact_pdf, "outer", ["column_name", "point_no"])
    peak_density = joined_pdf.groupby("column_name")["density_y"].transform("max")
    np.testing.assert_allclose(joined_pdf["x_x"], joined_pdf["x_y"], atol=1e-9)
    assert (
        (joined_pdf["density_x"] - joined_pdf["density_y"]).abs()
        <= 0.001 * joined_pdf["density_y"] + 1e-5 * peak_density
    ).all()


def test_approx_cardinality_is_within_three_percent(spark, folder):
    exact_counts = {
        row["column_name"]: row["n_distinct"]
        for row in run_equivalent_sql("cardinality_profile", folder)
    }
    estimates = dict(
        exploration.approx_cardinality(spark, folder)[
            "column_name", "n_distinct"
        ].collect()
    )
    assert estimates == pytest.approx(exact_counts, rel=0.03, abs=1)


def test_approx_quantiles_are_within_rank_tolerance(spark, folder):
    train_pdf = pd.DataFrame(run_equivalent_sql("train_payments", folder))
    estimates = approx_fit_quantiles(spark, folder).collect()
    assert len(estimates) == 60
    for column, probability, n_values, estimate in estimates:
        values = train_pdf[column].dropna()
        assert n_values == len(values)
        if values.empty:
            assert estimate is None
        else:
            tolerance = 0.001 + 1 / n_values
            assert (
                (values < estimate).mean() - tolerance
                <= probability
                <= (values <= estimate).mean() + tolerance
            )


def test_spot_check_sample_returns_thirty_unmodified_test_payments(spark, folder):
    test_payments = [
        row
        for row in run_equivalent_sql("split_payments", folder)
        if row.pop("dataset_type") == "TEST"
    ]
    sample = collect_records(exploration.spot_check_sample(spark, folder))
    assert len({row["payment_id"] for row in sample}) == len(sample) == 30
    assert all(row in test_payments for row in sample)


def test_sample_depends_on_seed_but_not_row_order_or_duplicates(spark):
    def sample_keys(keys, seed):
        return sorted(
            row.key
            for row in sample_rows(make_df(spark, key=keys), "key", 5, seed).collect()
        )

    keys = list(range(100))
    assert (
        sample_keys(keys, 1)
        == sample_keys(keys[::-1] + [7] * 500, 1)
        != sample_keys(keys, 2)
    )
