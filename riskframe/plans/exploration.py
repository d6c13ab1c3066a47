"""Exploratory data analysis report: profiling statistics and the analyst's decision for each feature."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from riskframe.concurrency import run_in_parallel
from riskframe.config import DataContract, ExplorationSettings
from riskframe.operators.profiling import (
    association,
    distributions,
    drift,
    overview,
    rates,
)
from riskframe.operators.reshape import constant_table
from riskframe.sources.storage import write_csv, write_table


def write_exploration_report(
    payments: DataFrame,
    contract: DataContract,
    settings: ExplorationSettings,
    folder: str,
) -> DataFrame:
    """Write one Parquet table per profile and the decision table as CSV. Return the decision table."""
    spark = payments.sparkSession
    label = contract.target
    features = contract.feature_names
    numeric_columns = settings.numeric

    def write_profile(
        name: str, metric_expr: str, operator: Callable[..., DataFrame], *args: object
    ) -> DataFrame:
        profile_df = write_table(operator(payments, *args), f"{folder}/{name}")
        return profile_df.selectExpr("column_name AS feature", metric_expr)

    profiles = [
        ("nulls", "null_fraction", overview.null_shares, features, label),
        ("cardinality", "n_distinct", overview.cardinality, features),
        (
            "signal",
            "average_precision",
            association.univariate_signal,
            numeric_columns,
            label,
        ),
        (
            "drift",
            "psi",
            drift.population_stability,
            numeric_columns,
            contract.timestamp,
        ),
        (
            "correlation",
            "pearson",
            association.label_correlation,
            numeric_columns,
            label,
        ),
        (
            "outliers",
            "lift AS outlier_lift",
            distributions.tukey_outliers,
            numeric_columns,
            label,
        ),
        (
            "association",
            "cramers_v",
            association.label_association,
            settings.categorical,
            label,
        ),
    ]
    decisions = [{"feature": name, **settings.verdict(name)} for name in features]
    report_df = constant_table(
        spark, decisions, "feature string, decision string, risk string"
    )
    for metric_df in run_in_parallel(
        spark, [partial(write_profile, *spec) for spec in profiles]
    ):
        report_df = report_df.join(metric_df, "feature", "left")
    stored_df = write_table(report_df, f"{folder}/evidence")
    write_csv(stored_df, f"{folder}/decisions")
    return stored_df


def write_chart_tables(
    payments: DataFrame,
    contract: DataContract,
    settings: ExplorationSettings,
    folder: str,
) -> None:
    """Write the small Parquet tables used to plot the exploration charts."""
    label = contract.target
    timestamp_col = contract.timestamp
    numeric_columns = settings.numeric
    segments = settings.segments
    deciles = settings.deciles
    min_support = settings.min_support

    def write_chart_table(
        name: str, operator: Callable[..., DataFrame], *args: object
    ) -> None:
        write_table(operator(payments, *args), f"{folder}/{name}")

    charts = [
        ("summary", overview.table_summary, contract),
        (
            "cold_start",
            overview.cold_start,
            settings.entity,
            timestamp_col,
            settings.recent_days,
        ),
        ("histograms", distributions.histograms, numeric_columns),
        ("class_histograms", distributions.histograms_by_class, numeric_columns, label),
        ("densities", distributions.density_curves, numeric_columns),
        ("decile_rates", rates.rate_by_decile, deciles, label),
        ("category_rates", rates.rate_by_category, segments, label),
        (
            "markets",
            rates.largest_categories,
            settings.market,
            label,
            settings.top_markets,
            min_support,
        ),
        (
            "interactions",
            rates.interaction_panel,
            segments,
            deciles,
            label,
            min_support,
        ),
        ("calendar_rates", rates.calendar_rates, timestamp_col, label),
        ("daily_series", rates.daily_series, timestamp_col, label),
        ("rank_correlations", association.rank_correlations, numeric_columns),
    ]
    run_in_parallel(
        payments.sparkSession, [partial(write_chart_table, *spec) for spec in charts]
    )
