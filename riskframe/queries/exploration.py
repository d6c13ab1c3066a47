"""Data profiling queries over the raw payments, including duplicate rows."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators.profiling import (
    association,
    distributions,
    drift,
    overview,
    rates,
)
from riskframe.operators.splitting import TEST, TemporalSplit
from riskframe.plans.exploration import write_exploration_report
from riskframe.queries.common import CONTRACT, EXPLORATION, SEED, output_schema
from riskframe.sources.scratch import create_scratch_folder
from riskframe.sources.tables import read_table

SPOT_CHECKS = 30

_LABEL = CONTRACT.target
_TIME = CONTRACT.timestamp
_NUMERIC = EXPLORATION.numeric
_BIN_SCHEMA = "bin_no int, log_scale boolean, bin_low double, bin_high double, n_rows bigint, density double"


@output_schema(
    """feature string, null_fraction double, n_distinct bigint, average_precision double,
    psi double, pearson double, outlier_lift double, cramers_v double, decision string, risk string"""
)
def exploration_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write a report of per-feature statistics and analyst decisions, with its supporting tables."""
    report_path = create_scratch_folder(spark, "exploration")
    return write_exploration_report(
        _read_payments(spark, folder), CONTRACT, EXPLORATION, report_path
    )


@output_schema(
    """n_rows bigint, n_features int, n_duplicates bigint, n_frauds bigint, prevalence double,
    first_fecha timestamp_ntz, last_fecha timestamp_ntz"""
)
def dataset_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the dataset's size, duplicate count, fraud prevalence and time range."""
    return overview.table_summary(_read_payments(spark, folder), CONTRACT)


@output_schema(
    "column_name string, null_share_legitimate double, null_share_fraud double, gap double"
)
def null_by_target(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each feature's null rate between legitimate and fraudulent payments."""
    return overview.null_shares(
        _read_payments(spark, folder), CONTRACT.feature_names, _LABEL
    )


@output_schema("column_name string, n_distinct bigint, cardinality_class string")
def cardinality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count each feature's distinct values to guide the choice of encoding."""
    return overview.cardinality(_read_payments(spark, folder), CONTRACT.feature_names)


@output_schema(
    "column_name string, n_values bigint, n_distinct bigint, cardinality_class string"
)
def approx_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each feature's cardinality from sketches in a single scan."""
    return overview.approx_cardinality(
        _read_payments(spark, folder), CONTRACT.feature_names
    )


@output_schema(
    """n_entities bigint, n_singletons bigint, n_recent_rows bigint, n_unseen_rows bigint,
    unseen_share double"""
)
def entity_cold_start(spark: SparkSession, folder: str) -> DataFrame:
    """Measure cold-start exposure to rare or unseen product groups."""
    return overview.cold_start(
        _read_payments(spark, folder),
        EXPLORATION.entity,
        _TIME,
        EXPLORATION.recent_days,
    )


@output_schema(CONTRACT.schema)
def spot_check_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic sample of 30 TEST payments for manually checking the scorer."""
    payments = _read_payments(spark, folder)
    test_payments = payments.filter(TemporalSplit.of(payments, CONTRACT).holds(TEST))
    return overview.sample_rows(test_payments, CONTRACT.row_key, SPOT_CHECKS, SEED)


@output_schema(f"column_name string, {_BIN_SCHEMA}, n_trimmed bigint")
def numeric_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Compute histograms with the outermost percentiles trimmed, log-scaling long-tailed features."""
    return distributions.histograms(_read_payments(spark, folder), _NUMERIC)


@output_schema(f"column_name string, fraude bigint, {_BIN_SCHEMA}")
def histograms_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Compute histograms of fraudulent and legitimate payments using shared bins."""
    return distributions.histograms_by_class(
        _read_payments(spark, folder), _NUMERIC, _LABEL
    )


@output_schema(
    "column_name string, point_no int, log_scale boolean, x double, density double"
)
def density_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate a smooth density curve to overlay on each histogram."""
    return distributions.density_curves(_read_payments(spark, folder), _NUMERIC)


@output_schema(
    """column_name string, q1 double, q3 double, n_outliers bigint, outlier_share double,
    extreme_share double, outlier_fraud_rate double, lift double"""
)
def tukey_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Count each numeric feature's Tukey outliers and compute their fraud rate and lift."""
    return distributions.tukey_outliers(_read_payments(spark, folder), _NUMERIC, _LABEL)


@output_schema("column_name string, psi double, band string")
def psi_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each numeric feature's population stability index between the earlier and later half of the rows."""
    return drift.population_stability(_read_payments(spark, folder), _NUMERIC, _TIME)


@output_schema(
    """column_name string, bin_no int, bin_low double, bin_high double, n_rows bigint,
    fraud_rate double, above_prevalence boolean"""
)
def rate_by_decile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the fraud rate by amount decile and by upstream score decile."""
    return rates.rate_by_decile(
        _read_payments(spark, folder), EXPLORATION.deciles, _LABEL
    )


@output_schema(
    """g string, place int, n_rows bigint, fraud_rate double, margin double, supported boolean,
    above_prevalence boolean"""
)
def category_volume_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Compute payment volume and fraud rate for the largest markets."""
    top_n = EXPLORATION.top_markets
    min_support = EXPLORATION.min_support
    return rates.largest_categories(
        _read_payments(spark, folder), EXPLORATION.market, _LABEL, top_n, min_support
    )


@output_schema(
    "column_name string, category string, n_rows bigint, fraud_rate double, above_prevalence boolean"
)
def rate_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the fraud rate for each value of the low-cardinality categorical features."""
    return rates.rate_by_category(
        _read_payments(spark, folder), EXPLORATION.segments, _LABEL
    )


@output_schema(
    """segment_column string, segment string, column_name string, bin_no int, n_rows bigint,
    fraud_rate double, margin double, supported boolean"""
)
def interaction_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-segment fraud rates by amount and upstream score bin to show interaction effects."""
    segments = EXPLORATION.segments
    deciles = EXPLORATION.deciles
    min_support = EXPLORATION.min_support
    return rates.interaction_panel(
        _read_payments(spark, folder), segments, deciles, _LABEL, min_support
    )


@output_schema(
    """unit string, slot int, n_rows bigint, fraud_rate double, margin double,
    is_highest boolean, is_lowest boolean"""
)
def calendar_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the fraud rate by hour of day and by day of week."""
    return rates.calendar_rates(_read_payments(spark, folder), _TIME, _LABEL)


@output_schema(
    """payment_date date, n_rows bigint, n_frauds bigint, fraud_rate double, std_error double,
    rolling_rate double"""
)
def daily_series(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily volume and fraud rate, with a seven-day moving average."""
    return rates.daily_series(_read_payments(spark, folder), _TIME, _LABEL)


@output_schema(
    "column_name string, n_rows bigint, average_precision double, lift double"
)
def univariate_signal(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each numeric feature's average precision and lift as a standalone fraud predictor."""
    return association.univariate_signal(
        _read_payments(spark, folder), _NUMERIC, _LABEL
    )


@output_schema("column_name string, n_rows bigint, pearson double")
def target_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the Pearson correlation between each numeric feature and the fraud label."""
    return association.label_correlation(
        _read_payments(spark, folder), _NUMERIC, _LABEL
    )


@output_schema(
    "column_name string, n_levels bigint, chi_square double, cramers_v double"
)
def target_association(spark: SparkSession, folder: str) -> DataFrame:
    """Compute chi-square and Cramer's V between each categorical feature and the fraud label."""
    return association.label_association(
        _read_payments(spark, folder), EXPLORATION.categorical, _LABEL
    )


@output_schema(
    "first_column string, second_column string, n_rows bigint, rho double, redundant boolean, place int"
)
def rank_correlation_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Compute Spearman correlations between numeric features and flag redundant pairs."""
    return association.rank_correlations(_read_payments(spark, folder), _NUMERIC)


def _read_payments(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "payments")
