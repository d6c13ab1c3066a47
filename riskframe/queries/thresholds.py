"""Decision threshold selection for each logged run and epoch, by classification metrics or by profit."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators.evaluation import economics, thresholds
from riskframe.operators.evaluation.alignment import join_payments
from riskframe.operators.lookup import Lookup
from riskframe.queries.common import CONTRACT, METRICS, POLICY, output_schema, stored
from riskframe.sources.score_log import RUN_EPOCH, RUN_EPOCH_SPLIT
from riskframe.sources.scratch import materialize
from riskframe.sources.tables import read_table

_VALID_SPLIT_FILTER = "split = 'valid'"
_RATES_SCHEMA = "precision_rate double, recall double, fpr double, f1 double"


@output_schema(
    f"""run_id string, epoch string, threshold double, tp bigint, fp bigint, tn bigint, fn bigint,
    {_RATES_SCHEMA}"""
)
def threshold_table(spark: SparkSession, folder: str) -> DataFrame:
    """Compute validation confusion matrices and rates at thresholds 0.01 to 0.99, also writing them as CSV."""
    return stored(
        _build_threshold_table(spark, folder), "threshold-table", also_csv=True
    )


@output_schema(
    f"run_id string, epoch string, policy string, threshold double, {_RATES_SCHEMA}"
)
def threshold_policies(spark: SparkSession, folder: str) -> DataFrame:
    """Select a threshold for each policy: error cost, false positive rate cap, minimum precision and best F1."""
    return thresholds.choose_thresholds(
        _build_threshold_table(spark, folder), RUN_EPOCH, POLICY.threshold_rules
    )


@output_schema(
    """run_id string, epoch string, split string, threshold double, n_approved bigint,
    approved_rate double, approved_amount double, fraud_approved_amount double,
    legitimate_approved_amount double, profit_total double, profit_per_transaction double,
    approve_all_profit double, uplift double"""
)
def profit_by_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Compute profit at each configured threshold and its uplift over the approve-all baseline."""
    scores = _load_scores_with_amounts(spark, folder)
    return economics.profit_at(
        scores, RUN_EPOCH_SPLIT, METRICS.thresholds, POLICY.economics
    )


@output_schema(
    """run_id string, epoch string, threshold double, n_approved bigint, tp bigint, fp bigint,
    approved_amount double, fraud_approved_amount double, profit_total double, uplift double"""
)
def economic_gain_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute validation profit at every threshold that changes a decision, also writing it as CSV."""
    curve = economics.gain_curve(
        _load_scores_with_amounts(spark, folder, _VALID_SPLIT_FILTER),
        RUN_EPOCH,
        POLICY.economics,
    )
    return stored(curve, "gain-curve", also_csv=True)


@output_schema(
    """run_id string, epoch string, threshold double, profit_total double, n_approved bigint,
    theoretical_threshold double, theoretical_profit double, profit_gap double"""
)
def economic_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Find the most profitable validation threshold and compare it with the theoretical break-even threshold."""
    return _find_most_profitable_threshold(
        _load_scores_with_amounts(spark, folder, _VALID_SPLIT_FILTER)
    )


@output_schema(
    """run_id string, epoch string, split string, threshold double, n_rows bigint,
    approved_rate double, approved_amount double, fraud_approved_amount double, profit_total double,
    profit_per_transaction double, approve_all_profit double, uplift double"""
)
def frozen_threshold_test(spark: SparkSession, folder: str) -> DataFrame:
    """Compute profit on the validation and held-out test splits at the most profitable validation threshold."""
    scores = _load_scores_with_amounts(spark, folder, "split IN ('valid', 'test')")
    threshold_lookup = Lookup(
        _find_most_profitable_threshold(scores).select(*RUN_EPOCH, "threshold"),
        RUN_EPOCH,
    )
    return economics.profit_at_own_threshold(
        threshold_lookup.join(scores), RUN_EPOCH_SPLIT, POLICY.economics
    )


def _build_threshold_table(spark: SparkSession, folder: str) -> DataFrame:
    return thresholds.threshold_table(
        read_table(spark, folder, "run_scores").filter(_VALID_SPLIT_FILTER), RUN_EPOCH
    )


def _load_scores_with_amounts(
    spark: SparkSession, folder: str, predicate: str = "TRUE"
) -> DataFrame:
    scores = read_table(spark, folder, "run_scores")
    payments = read_table(spark, folder, "payments")
    scores_with_amounts = join_payments(
        scores.filter(predicate), payments, CONTRACT, ["amount"]
    )
    return materialize(
        scores_with_amounts.select(*RUN_EPOCH_SPLIT, "y_true", "y_score", "amount")
    )


def _find_most_profitable_threshold(scores: DataFrame) -> DataFrame:
    curve = economics.gain_curve(
        scores.filter(_VALID_SPLIT_FILTER), RUN_EPOCH, POLICY.economics
    )
    return economics.best_threshold(curve, RUN_EPOCH, POLICY.economics)
