"""Evaluation metrics computed from the logged scores for each run, epoch and split."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators.evaluation import approximate, probability, ranking, stability
from riskframe.operators.evaluation.alignment import (
    alignment_report,
    parity_report,
    join_payments,
)
from riskframe.operators.evaluation.bootstrap import precision_interval
from riskframe.operators.evaluation.records import (
    NESTED_TABLES,
    metric_records,
    records_by_split,
)
from riskframe.operators.evaluation.thresholds import compute_metrics_at_thresholds
from riskframe.operators.splitting import VALID, TemporalSplit
from riskframe.queries.common import CONTRACT, METRICS, POLICY, SEED, output_schema
from riskframe.sources.score_log import RUN_EPOCH, RUN_EPOCH_SPLIT
from riskframe.sources.scratch import materialize, create_scratch_folder
from riskframe.sources.storage import write_table
from riskframe.sources.tables import read_table

_GROUP_SCHEMA = "run_id string, epoch string, split string"
_CONFUSION_SCHEMA = "tp bigint, fp bigint, tn bigint, fn bigint"


@output_schema(
    f"""{_GROUP_SCHEMA}, n_rows bigint, n_frauds bigint, average_precision double, roc_auc double,
    gini double, ks double"""
)
def ranking_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact ranking metrics for each run, epoch and split."""
    return ranking.ranking_metrics(
        read_table(spark, folder, "run_scores"), RUN_EPOCH_SPLIT
    )


@output_schema(
    f"{_GROUP_SCHEMA}, n_rows bigint, n_frauds bigint, average_precision double, roc_auc double, ks double"
)
def approx_ranking_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate the ranking metrics from a histogram, to within 0.005 (0.002 for ROC AUC)."""
    return approximate.approx_ranking_metrics(
        read_table(spark, folder, "run_scores"), RUN_EPOCH_SPLIT
    )


@output_schema(
    f"""{_GROUP_SCHEMA}, average_precision double, roc_auc double, ks double, log_loss double,
    brier double, ece double, {_CONFUSION_SCHEMA}, accuracy double, balanced_accuracy double, mcc double"""
)
def epoch_metrics_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the full metrics for each run and epoch as JSON, and the scalar metrics as a flat table."""
    scores = read_table(spark, folder, "run_scores")
    report_path = create_scratch_folder(spark, "epoch-metrics")
    records = materialize(metric_records(scores, RUN_EPOCH_SPLIT, METRICS))
    records_by_split(records, RUN_EPOCH).write.json(
        f"{report_path}/records", ignoreNullFields=False
    )
    return write_table(records.drop(*NESTED_TABLES), f"{report_path}/scalars")


@output_schema(
    f"""{_GROUP_SCHEMA}, threshold double, {_CONFUSION_SCHEMA}, precision_rate double, recall double,
    f1 double, f2 double, specificity double, fpr double, fnr double"""
)
def metrics_by_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Compute confusion matrix counts and rates at the configured thresholds."""
    return compute_metrics_at_thresholds(
        read_table(spark, folder, "run_scores"), RUN_EPOCH_SPLIT, METRICS.thresholds
    )


@output_schema(
    f"""{_GROUP_SCHEMA}, k_percent double, n_top bigint, n_top_frauds bigint, precision_at_k double,
    recall_at_k double, lift_at_k double"""
)
def metrics_by_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """Compute precision, recall and lift for the top k percent of payments by score."""
    scores = read_table(spark, folder, "run_scores")
    return ranking.top_k_metrics(scores, RUN_EPOCH_SPLIT, METRICS.top_k_percent)


@output_schema(
    f"{_GROUP_SCHEMA}, bin_no int, n_rows bigint, mean_predicted double, mean_observed double"
)
def reliability_table(spark: SparkSession, folder: str) -> DataFrame:
    """Compare predicted and observed fraud rates across ten probability bins."""
    scores = read_table(spark, folder, "run_scores")
    return probability.reliability_table(
        scores, RUN_EPOCH_SPLIT, METRICS.calibration_bins
    )


@output_schema(
    """run_id string, epoch string, train_log_loss double, valid_log_loss double,
    gap_log_loss double, train_average_precision double, valid_average_precision double,
    gap_average_precision double"""
)
def generalization_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Measure overfitting as the gap between training and validation metrics."""
    return stability.generalization_gap(
        read_table(spark, folder, "run_scores"), RUN_EPOCH
    )


@output_schema(
    """run_id string, epoch string, n_rows bigint, average_precision double, n_resamples int,
    ci_low double, ci_high double"""
)
def bootstrap_precision_interval(spark: SparkSession, folder: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for validation average precision to quantify sampling noise."""
    valid_scores = read_table(spark, folder, "run_scores").filter("split = 'valid'")
    return precision_interval(
        valid_scores,
        RUN_EPOCH,
        POLICY.bootstrap_resamples,
        POLICY.bootstrap_alpha,
        SEED,
    )


@output_schema(
    """run_id string, epoch string, window_start date, n_rows bigint, n_frauds bigint,
    average_precision double"""
)
def temporal_stability(spark: SparkSession, folder: str) -> DataFrame:
    """Compute validation average precision per week."""
    valid_scores = read_table(spark, folder, "run_scores").filter("split = 'valid'")
    scores_with_timestamps = join_payments(
        valid_scores, read_table(spark, folder, "payments"), CONTRACT, ["paid_at"]
    )
    return stability.temporal_stability(
        scores_with_timestamps, RUN_EPOCH, POLICY.stability_days
    )


@output_schema(
    "column_name string, segment string, n_rows bigint, sufficient_support boolean"
)
def segment_support(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each segment has enough VALID payments for reliable metrics."""
    payments = read_table(spark, folder, "payments")
    columns = POLICY.segment_columns
    # Null out the key on non-VALID rows so partial aggregation deduplicates them before the shuffle.
    valid_key_expr = f"if({TemporalSplit.of(payments, CONTRACT).holds(VALID)}, payment_id, NULL) AS key"
    deduplicated = payments.selectExpr(valid_key_expr, *columns).distinct()
    return stability.segment_support(
        deduplicated, columns, "key IS NOT NULL", POLICY.min_segment_support
    )


@output_schema(
    f"""{_GROUP_SCHEMA}, n_rows bigint, n_unmatched bigint, n_label_mismatch bigint,
    n_bad_amount bigint, passed boolean"""
)
def promotion_input_check(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the score logs with the payments before they are used in profit calculations."""
    scores = read_table(spark, folder, "run_scores")
    payments = read_table(spark, folder, "payments")
    joined = join_payments(scores, payments, CONTRACT, ["label", "amount"], "left")
    return alignment_report(joined, RUN_EPOCH_SPLIT)


@output_schema(
    f"""{_GROUP_SCHEMA}, n_rows bigint, max_abs_diff double, max_rel_diff double, n_failed bigint,
    passed boolean"""
)
def export_parity(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each exported model reproduces the original model's scores."""
    export_scores = read_table(spark, folder, "run_scores").filter(
        "export_score IS NOT NULL"
    )
    return parity_report(export_scores, RUN_EPOCH_SPLIT, "y_score", "export_score")
