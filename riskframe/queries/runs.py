"""Compare, inspect and promote stored runs without retraining."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.config import PromotionPolicy
from riskframe.operators.evaluation.ranking import ranking_curves
from riskframe.operators.lookup import Lookup
from riskframe.operators.reshape import constant_table
from riskframe.operators.runs import histories, importance
from riskframe.operators.runs.selection import compare_latest_runs, rank_runs
from riskframe.plans.challenge import compare_with_champion
from riskframe.plans.promotion import promote_logged_run
from riskframe.plans.release import Promotion, stored_promotion
from riskframe.plans.workspace import Workspace
from riskframe.queries.common import CONTRACT, FEATURES, POLICY, output_schema, stored
from riskframe.serving.bundle import Bundle
from riskframe.sources.score_log import RUN_EPOCH
from riskframe.sources.tables import read_table, spread

COMPARED_VERSIONS = {
    "feature_version": "v1",
    "model_version": "v1",
    "hyperparameters_version": "v2",
}
EARLY_STOPPING_PATIENCE = 10
TOP_FEATURES = 20


@output_schema(
    """run_id string, model string, model_version string, hyperparameters_version string,
    feature_version string, best_epoch string, valid_average_precision double, valid_roc_auc double,
    valid_brier double, place bigint, is_winner boolean"""
)
def winner_selection(
    spark: SparkSession, folder: str, override: str | None = None
) -> DataFrame:
    """Rank all runs by validation average precision at their best epoch."""
    return rank_runs(
        read_table(spark, folder, "runs"), _read_histories(spark, folder), override
    )


@output_schema(
    """model string, run_id string, created_at timestamp_ntz, best_epoch string,
    n_epochs bigint, valid_average_precision double, valid_roc_auc double, valid_brier double,
    valid_ece double, valid_ks double, train_average_precision double, gap double,
    train_seconds double, place int"""
)
def run_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each model's latest run, restricted to ``COMPARED_VERSIONS`` so results are comparable."""
    runs = read_table(spark, folder, "runs")
    return compare_latest_runs(
        runs, _read_histories(spark, folder), **COMPARED_VERSIONS
    )


@output_schema(
    """model string, run_id string, threshold double, tp bigint, fp bigint,
    precision_rate double, recall double, fpr double, average_precision double, roc_auc double"""
)
def candidate_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the full validation precision-recall and ROC curves for the candidate runs."""
    candidates = run_comparison(spark, folder).selectExpr(
        "model", "run_id", "best_epoch AS epoch"
    )
    valid_scores = read_table(spark, folder, "run_scores").filter("split = 'valid'")
    return ranking_curves(
        Lookup(candidates, RUN_EPOCH).join(valid_scores), ["model", "run_id"]
    )


@output_schema(
    """model string, run_id string, best_epoch string, section string, setting string,
    metric string, train_value double, valid_value double"""
)
def run_inspect(spark: SparkSession, folder: str) -> DataFrame:
    """Return all metrics logged at each candidate run's best epoch."""
    candidate_lookup = Lookup(
        run_comparison(spark, folder).select("model", "run_id", "best_epoch"),
        ["run_id"],
    )
    return histories.inspect_best_epochs(
        candidate_lookup.join(read_table(spark, folder, "run_histories"))
    )


@output_schema("run_id string, epoch string, metric string, metric_value double")
def history_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten all run histories and write them as one long-format table for plotting training curves."""
    return stored(
        histories.flatten_histories(_read_histories(spark, folder)), "history-figures"
    )


@output_schema(
    """run_id string, n_epochs bigint, stopped boolean, stop_epoch bigint, best_epoch bigint,
    best_average_precision double"""
)
def early_stop_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate early stopping with a patience of ten epochs, returning each run's stop and best epochs."""
    return histories.replay_early_stopping(
        _read_histories(spark, folder), EARLY_STOPPING_PATIENCE
    )


@output_schema(
    """run_id string, feature string, source_variable string, importance double,
    importance_pct double, direction string, place int"""
)
def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Return each run's top 20 features by importance."""
    return importance.feature_importance(
        read_table(spark, folder, "run_weights"), TOP_FEATURES
    )


@output_schema(
    """run_id string, source_variable string, n_features bigint, importance double,
    importance_pct double, dominant_coefficient double, place int"""
)
def variable_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Return each run's top 20 source variables by importance."""
    return importance.variable_importance(
        read_table(spark, folder, "run_weights"), TOP_FEATURES
    )


_PROMOTION_SCHEMA = """split string, run_id string, epoch string, calibration string, threshold double,
    n_rows bigint, average_precision double, roc_auc double, brier double, n_approved bigint,
    profit_total double, approve_all_profit double"""


@output_schema(_PROMOTION_SCHEMA)
def promote_winner(
    spark: SparkSession, folder: str, override: str | None = None
) -> DataFrame:
    """Promote the best run with logged scores and return its validation and test metrics."""
    promotion = _run_promotion(
        Workspace.temporary(spark), folder, POLICY, override=override
    )
    winner = promotion.winner
    run_metadata = {
        "run_id": winner.run_id,
        "epoch": winner.best_epoch,
        "calibration": promotion.calibration,
    }
    results = [
        {"split": split, **run_metadata, **metrics, **metrics["at_threshold"]}
        for split, metrics in promotion.metrics.items()
    ]
    return constant_table(spark, results, _PROMOTION_SCHEMA)


_ATTEMPT_SCHEMA = """attempt int, run_id string, fraud_loss_rate double, threshold double, reused boolean,
    n_rows bigint, average_precision double, roc_auc double, brier double, n_approved bigint,
    profit_total double, approve_all_profit double"""


@output_schema(_ATTEMPT_SCHEMA)
def promotion_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """Return stored test metrics after a promotion, a rerun, a forced rerun and a rerun with higher fraud cost."""
    workspace = Workspace.temporary(spark)
    results = []
    scenarios = [
        (POLICY, False),
        (POLICY, False),
        (POLICY, True),
        (PromotionPolicy.load("v2"), False),
    ]
    for attempt, (policy, force_test) in enumerate(scenarios, start=1):
        promotion = _run_promotion(workspace, folder, policy, force_test=force_test)
        decision_rule, metrics = stored_promotion(workspace, promotion.winner.run_id)
        attempt_metadata = {
            "attempt": attempt,
            "run_id": promotion.winner.run_id,
            "fraud_loss_rate": decision_rule["policy"]["economics"]["loss_rate"],
            "threshold": decision_rule["threshold"],
            "reused": promotion.test_reused,
        }
        results.append(metrics | metrics["at_threshold"] | attempt_metadata)
    return constant_table(spark, results, _ATTEMPT_SCHEMA)


@output_schema(
    """split string, model string, threshold double, n_rows bigint, average_precision double,
    roc_auc double, brier double, ece double, n_approved bigint, n_frauds_approved bigint,
    n_approved_alone bigint, profit_total double"""
)
def challenger_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the newly promoted run with the deployed champion on that run's validation and test payments."""
    challenger = _run_promotion(Workspace.temporary(spark), folder, POLICY)
    champion = Bundle.from_tables(spark, folder)
    payments = read_table(spark, folder, "payments")
    return compare_with_champion(
        challenger, champion, payments, CONTRACT, POLICY.economics
    )


def _run_promotion(
    workspace: Workspace, folder: str, policy: PromotionPolicy, **options: object
) -> Promotion:
    spark = workspace.spark
    scores = read_table(spark, folder, "run_scores")
    payments = read_table(spark, folder, "payments")
    ranked_runs = winner_selection(spark, folder)
    return promote_logged_run(
        workspace, ranked_runs, scores, payments, FEATURES, policy, **options
    )


def _read_histories(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, "run_histories"))
