"""Validate, transform and score requests with a frozen model bundle."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators.splitting import TemporalSplit
from riskframe.plans.end_to_end import run_pipeline
from riskframe.plans.scoring import (
    backtest,
    score_requests,
    validate_and_store_requests,
)
from riskframe.plans.workspace import Workspace
from riskframe.queries.common import CONTRACT, FEATURES, POLICY, output_schema
from riskframe.queries.datasets import restore_extracts
from riskframe.serving.bundle import Bundle
from riskframe.serving.requests import RequestContract
from riskframe.sources.feature_matrix import FeatureMatrix
from riskframe.sources.scratch import create_scratch_folder
from riskframe.sources.tables import read_table, spread

_DECISION_SCHEMA = """request_id bigint, raw_score double, fraud_probability double, threshold double,
    decision boolean"""


@output_schema("request_id bigint, accepted boolean, reason string, column_name string")
def request_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each request against the serving contract and report its first violation, if any."""
    request_contract = RequestContract.of(CONTRACT, FEATURES)
    output_path = create_scratch_folder(spark, "requests")
    validation_results = validate_and_store_requests(
        _read_requests(spark, folder), request_contract, output_path
    )
    return validation_results.selectExpr("*", "reason IS NULL AS accepted")


@output_schema("request_id bigint, feature string, feature_value double")
def request_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the deployed model's feature values for each accepted request."""
    bundle = Bundle.from_tables(spark, folder)
    accepted = bundle.contract.check(_read_requests(spark, folder)).filter(
        "reason IS NULL"
    )
    inputs = accepted.select(
        "request_id", *(rule.name for rule in bundle.contract.inputs)
    )
    return bundle.model.feature_values(inputs.distinct(), ["request_id"])


@output_schema(_DECISION_SCHEMA)
def batch_score(spark: SparkSession, folder: str) -> DataFrame:
    """Score each accepted request with the deployed model and return the decisions."""
    bundle = Bundle.from_tables(spark, folder)
    return score_requests(
        _read_requests(spark, folder), bundle, create_scratch_folder(spark, "scored")
    )


@output_schema(
    "payment_id bigint, dataset_type string, raw_score double, fraud_probability double"
)
def score_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Save the feature matrix for all payments, then reload and score it with the deployed model."""
    bundle = Bundle.from_tables(spark, folder)
    payments = read_table(spark, folder, "payments")
    payments_with_split = TemporalSplit.of(payments, CONTRACT).assign(
        payments.distinct()
    )
    matrix_path = create_scratch_folder(spark, "matrix")
    bundle.model.matrix(payments_with_split, ["payment_id", "dataset_type"]).save(
        matrix_path
    )
    return bundle.score_matrix(FeatureMatrix.load(spark, matrix_path))


@output_schema("""payment_date date, n_rows bigint, n_frauds bigint, n_approved bigint,
    n_frauds_approved bigint, mean_probability double, profit_total double,
    approve_all_profit double""")
def bundle_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest the deployed model on the labelled payments and return daily results."""
    payments = read_table(spark, folder, "payments")
    return backtest(
        payments, Bundle.from_tables(spark, folder), CONTRACT, POLICY.economics
    )


@output_schema(_DECISION_SCHEMA)
def extract_to_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """Train and promote a model from the raw extracts, then use it to score the requests."""
    workspace = Workspace.temporary(spark)
    extracts = restore_extracts(workspace, folder)
    return run_pipeline(workspace, extracts, _read_requests(spark, folder), POLICY)


def _read_requests(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, "score_requests"))
