"""Batch-score requests, or backtest a bundle on labelled payments."""

from pyspark.sql import DataFrame

from riskframe.config import DataContract, Economics
from riskframe.functions.sql import literal, to_named_columns, quoted
from riskframe.serving.bundle import Bundle
from riskframe.serving.requests import RequestContract
from riskframe.sources.storage import write_table

DECISION_COLUMNS = (
    "request_id",
    "raw_score",
    "fraud_probability",
    "threshold",
    "decision",
)


def validate_and_store_requests(
    requests: DataFrame, contract: RequestContract, folder: str
) -> DataFrame:
    """Validate, deduplicate and write requests in a single pass, and return the stored rows.

    The ``status=accepted`` partition holds typed inputs; ``status=quarantined`` holds the payload
    and rejection reason.
    """
    inputs = {
        rule.name: f"if(reason IS NULL, {quoted(rule.name)}, NULL)"
        for rule in contract.inputs
    }
    validated_df = contract.check(requests).select(
        *("request_id", "received_at", "reason", "column_name"),
        *to_named_columns(
            **inputs,
            payload="if(reason IS NULL, NULL, payload)",
            status="if(reason IS NULL, 'accepted', 'quarantined')",
        ),
    )
    return write_table(validated_df.distinct(), folder, "status")


def score_requests(requests: DataFrame, bundle: Bundle, folder: str) -> DataFrame:
    """Quarantine requests that violate the contract, score the rest, and write both outputs."""
    stored_df = validate_and_store_requests(
        requests, bundle.contract, f"{folder}/requests"
    )
    decisions = bundle.decide(stored_df.filter("status = 'accepted'"))
    return write_table(decisions.select(*DECISION_COLUMNS), f"{folder}/decisions")


def backtest(
    payments: DataFrame, bundle: Bundle, contract: DataContract, economics: Economics
) -> DataFrame:
    """Compute the bundle's daily approval counts and profit on deduplicated historical payments."""
    is_fraud = f"{quoted(contract.target)} = 1"
    amount = quoted(contract.amount)
    profit_expr = f"{amount} * if({is_fraud}, {literal(-economics.loss_rate)}, {literal(economics.gain_rate)})"
    return (
        bundle.decide(payments.distinct())
        .groupBy(to_named_columns(payment_date=f"date({quoted(contract.timestamp)})"))
        .agg(
            *to_named_columns(
                n_rows="count(*)",
                n_frauds=f"count_if({is_fraud})",
                n_approved="count_if(NOT decision)",
                n_frauds_approved=f"count_if({is_fraud} AND NOT decision)",
                mean_probability="avg(fraud_probability)",
                profit_total=f"sum(if(decision, 0D, {profit_expr}))",
                approve_all_profit=f"sum({profit_expr})",
            )
        )
    )
