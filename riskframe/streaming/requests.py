"""Score a stream of requests and monitor volume, rejections and late arrivals."""

from pyspark.sql import DataFrame

from riskframe.config import DataContract
from riskframe.functions.sql import to_named_columns, quoted
from riskframe.serving.bundle import Bundle
from riskframe.serving.requests import RequestContract
from riskframe.streaming.sinks import LandingTable, StreamJob, UpsertTable

LATE_AFTER_HOURS = 24

_REQUEST = ("request_id", "received_at")


def score_stream(
    job: StreamJob, requests: DataFrame, bundle: Bundle
) -> tuple[LandingTable, LandingTable]:
    """Write each request exactly once, to either the decisions table or the quarantine table."""
    validated_df = bundle.contract.check(requests)

    def score_valid(df: DataFrame) -> DataFrame:
        result_cols = ("raw_score", "fraud_probability", "threshold", "decision")
        return bundle.decide(df.filter("reason IS NULL")).select(
            *_REQUEST, *result_cols
        )

    def get_rejected(df: DataFrame) -> DataFrame:
        return df.filter("reason IS NOT NULL").select(
            *_REQUEST, "payload", "reason", "column_name"
        )

    decisions, quarantine = job.land(
        validated_df, *_REQUEST, decisions=score_valid, quarantine=get_rejected
    )
    return decisions, quarantine


def monitor_requests(
    job: StreamJob,
    requests: DataFrame,
    request_contract: RequestContract,
    contract: DataContract,
) -> tuple[UpsertTable, LandingTable]:
    """Count rejected, late and on-time requests per day, and write late requests to a separate table."""
    deadline = f"{quoted(contract.timestamp)} + INTERVAL {LATE_AFTER_HOURS} HOURS"
    outcome = f"""CASE WHEN reason IS NOT NULL THEN 'rejected'
                       WHEN received_at > {deadline} THEN 'late' ELSE 'on_time' END"""
    classified_df = request_contract.check(requests).select(
        *_REQUEST,
        "payload",
        *to_named_columns(outcome=outcome, amount=quoted(contract.amount)),
    )
    outcomes_table, late_table = job.land(
        classified_df,
        *_REQUEST,
        request_outcomes=lambda df: df.drop("payload"),
        late_requests=lambda df: df.filter("outcome = 'late'").select(
            *_REQUEST, "payload"
        ),
    )
    counts = {
        f"n_{name}": f"count_if(outcome = '{name}')"
        for name in ("rejected", "late", "on_time")
    }
    daily_df = (
        outcomes_table.stream()
        .groupBy(to_named_columns(received_date="date(received_at)"))
        .agg(
            *to_named_columns(
                n_requests="count(*)",
                **counts,
                on_time_amount="sum(if(outcome = 'on_time', amount, 0D))",
            )
        )
    )
    return job.maintain("daily_requests", daily_df, ["received_date"]), late_table
