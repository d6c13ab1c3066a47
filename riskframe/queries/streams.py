"""Streaming jobs that process all available rows of a table and return their sink contents."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.queries.common import CONTRACT, EXPLORATION, FEATURES, output_schema
from riskframe.serving.bundle import Bundle
from riskframe.serving.requests import RequestContract
from riskframe.sources.scratch import create_scratch_folder
from riskframe.sources.tables import stream_table
from riskframe.streaming.payments import (
    ingest_payments,
    track_daily_rates,
    track_market_rates,
)
from riskframe.streaming.requests import monitor_requests, score_stream
from riskframe.streaming.sinks import LandingTable, StreamJob


@output_schema(CONTRACT.schema)
def stream_dedupe_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest and deduplicate payments, regardless of how late they arrive."""
    _, landing_table = _start_ingestion(spark, folder)
    return landing_table.read()


@output_schema(
    "payment_date date, n_rows bigint, n_frauds bigint, fraud_rate double, std_error double"
)
def stream_daily_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Track daily volume and fraud rate, updating past days as late payments arrive."""
    return track_daily_rates(
        *_start_ingestion(spark, folder, "payment_id", "fecha", "fraude"), CONTRACT
    ).read()


@output_schema(
    """window_start date, window_end date, market string, n_rows bigint, n_frauds bigint,
    fraud_rate double, supported boolean"""
)
def stream_sliding_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Track each market's fraud rate over seven-day sliding windows."""
    job, landing_table = _start_ingestion(
        spark, folder, "payment_id", "fecha", "fraude", EXPLORATION.market
    )
    return track_market_rates(
        job, landing_table, CONTRACT, EXPLORATION.market, EXPLORATION.min_support
    ).read()


@output_schema(
    """request_id bigint, received_at timestamp_ntz, status string, reason string,
    fraud_probability double, decision boolean"""
)
def stream_score(spark: SparkSession, folder: str) -> DataFrame:
    """Score the request stream and return one decision or rejection per request."""
    job = StreamJob(create_scratch_folder(spark, "stream"))
    requests = stream_table(spark, folder, "score_requests")
    decisions, quarantine = score_stream(
        job, requests, Bundle.from_tables(spark, folder)
    )
    scored = decisions.read().selectExpr("*", "'scored' AS status")
    rejected = quarantine.read().selectExpr("*", "'rejected' AS status")
    return scored.unionByName(rejected, allowMissingColumns=True)


@output_schema(
    """received_date date, n_requests bigint, n_rejected bigint, n_late bigint,
    n_on_time bigint, on_time_amount double"""
)
def stream_request_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Count daily requests by outcome: rejected, more than a day late, or on time."""
    job = StreamJob(create_scratch_folder(spark, "stream"))
    requests = stream_table(spark, folder, "score_requests")
    daily_counts, _ = monitor_requests(
        job, requests, RequestContract.of(CONTRACT, FEATURES), CONTRACT
    )
    return daily_counts.read()


def _start_ingestion(
    spark: SparkSession, folder: str, *columns: str
) -> tuple[StreamJob, LandingTable]:
    job = StreamJob(create_scratch_folder(spark, "stream"))
    payments = stream_table(spark, folder, "payments").select(*columns or "*")
    return job, ingest_payments(job, payments, CONTRACT)
