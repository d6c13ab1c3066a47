"""Ingest a stream of payments and incrementally update fraud rates."""

from pyspark.sql import DataFrame

from riskframe.config import DataContract
from riskframe.functions.sql import to_named_columns, quoted
from riskframe.operators.features.steps import FillMissingCategory
from riskframe.operators.profiling.rates import daily_rates
from riskframe.streaming.sinks import LandingTable, StreamJob, UpsertTable


def ingest_payments(
    job: StreamJob, payments: DataFrame, contract: DataContract
) -> LandingTable:
    """Write each payment exactly once, regardless of late or duplicate arrivals."""
    (table,) = job.land(
        payments, contract.row_key, contract.timestamp, payments=lambda df: df
    )
    return table


def track_daily_rates(
    job: StreamJob, landing_table: LandingTable, contract: DataContract
) -> UpsertTable:
    """Maintain daily volume and fraud rate. Late payments update the row for their event date."""
    rates = daily_rates(landing_table.stream(), contract.timestamp, contract.target)
    return job.maintain("daily_rates", rates, ["payment_date"])


def track_market_rates(
    job: StreamJob,
    landing_table: LandingTable,
    contract: DataContract,
    market_col: str,
    min_support: int,
    days: int = 7,
) -> UpsertTable:
    """Maintain each market's fraud rate over sliding windows of ``days`` days, starting each midnight."""
    window = f"window({quoted(contract.timestamp)}, '{days} days', '1 day')"
    rates = (
        landing_table.stream()
        .groupBy(
            to_named_columns(
                period=window, market=FillMissingCategory().sql(quoted(market_col))
            )
        )
        .agg(
            *to_named_columns(
                n_rows="count(*)", n_frauds=f"count_if({quoted(contract.target)} = 1)"
            )
        )
        .selectExpr(
            "date(period.start) AS window_start",
            "date(period.end) AS window_end",
            "* EXCEPT (period)",
            "n_frauds / n_rows AS fraud_rate",
            f"n_rows >= {min_support} AS supported",
        )
    )
    return job.maintain("market_rates", rates, ["window_start", "market"])
