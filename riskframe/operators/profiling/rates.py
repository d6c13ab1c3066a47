"""Fraud rates by decile, category, hour, weekday and date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskframe.functions.numeric import (
    bin_number,
    margin_of_error_95,
    ratio,
    standard_error,
)
from riskframe.functions.sql import case_by_key, literal, to_named_columns, quoted
from riskframe.operators.profiling.overview import prevalence
from riskframe.operators.quantiles import DECILES, sorted_columns
from riskframe.operators.reshape import constant_table, fill_gaps, unpivot

ROLLING_DAYS, ROLLING_MIN_DAYS = 7, 3

_RATE_AGGREGATES = {"n_rows": "count(*)", "fraud_rate": "avg(is_fraud)"}
_MARGIN_OF_ERROR = margin_of_error_95("fraud_rate", "n_rows")


def rate_by_decile(rows: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Compute the fraud rate per decile. Tied values share a bin, so bin sizes can differ."""
    edges = _decile_edges(rows, columns)
    edges_expr = case_by_key(
        "column_name",
        {c: f"CAST({literal(e)} AS array<double>)" for c, e in edges.items()},
    )
    return (
        unpivot(rows, _decile_bins(edges), [_is_fraud(label)], value="bin_no")
        .groupBy("column_name", "bin_no")
        .agg(*to_named_columns(**_RATE_AGGREGATES))
        .select(
            "*",
            *to_named_columns(
                bin_low=f"({edges_expr})[bin_no - 1]",
                bin_high=f"({edges_expr})[bin_no]",
                above_prevalence=f"fraud_rate > {prevalence(rows, label)}",
            ),
        )
    )


def rate_by_category(rows: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Compute the fraud rate per category of each column, grouping nulls under 'missing'."""
    return (
        unpivot(rows, _as_categories(columns), [_is_fraud(label)], value="category")
        .groupBy("column_name", "category")
        .agg(*to_named_columns(**_RATE_AGGREGATES))
        .selectExpr("*", f"fraud_rate > {prevalence(rows, label)} AS above_prevalence")
    )


def largest_categories(
    rows: DataFrame, column: str, label: str, top: int, min_support: int
) -> DataFrame:
    """Return the row count and fraud rate of a column's ``top`` most frequent non-null values."""
    return (
        rows.selectExpr(quoted(column), _is_fraud(label))
        .filter(f"{quoted(column)} IS NOT NULL")
        .groupBy(quoted(column))
        .agg(*to_named_columns(**_RATE_AGGREGATES))
        .orderBy(["n_rows", quoted(column)], ascending=[False, True])
        .limit(top)
        .select(
            "*",
            *to_named_columns(
                place=f"row_number() OVER (ORDER BY n_rows DESC, {quoted(column)})",
                margin=_MARGIN_OF_ERROR,
                supported=f"n_rows >= {min_support}",
                above_prevalence=f"fraud_rate > {prevalence(rows, label)}",
            ),
        )
    )


def interaction_panel(
    rows: DataFrame,
    segments: Sequence[str],
    columns: Sequence[str],
    label: str,
    min_support: int,
) -> DataFrame:
    """Compute the fraud rate per segment and global decile, including empty bins."""
    edges = _decile_edges(rows, columns)
    binned_df = unpivot(
        rows, _decile_bins(edges), ["*", _is_fraud(label)], value="bin_no"
    )
    group_cols = ["segment_column", "segment", "column_name"]
    rates_df = (
        unpivot(
            binned_df,
            _as_categories(segments),
            ["*"],
            name="segment_column",
            value="segment",
        )
        .groupBy(*group_cols, "bin_no")
        .agg(*to_named_columns(**_RATE_AGGREGATES))
    )
    n_bins = case_by_key(
        "column_name", {column: str(len(e) - 1) for column, e in edges.items()}
    )
    return fill_gaps(
        rates_df, group_cols, "bin_no", f"sequence(1, {n_bins})", zero=["n_rows"]
    ).select(
        "*",
        *to_named_columns(
            margin=_MARGIN_OF_ERROR, supported=f"n_rows >= {min_support}"
        ),
    )


def calendar_rates(rows: DataFrame, time: str, label: str) -> DataFrame:
    """Compute the fraud rate by hour and by weekday, flagging the highest and lowest of each."""
    slots_per_unit = {"hour": 24, "weekday": 7}
    slots = [
        {"unit": unit, "slot": slot}
        for unit, n_slots in slots_per_unit.items()
        for slot in range(n_slots)
    ]
    unit_exprs = {unit: f"{unit}({quoted(time)})" for unit in slots_per_unit}
    rates_df = (
        unpivot(rows, unit_exprs, [_is_fraud(label)], name="unit", value="slot")
        .groupBy("unit", "slot")
        .agg(*to_named_columns(**_RATE_AGGREGATES))
    )

    def is_top_ranked(direction: str) -> str:
        window = f"PARTITION BY unit ORDER BY fraud_rate {direction} NULLS LAST, slot"
        return f"n_rows > 0 AND row_number() OVER ({window}) = 1"

    return (
        constant_table(rows.sparkSession, slots, "unit string, slot int")
        .join(rates_df, ["unit", "slot"], "left")
        .fillna({"n_rows": 0})
        .select(
            "*",
            *to_named_columns(
                margin=_MARGIN_OF_ERROR,
                is_highest=is_top_ranked("DESC"),
                is_lowest=is_top_ranked("ASC"),
            ),
        )
    )


def daily_rates(rows: DataFrame, time: str, label: str) -> DataFrame:
    """Compute the row count and fraud rate for each day with data. Also supports streaming input."""
    return (
        rows.groupBy(to_named_columns(payment_date=f"date({quoted(time)})"))
        .agg(
            *to_named_columns(
                n_rows="count(*)", n_frauds=f"count_if({quoted(label)} = 1)"
            )
        )
        .selectExpr("*", f"{ratio('n_frauds', 'n_rows')} AS fraud_rate")
        .selectExpr("*", f"{standard_error('fraud_rate', 'n_rows')} AS std_error")
    )


def daily_series(rows: DataFrame, time: str, label: str) -> DataFrame:
    """Return daily fraud rates with missing dates filled in, plus a trailing moving average.

    The window is unpartitioned but processes only one row per day.
    """
    date_range = "sequence(min(payment_date), max(payment_date))"
    daily_df = fill_gaps(
        daily_rates(rows, time, label),
        [],
        "payment_date",
        date_range,
        zero=["n_rows", "n_frauds"],
    )
    window = f"OVER (ORDER BY payment_date ROWS {ROLLING_DAYS - 1} PRECEDING)"
    has_min_days = f"count(fraud_rate) {window} >= {ROLLING_MIN_DAYS}"
    return daily_df.selectExpr(
        "*", f"if({has_min_days}, avg(fraud_rate) {window}, NULL) AS rolling_rate"
    )


def _is_fraud(label: str) -> str:
    return f"{quoted(label)} AS is_fraud"


def _as_categories(columns: Sequence[str]) -> dict[str, str]:
    return {
        column: f"coalesce(string({quoted(column)}), 'missing')" for column in columns
    }


def _decile_edges(rows: DataFrame, columns: Sequence[str]) -> dict[str, list[float]]:
    """Return each column's distinct decile edges. A constant column gets a single zero-width bin."""
    edges = {
        name: c.edges(DECILES)
        for name, c in sorted_columns(rows, columns, DECILES).items()
    }
    return {
        name: col_edges * 2 if len(col_edges) == 1 else col_edges
        for name, col_edges in edges.items()
    }


def _decile_bins(edges: dict[str, list[float]]) -> dict[str, str]:
    return {
        c: bin_number(quoted(c), e[1:-1], first=1, right_closed=True)
        for c, e in edges.items()
    }
