"""Feature-label association measures and pairwise feature correlations."""

import math
from collections.abc import Sequence
from itertools import accumulate, combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.numeric import ratio
from riskframe.functions.sql import array_of, is_in, literal, to_named_columns, quoted
from riskframe.operators import lookup
from riskframe.operators.evaluation.ranking import ranking_metrics
from riskframe.operators.ordering import running_sums
from riskframe.operators.profiling.distributions import unpivot_numeric_columns
from riskframe.operators.profiling.overview import (
    class_counts,
    aggregate_per_column,
    prevalence,
)
from riskframe.operators.reshape import fill_missing_column_stats, unpivot
from riskframe.sources.scratch import materialize

REDUNDANT_CORRELATION_THRESHOLD = 0.7


def univariate_signal(rows: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Compute average precision and lift, using each column's raw value as the fraud score."""
    scores_df = unpivot_numeric_columns(rows, columns, [f"{quoted(label)} AS y_true"])
    lift = ratio("average_precision", prevalence(rows, label))
    return (
        ranking_metrics(
            scores_df.withColumnRenamed("value", "y_score"), ["column_name"]
        )
        .filter("average_precision IS NOT NULL")
        .select(
            "column_name", "n_rows", "average_precision", *to_named_columns(lift=lift)
        )
    )


def label_correlation(rows: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Compute each column's Pearson correlation with the label over that column's non-null rows."""

    def build_stats_expr(column: str) -> str:
        x = quoted(column)
        y = f"if({quoted(column)} IS NULL, NULL, {quoted(label)})"
        both_vary = f"min({x}) < max({x}) AND min({y}) < max({y})"
        pearson = ratio(f"covar_pop({x}, {y})", f"stddev_pop({x}) * stddev_pop({y})")
        return (
            f"struct(count({x}) AS n_rows, if({both_vary}, {pearson}, NULL) AS pearson)"
        )

    return aggregate_per_column(
        rows, {column: build_stats_expr(column) for column in columns}
    )


def label_association(rows: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Compute chi-square and Cramer's V for each column against the label.

    Null is treated as its own level. Yates's continuity correction is applied to 2x2 tables.
    """
    n_rows, n_frauds = class_counts(rows, label)
    fraud_rate = ratio(str(n_frauds), str(n_rows))
    levels_df = (
        unpivot(
            rows,
            {c: f"string({quoted(c)})" for c in columns},
            [f"{quoted(label)} AS y"],
        )
        .groupBy("column_name", "value")
        .agg(
            *to_named_columns(
                n="count(*)", excess=f"abs(count_if(y = 1) - count(*) * {fraud_rate})"
            )
        )
    )

    def build_chi_square_expr(residual: str) -> str:
        """Build the chi-square sum. With two classes, both cells of a level share one absolute residual."""
        return f"sum({ratio(f'{residual} * {residual}', f'n * {fraud_rate} * (1 - {fraud_rate})')})"

    chi_square = f"""CASE count(*) WHEN 1 THEN NULL
                     WHEN 2 THEN {build_chi_square_expr("greatest(excess - 0.5D, 0D)")} ELSE {build_chi_square_expr("excess")} END"""
    stats_df = levels_df.groupBy("column_name").agg(
        *to_named_columns(n_levels="count(*)", chi_square=chi_square)
    )
    return fill_missing_column_stats(stats_df, columns, zero=["n_levels"]).selectExpr(
        "*", f"sqrt({ratio('chi_square', str(n_rows))}) AS cramers_v"
    )


def rank_correlations(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Spearman's rho for every column pair, using pairwise-complete observations.

    A value's rank depends on the other column only through that column's nulls. Each distinct value
    is therefore ranked once over all rows and once per column containing nulls, rather than once
    per pair. The ranks are then joined back to the rows.
    """
    names = sorted(columns)
    numeric_df = rows.selectExpr(
        *(f"double({quoted(c)}) AS x{i}" for i, c in enumerate(names))
    )
    aliases = numeric_df.columns
    has_nulls = numeric_df.selectExpr(
        *(f"count({x}) < count(*)" for x in aliases)
    ).first()
    subset_by_col = {
        x: f"with_{x}" if nulls else "every"
        for x, nulls in zip(aliases, has_nulls, strict=True)
    }
    subset_filters = {"every": "TRUE"} | {
        subset_by_col[x]: f"{x} IS NOT NULL"
        for x in aliases
        if subset_by_col[x] != "every"
    }

    ranks_df = _centred_ranks(numeric_df, subset_filters)
    sum_exprs = {
        s: f"struct(sum({s}), sum({s} * rank_{s} * rank_{s}))" for s in subset_filters
    }
    totals = (
        ranks_df.groupBy("column_name")
        .agg(*to_named_columns(n_values="count(*)", **sum_exprs))
        .collect()
    )
    moments = {(row.column_name, s): row[s] for row in totals for s in subset_filters}
    distinct_counts = dict.fromkeys(aliases, 0) | {
        row.column_name: row.n_values for row in totals
    }

    def build_spearman_expr(x: str, y: str) -> str:
        n_rows, sum_squares_x = moments.get((x, subset_by_col[y]), (0, 0.0))
        _, sum_squares_y = moments.get((y, subset_by_col[x]), (0, 0.0))
        sum_products = f"sum({x}_{subset_by_col[y]} * {y}_{subset_by_col[x]})"
        return f"""struct({literal(names[aliases.index(x)])} AS first_column,
                          {literal(names[aliases.index(y)])} AS second_column, {n_rows}L AS n_rows,
                          {ratio(sum_products, literal(math.sqrt(sum_squares_x * sum_squares_y)))} AS rho)"""

    order_by = "round(abs(rho), 9) DESC NULLS LAST, first_column, second_column"
    return (
        _with_ranks(numeric_df, ranks_df, list(subset_filters), distinct_counts)
        .select(
            to_named_columns(
                pairs=array_of(
                    build_spearman_expr(x, y) for x, y in combinations(aliases, 2)
                )
            )
        )
        .selectExpr("inline(pairs)")
        .selectExpr(
            "*",
            f"coalesce(abs(rho) >= {literal(REDUNDANT_CORRELATION_THRESHOLD)}, FALSE) AS redundant",
            f"row_number() OVER (ORDER BY {order_by}) AS place",
        )
    )


def _centred_ranks(numeric_df: DataFrame, subset_filters: dict[str, str]) -> DataFrame:
    """Compute the row count and mean-centred average rank for each column, value and row subset."""
    flag_exprs = [
        f"{predicate} AS {subset}" for subset, predicate in subset_filters.items()
    ]
    counts_df = (
        unpivot_numeric_columns(numeric_df, numeric_df.columns, flag_exprs)
        .groupBy("column_name", "value")
        .agg(
            *to_named_columns(
                **{subset: f"count_if({subset})" for subset in subset_filters}
            )
        )
    )
    rank_exprs = {
        f"rank_{s}": f"{s}_before + ({s} - {s}_total) / 2" for s in subset_filters
    }
    sums_df = running_sums(counts_df, ["column_name"], "value", list(subset_filters))
    return materialize(
        sums_df.select(*counts_df.columns, *to_named_columns(**rank_exprs))
    )


def _with_ranks(
    numeric_df: DataFrame,
    ranks_df: DataFrame,
    subsets: list[str],
    distinct_counts: dict[str, int],
) -> DataFrame:
    """Join ranks to each row, broadcasting the lowest-cardinality columns within a shared size limit."""
    cols_by_cardinality = sorted(distinct_counts, key=distinct_counts.get)
    cumulative_bytes = accumulate(
        distinct_counts[x] * (24 + 8 * len(subsets)) for x in cols_by_cardinality
    )
    broadcast_cols = [
        x
        for x, size in zip(cols_by_cardinality, cumulative_bytes, strict=True)
        if size <= lookup.BROADCAST_BYTES
    ]
    shuffle_cols = cols_by_cardinality[len(broadcast_cols) :]
    result_df = (
        _with_shuffled_ranks(numeric_df, ranks_df, subsets, shuffle_cols)
        if shuffle_cols
        else numeric_df
    )
    for x in broadcast_cols:
        rank_exprs = (f"rank_{subset} AS {x}_{subset}" for subset in subsets)
        column_ranks_df = ranks_df.filter(f"column_name = '{x}'").selectExpr(
            f"value AS {x}", *rank_exprs
        )
        result_df = result_df.join(F.broadcast(column_ranks_df), x, "left")
    return result_df


def _with_shuffled_ranks(
    numeric_df: DataFrame,
    ranks_df: DataFrame,
    subsets: list[str],
    shuffle_cols: list[str],
) -> DataFrame:
    """Replace all ``shuffle_cols`` with their ranks, using one join and one aggregation."""
    keyed_df = materialize(
        numeric_df.selectExpr("*", "monotonically_increasing_id() AS row_key")
    )
    values_df = unpivot(keyed_df, {x: x for x in shuffle_cols}, ["row_key"]).filter(
        "value IS NOT NULL"
    )
    lookup_df = ranks_df.filter(is_in("column_name", shuffle_cols)).drop(*subsets)
    joined_df = lookup.Lookup(lookup_df, ["column_name", "value"], stored=True).join(
        values_df
    )
    passthrough_aggs = {
        x: f"max({x})" for x in numeric_df.columns if x not in shuffle_cols
    }
    pivot_aggs = {
        f"{x}_{s}": f"max(rank_{s}) FILTER (WHERE column_name = '{x}')"
        for x in shuffle_cols
        for s in subsets
    }
    combined_df = joined_df.unionByName(
        keyed_df.drop(*shuffle_cols), allowMissingColumns=True
    )
    return combined_df.groupBy("row_key").agg(
        *to_named_columns(**passthrough_aggs, **pivot_aggs)
    )
