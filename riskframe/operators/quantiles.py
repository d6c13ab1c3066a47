"""Exact quantiles for multiple columns, without fully sorting or collecting any column.

Spark's ``percentile`` holds all distinct values in a single task. This module instead uses a sample
to bracket the value at each target rank. One scan then counts the values outside the brackets and
retains those inside, so only a few percent of the data is shuffled and ranked. The sample affects
performance, never results.
"""

import math
from bisect import bisect_right
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from typing import Self

from pyspark.sql import DataFrame

from riskframe.functions.numeric import case_by_interval
from riskframe.functions.sql import case_by_key, literal, to_named_columns, quoted
from riskframe.operators.ordering import running_sums
from riskframe.operators.reshape import unpivot

DECILES = tuple(step / 10 for step in range(11))

SAMPLE_ROWS = (20_000, 1_000_000)
BRACKET_SIGMAS = 5.0


@dataclass(frozen=True)
class SortedColumn:
    """Order statistics of a column. ``at`` returns the value at a precomputed, 0-based ascending rank."""

    n_values: int
    n_missing: int
    at: Callable[[int], float]

    def neighbours(self, probability: float) -> tuple[float, float]:
        """Return the lower and upper values used to interpolate a quantile."""
        position = _quantile_position(self.n_values, probability)
        return self.at(math.floor(position)), self.at(math.ceil(position))

    def quantile(self, probability: float) -> float | None:
        """Return the quantile, linearly interpolated at (n - 1) * probability, or None if there are no values."""
        if not self.n_values:
            return None
        lower, upper = self.neighbours(probability)
        return lower + float(_quantile_position(self.n_values, probability) % 1) * (
            upper - lower
        )

    def edges(self, probabilities: Sequence[float]) -> list[float]:
        """Return the distinct quantiles at ``probabilities`` in ascending order."""
        return (
            sorted({self.quantile(p) for p in probabilities}) if self.n_values else []
        )

    def mapped(self, func: Callable[[float], float]) -> Self:
        """Return the column transformed by ``func``, which must be monotonically non-decreasing."""
        return replace(self, at=lambda rank: func(self.at(rank)))

    def filled(self, value: float) -> Self:
        """Return the column with nulls filled with ``value``, shifting the ranks of larger values up."""

        def get_value_at(rank: int) -> float:
            unshifted = self.at(rank) if rank < self.n_values else math.inf
            shifted = (
                self.at(rank - self.n_missing) if rank >= self.n_missing else -math.inf
            )
            return min(max(shifted, value), unshifted)

        return type(self)(self.n_values + self.n_missing, 0, get_value_at)


def sorted_columns(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    *,
    fillable: bool = False,
) -> dict[str, SortedColumn]:
    """Compute the order statistics needed for each numeric column's quantiles at ``probabilities``.

    Scans ``df`` three times, plus once more if a target rank falls outside the sampled brackets.
    With ``fillable``, the same quantiles can also be computed after nulls are filled.
    """
    numeric_df = df.select(
        to_named_columns(**{column: f"double({quoted(column)})" for column in columns})
    )
    n_rows, *counts = numeric_df.selectExpr(
        "count(*)", *(f"count({quoted(c)})" for c in columns)
    ).first()
    non_null_counts = dict(zip(columns, counts, strict=True))
    target_ranks = {
        column: _required_ranks(count, n_rows - count if fillable else 0, probabilities)
        for column, count in non_null_counts.items()
        if count
    }
    order_stats: dict[str, dict[int, float]] = {column: {} for column in columns}
    if target_ranks:
        order_stats |= _select_values_at_ranks(
            numeric_df,
            target_ranks,
            _estimate_brackets(numeric_df, n_rows, non_null_counts, target_ranks),
        )
    if retry_ranks := {
        c: ranks
        for c, ranks in target_ranks.items()
        if len(order_stats[c]) < len(ranks)
    }:
        order_stats |= _select_values_at_ranks(
            numeric_df, retry_ranks, dict.fromkeys(retry_ranks, [-math.inf])
        )
    return {
        c: SortedColumn(count, n_rows - count, order_stats[c].__getitem__)
        for c, count in non_null_counts.items()
    }


def _quantile_position(n_values: int, probability: float) -> Fraction:
    """Return the position as an exact fraction, so integer positions have no floating-point error."""
    return (n_values - 1) * Fraction(str(probability))


def _required_ranks(
    n_values: int, n_filled: int, probabilities: Sequence[float]
) -> list[int]:
    positions = set()
    for probability in probabilities:
        filled_position = _quantile_position(n_values + n_filled, probability)
        positions |= {
            _quantile_position(n_values, probability),
            filled_position,
            filled_position - n_filled,
        }
    ranks = {
        round_func(position)
        for position in positions
        for round_func in (math.floor, math.ceil)
    }
    return sorted(rank for rank in ranks if 0 <= rank < n_values)


def _estimate_brackets(
    numeric_df: DataFrame,
    n_rows: int,
    non_null_counts: dict[str, int],
    target_ranks: dict[str, list[int]],
) -> dict[str, list[float]]:
    """Return each column's ascending bracket boundaries, alternating inclusive start and exclusive end."""
    fraction = min(min(max(n_rows**0.8, SAMPLE_ROWS[0]), SAMPLE_ROWS[1]) / n_rows, 1.0)
    bound_probs: dict[str, list[float]] = {column: [] for column in target_ranks}
    for column, ranks in target_ranks.items():
        sample_size = non_null_counts[column] * fraction
        for p in (rank / non_null_counts[column] for rank in ranks):
            margin = BRACKET_SIGMAS * (
                math.sqrt(p * (1 - p) / sample_size) + 1 / sample_size
            )
            bound_probs[column] += [max(p - margin, 0.0), min(p + margin, 1.0)]
    estimates = (
        numeric_df.sample(fraction, seed=0)
        .selectExpr(
            *(
                f"percentile_approx({quoted(c)}, {literal(probs)})"
                for c, probs in bound_probs.items()
            )
        )
        .first()
    )

    brackets = {}
    for (column, probabilities), values in zip(
        bound_probs.items(), estimates, strict=True
    ):
        unbounded = {0.0: -math.inf, 1.0: math.inf}
        bounds = [
            unbounded.get(probability, value)
            for probability, value in zip(probabilities, values or (), strict=False)
        ]
        merged_bounds: list[float] = []
        for low, high in sorted(zip(bounds[::2], bounds[1::2], strict=True)):
            exclusive_end = math.nextafter(high, math.inf)
            if merged_bounds and low <= merged_bounds[-1]:
                merged_bounds[-1] = max(merged_bounds[-1], exclusive_end)
            else:
                merged_bounds += [low, exclusive_end]
        brackets[column] = merged_bounds
    return brackets


def _select_values_at_ranks(
    numeric_df: DataFrame,
    target_ranks: dict[str, list[int]],
    brackets: dict[str, list[float]],
) -> dict[str, dict[int, float]]:
    """Return the value at each target rank, omitting ranks that fall outside the brackets."""

    def collapse_gaps(column: str) -> str:
        starts = [-math.inf, *brackets[column]]
        interval_exprs = [
            quoted(column) if i % 2 else literal(start)
            for i, start in enumerate(starts)
        ]
        return case_by_interval(quoted(column), brackets[column], interval_exprs)

    counts_df = (
        unpivot(numeric_df, {column: collapse_gaps(column) for column in target_ranks})
        .filter("value IS NOT NULL")
        .groupBy("column_name", "value")
        .agg(*to_named_columns(n="count(*)"))
    )
    ranks_expr = case_by_key(
        "column_name",
        {column: literal(ranks) for column, ranks in target_ranks.items()},
    )
    matched_rows = (
        running_sums(counts_df, ["column_name"], "value", ["n"])
        .selectExpr(
            "column_name",
            "value",
            f"explode(filter({ranks_expr}, r -> r >= n_before AND r < n_before + n)) AS rank",
        )
        .collect()
    )
    order_stats: dict[str, dict[int, float]] = {column: {} for column in target_ranks}
    for column, value, rank in matched_rows:
        if bisect_right(brackets[column], value) % 2:
            order_stats[column][rank] = value
    return order_stats
