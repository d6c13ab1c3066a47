"""Numeric expressions shared by features, metrics and calibrators. None raise on division by zero."""

from collections.abc import Sequence

from riskframe.functions.sql import literal

PROBABILITY_FLOOR = 1e-7
Z_95 = 1.96


def ratio(numerator: str, divisor: str, default: float | None = None) -> str:
    """Divide as doubles, returning ``default`` if the divisor is zero or either input is null."""
    quotient = f"try_divide(double({numerator}), double({divisor}))"
    return (
        quotient
        if default is None
        else f"coalesce({quotient}, {literal(float(default))})"
    )


def clip(value: str, low: float, high: float) -> str:
    """Clip the value to [low, high], preserving nulls."""
    return f"if({value} IS NULL, NULL, least(greatest({value}, {literal(low)}), {literal(high)}))"


def clipped_log1p(value: str) -> str:
    """Compute ln(1 + value), clipping negative inputs to 0."""
    return f"log1p(if({value} < 0, 0D, {value}))"


def is_finite(value: str) -> str:
    """Check that the value is neither NaN nor infinite."""
    return f"(abs({value}) < double('inf'))"


def is_out_of_range(value: str, low: float | None, high: float | None) -> str:
    """Check whether the value is outside the inclusive bounds. Either bound may be None."""
    bounds = [
        (op, bound) for op, bound in (("<", low), (">", high)) if bound is not None
    ]
    return (
        f"({' OR '.join(f'{value} {op} {literal(x)}' for op, x in bounds) or 'FALSE'})"
    )


def chunked_sum(terms: Sequence[str]) -> str:
    """Sum the terms in chunks, since one long addition chain would overflow the analyzer's stack."""
    starts = range(0, len(terms), 64)
    return " + ".join(
        f"double({' + '.join(terms[start : start + 64])})" for start in starts
    )


def sigmoid(margin: str) -> str:
    """Convert log-odds to a probability."""
    return f"(1D / (1D + exp(-({margin}))))"


def logit(probability: str) -> str:
    """Convert a probability to log-odds, clipping it so the result is finite at 0 and 1."""
    clipped = _clip_probability(probability)
    return f"ln({clipped} / (1D - {clipped}))"


def log_loss(label: str, probability: str) -> str:
    """Compute per-row negative log-likelihood, clipping the probability to stay finite at 0 and 1."""
    clipped = _clip_probability(probability)
    return f"(-ln(if({label} = 1, {clipped}, 1D - {clipped})))"


def standard_error(rate: str, n_rows: str) -> str:
    """Compute the standard error of a sample proportion."""
    return f"sqrt({ratio(f'({rate}) * (1D - ({rate}))', n_rows)})"


def margin_of_error_95(rate: str, n_rows: str) -> str:
    """Compute the half-width of a proportion's 95% confidence interval (normal approximation)."""
    return f"({literal(Z_95)} * {standard_error(rate, n_rows)})"


def case_by_interval(
    value: str,
    edges: Sequence[float],
    results: Sequence[str],
    *,
    right_closed: bool = False,
) -> str:
    """Select the result for the interval containing the value, given ascending ``edges``.

    A value equal to an edge falls in the upper interval, or the lower one if ``right_closed``. The
    conditions are nested as a binary search. Null input returns null.
    """
    op = ">" if right_closed else ">="

    def build_search_expr(first: int, last: int) -> str:
        if first == last:
            return results[first]
        mid = (first + last) // 2
        condition = f"{value} {op} {literal(edges[mid])}"
        return f"if({condition}, {build_search_expr(mid + 1, last)}, {build_search_expr(first, mid)})"

    return f"if({value} IS NULL, NULL, {build_search_expr(0, len(edges))})"


def bin_number(
    value: str,
    inner_edges: Sequence[float],
    *,
    first: int = 0,
    right_closed: bool = False,
) -> str:
    """Return the value's bin index, starting at ``first``. The two outer bins are unbounded."""
    bin_indices = [str(first + i) for i in range(len(inner_edges) + 1)]
    return case_by_interval(value, inner_edges, bin_indices, right_closed=right_closed)


def _clip_probability(probability: str) -> str:
    return clip(probability, PROBABILITY_FLOOR, 1 - PROBABILITY_FLOOR)
