"""Approximate ranking metrics from a score histogram, with error bounds verified at runtime."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskframe.functions.numeric import ratio
from riskframe.functions.sql import literal, to_named_columns
from riskframe.operators.evaluation.ranking import (
    COUNT_AGGREGATES,
    ranking_metrics,
    summarize_levels,
    with_confusion_counts,
)
from riskframe.operators.lookup import Lookup
from riskframe.sources.scratch import materialize

BINS_PER_LOG_ODDS = 1024
ALLOWED_ERROR = {"average_precision": 0.005, "roc_auc": 0.002, "ks": 0.005}


def approx_ranking_metrics(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ranking metrics within ``ALLOWED_ERROR``, normally in one scan and without a large shuffle.

    Bins have equal width in log-odds, so they are narrower where scores cluster near 0 or 1, and the
    range of a double limits the bin count per group. Rows in the same bin are treated as ties. The
    best-case and worst-case orderings within bins bound the error; groups whose bound exceeds the
    tolerance fall back to the exact computation.
    """
    log_odds = "CASE y_score WHEN 0 THEN -750D WHEN 1 THEN 40D ELSE ln(y_score / (1 - y_score)) END"
    bins = scores.groupBy(
        *by, *to_named_columns(bin_no=f"floor({log_odds} * {BINS_PER_LOG_ODDS})")
    ).agg(*to_named_columns(**COUNT_AGGREGATES, blurred="min(y_score) < max(y_score)"))
    partition_by = f"PARTITION BY {', '.join(by)}"
    window_sums = {
        f"{m}_before": f"sum({m}) OVER ({partition_by} ORDER BY bin_no) - {m}"
        for m in COUNT_AGGREGATES
    }
    window_sums |= {
        f"{m}_total": f"sum({m}) OVER ({partition_by})" for m in COUNT_AGGREGATES
    }

    negatives = "(n_rows - n_frauds)"
    best_precision = ratio("tp", f"tp + fp - {negatives}", 0)
    worst_precision = "(tp - n_frauds + 1) / (tp - n_frauds + 1 + fp)"
    best_fpr = ratio(f"fp - if(blurred, {negatives}, 0)", "fp + tn")
    estimates = summarize_levels(
        with_confusion_counts(bins.select("*", *to_named_columns(**window_sums))),
        by,
        average_precision_error=ratio(
            f"sum(if(blurred, n_frauds * ({best_precision} - {worst_precision}), 0))",
            "sum(n_frauds)",
        ),
        roc_auc_error=ratio(
            f"sum(if(blurred, n_frauds / 2 * {negatives}, 0))",
            f"double(sum(n_frauds)) * sum({negatives})",
        ),
        best_ks=f"max({ratio('tp', 'tp + fn')} - {best_fpr})",
    ).selectExpr("*", "best_ks - ks AS ks_error")

    estimates = materialize(estimates)
    exceeds_tolerance = " OR ".join(
        f"{name}_error > {literal(x)}" for name, x in ALLOWED_ERROR.items()
    )
    columns = [*by, *COUNT_AGGREGATES, *ALLOWED_ERROR]
    fallback_groups = estimates.filter(exceeds_tolerance).select(*by)
    if fallback_groups.isEmpty():
        return estimates.select(columns)
    exact = ranking_metrics(Lookup(fallback_groups, by, stored=True).join(scores), by)
    return (
        estimates.filter(f"({exceeds_tolerance}) IS NOT TRUE")
        .select(columns)
        .union(exact.select(columns))
    )
