"""Confusion counts at fixed thresholds, and threshold selection policies that do not use payment amounts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from riskframe.config import ThresholdRules
from riskframe.functions.numeric import bin_number, ratio
from riskframe.functions.sql import literal, to_named_columns
from riskframe.operators.evaluation.ranking import (
    COUNT_AGGREGATES,
    with_confusion_counts,
)
from riskframe.operators.reshape import unpivot

THRESHOLD_GRID = tuple(step / 100 for step in range(1, 100))


def sum_below_thresholds(
    scores: DataFrame,
    by: Sequence[str],
    thresholds: Sequence[float],
    measures: Mapping[str, str],
) -> DataFrame:
    """Sum each measure per group and ``threshold``, over the rows below the threshold and over all rows.

    Rows are pre-aggregated into bins between adjacent thresholds, so a fine grid costs no more than
    a single threshold.
    """
    edges = sorted({float(threshold) for threshold in thresholds})
    sums_below = {
        f"{m}_before": f"coalesce(sum({m}) FILTER (WHERE band <= step), 0)"
        for m in measures
    }
    return (
        scores.groupBy(*by, *to_named_columns(band=bin_number("y_score", edges)))
        .agg(*to_named_columns(**measures))
        .selectExpr("*", f"posexplode({literal(edges)}) AS (step, threshold)")
        .groupBy(*by, "threshold")
        .agg(
            *to_named_columns(
                **sums_below, **{f"{m}_total": f"sum({m})" for m in measures}
            )
        )
    )


def with_rates(confusion: DataFrame) -> DataFrame:
    """Add classification rates. When undefined, precision, recall and F-scores are 0 and the rest are null."""
    return confusion.select(
        "*",
        *to_named_columns(
            precision_rate=ratio("tp", "tp + fp", 0),
            recall=ratio("tp", "tp + fn", 0),
            f1=ratio("2 * tp", "2 * tp + fp + fn", 0),
            f2=ratio("5 * tp", "5 * tp + fp + 4 * fn", 0),
            specificity=ratio("tn", "tn + fp"),
            fpr=ratio("fp", "fp + tn"),
            fnr=ratio("fn", "fn + tp"),
        ),
    )


def compute_metrics_at_thresholds(
    scores: DataFrame, by: Sequence[str], thresholds: Sequence[float]
) -> DataFrame:
    """Compute confusion counts and rates, treating scores at or above each threshold as positive."""
    confusion = with_confusion_counts(
        sum_below_thresholds(scores, by, thresholds, COUNT_AGGREGATES)
    )
    return with_rates(confusion.select(*by, "threshold", "tp", "fp", "tn", "fn"))


def threshold_table(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Evaluate the ``THRESHOLD_GRID`` candidates for the count-based policies. Rates are never null."""
    metric_cols = [
        "tp",
        "fp",
        "tn",
        "fn",
        "precision_rate",
        "recall",
        "coalesce(fpr, 0D) AS fpr",
        "f1",
    ]
    return compute_metrics_at_thresholds(scores, by, THRESHOLD_GRID).selectExpr(
        *by, "threshold", *metric_cols
    )


def choose_thresholds(
    candidates: DataFrame, by: Sequence[str], rules: ThresholdRules
) -> DataFrame:
    """Select the best row of a threshold table for each ``policy``, breaking ties by lowest threshold.

    Falls back to the highest threshold if no row satisfies ``max_fpr``, and to the lowest if no row
    reaches ``min_precision``.
    """
    fp_cost = literal(rules.false_positive_cost)
    fn_cost = literal(rules.false_negative_cost)
    objectives = {
        "cost_based": f"fp * {fp_cost} + fn * {fn_cost}",
        "recall_at_fpr": f"if(fpr <= {literal(rules.max_fpr)}, -recall, 2 - threshold)",
        "recall_at_precision": f"if(precision_rate >= {literal(rules.min_precision)}, -recall, 1)",
        "default_argmax_f1": "-f1",
    }
    metrics = "struct(threshold, precision_rate, recall, fpr, f1)"
    policy_aggs = {
        name: f"min_by({metrics}, struct({sql}, threshold))"
        for name, sql in objectives.items()
    }
    selected = candidates.groupBy(*by).agg(*to_named_columns(**policy_aggs))
    return unpivot(
        selected, {name: name for name in objectives}, by, name="policy"
    ).select(*by, "policy", "value.*")
