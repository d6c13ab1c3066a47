"""Probability and calibration metrics, computed with plain aggregates in one scan and without a sort."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskframe.functions.numeric import bin_number, log_loss, ratio
from riskframe.functions.sql import to_named_columns


def reliability_table(
    scores: DataFrame, by: Sequence[str], bins: int = 10, **extra_aggs: str
) -> DataFrame:
    """Compute predicted and observed fraud rates in equal-width bins. Empty bins are omitted."""
    edges = [i * (1 / bins) for i in range(1, bins)]
    return scores.groupBy(
        *by, *to_named_columns(bin_no=bin_number("y_score", edges))
    ).agg(
        *to_named_columns(
            n_rows="count(*)",
            mean_predicted="avg(y_score)",
            mean_observed="avg(y_true)",
            **extra_aggs,
        )
    )


def probability_metrics(
    scores: DataFrame, by: Sequence[str], bins: int = 10
) -> DataFrame:
    """Compute log loss, Brier score, calibration error, ``reliability`` bins and confusion metrics at 0.5."""
    binned = reliability_table(
        scores,
        by,
        bins,
        loss=f"sum({log_loss('y_true', 'y_score')})",
        squared_error="sum((y_score - y_true) * (y_score - y_true))",
        tp="count_if(y_score >= 0.5D AND y_true = 1)",
        fp="count_if(y_score >= 0.5D AND y_true = 0)",
        tn="count_if(y_score < 0.5D AND y_true = 0)",
        fn="count_if(y_score < 0.5D AND y_true = 1)",
    )
    totals = binned.groupBy(*by).agg(
        *to_named_columns(
            log_loss="sum(loss) / sum(n_rows)",
            brier="sum(squared_error) / sum(n_rows)",
            ece="sum(n_rows * abs(mean_predicted - mean_observed)) / sum(n_rows)",
            reliability="sort_array(collect_list(struct(bin_no, n_rows, mean_predicted, mean_observed)))",
            **{column: f"sum({column})" for column in ("tp", "fp", "tn", "fn")},
        )
    )
    recall = ratio("tp", "tp + fn")
    specificity = ratio("tn", "tn + fp")
    mcc_denominator = "sqrt(double(tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))"
    mcc = ratio("double(tp) * tn - double(fp) * fn", mcc_denominator, 0)
    return totals.select(
        "*",
        *to_named_columns(
            accuracy="(tp + tn) / (tp + fp + tn + fn)",
            balanced_accuracy=f"coalesce(({recall} + {specificity}) / 2, {recall}, {specificity})",
            mcc=f"if(tp + fn > 0 AND tn + fp > 0, {mcc}, NULL)",
        ),
    )
