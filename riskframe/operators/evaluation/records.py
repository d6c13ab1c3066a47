"""Build the full metric record of a scored split: scalar, per-threshold and top-k metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskframe.config import MetricSettings
from riskframe.functions.sql import to_named_columns
from riskframe.operators.evaluation.probability import probability_metrics
from riskframe.operators.evaluation.ranking import (
    ranking_metrics_with_cutoffs,
    top_k_metrics_from_cutoffs,
)
from riskframe.operators.evaluation.thresholds import compute_metrics_at_thresholds

NESTED_TABLES = ("by_threshold", "by_top_k")


def metric_records(
    scores: DataFrame,
    by: Sequence[str],
    settings: MetricSettings,
    levels: DataFrame | None = None,
) -> DataFrame:
    """Return one row per group with all scalar metrics, plus metric maps keyed by threshold and top-k percent."""
    ranking = ranking_metrics_with_cutoffs(scores, by, settings.top_k_percent, levels)
    threshold_metrics = compute_metrics_at_thresholds(scores, by, settings.thresholds)
    top_k_metrics = top_k_metrics_from_cutoffs(scores, by, ranking)
    return (
        ranking.drop("cuts")
        .join(
            probability_metrics(scores, by, settings.calibration_bins).drop(
                "reliability"
            ),
            list(by),
        )
        .join(
            _aggregate_to_map(threshold_metrics, by, "threshold", "by_threshold"),
            list(by),
        )
        .join(_aggregate_to_map(top_k_metrics, by, "k_percent", "by_top_k"), list(by))
    )


def records_by_split(records: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate the per-split records of each group into one ``record`` map keyed by ``split``."""
    metric_cols = ", ".join(
        column for column in records.columns if column not in (*by, "split")
    )
    entries = f"collect_list(struct(split, struct({metric_cols})))"
    return records.groupBy(*by).agg(
        *to_named_columns(record=f"map_from_entries({entries})")
    )


def _aggregate_to_map(
    df: DataFrame, by: Sequence[str], key_col: str, output_col: str
) -> DataFrame:
    metric_cols = ", ".join(
        column for column in df.columns if column not in (*by, key_col)
    )
    entries = f"sort_array(collect_list(struct({key_col} AS setting, struct({metric_cols}) AS figures)))"
    string_key = r"regexp_replace(string(entry.setting), '\\.0$', '')"
    map_entries = f"transform({entries}, entry -> struct({string_key}, entry.figures))"
    return df.groupBy(*by).agg(
        *to_named_columns(**{output_col: f"map_from_entries({map_entries})"})
    )
