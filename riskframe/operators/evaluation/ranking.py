"""Metrics for how well scores rank frauds above legitimate payments."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskframe.functions.numeric import ratio
from riskframe.functions.sql import array_of, literal, to_named_columns
from riskframe.operators.lookup import Lookup
from riskframe.operators.ordering import running_sums
from riskframe.sources.scratch import materialize

COUNT_AGGREGATES = {"n_rows": "count(*)", "n_frauds": "count_if(y_true = 1)"}
HAS_BOTH_CLASSES = "sum(n_frauds) NOT IN (0, sum(n_rows))"


def score_levels(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one row per group and distinct score, with confusion counts using that score as the threshold."""
    levels = scores.groupBy(*by, "y_score").agg(*to_named_columns(**COUNT_AGGREGATES))
    return with_confusion_counts(
        running_sums(levels, by, "y_score", list(COUNT_AGGREGATES))
    )


def with_confusion_counts(cumulative_counts: DataFrame) -> DataFrame:
    """Add ``tp``, ``fp``, ``tn`` and ``fn``, derived from the below-threshold and total counts."""
    return cumulative_counts.select(
        "*",
        *to_named_columns(
            tp="n_frauds_total - n_frauds_before",
            fp="(n_rows_total - n_frauds_total) - (n_rows_before - n_frauds_before)",
            tn="n_rows_before - n_frauds_before",
            fn="n_frauds_before",
        ),
    )


def summarize_levels(
    levels: DataFrame, by: Sequence[str], **extra_aggs: str
) -> DataFrame:
    """Compute non-interpolated average precision, ROC AUC, Gini and KS. All are null if a class is absent."""
    positives = "sum(n_frauds)"
    negatives = "sum(n_rows - n_frauds)"
    concordant_pairs = "sum(n_frauds * (tn + (n_rows - n_frauds) / 2))"
    roc_auc = ratio(concordant_pairs, f"double({positives}) * {negatives}")
    metrics = {
        "average_precision": ratio("sum(n_frauds * (tp / (tp + fp)))", positives),
        "roc_auc": roc_auc,
        "gini": f"2 * {roc_auc} - 1",
        "ks": f"max({ratio('tp', 'tp + fn')} - {ratio('fp', 'fp + tn')})",
    }
    aggs = {
        name: f"if({HAS_BOTH_CLASSES}, {sql}, NULL)" for name, sql in metrics.items()
    }
    return levels.groupBy(*by).agg(
        *to_named_columns(
            n_rows="sum(n_rows)", n_frauds=positives, **aggs, **extra_aggs
        )
    )


def ranking_metrics(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute exact ranking metrics per group. Tied scores always fall on the same side of a threshold."""
    return summarize_levels(score_levels(scores, by), by)


def ranking_curves(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return all precision-recall and ROC curve points for groups that contain both classes."""
    levels = score_levels(scores, by)
    auc_metrics = (
        summarize_levels(levels, by)
        .select(*by, "average_precision", "roc_auc")
        .dropna()
    )
    points = levels.select(
        *by,
        "tp",
        "fp",
        *to_named_columns(
            threshold="y_score",
            precision_rate="tp / (tp + fp)",
            recall=ratio("tp", "tp + fn"),
            fpr=ratio("fp", "fp + tn"),
        ),
    )
    return Lookup(auc_metrics, by).join(points)


def ranking_metrics_with_cutoffs(
    scores: DataFrame,
    by: Sequence[str],
    percents: Sequence[float],
    levels: DataFrame | None = None,
) -> DataFrame:
    """Materialize the ranking metrics and the top-k cutoff scores (``cuts``) from a single sort.

    Pass ``levels`` to skip ``score_levels`` if the scores have already been ranked.
    """
    percent_literals = [literal(float(percent)) for percent in percents]
    sizes = {
        k: f"greatest(bigint(rint(n_rows_total * {k} / 100)), 1)"
        for k in percent_literals
    }
    is_cutoff = " OR ".join(
        f"({size} > tp + fp - n_rows AND {size} <= tp + fp)" for size in sizes.values()
    )
    top_k_specs = array_of(
        f"struct({k} AS k_percent, {size} AS n_top)" for k, size in sizes.items()
    )
    cutoff = f"""struct(y_score, tp + fp - n_rows AS rows_above, tp - n_frauds AS frauds_above,
                     n_rows_total AS all_rows, n_frauds_total AS all_frauds, {top_k_specs} AS tops)"""
    cutoffs = f"collect_list({cutoff}) FILTER (WHERE holds_a_cut)"
    levels = score_levels(scores, by) if levels is None else levels
    flagged_levels = levels.selectExpr("*", f"{is_cutoff} AS holds_a_cut")
    return materialize(summarize_levels(flagged_levels, by, cuts=cutoffs))


def top_k_metrics(
    scores: DataFrame, by: Sequence[str], percents: Sequence[float]
) -> DataFrame:
    """Compute precision, recall and lift in the top ``k_percent`` of rows, breaking ties by ``payment_id``."""
    return top_k_metrics_from_cutoffs(
        scores, by, ranking_metrics_with_cutoffs(scores, by, percents)
    )


def top_k_metrics_from_cutoffs(
    scores: DataFrame, by: Sequence[str], ranking: DataFrame
) -> DataFrame:
    """Compute top-k metrics from precomputed ``cuts``. Only rows tied at a cutoff are ranked individually."""
    cutoffs = ranking.selectExpr(*by, "inline(cuts)")
    join_keys = [*by, "y_score"]
    df = scores.selectExpr(*join_keys, "payment_id", "y_true", "1L AS one")
    tied_rows = Lookup(cutoffs, join_keys, stored=True).join(df)
    n_top_frauds = "frauds_above + y_true_before + y_true"
    return (
        running_sums(tied_rows, join_keys, "payment_id", ["one", "y_true"])
        .selectExpr(
            "*", "inline(filter(tops, top -> top.n_top = rows_above + one_before + 1))"
        )
        .select(
            *by,
            "k_percent",
            "n_top",
            *to_named_columns(
                n_top_frauds=n_top_frauds,
                precision_at_k=f"({n_top_frauds}) / n_top",
                recall_at_k=ratio(n_top_frauds, "all_frauds", 0),
                lift_at_k=ratio(f"({n_top_frauds}) / n_top", "all_frauds / all_rows"),
            ),
        )
    )
