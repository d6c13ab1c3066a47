"""Fit numeric transforms: imputation, clipping, log transform and scaling."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame

from riskframe.operators.features.steps import Clip, Fill, Log1p, Scale
from riskframe.operators.quantiles import SortedColumn

FIT_LEVELS = CLIP_LOW, LOWER_QUARTILE, MEDIAN, UPPER_QUARTILE, CLIP_HIGH = (
    0.01,
    0.25,
    0.5,
    0.75,
    0.99,
)


def fit_median_fill(column: SortedColumn) -> Fill:
    """Impute nulls with the median, or with 0 if the column has no values."""
    return Fill(column.quantile(MEDIAN) or 0.0)


def fit_clip(column: SortedColumn) -> Clip:
    """Clip to the 1% and 99% quantiles to limit the influence of outliers on the model."""
    if not column.n_values:
        return Clip(-math.inf, math.inf)
    return Clip(column.quantile(CLIP_LOW), column.quantile(CLIP_HIGH))


def fit_robust_scale(column: SortedColumn) -> Scale:
    """Centre on the median and divide by the interquartile range, or by 1 if that is zero."""
    if not column.n_values:
        return Scale(None, 1.0)
    iqr = column.quantile(UPPER_QUARTILE) - column.quantile(LOWER_QUARTILE)
    return Scale(column.quantile(MEDIAN), iqr or 1.0)


QUANTILE_FITS = {
    "median_imputer": fit_median_fill,
    "clip_quantiles": fit_clip,
    "robust_scaler": fit_robust_scale,
}


def transform_sorted_column(
    column: SortedColumn, step: Fill | Clip | Log1p | Scale
) -> SortedColumn:
    """Apply a step to a sorted column, producing the input for the next step.

    All steps preserve value order, so the raw column is only summarized once per chain.
    """
    return column.filled(step.value) if isinstance(step, Fill) else column.mapped(step)


def fit_standard_scales(train: DataFrame, exprs: Mapping[str, str]) -> dict[str, Scale]:
    """Fit the mean and population standard deviation of each named expression in a single scan."""
    stats = train.selectExpr(
        *(
            f"array(avg(double({x})), stddev_pop({x}), double(min({x})), double(max({x})))"
            for x in exprs.values()
        )
    ).first()
    # Detect constant columns by min == max: rounding error can leave their stddev slightly above zero.
    return {
        name: Scale(min_value, 1.0) if min_value == max_value else Scale(mean, stddev)
        for name, (mean, stddev, min_value, max_value) in zip(exprs, stats, strict=True)
    }
