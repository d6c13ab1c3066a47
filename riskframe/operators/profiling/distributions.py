"""Numeric column distributions: histograms, density curves, outliers and approximate quantiles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.numeric import is_out_of_range, ratio
from riskframe.functions.sql import literal, to_named_columns, quoted
from riskframe.operators.profiling.overview import aggregate_per_column
from riskframe.operators.quantiles import SortedColumn, sorted_columns
from riskframe.operators.reshape import (
    constant_table,
    fill_missing_column_stats,
    unpivot,
)

HISTOGRAM_BINS = 39
TRIM_LOW, TRIM_HIGH = 0.01, 0.99
LONG_TAIL_RATIO = 50

DENSITY_POINTS = 240
# Values are pre-aggregated into this many cells per bandwidth, which changes the curve by under 0.1%.
CELLS_PER_BANDWIDTH = 32
# Beyond nine bandwidths the kernel is below 1e-17 of its peak.
KERNEL_RADIUS = 9

QUANTILE_ACCURACY = 4_000


def unpivot_numeric_columns(
    rows: DataFrame, columns: Sequence[str], passthrough: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns into ``column_name`` and ``value`` rows, dropping nulls."""
    cast_exprs = {column: f"double({quoted(column)})" for column in columns}
    return unpivot(rows, cast_exprs, passthrough).filter("value IS NOT NULL")


def histograms(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute equal-width histograms spanning the observed values within the 1% and 99% quantiles."""
    return _compute_histograms(
        unpivot_numeric_columns(rows, columns),
        _compute_axes(rows, columns, snug=True),
        [],
    )


def histograms_by_class(
    rows: DataFrame, columns: Sequence[str], label: str
) -> DataFrame:
    """Compute a histogram per class, using shared bins from the 1% to the 99% quantile."""
    axes_df = _compute_axes(rows, columns, snug=False).selectExpr(
        "*", f"explode(array(0L, 1L)) AS {quoted(label)}"
    )
    return _compute_histograms(
        unpivot_numeric_columns(rows, columns, [quoted(label)]), axes_df, [label]
    )


def density_curves(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute a Gaussian kernel density estimate over the histogram range, with Scott's bandwidth."""
    axes_df = _compute_axes(rows, columns, snug=True)
    trimmed_df = _join_axes(unpivot_numeric_columns(rows, columns), axes_df, []).filter(
        "kept"
    )
    bandwidths_df = trimmed_df.groupBy("column_name").agg(
        *to_named_columns(
            n_kept="count(*)", bandwidth="pow(count(*), -0.2D) * stddev_samp(position)"
        )
    )
    bandwidths_df = constant_table(
        rows.sparkSession,
        [row.asDict() for row in bandwidths_df.collect()],
        "column_name string, n_kept bigint, bandwidth double",
    )
    cells_df = (
        trimmed_df.join(F.broadcast(bandwidths_df), "column_name")
        .groupBy(
            *("column_name", "log_scale", "start", "stop", "n_kept", "bandwidth"),
            *to_named_columns(
                cell=f"floor((position - start) / bandwidth * {CELLS_PER_BANDWIDTH})"
            ),
        )
        .agg(*to_named_columns(n_rows="count(*)", centre="avg(position)"))
    )
    last_index = DENSITY_POINTS - 1
    distance = "((at - centre) / bandwidth)"
    kernel = (
        f"if(abs({distance}) < {KERNEL_RADIUS}, exp(-{distance} * {distance} / 2), 0D)"
    )
    return (
        cells_df.selectExpr("*", f"explode(sequence(0, {last_index})) AS point_no")
        .selectExpr("*", f"start + point_no * (stop - start) / {last_index} AS at")
        .groupBy(
            "column_name",
            "point_no",
            "log_scale",
            *to_named_columns(x=_from_axis_scale("at")),
        )
        .agg(
            *to_named_columns(
                height=f"sum(n_rows * {kernel} / (n_kept * bandwidth)) / sqrt(2 * pi())"
            )
        )
        .selectExpr(
            "* EXCEPT (height)",
            "if(log_scale, height / (x * ln(10)), height) AS density",
        )
    )


def tukey_outliers(rows: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Compute the share of values outside Tukey's fences (1.5 and 3 IQR) and the outliers' fraud lift."""

    def build_stats_expr(column: str, values: SortedColumn) -> str:
        value = quoted(column)
        q1 = values.quantile(0.25)
        q3 = values.quantile(0.75)
        is_outlier, is_extreme = (
            (
                is_out_of_range(
                    value, q1 - multiplier * (q3 - q1), q3 + multiplier * (q3 - q1)
                )
                if values.n_values
                else "FALSE"
            )
            for multiplier in (1.5, 3.0)
        )
        fraud_rate = f"avg({quoted(label)}) FILTER (WHERE {is_outlier})"
        return f"""struct(double({literal(q1)}) AS q1, double({literal(q3)}) AS q3,
                          count_if({is_outlier}) AS n_outliers,
                          {ratio(f"count_if({is_outlier})", f"count({value})")} AS outlier_share,
                          {ratio(f"count_if({is_extreme})", f"count({value})")} AS extreme_share,
                          {fraud_rate} AS outlier_fraud_rate,
                          {ratio(fraud_rate, f"avg({quoted(label)})")} AS lift)"""

    quartiles = sorted_columns(rows, columns, (0.25, 0.75))
    return aggregate_per_column(
        rows,
        {column: build_stats_expr(column, quartiles[column]) for column in columns},
    )


def approx_quantiles(
    rows: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Estimate quantiles from one sketch per column, with a rank error of about 1 / ``QUANTILE_ACCURACY``."""
    probabilities_expr = literal([*map(float, probabilities)])
    estimates_df = (
        unpivot_numeric_columns(rows, columns)
        .groupBy("column_name")
        .agg(
            *to_named_columns(
                n_values="count(*)",
                found=f"percentile_approx(value, {probabilities_expr}, {QUANTILE_ACCURACY})",
            )
        )
    )
    return (
        fill_missing_column_stats(estimates_df, columns, zero=["n_values"])
        .selectExpr("*", f"posexplode({probabilities_expr}) AS (nth, q)")
        .selectExpr("column_name", "q", "n_values", "found[nth] AS estimate")
    )


def _compute_axes(rows: DataFrame, columns: Sequence[str], *, snug: bool) -> DataFrame:
    """Return the trim bounds, scale and scaled range for each column that varies after trimming.

    The bounds are the trimming quantiles or, if ``snug``, the min and max observed within them.
    """
    axes = []
    for name, column in sorted_columns(
        rows, columns, (0.0, TRIM_LOW, 0.5, TRIM_HIGH, 1.0)
    ).items():
        if not column.n_values:
            continue
        low, high = column.quantile(TRIM_LOW), column.quantile(TRIM_HIGH)
        if snug:
            low = min(value for value in column.neighbours(TRIM_LOW) if value >= low)
            high = max(value for value in column.neighbours(TRIM_HIGH) if value <= high)
        has_long_tail = column.quantile(1.0) > LONG_TAIL_RATIO * column.quantile(0.5)
        log_scale = has_long_tail and column.quantile(0.0) > 0
        axes.append(
            {"column_name": name, "low": low, "high": high, "log_scale": log_scale}
        )
    schema = "column_name string, low double, high double, log_scale boolean"
    return (
        constant_table(rows.sparkSession, axes, schema)
        .select(
            "*",
            *to_named_columns(start=_to_axis_scale("low"), stop=_to_axis_scale("high")),
        )
        .filter("start < stop")
    )


def _join_axes(
    values_df: DataFrame, axes_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    return values_df.join(F.broadcast(axes_df), ["column_name", *group_cols]).select(
        "*",
        *to_named_columns(
            kept="value BETWEEN low AND high", position=_to_axis_scale("value")
        ),
    )


def _compute_histograms(
    values_df: DataFrame, axes_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    n_bins = HISTOGRAM_BINS
    keys = ["column_name", *group_cols]
    bin_no = f"if(kept, least({n_bins - 1}, int({n_bins} * (position - start) / (stop - start))), -1)"
    counts_df = (
        _join_axes(values_df, axes_df, group_cols)
        .groupBy(*keys, *to_named_columns(bin_no=bin_no))
        .agg(*to_named_columns(n="count(*)"))
        .groupBy(keys)
        .agg(
            *to_named_columns(
                counts="map_from_entries(collect_list(struct(bin_no, n)))",
                n_kept="sum(n) FILTER (WHERE bin_no >= 0)",
            )
        )
    )
    return (
        axes_df.join(counts_df, keys, "left")
        .selectExpr("*", f"explode(sequence(0, {n_bins - 1})) AS bin_no")
        .select(
            *keys,
            "bin_no",
            "log_scale",
            *to_named_columns(
                bin_low=_from_axis_scale(f"start + bin_no * (stop - start) / {n_bins}"),
                bin_high=_from_axis_scale(
                    f"start + (bin_no + 1) * (stop - start) / {n_bins}"
                ),
                n_rows="coalesce(counts[bin_no], 0)",
                n_trimmed="coalesce(counts[-1], 0)",
                n_kept="n_kept",
            ),
        )
        .selectExpr(
            "* EXCEPT (n_kept)",
            f"{ratio('n_rows', 'n_kept * (bin_high - bin_low)')} AS density",
        )
    )


def _to_axis_scale(value: str) -> str:
    return f"if(log_scale, log10({value}), {value})"


def _from_axis_scale(position: str) -> str:
    return f"if(log_scale, pow(10, {position}), {position})"
