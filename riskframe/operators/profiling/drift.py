"""Distribution drift of numeric columns between the earlier and later halves of a table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskframe.functions.numeric import bin_number, case_by_interval, ratio
from riskframe.functions.sql import literal, to_named_columns, quoted
from riskframe.operators.quantiles import DECILES, sorted_columns
from riskframe.operators.reshape import fill_missing_column_stats, unpivot

MIN_SHARE = 1e-6
BAND_EDGES = (0.1, 0.25)
BANDS = ("stable", "moderate", "severe")


def population_stability(
    rows: DataFrame, columns: Sequence[str], time: str
) -> DataFrame:
    """Compute the population stability index (PSI) for each column.

    Rows before the median timestamp form the baseline and define the decile bins.
    """
    epoch_micros = (
        f"({quoted(time)} - TIMESTAMP_NTZ '1970-01-01') DIV INTERVAL 1 MICROSECOND"
    )
    timestamped_df = rows.selectExpr("*", f"double({epoch_micros}) AS _at")
    timestamps = sorted_columns(timestamped_df, ["_at"], [0.5])["_at"]
    # No timestamp lies strictly between the two middle values, so the upper one gives the same split as the median.
    is_baseline = f"_at < {literal(timestamps.neighbours(0.5)[1] if timestamps.n_values else None)}"

    deciles = sorted_columns(timestamped_df.filter(is_baseline), columns, DECILES)
    bin_exprs = {
        c: bin_number(quoted(c), deciles[c].edges(DECILES)[1:-1]) for c in columns
    }
    counts_df = (
        unpivot(timestamped_df, bin_exprs, [f"{is_baseline} AS early"], value="bin_no")
        .filter("bin_no IS NOT NULL")
        .groupBy("column_name", "bin_no")
        .agg(*to_named_columns(n_early="count_if(early)", n_late="count_if(NOT early)"))
    )
    share_exprs = {
        period: ratio(f"n_{period}", f"sum(n_{period}) OVER (PARTITION BY column_name)")
        for period in ("early", "late")
    }
    expected, actual = (
        f"greatest({period}, {literal(MIN_SHARE)})" for period in share_exprs
    )
    psi = f"sum(({actual} - {expected}) * ln({actual} / {expected})) FILTER (WHERE early + late IS NOT NULL)"
    psi_df = (
        counts_df.select("column_name", *to_named_columns(**share_exprs))
        .groupBy("column_name")
        .agg(*to_named_columns(psi=psi))
    )
    band = case_by_interval("psi", BAND_EDGES, [*map(literal, BANDS)])
    return fill_missing_column_stats(psi_df, columns).selectExpr("*", f"{band} AS band")
