"""Exact running sums and ranks within groups of any size.

An ordered window sorts each group in a single task. This module instead range-partitions the sort
key into roughly equal ranges, sorts each range in its own task, and adds the totals of preceding
ranges as offsets. All order-dependent computations in the library build on this: ranking metrics,
profit curves, exact quantiles, rank correlations and ordinal codes.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame

from riskframe.concurrency import compute_task_count
from riskframe.functions.sql import literal, to_named_columns
from riskframe.sources.scratch import materialize

ROWS_PER_RANGE = (50_000, 500_000)
MAX_RANGES = 50_000
SAMPLES_PER_RANGE = 40

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


@dataclass(frozen=True)
class KeyRanges:
    """Contiguous ranges of a sort key. ``number`` is the SQL expression for a row's range index.

    Boundaries come from a hash-based sample and affect only partition balance, never results. They
    are embedded as literals, so a retried task assigns each row to the same range.
    """

    count: int
    number: str

    @classmethod
    def of(cls, df: DataFrame, group_cols: Sequence[str], key: str) -> Self:
        """Compute range boundaries shared by all groups.

        ``df`` must be materialized and unique on ``group_cols`` and ``key``.
        """
        n_rows = df.count()
        n_cores = df.sparkSession.sparkContext.defaultParallelism
        target_ranges = min(
            compute_task_count(n_cores, n_rows, *ROWS_PER_RANGE), MAX_RANGES
        )
        if target_ranges == 1:
            return cls(1, "0")
        stride = max(n_rows // (target_ranges * SAMPLES_PER_RANGE), 1)
        sample_df = df.filter(
            f"pmod(xxhash64({', '.join([*group_cols, key])}), {stride}) = 0"
        )
        every_nth = f"(cut, i) -> (i + 1) % {SAMPLES_PER_RANGE} = 0"
        (boundaries_json,) = sample_df.selectExpr(
            f"to_json(filter(sort_array(collect_list({key})), {every_nth}))"
        ).first()
        n_boundaries = len(json.loads(boundaries_json))
        array_type = f"array<{df.schema[key].dataType.simpleString()}>"
        boundary_expr = f"get(from_json({literal(boundaries_json)}, {literal(array_type)}), passed + step - 1)"
        # Binary search: try decreasing powers of two, advancing only if the boundary is <= the key.
        steps = literal(
            [2**power for power in range(n_boundaries.bit_length(), -1, -1)]
        )
        search_expr = f"aggregate({steps}, 0, (passed, step) -> passed + if({boundary_expr} <= {key}, step, 0))"
        return cls(n_boundaries + 1, search_expr)


def running_sums(
    df: DataFrame, group_cols: Sequence[str], key: str, measures: Sequence[str]
) -> DataFrame:
    """Add ``<measure>_before`` (the exclusive running sum by ``key``) and ``<measure>_total`` per group.

    ``df`` must be unique on ``group_cols`` and ``key``. Aggregate ties first, which also avoids skew
    by reducing each hot key to one row.
    """
    df = materialize(df)
    ranges = KeyRanges.of(df, group_cols, key)
    if group_cols and ranges.count == 1:
        # The row count shows that all groups together fit in one range, so a plain window is safe.
        return running_sums_single_window(df, group_cols, key, measures)

    bucketed_df = df.selectExpr("*", f"{ranges.number} AS _range")
    range_sums_df = bucketed_df.groupBy(*group_cols, "_range").agg(
        *to_named_columns(**{m: f"sum({m})" for m in measures})
    )
    offsets_df = (
        running_sums_single_window(range_sums_df, group_cols, "_range", measures)
        .drop(*measures)
        .withColumnsRenamed({f"{m}_before": m for m in measures})
        .selectExpr("*", "TRUE AS _carried")
    )
    # An offset row sorts first in each window partition, so the offsets need no join or broadcast.
    window = f"PARTITION BY {', '.join([*group_cols, '_range'])} ORDER BY _carried NULLS LAST, {key} {_PRECEDING_ROWS_FRAME}"
    return (
        bucketed_df.unionByName(offsets_df, allowMissingColumns=True)
        .repartitionById(ranges.count, "_range")
        .selectExpr(
            *df.columns,
            "_carried",
            *(f"sum({m}) OVER ({window}) AS {m}_before" for m in measures),
            *(f"max({m}_total) OVER ({window}) AS {m}_total" for m in measures),
        )
        .filter("_carried IS NULL")
        .drop("_carried")
    )


def number_rows(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str], name: str
) -> DataFrame:
    """Add a 1-based row number per group. The ascending ``order_by`` expressions must break all ties."""
    key_fields = ", ".join(f"{expr} AS key_{i}" for i, expr in enumerate(order_by))
    keyed_df = df.selectExpr("*", f"struct({key_fields}) AS _key", "1L AS _row")
    return running_sums(keyed_df, group_cols, "_key", ["_row"]).selectExpr(
        *df.columns, f"_row_before + 1 AS {name}"
    )


def running_sums_single_window(
    df: DataFrame, group_cols: Sequence[str], key: str, measures: Sequence[str]
) -> DataFrame:
    """Compute ``running_sums`` with a plain window. Each group must fit in a single task."""
    window = (
        f"PARTITION BY {', '.join(group_cols)} ORDER BY {key}"
        if group_cols
        else f"ORDER BY {key}"
    )
    return df.selectExpr(
        "*",
        *(
            f"coalesce(sum({m}) OVER ({window} {_PRECEDING_ROWS_FRAME}), 0) AS {m}_before"
            for m in measures
        ),
        *(
            f"sum({m}) OVER ({window} {_UNBOUNDED_FRAME}) AS {m}_total"
            for m in measures
        ),
    )
