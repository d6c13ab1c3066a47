"""DataFrame reshaping helpers shared across operators."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from riskframe.functions.sql import literal, to_named_columns, quoted, typed_literal


def constant_table(
    spark: SparkSession, records: Sequence[dict], schema: str
) -> DataFrame:
    """Build a small DataFrame of settings or fitted values, embedded in the query plan as a literal."""
    records_literal = typed_literal(list(records), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).selectExpr(f"inline({records_literal})")


def unpivot(
    df: DataFrame,
    values: Mapping[str, str],
    id_columns: Sequence[str] = (),
    *,
    name: str = "column_name",
    value: str = "value",
) -> DataFrame:
    """Unpivot to one row per input row and entry of ``values``, which maps names to SQL expressions."""
    wide_df = df.selectExpr(
        *id_columns, *(f"{sql} AS _entry_{i}" for i, sql in enumerate(values.values()))
    )
    id_names = wide_df.columns[: -len(values)]
    value_dtypes = wide_df.dtypes[-len(values) :]
    # Spark infers struct field nullability from the first entry, and would read a later null as 0.
    nullable = (
        f"CAST({col} AS {dtype})" if dtype.startswith("struct") else col
        for col, dtype in value_dtypes
    )
    return wide_df.unpivot(
        [*map(quoted, id_names)],
        to_named_columns(**dict(zip(values, nullable, strict=True))),
        name,
        value,
    )


def fill_gaps(
    counts: DataFrame,
    group_keys: Sequence[str],
    bucket_col: str,
    buckets_expr: str,
    zero: Sequence[str],
) -> DataFrame:
    """Add rows for the buckets, such as days or bins, that are missing from each group.

    ``counts`` must have at most one row per group and bucket, so the bucket count bounds the group
    size. ``buckets_expr`` is an array of all expected buckets, and may be an aggregate over the
    group. Added rows have 0 in the ``zero`` columns and null in the other value columns.
    """
    value_columns = [
        column for column in counts.columns if column not in (*group_keys, bucket_col)
    ]
    map_entry = f"struct({bucket_col}, struct({', '.join(value_columns)}))"
    grouped_df = counts.groupBy(*group_keys).agg(
        *to_named_columns(
            _slots=buckets_expr, _known=f"map_from_entries(collect_list({map_entry}))"
        )
    )
    lookups = {column: f"_known[{bucket_col}].{column}" for column in value_columns}
    return grouped_df.selectExpr(
        *group_keys, "_known", f"explode(_slots) AS {bucket_col}"
    ).select(
        *group_keys,
        bucket_col,
        *to_named_columns(
            **lookups | {col: f"coalesce({lookups[col]}, 0)" for col in zero}
        ),
    )


def fill_missing_column_stats(
    stats_df: DataFrame, columns: Sequence[str], zero: Sequence[str] = ()
) -> DataFrame:
    """Add rows for columns that had no values to a statistics table keyed by ``column_name``."""
    return fill_gaps(stats_df, [], "column_name", literal(list(columns)), zero)


def prevent_filter_pushdown(df: DataFrame, column: str) -> DataFrame:
    """Prevent filters on an expensive column from being pushed below the projection that computes it.

    Catalyst pushes a filter down by inlining the column's whole expression, which would re-parse
    a document for every predicate. Filters on a generator's output are never pushed down.
    """
    other_columns = [quoted(name) for name in df.columns if name != column]
    return df.selectExpr(
        *other_columns, f"explode(array({quoted(column)})) AS {quoted(column)}"
    )
