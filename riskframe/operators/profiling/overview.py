"""Basic table profiling: row counts, null rates, cardinality, cold-start entities and sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskframe.config import DataContract
from riskframe.functions.numeric import ratio
from riskframe.functions.sql import literal, to_named_columns, quoted
from riskframe.operators.reshape import fill_missing_column_stats, unpivot

# 2^14 HyperLogLog registers give a standard error of about 0.8% on distinct counts.
SKETCH_BITS = 14


def class_counts(rows: DataFrame, label: str) -> tuple[int, int]:
    """Return the total row count and the fraud count."""
    return tuple(rows.selectExpr("count(*)", f"count_if({quoted(label)} = 1)").first())


def prevalence(rows: DataFrame, label: str) -> str:
    """Return the overall fraud rate as a SQL literal, or NULL for an empty table."""
    n_rows, n_frauds = class_counts(rows, label)
    return literal(n_frauds / n_rows if n_rows else None)


def table_summary(rows: DataFrame, contract: DataContract) -> DataFrame:
    """Return a one-row summary of table size, duplicates (by row key), prevalence and time range."""
    fraud_count = f"count_if({quoted(contract.target)} = 1)"
    timestamp_col = quoted(contract.timestamp)
    return rows.select(
        to_named_columns(
            n_rows="count(*)",
            n_features=str(len(contract.feature_names)),
            n_duplicates=f"count(*) - count(DISTINCT {quoted(contract.row_key)})",
            n_frauds=fraud_count,
            prevalence=ratio(fraud_count, "count(*)"),
            **{f"first_{contract.timestamp}": f"min({timestamp_col})"},
            **{f"last_{contract.timestamp}": f"max({timestamp_col})"},
        )
    )


def null_shares(rows: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Compute each column's null rate overall and per class, and the absolute ``gap`` between classes."""

    def build_stats_expr(column: str) -> str:
        null_rate = f"avg(int({quoted(column)} IS NULL))"
        return f"""struct({null_rate} AS null_fraction,
                          {null_rate} FILTER (WHERE {quoted(label)} = 0) AS null_share_legitimate,
                          {null_rate} FILTER (WHERE {quoted(label)} = 1) AS null_share_fraud)"""

    return aggregate_per_column(
        rows, {column: build_stats_expr(column) for column in columns}
    ).selectExpr("*", "abs(null_share_legitimate - null_share_fraud) AS gap")


def aggregate_per_column(rows: DataFrame, agg_exprs: dict[str, str]) -> DataFrame:
    """Aggregate a struct per column in a single scan, then unpivot to one row per column."""
    wide_df = rows.select(to_named_columns(**agg_exprs))
    return unpivot(wide_df, {name: quoted(name) for name in agg_exprs}).select(
        "column_name", "value.*"
    )


def cardinality(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's exact count of distinct non-null values and its cardinality class."""
    dtypes = dict(rows.dtypes)
    distinct_types = sorted({dtypes[column] for column in columns})

    def to_typed_struct(column: str) -> str:
        fields = (
            quoted(column) if t == dtypes[column] else f"CAST(NULL AS {t})"
            for t in distinct_types
        )
        return f"struct({', '.join(f'{field} AS slot_{i}' for i, field in enumerate(fields))})"

    values_df = unpivot(rows, {c: to_typed_struct(c) for c in columns}).select(
        "column_name", "value.*"
    )
    is_not_null = " OR ".join(f"{field} IS NOT NULL" for field in values_df.columns[1:])
    counts_df = (
        values_df.groupBy(values_df.columns)
        .agg(*to_named_columns(n_rows="count(*)"))
        .groupBy("column_name")
        .agg(
            *to_named_columns(
                n_distinct=f"count_if({is_not_null})", n_rows="sum(n_rows)"
            )
        )
    )
    return _with_cardinality_class(
        fill_missing_column_stats(counts_df, columns, zero=["n_distinct", "n_rows"])
    )


def approx_cardinality(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate cardinality with one HyperLogLog sketch per column, so only sketches are shuffled."""
    hash_exprs = {
        c: f"if({quoted(c)} IS NULL, NULL, xxhash64({quoted(c)}))" for c in columns
    }
    counts_df = (
        unpivot(rows, hash_exprs)
        .groupBy("column_name")
        .agg(
            *to_named_columns(
                n_values="count(value)",
                n_distinct=f"hll_sketch_estimate(hll_sketch_agg(value, {SKETCH_BITS}))",
                n_rows="count(*)",
            )
        )
    )
    return _with_cardinality_class(
        fill_missing_column_stats(counts_df, columns, zero=counts_df.columns[1:])
    )


def cold_start(rows: DataFrame, entity: str, time: str, recent_days: int) -> DataFrame:
    """Count entities that occur only once, and recent rows from entities with no earlier history."""
    (max_timestamp,) = rows.selectExpr(f"max({quoted(time)})").first()
    is_recent = f"{quoted(time)} >= CAST({literal(max_timestamp)} AS timestamp_ntz) - INTERVAL {recent_days} DAYS"
    return (
        rows.filter(f"{quoted(entity)} IS NOT NULL")
        .groupBy(quoted(entity))
        .agg(*to_named_columns(n_rows="count(*)", n_recent=f"count_if({is_recent})"))
        .select(
            to_named_columns(
                n_entities="count(*)",
                n_singletons="count_if(n_rows = 1)",
                n_recent_rows="coalesce(sum(n_recent), 0)",
                n_unseen_rows="coalesce(sum(n_recent) FILTER (WHERE n_recent = n_rows), 0)",
            )
        )
        .selectExpr("*", f"{ratio('n_unseen_rows', 'n_recent_rows')} AS unseen_share")
    )


def sample_rows(rows: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Return a uniform sample of distinct rows, determined only by their keys and the seed."""
    hash_expr = f"xxhash64({quoted(key)}, {seed}) AS _draw"
    sampled_keys_df = (
        rows.selectExpr(quoted(key), hash_expr)
        .distinct()
        .orderBy("_draw", quoted(key))
        .limit(size)
    )
    return rows.join(sampled_keys_df, key, "left_semi").distinct()


def _with_cardinality_class(counts_df: DataFrame) -> DataFrame:
    return counts_df.selectExpr(
        "* EXCEPT (n_rows)",
        """CASE WHEN 10 * n_distinct >= 9 * n_rows THEN 'id_like'
                WHEN n_distinct >= 100 THEN 'high'
                WHEN n_distinct >= 5 THEN 'categorical'
                ELSE 'small' END AS cardinality_class""",
    )
