"""Feature and source variable importance per run, from coefficients or tree importances.

Spark applies the ``place <= top_n`` limit before the shuffle, and totals are aggregates, so a run
with very many features is not processed by a single task.
"""

from pyspark.sql import DataFrame

from riskframe.functions.numeric import ratio
from riskframe.functions.sql import literal, to_named_columns

COEFFICIENT, NATIVE = "coefficient", "native"

_NUMBERED_SUFFIX = r"_[0-9]+\z"


def feature_importance(weights: DataFrame, top_n: int) -> DataFrame:
    """Return each run's ``top_n`` features with their source variable and, for coefficients, direction."""
    direction = "CASE WHEN coefficient >= 0 THEN 'positive' WHEN coefficient < 0 THEN 'negative' END"
    return _top_n_per_run(
        _input_importances(weights), "importance DESC, feature", top_n
    ).select(
        *("run_id", "feature", "source_variable", "importance", "place"),
        *to_named_columns(
            importance_pct=ratio("100 * importance", "total", 0), direction=direction
        ),
    )


def variable_importance(weights: DataFrame, top_n: int) -> DataFrame:
    """Return each run's ``top_n`` source variables by the summed importance of their derived features."""
    dominant = """min_by(coefficient, struct(-importance, feature))
                  FILTER (WHERE coefficient IS NOT NULL)"""
    variables = (
        _input_importances(weights)
        .groupBy("run_id", "source_variable")
        .agg(
            *to_named_columns(
                n_features="count(*)",
                importance="sum(importance)",
                dominant_coefficient=dominant,
            )
        )
    )
    return _top_n_per_run(
        variables, "round(importance, 9) DESC, source_variable", top_n
    ).selectExpr(
        "* EXCEPT (total)", f"{ratio('100 * importance', 'total')} AS importance_pct"
    )


def _input_importances(weights: DataFrame) -> DataFrame:
    source = f"""if(contains(feature, '__'), substring_index(feature, '__', 1),
                    regexp_replace(feature, {literal(_NUMBERED_SUFFIX)}, ''))"""
    return weights.select(
        "run_id",
        "feature",
        *to_named_columns(
            source_variable=source,
            coefficient=f"if(weight_kind = '{COEFFICIENT}', weight, NULL)",
            importance=f"if(weight_kind = '{COEFFICIENT}', abs(weight), weight)",
        ),
    )


def _top_n_per_run(df: DataFrame, order_by: str, top_n: int) -> DataFrame:
    totals = df.groupBy("run_id").agg(*to_named_columns(total="sum(importance)"))
    ranked_df = df.selectExpr(
        "*", f"row_number() OVER (PARTITION BY run_id ORDER BY {order_by}) AS place"
    )
    return ranked_df.filter(f"place <= {top_n}").join(totals, "run_id")
