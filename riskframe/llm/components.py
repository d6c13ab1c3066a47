"""Connected components by alternating small-star and large-star steps (Kiveris et al., 2014)."""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.shuffles import (
    SALT_COLUMN,
    checkpoint_and_release_shuffles,
    checkpoint_with_salt,
)

# For each step: the endpoint used to look up the minimum neighbour, and the expressions that rewrite the edge.
_STAR_CONTRACTION_STEPS = (
    ("high", ("if(lowest < low, low, high) AS high", "least(low, lowest) AS low")),
    ("low", ("high", "least(low, lowest) AS low")),
)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``component``, the smallest id reachable from it.

    ``edges`` has the integer columns ``a`` and ``b``. No step adds edges, and the number of steps is
    logarithmic in the component size. Edges of high-degree nodes stay salted to avoid skew.
    """
    edges = edges.filter("a != b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    for endpoint, edge_exprs in cycle(_STAR_CONTRACTION_STEPS):
        edges = checkpoint_with_salt(edges.distinct())
        unconverged = checkpoint_and_release_shuffles(_find_unconverged_nodes(edges))
        if unconverged.isEmpty():
            break
        min_ids = unconverged.select(
            F.col("node").alias(endpoint),
            "lowest",
            F.explode(SALT_COLUMN).alias(SALT_COLUMN),
        )
        edges = edges.join(min_ids, [endpoint, SALT_COLUMN], "left").selectExpr(
            *edge_exprs
        )
    return edges.selectExpr("high AS node", "low AS component")


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes that are neither a local minimum nor a leaf. If none remain, every component is a star."""
    endpoints = edges.selectExpr(
        "explode(array(high, low)) AS node", "low", SALT_COLUMN
    )
    nodes = endpoints.groupBy("node").agg(
        F.min("low").alias("lowest"),
        F.count("*").alias("degree"),
        F.collect_set(SALT_COLUMN).alias(SALT_COLUMN),
    )
    return nodes.filter("lowest < node AND degree > 1")
