"""Compare a newly promoted run (challenger) with the production model (champion) on the same payments."""

from pyspark.sql import DataFrame

from riskframe.config import DataContract, Economics
from riskframe.functions.sql import literal, to_named_columns, quoted
from riskframe.operators.evaluation.economics import profit_at_own_threshold
from riskframe.operators.evaluation.probability import probability_metrics
from riskframe.operators.evaluation.ranking import ranking_metrics
from riskframe.plans.release import Promotion
from riskframe.serving.bundle import Bundle
from riskframe.sources.scratch import materialize

_GROUP_KEYS = ["split", "model"]


def compare_with_champion(
    challenger: Promotion,
    champion: Bundle,
    payments: DataFrame,
    contract: DataContract,
    economics: Economics,
) -> DataFrame:
    """Compute ranking, calibration and profit metrics per ``split`` and ``model``.

    Each model uses its own threshold. ``n_approved_alone`` counts the payments that a model
    approves and the other rejects.
    """
    challenger_df = challenger.scores.selectExpr(
        f"payment_id AS {quoted(contract.row_key)}",
        "struct(split, y_true, amount, y_score) AS _challenger",
    )
    # Join first so the champion only scores payments that the challenger also scored.
    scored_df = champion.decide(
        payments.dropDuplicates([contract.row_key]).join(
            challenger_df, contract.row_key
        )
    )
    paired_scores = materialize(
        scored_df.select("_challenger.*", "fraud_probability", "threshold")
    )
    challenger_threshold = literal(challenger.threshold)
    scores = paired_scores.selectExpr(
        "split",
        "y_true",
        "amount",
        f"""stack(2, 'challenger', y_score, {challenger_threshold}, fraud_probability >= threshold,
                     'in_service', fraud_probability, threshold, y_score >= {challenger_threshold})
            AS (model, y_score, threshold, other_rejects)""",
    )
    disagreement_aggs = to_named_columns(
        n_approved_alone="count_if(y_score < threshold AND other_rejects)"
    )
    disagreement_counts = scores.groupBy(_GROUP_KEYS).agg(*disagreement_aggs)
    return (
        profit_at_own_threshold(scores, _GROUP_KEYS, economics)
        .selectExpr(
            *_GROUP_KEYS,
            "threshold",
            "n_rows",
            "n_approved",
            "fn AS n_frauds_approved",
            "profit_total",
        )
        .join(
            ranking_metrics(scores, _GROUP_KEYS).select(
                *_GROUP_KEYS, "average_precision", "roc_auc"
            ),
            _GROUP_KEYS,
        )
        .join(
            probability_metrics(scores, _GROUP_KEYS).select(
                *_GROUP_KEYS, "brier", "ece"
            ),
            _GROUP_KEYS,
        )
        .join(disagreement_counts, _GROUP_KEYS)
    )
