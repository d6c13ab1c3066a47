"""Join a score log to its payments, and validate score parity between copies of a model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskframe.config import DataContract
from riskframe.errors import ParityError
from riskframe.functions.numeric import is_finite
from riskframe.functions.sql import literal, to_named_columns, quoted

PARITY_ABSOLUTE, PARITY_RELATIVE = 1e-4, 1e-3


def join_payments(
    scores: DataFrame,
    payments: DataFrame,
    contract: DataContract,
    fields: Sequence[str],
    how: str = "inner",
    **extra_exprs: str,
) -> DataFrame:
    """Join the requested payment ``fields`` (any of ``amount``, ``paid_at`` and ``label``) to the scores.

    The selected payment rows are deduplicated first, so duplicates do not fan out the join.
    ``extra_exprs`` maps additional output columns to SQL expressions on ``payments``.
    """
    source_columns = {
        "amount": contract.amount,
        "paid_at": contract.timestamp,
        "label": contract.target,
    }
    columns = {"payment_id": contract.row_key} | {
        field: source_columns[field] for field in fields
    }
    deduped = payments.select(
        to_named_columns(**{k: quoted(v) for k, v in columns.items()}, **extra_exprs)
    ).distinct()
    return scores.join(deduped, "payment_id", how)


def alignment_report(joined: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count rows with no matching payment, a mismatched label, or an invalid amount.

    ``joined`` is a score log left-joined to the payments' ``label`` and ``amount``.
    """
    is_valid_amount = f"amount >= 0 AND {is_finite('amount')}"
    return (
        joined.groupBy(*by)
        .agg(
            *to_named_columns(
                n_rows="count(*)",
                n_unmatched="count_if(label IS NULL)",
                n_label_mismatch="count_if(label <> y_true)",
                n_bad_amount=f"count_if(label IS NOT NULL AND ({is_valid_amount}) IS NOT TRUE)",
            )
        )
        .selectExpr("*", "n_unmatched + n_label_mismatch + n_bad_amount = 0 AS passed")
    )


def parity_report(
    df: DataFrame, by: Sequence[str], original_col: str, copy_col: str
) -> DataFrame:
    """Summarize the differences between two score columns. A row fails if either score is null or NaN."""
    abs_diff = f"abs({original_col} - {copy_col})"
    tolerance = (
        f"{literal(PARITY_ABSOLUTE)} + {literal(PARITY_RELATIVE)} * abs({copy_col})"
    )
    return (
        df.groupBy(*by)
        .agg(
            *to_named_columns(
                n_rows="count(*)",
                max_abs_diff=f"max({abs_diff})",
                max_rel_diff=f"max({abs_diff} / greatest(abs({original_col}), 1e-12D))",
                n_failed=f"count_if(({abs_diff} <= {tolerance} AND {is_finite(abs_diff)}) IS NOT TRUE)",
            )
        )
        .selectExpr("*", "n_failed = 0 AS passed")
    )


def require_score_parity(
    df: DataFrame, original_col: str, copy_col: str, description: str
) -> None:
    """Raise ``ParityError`` unless a saved copy matches the original's scores within tolerance on all rows."""
    report = parity_report(df, [], original_col, copy_col).first()
    if not report.passed:
        raise ParityError(
            f"{description} differs on {report.n_failed} rows, by up to {report.max_abs_diff}"
        )
