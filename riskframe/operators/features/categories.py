"""Fit categorical transforms. Rows are pre-aggregated by category, so data skew has little impact."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from riskframe.errors import ConfigError
from riskframe.functions.sql import array_of, literal, to_named_columns, quoted
from riskframe.operators.features.steps import (
    Codes,
    KeepFrequent,
    OneHot,
    FillMissingCategory,
)
from riskframe.operators.lookup import Lookup
from riskframe.operators.ordering import number_rows
from riskframe.session import limit

MIN_CATEGORY_SHARE = 0.01
TARGET_FOLDS = 5
TARGET_SMOOTHING = 10.0


@dataclass(frozen=True)
class Encoder:
    """A ``Codes`` step with its lookup table of ``_category``, ``_code`` and ``_n_train``."""

    step: Codes
    codes: Lookup

    def encode(
        self,
        df: DataFrame,
        value: str,
        output_col: str,
        fold: str = "NULL",
        support: str | None = None,
    ) -> DataFrame:
        """Add the encoded ``value`` as ``output_col``. For training rows, ``fold`` selects the out-of-fold code.

        ``support`` names an optional extra column for the category's training row count.
        """
        keyed_df = df.selectExpr(
            "*", f"{FillMissingCategory().sql(value)} AS _category"
        )
        new_columns = {output_col: self.step.sql("_code", fold)}
        if support:
            new_columns[support] = "coalesce(_n_train, 0)"
        return self.codes.join(keyed_df, "left").select(
            *map(quoted, df.columns), *to_named_columns(**new_columns)
        )


def fit_frequent(train: DataFrame, value: str) -> KeepFrequent:
    """Keep categories with a frequency of at least ``MIN_CATEGORY_SHARE``, which bounds the cardinality."""
    is_frequent = f"n_rows / {max(train.count(), 1)} >= {literal(MIN_CATEGORY_SHARE)}"
    return KeepFrequent(
        sorted(row[0] for row in _counts(train, value).filter(is_frequent).collect())
    )


def fit_one_hot(train: DataFrame, value: str) -> OneHot:
    """Fit a one-hot encoder with one level per training category, in code point order."""
    max_levels = limit(train.sparkSession, "maxOneHotLevels")
    levels = _counts(train, value).select("_category").take(max_levels + 1)
    if len(levels) > max_levels:
        raise ConfigError(
            f"over {max_levels} one-hot levels: merge rare categories or raise maxOneHotLevels"
        )
    return OneHot(sorted(level for (level,) in levels))


def fit_count_codes(train: DataFrame, value: str) -> Encoder:
    """Fit an encoder that maps each category to its training row count."""
    return _build_encoder(_counts(train, value), "n_rows", Codes(unseen=0))


def fit_frequency_codes(train: DataFrame, value: str) -> Encoder:
    """Fit an encoder that maps each category to its fraction of the training rows."""
    return _build_encoder(
        _counts(train, value), f"n_rows / {max(train.count(), 1)}", Codes(unseen=0.0)
    )


def fit_ordinal_codes(train: DataFrame, value: str) -> Encoder:
    """Fit an encoder that maps each category to its zero-based index in the sorted training categories."""
    ranked = number_rows(_counts(train, value), [], ["_category"], "place")
    return _build_encoder(ranked, "place - 1", Codes(unseen=-1))


def fold_expr(row_key: str) -> str:
    """Return SQL for a row's fold. It depends only on the key, so it is stable across retries and reruns."""
    return f"int(pmod({quoted(row_key)}, {TARGET_FOLDS}))"


def fit_target_codes(train: DataFrame, value: str, label: str, row_key: str) -> Encoder:
    """Fit a target encoder that smooths the fraud rates of rare categories towards the global rate.

    A single aggregation computes both the full-data code and the out-of-fold codes. Training rows
    use the latter to prevent target leakage.
    """
    fold_filters = [
        f"{fold_expr(row_key)} <> {fold}" for fold in range(TARGET_FOLDS)
    ] + ["TRUE"]
    priors = train.selectExpr(
        *(
            f"avg({quoted(label)}) FILTER (WHERE {condition})"
            for condition in fold_filters
        )
    ).first()
    smoothing = literal(TARGET_SMOOTHING)
    rates = (
        f"""(count_if({condition} AND {quoted(label)} = 1) + {smoothing} * {literal(prior)})
            / (count_if({condition}) + {smoothing})"""
        for condition, prior in zip(fold_filters, priors, strict=True)
    )
    category_stats = _counts(train, value, rates=array_of(rates))
    return _build_encoder(
        category_stats, "rates", Codes(unseen=priors[-1], folds=TARGET_FOLDS)
    )


def _counts(train: DataFrame, value: str, **extra_aggs: str) -> DataFrame:
    return train.groupBy(
        to_named_columns(_category=FillMissingCategory().sql(value))
    ).agg(*to_named_columns(n_rows="count(*)", **extra_aggs))


def _build_encoder(category_stats: DataFrame, code_expr: str, step: Codes) -> Encoder:
    codes = category_stats.select(
        "_category", *to_named_columns(_code=code_expr, _n_train="n_rows")
    )
    return Encoder(step, Lookup(codes, ["_category"]))
