"""Fit every configured feature on the training data."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from riskframe.concurrency import run_in_parallel
from riskframe.config import DataContract, Feature
from riskframe.operators.features import categories, steps
from riskframe.operators.features.fitted import TransformChain, FittedFeatures
from riskframe.operators.features.numeric import (
    FIT_LEVELS,
    QUANTILE_FITS,
    transform_sorted_column,
    fit_standard_scales,
)
from riskframe.operators.quantiles import SortedColumn, sorted_columns

_STATELESS_STEPS = {
    "missing_indicator": steps.Fill(0.0),
    "log1p": steps.Log1p(),
    "missing_token": steps.FillMissingCategory(),
    "missing_as_category": steps.FillMissingCategory("missing"),
    "explicit_binary_map": steps.EncodeYesNo(),
    "hashing_encoder": steps.HashBuckets(),
}

_CALENDAR_FIELDS = {
    "hour": ["hour_of_day"],
    "day_of_week": ["day_of_week"],
    "is_weekend": ["is_weekend"],
    "cyclic_hour": ["hour_sin", "hour_cos"],
    "cyclic_day": ["day_sin", "day_cos"],
}


def fit_features(
    train: DataFrame, features: Sequence[Feature], contract: DataContract
) -> FittedFeatures:
    """Fit the features on deduplicated training rows, which should be materialized.

    Quantiles for all numeric features are computed in one shared selection. The remaining features
    are fitted in parallel with it, each from its own column.
    """
    quantile_features = [
        f for f in features if QUANTILE_FITS.keys() & set(f.transforms)
    ]
    batches = [
        quantile_features,
        *([f] for f in features if f not in quantile_features),
    ]

    def fit_batch(batch: list[Feature]) -> dict[str, list[TransformChain]]:
        names = [feature.name for feature in batch if feature in quantile_features]
        columns = (
            sorted_columns(train, names, FIT_LEVELS, fillable=True) if names else {}
        )
        return {
            f.name: _fit_feature(train, f, contract, columns.get(f.name)) for f in batch
        }

    fitted = run_in_parallel(
        train.sparkSession, [partial(fit_batch, batch) for batch in batches]
    )
    chains_by_feature = {
        name: chains for batch in fitted for name, chains in batch.items()
    }
    return FittedFeatures(
        tuple(chain for f in features for chain in chains_by_feature[f.name])
    )


def _fit_feature(
    train: DataFrame,
    feature: Feature,
    contract: DataContract,
    column: SortedColumn | None,
) -> list[TransformChain]:
    name = feature.name
    if feature.role == "datetime":
        fields = [
            field for kind in feature.transforms for field in _CALENDAR_FIELDS[kind]
        ]
        return [
            TransformChain(name, field, (steps.CalendarField(field),))
            for field in fields
        ]

    # missing_indicator fills nulls with zero only if no median imputer is configured.
    skipped = {
        "passthrough",
        "missing_indicator" if "median_imputer" in feature.transforms else None,
    }
    chain = TransformChain(name, name)
    if feature.role.startswith("categorical") and contract.column(name).is_number:
        chain = chain.then(steps.NumberToString())
    for transform in (t for t in feature.transforms if t not in skipped):
        if transform in _STATELESS_STEPS:
            step = _STATELESS_STEPS[transform]
        elif transform in QUANTILE_FITS:
            step = QUANTILE_FITS[transform](column)
        else:
            df, expr = chain.apply(train, categories.fold_expr(contract.row_key))
            step = _fit_on_rows(transform, df, expr, contract)
        chain = chain.then(step)
        column = column and transform_sorted_column(column, step)

    # Use a separate chain so the missing indicator is not clipped to zero when nulls are rare.
    add_indicator = "missing_indicator" in feature.transforms
    return (
        [chain, TransformChain(name, f"{name}_missing", (steps.IsMissing(),))]
        if add_indicator
        else [chain]
    )


def _fit_on_rows(
    transform: str, df: DataFrame, expr: str, contract: DataContract
) -> steps.Step | categories.Encoder:
    fit_functions = {
        "standard_scaler": lambda df, expr: fit_standard_scales(df, {"x": expr})["x"],
        "rare_category": categories.fit_frequent,
        "one_hot": categories.fit_one_hot,
        "ordinal_encoder": categories.fit_ordinal_codes,
        "frequency_encoder": categories.fit_frequency_codes,
        "count_encoder": categories.fit_count_codes,
        "target_encoder_oof": partial(
            categories.fit_target_codes, label=contract.target, row_key=contract.row_key
        ),
    }
    return fit_functions[transform](df, expr)
