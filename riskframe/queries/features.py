"""Queries for individual feature transforms and the full feature cache, all fitted on TRAIN only."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskframe.errors import UnfitData
from riskframe.functions.sql import is_in, to_named_columns
from riskframe.operators.features import categories
from riskframe.operators.features.fitted import TransformChain, FittedFeatures
from riskframe.operators.features.fitting import fit_features
from riskframe.operators.features.numeric import (
    FIT_LEVELS,
    MEDIAN,
    fit_median_fill,
    fit_standard_scales,
)
from riskframe.operators.features.steps import (
    Fill,
    HashBuckets,
    IsMissing,
    FillMissingCategory,
)
from riskframe.operators.profiling.distributions import approx_quantiles
from riskframe.operators.quantiles import sorted_columns
from riskframe.operators.reshape import constant_table, unpivot
from riskframe.operators.splitting import TRAIN, TemporalSplit
from riskframe.plans.dataset import Dataset
from riskframe.plans.feature_cache import build_feature_cache
from riskframe.plans.workspace import Workspace
from riskframe.queries.common import CONTRACT, FEATURES, output_schema
from riskframe.sources.scratch import materialize, create_scratch_folder
from riskframe.sources.tables import read_table

_NUMERIC_FEATURES = [
    feature for feature in FEATURES.enabled if feature.role == "numeric"
]
_NUMERIC_COLUMNS = [feature.name for feature in _NUMERIC_FEATURES]
_CALENDAR_SCHEMA = """hour_of_day double, day_of_week double, is_weekend double,
    hour_sin double, hour_cos double, day_sin double, day_cos double"""
_NUMERIC_STATE_SCHEMA = """column_name string, n_missing bigint, fill_value double, clip_low double,
    clip_high double, centre double, spread double"""


@output_schema(_NUMERIC_STATE_SCHEMA)
def numeric_fit_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return each numeric feature's fitted median imputation, quantile clipping and robust scaling parameters."""
    _, train = _load_payments_and_train(spark, folder, _NUMERIC_COLUMNS)
    n_rows, *null_counts = train.selectExpr(
        "count(*)", *(f"count_if({c} IS NULL)" for c in _NUMERIC_COLUMNS)
    ).first()
    if not n_rows:
        raise UnfitData("TRAIN is empty")
    fitted = fit_features(train, _NUMERIC_FEATURES, CONTRACT)
    fitted.save(spark, create_scratch_folder(spark, "numeric-state"))
    steps_by_column = {chain.output: chain.steps for chain in fitted.chains}

    def build_state_row(name: str, n_missing: int) -> dict:
        fill, clip, *_, scaler = steps_by_column[name]
        params = {
            "fill_value": fill.value,
            "clip_low": clip.low,
            "clip_high": clip.high,
            **vars(scaler),
        }
        return {"column_name": name, "n_missing": n_missing, **params}

    return constant_table(
        spark,
        list(map(build_state_row, _NUMERIC_COLUMNS, null_counts)),
        _NUMERIC_STATE_SCHEMA,
    )


@output_schema("column_name string, q double, n_values bigint, estimate double")
def approx_fit_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the quantiles used by the numeric transforms in a single pass."""
    payments = read_table(spark, folder, "payments")
    train = payments.filter(TemporalSplit.of(payments, CONTRACT).holds(TRAIN))
    return approx_quantiles(
        train.select("payment_id", *_NUMERIC_COLUMNS).distinct(),
        _NUMERIC_COLUMNS,
        FIT_LEVELS,
    )


@output_schema(
    """payment_id bigint, column_name string, median_filled double, zero_filled double,
    was_missing int"""
)
def impute_with_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Impute frequently null numeric features with the median and with zero, adding a missing indicator."""
    columns = [f.name for f in _NUMERIC_FEATURES if "missing_indicator" in f.transforms]
    payments, train = _load_payments_and_train(spark, folder, columns)
    impute_exprs = {
        name: f"""struct({fit_median_fill(column).sql(name)} AS median_filled,
                         {Fill(0.0).sql(name)} AS zero_filled, {IsMissing().sql(name)} AS was_missing)"""
        for name, column in sorted_columns(train, columns, [MEDIAN]).items()
    }
    return unpivot(payments, impute_exprs, ["payment_id"]).select(
        "payment_id", "column_name", "value.*"
    )


@output_schema(
    f"payment_id bigint, {', '.join(f'{name} double' for name in _NUMERIC_COLUMNS)}"
)
def standard_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Standardize the numeric features to z-scores, preserving nulls."""
    payments, train = _load_payments_and_train(spark, folder, _NUMERIC_COLUMNS)
    scalers = fit_standard_scales(train, {name: name for name in _NUMERIC_COLUMNS})
    return payments.select(
        "payment_id",
        *to_named_columns(**{c: scaler.sql(c) for c, scaler in scalers.items()}),
    )


@output_schema(
    "payment_id bigint, g_level string, feature_name string, one_hot array<int>"
)
def rare_one_hot(spark: SparkSession, folder: str) -> DataFrame:
    """One-hot encode the market, grouping rare and unseen categories into a single level."""
    payments, train = _load_payments_and_train(spark, folder, ["g"])
    level_expr = categories.fit_frequent(train, "g").sql(FillMissingCategory().sql("g"))
    encoder = categories.fit_one_hot(train, level_expr)
    name_expr = f"if({is_in('g_level', encoder.levels)}, 'g__' || g_level, NULL)"
    return payments.select("payment_id", *to_named_columns(g_level=level_expr)).select(
        "*", *to_named_columns(feature_name=name_expr, one_hot=encoder.sql("g_level"))
    )


@output_schema(
    "payment_id bigint, g_count bigint, g_frequency double, j_frequency double"
)
def frequency_count_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency-encode market and product group, and count-encode market. Unseen categories map to 0."""
    payments, train = _load_payments_and_train(spark, folder, ["g", "j"])
    payments = categories.fit_frequency_codes(train, "j").encode(
        payments, "j", "j_frequency"
    )
    payments = categories.fit_count_codes(train, "g").encode(payments, "g", "g_count")
    return payments.selectExpr("*", f"g_count / {max(train.count(), 1)} AS g_frequency")


@output_schema("payment_id bigint, g_code bigint, j_code bigint")
def ordinal_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Ordinal-encode market and product group in sort order. Unseen categories map to -1."""
    payments, train = _load_payments_and_train(spark, folder, ["g", "j"])
    for name in ("j", "g"):
        payments = categories.fit_ordinal_codes(train, name).encode(
            payments, name, f"{name}_code"
        )
    return payments


@output_schema("payment_id bigint, j_bucket int, components array<int>")
def hashing_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Hash the product group into eight bucket indicators. No fitting is required."""
    hasher = HashBuckets()
    hashed = read_table(spark, folder, "payments").select(
        "payment_id", *to_named_columns(j_bucket=hasher.bucket("j"))
    )
    return hashed.distinct().select(
        "*", *to_named_columns(components=hasher.indicators("j_bucket"))
    )


@output_schema("payment_id bigint, n_train bigint, j_encoded double")
def target_encode_full(spark: SparkSession, folder: str) -> DataFrame:
    """Target-encode the product group with its smoothed fraud rate over all of TRAIN, as at inference time."""
    payments, train = _load_payments_and_train(spark, folder, ["j", "fraude"])
    encoder = categories.fit_target_codes(train, "j", "fraude", "payment_id")
    FittedFeatures((TransformChain("j", "j", (encoder,)),)).save(
        spark, create_scratch_folder(spark, "target-codes")
    )
    return encoder.encode(payments, "j", "j_encoded", support="n_train")


@output_schema("payment_id bigint, fold int, j_encoded double")
def target_encode_out_of_fold(spark: SparkSession, folder: str) -> DataFrame:
    """Apply out-of-fold target encoding to the product group in TRAIN to avoid target leakage."""
    _, train = _load_payments_and_train(spark, folder, ["j", "fraude"])
    encoder = categories.fit_target_codes(train, "j", "fraude", "payment_id")
    train_with_folds = train.select(
        "*", *to_named_columns(fold=categories.fold_expr("payment_id"))
    )
    return encoder.encode(train_with_folds, "j", "j_encoded", fold="fold")


@output_schema(f"payment_id bigint, n double, o double, p double, {_CALENDAR_SCHEMA}")
def calendar_flag_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the stateless features: numerically encoded binary flags and calendar features."""
    stateless = [
        feature
        for feature in FEATURES.enabled
        if feature.role in ("binary", "datetime")
    ]
    payments = read_table(spark, folder, "payments").select(
        "payment_id", *(f.name for f in stateless)
    )
    return fit_features(payments, stateless, CONTRACT).transform(
        payments.distinct(), ["payment_id"]
    )


@output_schema(
    f"""payment_id bigint, dataset_type string, fraude bigint, a double, b double,
    b_missing double, c double, c_missing double, d double, d_missing double, e double, f double,
    g_level string, h double, j double, k double, l double, m double, m_missing double, n double,
    o double, p double, monto double, score double, {_CALENDAR_SCHEMA}"""
)
def feature_cache_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build a new feature cache and read back its model-ready table for all splits."""
    dataset = Dataset.from_payments(read_table(spark, folder, "payments"), CONTRACT)
    return build_feature_cache(Workspace.temporary(spark), dataset, FEATURES).table


@output_schema(
    """attempt int, dataset_type string, cache_id string, reused boolean, n_rows bigint,
    prevalence double, n_features int"""
)
def feature_cache_reuse(spark: SparkSession, folder: str) -> DataFrame:
    """Return cache metadata for an initial build, a repeat request, a forced rebuild and a build without ``k``."""
    workspace = Workspace.temporary(spark)
    dataset = Dataset.from_payments(read_table(spark, folder, "payments"), CONTRACT)
    scenarios = [
        (FEATURES, False),
        (FEATURES, False),
        (FEATURES, True),
        (FEATURES.without("k"), False),
    ]
    results = []
    for attempt, (features, force) in enumerate(scenarios, start=1):
        cache = build_feature_cache(workspace, dataset, features, force=force)
        if cache.reused:
            cache.check()
        results.append({"attempt": attempt, "reused": cache.reused, **cache.metadata})
    schema = """attempt int, reused boolean, cache_id string, n_features int,
        splits map<string, struct<n_rows bigint, prevalence double>>"""
    by_split = constant_table(spark, results, schema).selectExpr("*", "explode(splits)")
    return by_split.selectExpr("*", "key AS dataset_type", "value.*")


def _load_payments_and_train(
    spark: SparkSession, folder: str, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate and materialize the selected payment columns, returning all rows and the TRAIN subset."""
    payments = read_table(spark, folder, "payments")
    train_predicate = TemporalSplit.of(payments, CONTRACT).holds(TRAIN)
    deduplicated = materialize(
        payments.selectExpr(
            "payment_id", *columns, f"{train_predicate} AS in_train"
        ).distinct()
    )
    return deduplicated, deduplicated.filter("in_train")
