"""Tests for custom feature transform chains, data leakage and the feature cache."""

import re
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from riskframe.config import Feature, FeatureSet
from riskframe.errors import ConfigError, MissingArtifact
from riskframe.operators.features import categories
from riskframe.operators.features.fitted import FittedFeatures
from riskframe.operators.features.fitting import fit_features
from riskframe.plans.dataset import Dataset
from riskframe.plans.feature_cache import build_feature_cache, find_feature_cache
from riskframe.queries import features as queries
from riskframe.queries.common import CONTRACT
from riskframe.sources.storage import write_text
from tests.awkward import make_payments, make_payment
from tests.support import (
    arrow_table,
    assert_same_rows,
    make_df,
    collect_records,
    run_equivalent_sql,
    write_tables,
)

SMALL_FEATURE_SET = FeatureSet(
    "small", (Feature("a", "numeric"), Feature("fecha", "datetime", ("cyclic_hour",)))
)


def make_payments_df(spark, rows):
    return spark.createDataFrame(arrow_table("payments", rows))


def test_transform_chains_fit_sequentially_and_round_trip(spark, tmp_path):
    features = [
        Feature("d", "numeric", ("missing_indicator", "robust_scaler")),
        Feature(
            "c",
            "numeric",
            ("log1p", "standard_scaler", "clip_quantiles", "median_imputer"),
        ),
        Feature("a", "categorical_low", ("one_hot",)),
        Feature("g", "categorical_low", ("rare_category", "count_encoder")),
        Feature("j", "categorical_high", ("hashing_encoder",)),
        Feature("o", "categorical_high", ("frequency_encoder", "standard_scaler")),
        Feature("p", "categorical_low", ("ordinal_encoder",)),
    ]
    rows = [
        row | {"c": None, "d": None} if i % 5 == 0 else row
        for i, row in enumerate(make_payments())
    ]
    train_df = make_payments_df(spark, rows)
    raw = pd.DataFrame(rows)
    fit_features(train_df, features, CONTRACT).save(spark, str(tmp_path))
    fitted = FittedFeatures.load(spark, str(tmp_path))
    actual = fitted.transform(train_df, ["payment_id"]).orderBy("payment_id").toPandas()

    def standardize(values):
        return (values - values.mean()) / values.std(ddof=0)

    d = raw["d"].fillna(0)
    c = standardize(np.log1p(raw["c"]))
    c = c.clip(*c.quantile([0.01, 0.99]))
    np.testing.assert_allclose(
        actual["d"], (d - d.median()) / (d.quantile(0.75) - d.quantile(0.25))
    )
    np.testing.assert_allclose(actual["d_missing"], raw["d"].isna())
    np.testing.assert_allclose(actual["c"], c.fillna(c.median()))
    np.testing.assert_allclose(np.stack(actual["a"]), pd.get_dummies(raw["a"]))
    np.testing.assert_allclose(actual["g"], raw["g"].map(raw["g"].value_counts()))
    np.testing.assert_allclose(
        actual["o"], standardize(raw["o"].map(raw["o"].value_counts(normalize=True)))
    )
    np.testing.assert_allclose(actual["p"], raw["p"] == "Y")
    assert fitted.names[:5] == ["d", "d__missing", "c", "a__1", "a__2"]

    unseen_df = make_payments_df(spark, [make_payment(1, 0, a=9, g="new", p="?")])
    encoded_row = (
        fitted.transform(unseen_df, [])
        .selectExpr("a", "g", "p", f"size({fitted.vector})")
        .first()
    )
    assert tuple(encoded_row) == ([0, 0, 0, 0], 0, -1, len(fitted.names))
    request_typed_df = unseen_df.selectExpr("* EXCEPT (a)", "2D AS a")
    assert fitted.transform(request_typed_df, []).first().a == [0, 1, 0, 0]


def test_one_hot_enforces_configurable_cardinality_limit(spark):
    with pytest.raises(ConfigError, match="rare categories"):
        categories.fit_one_hot(spark.range(1001), "id")
    high_limit_session = spark.newSession()
    high_limit_session.conf.set("spark.riskframe.maxOneHotLevels", "1001")
    assert (
        len(categories.fit_one_hot(high_limit_session.range(1001), "id").levels) == 1001
    )


def test_keeps_category_with_exactly_one_percent_frequency(spark):
    df = make_df(spark, g=["common"] * 197 + ["just", "just", "rare"])
    assert categories.fit_frequent(df, "g").kept == ["common", "just"]


def test_future_rows_do_not_leak_into_features(spark, tmp_path):
    rows = make_payments()
    overrides = {"fraude": 1, "monto": 1e9, "g": "new"}
    tables = [
        rows,
        [row | overrides if row["payment_id"] <= 140 else row for row in rows],
    ]
    before_df, after_df = (
        queries.feature_cache_build(
            spark, write_tables(tmp_path / str(i), payments=table)
        )
        for i, table in enumerate(tables)
    )
    assert_same_rows(
        *(
            collect_records(df.where("dataset_type = 'TRAIN'"))
            for df in (before_df, after_df)
        )
    )
    assert_same_rows(
        *(collect_records(df.select("payment_id", "j")) for df in (before_df, after_df))
    )


def test_out_of_fold_encoding_is_null_for_single_fold(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        payments=[make_payment(0, 20), make_payment(5, 21), make_payment(6, 0)],
    )
    assert {
        row.j_encoded
        for row in queries.target_encode_out_of_fold(spark, folder).collect()
    } == {None}
    assert [row.j for row in queries.feature_cache_build(spark, folder).collect()] == [
        0,
        0,
        0,
    ]


def test_cache_is_content_addressed_and_must_be_complete(spark, workspace):
    def to_dataset(rows):
        return Dataset.from_payments(make_payments_df(spark, rows), CONTRACT)

    rows = make_payments(60)
    with pytest.raises(MissingArtifact):
        find_feature_cache(workspace, to_dataset(rows), SMALL_FEATURE_SET)
    cache = build_feature_cache(workspace, to_dataset(rows), SMALL_FEATURE_SET)
    assert (
        find_feature_cache(
            workspace, to_dataset(rows[::-1] + rows), SMALL_FEATURE_SET
        ).cache_id
        == cache.cache_id
    )
    assert (
        build_feature_cache(
            workspace, to_dataset(rows[:-1]), SMALL_FEATURE_SET
        ).cache_id
        != cache.cache_id
    )

    validation_rows = collect_records(cache.matrix("VALID"))
    assert len(validation_rows) == cache.metadata["splits"]["VALID"]["n_rows"]
    assert all(
        row["features"][0] == rows[row["payment_id"]]["a"] for row in validation_rows
    )

    cache.check()
    extra_row_df = cache.table.drop("dataset_type").limit(1)
    extra_row_df.write.mode("append").parquet(
        f"{cache.folder}/matrix/dataset_type=VALID"
    )
    with pytest.raises(MissingArtifact, match="VALID .* is damaged"):
        find_feature_cache(workspace, to_dataset(rows), SMALL_FEATURE_SET).check()

    # Truncate the metadata to simulate an interrupted write.
    for metadata_path in Path(cache.folder).parent.glob("metadata.*.json"):
        write_text(spark, str(metadata_path), '{"cache_id": ')
    assert not build_feature_cache(
        workspace, to_dataset(rows), SMALL_FEATURE_SET
    ).reused


def test_cache_is_reused_unless_forced_or_config_changes(spark, sample_folder):
    train_df = queries.feature_cache_reuse(spark, sample_folder).where(
        "dataset_type = 'TRAIN'"
    )
    first, rerun, forced, changed = train_df.orderBy("attempt").collect()
    assert [row.reused for row in (first, rerun, forced, changed)] == [
        False,
        True,
        False,
        False,
    ]
    assert re.fullmatch("[0-9a-f]{16}", first.cache_id)
    assert first.cache_id == rerun.cache_id == forced.cache_id != changed.cache_id
    n_levels = len(run_equivalent_sql("rare_one_hot", sample_folder)[0]["one_hot"])
    assert (first.n_features, changed.n_features) == (27 + n_levels, 26 + n_levels)
