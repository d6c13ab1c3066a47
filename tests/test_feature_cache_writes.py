"""Tests that feature cache writes avoid buffering wide rows for a sort."""

from pyspark.sql import DataFrameWriter

from riskframe.queries.features import feature_cache_build
from tests import awkward
from tests.support import write_tables


def test_splits_are_written_without_partition_by_sort(spark, tmp_path, monkeypatch):
    partition_columns = []
    original_partition_by = DataFrameWriter.partitionBy

    def partition_by_spy(writer, *columns):
        partition_columns.extend(columns)
        return original_partition_by(writer, *columns)

    monkeypatch.setattr(DataFrameWriter, "partitionBy", partition_by_spy)
    payments = [
        awkward.make_payment(key, days_back=days)
        for key, days in enumerate([30, 20, 0])
    ]
    cache_df = feature_cache_build(spark, write_tables(tmp_path, payments=payments))
    assert dict(cache_df.select("payment_id", "dataset_type").collect()) == {
        0: "TRAIN",
        1: "TRAIN",
        2: "TEST",
    }
    assert not partition_columns
