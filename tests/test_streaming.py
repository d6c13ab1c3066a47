"""Tests that streaming matches batch results regardless of micro-batch boundaries, arrival order, or crashes."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from riskframe.queries.common import CONTRACT
from riskframe.sources.tables import stream_table
from riskframe.streaming.payments import (
    ingest_payments,
    track_daily_rates,
    track_market_rates,
)
from riskframe.streaming.sinks import (
    COMPACT_EVERY,
    LandingTable,
    StreamJob,
    UpsertTable,
)
from tests import awkward
from tests.support import (
    arrow_table,
    assert_same_rows,
    collect_records,
    run_equivalent_sql,
)


class FileStreamFeeder:
    """Feed a table's rows to a file stream in random order, as three Parquet files written one at a time."""

    def __init__(self, spark, folder: Path, name: str, rows: list[dict]):
        self.spark = spark
        self.folder = folder
        self.name = name
        self.rows = random.Random(0).sample(rows, len(rows))
        self.sent = 0
        (folder / f"{name}.parquet").mkdir(parents=True)

    def send(self) -> None:
        batch_table = arrow_table(self.name, self.rows[self.sent :: 3])
        staging_path = self.folder / f"{self.name}.parquet" / f".{self.sent}"
        pq.write_table(batch_table, staging_path)
        staging_path.rename(staging_path.with_name(f"{self.sent}.parquet"))
        self.sent += 1

    def stream(self):
        return stream_table(self.spark, str(self.folder), self.name, files_per_batch=1)


def crash_after_writing(monkeypatch, table_cls, method_name, run_job):
    """Fail a micro-batch after the write but before the commit, so that it is replayed on restart."""
    original_write = getattr(table_cls, method_name)

    def write_and_crash(*args):
        original_write(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(table_cls, method_name, write_and_crash)
        run_job()


def assert_table_matches_sql(table, name, folder):
    expected = run_equivalent_sql(name, folder)
    assert_same_rows(collect_records(table.read().select(*expected[0])), expected)


def test_payment_streams_handle_crashes_and_late_duplicates(
    spark, awkward_folder, tmp_path, monkeypatch
):
    feeder = FileStreamFeeder(spark, tmp_path / "in", "payments", awkward.payments())

    def process_available_files():
        job = StreamJob(str(tmp_path / "out"))
        landing_table = ingest_payments(job, feeder.stream(), CONTRACT)
        daily_rates = track_daily_rates(job, landing_table, CONTRACT)
        return (
            landing_table,
            daily_rates,
            track_market_rates(job, landing_table, CONTRACT, "g", 50),
        )

    feeder.send()
    process_available_files()
    feeder.send()
    crash_after_writing(
        monkeypatch, LandingTable, "add_unseen", process_available_files
    )
    crash_after_writing(monkeypatch, UpsertTable, "upsert", process_available_files)
    feeder.send()
    landing_table, daily_rates, sliding_rates = process_available_files()
    assert_table_matches_sql(landing_table, "stream_dedupe_ingest", awkward_folder)
    assert_table_matches_sql(daily_rates, "stream_daily_rates", awkward_folder)
    assert_table_matches_sql(sliding_rates, "stream_sliding_rates", awkward_folder)


def test_compaction_bounds_file_count_and_preserves_previous_run_files(spark, tmp_path):
    def make_batch(batch_id):
        return spark.range(2, numPartitions=1).selectExpr(
            f"(id + {batch_id}) % 30 AS key", f"{batch_id} AS seen"
        )

    UpsertTable(make_batch(0), str(tmp_path), ["key"]).upsert(make_batch(0), 0)
    previous_run_paths = set(tmp_path.iterdir())
    table = UpsertTable(make_batch(0), str(tmp_path), ["key"])
    for batch_id in sorted([*range(1, 50), 10, 20]):
        table.upsert(make_batch(batch_id), batch_id)
        assert len(list(tmp_path.glob("*/*.parquet"))) <= 2 * COMPACT_EVERY + 1
    assert dict(table.read().collect()) == {
        (n + offset) % 30: n for n in range(50) for offset in range(2)
    }
    assert previous_run_paths <= set(tmp_path.iterdir())


def test_running_queries_process_new_files(spark, tmp_path):
    feeder = FileStreamFeeder(
        spark,
        tmp_path / "in",
        "payments",
        [awkward.make_payment(payment_id, 0) for payment_id in range(9)],
    )
    job = StreamJob(str(tmp_path / "out"), interval="100 milliseconds")
    try:
        daily_rates = track_daily_rates(
            job, ingest_payments(job, feeder.stream(), CONTRACT), CONTRACT
        )
        for expected_count in (3, 6):
            feeder.send()
            for query in job.queries:
                query.processAllAvailable()
                query.processAllAvailable()
            assert daily_rates.read().first().n_rows == expected_count
    finally:
        job.stop()
