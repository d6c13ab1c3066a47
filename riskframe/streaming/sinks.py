"""Idempotent Parquet sinks that tolerate micro-batch replay, and streaming query management."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StructField, StructType

from riskframe.concurrency import run_in_parallel
from riskframe.functions.sql import literal, to_named_columns, quoted
from riskframe.operators.lookup import Lookup
from riskframe.sources.storage import (
    find,
    hadoop_path,
    is_folder,
    make_folder,
    unique_name,
)

COMPACT_EVERY = 10

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class LandingTable:
    """A table with one row per ``key``, partitioned by the date of ``time_col``.

    Rows with the same key must be exact duplicates, so they always fall in the same partition.
    """

    def __init__(self, template_df: DataFrame, path: str, key: str, time_col: str):
        self.spark = template_df.sparkSession
        self.path = path
        self.key = key
        self.time = time_col
        self.columns = template_df.columns
        self.schema = StructType([*template_df.schema, StructField("day", DateType())])
        make_folder(self.spark, path)

    def add_unseen(self, batch_df: DataFrame) -> None:
        """Append rows whose key is not already in the table. This operation is idempotent."""
        dated_df = batch_df.selectExpr(
            *map(quoted, self.columns), f"date({quoted(self.time)}) AS day"
        )
        new_df = dated_df.distinct()
        existing_keys = self._keys_near(dated_df)
        if not existing_keys.isEmpty():
            # A batch is small relative to the partitions it touches, so use its keys as the lookup side.
            batch_keys = Lookup(
                dated_df.select(quoted(self.key)).distinct(), [self.key], stored=True
            )
            new_df = new_df.join(batch_keys.join(existing_keys), self.key, "left_anti")
        sorted_df = new_df.hint("rebalance", "day").sortWithinPartitions(
            "day", quoted(self.key)
        )
        sorted_df.write.partitionBy("day").mode("append").parquet(self.path)

    def read(self) -> DataFrame:
        return self._scan(self.path).drop("day")

    def stream(self) -> DataFrame:
        """Return a stream that emits each stored row exactly once, as it is written."""
        return self.spark.readStream.schema(self.schema).parquet(self.path).drop("day")

    def _keys_near(self, dated_df: DataFrame) -> DataFrame:
        """Return stored keys in the batch's day partitions and key range, without listing other days."""
        key = quoted(self.key)
        days_expr = f"collect_set(nvl(string(day), '{_NULL_PARTITION}'))"
        days, min_key, max_key = dated_df.selectExpr(
            days_expr, f"min({key})", f"max({key})"
        ).first()
        folders = [
            folder
            for day in days
            if is_folder(self.spark, folder := f"{self.path}/day={day}")
        ]
        in_range = f"{key} >= {literal(min_key)} AND {key} <= {literal(max_key)}"
        return self._scan(*folders).filter(in_range).select(key)

    def _scan(self, *folders: str) -> DataFrame:
        return (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*folders)
        )


class UpsertTable:
    """A merge-on-read table of aggregates, upserted by key.

    Each batch is written once to its own folder, and reads return the latest version of each key. Every
    ``COMPACT_EVERY``th folder is a full snapshot, and readers skip anything older. A writer deletes
    only the folders it created, once two snapshots have superseded them.
    """

    def __init__(self, template_df: DataFrame, path: str, keys: Sequence[str]):
        self.spark = template_df.sparkSession
        self.path = path
        self.keys = keys
        self.columns = template_df.columns
        self.schema = StructType(
            [*template_df.schema, StructField("batch_id", LongType())]
        )
        self._written: list[str] = []
        make_folder(self.spark, path)

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's changed rows, compacting the table when due."""
        df = batch_df.selectExpr("*", f"{batch_id}L AS batch_id")
        active_folders = self._current()
        if any(name.startswith(f"{batch_id:012d}-") for name in active_folders):
            # A replayed batch is already written, but must still be consumed for its state to be committed.
            df.write.format("noop").mode("append").save()
            return
        should_compact = len(active_folders) >= COMPACT_EVERY
        if should_compact:
            df = self._latest(df.unionByName(self._versions(active_folders)))
        name = unique_name(
            f"{batch_id:012d}-{'snapshot' if should_compact else 'changes'}"
        )
        df.hint("rebalance").write.parquet(f"{self.path}/{name}")
        if should_compact:
            self._remove_own_except(active_folders)
        self._written.append(name)

    def read(self) -> DataFrame:
        return self._latest(self._versions(self._current())).drop("batch_id")

    def _current(self) -> list[str]:
        """Return the names of committed folders from the latest snapshot onward."""
        names = [
            marker.split("/")[-2]
            for marker in find(self.spark, f"{self.path}/*/_SUCCESS")
        ]
        return names[
            max(
                (i for i, name in enumerate(names) if "-snapshot-" in name), default=0
            ) :
        ]

    def _versions(self, names: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self.path}/{name}" for name in names)
        )

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        latest_expr = (
            f"max_by(struct({', '.join(map(quoted, self.schema.names))}), batch_id)"
        )
        return (
            versions_df.groupBy(*self.keys)
            .agg(*to_named_columns(latest=latest_expr))
            .select("latest.*")
        )

    def _remove_own_except(self, retained_folders: list[str]) -> None:
        for name in set(self._written) - set(retained_folders):
            file_system, jvm_path = hadoop_path(self.spark, f"{self.path}/{name}")
            file_system.delete(jvm_path, True)
            self._written.remove(name)


@dataclass
class StreamJob:
    """Manages a job's streaming queries, with their tables and checkpoints under ``folder``.

    With a trigger ``interval`` such as '1 minute', queries run until stopped. Otherwise each processes
    the available data and terminates. A later job on the same folder resumes from the checkpoints.
    """

    folder: str
    interval: str | None = None
    queries: list[StreamingQuery] = field(default_factory=list)

    def start(
        self,
        name: str,
        stream_df: DataFrame,
        sink: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> None:
        """Start a streaming query. ``sink`` must be idempotent because batches can be replayed."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        query = (
            stream_df.writeStream.outputMode(mode)
            .foreachBatch(sink)
            .option("checkpointLocation", f"{self.folder}/checkpoints/{name}")
            .trigger(**trigger)
            .start()
        )
        self.queries.append(query)
        if not self.interval:
            query.awaitTermination()

    def land(
        self,
        stream_df: DataFrame,
        key: str,
        time_col: str,
        **routes: Callable[[DataFrame], DataFrame],
    ) -> list[LandingTable]:
        """Write one deduplicated table per route. Each route maps a micro-batch to its table's rows."""
        empty_df = stream_df.sparkSession.createDataFrame([], stream_df.schema)
        tables = [
            LandingTable(route(empty_df), f"{self.folder}/{name}", key, time_col)
            for name, route in routes.items()
        ]

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_df.persist()
            try:
                targets = zip(tables, routes.values(), strict=True)
                write_tasks = [
                    partial(table.add_unseen, route(batch_df))
                    for table, route in targets
                ]
                run_in_parallel(batch_df.sparkSession, write_tasks)
            finally:
                batch_df.unpersist()

        self.start("-".join(routes), stream_df, write_batch)
        return tables

    def maintain(
        self, name: str, aggregated_df: DataFrame, keys: Sequence[str]
    ) -> UpsertTable:
        """Upsert a streaming aggregation into a table, writing only the groups each batch changed."""
        table = UpsertTable(aggregated_df, f"{self.folder}/{name}", keys)
        self.start(name, aggregated_df, table.upsert, "update")
        return table

    def wait(self) -> None:
        """Block until any query terminates, then stop the others and propagate any failure."""
        try:
            while self.queries and not any(
                query.awaitTermination(1) for query in self.queries
            ):
                continue
        finally:
            self.stop()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()
