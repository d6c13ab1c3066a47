"""Labels and scores per run, epoch and split, stored so that curves can be recomputed later."""

import threading
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskframe.errors import MissingArtifact
from riskframe.functions.sql import literal, to_named_columns
from riskframe.operators.lookup import Lookup
from riskframe.sources.storage import find, make_folder

RUN_EPOCH = ("run_id", "epoch")
RUN_EPOCH_SPLIT = (*RUN_EPOCH, "split")

_COLUMNS = (*RUN_EPOCH_SPLIT, "payment_id", "y_true", "y_score", "export_score")
_SCHEMA = """payment_id bigint, y_true bigint, y_score double, export_score double,
    run_id string, epoch string, split string"""


@dataclass(frozen=True)
class StagedWrite:
    """A write to the log, made all at once or per epoch, that is invisible to readers until committed."""

    spark: SparkSession
    rows_folder: str
    ledger_folder: str
    # Spark does not support concurrent appends to the same folder.
    _writing: threading.Lock = field(default_factory=threading.Lock)

    def add(self, scores: DataFrame) -> DataFrame:
        """Append scores and return all rows staged so far, read back from storage."""
        if "export_score" not in scores.columns:
            scores = scores.selectExpr("*", "double(NULL) AS export_score")
        scores = scores.select(*_COLUMNS).to(StructType.fromDDL(_SCHEMA))
        with self._writing:
            scores.write.partitionBy(*RUN_EPOCH_SPLIT).mode("append").parquet(
                self.rows_folder
            )
            return self._stored().select(*_COLUMNS)

    def commit(self) -> None:
        """Record the staged run IDs in the ledger, making their rows visible to readers."""
        self._stored().select("run_id").distinct().write.parquet(self.ledger_folder)

    def _stored(self) -> DataFrame:
        return self.spark.read.schema(_SCHEMA).parquet(self.rows_folder)


@dataclass(frozen=True)
class ScoreLog:
    """A log in which a run's latest committed write supersedes its earlier ones.

    Each write goes to its own ``delivery`` partition and becomes visible once the ledger lists its runs.
    Readers therefore see all of a run's old rows or all of its new ones, even if a writer fails midway.
    """

    spark: SparkSession
    folder: str

    def begin(self) -> StagedWrite:
        """Start a staged write with a higher version than any committed write."""
        commits = find(self.spark, f"{self.folder}/ledger/delivery=*")
        version = (
            int(commits[-1].rpartition("=")[2].partition("-")[0]) + 1 if commits else 1
        )
        partition = f"delivery={version:09d}-{uuid.uuid4().hex[:8]}"
        return StagedWrite(
            self.spark,
            f"{self.folder}/rows/{partition}",
            f"{self.folder}/ledger/{partition}",
        )

    def deliver(self, scores: DataFrame) -> DataFrame:
        """Write and commit the scores of one or more runs, and return the stored rows."""
        staged_write = self.begin()
        stored_df = staged_write.add(scores)
        staged_write.commit()
        return stored_df

    def read(self) -> DataFrame:
        """Return the latest committed rows of every run."""
        df = self._table("rows", f"{_SCHEMA}, delivery string")
        return (
            Lookup(self._current(), ["run_id", "delivery"]).join(df).select(*_COLUMNS)
        )

    def load(self, run_id: str, epoch: str, split: str) -> DataFrame:
        """Return the latest committed rows of one run, epoch and split, scanning only that partition."""
        entry = self._current().filter(f"run_id = {literal(run_id)}").first()
        if entry is None:
            raise MissingArtifact(f"the score log holds no run {run_id}")
        filters = zip(RUN_EPOCH_SPLIT, (run_id, epoch, split), strict=True)
        df = self._table(f"rows/delivery={entry.delivery}", _SCHEMA)
        return df.filter(
            " AND ".join(f"{k} = {literal(v)}" for k, v in filters)
        ).select(*_COLUMNS)

    def contents(self) -> DataFrame:
        """Return counts and score statistics per run, epoch and split, for reconciliation with the source."""
        return (
            self.read()
            .groupBy(*RUN_EPOCH_SPLIT)
            .agg(
                *to_named_columns(
                    n_rows="count(*)",
                    n_payments="count(DISTINCT payment_id)",
                    n_frauds="count_if(y_true = 1)",
                    score_sum="sum(y_score)",
                    score_min="min(y_score)",
                    score_max="max(y_score)",
                )
            )
        )

    def _current(self) -> DataFrame:
        ledger = self._table("ledger", "run_id string, delivery string")
        return ledger.groupBy("run_id").agg(*to_named_columns(delivery="max(delivery)"))

    def _table(self, name: str, schema: str) -> DataFrame:
        make_folder(self.spark, f"{self.folder}/{name}")
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}")
