"""Temporal train/validation/test split: train on earlier data and evaluate on later data."""

from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import Self

from pyspark.sql import DataFrame

from riskframe.config import DataContract
from riskframe.functions.numeric import ratio
from riskframe.functions.sql import literal, to_named_columns, quoted
from riskframe.operators.reshape import fill_gaps

TRAIN, VALID, TEST = SPLITS = ("TRAIN", "VALID", "TEST")


@dataclass(frozen=True)
class TemporalSplit:
    """Time boundaries of the VALID and TEST splits. All three are None for an empty table."""

    column: str
    valid_start: datetime | None = None
    test_start: datetime | None = None
    test_end: datetime | None = None

    @classmethod
    def of(cls, df: DataFrame, contract: DataContract) -> Self:
        """Compute the boundaries by subtracting the contract's periods from the latest timestamp."""
        (max_timestamp,) = df.selectExpr(f"max({quoted(contract.timestamp)})").first()
        if max_timestamp is None:
            return cls(contract.timestamp)
        test_start = max_timestamp - timedelta(days=contract.test_days)
        valid_start = test_start - timedelta(days=contract.validation_days)
        return cls(contract.timestamp, valid_start, test_start, max_timestamp)

    def holds(self, split_name: str) -> str:
        """Return a split's SQL predicate, using plain comparisons that push down to the Parquet scan."""
        timestamp_col = quoted(self.column)
        valid_start = literal(self.valid_start)
        test_start = literal(self.test_start)
        return {
            TRAIN: f"{timestamp_col} < {valid_start}",
            VALID: f"{timestamp_col} >= {valid_start} AND {timestamp_col} < {test_start}",
            TEST: f"{timestamp_col} >= {test_start}",
        }[split_name]

    def assign(self, df: DataFrame) -> DataFrame:
        """Add a ``dataset_type`` column with each row's split."""
        when_clauses = " ".join(
            f"WHEN {self.holds(name)} THEN '{name}'" for name in (TEST, VALID)
        )
        return df.selectExpr(
            "*", f"CASE {when_clauses} ELSE '{TRAIN}' END AS dataset_type"
        )

    def summary(
        self, df: DataFrame, label: str, count_expr: str = "1", **extra_aggs: str
    ) -> DataFrame:
        """Return the bounds, row count, prevalence and status of each split, including empty ones.

        ``df`` must be deduplicated; ``count_expr`` gives each row's number of occurrences in the
        source. ``extra_aggs`` are additional aggregate expressions.
        """
        counts = (
            self.assign(df.drop("dataset_type"))
            .groupBy("dataset_type")
            .agg(
                *to_named_columns(
                    n_rows="count(*)",
                    n_frauds=f"count_if({quoted(label)} = 1)",
                    n_duplicates=f"sum({count_expr} - 1)",
                    **extra_aggs,
                )
            )
        )
        split_names = literal(SPLITS)
        bounds = [None, self.valid_start, self.test_start, self.test_end]
        bounds_expr = f"CAST({literal(bounds)} AS array<timestamp_ntz>)"
        split_position = f"int(array_position({split_names}, dataset_type))"
        return fill_gaps(
            counts, [], "dataset_type", split_names, zero=counts.columns[1:]
        ).select(
            "*",
            *to_named_columns(
                starts_at=f"{bounds_expr}[{split_position} - 1]",
                ends_at=f"{bounds_expr}[{split_position}]",
                prevalence=ratio("n_frauds", "n_rows"),
                verdict="""CASE WHEN n_rows = 0 THEN 'empty'
                                WHEN n_frauds IN (0, n_rows) THEN 'single_class' ELSE 'ok' END""",
            ),
        )
