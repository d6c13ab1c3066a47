"""Join a lookup table of any size, using a broadcast join or a salted join for skewed keys."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StringType, StructField

from riskframe.functions.sql import is_in, to_named_columns, quoted
from riskframe.sources.scratch import materialize

BROADCAST_BYTES = 64 * 2**20
PROBE_FRACTION = 0.01


class Lookup:
    """A lookup table with one row per join key, such as category codes or per-run calibrators.

    The table is broadcast if its estimated size is at most ``BROADCAST_BYTES``. Otherwise a
    sort-merge join is used, with hot keys salted across the shuffle partitions. Size estimation and
    the join both read the table, so it is materialized first unless ``stored`` indicates that it is
    already cheap to read from storage.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str], *, stored: bool = False):
        self.table = table if stored else materialize(table)
        self.keys = list(keys)

    @cached_property
    def size_in_bytes(self) -> int:
        """A slight overestimate of the table's uncompressed size."""
        row_size = " + ".join(map(_field_size, self.table.schema))
        return self.table.selectExpr(f"coalesce(sum(16L + {row_size}), 0)").first()[0]

    @property
    def is_small(self) -> bool:
        return self.size_in_bytes <= BROADCAST_BYTES

    def join(
        self, df: DataFrame, how: str = "inner", probe: DataFrame | None = None
    ) -> DataFrame:
        """Join ``df`` (the left side) with the lookup table.

        Hot keys are detected from ``df``, or from ``probe`` if given as a cheaper source of the same keys.
        """
        if self.is_small:
            return df.join(F.broadcast(self.table), self.keys, how)
        n_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        is_hot = self._hot_key_test(df if probe is None else probe, n_salts)
        # Salt by input partition ID: it is stable across task retries and also spreads duplicate rows.
        salted_df = df.selectExpr(
            "*", f"if({is_hot}, spark_partition_id() % {n_salts}, 0) AS _salt"
        )
        replicated_df = self.table.selectExpr(
            "*", f"explode(sequence(0, if({is_hot}, {n_salts - 1}, 0))) AS _salt"
        )
        return salted_df.join(
            replicated_df.hint("merge"), [*self.keys, "_salt"], how
        ).drop("_salt")

    def _hot_key_test(self, df: DataFrame, n_partitions: int) -> str:
        """Build a SQL predicate matching keys with more than ``1 / n_partitions`` of the sampled rows.

        Fewer than ``n_partitions`` keys can qualify, so they are safe to collect.
        """
        key_hash = f"xxhash64({', '.join(map(quoted, self.keys))})"
        sample_df = df.sample(PROBE_FRACTION, seed=0)
        counts_df = materialize(
            sample_df.groupBy(to_named_columns(key_hash=key_hash)).agg(
                *to_named_columns(n="count(*)")
            )
        )
        (total,) = counts_df.selectExpr("coalesce(sum(n), 0)").first()
        return is_in(
            key_hash,
            [
                row.key_hash
                for row in counts_df.filter(f"n > {total // n_partitions}").collect()
            ],
        )


def _field_size(field: StructField) -> str:
    name = quoted(field.name)
    if isinstance(field.dataType, StringType):
        return f"16 + coalesce(octet_length({name}), 0)"
    if isinstance(field.dataType, AtomicType):
        return "8"
    return f"24 + 4 * coalesce(octet_length(string({name})), 0)"
