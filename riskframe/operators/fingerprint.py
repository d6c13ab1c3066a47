"""Content hashes that determine whether cached results can be reused."""

import hashlib
import json
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame

from riskframe.functions.sql import quoted


def digest(*parts: object) -> str:
    """Return the SHA-256 hex digest of the given values, such as settings and other hashes."""
    return hashlib.sha256(
        json.dumps(parts, sort_keys=True, default=str).encode()
    ).hexdigest()


def row_hash(columns: list[str]) -> str:
    """Return SQL for a 64-bit row hash. ``xxhash64`` skips nulls, so each column's null flag is hashed too."""
    return f"xxhash64({', '.join(f'{quoted(c)}, {quoted(c)} IS NULL' for c in sorted(columns))})"


def row_hash_sum(columns: list[str]) -> str:
    """Return a SQL aggregate that sums row hashes into an order-independent checksum."""
    return f"sum(CAST({row_hash(columns)} AS decimal(20, 0)))"


def fingerprint(df: DataFrame) -> str:
    """Hash a DataFrame's content in one scan, independent of row order and partitioning."""
    return combine_partial_fingerprints(
        df, [df.selectExpr("count(*)", row_hash_sum(df.columns)).first()]
    )


def combine_partial_fingerprints(
    df: DataFrame, partials: Sequence[tuple[int, Decimal | None]]
) -> str:
    """Compute a DataFrame's ``fingerprint`` from the row count and ``row_hash_sum`` of each of its parts."""
    hash_sums = [int(hash_sum) for _, hash_sum in partials if hash_sum is not None]
    return digest(
        sorted(df.dtypes),
        sum(n_rows for n_rows, _ in partials),
        str(sum(hash_sums)) if hash_sums else None,
    )
