"""Safely embed identifiers and Python values in Spark SQL expressions."""

import json
import math
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# The dollar sign is escaped because Spark substitutes ${...} before it parses an expression.
_STRING_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: object) -> str:
    """Render a Python value as a SQL literal. Floats keep full precision; timestamps have no time zone."""
    match value:
        case None:
            return "NULL"
        case bool():
            return str(value).upper()
        case int():
            return f"({value})"
        case float():
            return (
                f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"
            )
        case Decimal():
            return f"({value:f}BD)"
        case str():
            return f"'{value.translate(_STRING_ESCAPES)}'"
        case datetime():
            return f"TIMESTAMP_NTZ '{value.isoformat(' ')}'"
        case date():
            return f"DATE '{value.isoformat()}'"
        case list() | tuple():
            return array_of(map(literal, value))
    raise TypeError(f"no SQL literal for a {type(value).__name__}")


def typed_literal(value: object, data_type: str) -> str:
    """Render a list or dict as a single constant of the given type, even if it is empty or large."""
    return f"from_json({literal(json.dumps(value))}, {literal(data_type)})"


def array_of(items: Iterable[str]) -> str:
    """Build a SQL array from the given expressions."""
    return f"array({', '.join(items)})"


def is_in(value: str, options: Iterable[object]) -> str:
    """Build an IN predicate over literal values, or FALSE if ``options`` is empty."""
    in_list = ", ".join(map(literal, options))
    return f"({value} IN ({in_list}))" if in_list else "FALSE"


def case_by_key(key: str, results: Mapping[object, str]) -> str:
    """Build a CASE expression that maps key values to results. Unmatched keys return null."""
    branches = " ".join(
        f"WHEN {literal(value)} THEN {sql}" for value, sql in results.items()
    )
    return f"CASE {key} {branches} END" if branches else "NULL"


def to_named_columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to aliased columns for ``select``, ``groupBy`` and ``agg``.

    Simple identifiers are aliased inside the SQL string to save JVM calls. Other names may come
    from the data, so they use ``alias`` to bypass the parser.
    """
    return [
        (
            F.expr(f"{sql} AS {quoted(name)}")
            if name.isidentifier()
            else F.expr(sql).alias(name)
        )
        for name, sql in expressions.items()
    ]
