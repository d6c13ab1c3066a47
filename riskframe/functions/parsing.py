"""Strict string parsers that return null for invalid input instead of raising.

Spark's casts are too lenient for a data contract (they accept ``1d``, ``Infinity`` or a bare date), so
input is validated with a regex first. This also avoids the cast's expensive failure path.
"""

from riskframe.functions.sql import literal

_NUMBER = r"\A *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
_TIMESTAMP = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_LARGEST_EXACT_DOUBLE = float(2**53)


def parse_number(text: str) -> str:
    """Parse a finite decimal number with optional sign, exponent and surrounding spaces."""
    number = f"if({text} RLIKE {literal(_NUMBER)}, try_cast({text} AS double), NULL)"
    return f"nullif(nullif({number}, double('inf')), double('-inf'))"


def has_fraction(number: str) -> str:
    """Check whether a double has a fractional part."""
    return f"({number} <> rint({number}))"


def parse_bigint(text: str, number: str) -> str:
    """Parse ``text`` as a bigint, given its double value ``number``: 12.0 gives 12 and 1.5 gives null.

    Doubles lose integer precision beyond 2^53, so those values are re-parsed as decimals.
    """
    decimal_expr = f"try_cast({text} AS decimal(38, 18))"
    return f"""CASE WHEN {number} IS NULL OR {has_fraction(number)} THEN NULL
                    WHEN abs({number}) < {literal(_LARGEST_EXACT_DOUBLE)} THEN bigint({number})
                    WHEN {decimal_expr} % 1 = 0 THEN try_cast({decimal_expr} AS bigint) END"""


def parse_timestamp(text: str) -> str:
    """Parse a valid timestamp in the exact format yyyy-MM-dd HH:mm:ss."""
    return f"if({text} RLIKE {literal(_TIMESTAMP)}, try_cast({text} AS timestamp_ntz), NULL)"
