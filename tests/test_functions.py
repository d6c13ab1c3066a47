"""Tests for Spark SQL literal round-tripping and strict parsing."""

import json
import math
from datetime import date, datetime
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from riskframe.functions import numeric, parsing, variants
from riskframe.functions.sql import literal
from tests.awkward import EDGE_CASE_STRINGS
from tests.support import make_df


def evaluate(spark, expression, values):
    return [row[0] for row in make_df(spark, x=values).selectExpr(expression).collect()]


def test_literals_round_trip(spark):
    values = [
        None,
        True,
        -3,
        2**62,
        0.1 + 0.2,
        -1e-300,
        math.inf,
        Decimal("0.25"),
        *EDGE_CASE_STRINGS,
        "a\nb",
    ]
    values += [date(2025, 3, 9), datetime(2025, 3, 9, 2, 30, 0, 7), [1.5, 2.0]]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_parse_number_accepts_only_finite_decimal_literals(spark):
    valid = {"12": 12.0, " -1.5 ": -1.5, "+.5": 0.5, "7.": 7.0, "1E-2": 0.01}
    invalid = [
        "",
        ".",
        "1,5",
        "1d",
        "0x10",
        "inf",
        "NaN",
        "1e999",
        "1 2",
        "12\n",
        "\t1",
    ]
    parsed = evaluate(spark, parsing.parse_number("x"), [*valid, *invalid])
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_parse_bigint_preserves_precision(spark):
    expected = {
        "12.0": 12,
        "1.2e1": 12,
        "1.5": None,
        "9007199254740993": 2**53 + 1,
        "1e19": None,
    }
    bigint_expr = parsing.parse_bigint("x", parsing.parse_number("x"))
    assert evaluate(spark, bigint_expr, list(expected)) == list(expected.values())


def test_parse_timestamp_requires_valid_value_and_exact_format(spark):
    texts = [
        "2024-02-29 23:59:59",
        "2025-02-29 00:00:00",
        "2025-01-01 24:00:00",
        "2025-1-1 00:00:00",
    ]
    parsed = evaluate(spark, parsing.parse_timestamp("x"), texts)
    assert parsed == [datetime(2024, 2, 29, 23, 59, 59), None, None, None]


def test_bin_number_assigns_boundary_values_to_closed_side(spark):
    values = [0.5, 1.0, 1.5, 2.0, 3.0, None]
    assert evaluate(spark, numeric.bin_number("x", [1.0, 2.0]), values) == [
        0,
        1,
        1,
        2,
        2,
        None,
    ]
    right_closed = numeric.bin_number("x", [1.0, 2.0], right_closed=True)
    assert evaluate(spark, right_closed, values) == [0, 0, 1, 1, 2, None]


_EDGE_CASE_STRINGS = st.lists(
    st.sampled_from(["NaN", "-Infinity", '"', "\\", ":", ",", "}"]), max_size=4
).map("".join)
_JSON_VALUES = st.recursive(
    st.floats() | _EDGE_CASE_STRINGS,
    lambda inner: st.dictionaries(_EDGE_CASE_STRINGS, inner, max_size=3),
)


@settings(max_examples=10, deadline=None, database=None)
@given(documents=st.lists(_JSON_VALUES, min_size=8, max_size=8))
def test_only_unquoted_non_finite_numbers_become_null(spark, documents):
    texts = [json.dumps(document) for document in documents]
    cleaned = evaluate(spark, variants.non_finite_as_null("x"), texts)
    expected = [json.loads(text, parse_constant=lambda _: None) for text in texts]
    assert [json.loads(text) for text in cleaned] == expected


def test_large_json_does_not_overflow_regex_stack(spark):
    text = json.dumps(
        {str(i): {"note": '\\"' * 50, "x": -1.0} for i in range(20_000)}
        | {"z": math.nan}
    )
    parse_expr = variants.parse_object(variants.non_finite_as_null("x"))
    assert evaluate(spark, f"size({parse_expr})", [text]) == [20_001]
