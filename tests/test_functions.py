import datetime
import math

import pytest
from pyspark.sql.functions import col

from aerolag.functions import numbers
from aerolag.functions.categories import decode_indicator, indicator_names, ordinal_code
from aerolag.functions.dates import strict_date
from aerolag.functions.numbers import MAX_DOUBLE
from aerolag.functions.sql_text import double_literal, quoted, text_literal
from aerolag.runtime import create_local_dataframe
from tests.datasets import EDGE_CASE_STRINGS

VALUES = [None, math.nan, -math.inf, -3.0, 12.25, 12.35, 1000.0, math.inf]


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (
            lambda value: numbers.clip(value, 0, 60),
            [None, None, 0, 0, 12.25, 12.35, 60, 60],
        ),
        (numbers.floor_at_zero, [None, None, 0, 0, 12.25, 12.35, 1000, math.inf]),
        (numbers.finite_or_null, [None, None, None, -3, 12.25, 12.35, 1000, None]),
        (numbers.make_finite, [0, 0, -MAX_DOUBLE, -3, 12.25, 12.35, 1000, MAX_DOUBLE]),
        (
            numbers.round_half_even,
            [None, math.nan, -math.inf, -3, 12.2, 12.4, 1000, math.inf],
        ),
        (
            numbers.inverse_log1p,
            [None, None, -1, *map(math.expm1, VALUES[3:6]), MAX_DOUBLE, MAX_DOUBLE],
        ),
    ],
)
def test_numeric_functions_handle_null_nan_and_infinity(spark, function, expected):
    df = create_local_dataframe(spark, [(value,) for value in VALUES], "value double")
    assert [
        row[0] for row in df.select(function(col("value"))).collect()
    ] == pytest.approx(expected, nan_ok=True)


def test_strict_date_accepts_only_exact_iso_dates(spark):
    valid = {"2024-02-29": datetime.date(2024, 2, 29), "0001-01-01": datetime.date.min}
    invalid = [
        None,
        "",
        "2023-02-29",
        "2023-2-3",
        "2023-03",
        "20230314",
        "0000-01-01",
        "2023-01-05 ",
        "2023-01-05T00",
    ]
    df = create_local_dataframe(
        spark, [(text,) for text in [*valid, *invalid]], "text string"
    )
    assert dict(
        df.select("text", strict_date("text")).collect()
    ) == valid | dict.fromkeys(invalid)


def test_strict_date_supports_custom_format(spark):
    df = create_local_dataframe(
        spark,
        [("3/14/2023",), ("2/30/2023",), ("2023-03-14",), ("3/14/2023 x",), (None,)],
        "t string",
    )
    dates = [row[0] for row in df.select(strict_date("t", ["M/d/yyyy"])).collect()]
    assert dates == [datetime.date(2023, 3, 14), *[None] * 4]


def test_ordinal_code_requires_exact_match(spark):
    df = create_local_dataframe(
        spark, [("low",), ("high",), ("High",), ("low ",), (None,)], "label string"
    )
    assert [
        row[0] for row in df.select(ordinal_code("label", ["low", "high"])).collect()
    ] == [0, 1, *[None] * 3]


def test_indicator_names_round_trip(spark):
    rows = [("x", "b_y"), (None, ""), ("a_", None), (None, None)]
    encoded = create_local_dataframe(spark, rows, "a string, b string").select(
        indicator_names(["a", "b"]).alias("names")
    )
    assert [row.names for row in encoded.collect()] == [
        ["a_x", "b_b_y"],
        ["b_"],
        ["a_a_"],
        [],
    ]
    assert (
        encoded.select(*(decode_indicator("names", name, 2) for name in "ab")).collect()
        == rows
    )


def test_literals_and_identifiers_round_trip_through_sql_parser(spark):
    doubles = [0.1 + 0.2, -1e-300, 5e-324, MAX_DOUBLE, -math.inf, None]
    parsed = (
        spark.range(1)
        .selectExpr(
            *map(text_literal, EDGE_CASE_STRINGS), *map(double_literal, doubles)
        )
        .first()
    )
    assert list(parsed) == [*EDGE_CASE_STRINGS, *doubles]
    assert spark.range(1).toDF("a.b `c`").selectExpr(quoted("a.b `c`")).first()[0] == 0
