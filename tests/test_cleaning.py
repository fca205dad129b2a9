"""Value-level tests for trimming, type coercion and date arithmetic. Invalid values are synthetic."""

from datetime import datetime
from decimal import Decimal

import pytest

from martwright.functions.coercion import to_money, to_number, to_time
from martwright.functions.dates import elapsed, hour_start, weekday_name
from martwright.functions.expressions import literal
from martwright.functions.geo import distance_km
from martwright.functions.text import (
    WHITE_SPACE,
    standardize_name,
    strip,
    to_standard_name,
)
from martwright.operators.cleaning import ColumnTypes, clean
from tests.support import make_df, settings


def evaluate_expression(spark, expression: str, values) -> dict:
    return dict(
        make_df(spark, "v string", [(value,) for value in values])
        .selectExpr("v", expression)
        .collect()
    )


def test_strip_matches_python_strip(spark):
    values = [f"{space}a b{space}" for space in WHITE_SPACE] + [
        "",
        " \t",
        "\u200ba\u200b",
        "~é",
        "é ",
        "a\x00",
        "😀\n",
    ]
    assert evaluate_expression(spark, strip("v"), [*values, None]) == {
        None: None,
        **{value: value.strip() for value in values},
    }


def test_name_standardization_matches_in_python_and_spark(spark):
    expected = {
        " Order  ID ": "order__id",
        " PREÇO Ü": "preço_ü",
        "a\tb": "a\tb",
        "": "",
    }
    assert {name: standardize_name(name) for name in expected} == expected
    assert evaluate_expression(spark, to_standard_name("v"), expected) == expected


def test_timestamp_parsing_ignores_session_time_zone(spark):
    valid = {
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "\N{EM SPACE}2024-03-10T02:30:00.5\n": datetime(2024, 3, 10, 2, 30, 0, 500000),
        "1678-01-01": datetime(1678, 1, 1),
        "2261-12-31 23:59:59.999999": datetime(2261, 12, 31, 23, 59, 59, 999999),
    }
    invalid = [
        "",
        "pending",
        "31/12/2023",
        "2023-02-30",
        "2023-01-01 25:00:00",
        "2023-01-01 23:59:60",
        "2023",
    ]
    invalid += [
        "0000-01-01",
        "1677-12-31",
        "2262-01-01",
        "2023-1-1",
        "2023-01-01 10:00",
        "2023-01-01 10:00:00Z",
        None,
    ]
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert evaluate_expression(spark, to_time("v"), [*valid, *invalid]) == {
            **valid,
            **dict.fromkeys(invalid),
        }


@pytest.mark.parametrize(
    ("time_format", "text"),
    [
        ("dd/MM/yyyy HH:mm", " 02/01/2024 03:04"),
        ("epoch_millis", "1704164640000"),
        ("epoch_nanos", "1704164640000000000"),
    ],
)
def test_timestamp_parsing_supports_custom_formats(spark, time_format, text):
    expected = {text: datetime(2024, 1, 2, 3, 4), "soon": None, "9" * 30: None}
    assert evaluate_expression(spark, to_time("v", time_format), expected) == expected


def test_to_money_uses_exact_decimal_rounding(spark):
    valid = {
        "12.345": "12.35",
        "-0.005": "-0.01",
        "1.005": "1.01",
        "+5": "5",
        "1e3": "1000",
        " .5\xa0": "0.5",
        "7.": "7",
    }
    valid |= {
        "1e-999999999": "0",
        "0e999": "0",
        "9999999999999999.99": "9999999999999999.99",
    }
    invalid = [
        "",
        "1,5",
        "1d",
        "NaN",
        "$ 1",
        "1e16",
        "1e999999999",
        "١٢",
        ".",
        "1 2",
        "9" * 50,
        None,
    ]
    expected = {
        **{text: Decimal(value) for text, value in valid.items()},
        **dict.fromkeys(invalid),
    }
    assert evaluate_expression(spark, to_money("v"), expected) == expected


def test_to_number_returns_null_for_non_finite_or_malformed_values(spark):
    expected = {
        "1.5": 1.5,
        "-2E2\t": -200.0,
        **dict.fromkeys(["1e999", "-1e999", "Infinity", "1f", "0x10", "4/5"]),
    }
    assert evaluate_expression(spark, to_number("v"), expected) == expected


def test_elapsed_time_rounds_down_and_ignores_session_time_zone(spark):
    start = "TIMESTAMP_NTZ '2024-03-09 23:00:00'"
    end = "to_timestamp_ntz(v)"
    expected = {
        "2024-03-10 01:00:00": 0,
        "2024-03-09 22:59:59.999999": -1,
        "2024-03-10 23:00:00": 1,
        None: None,
    }
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert (
            evaluate_expression(spark, elapsed("day", start, end), expected) == expected
        )
        dst_gap_time = "2024-03-10 02:30:00"
        assert evaluate_expression(spark, hour_start(end), [dst_gap_time]) == {
            dst_gap_time: datetime(2024, 3, 10, 2)
        }
        assert evaluate_expression(spark, weekday_name(end), [dst_gap_time, None]) == {
            dst_gap_time: "Sunday",
            None: None,
        }


def test_distance_handles_identical_antipodal_and_null_coordinates(spark):
    points_df = make_df(
        spark, "lat double, lng double", [(10.0, 20.0), (-10.0, -160.0), (None, 0.0)]
    )
    distances = [
        row[0]
        for row in points_df.selectExpr(
            distance_km("10d", "20d", "lat", "lng")
        ).collect()
    ]
    assert distances == [0.0, pytest.approx(20015.087), None]


def test_sql_literal_round_trips_special_characters(spark):
    text = "it's \\ ${spark.app.name} \n\x00 😀  "
    assert spark.sql(f"SELECT {literal(text)}").first()[0] == text


def test_clean_uses_standardized_names_and_accepts_typed_columns(spark):
    schema = "` Ship Date` string, updated_by string, PRICE double, `a.b` string, due_date date, n int"
    raw_df = make_df(
        spark,
        schema,
        [("2024-01-02", " night ", 1.005, None, datetime(2024, 5, 6).date(), 3)],
    )
    cleaned_df = clean(raw_df, ColumnTypes(money=("price",), not_times=("updated_by",)))
    assert cleaned_df.first().asDict() == {
        "ship_date": datetime(2024, 1, 2),
        "updated_by": "night",
        "price": Decimal("1.01"),
        "a.b": None,
        "due_date": datetime(2024, 5, 6),
        "n": 3,
    }


def test_clean_rejects_column_name_collisions(spark):
    with pytest.raises(ValueError, match="order_id"):
        clean(make_df(spark, "`Order Id` string, order_id string", []), ColumnTypes())
