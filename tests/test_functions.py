import math
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support.frames import frame
from yardbook import periods
from yardbook.functions import dates, events, names, numbers, text
from yardbook.session import with_settings


def evaluate(spark, function, data_type, inputs):
    """Apply a column function to each input and return the results."""
    df = frame(spark, f"value {data_type}", [(value,) for value in inputs])
    return [row[0] for row in df.select(function("value")).collect()]


def check(spark, function, data_type, cases):
    assert dict(zip(cases, evaluate(spark, function, data_type, cases))) == cases


def test_fold_only_lowercases_and_trims_trailing_spaces(spark):
    cases = {
        "Lawn  ": "lawn",
        " Lawn": " lawn",
        "ÁRBOL": "árbol",
        "a\t": "a\t",
        None: None,
    }
    check(spark, text.fold, "string", cases)


def test_parse_measure_maps_blanks_to_zero_and_invalid_values_to_null(spark):
    blanks = [
        None,
        "",
        "  ",
        "na",
        "N/A ",
        "#n/a",
        "Null",
        "nan",
        "inf",
        "-Infinity",
        "+INF",
    ]
    invalid = [
        "1,200",
        "$85",
        "5d",
        "1f",
        "0x10",
        "1e999",
        "-nan",
        "1 2",
        "\t1",
        "1\n",
        ".",
        "١",
    ]
    valid = {" 12.5 ": 12.5, "-3e1": -30.0, ".5": 0.5, "+4.": 4.0}
    cases = {**dict.fromkeys(blanks, 0.0), **dict.fromkeys(invalid), **valid}
    check(spark, numbers.parse_measure, "string", cases)


def test_parse_hours_accepts_only_exact_blank_markers(spark):
    cases = {
        None: 0.0,
        "N/A": 0.0,
        " 7.5 ": 7.5,
        "n/a": None,
        " ": None,
        "inf": None,
        "8:30": None,
    }
    check(spark, numbers.parse_hours, "string", cases)


def test_to_units_rounds_decimal_halves_away_from_zero(spark):
    cases = {
        1.005: 101,
        -1.005: -101,
        2.675: 268,
        0.125: 13,
        0.0049999: 0,
        0.1 + 0.2: 30,
    }
    check(spark, numbers.to_units, "double", cases)


def test_to_units_returns_null_for_non_finite_values(spark):
    inputs = [math.nan, math.inf, -math.inf, None]
    assert evaluate(spark, numbers.to_units, "double", inputs) == [None] * 4


@pytest.mark.parametrize("places", [2, 3, 6])
@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.floats(-1e12, 1e12) | st.decimals(-1e6, 1e6, places=3).map(float),
        min_size=100,
        max_size=100,
    )
)
def test_to_units_matches_decimal_rounding(spark, places, inputs):
    expected = [
        Decimal(repr(x)).scaleb(places).to_integral_value(ROUND_HALF_UP) for x in inputs
    ]
    assert (
        evaluate(spark, lambda x: numbers.to_units(x, places), "double", inputs)
        == expected
    )


def test_rounded_ratio_rounds_operands_and_result(spark):
    operands = [(2.01, 2.0), (-2.01, 2.0), (1.0, 0.004), (0.014, 0.016), (None, 1.0)]
    ratios_df = frame(spark, "a double, b double", operands).select(
        numbers.rounded_ratio("a", "b")
    )
    expected = [Decimal("1.01"), Decimal("-1.01"), None, Decimal("0.50"), None]
    assert [row[0] for row in ratios_df.collect()] == expected


def test_employee_number_requires_leading_digits_and_space(spark):
    cases = {
        "101 Ann": 101,
        "007 B": 7,
        "101": None,
        " 101 A": None,
        "1a B": None,
        None: None,
    }
    check(spark, names.employee_number, "string", {**cases, "9" * 19 + " Z": None})


def test_crew_prefixes_are_stripped(spark):
    cases = {
        "1 Bo": "Bo",
        "*ann": "ann",
        "#3 Éla 2": "Éla 2",
        "123 ": "12",
        "": "",
        None: None,
    }
    check(spark, names.strip_crew_prefix, "string", cases)


def test_parse_payroll_name_splits_at_first_comma_or_period(spark):
    cases = {
        '"Reed, Ann"': ("reed", "ann"),
        "KIM.BO": ("kim", "bo"),
        "Moss, Di A.": ("moss", "di a,"),
        "Solo": ("", "solo"),
    }
    check(
        spark, lambda name: F.struct(*names.parse_payroll_name(name)), "string", cases
    )


def test_match_service_keyword_returns_highest_priority_match(spark):
    cases = {"Tree and LAWN": "Lawn", "Pest, flowerbed": "Flowerbed", "Street": "Tree"}
    cases |= {"Estimate": "other", None: "other"}
    check(
        spark,
        lambda event: events.match_service_keyword(text.fold(event)),
        "string",
        cases,
    )


@pytest.mark.parametrize(
    "run_date, month, week, sunday",
    [
        ("2024-01-21", "2023-12-01", "2024-01-07", "2024-01-14"),
        ("2024-01-22", "2023-12-01", "2024-01-14", "2024-01-21"),
        ("2024-01-27", "2023-12-01", "2024-01-14", "2024-01-21"),
        ("2024-03-31", "2024-02-01", "2024-03-17", "2024-03-24"),
    ],
)
def test_reporting_periods_for_run_date(run_date, month, week, sunday):
    day = date.fromisoformat(run_date)
    actual = (
        periods.previous_month(day),
        periods.report_week(day),
        periods.latest_sunday(day),
    )
    assert tuple(map(str, actual)) == (month, week, sunday)


@pytest.mark.parametrize("rule", ["previous_month", "latest_sunday", "report_week"])
def test_date_column_functions_match_python_equivalents(spark, rule):
    days = [date(2023, 12, 20) + timedelta(days=n) for n in range(80)]
    check(
        spark,
        getattr(dates, rule),
        "date",
        {day: getattr(periods, rule)(day) for day in days},
    )


def test_hour_of_ignores_session_time_zone(spark):
    dst_gap_timestamp = datetime(2024, 3, 10, 2, 30)
    with with_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        cases = {dst_gap_timestamp: datetime(2024, 3, 10, 2)}
        check(spark, dates.hour_of, "timestamp_ntz", cases)
