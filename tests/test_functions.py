"""Test column expressions on edge-case strings. All malformed values are synthetic."""

from datetime import datetime

import pytest
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType

from riskloom.functions import addresses, csv_text, numbers, times
from riskloom.operators.summaries import create_small_dataframe


@pytest.fixture
def check(spark):
    def assert_evaluates_to(expression, expected: dict) -> None:
        input_df = create_small_dataframe(
            spark, [[text] for text in expected], "text string"
        )
        assert dict(input_df.select("text", expression).collect()) == expected

    return assert_evaluates_to


def test_parse_ipv4(check):
    valid = {"0.0.0.0": 0, "255.255.255.255": 2**32 - 1, " 010.0.00.1 ": 10 * 2**24 + 1}
    valid |= {"77": 77, "4294967295.99": 2**32 - 1, "0" * 30 + "5": 5}
    invalid = [
        None,
        "",
        "1.2.3",
        "1.2.3.256",
        "1.2.3.0004",
        "4294967296",
        "-1",
        "5.",
        "1.2.3.4\n",
    ]
    check(addresses.parse_ipv4("text"), valid | dict.fromkeys(invalid))


def test_parse_ipv4_lenient(check):
    valid = {
        "0.0.1.256": 512,
        " 0 .+1.0. -1": 65535,
        "999999999.0.0.0": 999999999 * 2**24,
    }
    invalid = [None, "77", "77.5", "1.2.3.1000000000", "1.2.3.- 4", "1..2.3"]
    check(addresses.parse_ipv4_lenient("text"), valid | dict.fromkeys(invalid))


def test_parse_time(check):
    valid = {"2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59)}
    valid["2024-03-10 02:30:00"] = datetime(2024, 3, 10, 2, 30)
    invalid = [
        "2023-02-29 00:00:00",
        "0000-01-01 00:00:00",
        "2024-01-01",
        "2024-01-01 00:00:00Z",
    ]
    check(times.parse_time("text"), valid | dict.fromkeys(invalid))


def test_hours_between_ignores_daylight_saving(check):
    hours = times.hours_between(
        "TIMESTAMP_NTZ '2024-03-10 01:00:00'", "to_timestamp_ntz(text)"
    )
    check(
        hours,
        {
            "2024-03-10 02:30:00": 1.5,
            "2024-03-10 04:00:00": 3,
            "2024-03-10 00:00:00": -1,
        },
    )


def test_fractional_hour_of_day_is_never_negative(check):
    check(
        times.fractional_hour_of_day("double(text)"),
        {"-1800": 23.5, "86400": 0, "91800": 1.5},
    )


def test_round_half_even(check):
    check(numbers.round_half_even("double(text)", 2), {"0.125": 0.12, "0.375": 0.38})


def test_split_fields(check):
    valid = {"a,,b": ["a", "", "b"], '"a,b","""",': ["a,b", '"', ""], '""': [""]}
    check(
        csv_text.split_fields("text"),
        valid | dict.fromkeys(['"a', '"a"b', 'a"b', ' "a"']),
    )


@pytest.mark.parametrize(
    "data_type, expected",
    [
        (
            LongType(),
            {"5.12e+02": 512, "-1200e-2": -12, "0e99999999999": 0, "1e19": None},
        ),
        (
            LongType(),
            {"9007199254740993.0": 2**53 + 1, "-9223372036854775808": -(2**63)},
        ),
        (
            LongType(),
            {"1.0000000000000000000000001": None, "9223372036854775808": None},
        ),
        (
            IntegerType(),
            {"35.0": 35, "2147483648": None, "3.5": None, "NA": None, ".": None},
        ),
        (
            DoubleType(),
            {"-.5e1": -5.0, "1e999": None, "inf": None, "1d": None, " 1": None},
        ),
        (StringType(), {" NA": " NA", "NA": None, "": None, "none": "none"}),
    ],
)
def test_cast_field(check, data_type, expected):
    check(csv_text.cast_field("text", data_type), expected)
