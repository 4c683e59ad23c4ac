"""Tests for column expressions on hand-picked inputs. The malformed strings are synthetic."""

import math
from datetime import date, datetime, timezone

import pytest

from chequered.functions import numbers, positions, text, timing
from tests.comparison import values

LONG_LIST = "[" + ", ".join(["99.5"] * 20_000) + ", 7]"
INVALID_NUMBERS = [
    None,
    "",
    " ",
    "NC",
    "NaN",
    "inf",
    "1d",
    "1f",
    "0x1p3",
    "1,5",
    "７",
    "3\n",
    "1e999",
    ".",
    "1 2",
]

CASES = {
    numbers.parse_double: (
        "string",
        {
            "3": 3.0,
            " 3 ": 3.0,
            "3.": 3.0,
            "-.5": -0.5,
            "+1e2": 100.0,
            **dict.fromkeys(INVALID_NUMBERS),
        },
    ),
    numbers.parse_long: (
        "string",
        {
            **{
                "7": 7,
                " 7.0 ": 7,
                "7e2": 700,
                "700e-2": 7,
                "-12.50e1": -125,
                "0.0": 0,
                "0e999999999": 0,
            },
            **{
                "9007199254740993": 9007199254740993,
                "9007199254740993.0": 9007199254740993,
            },
            **dict.fromkeys(
                [
                    "12.5",
                    "9223372036854775808",
                    "1e19",
                    "7." + "0" * 40 + "1",
                    "1e-999999999",
                ]
            ),
            **dict.fromkeys(INVALID_NUMBERS),
        },
    ),
    numbers.finite_or_null: (
        "double",
        {1.5: 1.5, math.nan: None, math.inf: None, -math.inf: None, None: None},
    ),
    timing.parse_lap_seconds: (
        "string",
        {
            **{"1:29.75": 89.75, " 59.5 ": 59.5, " 1 : 75 ": 135.0, "-1:30": -30.0},
            **dict.fromkeys(
                [None, "", "DNF", "1:", ":30", "1:nan", "1.5:10", "1:33:56.736"]
            ),
        },
    ),
    timing.best_segment_time: (
        "string",
        {
            **{
                "[91.2, 90.5, null]": 90.5,
                "88.5": 88.5,
                " [ 1e2 ]\n": 100.0,
                LONG_LIST: 7.0,
            },
            **dict.fromkeys(
                [
                    None,
                    "[null, null]",
                    "[]",
                    "[90.5",
                    '[90.5, "89"]',
                    "[NaN]",
                    "[1,]",
                    "[1] x",
                    "NaN",
                ]
            ),
        },
    ),
    positions.dnf_flag: (
        "string",
        {"+1 lap": 0, "1:33:56.736": 0, "DNF": 1, " +5": 1, "x\n5": 1, "": 1, None: 1},
    ),
    positions.position_points: (
        "double",
        {
            1.0: 25,
            2.9: 18,
            10.5: 1,
            **dict.fromkeys([0.0, 0.9, 11.0, -1.0, 1e300, math.nan, None], 0),
        },
    ),
    positions.round_to_position: (
        "double",
        {2.5: 2, 3.5: 4, -1.0: 1, 1e300: 20, math.inf: None, None: None},
    ),
    positions.grid_baseline: (
        "double",
        {0.0: 1, 6.5: 6, 99.0: 20, math.nan: 20, None: 20},
    ),
    text.empty_as_null: ("string", {"": None, " ": " ", None: None}),
}


@pytest.mark.parametrize("function", CASES)
def test_expression_returns_expected_values(table, function):
    data_type, expected = CASES[function]
    input_df = table(f"id int, given {data_type}", *enumerate(expected)).repartition(2)
    assert values(
        input_df.withColumn("result", function("given")), "result", "id"
    ) == list(expected.values())


def test_uses_latest_segment_even_if_slower(table):
    laps_df = table(
        "q1 double, q2 double, q3 double",
        (90, 89, 91),
        (90, 89, None),
        (None, None, None),
    )
    assert values(
        laps_df.select(timing.latest_segment_time("q1", "q2", "q3").alias("time")),
        "time",
    ) == [91, 89, None]


def test_case_insensitive_matching_is_ascii_only(table):
    names_df = table(
        "name string", ("QUALIFYING",), ("Sprint Qualifying",), ("QUALİFYİNG",), (None,)
    )
    result_df = names_df.select(
        text.equals_ignoring_case("name", "Qualifying"),
        text.contains_ignoring_case("name", "Qualifying"),
    )
    assert result_df.collect() == [
        (True, True),
        (False, True),
        (False, False),
        (False, False),
    ]


def test_to_utc_date_ignores_session_time_zone(spark, table):
    timestamps_df = table(
        "at timestamp", (datetime(2024, 3, 3, 23, 59, 59, 999_999, timezone.utc),)
    )
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert timestamps_df.select(timing.to_utc_date("at")).first()[0] == date(
            2024, 3, 3
        )
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
