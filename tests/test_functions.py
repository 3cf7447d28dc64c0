"""Edge-case tests for column expressions. The malformed values are synthetic."""

from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest

from pitchmart.functions.conversion import safe_cast
from pitchmart.functions.football import (
    is_score,
    outcome,
    points,
    parse_score,
    season_of,
    season_start,
)
from pitchmart.functions.ratios import cross_difference, safe_ratio
from tests.support import create_df, settings


def evaluate(spark, schema, inputs, expression):
    df = create_df(
        spark,
        schema,
        [value if isinstance(value, tuple) else (value,) for value in inputs],
    )
    return [row[0] for row in df.select(expression).collect()]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("data_type", "good", "bad"),
    [
        (
            "date",
            {
                "09-May-2026": date(2026, 5, 9),
                "29-fEB-2024": date(2024, 2, 29),
                "10-oct-1582": date(1582, 10, 10),
            },
            [
                "29-Feb-2026",
                "9-May-2026",
                "09-May-26",
                "09-June-2026",
                "2026-05-09",
                "01-Jan-0000",
                "09-May-2026\n",
            ],
        ),
        (
            "int",
            {
                "0": 0,
                "-7": -7,
                "0" * 30 + "5": 5,
                "2147483647": 2**31 - 1,
                "-2147483648": -(2**31),
            },
            ["", "+1", " 1", "1 ", "1.0", "1e3", "2147483648", "４", "-", "1\r"],
        ),
        ("bigint", {"2147483648": 2**31}, ["9223372036854775808"]),
        (
            "double",
            {"1": 1.0, "-2.50": -2.5},
            [".5", "1.", "1e3", "NaN", "Infinity", "1d", "1,5"],
        ),
    ],
)
def test_safe_cast_converts_only_well_formed_values(spark, ansi, data_type, good, bad):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        values = evaluate(
            spark, "text string", [*good, *bad, None], safe_cast("text", data_type)
        )
    assert values == [*good.values(), *[None] * (len(bad) + 1)]


def test_score_parsing_accepts_up_to_three_digits_per_side(spark):
    valid = {"2:0": (2, 0), "10:0": (10, 0), "1:10": (1, 10), "007:999": (7, 999)}
    invalid = ["P-P", "2-1", "", ":1", " 1:0", "1:0\n", "1:0 aet", "1000:0", "２:１"]
    assert (
        evaluate(spark, "score string", [*valid, *invalid], is_score("score"))
        == [True] * 4 + [False] * 9
    )
    goals = [
        evaluate(spark, "score string", valid, column)
        for column in parse_score("score").values()
    ]
    assert list(zip(*goals)) == list(valid.values())


def test_outcomes_and_points(spark):
    scores = [(2, 1), (1, 1), (0, 3)]
    assert evaluate(spark, "a int, b int", scores, outcome("a", "b")) == [
        "home",
        "draw",
        "away",
    ]
    assert evaluate(spark, "a int, b int", scores, points("a", "b")) == [3, 1, 0]


def test_season_begins_on_first_day_of_start_month(spark):
    dates = [date(2025, 7, 31), date(2025, 8, 1), date(2026, 1, 1)]
    assert evaluate(spark, "day date", dates, season_of("day")) == [2024, 2025, 2025]
    assert evaluate(spark, "day date", dates, season_of("day", start_month=1)) == [
        2025,
        2025,
        2026,
    ]
    assert evaluate(spark, "day date", dates[:2], season_start("day")) == [
        date(2024, 8, 1),
        date(2025, 8, 1),
    ]


def test_safe_ratio_matches_decimal_arithmetic(spark):
    pairs = [(n, d) for n in range(-60, 61) for d in (-800, 3, 7, 32, 160, 800, 20_000)]
    expected = [
        (Decimal(n) / d).quantize(Decimal("0.0001"), ROUND_HALF_UP) for n, d in pairs
    ]
    assert (
        evaluate(spark, "n bigint, d bigint", pairs, safe_ratio("n", "d")) == expected
    )


def test_safe_ratio_handles_zero_null_and_overflow(spark):
    cases = {
        (5, 0): 0,
        (None, 0): 0,
        (None, 2): None,
        (2, None): None,
        (999_999, 1): 999_999,
        (1_000_000, 1): None,
    }
    assert evaluate(spark, "n bigint, d bigint", cases, safe_ratio("n", "d")) == list(
        cases.values()
    )


def test_cross_difference_is_exact_beyond_double_precision(spark):
    big = 10**17
    schema = "a bigint, b bigint, c bigint, d bigint"
    difference = cross_difference("a", "b", "c", "d")
    assert evaluate(
        spark, schema, [(big, big + 1, big - 1, big), (big, 2 * big, 1, 2)], difference
    ) == [1, 0]
