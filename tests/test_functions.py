"""Edge-case tests for the column expressions."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import col, expr

from ledger_risk.functions import numbers, scores, text, times
from tests.builders import make_df, utc_datetime


def evaluate(spark, column_fn, values, data_type="string"):
    df = make_df(spark, enumerate(values), f"place int, value {data_type}")
    rows = df.orderBy("place").select(column_fn(col("value"))).collect()
    return {value: row[0] for value, row in zip(values, rows)}


def test_ledger_amount_parses_only_decimal_numbers(spark):
    valid = {None: 0, "1.": 1, "+.5": 0.5, " 2.5E-3 ": 0.0025, "-7": -7, "9" * 78: 1e78}
    invalid = [
        "",
        ".",
        "nan",
        "Infinity",
        "12d",
        "1,250",
        "0x1p3",
        "1e999",
        "1\n",
        "\t1",
        "١",
    ]
    expected = valid | dict.fromkeys(invalid)
    assert evaluate(spark, numbers.ledger_amount, expected) == expected


def test_quantities_are_exact_and_positive(spark):
    expected = {
        "123456789012345678.12345678": Decimal("123456789012345678.12345678"),
        "0.000000005": Decimal("0.00000001"),
        " 2.5E-3 ": Decimal("0.0025"),
        **dict.fromkeys(
            [None, "-1", "0.000000004", "1e18", "1e-999999999", "12d", "9" * 78]
        ),
        "999999999999999999.999999995": None,
    }
    assert evaluate(spark, numbers.exact_quantity, expected) == expected


def test_hex_to_double_supports_256_bit_values(spark):
    expected = {
        f"{value:064x}": value for value in (0, 255, 2**64, 2**64 - 1, 2**256 - 2)
    }
    actual = evaluate(spark, lambda digits: numbers.hex_to_double(digits, 64), expected)
    assert actual == pytest.approx(expected, rel=1e-15)


def test_to_points_rounds_half_to_even(spark):
    expected = {0.4425: 442, 0.4435: 444, 0.0: 0, 1.0: 1000}
    assert evaluate(spark, scores.to_points, expected, "double") == expected


def test_score_bands_include_upper_bound(spark):
    expected = {
        0: "0-100",
        100: "0-100",
        101: "101-200",
        1000: "901-1000",
        -1: None,
        1001: None,
    }
    actual = evaluate(
        spark, lambda x: scores.band_label(scores.score_band(x)), expected, "int"
    )
    assert actual == expected


def test_cohort_thresholds_are_inclusive(spark):
    expected = {200: "low", 201: "middle", 799: "middle", 800: "high"}
    assert evaluate(spark, scores.score_cohort, expected, "int") == expected


@pytest.mark.parametrize(
    ("low", "high", "expected"),
    [
        (1.0, 3.0, {0.0: 0, 1.0: 0, 2.0: 0.5, 9.0: 1}),
        (0.0, 2e-15, {0.0: 0, 2e-15: 0}),
        (0.0, float("inf"), {5.0: 0, float("inf"): 1}),
    ],
)
def test_min_max_clips_and_maps_constants_to_zero(spark, low, high, expected):
    scaled = expr(
        scores.min_max_scale_sql(
            "value", numbers.sql_double(low), numbers.sql_double(high)
        )
    )
    assert evaluate(spark, lambda _: scaled, expected, "double") == expected


def test_fractional_seconds_round_up(spark):
    expected = {utc_datetime(5): 5, utc_datetime(5.000001): 6, utc_datetime(-0.5): 0}
    assert evaluate(spark, times.next_whole_second, expected, "timestamp") == expected


def test_strict_json_requires_a_single_complete_value(spark):
    # These malformed inputs are synthetic.
    malformed = [
        "",
        "[1, 2",
        "[1] x",
        "[1][2]",
        "[1],[2]",
        "[1]]",
        "[1,]",
        "{}",
        '["a"]',
        "null",
    ]
    malformed += [
        '[1],null],"closed":true}<html>',
        '[1]],"x":[[2]',
        '[1]]},"sealed":{"x":[[2]',
    ]
    malformed += ["[1]]}}", '[1]]},"other":{"x":[[2]']
    expected = {" [1,\n 2] ": [1, 2], "[]": [], None: None, **dict.fromkeys(malformed)}
    assert (
        evaluate(spark, lambda x: text.parse_strict_json(x, "array<int>"), expected)
        == expected
    )
