import math
import random
from datetime import date

import numpy as np

from barwright.functions.numeric import safe_divide, round_exact, round_scaled
from barwright.functions.parsing import (
    parse_boolean,
    extract_market_suffix,
    parse_date,
    parse_number,
)
from tests.building import make_df


def evaluate(spark, data_type, inputs, column):
    df = make_df(spark, f"x {data_type}", [(value,) for value in inputs])
    return [row[0] for row in df.select(column).collect()]


def check(spark, data_type, cases, column):
    assert dict(zip(cases, evaluate(spark, data_type, cases, column))) == cases


def make_rounding_edge_cases(decimals):
    rng = random.Random(decimals)
    midpoints = [
        (rng.randint(-(10**9), 10**9) + 0.5) / 10**decimals for _ in range(2000)
    ]
    return [
        *midpoints,
        *(math.nextafter(x, 0) for x in midpoints),
        2.675,
        0.125,
        5e-7,
        0.005,
        1e17,
    ]


def test_parse_number_accepts_only_decimal_literals(spark):
    valid = {
        " 27.5 ": 27.5,
        "+27.5": 27.5,
        "1200E0": 1200.0,
        ".5": 0.5,
        "5.": 5.0,
        "-9e17": -9e17,
    }
    invalid = [
        None,
        "",
        "N/A",
        "NaN",
        "inf",
        "12.5d",
        "1,234.5",
        "0x1p3",
        "1e18",
        "5\n",
        "\t5",
        "1e",
    ]
    check(spark, "string", valid | dict.fromkeys(invalid), parse_number("x"))


def test_parse_date_accepts_only_valid_iso_dates(spark):
    valid = {" 2016-02-29 ": date(2016, 2, 29), "1970-01-01": date(1970, 1, 1)}
    invalid = [
        None,
        "2017-02-30",
        "2017-03",
        "31/12/2016",
        "2016-2-9",
        "0000-01-01",
        "2016-01-01T00",
    ]
    check(spark, "string", valid | dict.fromkeys(invalid), parse_date("x"))


def test_parse_boolean_accepts_three_truthy_values(spark):
    cases = dict.fromkeys(["True", "1", " YES\t"], True)
    cases |= dict.fromkeys(["y", "t", "", None], False)
    check(spark, "string", cases, parse_boolean("x"))


def test_extracts_market_suffix_after_last_dot(spark):
    check(
        spark,
        "string",
        {"1.ZQ": "ZQ", "a.b. zv ": "ZV", "NODOT": "", "1.": ""},
        extract_market_suffix("x"),
    )


def test_division_by_zero_preserves_sign(spark):
    check(
        spark,
        "double",
        {2.0: math.inf, -2.0: -math.inf, 0.0: None, None: None},
        safe_divide("x", "0"),
    )


def test_round_scaled_matches_numpy(spark):
    for decimals in (2, 4, 6):
        numbers = make_rounding_edge_cases(decimals)
        actual = evaluate(spark, "double", numbers, round_scaled("x", decimals))
        assert actual == np.round(numbers, decimals).tolist()


def test_round_exact_matches_python(spark):
    for decimals in (2, 6):
        numbers = make_rounding_edge_cases(decimals)
        actual = evaluate(spark, "double", numbers, round_exact("x", decimals))
        assert actual == [round(number, decimals) for number in numbers]


def test_round_scaled_does_not_return_negative_zero(spark):
    (zero,) = evaluate(spark, "double", [-1e-9], round_scaled("x", 4))
    assert math.copysign(1, zero) == 1
