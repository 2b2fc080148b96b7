import math
import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tallyloom.functions.amounts import (
    parse_accounting_amount,
    cents,
    exact,
    finite_or_null,
    percent,
)
from tallyloom.functions.dates import parse_date_lenient, parse_date_strict
from tallyloom.functions.digests import content_digest, row_hash
from tallyloom.functions.names import normalize_name
from tests.builders import make_df


def evaluate(spark, data_type, expression, values):
    return [
        row[0]
        for row in make_df(spark, f"x {data_type}", [(value,) for value in values])
        .select(expression)
        .collect()
    ]


def assert_maps(spark, data_type, expression, cases):
    assert dict(zip(cases, evaluate(spark, data_type, expression, cases))) == cases


def test_cents_rounds_half_away_from_zero_and_returns_null_on_overflow(spark):
    cases = {
        1.005: "1.01",
        -0.125: "-0.13",
        2.675: "2.68",
        0.004: "0",
        9e15: "9e15",
        1e16: None,
        math.inf: None,
    }
    assert_maps(
        spark,
        "double",
        cents("x"),
        {cost: text and Decimal(text) for cost, text in cases.items()},
    )


@pytest.mark.parametrize("convert, step", [(cents, "0.01"), (exact, "1e-8")])
def test_amounts_are_rounded_from_their_shortest_decimal_form(spark, convert, step):
    rng = random.Random(3)
    costs = [
        round(rng.uniform(-1, 1) * 10 ** rng.randint(-2, 14), rng.randint(0, 9))
        for _ in range(20_000)
    ]
    costs += [
        math.nextafter(cost, direction)
        for cost in costs[:3000]
        for direction in (-math.inf, math.inf)
    ]
    expected = [
        Decimal(repr(cost)).quantize(Decimal(step), ROUND_HALF_UP) for cost in costs
    ]
    assert evaluate(spark, "double", convert("x"), costs) == expected


def test_finite_or_null_replaces_non_finite_values_and_normalizes_negative_zero(spark):
    values = evaluate(
        spark, "double", finite_or_null("x"), [math.nan, -math.inf, None, -0.0, -2.5]
    )
    assert list(map(repr, values)) == ["None", "None", "None", "0.0", "-2.5"]


def test_percent_rounds_half_to_even(spark):
    counts = make_df(
        spark, "part bigint, whole bigint", [(1, 800), (3, 800), (2, 3), (5, 5), (0, 0)]
    )
    percentages = [row[0] for row in counts.select(percent("part", "whole")).collect()]
    assert percentages == [
        Decimal("0.12"),
        Decimal("0.38"),
        Decimal("66.67"),
        100,
        None,
    ]


def test_accounting_amount_parsing_validates_signs_and_thousands_separators(spark):
    valid = {
        "(1,234.50)": -1234.5,
        " $1,000 ": 1000.0,
        "-$5": -5.0,
        "7.25-": -7.25,
        "($3)": -3.0,
    }
    invalid = dict.fromkeys(
        ["12,34", "-", "(-5)", "-5-", "$-5", "1234,567", ".5", "5.", "5\n", "tbc"]
    )
    assert_maps(spark, "string", parse_accounting_amount("x"), valid | invalid)


def test_strict_date_parsing_requires_exact_format_and_valid_date(spark):
    invalid = [
        "1/5/2024",
        "02/30/2024",
        "02/29/2023",
        "01/31/24",
        "01/31/2024\n",
        "01/01/0000",
        "+1/31/2024",
        "",
        None,
    ]
    invalid += [
        "01-31-2024",
        " 1/31/2024",
        "01/3 /2024",
        "01/31/202 ",
        "01/31/-024",
        "01/1T/2024",
        "0/131/2024",
    ]
    assert_maps(
        spark,
        "string",
        parse_date_strict("x"),
        {"02/29/2024": date(2024, 2, 29)} | dict.fromkeys(invalid),
    )


def test_lenient_date_parsing_accepts_only_unambiguous_dates(spark):
    valid = dict.fromkeys(
        [" 1/5/2024 ", "01/05/2024", "2024-01-05", "2024-01-05 00:00:00"],
        date(2024, 1, 5),
    )
    invalid = dict.fromkeys(
        ["1/5/24", "2024-1-5", "2024-01-05 12:00:00", "2/30/2024", "Jan 2024"]
    )
    assert_maps(spark, "string", parse_date_lenient("x"), valid | invalid)


def test_normalize_name_preserves_accents_and_non_ascii_whitespace(spark):
    cases = {" SÜD \t Wing\n": "süd wing", "A B": "a b", "": "", None: None}
    assert_maps(spark, "string", normalize_name("x"), cases)


def test_row_hash_depends_on_null_position_and_digest_ignores_row_order(spark):
    rows = [("a", None), (None, "a"), ("a", None)]

    def compute_digest(records):
        return (
            make_df(spark, "x string, y string", records)
            .agg(content_digest("x", "y"))
            .first()[0]
        )

    assert (
        make_df(spark, "x string, y string", rows)
        .select(row_hash("x", "y"))
        .distinct()
        .count()
        == 2
    )
    assert (
        compute_digest(rows)
        == compute_digest(rows[1:] + rows[:1])
        != compute_digest(rows[:2])
    )
