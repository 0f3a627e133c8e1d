"""Tests for parsing text, numbers and monetary amounts from individual cells."""

import random
import sys
from decimal import ROUND_HALF_UP, Decimal, localcontext

from pyspark.sql.functions import struct

from tallymill.functions.money import (
    growth_pct,
    round_to_cents,
    rounded_ratio,
    to_money,
)
from tallymill.functions.numbers import (
    to_exact_int,
    parse_price,
    parse_quantity,
    parse_strict_number,
    truncate_to_int,
)
from tallymill.functions.text import NULL_TOKENS, PADDING_CHARS, clean_text
from tests.support.frames import cells, frame

# Maps input text to its expected (price, quantity, strict number).
NUMBER_CASES = {
    "₦1,200.50": (1200.5, 1200, None),
    "3 bags": (3, 3, None),
    "7": (7, 7, 7),
    "2.5": (2.5, 2, 2.5),
    "3.5": (3.5, 4, 3.5),
    "0.5": (0.5, 0, 0.5),
    "0": (0, None, 0),
    "-4": (-4, None, -4),
    "-₦5": (-5, 5, None),
    "-$5": (5, 5, None),
    ".5": (5, 5, 0.5),
    "4.": (4, 4, 4),
    "1e3": (1, 1, 1000),
    "1.200,50": (1.2005, 1, None),
    "1d": (1, 1, None),
    "0x10": (0, None, None),
    "\xa012\n": (12, 12, 12),
    "2147483647.4": (2147483647.4, 2147483647, 2147483647.4),
    "2147483648": (2147483648, None, 2147483648),
    "9" * 400: (None, None, None),
    "1.#IND": (None, None, None),
    " 1.#IND": (1, 1, None),
    **dict.fromkeys(
        ["FREE", "two", "Infinity", "NaN", " NaN", "?", "", None], (None, None, None)
    ),
}


def test_padding_chars_match_python_whitespace():
    assert set(PADDING_CHARS) == {
        c for c in map(chr, range(sys.maxunicode + 1)) if c.isspace()
    }


def test_clean_text(spark):
    zero_width = "\N{ZERO WIDTH SPACE}"
    expected = dict.fromkeys([*NULL_TOKENS, PADDING_CHARS, None]) | {
        " N/A ": "N/A",
        f"{PADDING_CHARS}a  b{PADDING_CHARS}": "a  b",
        f" {zero_width}007{zero_width}": f"{zero_width}007{zero_width}",
        "~tilde~": "~tilde~",
        "à": "à",
    }
    assert (
        dict(cells(spark, expected).select("cell", clean_text("cell")).collect())
        == expected
    )


def test_parsers_accept_special_characters_in_column_names(spark):
    df = cells(spark, [" 5 "]).toDF("unit `price`.net")
    name = df.columns[0]
    assert df.select(
        clean_text(name), parse_price(name), parse_strict_number(name)
    ).first() == ("5", 5, 5)


def test_number_parsing(spark):
    parsed = struct(
        parse_price("cell"), parse_quantity("cell"), parse_strict_number("cell")
    )
    assert (
        dict(cells(spark, NUMBER_CASES).select("cell", parsed).collect())
        == NUMBER_CASES
    )


def test_custom_currency_symbols(spark):
    assert cells(spark, ["-$5"]).select(parse_price("cell", ["$"])).first()[0] == -5


def test_integer_conversion(spark):
    expected = {
        2.9: (2, None),
        -2.9: (-2, None),
        3.0: (3, 3),
        2**31 - 0.5: (2**31 - 1, None),
        -(2**31) - 0.5: (-(2**31), None),
        2.0**31: (None, None),
        -(2.0**31) - 1: (None, None),
    }
    df = frame(spark, "n double", [(number,) for number in expected])
    converted = struct(truncate_to_int("n"), to_exact_int("n"))
    assert dict(df.select("n", converted).collect()) == expected


def test_money_rounds_scaled_double_half_to_even(spark):
    expected = {
        1.015: "1.01",
        0.125: "0.12",
        0.375: "0.38",
        -2.675: "-2.68",
        0.004: "0.00",
    }
    df = frame(spark, "n double", [(number,) for number in expected])
    for number, as_decimal, as_double in df.select(
        "n", to_money("n"), round_to_cents(df.n)
    ).collect():
        assert (as_decimal, as_double) == (
            Decimal(expected[number]),
            float(expected[number]),
        )


def test_money_overflow_returns_null(spark):
    df = frame(
        spark, "n double", [(999999999999.99,), (999999999999.996,), (-1e12,), (1e300,)]
    )
    actual = [amount for (amount,) in df.select(to_money("n")).collect()]
    assert actual == [Decimal("999999999999.99"), None, None, None]


def test_rounded_ratio_is_exact_without_double_rounding(spark):
    rng = random.Random(1)
    pairs = [
        (Decimal("49999999.99"), Decimal(10**10)),
        (Decimal(10**24), Decimal("0.03")),
    ]
    pairs += [
        (Decimal(num), Decimal(denom)) for num in (1, -1) for denom in (200, -200)
    ]
    pairs += [
        (
            Decimal(rng.randrange(-(10**18), 10**18)) / 100,
            Decimal(rng.randrange(1, 10**n)) / 100,
        )
        for n in range(1, 21)
    ]
    df = frame(spark, "a decimal(38,2), b decimal(38,2)", pairs)
    with localcontext(prec=80, rounding=ROUND_HALF_UP):
        for a, b, actual in df.select("a", "b", rounded_ratio(df.a, df.b)).collect():
            assert actual == (a / b).quantize(Decimal("0.01"))


def test_growth_pct(spark):
    pairs = [
        (Decimal("202.01"), Decimal(200)),
        (Decimal(5), Decimal(0)),
        (None, Decimal(1)),
    ]
    df = frame(spark, "now decimal(38,2), before decimal(38,2)", pairs)
    actual = [
        growth for (growth,) in df.select(growth_pct(df.now, df.before)).collect()
    ]
    assert actual == [Decimal("1.01"), None, None]
