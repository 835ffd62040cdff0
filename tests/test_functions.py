import math
import random
import sys
import unicodedata
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tallygate.functions import dates
from tallygate.functions.amounts import ratio
from tallygate.functions.labels import format_count, format_money, format_percent
from tallygate.functions.text import SPACE_SEPARATORS, trim_spaces
from tests.support import make_dataframe, parse_utc_timestamp, money

RATIO_SCHEMA = "top decimal(28,2), bottom decimal(28,2)"


def results(schema: str, rows: list[tuple], expression) -> list:
    return [row[0] for row in make_dataframe(schema, rows).select(expression).collect()]


def test_space_separators_match_unicode_zs_category():
    characters = map(chr, range(sys.maxunicode + 1))
    assert SPACE_SEPARATORS == "".join(
        c for c in characters if unicodedata.category(c) == "Zs"
    )


def test_trim_spaces_strips_only_space_separators():
    texts = [
        " a b ",
        "\u3000é  ",
        "\ta\t",
        "a \n",
        "\u200ba",
        " 😀 ",
        SPACE_SEPARATORS,
        "",
    ]
    trimmed = results(
        "text string", [(text,) for text in [*texts, None]], trim_spaces("text")
    )
    assert trimmed == [*(text.strip(SPACE_SEPARATORS) for text in texts), None]


@pytest.mark.parametrize("places", [2, 4])
def test_ratio_rounds_exact_quotient_half_away_from_zero(places):
    rng = random.Random(0)
    cents = [
        (rng.randint(-(10**9), 10**9), rng.randint(1, 400) * 8) for _ in range(500)
    ]
    # Just below the midpoint: rounding to ten places first would cause a double-rounding error.
    cents += [
        (12345 * 10**15 - 1, 10**20),
        (125 * 10**15 - 1, -(10**18)),
        (10**24, 1),
        (-1, 8),
    ]

    def compute_expected(numerator: int, denominator: int) -> Fraction:
        quotient = Fraction(numerator, denominator) * 10**places
        magnitude = math.floor(abs(quotient) + Fraction(1, 2))
        return Fraction(magnitude if quotient > 0 else -magnitude, 10**places)

    rows = [
        (Decimal(numerator) / 100, Decimal(denominator) / 100)
        for numerator, denominator in cents
    ]
    assert results(RATIO_SCHEMA, rows, ratio("top", "bottom", places)) == [
        compute_expected(*pair) for pair in cents
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_ratio_is_null_for_null_operand_or_zero_denominator(settings, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    rows = [(money(1), money(0)), (None, money(1)), (money(1), None)]
    assert results(RATIO_SCHEMA, rows, ratio("top", "bottom", 4)) == [None] * 3


def test_format_money():
    labels = {
        "1234567": "$1.23M",
        "1000000": "$1.00M",
        "1005000": "$1.00M",
        "1005000.01": "$1.01M",
        "999600": "$1000K",
        "2500": "$2K",
        "2500.01": "$3K",
        "3500": "$4K",
        "0": "$0K",
        "-400": "$-0K",
        "-2000000": "$-2000K",
        None: None,
    }
    rows = [(money(amount),) for amount in labels]
    assert results("x decimal(38,2)", rows, format_money(F.col("x"))) == list(
        labels.values()
    )


def test_format_percent():
    labels = {
        ("12.25", "100"): "12.2%",
        ("12.35", "100"): "12.4%",
        ("12250000000.01", "100000000000"): "12.3%",
        ("-0.01", "100"): "-0.0%",
        ("5", "-2"): "-250.0%",
        ("0", "-2"): "0.0%",
        ("1", "0"): None,
        (None, "1"): None,
    }
    rows = [tuple(map(money, pair)) for pair in labels]
    label = format_percent(F.col("top"), F.col("bottom"))
    assert results(RATIO_SCHEMA, rows, label) == list(labels.values())


def test_format_count():
    assert results("n bigint", [(7,), (1234567,)], format_count(F.col("n"))) == [
        "7",
        "1,234,567",
    ]


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Kiritimati", "America/Sao_Paulo"])
def test_calendar_keys_ignore_session_time_zone(settings, zone):
    settings({"spark.sql.session.timeZone": zone})
    timestamps = [
        "2025-01-31T23:59:59.999999",
        "2025-02-01T00:00:00",
        "1969-12-31T23:59:59.5",
    ]
    day = dates.utc_date("at")
    keys = F.struct(day, dates.month_key(day), dates.utc_midnight(day) == F.col("at"))
    assert results(
        "at timestamp", [(parse_utc_timestamp(text),) for text in timestamps], keys
    ) == [
        (date(2025, 1, 31), "2025-01", False),
        (date(2025, 2, 1), "2025-02", True),
        (date(1969, 12, 31), "1969-12", False),
    ]


def test_first_day_is_null_for_malformed_months():
    months = [
        ("2025-03",),
        ("2025/03",),
        ("2025-03-01",),
        ("2025-13",),
        ("2025-03\n",),
        (None,),
    ]
    assert results("m string", months, dates.first_day("m")) == [
        date(2025, 3, 1),
        *[None] * 5,
    ]
