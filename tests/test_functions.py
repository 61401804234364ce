import random
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from ledgerwatch.functions import clock, identity, money, text
from ledgerwatch.periods import ALL_DAYS, NO_DAYS, DateRange, month_start


def evaluate(spark, expression, schema, rows):
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        value
        for (value,) in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


def test_event_time_restores_leading_zeros(spark):
    times = evaluate(
        spark,
        clock.event_time("DATE'2026-03-08'", "t"),
        "t string",
        ["0", "905", "23000", "235959"],
    )
    assert times == [
        datetime(2026, 3, 8, *time)
        for time in [(0, 0, 0), (0, 9, 5), (2, 30, 0), (23, 59, 59)]
    ]


def test_event_time_is_null_for_invalid_times(spark):
    invalid_times = [
        None,
        "",
        "240000",
        "126000",
        "120060",
        "0120000",
        "12:30",
        "+1",
        "-0",
        "1\n",
        "1e3",
        "1.0",
        "１２",
    ]
    assert evaluate(
        spark, clock.event_time("DATE'2026-02-20'", "t"), "t string", invalid_times
    ) == [None] * len(invalid_times)


def test_parse_compact_date_requires_valid_eight_digit_date(spark):
    date_strings = [
        "20240229",
        "20260229",
        "2026021",
        "202602011",
        "00000101",
        "20260101\n",
        "",
        None,
    ]
    assert (
        evaluate(spark, clock.parse_compact_date("t"), "t string", date_strings)
        == [date(2024, 2, 29)] + [None] * 7
    )


def test_minute_boundaries_between_ignores_seconds_in_both_directions(spark):
    start = datetime(2026, 2, 20, 10, 0, 59)
    ends = [
        start.replace(minute=30),
        start.replace(minute=31, second=0),
        start.replace(second=0),
        start.replace(hour=9, minute=59),
    ]
    minute_diffs = evaluate(
        spark,
        clock.minute_boundaries_between("a", "b"),
        "a timestamp_ntz, b timestamp_ntz",
        [(start, end) for end in ends],
    )
    assert minute_diffs == [30, 31, 0, -1]


@pytest.mark.parametrize("scale", [1, 100])
def test_safe_ratio_is_exact(spark, scale):
    def compute_expected_ratio(dividend, divisor):
        hundredths = 100 * scale * Fraction(dividend) / Fraction(divisor)
        return (
            int(abs(hundredths) + Fraction(1, 2)) * (1 if hundredths > 0 else -1) / 100
        )

    rng = random.Random(3)
    max_amount = Decimal("9999999999999999.99")
    pairs = [
        (201, 200),
        (-201, 200),
        (1, 8),
        (-1, 1000000),
        (max_amount, "0.01"),
        (max_amount / 3, max_amount),
        (10**14 - 1, 2 * 10**15),
    ]
    pairs += [
        (rng.randint(-3000, 3000), rng.choice([8, 40, 200, -200, 7, 2000]))
        for _ in range(300)
    ]
    pairs = [(round(Decimal(a), 2), round(Decimal(b), 2)) for a, b in pairs]
    ratios = evaluate(
        spark,
        money.safe_ratio("a", "b", scale=scale),
        "a decimal(18,2), b decimal(18,2)",
        pairs,
    )
    assert ratios == [compute_expected_ratio(*pair) for pair in pairs]


def test_safe_ratio_returns_default_for_zero_or_null_divisor(spark):
    ratios = evaluate(
        spark,
        money.safe_ratio("a", "b", default=-1),
        "a long, b long",
        [(1, 0), (1, None), (None, 2)],
    )
    assert ratios == [-1.0, -1.0, None]


def test_truncate_amount_rounds_toward_zero(spark):
    assert evaluate(
        spark,
        money.truncate_amount("m"),
        "m decimal(18,2)",
        [Decimal("2.99"), Decimal("-2.99")],
    ) == [2, -2]


def test_derive_age_accepts_any_eight_digits(spark):
    birth_dates = ["20000220", "20000221", "20009999", "2000022", None]
    assert evaluate(
        spark, identity.derive_age("b", "DATE'2026-02-20'"), "b string", birth_dates
    ) == [26, 26, 26, None, None]
    exact_age = identity.derive_age("b", "DATE'2026-02-20'", exact=True)
    assert evaluate(spark, exact_age, "b string", birth_dates) == [
        26,
        25,
        25,
        None,
        None,
    ]


def test_surrogate_key_treats_null_as_empty_string(spark):
    keys = evaluate(
        spark,
        identity.surrogate_key("a", "b"),
        "a string, b string",
        [(None, "甲"), ("", "甲")],
    )
    assert keys == [sha256("|甲".encode()).hexdigest().upper()] * 2


def test_contact_placeholders_become_null(spark):
    assert evaluate(
        spark,
        identity.normalize_stored_phone("v"),
        "v string",
        ["0", "9999999999", "", "02X1"],
    ) == [None] * 3 + ["02x1"]
    assert evaluate(
        spark, identity.normalize_stored_email("v"), "v string", ["N", "n", "A@B"]
    ) == [None, "n", "a@b"]
    assert evaluate(
        spark,
        identity.normalize_entered_phone("v"),
        "v string",
        ["0912-345 678", "0212345678"],
    ) == [
        "0912345678",
        None,
    ]


def test_is_in_handles_special_characters_and_empty_list(spark):
    values = ["it's", "back\\slash", "other", None]
    assert evaluate(spark, text.is_in("v", values[:2]), "v string", values) == [
        True,
        True,
        False,
        None,
    ]
    assert evaluate(spark, text.is_in("v", []), "v string", ["a"]) == [False]


def test_date_ranges_support_set_operations_and_clamp_to_date_limits():
    february = DateRange.month(date(2024, 2, 10))
    assert len(february) == 29 and list(february)[-1] == date(2024, 2, 29)
    assert february & february.shift(28) == DateRange.day(date(2024, 2, 29))
    assert not february & february.shift(29)
    assert NO_DAYS | february == february == DateRange.spanning(february)
    assert ALL_DAYS.reach_back(3) == ALL_DAYS and not NO_DAYS.reach_back(3)
    assert month_start(date(2027, 12, 15), -23) == date(2026, 1, 1)


def test_each_between_returns_only_dates_within_range(spark):
    days = DateRange(date(2026, 1, 10), date(2026, 1, 12))
    start_dates_df = spark.createDataFrame(
        [(date(2026, 1, 9),), (date(2026, 1, 20),), (None,)], "d date"
    )
    actual = (
        start_dates_df.select(days.each_between("d", "d + 2").alias("day"))
        .agg(F.collect_list("day"))
        .first()[0]
    )
    assert actual == [date(2026, 1, 10), date(2026, 1, 11)]
