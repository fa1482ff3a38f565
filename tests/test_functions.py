"""Scalar functions: exact parsing, cent rounding, space-only trimming, full-match patterns."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from strata.functions import parsing, rules, text


def _one(spark, values, expr, ddl="v string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_ymd_datetime_accepts_only_real_times_in_exact_layout(spark):
    values = ["2020-01-31 10:11:12", "2020-02-30 10:00:00", "2020-13-01 00:00:00", "2020-01-01 24:00:00",
              "2020-01-01 10:00:60", "2020-1-01 10:00:00", "01/01/2020 10:00:00", "", None,
              "2020-01-01 10:00:00\n", "2199-12-31 23:59:59", "2024-02-29 00:00:00"]
    got = _one(spark, values, parsing.parse_ymd_datetime)
    assert got == [dt.datetime(2020, 1, 31, 10, 11, 12), None, None, None, None, None, None, None, None, None,
                   dt.datetime(2199, 12, 31, 23, 59, 59), dt.datetime(2024, 2, 29)]


def test_iso_datetime_takes_t_or_space(spark):
    got = _one(spark, ["2021-05-01T09:30:00", "2021-05-01 09:30:00", "2021-05-01T09:30", "01/05/2021 09:30:00"],
               parsing.parse_iso_datetime)
    assert got == [dt.datetime(2021, 5, 1, 9, 30), dt.datetime(2021, 5, 1, 9, 30), None, None]


def test_day_first_text_keeps_only_the_date_at_midnight(spark):
    got = _one(spark, ["01/02/2024 13:45:00", "31/02/2024 10:00:00", "2024-02-01 00:00:00", "1/02/2024 10:00:00"],
               parsing.parse_dmy_midnight)
    assert got == [dt.datetime(2024, 2, 1), None, None, None]


def test_cents_round_half_away_from_zero_from_shortest_text(spark):
    got = _one(spark, [1.005, 0.005, 0.004, -1.005, 2.675, 10.5, None], parsing.round_cents, "v double")
    assert got == [Decimal("1.01"), Decimal("0.01"), Decimal("0.00"), Decimal("-1.01"), Decimal("2.68"),
                   Decimal("10.50"), None]


def test_money_range_uses_the_rounded_value(spark):
    got = _one(spark, [99999999.99, 99999999.995, -100000000.0, float("nan"), None, 5.0],
               parsing.money_out_of_range, "v double")
    assert got == [False, True, True, True, False, False]


def test_int32_range(spark):
    got = _one(spark, [2**31 - 1, 2**31, -(2**31), -(2**31) - 1, None], parsing.int32_out_of_range, "v bigint")
    assert got == [False, True, False, True, False]


def test_trimming_removes_plain_spaces_only(spark):
    # Made-up values with a tab and a trailing no-break space.
    got = _one(spark, ["  ana  ", "\tana", "ana ", None], text.strip_spaces)
    assert got == ["ana", "\tana", "ana ", None]


def test_upper_is_unicode_aware(spark):
    assert _one(spark, [" joão ", "poupança"], text.upper_stripped) == ["JOÃO", "POUPANÇA"]


def test_text_limit_ignores_trailing_spaces_and_cuts_them(spark):
    fits = "a" * 100 + "   "
    over = "a" * 101
    assert _one(spark, [fits, over, None], lambda c: text.text_too_long(c, 100)) == [False, True, False]
    assert _one(spark, [fits], lambda c: text.fit_text(c, 100)) == ["a" * 100]


def test_email_must_match_in_full(spark):
    values = ["ana@example.com", "Ana@Example.COM", "ana.example.com", "ana@example.c", "ana@example.com\t",
              "ana@example.com\n", "a na@example.com", None]
    got = _one(spark, values, rules.valid_email)
    assert got == [True, True, False, False, False, False, False, None]
