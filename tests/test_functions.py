"""Test edge cases of the date, money and text column expressions."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from mostrador.functions import dates, measures, text


def evaluate(spark, expression, values, data_type="string") -> list:
    """Evaluate `expression` on a column `x` containing `values` and collect the results."""
    df = spark.range(1).select(F.explode(F.lit(values)).alias("x"))
    return [
        row[0]
        for row in df.select(F.col("x").cast(data_type)).select(expression).collect()
    ]


@pytest.mark.parametrize(
    ("grain", "expected"),
    [
        ("day", date(2027, 1, 3)),
        ("week", date(2026, 12, 28)),
        ("month", date(2027, 1, 1)),
        ("quarter", date(2027, 1, 1)),
        ("year", date(2027, 1, 1)),
    ],
)
def test_period_start_for_last_second_of_sunday(spark, grain, expected):
    start = dates.period_start("x", grain)
    assert evaluate(spark, start, ["2027-01-03 23:59:59"], "timestamp_ntz") == [
        expected
    ]


def test_period_start_rejects_unknown_grain(spark):
    with pytest.raises(ValueError, match="fortnight"):
        dates.period_start("x", "fortnight")


def test_day_filters_ignore_the_time_of_day(spark):
    timestamps = ["2024-12-31 23:59:59.999999", "2025-01-01 00:00:00", None]
    day = date(2024, 12, 31)
    predicates = F.array(
        dates.is_on_or_before_day("x", day), dates.is_after_day("x", day)
    )
    expected = [[True, False], [False, True], [None, None]]
    assert evaluate(spark, predicates, timestamps, "timestamp_ntz") == expected


@pytest.mark.parametrize("years", [[], [2025], [2026, 2024], [2025, 2024, 2025]])
def test_in_years_accepts_nonconsecutive_unsorted_and_duplicate_years(spark, years):
    boundaries = [
        (year, boundary)
        for year in range(2023, 2028)
        for boundary in ("01-01", "12-31 23:59:59")
    ]
    timestamps = [f"{year}-{boundary}" for year, boundary in boundaries]
    matches = evaluate(spark, dates.in_years("x", years), timestamps, "timestamp_ntz")
    assert matches == [year in years for year, _ in boundaries]


def test_in_months_handles_varying_month_lengths(spark):
    timestamps = [
        "2024-01-31",
        "2024-02-29 23:00:00",
        "2024-03-01",
        "2024-12-31",
        "2025-01-01",
    ]
    predicate = dates.in_months("x", [date(2024, 12, 1), date(2024, 2, 1)])
    assert evaluate(spark, predicate, timestamps, "timestamp_ntz") == [
        False,
        True,
        False,
        True,
        False,
    ]


def test_money_sum_preserves_decimal_precision(spark):
    amounts = ["9999999999999999.99"] * 11 + ["0.01", None]
    total = evaluate(spark, measures.money_sum("x"), amounts, "decimal(18,2)")
    assert total == [Decimal("109999999999999999.90")]


def test_growth_rate_is_null_for_zero_or_null_denominator(spark):
    assert evaluate(
        spark, measures.growth_rate(F.lit(3), "x"), [2, 0, None], "int"
    ) == [0.5, None, None]


def test_labels_ignore_case_but_not_accents_or_spaces(spark):
    labels = ["SALON", "salón", "salon ", None]
    assert evaluate(spark, text.matches_label("x", "Salon"), labels) == [
        True,
        False,
        False,
        None,
    ]


def test_normalizes_emails_and_phone_numbers(spark):
    # These email addresses and phone numbers are fictitious.
    emails = [" Ana@X.example ", "É@x.example", "sin correo"]
    phones = ["(555) 000-0001", "0000000000", "15550000001", "s/n"]
    normalized_emails = evaluate(spark, text.normalize_email("x"), emails)
    assert normalized_emails == ["ana@x.example", "É@x.example", None]
    assert evaluate(spark, text.normalize_phone("x"), phones) == [
        "5550000001",
        None,
        None,
        None,
    ]
