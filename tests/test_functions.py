"""Edge cases of the column functions, on small hand-built rows including odd ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tillstar.operators.checks import check_width
from tillstar.functions import (day_of_week, ensure_suffix, format_money, mean_half_up, normalize_date_text,
                                parse_money, parse_percent, parse_stock_date, to_money)


def one_column(spark, values, dtype, fn):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_parse_percent(spark):
    got = one_column(spark, ["15", "15%", " 20% ", "-5%", "7.5%", "n/a", "", None, "%", "1%5"], "string",
                     parse_percent)
    assert got == [15, 15, 20, -5, None, None, None, None, None, 15]


def test_to_money_rounds_half_up_to_cents(spark):
    got = one_column(spark, [1.005, 2.675, 0.125, -1.005, 1234.5, None, 1e300], "double", to_money)
    assert got == [Decimal("1.01"), Decimal("2.68"), Decimal("0.13"), Decimal("-1.01"),
                   Decimal("1234.50"), None, None]


def test_format_and_parse_money_round_trip(spark):
    values = [1000.0, 1234567.891, -1234.5, 0.0, 12.3, None]
    text = one_column(spark, values, "double", format_money)
    assert text == ["1,000.00", "1,234,567.89", "-1,234.50", "0.00", "12.30", None]
    back = one_column(spark, text, "string", parse_money)
    assert back == [Decimal("1000.00"), Decimal("1234567.89"), Decimal("-1234.50"), Decimal("0.00"),
                    Decimal("12.30"), None]


def test_parse_money_rejects_non_numbers(spark):
    assert one_column(spark, ["abc", "1,2,3", "1.5.2", "", " 12"], "string", parse_money) == \
        [None, Decimal("123.00"), None, None, None]


def test_parse_stock_date_exact_forms_only(spark):
    got = one_column(spark, ["2021-03-05", "05/03/2021", "05-03-2021", "5/3/2021", "31/02/2021",
                             " 2021-03-05", "2021/03/05", None, "garbage"], "string", parse_stock_date)
    d = dt.date(2021, 3, 5)
    assert got == [d, d, d, None, None, None, None, None, None]


def test_normalize_date_text_keeps_other_text(spark):
    got = one_column(spark, ["2021-03-05", "05/03/2021", "05-03-2021", "5/3/2021", None], "string",
                     normalize_date_text)
    assert got == ["05-03-2021", "05-03-2021", "05-03-2021", "5/3/2021", None]


def test_day_of_week_is_sunday_first(spark):
    days = [dt.date(2023, 1, 1) + dt.timedelta(days=i) for i in range(7)]  # 2023-01-01 was a Sunday
    assert one_column(spark, days, "date", day_of_week) == [0, 1, 2, 3, 4, 5, 6]


def test_ensure_suffix(spark):
    got = one_column(spark, ["Acme", "Acme Co.", "Acme co.", "Acme Ltd", None, ""], "string", ensure_suffix)
    assert got == ["Acme Co.", "Acme Co.", "Acme co. Co.", "Acme Ltd Co.", None, " Co."]


def test_mean_half_up_is_exact(spark):
    # Totals are sums of cents; ties at half a cent round away from zero, nothing rounds twice.
    rows = [(Decimal("0.01"), 2), (Decimal("0.01"), 3), (Decimal("3.00"), 2), (Decimal("0.02"), 4),
            (Decimal("-0.01"), 2), (Decimal("201.00"), 200), (Decimal("5.00"), 0)]
    df = spark.createDataFrame(rows, "t decimal(18,2), n long")
    got = [r[0] for r in df.select(mean_half_up(F.col("t"), F.col("n"))).collect()]
    assert got == [Decimal("0.01"), Decimal("0.00"), Decimal("1.50"), Decimal("0.01"), Decimal("-0.01"),
                   Decimal("1.01"), None]


def test_width_check_reports_the_largest_amounts(spark):
    amounts = [1.0, -99_999_999.99, 1e8, -1e40, float("inf"), None]
    df = spark.createDataFrame(list(enumerate(amounts)), "id long, amount double")
    found = check_width(df, "t", "id", amount_limits={"amount": 100_000_000}).collect()
    assert {r["row_id"] for r in found} == {2, 3, 4} and all(r["detail"] for r in found)
