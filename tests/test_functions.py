"""Case tables for the column functions: number repair, address parsing,
sale-time parsing, title case, rounding, headers and identifiers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from shelfwise.functions.numbers import repair_number, repair_percent, round_money
from shelfwise.functions.text import title_case
from shelfwise.functions.timestamps import with_sale_time, with_sale_time_validity
from shelfwise.sources.files import file_format, normalize_header, normalize_headers, validate_identifier

NUMBER_CASES = [
    ("12.5", 12.5, 12.5), ("+.5", 0.5, 0.5), ("5.", 5.0, 5.0), ("1e3", 1000.0, 1000.0),
    ("4.6-05", 4.6e-05, 4.6e-05), ("4.6-05%", None, 4.6e-05), ("$4.6-05", None, None),
    ("10-20", 1e-19, 1e-19), ("2024-01", 202.4, 202.4), ("12%", 12.0, 12.0),
    ("12 USD", 12.0, 12.0), ("12\n", 12.0, 12.0), ("12 EUR", None, None),
    ("$1,234.50", 1234.5, 1234.5), ("1.234,50", 1.2345, 1.2345), ("(12.5)", 12.5, 12.5),
    ("free", None, None), ("NaN", None, None), ("", None, None), (None, None, None),
    ("1299-02", 12.99, 12.99), ("12,99", 1299.0, 1299.0), ("1e999", None, None),
    ("-3.59", -3.59, -3.59),
]


def test_number_repair(spark):
    df = spark.createDataFrame([(c[0],) for c in NUMBER_CASES], "t string")
    got = df.select("t", repair_number(F.col("t")).alias("n"), repair_percent(F.col("t")).alias("p")).collect()
    for (text, number, percent), row in zip(NUMBER_CASES, got):
        assert row.t == text
        assert row.n == pytest.approx(number) if number is not None else row.n is None, text
        assert row.p == pytest.approx(percent) if percent is not None else row.p is None, text


ADDRESS_CASES = [
    ("1 Oak St\nTown, NY 10001", "1 Oak St\nTown", "NY", "10001"),
    ("Unit 7 Box 2\nDPO AE 09012", "Unit 7 Box 2\nDPO", "AE", "09012"),
    ("5 Elm Rd., tx 73301", "5 Elm Rd", "tx", "73301"),
    ("9 Pine St, CA 94105-1234", "9 Pine St, CA 94105-1234", None, None),
    ("1 Oak St, NY 10001 ", "1 Oak St, NY 10001", None, None),
    ("1 Oak St, NY 10001\n", "1 Oak St, NY 10001\n", None, None),
    ("Depot 123456", "Depot 123456", None, "23456"),
    ("2 Bay St,NY 10001", "2 Bay St,NY 10001", None, "10001"),
    (", NY 10001", None, "NY", "10001"),
    ("", None, None, None),
]


def test_title_case(spark):
    cases = [("e-wallet", "E-Wallet"), ("o'neil", "O'Neil"), ("PayPal", "Paypal"),
             ("3d_tv", "3d_Tv"), ("Café & bakery", "Café & Bakery"), ("Cash ", "Cash "), (None, None)]
    df = spark.createDataFrame([(c[0],) for c in cases], "t string")
    got = [r[0] for r in df.select(title_case(F.col("t"))).collect()]
    assert got == [c[1] for c in cases]


def test_money_rounding(spark):
    df = spark.createDataFrame([(2.675,), (1.005,), (-0.125,)], "x double")
    got = [r[0] for r in df.select(round_money(F.col("x"))).collect()]
    assert got == [Decimal("2.68"), Decimal("1.01"), Decimal("-0.13")]


def test_sale_time_parsing(spark):
    rows = [("1/5/2024 3:07",), ("01/20/2024 12:00",), ("1/5/2024 3:07:45",), ("1/5/2024",),
            (None,), ("1/1/2023 0:00",), ("12/30/2024 23:59",)]
    df = with_sale_time(spark.createDataFrame(rows, "t string"), F.col("t"))
    got = df.select("parsed_ts", "sale_date", "sale_time", "sale_year", "sale_month",
                    "sale_week", "ts_key_text").collect()
    utc = dt.timezone.utc
    assert got[0].parsed_ts == dt.datetime(2024, 1, 5, 3, 7, tzinfo=utc).astimezone().replace(tzinfo=None)
    assert got[0].sale_time == "03:07:00" and got[0].ts_key_text == "2024-01-05 03:07:00+00"
    assert got[1].sale_date == dt.date(2024, 1, 20)
    assert got[2].sale_time == "03:07:00"
    assert got[3].sale_time == "00:00:00" and got[3].sale_date == dt.date(2024, 1, 5)
    assert got[4].parsed_ts is None and got[4].ts_key_text is None
    assert (got[5].sale_year, got[5].sale_week) == (2023, 52)
    assert (got[6].sale_year, got[6].sale_week) == (2024, 1)


@pytest.mark.parametrize("bad", ["2/30/2024 3:07", "2024-01-05 03:07", "13/1/2024 1:00",
                                 "1/32/2024", "unknown", "1/5/24 3:07", "1/5/2024 24:00"])
def test_sale_time_rejects(spark, bad):
    df = spark.createDataFrame([(bad,)], "t string")
    assert with_sale_time_validity(df, F.col("t"), "ok").first().ok is False
    with pytest.raises(Exception, match="unparseable sale time"):
        with_sale_time(df, F.col("t")).collect()


def test_headers_and_names(spark):
    assert normalize_header("CustomerID") == "customerid"
    assert normalize_header("DiscountApplied(%)") == "discountapplied"
    assert normalize_header("Unit  Price") == "unit_price"
    assert normalize_header("%%") == "col"
    assert normalize_header("2nd Col") == "2nd_col"
    with pytest.raises(ValueError):
        normalize_headers(spark.createDataFrame([(1, 2)], "`a b` int, `a-b` int"))
    for good in ["raw", "_t1"]:
        assert validate_identifier(good, "schema") == good
    for bad in ["1t", "a-b", "a.b", ""]:
        with pytest.raises(ValueError):
            validate_identifier(bad, "schema")
    assert file_format("x.csv") == "csv" and file_format("x.parquet") == "parquet"
    for bad in ["x.CSV", "x.csv.gz", "x.json"]:
        with pytest.raises(ValueError):
            file_format(bad)
