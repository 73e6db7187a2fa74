"""A nine-row input whose results were worked out by hand, run through
staging, the star schema and every mart, with and without the store fan-out.
Customer ids, products and store labels are made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import marts, staging, star

AS_OF = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)
RAW_SCHEMA = ("customerid bigint, productid string, quantity double, price string, "
              "transactiondate string, paymentmethod string, storelocation string, "
              "productcategory string, discountapplied string, totalamount string")
ROWS = [
    (1, "A", 2.0, "10.00", "1/5/2024 9:07", "cash", "L1", "books", "10%", "18.00"),
    (1, "B", 1.0, "$20.00", "1/5/2024 9:07", "cash", "L1", "BOOKS", "0", "20.00"),
    (1, "C", 1.0, "30", "1/5/2024 18:30", "cash", "L2", "home decor", "4.6-05%", "30"),
    (2, "C", 3.0, "30.0", "01/20/2024 12:00", "cash", "L3", "Home Decor", "20", "72"),
    (2, "D", 1.0, "free", "2/1/2024 8:00", "cash", None, "toys", None, "5"),
    (3, "A", 4.0, "10", "2/2/2024 10:00", "cash", "L4", "books", "0", "40"),
    (4, "E", 1.0, "40", "2/3/2024 11:00", "cash", "L5", "toys", "0", "40"),
    (None, "F", 1.0, "1.005", "3/1/2024 0:00", "cash", "L6", "toys", "0", "1.005"),
    (3, "E", 1.0, "40", None, "cash", "L7", "toys", "0", None),
]


def D(x):
    return None if x is None else Decimal(x)


@pytest.fixture(scope="module")
def keyed(spark):
    raw = spark.createDataFrame(ROWS, RAW_SCHEMA)
    return staging.clean_sales_with_key_text(staging.stg_sales(raw, AS_OF)).cache()


@pytest.fixture(scope="module")
def fact(keyed):
    return star.fact_sales(keyed, AS_OF).cache()


def test_fact_keys(fact):
    assert fact.count() == 9
    keys = {r.sales_sk for r in fact.collect()}
    assert "e2960d0f7e54fa8d4e0bd7d7786ba6a3" in keys
    assert "50bf3d2cc37f87ad69a200a230317406" in keys
    assert "4efb2a18b0550b1847709fcf9705dabe" in keys
    first = fact.where(F.col("sales_sk") == "e2960d0f7e54fa8d4e0bd7d7786ba6a3").collect()
    assert {r.customer_sk for r in first} == {"c4ca4238a0b923820dcc509a6f75849b"}
    assert "a13e48ed99e803fb38f3d385dfefe742" in {r.product_sk for r in first}


def _kpis(df):
    return sorted(
        [(r.sale_year, r.sale_month, r.active_days, r.total_transactions, r.total_revenue,
          r.avg_order_value, r.avg_discount_percent, r.total_units_sold, r.top_category,
          r.top_category_revenue) for r in df.collect()],
        key=lambda t: (t[0] is None, t[0] or 0, t[1] or 0, t[8] or ""))


def test_sales_kpis(fact):
    assert _kpis(marts.sales_kpis(fact, AS_OF)) == [
        (2024, 1, 2, 3, D("140.00"), D("46.67"), D("10.00"), 7, "HOME DECOR", D("102.00")),
        (2024, 2, 3, 3, D("85.00"), D("28.33"), D("0.00"), 6, "BOOKS", D("40.00")),
        (2024, 2, 3, 3, D("85.00"), D("28.33"), D("0.00"), 6, "TOYS", D("40.00")),
        (2024, 3, 1, 1, D("1.01"), D("1.01"), D("0.00"), 1, "TOYS", D("1.01")),
        (None, None, 0, 1, None, None, D("0.00"), 1, None, None),
    ]


def test_customer_segments(fact):
    got = sorted((r.segment_label, r.customers_count, r.total_revenue, r.avg_share_of_wallet,
                  r.avg_txn_per_cust, r.category_tier)
                 for r in marts.customer_segments(fact, AS_OF).collect())
    assert got == [
        ("BOOKS", 1, D("38.00"), D("55.88"), D("2.00"), " Regular Category"),
        ("HOME DECOR", 1, D("72.00"), D("93.51"), D("1.00"), " High-Value Category"),
        ("TOYS", 2, D("40.00"), D("100.00"), D("1.00"), " Regular Category"),
    ]


def test_slow_skus(fact):
    got = {(r.product_category, r.unit_price): (r.distinct_customers, r.total_quantity_sold,
                                                r.total_revenue, r.last_sold_date, r.is_slow_mover)
           for r in marts.slow_skus(fact, AS_OF).collect()}
    assert got == {
        ("BOOKS", D("10.00")): (2, 6, D("58.00"), dt.date(2024, 2, 2), False),
        ("BOOKS", D("20.00")): (1, 1, D("20.00"), dt.date(2024, 1, 5), False),
        ("HOME DECOR", D("30.00")): (2, 4, D("102.00"), dt.date(2024, 1, 20), False),
        ("TOYS", D("1.01")): (0, 1, D("1.01"), dt.date(2024, 3, 1), True),
        ("TOYS", D("40.00")): (2, 2, D("40.00"), dt.date(2024, 2, 3), False),
        (None, None): (1, 1, D("5.00"), dt.date(2024, 2, 1), False),
    }


def test_basket_recommendations(fact):
    rows = marts.basket_recommendations(fact, AS_OF).collect()
    assert len(rows) == 6
    assert {(r.cooccurrence_count, r.support, r.last_seen_date) for r in rows} == {
        (1, D("25.00"), dt.date(2024, 1, 5))}
    assert {(r.product_a, r.product_b) for r in rows} == {(r.product_b, r.product_a) for r in rows}


def test_multi_item_transactions(fact):
    rows = marts.multi_item_transactions(fact).collect()
    by_customer = {r.customer_sk: (r.total_txns, r.multi_item_txns, r.pct_multi_item_txns) for r in rows}
    assert by_customer["c4ca4238a0b923820dcc509a6f75849b"] == (2, 1, D("0.500"))
    assert by_customer[None] == (1, 0, D("0.000"))
    assert sorted(v for v in by_customer.values()) == sorted(
        [(2, 1, D("0.500")), (2, 0, D("0.000")), (2, 0, D("0.000")), (1, 0, D("0.000")),
         (1, 0, D("0.000"))])
    assert [r.total_txns for r in rows] == sorted([r.total_txns for r in rows], reverse=True)


def test_fanout(keyed):
    fanout = star.fact_sales_fanout(keyed, AS_OF)
    assert fanout.count() == 11
    weighted = star.fact_columns(star.with_location_copies(keyed), AS_OF, extra=["_copies"])
    january = [k for k in _kpis(marts.sales_kpis(weighted, AS_OF, weight="_copies")) if k[1] == 1][0]
    assert january[4:8] == (D("178.00"), D("59.33"), D("13.33"), 10)
    # The weighted form equals the KPIs over the materialised fan-out fact.
    assert _kpis(marts.sales_kpis(weighted, AS_OF, weight="_copies")) == _kpis(
        marts.sales_kpis(fanout, AS_OF))


def test_dimensions(keyed):
    clean = keyed.select(*staging.CLEAN_COLUMNS)
    customers = star.dim_customers(clean, AS_OF).collect()
    assert len(customers) == 5
    assert {r.customer_segment for r in customers} == {"TBD"}
    products = star.dim_products(clean, AS_OF).collect()
    assert len(products) == 5
    books10 = [p for p in products if p.product_sk == "a13e48ed99e803fb38f3d385dfefe742"][0]
    assert (books10.sample_raw_product_id, books10.avg_discount_percent) == ("A", D("5.00"))


def test_active_flag(spark):
    as_of = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)
    rows = [(1, "A", 1.0, "1", "1/2/2024 0:00", "c", "L", "x", "0", "1"),
            (2, "A", 1.0, "1", "1/2/2024 0:01", "c", "L", "x", "0", "1"),
            (3, "A", 1.0, "1", None, "c", "L", "x", "0", "1")]
    clean = staging.clean_sales(staging.stg_sales(spark.createDataFrame(rows, RAW_SCHEMA), as_of))
    flags = {r.customer_id: r.is_active for r in star.dim_customers(clean, as_of).collect()}
    assert flags == {1: False, 2: True, 3: False}
