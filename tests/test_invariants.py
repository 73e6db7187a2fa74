"""Invariants and brute-force equivalences over the sf0.01 tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfwise.operators import approx, marts, quality, reports, staging, star

AS_OF = dt.datetime(2024, 12, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def raw(spark, sf001):
    return spark.read.parquet(f"{sf001}/transactions_raw.parquet").cache()


@pytest.fixture(scope="module")
def fact(raw):
    keyed = staging.clean_sales_with_key_text(staging.stg_sales(raw, AS_OF))
    return star.fact_sales(keyed, AS_OF).cache()


def test_fact_has_one_row_per_raw_row(raw, fact):
    assert fact.count() == raw.count()


def test_dimension_keys_unique(raw):
    clean = staging.clean_sales(staging.stg_sales(raw, AS_OF))
    products = star.dim_products(clean, AS_OF)
    assert products.count() == products.select("product_sk").distinct().count()
    customers = star.dim_customers(clean, AS_OF)
    assert customers.count() == customers.select("customer_id").distinct().count()


def test_quartiles_match_single_window_ntile(fact):
    products = marts.product_sales(fact)
    ours = marts.with_quartiles(products).select("product_sk", "quantity_quartile", "revenue_quartile")
    by_q = Window.orderBy(F.asc_nulls_last("total_quantity_sold"), F.asc_nulls_last("product_sk"))
    by_r = Window.orderBy(F.asc_nulls_last("total_revenue"), F.asc_nulls_last("product_sk"))
    brute = products.select("product_sk", F.ntile(4).over(by_q).alias("quantity_quartile"),
                            F.ntile(4).over(by_r).alias("revenue_quartile"))
    assert sorted(ours.collect(), key=str) == sorted(brute.collect(), key=str)


def test_pairs_match_line_self_join(fact):
    lines = fact.where(F.col("customer_sk").isNotNull() & F.col("product_sk").isNotNull()
                       & F.col("sale_date").isNotNull()).select("customer_sk", "sale_date", "product_sk")
    a, b = lines.alias("a"), lines.alias("b")
    brute = (a.join(b, (F.col("a.customer_sk") == F.col("b.customer_sk"))
                    & (F.col("a.sale_date") == F.col("b.sale_date"))
                    & (F.col("a.product_sk") != F.col("b.product_sk")))
             .groupBy(F.col("a.product_sk").alias("product_a"), F.col("b.product_sk").alias("product_b"))
             .agg(F.count(F.lit(1)).alias("cooccurrence_count"), F.max("a.sale_date").alias("last_seen_date")))
    ours = marts.pair_counts(marts.basket_items(fact))
    assert ours.exceptAll(brute).count() == 0 and brute.exceptAll(ours).count() == 0
    sym = ours.select(F.col("product_b").alias("product_a"), F.col("product_a").alias("product_b"),
                      "cooccurrence_count", "last_seen_date")
    assert ours.exceptAll(sym).count() == 0


def test_basket_count_matches_sizes(fact):
    recs = marts.basket_recommendations(fact, AS_OF).first()
    baskets = marts.basket_sizes(fact).count()
    expected = round(100 * recs.cooccurrence_count / baskets + 1e-12, 2)
    assert float(recs.support) == pytest.approx(expected, abs=0.006)


def test_monthly_revenue_matches_fact(fact):
    kpis = marts.sales_kpis(fact, AS_OF).dropDuplicates(["sale_year", "sale_month"])
    total = kpis.agg(F.sum("total_revenue")).first()[0]
    assert total == fact.agg(F.sum("total_amount")).first()[0]


def test_results_survive_repartitioning(fact):
    a = marts.sales_kpis(fact, AS_OF)
    b = marts.sales_kpis(fact.repartition(3, "customer_sk"), AS_OF)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_approx_distinct_within_five_percent(fact):
    exact = {(r.sale_year, r.sale_month): r.active_customers
             for r in reports.monthly_active_customers(fact).collect()}
    for r in approx.approx_monthly_active_customers(fact).collect():
        assert abs(r.est_active_customers - exact[(r.sale_year, r.sale_month)]) <= 0.05 * exact[
            (r.sale_year, r.sale_month)]


def test_approx_quantiles_within_rank_error(fact):
    products = marts.product_sales(fact)
    values = sorted(float(r[0]) for r in products.select("total_revenue").collect() if r[0] is not None)
    n = len(values)
    for r in approx.approx_sku_quantiles(products).where(F.col("measure") == "total_revenue").collect():
        positions = [i + 1 for i, v in enumerate(values) if v == r.value]
        target = -(-r.quantile * n // 1)
        assert positions and min(abs(p - target) for p in positions) <= 0.01 * n + 1


def test_frequent_pairs_have_exact_counts(fact):
    recs = marts.basket_recommendations(fact, AS_OF)
    total = recs.agg(F.sum("cooccurrence_count")).first()[0]
    heavy = {(r.product_a, r.product_b): r.cooccurrence_count
             for r in recs.where(F.col("cooccurrence_count") >= 0.001 * total).collect()}
    got = {(r.product_a, r.product_b): r.est_count for r in approx.approx_frequent_pairs(fact).collect()}
    assert set(got) == set(heavy)
    assert all(abs(got[k] - heavy[k]) <= 0.0001 * total for k in got)


def test_frequent_sets_against_brute_force(fact):
    sets = approx.frequent_product_sets(fact)
    baskets = approx.basket_sets(fact).cache()
    n = baskets.count()
    for row in sets.where(F.col("size") >= 2).limit(5).collect():
        cond = F.lit(True)
        for item in row["items"]:
            cond = cond & F.array_contains("items", item)
        assert baskets.where(cond).count() == row.baskets
        assert row.support == pytest.approx(row.baskets / n)


def test_quality_report_counts(raw):
    report = {r.column_name: r for r in quality.raw_quality_report(raw).collect()}
    assert len(report) == 10
    assert report["price"].null_rows == raw.where(F.col("price").isNull()).count()
    assert report["storelocation"].distinct_values == raw.select("storelocation").distinct().dropna().count()
    bad_prices = quality.unrepairable_values(raw).where(F.col("bad_columns").contains("price")).count()
    assert report["price"].unusable_rows == bad_prices
    repeated = quality.repeated_raw_lines(raw)
    assert repeated.agg(F.sum(F.col("copies") - 1)).first()[0] == raw.count() - raw.distinct().count()


def test_association_rules_follow_from_sets(fact):
    sets = {tuple(r["items"]): r.baskets for r in approx.frequent_product_sets(fact).collect()}
    n = approx.basket_sets(fact).count()
    rules = approx.association_rules(fact).collect()
    assert rules
    expected = sum(len(s) for s in sets if len(s) >= 2)
    assert len(rules) == expected
    for r in rules:
        whole = tuple(sorted(list(r.antecedent) + [r.consequent]))
        assert r.support == pytest.approx(sets[whole] / n)
        assert r.confidence == pytest.approx(sets[whole] / sets[tuple(r.antecedent)])
        assert r.lift == pytest.approx(r.confidence / (sets[(r.consequent,)] / n))


def test_only_repeated_lines_are_compared_whole(spark):
    """2,000 made-up lines of which 10 repeat, one with NULLs and one as 0.0 and -0.0."""
    text = [f"'x' as {c}" for c in staging.RAW_COLUMNS[3:]]
    lines = spark.range(2000).selectExpr("nullif(id, 0) as customerid", "string(null) as productid", "if(id = 1, 0D, id) as quantity", *text)
    again = spark.range(10).selectExpr("nullif(id, 0) as customerid", "string(null) as productid", "if(id = 1, -0D, id) as quantity", *text)
    raw = lines.unionByName(again)
    assert quality.lines_that_may_repeat(raw).count() < 40
    found = quality.repeated_raw_lines(raw).select("customerid", "copies").collect()
    assert {tuple(row) for row in found} == {(i or None, 2) for i in range(10)} and len(found) == 10
