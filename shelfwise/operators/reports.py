"""Business reports over the sales fact: store, state and payment-method
monthly sales, customer RFM, activity, acquisition and retention, category
trends and weekly and hourly profiles.

Each distinct count is a two-level aggregation (group by the report key and
the counted value, then count rows), so partial aggregates combine map-side
and a hot key such as the flagship store reaches the final shuffle as one
partial row per task. Windows run only over already-aggregated rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.addresses import state_code
from shelfwise.functions.numbers import MONEY_TOTAL, round_ratio
from shelfwise.functions.timestamps import iso_day_of_week, iso_year, month_index


def _money_sum(col: str) -> F.Column:
    return F.sum(col).cast(MONEY_TOTAL)


def _count_with_distinct(df: DataFrame, keys: list[str], distinct_col: str, sums: dict[str, str],
                         lines: str = "lines", distinct_name: str = "distinct") -> DataFrame:
    """Group df by keys: line count, the given sums and the number of
    distinct non-NULL values of distinct_col, in two aggregation levels."""
    inner = df.groupBy(*keys, distinct_col).agg(
        F.count(F.lit(1)).alias("_lines"),
        *[F.sum(src).alias(f"_s_{out}") for out, src in sums.items()])
    return inner.groupBy(*keys).agg(
        F.sum("_lines").cast("long").alias(lines),
        *[F.sum(f"_s_{out}").alias(out) for out in sums],
        F.count(distinct_col).alias(distinct_name))


def store_monthly_sales(fact: DataFrame) -> DataFrame:
    """Per store and month: lines, units, revenue and distinct customers."""
    per = _count_with_distinct(
        fact.where(F.col("store_sk").isNotNull()),
        ["store_sk", "sale_year", "sale_month"], "customer_sk",
        {"units": "quantity", "revenue": "total_amount"}, distinct_name="customers")
    return per.select("store_sk", "sale_year", "sale_month", "lines",
                      F.col("units").cast("long").alias("units"),
                      F.col("revenue").cast(MONEY_TOTAL).alias("revenue"), "customers")


def state_monthly_sales(fact_with_location: DataFrame) -> DataFrame:
    """Per US state (parsed from the line's store location, upper-cased) and
    month: lines and revenue. Takes fact rows that still carry
    store_location."""
    lines = fact_with_location.select(
        F.upper(state_code(F.col("store_location"))).alias("state_code"),
        "sale_year", "sale_month", "total_amount")
    return lines.groupBy("state_code", "sale_year", "sale_month").agg(
        F.count(F.lit(1)).alias("lines"), _money_sum("total_amount").alias("revenue"))


def payment_method_monthly_mix(fact: DataFrame) -> DataFrame:
    """Monthly lines and revenue per payment method, with each method's
    share of the month's revenue."""
    per = fact.groupBy("sale_year", "sale_month", "payment_method").agg(
        F.count(F.lit(1)).alias("lines"), _money_sum("total_amount").alias("revenue"))
    month_revenue = F.sum("revenue").over(Window.partitionBy("sale_year", "sale_month"))
    return per.select(
        "sale_year", "sale_month", "payment_method", "lines", "revenue",
        round_ratio(F.col("revenue"), month_revenue, 2, factor=100).alias("revenue_share"))


def customer_rfm(fact: DataFrame, as_of_date: dt.date) -> DataFrame:
    """Recency (days from the last purchase date to as_of_date), frequency
    (distinct purchase minutes) and monetary value per customer."""
    inner = (fact.where(F.col("customer_sk").isNotNull())
             .groupBy("customer_sk", "transaction_timestamp")
             .agg(F.count(F.lit(1)).alias("_lines"), F.sum("total_amount").alias("_rev"),
                  F.max("sale_date").alias("_last")))
    per = inner.groupBy("customer_sk").agg(
        F.max("_last").alias("last_purchase_date"),
        F.count("transaction_timestamp").alias("frequency"),
        _money_sum("_rev").alias("monetary"),
        F.sum("_lines").cast("long").alias("lines"))
    return per.select(
        "customer_sk", "last_purchase_date",
        F.datediff(F.lit(as_of_date), F.col("last_purchase_date")).cast("int").alias("recency_days"),
        "frequency", "monetary", "lines")


def monthly_active_customers(fact: DataFrame) -> DataFrame:
    """Exact distinct customers and their lines per month."""
    per = _count_with_distinct(
        fact.where(F.col("sale_year").isNotNull() & F.col("customer_sk").isNotNull()),
        ["sale_year", "sale_month"], "customer_sk", {}, distinct_name="active_customers")
    return per.select("sale_year", "sale_month", "active_customers", "lines")


def customer_months(fact: DataFrame) -> DataFrame:
    """Distinct (customer, active month) pairs with the customer's first
    month, as month indexes. The window sees one row per active month of a
    customer, never the customer's lines."""
    active = (fact.where(F.col("customer_sk").isNotNull() & F.col("sale_date").isNotNull())
              .select("customer_sk", month_index(F.col("sale_year"), F.col("sale_month")).alias("month_idx"))
              .distinct())
    return active.withColumn("first_idx", F.min("month_idx").over(Window.partitionBy("customer_sk")))


def _year_month(idx: F.Column, year: str, month: str) -> list[F.Column]:
    return [F.floor(idx / 12).cast("int").alias(year), (idx % 12 + 1).cast("int").alias(month)]


def new_vs_returning_customers(fact: DataFrame) -> DataFrame:
    """Per month: customers buying for the first time and customers who
    bought in an earlier month."""
    cm = customer_months(fact)
    per = cm.groupBy("month_idx").agg(
        F.count_if(F.col("month_idx") == F.col("first_idx")).alias("new_customers"),
        F.count_if(F.col("month_idx") > F.col("first_idx")).alias("returning_customers"))
    return per.select(*_year_month(F.col("month_idx"), "sale_year", "sale_month"),
                      "new_customers", "returning_customers")


def customer_cohort_retention(fact: DataFrame) -> DataFrame:
    """For each first-purchase month (cohort) and number of months later:
    active cohort customers, cohort size and their ratio."""
    cm = customer_months(fact)
    per = cm.groupBy("first_idx", (F.col("month_idx") - F.col("first_idx")).alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(
        Window.partitionBy("first_idx"))
    return per.select(
        *_year_month(F.col("first_idx"), "cohort_year", "cohort_month"),
        F.col("months_since").cast("int").alias("months_since"),
        "active_customers",
        size.alias("cohort_size"),
        (F.col("active_customers") / size).cast("double").alias("retention"))


def category_month_over_month(fact: DataFrame) -> DataFrame:
    """Monthly revenue per category with the previous calendar month's
    revenue and the percentage change."""
    per = (fact.where(F.col("product_category").isNotNull() & F.col("sale_year").isNotNull())
           .groupBy("product_category", "sale_year", "sale_month")
           .agg(_money_sum("total_amount").alias("revenue")))
    idx = month_index(F.col("sale_year"), F.col("sale_month"))
    w = Window.partitionBy("product_category").orderBy(idx)
    prior = per.select("*", idx.alias("_idx"), F.lag(idx).over(w).alias("_prev_idx"),
                       F.lag("revenue").over(w).alias("_prev_rev"))
    prev = F.when(F.col("_prev_idx") == F.col("_idx") - 1, F.col("_prev_rev")).cast(MONEY_TOTAL)
    with_prev = prior.withColumn("prev_revenue", prev)
    return with_prev.select(
        "product_category", "sale_year", "sale_month", "revenue", "prev_revenue",
        round_ratio(F.col("revenue") - F.col("prev_revenue"), F.col("prev_revenue"), 2,
                    factor=100).alias("change_pct"))


def weekly_sales_kpis(fact: DataFrame) -> DataFrame:
    """Per ISO week: active days, lines, distinct sale keys, revenue, units.

    A sale key embeds its sale minute, so it belongs to one day: distinct
    keys per week are counted per day and summed, with no distinct
    aggregate over the week."""
    dated = fact.where(F.col("sale_date").isNotNull()).select(
        iso_year(F.col("sale_date")).alias("iso_year"),
        F.weekofyear("sale_date").alias("iso_week"),
        "sale_date", "sales_sk", "total_amount", "quantity")
    per_key = dated.groupBy("iso_year", "iso_week", "sale_date", "sales_sk").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("total_amount").alias("_rev"),
        F.sum("quantity").alias("_units"))
    per_day = per_key.groupBy("iso_year", "iso_week", "sale_date").agg(
        F.count(F.lit(1)).alias("_keys"), F.sum("_lines").alias("_lines"),
        F.sum("_rev").alias("_rev"), F.sum("_units").alias("_units"))
    return per_day.groupBy("iso_year", "iso_week").agg(
        F.count(F.lit(1)).alias("active_days"),
        F.sum("_lines").cast("long").alias("lines"),
        F.sum("_keys").cast("long").alias("transactions"),
        _money_sum("_rev").alias("revenue"),
        F.sum("_units").cast("long").alias("units"))


def hourly_sales_profile(fact: DataFrame) -> DataFrame:
    """Lines, revenue and distinct customers per weekday (1 = Monday) and
    hour of day (UTC) over the whole history."""
    timed = fact.where(F.col("transaction_timestamp").isNotNull()).select(
        iso_day_of_week(F.col("sale_date")).alias("day_of_week"),
        F.substring("sale_time", 1, 2).cast("int").alias("hour"),
        "customer_sk", "total_amount")
    per = _count_with_distinct(timed, ["day_of_week", "hour"], "customer_sk",
                               {"revenue": "total_amount"}, distinct_name="customers")
    return per.select("day_of_week", "hour", "lines",
                      F.col("revenue").cast(MONEY_TOTAL).alias("revenue"), "customers")


def product_id_price_variants(fact_with_ids: DataFrame) -> DataFrame:
    """Per raw product id: lines, distinct prices and their range, distinct
    upper-cased categories and distinct product keys. Takes fact rows that
    still carry product_id. Lines are first reduced to one row per (id,
    price, category), which fixes the product key, so the distinct counts
    run over that small table."""
    grain = (fact_with_ids.where(F.col("product_id").isNotNull())
             .groupBy("product_id", "unit_price", "product_category", "product_sk")
             .agg(F.count(F.lit(1)).alias("_lines")))
    return grain.groupBy("product_id").agg(
        F.sum("_lines").cast("long").alias("lines"),
        F.count_distinct("unit_price").alias("prices"),
        F.min("unit_price").alias("min_price"),
        F.max("unit_price").alias("max_price"),
        F.count_distinct("product_category").alias("categories"),
        F.count_distinct("product_sk").alias("products"))


def customer_segment_assignment(customers: DataFrame, top: DataFrame, segments: DataFrame) -> DataFrame:
    """Each keyed customer with its top category as segment and that
    segment's tier. The segment table has one row per category, so the
    second join is broadcast by adaptive execution once measured."""
    keyed = customers.where(F.col("customer_sk").isNotNull()).select(
        "customer_sk", "customer_id", "is_active")
    with_top = keyed.join(top.select("customer_sk", "top_category"), on="customer_sk", how="left")
    tiers = segments.select(F.col("segment_label").alias("top_category"), "category_tier")
    joined = with_top.join(tiers, on="top_category", how="left")
    return joined.select(
        "customer_sk", "customer_id",
        F.col("top_category").alias("customer_segment"),
        F.when(F.col("top_category").isNotNull(), F.col("category_tier")).alias("category_tier"),
        "is_active")
