"""Analytic marts over the sales fact: monthly KPIs, customer segments,
slow-moving products, co-purchase pairs and multi-item transactions, plus
the named intermediate results they are built from.

Distinct counts are written as two aggregation levels (group by the key and
the counted column, then count rows), which lets Spark combine partial
aggregates map-side instead of expanding every row once per distinct
aggregate. Windows are only applied after an aggregation has shrunk the data
to one row per small group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.numbers import MONEY_TOTAL, round_mean, round_ratio
from shelfwise.operators.staging import as_of_literal
from shelfwise.operators.tiles import global_ntile
from shelfwise.sources.catalog import materialize

HIGH_VALUE = " High-Value Category"
REGULAR = " Regular Category"


def _sum_money(col: str | Column) -> Column:
    return F.sum(col).cast(MONEY_TOTAL)


def _moved_by(lines: DataFrame, *keys: str) -> DataFrame:
    """Lines with equal keys in one task, for sums over keys that few lines
    share. Summing such lines where they are read first would fill a task's
    memory with nearly all of them. The number of tasks is given, as Spark
    would otherwise merge them into fewer that hold more."""
    return lines.repartition(int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def kpi_category(fact: DataFrame) -> Column:
    """The product dimension's category of a line: its upper-cased category
    when it has a product key, else NULL (no product means no category)."""
    return F.when(F.col("product_sk").isNotNull(), F.col("product_category"))


# --------------------------------------------------------------------------
# Monthly KPIs


def daily_category_sales(fact: DataFrame, weight: str | None = None) -> DataFrame:
    """Per (sale_date, year, month, week, category): distinct sale keys,
    revenue, discount points, units and mean unit price.

    With `weight`, every line counts that many times in sums (distinct counts
    and the mean price are unaffected).
    """
    w = F.col(weight) if weight else F.lit(1)
    keys = ["sale_date", "sale_year", "sale_month", "sale_week", "category"]
    lines = _moved_by(fact.select(
        "sale_date", "sale_year", "sale_month", "sale_week",
        kpi_category(fact).alias("category"), "sales_sk",
        (F.col("total_amount") * w).alias("_rev"),
        (F.col("discount_percent") * w).alias("_disc"),
        (F.col("quantity").cast("long") * w).alias("_units"),
        "unit_price",
    ), "sales_sk")
    per_key = lines.groupBy(*keys, "sales_sk").agg(
        F.sum("_rev").alias("_rev"), F.sum("_disc").alias("_disc"),
        F.sum("_units").alias("_units"),
        F.sum("unit_price").alias("_price_sum"), F.count("unit_price").alias("_price_n"),
    )
    return per_key.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("transactions"),
        _sum_money("_rev").alias("revenue"),
        _sum_money("_disc").alias("discount_sum"),
        F.sum("_units").cast("long").alias("units"),
        (F.sum("_price_sum").cast("double") / F.sum("_price_n")).alias("avg_unit_price"),
    )


def monthly_category_revenue(base: DataFrame) -> DataFrame:
    return base.groupBy("sale_year", "sale_month", "category").agg(
        _sum_money("revenue").alias("category_revenue"))


def rank_categories(month_cat: DataFrame) -> DataFrame:
    """Rank categories within a month by revenue, highest first, a NULL
    revenue ranking above every number; ties share a rank."""
    w = Window.partitionBy("sale_year", "sale_month").orderBy(F.desc_nulls_first("category_revenue"))
    return month_cat.withColumn("category_rank", F.rank().over(w).cast("int"))


def monthly_category_ranking(fact: DataFrame) -> DataFrame:
    """Every category of every month with its revenue and rank."""
    ranked = rank_categories(monthly_category_revenue(daily_category_sales(fact)))
    return ranked.select("sale_year", "sale_month", "category", "category_revenue", "category_rank")


def sales_kpis_from_base(base: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Monthly KPIs from the daily per-category table in one pipeline.

    Month totals and the category ranking both come from one window over the
    month x category rows (one row per category of the month), so the daily
    table is computed once. Active days are the distinct dates of the month,
    carried up as per-category date sets of at most 31 entries.
    """
    month_cat = base.groupBy("sale_year", "sale_month", "category").agg(
        _sum_money("revenue").alias("category_revenue"),
        F.sum("transactions").alias("_tx"),
        F.sum("discount_sum").alias("_disc"),
        F.sum("units").alias("_units"),
        F.collect_set("sale_date").alias("_dates"))
    month = Window.partitionBy("sale_year", "sale_month")
    ranked = month_cat.select(
        "sale_year", "sale_month", "category", "category_revenue",
        F.size(F.array_distinct(F.flatten(F.collect_list("_dates").over(month)))).cast("long")
        .alias("active_days"),
        F.sum("_tx").over(month).cast("long").alias("total_transactions"),
        F.sum("category_revenue").over(month).cast(MONEY_TOTAL).alias("total_revenue"),
        F.sum("_disc").over(month).cast(MONEY_TOTAL).alias("_discount"),
        F.sum("_units").over(month).cast("long").alias("total_units_sold"),
        F.rank().over(month.orderBy(F.desc_nulls_first("category_revenue"))).alias("_rank"),
        F.row_number().over(month.orderBy(F.desc_nulls_first("category_revenue"),
                                          F.asc_nulls_first("category"))).alias("_rn"),
    )
    # Every tied top category of a month gets a row; the NULL month has no
    # top category and exactly one row.
    known = F.col("sale_year").isNotNull()
    top = ranked.where(F.when(known, F.col("_rank") == 1).otherwise(F.col("_rn") == 1))
    return top.select(
        "sale_year", "sale_month", "active_days", "total_transactions", "total_revenue",
        round_ratio(F.col("total_revenue"), F.col("total_transactions"), 2).alias("avg_order_value"),
        round_ratio(F.col("_discount"), F.col("total_transactions"), 2).alias("avg_discount_percent"),
        "total_units_sold",
        F.when(known, F.col("category")).alias("top_category"),
        F.when(known, F.col("category_revenue")).alias("top_category_revenue"),
        as_of_literal(as_of).alias("_mart_created_at"),
    )


def sales_kpis(fact: DataFrame, as_of: dt.datetime, weight: str | None = None) -> DataFrame:
    """Monthly active days, transactions, revenue, order value, discount and
    units, with one row per tied top category of the month.

    Transactions sum the daily per-category distinct sale keys, and both
    averages divide a sum over lines by that transaction count.
    """
    return sales_kpis_from_base(daily_category_sales(fact, weight), as_of)


# --------------------------------------------------------------------------
# Customer segments


def customer_spend(fact: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Spend and lines per customer and category, and per further columns."""
    return (fact.where(F.col("customer_sk").isNotNull() & F.col("product_category").isNotNull())
            .groupBy(*by, "customer_sk", "product_category")
            .agg(_sum_money("total_amount").alias("spend"), F.count(F.lit(1)).alias("lines")))


def customer_category_share(fact: DataFrame) -> DataFrame:
    """Each customer's spend, lines and share of wallet per category; lines
    without a customer or category are left out."""
    return share_of_wallet(customer_spend(fact))


def share_of_wallet(spend: DataFrame) -> DataFrame:
    total = F.sum("spend").over(Window.partitionBy("customer_sk")).cast(MONEY_TOTAL)
    with_total = spend.withColumn("customer_total", total)
    return with_total.select(
        "customer_sk", "product_category", "spend", "lines", "customer_total",
        round_ratio(F.col("spend"), F.col("customer_total"), 2, factor=100).alias("pct_of_spend"),
    )


def customer_top_category(share: DataFrame) -> DataFrame:
    """Exactly one top category per customer: highest spend, a NULL spend
    first, ties by category name."""
    w = Window.partitionBy("customer_sk").orderBy(
        F.desc_nulls_first("spend"), F.asc_nulls_last("product_category"))
    top = share.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    return top.select(
        "customer_sk",
        F.col("product_category").alias("top_category"),
        F.col("spend").alias("top_category_spend"),
        F.col("pct_of_spend").alias("share_of_wallet"),
        "lines",
    )


def customer_segments(fact: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One row per category that is some customer's top category: customers,
    revenue of their top category, mean share of wallet and mean lines, and
    a tier that is ' High-Value Category' when the segment's revenue is
    strictly above the mean over segments."""
    return segments_from_share(customer_category_share(fact), as_of)


def segments_from_share(share: DataFrame, as_of: dt.datetime) -> DataFrame:
    top = customer_top_category(share)
    seg = top.groupBy(F.col("top_category").alias("segment_label")).agg(
        F.count(F.lit(1)).alias("customers_count"),
        _sum_money("top_category_spend").alias("total_revenue"),
        F.sum("share_of_wallet").alias("_share_sum"),
        F.count("share_of_wallet").alias("_share_n"),
        F.sum("lines").alias("_lines"),
    )
    # One row per segment: the window below spans a category-sized table.
    everything = Window.partitionBy()
    above = (F.col("total_revenue") * F.count("total_revenue").over(everything)
             > F.sum("total_revenue").over(everything))
    return seg.select(
        "segment_label",
        F.col("customers_count").cast("long").alias("customers_count"),
        "total_revenue",
        round_mean(F.col("_share_sum"), F.col("_share_n")).alias("avg_share_of_wallet"),
        round_mean(F.col("_lines"), F.col("customers_count")).alias("avg_txn_per_cust"),
        F.when(above, F.lit(HIGH_VALUE)).otherwise(F.lit(REGULAR)).alias("category_tier"),
        as_of_literal(as_of).alias("_created_at"),
    )


# --------------------------------------------------------------------------
# Slow-moving products


def product_sales(fact: DataFrame) -> DataFrame:
    """Per product key (NULL forms one group): distinct customers, units,
    revenue, last sale date, and the product's category, price and mean
    discount. The fact lines of one product key are exactly the cleaned
    lines the product dimension aggregates, so the dimension's attributes
    are computed here in the same pass instead of joined."""
    return products_from_customers(product_customers(fact))


def product_attributes(category: str = "_cat", price: str = "_price") -> tuple[Column, Column]:
    """A product's category and price, to group by next to its key. The key is
    made of them, so the groups stay the same; with the largest text as an
    aggregate, Spark would have to sort all lines instead of hashing them."""
    known = F.col("product_sk").isNotNull()
    return F.when(known, F.col(category)).alias("_cat"), F.when(known, F.col(price)).alias("_price")


def product_customers(fact: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Sums per product and customer, and per further columns."""
    lines = fact.select(*by, "product_sk", "customer_sk", *product_attributes("product_category", "unit_price"),
                        "quantity", "total_amount", "sale_date", "discount_percent")
    return _moved_by(lines, "product_sk", "customer_sk").groupBy(*by, "product_sk", "customer_sk", "_cat", "_price").agg(
        F.sum("quantity").alias("_units"),
        F.sum("total_amount").alias("_rev"),
        F.max("sale_date").alias("_last"),
        F.sum("discount_percent").alias("_disc"),
        F.count("discount_percent").alias("_disc_n"),
    )


def products_from_customers(per_customer: DataFrame) -> DataFrame:
    per_product = per_customer.groupBy("product_sk", *product_attributes()).agg(
        F.count("customer_sk").alias("distinct_customers"),
        F.sum("_units").cast("long").alias("total_quantity_sold"),
        _sum_money("_rev").alias("total_revenue"),
        F.max("_last").alias("last_sold_date"),
        F.sum("_disc").alias("_disc"),
        F.sum("_disc_n").alias("_disc_n"),
    )
    known = F.col("product_sk").isNotNull()
    return per_product.select(
        "product_sk",
        F.col("_cat").alias("product_category"),
        F.col("_price").cast("decimal(18,2)").alias("unit_price"),
        F.when(known, round_mean(F.col("_disc"), F.col("_disc_n"))).alias("avg_discount_percent"),
        "distinct_customers", "total_quantity_sold", "total_revenue", "last_sold_date",
    )


def with_quartiles(products: DataFrame, tiles: int = 4) -> DataFrame:
    """Add quantity_quartile and revenue_quartile: equal-count tiles by units
    and by revenue, ascending with NULL last, ties by product key (NULL
    last).

    The tiles' borders are found in a few passes over the per-product table,
    one row per product, so it is first computed once into the checkpoint
    folder."""
    products = materialize(products)
    by_units = global_ntile(products, ["total_quantity_sold", "product_sk"], tiles, "quantity_quartile")
    return global_ntile(by_units, ["total_revenue", "product_sk"], tiles, "revenue_quartile")


def sku_quartiles(fact: DataFrame, tiles: int = 4) -> DataFrame:
    q = with_quartiles(product_sales(fact), tiles)
    return q.select("product_sk", "total_quantity_sold", "total_revenue",
                    "quantity_quartile", "revenue_quartile")


def slow_skus(fact: DataFrame, as_of: dt.datetime, tiles: int = 4) -> DataFrame:
    """Every product with its sales summary and a slow-mover flag: in the
    bottom tile by both units sold and revenue."""
    return slow_movers(product_sales(fact), as_of, tiles)


def slow_movers(products: DataFrame, as_of: dt.datetime, tiles: int = 4) -> DataFrame:
    q = with_quartiles(products, tiles)
    return q.select(
        "product_sk", "product_category", "unit_price", "avg_discount_percent",
        "distinct_customers", "total_quantity_sold", "total_revenue", "last_sold_date",
        ((F.col("quantity_quartile") == 1) & (F.col("revenue_quartile") == 1)).alias("is_slow_mover"),
        as_of_literal(as_of).alias("_mart_created_at"),
    )


# --------------------------------------------------------------------------
# Baskets and co-purchases


def basket_items(fact: DataFrame) -> DataFrame:
    """Lines per (customer, day, product) over lines with all three present."""
    return (fact.where(F.col("customer_sk").isNotNull() & F.col("product_sk").isNotNull()
                       & F.col("sale_date").isNotNull())
            .groupBy("customer_sk", "sale_date", "product_sk")
            .agg(F.count(F.lit(1)).alias("n")))


def basket_sizes(fact: DataFrame) -> DataFrame:
    """Lines and distinct products of every basket (customer and day)."""
    return basket_items(fact).groupBy("customer_sk", "sale_date").agg(
        F.sum("n").cast("long").alias("lines"),
        F.count(F.lit(1)).alias("distinct_products"))


def pair_counts(items: DataFrame, by: tuple[Column, ...] = ()) -> DataFrame:
    """Ordered pairs of different products sharing a basket: the sum over
    baskets of lines(a) * lines(b), and the latest basket date. `by` are
    further columns to count by, made from sale_date.

    Written as a self-join on the basket key so that a very large basket is
    split across tasks by adaptive skew-join handling, rather than collected
    into one row.
    """
    a = items.select("customer_sk", "sale_date", F.col("product_sk").alias("product_a"),
                     F.col("n").alias("n_a"))
    b = items.select("customer_sk", "sale_date", F.col("product_sk").alias("product_b"),
                     F.col("n").alias("n_b"))
    pairs = a.join(b, on=["customer_sk", "sale_date"], how="inner").where(
        F.col("product_a") != F.col("product_b"))
    return pairs.groupBy(*by, "product_a", "product_b").agg(
        F.sum(F.col("n_a") * F.col("n_b")).cast("long").alias("cooccurrence_count"),
        F.max("sale_date").alias("last_seen_date"))


def pair_count_changes(items: DataFrame) -> DataFrame:
    """What new lines change in pair_counts. items holds every product of the
    baskets they belong to, with its lines `before` and those `added`."""
    basket = ["customer_sk", "sale_date"]
    a, b = (items.select(*basket, F.col("product_sk").alias(f"product_{x}"), F.col("before").alias(f"before_{x}"),
                         F.col("added").alias(f"added_{x}")) for x in "ab")
    changed = a.join(b, on=basket).where((F.col("product_a") != F.col("product_b"))
                                         & ((F.col("added_a") > 0) | (F.col("added_b") > 0)))
    more = F.col("added_a") * (F.col("before_b") + F.col("added_b")) + F.col("before_a") * F.col("added_b")
    return changed.groupBy("product_a", "product_b").agg(
        F.sum(more).cast("long").alias("cooccurrence_count"), F.max("sale_date").alias("last_seen_date"))


def basket_count(items: DataFrame) -> Column:
    """The number of baskets, as a scalar subquery."""
    return items.select("customer_sk", "sale_date").distinct().agg(
        F.count(F.lit(1)).alias("baskets")).scalar()


def basket_recommendations(fact: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Co-purchase count, support (100 * count / baskets, may exceed 100)
    and last date of every ordered pair of different products bought by one
    customer on one day."""
    items = basket_items(fact)
    return pairs_with_support(pair_counts(items), basket_count(items), as_of)


def pairs_with_support(pairs: DataFrame, baskets: Column, as_of: dt.datetime) -> DataFrame:
    return pairs.select(
        "product_a", "product_b", "cooccurrence_count",
        round_ratio(F.col("cooccurrence_count"), baskets, 2, factor=100).alias("support"),
        "last_seen_date",
        as_of_literal(as_of).alias("_generated_at"),
    )


def top_copurchased_products(recs: DataFrame, top: int = 5) -> DataFrame:
    """For each product, its `top` most frequent partners (ties by partner
    key). The rank filter lets Spark keep only the top rows per group before
    shuffling."""
    w = Window.partitionBy("product_a").orderBy(F.desc("cooccurrence_count"), F.asc("product_b"))
    ranked = recs.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top)
    return ranked.select("product_a", "rank", "product_b", "cooccurrence_count", "support")


def customer_basket_profile(fact: DataFrame) -> DataFrame:
    """Per customer: baskets, lines, mean lines per basket and largest basket."""
    sizes = basket_sizes(fact)
    per = sizes.groupBy("customer_sk").agg(
        F.count(F.lit(1)).alias("baskets"),
        F.sum("lines").cast("long").alias("lines"),
        F.max("lines").cast("long").alias("max_basket_lines"))
    return per.select(
        "customer_sk", "baskets", "lines",
        round_mean(F.col("lines"), F.col("baskets")).alias("avg_lines_per_basket"),
        "max_basket_lines")


# --------------------------------------------------------------------------
# Multi-item transactions


def transaction_item_counts(fact: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Distinct products and lines of every (customer, minute) transaction.
    `by` are columns that the minute decides, to keep."""
    per_product = fact.groupBy(*by, "customer_sk", "transaction_timestamp", "product_sk").agg(
        F.count(F.lit(1)).alias("_lines"))
    return per_product.groupBy(*by, "customer_sk", "transaction_timestamp").agg(
        F.count("product_sk").alias("product_count"),
        F.sum("_lines").cast("long").alias("lines"))


def multi_item_rates(per_customer: DataFrame) -> DataFrame:
    """Fraction of multi-item transactions from per-customer counts
    (total_txns, multi_item_txns), largest customers first."""
    return per_customer.select(
        "customer_sk", "total_txns", "multi_item_txns",
        round_ratio(F.col("multi_item_txns"), F.col("total_txns"), 3,
                    result_type="decimal(4,3)").alias("pct_multi_item_txns"),
    ).orderBy(F.desc("total_txns"), F.asc_nulls_last("customer_sk"))


def multi_item_counts(counts: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    return counts.groupBy(*by, "customer_sk").agg(
        F.count(F.lit(1)).alias("total_txns"),
        F.count_if(F.col("product_count") > 1).alias("multi_item_txns"))


def multi_item_from_counts(counts: DataFrame) -> DataFrame:
    return multi_item_rates(multi_item_counts(counts))


def multi_item_transactions(fact: DataFrame) -> DataFrame:
    """Per customer (NULL included): transactions, those with more than one
    distinct product and their fraction, largest customers first."""
    return multi_item_from_counts(transaction_item_counts(fact))
