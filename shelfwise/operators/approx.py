"""Approximate and sketch-based analytics: distinct-count estimates
(HyperLogLog++), quantiles (Greenwald-Khanna summaries), heavy-hitter
co-purchase pairs and frequent product sets (parallel FP-growth).

All of them keep bounded per-group state, so a hot group (the flagship store,
a best-selling product) costs no more memory than a cold one.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.marts import basket_items

# Relative standard deviation of the HyperLogLog++ estimates. One percent
# keeps estimates well inside a five percent tolerance.
DISTINCT_RSD = 0.01
# Greenwald-Khanna accuracy: rank error at most 1/accuracy of the count.
QUANTILE_ACCURACY = 10000


def approx_monthly_active_customers(fact: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct customers and exact lines per month."""
    lines = fact.where(F.col("sale_year").isNotNull() & F.col("customer_sk").isNotNull())
    return lines.groupBy("sale_year", "sale_month").agg(
        F.approx_count_distinct("customer_sk", rsd).cast("double").alias("est_active_customers"),
        F.count(F.lit(1)).alias("lines"))


def approx_store_distinct_customers(fact: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact lines and estimated distinct customers per store."""
    lines = fact.where(F.col("store_sk").isNotNull())
    return lines.groupBy("store_sk").agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("customer_sk", rsd).cast("double").alias("est_customers"))


def approx_sku_quantiles(products: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quartile boundaries of per-product units and revenue."""
    quantiles = [0.25, 0.5, 0.75]
    measures = ["total_quantity_sold", "total_revenue"]
    stacked = products.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("v")) for m in measures
    ])).alias("s")).select("s.*").where(F.col("v").isNotNull())
    per = stacked.groupBy("measure").agg(
        F.percentile_approx("v", quantiles, accuracy).alias("values"))
    return per.select(
        "measure",
        F.posexplode(F.arrays_zip(F.array(*[F.lit(q) for q in quantiles]).alias("q"),
                                  F.col("values").alias("value"))).alias("i", "z"),
    ).select("measure", F.col("z.q").alias("quantile"), F.col("z.value").alias("value"))


def approx_line_revenue_percentiles(fact: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Monthly median, 90th and 99th percentile of line revenue."""
    lines = fact.where(F.col("sale_year").isNotNull() & F.col("total_amount").isNotNull())
    per = lines.groupBy("sale_year", "sale_month").agg(
        F.count(F.lit(1)).alias("lines"),
        F.percentile_approx(F.col("total_amount").cast("double"), [0.5, 0.9, 0.99], accuracy).alias("p"))
    return per.select("sale_year", "sale_month", "lines",
                      F.col("p")[0].alias("p50"), F.col("p")[1].alias("p90"), F.col("p")[2].alias("p99"))


def approx_frequent_pairs(fact: DataFrame, share: float = 0.001) -> DataFrame:
    """Co-purchase pairs whose line-pair count is at least `share` of all
    line pairs, found without generating every pair.

    A pair's count never exceeds either product's marginal (its line pairs
    with any other product of the basket, n_a * (basket lines - n_a)
    summed over baskets), and the marginals sum to the total N. So only
    products whose marginal reaches share * N can be in a heavy pair; there
    are at most 1/share of them, a bounded table that is broadcast. Pairs
    are then generated among those products only and counted exactly, so
    each estimate equals the true count.
    """
    items = basket_items(fact)
    with_size = items.withColumn(
        "_basket_lines", F.sum("n").over(Window.partitionBy("customer_sk", "sale_date")))
    marginals = with_size.groupBy("product_sk").agg(
        F.sum(F.col("n") * (F.col("_basket_lines") - F.col("n"))).alias("marginal"))
    total = marginals.agg(F.sum("marginal").alias("N")).scalar()
    heavy = marginals.where(F.col("marginal") >= F.lit(share) * total).select("product_sk")
    # At most 1/share products can reach share * N: a proven size bound.
    heavy_items = items.join(F.broadcast(heavy), on="product_sk", how="left_semi")
    a = heavy_items.select("customer_sk", "sale_date", F.col("product_sk").alias("product_a"),
                           F.col("n").alias("n_a"))
    b = heavy_items.select("customer_sk", "sale_date", F.col("product_sk").alias("product_b"),
                           F.col("n").alias("n_b"))
    pairs = (a.join(b, on=["customer_sk", "sale_date"]).where(F.col("product_a") != F.col("product_b"))
             .groupBy("product_a", "product_b")
             .agg(F.sum(F.col("n_a") * F.col("n_b")).alias("count")))
    return pairs.where(F.col("count") >= F.lit(share) * total).select(
        "product_a", "product_b", F.col("count").cast("double").alias("est_count"))


def basket_sets(fact: DataFrame) -> DataFrame:
    """One row per basket (customer and day) with its distinct products."""
    return basket_items(fact).groupBy("customer_sk", "sale_date").agg(
        F.collect_set("product_sk").alias("items"))


def _fp_model(fact: DataFrame, min_support: float):
    baskets = basket_sets(fact)
    fp = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=0.0)
    return fp.fit(baskets), baskets


def frequent_product_sets(fact: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Every product set contained in at least min_support of the baskets,
    with its basket count and support (parallel FP-growth)."""
    model, baskets = _fp_model(fact, min_support)
    n = baskets.agg(F.count(F.lit(1))).scalar()
    sets = model.freqItemsets
    return sets.select(
        F.array_sort("items").alias("items"),
        F.size("items").cast("int").alias("size"),
        F.col("freq").cast("long").alias("baskets"),
        (F.col("freq") / n).cast("double").alias("support"))


def association_rules(fact: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Rules 'antecedent set -> one product' from the frequent product sets,
    with support, confidence and lift; no minimum confidence."""
    model, _ = _fp_model(fact, min_support)
    rules = model.associationRules
    return rules.select(
        F.array_sort("antecedent").alias("antecedent"),
        F.col("consequent")[0].alias("consequent"),
        F.col("support").cast("double").alias("support"),
        F.col("confidence").cast("double").alias("confidence"),
        F.col("lift").cast("double").alias("lift"))
