"""Star schema: customer and product dimensions and the sales fact.

Every fact key is a pure function of the line itself (see
shelfwise.functions.keys), so fact_sales attaches its keys by projection.
Joining the dimensions would give the same keys, because each dimension holds
every key its input produces, but would shuffle the whole fact three times.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import keys
from shelfwise.functions.numbers import round_mean
from shelfwise.operators.staging import as_of_literal

ACTIVE_DAYS = 90
# Join keys that the lines of one store location are spread over.
LOCATION_PARTS = 16


def dim_customers(clean: DataFrame, as_of: dt.datetime, active_days: int = ACTIVE_DAYS) -> DataFrame:
    """One row per customer id (NULL ids form one row): first and last sale
    time, the hashed key, a 'TBD' segment placeholder and an activity flag
    that is true when the last sale is strictly later than as_of minus
    active_days."""
    stamp = as_of_literal(as_of)
    cutoff = stamp - F.make_dt_interval(F.lit(active_days))
    grouped = clean.groupBy("customer_id").agg(
        F.min("parsed_ts").alias("first_seen_at"),
        F.max("parsed_ts").alias("last_seen_at"),
    )
    return grouped.select(
        "customer_id",
        keys.customer_key(F.col("customer_id")).alias("customer_sk"),
        "first_seen_at",
        "last_seen_at",
        stamp.alias("ingested_at"),
        F.lit("TBD").alias("customer_segment"),
        F.coalesce(F.col("last_seen_at") > cutoff, F.lit(False)).alias("is_active"),
        stamp.alias("record_created_at"),
    )


def restamp_customers(customers: DataFrame, as_of: dt.datetime,
                      active_days: int = ACTIVE_DAYS) -> DataFrame:
    """Recompute the audit columns and activity flag of a customer dimension
    for a new as_of, keeping first and last sale times."""
    stamp = as_of_literal(as_of)
    cutoff = stamp - F.make_dt_interval(F.lit(active_days))
    return customers.select(
        "customer_id", "customer_sk", "first_seen_at", "last_seen_at",
        stamp.alias("ingested_at"),
        "customer_segment",
        F.coalesce(F.col("last_seen_at") > cutoff, F.lit(False)).alias("is_active"),
        stamp.alias("record_created_at"),
    )


def product_grain(clean: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Partial product aggregates: one row per (upper category, unit price),
    and per further columns, with the smallest raw id and the discount sum and count. These merge
    associatively, which is what an incremental product update needs."""
    return (clean
            .where(F.col("product_category").isNotNull() & F.col("unit_price").isNotNull())
            .groupBy(*by, F.upper("product_category").alias("product_category"), "unit_price")
            .agg(F.min("product_id").alias("sample_raw_product_id"),
                 F.sum("discount_percent").cast("decimal(28,2)").alias("discount_sum"),
                 F.count("discount_percent").alias("discount_count")))


def products_from_grain(grain: DataFrame, as_of: dt.datetime) -> DataFrame:
    return grain.select(
        keys.product_key(F.col("product_category"), F.col("unit_price")).alias("product_sk"),
        "sample_raw_product_id",
        "product_category",
        "unit_price",
        round_mean(F.col("discount_sum"), F.col("discount_count")).alias("avg_discount_percent"),
        as_of_literal(as_of).alias("_created_at"),
    )


def dim_products(clean: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One product per (upper-cased category, rounded unit price) with a
    sample raw id (the smallest) and the mean discount in cents."""
    return products_from_grain(product_grain(clean), as_of)


FACT_COLUMNS = [
    "sales_sk", "customer_sk", "product_sk", "store_sk", "quantity", "unit_price",
    "total_amount", "discount_percent", "sale_date", "sale_time", "sale_year", "sale_month",
    "sale_week", "payment_method", "product_category", "transaction_timestamp",
    "_fact_ingested_at", "_fact_created_at",
]


def fact_columns(clean_keyed: DataFrame, as_of: dt.datetime, extra: list[str] | None = None) -> DataFrame:
    """Project cleaned lines (with ts_key_text) into fact rows."""
    stamp = as_of_literal(as_of)
    upper_cat = F.upper("product_category")
    cols = [F.col(c) for c in (extra or [])] + [
        keys.sales_key(F.col("customer_id"), F.col("product_category"),
                       F.col("ts_key_text")).alias("sales_sk"),
        keys.customer_key(F.col("customer_id")).alias("customer_sk"),
        keys.product_key(upper_cat, F.col("unit_price")).alias("product_sk"),
        keys.store_key(F.col("store_location")).alias("store_sk"),
        "quantity", "unit_price", "total_amount", "discount_percent",
        "sale_date", "sale_time", "sale_year", "sale_month", "sale_week",
        F.upper("payment_method").alias("payment_method"),
        upper_cat.alias("product_category"),
        "transaction_timestamp",
        stamp.alias("_fact_ingested_at"),
        stamp.alias("_fact_created_at"),
    ]
    return clean_keyed.select(*cols)


def fact_sales(clean_keyed: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One fact row per cleaned line with sale, customer, product and store
    keys. Input is clean_sales_with_key_text's output."""
    return fact_columns(clean_keyed, as_of)


def location_multiplicity(clean_keyed: DataFrame) -> DataFrame:
    """Lines per exact store-location text: the number of per-sale store rows
    each line meets in a store join that does not de-duplicate stores."""
    return (clean_keyed.where(F.col("store_location").isNotNull())
            .groupBy("store_location").agg(F.count(F.lit(1)).alias("_copies")))


def with_location_copies(clean_keyed: DataFrame) -> DataFrame:
    """Add _copies: how many times the line appears in the fan-out fact (its
    location's line count; 1 for a NULL location).

    A location can hold a large share of all lines, and so can NULL. Lines are
    therefore spread over LOCATION_PARTS join keys per location, and the count
    table, with one row per distinct location, is repeated for each.
    """
    part = F.pmod(F.xxhash64("customer_id", "ts_key_text", "product_category"), F.lit(LOCATION_PARTS))
    counts = location_multiplicity(clean_keyed).withColumn(
        "_part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(LOCATION_PARTS - 1).cast("long"))))
    return (clean_keyed.withColumn("_part", part).join(counts, on=["store_location", "_part"], how="left")
            .withColumn("_copies", F.coalesce(F.col("_copies"), F.lit(1)).cast("long")).drop("_part"))


def fact_sales_fanout(clean_keyed: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The fact as a store join without de-duplication produces it: a line
    whose location text is shared by k lines appears k times.

    Copies are generated by each line's own task, in two steps of about the
    square root of k, so no line holds an array of k elements. The line's keys
    are made before, once for all its copies. Aggregates over this fact should
    use with_location_copies weights instead of materialising it.
    """
    fact = fact_columns(with_location_copies(clean_keyed), as_of, extra=["_copies"])
    blocks = fact.withColumn("_step", F.ceil(F.sqrt("_copies"))).withColumn(
        "_from", F.explode(F.expr("sequence(0L, _copies - 1, _step)")))
    copies = blocks.withColumn("_copy", F.explode(F.expr(
        "array_repeat(1, cast(least(_step, _copies - _from) as int))")))
    return copies.select(*FACT_COLUMNS)
