"""Staging and cleaning of raw sale lines.

raw -> stg_sales (rename, cast, repair numbers)
    -> clean_sales (parse time, calendar columns, round money, title-case)
    -> clean_stores / store_locations (parse store addresses)

All are narrow projections: one pass over the raw rows, no shuffle (except
store_locations, which groups by location text).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions import addresses, keys
from shelfwise.functions.numbers import repair_number, repair_percent, round_half_even_int, round_money
from shelfwise.functions.text import title_case
from shelfwise.functions.timestamps import with_sale_time

RAW_COLUMNS = [
    "customerid", "productid", "quantity", "price", "transactiondate",
    "paymentmethod", "storelocation", "productcategory", "discountapplied", "totalamount",
]


def as_of_literal(as_of: dt.datetime) -> F.Column:
    """A run's fixed timestamp; naive datetimes are taken as UTC."""
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    return F.lit(as_of).cast("timestamp")


def require_raw_columns(raw: DataFrame) -> None:
    missing = [c for c in RAW_COLUMNS if c not in raw.columns]
    if missing:
        raise ValueError(f"raw table lacks columns: {', '.join(missing)}")


def _quantity(raw: DataFrame) -> F.Column:
    col = F.col("quantity")
    dtype = raw.schema["quantity"].dataType
    if isinstance(dtype, (T.FloatType, T.DoubleType, T.DecimalType)):
        return round_half_even_int(col)
    if isinstance(dtype, T.StringType):
        # Whole-number text only; anything else fails the cast.
        return F.trim(col).cast("bigint").cast("int")
    return col.cast("int")


def stg_sales(raw: DataFrame, as_of: dt.datetime, carry: list[str] | None = None) -> DataFrame:
    """Rename the ten raw columns, round quantity (ties to even) and repair
    price, total and discount text into doubles. One row per raw row.
    Columns named in `carry` are passed through unchanged."""
    require_raw_columns(raw)
    return raw.select(
        *(carry or []),
        F.col("customerid").alias("customer_id"),
        F.col("productid").alias("product_id"),
        _quantity(raw).alias("quantity"),
        repair_number(F.col("price")).alias("unit_price"),
        repair_number(F.col("totalamount")).alias("total_amount"),
        F.col("paymentmethod").alias("payment_method"),
        F.col("productcategory").alias("product_category"),
        F.col("storelocation").alias("store_location"),
        repair_percent(F.col("discountapplied")).alias("discount_percent"),
        F.col("transactiondate").cast("string").alias("transaction_timestamp"),
        as_of_literal(as_of).alias("_ingested_at"),
    )


CLEAN_COLUMNS = [
    "customer_id", "product_id", "quantity", "parsed_ts", "sale_date", "sale_time",
    "sale_year", "sale_month", "sale_week", "unit_price", "total_amount", "discount_percent",
    "payment_method", "product_category", "store_location", "_ingested_at",
    "transaction_timestamp",
]


def clean_sales_with_key_text(stg: DataFrame, fail_on_bad_time: bool = True,
                              carry: list[str] | None = None) -> DataFrame:
    """clean_sales plus the internal column ts_key_text used by sales keys.
    Columns named in `carry` are passed through unchanged."""
    timed = with_sale_time(stg, F.col("transaction_timestamp"), fail_on_bad=fail_on_bad_time)
    return timed.select(
        *(carry or []),
        "customer_id",
        "product_id",
        "quantity",
        "parsed_ts",
        "sale_date",
        "sale_time",
        "sale_year",
        "sale_month",
        "sale_week",
        round_money(F.col("unit_price")).alias("unit_price"),
        round_money(F.col("total_amount")).alias("total_amount"),
        round_money(F.col("discount_percent")).alias("discount_percent"),
        title_case(F.col("payment_method")).alias("payment_method"),
        title_case(F.col("product_category")).alias("product_category"),
        "store_location",
        "_ingested_at",
        F.col("parsed_ts").alias("transaction_timestamp"),
        "ts_key_text",
    )


def clean_sales(stg: DataFrame) -> DataFrame:
    """Parse sale times (failing on unreadable ones), add calendar columns,
    round money to cents and title-case payment method and category."""
    return clean_sales_with_key_text(stg).select(*CLEAN_COLUMNS)


def _store_parts(location: F.Column) -> dict[str, F.Column]:
    return {
        "store_id": keys.store_key(location),
        "address": addresses.street_address(location),
        "state_code": addresses.state_code(location),
        "zipcode": addresses.zipcode(location),
    }


def clean_stores(sales: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One row per sale with a store location: the key of the trimmed text
    and the address, state and ZIP parsed from the untrimmed text."""
    loc = F.col("store_location")
    p = _store_parts(loc)
    return sales.where(loc.isNotNull()).select(
        p["store_id"].alias("store_id"),
        loc.alias("raw_store_location"),
        p["address"].alias("address"),
        p["state_code"].alias("state_code"),
        p["zipcode"].alias("zipcode"),
        as_of_literal(as_of).alias("_cleaned_at"),
    )


def store_locations(raw: DataFrame) -> DataFrame:
    """One row per distinct location text (exact comparison) with its parsed
    parts and line count: the store grain a fact join needs.

    The group-by pre-aggregates map-side, so the flagship store's many lines
    collapse to one partial row per task before the shuffle.
    """
    counted = (raw.where(F.col("storelocation").isNotNull())
               .groupBy(F.col("storelocation").alias("raw_store_location"))
               .agg(F.count(F.lit(1)).alias("lines")))
    p = _store_parts(F.col("raw_store_location"))
    return counted.select(
        "raw_store_location",
        p["store_id"].alias("store_id"),
        p["address"].alias("address"),
        p["state_code"].alias("state_code"),
        p["zipcode"].alias("zipcode"),
        "lines",
    )
