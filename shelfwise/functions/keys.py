"""Surrogate keys: lower-case hex MD5 of fixed text forms.

Each key is a pure function of the sale line, so a fact row gets its keys by
projection instead of joins against the dimensions. The text forms are:

    customer_sk  <customer id as decimal text>                1
    product_sk   <UPPER category>|<price with two decimals>   BOOKS|10.00
    store_sk     <location with spaces trimmed at both ends>
    sales_sk     <customer id>|<Title Category>|<yyyy-MM-dd HH:mm:ss+00>
                 a NULL part is empty and its separators stay
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def customer_key(customer_id: Column) -> Column:
    """MD5 of the id's text; NULL for a NULL id."""
    return F.md5(customer_id.cast("string"))


def product_key(upper_category: Column, unit_price: Column) -> Column:
    """MD5 of 'CATEGORY|price'; NULL unless both parts are present."""
    text = F.concat(upper_category, F.lit("|"), unit_price.cast("decimal(18,2)").cast("string"))
    return F.md5(text)


def store_key(location: Column) -> Column:
    """MD5 of the location with spaces trimmed; NULL for a NULL location."""
    return F.md5(F.trim(location))


def sales_key(customer_id: Column, title_category: Column, ts_key_text: Column) -> Column:
    """MD5 of 'id|Category|time'. Lines of one customer, category and minute
    share it, so it is not unique."""
    parts = [F.coalesce(c, F.lit("")) for c in
             (customer_id.cast("string"), title_category, ts_key_text)]
    return F.md5(F.concat_ws("|", *parts))


_MOVED = ["customer_sk", "product_sk", "sales_sk", "store_sk", "product_a", "product_b"]


def shortened(df: DataFrame) -> DataFrame:
    """df with its keys as the 16 bytes that their text stands for. They
    compare and sort the same, and take half the room in memory and when rows
    are moved. For keys made by this module only; see spelled_out."""
    return df.withColumns({c: F.unhex(c) for c in _MOVED if c in df.columns})


def spelled_out(df: DataFrame) -> DataFrame:
    """df with shortened keys as text again."""
    return df.withColumns({c: F.lower(F.hex(c)) for c in _MOVED if c in df.columns})
