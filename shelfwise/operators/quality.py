"""Data-quality checks on the raw sale lines: a column profile, lines whose
numbers cannot be repaired, exactly repeated lines and the vocabulary of
payment-method and category spellings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.numbers import is_unrepairable
from shelfwise.functions.text import title_case
from shelfwise.functions.timestamps import with_sale_time_validity
from shelfwise.operators.prefilter import probably_in
from shelfwise.operators.staging import RAW_COLUMNS, require_raw_columns

LINE_BITS = 1 << 26  # of the bitmap of repeated lines, broadcast as at most a million rows


def _unusable_flags(raw: DataFrame) -> DataFrame:
    """Add one 0/1 column per raw column: 1 when a present value cannot be
    used by staging and cleaning."""
    checked = with_sale_time_validity(raw, F.col("transactiondate"), "_time_ok")
    qty = F.col("quantity")
    if isinstance(raw.schema["quantity"].dataType, T.StringType):
        qty_bad = qty.isNotNull() & ~F.trim(qty).rlike(r"\A[+-]?[0-9]+\z")
    else:
        qty_bad = qty.isNotNull() & (qty.cast("double") != F.floor(qty.cast("double")))
    flags = {
        "price": is_unrepairable(F.col("price")),
        "totalamount": is_unrepairable(F.col("totalamount")),
        "discountapplied": is_unrepairable(F.col("discountapplied"), percent=True),
        "transactiondate": ~F.col("_time_ok"),
        "quantity": qty_bad,
    }
    return checked.select(
        *RAW_COLUMNS,
        *[F.coalesce(flags[c], F.lit(False)).cast("int").alias(f"_bad_{c}") if c in flags
          else F.lit(0).alias(f"_bad_{c}") for c in RAW_COLUMNS])


def raw_quality_report(raw: DataFrame) -> DataFrame:
    """One row per raw column: rows, NULLs, present values that staging or
    cleaning cannot use, and distinct present values.

    The ten columns are unpivoted into (column, value) pairs and grouped by
    that pair, so every distinct count is one map-side-combined aggregation
    instead of ten expanded copies of the table.
    """
    require_raw_columns(raw)
    flagged = _unusable_flags(raw)
    stacked = flagged.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"),
                 F.col(f"_bad_{c}").alias("bad"))
        for c in RAW_COLUMNS])).alias("s")).select("s.*")
    per_value = stacked.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n"), F.sum("bad").alias("bad"))
    report = per_value.groupBy("column_name").agg(
        F.sum("n").cast("long").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).cast("long").alias("null_rows"),
        F.sum("bad").cast("long").alias("unusable_rows"),
        F.count("value").alias("distinct_values"))
    return report.select("column_name", "rows", "null_rows", "unusable_rows", "distinct_values")


def unrepairable_values(raw: DataFrame) -> DataFrame:
    """Raw lines (repeats included) whose price, discount or total text is
    present but cannot be repaired into a number, naming the failing
    columns."""
    require_raw_columns(raw)
    bad = {
        "price": is_unrepairable(F.col("price")),
        "discountapplied": is_unrepairable(F.col("discountapplied"), percent=True),
        "totalamount": is_unrepairable(F.col("totalamount")),
    }
    named = F.concat_ws(",", *[F.when(flag, F.lit(name)) for name, flag in bad.items()])
    flagged = raw.select(*RAW_COLUMNS, named.alias("bad_columns"))
    return flagged.where(F.col("bad_columns") != "")


def repeated_raw_lines(raw: DataFrame) -> DataFrame:
    """Distinct raw lines that occur more than once (all ten columns equal,
    NULLs equal) with their number of copies."""
    require_raw_columns(raw)
    counted = lines_that_may_repeat(raw).groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") > 1)


def lines_that_may_repeat(raw: DataFrame) -> DataFrame:
    """Every line that occurs more than once, and few others. Most lines occur
    once, and so tasks hold their hashes only, and no such line is moved."""
    hashed = raw.select(*RAW_COLUMNS, F.xxhash64(*RAW_COLUMNS).alias("_line"))
    repeated = hashed.groupBy("_line").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
    return probably_in(hashed, repeated, "_line", LINE_BITS).where("likely").select(*RAW_COLUMNS)


def text_value_forms(raw: DataFrame) -> DataFrame:
    """Every distinct raw payment-method and category spelling with its
    title-cased and upper-cased forms and line count."""
    fields = {"payment_method": "paymentmethod", "product_category": "productcategory"}
    stacked = raw.select(F.explode(F.array(*[
        F.struct(F.lit(field).alias("field"), F.col(src).alias("raw_value"))
        for field, src in fields.items()])).alias("s")).select("s.*")
    counted = (stacked.where(F.col("raw_value").isNotNull())
               .groupBy("field", "raw_value").agg(F.count(F.lit(1)).alias("lines")))
    titled = counted.withColumn("title_value", title_case(F.col("raw_value")))
    return titled.select("field", "raw_value", "title_value",
                         F.upper("title_value").alias("upper_value"), "lines")


def store_location_variants(locations: DataFrame) -> DataFrame:
    """Store keys with more than one raw spelling (a trailing space or
    newline, a ZIP+4, a lower-case state): one row per spelling with its
    parsed parts and line count, and the number of spellings of its key.
    Takes store_locations' rows; the window sees one row per spelling."""
    spellings = F.count(F.lit(1)).over(Window.partitionBy("store_id"))
    counted = locations.withColumn("spellings", spellings)
    return counted.where(F.col("spellings") > 1).select(
        "store_id", "raw_store_location", "address", "state_code", "zipcode", "lines", "spellings")
