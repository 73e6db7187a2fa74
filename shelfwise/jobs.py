"""Runnable jobs: each takes a SparkSession and the folder holding the input
tables (transactions_raw.parquet, pos_export.parquet, pos_feed.parquet) and
returns the job's result as a DataFrame.

The operators in shelfwise.operators are pure DataFrame -> DataFrame
functions; these jobs wire them to the input folder, fix the run's as_of and
perform the stores and publishes each dataset is defined with.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import advice, approx, batches, history, marts, outlook, quality, reports, staging, star
from shelfwise.plans import refresh
from shelfwise.sources import files
from shelfwise.sources.catalog import Warehouse, materialize
from shelfwise.sources.files import spread_input
from shelfwise.streaming import feed

UTC = dt.timezone.utc
# The run time of the warehouse build over the bulk load.
AS_OF = dt.datetime(2024, 12, 1, tzinfo=UTC)
# The run time of the refresh after the January 2025 export is merged.
AS_OF_AFTER_EXPORT = dt.datetime(2025, 2, 1, tzinfo=UTC)

WAREHOUSE_DB = "warehouse"


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread_input(spark.read.parquet(f"{data_dir}/transactions_raw.parquet"))


def _warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, WAREHOUSE_DB)


def _clean_keyed(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    return staging.clean_sales_with_key_text(staging.stg_sales(read_raw(spark, data_dir), as_of))


def build_fact(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    return star.fact_sales(_clean_keyed(spark, data_dir, as_of), as_of)


# -- staging ---------------------------------------------------------------

def stg_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stg_sales(read_raw(spark, data_dir), AS_OF)


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.clean_sales(staging.stg_sales(read_raw(spark, data_dir), AS_OF))


def clean_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.clean_stores(clean_sales(spark, data_dir), AS_OF)


def store_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.store_locations(read_raw(spark, data_dir))


# -- star schema -----------------------------------------------------------

def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    dim = star.dim_customers(clean_sales(spark, data_dir), AS_OF)
    return _warehouse(spark).save_table(dim, "dim_customers")


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    dim = star.dim_products(clean_sales(spark, data_dir), AS_OF)
    return _warehouse(spark).save_table(dim, "dim_products")


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return _warehouse(spark).save_table(build_fact(spark, data_dir), "fact_sales")


def fact_sales_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.fact_sales_fanout(_clean_keyed(spark, data_dir), AS_OF)


# -- marts -----------------------------------------------------------------

def sales_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    kpis = marts.sales_kpis(build_fact(spark, data_dir), AS_OF)
    return _warehouse(spark).save_table(kpis, "sales_kpis")


def sales_kpis_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    weighted = star.with_location_copies(_clean_keyed(spark, data_dir))
    fact = star.fact_columns(weighted, AS_OF, extra=["_copies"])
    return marts.sales_kpis(fact, AS_OF, weight="_copies")


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    seg = marts.customer_segments(build_fact(spark, data_dir), AS_OF)
    return _warehouse(spark).save_table(seg, "customer_segments")


def slow_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    slow = marts.slow_skus(build_fact(spark, data_dir), AS_OF)
    return _warehouse(spark).save_table(slow, "slow_skus")


def basket_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    recs = marts.basket_recommendations(build_fact(spark, data_dir), AS_OF)
    return _warehouse(spark).save_table(recs, "basket_recommendations")


def multi_item_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    view = marts.multi_item_transactions(build_fact(spark, data_dir))
    return _warehouse(spark).publish_view(view, "multi_item_transactions")


def daily_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.daily_category_sales(build_fact(spark, data_dir))


def monthly_category_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.monthly_category_ranking(build_fact(spark, data_dir))


def customer_category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.customer_category_share(build_fact(spark, data_dir))


def customer_top_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.customer_top_category(marts.customer_category_share(build_fact(spark, data_dir)))


def sku_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.sku_quartiles(build_fact(spark, data_dir))


def transaction_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.transaction_item_counts(build_fact(spark, data_dir))


def basket_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.basket_sizes(build_fact(spark, data_dir))


def customer_basket_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.customer_basket_profile(build_fact(spark, data_dir))


def top_copurchased_products(spark: SparkSession, data_dir: str) -> DataFrame:
    recs = marts.basket_recommendations(build_fact(spark, data_dir), AS_OF)
    return marts.top_copurchased_products(recs)


# -- reports ---------------------------------------------------------------

def store_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.store_monthly_sales(build_fact(spark, data_dir))


def state_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    fact = star.fact_columns(_clean_keyed(spark, data_dir), AS_OF, extra=["store_location"])
    return reports.state_monthly_sales(fact)


def payment_method_monthly_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.payment_method_monthly_mix(build_fact(spark, data_dir))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.customer_rfm(build_fact(spark, data_dir), AS_OF.date())


def monthly_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_active_customers(build_fact(spark, data_dir))


def new_vs_returning_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.new_vs_returning_customers(build_fact(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.customer_cohort_retention(build_fact(spark, data_dir))


def category_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_month_over_month(build_fact(spark, data_dir))


def weekly_sales_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.weekly_sales_kpis(build_fact(spark, data_dir))


def hourly_sales_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hourly_sales_profile(build_fact(spark, data_dir))


def product_id_price_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    fact = star.fact_columns(_clean_keyed(spark, data_dir), AS_OF, extra=["product_id"])
    return reports.product_id_price_variants(fact)


def customer_segment_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    return _assigned_segments(read_raw(spark, data_dir), AS_OF)


def _assigned_segments(raw: DataFrame, as_of: dt.datetime) -> DataFrame:
    keyed = staging.clean_sales_with_key_text(staging.stg_sales(raw, as_of))
    fact = star.fact_sales(keyed, as_of)
    top = marts.customer_top_category(marts.customer_category_share(fact))
    return reports.customer_segment_assignment(
        star.dim_customers(keyed, as_of), top, marts.customer_segments(fact, as_of))


# -- approximate analytics -------------------------------------------------

def approx_monthly_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_monthly_active_customers(build_fact(spark, data_dir))


def approx_store_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_store_distinct_customers(build_fact(spark, data_dir))


def approx_sku_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_sku_quantiles(marts.product_sales(build_fact(spark, data_dir)))


def approx_line_revenue_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_line_revenue_percentiles(build_fact(spark, data_dir))


def approx_frequent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_frequent_pairs(build_fact(spark, data_dir))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.frequent_product_sets(build_fact(spark, data_dir))


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.association_rules(build_fact(spark, data_dir))


# -- raw data quality ------------------------------------------------------

def raw_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.raw_quality_report(read_raw(spark, data_dir))


def unrepairable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unrepairable_values(read_raw(spark, data_dir))


def repeated_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.repeated_raw_lines(read_raw(spark, data_dir))


def text_value_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.text_value_forms(read_raw(spark, data_dir))


# -- loading and batches ---------------------------------------------------

RAW_SCHEMA = "raw"
RAW_TABLE = "transactions_raw"


def read_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text export with normalised headers and NA tokens as NULL."""
    text = spread_input(files.scan_upload(spark, f"{data_dir}/pos_export.parquet"))
    return files.read_export_text(text.select(*[F.col(c).cast("string") for c in text.columns]))


def ingest_bulk_file(spark: SparkSession, data_dir: str) -> DataFrame:
    refresh.ingest(spark, f"{data_dir}/transactions_raw.parquet", RAW_SCHEMA, RAW_TABLE)
    return Warehouse(spark, RAW_SCHEMA).table(RAW_TABLE)


def ingest_export_file(spark: SparkSession, data_dir: str) -> DataFrame:
    refresh.ingest_table(files.infer_text_types(read_export(spark, data_dir)), RAW_SCHEMA, RAW_TABLE)
    return Warehouse(spark, RAW_SCHEMA).table(RAW_TABLE)


def quarantine_export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    bad = batches.quarantine_export_rows(read_export(spark, data_dir))
    return Warehouse(spark, RAW_SCHEMA).save_table(bad, f"{RAW_TABLE}_quarantine")


def _merged(spark: SparkSession, data_dir: str) -> tuple[Warehouse, DataFrame]:
    ingest_bulk_file(spark, data_dir)
    raw_db = Warehouse(spark, RAW_SCHEMA)
    export = read_export(spark, data_dir)
    raw_db.save_table(batches.quarantine_export_rows(export), f"{RAW_TABLE}_quarantine")
    inserted = refresh.merge_batch(raw_db, RAW_TABLE, export)
    return raw_db, inserted


def merge_new_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_db, _ = _merged(spark, data_dir)
    return raw_db.table(RAW_TABLE)


def export_affected_months(spark: SparkSession, data_dir: str) -> DataFrame:
    stored = read_raw(spark, data_dir)
    accepted = batches.accepted_export_rows(read_export(spark, data_dir))
    return batches.export_affected_months(batches.new_rows(accepted, stored))


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    return refresh.refresh_warehouse(read_raw(spark, data_dir), _warehouse(spark), AS_OF)


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    ingest_bulk_file(spark, data_dir)
    export = read_export(spark, data_dir)
    return refresh.incremental_refresh(Warehouse(spark, RAW_SCHEMA), RAW_TABLE, export,
                                       _warehouse(spark), AS_OF_AFTER_EXPORT)


def upsert_dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _warehouse(spark)
    wh.save_table(star.dim_customers(clean_sales(spark, data_dir), AS_OF), "dim_customers")
    _, inserted = _merged(spark, data_dir)
    batch_clean = staging.clean_sales(staging.stg_sales(inserted, AS_OF_AFTER_EXPORT))
    updated = materialize(batches.upsert_customers(wh.table("dim_customers"), batch_clean,
                                                   AS_OF_AFTER_EXPORT))
    return wh.save_table(updated, "dim_customers")


def upsert_dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _warehouse(spark)
    grain = star.product_grain(clean_sales(spark, data_dir))
    wh.save_table(grain, "dim_products_grain")
    wh.save_table(star.products_from_grain(wh.table("dim_products_grain"), AS_OF), "dim_products")
    _, inserted = _merged(spark, data_dir)
    batch_clean = staging.clean_sales(staging.stg_sales(inserted, AS_OF_AFTER_EXPORT))
    merged = materialize(batches.upsert_product_grain(wh.table("dim_products_grain"), batch_clean))
    wh.save_table(merged, "dim_products_grain")
    return wh.save_table(star.products_from_grain(merged, AS_OF_AFTER_EXPORT), "dim_products")


def write_fact_partitioned(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Store the fact split into one folder per sale year and month (NULL
    months in their own folder) and return the folder read back."""
    fact = build_fact(spark, data_dir)
    wh = _warehouse(spark)
    path = target or wh.table_path("fact_sales_by_month")
    # Few files per month: months are gathered, and large ones split again.
    (fact.hint("rebalance", F.col("sale_year"), F.col("sale_month"))
     .write.mode("overwrite").partitionBy("sale_year", "sale_month").parquet(path))
    back = spark.read.parquet(path)
    return back.select(*star.FACT_COLUMNS)


def store_location_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.store_location_variants(staging.store_locations(read_raw(spark, data_dir)))


def customer_product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return advice.customer_product_recommendations(fact_sales(spark, data_dir), basket_recommendations(spark, data_dir))


def warehouse_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the warehouse and test it."""
    built = _warehouse(spark)
    refresh.refresh_warehouse(read_raw(spark, data_dir), built, AS_OF)
    return advice.warehouse_checks(built.table("dim_customers"), built.table("dim_products"),
                                   spark.table("clean_stores"), built.table("fact_sales"))


def match_returns_to_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return outlook.returns_with_purchases(build_fact(spark, data_dir))


def forecast_category_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight weeks up to the build, to check the forecast, and the next eight."""
    today = AS_OF.date()
    return outlook.category_unit_forecast(build_fact(spark, data_dir), [today - dt.timedelta(56), today], today)


def customer_churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores 90 days before the build, whose outcome is known, and now."""
    today = AS_OF.date()
    fact = materialize(build_fact(spark, data_dir).select("customer_sk", "sale_date"))
    return outlook.activity_scores(fact, [today - dt.timedelta(90), today], today)


def customer_segment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored history after three refreshes: over the bulk load, then with
    the till feed's events, then with the new rows of the export."""
    bulk = read_raw(spark, data_dir)
    events = feed.stream_dedupe_feed(spark, data_dir)
    export = batches.new_rows(batches.accepted_export_rows(read_export(spark, data_dir)), bulk)
    stored, lines = _warehouse(spark), None
    for added, as_of in [(bulk, AS_OF), (events, feed.AS_OF_STREAM), (export, AS_OF_AFTER_EXPORT)]:
        added = added.select(*[F.col(c).cast(bulk.schema[c].dataType) for c in staging.RAW_COLUMNS])
        lines = added if lines is None else lines.unionByName(added)
        before = stored.table("customer_segment_history") if stored.has_table("customer_segment_history") else None
        stored.save_table(history.with_refresh(before, _assigned_segments(lines, as_of), as_of), "customer_segment_history")
    return stored.table("customer_segment_history")
