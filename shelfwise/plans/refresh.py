"""Warehouse builds: a full refresh from the raw table, and an incremental
refresh that quarantines and merges a new export batch first.

The full refresh is a fixed sequence of DataFrame jobs. The fact is stored
and every mart reads the stored fact back, which cuts the lineage to the raw
text parsing and lets a lost executor recompute from Parquet instead of from
the raw rows. Every stored table is replaced, so a second run, or a rerun
after a stop part-way, leaves the same tables. The incremental refresh gives
the same datasets but computes only the months that the batch changed.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.keys import shortened, spelled_out
from shelfwise.operators import batches, marts, staging, star
from shelfwise.plans.concurrent import run_concurrently
from shelfwise.plans.months import SalesByMonth, refresh_from_months
from shelfwise.sources.catalog import Warehouse, materialize, validate_identifier
from shelfwise.sources.files import scan_file, spread_input

logger = logging.getLogger(__name__)

VIEWS = ["stg_sales", "clean_sales", "clean_stores", "multi_item_transactions"]
TABLES = ["dim_customers", "dim_products", "fact_sales", "sales_kpis", "customer_segments",
          "slow_skus", "basket_recommendations"]
DATASETS = ["stg_sales", "clean_sales", "clean_stores", "dim_customers", "dim_products",
            "fact_sales", "sales_kpis", "customer_segments", "slow_skus",
            "basket_recommendations", "multi_item_transactions"]


def refresh_warehouse(raw: DataFrame, warehouse: Warehouse, as_of: dt.datetime) -> DataFrame:
    """Rebuild every dataset from the raw table with one as_of: publish the
    staging, cleaning, store and multi-item views, replace the dimension,
    fact and mart tables. Returns one row per dataset with its kind and row
    count. Fails on an unparseable sale time (while building the fact)."""
    spark = raw.sparkSession
    warehouse.ensure_namespace()
    keyed, clean = publish_cleaning_views(raw, warehouse, as_of)
    # The dimensions read only the raw columns they need. Line counts of the
    # staging and store views are observed while the fact is written.
    lines = Observation(f"refresh_lines_{uuid.uuid4().hex[:8]}")
    observed = keyed.observe(lines, F.count(F.lit(1)).alias("lines"), F.count("store_location").alias("located"))
    counts = run_concurrently({
        "fact_sales": lambda: warehouse.save_table_counted(star.fact_sales(observed, as_of), "fact_sales")[1],
        "dim_customers": lambda: warehouse.save_table_counted(star.dim_customers(clean, as_of), "dim_customers")[1],
        "dim_products": lambda: warehouse.save_table_counted(star.dim_products(clean, as_of), "dim_products")[1],
    })
    counts["stg_sales"] = counts["clean_sales"] = int(lines.get["lines"])
    counts["clean_stores"] = int(lines.get["located"])

    # Every mart reads the stored fact; they do not depend on each other.
    fact = shortened(warehouse.table("fact_sales"))
    multi = warehouse.publish_view(spelled_out(marts.multi_item_transactions(fact)), "multi_item_transactions")
    builders = {
        "sales_kpis": lambda: marts.sales_kpis(fact, as_of),
        "customer_segments": lambda: marts.customer_segments(fact, as_of),
        "slow_skus": lambda: marts.slow_movers(spelled_out(marts.product_sales(fact)), as_of),
        "basket_recommendations": lambda: spelled_out(marts.basket_recommendations(fact, as_of)),
    }
    tasks = {name: (lambda name=name, build=build: warehouse.save_table_counted(build(), name)[1])
             for name, build in builders.items()}
    tasks["multi_item_transactions"] = multi.count
    counts.update(run_concurrently(tasks))

    rows = [(name, "view" if name in VIEWS else "table", int(counts[name])) for name in DATASETS]
    return spark.createDataFrame(rows, "dataset string, kind string, row_count bigint")


def publish_cleaning_views(raw: DataFrame, warehouse: Warehouse, as_of: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Publish the staging, cleaning and store views, and return the cleaned
    lines with and without the text their keys are made of."""
    stg = staging.stg_sales(raw, as_of)
    keyed = staging.clean_sales_with_key_text(stg)
    clean = keyed.select(*staging.CLEAN_COLUMNS)
    warehouse.publish_view(stg, "stg_sales")
    warehouse.publish_view(clean, "clean_sales")
    warehouse.publish_view(staging.clean_stores(clean, as_of), "clean_stores")
    return keyed, clean


def merge_batch(raw_table: Warehouse, table: str, export: DataFrame) -> DataFrame:
    """Append the export's accepted rows that the stored raw table lacks and
    return the inserted rows. Running it again with the same export inserts
    nothing. The inserted rows are computed once into the checkpoint folder
    before the append, so the append does not read the table it writes."""
    stored = raw_table.table(table)
    inserted = materialize(batches.new_rows(batches.accepted_export_rows(export), stored))
    raw_table.append_table(inserted, table)
    return inserted


def incremental_refresh(raw_table: Warehouse, table: str, export: DataFrame,
                        warehouse: Warehouse, as_of: dt.datetime) -> DataFrame:
    """Quarantine and merge the export batch into the stored raw table, then
    refresh every warehouse dataset, with all rows that the raw table has
    now. Returns the monthly KPIs.

    Only the new rows and the months they fall into are computed, once the
    months of the raw table are known. They are computed anew after another
    raw table took its place, or after a stop between merge and refresh."""
    raw_table.save_table(batches.quarantine_export_rows(export), f"{table}_quarantine")
    months, stored = SalesByMonth(warehouse), raw_table.table(table)
    if not months.hold(raw_table.current_version(table), stored.count()):
        months.replace_lines(stored, raw_table.current_version(table))
        months.cover()
    months.add_lines(merge_batch(raw_table, table, export))
    logger.info("%d months changed", months.cover())
    publish_cleaning_views(raw_table.table(table), warehouse, as_of)
    refresh_from_months(months, as_of)
    return warehouse.table("sales_kpis")


def ingest(spark: SparkSession, path: str, schema: str, table: str) -> int:
    """Load a .csv or .parquet file into schema.table, replacing its data and
    columns, and return the stored row count. Fails on another suffix or a
    missing file."""
    validate_identifier(schema, "schema")
    validate_identifier(table, "table")
    return ingest_table(spread_input(scan_file(spark, path)), schema, table)


def ingest_table(df: DataFrame, schema: str, table: str) -> int:
    """Replace table schema.table with df (creating the schema if absent),
    and log and return the stored row count."""
    _, rows = Warehouse(df.sparkSession, schema).save_table_counted(df, table)
    logger.info("stored %d rows in %s.%s", rows, schema, table)
    return rows
