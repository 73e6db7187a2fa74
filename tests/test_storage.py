"""Tiles over sampled ranges, type inference, ingest by path and safe table
replacement."""

from __future__ import annotations

import tempfile
import threading
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import approx
from shelfwise.plans.refresh import ingest
from shelfwise.sources import files
from shelfwise.sources.catalog import KEPT_VERSIONS, Warehouse


def test_types_never_lose_values(spark):
    rows = [("12345678901234567890", "12D", "7", "1.5e3", "True", None),
            ("1", "3.5", "-3", ".5", "False", None)]
    df = spark.createDataFrame(rows, "id string, code string, n string, x string, flag string, none string")
    typed = files.infer_text_types(df)
    assert dict(typed.dtypes) == {"id": "string", "code": "string", "n": "bigint", "x": "double",
                                  "flag": "boolean", "none": "bigint"}
    assert sorted(r["id"] for r in typed.collect()) == ["1", "12345678901234567890"]


def test_ingest_by_path(spark):
    folder = tempfile.mkdtemp(prefix="ingest-", dir="/tmp")
    with open(f"{folder}/sales.csv", "w") as file:
        file.write('Id,Store Location\n1,"A ""b""\nCity"\n2,NA\n')
    assert ingest(spark, f"{folder}/sales.csv", "raw", "by_path") == 2
    stored = {r["id"]: r["store_location"] for r in spark.table("raw.by_path").collect()}
    assert stored == {1: 'A "b"\nCity', 2: None}
    with pytest.raises(ValueError):
        ingest(spark, f"{folder}/sales.txt", "raw", "by_path")
    with pytest.raises(FileNotFoundError):
        ingest(spark, f"{folder}/none.csv", "raw", "by_path")


def test_failed_replacement_keeps_the_table(spark):
    warehouse = Warehouse(spark, "replaced")
    warehouse.save_table(spark.range(3), "numbers")
    failing = spark.range(3).select(F.when(F.col("id") < 2, F.col("id")).otherwise(F.raise_error(F.lit("made to fail"))).alias("id"))
    with pytest.raises(Exception, match="made to fail"):
        warehouse.save_table(failing, "numbers")
    assert warehouse.table("numbers").count() == 3
    parted = warehouse.save_table(spark.range(4).withColumn("part", F.col("id") % 2), "numbers", ["part"])
    assert parted.where("part = 1").count() == 2 and parted.columns == ["id", "part"]


def test_replacements_leave_no_gap_and_few_versions(spark):
    warehouse = Warehouse(spark, "versions")
    first = warehouse.save_table(spark.range(2), "numbers")
    held = warehouse.save_table(spark.range(3), "numbers")
    done = threading.Event()
    seen: list[int] = []

    def read():
        while not done.is_set():
            seen.append(warehouse.table("numbers").count())

    with ThreadPoolExecutor(1) as pool:
        reader = pool.submit(read)
        for n in (4, 5):
            warehouse.save_table(spark.range(n), "numbers")
        done.set()
        reader.result()
    assert set(seen) <= {3, 4, 5} and held.count() == 3
    for n in range(10):
        warehouse.save_table(spark.range(n).withColumn("part", F.col("id") % 2), "parted", ["part"])
        assert warehouse.table("parted").where("part = 1").count() == n // 2
    assert len(warehouse.versions("parted")) == len(warehouse.versions("numbers")) == KEPT_VERSIONS
    with pytest.raises(Exception):
        first.count()


def test_approximate_reports_are_close(spark):
    lines = spark.range(60_000).select(
        F.concat(F.lit("s"), F.col("id") % 2).alias("store_sk"), (F.col("id") % 9000).cast("string").alias("customer_sk"),
        F.lit(2024).alias("sale_year"), F.lit(1).alias("sale_month"), (F.col("id") % 1000).cast("decimal(18,2)").alias("total_amount"))
    for row in approx.approx_store_distinct_customers(lines).collect():
        assert row["lines"] == 30_000 and abs(row["est_customers"] - 4500) <= 225
    row = approx.approx_line_revenue_percentiles(lines).first()
    assert abs(row["p50"] - 500) <= 10 and abs(row["p90"] - 900) <= 10 and abs(row["p99"] - 990) <= 10
