"""The warehouse refresh: views and tables, row counts, reruns and failure on
an unreadable sale time."""

from __future__ import annotations

import datetime as dt

import pytest

from shelfwise.operators import staging
from shelfwise.plans import refresh
from shelfwise.sources.catalog import Warehouse

AS_OF = dt.datetime(2024, 12, 1, tzinfo=dt.timezone.utc)


def test_refresh_twice_gives_same_tables(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/transactions_raw.parquet")
    wh = Warehouse(spark, "refresh_test")
    first = {r.dataset: (r.kind, r.row_count) for r in refresh.refresh_warehouse(raw, wh, AS_OF).collect()}
    kpis = wh.table("sales_kpis").collect()
    second = {r.dataset: (r.kind, r.row_count) for r in refresh.refresh_warehouse(raw, wh, AS_OF).collect()}
    assert first == second
    assert sorted(wh.table("sales_kpis").collect(), key=repr) == sorted(kpis, key=repr)
    assert {k for k, (kind, _) in first.items() if kind == "view"} == set(refresh.VIEWS)
    assert {k for k, (kind, _) in first.items() if kind == "table"} == set(refresh.TABLES)
    n = raw.count()
    assert first["stg_sales"][1] == first["clean_sales"][1] == first["fact_sales"][1] == n
    assert first["clean_stores"][1] == raw.where("storelocation IS NOT NULL").count()
    for view in refresh.VIEWS:
        assert spark.table(view).count() == first[view][1]


def test_refresh_fails_on_unreadable_time(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/transactions_raw.parquet").limit(20)
    # One made-up line with an impossible date.
    bad = spark.createDataFrame(
        [(1, "P1", 1.0, "1.00", "2/30/2024 10:00", "Cash", "1 Oak St, NY 10001", "Toys", "0", "1.00")],
        raw.schema)
    with pytest.raises(Exception, match="unparseable sale time"):
        refresh.refresh_warehouse(raw.unionByName(bad), Warehouse(spark, "refresh_bad"), AS_OF)
    assert staging.RAW_COLUMNS == raw.columns


def test_partitioned_fact_folders(spark, sf0001):
    import glob
    import os
    import tempfile

    from pyspark.sql import functions as F

    from shelfwise import jobs

    target = os.path.join(tempfile.mkdtemp(prefix="fact-by-month-", dir="/tmp"), "fact")
    back = jobs.write_fact_partitioned(spark, sf0001, target)
    fact = jobs.build_fact(spark, sf0001)
    assert back.exceptAll(fact).count() == 0 and fact.exceptAll(back).count() == 0
    month = spark.read.parquet(f"{target}/sale_year=2021/sale_month=1")
    assert month.count() == fact.where((F.col("sale_year") == 2021) & (F.col("sale_month") == 1)).count()
    null_folders = glob.glob(f"{target}/sale_year=__HIVE_DEFAULT_PARTITION__/*")
    assert null_folders
    assert spark.read.parquet(null_folders[0]).count() == fact.where(F.col("sale_year").isNull()).count()
    again = jobs.write_fact_partitioned(spark, sf0001, target)
    assert again.count() == fact.count()
