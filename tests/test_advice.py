"""Recommendations and warehouse tests on hand-made rows."""

from __future__ import annotations

from shelfwise import jobs


def test_warehouse_checks(spark, sf0001):
    rows = {(r["dataset"], r["column_name"], r["test"]): (r["failures"], r["passed"])
            for r in jobs.warehouse_checks(spark, sf0001).collect()}
    assert len(rows) == 12
    assert all(failures == 0 for (_, _, test), (failures, _) in rows.items() if test == "relationships")
    assert rows["dim_customers", "customer_sk", "unique"] == (0, True)
    guests = jobs.fact_sales(spark, sf0001).where("customer_sk is null").count()
    assert rows["fact_sales", "customer_sk", "not_null"] == (guests, guests == 0)
