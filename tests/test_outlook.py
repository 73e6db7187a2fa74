"""Returns, forecasts, activity scores and segment history on small made-up rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shelfwise.operators import history, outlook
from shelfwise.sources.catalog import Warehouse

DAY = dt.date(2024, 9, 1)


def _time(day: int, hour: int = 12) -> dt.datetime:
    return dt.datetime(2024, 9, day, hour, tzinfo=dt.timezone.utc)


def test_returns_find_the_latest_purchase(spark):
    fact = spark.createDataFrame([
        ("c", "p", "s1", _time(1), 2, 1), ("c", "p", "s2", _time(3, 23), 1, 2), ("c", "p", "s2", _time(3, 23), 1, 2),
        ("c", "p", "s1", _time(4, 1), -1, 3), ("c", "p", "s1", _time(4, 1), -1, 3),  # the same return twice
        ("c", "q", "s1", _time(5), 1, 4), ("c", "q", "s1", _time(5), -1, 5),  # in the same minute
        ("d", "p", "s1", _time(4), -1, 6),  # never bought
        ("e", "p", "s1", _time(1), -1, 7), ("e", "p", "s1", _time(2), 1, 7),  # bought only later
        (None, "p", "s1", _time(1), 1, 8), (None, "p", "s1", _time(2), -1, 8), ("c", "p", "s1", None, -1, 9),
        ("c", "p", "s1", _time(6), 0, 10), ("c", "p", "s1", _time(6), None, 10),
    ], "customer_sk string, product_sk string, store_sk string, transaction_timestamp timestamp, quantity int, total_amount int")
    found = sorted((r.total_amount, r.purchased_at and r.purchased_at.timestamp(), r.days_to_return)
                   for r in outlook.returns_with_purchases(fact).collect() if r.purchased_at)
    assert found == [(3, _time(3, 23).timestamp(), 1)] * 2 + [(5, _time(5).timestamp(), 0)]
    missing = outlook.returns_with_purchases(fact).where("purchased_at is null and days_to_return is null")
    assert sorted(r.total_amount for r in missing.collect()) == [6, 7, 8, 9]


def test_forecast_is_the_recent_weekly_mean(spark):
    def line(category, days, units):
        return category, DAY + dt.timedelta(days), units
    fact = spark.createDataFrame(
        [line("A", -1, 4), line("A", -14, 6), line("A", 0, 3), line("A", 13, 9), line("B", -700, 5), line("B", 7, None),
         line("NEW", 1, 5), line(None, -1, 5), ("A", None, 5)],
        "product_category string, sale_date date, quantity int")
    rows = outlook.category_unit_forecast(fact, [DAY], DAY + dt.timedelta(14), weeks=2).collect()
    assert sorted((r.product_category, r.week, r.forecast_units, r.actual_units) for r in rows) == [
        ("A", 1, 5.0, 3), ("A", 2, 5.0, 9), ("B", 1, 0.0, 0), ("B", 2, 0.0, 0)]
    still_open = outlook.category_unit_forecast(fact, [DAY], DAY, weeks=2)
    assert still_open.where("actual_units is not null").count() == 0


def test_activity_scores_ignore_later_lines(spark):
    # Made-up customers: those with even numbers buy every 20 days, the rest bought once.
    rows = [(f"c{i}", DAY + dt.timedelta(-d)) for i in range(60) for d in (range(-80, 400, 20) if i % 2 == 0 else [100 + 4 * i])]
    fact = spark.createDataFrame(rows, "customer_sk string, sale_date date")
    found = outlook.activity_scores(fact, [DAY], DAY + dt.timedelta(90))
    scores = {r.customer_sk: (r.p_active, r.was_active) for r in found.collect()}
    assert len(scores) == 60 and all(active == (int(c[1:]) % 2 == 0) for c, (_, active) in scores.items())
    assert min(p for p, active in scores.values() if active) > max(p for p, active in scores.values() if not active)
    before = outlook.activity_scores(fact.where(F.col("sale_date") < DAY), [DAY], DAY)
    assert all(abs(r.p_active - scores[r.customer_sk][0]) < 1e-9 and r.was_active is None for r in before.collect())


def test_activity_is_scored_after_an_observed_write(spark):
    Warehouse(spark, "observed").save_table_counted(spark.range(5), "numbers")
    fact = spark.createDataFrame([(f"c{i}", DAY + dt.timedelta(-d)) for i in range(9) for d in (5 + 20 * i, 50 * i, 200)],
                                 "customer_sk string, sale_date date")
    assert all(0 <= r.p_active <= 1 for r in outlook.activity_scores(fact, [DAY], DAY).collect())


def test_segment_history(spark):
    def assigned(*rows):
        return spark.createDataFrame(rows, "customer_sk string, customer_id long, customer_segment string, is_active boolean")
    first = history.with_refresh(None, assigned(("a", 1, "X", True), ("b", 2, None, False)), _time(1))
    second = history.with_refresh(first, assigned(("a", 1, "Y", True), ("b", 2, None, False), ("c", 3, "X", True)), _time(2))
    last = assigned(("a", 1, "Y", False), ("b", 2, "X", False), ("c", 3, "X", True))
    third = history.with_refresh(second, last, _time(3))

    def versions(df):
        return sorted((r.customer_sk, r.valid_from.timestamp(), r.valid_to and r.valid_to.timestamp(), r.customer_segment or "",
                       r.is_active) for r in df.collect())
    one, two, three = (_time(d).timestamp() for d in (1, 2, 3))
    assert versions(third) == [("a", one, two, "X", True), ("a", two, three, "Y", True), ("a", three, None, "Y", False),
                               ("b", one, three, "", False), ("b", three, None, "X", False), ("c", two, None, "X", True)]
    assert versions(history.with_refresh(third, last, _time(3))) == versions(third)
