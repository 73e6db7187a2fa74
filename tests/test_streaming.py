"""Till-feed streaming: results over several micro-batches, a restart and a
later file equal the batch computations over the de-duplicated events."""

from __future__ import annotations

import bisect
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfwise.operators import marts, star
from shelfwise.streaming import feed


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def inbox(spark, sf0001):
    """The sample feed split into arrival-ordered files: three now, one later."""
    events = spark.read.parquet(f"{sf0001}/pos_feed.parquet")
    ranked = events.withColumn("_part", F.ntile(4).over(Window.orderBy("received_at", "event_id")))
    folder = tempfile.mkdtemp(prefix="feed-", dir="/tmp")
    for part in range(1, 5):
        target = f"{folder}/later" if part == 4 else f"{folder}/now"
        ranked.where(F.col("_part") == part).drop("_part").coalesce(1) \
            .write.mode("append").parquet(target)
    return folder, events


def test_feed_outputs_match_batch(spark, inbox):
    folder, events = inbox
    source = f"{folder}/now"
    refreshers = ["sales_kpis", "store_hours", "customers", "multi_item", "basket_pairs"]
    store = feed.run_feed(spark, source, "test", refreshers, max_files_per_trigger=1)
    first_events = spark.read.parquet(store.path("events")).count()
    # A restart with nothing new changes nothing.
    store = feed.run_feed(spark, source, "test", refreshers, max_files_per_trigger=1)
    assert spark.read.parquet(store.path("events")).count() == first_events

    arrived = spark.read.parquet(source)
    expected_events = feed.earliest_arrivals(arrived)
    got_events = spark.read.parquet(store.path("events")).select(*feed.FEED_COLUMNS)
    assert _same(got_events, expected_events.select(*feed.FEED_COLUMNS))
    assert got_events.count() == arrived.select("event_id").distinct().count()

    fact = spark.read.parquet(store.path("fact")).drop("_batch_id")
    expected_fact = feed.stream_fact_rows(expected_events)
    assert _same(fact.select(*feed.STREAM_FACT_COLUMNS), expected_fact.select(*feed.STREAM_FACT_COLUMNS))

    outputs = feed.Outputs(store)
    kpis = outputs.current_sales_kpis()
    assert _same(kpis, marts.sales_kpis(fact, feed.AS_OF_STREAM).select(*kpis.columns))

    customers = outputs.current_customers()
    clean = fact.select(F.col("_customer_id").alias("customer_id"),
                        F.col("transaction_timestamp").alias("parsed_ts"))
    assert _same(customers.select(*star.dim_customers(clean, feed.AS_OF_STREAM).columns),
                 star.dim_customers(clean, feed.AS_OF_STREAM))

    multi = outputs.current_multi_item()
    assert _same(multi, marts.multi_item_transactions(fact))

    pairs = outputs.current_basket_pairs()
    assert _same(pairs, marts.basket_recommendations(fact, feed.AS_OF_STREAM))

    timed = fact.where(F.col("transaction_timestamp").isNotNull() & F.col("store_sk").isNotNull())
    assert outputs.current_store_hours().agg(F.sum("lines")).first()[0] + outputs.late_events().count() == timed.count()
    assert outputs.late_events().where(F.col("lateness_seconds") <= 7200).count() == 0
    published = outputs.published_store_hours()
    _check_published(published, timed, arrived)

    # Files that arrive later are processed once, with redeliveries dropped
    # against the events already stored.
    later = spark.read.parquet(f"{folder}/later")
    later.write.mode("append").parquet(source)
    store = feed.run_feed(spark, source, "test", refreshers, max_files_per_trigger=1)
    all_events = spark.read.parquet(store.path("events"))
    assert all_events.count() == events.select("event_id").distinct().count()
    assert all_events.select("event_id").distinct().count() == all_events.count()
    fact = spark.read.parquet(store.path("fact")).drop("_batch_id")
    outputs = feed.Outputs(store)
    kpis = outputs.current_sales_kpis()
    assert _same(kpis, marts.sales_kpis(fact, feed.AS_OF_STREAM).select(*kpis.columns))
    assert _same(outputs.current_basket_pairs(), marts.basket_recommendations(fact, feed.AS_OF_STREAM))
    assert _same(outputs.current_multi_item(), marts.multi_item_transactions(fact))
    timed = fact.where(F.col("transaction_timestamp").isNotNull() & F.col("store_sk").isNotNull())
    assert outputs.current_store_hours().agg(F.sum("lines")).first()[0] + outputs.late_events().count() == timed.count()
    _check_published(outputs.published_store_hours(), timed, spark.read.parquet(source))


def _check_published(published, timed, records):
    """Hours, their sums and publication times, found by plain loops."""
    arrivals = sorted(r[0].timestamp() for r in records.select("received_at").collect())
    hours = {}
    for store, sold, received, quantity in timed.select(
            "store_sk", "transaction_timestamp", "received_at", "quantity").collect():
        start = sold.timestamp() // 3600 * 3600
        if received.timestamp() <= start + 3 * 3600:
            lines, units = hours.get((store, start), (0, 0))
            hours[store, start] = lines + 1, units + (quantity or 0)
    expected = set()
    for (store, start), sums in hours.items():
        after = bisect.bisect_right(arrivals, start + 3 * 3600)
        if after < len(arrivals):
            expected.add((store, start, *sums, arrivals[after]))
    rows = published.collect()
    got = {(r.store_sk, r.window_start.timestamp(), r.lines, r.units or 0, r.published_at.timestamp()) for r in rows}
    assert len(rows) == len(got) and got == expected


def test_store_hours_of_files_out_of_order(spark, sf0001):
    """The latest file is read first, so hours are published before most of
    their events are read."""
    events = spark.read.parquet(f"{sf0001}/pos_feed.parquet").dropDuplicates(["event_id"])
    ranked = events.withColumn("_part", F.ntile(3).over(Window.orderBy("received_at", "event_id"))).cache()
    source = tempfile.mkdtemp(prefix="feed-", dir="/tmp")
    for part in (3, 1, 2):
        ranked.where(F.col("_part") == part).drop("_part").coalesce(1).write.mode("append").parquet(source)
    store = feed.run_feed(spark, source, "unordered", ["store_hours"], max_files_per_trigger=1)
    outputs = feed.Outputs(store)
    timed = spark.read.parquet(store.path("fact")).where("transaction_timestamp is not null and store_sk is not null")
    assert outputs.current_store_hours().agg(F.sum("lines")).first()[0] + outputs.late_events().count() == timed.count()


def test_landing_is_exactly_once(spark, inbox):
    folder, _ = inbox
    source = f"{folder}/now"
    target = tempfile.mkdtemp(prefix="landed-", dir="/tmp") + "/landed"
    checkpoint = tempfile.mkdtemp(prefix="landing-ck-", dir="/tmp")
    landed = feed.land_feed(spark, source, target, checkpoint)
    again = feed.land_feed(spark, source, target, checkpoint)
    assert _same(again, spark.read.parquet(source).select(*feed.FEED_COLUMNS))
    assert landed.count() == again.count()
