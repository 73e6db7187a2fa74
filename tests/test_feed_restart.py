"""A feed pipeline that goes on in a new process after a stop."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

from pyspark.sql import functions as F

from shelfwise.streaming import feed

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
RUN = """
import sys
sys.path.insert(0, sys.argv[1])
from pyspark.sql import SparkSession
from shelfwise.streaming import feed
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "2").config("spark.sql.session.timeZone", "UTC")
         .config("spark.sql.warehouse.dir", sys.argv[3] + "/warehouse")
         .config("spark.checkpoint.dir", sys.argv[3] + "/checkpoints").getOrCreate())
store = feed.run_feed(spark, sys.argv[2], "fact", [])
land = feed.FeedStore(spark, sys.argv[2], "land")
feed.land_feed(spark, land.source, land.path("landed"), land.checkpoint)
print("PATHS", store.path("fact"), land.path("landed"))
"""


def test_restart_in_a_new_process(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="restart-", dir="/tmp")
    source = f"{folder}/feed"
    events = spark.read.parquet(f"{sf0001}/pos_feed.parquet")

    def run():
        done = subprocess.run([sys.executable, "-c", RUN, ROOT, source, folder], capture_output=True, text=True)
        assert done.returncode == 0, done.stderr[-2000:]
        return done.stdout.split("PATHS ")[1].split()

    events.where("event_id % 2 = 0").write.mode("append").parquet(source)
    run()
    # The rest arrives, and some events come again a month late.
    late = events.where("event_id % 10 = 0").withColumn("received_at", F.col("received_at") + F.expr("interval 30 days"))
    events.where("event_id % 2 <> 0").union(late).write.mode("append").parquet(source)
    fact, landed = run()
    stored = spark.read.parquet(fact)
    assert stored.count() == stored.select("event_id").distinct().count() == events.select("event_id").distinct().count()
    assert spark.read.parquet(landed).count() == events.count() + late.count()
    assert spark.read.parquet(landed).select(*feed.FEED_COLUMNS).exceptAll(events.union(late).select(*feed.FEED_COLUMNS)).count() == 0


def test_a_batch_reads_no_earlier_events(spark, sf0001, monkeypatch):
    """Redelivered events are known from the state store alone."""
    source = tempfile.mkdtemp(prefix="feed-", dir="/tmp")
    events = spark.read.parquet(f"{sf0001}/pos_feed.parquet").dropDuplicates(["event_id"]).cache()
    read = []
    monkeypatch.setattr(feed.FeedStore, "read", lambda store, table: read.append(table))
    provider = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    for part in range(3):  # each file brings all events of the ones before again
        events.where(F.col("event_id") % 3 <= part).coalesce(1).write.mode("append").parquet(source)
        store = feed.run_feed(spark, source, "known", [], with_fact=False)
    assert not read and spark.conf.get("spark.sql.streaming.stateStore.providerClass") == provider
    batches = {r["_batch_id"]: r["count"] for r in spark.read.parquet(store.path("events")).groupBy("_batch_id").count().collect()}
    assert batches == {part: events.where(F.col("event_id") % 3 == part).count() for part in range(3)}
