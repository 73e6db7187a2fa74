"""Till-feed streaming: land, de-duplicate, clean and key sale-line events
as they arrive, and keep the marts that depend on them current.

Every job is a Structured Streaming query over the feed files with a
checkpoint, so a stop and restart resumes from the last committed
micro-batch. Each micro-batch writes its results into folders named by the
batch id with dynamic partition overwrite: when Spark re-runs a batch after
a failure, the batch replaces its own earlier output instead of adding to
it. Together with the checkpoint this makes every output exactly-once.

Micro-batch steps:

1. Keep each event's earliest record within the batch (redeliveries and
   doubled records repeat the content; only received_at differs).
2. Drop events that an earlier batch held, however long ago. Spark's state
   store keeps their ids by key, so a batch looks up its own ids only and
   costs the same after a long history.
3. Clean and key the new events exactly as the batch fact does.
4. Add the batch's partial results to each output: sums per day or store
   hour, first and last times, changes of pair counts. Partial results are
   merged when an output is read, so a batch neither rewrites a table nor
   reads the stored fact. Where a count must not see a sale or basket twice,
   the batch looks up only its own months' keys.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.operators import marts, staging, star
from shelfwise.sources.catalog import Warehouse

UTC = dt.timezone.utc
AS_OF_STREAM = dt.datetime(2025, 1, 1, tzinfo=UTC)
FEED_COLUMNS = ["event_id", "till_id", "received_at"] + staging.RAW_COLUMNS
MONTH = ["sale_year", "sale_month"]
# A store hour closes this many hours after it ends; later events are late.
GRACE_HOURS = 2
HOUR_COLUMNS = ["store_sk", "window_start", "window_end", "lines", "units", "revenue"]
HOUR_SCHEMA = ("store_sk string, window_start timestamp, window_end timestamp, lines bigint, units bigint, "
               "revenue decimal(28,2)")
HOUR_SUMS = f"{HOUR_SCHEMA}, closes bigint, closing_day bigint"

_BATCH = "_batch_id"
_NEW = "_new"

# Ids of past events are kept on the executors' disks, and each micro-batch
# adds only its own to the checkpoint.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def _write_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace exactly the partitions present in df, keeping all others."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def earliest_arrivals(batch: DataFrame) -> DataFrame:
    """One record per event id: the one received first."""
    return batch.groupBy("event_id").agg(_earliest(batch).alias("r")).select("r.*")


def _earliest(batch: DataFrame, condition: Column | None = None) -> Column:
    """The record received first, among those that meet the condition. One
    without a time of arrival comes last."""
    arrival = F.struct(F.col("received_at").isNull(), "received_at")
    return F.min_by(F.struct(*FEED_COLUMNS), arrival if condition is None else F.when(condition, arrival))


def mark_new_events(records: DataFrame) -> DataFrame:
    """A stream's records, and one more row, marked as new, for each event id
    that no earlier micro-batch held. It has no other values."""
    ids = records.select("event_id").dropDuplicates(["event_id"])
    return (records.withColumn(_NEW, F.lit(False))
            .unionByName(ids.withColumn(_NEW, F.lit(True)), allowMissingColumns=True))


def stream_fact_rows(events: DataFrame, as_of: dt.datetime = AS_OF_STREAM) -> DataFrame:
    """Clean and key feed events exactly as the batch fact does a raw row.
    Keeps event_id, received_at and, for customer outputs, _customer_id."""
    carry = ["event_id", "received_at"]
    stg = staging.stg_sales(events, as_of, carry=carry)
    keyed = staging.clean_sales_with_key_text(stg, carry=carry)
    fact = star.fact_columns(keyed, as_of, extra=carry + ["customer_id"])
    return fact.withColumnRenamed("customer_id", "_customer_id")


STREAM_FACT_COLUMNS = ["event_id", "received_at"] + star.FACT_COLUMNS


class FeedStore:
    """Folders of one feed pipeline: de-duplicated events, fact rows and
    partial results, plus the streaming checkpoint."""

    def __init__(self, spark: SparkSession, source: str, name: str, base: str | None = None):
        self.spark = spark
        self.source = source
        tag = hashlib.md5(source.encode()).hexdigest()[:12]
        root = base or Warehouse(spark, "stream").location
        self.root = f"{root}/{name}_{tag}"
        # The checkpoint records what was written to this root and stays with
        # it, so a new process goes on where the last one stopped.
        self.checkpoint = f"{self.root}/_checkpoint"

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def read(self, table: str) -> DataFrame | None:
        """All stored rows, or None if no batch has stored any."""
        return _read_or_none(self.spark, self.path(table))

    def read_as(self, table: str, schema: str) -> DataFrame:
        """All stored rows of a table that may have none."""
        return self.spark.read.schema(schema).parquet(self.path(table)).drop(_BATCH)

    def earlier(self, table: str, batch_id: int) -> DataFrame | None:
        """Rows that batches before this one stored."""
        stored = self.read(table)
        return None if stored is None else stored.where(F.col(_BATCH) < batch_id).drop(_BATCH)

    def add(self, table: str, df: DataFrame, batch_id: int, partition_by: list[str] | None = None) -> DataFrame:
        """Store df as batch `batch_id` of table (replacing an earlier attempt
        of the same batch) and return it read back. Extra partition columns
        come before the batch id, so readers can prune by them."""
        rows = df.withColumn(_BATCH, F.lit(batch_id))
        _write_partitions(rows, self.path(table), (partition_by or []) + [_BATCH])
        back = self.spark.read.schema(rows.schema).parquet(self.path(table))
        return back.where(F.col(_BATCH) == batch_id).select(*df.columns)


def new_events(store: FeedStore, marked: DataFrame, batch_id: int) -> DataFrame:
    """This batch's events that no earlier batch held, each at its first
    arrival, stored as batch `batch_id` of the events table."""
    firsts = (marked.groupBy("event_id").agg(_earliest(marked, ~F.col(_NEW)).alias("r"), F.max(_NEW).alias(_NEW))
              .where(_NEW).select("r.*"))
    return store.add("events", firsts, batch_id)


def _in_months_of(df: DataFrame) -> Column:
    """Condition that a row's sale month occurs in df. A micro-batch spans a
    few months, so this is a short list, and only those months' folders of a
    table stored by month are read."""
    found = F.lit(False)
    for year, month in df.select(*MONTH).distinct().collect():
        found = found | (F.col("sale_year").eqNullSafe(F.lit(year)) & F.col("sale_month").eqNullSafe(F.lit(month)))
    return found


def _occurring(rows: DataFrame, other: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose keys (NULLs equal) occur in other."""
    same = [F.col(f"r.{k}").eqNullSafe(F.col(f"o.{k}")) for k in keys]
    return rows.alias("r").join(other.select(*keys).alias("o"), on=same, how="left_semi")


@dataclass
class MicroBatch:
    """records: all that arrived, redeliveries included. fact: the lines of
    events that arrived for the first time."""

    id: int
    records: DataFrame
    fact: DataFrame


class Outputs:
    """Marts of the stream. Each has a method that adds a micro-batch's
    partial results to those stored, and one, named current_*, that merges
    the partial results into the mart."""

    def __init__(self, store: FeedStore, as_of: dt.datetime = AS_OF_STREAM):
        self.store = store
        self.as_of = as_of

    # Monthly KPIs

    def sales_kpis(self, batch: MicroBatch) -> None:
        """Add the batch's daily category sums. A sale that an earlier batch
        has counted already (another of its lines came then) is taken off
        the batch's transactions again."""
        day = ["sale_date", *MONTH, "sale_week", "category"]
        sales = self.store.add(
            "sales", batch.fact.withColumn("category", marts.kpi_category(batch.fact)).select(*day, "sales_sk").distinct(),
            batch.id, MONTH)
        daily = marts.daily_category_sales(batch.fact).drop("avg_unit_price")
        earlier = self.store.earlier("sales", batch.id)
        if earlier is not None:
            # A sale can be stored by several batches; it counts once here.
            counted = _occurring(sales, earlier.where(_in_months_of(sales)), [*day, "sales_sk"])
            again = counted.groupBy(*day).agg((-F.count(F.lit(1))).alias("transactions"))
            daily = daily.unionByName(again, allowMissingColumns=True)
        self.store.add("daily_sales", daily, batch.id)

    def current_sales_kpis(self) -> DataFrame:
        return marts.sales_kpis_from_base(self.store.read("daily_sales"), self.as_of)

    # Store hours

    def store_hours(self, batch: MicroBatch) -> None:
        """Add the batch's store-hour sums and late events, and publish the
        hours that its records close."""
        lines = batch.fact.where(F.col("transaction_timestamp").isNotNull() & F.col("store_sk").isNotNull())
        # Clock hours are counted from the epoch, whatever the session's zone.
        hour = F.floor(F.unix_seconds("transaction_timestamp") / 3600)
        placed = (lines.withColumn("closes", hour + 1 + GRACE_HOURS)
                  .withColumns({"window_start": F.timestamp_seconds(hour * 3600),
                                "window_end": F.timestamp_seconds((hour + 1) * 3600),
                                "_late": F.col("received_at") > F.timestamp_seconds(F.col("closes") * 3600)}))
        sums = (placed.where(~F.col("_late")).groupBy("store_sk", "window_start", "window_end", "closes")
                .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast("long").alias("units"),
                     F.sum("total_amount").cast("decimal(28,2)").alias("revenue")))
        self.store.add("store_hours", sums.withColumn("closing_day", F.floor(F.col("closes") / 24)), batch.id, ["closing_day"])
        late_by = F.unix_micros("received_at") - F.unix_micros("window_end")
        self.store.add("late_events", placed.where("_late").select(
            "event_id", "store_sk", "transaction_timestamp", "received_at",
            (late_by / F.lit(1e6)).cast("double").alias("lateness_seconds")), batch.id)
        self._publish_hours(batch)

    def _publish_hours(self, batch: MicroBatch) -> None:
        """Publish each hour once: when the first record arrives after it has
        closed. Files must arrive in the order of received_at."""
        earlier = self.store.earlier("arrivals", batch.id)
        # The first record after each full hour: one row per clock hour.
        now = self.store.add("arrivals", batch.records.where("received_at is not null")
                             .groupBy(F.expr("(unix_micros(received_at) - 1) div 3600000000").alias("after"))
                             .agg(F.min("received_at").alias("first"), F.max("received_at").alias("last")), batch.id)
        seen = now if earlier is None else now.unionByName(earlier)
        before = None if earlier is None else earlier.agg(F.max("after"), F.unix_micros(F.max("last"))).first()
        first = seen.groupBy("after").agg(F.min("first").alias("published_at"))
        previous = F.lag("after").over(Window.orderBy("after"))
        closing = (first.withColumn("previous", previous).where("previous is not null")
                   .select(F.explode(F.expr("sequence(previous + 1, after)")).alias("closes"), "published_at"))
        hours = self._hour_sums(F.lit(True))
        if before is not None and before[0] is not None:
            closing = closing.where(F.unix_micros("published_at") > before[1])
            hours = self._hour_sums(F.col("closing_day") >= before[0] // 24)
        self.store.add("published_hours", hours.join(closing, "closes").select(*HOUR_COLUMNS, "published_at"), batch.id)

    def _hour_sums(self, condition: Column) -> DataFrame:
        stored = self.store.read_as("store_hours", HOUR_SUMS)
        return (stored.where(condition).groupBy("store_sk", "window_start", "window_end", "closes")
                .agg(F.sum("lines").alias("lines"), F.sum("units").alias("units"),
                     F.sum("revenue").cast("decimal(28,2)").alias("revenue")))

    def published_store_hours(self) -> DataFrame:
        """Closed hours as they were published, with the time of that."""
        return self.store.read_as("published_hours", f"{HOUR_SCHEMA}, published_at timestamp")

    def current_store_hours(self) -> DataFrame:
        """The sums of all hours over every event that was on time, also if
        its file was read after the hour had been published."""
        return self._hour_sums(F.lit(True)).select(*HOUR_COLUMNS)

    def late_events(self) -> DataFrame:
        return self.store.read_as("late_events", (
            "event_id bigint, store_sk string, transaction_timestamp timestamp, received_at timestamp, "
            "lateness_seconds double"))

    # Customers

    def customers(self, batch: MicroBatch) -> None:
        """Add the first and last sale time of the batch's customers."""
        self.store.add("customers", batch.fact.groupBy(F.col("_customer_id").alias("customer_id")).agg(
            F.min("transaction_timestamp").alias("first"), F.max("transaction_timestamp").alias("last")), batch.id)

    def current_customers(self) -> DataFrame:
        times = self.store.read("customers").select("customer_id", F.explode(F.array("first", "last")).alias("parsed_ts"))
        return star.dim_customers(times, self.as_of)

    # Transactions with several products

    def multi_item(self, batch: MicroBatch) -> None:
        """Add the products of the batch's transactions."""
        self.store.add("transaction_products", batch.fact.select(
            "customer_sk", "transaction_timestamp", "product_sk").distinct(), batch.id)

    def current_multi_item(self) -> DataFrame:
        return marts.multi_item_transactions(self.store.read("transaction_products"))

    # Products bought together

    def basket_pairs(self, batch: MicroBatch) -> None:
        """Add what the batch changes in the pair counts and in the number of
        baskets. Only the baskets that it adds lines to are read again."""
        month = {"sale_year": F.year("sale_date"), "sale_month": F.month("sale_date")}
        items = (marts.basket_items(batch.fact).withColumnRenamed("n", "added")
                 .withColumns({"before": F.lit(0).cast("long"), **month}))
        earlier = self.store.earlier("basket_items", batch.id)
        if earlier is not None:
            earlier = earlier.where(_in_months_of(items) & (F.col("added") > 0))
            known = _occurring(earlier, items, ["customer_sk", "sale_date"])
            items = items.unionByName(known.withColumn("before", F.col("added")).withColumn("added", F.lit(0).cast("long")))
        items = self.store.add("basket_items", items.groupBy("customer_sk", "sale_date", "product_sk", *MONTH).agg(
            F.sum("before").alias("before"), F.sum("added").alias("added")), batch.id, MONTH)
        self.store.add("pair_changes", marts.pair_count_changes(items), batch.id)
        new = items.groupBy("customer_sk", "sale_date").agg(F.sum("before").alias("before")).where("before = 0")
        self.store.add("basket_totals", new.agg(F.count(F.lit(1)).alias("baskets")), batch.id)

    def current_basket_pairs(self) -> DataFrame:
        changes = self.store.read_as(
            "pair_changes", "product_a string, product_b string, cooccurrence_count bigint, last_seen_date date")
        pairs = changes.groupBy("product_a", "product_b").agg(
            F.sum("cooccurrence_count").alias("cooccurrence_count"), F.max("last_seen_date").alias("last_seen_date"))
        baskets = self.store.read("basket_totals").agg(F.sum("baskets").alias("baskets")).scalar()
        return marts.pairs_with_support(pairs, baskets, self.as_of)


def run_feed(spark: SparkSession, source: str, name: str, refreshers: list[str],
             with_fact: bool = True, as_of: dt.datetime = AS_OF_STREAM,
             max_files_per_trigger: int | None = None) -> FeedStore:
    """Run the feed pipeline over every file now in `source` (a folder or
    glob of Parquet feed files), resuming from its checkpoint, then stop.
    With with_fact, new events are also cleaned and keyed into the stream
    fact; `refreshers` names the Outputs methods run after each batch."""
    store = FeedStore(spark, source, name)
    outputs = Outputs(store, as_of)
    schema = spark.read.parquet(source).schema

    def process(marked: DataFrame, batch_id: int) -> None:
        if refreshers:
            # Every further use of a batch would look its ids up again.
            marked.persist()
        try:
            events = new_events(store, marked, batch_id)
            if with_fact or refreshers:
                fact = store.add("fact", stream_fact_rows(events, as_of), batch_id, MONTH)
                records = marked.where(~F.col(_NEW)).drop(_NEW)
                for refresher in refreshers:
                    getattr(outputs, refresher)(MicroBatch(batch_id, records, fact))
        finally:
            marked.unpersist()

    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (mark_new_events(reader.parquet(source)).writeStream.foreachBatch(process)
              .option("checkpointLocation", store.checkpoint).trigger(availableNow=True))
    with _settings(spark, STATE_SETTINGS):
        query = writer.start()
    query.awaitTermination()
    return store


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings for what starts inside; a started stream keeps them."""
    before = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def land_feed(spark: SparkSession, source: str, target: str, checkpoint: str) -> DataFrame:
    """Append every received record to the landing folder exactly once
    (file sink with its commit log), then return the landed records."""
    schema = spark.read.parquet(source).schema
    query = (spark.readStream.schema(schema).parquet(source).writeStream.format("parquet")
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(target))
    query.awaitTermination()
    return spark.read.parquet(target).select(*FEED_COLUMNS)


# -- jobs over a data folder -------------------------------------------------

def _feed_source(data_dir: str) -> str:
    # A glob: a file-stream source reads folders or globs, not single files.
    return f"{data_dir}/pos_feed.parq*"


def stream_land_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    store = FeedStore(spark, _feed_source(data_dir), "land")
    return land_feed(spark, store.source, store.path("landed"), store.checkpoint)


def stream_dedupe_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    store = run_feed(spark, _feed_source(data_dir), "dedupe", [], with_fact=False)
    return spark.read.parquet(store.path("events")).select(*FEED_COLUMNS)


def stream_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    store = run_feed(spark, _feed_source(data_dir), "fact", [])
    return spark.read.parquet(store.path("fact")).select(*STREAM_FACT_COLUMNS)


def stream_sales_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return Outputs(run_feed(spark, _feed_source(data_dir), "kpis", ["sales_kpis"])).current_sales_kpis()


def stream_store_hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return Outputs(run_feed(spark, _feed_source(data_dir), "hours", ["store_hours"])).current_store_hours()


def stream_store_hourly_revenue_emitted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every closed store hour once, with the arrival that published it."""
    return Outputs(run_feed(spark, _feed_source(data_dir), "hours", ["store_hours"])).published_store_hours()


def stream_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return Outputs(run_feed(spark, _feed_source(data_dir), "hours", ["store_hours"])).late_events()


def stream_customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return Outputs(run_feed(spark, _feed_source(data_dir), "customers", ["customers"])).current_customers()


def stream_basket_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Outputs(run_feed(spark, _feed_source(data_dir), "pairs", ["basket_pairs"])).current_basket_pairs()


def stream_multi_item_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return Outputs(run_feed(spark, _feed_source(data_dir), "multi", ["multi_item"])).current_multi_item()
