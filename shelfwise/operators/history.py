"""Versions of each customer's segment and activity, with their validity."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.staging import as_of_literal

VERSION = ["customer_sk", "customer_id", "customer_segment", "is_active"]


def with_refresh(history: DataFrame | None, assigned: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The history after a refresh that assigned these segments: a version
    ends where the segment or the flag differs, and the next one starts there.

    What the history holds from as_of on is taken back first, so a refresh can
    be repeated. Customers that a refresh leaves out keep their version."""
    now = as_of_literal(as_of)
    new = assigned.select(*VERSION)
    if history is not None:
        before = history.where(F.col("valid_from") < now).withColumn(
            "valid_to", F.when(F.col("valid_to") < now, F.col("valid_to")))
        latest = before.where(F.col("valid_to").isNull())
        same = F.col("o.customer_sk") == F.col("n.customer_sk")
        for column in ["customer_segment", "is_active"]:
            same = same & F.col(f"o.{column}").eqNullSafe(F.col(f"n.{column}"))
        differs = (latest.alias("o").join(new.alias("n"), F.col("o.customer_sk") == F.col("n.customer_sk"))
                   .where(~same).select("o.customer_sk", now.alias("ended")))
        ended = (latest.join(differs, "customer_sk", "left").withColumn("valid_to", F.col("ended")).drop("ended"))
        added = new.alias("n").join(latest.alias("o"), same, "left_anti")
        kept = before.where(F.col("valid_to").isNotNull()).unionByName(ended)
    else:
        kept, added = None, new
    added = added.select(*VERSION, now.alias("valid_from"), F.lit(None).cast("timestamp").alias("valid_to"))
    return added if kept is None else kept.select(*added.columns).unionByName(added)
