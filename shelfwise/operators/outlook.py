"""What customers bring back, and what they and the product categories will
probably do next. Forecasts learn only from lines before their date."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def returns_with_purchases(fact: DataFrame) -> DataFrame:
    """Every returned line (quantity below 0) with the time of the customer's
    latest purchase of that product up to then, in any store, and the
    calendar days between them. Both are NULL if there is none, or if the
    return lacks its customer, product or time."""
    pair, time = ["customer_sk", "product_sk"], "transaction_timestamp"
    returns = fact.where(F.col("quantity") < 0).select(*pair, "store_sk", time, "quantity", "total_amount")
    known = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in [*pair, time]])
    # Repeated purchases in one minute are one row before they are sorted.
    bought = fact.where((F.col("quantity") > 0) & known).select(*pair, time).distinct().withColumn("bought", F.col(time))
    # The window's range takes in purchases of the return's own time.
    latest = F.max("bought").over(Window.partitionBy(*pair).orderBy(time))
    matched = (returns.where(known).unionByName(bought, allowMissingColumns=True)
               .withColumn("purchased_at", latest).where(F.col("quantity") < 0).drop("bought"))
    unmatched = returns.where(~known).withColumn("purchased_at", F.lit(None).cast("timestamp"))
    day = 86400
    return matched.unionByName(unmatched).withColumn("days_to_return", (
        F.floor(F.unix_seconds(time) / day) - F.floor(F.unix_seconds("purchased_at") / day)).cast("int"))


def category_unit_forecast(fact: DataFrame, dates: list[dt.date], known_until: dt.date, weeks: int = 8,
                           history_weeks: int = 26) -> DataFrame:
    """Units that each product category will sell in each of the `weeks`
    weeks from each date: the weekly mean of the history_weeks weeks before
    it, or of as many as the category has been on sale. actual_units are the
    units sold, NULL for a date whose weeks are not over by known_until."""
    daily = (fact.where(F.col("product_category").isNotNull() & F.col("sale_date").isNotNull())
             .groupBy("product_category", "sale_date").agg(F.sum("quantity").alias("units")))
    dated = (daily.withColumn("forecast_date", F.explode(F.array(*map(F.lit, dates))))
             .withColumn("week", F.floor(F.date_diff("sale_date", "forecast_date") / 7)))
    recent = F.sum(F.when(F.col("week").between(-history_weeks, -1), F.col("units")))
    sold = [F.coalesce(F.sum(F.when(F.col("week") == k, F.col("units"))), F.lit(0)).cast("long") for k in range(weeks)]
    per = dated.groupBy("forecast_date", "product_category").agg(
        F.min("week").alias("first"), recent.alias("recent"), F.array(*sold).alias("sold")).where("first < 0")
    over = F.date_add("forecast_date", 7 * weeks) <= F.lit(known_until)
    return per.select(
        "forecast_date", "product_category",
        F.coalesce(F.col("recent") / F.least(-F.col("first"), F.lit(history_weeks)), F.lit(0.0)).alias("forecast_units"),
        over.alias("over"), F.posexplode("sold").alias("at", "units")).select(
        "forecast_date", "product_category", (F.col("at") + 1).alias("week"), "forecast_units",
        F.when(F.col("over"), F.col("units")).alias("actual_units"))


HABITS = ["recency", "recent_days", "all_days", "rate"]


def customer_habits(days: DataFrame, date: dt.date, period: int) -> DataFrame:
    """What is known of each customer before a date, from one row per customer
    and day with sales, and whether the customer buys in the period from it."""
    age = F.date_diff(F.lit(date), F.col("sale_date"))
    per = days.groupBy("customer_sk").agg(
        F.min(F.when(age > 0, age)).alias("last"), F.max(age).alias("first"),
        F.count_if(age.between(1, period)).alias("recent"), F.count_if(age > 0).alias("all"),
        F.max(age.between(1 - period, 0)).alias("active")).where(F.col("last").isNotNull())
    return per.select("customer_sk", "active", F.log1p("last").alias("recency"), F.log1p("recent").alias("recent_days"),
                      F.log1p("all").alias("all_days"), F.log(F.col("all") / (F.col("first") + period)).alias("rate"))


def activity_scores(fact: DataFrame, dates: list[dt.date], known_until: dt.date, period: int = 90) -> DataFrame:
    """How likely each customer is to buy within `period` days of each date.

    For every date, a logistic regression learns from the period before it:
    from what was known at that period's start, and who bought during it.
    Without any earlier customer to learn from, the probability is 0.5.
    was_active is the outcome, NULL if the period is not over by known_until."""
    days = (fact.where(F.col("customer_sk").isNotNull() & F.col("sale_date").isNotNull())
            .select("customer_sk", "sale_date").distinct())
    scored = []
    for date in dates:
        past = customer_habits(days, date - dt.timedelta(period), period).withColumn("label", F.col("active").cast("double"))
        now = customer_habits(days, date, period)
        if past.isEmpty():
            found = now.withColumn("p_active", F.lit(0.5))
        else:
            model = Pipeline(stages=[VectorAssembler(inputCols=HABITS, outputCol="features"),
                                     LogisticRegression(regParam=1e-3)]).fit(past).stages[-1]
            # As a column expression, scoring sends no part of the model to the tasks.
            log_odds = reduce(lambda total, term: total + term, [
                F.lit(float(weight)) * F.col(habit) for weight, habit in zip(model.coefficients, HABITS)], F.lit(float(model.intercept)))
            found = now.withColumn("p_active", 1 / (1 + F.exp(-log_odds)))
        over = date + dt.timedelta(period) <= known_until
        scored.append(found.select(F.lit(date).alias("score_date"), "customer_sk", "p_active",
                                   (F.col("active") if over else F.lit(None).cast("boolean")).alias("was_active")))
    return reduce(DataFrame.unionByName, scored)
