"""Keys are moved between tasks in a short form, or made after the move. Lines
that seldom share a key are moved before they are summed."""

from __future__ import annotations

import re

from shelfwise import jobs
from shelfwise.functions.keys import shortened, spelled_out
from shelfwise.operators import marts
from shelfwise.operators.staging import RAW_COLUMNS


def test_short_keys_can_be_spelled_out(spark):
    # Made-up lines; the keys are hashes as the fact holds them.
    lines = spark.sql("select md5(cast(id as string)) as customer_sk, if(id = 3, null, md5('x')) as product_sk, id from range(4)")
    short = shortened(lines)
    assert dict(short.dtypes) == {"customer_sk": "binary", "product_sk": "binary", "id": "bigint"}
    assert [r.id for r in short.orderBy("customer_sk").collect()] == [r.id for r in lines.orderBy("customer_sk").collect()]
    assert sorted(spelled_out(short).collect(), key=repr) == sorted(lines.collect(), key=repr)


def _before_first_move(df, capsys):
    """The plan's steps below the exchange that is nearest to the input."""
    df.explain()
    return capsys.readouterr().out.split("== Physical Plan ==")[1].rsplit("Exchange hashpartitioning", 1)[1]


_FACT = ("sale_date date, sale_year int, sale_month int, sale_week int, sales_sk string, customer_sk string, product_sk string, "
         "product_category string, unit_price decimal(18,2), total_amount decimal(18,2), discount_percent decimal(18,2), quantity int")


def test_daily_sales_move_lines_before_summing(spark, capsys):
    daily = marts.daily_category_sales(spark.createDataFrame([], _FACT))
    assert "Aggregate" not in _before_first_move(daily, capsys)


def test_product_customers_move_lines_before_summing(spark, capsys):
    per_customer = marts.product_customers(spark.createDataFrame([], _FACT))
    assert "Aggregate" not in _before_first_move(per_customer, capsys)


def test_copies_of_a_line_share_its_keys(spark, sf0001, capsys):
    jobs.fact_sales_fanout(spark, sf0001).explain()
    copying = capsys.readouterr().out.split("Generate explode(array_repeat")
    assert "md5(" in copying[1] and "md5(" not in copying[0]
