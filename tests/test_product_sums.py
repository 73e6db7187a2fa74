"""How the sums of products are computed."""

from __future__ import annotations

from shelfwise import jobs
from shelfwise.operators import marts


def test_products_are_summed_without_sorting_lines(spark, sf0001, capsys):
    marts.product_sales(jobs.build_fact(spark, sf0001)).explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and "SortAggregate" not in plan
