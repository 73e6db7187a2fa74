"""Code that Spark generates for the cleaning of sale lines."""

from __future__ import annotations

import re

from shelfwise import jobs

COMPILED = 8000  # bytes of a method up to which the JVM compiles it


def test_generated_methods_are_short_enough_to_be_compiled(spark, sf0001, capsys):
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # else the code is not known before a run
    try:
        jobs.build_fact(spark, sf0001).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= COMPILED
