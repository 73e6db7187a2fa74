"""Leaving out most rows that have no partner before a join moves them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 23


def probably_in(rows: DataFrame, keys: DataFrame, key: str, bits: int = BITS) -> DataFrame:
    """rows with a boolean column `likely`: true wherever the key occurs in
    keys, and for few others. The keys are hashed into a bitmap that is
    broadcast as at most bits / 64 rows, whatever their number; with very
    many keys it leaves out less but is never wrong."""
    bit = F.pmod(F.xxhash64(key), F.lit(bits))
    bitmap = (keys.select(bit.alias("_bit")).groupBy(F.shiftright("_bit", 6).alias("_word"))
              .agg(F.expr("bit_or(shiftleft(1L, cast(_bit % 64 as int)))").alias("_bits")))
    return (rows.withColumn("_bit", bit).withColumn("_word", F.shiftright("_bit", 6))
            .join(F.broadcast(bitmap), "_word", "left")
            .withColumn("likely", F.coalesce(F.expr("getbit(_bits, cast(_bit % 64 as int)) = 1"), F.lit(False)))
            .drop("_bit", "_word", "_bits"))
