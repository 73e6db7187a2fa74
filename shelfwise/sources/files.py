"""File sources: read a CSV or Parquet upload as a raw table.

CSV files are read as text by all tasks at once (see csv_records), NA tokens
become NULL, and then each column takes the narrowest type that holds all its
values (bigint, double, boolean, string), decided by one distributed
aggregate over try_cast results.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from shelfwise.sources.catalog import validate_identifier
from shelfwise.sources.csv_records import read_csv

# Values read as missing in text exports (the usual CSV NA spellings).
NA_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

_NON_ALNUM_RUN = re.compile(r"[^a-z0-9]+")
_INTEGER_TEXT = r"\A[+-]?[0-9]+\z"
_NUMBER_TEXT = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_FORMATS = {".csv": "csv", ".parquet": "parquet"}


def normalize_header(name: str) -> str:
    """Strip, lower-case, turn each run outside a-z0-9 into '_', trim '_';
    an empty result becomes 'col'. 'Unit  Price' -> 'unit_price'."""
    out = _NON_ALNUM_RUN.sub("_", name.strip().lower()).strip("_")
    return out or "col"


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename every column by normalize_header; fails when two names clash."""
    seen: dict[str, str] = {}
    names = []
    for original in df.columns:
        new = normalize_header(original)
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {original!r} both normalise to {new!r}")
        seen[new] = original
        names.append(new)
    return df.toDF(*names)


def file_format(path: str) -> str:
    """'csv' or 'parquet' from the path's (case-sensitive) suffix."""
    _, ext = os.path.splitext(path.rstrip("/"))
    if ext not in _FORMATS:
        raise ValueError(f"unsupported file type {ext!r}: expected .csv or .parquet")
    return _FORMATS[ext]


def null_na_tokens(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Turn every NA token in the text columns into NULL."""
    cols = columns or df.columns
    tokens = F.array(*[F.lit(t) for t in NA_TOKENS])
    return df.select(*[
        F.when(F.array_contains(tokens, F.col(c)), F.lit(None).cast("string"))
        .otherwise(F.col(c)).alias(c) if c in cols else F.col(c)
        for c in df.columns
    ])


def infer_text_types(df: DataFrame) -> DataFrame:
    """Give each all-text column the first type that holds every non-NULL
    value: bigint (optionally signed digits within its range), double (plain
    or exponent notation), boolean (True/False), else string. Whole numbers
    beyond bigint, such as long ids, would lose digits as doubles and keep a
    column text. One aggregate job decides all columns at once."""
    whole, number, flag, text = 1, 2, 4, 8
    kinds = []
    for c in df.columns:
        v = F.col(c)
        kind = (F.when(v.isNull(), 0)
                .when(v.rlike(_INTEGER_TEXT), F.when(v.try_cast("bigint").isNotNull(), whole).otherwise(text))
                .when(v.rlike(_NUMBER_TEXT), number).when(v.isin("True", "False"), flag).otherwise(text))
        kinds.append(F.bit_or(kind))
    out = []
    for c, found in zip(df.columns, df.agg(*kinds).first()):
        v, found = F.col(c), found or 0
        if found | whole == whole:
            out.append(v.try_cast("bigint").alias(c))
        elif found | whole | number == whole | number:
            out.append(v.try_cast("double").alias(c))
        elif found == flag:
            out.append((v == F.lit("True")).alias(c))
        else:
            out.append(v.alias(c))
    return df.select(*out)


def read_export_text(df: DataFrame) -> DataFrame:
    """Prepare an all-text export already loaded as a DataFrame: normalise
    headers and null the NA tokens (values stay text)."""
    return null_na_tokens(normalize_headers(df))


def scan_upload(spark: SparkSession, path: str) -> DataFrame:
    """The columns of a .csv file (as text) or a .parquet file as they are.
    Fails on another suffix or a missing path."""
    read = {"csv": lambda: read_csv(spark, path), "parquet": lambda: spark.read.parquet(path)}[file_format(path)]
    try:
        return read()
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            raise FileNotFoundError(path) from exc
        raise


def scan_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a .csv or .parquet upload with normalised headers; CSV values are
    typed after NA tokens are nulled."""
    columns = scan_upload(spark, path)
    if file_format(path) == "parquet":
        return normalize_headers(columns)
    return infer_text_types(read_export_text(columns))


def spread_input(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has task
    slots (a small single-row-group file) over all slots, so the per-row
    parsing that follows runs in parallel. Large inputs already arrive in
    many splits and pass through without a shuffle."""
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
