"""Allow and block rules for hosts and paths, applied by a sorted sweep.

Written with its labels reversed ("org.example."), a host stands directly
before its subdomains in text order, so each rule's host covers an interval
of keys, and intervals either nest or do not touch. URLs and rules are dealt
out together by key ranges and sorted; one pass over each range keeps a stack
of the intervals that are open at the current key.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

RANGE_ROWS = 200_000  # URLs in one key range, about


def split_url(url) -> tuple:
    """(host, path) columns of a URL column. The host is what follows the
    first "://", with A-Z in lower case, up to "/", "?" or "#"; the path goes
    from there to "?" or "#". Both are empty if url is null or has no "://"."""
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring(url, instr(url, '://') + 3)"))
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower, F.lit("")), F.coalesce(path, F.lit(""))


def _key(host):
    """The host's labels in reverse, each followed by a dot; empty for an empty host."""
    return F.when(host == "", F.lit("")).otherwise(
        F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit(".")))


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
               default: str = "allow", range_rows: int = RANGE_ROWS) -> DataFrame:
    """(id, host, path, rule, verdict) for every URL.

    rules has the text columns host, path and verdict. A rule fits its host
    and all subdomains if the URL's path starts with the rule's path. Of the
    rules that fit, the one with the longest host wins, then the longest
    path; of repeated rules with different verdicts, the verdict first in
    text order. `rule` is its host and path. Where none fits, rule is null
    and the verdict is `default`. Rules with a null or empty host are ignored;
    a null rule path is empty. Ids are carried along, null or repeated.
    """
    host, path = split_url(F.col("url"))
    urls = (pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"))
            .select("id", host.alias("host"), path.alias("path")).withColumn("key", _key(F.col("host"))))
    rules = (rules.filter("host != ''").select("host", F.coalesce("path", F.lit("")).alias("path"), "verdict")
             .withColumn("key", _key(F.col("host"))))
    ranges = max(1, -(-urls.count() // range_rows))
    bounds = _range_bounds(urls, ranges)

    def ranges_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A URL goes to the range of its key. A key so frequent that it fills
        several ranges is spread over them. A rule goes to each range that its
        interval touches."""
        for batch in batches:
            rows = []
            for i, (key, spread, is_url) in enumerate(zip(*(batch[c].to_pylist() for c in ("key", "spread", "is_url")))):
                low = bisect_left(bounds, key)
                high = bisect_right(bounds, key if is_url else key + "\U0010ffff")
                rows += [(i, low + spread % (high - low + 1))] if is_url else [(i, r) for r in range(low, high + 1)]
            taken = batch.take(pa.array([i for i, _ in rows], pa.int64()))
            yield pa.RecordBatch.from_arrays([*taken.columns, pa.array([r for _, r in rows], pa.int32())],
                                             [*batch.schema.names, "range"])

    both = (urls.withColumn("spread", F.pmod(F.xxhash64("id", "path"), F.lit(1 << 30))).withColumn("is_url", F.lit(True))
            .unionByName(rules.withColumn("is_url", F.lit(False)), allowMissingColumns=True))
    dealt = (both.mapInArrow(ranges_of, T.StructType([*both.schema, T.StructField("range", T.IntegerType())]))
             .repartition(ranges, "range").sortWithinPartitions("range", "key", "is_url", F.desc("verdict")))
    kind = pages.schema[id_col].dataType.simpleString()
    return (dealt.mapInArrow(_sweeper(default), f"id {kind}, host string, path string, rule string, verdict string")
            .withColumnRenamed("id", id_col))


def _range_bounds(urls: DataFrame, ranges: int) -> list[str]:
    """Keys that cut a sample of the URLs into equal parts. They only balance
    the work; any bounds give the same result."""
    if ranges == 1:
        return []
    per_range = 50
    sample = sorted(row[0] for row in urls.select("key").orderBy(F.xxhash64("id", "key", "path"))
                    .limit(per_range * ranges).collect())
    return sample[per_range::per_range][:ranges - 1]


def _sweeper(default: str):
    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stack: list[tuple[str, str, dict[str, str]]] = []  # (key, host, verdict by path) of open intervals
        current = None
        for batch in batches:
            out = []
            for row in zip(*(batch[c].to_pylist() for c in ("range", "key", "is_url", "id", "host", "path", "verdict"))):
                key_range, key, is_url, page, host, path, verdict = row
                if key_range != current:
                    current, stack = key_range, []
                while stack and not key.startswith(stack[-1][0]):
                    stack.pop()
                if is_url:
                    out.append((page, host, path, *_longest(stack, path, default)))
                    continue
                if not stack or stack[-1][0] != key:
                    stack.append((key, host, {}))
                stack[-1][2][path] = verdict
            columns = zip(*out) if out else [[]] * 5
            kinds = (batch["id"].type, *[pa.string()] * 4)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["id", "host", "path", "rule", "verdict"])
    return sweep


def _longest(stack: list, path: str, default: str) -> tuple[str | None, str]:
    for _, host, verdicts in reversed(stack):
        for length in sorted({len(p) for p in verdicts if len(p) <= len(path)}, reverse=True):
            if path[:length] in verdicts:
                return host + path[:length], verdicts[path[:length]]
    return None, default
