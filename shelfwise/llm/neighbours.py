"""Nearest vectors by inner product, found in forests of hash prefixes.

Every tree gives a vector a long string of bits, the signs of its products
with random directions, and keeps the strings sorted. A query first finds the
vectors with the longest prefix in common with its own string, in all trees.
Then all trees shorten the prefix together, bit by bit, until enough vectors
have been met; those are compared exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TREES, DEPTH = 100, 24
SHARE = 0.55
LEAST = 100  # vectors met for each neighbour asked for, at least
BLOCK, QUERY_BLOCK = 20_000, 5_000
BAND = 1.05  # longest to shortest vector of a block


def nearest(vectors: DataFrame, is_query, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
            share: float = SHARE) -> DataFrame:
    """The k vectors with the largest inner product with each query.

    is_query is a condition that marks the query rows; candidates are all rows
    but the query's own. Returns (query_id, rank, id, score), rank from 1,
    equal scores by smaller id. Vectors are dealt out in blocks of nearly
    equal length with a forest each, since prefixes tell large inner products
    apart only among those; in every block a query meets at least LEAST * k vectors and `share`
    times the block's number more, repeats among the trees included. The
    higher the share, the higher the recall.

    Rows without id, and vectors that are null, empty or zero or that hold
    null or non-finite numbers, take no part. Vectors of different lengths
    are not compared. Repeated ids count as one row's own.
    """
    usable = F.expr("size(v) > 0 and forall(v, x -> x is not null and not isnan(x) and abs(x) < double('inf')) "
                    "and exists(v, x -> x != 0)")
    rows = (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"),
                           F.coalesce(is_query, F.lit(False)).alias("query"))
            .filter("id is not null").filter(F.coalesce(usable, F.lit(False))).withColumn("dims", F.size("v")))
    square = F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x)
    length = F.log(F.greatest(F.least(square, F.lit(1e300)), F.lit(1e-300))) / 2
    rows = rows.withColumn("band", F.round(length / math.log(BAND)).cast("int"))
    counts = rows.groupBy("dims", "band").agg(F.count("*"), F.count_if("query")).collect()
    sizes = vectors.sparkSession.createDataFrame([(dims, band, -(-total // BLOCK)) for dims, band, total, _ in counts],
                                                 "dims int, band int, blocks int")
    query_blocks = max(1, -(-sum(row[3] for row in counts) // QUERY_BLOCK))

    keys = ["dims", "band", "block", "query_block"]
    numbers = F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)))
    index = (rows.join(F.broadcast(sizes), ["dims", "band"])
             .select("id", "v", "dims", "band", F.pmod(F.xxhash64("id"), "blocks").cast("int").alias("block"),
                     numbers.alias("query_block")))
    every = sizes.select("dims", "band", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    asked = (rows.filter("query").drop("band").join(F.broadcast(every), "dims")
             .withColumn("query_block", F.pmod(F.xxhash64("id"), F.lit(query_blocks)).cast("int"))
             .select("id", "v", *keys).toDF("id", "v", *keys))  # columns of its own beside the index's
    found = index.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(
        _search(k, share), "query_id long, id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))


def _search(k: int, share: float):
    def matrix(table: pa.Table) -> np.ndarray:
        return table["v"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)

    def search(index: pa.Table, asked: pa.Table) -> pa.Table:
        rows = []
        if index.num_rows and asked.num_rows:
            order = np.argsort(index["id"].to_numpy(), kind="stable")
            ids, vectors = index["id"].to_numpy()[order], matrix(index)[order]
            queries = matrix(asked)
            forest = Forest(vectors)
            for query_id, query, near in zip(asked["id"].to_numpy(), queries, forest.candidates(queries, LEAST * k + share * len(ids))):
                near = near[ids[near] != query_id]
                best = _top(vectors, query, near, k)
                rows += [(query_id, ids[i], score) for i, score in best]
        columns = zip(*rows) if rows else ((), (), ())
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))],
                        names=["query_id", "id", "score"])
    return search


def _top(vectors: np.ndarray, query: np.ndarray, near: np.ndarray, k: int) -> list[tuple[int, float]]:
    """The k best of the rows `near`, which ascend by id."""
    scores = vectors[near] @ query
    if len(near) > k:
        least = np.partition(scores, len(near) - k)[len(near) - k]
        near = near[scores >= least - 1e-9 * (1 + abs(least))]
    scores = (vectors[near] * query).sum(axis=1)  # the same for equal vectors
    best = np.argsort(-scores, kind="stable")[:k]
    return list(zip(near[best].tolist(), scores[best].tolist()))


class Forest:
    """Sorted hash strings of the same vectors in many trees."""

    def __init__(self, vectors: np.ndarray, trees: int = TREES, depth: int = DEPTH):
        self.directions = np.random.default_rng(97).standard_normal((trees, vectors.shape[1] + 1, depth))
        self.depth = depth
        # One more component makes all lengths equal, so that the largest
        # inner product is also the smallest angle.
        squares = (vectors ** 2).sum(axis=1)
        self.size = len(vectors)
        self.strings, self.order = [], []
        for strings in self._strings(vectors, np.sqrt(np.maximum(squares.max() - squares, 0))):
            order = np.argsort(strings, kind="stable")
            self.strings.append(strings[order])
            self.order.append(order)

    def _strings(self, vectors: np.ndarray, extra: np.ndarray):
        bits = 1 << np.arange(self.depth)[::-1]
        extended = np.column_stack([vectors, extra])
        for directions in self.directions:
            yield (extended @ directions > 0) @ bits

    def candidates(self, queries: np.ndarray, wanted: float):
        """For each query, the rows that share the longest prefixes with it:
        `wanted` over all trees, or more where prefixes tie."""
        strings = list(self._strings(queries, np.zeros(len(queries))))
        low = np.zeros((len(queries), len(strings)), np.int64)
        high = np.zeros_like(low)
        waiting = np.arange(len(queries))
        for cut in range(self.depth + 1):  # bits left off at the end
            for tree, (own, index) in enumerate(zip(strings, self.strings)):
                start = own[waiting] >> cut << cut
                low[waiting, tree] = np.searchsorted(index, start)
                high[waiting, tree] = np.searchsorted(index, start + (1 << cut))
            waiting = waiting[(high[waiting] - low[waiting]).sum(axis=1) < wanted]
            if not len(waiting):
                break
        for starts, ends in zip(low, high):
            met = np.zeros(self.size, bool)
            for order, a, b in zip(self.order, starts, ends):
                met[order[a:b]] = True
            yield np.flatnonzero(met)
