"""Hard negatives for contrastive training, by joins with a threshold.

For every anchor, the positives are the rows of its own label that score
highest with it. For every positive, the negatives are the rows of other
labels that score highest within a window below the positive's score.

Rows are joined in blocks through an inverted index. For scores of at least
a threshold, a row's last dimensions need no index entries while their norm,
times that of the anchor, stays below it. Partial scores add up dimension by
dimension; pairs that cannot reach the threshold with the norms that remain
are dropped. The threshold begins high and is lowered for the anchors whose
windows are not yet full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.sources.catalog import materialize

BLOCK, ANCHOR_BLOCK = 5_000, 20_000  # rows and anchors that one task compares
TOGETHER = 256  # anchors whose partial scores are held at once
STEP = 8  # dimensions added up between two looks at what can be dropped
LEVELS = (1 / 4, 3 / 8, 1 / 2, 1)  # how far the threshold has come down from its highest


def mine_negatives(vectors: DataFrame, is_anchor, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
                   id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding") -> DataFrame:
    """The hardest negatives of every anchor and positive: (anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score), rank
    from 1.

    is_anchor is a condition that marks the anchors; all rows can be
    positives and negatives. Scores are inner products in double precision,
    exact for whole numbers while the sums stay below 2^53. Higher scores
    come first, equal ones by smaller id. A negative's score lies between
    low and high percent of the positive's, both included, so positives with
    a score below 0 have none.

    Rows without id or label, and vectors that are null, empty or hold null
    or non-finite numbers, take no part. Vectors of different lengths are
    not compared. Rows with equal ids count as one, with the highest of their
    scores; those with an anchor's id are neither its positives nor its
    negatives. An anchor without positives, and a positive without negatives,
    give no rows.
    """
    usable = F.expr("size(v) > 0 and forall(v, x -> x is not null and not isnan(x) and abs(x) < double('inf'))")
    rows = (vectors.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(label_col).alias("label"),
                           F.col(label_col).isNotNull().alias("labelled"), F.col(vector_col).cast("array<double>").alias("v"),
                           F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
            .filter("id is not null and labelled").filter(F.coalesce(usable, F.lit(False))).drop("labelled")
            .withColumn("dims", F.size("v")))
    total, anchors = rows.agg(F.count("*"), F.count_if("anchor")).first()
    blocks, anchor_blocks = max(1, -(-total // BLOCK)), max(1, -(-anchors // ANCHOR_BLOCK))

    all_scores = F.array(F.struct(F.lit(None).cast("long").alias("positive"), F.lit(-np.inf).alias("low"), F.lit(np.inf).alias("high")))
    asked = rows.filter("anchor").select("id", "label", "v", "dims", all_scores.alias("windows"))
    found = _search(rows, asked, positives, True, blocks, anchor_blocks)
    chosen = materialize(_best(found, ["anchor_id"], positives)
                         .select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")))

    window = F.struct(F.col("positive_id").alias("positive"), (F.col("positive_score") * low / 100).alias("low"),
                      (F.col("positive_score") * high / 100).alias("high"))
    windows = (chosen.filter("positive_score >= 0").groupBy(F.col("anchor_id").alias("id"))
               .agg(F.collect_list(window).alias("windows")))
    asked = rows.filter("anchor").join(windows, "id").select("id", "label", "v", "dims", "windows")
    found = _search(rows, asked, negatives, False, blocks, anchor_blocks).withColumnRenamed("positive", "positive_id")
    return (_best(found, ["anchor_id", "positive_id"], negatives).join(chosen, ["anchor_id", "positive_id"])
            .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))


def _best(found: DataFrame, keys: list[str], wanted: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return (found.groupBy(*keys, "id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= wanted))


def _search(rows: DataFrame, asked: DataFrame, wanted: int, same: bool, blocks: int, anchor_blocks: int) -> DataFrame:
    """The best rows of every block in each window of the anchors asked for:
    (anchor_id, positive, id, score)."""
    keys = ["dims", "block", "anchor_block"]

    def numbers(count: int):
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    index = rows.select("id", "label", "v", "dims", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"),
                        numbers(anchor_blocks).alias("anchor_block"))
    asked = (asked.withColumn("anchor_block", F.pmod(F.xxhash64("id"), F.lit(anchor_blocks)).cast("int"))
             .select("id", "label", "v", "windows", "dims", numbers(blocks).alias("block"), "anchor_block")
             .toDF("id", "label", "v", "windows", *("dims", "block", "anchor_block")))
    return index.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(
        _block_search(wanted, same), "anchor_id long, positive long, id long, score double")


def _block_search(wanted: int, same: bool):
    def matrix(table: pa.Table) -> np.ndarray:
        return table["v"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)

    def search(index: pa.Table, asked: pa.Table) -> pa.Table:
        rows: list[tuple] = []
        if index.num_rows and asked.num_rows:
            join = ThresholdJoin(index["id"].to_numpy(), index["label"].to_numpy(), matrix(index))
            anchors, windows = matrix(asked), asked["windows"].to_pylist()
            ids, labels = asked["id"].to_numpy(), asked["label"].to_numpy()
            for at in range(0, len(ids), TOGETHER):
                part = slice(at, at + TOGETHER)
                rows += join.fill(ids[part], labels[part], anchors[part], windows[part], wanted, same)
        columns = zip(*rows) if rows else ((), (), (), ())
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.float64())
        return pa.table([pa.array(c, t) for c, t in zip(columns, kinds)], names=["anchor_id", "positive", "id", "score"])
    return search


class ThresholdJoin:
    """One block of rows, searched for scores of at least a threshold."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        # Dimensions with large numbers come first, so that few are indexed.
        self.order = np.argsort(-(vectors ** 2).sum(axis=0), kind="stable")
        self.ids, self.labels, self.given = ids, labels, vectors
        self.vectors = np.ascontiguousarray(vectors[:, self.order])
        self.norms = _remaining_norms(self.vectors)

    def fill(self, ids: np.ndarray, labels: np.ndarray, anchors: np.ndarray, windows: list[list[dict]], wanted: int,
             same: bool) -> Iterator[tuple[int, int | None, int, float]]:
        """(anchor id, positive, row id, score) of the `wanted` best rows in
        each window, or of all if there are fewer."""
        norms = _remaining_norms(anchors[:, self.order])
        most = norms[:, 0] * self.norms[:, 0].max()
        highest = np.minimum(most, [max(w["high"] for w in own) for own in windows])
        lowest = np.maximum(-most, [min(w["low"] for w in own) for own in windows])
        slack = 1e-9 * (1 + most)
        waiting = np.flatnonzero(lowest <= most + slack)
        for level in LEVELS:
            least = highest[waiting] - (highest - lowest)[waiting] * level - slack[waiting]
            pairs = self.pairs(anchors[waiting], norms[waiting], least, ids[waiting], labels[waiting], same)
            unfilled = []
            for i, (rows, scores) in zip(waiting.tolist(), pairs):
                found = []
                for window in windows[i]:
                    start = np.searchsorted(-scores, -window["high"])
                    end = np.searchsorted(-scores, -window["low"], side="right")
                    places = range(int(start), min(int(start) + wanted, int(end)))
                    found.append([(int(ids[i]), window["positive"], int(self.ids[rows[k]]), float(scores[k])) for k in places])
                if level == LEVELS[-1] or all(len(part) == wanted for part in found):
                    yield from (row for part in found for row in part)
                else:
                    unfilled.append(i)
            waiting = np.array(unfilled, np.int64)
            if not len(waiting):
                break

    def pairs(self, anchors: np.ndarray, norms: np.ndarray, least: np.ndarray, ids: np.ndarray, labels: np.ndarray,
              same: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each anchor the rows of its own label (or of others) that score
        at least `least` with it, best first, and their scores."""
        # A row has entries for as many dimensions as its norm asks for; the
        # rows with most come first, so each dimension's entries lie together.
        with np.errstate(divide="ignore", invalid="ignore"):
            needed = np.nan_to_num(least / norms[:, 0], nan=-np.inf).min()
        entries = (self.norms[:, :-1] >= needed).sum(axis=1)
        places = np.argsort(-entries, kind="stable")
        vectors, rest, entries = self.vectors[places], self.norms[places], entries[places]
        partial = np.zeros((len(anchors), len(places)))
        alive = (labels[:, None] == self.labels[places]) == same
        alive &= ids[:, None] != self.ids[places]
        done = np.zeros(len(places), np.int64)  # dimensions added up for each row
        for start in range(0, vectors.shape[1], STEP):
            rows = int(np.searchsorted(-entries, -start, side="left"))  # those with entries from here on
            if not rows:
                break
            end = min(start + STEP, vectors.shape[1])
            partial[:, :rows] += anchors[:, self.order[start:end]] @ vectors[:rows, start:end].T
            done[:rows] = end
            alive[:, :rows] &= partial[:, :rows] + norms[:, end, None] * rest[:rows, end] >= least[:, None]
            if alive.sum() * 8 < alive.size:
                break
        # Few pairs are left, or no entries: their scores are made exactly.
        alive &= partial + norms[:, done] * rest[np.arange(len(places)), done] >= least[:, None]
        for anchor, lowest, own in zip(anchors, least, alive):
            rows = places[own]
            scores = (self.given[rows] * anchor).sum(axis=1)
            rows, scores = rows[scores >= lowest], scores[scores >= lowest]
            best = np.lexsort((self.ids[rows], -scores))
            yield rows[best], scores[best]


def _remaining_norms(vectors: np.ndarray) -> np.ndarray:
    """The norm of each vector from every dimension on, and a last column of 0."""
    squares = np.cumsum((vectors ** 2)[:, ::-1], axis=1)[:, ::-1]
    return np.sqrt(np.column_stack([squares, np.zeros(len(vectors))]))
