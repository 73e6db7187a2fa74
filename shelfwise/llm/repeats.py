"""Removal of passages that occur more than once in a collection of texts.

A passage is any run of `length` bytes. Comparing all of them would move many
times the input, so each is represented by the smallest hash of the GRAM-byte
runs within it: equal passages have equal representatives.

1. Neighbouring passages with the same representative form a run, a single
   row: its place, the representative and a hash of all its bytes.
2. Runs whose representative occurs once in all texts hold nothing repeated.
   Runs that agree with another in all their bytes are repeated throughout.
3. Only what is left, mostly runs at the edges of repeated text, is compared
   passage by passage through 64-bit hashes.

All counts are grouped sums and joins, so text that a large part of the
documents share is never gathered in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.arrow_text import text_buffer, text_slices
from shelfwise.llm.shingles import RollingHash, mix
from shelfwise.operators.prefilter import probably_in
from shelfwise.sources.catalog import materialize

CHUNK = 1 << 19  # passages looked at together


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   length: int = 400, keep_one: bool = False) -> DataFrame:
    """Remove every byte covered by a run of `length` bytes that also starts
    anywhere else in the table, in the same text included.

    With keep_one, one of the places where such a run starts is not a reason
    to remove it, so the table keeps a copy of each passage, and characters
    are removed whole or not at all. Which place it is depends on the texts
    and ids alone; rows equal in both have it at the same place.

    Returns a row for each input row: (id, n_bytes, n_removed, n_spans, kept),
    where kept holds the remaining UTF-8 bytes (a span may end within a
    character) and n_spans counts the maximal removed runs. A null text is
    empty. Rows with equal ids are separate documents, and equal texts are
    repeats of each other; ids may be null.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.xxhash64(id_col, text).alias("doc"))
    spans = materialize(repeated_spans(texts.select("doc", "text"), length, keep_one)
                        .groupBy("doc").agg(F.collect_set(F.struct("start", "end")).alias("spans")))
    marked = probably_in(texts, spans, "doc")
    cut = marked.filter("likely").drop("likely").join(spans, "doc", "left")
    whole = marked.filter("not likely").drop("likely").withColumn("spans", F.lit(None).cast(spans.schema["spans"].dataType))
    kind = docs.schema[id_col].dataType.simpleString()
    return (cut.unionByName(whole).select("id", "text", "spans")
            .mapInArrow(_cutter(keep_one), f"id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
            .withColumnRenamed("id", id_col))


def repeated_spans(texts: DataFrame, length: int = 400, keep_one: bool = False) -> DataFrame:
    """(doc, start, end) byte ranges whose union is all repeated text, or with
    keep_one all but the first place of each passage. texts holds (doc, text);
    texts under one doc number must be equal."""
    runs = materialize(texts.mapInArrow(
        _run_finder(length), "doc long, start int, passages int, least long, content long, loops boolean"))
    groups = materialize(
        runs.groupBy("least").agg(F.count("*").alias("n"), F.min("content").alias("low"), F.max("content").alias("high"),
                                  F.max("loops").alias("loops"), F.min(F.struct("doc", "start")).alias("top"))
        .filter("n > 1 or loops").select("least", F.expr("low < high or loops").alias("mixed"), "top"))
    shared = materialize(probably_in(runs, groups, "least").filter("likely").drop("likely").join(groups, "least"))

    mixed = shared.filter("mixed")
    contents = mixed.groupBy("least", "content").agg(
        F.count("*").alias("n"), F.min(F.struct("doc", "start")).alias("first"))
    mixed = mixed.join(contents, ["least", "content"])
    alike, copied = shared.filter("not mixed"), mixed.filter("n > 1")
    if keep_one:
        alike, copied = (rows.filter(F.struct("doc", "start") != F.col(first)) for rows, first in ((alike, "top"), (copied, "first")))
    throughout = alike.select("doc", "start", "passages").union(copied.select("doc", "start", "passages"))

    # One run for each distinct content stands for all its copies.
    compared = (mixed.filter("first.doc = doc and first.start = start").dropDuplicates(["least", "content"])
                .groupBy("doc").agg(F.collect_list(F.struct("start", "passages", ((F.col("n") == 1) | keep_one).alias("open"))).alias("runs")))
    compared = materialize(compared)
    some = probably_in(texts, compared, "doc").filter("likely").drop("likely")
    passages = materialize(some.join(compared, "doc").select("doc", "text", "runs")
                           .mapInArrow(_passage_hasher(length), "hash long, doc long, start int, open boolean"))
    repeated = passages.groupBy("hash").agg(F.count("*").alias("n"), F.min(F.struct("doc", "start")).alias("first")).filter("n > 1")
    partly = passages.filter("open").join(repeated, "hash")
    if keep_one:
        partly = partly.filter(F.struct("doc", "start") != F.col("first"))
    return (throughout.select("doc", "start", (F.col("start") + F.col("passages") + length - 1).alias("end"))
            .union(_joined(partly, length)))


def _joined(passages: DataFrame, length: int) -> DataFrame:
    """Passages of one document that start next to each other, as one range."""
    block = F.col("start") - F.pmod("start", F.lit(64))
    return (passages.groupBy("doc", block.alias("block"))
            .agg(F.array_sort(F.collect_set("start")).alias("starts"))
            .select("doc", F.explode(F.expr(
                "filter(transform(starts, (s, i) -> if(i = 0 or starts[i - 1] < s - 1, struct(s as start, "
                f"element_at(filter(starts, (e, j) -> e - s = j - i), -1) + {length} as end), null)), x -> x is not null)"
            )).alias("range")).select("doc", "range.start", "range.end"))


def find_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of passages with one representative in the texts of a buffer:
    arrays of text number, start in the text, number of passages,
    representative, content hash, and whether passages may repeat inside."""
    gram = length * 5 // 8
    inside = length - gram + 1  # grams in a passage
    for low in range(0, max(0, len(data) - length + 1), CHUNK):
        rolling = RollingHash(data[low:low + CHUNK + length - 1])
        grams = rolling.all(gram)
        least = _sliding(np.minimum, grams, inside)
        starts = np.arange(low, low + len(least))
        text = np.searchsorted(offsets, starts, side="right") - 1
        whole = starts + length <= offsets[text + 1]
        new = np.ones(len(least), bool)
        new[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1]) | ~whole[:-1]
        first = np.flatnonzero(new & whole)
        if not len(first):
            continue
        stop = np.append(first[1:], len(least))
        stop = np.minimum(stop, offsets[text[first] + 1] - length + 1 - low)
        # A passage can recur within its run only if the representative does.
        margin = np.zeros(inside - 1, np.uint64)
        highest = _sliding(np.maximum, np.concatenate([margin, np.where(whole, least, 0), margin]), inside)
        chosen = np.flatnonzero(highest == grams)
        twice = np.zeros(len(grams) + 1, np.int64)
        close = (grams[chosen[1:]] == grams[chosen[:-1]]) & (np.diff(chosen) < inside)
        twice[chosen[1:][close] + 1] = 1
        twice = np.cumsum(twice)
        yield (text[first], first + low - offsets[text[first]], stop - first, least[first],
               rolling.between(first, stop - 1 + length), twice[stop + inside - 1] > twice[first])


def _sliding(extreme: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The extreme of every `width` neighbouring values: of the end of one
    block and the beginning of the next."""
    size = -(-len(values) // width) * width
    blocks = np.full(size, values[-1])
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = extreme.accumulate(blocks, axis=1).ravel()
    behind = extreme.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return extreme(behind[:n], ahead[width - 1:width - 1 + n])


def _run_finder(length: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc", "start", "passages", "least", "content", "loops"]
        for batch in text_slices(batches, "text", CHUNK):
            docs = batch["doc"].to_numpy()
            for text, start, passages, least, content, loops in find_runs(*text_buffer(batch["text"]), length):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(docs[text]), pa.array(start.astype(np.int32)), pa.array(passages.astype(np.int32)),
                     pa.array(least.view(np.int64)), pa.array(content.view(np.int64)), pa.array(loops)], names)
    return find


def _passage_hasher(length: int):
    def hash_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", CHUNK):
            data, offsets = text_buffer(batch["text"])
            for doc, runs, low in zip(batch["doc"].to_pylist(), batch["runs"].to_pylist(), offsets):
                for run in runs:
                    for at in range(run["start"], run["start"] + run["passages"], CHUNK):
                        n = min(CHUNK, run["start"] + run["passages"] - at)
                        hashes = RollingHash(data[low + at:low + at + n + length - 1]).all(length)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(hashes.view(np.int64)), pa.array(np.full(n, doc)),
                             pa.array(np.arange(at, at + n, dtype=np.int32)), pa.array(np.full(n, run["open"]))],
                            ["hash", "doc", "start", "open"])
    return hash_passages


def _cutter(whole_characters: bool):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            data, offsets = text_buffer(batch["text"])
            rows = []
            for spans, low, high in zip(batch["spans"].to_pylist(), offsets[:-1], offsets[1:]):
                text, kept, end, count = data[low:high].tobytes(), [], 0, 0
                for start, stop in _joined_spans(spans or ()):
                    if whole_characters:
                        start, stop = _next_character(text, start), _own_character(text, stop)
                    if start < stop:
                        kept.append(text[end:start])
                        count, end = count + 1, stop
                kept = b"".join([*kept, text[end:]])
                rows.append((len(text), len(text) - len(kept), count, kept))
            sizes, removed, counts, kept = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], *(pa.array(c, pa.int64()) for c in (sizes, removed, counts)), pa.array(kept, pa.binary())],
                ["id", "n_bytes", "n_removed", "n_spans", "kept"])
    return cut


def _joined_spans(spans: list[dict]) -> list[list[int]]:
    joined: list[list[int]] = []
    for start, stop in sorted((s["start"], s["end"]) for s in spans):
        if joined and start <= joined[-1][1]:
            joined[-1][1] = max(joined[-1][1], stop)
        else:
            joined.append([start, stop])
    return joined


def _next_character(text: bytes, at: int) -> int:
    """The first place from `at` on where a character begins."""
    while at < len(text) and text[at] & 0xC0 == 0x80:
        at += 1
    return at


def _own_character(text: bytes, at: int) -> int:
    """Where the character that `at` lies in begins."""
    while at < len(text) and text[at] & 0xC0 == 0x80:
        at -= 1
    return at
