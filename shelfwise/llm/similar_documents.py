"""Exact Jaccard join of documents on word shingles.

1. Every text becomes its set of distinct shingle hashes. Equal sets collapse
   to one node, so copies cost nothing further.
2. Nodes that may be similar meet through banded min-hashes: BANDS keys of
   ROWS minima each. Two sets at the threshold of 0.75 share no key with a
   probability of (1 - 0.75^4)^48, about 1e-8, and more similar ones less.
3. All nodes that share a key with the same smallest node form a group. A
   group is cut into blocks, and each pair of blocks is a tile of bounded
   size that one task joins.
4. Within a tile, only sets of compatible sizes are compared. The bit counts
   of hashed bitmaps bound the overlap from above; what passes is decided by
   exact intersection of the sorted hash arrays. Nodes already known to be
   connected are not compared again.
5. The links of all tiles are joined into connected components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.arrow_text import text_buffer, text_slices
from shelfwise.llm.components import connected_components
from shelfwise.llm.shingles import mix, shingle_hashes
from shelfwise.operators.prefilter import probably_in
from shelfwise.sources.catalog import materialize

ROWS, BANDS = 4, 48
BLOCK = 500  # documents in a block; a tile holds two


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   width: int = 5, percent: int = 75) -> DataFrame:
    """Group documents whose shingle sets are similar.

    Two documents link when 100 * |intersection| >= percent * |union|.
    Returns one row per input row: (id, n_shingles, component_id), the last
    being the smallest id reachable by links, itself included. Only the id
    and text columns are read; id must be an integer.

    A null text is empty. A text without words has no shingles and links
    with nothing. Repeated ids are separate documents under one name. A row
    without an id links with nothing and has a null component_id.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    profiles = materialize(texts.mapInArrow(
        _profiler(width), "doc long, n_shingles long, set_a long, set_b long, keys array<long>"))
    named = profiles.filter("doc is not null and n_shingles > 0")
    nodes = materialize(named.groupBy("set_a", "set_b", "n_shingles")
                        .agg(F.min("doc").alias("node"), F.first("keys").alias("keys")))
    members = materialize(_groups(nodes))
    links = _tile_links(texts, members, width, percent)
    components = connected_components(links)

    grouped = (nodes.drop("keys").join(components, "node", "left")
               .select("set_a", "set_b", "n_shingles", F.coalesce("component", "node").alias("component")))
    return (profiles.drop("keys").join(grouped, ["set_a", "set_b", "n_shingles"], "left")
            .select(F.col("doc").alias(id_col), "n_shingles",
                    F.when(F.col("doc").isNotNull(), F.coalesce("component", "doc")).alias("component_id")))


def _profiler(width: int):
    factors = mix(np.arange(1, ROWS * BANDS + 1, dtype=np.uint64)) | np.uint64(1)

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", 1 << 20):
            hashes, first = shingle_hashes(*text_buffer(batch["text"]), width)
            filled = np.flatnonzero(np.diff(first))
            keys = np.zeros((len(filled), BANDS), np.uint64)
            if len(filled):
                for i, factor in enumerate(factors):
                    smallest = np.minimum.reduceat(hashes * factor, first[filled])
                    band = keys[:, i // ROWS]
                    keys[:, i // ROWS] = mix(band + smallest + np.uint64(i + 1))
            sets = [np.unique(hashes[first[i]:first[i + 1]]) for i in range(batch.num_rows)]
            ends = np.zeros(batch.num_rows + 1, np.int32)
            ends[filled + 1] = BANDS
            yield pa.RecordBatch.from_arrays([
                batch["doc"], pa.array([len(s) for s in sets], pa.int64()),
                pa.array(np.array([s.sum() for s in sets], np.uint64).view(np.int64)),
                pa.array(np.array([mix(s).sum() for s in sets], np.uint64).view(np.int64)),
                pa.ListArray.from_arrays(pa.array(np.cumsum(ends, dtype=np.int32)), pa.array(keys.ravel().view(np.int64))),
            ], ["doc", "n_shingles", "set_a", "set_b", "keys"])
    return profile


def _groups(nodes: DataFrame) -> DataFrame:
    """(leader, node): every node together with the smallest node of each key
    that it shares with others."""
    keyed = nodes.select(F.explode("keys").alias("key"), "node")
    shared = keyed.groupBy("key").agg(F.min("node").alias("leader"), F.max("node").alias("last"))
    return (keyed.join(shared.filter("leader < last").select("key", "leader"), "key")
            .select("leader", "node").distinct())


def _tile_links(texts: DataFrame, members: DataFrame, width: int, percent: int) -> DataFrame:
    blocks = members.groupBy("leader").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    others = F.expr("filter(sequence(0, blocks - 1), i -> blocks = 1 or i != own)")
    tiles = (members.join(blocks, "leader").withColumn("own", own)
             .select("leader", "node", "own", F.explode(others).alias("other"))
             .select("leader", "node", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))
    sets = _sets_of(texts, members.select("node").distinct(), width)
    return (tiles.join(sets, "node").groupBy("leader", "low", "high")
            .applyInArrow(_tile_joiner(percent), "a long, b long"))


def _sets_of(texts: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """The sorted shingle hashes of the wanted documents."""
    def sort_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", 1 << 20):
            hashes, first = shingle_hashes(*text_buffer(batch["text"]), width)
            sets = [np.unique(hashes[a:b]).tobytes() for a, b in zip(first[:-1], first[1:])]
            yield pa.RecordBatch.from_arrays([batch["node"], pa.array(sets, pa.binary())], ["node", "hashes"])

    named = texts.select(F.col("doc").alias("node"), "text")
    likely = probably_in(named, wanted, "node").filter("likely").select("node", "text")
    return likely.mapInArrow(sort_sets, "node long, hashes binary").join(wanted, "node", "left_semi")


def _tile_joiner(percent: int):
    def join_tile(tile: pa.Table) -> pa.Table:
        nodes = tile["node"].to_numpy()
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in tile["hashes"]]
        links = link_sets(sets, percent)
        return pa.table({"a": pa.array([nodes[i] for i, _ in links], pa.int64()),
                         "b": pa.array([nodes[j] for _, j in links], pa.int64())})
    return join_tile


def link_sets(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect the given sets exactly as all similar pairs would:
    a spanning tree of each component. The sets are sorted and distinct."""
    sizes = np.array([len(s) for s in sets])
    bitmaps = _bitmaps(sets, sizes)
    waiting = np.argsort(sizes, kind="stable")
    links, queue = [], []
    while len(waiting) or queue:
        if not queue:
            queue, waiting = [waiting[0]], waiting[1:]
        pivot = queue.pop()
        near = waiting[_size_band(sizes[waiting], sizes[pivot], percent)]
        if not len(near):
            continue
        both = sizes[near] + sizes[pivot]
        apart = np.bitwise_count(bitmaps[near] ^ bitmaps[pivot]).sum(axis=1, dtype=np.int64)
        bound = (both - apart) // 2
        found = [i for i in near[100 * bound >= percent * (both - bound)]
                 if _similar(sets[pivot], sets[i], percent)]
        links += [(pivot, i) for i in found]
        queue += found
        if found:
            waiting = waiting[~np.isin(waiting, found)]
    return links


def _size_band(sizes: np.ndarray, size: int, percent: int) -> slice:
    """Of ascending sizes, those that can be similar to a set of this size."""
    return slice(np.searchsorted(100 * sizes, percent * size),
                 np.searchsorted(percent * sizes, 100 * size, side="right"))


def _bitmaps(sets: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    width = 1 << min(14, max(6, int(2 * sizes.max()).bit_length()))
    bits = np.zeros((len(sets), width), bool)
    for row, values in zip(bits, sets):
        row[values & np.uint64(width - 1)] = True
    return np.packbits(bits, axis=1).view(np.uint64)


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    if len(a) > len(b):
        a, b = b, a
    at = np.searchsorted(b, a)
    common = np.count_nonzero(b[np.minimum(at, len(b) - 1)] == a)
    return 100 * common >= percent * (len(a) + len(b) - common)
