"""Document fingerprints by one-permutation min-hashing.

Each word shingle is hashed once; the top bits of the hash choose a bin and
the smallest rest in each bin is kept. An empty bin copies the first filled
bin in a fixed random order of its own (optimal densification), so that two
texts fill it alike as often as they are similar. The lowest BITS bits of
every bin are stored; unequal bins agree by chance with probability
2^-BITS, which the likeness corrects for.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.arrow_text import text_buffer, text_slices
from shelfwise.llm.shingles import shingle_hashes

BINS, BITS = 512, 4


def _probe_ranks() -> np.ndarray:
    """For every bin (row), the place of each other bin in its order."""
    order = np.tile(np.arange(BINS, dtype=np.uint16), (BINS, 1))
    return np.random.default_rng(20240229).permuted(order, axis=1)


def fingerprint_bins(texts: pa.Array, ranks: np.ndarray, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The stored bits of every text's bins, one byte per bin, and whether
    the text has any shingle."""
    hashes, first = shingle_hashes(*text_buffer(texts), width)
    shift = np.uint64(64 - BINS.bit_length() + 1)
    row = np.repeat(np.arange(len(texts)), np.diff(first))
    empty = np.uint64(2**64 - 1)
    least = np.full(len(texts) * BINS, empty)
    np.minimum.at(least, row * BINS + (hashes >> shift).astype(np.int64), hashes & ((np.uint64(1) << shift) - np.uint64(1)))
    least = least.reshape(-1, BINS)
    filled = least != empty
    some = filled.any(axis=1)
    for i in np.flatnonzero(some & ~filled.all(axis=1)):
        full, bare = np.flatnonzero(filled[i]), np.flatnonzero(~filled[i])
        least[i, bare] = least[i, full[ranks[np.ix_(bare, full)].argmin(axis=1)]]
    return (least & np.uint64((1 << BITS) - 1)).astype(np.uint8), some


def likeness(a: np.ndarray, a_some: np.ndarray, b: np.ndarray, b_some: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity, row by row. Two texts without shingles
    are alike, one without is unlike any other."""
    chance = 2.0 ** -BITS
    estimate = np.clip(((a == b).mean(axis=1) - chance) / (1 - chance), 0, 1)
    return np.where(a_some & b_some, estimate, (a_some == b_some).astype(float))


def pack(bins: np.ndarray, some: np.ndarray) -> list[str]:
    """Fingerprints as text: base64 of the packed bits; empty without shingles."""
    packed = bins[:, ::2] << BITS | bins[:, 1::2]
    return [base64.b64encode(row.tobytes()).decode() if has else "" for row, has in zip(packed, some)]


def compare_texts(rows: DataFrame, others: tuple[str, ...] = (), id_col: str = "doc_id", text_col: str = "text",
                  width: int = 5) -> DataFrame:
    """(id, fingerprint, and for each column x of others: fingerprint_x,
    near_x): the fingerprint of every text, whole, and of further texts in the
    same row, with the estimated likeness of the text to each of these.

    A null text is empty, and an empty text has an empty fingerprint. Ids are
    carried along as they are.
    """
    ranks = _probe_ranks()
    columns = [text_col, *others]
    texts = rows.select(F.col(id_col).alias("id"), *[F.col(c).alias(f"text{i}") for i, c in enumerate(columns)])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text0", 1 << 20):
            own, *rest = [fingerprint_bins(batch[f"text{i}"], ranks, width) for i in range(len(columns))]
            found = [batch["id"], pa.array(pack(*own), pa.string())]
            for other in rest:
                found += [pa.array(pack(*other), pa.string()), pa.array(likeness(*own, *other), pa.float64())]
            yield pa.RecordBatch.from_arrays(found, names)

    names = ["id", "fingerprint", *[f"{kind}_{c}" for c in others for kind in ("fingerprint", "near")]]
    types = [rows.schema[id_col].dataType.simpleString(), "string", *["string", "double"] * len(others)]
    return (texts.mapInArrow(compare, ", ".join(f"`{name}` {kind}" for name, kind in zip(names, types)))
            .withColumnRenamed("id", id_col))
