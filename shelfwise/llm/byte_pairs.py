"""Byte-level BPE encoding and decoding in time linear in the text.

Merging pair by pair is replaced by a search over whole tokens. An automaton
over the vocabulary (bytes mapped to the Latin-1 characters of the same
number) gives the longest token at each place. The encoder goes on with the
longest one that stays apart from the token before it, takes shorter ones if
none does, and steps back where no token fits. Two tokens stay apart if BPE,
run on their joined bytes, ends with just these two; that is remembered per
pair. A sequence in which all neighbours stay apart is the one BPE produces.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.arrow_text import text_slices
from shelfwise.llm.memo import Memo

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> dict[str, int]:
    """The vocabulary of a rank file: each token's bytes as Latin-1 text, with its id."""
    with open(path, "rb") as file:
        return {base64.b64decode(token).decode("latin-1"): int(rank)
                for token, rank in (line.split() for line in file if line.strip())}


def encode_documents(docs: DataFrame, ranks: dict[str, int], id_col: str = "doc_id",
                     text_col: str = "text", split_pattern: str = SPLIT_PATTERN) -> DataFrame:
    """(id, ids array<int>) for every whole text; a null or empty text has no
    ids. Each match of split_pattern is encoded separately. Ids are carried
    along as they are, null or repeated."""
    state = docs.sparkSession.sparkContext.broadcast({"ranks": ranks})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "runs" not in state.value:
            state.value["runs"] = run_encoder(state.value["ranks"], split_pattern)
        runs = state.value["runs"]
        for batch in text_slices(batches, "text"):
            ids = [b"".join(map(runs.__getitem__, split_runs(text or ""))) for text in batch["text"].to_pylist()]
            ends = np.cumsum([0, *map(len, ids)]) // 4
            values = pa.array(np.frombuffer(b"".join(ids), np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch["doc"], pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), values)], ["doc", "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
            .mapInArrow(encode, f"doc {kind}, ids array<int>").withColumnRenamed("doc", id_col))


def decode_documents(encoded: DataFrame, ranks: dict[str, int], ids_col: str = "ids",
                     bytes_col: str = "bytes") -> DataFrame:
    """Replace the ids column by the bytes that the ids stand for. Null ids
    give no bytes; an id outside the vocabulary fails the job."""
    state = encoded.sparkSession.sparkContext.broadcast({"ranks": ranks})
    others = [c for c in encoded.columns if c != ids_col]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = state.value.setdefault(
            "tokens", {rank: token.encode("latin-1") for token, rank in state.value["ranks"].items()})
        for batch in batches:
            texts = [b"".join(map(tokens.__getitem__, ids.values.to_numpy().tolist())) if ids.is_valid else b""
                     for ids in batch[ids_col]]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in others), pa.array(texts, pa.binary())],
                                             [*others, bytes_col])

    schema = encoded.select(*others).schema.add(bytes_col, "binary")
    return encoded.mapInArrow(decode, schema)


_RUNS = re.compile(r"[ \n]*[^ \n]+|[ \n]+")
_OTHER_SPACE = re.compile(r"[^\S \n]")


def split_runs(text: str) -> list[str]:
    """Parts of a text that can be encoded apart and mostly recur: each word
    with the white space before it. A text with white space other than
    spaces and newlines stays whole, since a run of mixed white space is one
    unit of the split pattern."""
    if _OTHER_SPACE.search(text):
        return [text]
    return _RUNS.findall(text)


def run_encoder(ranks: dict[str, int], split_pattern: str = SPLIT_PATTERN) -> Memo:
    """Ids of a part of a text, as the bytes of 32-bit numbers."""
    import regex

    matches = regex.compile(split_pattern)
    encode = piece_encoder(ranks)

    def encode_run(run: str) -> bytes:
        ids = []
        for piece in matches.findall(run):
            ids += encode(piece.encode().decode("latin-1"))
        return np.array(ids, np.int32).tobytes()

    return Memo(encode_run)


def piece_encoder(ranks: dict[str, int]):
    """A function from Latin-1 text to the ids that BPE gives its bytes."""
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for token, rank in ranks.items():
        automaton.add_word(token, (rank, len(token)))
    automaton.make_automaton()
    tokens = {rank: token for token, rank in ranks.items()}
    joined: dict[tuple[int, int], int] = {}  # the token that two tokens merge into
    halves: dict[int, tuple[int, int]] = {}  # the two tokens that a token was merged from

    def stay_apart(left: int, right: int) -> bool:
        """Undo the merges next to the border, latest first. BPE would have
        merged across the border if, at some stage, the two tokens there
        formed a pair that comes before the next merge on either side."""
        before = len(tokens) + 1
        while True:
            if joined.get((left, right), before) < before:
                return False
            inner_left, inner_right = halves.get(left), halves.get(right)
            if inner_left and (left > right or not inner_right):
                before, left = left, inner_left[1]
            elif inner_right:
                before, right = right + 1, inner_right[0]
            else:
                return True

    for token, rank in sorted(ranks.items(), key=lambda item: item[1]):
        for cut in range(len(token) - 1, 0, -1):
            pair = ranks.get(token[:cut], rank), ranks.get(token[cut:], rank)
            if max(pair) < rank and stay_apart(*pair):
                halves[rank] = pair
                joined[pair] = rank
                break

    shorter = Memo(lambda rank: next(((ranks[t], len(t)) for n in range(len(tokens[rank]) - 1, 0, -1)
                                      if (t := tokens[rank][:n]) in ranks), None))
    compatible = Memo(lambda pair: stay_apart(*pair))

    def encode(piece: str) -> list[int]:
        if piece in ranks:
            return [ranks[piece]]
        longest: list = [None] * len(piece)
        for end, found in automaton.iter(piece):
            longest[end + 1 - found[1]] = found  # a longer token ends later
        dead = bytearray(len(piece) + 1)  # places from which the end can't be reached
        chosen, at = [], 0
        candidate = longest[0]
        while at < len(piece):
            while candidate and (dead[at + candidate[1]] or
                                 chosen and not compatible[chosen[-1][0], candidate[0]]):
                candidate = shorter[candidate[0]]
            if candidate:
                chosen.append(candidate)
                at += candidate[1]
                candidate = longest[at] if at < len(piece) else None
            else:
                dead[at] = 1
                last = chosen.pop()
                at -= last[1]
                candidate = shorter[last[0]]
        return [rank for rank, _ in chosen]

    return encode
