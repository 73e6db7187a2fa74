"""Packing tokenized documents into training sequences of fixed capacity.

token_pieces turns texts into pieces of at most `capacity` tokens.
pack_pieces places pieces in as few sequences as it can: each partition packs
its own pieces by best-fit decreasing, and lower bounds from dual-feasible
functions tell how few sequences those pieces need at least. Pieces of
partitions above their bound, and the emptiest sequence of every other
partition, are exchanged and packed again while that saves sequences.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.llm.arrow_text import text_slices
from shelfwise.llm.memo import Memo
from shelfwise.sources.catalog import materialize

PACK_ROWS = 50_000  # pieces that one task packs


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text, followed by end_id and cut into pieces.

    Returns (id, piece, start, length, ids): pieces count from 0, start is
    the number of the document's ids before the piece, and ids holds
    little-endian unsigned 32-bit numbers. A null text is empty and gives one
    piece holding end_id alone. Rows with equal or null ids are kept apart
    only by their place in the result.

    tokenizer_file is a `tokenizers` JSON file whose text is read on the
    driver; strings of special tokens inside a text are ordinary text.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        state = docs.sparkSession.sparkContext.broadcast({"json": file.read()})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in state.value:
            state.value["encoder"] = RunEncoder(state.value["json"])
        for batch in text_slices(batches, "text"):
            ids, ends = _slice_ids(batch["text"], state.value["encoder"], end_id)
            lengths = np.diff(ends, prepend=0)
            count = -(-lengths // capacity)
            doc = np.repeat(np.arange(len(count)), count)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
            length = np.minimum(capacity, lengths[doc] - piece * capacity)
            offsets = np.concatenate([[0], 4 * np.cumsum(length)]).astype(np.int32)  # pieces follow each other
            yield pa.RecordBatch.from_arrays(
                [batch["doc"].take(pa.array(doc)), pa.array(piece.astype(np.int32)), pa.array(piece * capacity), pa.array(length),
                 pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])],
                ["doc", "piece", "start", "length", "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    pieces = (docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
              .mapInArrow(cut, f"doc {kind}, piece int, start long, length long, ids binary"))
    return pieces.withColumnRenamed("doc", id_col)


def _slice_ids(texts: pa.Array, encoder: RunEncoder, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts, each followed by end_id, and where each ends.
    Every different run between spaces and line feeds is encoded once."""
    runs = pc.split_pattern(pc.replace_substring(texts.fill_null(""), "\n", " "), " ")
    coded = runs.flatten().dictionary_encode()
    pool, sizes = encoder.encode(coded.dictionary)
    pool, sizes = np.append(pool, np.uint32(end_id)), np.append(sizes, 1)
    last = np.cumsum(pc.list_value_length(runs).to_numpy())
    order = np.insert(coded.indices.to_numpy(), last, len(sizes) - 1)
    taken = sizes[order]
    stop = np.cumsum(taken)
    places = np.repeat((np.cumsum(sizes) - sizes)[order] - (stop - taken), taken) + np.arange(stop[-1])
    return pool[places], stop[last + np.arange(len(last))]


class RunEncoder:
    """Ids of a text's runs between spaces. The tokenizer drops white space,
    so a text's ids are those of its runs joined. Runs of plain Latin letters
    and signs are lower-cased and split here and only their words go to the
    model, which skips the tokenizer's slow normalisation."""

    PLAIN = "^[!-~À-ÖØ-öø-ÿ]*$"

    def __init__(self, tokenizer_json: str):
        import tokenizers

        tokenizer = tokenizers.Tokenizer.from_str(tokenizer_json)
        tokenizer.encode_special_tokens = True
        # The tokenizer's own split pattern, for the letters of lower-cased plain runs.
        self.words = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^ a-zß-öø-ÿ0-9]+| ").findall
        # The model's alphabet: visible bytes stand for themselves, the others
        # for the characters from U+0100 on.
        visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
        hidden = iter(range(0x100, 0x200))
        letters = {b: b if b in visible else next(hidden) for b in range(256)}

        def encode_word(word: str) -> bytes:
            if word == " ":
                return b""
            spelled = word.encode().decode("latin-1").translate(letters)
            return array("I", [t.id for t in tokenizer.model.tokenize(spelled)]).tobytes()

        self.by_word = Memo(encode_word, 64 << 20)
        self.by_run = Memo(lambda run: array("I", tokenizer.encode(run, add_special_tokens=False).ids).tobytes(), 16 << 20)

    def encode(self, runs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all runs, and how many each has."""
        plain = pc.match_substring_regex(runs, self.PLAIN)
        words = self.words(" ".join([*pc.utf8_lower(runs.filter(plain)).to_pylist(), ""]))
        parts = list(map(self.by_word.__getitem__, words))
        lengths = np.fromiter(map(len, parts), np.int64, len(parts))
        ends = np.cumsum(lengths)[lengths == 0]  # only the spaces have no ids
        others = [self.by_run[run] for run in runs.filter(pc.invert(plain)).to_pylist()]
        sizes = np.concatenate([np.diff(ends, prepend=0), np.array([len(part) for part in others], np.int64)]) // 4
        # The ids lie in this order: plain runs first. Back to that of the runs:
        plain = plain.to_numpy(zero_copy_only=False)
        place = np.argsort(np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain)]), kind="stable")
        pool = np.frombuffer(b"".join([*parts, *others]), "<u4")
        starts, taken = (np.cumsum(sizes) - sizes)[place], sizes[place]
        stop = np.cumsum(taken)
        return pool[np.repeat(starts - (stop - taken), taken) + np.arange(taken.sum())], taken


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 4096) -> DataFrame:
    """Where every document's tokens go: the pieces of token_pieces, with a
    checksum in place of their ids, and their places from pack_pieces. Only
    these small rows are moved; a writer of sequences makes the ids again."""
    pieces = token_pieces(docs, tokenizer_file, capacity)
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_pieces(pieces: DataFrame, capacity: int = 4096, length_col: str = "length",
                pack_rows: int = PACK_ROWS) -> DataFrame:
    """Place every row in a sequence: adds sequence_id and offset (both long)
    to the rows' own columns, which must not have those names.

    Lengths are between 1 and capacity; other values, nulls included, fail
    the job. Equal rows are separate pieces. An empty table gives an empty
    result. The rows of a sequence fill it without gaps from offset 0.
    """
    columns = pieces.columns
    waiting = materialize(pieces.withColumn("_size", F.col(length_col).cast("int")))
    schema = (T.StructType(list(waiting.schema)).add("_bucket", "long")
              .add("sequence_id", "long").add("offset", "long").add("_again", "boolean"))
    settled, needed = [], None
    for turn in range(64):
        count = waiting.count()
        buckets = max(1, -(-count // pack_rows))
        spread = waiting.withColumn("_bucket", F.pmod(F.xxhash64(*columns, F.lit(turn)), F.lit(buckets)))
        packed = materialize(spread.groupBy("_bucket").applyInArrow(_packer(capacity, turn), schema))
        used = packed.select("sequence_id").distinct().count()
        if needed is not None and used >= needed:  # the exchange saved nothing: keep the places before it
            settled.append(before)
            break
        again = packed.filter("_again")
        before, needed = again, again.select("sequence_id").distinct().count()
        settled.append(packed.filter("not _again"))
        if buckets == 1 or not needed:
            settled.append(again)
            break
        waiting = again.select(*columns, "_size")
    else:
        settled.append(before)
    result = settled[0]
    for part in settled[1:]:
        result = result.unionByName(part)
    return result.select(*columns, "sequence_id", "offset")


def _packer(capacity: int, turn: int):
    def pack(table: pa.Table) -> pa.Table:
        sizes = table["_size"].to_numpy()
        sequences, offsets, left = best_fit(sizes, capacity)
        if len(left) > fewest_sequences(sizes, capacity):
            again = np.ones(len(sizes), bool)
        else:
            again = sequences == int(np.argmax(left))
            again &= left[sequences] > 0
        first = (turn << 56) + (table["_bucket"][0].as_py() << 20) if table.num_rows else 0
        return (table.append_column("sequence_id", pa.array(sequences + first))
                .append_column("offset", pa.array(offsets)).append_column("_again", pa.array(again)))
    return pack


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing: the longest piece first, each into the fullest
    sequence that still holds it. Returns each piece's sequence and offset,
    and the room left in each sequence."""
    if len(sizes) and not 1 <= sizes.min() <= sizes.max() <= capacity:
        raise ValueError(f"piece lengths must lie between 1 and {capacity}")
    sequences, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    with_room = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if a sequence has room r
    left = []
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            sequence = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, sequence = capacity, len(left)
            left.append(capacity)
        sequences[i], offsets[i] = sequence, capacity - room
        room -= size
        left[sequence] = room
        if room:
            with_room[room].append(sequence)
            rooms |= 1 << room
    return sequences, offsets, np.array(left, np.int64)


def fewest_sequences(sizes: np.ndarray, capacity: int) -> int:
    """A number of sequences that no packing can go below.

    A dual-feasible function maps sizes so that pieces that fit together
    still do; the sum of the mapped sizes is then a bound. Two families are
    tried: sizes below a cut count as nothing and their complements as a full
    sequence; and sizes are rounded to multiples of capacity / k."""
    count = np.bincount(sizes, minlength=capacity + 1)
    total, size = np.cumsum(count), np.arange(capacity + 1)
    mass = np.cumsum(count * size)
    cut = np.arange(1, capacity // 2 + 1)
    large = total[-1] - total[capacity - cut]
    middle = mass[capacity - cut] - mass[cut - 1]
    best = int((-(-(large * capacity + middle) // capacity)).max())
    for k in range(1, 51):
        scaled = (k + 1) * size
        exact = scaled % capacity == 0
        units = np.where(exact, k * size, scaled // capacity * capacity)  # in 1 / (k * capacity)
        best = max(best, int(-(-(units * count).sum() // (k * capacity))))
    return best
