"""Fill-in-the-middle examples: a text's middle is moved to its end.

A text is cut at two random borders between units (lines, sentences, words
or characters). Every character belongs to a class, such as line feeds, and a
unit ends after any character of some classes. A wavelet matrix over the
classes counts each class up to any place; these ranks add up to the number
of borders before it, and bisection on them finds the cuts of many texts at
once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.arrow_text import text_slices

LINE_END, SPACE, SENTENCE_END, OTHER = range(4)
UNITS = {"line": [LINE_END], "sentence": [LINE_END, SENTENCE_END], "word": [LINE_END, SPACE],
         "character": [LINE_END, SPACE, SENTENCE_END, OTHER]}
MARKS = ("<P>", "<S>", "<M>")  # before the prefix, the suffix and the middle


def move_middles(docs: DataFrame, unit: str = "line", rate: int = 100, suffix_first: int = 50, seed: int = 7,
                 marks: tuple[str, str, str] = MARKS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n, form, prefix_chars, middle_chars, output) for every whole text
    of n units.

    `rate` percent of the texts are cut; of these, `suffix_first` percent are
    written as suffix, prefix, middle ("spm") and the others as prefix,
    suffix, middle ("psm"), each part behind its mark. Empty texts, texts that
    hold a mark, and the rest stay as they are ("plain"), without lengths.
    restore_text undoes it.

    Choices depend on the seed and the id alone, through SHA-256 of
    "seed:id"; rows with equal ids are cut at equal random numbers, rows
    without an id as if it were empty. A null text is empty.
    """
    own_id = F.coalesce(F.col(id_col).cast("string"), F.lit(""))
    draw = F.unhex(F.sha2(F.concat(F.lit(f"{seed}:"), own_id), 256))

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            texts = [text or "" for text in batch["text"].to_pylist()]
            draws = np.frombuffer(b"".join(batch["draw"].to_pylist()), ">u4").reshape(-1, 8).astype(np.int64)
            counts, cuts = find_cuts(texts, draws[:, :2], UNITS[unit])
            rows = []
            for text, chance, (low, high) in zip(texts, draws[:, 2:4] % 100, cuts.tolist()):
                if not text or chance[0] >= rate or any(mark in text for mark in marks):
                    rows.append(("plain", None, None, text))
                    continue
                prefix, middle, suffix = marks[0] + text[:low], marks[2] + text[low:high], marks[1] + text[high:]
                first = chance[1] < suffix_first
                rows.append(("spm" if first else "psm", low, high - low,
                             suffix + prefix + middle if first else prefix + suffix + middle))
            forms, prefixes, middles, outputs = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(counts), pa.array(forms), pa.array(prefixes, pa.int64()), pa.array(middles, pa.int64()),
                 pa.array(outputs, pa.string())], ["id", "n", "form", "prefix_chars", "middle_chars", "output"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), draw.alias("draw"))
            .mapInArrow(move, f"id {kind}, n long, form string, prefix_chars long, middle_chars long, output string")
            .withColumnRenamed("id", id_col))


def restore_text(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that move_middles made an output from."""
    parts = F.split(output, "|".join(map(re.escape, marks)))
    prefix, suffix = F.when(form == "spm", 2).otherwise(1), F.when(form == "spm", 1).otherwise(2)
    return F.when(form == "plain", output).otherwise(F.concat(F.get(parts, prefix), F.get(parts, F.lit(3)), F.get(parts, suffix)))


def find_cuts(texts: list[str], draws: np.ndarray, ends: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """The number of units of each text, and the places of its two cuts in
    ascending order: behind as many units as the draws say, modulo one more
    than there are."""
    classes = character_classes("".join(texts))
    last = np.cumsum([len(text) for text in texts])
    first = last - [len(text) for text in texts]
    matrix = WaveletMatrix(classes)

    def borders(places: np.ndarray) -> np.ndarray:
        return sum(matrix.rank(kind, places) for kind in ends)

    before, after = borders(first), borders(last)
    open_end = (last > first) & ~np.isin(classes[np.maximum(last - 1, 0)], ends) if len(classes) else np.zeros(len(texts), bool)
    counts = after - before + open_end
    units = np.sort(draws % (counts[:, None] + 1), axis=1)
    # The first place with that many borders before it; a last unit without
    # an end of its own ends with the text.
    low, high = np.repeat(first[:, None], 2, axis=1), np.repeat(last[:, None], 2, axis=1)
    while (low < high).any():
        middle = (low + high) // 2
        reached = borders(middle) - before[:, None] >= units
        low, high = np.where(reached, low, np.minimum(middle + 1, high)), np.where(reached, middle, high)
    return counts, low - first[:, None]


def character_classes(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    classes = np.full(len(codes), OTHER, np.uint8)
    classes[np.isin(codes, [c for c in range(0x3001) if chr(c).isspace()])] = SPACE
    classes[np.isin(codes, [ord(c) for c in ".!?。！？"])] = SENTENCE_END
    classes[codes == 10] = LINE_END
    return classes


class WaveletMatrix:
    """Counts of each symbol before any place, from one row of bits for each
    of the symbols' bits. Behind each row, symbols with a 0 there come first."""

    def __init__(self, symbols: np.ndarray, bits: int = 2):
        self.rows = []
        for bit in reversed(range(bits)):
            ones = symbols >> bit & 1
            packed = np.zeros(len(ones) // 64 * 8 + 8, np.uint8)
            filled = np.packbits(ones, bitorder="little")
            packed[:len(filled)] = filled
            words = packed.view("<u8")
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
            self.rows.append((bit, words, before, len(ones) - int(before[-1])))
            symbols = np.concatenate([symbols[ones == 0], symbols[ones == 1]])

    def rank(self, symbol: int, places: np.ndarray) -> np.ndarray:
        """How many of the symbols before each place are this one."""
        bounds = [np.zeros_like(places), places]
        for bit, words, before, zeros in self.rows:
            for i, at in enumerate(bounds):
                lower = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
                ones = before[at >> 6] + np.bitwise_count(words[at >> 6] & lower)
                bounds[i] = zeros + ones if symbol >> bit & 1 else at - ones
        return bounds[1] - bounds[0]
