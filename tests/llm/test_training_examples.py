"""Hard negatives, infilling and quality rules against brute force."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import hard_negatives, infilling, quality_rules


def test_negatives_equal_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(5)
    vectors = rng.integers(-90, 90, (300, 12))
    vectors[40:60] = vectors[20:40]  # ties
    vectors[100] = 0
    vectors[200:203] *= 9
    labels = rng.integers(0, 4, 300).tolist()
    labels[0], labels[10], labels[20] = 7, 8, 8  # labels of one and two rows
    rows = [(i, v.tolist(), label, "x") for i, (v, label) in enumerate(zip(vectors, labels))]
    odd = [(1000, None, 1, "x"), (1010, [float("nan")] * 12, 1, "x"), (1020, [None] * 12, 1, "x"), (1030, [1.0] * 12, None, "x"),
           (None, [1.0] * 12, 1, "x"), (1040, [], 1, "x"), (1050, [3.0, 4.0], 1, "x"), (1060, [5.0, 1.0], 1, "x"), (1070, [3.0, 2.0], 2, "x")]
    table = spark.createDataFrame([(i, v and [None if x is None else float(x) for x in v], *r) for i, v, *r in rows + odd],
                                  "vec_id long, embedding array<double>, label int, score string").repartition(3)
    products = vectors @ vectors.T
    expected = set()
    for a in range(0, 300, 10):
        def best(rows):
            return sorted(rows, key=lambda i: (-products[a, i], i))
        for p in best(i for i in range(300) if i != a and labels[i] == labels[a])[:5]:
            fitting = [i for i in range(300) if labels[i] != labels[a] and 50 * products[a, p] <= 100 * products[a, i] <= 95 * products[a, p]]
            expected |= {(a, p, rank, i, products[a, p], products[a, i]) for rank, i in enumerate(best(fitting)[:3], 1)}
    expected |= {(1050, 1060, 1, 1070, 19, 17), (1060, 1050, 1, 1070, 19, 17)}
    for block, anchors, together in [(5000, 20_000, 256), (70, 9, 4)]:
        monkeypatch.setattr(hard_negatives, "BLOCK", block)
        monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", anchors)
        monkeypatch.setattr(hard_negatives, "TOGETHER", together)
        found = hard_negatives.mine_negatives(table, F.col("vec_id") % 10 == 0).collect()
        assert len(found) == len(expected) and {tuple(r) for r in found} == expected


TEXTS = [None, "", "\n", "one", "one\n", "a\nb\nc", "a\n\n\nb\n", "é😀\nあい。\nü", "has <P> inside\nit", "<\nP>\n<", "x " * 3000 + "\n" + "y. " * 50,
         "\n".join(f"line {i}" for i in range(500))]


@pytest.mark.parametrize("unit, pattern", [("line", r"[^\n]*\n|[^\n]+"), ("word", r"\S*\s|\S+"), ("sentence", r"[^\n.。]*[\n.。]|[^\n.。]+"),
                                           ("character", r"(?s:.)")])
def test_middles_move_and_return(spark, unit, pattern):
    docs = spark.createDataFrame([(i, text, 1) for i, text in enumerate(TEXTS * 3)] + [(None, "a\nb", 1)], "doc_id long, text string, n int")
    moved = infilling.move_middles(docs, unit)
    forms = set()
    for row in moved.withColumn("back", infilling.restore_text(F.col("output"), F.col("form"))).collect():
        text = "a\nb" if row["doc_id"] is None else TEXTS[row["doc_id"] % len(TEXTS)] or ""
        units = re.findall(pattern, text)
        a, b, _, form = (int(hashlib.sha256(f"7:{'' if row['doc_id'] is None else row['doc_id']}".encode()).hexdigest()[i:i + 8], 16)
                         for i in range(0, 32, 8))
        low, high = sorted((a % (len(units) + 1), b % (len(units) + 1)))
        prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
        assert row["n"] == len(units) and row["back"] == text
        if not text or "<P>" in text:
            assert tuple(row)[2:6] == ("plain", None, None, text)
        else:
            output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form % 100 < 50 else f"<P>{prefix}<S>{suffix}<M>{middle}"
            assert tuple(row)[2:6] == ("spm" if form % 100 < 50 else "psm", len(prefix), len(middle), output)
        forms.add(row["form"])
    assert forms == {"plain", "spm", "psm"}
    assert {r["form"] for r in infilling.move_middles(docs, unit, rate=0).collect()} == {"plain"}


def test_ranks_of_a_wavelet_matrix():
    rng = np.random.default_rng(1)
    for size in (0, 1, 63, 64, 65, 1000):
        symbols = rng.integers(0, 4, size).astype(np.uint8)
        matrix = infilling.WaveletMatrix(symbols)
        for symbol in range(4):
            ranks = matrix.rank(symbol, np.arange(size + 1))
            assert ranks.tolist() == [0, *np.cumsum(symbols == symbol).tolist()]


def measures(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines),
            len(lines) - len(set(lines)), len(repeated))


def test_measures_equal_brute_force(spark):
    rng = random.Random(3)
    texts = [None, "", " \n\t", "a", "a " * 7, "a " * 8, "a " * 9, "é b #*\n\n x\n x\nx", "😀 $" * 40]
    for _ in range(60):
        part = " ".join(rng.choices(["a", "b", "c\n", "dd", "#"], k=rng.randint(5, 40)))
        texts.append(part + rng.choice([" ", "\n", " z "]) + part[rng.randint(0, 9):] + " " + part)
    docs = spark.createDataFrame([(i, text, 1) for i, text in enumerate(texts)], "doc_id long, text string, words int")
    found = {r[0]: tuple(r)[1:] for r in quality_rules.measure_texts(docs).collect()}
    assert found == {i: measures(text or "") for i, text in enumerate(texts)}


def test_hosts_are_judged_by_what_is_known_of_them(spark):
    good, bad = (50, 0), (5, 0)
    hosts = {"junk": [bad] * 95 + [good] * 5, "clean": [good] * 300 + [bad] * 3, "small": [bad], "mixed": [good] * 20 + [bad] * 20,
             None: [bad] * 50 + [good]} | {f"h{i}": [good] * 30 for i in range(30)}
    rows = [(host, n, 0, n, 9, repeated) for host, found in hosts.items() for n, repeated in found]
    measured = spark.createDataFrame(rows, "host string, n_words long, n_symbols long, n_lines long, kept_lines long, n_repeat_words long"
                                     ).withColumn("n_dup_lines", F.lit(0))
    rates = {r["host"]: r for r in quality_rules.host_rates(measured, "host").collect()}
    assert rates["junk"]["short"] > 0.85 and 0.01 < rates["small"]["short"] < 1 and None not in rates
    kept = {r["host"]: r["count"] for r in quality_rules.judge_texts(measured, "host").filter("kept").groupBy("host").count().collect()}
    expected = {host: sum(n >= 20 for n, _ in found) for host, found in hosts.items()} | {"junk": 0}
    assert kept == {host: n for host, n in expected.items() if n}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string, v array<double>")
    assert quality_rules.judge_texts(quality_rules.measure_texts(docs, keep=("doc_id", "source")), "source").count() == 0
    assert infilling.move_middles(docs).count() == 0
    assert hard_negatives.mine_negatives(docs, F.lit(True), id_col="doc_id", label_col="source", vector_col="v").count() == 0
