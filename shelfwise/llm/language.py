"""Language identification by known words, backing off to character n-grams.

A word that the model knows scores by its log frequency in each language. An
unseen word is cut into n-grams of the longest length of which the model
knows any, down to single characters, and scores their mean. A text's
languages are compared by the sum over its words.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.arrow_text import text_slices
from shelfwise.llm.memo import Memo

UNDETERMINED = "und"
WORD = r"[^\W\d_]+"
LONGEST = 5


@dataclass
class LanguageModel:
    """For each language, the natural log of the relative frequency of every
    known word and padded n-gram; absent ones have the language's floor."""

    languages: list[str]
    words: dict[str, tuple[float, ...]]
    grams: dict[str, tuple[float, ...]]


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
        documents_per_language: int = 4000, words_per_language: int = 50_000,
        grams_per_language: int = 20_000, max_languages: int = 500) -> LanguageModel:
    """Learn from labelled texts.

    Fits on a random sample of about documents_per_language texts of each
    language and keeps its most frequent words and n-grams; the limits bound
    the model's size. Rows without text or language are left out. Of more
    than max_languages languages, those with most texts are learned. Without
    any usable row the model knows no language and finds none.
    """
    texts = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    counts = (texts.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(max_languages).collect())
    languages = sorted(row["lang"] for row in counts)
    if not languages:
        return LanguageModel([], {}, {})
    share = F.create_map(*[F.lit(x) for row in counts
                           for x in (row["lang"], min(1.0, documents_per_language / row["count"]))])
    sample = texts.filter(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))
    found = F.explode(F.expr(rf"regexp_extract_all(lower(text), '[\\p{{L}}]+', 0)"))
    words = sample.select("lang", found.alias("item")).groupBy("lang", "item").count().persist()
    padded = F.concat(F.lit(" "), "item", F.lit(" "))
    grams = words.select("lang", "count", padded.alias("word")).select("lang", "count", F.explode(F.expr(
        f"flatten(transform(sequence(1, {LONGEST}), n -> transform(sequence(1, greatest(length(word) - n + 1, 1)),"
        " i -> substring(word, i, n))))")).alias("item")).groupBy("lang", "item").agg(F.sum("count").alias("count"))
    model = LanguageModel(languages, _frequencies(words, words_per_language, languages),
                          _frequencies(grams, grams_per_language, languages))
    words.unpersist()
    return model


def _frequencies(counts: DataFrame, limit: int, languages: list[str]) -> dict[str, tuple[float, ...]]:
    """Log frequencies of each language's `limit` most frequent items."""
    order = Window.partitionBy("lang").orderBy(F.desc("count"), "item")
    top = counts.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= limit)
    rows = (counts.join(top.select("item").distinct(), "item", "left_semi")
            .groupBy("item").pivot("lang", languages).agg(F.first("count")).toPandas())
    table = rows[languages].fillna(0).to_numpy(float)
    logs = np.log((table + 0.5) / (table.sum(axis=0) + 0.5 * len(table) + 1)).round(4)
    return dict(zip(rows["item"], map(tuple, logs.tolist())))


def predict(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The language of every whole text: (id, lang_pred, score, evidence).

    score is the probability that the model gives to the language, from 0 to
    1. evidence is the share of the text's words of which the model knows the
    word or some n-gram longer than one character. A text that is null or has
    no letter is 'und' with score 0. Equal scores go to the language whose
    name comes first. Ids are carried along as they are.
    """
    state = docs.sparkSession.sparkContext.broadcast(
        {"languages": model.languages, "words": model.words, "grams": model.grams})

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = state.value["languages"]
        if "scores" not in state.value:
            state.value["scores"] = _run_scorer(state.value["words"], state.value["grams"], len(languages))
        scores = state.value["scores"]
        for batch in text_slices(batches, "text"):
            rows = []
            for text in batch["text"].to_pylist():
                runs = b"".join(map(scores.__getitem__, (text or "").lower().split()))
                *total, known, found = np.frombuffer(runs).reshape(-1, len(languages) + 2).sum(axis=0)
                if not found or not languages:
                    rows.append((UNDETERMINED, 0.0, 0.0))
                    continue
                best = int(np.argmax(total))
                score = 1 / np.exp(np.array(total) - total[best]).sum()
                rows.append((languages[best], float(score), float(known / found)))
            langs, probabilities, evidence = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch["doc"], pa.array(langs), pa.array(probabilities), pa.array(evidence)],
                ["doc", "lang_pred", "score", "evidence"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
            .mapInArrow(classify, f"doc {kind}, lang_pred string, score double, evidence double")
            .withColumnRenamed("doc", id_col))


def _run_scorer(words: dict, grams: dict, languages: int) -> Memo:
    """The summed scores of a run's words (a run lies between white space) in
    each language, how many of them the model knows by the word or a part of
    it, and how many there are; as the bytes of doubles."""
    find = re.compile(WORD).findall

    def score(word: str) -> tuple[float, ...]:
        if word in words:
            return *words[word], 1.0, 1.0
        padded = f" {word} "
        for n in range(LONGEST, 0, -1):
            known = [grams[g] for i in range(len(padded) - n + 1) if (g := padded[i:i + n]) in grams and g != " "]
            if known:
                return *(sum(column) / len(known) for column in zip(*known)), float(n > 1), 1.0
        return *(0.0,) * (languages + 1), 1.0

    def score_run(run: str) -> bytes:
        found = [word for word in find(run) if word.isalpha() or any(map(str.isalpha, word))]  # not numerals like ½
        if len(found) == 1:
            return array("d", score(found[0])).tobytes()
        return np.array([score(word) for word in found]).reshape(-1, languages + 2).sum(axis=0).tobytes()

    return Memo(score_run, 32 << 20)
