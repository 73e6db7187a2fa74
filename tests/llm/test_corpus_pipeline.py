"""Stages of the corpus pipeline on documents with missing and repeated ids."""

from __future__ import annotations

import corpus_pipeline


def test_near_duplicates_are_chosen_by_text(spark):
    long = " ".join(f"word{i}" for i in range(60))
    rows = [(None, "a text without an id"), (None, "another text without one"), (None, long + " end"),
            (5, "one text under five"), (5, "a second text under five"), (5, "one text under five"),
            (9, long), (7, long + " more"), (None, "only copies"), (None, "only copies")]
    docs = spark.createDataFrame([(i, text, "en", "made up", len(text)) for i, text in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted((str(r["doc_id"]), r["text"]) for r in kept) == sorted([
        ("None", "a text without an id"), ("None", "another text without one"), ("5", "one text under five"),
        ("5", "a second text under five"), ("7", long + " more"), ("None", "only copies")])
