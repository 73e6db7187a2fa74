"""Runnable jobs over the text tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import (byte_pairs, html_text, infilling, language, neighbours, packing, personal_data, quality_rules,
                           repeats, similar_documents, url_rules)
from shelfwise.sources.catalog import materialize


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them.
    held_out marks the rest, on which accuracy can be measured."""
    docs = _documents(spark, data_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = language.fit(docs.filter(~held_out))
    return (language.predict(docs, model)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "evidence"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the group of near duplicates it belongs to."""
    return similar_documents.similar_groups(_documents(spark, data_dir))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, tokenized and packed into sequences of 4096 tokens."""
    return packing.pack_documents(_documents(spark, data_dir), packing.default_tokenizer())


URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict of a small rule list on every page's URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), rules)


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded to token ids and decoded again, as digests."""
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoded = (byte_pairs.encode_documents(_documents(spark, data_dir), ranks)
               .select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"), "ids"))
    return (byte_pairs.decode_documents(encoded, ranks)
            .select("doc_id", "n_tokens", "ids_sha256", F.sha2("bytes", 256).alias("decoded_sha256")))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes or more
    that occur elsewhere too."""
    return (repeats.remove_repeats(_documents(spark, data_dir))
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return neighbours.nearest(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_texts(spark.read.parquet(f"{data_dir}/pages.parquet"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data and secrets in every document: counts of each exact
    pattern, a digest of their places, and the places of all that was found."""
    docs = _documents(spark, data_dir)
    tagged = personal_data.tag_documents(docs, personal_data.train(docs))

    def listed(spans: str):
        return F.expr(f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')")

    counts = [F.expr(f"cast(size(filter(base, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}")
              for kind in personal_data.KINDS[:4]]
    return tagged.select("doc_id", *counts, F.sha2(listed("base"), 256).alias("base_sha256"), listed("found").alias("spans"))


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its middle lines moved to the end, and the text
    made from that again, as digests."""
    moved = infilling.move_middles(_documents(spark, data_dir))
    return moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(infilling.restore_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules on every document, judged
    together with its source."""
    measured = materialize(quality_rules.measure_texts(_documents(spark, data_dir), keep=("doc_id", "source")))
    return quality_rules.judge_texts(measured, "source").drop("source", "n_lines")
