"""From raw documents to packed training sequences, in five stages.

Every stage takes (spark, docs, data_dir) and works on all documents that the
stage before it kept. All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import language, packing, personal_data, repeats, similar_documents
from shelfwise.sources.catalog import materialize

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
MIN_EVIDENCE = 0.1  # share of words that the language model can place


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters (a null text has none) and those in none
    of the known languages; fill in the language found where a document has
    none. Ids are carried along as they are."""
    found = (language.predict(docs.withColumn("row", F.struct(*COLUMNS)), language.fit(docs), "row")
             .filter((F.col("lang_pred") != language.UNDETERMINED) & (F.col("evidence") >= MIN_EVIDENCE)))
    return found.select("row.*", "lang_pred").withColumn("lang", F.coalesce("lang", "lang_pred")).select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the
    smallest id, or one without an id if none has any. Only texts decide what
    is a duplicate; different texts under one id, or under none, all stay."""
    rows = materialize(docs.select(*COLUMNS, F.monotonically_increasing_id().alias("row")))
    groups = similar_documents.similar_groups(rows, "row").select("row", "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    kept = (rows.select("row", "doc_id").join(groups, "row").groupBy("component_id")
            .agg(F.min(order).alias("first")).select("first.row"))
    return rows.join(kept, "row", "left_semi").select(*COLUMNS)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that occur elsewhere too, except at one place, and drop
    documents of which nothing is left. A null text is empty, and ids are
    carried along as they are."""
    left = repeats.remove_repeats(docs.withColumn("row", F.struct("doc_id", "lang", "source")), "row", keep_one=True)
    return (left.select("row.*", F.col("kept").cast("string").alias("text")).filter("trim(text) != ''")
            .withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS))


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data and secrets by their kinds in brackets. A null
    text becomes empty, and ids are carried along as they are."""
    tagged = personal_data.tag_documents(docs.withColumn("row", F.struct("doc_id", "lang", "source")),
                                         personal_data.train(docs), "row")
    return (tagged.select("row.*", F.col("masked").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every document's tokens in training sequences. A null text
    has its end mark alone, and ids are carried along as they are."""
    return packing.pack_documents(docs, packing.default_tokenizer())


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents of a data folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)
