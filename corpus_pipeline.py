"""Clean, deduplicate, mix and pack a text corpus, one stage after the other.

Every stage reads what the one before it wrote. All but the last return the columns of
``documents``: doc_id, text, lang, source and n_chars.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge import store
from panelforge.llm.mixing import mix_sources
from panelforge.llm.near_duplicates import near_duplicate_groups
from panelforge.llm.packing import VOCABULARY, pack_documents
from panelforge.llm.repeats import LAST_ID, remove_repeats
from panelforge.llm.toxicity import score_toxicity, train_toxicity

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    docs = docs.select(*COLUMNS)
    model = train_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_toxicity(docs, model).where("score < 0.5").select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest id.

    Documents without words are no duplicates of each other and stay; a repeated row counts once.
    """
    docs = docs.select(*COLUMNS)
    groups = near_duplicate_groups(docs)
    named = F.coalesce("doc_id", F.lit(LAST_ID)).alias("_id")
    kept = (
        groups.where("component is not null")
        .select("component", named, "text_key")
        .groupBy("component")
        .agg(F.min(F.struct("_id", "text_key")).alias("first"))
        .select("first._id", F.col("first.text_key").alias("_text_key"))
    )
    wordless = groups.where("component is null").select(named, F.col("text_key").alias("_text_key")).distinct()
    keys = ["_id", "_text_key"]
    keyed = docs.select("*", named, F.xxhash64("text").alias("_text_key"))
    # The join leaves rows dealt and sorted by the keys, so dropping repeated rows moves nothing.
    return keyed.join(kept.unionByName(wordless), keys, "left_semi").dropDuplicates(keys).select(*COLUMNS)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occurred before, and characters that a cut splits; texts cut to nothing go."""
    left = remove_repeats(docs.select(*COLUMNS))
    whole = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("\ufffd"), F.lit(""))
    text = F.when(F.col("n_removed") > 0, whole).otherwise(F.col("kept").cast("string"))
    left = left.withColumn("text", text).where("n_removed = 0 or text <> ''")
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and drop documents so that sources have their target weights."""
    return mix_sources(docs.select(*COLUMNS))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("source mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written as Parquet and read again by the next."""
    folder = f"{store.checkpoint_root(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES[:-1]):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return STAGES[-1][1](spark, docs, sf_dir)
