"""From raw documents to token ids of clean, distinct ones.

Each stage takes the session, the documents left so far and the folder of stored
tables, and returns a table that is written before the next stage reads it:

1. ``language``: documents in no recognised language go;
2. ``lines``: lines that many documents share stay in one of them;
3. ``near_duplicates``: one document of each group of near copies stays;
4. ``benchmark``: documents that repeat benchmark items go;
5. ``tokens``: the rest is encoded, and decoded again as a check.

All stages but the last return the columns of the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.llm import bpe, decontaminate, language, line_dedup, simhash
from tripscope.llm.components import written
from tripscope.sources.tables import read_table


def keep_recognised_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Learn languages from the labelled documents and keep those whose language is recognised."""
    return language.in_known_language(docs, language.learn(docs))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that many documents share, and count the characters left."""
    return line_dedup.drop_shared_lines(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.keep_one_per_group(docs)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents that repeat items of the stored benchmark."""
    return decontaminate.without_benchmark_items(docs, read_table(spark, data_dir, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    coded = bpe.encode_and_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", F.col("decoded").alias("text"))


STAGES = [
    ("language", keep_recognised_languages),
    ("lines", drop_shared_lines),
    ("near_duplicates", keep_distinct_documents),
    ("benchmark", drop_benchmark_documents),
    ("tokens", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), f"corpus_{name}")
    return docs
