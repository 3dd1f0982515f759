"""From raw documents to token ids: every stage works on what the one before kept.

``run`` writes each stage's result as Parquet into the shared folder and reads it
again, so a lost executor costs a part of one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentlab.llm.byte_bpe import default_ranks, encode
from commentlab.llm.decontamination import find_benchmark_items
from commentlab.llm.simhash_links import near_duplicate_groups, simhash
from commentlab.llm.site_quality import classify_documents
from commentlab.llm.substring_dedup import remove_repeated_passages
from commentlab.session import fresh_dir
from commentlab.sources.tables import table


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` but those whose id is in the first column of ``rejected``; rows without id stay."""
    return docs.join(rejected.toDF("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents of poor quality and toxic ones."""
    judged = classify_documents(docs, table(spark, root, "labels"))
    return _without(docs, judged.filter("not keep").select("doc_id"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of near-duplicate documents keep the one with the smallest id."""
    groups = near_duplicate_groups(simhash(docs))
    return _without(docs, groups.filter("id != component_id").select("id"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages of 35 or more words that occur twice.  Other documents stay as they
    are; one that consisted of such passages stays with an empty text."""
    cut = remove_repeated_passages(docs)
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    cut = cut.withColumn("text", text).withColumn(
        "n_chars", F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    )
    return cut.select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold benchmark items, changed names and numbers included."""
    return _without(docs, find_benchmark_items(docs, table(spark, root, "benchmark")).select("doc_id").distinct())


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The packed token ids of each document, and their number."""
    coded = encode(docs, default_ranks()).drop("text", "n_chars")
    return coded.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of ``root``: ``doc_id, lang, source, ids, n_tokens``."""
    docs = table(spark, root, "documents")
    path = fresh_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(os.path.join(path, name))
        docs = spark.read.parquet(os.path.join(path, name))
    return docs
