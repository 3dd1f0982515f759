"""Token totals of a changing corpus, kept up to date by signed deltas.

A batch of changes is summed to one row per source, language and tokenizer
version and appended to a table of deltas; totals are the sums over all deltas,
so nothing is ever counted again.  A batch that is committed twice counts once:
each attempt writes its rows under a name of its own and adds a commit record
when they are complete, and of several records of a batch the first by name
counts.  Files are only ever added.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KEYS = ["source", "lang", "tokenizer"]
_DELTAS = "batch string, attempt string, source string, lang string, tokenizer string, documents long, tokens long"
_COMMITS = "batch string, attempt string"


def signed_counts(changes: DataFrame) -> DataFrame:
    """Rows ``source, lang, tokenizer, documents, tokens`` to add to the totals.

    ``changes`` has columns ``change, source, lang, tokenizer, n_tokens`` and
    ``old_tokenizer, old_tokens``.  An ``insert`` adds a document, a ``delete``
    takes away what the old columns say, and a ``revise`` does both: a document
    counted again, by the same tokenizer version or a newer one.  Null counts
    are 0; null keys are values like any other.  Other kinds of change are an error.
    """
    zero = F.lit(0).cast("long")
    added = F.struct("tokenizer", F.lit(1).alias("documents"), F.coalesce("n_tokens", zero).alias("tokens"))
    removed = F.struct(
        F.col("old_tokenizer").alias("tokenizer"), F.lit(-1).alias("documents"), (-F.coalesce("old_tokens", zero)).alias("tokens")
    )
    parts = (
        F.when(F.col("change") == "insert", F.array(added))
        .when(F.col("change") == "delete", F.array(removed))
        .when(F.col("change") == "revise", F.array(removed, added))
        .otherwise(F.raise_error(F.concat(F.lit("unknown change "), F.coalesce("change", F.lit("null")))))
    )
    return changes.select("source", "lang", F.explode(parts).alias("part")).select("source", "lang", "part.*")


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, empty until the first append."""
    files = spark.sparkContext._jvm.org.apache.hadoop.fs
    place = files.Path(path)
    if not place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def commit_batch(changes: DataFrame, path: str, batch: str) -> None:
    """Add a batch of changes to the rollup at ``path``, unless it is there already."""
    spark = changes.sparkSession
    commits = os.path.join(path, "commits")
    if not _read(spark, commits, _COMMITS).filter(F.col("batch") == batch).isEmpty():
        return
    attempt = uuid.uuid4().hex
    named = [F.lit(batch).alias("batch"), F.lit(attempt).alias("attempt")]
    deltas = signed_counts(changes).groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    deltas.select(*named, "*").coalesce(1).write.mode("append").parquet(os.path.join(path, "deltas"))
    spark.range(1).select(*named).coalesce(1).write.mode("append").parquet(commits)


def token_totals(spark: SparkSession, path: str) -> DataFrame:
    """``source, lang, tokenizer, documents, tokens`` over all committed batches,
    without groups that have neither documents nor tokens left."""
    commits = _read(spark, os.path.join(path, "commits"), _COMMITS).groupBy("batch").agg(F.min("attempt").alias("attempt"))
    return (
        _read(spark, os.path.join(path, "deltas"), _DELTAS)
        .join(commits, ["batch", "attempt"], "left_semi")
        .groupBy(*KEYS)
        .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        .filter("documents != 0 or tokens != 0")
    )
