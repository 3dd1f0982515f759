"""Stored outputs: folds and sequences land in their partitioned folders."""

from __future__ import annotations

import os

from commentlab.plans import sequence_jobs
from datasets import data_root


def test_word_sequences_are_stored_per_split_with_their_vocabulary(spark):
    rows = sequence_jobs.word_sequence_features_job(spark, data_root("sf0.001"))
    folders = sorted({os.path.dirname(f) for f in rows.inputFiles()})
    assert [os.path.basename(f) for f in folders] == ["split=test", "split=train"]
    vocab = spark.read.parquet(os.path.join(os.path.dirname(os.path.dirname(folders[0])), "vocabulary"))
    assert set(vocab.columns) >= {"token", "n", "idx"}
    assert {len(r["ids"]) for r in rows.collect()} == {sequence_jobs.WORD_SEQUENCE_LENGTH}
