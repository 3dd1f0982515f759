"""The stages in a row, on a small corpus with one case for each of them."""

from __future__ import annotations

import random

import numpy as np

import corpus_pipeline
from commentlab.llm.byte_bpe import decode, default_ranks


def test_each_stage_takes_out_its_own(spark, tmp_path):
    rng = random.Random(8)
    # An invented vocabulary; "vile" marks texts that are labelled toxic, "%%" poor ones.
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randrange(3, 9))) for _ in range(3000)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    texts = [prose(80) for _ in range(400)]
    toxic, poor = set(range(0, 400, 8)), set(range(1, 400, 8))
    for i in toxic:
        texts[i] += " vile"
    for i in poor:
        texts[i] = texts[i].replace(" ", "%% ")
    question, passage = prose(30), prose(50)
    texts[2], texts[3] = texts[3] + " " + prose(80), texts[3] + " " + prose(80)
    texts[4] = texts[5]
    texts[6] += " " + passage
    texts[7] += " " + passage
    texts[10] += " " + question
    texts[11] = None
    root = str(tmp_path)
    docs = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(root + "/documents.parquet")
    labels = [(i, int(i not in poor), int(i in toxic)) for i in range(0, 400) if i % 16 not in (8, 9)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(root + "/labels.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(root + "/benchmark.parquet")

    out = {r.doc_id: r for r in decode(corpus_pipeline.run(spark, root), default_ranks()).collect()}
    assert not out.keys() & (toxic | poor | {5, 10})
    assert len(set(range(400)) - toxic - poor - {5, 10} - out.keys()) <= 2
    text = lambda i: bytes(out[i].decoded).decode()
    assert text(6) == texts[6].removesuffix(" " + passage) and text(7) == texts[7].removesuffix(" " + passage)
    assert text(12) == texts[12] and out[12].n_tokens == len(np.frombuffer(out[12].ids, "<u4"))
