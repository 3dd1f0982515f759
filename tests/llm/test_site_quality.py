"""Quality of documents: accuracy on labels held out from fitting, the pull of a site, odd rows."""

from __future__ import annotations

import pytest

from commentlab.llm.site_quality import classify_documents, site_posteriors

GOOD = "the river carries cold water past the old mill and on to the quiet sea number{}"
BAD = "CLICK here $$$ WIN win WIN now!!! offer{}"
SCHEMA = "doc_id long, text string, lang string, source string, quality string"


def _documents(spark, n):
    """Made-up prose and made-up junk in turn, with a column whose name clashes with a result's."""
    rows = [(i, (GOOD if i % 2 else BAD).format(i), "en", f"site{i % 4}", "clash") for i in range(n)]
    return spark.createDataFrame(rows, SCHEMA)


def _labels(spark, ids):
    return spark.createDataFrame([(i, i % 2, 0) for i in ids], "doc_id long, quality int, toxic int")


def test_held_out_documents_are_judged_right(spark):
    docs = _documents(spark, 200)
    judged = classify_documents(docs, _labels(spark, range(100))).filter("doc_id >= 100").collect()
    assert len(judged) == 100
    assert all(r.keep == bool(r.doc_id % 2) for r in judged)
    assert all(r.toxic < 0.01 for r in judged)


def test_odd_documents_get_a_row_each(spark):
    odd = [(500, None, None, None, None), (501, "", "en", "site1", None), (None, "word", "en", "new", None), (7, GOOD, "en", "site3", None)]
    docs = _documents(spark, 60).union(spark.createDataFrame([*odd, (502, "long " * 100_000, "en", "site1", None)], SCHEMA))
    labels = _labels(spark, range(60)).union(spark.createDataFrame([(1, None, 0), (None, 1, 1)], "doc_id long, quality int, toxic int"))
    judged = classify_documents(docs, labels)
    assert judged.count() == 65
    assert judged.filter("quality is null or toxic is null or keep is null").isEmpty()


@pytest.mark.parametrize("labelled", [0, 4])
def test_too_few_labels_keep_everything(spark, labelled):
    judged = classify_documents(_documents(spark, 10), _labels(spark, range(labelled))).collect()
    assert len(judged) == 10 and all(r.keep and r.quality is None for r in judged)


def test_no_documents_give_no_rows(spark):
    assert classify_documents(_documents(spark, 10).limit(0), _labels(spark, range(10))).isEmpty()


def test_large_sites_speak_for_themselves_and_small_ones_do_not(spark):
    sites = [("good", 0.9, 2000), ("poor", 0.1, 2000), ("small", 0.9, 2)]
    rows = [(site, "all", p, False) for site, p, n in sites for _ in range(n)]
    undecided = [(site, "all", 0.5, True) for site, _, _ in sites]
    pages = spark.createDataFrame(rows + undecided, "site string, path string, quality double, undecided boolean")
    found = site_posteriors(pages, ["quality"], "site", "path").filter("undecided").collect()
    posterior = {r.site: r.quality for r in found}
    assert posterior["good"] > 0.85 and posterior["poor"] < 0.15
    assert 0.5 < posterior["small"] < 0.8
