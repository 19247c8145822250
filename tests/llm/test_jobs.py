"""Corpus jobs on small tables that the test writes, against plain versions of what each returns."""

import hashlib
import re
import zlib

import pytest
from pyspark.sql import functions as F

from riskframe.llm import jobs

QUESTION = "which river runs through the old town before it meets the sea at noon"
# Made-up texts: benchmark passages whole, cut short and in capitals, short items, repeats, null and blank ones.
TEXTS = ["so " + QUESTION + " then", QUESTION.upper(), " ".join(QUESTION.split()[:9]), "Two words, here", "two", None, "", " \n",
         QUESTION + ". " + QUESTION, "x " * 40 + "two words"]
ITEMS = [("q1", QUESTION), ("q10", "two words"), ("q2", "nothing of this kind stands in any of the texts above here"), ("q3", ""), ("q4", None)]
PAGES = ["<p>" + "long page " * 200, "<p>short", None, "", "<p>" + "long page " * 200, "é" * 500, "é" * 500, "<p>short"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    documents = spark.createDataFrame([(i, t, f"s{i % 2}") for i, t in enumerate(TEXTS)], "doc_id long, text string, source string")
    pages = spark.createDataFrame([(i, f"http://a.example/{i}", t) for i, t in enumerate(PAGES)], "page_id long, url string, html string")
    documents.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    documents.select("doc_id", F.lit(0).alias("toxic")).write.parquet(f"{path}/labels.parquet")
    pages.withColumn("fetched_at", F.lit("2024-01-01 00:00:00").cast("timestamp_ntz")).write.parquet(f"{path}/pages.parquet")
    return path


def test_benchmark_overlap(spark, folder):
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    for r in jobs.benchmark_overlap(spark, folder).collect():
        own, hit, items = words(TEXTS[r.doc_id]), set(), []
        for item, text in ITEMS:
            size = min(10, len(words(text)))
            windows = [words(text)[i:i + size] for i in range(len(words(text)) - size + 1)] if size else []
            found = [i for i in range(len(own) - size + 1) if own[i:i + size] in windows]
            hit.update(i + k for i in found for k in range(size))
            items += [item] if found else []
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == (len(own), len(hit), len(items), digest, bool(hit))


def test_page_captures(spark, folder):
    got = {r.page_id: r for r in jobs.page_captures(spark, folder).collect()}
    assert sorted(got) == list(range(len(PAGES)))
    for n, html in enumerate(PAGES):
        payload = (html or "").encode()
        last = max(i for i, other in enumerate(PAGES) if (other or "").encode() == payload)
        revisit = len(payload) >= 1000 and last != n
        assert got[n][1:] == (len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if revisit else "response", last if revisit else None)


def test_toxicity_without_toxic_labels(spark, folder):
    got = jobs.toxicity_scores(spark, folder).collect()
    assert {(r.doc_id, r.held_out, r.score, r.predicted) for r in got} == {
        (i, zlib.crc32(str(i).encode()) % 4 == 2, 0.0, 0) for i in range(len(TEXTS))}
