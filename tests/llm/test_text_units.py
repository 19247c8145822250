"""Byte-level token ids, periodic runs and whitened vectors against plain versions."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from riskframe.llm import bytepairs, jobs, periodicruns, whitening

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Made up for the test: white space, contractions, a special token's string, letters newer than Java 17, long words.
TEXTS = ["", None, "a", "  ", " \n\n x", "It's  we'll 123 !", "<|endoftext|>", "z" * 3000, "naïve café 漢字 😀😀    x",
         "\x00\x01\x1c a\x85b", "qzxj" * 200, "a b\tc\r\n d   ", "ࡰࡱ x\U00031350\U00031351", "same words here", "same words here"]


def sha(text: bytes) -> str:
    return hashlib.sha256(text).hexdigest()


@pytest.fixture(scope="module")
def library():
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=bytepairs.read_ranks(), special_tokens={})


def test_ids_and_bytes_equal_the_library(spark, library, tmp_path):
    rows = [(i, t, i) for i, t in enumerate(TEXTS)] + [(3, "a repeated id", None), (None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, n_tokens long").write.parquet(f"{tmp_path}/documents.parquet")
    got = Counter(map(tuple, jobs.token_round_trip(spark, str(tmp_path)).collect()))
    ids = {t: library.encode_ordinary(t or "") for _, t, _ in rows}
    assert got == Counter((i, len(ids[t]), sha(",".join(map(str, ids[t])).encode()), sha((t or "").encode())) for i, t, _ in rows)


def test_ids_of_real_documents(spark, library):
    documents = jobs.table(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.001", "documents").withColumn("ids", F.lit("replaced"))
    rows = bytepairs.encode_texts(documents, bytepairs.read_ranks(), frequent_entries=100).select("text", "ids", "source").collect()
    assert len(rows) == documents.count()
    assert all(r.ids == library.encode_ordinary(r.text or "") for r in rows)


def test_encoding_an_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert bytepairs.encode_texts(empty, bytepairs.read_ranks()).collect() == []


def test_long_words_merge_as_short_ones(library):
    ranks, rng = bytepairs.read_ranks(), random.Random(5)
    for _ in range(300):
        word = "".join(rng.choice("abehinst") for _ in range(rng.randint(1, 40)))
        if word.encode() not in ranks:
            assert bytepairs.merge_with_queue(word.encode(), ranks) == library.encode_ordinary(word)


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    found: dict = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(6, 4 * period) and end > start:
                found.setdefault((start, end + period - start), period)
            start = end + 1 if end == start else end
    return sorted((start, length, period) for (start, length), period in found.items())


def random_words(rng: random.Random) -> list[str]:
    letters = rng.choice(["a", "ab", "ab", "abc", "abcdefghijkl"])
    words = [rng.choice(letters) for _ in range(rng.randint(0, 60))]
    part = [rng.choice(letters) for _ in range(rng.randint(1, 9))]
    cut = rng.randint(0, len(words))
    return words[:cut] + part * rng.randint(0, 12) + part[:rng.randint(0, len(part))] + words[cut:]


def test_runs_equal_a_plain_search():
    rng = random.Random(3)
    for _ in range(2000):
        words = random_words(rng)
        assert periodicruns.periodic_runs(words) == plain_runs(words)


def test_run_report(spark):
    rng = random.Random(4)
    texts = ["", None, " \t\n", "ha " * 5, "ha " * 6, "x " + "to be or " * 4 + "\ny", "word", "word"] + [" ".join(random_words(rng)) for _ in range(60)]
    documents = spark.createDataFrame([(i % 60, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    wanted = []
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = plain_runs(words)
        dropped = {w for s, length, q in runs for w in range(s + q, s + length)}
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2])) if runs else (None,) * 3
        wanted.append((i % 60, len(runs), *best, 1000 * best[1] // best[2] if runs else None,
                       sha("".join("%d,%d,%d\n" % r for r in runs).encode()),
                       sha(" ".join(w for n, w in enumerate(words) if n not in dropped).encode())))
    assert Counter(map(tuple, jobs.run_report(documents).collect())) == Counter(wanted)
    assert jobs.run_report(documents.limit(0)).collect() == []


def test_leading_components_of_hard_matrices():
    rng = np.random.default_rng(1)
    free = rng.standard_normal((300, 40))
    free[:, 3] = free[:, 4]
    for matrix in (np.cov(free.T), np.eye(20), np.diag([3.0, 3, 3, 1, 0, 0]), np.ones((5, 5)), np.zeros((3, 3)), np.array([[2.0]])):
        values, vectors = whitening.leading_components(matrix, 16)
        known = np.linalg.eigvalsh(matrix)[::-1]
        known = known[:16][known[:16] > 1e-12]
        assert np.allclose(values, known, rtol=1e-13)
        assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)
        assert np.allclose(matrix @ vectors, vectors * values, atol=1e-12)


@pytest.mark.parametrize("seed", [4, 15, 118, 146, 278])
def test_leading_components_with_close_neighbours(seed):
    """Noise has eigenvalues so close together that an iteration can be drawn to the next one."""
    draw = np.random.default_rng(seed)
    size, rows = int(draw.choice([8, 20, 64])), int(draw.choice([500, 2000, 10000]))
    matrix = np.cov(draw.standard_normal((rows, size)).T * 8, bias=True)
    values, vectors = whitening.leading_components(matrix, 16)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:16], rtol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-10)


def test_whitened_vectors(spark):
    rng = np.random.default_rng(2)
    good = (rng.standard_normal((200, 5)) * [5, 4, 3, 2, 1]).tolist()
    good += good[:30]  # copies weigh nothing
    odd = [None, [], [1.0, None, 1.0, 1.0, 1.0], [float("nan")] * 5, [float("inf")] * 5, [1.0, 2.0]]
    vectors = spark.createDataFrame([(i, v, 0) for i, v in enumerate(good + odd)], "vec_id long, embedding array<float>, n int")
    got = whitening.whiten(vectors, components=3).toPandas().sort_values(["vec_id", "component"])
    x = np.floor(64 * np.asarray(good, np.float32).astype(float)).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    variance, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    expected = (x - total / n) @ axes[:, :-4:-1] / np.sqrt(variance[:-4:-1])
    assert got.vec_id.tolist() == np.repeat(range(len(good)), 3).tolist() and set(got.n) == {n}
    assert got.deviation.tolist() == np.repeat(((n * x - total) ** 2).sum(axis=1), 3).tolist()
    assert np.allclose(np.abs(got.whitened.to_numpy().reshape(-1, 3)), np.abs(expected), atol=1e-8)
    assert np.allclose(got.explained[:3], variance[:-4:-1] / variance.sum()) and got.identity_error.max() < 1e-9


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]])
def test_nothing_to_whiten(spark, rows):
    assert whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect() == []
