"""Corpus operators on small made-up rows, odd ones included, against plain Python versions."""

import hashlib
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash
import zstandard
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskframe.llm import (components, decontaminate, exactdedup, fmindex, linededup, mixing, pieces, simhash, tokencounts,
                           tokenfiles, toxicity, urlfilter, warc, words)
from riskframe.llm.storage import fresh_folder

LONG = " ".join(f"word{i % 977} of {i}" for i in range(30_000))
# Made-up rows: repeated, null, empty, blank, non-ASCII, special strings, very long.
TEXTS = ["the cat sat on the mat", "the  cat sat\non the mat ", "the cat sat on the mat", None, "", " \t\n", "Été naïve 東京 ok.", LONG,
         "a<|endoftext|> b  <|endoftext|>c\x1c\x1d x!", "don't stop\n\n\nnow   ", "x" * 3000, "one", "one two", "  lead"]
SCHEMA = "doc_id long, text string, source string, mix string, found string, id long, h long"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, f"s{i % 3}" if i % 5 else None, "m", "f", 1, 2) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[0], (None, "no id", "s1", None, None, None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates(docs, none):
    got = exactdedup.exact_duplicates(docs).collect()
    groups = defaultdict(list)
    for r in docs.collect():
        groups[hashlib.sha256(re.sub("[\x20\x09-\x0D]", "", r.text or "").encode()).hexdigest()].append((-len(r.text or ""), r.doc_id))
    assert len(got) == sum(map(len, groups.values()))
    for r in got:
        group = groups[r.text_sha256]
        assert (r.keep_id, r.group_size) == (min(group)[1], len(group))
    assert sum(r.kept for r in got) == len(groups)
    assert exactdedup.exact_duplicates(none).count() == 0


def test_exact_duplicates_of_a_very_frequent_text(spark, monkeypatch):
    monkeypatch.setattr(exactdedup, "HOT_ROWS", 10)
    rows = spark.range(400).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 2 == 0, "same").otherwise(F.col("id").cast("string")).alias("text"))
    same = exactdedup.exact_duplicates(rows).where("group_size > 1").collect()
    assert len(same) == 200 and {(r.keep_id, r.group_size) for r in same} == {(0, 200)}
    assert [r.doc_id for r in same if r.kept] == [0]


def test_mix_meets_targets_and_repeats(spark, docs, none):
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), F.expr("repeat('w ', cast(1 + id % 50 as int))").alias("text"),
                                    F.expr("case when id < 2000 then 'a' when id < 2700 then 'b' end").alias("source"))
    got = mixing.mix(rows).select("document.*", "mix.*").collect()
    taken, target = defaultdict(int), {}
    for r in got:
        taken[r.source] += r.copies * r.size
        target[r.source] = r.target
        assert 0 <= r.copies <= 2
    assert sum(target.values()) == pytest.approx(1.5 * sum(r.size for r in got))
    assert all(taken[s] == pytest.approx(target[s], rel=0.02) for s in target)
    again = {r.doc_id: r.copies for r in mixing.mix(rows.repartition(7)).select("document.doc_id", "mix.copies").collect()}
    assert again == {r.doc_id: r.copies for r in got}
    assert mixing.mix(docs).count() == docs.count() and mixing.mixed_documents(docs).columns == docs.columns
    assert mixing.mix(none).count() == 0


def test_near_duplicates(docs, none):
    got = simhash.near_duplicates(docs).collect()
    def plain(text):
        w = (text or "").encode().lower().split()
        s = [b" ".join(x) for x in zip(w, w[1:], w[2:])] or ([b" ".join(w)] if w else [])
        h = [xxhash.xxh64_intdigest(x, 42) for x in s]
        return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert all(r.fingerprint == f"{plain(texts[r.doc_id]):016x}" for r in got)
    component = {r.doc_id: r.component_id for r in got}
    assert component[1] == component[2] == 0 and component[4] == component[5] == 3 and component[11] == 11
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.where("doc_id = 0").count() == 1 and kept.where("doc_id in (1, 2, 4, 5)").count() == 0
    assert simhash.near_duplicates(none).count() == simhash.drop_near_duplicates(none).count() == 0


def test_close_pairs_match_brute_force(spark):
    rng = np.random.default_rng(1)
    some = rng.integers(0, 1 << 63, 60, dtype=np.uint64)
    some = np.unique(np.concatenate([some, *(some ^ np.uint64(1 << int(a)) ^ np.uint64(1 << int(b)) ^ np.uint64(1 << int(c)) for a, b, c in rng.integers(0, 64, (20, 3)))]))
    got = simhash.close_pairs(spark.createDataFrame([(int(x),) for x in some.view(np.int64)], "fp long"), 3)
    expected = {tuple(sorted((int(a), int(b)))) for a in some.view(np.int64) for b in some.view(np.int64)
                if a != b and int(np.bitwise_count(np.uint64(int(a) & (2**64 - 1)) ^ np.uint64(int(b) & (2**64 - 1)))) <= 3}
    assert {(r.a, r.b) for r in got.collect()} == expected


def test_components_of_a_chain(spark):
    links = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).unionByName(
        spark.createDataFrame([(100, 101), (103, 101)], "a long, b long"))
    roots = {r.node: r.root for r in components.connected_components(links).collect()}
    assert roots == {**{i: 1 for i in range(1, 61)}, 100: 100, 101: 100, 103: 100}


def test_token_counts_and_files(spark, docs, none, monkeypatch):
    monkeypatch.setattr(pieces, "BLOCK_CHARS", 5000)
    plain = Tokenizer.from_str(pieces.read_tokenizer())
    ids = lambda t: plain.encode(t or "", add_special_tokens=False).ids
    for r in tokencounts.count_tokens(docs, frequent_entries=5).join(docs.select("doc_id", "text").distinct(), "doc_id").collect():
        assert (r.n_tokens, r.n_bytes, r.over_limit) == (len(ids(r.text)), len((r.text or "").encode()), len(ids(r.text)) > 512)
    folder = fresh_folder(spark, "test")
    tokenfiles.write_token_files(docs, folder)
    at = 0
    for r, d in zip(tokenfiles.read_token_files(spark, folder).orderBy("start").collect(), docs.orderBy("doc_id", "text").collect()):
        data = np.array([*ids(d.text), 0], "<u4").tobytes()
        assert (r.doc_id, r.start, r.ids, r.ids_crc32) == (d.doc_id, at, data, zlib.crc32(data))
        at += r.n_tokens
    assert [r.doc_id for r in tokenfiles.read_token_files(spark, folder, [7]).collect()] == [7]
    assert tokencounts.count_tokens(none).count() == tokenfiles.token_documents(none).count() == 0


def test_words_are_met_once_with_any_punctuation(monkeypatch):
    # Made-up texts with letters, marks and special strings in unusual places.
    texts = ["word, word. word's 'tis word", "a  b\n\nc\x1cd e\u0301a naïve, слово! слово", "x1 1x ½x x½ aж жa a_b a’s l'été",
             "end<|endoftext|>end <|endoftext|> end", "漢字word word漢字 ǅ ʯʰ Ѐ҂", " ", ""]
    plain = Tokenizer.from_str(pieces.read_tokenizer())
    encoder = pieces.PieceEncoder(pieces.read_tokenizer(), counts=False)
    for text in texts:
        assert encoder.encode(text) == np.array(plain.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), text
    assert " word" in encoder.known and " word," not in encoder.known
    monkeypatch.setattr(pieces, "CACHE_PIECES", len(encoder.known))
    monkeypatch.setattr(pieces, "KEPT_PIECES", 3)
    first = list(encoder.known)[:3]
    encoder.encode("another")
    assert list(encoder.known) == first


def test_token_file_is_plain_zstandard_and_detects_damage(tmp_path):
    writer = tokenfiles.TokenFileWriter(open(tmp_path / "x", "wb"))
    for n in range(5):
        writer.add(n, bytes([n, 0, 0, 0]) * (n + 1))
    writer.close()
    data = (tmp_path / "x").read_bytes()
    with zstandard.ZstdDecompressor().stream_reader(data, read_across_frames=True) as stream:
        assert stream.read() == b"".join(bytes([n, 0, 0, 0]) * (n + 1) for n in range(5))
    damaged = bytearray(data)
    damaged[12] ^= 255
    (tmp_path / "y").write_bytes(damaged)
    with pytest.raises((ValueError, zstandard.ZstdError)):
        tokenfiles.TokenFileReader(open(tmp_path / "y", "rb"), len(data)).read(0)


@pytest.mark.parametrize("block_bytes", [4 << 20, 60])
def test_benchmark_passages(spark, docs, none, monkeypatch, block_bytes):
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block_bytes)
    items = [(1, "The cat, sat on the MAT"), (2, "one"), (3, None), (4, ""), (5, " ".join(f"w{i}" for i in range(14))), (5, "sat on the")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    more = spark.createDataFrame([(90, "Before. " + " ".join(f"w{i}" for i in range(2, 14)) + ", after"), (91, "w1 w2 w3")], "doc_id long, text string")
    rows = docs.select("doc_id", "text").unionByName(more)
    got = {r.document.doc_id: r.found for r in decontaminate.find_benchmark_passages(rows, benchmark).collect()}
    assert (got[0].n_words, got[0].n_hit, got[0].items) == (6, 6, ["1", "5"])
    assert (got[12].n_hit, got[12].items, got[12].clean_text) == (1, ["2"], " two")
    assert (got[90].n_hit, got[90].items, got[90].clean_text) == (12, ["5"], "Before. , after")
    assert (got[91].n_hit, got[3].n_words, got[3].clean_text, got[7].n_hit) == (0, 0, None, 0)
    clean = decontaminate.remove_benchmark_passages(docs, benchmark)
    assert clean.columns == docs.columns and clean.where("doc_id in (0, 11)").count() == 0
    assert decontaminate.find_benchmark_passages(none, benchmark).count() == 0
    assert decontaminate.find_benchmark_passages(docs, none.select(F.col("doc_id").alias("item_id"), "text")).where("found.n_hit > 0").count() == 0


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(2)
    for top in (1, 2, 5):
        text = np.append(rng.integers(0, top + 1, 400), 0).astype(np.int32)
        index = fmindex.FMIndex(text, top)
        for size in (1, 2, 4):
            phrase = rng.integers(1, top + 1, (20, size))
            low, high = index.search(phrase, np.full(20, size))
            for p, a, b in zip(phrase, low, high):
                assert sorted(index.locate(np.arange(a, b))) == [i for i in range(401 - size) if (text[i:i + size] == p).all()]


def test_toxicity_on_held_out_rows(spark, none):
    rng = np.random.default_rng(3)
    vocabulary = ["river", "stone", "green", "walks", "under", "lamp", "seven", "paper", "cloud", "tram"]
    rows = [(i, " ".join([*rng.choice(vocabulary, 30), *(["grumblefoo"] if i % 4 == 0 else []), *rng.choice(vocabulary, 5)]), int(i % 4 == 0)) for i in range(400)]
    rows = spark.createDataFrame([*rows, (900, None, 1), (901, "", None)], "doc_id long, text string, toxic int")
    model = toxicity.train(rows.select("doc_id", "text"), rows.where("doc_id < 300").select("doc_id", "toxic"), features=300)
    got = rows.where("doc_id >= 300").select("toxic", toxicity.toxicity_score(F.col("text"), model, spark).alias("score"), "text").collect()
    assert all((r.score >= 0.3) == bool(r.toxic) for r in got if r.text) and all(0 <= r.score <= 1 for r in got)
    for unlabelled in (toxicity.train(none, rows.select("doc_id", "toxic")),
                       toxicity.train(rows.select("doc_id", "text"), rows.where("toxic = 1").select("doc_id", "toxic"))):
        assert {r.score for r in rows.select(toxicity.toxicity_score(F.col("text"), unlabelled, spark).alias("score")).collect()} == {0.0}


def test_url_verdicts(spark):
    rules = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/")]
    urls = ["http://A.Example.com/en/1?x#y", "https://www.example.com/en/1", "ftp://b.com/x", "http://b.com", "nonsense", None, "http://notexample.com/en/1", "x://h.org/a#/b"]
    got = {r.page_id: r for r in urlfilter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()}
    assert (got[0].host, got[0].path, got[0].rule, got[0].verdict) == ("a.example.com", "/en/1", "example.com/en/", "block")
    assert [got[i].rule for i in range(1, 8)] == ["www.example.com/en/", "com/", None, None, None, "com/", None]
    assert (got[7].host, got[7].path, got[4].host, got[5].path) == ("h.org", "/a", "", "")


def test_url_templates_follow_labels(spark):
    rows = [("h.org", [kind, "*"], bad) for kind, bad in (("ads", 1), ("news", 0)) for _ in range(60)] + [("h.org", ["ads", "new"], None), ("h.org", ["blog", "*"], None)]
    labelled = spark.createDataFrame(rows, "host string, segments array<string>, blocked int")
    assert {tuple(r.segments) for r in urlfilter.rejected_templates(labelled).collect()} == {("ads", "*")}
    assert {tuple(r.segments) for r in urlfilter.rejected_templates(labelled, min_share=0.05).collect()} == {("ads", "*"), ("ads", "new")}


def test_unlabelled_branches_follow_similar_ones(spark):
    deep = ["a", "b", "c", "d", "e"]
    rows = [(host, [*deep, kind, "*"], bad if host == "h.net" else None) for host in ("h.net", "h.org") for kind, bad in (("ads", 1), ("news", 0))
            for _ in range(30)] + [("other.org", [*deep, "ads", "*"], None)] + [("other.org", ["home"], None)] * 90
    labelled = spark.createDataFrame(rows, "host string, segments array<string>, blocked int")
    got = {(r.host, r.segments[-2]) for r in urlfilter.rejected_templates(labelled).collect()}
    assert got == {("h.net", "ads"), ("h.org", "ads")}
    assert urlfilter.rejected_templates(labelled.limit(0)).count() == 0


def test_archives_round_trip(spark):
    big = "é" * 700
    pages = [(1, "http://a/1", big), (2, "http://a/2", big), (3, None, "small"), (4, "http://a/4\r\nX: y", "small"), (5, "u", None), (2, "http://a/2", big)]
    folder = fresh_folder(spark, "test")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    got = warc.captures(warc.read_records(spark, folder)).collect()
    assert len(got) == 6 and all(r.request and r.metadata for r in got)
    kinds = {r.capture_id: (r.response.kind, r.response.refers_to) for r in got}
    assert kinds["urn:page:1:1"] == ("revisit", "urn:page:2:1") and kinds["urn:page:2:1"] == ("response", None)
    assert kinds["urn:page:2:2"][0] == "revisit" and kinds["urn:page:3:1"] == kinds["urn:page:4:1"] == ("response", None)
    assert {bytes(r.response.payload).decode() for r in got if r.response.payload is not None} == {big, "small", ""}


def test_recurring_lines(spark, docs, none):
    names = ["Ada", "Bo", "Cy", "Di", "Ed", "Flo", "Gus", "Hal", "Ida", "Jo", "Kim", "Lou"]
    rows = [(i, f"Own line number {'abcdefghijkl'[i]} here\nPosted on 2024-01-{i:02d} by {names[i]} in News\n\nAll rights reserved.") for i in range(12)]
    got = linededup.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string"), leading_tokens=2).orderBy("doc_id").collect()
    assert all("Posted" not in r.text and "rights" not in r.text and r.n_lines == 4 for r in got)
    assert linededup.drop_recurring_lines(docs).where("n_dropped > 0").count() == 0
    assert linededup.drop_recurring_lines(none).count() == 0


def test_lines_recur_from_the_same_count_in_a_large_corpus(spark):
    own = F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij")
    docs = spark.range(200_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 15, F.concat(F.lit("All rights reserved.\n"), own)).alias("text"))
    assert linededup.drop_recurring_lines(docs).where("n_dropped = 1").count() == 15


def test_long_lines_recur_from_two_different_texts(spark):
    passage, copied = (" ".join(f"{start}{a}{b}" for a in "abcdefgh" for b in "abcdefgh") for start in "xy")
    texts = [f"{passage}\nOwn words.", f"Other words.\n{passage}", f"{copied}\nShort line.", f"{copied}\nShort line.", "Short line.\nThe end."]
    got = linededup.drop_recurring_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.text for r in got] == ["Own words.", "Other words.", *texts[2:]]


def test_lines_without_evidence_stay(spark):
    rng = random.Random(1)
    numbers = lambda n: " ".join(str(rng.randrange(10 ** 6)) for _ in range(n))
    texts = [numbers(4) for _ in range(12)] + [numbers(60) for _ in range(3)] + ["Three lines\nof one text\nin twelve copies"] * 12
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = linededup.drop_recurring_lines(docs).orderBy("doc_id").collect()
    assert [r.text for r in got] == texts and not any(r.n_dropped for r in got)


def test_documents_of_very_many_lines(spark):
    lines = [f"{'stock' if n % 2 else 'own'} line" for n in range(80_000)]
    docs = spark.range(12).select(F.col("id").alias("doc_id"), F.concat(
        F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij"), F.lit("\n" + "\n".join(lines) + "\n\nend")).alias("text"))
    got = linededup.drop_recurring_lines(docs).select("n_lines", "n_dropped", F.length("text").alias("left")).collect()
    assert {tuple(r) for r in got} == {(80_003, 80_001, 2), (80_003, 80_001, 3)}


def test_lines_that_start_with_an_id_share_a_template(spark):
    # Made-up log lines: the ids differ in letters and digits.
    rows = [(i, f"user-{a}7{b}{i} logged in\nKept {a}{b}") for i, (a, b) in enumerate(zip("abcdefghijkl", "mnopqrstuvwx"))]
    got = linededup.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == 12 and all(r.n_dropped == 1 and r.text.startswith("Kept") for r in got)


def test_word_blocks_keep_words_whole():
    data = LONG.encode()
    parts = list(words.blocks(data, 1000))
    assert b"".join(parts) == data and [w for p in parts for w in p.split()] == data.split()
