"""The corpus pipeline on made-up documents, with toxic, copied and benchmark texts among them, and on empty tables."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, source string, n_chars long"


def write_tables(spark, path, rows, items, toxic):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame(toxic, "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")


def test_stages_remove_what_they_should(spark, tmp_path):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(400)]
    insults = ["zzvile", "zzrotten", "zzfoul", "zzwretch"]
    passage = " ".join(rng.choices(words, k=14))
    text = {i: " ".join(rng.choices(words, k=40) + (rng.choices(insults, k=8) if i % 3 == 0 else [])) for i in range(150)}
    text[151], text[152] = text[1], " ".join(rng.choices(words, k=30)) + " " + passage + " end"
    write_tables(spark, str(tmp_path), [(i, t, f"s{i % 2}", len(t)) for i, t in text.items()], [("q", passage)],
                 [(i, int(i % 3 == 0)) for i in range(100)])
    docs, kept = corpus_pipeline.table(spark, str(tmp_path), "documents"), []
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = corpus_pipeline.staged(stage(spark, docs, str(tmp_path)), name.replace(" ", "-"))
        assert sorted(docs.columns) == ["doc_id", "n_chars", "source", "text"]
        kept.append({r.doc_id: r.text for r in docs.collect()})
    clean = {i for i in text if i % 3 or i > 150}
    assert set(kept[0]) == clean
    assert len(kept[1]) == len(clean) - 1 and len({1, 151} & set(kept[1])) == 1
    assert set(kept[2]) == set(kept[1]) and passage not in kept[2][152] and kept[2][152].endswith("end")
    assert all(kept[2][i] == text[i] for i in kept[2] if i != 152)


def test_empty_tables(spark, tmp_path):
    write_tables(spark, str(tmp_path), [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
