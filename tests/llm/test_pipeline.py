"""The corpus pipeline on a small made-up corpus and on the given tables."""

from __future__ import annotations

import random

import corpus_pipeline
from corpus import sentence


def test_stages_take_effect(spark, tmp_path):
    rng = random.Random(3)

    def text(letters, n=120):
        return " ".join(sentence(rng, n, 900)).translate(str.maketrans("w0123456789", letters))

    english, french = "tehaoisnrld", "éuàçmèqvxpj"  # two alphabets stand for two languages
    item = text(english, 15)
    docs = [(i, text(english if i % 2 else french), "en" if i % 2 else "fr", "s", 1) for i in range(40)]
    docs[9] = (9, f"{docs[9][1]} {item} {text(english)}", "en", "s", 1)  # holds a benchmark passage
    docs += [(40, docs[7][1], "en", "s", 1), (41, "12 34", "en", "s", 1), (42, None, None, None, None)]
    docs = [(d, f"{t}\nAll rights reserved." if t and d < 40 else t, *rest) for d, t, *rest in docs]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    columns = spark.read.parquet(str(tmp_path / "documents.parquet")).columns
    frame = spark.read.parquet(str(tmp_path / "documents.parquet"))
    left = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, frame, str(tmp_path)).write.parquet(str(tmp_path / name))
        frame = spark.read.parquet(str(tmp_path / name))
        left[name] = {r["doc_id"] for r in frame.collect()}
        assert name == "packing" or frame.columns == columns
        if name == "lines":
            assert sum("All rights" in r["text"] for r in frame.collect()) == 1
            assert all(r["n_chars"] == len(r["text"]) for r in frame.collect())
    assert left["language"] == set(range(41))
    assert left["lines"] == set(range(41))
    assert left["near_duplicates"] == set(range(40))
    assert left["benchmark"] == left["packing"] == set(range(40)) - {9}


def test_rows_without_an_id_and_repeated_rows(spark, tmp_path):
    rng = random.Random(6)
    one, two, item = (" ".join(sentence(rng, 60, 900)) for _ in range(3))
    rows = [(None, one), (None, two), (None, f"{two} {item}"), (5, one), (5, one), (5, two), (4, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [(5, one), (5, two), (None, f"{two} {item}"), (4, None)]))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path)).collect()
    assert sorted(map(str, map(tuple, clean))) == sorted(str(r) for r in rows if r != (None, f"{two} {item}"))


def test_run_on_the_documents(spark, sf_dir, odd_dir):
    for folder in (sf_dir, odd_dir):
        pieces = corpus_pipeline.run(spark, folder)
        assert 0 < pieces.select("doc_id").distinct().count() < spark.read.parquet(f"{folder}/documents.parquet").count()
