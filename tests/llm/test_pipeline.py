"""The corpus pipeline over made-up documents."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


def test_each_stage_takes_effect(spark, docs, texts, tmp_path):
    leaked = next(t for i, t in sorted(texts.items()) if t and 100 < len(t.split()) < 400)
    spark.createDataFrame([(1, " ".join(leaked.split()[10:40]))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    stored = docs.drop("lang").selectExpr("*", "'xx' as lang")
    stored.write.parquet(f"{tmp_path}/documents.parquet")
    rows, counts = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        rows = stage(spark, rows, str(tmp_path))
        assert rows.columns == stored.columns, name
        counts.append({r["doc_id"] for r in rows.collect()})
    lettered = {i for i, t in texts.items() if any(c.isalpha() for c in t or "")}
    assert counts[0] == lettered and lettered > counts[1] > counts[2] >= counts[3]
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == counts[3]


@pytest.mark.parametrize("label", [None, "und"])
def test_documents_without_language_labels_stay_if_they_have_a_letter(spark, docs, texts, tmp_path, label):
    unlabelled = docs.withColumn("lang", F.lit(label).cast("string"))
    kept = corpus_pipeline.keep_known_languages(spark, unlabelled, str(tmp_path))
    assert kept.columns == unlabelled.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, t in texts.items() if any(c.isalpha() for c in t or "")}


def test_texts_like_no_learned_language_go(spark, tmp_path):
    # Made-up languages, each with its own syllables, and letter noise without a label.
    rng = random.Random(6)
    syllables = {k: ["".join(rng.choices("abcdefghijklmnop", k=3)) for _ in range(40)] for k in ("l0", "l1", "l2", "l3")}
    texts = [(" ".join("".join(rng.choices(syllables[k], k=rng.randint(1, 3))) for _ in range(rng.choice([15, 80, 400]))), k) for k in syllables for _ in range(60)]
    noise = ["".join(rng.choices(letters, k=400)) for letters in ("qrstuvwxyz ", "QRSTUVWXYZ0123456789+/", "абвгдежз ", "漢字仮名交文") for _ in range(5)]
    # A third of the documents has no label, so the model hasn't seen them.
    rows = [(i, t, k if i % 3 else None, "own") for i, (t, k) in enumerate([*texts, ("qx", None), *((t, None) for t in noise)])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, str(tmp_path)).collect()
    assert sorted(tuple(r) for r in kept) == sorted(rows[: len(texts) + 1])
