"""Language identification, vector search and URL rules."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillstar.llm import language
from tillstar.llm.url_filter import judge_urls


@pytest.mark.parametrize("languages", [2, 4, 9])
def test_languages_are_told_apart_on_held_out_texts(spark, languages):
    # Made-up languages: each prefers its own letters.
    rng = random.Random(2)
    weights = [[rng.random() ** 2 for _ in "abcdefghij"] for _ in range(languages)]
    rows = [(i, "".join(rng.choices("abcdefghij", weights[i % languages], k=300)), f"l{i % languages}") for i in range(60 * languages)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    held_out = F.floor(F.col("doc_id") / languages) % 4 == 2
    model = language.train(docs.where(~held_out))
    found = language.identify(docs.where(held_out), model).collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in found]) > 0.95 and all(0 <= r["score"] <= 1 for r in found)


def test_language_of_odd_texts(docs, no_docs, texts):
    labelled = docs.withColumn("lang", F.lit("only"))
    found = {r["doc_id"]: r for r in language.identify(docs, language.train(labelled)).collect()}
    assert set(found) == set(texts)
    assert all(found[i]["lang_pred"] == ("only" if any(c.isalpha() for c in t or "") else "und") for i, t in texts.items())
    assert {r["lang_pred"] for r in language.identify(docs, language.train(no_docs)).collect()} == {"und"}
    assert language.identify(no_docs, None).count() == 0


def test_url_rules(spark):
    rules = spark.createDataFrame([("org/", "allow"), ("example.org/en/1", "block"), ("example.org/en/1", "block"), (None, "block"), ("com/", None), ("noslash", "block")], "rule string, verdict string")
    pages = {
        "http://Blog.EXAMPLE.org/en/12?x": ("blog.example.org", "/en/12", "example.org/en/1", "block"),
        "https://example.org/en/2#/en/1": ("example.org", "/en/2", "org/", "allow"),
        "x://notorg/": ("notorg", "/", None, "allow"), "x://org": ("org", "", None, "allow"),
        "x://a.com/": ("a.com", "/", "com/", "allow"), "example.org/en/1": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow"),
        "x://y?u=http://a.org/": ("y", "", None, "allow"), "x://noslash/": ("noslash", "/", None, "allow"),
    }
    table = spark.createDataFrame([(u, "own") for u in pages] * 2, "url string, rule string")
    got = judge_urls(table, rules).collect()
    assert len(got) == 2 * len(pages) and {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in got} == pages
    assert judge_urls(table.limit(0), rules).count() == 0
    assert {r["verdict"] for r in judge_urls(table, rules.limit(0), "block").collect()} == {"block"}
