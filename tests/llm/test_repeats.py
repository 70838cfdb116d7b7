"""Removing repeated passages and strings, against brute force over all windows."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from tillstar.llm import repeats
from tillstar.llm.passages import remove_repeated_passages, word_tokens
from tillstar.llm.strings import byte_tokens, front_coded, merge_runs, remove_repeated_strings


def words_left(texts, width):
    split = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in texts.items()}
    first, left = {}, {}
    for i, words in sorted(split.items()):
        for a in range(len(words) - width + 1):
            first.setdefault(tuple(words[a : a + width]), i)
    for i, words in split.items():
        gone = {x for a in range(len(words) - width + 1) if first[tuple(words[a : a + width])] < i for x in range(a, a + width)}
        left[i] = len(words), len(gone), " ".join(w for x, w in enumerate(words) if x not in gone).encode()
    return left


def bytes_left(texts, width):
    seen, left = set(), {}
    for i, text in sorted(texts.items()):
        raw, gone = (text or "").encode(), set()
        for a in range(len(raw) - width + 1):
            if raw[a : a + width] in seen:
                gone.update(range(a, a + width))
            seen.add(raw[a : a + width])
        left[i] = len(raw), len(gone), sum(x - 1 not in gone for x in gone), bytes(b for x, b in enumerate(raw) if x not in gone)
    return left


@pytest.mark.parametrize("width", [50, 7])
def test_passages_equal_brute_force(docs, texts, width):
    got = {r[0]: (r[1], r[2], bytes(r[3])) for r in remove_repeated_passages(docs, width).collect()}
    assert got == words_left(texts, width)


@pytest.mark.parametrize("width", [100, 21])
def test_strings_equal_brute_force(docs, texts, width):
    got = {r[0]: (*r[1:4], bytes(r[4])) for r in remove_repeated_strings(docs, width).collect()}
    assert got == bytes_left(texts, width)


@pytest.mark.parametrize("remove", [remove_repeated_passages, remove_repeated_strings])
def test_rows_without_an_id_stay_whole_and_take_nothing_from_others(spark, no_docs, texts, remove):
    text = next(t for t in texts.values() if t and len(t) > 500)
    rows = spark.createDataFrame([(None, text), (None, text), (5, text), (None, None)], "doc_id long, text string")
    assert remove(no_docs).count() == 0
    assert sorted(((r["doc_id"], r["n_removed"]) for r in remove(rows).collect()), key=str) == [(5, 0), (None, 0), (None, 0), (None, 0)]


@pytest.mark.parametrize("remove", [remove_repeated_passages, remove_repeated_strings])
def test_documents_that_share_an_id_lose_only_their_own_repeats(spark, texts, remove):
    copied, clean, other = sorted(t for t in texts.values() if t and 800 < len(t) < 2000)[:3]
    # Part of the repeat is settled by whole segments, part only by comparing them.
    mixed = clean[:300] + " " + copied[100:600] + " " + other[:200]
    rows = [(1, copied), (2, copied), (2, clean), (3, mixed), (3, other)]
    got = remove(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    removed = sorted((r["doc_id"], r["n_removed"] > 0, bytes(r["kept"]).split() == clean.encode().split()) for r in got if r["doc_id"] < 3)
    assert removed == [(1, False, False), (2, False, True), (2, True, False)]
    assert any(r["n_removed"] == 0 and bytes(r["kept"]).split() == other.encode().split() for r in got if r["doc_id"] == 3)


def test_repeated_rows_of_an_id_count_as_one_document(spark, texts):
    text = texts[min(i for i, t in texts.items() if t and len(t) > 500)]
    twice = spark.createDataFrame([(1, text), (1, text), (2, text)], "doc_id long, text string")
    assert sorted((r[0], r[2] > 0) for r in remove_repeated_passages(twice).collect()) == [(1, False), (1, False), (2, True)]


def test_repeated_rows_keep_strings_that_occur_nowhere_earlier(spark, texts):
    first, second, third = sorted(t for t in texts.values() if t and 500 < len(t) < 1500)[:3]
    made = {1: first + second, 2: third[:200] + first[90:400] + third[200:]}
    rows = [(1, made[1]), (1, made[1]), (2, made[2])]
    twice = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    expected = bytes_left(made, 100)
    got = sorted((r[0], *r[1:4], bytes(r[4])) for r in remove_repeated_strings(twice).collect())
    assert got == [(i, *expected[i]) for i in (1, 1, 2)] and expected[1][1] == 0 < expected[2][1]


@pytest.mark.parametrize("remove, left, width", [(remove_repeated_passages, words_left, 20), (remove_repeated_strings, bytes_left, 60)])
def test_frequent_pieces_change_nothing_in_the_result(docs, texts, monkeypatch, remove, left, width):
    monkeypatch.setattr(repeats, "FREQUENT", 3)
    monkeypatch.setattr(repeats, "SAMPLED", 1)
    got = {r[0]: (*r[1:-1], bytes(r[-1])) for r in remove(docs, width).collect()}
    assert got == left(texts, width)


@pytest.mark.parametrize("tokens, gram, width, words", [(word_tokens, 8, 50, 30), (byte_tokens, 16, 100, 12)])
def test_a_frequent_line_does_not_bring_all_documents_together(spark, monkeypatch, tokens, gram, width, words):
    monkeypatch.setattr(repeats, "FREQUENT", 20)
    monkeypatch.setattr(repeats, "SAMPLED", 1)
    rng = random.Random(8)
    line, *others = (" ".join("".join(rng.choices("abcdef", k=5)) for _ in range(n)) for n in (words, *[60] * 600))
    rows = [(i, f"{others[i]} {line} {others[i + 300]}") for i in range(300)]
    marks = repeats._marks(repeats.Unit(width, gram, True, tokens), spark.createDataFrame(rows, "doc_id long, text string").withColumn("text_id", F.hash("text")))
    largest = marks.where("anchor is not null").groupBy("anchor").count().agg({"count": "max"}).first()[0]
    assert (largest or 0) <= 20


def test_merged_runs_are_sorted_and_know_their_common_prefixes():
    runs = [sorted(r) for r in ([b"abc", b"abd", b"b"], [b"ab", b"abd", b"", b"abda"], [b"zz"], [], [b"abd"])]
    merged = list(merge_runs([front_coded(r) for r in runs]))
    suffixes = [runs[run][place] for run, place, _ in merged]
    assert suffixes == sorted(sum(runs, []))
    for before, suffix, (_, _, shared) in zip([b"", *suffixes], suffixes, merged):
        assert suffix[:shared] == before[:shared] and (suffix[shared : shared + 1] != before[shared : shared + 1] or shared == len(suffix) == len(before))
