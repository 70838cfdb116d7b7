"""Fingerprints and the differences recovered from subtracted tables."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tillstar.llm import fingerprints


@pytest.mark.parametrize("sweeps", [4, 1])  # with one sweep, many pairs must be tried again with larger tables
def test_differences_equal_those_of_sets(spark, monkeypatch, sweeps):
    monkeypatch.setattr(fingerprints, "SWEEPS", sweeps)
    rng = random.Random(7)
    draw = lambda n: [rng.getrandbits(63) - (1 << 62) for _ in range(n)]
    rows = [([], []), ([], [1]), ([5], [5]), (draw(3_000), draw(10))]
    for _ in range(150):
        both = draw(rng.randint(0, 30))
        rows.append((both + draw(rng.randint(0, 9)), draw(rng.randint(0, 9)) + both))
    pairs = spark.createDataFrame([(i % 7, i, a, b, "own") for i, (a, b) in enumerate(rows)], "part int, no int, a array<long>, b array<long>, cells string")
    found = fingerprints.differences(pairs, ["no"]).collect()
    assert sorted(r["no"] for r in found) == [i for i, (a, b) in enumerate(rows) if set(a) != set(b)]
    assert all((set(r["removed"]), set(r["added"])) == (set(rows[r["no"]][0]) - set(rows[r["no"]][1]), set(rows[r["no"]][1]) - set(rows[r["no"]][0])) for r in found)
    assert fingerprints.differences(pairs.limit(0), ["no"]).count() == 0


def test_pairs_tried_again_are_picked_before_their_digests_move(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "SWEEPS", 1)
    plans, kept = [], fingerprints.kept
    monkeypatch.setattr(fingerprints, "kept", lambda df: plans.append(df._jdf.queryExecution().sparkPlan().toString()) or kept(df))
    rows = [(i, 0, [i * 100 + n for n in range(20)], [-i * 100 - n for n in range(1, 20)]) for i in range(60)]
    fingerprints.differences(spark.createDataFrame(rows, "no int, other int, a array<long>, b array<long>"), ["no", "other"], F.count, 3)
    assert len(plans) > 1
    for again in plans[1:]:
        join = again.index("BroadcastHashJoin")
        assert "Exchange hashpartitioning(no" in again[:join] and "Exchange" not in again[join:]


def test_fingerprints_tell_texts_apart(spark, docs, no_docs, texts):
    rows = docs.withColumn("found", fingerprints.digests(F.col("text")))
    made = {r[0]: r[1] for r in rows.select("doc_id", fingerprints.fingerprint(F.xxhash64(F.coalesce("text", F.lit(""))), F.col("found"))).collect()}
    assert all((made[i] == made[j]) == ((texts[i] or "") == (texts[j] or "")) for i in texts for j in texts)


def test_paragraphs_and_likeness(spark):
    long = "More than sixty characters stand before the end of this sentence, so it is cut here."
    rows = [(f"One. Two!\n{long} a.\nfour", f"One. Two!\n{long} b.\nfive"), ("a\nb\nb\n", "a\nb\n"), (None, ""), ("", "a"), ("é" * 330, "é" * 165)]
    table = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "no int, x string, y string")
    pairs = table.select("no", fingerprints.digests(F.col("x")).alias("a"), fingerprints.digests(F.col("y")).alias("b"))
    found = fingerprints.differences(pairs, ["no"], F.count)
    differing = F.coalesce(F.col("removed") + F.col("added"), F.lit(0))
    near = pairs.join(found, "no", "left").orderBy("no").select(fingerprints.likeness(F.col("a"), F.col("b"), differing)).collect()
    assert [r[0] for r in near] == pytest.approx([2 / 6, 1, 1, 0, 1 / 3])
