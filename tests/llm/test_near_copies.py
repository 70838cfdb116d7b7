"""Near copies and benchmark items, against brute force over all pairs."""

from __future__ import annotations

import pytest

from tillstar.llm import decontamination
from tillstar.llm import near_copies as near
from tillstar.llm.components import components
from tillstar.llm.decontamination import find_items, without_items


def shingles(text):
    words = (text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("block", [500, 2])
def test_near_copies_equal_brute_force(docs, texts, monkeypatch, block):
    monkeypatch.setattr(near, "BLOCK", block)  # with 2, every group is checked in several tasks
    sets = {i: shingles(t) for i, t in texts.items()}
    linked = {i: {j for j, b in sets.items() if i != j and a and b and len(a & b) >= 0.8 * len(a | b)} for i, a in sets.items()}
    lowest = {i: i for i in sets}
    for _ in sets:
        lowest = {i: min([lowest[i], *(lowest[j] for j in linked[i])]) for i in sets}
    assert sum(map(bool, linked.values())) >= 6
    assert {tuple(r) for r in near.near_copies(docs).collect()} == {(i, lowest[i], len(linked[i])) for i in sets}
    kept = near.without_near_copies(docs)
    assert kept.columns == docs.columns and {r[0] for r in kept.collect()} == {i for i in sets if lowest[i] == i}


def test_near_copies_of_odd_tables(spark, no_docs):
    assert near.near_copies(no_docs).count() == 0
    rows = spark.createDataFrame([(None, "a b c"), (1, "a b c"), (1, "a b c")], "doc_id long, text string")
    assert sorted(map(tuple, near.near_copies(rows).collect()), key=str) == [(1, 1, 1), (1, 1, 1), (None, None, 0)]
    # Two equal rows beside a near copy: each of the three links to the two others.
    text = " ".join(f"w{i}" for i in range(60))
    rows = spark.createDataFrame([(1, text), (1, text), (2, f"{text} more")], "doc_id long, text string")
    assert sorted(map(tuple, near.near_copies(rows).collect())) == [(1, 1, 2), (1, 1, 2), (2, 1, 2)]


def test_components_of_a_long_path(spark):
    path = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    assert {tuple(r) for r in components(path).collect()} == {(i, 0) for i in range(41)} | {(100, 100), (101, 100)}


@pytest.mark.parametrize("broadcast", [2_000_000, 1])
def test_items_are_found_inside_documents(spark, docs, texts, no_docs, monkeypatch, broadcast):
    monkeypatch.setattr(decontamination, "BROADCAST_ROWS", broadcast)  # with 1, hashes are shuffled
    long = [i for i, t in texts.items() if t and 100 < len(t.split()) < 400][:4]
    items = [(k, " ".join(texts[i].split()[20 : 30 + 9 * k])) for k, i in enumerate(long)]
    items += [(8, None), (9, ""), (10, "one two"), (12, "one two three"), (13, " ".join(texts[long[0]].split()[7:10])), (11, "not in any of these documents at all"), (0, items[0][1])]
    table = spark.createDataFrame(items, "item_id long, text string")
    sets = {i: shingles(t) for i, t in texts.items()}
    want = {(i, k) for k, t in items if len((t or "").split()) >= 5 for i, s in sets.items() if len(shingles(t) & s) >= 0.8 * len(shingles(t))}
    want |= {(i, k) for k, t in items if 0 < len((t or "").split()) < 5 for i, d in texts.items() if f" {t} " in f" {' '.join((d or '').split())} "}
    assert {k for _, k in want} >= {10, 12, 13}
    found = find_items(docs, table).collect()
    assert len(found) == len(want) >= 4 and {(r[0], r[1]) for r in found} == want
    left = without_items(docs, table)
    assert left.columns == docs.columns and {r[0] for r in left.collect()} == set(texts) - {i for i, _ in want}
    assert find_items(no_docs, table).count() == find_items(docs, table.limit(0)).count() == 0
