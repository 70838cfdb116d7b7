"""Mixing, sharding and token files."""

from __future__ import annotations

import collections
import os
import zlib

import numpy as np
import pytest
from pyarrow.fs import LocalFileSystem

from tillstar.llm import token_files
from tillstar.llm.mixing import mix, plan_mix
from tillstar.llm.sharding import communication_matrix, draw_hypergeometric, shuffle_into_shards


def test_mix_comes_near_its_targets(spark):
    # Made-up sources of 2,000, 500 and 40 documents of 1 to 9 words; the last is null.
    sizes = {"a": 2_000, "b": 500, None: 40}
    rows = [(k, " ".join(["w"] * (1 + k % 9)), s) for k, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = [r.asDict() for r in plan_mix(docs).collect()]
    assert len(plan) == len(rows) and plan == [r.asDict() for r in plan_mix(docs).collect()]
    total = sum(r["size"] for r in plan)
    taken, target = collections.Counter(), {}
    for r in plan:
        taken[r["source"]] += r["size"] * r["times"]
        target[r["source"]] = r["target"]
        assert 0 <= r["times"] <= 2 and r["target"] <= 2 * r["source_size"]
    assert sum(target.values()) == pytest.approx(1.5 * total)
    assert all(abs(taken[s] - t) <= 9 for s, t in target.items())
    assert collections.Counter(r[0] for r in mix(docs).collect()) == {r["doc_id"]: r["times"] for r in plan if r["times"]}


def test_mix_of_odd_tables(docs, no_docs, texts):
    plan = {r["doc_id"]: r for r in plan_mix(docs).collect()}
    assert set(plan) == set(texts) and all(plan[i]["times"] == 0 for i, t in texts.items() if not (t or "").split())
    assert mix(docs).columns == docs.columns
    assert plan_mix(no_docs).count() == mix(no_docs).count() == 0


def test_shards_are_even_and_keep_every_row(spark, docs, no_docs, texts):
    rows = docs.unionByName(docs.limit(20)).unionByName(spark.createDataFrame([(None,) * 6] * 3, docs.schema))
    got = shuffle_into_shards(rows, 7).collect()
    slots = collections.defaultdict(list)
    for r in got:
        slots[r["shard"]].append(r["slot"])
    assert sorted(slots) == list(range(7)) and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert collections.Counter(tuple(r)[:6] for r in got) == collections.Counter(map(tuple, rows.collect()))
    assert shuffle_into_shards(no_docs, 7).count() == 0


def test_communication_matrix_has_exact_sums_and_fair_draws():
    matrix = np.array([communication_matrix([5, 0, 30, 12], 4, seed) for seed in range(400)])
    assert (matrix.sum(2) == [5, 0, 30, 12]).all() and (matrix.sum(1) == [12, 12, 12, 11]).all()
    assert np.allclose(matrix.mean(0)[2], [30 * 12 / 47] * 3 + [30 * 11 / 47], atol=0.4)
    rng = np.random.default_rng(1)
    draws = [draw_hypergeometric(rng, 3 * 10**10, 7 * 10**10, 10**6) for _ in range(300)]
    assert abs(np.mean(draws) - 3 * 10**5) < 150 and 380 < np.std(draws) < 540


def test_token_files_read_back_as_encoded(docs, no_docs, texts, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = token_files.Tokenizer.from_file(path)
    files = token_files.write_token_files(docs, path, str(tmp_path))
    start, want = 0, set()
    for i, text in sorted(texts.items()):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        want.add((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert {tuple(r) for r in token_files.read_token_files(files).collect()} == want
    assert token_files.read_token_files(token_files.write_token_files(no_docs, path, str(tmp_path))).count() == 0

    name = next(r["path"] for r in files.collect() if r["documents"])
    raw = bytearray(open(name, "rb").read())
    raw[8] ^= 255  # damage the first document, on purpose
    open(tmp_path / "damaged", "wb").write(raw)
    with LocalFileSystem().open_input_file(str(tmp_path / "damaged")) as source:
        damaged = token_files.TokenFile(source)
        with pytest.raises(Exception):
            damaged.ids(0)
        assert len(damaged.ids(len(damaged.doc_ids) - 1))


def test_pieces_of_a_text_encode_as_the_whole():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, encoder = token_files.Tokenizer.from_file(path), token_files.Encoder(path)
    rng = np.random.default_rng(3)
    parts = ["a", "Wé", "ß", "×", "'s", "'", "!", "...", "12", " ", "  ", "\n", "\n\n", "\t", "\u00a0", "\u2003", "中", "😀", "<|endoftext|>", "\r\n", "\x85"]
    texts = ["".join(rng.choice(parts, rng.integers(0, 25))) for _ in range(3_000)]
    ids, starts = encoder.encode(token_files.pa.array(texts))
    for text, a, b in zip(texts, starts[:-1], starts[1:]):
        assert ids[a:b].tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
