"""Hard negatives against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillstar.llm import negatives


def brute_force(rows, is_anchor, k=5, percent=80):
    rows = sorted({(i, label, tuple(v)) for i, label, v in rows})
    score = lambda a, b: sum(x * y for x, y in zip(a[2], b[2]))
    out = set()
    for a in filter(is_anchor, rows):
        others = sorted((-score(a, b), b[0], b[1]) for b in rows if b[0] != a[0] and len(a[2]) == len(b[2]))
        for p, positive, _ in [o for o in others if o[2] == a[1]][:k]:
            hard = [(n, i) for n, i, label in others if label != a[1] and percent * -p <= 100 * -n <= 100 * -p][:k]
            out |= {(a[0], positive, rank, i, -p, -n) for rank, (n, i) in enumerate(hard, 1)}
    return out


@pytest.mark.parametrize("scale, spread", [(1, 1.0), (1, 0.1), (10**5, 0.3)])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, scale, spread):
    monkeypatch.setattr(negatives, "BUCKET_VALUES", 250)  # so that buckets and groups of anchors are several
    monkeypatch.setattr(negatives, "ANCHORS", 7)
    monkeypatch.setattr(negatives, "FIRST", 20)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(4, 5))
    real = (centres[rng.integers(0, 4, 300)] + spread * rng.normal(size=(300, 5))) * rng.choice([1, 1, 6], (300, 1))
    real[40:90] = real[40]  # many equal vectors, so ties
    labels = rng.choice([0, 0, 0, 1, 2], 300)
    whole = np.floor(256 * scale * real).astype(int)
    rows = [(i, int(label), v) for i, (label, v) in enumerate(zip(labels, whole.tolist()))]
    rows += [rows[0]] * 6 + rows[41:50] + [(400, 0, [3, -4]), (410, 0, [2, -4]), (411, 1, [2, -3])]
    odd = [(None, 1, [1] * 5), (420, None, [1] * 5), (430, 1, None), (440, 1, []), (450, 9, [0] * 5)]
    table = spark.createDataFrame(rows + odd, "vec_id long, label int, vector array<long>").repartition(6).withColumn("anchor", F.lit("own"))
    found = [tuple(r) for r in negatives.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()]
    want = brute_force([r for r in rows + odd[4:]], lambda r: r[0] % 10 == 0)
    assert len(found) == len(set(found)) and len(want) > 100
    assert set(found) == want
    assert negatives.hard_negatives(table.limit(0), F.lit(True)).count() == 0


def test_coordinate_ranges_keep_all_good_rows_and_few_others():
    rng = np.random.default_rng(4)
    batch = negatives.pa.table({"vec_id": range(2_000), "label": [0] * 2_000, "vector": np.floor(256 * rng.normal(size=(2_000, 4))).astype(int).tolist()})
    sink = negatives.pa.BufferOutputStream()
    with negatives.pa.ipc.new_stream(sink, batch.schema) as out:
        out.write_table(batch)
    bucket = negatives.Bucket(sink.getvalue().to_pybytes())
    for anchor in bucket.vectors[:50]:
        scores = bucket.vectors @ anchor
        least = int(np.sort(scores)[-5])
        kept = bucket.possible(anchor.astype(float), least)
        assert set(np.flatnonzero(scores >= least)) <= set(kept.tolist())
    assert len(kept) < 1_000
