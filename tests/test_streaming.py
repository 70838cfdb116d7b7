"""Streaming jobs on hand-built arrivals: repeats, late rows, and restarts from saved progress."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from support import as_bag
from tillstar.operators.dedup import UNDATED_KEY, keep_lowest
from tillstar.plans import warehouse as wh
from tillstar.schemas import  SRC_PRODUCTS, SRC_SALES, SRC_STORES
from tillstar.streaming import sales as streams

D = dt.date


def _frames(spark):
    products = spark.createDataFrame([(1, "Milk", 1.0, "Dairy Co.", "Dairy"), (2, "Milk", 1.0, "Dairy Co.", "Dairy"),
                                      (3, "Bread", 2.0, None, "Bakery")],
                                     SRC_PRODUCTS.simpleString().replace("decimal(10,2)", "double"))
    products = products.withColumn("price", F.col("price").cast("decimal(10,2)"))
    stores = spark.createDataFrame([(10, "Chain", "Town"), (11, "Chain", "Town"), (12, "Other", "Town")], SRC_STORES)
    # Arrivals in sale_id order; 104 repeats 101 (product 2 is a copy of 1, outlet 11 of 10),
    # 106 arrives long after its date, 107 has a null outlet, 103 repeats its own id.
    waves = [
        [(101, 1, 10, 2, 3.5, D(2022, 1, 5), "10%"), (102, 3, 12, 1, 2.0, D(2022, 1, 6), "0"),
         (103, 3, 12, 1, 9.0, D(2022, 2, 1), None), (103, 3, 12, 1, 9.0, D(2022, 2, 1), None)],
        [(104, 2, 11, 2, 3.5, D(2022, 3, 1), "10"), (105, 99, 10, 1, 1.0, D(2022, 3, 2), "5%")],
        [(106, 1, 10, 4, 8.25, D(2021, 12, 31), None), (107, 3, None, 1, 2.0, D(2022, 3, 2), None)],
    ]
    return products, stores, [spark.createDataFrame(w, SRC_SALES) for w in waves]


def _replay(spark, run):
    base = tempfile.mkdtemp(prefix="tillstar-stream-")
    products, stores, waves = _frames(spark)
    result = None
    for wave in waves:  # each wave lands, then the job restarts from its checkpoint
        wave.write.mode("append").parquet(f"{base}/landing")
        result = run(streams.sales_file_stream(spark, f"{base}/landing"), products, stores,
                     f"{base}/out", f"{base}/checkpoint")
    return products, stores, waves, result


def test_stream_dedup_matches_batch_dedup(spark):
    products, stores, waves, (emitted, totals) = _replay(
        spark, lambda s, p, t, o, c: streams.dedup_sales(s, p, t, o, c, monthly=True))
    everything = waves[0].unionByName(waves[1]).unionByName(waves[2])
    batch = keep_lowest(wh.clean_sales(everything, products, stores), UNDATED_KEY)
    assert as_bag(emitted.read().drop("batch_id").collect()) == as_bag(batch.collect())
    got = {r["month"]: (r["total_quantity"], float(r["total_amount"])) for r in totals.last(totals.read()).collect()}
    want = {}
    for r in batch.collect():
        q, a = want.get(r["sale_date"].month, (0, 0.0))
        want[r["sale_date"].month] = (q + r["quantity"], round(a + float(r["amount"]), 2))
    assert got == want


def test_stream_validation_quarantines_each_bad_row_once(spark):
    _, _, waves, (accepted, quarantine) = _replay(spark, streams.validate_sales)
    acc = {r["sale_id"] for r in accepted.read().collect()}
    bad = [r["sale_id"] for r in quarantine.read().collect()]
    assert acc == {101, 102, 104, 106, 107}
    assert sorted(bad) == [103, 103, 105]


def test_validation_remembers_the_ids_of_earlier_batches(spark, tmp_path):
    products, stores, _ = _frames(spark)
    day, far = D(2022, 1, 5), 2**60 + 1
    # Ids of several ranges, far beyond a double's exact integers and below zero; the third batch repeats some of each.
    waves = [[5, 20_000, far, -7], [None, None, 6], [5, far, far + 1, -7, -8, 20_000, 20_001], [6, 7, None]]
    for wave in waves:
        rows = [(i, 1, None, 1, 0.1, day, 'a"\\') for i in wave]
        spark.createDataFrame(rows, SRC_SALES).write.mode("append").parquet(f"{tmp_path}/landing")
        accepted, quarantine = streams.validate_sales(streams.sales_file_stream(spark, f"{tmp_path}/landing"), products, stores,
                                                      f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    kept = accepted.read().drop("batch_id").collect()
    assert as_bag(kept) == as_bag([(i, 1, None, 1, 0.1, day, 'a"\\') for i in (5, 20_000, far, -7, 6, far + 1, -8, 20_001, 7)])
    reasons = {(r["sale_id"], r["reason"]) for r in quarantine.read().collect()}
    assert reasons == {(None, "null sale_id")} | {(i, "sale_id seen earlier") for i in (5, 20_000, far, -7, 6)}
    assert quarantine.read().count() == 8


def test_a_clock_set_back_repeats_no_survivor(spark, tmp_path, monkeypatch):
    products, stores, waves = _frames(spark)
    for wave, hour in zip(waves, ("12", "10", "11"), strict=True):
        monkeypatch.setattr(streams.F, "current_timestamp", lambda hour=hour: F.lit(f"2022-04-01 {hour}:00:00").cast("timestamp"))
        wave.write.mode("append").parquet(f"{tmp_path}/landing")
        emitted, _ = streams.dedup_sales(streams.sales_file_stream(spark, f"{tmp_path}/landing"), products, stores,
                                         f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    everything = waves[0].unionByName(waves[1]).unionByName(waves[2])
    batch = keep_lowest(wh.clean_sales(everything, products, stores), UNDATED_KEY)
    assert as_bag(emitted.read().drop("batch_id").collect()) == as_bag(batch.collect())


def test_a_batch_reads_only_the_parts_that_it_touches(spark, tmp_path):
    table = streams.CurrentTable(spark, str(tmp_path / "table"))
    batches = [[(1, "a", 1), (2, "b", 1)], [(1, "a", 2)], [], [(1, "c", 3), (None, "d", 3)]]
    for number, rows in enumerate(batches):
        assert table.write_current(spark.createDataFrame(rows, "k int, name string, n int"), number, ["k", "name"], F.col("k"))
    assert not table.write_current(spark.createDataFrame([(2, "b", 9)], "k int, name string, n int"), 3, ["k", "name"], F.col("k"))
    assert as_bag(table.current().collect()) == as_bag([(1, "a", 2), (2, "b", 1), (1, "c", 3), (None, "d", 3)])
    assert as_bag(table.current(below=1).collect()) == as_bag([(1, "a", 1), (2, "b", 1)])
    folders = table._parts()
    assert {value: folder.partition("/")[0] for value, folder in folders.items()} == {"1": "batch_id=3", "2": "batch_id=0", "none": "batch_id=3"}


def test_daily_store_totals_include_late_rows(spark):
    _, stores, waves, log = _replay(
        spark, lambda s, p, t, o, c: streams.daily_store_totals(s, t, o, c))
    got = {(r["sale_date"], r["store_id"]): (r["sales"], r["quantity"], float(r["amount"]))
           for r in log.current().collect()}
    assert got[(D(2021, 12, 31), 10)] == (1, 4, 8.25)
    assert got[(D(2022, 2, 1), 12)] == (2, 2, 18.0)
    assert got[(D(2022, 3, 2), None)] == (1, 1, 2.0)
    assert sum(v[0] for v in got.values()) == 8


def test_a_half_written_batch_is_written_again_and_read_once(spark, tmp_path):
    log = streams.BatchLog(spark, str(tmp_path / "log"))
    rows = spark.range(10)
    # Made-up crash: files of an attempt at batch 0 without the mark of a finished write.
    rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{log.path}/batch_id=0/attempt=crashed")
    assert not log.committed(0) and log.read(rows).count() == 0
    assert log.write(rows, 0) and not log.write(rows, 0)
    assert log.read().count() == log.read_batch(0).count() == 10


def test_dedup_state_is_kept_on_disk(spark, tmp_path):
    products, stores, waves = _frames(spark)
    waves[0].write.parquet(f"{tmp_path}/landing")
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name, None)
    streams.dedup_sales(streams.sales_file_stream(spark, f"{tmp_path}/landing"), products, stores,
                        f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    assert "RocksDBStateStoreProvider" in (tmp_path / "checkpoint" / "offsets" / "0").read_text()
    assert spark.conf.get(name, None) == before
