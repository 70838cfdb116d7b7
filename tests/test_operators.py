"""Properties of the operators: same rows whatever the physical strategy or partitioning."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from support import as_bag
from tillstar.operators.dedup import keep_lowest
from tillstar.operators.joins import lookup_join
from tillstar.operators.sampling import inject_duplicates, relabel_sample, sample_rows
from tillstar.plans import warehouse as wh
from tillstar.sources.tables import read_sources


@pytest.fixture(scope="module")
def skewed(spark):
    """A fact whose key 1 holds 40% of the rows, plus null keys and keys with no lookup row."""
    rows = [(i, 1 if i % 5 < 2 else (i % 50 if i % 7 else None)) for i in range(2000)]
    fact = spark.createDataFrame(rows, "id long, k long").repartition(8)
    lookup = spark.createDataFrame([(k, f"v{k}") for k in range(1, 40)] + [(None, "vnull")], "k long, v string")
    return fact, lookup


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("null_safe", [False, True])
def test_salted_join_gives_the_plain_join(skewed, how, null_safe):
    fact, lookup = skewed
    split = lookup_join(fact, lookup, ["k"], how, null_safe=null_safe, max_broadcast_rows=5)
    broadcast = lookup_join(fact, lookup, ["k"], how, null_safe=null_safe)
    if null_safe:
        plain = fact.join(lookup.withColumnRenamed("k", "k2"), fact["k"].eqNullSafe(F.col("k2")), how)
        plain = plain.drop("k2") if how in ("inner", "left") else plain
    else:
        plain = fact.join(lookup, ["k"], how)
    cols = sorted(split.columns)
    assert as_bag(split.select(*cols).collect()) == as_bag(plain.select(*cols).collect())
    assert as_bag(broadcast.select(*cols).collect()) == as_bag(plain.select(*cols).collect())


def test_keep_lowest_is_idempotent_and_groups_nulls(spark):
    rows = [(5, None, "a"), (3, None, "b"), (4, 1, "c"), (9, 1, "d"), (2, 2, "e")]
    df = spark.createDataFrame(rows, "sale_id long, k long, x string")
    once = keep_lowest(df, ["k"])
    assert sorted(map(tuple, once.collect())) == [(2, 2, "e"), (3, None, "b"), (4, 1, "c")]
    assert as_bag(keep_lowest(once, ["k"]).collect()) == as_bag(once.collect())


def test_dedup_undoes_planted_duplicates(spark, sf_small):
    src = read_sources(spark, sf_small)
    clean = wh.clean_sales(src.sales, src.products, src.stores)
    planted = inject_duplicates(clean, 200, 7, "sale_id")
    assert planted.count() == clean.count() + 200
    assert planted.select("sale_id").distinct().count() == planted.count()
    assert as_bag(wh.dedup_sales(planted).collect()) == as_bag(wh.dedup_sales(clean).collect())


def test_results_do_not_depend_on_partitioning(spark, sf_small):
    src = read_sources(spark, sf_small)
    a = wh.dedup_sales(wh.clean_sales(src.sales, src.products, src.stores))
    b = wh.dedup_sales(wh.clean_sales(src.sales.repartition(13, "quantity"), src.products.coalesce(1),
                                      src.stores.repartition(3)))
    assert as_bag(a.collect()) == as_bag(b.collect())
    assert as_bag(sample_rows(src.sales, 40, 3, "sale_id").collect()) == \
        as_bag(sample_rows(src.sales.repartition(7), 40, 3, "sale_id").collect())


def test_crosswalk_recovers_relabelled_ids(spark, sf_small):
    dim = wh.build_dim_product(read_sources(spark, sf_small).products)
    relabelled = relabel_sample(dim, 30, 11, "product_id", "original_id")
    moved = relabelled.where(F.col("product_id") != F.col("original_id"))
    assert moved.count() == 30
    pairs = wh.product_crosswalk(relabelled.drop("original_id"), dim)
    want = Counter((r["product_id"], r["original_id"]) for r in relabelled.collect()
                   if all(r[c] is not None for c in ("product_name", "price", "manufacturer", "category")))
    assert as_bag(pairs.collect()) == as_bag(want.elements())


def test_late_sales_match_brute_force_with_many_blocks(spark):
    import datetime as dt
    import random

    from tillstar.plans.audits import late_sales

    rng = random.Random(5)
    ids = rng.sample(range(1, 400_000), 3000)  # sparse ids, arriving in id order
    rows = [(i, dt.date(2022, 1, 1) + dt.timedelta(days=rng.randrange(0, 300))) for i in sorted(ids)]
    df = spark.createDataFrame(rows, "sale_id long, sale_date date")
    latest, want = None, {}
    for sale_id, day in rows:  # brute force: latest date among all earlier ids
        if latest is not None and (latest - day).days >= 1:
            want[sale_id] = (latest - day).days
        latest = day if latest is None else max(latest, day)
    for block_rows in (7, 1000, 2_000_000):  # thousands of blocks and several groups of blocks, then one block
        got = {r["sale_id"]: r["lag_days"] for r in late_sales(df, rows_per_block=block_rows).collect()}
        assert got == want


def test_joins_to_large_lookups_read_the_fact_once(spark, tmp_path):
    spark.range(100).selectExpr("id", "id % 7 as a", "id % 5 as b").write.parquet(f"{tmp_path}/fact")
    out = spark.read.parquet(f"{tmp_path}/fact")
    for key in ("a", "b"):
        out = lookup_join(out, spark.range(5).selectExpr(f"id as {key}", f"id as of_{key}"), [key], "left", max_broadcast_rows=1)
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parquet") == 1 and out.count() == 100
