"""Jobs without one exact answer, checked against brute-force counts on the same rows."""

from __future__ import annotations

import collections

from pyspark.sql import functions as F

from tillstar.jobs import audits
from tillstar.plans import warehouse as wh
from tillstar.sources.tables import read_sources


def _rekeyed(spark, source):
    s = read_sources(spark, source)
    return wh.rekey_sales_stores(wh.rekey_sales_products(s.sales, s.products), s.stores)


def test_distinct_products_estimates_are_close(spark, sf_small):
    rows = _rekeyed(spark, sf_small).where(F.col("product_id").isNotNull() & F.col("store_id").isNotNull())
    exact = collections.defaultdict(set)
    for r in rows.select("store_id", "sale_date", "product_id").collect():
        exact[(r["store_id"], r["sale_date"].year)].add(r["product_id"])
    got = {(r["store_id"], r["year"]): r["products_estimate"]
           for r in audits.approx_distinct_products_per_store(spark, sf_small).collect()}
    assert set(got) == set(exact)
    for key, products in exact.items():
        assert abs(got[key] - len(products)) <= max(1.0, 0.03 * len(products))


def test_amount_quantiles_are_within_rank_error(spark, sf_small):
    from tillstar.jobs.context import Job

    b = Job(spark, sf_small, "quantile_check").build
    pairs = (b.fact.join(b.dim_store, "store_id").select("store_name", F.col("amount").cast("double"))
             .collect())
    by_chain = collections.defaultdict(list)
    for r in pairs:
        by_chain[r["store_name"]].append(r["amount"])
    got = {r["store_name"]: r for r in audits.approx_amount_quantiles_by_chain(spark, sf_small).collect()}
    assert set(got) == set(by_chain)
    for chain, amounts in by_chain.items():
        amounts.sort()
        n = len(amounts)
        for col, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            rank = sum(1 for a in amounts if a <= got[chain][col])
            assert abs(rank / n - q) <= 0.01 + 1 / n, (chain, col)


def test_top_products_equal_brute_force(spark, sf_small):
    ids = [r["product_id"] for r in _rekeyed(spark, sf_small).select("product_id").collect()
           if r["product_id"] is not None]
    counts = collections.Counter(ids)
    want = {p: c for p, c in counts.items() if c >= 0.01 * len(ids)}
    got = {r["product_id"]: r["sales_estimate"] for r in audits.approx_top_products(spark, sf_small).collect()}
    assert got == want


def test_sample_is_repeatable_distinct_and_seed_dependent(spark, sf_small):
    a = [r["sale_id"] for r in audits.sample_sales(spark, sf_small, n=40, seed=3).collect()]
    b = [r["sale_id"] for r in audits.sample_sales(spark, sf_small, n=40, seed=3).collect()]
    c = [r["sale_id"] for r in audits.sample_sales(spark, sf_small, n=40, seed=4).collect()]
    all_ids = {r["sale_id"] for r in read_sources(spark, sf_small).sales.select("sale_id").collect()}
    assert sorted(a) == sorted(b) and len(set(a)) == 40 and set(a) <= all_ids
    assert set(a) != set(c)


def test_injected_copies_repeat_sampled_sales_under_new_ids(spark, sf_small):
    raw = read_sources(spark, sf_small).sales
    top = raw.agg(F.max("sale_id")).first()[0]
    planted = audits.inject_duplicate_sales(spark, sf_small, n=25, seed=9)
    copies = planted.where(F.col("sale_id") > top)
    assert planted.count() == raw.count() + 25 and copies.count() == 25
    originals = {tuple(r[1:]) for r in raw.collect()}
    assert all(tuple(r[1:]) in originals for r in copies.collect())
