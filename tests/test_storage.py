"""Storage edges: failover, schema checks, quarantine, swaps and the resumable build."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from support import as_bag
from tillstar.jobs import storage, warehouse
from tillstar.jobs.context import Job
from tillstar.sources.connectors import NoSourceAvailable, folder_failover_scan
from tillstar.sources.ingest import INVENTORY_SYSTEM, SALES_SYSTEM, ingest_system
from tillstar.sources.storage import TableStore, path_exists
from tillstar.sources.tables import SchemaMismatch, read_table


def test_failover_reads_the_first_copy_that_opens(spark, sf_small):
    missing = os.path.join(tempfile.mkdtemp(prefix="tillstar-primary-"), "down")
    label, df = folder_failover_scan(spark, [missing, sf_small], "src_sales")
    assert label == sf_small
    assert df.count() == read_table(spark, sf_small, "src_sales").count()
    with pytest.raises(NoSourceAvailable):
        folder_failover_scan(spark, [missing, missing + "2"], "src_sales")


def test_a_schema_mismatch_fails_the_read(spark):
    folder = tempfile.mkdtemp(prefix="tillstar-badschema-")
    spark.createDataFrame([("x", 1)], "sale_id string, quantity int").write.parquet(f"{folder}/src_sales.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, folder, "src_sales", verify=True)


@pytest.mark.parametrize("rules", [SALES_SYSTEM, INVENTORY_SYSTEM], ids=["sales", "inventory"])
def test_every_row_lands_once(spark, odd, rules):
    job = Job(spark, odd, "ingest_test")
    result = ingest_system(spark, odd, rules, job.store)
    for name in rules:
        raw = read_table(spark, odd, name)
        accepted, quarantined = result.accepted[name], result.quarantined[name]
        assert accepted.count() + quarantined.count() == raw.count()
        assert quarantined.where(F.col("reason").isNull()).count() == 0
        assert as_bag(accepted.unionByName(quarantined.drop("reason")).collect()) == as_bag(raw.collect())


def test_odd_sales_are_quarantined_with_reasons(spark, odd):
    job = Job(spark, odd, "ingest_reasons")
    quarantined = ingest_system(spark, odd, SALES_SYSTEM, job.store).quarantined["src_sales"]
    reasons = {r["reason"] for r in quarantined.collect()}
    assert reasons, "the odd tables hold sales that break the source constraints"
    assert all(any(word in r for word in ("null", "repeated", "unknown", "longer")) for r in reasons)


def test_swap_replaces_rows_under_the_same_name(spark, sf_small):
    swapped = storage.swap_in_depot_keys(spark, sf_small)
    job = Job(spark, sf_small, "swap_check")
    assert not spark.catalog.tableExists(job.store.qualified("stage_sales_depot"))
    assert "depot_id" in job.store.table("stage_sales").columns
    assert job.store.table("stage_sales").count() == swapped.count()


def test_id_ranges_are_half_open(spark, sf_small):
    bound = read_table(spark, sf_small, "src_sales").agg(F.percentile_approx("sale_id", 0.5)).first()[0]
    stored = storage.write_sales_by_id_range(spark, sf_small, bound)
    assert stored.where((F.col("sale_id") == bound) & (F.col("id_range") != 1)).count() == 0
    low = stored.where(F.col("id_range") == 0)
    assert low.where(F.col("sale_id") >= bound).count() == 0
    assert "PartitionFilters: [isnotnull(id_range" in low._jdf.queryExecution().executedPlan().toString()


def test_resumed_build_equals_uninterrupted_build(spark, sf_small, tmp_path):
    copy = str(tmp_path / "sources")
    shutil.copytree(sf_small, copy)  # a source of its own, so that no stage is stored yet
    assert warehouse.run_partial_build(spark, copy, ["dim_product", "dim_store"]) == ["dim_product", "dim_store"]
    resumed = warehouse.resume_warehouse_build(spark, copy)
    published = {t: as_bag(df.collect()) for t, df in warehouse.published_tables(Job(spark, copy, "check")).items()}
    full = warehouse.build_warehouse(spark, copy)
    assert as_bag(full.collect()) == as_bag(resumed.collect())
    again = warehouse.published_tables(Job(spark, copy, "check"))
    assert {t: as_bag(df.collect()) for t, df in again.items()} == published
    assert {r[0]: r[1] - r[2] for r in full.collect()} == {t: sum(rows.values()) for t, rows in published.items()}


def test_removed_tables_stay_removed_and_free_their_files(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "tables"), "removal_test")
    store.replace("gone", spark.range(3))
    path = store.latest("table")["gone"][0]
    store.publish({"kept": path})
    store.unname("gone")
    with pytest.raises(KeyError):
        store.table("gone")
    assert store.table("kept").count() == 3
    store.unname("kept")
    assert not path_exists(spark, path)


def test_dated_fact_keeps_every_sale_of_the_undated_one(spark, sf_small):
    dated, fact = warehouse.build_fact_sales_dated(spark, sf_small), warehouse.build_fact_sales(spark, sf_small)
    assert dated.columns == fact.columns and dated.count() > fact.count()
    assert fact.join(dated, "sale_id", "left_anti").count() == 0


def test_depots_derived_from_outlets_number_each_town_once(spark, sf_small):
    depots = warehouse.derive_depots_from_outlets(spark, sf_small).collect()
    towns = {r["location"] for r in read_table(spark, sf_small, "src_stores").collect()}
    assert {r["location"] for r in depots} == towns and sorted(r["depot_id"] for r in depots) == list(range(1, len(towns) + 1))


def test_tables_are_compared_row_by_row_where_their_checksums_differ(spark):
    """Values moved between columns, repeated rows and nulls count; equal tables are compared without shuffling their rows."""
    schema = "a int, b int, c string"
    left = spark.createDataFrame([(1, None, "x"), (2, 3, None), (2, 3, None), (4, 5, "y")], schema)
    right = spark.createDataFrame([(None, 1, "x"), (2, 3, None), (4, 5, "y"), (4, 5, "y"), (6, 7, "z")], schema)
    assert storage.compare_rows(left, right) == (5, 5)
    assert storage.compare_rows(right, right.repartition(3)) == (5, 0)
    assert storage.compare_rows(right, right.limit(0)) == (0, 5)
