"""Plan shape: no Python in any job, filters and pruning reach the scans, one shuffle of the sales."""

from __future__ import annotations

import contextlib
import inspect
import io

import pytest
from pyspark.sql import Observation

from support import as_bag
from tillstar.jobs import audits, reports, storage, warehouse
from tillstar.plans import warehouse as wh
from tillstar.plans.audits import trace_sales
from tillstar.plans.warehouse import Build
from tillstar.session import parts_in_memory, settings
from tillstar.sources.tables import read_sources

PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def _is_job(f) -> bool:
    """A function of (spark, source_dir) whose other parameters all have defaults."""
    params = list(inspect.signature(f).parameters.values())
    return [p.name for p in params[:2]] == ["spark", "source_dir"] and \
        all(p.default is not inspect.Parameter.empty for p in params[2:])


JOBS = [(m.__name__.rsplit(".", 1)[1], n, f) for m in (warehouse, reports, audits, storage)
        for n, f in vars(m).items()
        if callable(f) and getattr(f, "__module__", None) == m.__name__ and not n.startswith("_") and _is_job(f)]


@pytest.mark.parametrize("module,name,job", JOBS, ids=[f"{m}.{n}" for m, n, _ in JOBS])
def test_no_python_in_job_plans(spark, sf_small, module, name, job):
    text = plan_text(job(spark, sf_small))
    assert not any(node in text for node in PYTHON_NODES)


def test_month_report_prunes_partitions_and_columns(spark, sf_small):
    text = plan_text(reports.store_month_averages(spark, sf_small, month=3))
    assert "PartitionFilters: [isnotnull(month" in text and "(month#" in text
    fact_scan = [line for line in text.splitlines() if line.startswith("ReadSchema") and "quantity" in line]
    assert fact_scan == ["ReadSchema: struct<store_id:bigint,quantity:int,amount:decimal(18,2)>"]


def test_dedup_is_the_one_shuffle_of_the_sales(spark, sf_small):
    src = read_sources(spark, sf_small)
    text = plan_text(wh.dedup_sales(wh.clean_sales(src.sales, src.products, src.stores)))
    assert text.count("hashpartitioning(product_id#") == 1
    assert "SortMergeJoin" not in text and "Window" not in text
    assert "partial_min(sale_id" in text


def test_nearly_unique_keys_are_shuffled_before_they_are_counted(spark, sf_small):
    """Counted first, the keys of each task's rows would fill its memory and then its disk."""
    src = read_sources(spark, sf_small)
    text = plan_text(wh.dedup_sales(wh.clean_sales(src.sales, src.products, src.stores)))
    assert "REPARTITION_BY_COL" in text.split("hashpartitioning(product_id#")[1].splitlines()[0]


def test_tracing_joins_only_groups_of_several_sales(spark):
    """Nearly every sale stands alone: such groups would double the rows that the join shuffles."""
    clean = spark.createDataFrame([(1, 5, None, 1, 2, 0), (2, 5, None, 1, 2, 0), (3, 6, 7, 1, 2, 0)],
                                  "sale_id long, product_id long, store_id long, quantity int, amount int, discount_pct int")
    traced = trace_sales(clean, clean.limit(0), clean.limit(0), None)
    assert sorted(r["sale_id"] * 10 + r["kept_sale_id"] for r in traced.collect()) == [11, 21, 33]
    assert "> 1)" in plan_text(traced)


def test_source_filters_are_pushed_to_the_scan(spark, sf_small):
    from pyspark.sql import functions as F
    sales = read_sources(spark, sf_small).sales.where(F.col("quantity") > 5).select("sale_id")
    text = plan_text(sales)
    assert "PushedFilters: [IsNotNull(quantity), GreaterThan(quantity,5)]" in text
    assert "ReadSchema: struct<sale_id:bigint,quantity:int>" in text


def test_the_build_shuffles_sales_once_however_large_the_stock(spark, sf_small):
    """Sales are deduplicated where the stock of their product and depot is, so the join doesn't move them again."""
    b = Build(read_sources(spark, sf_small))
    s = b.sources
    placed = wh.place_sales(b.clean_sales, b.dim_date, s.stores, s.depots, b.stock, Observation())
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        moved = [line for line in plan_text(placed, "simple").splitlines() if "hashpartitioning(product_id#" in line]
    assert len(moved) == 2 and "REPARTITION_BY_COL" in moved[0]  # the sales to be deduplicated, and the stock
    assert as_bag(wh.stocked_sales(placed).collect()) == as_bag(b.fact.collect())


def test_sales_of_outlets_with_several_depots_or_none_are_placed_as_before(spark):
    clean = spark.createDataFrame(
        [(1, 5, 1, 2, 3, "2022-01-01", 0), (2, 5, 1, 2, 3, "2022-01-02", 0), (3, 5, 2, 2, 3, "2022-01-01", 0),
         (4, None, 1, 2, 3, "2022-01-01", 0), (5, 5, None, 2, 3, "2022-01-01", 0), (6, 6, 3, 2, 3, "2022-01-01", None)],
        "sale_id long, product_id long, store_id long, quantity int, amount int, sale_date string, discount_pct int")
    stores = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C"), (3, "A"), (3, "A"), (None, "A")], "store_id long, location string")
    depots = spark.createDataFrame([(10, "A"), (11, "A"), (12, "C"), (None, "C")], "depot_id long, location string")
    stock = spark.createDataFrame([(7, 5, 10), (8, 5, 10), (None, 6, 12), (9, 6, 11), (9, None, 11)],
                                  "stock_id long, product_id long, depot_id long")
    dates = spark.createDataFrame([("2022-01-01", 1, 1), ("2022-01-02", 2, 1)], "sale_date string, date_id int, month int")
    deduped = Observation()
    placed = wh.place_sales(clean, dates, stores, depots, stock, deduped)
    expected = wh.attach_stock(wh.attach_sales_depot(wh.dedup_sales(clean), dates, stores, depots), stock)
    assert as_bag(wh.stocked_sales(placed).collect()) == as_bag(expected.collect())
    assert deduped.get["rows"] == wh.dedup_sales(clean).count() == 5


def test_groups_of_nearly_unique_sales_are_shuffled_in_parts_that_follow_the_input(spark):
    parts = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    with parts_in_memory(spark.range(100, numPartitions=50)):
        assert spark.conf.get(parts) == "800"
    assert spark.conf.get(parts, None) is None


def test_top_products_are_totalled_once(spark, sf_small):
    text = plan_text(reports.top_products_by_depot_town(spark, sf_small), "simple")
    assert "hashpartitioning(location#" in text and "hashpartitioning(depot_id#" not in text
