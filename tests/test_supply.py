"""Linked records, transfers between depots, and reports that leave the fact alone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tillstar.jobs import reports
from tillstar.operators.components import lowest_linked


def test_chains_of_any_length_are_linked(spark):
    # 40 to 1 in a chain that visits ids in mixed order, a pair, and an id on its own.
    order = sorted(range(1, 41), key=lambda i: i * 17 % 41)
    members = [(i, f"link {k}") for k, pair in enumerate(zip(order, order[1:])) for i in pair] + [(300, "a"), (250, "a"), (400, "b")]
    found = {r["id"]: r["lowest"] for r in lowest_linked(spark.createDataFrame(members, "id long, group string")).collect()}
    assert found == {**{i: 1 for i in order}, 300: 250, 250: 250, 400: 400}
