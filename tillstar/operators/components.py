"""Records that belong together through a chain of shared groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.joins import computed_once, lookup_join


def lowest_linked(members: DataFrame) -> DataFrame:
    """``id, lowest`` for every id in ``members`` (``id, group``): the lowest id it is linked to, itself included.

    Ids are linked if a group holds both, or if a chain of groups leads from one to the other.  Every pass spreads the
    lowest names in the groups and along the names themselves, so that long chains take few passes.  A group's members
    are only aggregated, never gathered, however many there are.
    """
    members = computed_once(members.distinct())
    names = members.select("id", F.col("id").alias("lowest")).distinct()
    while True:
        low = members.join(names, "id").groupBy("group").agg(F.min("lowest").alias("_heard"))
        heard = lookup_join(members, low, ["group"], "inner").groupBy("id").agg(F.min("_heard").alias("_heard"))
        told = computed_once(names.join(heard, "id"))
        # An id hears from its groups, from the id it heard of, and from all that go by its name.
        news = (told.select("id", F.col("_heard").alias("_new"))
                .unionByName(told.select(F.col("lowest").alias("id"), F.col("_heard").alias("_new")))
                .unionByName(lookup_join(told.select("id", "_heard"), names.select(F.col("id").alias("_heard"), F.col("lowest").alias("_new")),
                                         ["_heard"], "inner").select("id", "_new"))
                .groupBy("id").agg(F.min("_new").alias("_new")))
        passed = computed_once(names.join(news, "id").select(
            "id", F.least("lowest", "_new").alias("lowest"), (F.col("_new") < F.col("lowest")).alias("_moved")))
        names = passed.drop("_moved")
        if passed.where("_moved").isEmpty():
            return names
