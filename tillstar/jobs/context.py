"""What every job needs: its sources, a staged build, the table store and a step log."""

from __future__ import annotations

import logging
import time
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tillstar.plans.staged import StagedBuild, Warehouse, build_fingerprint
from tillstar.plans.warehouse import Build
from tillstar.session import source_key, work_dir
from tillstar.sources.storage import TableStore
from tillstar.sources.tables import Sources, read_sources

log = logging.getLogger("tillstar")

STEP_SCHEMA = T.StructType([
    T.StructField("job", T.StringType()),
    T.StructField("step", T.StringType()),
    T.StructField("value", T.LongType()),
    T.StructField("logged_at_ns", T.LongType()),
])


@dataclass
class Job:
    """One run of a named job over the source tables in ``source_dir``."""

    spark: SparkSession
    source_dir: str
    name: str
    steps: dict[str, int] = field(default_factory=dict)

    @cached_property
    def sources(self) -> Sources:
        return read_sources(self.spark, self.source_dir)

    @cached_property
    def store(self) -> TableStore:
        """Tables derived from this source: ``<checkpoint dir>/tillstar/<source>/tables``."""
        return TableStore(self.spark, work_dir(self.spark, self.source_dir, "tables"),
                          "tillstar_" + source_key(self.source_dir))

    @cached_property
    def fingerprint(self) -> str:
        """Fingerprint of this job's inputs: source files and library code."""
        return build_fingerprint(self.spark, self.source_dir)

    @cached_property
    def build(self) -> Warehouse:
        """The stored warehouse for these inputs: stages an earlier run recorded are read, the rest built."""
        return StagedBuild(self.sources, self.store, self.fingerprint).run()

    @cached_property
    def lazy_build(self) -> Build:
        """The warehouse frames as one lazy plan (nothing written)."""
        return Build(self.sources)

    def note(self, step: str, value: int) -> None:
        """Record a count for this run (rows dropped, violations found, ...)."""
        self.steps[step] = int(value)
        log.info("%s: %s = %s", self.name, step, value)

    def save_notes(self) -> None:
        """Append this run's counts to ``<tables>/_steps`` (one small Spark write)."""
        if not self.steps:
            return
        now = time.time_ns()
        rows = [(self.name, k, v, now) for k, v in self.steps.items()]
        (self.spark.createDataFrame(rows, STEP_SCHEMA).coalesce(1)
         .write.mode("append").parquet(f"{self.store.root}/_steps"))

    def stage(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Store ``df`` as table ``name`` and return it read back."""
        return self.store.replace(name, df, partition_by).select(*df.columns)
