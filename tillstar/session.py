"""Session settings and the shared work folder.

Jobs never create their own SparkSession; they take one.  ``build_session`` is a
convenience for scripts and tests that want the settings this library is tuned
for.  ``work_dir`` resolves the shared folder where jobs write tables, staging
data and stream progress: the cluster's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings the plans in this package are written for: adaptive execution to
# coalesce small shuffle partitions and split skewed join partitions, UTC dates,
# and no web UI.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(app_name: str = "tillstar", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings for the queries started within; what they were before is restored."""
    before = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def parts_in_memory(rows: DataFrame) -> AbstractContextManager[None]:
    """Queries started within shuffle ``rows`` in parts whose groups fit a task's memory, even if nearly every row is one.

    Adaptive execution joins parts up to 64 MB as shuffled.  Sales take ten to twenty times that in an aggregation, so tasks
    would put them on disk.  The number of parts follows the input.
    """
    spark = rows.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 16 * rows.rdd.getNumPartitions())
    return settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
                            "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(parts)})


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local master with no setting, a fresh temporary folder is used (one
    machine, so local disk is shared by every task).  On a cluster the setting is
    required, because a machine-local folder would not be seen by executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if master.startswith("local"):
        root = tempfile.mkdtemp(prefix="tillstar-")
        spark.sparkContext.setCheckpointDir(root)
        return root
    raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")


def source_key(source_dir: str) -> str:
    """A short stable name for a source folder, so each source gets its own tables."""
    norm = os.path.normpath(str(source_dir))
    base = os.path.basename(norm) or "source"
    digest = hashlib.sha1(norm.encode("utf-8")).hexdigest()[:10]
    return f"{base}-{digest}"


def work_dir(spark: SparkSession, source_dir: str, *parts: str) -> str:
    """Folder for tables derived from ``source_dir``: ``<checkpoint>/tillstar/<source>/<parts>``."""
    return "/".join([checkpoint_root(spark), "tillstar", source_key(source_dir), *parts])

