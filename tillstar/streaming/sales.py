"""Structured Streaming jobs over arriving till sales.

Sales arrive as a stream of raw rows (any streaming source: files landing in
a folder, a message bus); outlets and catalogue are static tables.  Each job
runs as a streaming query with its progress in a checkpoint folder, so a
stopped query restarts from its last committed micro-batch.

Outputs are written by ``foreachBatch`` into a ``BatchLog``: a folder for each
attempt at a micro-batch.  A micro-batch replayed after a failure writes
nothing if an attempt was committed, and a new attempt otherwise.  Readers
take only committed attempts, one per batch, so every row is read exactly once
without deleting anything.  No micro-batch reads or lists the folders of all
earlier ones, so its work follows its own size, however long the stream runs.

* ``validate_sales``: accepted and quarantined rows, each with a reason; the
  sale_ids seen so far are in Spark's state store.
* ``dedup_sales``: clean, rekey and deduplicate with Spark's state store (one
  survivor per group); a batch's new survivors are appended, so the output
  always equals the batch dedup of what has arrived (sales arrive in
  ``sale_id`` order, so a later repeat never beats an emitted survivor).
* ``monthly_totals``: totals of the deduplicated sales per month, updated
  from each batch's new survivors.
* ``daily_store_totals``: Spark's own stateful aggregation per day and outlet
  (no watermark: a sale months late still updates its day); each batch's
  changed groups are upserted into a current table, by month.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tillstar.functions import to_money
from tillstar.operators.dedup import UNDATED_KEY
from tillstar.operators.joins import keyed_join
from tillstar.plans import warehouse as wh
from tillstar.schemas import SRC_SALES
from tillstar.session import settings
from tillstar.sources.ingest import SALES_SYSTEM, flag_rows
from tillstar.sources.storage import matching_folders

MONEY_SUM = "decimal(28,2)"


def sales_file_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw sales landing as Parquet files in ``folder``, read with the declared schema."""
    reader = spark.readStream.schema(SRC_SALES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    return reader.parquet(folder)


@dataclass
class BatchLog:
    """A table written one micro-batch at a time: ``<path>/batch_id=<n>/attempt=<id>/``."""

    spark: SparkSession
    path: str

    def _committed(self, batch: str = "*") -> list[str]:
        """The folder of the first committed attempt at each batch."""
        folders = matching_folders(self.spark, f"{self.path}/batch_id={batch}/attempt=*/_SUCCESS")
        return list({folder.rpartition("/")[0]: folder for folder in reversed(folders)}.values())

    def committed(self, batch_id: int) -> bool:
        return bool(self._committed(str(int(batch_id))))

    def write(self, df: DataFrame, batch_id: int) -> bool:
        """Store ``df`` as batch ``batch_id`` unless that batch is already committed."""
        if self.committed(batch_id):
            return False
        df.write.parquet(f"{self.path}/batch_id={int(batch_id)}/attempt={uuid.uuid4().hex}")
        return True

    def _read(self, folders: list[str]) -> DataFrame:
        return self.spark.read.option("basePath", self.path).parquet(*folders).drop("attempt")

    def read_batch(self, batch_id: int) -> DataFrame:
        """The rows of one committed batch."""
        return self._read(self._committed(str(int(batch_id)))).drop("batch_id")

    def read(self, schema_of: DataFrame | None = None) -> DataFrame:
        """Every committed batch, with its ``batch_id``; empty (with ``schema_of``'s columns) if none yet."""
        folders = self._committed()
        if folders:
            return self._read(folders)
        if schema_of is None:
            raise FileNotFoundError(self.path)
        return schema_of.limit(0).withColumn("batch_id", F.lit(0))

    def last(self, schema_of: DataFrame, below: int | None = None) -> DataFrame:
        """The rows of the highest committed batch (optionally only of batches below ``below``)."""
        if below is not None and self.committed(below - 1):
            return self.read_batch(below - 1)
        numbers = [n for f in self._committed() for n in [_batch_number(f)] if below is None or n < below]
        return self.read_batch(max(numbers)) if numbers else schema_of.limit(0)


@dataclass
class CurrentTable:
    """A table that micro-batches upsert into, stored in parts: ``<path>/rows`` and ``<path>/index``.

    A batch writes the parts that it touches anew, and then an index that names the current folder of every part.  It
    counts as committed once its index is written; readers follow the last index.
    """

    spark: SparkSession
    path: str

    @property
    def index(self) -> BatchLog:
        return BatchLog(self.spark, f"{self.path}/index")

    def committed(self, batch_id: int) -> bool:
        return self.index.committed(batch_id)

    def _parts(self, below: int | None = None) -> dict[str, str]:
        """The folder of each part, as the last index (of the batches below ``below``) has it."""
        none = self.spark.createDataFrame([], "part string, folder string")
        return {r["part"]: r["folder"] for r in self.index.last(none, below).select("part", "folder").collect()}

    def _read(self, folders: list[str]) -> DataFrame:
        rows = f"{self.path}/rows"
        return (self.spark.read.option("basePath", rows).parquet(*[f"{rows}/{folder}" for folder in folders])
                .drop("batch_id", "attempt", "part"))

    def write_current(self, changed: DataFrame, batch_id: int, key: list[str], part: Column) -> bool:
        """Upsert ``changed`` by ``key``, unless batch ``batch_id`` is already committed.

        ``part`` must follow from ``key`` and have few values, as months have.
        """
        if self.committed(batch_id):
            return False
        changed = changed.withColumn("part", F.coalesce(part.cast("string"), F.lit("none"))).persist()
        touched = {r["part"] for r in changed.select("part").distinct().collect()}
        parts = self._parts(below=batch_id)
        old = [folder for value, folder in parts.items() if value in touched]
        rows = changed
        if old:
            stored = self._read(old).withColumn("part", F.coalesce(part.cast("string"), F.lit("none")))
            rows = rows.unionByName(keyed_join(stored, changed.select(*key), key, "left_anti", null_safe=True))
        attempt = f"batch_id={int(batch_id)}/attempt={uuid.uuid4().hex}"
        rows.write.partitionBy("part").parquet(f"{self.path}/rows/{attempt}")
        changed.unpersist()
        parts |= {value: f"{attempt}/part={value}" for value in touched}
        self.index.write(self.spark.createDataFrame(list(parts.items()), "part string, folder string").coalesce(1), batch_id)
        return True

    def current(self, schema: str | None = None, below: int | None = None) -> DataFrame:
        """The table now, or before batch ``below``; without rows, it has the ``schema`` given."""
        folders = list(self._parts(below).values())
        if not folders and schema:
            return self.spark.createDataFrame([], schema)
        return self._read(folders)


def _batch_number(folder: str) -> int:
    return int(folder.rpartition("/batch_id=")[2].partition("/")[0])


def run_until_caught_up(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                        name: str) -> StreamingQuery:
    """Process everything available now in micro-batches through ``handler``, then stop."""
    query = (stream.writeStream.queryName(name).option("checkpointLocation", checkpoint)
             .foreachBatch(handler).trigger(availableNow=True).start())
    query.awaitTermination()
    return query


# Validation ---------------------------------------------------------------------------------

# The state keeps sale_ids in ranges of this many, each as a list of two-byte places.
ID_RANGE = 1 << 14


def _mark_seen(key: tuple, blocks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Tell which rows of one range of ids have an id that an earlier batch had, and remember the ids of all."""
    held = np.frombuffer(state.get[0], np.uint16) if state.exists else np.empty(0, np.uint16)
    arrived = held
    for block in blocks:
        places = block["place"].to_numpy(np.int32)
        known = places >= 0
        yield pd.DataFrame({"row": block["row"], "seen": known & np.isin(places, held)})
        arrived = np.union1d(arrived, places[known].astype(np.uint16))
    if len(arrived) > len(held):
        state.update((arrived.tobytes(),))


def with_seen(stream: DataFrame, key: str = "sale_id") -> DataFrame:
    """The stream's rows as ``row`` (JSON) with ``seen``: whether an earlier micro-batch had a row with the same id.

    Ids arrive roughly in order, so a micro-batch touches the state of few ranges.  Rows without an id are never seen
    before; they are spread over groups of their own.
    """
    row = F.to_json(F.struct(*stream.columns))
    place = F.coalesce(F.col(key).bitwiseAND(F.lit(ID_RANGE - 1)).cast("int"), F.lit(-1))
    spread = F.when(F.col(key).isNull(), F.pmod(F.xxhash64(row), F.lit(1024))).otherwise(-1)
    ranged = stream.select(F.shiftright(key, ID_RANGE.bit_length() - 1).alias("range"), spread.alias("spread"),
                           place.alias("place"), row.alias("row"))
    return ranged.groupBy("range", "spread").applyInPandasWithState(
        _mark_seen, "row string, seen boolean", "places binary", "append", GroupStateTimeout.NoTimeout)


def validate_sales(stream: DataFrame, products: DataFrame, stores: DataFrame, out_dir: str,
                   checkpoint: str) -> tuple[BatchLog, BatchLog]:
    """Pass arriving sales to ``accepted`` or ``quarantine`` (with ``reason``) under ``out_dir``.

    The checks are the sales system's own (see ``tillstar.sources.ingest``): a
    sale_id seen twice within a batch rejects both rows, and one already seen
    in an earlier batch rejects the newcomer.
    """
    spark = stream.sparkSession
    accepted = BatchLog(spark, f"{out_dir}/accepted")
    quarantine = BatchLog(spark, f"{out_dir}/quarantine")
    parents = {"src_products": products, "src_stores": stores}

    def handle(batch: DataFrame, batch_id: int) -> None:
        if accepted.committed(batch_id) and quarantine.committed(batch_id):
            return
        batch = batch.select(F.from_json("row", stream.schema).alias("row"), "seen").select("row.*", "seen").persist()
        flagged = flag_rows(batch, SALES_SYSTEM["src_sales"], parents)
        reason = F.when(F.col("seen"), F.concat_ws(", ", F.col("reason"), F.lit("sale_id seen earlier")))
        flagged = flagged.withColumn("reason", F.coalesce(reason, F.col("reason"))).drop("seen").persist()
        quarantine.write(flagged.where(F.col("reason").isNotNull()), batch_id)
        accepted.write(flagged.where(F.col("reason").isNull()).drop("reason"), batch_id)
        flagged.unpersist()
        batch.unpersist()

    run_until_caught_up(with_seen(stream), handle, checkpoint, "validate_sales")
    return accepted, quarantine


# Deduplication and totals ----------------------------------------------------------------------

# The state has an entry for almost every sale, which executors couldn't hold in memory for long.
_STORE = "spark.sql.streaming.stateStore."
STATE_ON_DISK = {
    f"{_STORE}providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STORE}rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STORE}rocksdb.boundedMemoryUsage": "true",
    f"{_STORE}rocksdb.trackTotalNumberOfRows": "false",
}


def state_on_disk(spark: SparkSession) -> AbstractContextManager[None]:
    """Streaming queries started within keep their state in RocksDB; one that has a checkpoint stays with its own store."""
    return settings(spark, STATE_ON_DISK)


def survivors(sales: DataFrame, key: list[str] = UNDATED_KEY) -> DataFrame:
    """Streaming survivors: per group of sales with equal ``key``, the lowest-id one seen so far.

    Spark's state store keeps one survivor per group, and the timestamps of the
    first and latest micro-batch that had rows of it (fixed for a batch, restored
    from the offset log on replay).  A group is new exactly when both are equal,
    also after the clock was set back.
    """
    arriving = sales.withColumn("__arrived", F.current_timestamp())
    carried = [c for c in sales.columns if c not in key]
    return (arriving.groupBy(*key)
            .agg(F.min_by(F.struct(*carried), "sale_id").alias("__s"), F.min("__arrived").alias("__started"),
                 F.max("__arrived").alias("__touched")))


def new_survivors(changed: DataFrame, columns: list[str], key: list[str] = UNDATED_KEY) -> DataFrame:
    """From one micro-batch of changed groups, the survivors of those that it started."""
    fresh = changed.where(F.col("__started") == F.col("__touched"))
    return fresh.select(*[F.col(c) if c in key else F.col(f"__s.{c}").alias(c) for c in columns])


def dedup_sales(stream: DataFrame, products: DataFrame, stores: DataFrame, out_dir: str,
                checkpoint: str, monthly: bool = False) -> tuple[BatchLog, BatchLog | None]:
    """Append each batch's new deduplicated sales to ``<out_dir>/sales``.

    Sales arrive in ``sale_id`` order, so a group's first survivor is final:
    each batch appends the groups it starts, and a later repeat only touches
    state.  The work per batch grows with the batch, not with the history.
    With ``monthly``, ``<out_dir>/monthly_totals`` also holds the totals of all
    months, written anew by each batch: its last batch is the current table.
    """
    spark = stream.sparkSession
    emitted = BatchLog(spark, f"{out_dir}/sales")
    totals = BatchLog(spark, f"{out_dir}/monthly_totals") if monthly else None
    clean = wh.clean_sales(stream, products, stores)

    def handle(changed: DataFrame, batch_id: int) -> None:
        if emitted.committed(batch_id) and (totals is None or totals.committed(batch_id)):
            return
        emitted.write(new_survivors(changed, clean.columns), batch_id)
        new = emitted.read_batch(batch_id)
        if totals is not None:
            delta = month_totals(new)
            totals.write(add_totals(totals.last(delta, below=batch_id), delta), batch_id)

    with state_on_disk(spark):
        query = (survivors(clean).writeStream.queryName("dedup_sales").outputMode("update")
                 .option("checkpointLocation", checkpoint).foreachBatch(handle).trigger(availableNow=True).start())
    query.awaitTermination()
    return emitted, totals


def month_totals(sales: DataFrame) -> DataFrame:
    """``month, total_quantity, total_amount`` over cleaned sales (months of ``sale_date``)."""
    return (sales.groupBy(F.month("sale_date").alias("month"))
            .agg(F.sum("quantity").cast("long").alias("total_quantity"),
                 F.sum("amount").cast(MONEY_SUM).alias("total_amount")))


def add_totals(before: DataFrame, delta: DataFrame) -> DataFrame:
    """The totals of all months: those before, plus ``delta``."""
    return (before.unionByName(delta).groupBy("month")
            .agg(F.sum("total_quantity").cast("long").alias("total_quantity"),
                 F.sum("total_amount").cast(MONEY_SUM).alias("total_amount")))


def daily_store_totals(stream: DataFrame, stores: DataFrame, out_dir: str, checkpoint: str) -> CurrentTable:
    """Per day and outlet (rekeyed to canonical ids): sales, units and amount, late rows included.

    Spark's state store keeps one running total per group.  Every batch upserts
    the groups it changed into the current table, rewriting only their months.
    """
    spark = stream.sparkSession
    log = CurrentTable(spark, f"{out_dir}/daily_store_totals")
    rekeyed = wh.rekey_sales_stores(stream, stores)
    totals = (rekeyed.groupBy("sale_date", "store_id")
              .agg(F.count(F.lit(1)).alias("sales"), F.sum("quantity").cast("long").alias("quantity"),
                   F.sum(to_money("amount")).cast(MONEY_SUM).alias("amount")))

    def handle(changed: DataFrame, batch_id: int) -> None:
        log.write_current(changed, batch_id, ["sale_date", "store_id"], F.date_format("sale_date", "yyyy-MM"))

    query = (totals.writeStream.queryName("daily_store_totals").outputMode("update")
             .option("checkpointLocation", checkpoint).foreachBatch(handle)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return log
