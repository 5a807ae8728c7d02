"""Sinks for micro-batches: idempotent appends and keyed upserts on files.

Each micro-batch is appended under ``epoch=<batch id>``; nothing is ever
deleted. A batch replayed after a failure can only add identical copies of
its own rows to its own epoch, which readers absorb: a keyed table is a
change log of epochs whose current content is, per key, the row of the
latest epoch (copies within an epoch are equal), and append-only readers
drop copies by the message position they carry. Update-mode aggregations
emit the complete new value of every key they touch, so the latest row is
the current value.

``compact_keyed`` writes the current content up to the latest epoch E as a
snapshot beside the log (``<path>.snapshots/upto=E``); readers then take the
newest snapshot plus only the epochs after it, so reads stay proportional to
the table and the recent log. Nothing is deleted: old epochs and snapshots
are left to the storage's retention policy.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from postflow.operators.latest import latest_by_key


def epoch_writer(path: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function appending each micro-batch to ``path/epoch=<id>``."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("append").parquet(f"{path}/epoch={epoch_id}")

    return write


def read_epochs(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Every row appended by ``epoch_writer`` (empty with ``schema`` when nothing was written)."""
    full = T.StructType([*schema.fields, T.StructField("epoch", T.LongType())])
    try:
        return spark.read.schema(full).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], full)


def _snapshots(path: str) -> str:
    return f"{path.rstrip('/')}.snapshots"


def _latest_snapshot(spark: SparkSession, path: str, schema: T.StructType) -> tuple[DataFrame | None, int | None]:
    full = T.StructType([*schema.fields, T.StructField("upto", T.LongType())])
    try:
        snaps = spark.read.schema(full).parquet(_snapshots(path))
        upto = snaps.agg(F.max("upto")).first()[0]
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return None, None
    if upto is None:
        return None, None
    return snaps.where(F.col("upto") == upto).drop("upto"), upto


def read_keyed(spark: SparkSession, path: str, keys: Sequence[str], schema: T.StructType) -> DataFrame:
    """Current content of a keyed table written by ``epoch_writer``: the latest epoch's row per key."""
    log = read_epochs(spark, path, schema)
    snapshot, upto = _latest_snapshot(spark, path, schema)
    if snapshot is not None:
        log = snapshot.withColumn("epoch", F.lit(upto).cast("bigint")).unionByName(log.where(F.col("epoch") > upto))
    return latest_by_key(log, list(keys), ["epoch"]).select(*[f.name for f in schema.fields])


def read_summed(spark: SparkSession, path: str, keys: Sequence[str], schema: T.StructType) -> DataFrame:
    """Totals of a table of counts written by ``epoch_writer``: one row per key, all other columns summed.

    A replayed micro-batch writes the same counts again; they are taken once per epoch and key.
    """
    once = read_epochs(spark, path, schema).dropDuplicates(["epoch", *keys])
    sums = [F.sum(f.name).alias(f.name) for f in schema.fields if f.name not in keys]
    return once.groupBy(*keys).agg(*sums).select(*[f.name for f in schema.fields])


def compact_keyed(spark: SparkSession, path: str, keys: Sequence[str], schema: T.StructType) -> int | None:
    """Write the current content up to the latest written epoch as a snapshot; returns that epoch."""
    upto = read_epochs(spark, path, schema).agg(F.max("epoch")).first()[0]
    if upto is None:
        return None
    log = read_epochs(spark, path, schema).where(F.col("epoch") <= upto)
    snapshot, before = _latest_snapshot(spark, path, schema)
    if snapshot is not None:
        if before >= upto:
            return before
        log = snapshot.withColumn("epoch", F.lit(before).cast("bigint")).unionByName(log.where(F.col("epoch") > before))
    current = latest_by_key(log, list(keys), ["epoch"]).select(*[f.name for f in schema.fields])
    # A retried compaction can only append equal rows for the same keys.
    current.write.mode("append").parquet(f"{_snapshots(path)}/upto={upto}")
    return upto


def run_available(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish and surface its failure, if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query {query.name or query.id} failed: {err}")


def run_all_available(queries: Sequence[StreamingQuery]) -> None:
    """``run_available`` for queries that run at the same time; if one fails, the others are stopped."""
    try:
        for query in queries:
            run_available(query)
    finally:
        for query in queries:
            query.stop()


def finite(writer, checkpoint: str, name: str | None = None):
    """Configure a stream writer to process everything available now, with a durable checkpoint."""
    w = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    return w.queryName(name) if name else w
