"""Bursts of activity per post, kept as a keyed table while messages arrive in any order.

A micro-batch first sums a post's messages per half hour, which can never be
split between two sessions, so a viral post is a few rows before anything is
sorted. These pieces are merged with the post's sessions so far. All its
sessions are then written again under the batch's number, and the latest
number counts: a session that was joined with another is gone with it. A
batch repeated after a failure starts from the same earlier numbers and writes
the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postflow.operators.rows import where_computed
from postflow.session import run_folder
from postflow.sources.topic import decode_messages, file_topic_stream
from postflow.streaming.sinks import epoch_writer, finite, read_epochs, run_available
from postflow.streaming.topic_jobs import LANDED_SCHEMA, land_raw_stream, topic_glob

SESSION_SCHEMA = T.StructType(
    [
        T.StructField("unique_id", T.StringType()),
        T.StructField("session_start", T.TimestampType()),
        T.StructField("session_end", T.TimestampType()),
        T.StructField("messages", T.LongType()),
    ]
)


def merge_sessions(pieces: DataFrame, silence: int) -> DataFrame:
    """Join pieces of one post that lie at most ``silence`` seconds apart."""
    before = Window.partitionBy("unique_id").orderBy("session_start", "session_end")
    earlier = F.max("session_end").over(before.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.unix_micros("session_start") - F.unix_micros(earlier) > silence * 1_000_000
    begun = pieces.withColumn("_new", F.when(apart, 1).otherwise(0))
    numbered = begun.withColumn("_session", F.sum("_new").over(before.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("unique_id", "_session").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("messages").alias("messages"),
    ).drop("_session")


def pieces_of(messages: DataFrame, silence: int) -> DataFrame:
    """The messages of each post, summed per stretch of ``silence`` seconds."""
    posts = where_computed(decode_messages(messages, keep=("timestamp",)), F.col("unique_id").isNotNull())
    return posts.groupBy("unique_id", F.floor(F.unix_seconds("timestamp") / silence).alias("_stretch")).agg(
        F.min("timestamp").alias("session_start"), F.max("timestamp").alias("session_end"), F.count(F.lit(1)).alias("messages")
    ).drop("_stretch")


def read_sessions(spark: SparkSession, table: str, below: int | None = None) -> DataFrame:
    """The sessions of each post as of its latest epoch, or its latest one ``below`` a number."""
    log = read_epochs(spark, table, SESSION_SCHEMA)
    if below is not None:
        log = log.where(F.col("epoch") < below)
    latest = log.groupBy("unique_id").agg(F.max("epoch").alias("epoch"))
    return log.join(latest, ["unique_id", "epoch"]).select(*SESSION_SCHEMA.fieldNames()).distinct()


def posting_sessions(spark: SparkSession, root: str, silence: int = 1800, state: str | None = None) -> DataFrame:
    """Each post's bursts of messages, separated by more than ``silence`` seconds.

    Pass the ``state`` folder of an earlier call to go on where it ended; the
    silence must then be the same.
    """
    folder = state or run_folder(spark, "posting_sessions")
    land_raw_stream(file_topic_stream(spark, topic_glob(root)), f"{folder}/raw", f"{folder}/checkpoint-raw")
    landed = spark.readStream.schema(LANDED_SCHEMA).parquet(f"{folder}/raw")
    table = f"{folder}/sessions"
    write = epoch_writer(table)

    def update(batch: DataFrame, epoch_id: int) -> None:
        new = pieces_of(batch, silence)
        known = read_sessions(batch.sparkSession, table, below=epoch_id)
        touched = known.join(new.select("unique_id").distinct(), "unique_id", "left_semi")
        write(merge_sessions(new.unionByName(touched), silence), epoch_id)

    run_available(finite(landed.writeStream.foreachBatch(update), f"{folder}/checkpoint").start())
    return read_sessions(spark, table)
