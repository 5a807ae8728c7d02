"""Stateful streaming aggregates kept in Spark's checkpointed state store.

Each job lands the topic once into the raw lake (de-duplicated, see
``topic_jobs.land_raw_stream``) and aggregates the landed messages as a
second stream with one stateful operator in update mode. Every micro-batch's
updated rows are upserted into a keyed table (``sinks.epoch_writer``); the
job returns the table's current content. State and offsets survive restarts
through the checkpoint, and late messages count fully. Counts that can be added
up keep no state at all: each micro-batch stores its own, and reading sums them.
With the ``state`` folder of an earlier call a job goes on where that one ended;
without it each call starts a new folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postflow.functions.timeparts import utc_date, utc_hour
from postflow.operators.validate import with_validation
from postflow.session import run_folder
from postflow.sources.tables import table_path
from postflow.sources.topic import decode_messages, file_topic_stream
from postflow.streaming.sinks import epoch_writer, finite, read_keyed, read_summed, run_available
from postflow.streaming.topic_jobs import LANDED_SCHEMA, land_raw_stream, topic_glob

MESSAGE_ORDER = ("timestamp", "partition", "offset")


def _landed_stream(spark: SparkSession, root: str, folder: str) -> DataFrame:
    land_raw_stream(file_topic_stream(spark, topic_glob(root)), f"{folder}/raw", f"{folder}/checkpoint-raw")
    return spark.readStream.schema(LANDED_SCHEMA).parquet(f"{folder}/raw")


def _upsert(updates: DataFrame, table: str, checkpoint: str) -> None:
    writer = updates.writeStream.outputMode("update").foreachBatch(epoch_writer(table))
    run_available(finite(writer, checkpoint).start())


def _add_up(rows: DataFrame, count: Callable[[DataFrame], DataFrame], table: str, checkpoint: str) -> None:
    """Append each micro-batch's own counts to ``table``; ``sinks.read_summed`` adds them up.

    The stream keeps no state, so no row can be too late to count.
    """
    write = epoch_writer(table)
    writer = rows.writeStream.foreachBatch(lambda batch, epoch_id: write(count(batch), epoch_id))
    run_available(finite(writer, checkpoint).start())


def latest_state_stream(messages: DataFrame) -> DataFrame:
    """Per post id, the message with the greatest (timestamp, partition, offset) seen so far."""
    decoded = decode_messages(messages, keep=MESSAGE_ORDER).where(F.col("unique_id").isNotNull())
    latest = decoded.groupBy("unique_id").agg(
        F.max_by(F.struct("partition", "offset", "timestamp", "title", "follower_count"), F.struct(*MESSAGE_ORDER)).alias("w")
    )
    return latest.select("unique_id", "w.partition", "w.offset", "w.timestamp", "w.title", "w.follower_count")


LATEST_STATE_SCHEMA = T.StructType(
    [
        T.StructField("unique_id", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("title", T.StringType()),
        T.StructField("follower_count", T.StringType()),
    ]
)


def stream_latest_post_state(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Keyed state of the latest record of every post id, upserted as messages arrive."""
    folder = state or run_folder(spark, "stream_latest_post_state")
    # Keeping the latest record is insensitive to copies, so the raw topic is read directly.
    messages = file_topic_stream(spark, topic_glob(root))
    _upsert(latest_state_stream(messages), f"{folder}/state", f"{folder}/checkpoint")
    return read_keyed(spark, f"{folder}/state", ["unique_id"], LATEST_STATE_SCHEMA)


FIRST_SEEN_SCHEMA = T.StructType(
    [
        T.StructField("unique_id", T.StringType()),
        T.StructField("first_seen", T.TimestampType()),
        T.StructField("last_seen", T.TimestampType()),
        T.StructField("messages", T.LongType()),
    ]
)


def stream_first_seen_posts(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Per post id: first and last time seen on the topic and how many distinct messages."""
    folder = state or run_folder(spark, "stream_first_seen_posts")
    decoded = decode_messages(_landed_stream(spark, root, folder), keep=("timestamp",))
    agg = decoded.where(F.col("unique_id").isNotNull()).groupBy("unique_id").agg(
        F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"), F.count(F.lit(1)).alias("messages")
    )
    _upsert(agg, f"{folder}/state", f"{folder}/checkpoint")
    return read_keyed(spark, f"{folder}/state", ["unique_id"], FIRST_SEEN_SCHEMA)


BURST_SCHEMA = T.StructType(
    [
        T.StructField("unique_id", T.StringType()),
        T.StructField("hour", T.TimestampType()),
        T.StructField("messages", T.LongType()),
    ]
)


def messages_per_hour(messages: DataFrame) -> DataFrame:
    """Per post id and UTC clock hour: how many messages."""
    decoded = decode_messages(messages, keep=("timestamp",))
    return (
        decoded.where(F.col("unique_id").isNotNull())
        .groupBy("unique_id", utc_hour(F.col("timestamp")).alias("hour"))
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def stream_burst_reposts(
    spark: SparkSession, root: str, min_messages: int = 3, state: str | None = None
) -> DataFrame:
    """Post ids with at least ``min_messages`` distinct messages within one UTC clock hour."""
    folder = state or run_folder(spark, "stream_burst_reposts")
    _add_up(_landed_stream(spark, root, folder), messages_per_hour, f"{folder}/counts", f"{folder}/checkpoint")
    table = read_summed(spark, f"{folder}/counts", ["unique_id", "hour"], BURST_SCHEMA)
    return table.where(F.col("messages") >= min_messages)


DAILY_SCHEMA = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("category", T.StringType()),
        T.StructField("messages", T.LongType()),
    ]
)


def stream_category_running_totals(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Daily messages per category, with each category's running total since the topic began."""
    folder = state or run_folder(spark, "stream_category_running_totals")
    decoded = decode_messages(_landed_stream(spark, root, folder), keep=("timestamp",))
    counts = decoded.groupBy(utc_date(F.col("timestamp")).alias("day"), "category").agg(
        F.count(F.lit(1)).alias("messages")
    )
    _upsert(counts, f"{folder}/state", f"{folder}/checkpoint")
    daily = read_keyed(spark, f"{folder}/state", ["day", "category"], DAILY_SCHEMA)
    # One row per (day, category): small enough for a window per category.
    running = Window.partitionBy("category").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("running_messages", F.sum("messages").over(running))


API_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("method", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)
MINUTE_SCHEMA = T.StructType(
    [
        T.StructField("minute", T.TimestampType()),
        T.StructField("requests", T.LongType()),
        T.StructField("routed", T.LongType()),
        T.StructField("accepted", T.LongType()),
        T.StructField("rejected", T.LongType()),
    ]
)


def acceptance_per_minute(requests: DataFrame) -> DataFrame:
    """Per UTC minute: all requests, routed ones, and how many of those validation accepts or rejects."""
    routed = (F.col("method") == "POST") & (F.col("path") == "/pin/")
    checked = with_validation(requests, "body", ["received_at", "method", "path"])
    return checked.groupBy(F.date_trunc("minute", "received_at").alias("minute")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(routed).alias("routed"),
        F.count_if(routed & F.col("accepted")).alias("accepted"),
        F.count_if(routed & ~F.col("accepted")).alias("rejected"),
    )


def stream_api_acceptance_per_minute(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Monitor the post API as a stream: requests, acceptances and rejections per minute."""
    folder = state or run_folder(spark, "stream_api_acceptance_per_minute")
    path = table_path(root, "api_requests").replace(".parquet", ".[p]arquet")
    requests = spark.readStream.schema(API_SCHEMA).parquet(path)
    _add_up(requests, acceptance_per_minute, f"{folder}/counts", f"{folder}/checkpoint")
    return read_summed(spark, f"{folder}/counts", ["minute"], MINUTE_SCHEMA)
