"""Jobs over the serving table: reads, duplicate removal, appends and merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.operators.clean import clean_posts
from postflow.operators.latest import latest_by_key
from postflow.operators.skew import hot_split_join
from postflow.operators.rows import where_computed
from postflow.schema import CLEANED_FIELDS, MESSAGE_ID, SERVING_SCHEMA
from postflow.session import run_folder
from postflow.sources.tables import read_table
from postflow.sources.topic import decode_messages

MESSAGE_ORDER = ("timestamp", "partition", "offset")


def serving_rows_from(messages: DataFrame, timed: bool = False) -> DataFrame:
    """The stream's cleaning as a DataFrame function: one serving row per distinct message.

    Works on batch and streaming DataFrames alike (de-duplicate a stream
    before calling it). Placeholders become NULL, the count stays text and
    ``partition``/``offset`` are kept so readers can drop replays. With
    ``timed`` the message's ``timestamp`` is kept too.
    """
    decoded = decode_messages(messages, keep=("partition", "offset", "timestamp"))
    return clean_posts(decoded, "raw", keep=("partition", "offset", *["timestamp"] * timed))


def query_serving_titles(spark: SparkSession, root: str) -> DataFrame:
    """Post ids and titles of every serving row."""
    return read_table(spark, root, "serving_posts").select("unique_id", "title")


def serving_distinct_rows(spark: SparkSession, root: str) -> DataFrame:
    """Distinct serving rows (NULL equal to NULL) with how many copies of each exist."""
    rows = read_table(spark, root, "serving_posts")
    return rows.groupBy(*CLEANED_FIELDS).agg(F.count(F.lit(1)).alias("copies"))


def append_rows(rows: DataFrame, table_path: str) -> None:
    """Append to a serving table stored as files; existing files are never rewritten."""
    rows.select(*CLEANED_FIELDS).write.mode("append").parquet(table_path)


def append_serving_rows(spark: SparkSession, root: str) -> DataFrame:
    """The serving table after appending one cleaned row per distinct topic message.

    Only the new rows are written, next to the rows that are already there.
    """
    added = f"{run_folder(spark, 'append_serving_rows')}/serving"
    decoded = decode_messages(read_table(spark, root, "pin_messages"), keep=(*MESSAGE_ID, "timestamp"))
    # Copies are dropped once decoded, so that no payload is shuffled.
    append_rows(clean_posts(decoded.dropDuplicates(list(MESSAGE_ID)), "raw"), added)
    existing = read_table(spark, root, "serving_posts").select(*CLEANED_FIELDS)
    return existing.unionByName(spark.read.schema(SERVING_SCHEMA).parquet(added))


def upsert_latest_from(serving: DataFrame, messages: DataFrame) -> DataFrame:
    """Merge by unique_id: ids touched by the topic keep exactly their latest cleaned row."""
    decoded = where_computed(
        decode_messages(messages, keep=MESSAGE_ORDER), F.col("unique_id").isNotNull()  # copies cannot change which is latest
    )
    # Cleaning is row by row, so the winner can be picked before it is cleaned.
    winners = clean_posts(latest_by_key(decoded, ["unique_id"], list(MESSAGE_ORDER)), "raw")
    # One post id may hold many serving rows: its rows are matched against a bounded broadcast.
    untouched = hot_split_join(serving, winners.select("unique_id"), "unique_id", "left_anti")
    return untouched.select(*CLEANED_FIELDS).unionByName(winners)


def upsert_serving_latest(spark: SparkSession, root: str) -> DataFrame:
    """The serving table after merging the topic's latest row per post id; rerunning changes nothing."""
    merged = upsert_latest_from(read_table(spark, root, "serving_posts"), read_table(spark, root, "pin_messages"))
    table = f"{run_folder(spark, 'upsert_serving_latest')}/serving"
    merged.write.mode("errorifexists").parquet(table)
    return spark.read.schema(SERVING_SCHEMA).parquet(table)


def serving_replay_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Per topic partition: how many serving rows repeat a message position, and how often at most."""
    rows = read_table(spark, root, "served_messages").groupBy("partition", "offset").agg(F.count(F.lit(1)).alias("rows"))
    return rows.groupBy("partition").agg(
        F.sum("rows").alias("served_rows"),
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("rows") > 1).alias("repeated_messages"),
        F.sum(F.col("rows") - 1).alias("repeated_rows"),
        F.max("rows").alias("most_copies"),
    )


def write_snapshot(changes: DataFrame, path: str) -> None:
    """Write each post's latest row of a change log to a new folder; later epochs can be appended there.

    The log itself is only read, so it stays whole if the rewrite fails.
    """
    latest_by_key(changes, ["unique_id"], ["epoch"]).select(*changes.columns).write.mode("errorifexists").parquet(path)


def lake_compaction(spark: SparkSession, root: str) -> DataFrame:
    """The serving table's change log rewritten as a snapshot with one row per post."""
    snapshot = f"{run_folder(spark, 'lake_compaction')}/snapshot"
    changes = read_table(spark, root, "serving_changes")
    write_snapshot(changes, snapshot)
    return spark.read.schema(changes.schema).parquet(snapshot)
