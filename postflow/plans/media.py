"""When several posts showed the same media file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.operators.clean import nullify_placeholders
from postflow.operators.rows import where_computed
from postflow.operators.sequences import change_versions, running_sum
from postflow.plans.topic import MESSAGE_ORDER
from postflow.schema import MESSAGE_ID
from postflow.session import checkpointed
from postflow.sources.tables import read_table
from postflow.sources.topic import decode_messages


def media_periods(messages: DataFrame, chunk: F.Column) -> DataFrame:
    """(image_src, unique_id, shown_from, shown_to): from when until when each post showed a media file.

    A post shows what its latest message names. shown_to is NULL while it still does.
    """
    decoded = decode_messages(messages, keep=(*MESSAGE_ID, "timestamp")).select(*MESSAGE_ID, "timestamp", "unique_id", "image_src")
    posts = where_computed(decoded, F.col("unique_id").isNotNull()).dropDuplicates(list(MESSAGE_ID))
    # The versioning reads the posts in several branches: decode them once, durably.
    posts = checkpointed(nullify_placeholders(posts))
    versioned = change_versions(posts, "unique_id", list(MESSAGE_ORDER), F.struct("image_src"), chunk)
    shown = versioned.groupBy("unique_id", "version").agg(F.first("image_src").alias("image_src"), F.min("timestamp").alias("shown_from"))
    after = shown.select("unique_id", (F.col("version") - 1).alias("version"), F.col("shown_from").alias("shown_to"))
    periods = shown.join(after, ["unique_id", "version"], "left").where(F.col("image_src").isNotNull())
    return periods.select("image_src", "unique_id", "shown_from", "shown_to")


def overlapping_use_from(messages: DataFrame, chunk_seconds: int = 600) -> DataFrame:
    """(image_src, shared_from, shared_to, most_posts): the periods in which two or more posts showed the same file.

    Posts are not paired with each other. Each one adds one to its file's count
    when it begins to show it and takes one away when it stops, and a period
    lasts while the count is two or more. shared_to is NULL if it still lasts.
    """
    micros = chunk_seconds * 1_000_000
    periods = media_periods(messages, F.floor(F.unix_micros("timestamp") / micros))
    begun = periods.select("image_src", F.col("shown_from").alias("at"), F.lit(1).alias("step"))
    ended = periods.where(F.col("shown_to").isNotNull()).select("image_src", F.col("shown_to").alias("at"), F.lit(-1).alias("step"))
    steps = begun.unionByName(ended).groupBy("image_src", "at").agg(F.sum("step").alias("step"))
    steps = checkpointed(steps.where(F.col("step") != 0))
    chunk = F.floor(F.unix_micros("at") / micros)
    counted = running_sum(steps, "image_src", "at", F.col("step"), chunk, "posts")
    shared, was_shared = F.col("posts") >= 2, F.col("posts") - F.col("step") >= 2
    begins = F.when(shared & ~was_shared, 1).otherwise(0)
    numbered = running_sum(counted, "image_src", "at", begins, chunk, "period").where(shared | was_shared)
    return numbered.groupBy("image_src", "period").agg(
        F.min("at").alias("shared_from"), F.max(F.when(~shared, F.col("at"))).alias("shared_to"), F.max("posts").alias("most_posts")
    ).drop("period")


def overlapping_media_use(spark: SparkSession, root: str) -> DataFrame:
    """Periods in which two or more posts on the topic showed the same media file."""
    return overlapping_use_from(read_table(spark, root, "pin_messages"))
