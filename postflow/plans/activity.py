"""How active the topic is: posts per sliding week, and hours that depart from their usual volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postflow.functions.timeparts import utc_date, utc_hour
from postflow.operators.rows import where_computed
from postflow.session import checkpointed
from postflow.sources.tables import read_table
from postflow.sources.topic import decode_messages

_WEEK = 7 * 86_400


def rolling_posts_from(messages: DataFrame, days: int = 7) -> DataFrame:
    """(day, category, posts): distinct posts of a category in the ``days`` days up to each day.

    A post is active from each of its dates until the window has passed or its
    next date takes over. So it adds one where such a stretch begins and takes
    one away behind its end, and the sums of these steps are the distinct
    counts: no message is repeated for every window that it lies in.
    """
    # Posts are counted, so copies of a message change nothing and need not be dropped.
    posts = where_computed(decode_messages(messages, keep=("timestamp",)), F.col("unique_id").isNotNull())
    dates = checkpointed(posts.select("category", "unique_id", utc_date(F.col("timestamp")).alias("day")).distinct())
    last = dates.agg(F.max("day")).first()[0]
    after = F.lead("day").over(Window.partitionBy("category", "unique_id").orderBy("day"))
    ends = F.least(F.date_add("day", days), after)  # NULL is left out of least
    stretches = dates.select("category", "day", ends.alias("end"))
    begun, over = stretches.select("category", "day", F.lit(1).alias("step")), stretches.select("category", "end", F.lit(-1))
    steps = begun.union(over)
    changes = steps.groupBy("category", "day").agg(F.sum("step").alias("step"))
    # One row per category and day.
    in_order = Window.partitionBy("category").orderBy("day")
    levels = changes.select(
        "category",
        "day",
        F.sum("step").over(in_order).alias("posts"),
        F.coalesce(F.date_sub(F.lead("day").over(in_order), 1), F.lit(last)).alias("until"),
    )
    held = levels.where((F.col("posts") > 0) & (F.col("day") <= F.lit(last)))
    return held.select(F.explode(F.sequence("day", F.least("until", F.lit(last)))).alias("day"), "category", "posts")


def rolling_weekly_posts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct posts active in each category over every seven-day window."""
    return rolling_posts_from(read_table(spark, root, "pin_messages"))


def volume_anomalies_from(messages: DataFrame, weeks: int = 4) -> DataFrame:
    """(hour, messages, expected, unusual): each hour against the median of the same hour in up to ``weeks`` earlier weeks.

    Hours without messages count 0, and are listed when an earlier hour had some.
    """
    once = messages.select("topic", "partition", "offset", "timestamp").dropDuplicates(["topic", "partition", "offset"])
    # One row per hour from here on.
    hours = checkpointed(once.groupBy(utc_hour(F.col("timestamp")).alias("hour")).agg(F.count(F.lit(1)).alias("n")))
    first, last = hours.agg(F.min("hour"), F.max("hour")).first()
    later = F.explode(F.sequence(F.lit(0), F.lit(weeks))).alias("weeks")
    met = hours.select("hour", "n", later).select(
        F.timestamp_seconds(F.unix_seconds("hour") + F.col("weeks") * _WEEK).alias("hour"), "weeks", "n"
    )
    compared = met.where(F.col("hour") <= F.lit(last)).groupBy("hour").agg(
        F.coalesce(F.sum(F.when(F.col("weeks") == 0, F.col("n"))), F.lit(0)).alias("messages"),
        F.collect_list(F.when(F.col("weeks") > 0, F.col("n"))).alias("known"),
    )
    earlier = F.least(F.lit(weeks), F.floor((F.unix_seconds("hour") - F.unix_seconds(F.lit(first))) / _WEEK)).cast("int")
    silent = F.array_repeat(F.lit(0).cast("bigint"), F.col("earlier") - F.size("known"))
    sorted_ = compared.withColumn("earlier", earlier).where("earlier > 0").withColumn("usual", F.array_sort(F.concat("known", silent)))
    middle = [F.get("usual", F.floor(at).cast("int")) for at in ((F.col("earlier") - 1) / 2, F.col("earlier") / 2)]
    rated = sorted_.select("hour", "messages", ((middle[0] + middle[1]) / 2).alias("expected"))
    unusual = (F.col("messages") < F.col("expected") / 2) | (F.col("messages") > F.col("expected") * 2)
    return rated.withColumn("unusual", unusual)


def hourly_volume_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Hours in which the topic fell silent or was flooded, compared with the same hour of earlier weeks."""
    return volume_anomalies_from(read_table(spark, root, "pin_messages"))
