"""Full-text search over posts: a word index as a table, and the best matches of phrases by BM25."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postflow.functions.text import words_of
from postflow.plans.lake import batch_clean_lake
from postflow.session import run_folder

#: Phrases that editors look for every day.
PHRASES = ("balcony garden ideas", "Vintage wedding table", "packing list hostel", "café kitchen", "tattoo")
#: How fast repeats of a word stop counting, and how much a long text is held against it.
_REPEATS, _LENGTH = 1.2, 0.75


def write_index(posts: DataFrame, folder: str, key: str = "object_key", texts: Sequence[str] = ("title", "description")) -> None:
    """Store which post holds which word how often (``words``), and the number and mean length of posts (``totals``).

    The words are sorted, so a search reads only the files and row groups that hold its own.
    """
    words = F.concat(*(F.coalesce(words_of(F.col(t)), F.array().cast("array<string>")) for t in texts))
    held = posts.select(F.col(key).alias("key"), words.alias("words")).where(F.size("words") > 0)
    each = held.select("key", F.size("words").alias("length"), F.explode("words").alias("word"))
    counts = each.groupBy("word", "key", "length").agg(F.count(F.lit(1)).alias("times"))
    # A word that many posts hold is spread over several files.
    counts.repartitionByRange("word", "key").sortWithinPartitions("word", "key").write.parquet(f"{folder}/words")
    held.agg(F.count(F.lit(1)).alias("posts"), F.avg(F.size("words")).alias("mean_length")).write.parquet(f"{folder}/totals")


def search(spark: SparkSession, folder: str, phrases: Sequence[str], n: int = 10) -> DataFrame:
    """(phrase, rank, key, score): the ``n`` posts that match each phrase best, from an index alone.

    Ties go to the lesser key. A phrase whose words no post has gives no rows.
    """
    total = spark.read.parquet(f"{folder}/totals").first()
    asked = spark.createDataFrame([(p,) for p in dict.fromkeys(phrases)], "phrase string")
    wanted = asked.select("phrase", F.explode(F.array_distinct(words_of(F.col("phrase")))).alias("word"))
    # As few as the phrases have words; as plain values they reach the scan of the index.
    words = sorted({r["word"] for r in wanted.collect()})
    index = spark.read.parquet(f"{folder}/words").where(F.col("word").isin(words))
    holders = index.groupBy("word").agg(F.count(F.lit(1)).alias("holders"))
    rarity = F.log(1 + (F.lit(total["posts"]) - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    known = wanted.join(F.broadcast(holders), "word").select("phrase", "word", rarity.alias("rarity"))
    scored = index.join(F.broadcast(known), "word").groupBy("phrase", "key").agg(
        F.round(F.sum(F.col("rarity") * _weight(F.col("times"), F.col("length") / F.lit(total["mean_length"]))), 6).alias("score")
    )
    rank = F.row_number().over(Window.partitionBy("phrase").orderBy(F.desc("score"), "key"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= n).select("phrase", "rank", "key", "score")


def _weight(times: Column, length: Column) -> Column:
    return (_REPEATS + 1) * times / (times + _REPEATS * (1 - _LENGTH + _LENGTH * length))


def description_search(spark: SparkSession, root: str, phrases: Sequence[str] = PHRASES) -> DataFrame:
    """Index titles and descriptions of all current posts, then find the ten best matches of each phrase."""
    folder = run_folder(spark, "description_search")
    write_index(batch_clean_lake(spark, root), folder)
    return search(spark, folder, phrases).withColumnRenamed("key", "object_key")
