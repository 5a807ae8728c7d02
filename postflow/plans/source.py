"""Jobs over the relational source table of posts (``pin_source``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions.counts import parse_count_compat, parse_count_exact
from postflow.functions.encode import ascii_json, indented_json
from postflow.operators.clean import nullify_placeholders as nullify
from postflow.operators.rows import page_rows, sample_with_replacement
from postflow.schema import CLEANED_FIELDS, PLACEHOLDERS, POST_FIELDS, POST_TOPIC
from postflow.session import run_folder
from postflow.sources.tables import read_table

SOURCE_ORDER = ("index",)


def _source(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "pin_source")


def scan_source_table(spark: SparkSession, root: str) -> DataFrame:
    """The whole source table, all columns unchanged.

    Over JDBC use ``postflow.sources.jdbc.read_ranged`` with ``column="index"``
    to split the read into parallel index ranges; a Parquet copy of the table
    is split by Spark's file scan.
    """
    return _source(spark, root)


def nullify_placeholders(spark: SparkSession, root: str) -> DataFrame:
    """The source table with the placeholder texts of each column turned into NULL."""
    return nullify(_source(spark, root))


def parse_follower_count(spark: SparkSession, root: str) -> DataFrame:
    """Each source row's follower count text and its exact whole number (BIGINT)."""
    src = _source(spark, root)
    return src.select("index", "follower_count", parse_count_exact(F.col("follower_count")).alias("follower_count_value"))


def parse_follower_count_compat(spark: SparkSession, root: str) -> DataFrame:
    """Each source row's follower count under the original conversion (INT, with its losses)."""
    src = _source(spark, root)
    return src.select("index", "follower_count", parse_count_compat(F.col("follower_count")).alias("follower_count_value"))


def rename_index_column(spark: SparkSession, root: str) -> DataFrame:
    """The source table with ``index`` renamed to ``index_id``; nothing else changes."""
    return _source(spark, root).withColumnRenamed("index", "index_id")


def project_post_columns(spark: SparkSession, root: str) -> DataFrame:
    """Exactly the 11 post columns in serving order, ``index`` as a 32-bit ``index_id``."""
    src = _source(spark, root).withColumn("index_id", F.col("index").try_cast("int"))
    return src.select(*CLEANED_FIELDS)


def _post_struct(df: DataFrame) -> F.Column:
    return F.struct(*[F.col(f) for f in POST_FIELDS])


def encode_topic_payload(spark: SparkSession, root: str) -> DataFrame:
    """Each source post as the one-line ASCII JSON value the API publishes."""
    src = _source(spark, root)
    return src.select("index", ascii_json(_post_struct(src)).alias("payload"))


def encode_lake_document(spark: SparkSession, root: str) -> DataFrame:
    """Each source post as the indented JSON document the lake stores."""
    src = _source(spark, root)
    return src.select("index", indented_json(_post_struct(src)).alias("document"))


def page_source_rows(spark: SparkSession, root: str, position: int = 37, count: int = 1) -> DataFrame:
    """The source rows at zero-based positions ``position`` .. ``position + count - 1`` by index."""
    src = _source(spark, root)
    return page_rows(src, list(SOURCE_ORDER), position, count).select("position", *src.columns)


def sample_source_with_replacement(spark: SparkSession, root: str, seed: int = 100, draws: int = 1000) -> DataFrame:
    """``draws`` source rows drawn uniformly with replacement under ``seed``."""
    src = _source(spark, root).select("index", "unique_id", "title")
    return sample_with_replacement(src, list(SOURCE_ORDER), seed, draws)


def source_id_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Post ids stored in more than one source row, their row ids and whether the rows agree."""
    src = _source(spark, root).where(F.col("unique_id").isNotNull())
    others = F.struct(*[F.col(c) for c in src.columns if c not in ("index", "unique_id")])
    grouped = src.groupBy("unique_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.array_sort(F.collect_list("index")).alias("indexes"),
        F.min(others).alias("_lo"),
        F.max(others).alias("_hi"),
    )
    return grouped.where(F.col("rows") >= 2).select(
        "unique_id", "rows", "indexes", F.col("_lo").eqNullSafe(F.col("_hi")).alias("same_content")
    )


def placeholder_counts_by_column(spark: SparkSession, root: str) -> DataFrame:
    """Per placeholder rule: rows holding it exactly and rows holding a near miss of it."""
    src = _source(spark, root)
    rules = [(c, p) for c, ps in PLACEHOLDERS.items() for p in ps]
    aggs = []
    for i, (c, p) in enumerate(rules):
        col = F.col(c)
        aggs.append(F.count_if(col == F.lit(p)).alias(f"e{i}"))
        aggs.append(F.count_if((col != F.lit(p)) & (F.lower(F.trim(col)) == F.lit(p.lower()))).alias(f"n{i}"))
    counts = src.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(p).alias("placeholder"),
                F.col(f"e{i}").alias("exact_rows"),
                F.col(f"n{i}").alias("near_rows"),
            )
            for i, (c, p) in enumerate(rules)
        ]
    )
    return counts.select(F.inline(rows))


def follower_count_parse_failures(spark: SparkSession, root: str) -> DataFrame:
    """Follower count texts that neither parse nor are the known placeholder, with how often they occur."""
    src = _source(spark, root).select("follower_count")
    failed = src.where(
        F.col("follower_count").isNotNull()
        & (F.col("follower_count") != F.lit(PLACEHOLDERS["follower_count"][0]))
        & parse_count_exact(F.col("follower_count")).isNull()
    )
    return failed.groupBy("follower_count").agg(F.count(F.lit(1)).alias("rows"))


def topic_messages_from(src: DataFrame, topic: str = POST_TOPIC) -> DataFrame:
    """Source posts that satisfy the post contract as keyed topic messages (index kept)."""
    complete = src.withColumn("index", F.col("index"))
    cond = F.col("index").try_cast("int").isNotNull()
    for f in POST_FIELDS:
        cond = cond & F.col(f).isNotNull()
    valid = complete.where(cond)
    return valid.select(
        "index",
        F.encode(F.col("unique_id"), "UTF-8").alias("key"),
        F.encode(ascii_json(F.struct(*[F.col(f) for f in POST_FIELDS])), "UTF-8").alias("value"),
        F.lit(topic).alias("topic"),
    )


def publish_to_file_topic(messages: DataFrame, path: str) -> DataFrame:
    """Append messages to a file topic folder and return what a reader of that folder sees."""
    messages.write.mode("append").parquet(path)
    return messages.sparkSession.read.parquet(path)


def publish_to_kafka(messages: DataFrame, bootstrap_servers: str) -> None:
    """Write key, value and topic columns to Kafka (needs the spark-sql-kafka package)."""
    messages.select("key", "value", "topic").write.format("kafka").option(
        "kafka.bootstrap.servers", bootstrap_servers
    ).save()


def publish_posts_to_topic(spark: SparkSession, root: str) -> DataFrame:
    """Publish contract-satisfying source posts to the post topic (a file topic here) and read them back."""
    messages = topic_messages_from(_source(spark, root))
    return publish_to_file_topic(messages, f"{run_folder(spark, 'publish_posts_to_topic')}/topic")
