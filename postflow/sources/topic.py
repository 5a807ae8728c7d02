"""The post topic: message envelopes in batch and as a stream, offset ranges and resume points.

On a cluster the topic is read with Spark's Kafka source (``kafka_stream``).
The same envelope schema can be read from a folder of Parquet files
(``file_topic_stream``), which is how topic dumps are replayed and how the
jobs run where no broker is available.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions.payload import decode_fields, parse_payload
from postflow.schema import ENVELOPE_SCHEMA, MESSAGE_ID, POST_FIELDS


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset): redelivered copies are dropped."""
    return messages.dropDuplicates(list(MESSAGE_ID))


def decode_messages(messages: DataFrame, keep: tuple[str, ...] = ("partition", "offset", "timestamp")) -> DataFrame:
    """``keep`` envelope columns then the 11 post fields by post decoding of ``value``.

    The payload is parsed into a column first and every field is read from
    that column, so each payload is parsed exactly once.
    """
    parsed = messages.select(*keep, parse_payload(F.col("value")).alias("_v"))
    return parsed.select(*keep, *[c.alias(n) for n, c in decode_fields(F.col("_v")).items()])


def all_null(cols=POST_FIELDS) -> Column:
    """True when every one of ``cols`` is NULL (an undecodable message)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNull()
    return cond


def offset_range(messages: DataFrame, start: int, end: int) -> DataFrame:
    """Distinct messages with ``start <= offset < end`` in every partition (pushed to the scan)."""
    return distinct_messages(messages.where((F.col("offset") >= start) & (F.col("offset") < end)))


def resume_points(commits: DataFrame, group: str) -> DataFrame:
    """Per partition, the offset a consumer group resumes from: its latest commit (ties: larger offset)."""
    return (
        commits.where(F.col("consumer_group") == group)
        .groupBy("partition")
        .agg(
            F.max_by("committed_offset", F.struct("committed_at", "committed_offset")).alias("resume_offset")
        )
    )


def at_or_above(points: Mapping[int, int]) -> Column:
    """True for messages at or above their partition's offset, and for all of a partition without one.

    A plain filter on partition and offset, so that a scan can skip what was read before.
    """
    if not points:
        return F.lit(True)
    known = ", ".join(str(p) for p in points)
    above = [f"(`partition` = {p} AND `offset` >= {o})" for p, o in sorted(points.items())]
    return F.expr(" OR ".join([f"`partition` NOT IN ({known})", *above]))


def resume_filter(resume: DataFrame) -> Column:
    """``at_or_above`` for resume points, which are one row per topic partition."""
    return at_or_above({r["partition"]: r["resume_offset"] for r in resume.collect()})


def unread_messages(messages: DataFrame, resume: DataFrame) -> DataFrame:
    """Distinct messages at or above their partition's resume point; partitions without one are read whole."""
    return distinct_messages(messages.where(resume_filter(resume)))


def starting_offsets_json(topic: str, resume: Mapping[int, int]) -> str:
    """Kafka ``startingOffsets`` for the given resume points (-2 means earliest)."""
    inner = ", ".join(f'"{p}": {o}' for p, o in sorted(resume.items()))
    return f'{{"{topic}": {{{inner}}}}}'


def kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Subscribe to a Kafka topic; needs the spark-sql-kafka package on the cluster."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def file_topic_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream message envelopes from Parquet files (a path or glob), oldest files first."""
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def write_file_topic(
    messages: DataFrame, path: str, offsets_per_file: int, files: int | None = None, shares: int | None = None
) -> None:
    """Lay a topic dump out as Parquet files of at most ``offsets_per_file`` messages each.

    A file stream over the folder with ``maxFilesPerTrigger`` then admits a
    bounded number of offsets per micro-batch, the file counterpart of
    Kafka's ``maxOffsetsPerTrigger``. With ``shares``, runs of offsets are dealt
    out to that many folders (``share_path``), one for each of several streams.
    """
    n = files or int(messages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["partition", "offset"]
    if shares:
        run = F.floor(F.col("offset") / offsets_per_file)
        messages = messages.withColumn("share", F.pmod(F.xxhash64("partition", run), F.lit(shares)))
        order = ["share", *order]
    writer = (
        messages.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .write.mode("errorifexists")
        .option("maxRecordsPerFile", str(offsets_per_file))
    )
    (writer.partitionBy("share") if shares else writer).parquet(path)


def share_path(path: str, share: int) -> str:
    """The files of one share of a topic written with ``shares``; a glob, as a share may have none."""
    return f"{path}/share={{{share}}}"
