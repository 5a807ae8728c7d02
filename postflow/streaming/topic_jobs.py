"""Streaming jobs over the post topic.

Every job reads the topic as a stream from its earliest offset (Kafka on a
cluster, a folder of envelope files otherwise), keeps its offsets in a
durable checkpoint so a restart never rereads what was processed, and
returns what its sink holds once everything available has been processed.
Jobs with a ``state`` argument continue where the last call on that folder
ended; without it each call starts a new folder.
Redelivered copies are removed by a de-duplication on (topic, partition,
offset), which no message is ever too late for.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from postflow.functions.encode import indented_json, indented_variant_object
from postflow.functions.payload import parse_payload
from postflow.functions.timeparts import utc_date
from postflow.operators.latest import latest_by_key
from postflow.operators.rows import where_computed
from postflow.operators.validate import with_validation
from postflow.plans.lake import clean_lake_from
from postflow.plans.serving import serving_rows_from
from postflow.schema import ENVELOPE_COLUMNS, ENVELOPE_SCHEMA, LAKE_OBJECT_SCHEMA, MESSAGE_ID, POST_FIELDS
from postflow.session import run_folder
from postflow.sources.lake import object_key_for
from postflow.sources.tables import read_table, table_path
from postflow.sources.topic import (
    distinct_messages,
    file_topic_stream,
    resume_filter,
    resume_points,
    share_path,
    write_file_topic,
)
from postflow.sources.jdbc import append as jdbc_append
from postflow.streaming.sinks import epoch_writer, finite, read_epochs, run_all_available, run_available

MESSAGE_ORDER = ("timestamp", "partition", "offset")

SERVING_ROW_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        *[
            T.StructField(f, T.IntegerType() if f in ("index_id", "downloaded") else T.StringType())
            for f in (
                "unique_id",
                "index_id",
                "title",
                "category",
                "description",
                "follower_count",
                "tag_list",
                "is_image_or_video",
                "image_src",
                "downloaded",
                "save_location",
            )
        ],
    ]
)
TIMED_ROW_SCHEMA = T.StructType([*SERVING_ROW_SCHEMA.fields, ENVELOPE_SCHEMA["timestamp"]])
LANDED_SCHEMA = T.StructType([*ENVELOPE_SCHEMA.fields, T.StructField("ingest_date", T.DateType())])


def topic_glob(root: str) -> str:
    """The topic dump of a table folder as a file-stream path (a glob, as streams need)."""
    return table_path(root, "pin_messages").replace(".parquet", ".[p]arquet")


def deduplicated(stream: DataFrame, copies: bool = True) -> DataFrame:
    """Drop redelivered copies of a message, however late they or the message itself arrive.

    Copies appear when a dump of the topic is replayed. The positions seen are
    kept in the stream's state for good: forgetting them by event time would
    drop old messages together with old copies. A Kafka source delivers each
    offset once to a query, so pass ``copies=False`` there (and for any source
    without copies) and no state is kept.
    """
    return stream.dropDuplicates(list(MESSAGE_ID)) if copies else stream


# ---- landing the raw topic -------------------------------------------------


def land_raw_stream(stream: DataFrame, path: str, checkpoint: str, copies: bool = True) -> None:
    """Store every message uncleaned, once, with its envelope, partitioned by UTC ingest date."""
    landed = deduplicated(stream, copies).withColumn("ingest_date", utc_date(F.col("timestamp")))
    writer = landed.writeStream.format("parquet").partitionBy("ingest_date").option("path", path)
    run_available(finite(writer, checkpoint).start())


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LANDED_SCHEMA).parquet(path)


def land_raw_messages(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Land the whole topic into the raw lake and return what the lake holds."""
    folder = state or run_folder(spark, "land_raw_messages")
    land_raw_stream(file_topic_stream(spark, topic_glob(root)), f"{folder}/raw", f"{folder}/checkpoint")
    return read_landed(spark, f"{folder}/raw")


def stream_topic_source(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Subscribe from the earliest offset and deliver each message envelope once."""
    folder = state or run_folder(spark, "stream_topic_source")
    stream = deduplicated(file_topic_stream(spark, topic_glob(root)))
    writer = stream.writeStream.format("parquet").option("path", f"{folder}/messages")
    run_available(finite(writer, f"{folder}/checkpoint").start())
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(f"{folder}/messages").select(*ENVELOPE_COLUMNS)


# ---- cleaning to the serving table ------------------------------------------


def start_clean_to_serving(
    stream: DataFrame,
    table: str,
    checkpoint: str,
    jdbc: dict[str, str] | None = None,
    copies: bool = True,
    timed: bool = False,
) -> StreamingQuery:
    """Decode and clean each distinct message and append it once to the serving table.

    With ``jdbc`` (``url``, ``dbtable`` and connection properties) every
    micro-batch is appended over JDBC in batches; that sink is at least once,
    so rows keep partition and offset for readers to drop replays. Without it
    the table is a Parquet folder written by Spark's exactly-once file sink.
    With ``timed`` each row also keeps the timestamp of its message.
    """
    rows = serving_rows_from(deduplicated(stream, copies), timed)
    if jdbc:
        options = dict(jdbc)
        url, dbtable = options.pop("url"), options.pop("dbtable")

        def append_batch(batch: DataFrame, epoch_id: int) -> None:
            jdbc_append(batch, url, dbtable, options)

        writer = rows.writeStream.foreachBatch(append_batch)
    else:
        writer = rows.writeStream.format("parquet").option("path", table)
    return finite(writer, checkpoint).start()


def clean_to_serving_stream(
    stream: DataFrame,
    table: str,
    checkpoint: str,
    jdbc: dict[str, str] | None = None,
    copies: bool = True,
    timed: bool = False,
) -> None:
    """``start_clean_to_serving``, waiting until everything available is in the serving table."""
    run_available(start_clean_to_serving(stream, table, checkpoint, jdbc, copies, timed))


def read_serving(spark: SparkSession, table: str, timed: bool = False) -> DataFrame:
    """The serving table (empty when its stream found nothing to write), with timestamps if written ``timed``."""
    schema = TIMED_ROW_SCHEMA if timed else SERVING_ROW_SCHEMA
    try:
        return spark.read.schema(schema).parquet(table)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def stream_clean_to_serving(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Stream the topic from the earliest offset, clean every message and append it to serving."""
    folder = state or run_folder(spark, "stream_clean_to_serving")
    clean_to_serving_stream(file_topic_stream(spark, topic_glob(root)), f"{folder}/serving", f"{folder}/checkpoint")
    return read_serving(spark, f"{folder}/serving")


def stream_backlog_rate_limited(
    spark: SparkSession, root: str, max_offsets_per_batch: int = 10_000, consumers: int = 4
) -> DataFrame:
    """First start of the cleaning stream on a full topic, at most ``max_offsets_per_batch`` per micro-batch.

    Planning, committing and checkpointing a small micro-batch take longer than
    cleaning it. So ``consumers`` streams share the topic, each with its own
    checkpoint and its own part of the serving table, and do so at the same time.
    """
    folder = run_folder(spark, "stream_backlog_rate_limited")
    per_file = max(1, min(max_offsets_per_batch, 1000))
    # The replayed topic holds each message once, like a Kafka log, so the
    # bounded micro-batches need no event-time de-duplication and cannot drop
    # a message because the batches are not in time order.
    topic = distinct_messages(read_table(spark, root, "pin_messages"))
    write_file_topic(topic, f"{folder}/topic", per_file, shares=consumers)
    files = max(1, max_offsets_per_batch // per_file)
    run_all_available(
        [
            start_clean_to_serving(
                file_topic_stream(spark, share_path(f"{folder}/topic", i), max_files_per_trigger=files),
                f"{folder}/serving-{i}",
                f"{folder}/checkpoint-{i}",
                copies=False,
            )
            for i in range(consumers)
        ]
    )
    return reduce(DataFrame.unionByName, [read_serving(spark, f"{folder}/serving-{i}") for i in range(consumers)])


def stream_fan_out_lake_and_serving(spark: SparkSession, root: str) -> DataFrame:
    """Two independent queries on one topic (raw lake, serving), then which messages reached each."""
    folder = run_folder(spark, "stream_fan_out_lake_and_serving")
    land_raw_stream(file_topic_stream(spark, topic_glob(root)), f"{folder}/raw", f"{folder}/checkpoint-raw")
    clean_to_serving_stream(
        file_topic_stream(spark, topic_glob(root)), f"{folder}/serving", f"{folder}/checkpoint-serving"
    )
    lake = read_landed(spark, f"{folder}/raw").select("partition", "offset").distinct().withColumn("in_lake", F.lit(True))
    serving = read_serving(spark, f"{folder}/serving").select("partition", "offset").distinct().withColumn(
        "in_serving", F.lit(True)
    )
    both = lake.join(serving, ["partition", "offset"], "full_outer")
    return both.select(
        "partition",
        "offset",
        F.coalesce("in_lake", F.lit(False)).alias("in_lake"),
        F.coalesce("in_serving", F.lit(False)).alias("in_serving"),
    )


# ---- resuming a consumer group -------------------------------------------------


COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("consumer_group", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("committed_offset", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)
RESUMED_SCHEMA = T.StructType([ENVELOPE_SCHEMA[f] for f in ("partition", "offset", "timestamp", "value")])


def stream_restart_from_commits(
    spark: SparkSession, root: str, group: str = "serving-writer", state: str | None = None
) -> DataFrame:
    """Resume ``group`` from its last committed offsets; commit new offsets once the sink holds all before them.

    Commits are kept under ``state`` and count like those of the commit log, so
    another call on the same folder reads only what was published since.
    """
    folder = state or run_folder(spark, "stream_restart_from_commits")
    own = f"{folder}/commits"
    spark.createDataFrame([], COMMIT_SCHEMA).write.mode("ignore").parquet(own)
    commits = read_table(spark, root, "offset_commits").unionByName(spark.read.schema(COMMIT_SCHEMA).parquet(own))
    # On Kafka pass the points as startingOffsets instead.
    unread = file_topic_stream(spark, topic_glob(root)).where(resume_filter(resume_points(commits, group)))
    rows = deduplicated(unread).select(*RESUMED_SCHEMA.fieldNames())
    sink = f"{folder}/messages"
    run_available(finite(rows.writeStream.foreachBatch(epoch_writer(sink)), f"{folder}/checkpoint").start())
    written = read_epochs(spark, sink, RESUMED_SCHEMA).drop("epoch")
    # Files may arrive out of offset order, so nothing is committed before all that was available is stored.
    done = written.groupBy("partition").agg((F.max("offset") + 1).alias("committed_offset"))
    done.select(
        F.lit(group).alias("consumer_group"), "partition", "committed_offset", F.current_timestamp().alias("committed_at")
    ).write.mode("append").parquet(own)
    # A replayed batch may have appended copies; they share their position.
    return written.dropDuplicates(["partition", "offset"])


# ---- the lake consumer and the daily job -----------------------------------------


def _string_unique_id(v: F.Column) -> F.Column:
    uid = F.variant_get(v, "$['unique_id']", "variant")
    return F.when(F.schema_of_variant(uid) == "STRING", F.variant_get(uid, "$", "string"))


LAKE_DOC_SCHEMA = T.StructType(
    [
        T.StructField("object_key", T.StringType()),
        T.StructField("unique_id", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("document", T.StringType()),
    ]
)


def consume_to_lake_stream(stream: DataFrame, lake: str, checkpoint: str) -> None:
    """Write one document per post id and micro-batch; unparseable messages are skipped."""
    parsed = stream.select("partition", "offset", "timestamp", parse_payload(F.col("value")).alias("v"))
    posts = parsed.select("partition", "offset", "timestamp", "v", _string_unique_id(F.col("v")).alias("unique_id"))
    posts = posts.where(F.col("unique_id").isNotNull())

    def write(batch: DataFrame, epoch_id: int) -> None:
        winners = latest_by_key(batch, ["unique_id"], list(MESSAGE_ORDER))
        docs = winners.select(
            object_key_for(F.col("unique_id")).alias("object_key"),
            "unique_id",
            "partition",
            "offset",
            "timestamp",
            indented_variant_object(F.col("v")).alias("document"),
        )
        docs.write.mode("append").parquet(f"{lake}/epoch={epoch_id}")

    run_available(finite(posts.writeStream.foreachBatch(write), checkpoint).start())


def read_lake_documents(spark: SparkSession, lake: str) -> DataFrame:
    """The lake as a reader sees it: per object key, the document of the latest message."""
    versions = read_epochs(spark, lake, LAKE_DOC_SCHEMA).drop("epoch")
    return latest_by_key(versions, ["object_key"], list(MESSAGE_ORDER))


def consume_topic_to_lake(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """The lake consumer: latest message per post id as an indented document under events/."""
    folder = state or run_folder(spark, "consume_topic_to_lake")
    consume_to_lake_stream(file_topic_stream(spark, topic_glob(root)), f"{folder}/lake", f"{folder}/checkpoint")
    docs = read_lake_documents(spark, f"{folder}/lake")
    return docs.select("object_key", "unique_id", "partition", "offset", "document")


LANDED_VERSION_SCHEMA = T.StructType(
    [
        T.StructField("object_key", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("body", T.StringType()),
    ]
)


def land_valid_stream(stream: DataFrame, landed: str, quarantine: str, checkpoint: str) -> None:
    """Validate every message; land the valid ones as lake documents, quarantine the rest."""
    checked = with_validation(stream, "value", ["partition", "offset", "timestamp", "value"])

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        batch.where(~F.col("accepted")).select("partition", "offset", "timestamp", "reasons", "value").write.mode(
            "append"
        ).parquet(f"{quarantine}/epoch={epoch_id}")
        valid = batch.where(F.col("accepted"))
        winners = latest_by_key(valid.drop("value", "reasons", "accepted"), ["unique_id"], list(MESSAGE_ORDER))
        winners.select(
            object_key_for(F.col("unique_id")).alias("object_key"),
            "timestamp",
            "partition",
            "offset",
            indented_json(F.struct(*[F.col(f) for f in POST_FIELDS])).alias("body"),
        ).write.mode("append").parquet(f"{landed}/epoch={epoch_id}")
        batch.unpersist()

    run_available(finite(checked.writeStream.foreachBatch(write), checkpoint).start())


#: Landed documents are newer than the whole lake, and among themselves follow their messages.
EXTENDED_LAKE_ORDER = ("landed", "last_modified", "partition", "offset", "version_id")


def landed_as_lake_objects(spark: SparkSession, landed: str) -> DataFrame:
    """Every landed document as a lake version, with the columns that ``EXTENDED_LAKE_ORDER`` needs."""
    return read_epochs(spark, landed, LANDED_VERSION_SCHEMA).select(
        F.concat_ws("-", F.lit("landed"), F.col("partition").cast("string"), F.col("offset").cast("string")).alias(
            "version_id"
        ),
        "object_key",
        F.col("timestamp").alias("last_modified"),
        F.octet_length("body").cast("bigint").alias("size_bytes"),
        "body",
        F.lit(True).alias("landed"),
        "partition",
        "offset",
    )


def drain_then_clean_from(
    spark: SparkSession, stream: DataFrame, lake_objects: DataFrame, folder: str, count_mode: str = "exact"
) -> DataFrame:
    """Land everything the topic holds now, then clean the lake extended by the landed documents."""
    land_valid_stream(stream, f"{folder}/landed", f"{folder}/quarantine", f"{folder}/checkpoint")
    existing = lake_objects.select(*LAKE_OBJECT_SCHEMA.fieldNames(), F.lit(False).alias("landed"))
    extended = existing.unionByName(landed_as_lake_objects(spark, f"{folder}/landed"), allowMissingColumns=True)
    return clean_lake_from(extended, count_mode, EXTENDED_LAKE_ORDER)


def drain_then_clean(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Daily job: drain the topic into the lake (validated, latest per post), then clean the whole lake."""
    folder = state or run_folder(spark, "drain_then_clean")
    return drain_then_clean_from(
        spark, file_topic_stream(spark, topic_glob(root)), read_table(spark, root, "lake_objects"), folder
    )


def agreement_from(spark: SparkSession, topic: str, folder: str) -> DataFrame:
    """Cells where the batch path and the stream path disagree on the posts of a topic.

    Batch side: the topic drained into an empty lake and cleaned with the
    count kept as text. Stream side: the cleaned serving rows of each post
    id's latest message. One row per (unique_id, column) whose values differ,
    NULL equal to NULL.
    """
    empty_lake = spark.createDataFrame([], LAKE_OBJECT_SCHEMA)
    batch = drain_then_clean_from(spark, file_topic_stream(spark, topic), empty_lake, f"{folder}/batch", "raw")
    clean_to_serving_stream(
        file_topic_stream(spark, topic), f"{folder}/serving", f"{folder}/checkpoint-serving", timed=True
    )
    # Rows without a post id or a position belong to no message that can be compared.
    served = read_serving(spark, f"{folder}/serving", timed=True).dropna(subset=["unique_id", "partition", "offset"])
    stream = latest_by_key(served, ["unique_id"], list(MESSAGE_ORDER)).drop(*MESSAGE_ORDER)
    columns = [c for c in SERVING_ROW_SCHEMA.fieldNames() if c not in ("partition", "offset", "unique_id")]
    b = batch.select("unique_id", *[F.col(c).cast("string").alias(f"b_{c}") for c in columns])
    s = stream.select("unique_id", *[F.col(c).cast("string").alias(f"s_{c}") for c in columns])
    both = b.join(s, "unique_id", "full_outer")
    cells = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"b_{c}").alias("batch_value"),
                F.col(f"s_{c}").alias("stream_value"),
            )
            for c in columns
        ]
    )
    exploded = both.select("unique_id", F.inline(cells))
    return exploded.where(~F.col("batch_value").eqNullSafe(F.col("stream_value")))


def batch_stream_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Compare both paths on all valid posts of the topic.

    They read whole numbers that were sent as text differently: the batch path
    takes the number, the stream path NULL. No other cell should ever be listed.
    """
    folder = run_folder(spark, "batch_stream_agreement")
    messages = read_table(spark, root, "pin_messages")
    checked = with_validation(messages, "value", messages.columns)
    where_computed(checked, F.col("accepted")).select(*messages.columns).write.parquet(f"{folder}/topic")
    return agreement_from(spark, f"{folder}/topic", folder)
