"""Jobs of the daily run at 10:00 UTC: landing what the topic received, and publishing what changed."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postflow.functions.timeparts import utc_date
from postflow.operators.clean import clean_posts
from postflow.operators.latest import latest_by_key
from postflow.operators.rows import where_computed
from postflow.operators.sequences import prior_running_max
from postflow.plans.lake import clean_lake_from, document_fields
from postflow.schema import CLEANED_FIELDS, ENVELOPE_COLUMNS, ENVELOPE_SCHEMA
from postflow.session import checkpointed, run_folder
from postflow.sources.lake import is_post_key, object_key_for, with_parsed_body
from postflow.sources.tables import read_table
from postflow.sources.topic import at_or_above, decode_messages

_HOUR = 3_600_000_000  # microseconds
RUN_HOUR = 10

LANDED_RUN_SCHEMA = T.StructType(
    [*ENVELOPE_SCHEMA.fields, T.StructField("run_at", T.TimestampType()), T.StructField("run_date", T.DateType())]
)
POSITION_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("next_offset", T.LongType()),
        T.StructField("arrived", T.TimestampType()),
    ]
)


def next_run(ts: Column) -> Column:
    """The first daily run at or after a time."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros + F.pmod(F.lit(RUN_HOUR * _HOUR) - micros, F.lit(24 * _HOUR)))


# ---- landing the topic, run by run ---------------------------------------------


def land_new_messages(messages: DataFrame, state: str) -> None:
    """Store the messages above the positions saved under ``state``, then save the new positions.

    A message arrives at the greatest timestamp at or below its offset and is
    taken by the next daily run; a call catches up on all runs at once. Each
    call writes its own batch folder and saves positions only once that is
    complete, so a call that fails midway is repeated by the next one and
    readers drop the copies.
    """
    spark = messages.sparkSession
    positions = f"{state}/positions"
    spark.createDataFrame([], POSITION_SCHEMA).write.mode("ignore").parquet(positions)
    saved = spark.read.schema(POSITION_SCHEMA).parquet(positions).groupBy("partition")
    # One row per topic partition.
    seen = saved.agg(F.max("next_offset").alias("next_offset"), F.max("arrived").alias("arrived"))
    unread = messages.where(at_or_above({r["partition"]: r["next_offset"] for r in seen.collect()}))
    once = unread.select(*ENVELOPE_COLUMNS).dropDuplicates(["partition", "offset"])
    ordered = prior_running_max(once, ["partition"], "offset", "timestamp", chunk_size=1 << 17)
    arrival = F.greatest("timestamp", "prior_max", "arrived")
    taken = ordered.join(F.broadcast(seen.select("partition", "arrived")), "partition", "left")
    taken = taken.select(*ENVELOPE_COLUMNS, next_run(arrival).alias("run_at"))

    batch = f"{state}/raw/batch={uuid.uuid4().hex}"
    taken.withColumn("run_date", utc_date(F.col("run_at"))).write.partitionBy("run_date").parquet(batch)
    stored = spark.read.schema(LANDED_RUN_SCHEMA).parquet(batch).groupBy("partition")
    stored.agg((F.max("offset") + 1).alias("next_offset"), F.max("timestamp").alias("arrived")).write.mode(
        "append"
    ).parquet(positions)


def landing_accounts(spark: SparkSession, state: str) -> DataFrame:
    """Per daily run and topic partition: the offsets taken, how many, and how many came after their own day's run."""
    raw = spark.read.schema(LANDED_RUN_SCHEMA).parquet(f"{state}/raw")
    once = raw.select("run_at", "partition", "offset", "timestamp").dropDuplicates(["partition", "offset"])
    late = F.unix_micros("timestamp") <= F.unix_micros("run_at") - 24 * _HOUR
    return once.groupBy("run_at", "partition").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("messages"),
        F.count_if(late).alias("late_messages"),
    )


def daily_resumed_landing(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Land what the topic received since the last call on ``state`` (default: a new folder); account for every run."""
    state = state or run_folder(spark, "daily_resumed_landing")
    land_new_messages(read_table(spark, root, "pin_messages"), state)
    return landing_accounts(spark, state)


# ---- publishing what changed -----------------------------------------------------


def clean_changes_from(objects: DataFrame) -> DataFrame:
    """Cleaned posts added, changed or removed at each daily run, given every version of the lake's objects.

    A post can only differ at a run that first sees a new version of its
    object, so each object is compared over those runs alone.
    """
    versions = objects.where(is_post_key(F.col("object_key"))).select(
        "object_key", next_run(F.col("last_modified")).alias("run_at"), "last_modified", "version_id", "body"
    )
    latest = latest_by_key(versions, ["object_key", "run_at"], ["last_modified", "version_id"])
    parsed = with_parsed_body(latest)
    fields = [c.alias(n) for n, c in document_fields(F.col("doc")).items()]
    cleaned = clean_posts(
        parsed.select("object_key", "run_at", "is_document", *fields), keep=("object_key", "run_at", "is_document")
    )
    posts = cleaned.select("object_key", "run_at", F.when(F.col("is_document"), F.struct(*CLEANED_FIELDS)).alias("post"))
    before = F.lag("post").over(Window.partitionBy("object_key").orderBy("run_at"))
    compared = posts.withColumn("before", before).where(~F.col("post").eqNullSafe(F.col("before")))
    change = F.when(F.col("before").isNull(), "added").when(F.col("post").isNull(), "removed").otherwise("changed")
    return compared.select("run_at", "object_key", change.alias("change"), "post.*")


def daily_clean_changes(spark: SparkSession, root: str) -> DataFrame:
    """What each daily clean changed; applied in order to an empty table, the changes give the current clean."""
    return clean_changes_from(read_table(spark, root, "lake_objects"))


# ---- both layers in one view ---------------------------------------------------------

LAYER_SCHEMA = T.StructType([T.StructField("cut", T.TimestampType()), T.StructField("path", T.StringType())])


def batch_layer(objects: DataFrame, cut: Column, state: str) -> DataFrame:
    """The cleaned posts of the lake as of ``cut``, stored under ``state`` by the first call that needs them.

    A stored layer is listed once it is complete, so one that failed midway is never read.
    """
    spark = objects.sparkSession
    listed = f"{state}/layers"
    spark.createDataFrame([], LAYER_SCHEMA).write.mode("ignore").parquet(listed)
    found = spark.read.schema(LAYER_SCHEMA).parquet(listed).where(F.col("cut") == cut).first()
    cleaned = clean_lake_from(objects.where(F.col("last_modified") <= cut))
    path = found["path"] if found else f"{state}/batch/{uuid.uuid4().hex}"
    if not found:
        cleaned.write.parquet(path)
        spark.range(1).select(cut.alias("cut"), F.lit(path).alias("path")).write.mode("append").parquet(listed)
    return spark.read.schema(cleaned.schema).parquet(path)


def speed_layer(messages: DataFrame, cut: Column) -> DataFrame:
    """The latest cleaned row of each post that reached the topic after ``cut``.

    From the first message of a partition that is later than the cut on, all
    have arrived after it, whatever their own time.
    """
    firsts = messages.where(F.col("timestamp") > cut).groupBy("partition").agg(F.min("offset").alias("offset"))
    # One row per topic partition.
    points = {r["partition"]: r["offset"] for r in firsts.collect()}
    new = messages.where(F.col("partition").isin(list(points)) & at_or_above(points))
    order = ("timestamp", "partition", "offset")
    posts = where_computed(decode_messages(new, keep=order), F.col("unique_id").isNotNull())
    latest = clean_posts(latest_by_key(posts, ["unique_id"], list(order)))
    return latest.select(object_key_for(F.col("unique_id")).alias("object_key"), *CLEANED_FIELDS)


def combined_post_view(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Current posts from both paths: the last daily clean, overridden by what has reached the topic since."""
    state = state or run_folder(spark, "combined_post_view")
    objects, messages = (read_table(spark, root, name) for name in ("lake_objects", "pin_messages"))
    latest = [df.agg(F.max(F.unix_micros(at))).first()[0] for df, at in ((objects, "last_modified"), (messages, "timestamp"))]
    now = max((t for t in latest if t is not None), default=0)
    cut = F.timestamp_micros(F.lit(now - (now - RUN_HOUR * _HOUR) % (24 * _HOUR)))
    batch, speed = batch_layer(objects, cut, state), speed_layer(messages, cut)
    kept = batch.join(speed.select("object_key"), "object_key", "left_anti").withColumn("layer", F.lit("batch"))
    both = kept.unionByName(speed.withColumn("layer", F.lit("speed")))
    return both.select("object_key", "layer", *CLEANED_FIELDS)


# ---- reports that late messages correct --------------------------------------------------

REVISION_SCHEMA = T.StructType(
    [
        T.StructField("run_at", T.TimestampType()),
        T.StructField("day", T.DateType()),
        T.StructField("category", T.StringType()),
        T.StructField("revision", T.IntegerType()),
        T.StructField("messages", T.LongType()),
        T.StructField("posts", T.LongType()),
        T.StructField("added_messages", T.LongType()),
    ]
)
SEEN_SCHEMA = T.StructType([REVISION_SCHEMA["day"], REVISION_SCHEMA["category"], T.StructField("unique_id", T.StringType())])
PUBLISHED_SCHEMA = T.StructType([T.StructField("publication", T.StringType()), T.StructField("batch", T.StringType())])


def _published(spark: SparkSession, state: str, name: str, schema: T.StructType) -> DataFrame:
    """One table of all complete publications."""
    done = spark.read.schema(PUBLISHED_SCHEMA).parquet(f"{state}/published").select("publication").distinct()
    paths = [f"{state}/publications/{r[0]}/{name}" for r in done.collect()]  # one per call that had new messages
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def publish_revisions(spark: SparkSession, state: str) -> None:
    """Report the landed batches that no publication covers yet.

    Only new messages are decoded. What earlier runs counted is known from the
    latest revision of a day and category, and which posts they had from a table
    of day, category and post. A publication counts once it is listed, which is
    the last thing written.
    """
    listed = f"{state}/published"
    spark.createDataFrame([], PUBLISHED_SCHEMA).write.mode("ignore").parquet(listed)
    raw = spark.read.schema(T.StructType([*LANDED_RUN_SCHEMA.fields, PUBLISHED_SCHEMA["batch"]])).parquet(f"{state}/raw")
    covered = spark.read.schema(PUBLISHED_SCHEMA).parquet(listed).select("batch")
    new = raw.join(covered, "batch", "left_anti")
    if new.isEmpty():
        return
    key = ("day", "category")
    decoded = decode_messages(new, keep=("run_at", "partition", "offset", "timestamp")).dropDuplicates(["partition", "offset"])
    rows = checkpointed(decoded.select("run_at", utc_date(F.col("timestamp")).alias("day"), "category", "unique_id"))

    def same(a: DataFrame, b: DataFrame, columns: tuple[str, ...]) -> Column:
        return reduce(Column.__and__, (a[c].eqNullSafe(b[c]) for c in columns))

    first = rows.where(F.col("unique_id").isNotNull()).groupBy(*key, "unique_id").agg(F.min("run_at").alias("run_at"))
    seen = _published(spark, state, "seen", SEEN_SCHEMA)
    fresh = checkpointed(first.join(seen, same(first, seen, (*key, "unique_id")), "left_anti"))
    added = rows.groupBy("run_at", *key).agg(F.count(F.lit(1)).alias("added_messages"), F.lit(0).cast("bigint").alias("added_posts"))
    posts = fresh.groupBy("run_at", *key).agg(F.lit(0).cast("bigint").alias("added_messages"), F.count(F.lit(1)).alias("added_posts"))
    steps = added.unionByName(posts).groupBy("run_at", *key).agg(F.sum("added_messages").alias("added_messages"), F.sum("added_posts").alias("added_posts"))
    before = latest_revisions(spark, state).select(*key, "revision", "messages", "posts")
    so_far = Window.partitionBy(*(steps[c] for c in key)).orderBy("run_at")
    known = lambda name: F.coalesce(before[name], F.lit(0))
    revised = steps.join(before, same(steps, before, key), "left").select(
        "run_at",
        *(steps[c] for c in key),
        (known("revision") + F.row_number().over(so_far)).cast("int").alias("revision"),
        (known("messages") + F.sum("added_messages").over(so_far)).alias("messages"),
        (known("posts") + F.sum("added_posts").over(so_far)).alias("posts"),
        "added_messages",
    )
    publication = uuid.uuid4().hex
    fresh.select(*key, "unique_id").write.parquet(f"{state}/publications/{publication}/seen")
    revised.write.parquet(f"{state}/publications/{publication}/revisions")
    new.select(F.lit(publication).alias("publication"), "batch").distinct().write.mode("append").parquet(listed)


def latest_revisions(spark: SparkSession, state: str) -> DataFrame:
    """The report: the latest revision of each day and category."""
    return latest_by_key(_published(spark, state, "revisions", REVISION_SCHEMA), ["day", "category"], ["revision"])


def daily_report_revisions(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """What each daily run changed in the figures per day and category.

    Call it when a run is due, with the ``state`` folder of the last call; without new messages nothing is published.
    """
    state = state or run_folder(spark, "daily_report_revisions")
    land_new_messages(read_table(spark, root, "pin_messages"), state)
    publish_revisions(spark, state)
    return _published(spark, state, "revisions", REVISION_SCHEMA)
