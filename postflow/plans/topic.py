"""Batch jobs over the post topic (a dump of message envelopes)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postflow.functions.counts import parse_count_exact
from postflow.functions.payload import object_entries, parse_payload
from postflow.functions.text import split_tags
from postflow.functions.timeparts import utc_date, utc_hour
from postflow.operators.clean import nullify_placeholders
from postflow.operators.latest import earliest_by_key, latest_by_key
from postflow.operators.rows import bernoulli_sample, where_computed
from postflow.operators.sequences import change_versions, prior_running_max
from postflow.operators.validate import with_validation, write_validated
from postflow.session import checkpointed, run_folder
from postflow.schema import ENVELOPE_COLUMNS, MESSAGE_ID, POST_FIELDS
from postflow.sources.lake import object_key_for
from postflow.sources.tables import read_table
from postflow.sources.topic import all_null, decode_messages, distinct_messages, offset_range, resume_points, unread_messages

MESSAGE_ORDER = ("timestamp", "partition", "offset")


def _messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "pin_messages")


def decoded_distinct(messages: DataFrame) -> DataFrame:
    """Distinct messages with partition, offset, timestamp and the decoded post fields.

    Copies of a message are identical rows, so payloads are decoded first and
    copies dropped afterwards: the shuffle that drops copies then carries
    only the decoded columns a job uses (column pruning removes the rest),
    never the raw payload bytes.
    """
    decoded = decode_messages(messages, keep=("topic", "partition", "offset", "timestamp"))
    return decoded.dropDuplicates(list(MESSAGE_ID)).drop("topic")


def decoded_posts(messages: DataFrame) -> DataFrame:
    """Distinct decoded messages that carry a post id (each payload parsed once)."""
    return where_computed(decoded_distinct(messages), F.col("unique_id").isNotNull())


def decode_message_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Every message (copies kept) with partition, offset, timestamp and the 11 decoded fields."""
    return decode_messages(_messages(spark, root))


def flatten_payload(spark: SparkSession, root: str) -> DataFrame:
    """Every message's decoded fields as top-level columns; the envelope is dropped."""
    return decode_messages(_messages(spark, root), keep=())


def derive_lake_object_key_from(messages: DataFrame) -> DataFrame:
    parsed = messages.select(*MESSAGE_ID, F.variant_get(parse_payload(F.col("value")), "$['unique_id']", "variant").alias("_u"))
    uid = F.col("_u")
    with_id = parsed.select(
        *MESSAGE_ID,
        F.when(F.schema_of_variant(uid) == "STRING", F.variant_get(uid, "$", "string")).alias("unique_id"),
    )
    with_id = distinct_messages(with_id).drop("topic")
    return where_computed(with_id, F.col("unique_id").isNotNull()).withColumn(
        "object_key", object_key_for(F.col("unique_id"))
    )


def derive_lake_object_key(spark: SparkSession, root: str) -> DataFrame:
    """The lake object name each message would be stored under (messages with a string unique_id)."""
    return derive_lake_object_key_from(_messages(spark, root))


def latest_post_by_id_from(messages: DataFrame) -> DataFrame:
    # Copies cannot change which message is the latest, so they need not be dropped first.
    posts = where_computed(
        decode_messages(messages, keep=("timestamp", "partition", "offset")), F.col("unique_id").isNotNull()
    )
    latest = latest_by_key(
        posts.select("unique_id", "timestamp", "partition", "offset", "title", "follower_count"),
        ["unique_id"],
        list(MESSAGE_ORDER),
    )
    return latest.select("unique_id", "partition", "offset", "timestamp", "title", "follower_count")


def latest_post_by_id(spark: SparkSession, root: str) -> DataFrame:
    """The latest message per post id (greatest timestamp, partition, offset)."""
    return latest_post_by_id_from(_messages(spark, root))


def hot_post_detection(spark: SparkSession, root: str, min_share: float = 0.01) -> DataFrame:
    """Post ids that carry at least ``min_share`` of all distinct messages."""
    decoded = decoded_distinct(_messages(spark, root)).select("unique_id")
    total = decoded.count()
    counts = decoded.where(F.col("unique_id").isNotNull()).groupBy("unique_id").agg(
        F.count(F.lit(1)).alias("messages")
    )
    hot = counts.where(F.col("messages") >= F.lit(min_share * total))
    return hot.withColumn("share", F.col("messages") / F.lit(float(total)) if total else F.lit(None).cast("double"))


def category_hourly_media_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per category and UTC hour: distinct messages, and the shares of images and videos among them."""
    media = F.col("is_image_or_video")
    hours = decoded_distinct(_messages(spark, root)).groupBy("category", utc_hour(F.col("timestamp")).alias("hour"))
    return hours.agg(
        F.count(F.lit(1)).alias("messages"),
        (F.count_if(media == "image") / F.count(F.lit(1))).alias("image_share"),
        (F.count_if(media == "video") / F.count(F.lit(1))).alias("video_share"),
    )


def hourly_message_volume(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC hour: messages, distinct post ids and undecodable payloads."""
    decoded = decode_messages(_messages(spark, root), keep=(*MESSAGE_ID, "timestamp"))
    flagged = decoded.select(*MESSAGE_ID, "timestamp", "unique_id", all_null().alias("_undecodable"))
    distinct = flagged.dropDuplicates(list(MESSAGE_ID))
    return distinct.groupBy(utc_hour(F.col("timestamp")).alias("hour")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("unique_id").alias("posts"),
        F.count_if("_undecodable").alias("undecodable"),
    )


def daily_new_posts_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day and category of the first message, the posts first seen that day."""
    posts = decoded_posts(_messages(spark, root))
    first = earliest_by_key(
        posts.select("unique_id", "timestamp", "partition", "offset", "category"), ["unique_id"], list(MESSAGE_ORDER)
    )
    return first.groupBy(utc_date(F.col("timestamp")).alias("day"), "category").agg(
        F.count(F.lit(1)).alias("new_posts")
    )


def weekly_trending_tags(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """Per week (named by its Monday, UTC), the ``n`` tags that gained the most posts over the week before."""
    # Posts are counted, so copies of a message change nothing and need not be dropped.
    decoded = where_computed(decode_messages(_messages(spark, root), keep=("timestamp",)), F.col("unique_id").isNotNull())
    posts = nullify_placeholders(decoded.select("timestamp", "unique_id", "tag_list"))
    week = F.trunc(utc_date(F.col("timestamp")), "week").alias("week")
    # A post without tags still shows that its week had posts: it counts under a NULL tag.
    tagged = posts.select(week, "unique_id", F.explode_outer(split_tags(F.col("tag_list"))).alias("tag"))
    counts = checkpointed(tagged.groupBy("week", "tag").agg(F.count_distinct("unique_id").alias("posts")))
    before = counts.select(F.date_add("week", 7).alias("week"), "tag", F.col("posts").alias("previous_posts"))
    compared = (
        counts.where(F.col("tag").isNotNull())
        .join(before.select("week").distinct(), "week", "left_semi")
        .join(before, ["week", "tag"], "left")
        .select("week", "tag", "posts", F.coalesce("previous_posts", F.lit(0)).cast("bigint").alias("previous_posts"))
        .withColumn("gain", F.col("posts") - F.col("previous_posts"))
    )
    rank = F.row_number().over(Window.partitionBy("week").orderBy(F.col("gain").desc(), "tag"))
    ranked = compared.withColumn("rank", rank).where(F.col("rank") <= n)
    return ranked.select("week", "rank", "tag", "posts", "previous_posts", "gain")


def follower_growth_per_post(spark: SparkSession, root: str) -> DataFrame:
    """Change of the parsed follower count between each post's first and last parseable message."""
    posts = decoded_posts(_messages(spark, root))
    counted = posts.select(
        "unique_id", *MESSAGE_ORDER, parse_count_exact(F.col("follower_count")).alias("count")
    ).where(F.col("count").isNotNull())
    order = F.struct(*MESSAGE_ORDER)
    agg = counted.groupBy("unique_id").agg(
        F.min_by("count", order).alias("first_count"),
        F.max_by("count", order).alias("last_count"),
        F.count(F.lit(1)).alias("messages"),
    )
    return agg.where(F.col("messages") >= 2).select(
        "unique_id",
        "first_count",
        "last_count",
        (F.col("last_count") - F.col("first_count")).alias("change"),
        "messages",
    )


def post_change_history_from(messages: DataFrame, chunk_seconds: int = 600) -> DataFrame:
    content = F.sha2(F.to_json(F.struct(*[F.col(f) for f in POST_FIELDS if f != "unique_id"])), 256)
    decoded = decode_messages(messages, keep=(*MESSAGE_ID, "timestamp")).select(
        *MESSAGE_ID, "timestamp", "unique_id", content.alias("content")
    )
    posts = where_computed(decoded, F.col("unique_id").isNotNull()).dropDuplicates(list(MESSAGE_ID))
    # The versioning reads the posts in several branches: decode them once, durably.
    posts = checkpointed(posts)
    chunk = F.floor(F.unix_micros("timestamp") / F.lit(chunk_seconds * 1_000_000))
    versioned = change_versions(posts, "unique_id", list(MESSAGE_ORDER), F.col("content"), chunk)
    versions = versioned.groupBy("unique_id", "version").agg(
        F.min("timestamp").alias("valid_from"), F.count(F.lit(1)).alias("messages")
    )
    following = versions.select(
        "unique_id", (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to")
    )
    return versions.join(following, on=["unique_id", "version"], how="left").select(
        "unique_id", "version", "valid_from", "valid_to", "messages"
    )


def post_change_history(spark: SparkSession, root: str) -> DataFrame:
    """One row per version of each post with its validity interval."""
    return post_change_history_from(_messages(spark, root))


def late_messages_from(messages: DataFrame, chunk_size: int = 1 << 20) -> DataFrame:
    msgs = distinct_messages(messages.select(*MESSAGE_ID, "timestamp"))
    scanned = prior_running_max(msgs, ["topic", "partition"], "offset", "timestamp", chunk_size)
    late = scanned.where(F.col("timestamp") < F.col("prior_max"))
    seconds = (F.unix_micros("prior_max") - F.unix_micros("timestamp")) / F.lit(1_000_000.0)
    return late.select("partition", "offset", "timestamp", "prior_max", seconds.alias("lateness_seconds"))


def late_messages(spark: SparkSession, root: str) -> DataFrame:
    """Messages created before a message at a lower offset of the same partition."""
    return late_messages_from(_messages(spark, root))


def partition_offset_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per topic partition: offset range, distinct messages, redeliveries, gaps and time range."""
    msgs = _messages(spark, root).select("topic", "partition", "offset", "timestamp")
    per_offset = msgs.groupBy("topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("_copies"), F.min("timestamp").alias("_tmin"), F.max("timestamp").alias("_tmax")
    )
    agg = per_offset.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("messages"),
        (F.sum("_copies") - F.count(F.lit(1))).alias("redelivered"),
        F.min("_tmin").alias("min_timestamp"),
        F.max("_tmax").alias("max_timestamp"),
    )
    return agg.select(
        "topic",
        "partition",
        "first_offset",
        "last_offset",
        "messages",
        "redelivered",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("messages")).alias("missing_offsets"),
        "min_timestamp",
        "max_timestamp",
    )


def redelivered_messages(spark: SparkSession, root: str) -> DataFrame:
    """(topic, partition, offset) delivered more than once, with the number of copies."""
    msgs = _messages(spark, root).select(*MESSAGE_ID)
    copies = msgs.groupBy(*MESSAGE_ID).agg(F.count(F.lit(1)).alias("copies"))
    return copies.where(F.col("copies") > 1)


def read_topic_offset_range(spark: SparkSession, root: str, start: int = 20, end: int = 60) -> DataFrame:
    """Replay offsets ``start`` (inclusive) to ``end`` (exclusive) of every partition."""
    msgs = offset_range(_messages(spark, root), start, end)
    return msgs.select("partition", "offset", "timestamp", "value")


def unread_by_group(spark: SparkSession, root: str, group: str = "serving-writer") -> DataFrame:
    """Messages a stopped consumer group has not consumed yet, from its last commits."""
    resume = resume_points(read_table(spark, root, "offset_commits"), group)
    return unread_messages(_messages(spark, root), resume).select("partition", "offset", "timestamp", "value")


def consumer_lag_per_partition(spark: SparkSession, root: str) -> DataFrame:
    """Per consumer group and topic partition: last commit, end of the partition and the lag."""
    msgs = _messages(spark, root)
    commits = read_table(spark, root, "offset_commits")
    ends = msgs.groupBy("partition").agg((F.max("offset") + 1).alias("end_offset"))
    latest = commits.groupBy("consumer_group", "partition").agg(
        F.max_by("committed_offset", F.struct("committed_at", "committed_offset")).alias("committed_offset")
    )
    # Every group is reported on every partition: the (small) set of group names
    # is a scalar subquery exploded next to each partition's end.
    groups = commits.select(F.array_sort(F.collect_set("consumer_group"))).scalar()
    pairs = ends.select("partition", "end_offset", F.explode(groups).alias("consumer_group"))
    out = pairs.join(latest, on=["consumer_group", "partition"], how="left")
    committed = F.coalesce(F.col("committed_offset"), F.lit(0).cast("bigint"))
    return out.select(
        "consumer_group",
        "partition",
        committed.alias("committed_offset"),
        "end_offset",
        (F.col("end_offset") - committed).alias("lag"),
    )


def schema_drift_fields(spark: SparkSession, root: str) -> DataFrame:
    """Top-level payload keys outside the post contract: how often and when they were seen."""
    parsed = _messages(spark, root).select(*MESSAGE_ID, "timestamp", parse_payload(F.col("value")).alias("v"))
    keys = parsed.select(*MESSAGE_ID, "timestamp", F.explode(F.map_keys(object_entries(F.col("v")))).alias("field"))
    extra = keys.where(~F.col("field").isin(*POST_FIELDS)).dropDuplicates([*MESSAGE_ID, "field"])
    return extra.groupBy("field").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )


def quarantine_from(messages: DataFrame) -> DataFrame:
    msgs = distinct_messages(messages.select(*MESSAGE_ID, "timestamp", "value"))
    checked = with_validation(msgs, "value", ["partition", "offset", "timestamp", "value"])
    rejected = where_computed(checked, ~F.col("accepted"))
    return rejected.select("partition", "offset", "timestamp", "reasons", "value")


def quarantine_bad_messages(spark: SparkSession, root: str) -> DataFrame:
    """Distinct messages that fail validation, with their sorted reasons and the payload unchanged.

    Every distinct message is validated once and written split by outcome:
    ``accepted=false`` is the quarantine, ``accepted=true`` the typed valid
    posts passed on to later jobs.
    """
    msgs = distinct_messages(_messages(spark, root).select(*MESSAGE_ID, "timestamp", "value"))
    checked = with_validation(msgs, "value", ["partition", "offset", "timestamp", "value"])
    written = write_validated(checked, f"{run_folder(spark, 'quarantine_bad_messages')}/messages")
    return written.where(~F.col("accepted")).select("partition", "offset", "timestamp", "reasons", "value")


def valid_messages_from(messages: DataFrame) -> DataFrame:
    """The other side of the quarantine: distinct valid messages with typed post fields."""
    msgs = distinct_messages(messages.select(*MESSAGE_ID, "timestamp", "value"))
    checked = with_validation(msgs, "value", ["partition", "offset", "timestamp"])
    return where_computed(checked, F.col("accepted")).drop("accepted", "reasons")


def bernoulli_sample_messages(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A reproducible ``fraction`` sample of distinct messages, all envelope columns kept."""
    sampled = bernoulli_sample(_messages(spark, root), fraction, seed, MESSAGE_ID)
    # Copies of a message share their fate, so sampling before dropping copies shrinks the shuffle.
    return distinct_messages(sampled).select(*ENVELOPE_COLUMNS)


def approx_distinct_posts(spark: SparkSession, root: str, lg_k: int = 14) -> DataFrame:
    """Estimated number of distinct post ids, from a mergeable HyperLogLog sketch (copies do not count twice)."""
    decoded = decode_messages(_messages(spark, root), keep=())
    sketch = decoded.agg(F.hll_sketch_agg(F.col("unique_id"), lg_k).alias("s"))
    return sketch.select(F.hll_sketch_estimate("s").cast("double").alias("distinct_posts"))


def approx_heavy_posts(
    spark: SparkSession, root: str, report_share: float = 0.01, max_items_tracked: int = 10_000
) -> DataFrame:
    """Heavy post ids from a bounded-memory frequent-items sketch, with estimated message counts."""
    ids = decoded_distinct(_messages(spark, root)).select("unique_id")
    posts = where_computed(ids, F.col("unique_id").isNotNull())
    k = max(1, int(round(1.0 / report_share)))
    top = posts.agg(
        F.call_function("approx_top_k", F.col("unique_id"), F.lit(k), F.lit(max_items_tracked)).alias("top"),
        F.count(F.lit(1)).alias("n"),
    )
    items = top.select(F.explode("top").alias("t"), "n")
    return items.where(F.col("t.count") >= F.col("n") * F.lit(report_share)).select(
        F.col("t.item").alias("unique_id"), F.col("t.count").cast("double").alias("estimated_messages")
    )
