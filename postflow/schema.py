"""The post record, its envelopes and the placeholder rules, in one place."""

from __future__ import annotations

from pyspark.sql import types as T

# The 11 post fields in wire order (the order the publishing API sends them).
POST_FIELDS: tuple[str, ...] = (
    "category",
    "index",
    "unique_id",
    "title",
    "description",
    "follower_count",
    "tag_list",
    "is_image_or_video",
    "image_src",
    "downloaded",
    "save_location",
)

# Fields typed as 32-bit integers; every other post field is text.
INT_FIELDS: tuple[str, ...] = ("index", "downloaded")
STRING_FIELDS: tuple[str, ...] = tuple(f for f in POST_FIELDS if f not in INT_FIELDS)

# Column order of a cleaned post, as the batch job and the serving table store it.
CLEANED_FIELDS: tuple[str, ...] = (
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

# Placeholder texts that producers send instead of missing data, per column.
# A value is a placeholder only when it equals one of these exactly.
PLACEHOLDERS: dict[str, tuple[str, ...]] = {
    "follower_count": ("User Info Error",),
    "description": ("No description available Story format", "No description available"),
    "image_src": ("Image src error.",),
    "tag_list": ("N,o, ,T,a,g,s, ,A,v,a,i,l,a,b,l,e",),
    "title": ("No Title Data Available",),
}

# Lake object names of post documents: prefix + unique_id + suffix.
LAKE_KEY_PREFIX = "events/event-"
LAKE_KEY_SUFFIX = ".json"

# Topic the post API publishes to.
POST_TOPIC = "posts_raw"

RAW_POST_SCHEMA = T.StructType(
    [
        T.StructField(f, T.IntegerType() if f in INT_FIELDS else T.StringType(), True)
        for f in POST_FIELDS
    ]
)

# Message envelope as a Kafka source delivers it.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)
ENVELOPE_COLUMNS: tuple[str, ...] = tuple(f.name for f in ENVELOPE_SCHEMA.fields)

# A message is identified by where it sits in the topic log.
MESSAGE_ID: tuple[str, ...] = ("topic", "partition", "offset")

# Versioned listing of the object-store lake.
LAKE_OBJECT_SCHEMA = T.StructType(
    [
        T.StructField("version_id", T.StringType(), True),
        T.StructField("object_key", T.StringType(), True),
        T.StructField("last_modified", T.TimestampType(), True),
        T.StructField("size_bytes", T.LongType(), True),
        T.StructField("body", T.StringType(), True),
    ]
)

SERVING_SCHEMA = T.StructType(
    [
        T.StructField(f, T.IntegerType() if f in ("index_id", "downloaded") else T.StringType(), True)
        for f in CLEANED_FIELDS
    ]
)
