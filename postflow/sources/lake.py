"""The document lake: a versioned object store holding one JSON document per post id.

The lake is modelled as its versioned listing (version_id, object_key,
last_modified, size_bytes, body). A reader sees, per object key, the version
with the latest last_modified (ties: greatest version_id). Post documents are
the current versions named ``events/event-<unique_id>.json`` whose body is a
JSON object; anything else is a stray object.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions.payload import is_object, parse_payload
from postflow.operators.latest import latest_by_key
from postflow.operators.rows import where_computed
from postflow.schema import LAKE_KEY_PREFIX, LAKE_KEY_SUFFIX

#: What makes a version of an object newer than another.
VERSION_ORDER = ("last_modified", "version_id")


def is_post_key(object_key: Column) -> Column:
    return object_key.startswith(LAKE_KEY_PREFIX) & object_key.endswith(LAKE_KEY_SUFFIX)


def object_key_for(unique_id: Column) -> Column:
    """``events/event-<unique_id>.json``, the id copied byte for byte."""
    return F.concat(F.lit(LAKE_KEY_PREFIX), unique_id, F.lit(LAKE_KEY_SUFFIX))


def current_versions(
    objects: DataFrame, count_as: str | None = None, order: Sequence[str] = VERSION_ORDER
) -> DataFrame:
    """The version a reader sees for every object key: the greatest by ``order``, last_modified first by default."""
    return latest_by_key(objects, ["object_key"], order, count_as=count_as)


def with_parsed_body(objects: DataFrame) -> DataFrame:
    """Adds ``doc`` (the body as a VARIANT) and ``is_document`` (body is a JSON object)."""
    parsed = objects.withColumn("doc", parse_payload(F.col("body")))
    return parsed.withColumn("is_document", is_object(F.col("doc")))


def post_documents(objects: DataFrame) -> DataFrame:
    """Versions that are readable post documents, with their parsed body in ``doc``."""
    parsed = with_parsed_body(objects.where(is_post_key(F.col("object_key"))))
    return where_computed(parsed, F.col("is_document"))


def stray_objects(objects: DataFrame) -> DataFrame:
    """Versions that are not post documents, with the reason: not_post_key or unparseable."""
    parsed = with_parsed_body(objects)
    problem = F.when(~is_post_key(F.col("object_key")), F.lit("not_post_key")).when(
        ~F.col("is_document"), F.lit("unparseable")
    )
    flagged = parsed.select("version_id", "object_key", "size_bytes", problem.alias("problem"))
    return where_computed(flagged, F.col("problem").isNotNull())


def read_document_files(spark: SparkSession, root: str, pattern: str = "events/*") -> DataFrame:
    """Read a lake stored as files, one (multi-line) JSON document per file, as a versioned listing.

    Each file under ``root`` matching ``pattern`` is read whole, never split
    into lines, and becomes one row: its path below ``root`` is the
    ``object_key``, its full path the version, its modification time
    ``last_modified``.
    """
    base = root.rstrip("/")
    # The binary-file source yields exactly one row per file with its path, time and length.
    raw = spark.read.format("binaryFile").load(f"{base}/{pattern}")
    key = F.regexp_extract("path", "^.*?" + re.escape(base.split("://")[-1]) + "/(.*)$", 1)
    return raw.select(
        F.col("path").alias("version_id"),
        key.alias("object_key"),
        F.col("modificationTime").alias("last_modified"),
        F.col("length").alias("size_bytes"),
        F.col("content").cast("string").alias("body"),
    )


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a lake stored as JSON Lines (many documents per file) as bodies, one per line."""
    raw = spark.read.text(path)
    return raw.where(F.length(F.trim("value")) > 0).select(F.col("value").alias("body"))
