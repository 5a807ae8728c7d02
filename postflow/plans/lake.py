"""Batch jobs over the document lake (the versioned ``lake_objects`` listing)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postflow.functions.payload import DIGITS, decode_fields, field, is_integer_schema, object_entries
from postflow.operators.clean import clean_posts
from postflow.operators.rows import where_computed
from postflow.schema import INT_FIELDS
from postflow.sources.lake import VERSION_ORDER, current_versions, post_documents, stray_objects, with_parsed_body
from postflow.sources.tables import read_table


def lenient_int(v: Column, name: str) -> Column:
    """A JSON integer, or a digit string, that fits a 32-bit INT; NULL for anything else."""
    f = field(v, name)
    schema = F.schema_of_variant(f)
    text = F.try_variant_get(f, "$", "string")
    return F.when(is_integer_schema(schema), F.try_variant_get(f, "$", "int")).when(
        (schema == "STRING") & text.rlike(DIGITS), text.try_cast("int")
    )


def document_fields(v: Column) -> dict[str, Column]:
    """Post fields of a lake document: strings by post decoding, integers by the lenient rule."""
    fields = decode_fields(v)
    for name in INT_FIELDS:
        fields[name] = lenient_int(v, name)
    return fields


def clean_lake_from(
    objects: DataFrame, count_mode: str = "exact", order: Sequence[str] = VERSION_ORDER
) -> DataFrame:
    """One cleaned post per current post document of the lake, keyed by object_key."""
    docs = post_documents(current_versions(objects, order=order))
    decoded = docs.select("object_key", *[c.alias(n) for n, c in document_fields(F.col("doc")).items()])
    return clean_posts(decoded, count_mode, keep=("object_key",))


def batch_clean_lake(spark: SparkSession, root: str) -> DataFrame:
    """Daily batch clean of the whole lake, follower counts parsed exactly (BIGINT)."""
    return clean_lake_from(read_table(spark, root, "lake_objects"), "exact")


def batch_clean_lake_compat(spark: SparkSession, root: str) -> DataFrame:
    """Daily batch clean with the original follower-count conversion (INT, with its losses)."""
    return clean_lake_from(read_table(spark, root, "lake_objects"), "compat")


def cast_int_fields(spark: SparkSession, root: str) -> DataFrame:
    """index and downloaded of every lake version whose body is a JSON object, as INT."""
    parsed = with_parsed_body(read_table(spark, root, "lake_objects").select("version_id", "body"))
    docs = where_computed(parsed, F.col("is_document"))
    return docs.select(
        "version_id",
        lenient_int(F.col("doc"), "index").alias("index"),
        lenient_int(F.col("doc"), "downloaded").alias("downloaded"),
    )


def scan_lake_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every post document version (old ones too) with the 11 fields by post decoding."""
    objects = read_table(spark, root, "lake_objects").select("version_id", "object_key", "last_modified", "body")
    docs = post_documents(objects)
    return docs.select(
        "version_id",
        "object_key",
        "last_modified",
        *[c.alias(n) for n, c in decode_fields(F.col("doc")).items()],
    )


def stray_lake_objects(spark: SparkSession, root: str) -> DataFrame:
    """Lake versions that are not readable post documents, with the problem."""
    return stray_objects(read_table(spark, root, "lake_objects"))


def latest_lake_versions(spark: SparkSession, root: str) -> DataFrame:
    """The version a reader of the object store sees for every key, and how many versions it has."""
    objects = read_table(spark, root, "lake_objects").select(
        "object_key", "version_id", "last_modified", "size_bytes"
    )
    current = current_versions(objects, count_as="versions")
    return current.select("object_key", "version_id", "last_modified", "size_bytes", "versions")


def _json_type_of(value: Column) -> Column:
    s = F.schema_of_variant(value)
    return (
        F.when(F.is_variant_null(value), F.lit("null"))
        .when(s == "BIGINT", F.lit("int"))
        .when(s.startswith("DECIMAL") | s.isin("DOUBLE", "FLOAT"), F.lit("num"))
        .when(s == "BOOLEAN", F.lit("bool"))
        .otherwise(F.lit("other"))
    )


def infer_schema_from(objects: DataFrame) -> DataFrame:
    """Top-level keys of the JSON-object bodies and the narrowest type holding all their values."""
    docs = where_computed(with_parsed_body(objects.select("version_id", "body")), F.col("is_document"))
    entries = docs.select(F.explode(object_entries(F.col("doc"))).alias("key", "value"))
    kinds = entries.select(F.col("key").alias("field"), _json_type_of(F.col("value")).alias("kind"))
    agg = kinds.groupBy("field").agg(
        F.count(F.lit(1)).alias("docs"),
        F.count_if(F.col("kind") != "null").alias("_values"),
        F.count_if(F.col("kind") == "int").alias("_ints"),
        F.count_if(F.col("kind").isin("int", "num")).alias("_numbers"),
        F.count_if(F.col("kind") == "bool").alias("_bools"),
    )
    json_type = (
        F.when(F.col("_values") == 0, F.lit("null"))
        .when(F.col("_ints") == F.col("_values"), F.lit("bigint"))
        .when(F.col("_numbers") == F.col("_values"), F.lit("double"))
        .when(F.col("_bools") == F.col("_values"), F.lit("boolean"))
        .otherwise(F.lit("string"))
    )
    return agg.select("field", "docs", json_type.alias("json_type"))


def infer_lake_schema(spark: SparkSession, root: str) -> DataFrame:
    return infer_schema_from(read_table(spark, root, "lake_objects"))


CLEANED_LAKE_SCHEMA = T.StructType(
    [
        T.StructField("object_key", T.StringType()),
        T.StructField("unique_id", T.StringType()),
        T.StructField("index_id", T.IntegerType()),
        T.StructField("title", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("follower_count", T.LongType()),
        T.StructField("tag_list", T.StringType()),
        T.StructField("is_image_or_video", T.StringType()),
        T.StructField("image_src", T.StringType()),
        T.StructField("downloaded", T.IntegerType()),
        T.StructField("save_location", T.StringType()),
    ]
)
