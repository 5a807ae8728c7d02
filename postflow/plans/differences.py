"""Where two stores of the same posts disagree, column by column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.operators.asof import latest_at
from postflow.operators.clean import nullify_placeholders
from postflow.operators.latest import latest_by_key
from postflow.operators.rows import where_computed
from postflow.operators.validate import with_validation
from postflow.plans.api import routed_requests
from postflow.plans.lake import document_fields
from postflow.schema import CLEANED_FIELDS, POST_FIELDS
from postflow.sources.lake import is_post_key, object_key_for, with_parsed_body
from postflow.sources.tables import read_table


def differences_from(source: DataFrame, serving: DataFrame) -> DataFrame:
    """(unique_id, difference, columns) for each id on which the tables disagree.

    ``serving`` has one row per id. An id can have several source rows; a column
    differs if its serving value equals that of none of them. NULL equals NULL.
    """
    columns = sorted(c for c in CLEANED_FIELDS if c != "unique_id")
    one = source.where(F.col("unique_id").isNotNull()).select("unique_id", F.struct(*columns).alias("source"))
    other = serving.select("unique_id", F.struct(*columns).alias("serving"))
    both = one.join(other, "unique_id", "full_outer")
    same = [F.bool_or(F.col("source")[c].eqNullSafe(F.col("serving")[c])).alias(c) for c in columns]
    found = both.groupBy("unique_id").agg(
        F.bool_or(F.col("source").isNotNull()).alias("_source"), F.bool_or(F.col("serving").isNotNull()).alias("_serving"), *same
    )
    paired = F.col("_source") & F.col("_serving")
    differing = F.array_compact(F.array(*(F.when(paired & ~F.col(c), F.lit(c)) for c in columns)))
    kind = F.when(~F.col("_serving"), "source_only").when(~F.col("_source"), "serving_only").otherwise("changed")
    listed = found.select("unique_id", kind.alias("difference"), differing.alias("columns"))
    return listed.where((F.col("difference") != "changed") | (F.size("columns") > 0))


def source_serving_differences(spark: SparkSession, root: str) -> DataFrame:
    """Posts on which the keyed serving table and the cleaned source table disagree, with the columns."""
    source = nullify_placeholders(read_table(spark, root, "pin_source")).withColumnRenamed("index", "index_id")
    changes = read_table(spark, root, "serving_changes")
    return differences_from(source, latest_by_key(changes, ["unique_id"], ["epoch"]))


def versions_at_requests(accepted: DataFrame, objects: DataFrame) -> DataFrame:
    """Each accepted request with the lake version of its post at that time, and the fields it changes.

    changed_fields is empty for a repeat and NULL for a post that the lake did not hold yet.
    """
    documents = with_parsed_body(objects.where(is_post_key(F.col("object_key"))))
    fields = {name: c.alias(name) for name, c in document_fields(F.col("doc")).items()}
    versions = documents.select("object_key", "version_id", "last_modified", *fields.values()).withColumn("at", F.col("last_modified"))
    requests = accepted.withColumn("object_key", object_key_for(F.col("unique_id"))).withColumnRenamed("received_at", "at")
    met = latest_at(requests, versions, "object_key", "at", F.struct("last_modified", "version_id", *POST_FIELDS), "version")
    changed = (F.when(~F.col(f).eqNullSafe(F.col("version")[f]), F.lit(f)) for f in sorted(POST_FIELDS))
    return met.select(
        "request_id",
        "unique_id",
        "version.version_id",
        "version.last_modified",
        F.when(F.col("version").isNotNull(), F.array_compact(F.array(*changed))).alias("changed_fields"),
    )


def lake_version_at_request(spark: SparkSession, root: str) -> DataFrame:
    """Tell new posts, edits and repeats apart: what each accepted API request changed in the lake."""
    requests = routed_requests(read_table(spark, root, "api_requests"))
    accepted = where_computed(with_validation(requests, "body", ["request_id", "received_at"]), F.col("accepted"))
    return versions_at_requests(accepted, read_table(spark, root, "lake_objects"))
