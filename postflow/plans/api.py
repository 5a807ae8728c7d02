"""Jobs over the post API's request log: validation, rejection monitoring and publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions.encode import ascii_json
from postflow.operators.rows import where_computed
from postflow.operators.validate import with_validation, write_validated
from postflow.schema import POST_FIELDS
from postflow.session import run_folder
from postflow.sources.tables import read_table

POST_PATH = "/pin/"


def routed_requests(requests: DataFrame) -> DataFrame:
    """Requests the API routes to post ingestion: POST to exactly ``/pin/``."""
    return requests.where((F.col("method") == "POST") & (F.col("path") == POST_PATH))


def validate_requests_from(requests: DataFrame) -> DataFrame:
    return with_validation(routed_requests(requests), "body", ["request_id"])


def validate_post_requests(spark: SparkSession, root: str) -> DataFrame:
    """Each routed request: accepted or not, sorted rejection reasons, typed fields when accepted.

    The rejected requests land in the quarantine folder ``accepted=false``.
    """
    checked = validate_requests_from(read_table(spark, root, "api_requests"))
    return write_validated(checked, f"{run_folder(spark, 'validate_post_requests')}/requests")


def rejection_reason_counts(spark: SparkSession, root: str) -> DataFrame:
    """How many routed requests carry each rejection reason."""
    checked = validate_requests_from(read_table(spark, root, "api_requests"))
    checked = where_computed(checked, ~F.col("accepted"))
    reasons = checked.select(F.explode("reasons").alias("reason"))
    return reasons.groupBy("reason").agg(F.count(F.lit(1)).alias("requests"))


def accepted_messages_from(checked: DataFrame) -> DataFrame:
    """Accepted requests as topic messages keyed by post id; retries are published again."""
    accepted = where_computed(checked, F.col("accepted"))
    return accepted.select(
        "request_id",
        F.encode(F.col("unique_id"), "UTF-8").alias("key"),
        F.encode(ascii_json(F.struct(*[F.col(f) for f in POST_FIELDS])), "UTF-8").alias("value"),
    )


def api_validate_and_publish(spark: SparkSession, root: str) -> DataFrame:
    """Ingest: validate routed requests, quarantine rejections, publish accepted posts; returns the published messages."""
    folder = run_folder(spark, "api_validate_and_publish")
    checked = validate_requests_from(read_table(spark, root, "api_requests"))
    validated = write_validated(checked, f"{folder}/requests")
    accepted_messages_from(validated.where(F.col("accepted"))).write.parquet(f"{folder}/topic")
    return spark.read.parquet(f"{folder}/topic")
