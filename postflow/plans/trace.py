"""Where posts get lost on their way from the source table to the serving table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.operators.rows import where_computed
from postflow.plans.api import validate_requests_from
from postflow.plans.posts import cleaned_posts
from postflow.plans.topic import decoded_posts
from postflow.sources.tables import read_table

#: Stage -> name of its row count, in the order posts pass through them.
STAGE_COUNTS = {
    "source": "source_rows",
    "api": "accepted_requests",
    "topic": "messages",
    "lake": "lake_documents",
    "serving": "serving_rows",
}


def delivery_trace_from(stages: dict[str, DataFrame]) -> DataFrame:
    """Rows per post id at each stage of ``STAGE_COUNTS``, and the first stage that lost the id."""
    ids = [df.select("unique_id", F.lit(stage).alias("stage")) for stage, df in stages.items()]
    found = reduce(DataFrame.unionByName, ids).where(F.col("unique_id").isNotNull())
    counts = found.groupBy("unique_id").agg(
        *(F.count_if(F.col("stage") == stage).alias(name) for stage, name in STAGE_COUNTS.items())
    )
    names = list(STAGE_COUNTS.values())
    lost = [
        F.when((F.col(name) == 0) & (F.greatest(F.lit(0), *names[:i]) > 0), stage)
        for i, (stage, name) in enumerate(STAGE_COUNTS.items())
        if i
    ]
    return counts.withColumn("stops_before", F.coalesce(*lost))


def post_delivery_trace(spark: SparkSession, root: str) -> DataFrame:
    """Every post id with its rows in source, API, topic, lake and serving table."""
    checked = validate_requests_from(read_table(spark, root, "api_requests"))
    return delivery_trace_from(
        {
            "source": read_table(spark, root, "pin_source"),
            "api": where_computed(checked, F.col("accepted")),
            "topic": decoded_posts(read_table(spark, root, "pin_messages")),
            "lake": cleaned_posts(spark, root),
            "serving": read_table(spark, root, "serving_posts"),
        }
    )
