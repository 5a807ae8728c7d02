"""Plan checks: no Python in any plan, one JSON parse per payload, no shuffle in the cleaning chain."""

from __future__ import annotations

import pytest

from postflow.plans import api, lake, posts, serving, source, topic
from postflow.plans.serving import serving_rows_from

BATCH_JOBS = {
    "batch_clean_lake": lake.batch_clean_lake,
    "cast_int_fields": lake.cast_int_fields,
    "scan_lake_documents": lake.scan_lake_documents,
    "stray_lake_objects": lake.stray_lake_objects,
    "infer_lake_schema": lake.infer_lake_schema,
    "top_tags": posts.top_tags,
    "tag_pair_counts": posts.tag_pair_counts,
    "near_duplicate_descriptions": posts.near_duplicate_descriptions,
    "source_lake_reconciliation": posts.source_lake_reconciliation,
    "decode_message_payloads": topic.decode_message_payloads,
    "derive_lake_object_key": topic.derive_lake_object_key,
    "latest_post_by_id": topic.latest_post_by_id,
    "hot_post_detection": topic.hot_post_detection,
    "hourly_message_volume": topic.hourly_message_volume,
    "follower_growth_per_post": topic.follower_growth_per_post,
    "post_change_history": topic.post_change_history,
    "schema_drift_fields": topic.schema_drift_fields,
    "approx_heavy_posts": topic.approx_heavy_posts,
    "rejection_reason_counts": api.rejection_reason_counts,
    "encode_topic_payload": source.encode_topic_payload,
    "serving_distinct_rows": serving.serving_distinct_rows,
}
# These read no JSON, or read it once into a checkpoint that the plan starts from.
NO_JSON = {
    "encode_topic_payload", "serving_distinct_rows", "post_change_history", "near_duplicate_descriptions",
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(BATCH_JOBS))
def test_no_python_and_one_parse(spark, data_dir, name):
    plan = _plan(BATCH_JOBS[name](spark, f"{data_dir}/sf0.001"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan, node
    assert plan.count("parse_json") + plan.count("parseJson") == (name not in NO_JSON)


def test_cleaning_chain_has_no_shuffle(spark, data_dir):
    messages = spark.read.parquet(f"{data_dir}/sf0.001/pin_messages.parquet")
    plan = _plan(serving_rows_from(messages))
    assert "Exchange" not in plan
    assert plan.count("parseJson") == 1


def test_filters_and_columns_reach_the_scan(spark, data_dir):
    df = topic.read_topic_offset_range(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(offset), GreaterThanOrEqual(offset,20), LessThan(offset,60)]" in plan
    cleaned = lake.batch_clean_lake(spark, f"{data_dir}/sf0.001")
    assert "StringStartsWith(object_key,events/event-)" in _plan(cleaned)
    counts = topic.redelivered_messages(spark, f"{data_dir}/sf0.001")
    assert "ReadSchema: struct<topic:string,partition:int,offset:bigint>" in _plan(counts)


def test_top_k_per_group_limits_before_the_shuffle(spark, data_dir):
    plan = _plan(posts.top_posts_per_category(spark, f"{data_dir}/sf0.001"))
    assert plan.count("WindowGroupLimit") >= 1
