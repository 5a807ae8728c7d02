"""Every job that has reference SQL returns exactly the rows the SQL states (at sf0.01 and on odd data)."""

from __future__ import annotations

import pytest

from postflow.plans import api, daily, lake, posts, serving, source, topic, trace
from postflow.plans.reference_sql import REFERENCE_SQL
from postflow.streaming import state_jobs, topic_jobs
from tests.comparison import difference, duckdb_for, duckdb_rows, spark_rows

JOBS = {
    "batch_clean_lake": lake.batch_clean_lake,
    "write_cleaned_partitioned": posts.write_cleaned_partitioned,
    "batch_clean_lake_compat": lake.batch_clean_lake_compat,
    "cast_int_fields": lake.cast_int_fields,
    "scan_lake_documents": lake.scan_lake_documents,
    "stray_lake_objects": lake.stray_lake_objects,
    "latest_lake_versions": lake.latest_lake_versions,
    "category_post_counts": posts.category_post_counts,
    "top_followed_posts": posts.top_followed_posts,
    "top_posts_per_category": posts.top_posts_per_category,
    "top_tags": posts.top_tags,
    "tag_pair_counts": posts.tag_pair_counts,
    "image_host_counts": posts.image_host_counts,
    "duplicate_content_posts": posts.duplicate_content_posts,
    "preview_cleaned_posts": posts.preview_cleaned_posts,
    "source_lake_reconciliation": posts.source_lake_reconciliation,
    "decode_message_payloads": topic.decode_message_payloads,
    "flatten_payload": topic.flatten_payload,
    "derive_lake_object_key": topic.derive_lake_object_key,
    "latest_post_by_id": topic.latest_post_by_id,
    "stream_latest_post_state": state_jobs.stream_latest_post_state,
    "hot_post_detection": topic.hot_post_detection,
    "hourly_message_volume": topic.hourly_message_volume,
    "category_hourly_media_mix": topic.category_hourly_media_mix,
    "serving_replay_duplicates": serving.serving_replay_duplicates,
    "lake_compaction": serving.lake_compaction,
    "daily_new_posts_by_category": topic.daily_new_posts_by_category,
    "follower_growth_per_post": topic.follower_growth_per_post,
    "post_change_history": topic.post_change_history,
    "late_messages": topic.late_messages,
    "partition_offset_summary": topic.partition_offset_summary,
    "redelivered_messages": topic.redelivered_messages,
    "read_topic_offset_range": topic.read_topic_offset_range,
    "stream_restart_from_commits": topic_jobs.stream_restart_from_commits,
    "consumer_lag_per_partition": topic.consumer_lag_per_partition,
    "schema_drift_fields": topic.schema_drift_fields,
    "stream_topic_source": topic_jobs.stream_topic_source,
    "land_raw_messages": topic_jobs.land_raw_messages,
    "stream_clean_to_serving": topic_jobs.stream_clean_to_serving,
    "stream_backlog_rate_limited": topic_jobs.stream_backlog_rate_limited,
    "stream_first_seen_posts": state_jobs.stream_first_seen_posts,
    "stream_burst_reposts": state_jobs.stream_burst_reposts,
    "stream_category_running_totals": state_jobs.stream_category_running_totals,
    "scan_source_table": source.scan_source_table,
    "nullify_placeholders": source.nullify_placeholders,
    "parse_follower_count": source.parse_follower_count,
    "parse_follower_count_compat": source.parse_follower_count_compat,
    "rename_index_column": source.rename_index_column,
    "project_post_columns": source.project_post_columns,
    "page_source_rows": source.page_source_rows,
    "sample_source_with_replacement": source.sample_source_with_replacement,
    "source_id_conflicts": source.source_id_conflicts,
    "placeholder_counts_by_column": source.placeholder_counts_by_column,
    "follower_count_parse_failures": source.follower_count_parse_failures,
    "query_serving_titles": serving.query_serving_titles,
    "serving_distinct_rows": serving.serving_distinct_rows,
    "validate_post_requests": api.validate_post_requests,
    "rejection_reason_counts": api.rejection_reason_counts,
    "quarantine_bad_messages": topic.quarantine_bad_messages,
    "drain_then_clean": topic_jobs.drain_then_clean,
    "stream_api_acceptance_per_minute": state_jobs.stream_api_acceptance_per_minute,
    "append_serving_rows": serving.append_serving_rows,
    "upsert_serving_latest": serving.upsert_serving_latest,
    "infer_lake_schema": lake.infer_lake_schema,
    "stream_fan_out_lake_and_serving": topic_jobs.stream_fan_out_lake_and_serving,
    "weekly_trending_tags": topic.weekly_trending_tags,
    "post_delivery_trace": trace.post_delivery_trace,
    "daily_resumed_landing": daily.daily_resumed_landing,
    "daily_clean_changes": daily.daily_clean_changes,
}


def test_every_reference_query_has_a_job():
    assert set(REFERENCE_SQL) == set(JOBS)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference(spark, data_dir, scale, name):
    folder = f"{data_dir}/{scale}"
    got = spark_rows(JOBS[name](spark, folder))
    want = duckdb_rows(duckdb_for(folder), REFERENCE_SQL[name])
    assert got == want, difference(got, want)
