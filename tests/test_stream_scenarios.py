"""Incremental stream runs over a topic folder that grows between runs (made-up posts)."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

from postflow.schema import ENVELOPE_SCHEMA, LAKE_OBJECT_SCHEMA
from postflow.streaming import sinks, state_jobs, topic_jobs


def _message(uid, title, offset):
    post = {
        "category": "travel", "index": offset, "unique_id": uid, "title": title, "description": "d",
        "follower_count": "1k", "tag_list": "a", "is_image_or_video": "image", "image_src": "s",
        "downloaded": 1, "save_location": "/x",
    }
    ts = dt.datetime(2026, 3, 2, 12, 0) + dt.timedelta(minutes=offset)
    return (uid.encode(), json.dumps(post).encode(), "posts_raw", 0, offset, ts, 0)


def test_waves_restart_and_latest_per_post(spark):
    folder = tempfile.mkdtemp(prefix="waves-")
    topic = f"{folder}/topic"
    lake = spark.createDataFrame([], LAKE_OBJECT_SCHEMA)

    def run():
        stream = spark.readStream.schema(ENVELOPE_SCHEMA).parquet(topic)
        topic_jobs.clean_to_serving_stream(stream, f"{folder}/serving", f"{folder}/checkpoint-serving")
        stream = spark.readStream.schema(ENVELOPE_SCHEMA).parquet(topic)
        cleaned = topic_jobs.drain_then_clean_from(spark, stream, lake, f"{folder}/drain")
        served = topic_jobs.read_serving(spark, f"{folder}/serving").count()
        return served, sorted((r.unique_id, r.title) for r in cleaned.collect())

    wave1 = [_message("A", "v1", 0), _message("B", "v1", 1), _message("A", "v2", 2)]
    spark.createDataFrame(wave1, ENVELOPE_SCHEMA).write.mode("append").parquet(topic)
    assert run() == (3, [("A", "v2"), ("B", "v1")])
    assert run() == (3, [("A", "v2"), ("B", "v1")])

    wave2 = [_message("B", "v2", 3), _message("C", "v1", 4)]
    spark.createDataFrame(wave2, ENVELOPE_SCHEMA).write.mode("append").parquet(topic)
    assert run() == (5, [("A", "v2"), ("B", "v2"), ("C", "v1")])


def test_old_messages_are_never_too_late(spark):
    folder = tempfile.mkdtemp(prefix="old-")
    topic = f"{folder}/topic"

    def run():
        for job, name in ((topic_jobs.land_raw_stream, "raw"), (topic_jobs.clean_to_serving_stream, "serving")):
            stream = spark.readStream.schema(ENVELOPE_SCHEMA).parquet(topic)
            job(stream, f"{folder}/{name}", f"{folder}/checkpoint-{name}")
        landed = spark.readStream.schema(topic_jobs.LANDED_SCHEMA).parquet(f"{folder}/raw")
        state_jobs._add_up(landed, state_jobs.messages_per_hour, f"{folder}/hours", f"{folder}/checkpoint-hours")
        hours = sinks.read_summed(spark, f"{folder}/hours", ["unique_id", "hour"], state_jobs.BURST_SCHEMA)
        served = topic_jobs.read_serving(spark, f"{folder}/serving").count()
        return topic_jobs.read_landed(spark, f"{folder}/raw").count(), served, sorted(r.messages for r in hours.collect())

    first = _message("A", "new", 10)
    old = [(*m[:5], m[5] - dt.timedelta(days=9), m[6]) for m in (_message("A", "old", 11), _message("A", "old", 12))]
    spark.createDataFrame([first, first], ENVELOPE_SCHEMA).write.mode("append").parquet(topic)
    assert run() == (1, 1, [1])
    spark.createDataFrame([*old, first, _message("A", "newest", 13)], ENVELOPE_SCHEMA).write.mode("append").parquet(topic)
    assert run() == (4, 4, [2, 2])


def test_late_message_does_not_replace_newer_winner(spark):
    folder = tempfile.mkdtemp(prefix="late-")
    topic = f"{folder}/topic"
    newer = _message("A", "new", 10)
    older = _message("A", "old", 11)
    late = (older[0], older[1], older[2], older[3], older[4], newer[5] - dt.timedelta(hours=30), older[6])
    spark.createDataFrame([newer], ENVELOPE_SCHEMA).write.mode("append").parquet(topic)
    lake = spark.createDataFrame([], LAKE_OBJECT_SCHEMA)
    stream = spark.readStream.schema(ENVELOPE_SCHEMA).parquet(topic)
    topic_jobs.drain_then_clean_from(spark, stream, lake, f"{folder}/drain").collect()
    spark.createDataFrame([late], ENVELOPE_SCHEMA).write.mode("append").parquet(topic)
    stream = spark.readStream.schema(ENVELOPE_SCHEMA).parquet(topic)
    cleaned = topic_jobs.drain_then_clean_from(spark, stream, lake, f"{folder}/drain").collect()
    assert [(r.unique_id, r.title) for r in cleaned] == [("A", "new")]


def test_rate_limited_backlog_runs_in_bounded_batches(spark, data_dir):
    import os

    from postflow.sources.topic import distinct_messages, file_topic_stream, write_file_topic

    folder = tempfile.mkdtemp(prefix="backlog-")
    messages = distinct_messages(spark.read.parquet(f"{data_dir}/sf0.01/pin_messages.parquet"))
    write_file_topic(messages, f"{folder}/topic", offsets_per_file=100, files=4)
    stream = file_topic_stream(spark, f"{folder}/topic", max_files_per_trigger=5)
    topic_jobs.clean_to_serving_stream(stream, f"{folder}/limited", f"{folder}/checkpoint-limited", copies=False)
    batches = [f for f in os.listdir(f"{folder}/checkpoint-limited/commits") if f.isdigit()]
    assert len(batches) >= -(-messages.count() // 500)
    unlimited = file_topic_stream(spark, f"{folder}/topic")
    topic_jobs.clean_to_serving_stream(unlimited, f"{folder}/all", f"{folder}/checkpoint-all", copies=False)
    limited_rows = sorted(map(repr, topic_jobs.read_serving(spark, f"{folder}/limited").collect()))
    assert limited_rows == sorted(map(repr, topic_jobs.read_serving(spark, f"{folder}/all").collect()))


def test_backlog_is_shared_by_bounded_streams_that_run_together(spark, data_dir, monkeypatch):
    started, wait = [], topic_jobs.run_all_available
    monkeypatch.setattr(topic_jobs, "run_all_available", lambda queries: (started.extend(queries), wait(queries)))
    root = f"{data_dir}/sf0.01"
    rows = topic_jobs.stream_backlog_rate_limited(spark, root, max_offsets_per_batch=300, consumers=3).collect()
    read = [[p.numInputRows for p in query.recentProgress if p.numInputRows] for query in started]
    messages = spark.read.parquet(f"{root}/pin_messages.parquet").select("partition", "offset").distinct().collect()
    assert sorted((r.partition, r.offset) for r in rows) == sorted(map(tuple, messages))
    assert len(read) == 3 and sum(map(sum, read)) == len(messages)
    assert all(0 < max(batches) <= 300 and sum(batches) < len(messages) * 2 / 3 for batches in read)


def test_backlog_smaller_than_its_streams(spark):
    """One message for four streams, and none at all."""
    for messages in ([_message("A", "only", 0)], []):
        root = tempfile.mkdtemp(prefix="small-backlog-")
        spark.createDataFrame(messages, ENVELOPE_SCHEMA).write.parquet(f"{root}/pin_messages.parquet")
        served = topic_jobs.stream_backlog_rate_limited(spark, root)
        assert served.schema.fieldNames() == topic_jobs.SERVING_ROW_SCHEMA.fieldNames()
        assert [r.title for r in served.collect()] == ["only"] * len(messages)


def test_keyed_streams_and_consumer_groups_go_on_where_they_ended(spark):
    """A second call on the same state adds nothing; a third one counts what came since, late messages included."""
    root, state = tempfile.mkdtemp(prefix="resumed-"), tempfile.mkdtemp(prefix="resumed-state-")
    jobs = {
        "latest": state_jobs.stream_latest_post_state,
        "seen": state_jobs.stream_first_seen_posts,
        "totals": state_jobs.stream_category_running_totals,
        "group": topic_jobs.stream_restart_from_commits,
    }
    commits = [("serving-writer", 0, 1, dt.datetime(2026, 3, 2))]
    spark.createDataFrame(commits, topic_jobs.COMMIT_SCHEMA).write.parquet(f"{root}/offset_commits.parquet")

    def publish(messages):
        spark.createDataFrame(messages, ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/pin_messages.parquet")

    def run():
        rows = {name: job(spark, root, state=f"{state}/{name}").collect() for name, job in jobs.items()}
        return (
            sorted((r.unique_id, r.title) for r in rows["latest"]),
            sorted((r.unique_id, r.messages) for r in rows["seen"]),
            max(r.running_messages for r in rows["totals"]),
            sorted(r.offset for r in rows["group"]),
        )

    publish([_message("A", "v1", 0), _message("B", "v1", 1), _message("A", "v2", 2)])
    first = ([("A", "v2"), ("B", "v1")], [("A", 2), ("B", 1)], 3, [1, 2])
    assert run() == first
    assert run() == first
    late = _message("B", "old", 3)
    publish([(*late[:5], late[5] - dt.timedelta(days=2), late[6]), _message("A", "v3", 4)])
    assert run() == ([("A", "v3"), ("B", "v1")], [("A", 3), ("B", 2)], 5, [1, 2, 3, 4])
