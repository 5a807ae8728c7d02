"""Lake file layouts and the topic helpers, on small files and rows built here (made-up posts)."""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import functions as F

from postflow.plans.lake import clean_lake_from
from postflow.schema import ENVELOPE_SCHEMA, POST_FIELDS
from postflow.sources.lake import read_document_files, read_json_lines
from postflow.sources.topic import offset_range, resume_points, starting_offsets_json, unread_messages, write_file_topic


def _post(uid, title):
    return {
        "category": "travel", "index": 1, "unique_id": uid, "title": title, "description": "d",
        "follower_count": "2k", "tag_list": "a", "is_image_or_video": "image", "image_src": "s",
        "downloaded": 1, "save_location": "/x",
    }


def test_document_files_are_read_whole(spark):
    root = tempfile.mkdtemp(prefix="lake-")
    os.makedirs(f"{root}/events")
    for uid in ("a", "b"):
        with open(f"{root}/events/event-{uid}.json", "w") as fh:
            json.dump(_post(uid, f"t-{uid}"), fh, indent=4)
    with open(f"{root}/events/event-c.json", "w") as fh:
        fh.write("[1, 2]")
    objects = read_document_files(spark, root)
    assert sorted(r.object_key for r in objects.collect()) == [f"events/event-{u}.json" for u in "abc"]
    cleaned = {r.unique_id: r for r in clean_lake_from(objects).collect()}
    assert set(cleaned) == {"a", "b"}
    assert cleaned["a"].title == "t-a" and cleaned["a"].follower_count == 2000


def test_json_lines_keep_every_record(spark):
    root = tempfile.mkdtemp(prefix="lines-")
    with open(f"{root}/part-0.json", "w") as fh:
        for uid in ("a", "b", "c"):
            fh.write(json.dumps(_post(uid, "x")) + "\n")
        fh.write("\n")
    bodies = read_json_lines(spark, root)
    assert bodies.count() == 3
    assert sorted(json.loads(r.body)["unique_id"] for r in bodies.collect()) == ["a", "b", "c"]


def _messages(spark, rows):
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def test_offsets_and_resume_points(spark):
    import datetime as dt

    t = dt.datetime(2026, 3, 2)
    rows = [(None, b"{}", "posts_raw", p, o, t, 0) for p in range(3) for o in range(10)]
    rows.append(rows[5])  # a redelivered copy
    msgs = _messages(spark, rows)
    assert offset_range(msgs, 2, 5).count() == 9
    commits = spark.createDataFrame(
        [("g", 0, 4, t), ("g", 0, 7, t + dt.timedelta(hours=1)), ("g", 1, 3, t), ("g", 1, 9, t), ("h", 2, 1, t)],
        "consumer_group string, partition int, committed_offset long, committed_at timestamp",
    )
    resume = {r.partition: r.resume_offset for r in resume_points(commits, "g").collect()}
    assert resume == {0: 7, 1: 9}
    unread = unread_messages(msgs, resume_points(commits, "g"))
    assert sorted((r.partition, r.offset) for r in unread.collect()) == (
        [(0, o) for o in range(7, 10)] + [(1, 9)] + [(2, o) for o in range(10)]
    )
    assert starting_offsets_json("posts_raw", resume) == '{"posts_raw": {"0": 7, "1": 9}}'


def test_file_topic_segments_bound_batches(spark):
    import datetime as dt

    t = dt.datetime(2026, 3, 2)
    rows = [(None, json.dumps(_post(str(o), "x")).encode(), "posts_raw", p, o, t, 0) for p in range(2) for o in range(25)]
    path = f"{tempfile.mkdtemp(prefix='topic-')}/topic"
    write_file_topic(_messages(spark, rows), path, offsets_per_file=10, files=2)
    sizes = [len(f) for f in os.listdir(path) if f.endswith(".parquet")]
    assert sizes
    back = spark.read.parquet(path)
    assert back.count() == 50
    per_file = back.groupBy(F.input_file_name()).count().collect()
    assert max(r["count"] for r in per_file) <= 10
    assert set(POST_FIELDS) <= set(json.loads(back.first().value))
