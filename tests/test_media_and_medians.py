"""Shared media and exact medians against plain Python over the same rows."""

from __future__ import annotations

import json
import random
from collections import defaultdict
from statistics import median

import pytest
from pyspark.sql import functions as F

from postflow.operators.clean import nullify_placeholders
from postflow.operators.quantiles import exact_medians
from postflow.operators.sequences import running_sum
from postflow.plans import media, posts, topic


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir) -> str:
    return f"{data_dir}/{request.param}"


def test_medians_of_any_whole_numbers(spark):
    draw = random.Random(3)
    groups = {"one": [7], "two": [-5, 6], "equal": [4] * 9, "ends": [-(2**63), 2**63 - 1, 0]}
    groups["hot"] = [draw.randrange(-(2**40), 2**40) for _ in range(2001)] + [3] * 500
    groups["near"] = [draw.randrange(65_530, 65_545) for _ in range(300)]
    rows = [(g, v) for g, values in groups.items() for v in values] + [(None, 1), ("one", None), ("none", None)]
    got = exact_medians(spark.createDataFrame(rows, "g string, value bigint"), "g", "value")
    assert {r.g: (r.rows, r.median) for r in got.collect()} == {g: (len(v), float(median(v))) for g, v in groups.items()}
    assert exact_medians(spark.createDataFrame([], "g string, value bigint"), "g", "value").collect() == []


def test_exact_follower_medians(spark, folder):
    counts = defaultdict(list)
    for r in posts.cleaned_posts(spark, folder).collect():
        if r.category is not None and r.follower_count is not None:
            counts[r.category].append(r.follower_count)
    got = posts.exact_follower_medians(spark, folder).collect()
    assert {r.category: (r.posts, r.median) for r in got} == {c: (len(v), float(median(v))) for c, v in counts.items()}


@pytest.mark.parametrize("size", [1, 7, 1000])
def test_running_sums_do_not_depend_on_their_chunks(spark, size):
    draw = random.Random(5)
    rows = [(k, i, draw.randrange(-3, 4)) for k in "ab" for i in range(60)]
    table = spark.createDataFrame(rows, "k string, i int, v int")
    got = running_sum(table, "k", "i", F.col("v"), F.floor(F.col("i") / size), "total").collect()
    assert all(r.total == sum(v for k, i, v in rows if k == r.k and i <= r.i) for r in got) and len(got) == len(rows)


def _shared_periods(messages: list) -> set[tuple]:
    """The periods found by asking, at each time a post changed, which posts show a file."""
    by_post, shown = defaultdict(list), defaultdict(list)
    for m in sorted(messages, key=lambda m: (m.timestamp, m.partition, m.offset)):
        by_post[m.unique_id].append(m)
    for own in by_post.values():
        for m, after in zip(own, [*own[1:], None]):
            if m.image_src is not None:
                shown[m.image_src].append((m.timestamp, after and after.timestamp, m.unique_id))
    found = set()
    for file, spans in shown.items():
        since, most = None, 0
        for at in sorted({t for start, end, _ in spans for t in (start, end) if t is not None}):
            now = len({post for start, end, post in spans if start <= at and (end is None or at < end)})
            if now >= 2:
                since, most = since or at, max(most, now)
            elif since:
                found.add((file, since, at, most))
                since, most = None, 0
        if since:
            found.add((file, since, None, most))
    return found


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_overlapping_media_use(spark, data_dir, scale):
    messages = topic.decoded_distinct(spark.read.parquet(f"{data_dir}/{scale}/pin_messages.parquet"))
    known = nullify_placeholders(messages.where(F.col("unique_id").isNotNull())).collect()
    got = media.overlapping_media_use(spark, f"{data_dir}/{scale}").collect()
    assert got and len(got) == len(set(got))
    assert {tuple(r) for r in got} == _shared_periods(known)


def _messages(spark, shows: list[tuple]):
    """Messages of made-up posts: (post, file, second)."""
    rows = [(i, t, json.dumps({"unique_id": post, "image_src": file})) for i, (post, file, t) in enumerate(shows)]
    return spark.createDataFrame(rows, "offset bigint, t bigint, value string").select(
        F.lit("posts").alias("topic"),
        F.lit(0).alias("partition"),
        "offset",
        F.timestamp_seconds("t").alias("timestamp"),
        F.encode("value", "UTF-8").alias("value"),
    )


def test_a_file_can_be_shared_again(spark):
    shows = [("a", "x", 0), ("b", "x", 10), ("c", "x", 20), ("a", "y", 30), ("b", "z", 40), ("a", "x", 5000)]
    messages = _messages(spark, shows)
    got = media.overlapping_use_from(messages.union(messages)).select(
        "image_src", F.unix_seconds("shared_from"), F.unix_seconds("shared_to"), "most_posts"
    )
    assert {tuple(r) for r in got.collect()} == {("x", 10, 40, 3), ("x", 5000, None, 2)}


@pytest.mark.parametrize("chunk_seconds", [1, 60, 10_000])
def test_periods_of_busy_files(spark, chunk_seconds):
    draw = random.Random(chunk_seconds)
    shows = [(draw.choice("abcdef"), draw.choice(["x", "y", "z", None]), draw.randrange(300)) for _ in range(250)]
    messages = _messages(spark, shows)
    got = media.overlapping_use_from(messages, chunk_seconds).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == _shared_periods(topic.decoded_distinct(messages).collect())
