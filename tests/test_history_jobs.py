"""Activity, sessions, search, differences and daily views against plain Python over the same tables."""

from __future__ import annotations

import datetime as dt
import json
import math
import tempfile
from collections import Counter, defaultdict
from statistics import median

import pytest
from pyspark.sql import functions as F

from postflow.operators.asof import latest_at
from postflow.plans import activity, api, daily, differences, lake, search, source, topic
from postflow.schema import CLEANED_FIELDS, POST_FIELDS
from postflow.streaming import sessions, topic_jobs

DAY, WEEK, MINUTE = dt.timedelta(days=1), dt.timedelta(days=7), dt.timedelta(minutes=1)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir) -> str:
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def messages(spark, folder) -> list:
    """Distinct messages with their decoded fields."""
    return topic.decoded_distinct(spark.read.parquet(f"{folder}/pin_messages.parquet")).collect()


def _run_after(time: dt.datetime) -> dt.datetime:
    run = time.replace(hour=10, minute=0, second=0, microsecond=0)
    return run if run >= time else run + DAY


def test_rolling_weekly_posts(spark, folder, messages):
    posts = defaultdict(set)
    for m in messages:
        if m.unique_id is not None:
            posts[m.timestamp.date(), m.category].add(m.unique_id)
    first, last = min(d for d, _ in posts), max(d for d, _ in posts)
    want = {}
    for i in range((last - first).days + 1):
        day = first + i * DAY
        for category in {c for _, c in posts}:
            active = set().union(*(posts.get((day - k * DAY, category), ()) for k in range(7)))
            if active:
                want[day, category] = len(active)
    got = activity.rolling_weekly_posts(spark, folder).collect()
    assert len(got) == len(want) and {(r.day, r.category): r.posts for r in got} == want


def test_hourly_volume_anomalies(spark, folder, messages):
    hours = Counter(m.timestamp.replace(minute=0, second=0, microsecond=0) for m in messages)
    first, last = min(hours), max(hours)
    want, hour = {}, first + WEEK
    while hour <= last:
        earlier = [hours[hour - k * WEEK] for k in range(1, 5) if hour - k * WEEK >= first]
        if hours[hour] or any(earlier):
            usual = float(median(earlier))
            want[hour] = (hours[hour], usual, hours[hour] < usual / 2 or hours[hour] > usual * 2)
        hour += dt.timedelta(hours=1)
    got = activity.hourly_volume_anomalies(spark, folder).collect()
    assert {r.hour: (r.messages, r.expected, r.unusual) for r in got} == want


def _sessions(times: list) -> list[tuple]:
    found: list[list] = []
    for time in sorted(times):
        if found and time - found[-1][-1] <= 30 * MINUTE:
            found[-1].append(time)
        else:
            found.append([time])
    return [(f[0], f[-1], len(f)) for f in found]


def test_posting_sessions(spark, folder, messages):
    posts = defaultdict(list)
    for m in messages:
        if m.unique_id is not None:
            posts[m.unique_id].append(m.timestamp)
    got = [tuple(r) for r in sessions.posting_sessions(spark, folder).collect()]
    assert sorted(got) == sorted((uid, *s) for uid, times in posts.items() for s in _sessions(times))


def test_a_late_message_joins_two_sessions(spark):
    """Made-up messages in three deliveries on one state; the last one closes the gap between the first two."""
    root, state = (tempfile.mkdtemp(prefix="sessions-") for _ in range(2))
    start = dt.datetime(2026, 3, 2, 10)
    deliveries = [[0, 10, 100], [55, 200], [30, 80]]
    for number, minutes in enumerate(deliveries):
        rows = [(None, b'{"unique_id": "a"}', "posts_raw", 0, 10 * number + i, start + m * MINUTE, 0) for i, m in enumerate(minutes)]
        new = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int")
        new.coalesce(1).write.mode("append").parquet(f"{root}/pin_messages.parquet")
        got = sessions.posting_sessions(spark, root, state=state).collect()
        times = [start + m * MINUTE for d in deliveries[: number + 1] for m in d]
        assert sorted((r.session_start, r.session_end, r.messages) for r in got) == _sessions(times)
    assert sessions.posting_sessions(spark, root, state=state).count() == len(got)


def test_description_search(spark, folder):
    words = {}
    for r in lake.batch_clean_lake(spark, folder).collect():
        found = [w for text in (r.title, r.description) for w in (text or "").lower().split()]
        if found:
            words[r.object_key] = Counter(found)
    mean = sum(map(Counter.total, words.values())) / len(words)
    want = []
    for phrase in search.PHRASES:
        scores = {}
        for key, own in words.items():
            for w in set(phrase.lower().split()) & set(own):
                n = sum(w in other for other in words.values())
                weight = 2.2 * own[w] / (own[w] + 0.3 + 0.9 * own.total() / mean)
                scores[key] = scores.get(key, 0) + math.log(1 + (len(words) - n + 0.5) / (n + 0.5)) * weight
        best = sorted(scores, key=lambda k: (-round(scores[k], 6), k.encode()))[:10]
        want += [(phrase, i + 1, key, pytest.approx(scores[key], abs=2e-6)) for i, key in enumerate(best)]
    assert sorted(tuple(r) for r in search.description_search(spark, folder).collect()) == sorted(want, key=lambda r: r[:2])


def test_source_serving_differences(spark, folder):
    columns = sorted(c for c in CLEANED_FIELDS if c != "unique_id")
    sources, latest = defaultdict(list), {}
    for r in source.nullify_placeholders(spark, folder).withColumnRenamed("index", "index_id").collect():
        if r.unique_id is not None:
            sources[r.unique_id].append(r)
    for r in spark.read.parquet(f"{folder}/serving_changes.parquet").collect():
        if r.unique_id not in latest or latest[r.unique_id].epoch < r.epoch:
            latest[r.unique_id] = r
    want = {uid: ("source_only", []) for uid in sources.keys() - latest.keys()}
    want |= {uid: ("serving_only", []) for uid in latest.keys() - sources.keys()}
    for uid in sources.keys() & latest.keys():
        differing = [c for c in columns if all(s[c] != latest[uid][c] for s in sources[uid])]
        if differing:
            want[uid] = ("changed", differing)
    got = differences.source_serving_differences(spark, folder).collect()
    assert len(got) == len(want) and {r.unique_id: (r.difference, r.columns) for r in got} == want


def test_lake_version_at_request(spark, folder):
    ints = {r.version_id: r for r in lake.cast_int_fields(spark, folder).collect()}
    versions = defaultdict(list)
    for r in lake.scan_lake_documents(spark, folder).collect():
        versions[r.object_key].append({**r.asDict(), **{f: ints[r.version_id][f] for f in ("index", "downloaded")}})
    received = {r.request_id: r.received_at for r in spark.read.parquet(f"{folder}/api_requests.parquet").collect()}
    want = {}
    for r in api.validate_post_requests(spark, folder).where("accepted").collect():
        met = [v for v in versions[f"events/event-{r.unique_id}.json"] if v["last_modified"] <= received[r.request_id]]
        v = max(met, key=lambda v: (v["last_modified"], v["version_id"].encode()), default=None)
        changed = v and [f for f in sorted(POST_FIELDS) if r[f] != v[f]]
        want[r.request_id] = (r.unique_id, v and v["version_id"], v and v["last_modified"], changed)
    got = differences.lake_version_at_request(spark, folder).collect()
    assert len(got) == len(want) and {r[0]: tuple(r[1:]) for r in got} == want


@pytest.mark.parametrize("stretch", [1, 60, 10**9])
def test_as_of_join_does_not_depend_on_its_stretches(spark, stretch):
    rows = spark.range(300).select((F.col("id") % 3).alias("k"), F.timestamp_seconds(F.col("id") * 7 % 400).alias("at"), "id")
    records = spark.range(90).select((F.col("id") % 4).alias("k"), F.timestamp_seconds(F.col("id") * 11 % 400).alias("at"), (-F.col("id")).alias("v"))
    known = [tuple(r) for r in records.collect()]
    for r in latest_at(rows, records, "k", "at", F.struct("at", "v"), "found", stretch).collect():
        assert (r.found and tuple(r.found)) == max(((at, v) for k, at, v in known if k == r.k and at <= r.at), default=None)


def test_combined_post_view(spark, folder, messages):
    objects = spark.read.parquet(f"{folder}/lake_objects.parquet")
    latest = max([m.timestamp for m in messages] + [r[0] for r in objects.select("last_modified").collect()])
    cut = _run_after(latest) if _run_after(latest) == latest else _run_after(latest) - DAY
    want = {r.object_key: ("batch", tuple(r[1:])) for r in lake.clean_lake_from(objects.where(F.col("last_modified") <= F.lit(cut))).collect()}
    newest, arrived = {}, {}
    for m in sorted(messages, key=lambda m: (m.partition, m.offset)):
        arrived[m.partition] = max(m.timestamp, arrived.get(m.partition, m.timestamp))
        if arrived[m.partition] > cut and m.unique_id is not None:
            place = (m.timestamp, m.partition, m.offset)
            newest[m.unique_id] = max(newest.get(m.unique_id, place), place)
    cleaned = {(r.partition, r.offset): r for r in topic_jobs.stream_clean_to_serving(spark, folder).collect()}
    view = daily.combined_post_view(spark, folder).collect()
    got = {r.object_key: (r.layer, tuple(r[2:])) for r in view}
    for uid, (_, partition, offset) in newest.items():
        want[f"events/event-{uid}.json"] = ("speed", cleaned[partition, offset])
    assert len(view) == len(want) and got.keys() == want.keys()
    texts = [f for f in CLEANED_FIELDS if f != "follower_count"]
    for r in view:
        layer, row = want[r.object_key]
        assert r.layer == layer
        assert tuple(r[2:]) == row if layer == "batch" else [r[f] for f in texts] == [row[f] for f in texts]


def _revisions(messages: list) -> set[tuple]:
    arrived, taken = {}, defaultdict(list)
    for m in sorted(messages, key=lambda m: (m.partition, m.offset)):
        arrived[m.partition] = max(m.timestamp, arrived.get(m.partition, m.timestamp))
        taken[_run_after(arrived[m.partition])].append(m)
    total, posts, revision, want = Counter(), defaultdict(set), Counter(), set()
    for run in sorted(taken):
        added = Counter((m.timestamp.date(), m.category) for m in taken[run])
        for m in taken[run]:
            if m.unique_id is not None:
                posts[m.timestamp.date(), m.category].add(m.unique_id)
        for key, n in added.items():
            total[key] += n
            revision[key] += 1
            want.add((run, *key, revision[key], total[key], len(posts[key]), n))
    return want


def test_daily_report_revisions(spark, folder, messages):
    """The topic is delivered in two parts on one state, cut between two runs; a third call finds nothing new."""
    root, state = (tempfile.mkdtemp(prefix="revisions-") for _ in range(2))
    arrived, place = {}, {}
    for m in sorted(messages, key=lambda m: (m.partition, m.offset)):
        arrived[m.partition] = max(m.timestamp, arrived.get(m.partition, m.timestamp))
        place[m.partition, m.offset] = _run_after(arrived[m.partition])
    middle = sorted(place.values())[len(place) // 2]
    cuts = {p: min([o for (q, o), run in place.items() if q == p and run > middle], default=1 << 60) for p in arrived}
    table = spark.read.parquet(f"{folder}/pin_messages.parquet")
    later = F.col("offset") >= F.coalesce(*(F.when(F.col("partition") == p, F.lit(o)) for p, o in cuts.items()))
    for part in (~later, later):
        table.where(part).write.mode("append").parquet(f"{root}/pin_messages.parquet")
        got = [tuple(r) for r in daily.daily_report_revisions(spark, root, state).collect()]
    want = _revisions(messages)
    assert len(got) == len(want) and set(got) == want
    assert daily.daily_report_revisions(spark, root, state).count() == len(want)


def test_only_whole_numbers_sent_as_text_differ_between_batch_and_stream(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    table = spark.read.parquet(f"{root}/pin_messages.parquet")
    checked = topic.with_validation(table, "value", ["partition", "offset", "timestamp", "value"]).where("accepted")
    latest = {}
    for r in checked.select("unique_id", "timestamp", "partition", "offset", "value").collect():
        latest[r.unique_id] = max(latest.get(r.unique_id, r[1:]), r[1:])
    want = set()
    for uid, (*_, value) in latest.items():
        post = json.loads(value)
        want |= {(uid, c, str(int(post[f])), None) for f, c in (("index", "index_id"), ("downloaded", "downloaded")) if isinstance(post[f], str)}
    got = [tuple(r) for r in topic_jobs.batch_stream_agreement(spark, root).collect()]
    assert want and sorted(got) == sorted(want)
