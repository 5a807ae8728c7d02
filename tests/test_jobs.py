"""Jobs without reference SQL, checked against brute force, exact round trips or stated bounds."""

from __future__ import annotations

import datetime as dt
import json
import math
import random
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from postflow.operators import rows as rows_module
from postflow.plans import api, daily, lake, posts, source, topic
from postflow.schema import ENVELOPE_SCHEMA, LAKE_OBJECT_SCHEMA, POST_FIELDS
from postflow.streaming import topic_jobs
from postflow.functions.payload import decode_post, parse_payload

INT32 = (-(2**31), 2**31 - 1)


def _python_validate(body):
    """Plain-Python statement of the validation rule, used as the brute-force reference."""
    if body is None or body == "":
        return ["malformed"]
    try:
        obj = json.loads(body)
    except ValueError:
        return ["malformed"]
    if not isinstance(obj, dict):
        return ["not_object"]
    reasons = []
    for f in POST_FIELDS:
        if f not in obj:
            reasons.append(f"missing:{f}")
            continue
        v = obj[f]
        if v is None:
            reasons.append(f"null:{f}")
        elif f in ("index", "downloaded"):
            if isinstance(v, bool) or isinstance(v, float):
                reasons.append(f"type:{f}")
            elif isinstance(v, int):
                if not INT32[0] <= v <= INT32[1]:
                    reasons.append(f"range:{f}")
            elif isinstance(v, str) and v.lstrip("-").isdigit() and v.lstrip("-").isascii() and v.count("-") <= 1 and not v.startswith("--"):
                if not INT32[0] <= int(v) <= INT32[1]:
                    reasons.append(f"range:{f}")
            else:
                reasons.append(f"type:{f}")
        elif not isinstance(v, str):
            reasons.append(f"type:{f}")
    return sorted(reasons)


def test_validate_post_requests_against_python(spark, data_dir):
    folder = f"{data_dir}/odd"
    got = {r.request_id: (r.accepted, r.reasons) for r in api.validate_post_requests(spark, folder).collect()}
    table = pq.read_table(f"{folder}/api_requests.parquet").to_pylist()
    routed = [r for r in table if r["method"] == "POST" and r["path"] == "/pin/"]
    assert len(got) == len(routed)
    for r in routed:
        want = _python_validate(r["body"])
        assert got[r["request_id"]] == (not want, want), r["request_id"]


def test_quarantine_plus_valid_is_every_message(spark, data_dir):
    msgs = spark.read.parquet(f"{data_dir}/sf0.01/pin_messages.parquet")
    bad = topic.quarantine_from(msgs)
    good = topic.valid_messages_from(msgs)
    assert bad.count() + good.count() == msgs.dropDuplicates(["topic", "partition", "offset"]).count()
    assert bad.where(F.size("reasons") == 0).count() == 0


def test_topic_payload_round_trip(spark, data_dir):
    folder = f"{data_dir}/odd"
    enc = source.encode_topic_payload(spark, folder)
    decoded = enc.select("index", decode_post(parse_payload(F.col("payload"))).alias("d"), "payload")
    src = {r["index"]: r for r in spark.read.parquet(f"{folder}/pin_source.parquet").collect()}
    for r in decoded.collect():
        assert r.payload.isascii() and "\n" not in r.payload
        row = src[r["index"]]
        for f in POST_FIELDS:
            if f == "index":
                assert r.d[f] == (row[f] if INT32[0] <= row[f] <= INT32[1] else None)
            else:
                assert r.d[f] == row[f], f


def test_lake_document_round_trip(spark, data_dir):
    folder = f"{data_dir}/odd"
    src = {r["index"]: r.asDict() for r in spark.read.parquet(f"{folder}/pin_source.parquet").collect()}
    for r in source.encode_lake_document(spark, folder).collect():
        lines = r.document.split("\n")
        assert lines[0] == "{" and lines[-1] == "}" and r.document.isascii()
        assert json.loads(r.document) == {f: src[r["index"]][f] for f in POST_FIELDS}


def test_consumed_documents_parse_to_the_winner(spark, data_dir):
    folder = f"{data_dir}/odd"
    out = {r.unique_id: r for r in topic_jobs.consume_topic_to_lake(spark, folder).collect()}
    msgs = pq.read_table(f"{folder}/pin_messages.parquet").to_pylist()
    winners = {}
    for m in msgs:
        try:
            obj = json.loads(m["value"]) if m["value"] else None
        except ValueError:
            continue
        if not isinstance(obj, dict) or not isinstance(obj.get("unique_id"), str):
            continue
        order = (m["timestamp"], m["partition"], m["offset"])
        if obj["unique_id"] not in winners or order > winners[obj["unique_id"]][0]:
            winners[obj["unique_id"]] = (order, obj, m)
    assert set(out) == set(winners)
    for uid, (_, obj, m) in winners.items():
        row = out[uid]
        assert (row.partition, row.offset) == (m["partition"], m["offset"])
        assert json.loads(row.document) == obj
        lines = lambda text: sorted(line.rstrip(",") for line in text.lower().split("\n"))
        assert lines(row.document) == lines(json.dumps(obj, indent=4))
        assert row.object_key == f"events/event-{uid}.json"


def test_sketches_within_bounds(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    decoded = topic.decoded_distinct(spark.read.parquet(f"{folder}/pin_messages.parquet"))
    exact = decoded.where(F.col("unique_id").isNotNull()).select("unique_id").distinct().count()
    est = topic.approx_distinct_posts(spark, folder).first().distinct_posts
    assert abs(est - exact) <= 0.05 * exact

    counts = {r.unique_id: r["count"] for r in decoded.where(F.col("unique_id").isNotNull()).groupBy("unique_id").count().collect()}
    n = sum(counts.values())
    heavy = {r.unique_id: r.estimated_messages for r in topic.approx_heavy_posts(spark, folder).collect()}
    for uid, c in counts.items():
        if c >= 0.02 * n:
            assert uid in heavy
        if c < 0.005 * n:
            assert uid not in heavy
    for uid, e in heavy.items():
        assert abs(e - counts[uid]) <= 0.001 * n


def test_quantiles_within_rank_bounds(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    cleaned = lake.batch_clean_lake(spark, folder).where("category IS NOT NULL AND follower_count IS NOT NULL")
    values = {}
    for r in cleaned.select("category", "follower_count").collect():
        values.setdefault(r.category, []).append(r.follower_count)
    for r in posts.approx_follower_quantiles(spark, folder).collect():
        vs = sorted(values[r.category])
        n = len(vs)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, v in enumerate(vs) if v == got]
            assert ranks and any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks), (r.category, q)


def test_bernoulli_sample_size(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    n = spark.read.parquet(f"{folder}/pin_messages.parquet").dropDuplicates(["topic", "partition", "offset"]).count()
    got = topic.bernoulli_sample_messages(spark, folder)
    k = got.count()
    assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1
    assert got.dropDuplicates(["topic", "partition", "offset"]).count() == k


def test_duplicate_clusters_against_union_find(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    rows = lake.batch_clean_lake(spark, folder).where("unique_id IS NOT NULL").collect()
    parent = {r.unique_id: r.unique_id for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    groups = {}
    for r in rows:
        if r.image_src is not None:
            groups.setdefault(("m", r.image_src), []).append(r.unique_id)
        if r.title is not None and r.description is not None:
            groups.setdefault(("t", r.title, r.description), []).append(r.unique_id)
    for members in groups.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = {}
    for uid in parent:
        comps.setdefault(find(uid), []).append(uid)
    want = {u: (min(c), len(c)) for c in comps.values() if len(c) >= 2 for u in c}
    got = {r.unique_id: (r.cluster_id, r.cluster_size) for r in posts.post_duplicate_clusters(spark, folder).collect()}
    assert got == want


def test_near_duplicates_against_brute_force(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    rows = lake.batch_clean_lake(spark, folder).select("object_key", "description").collect()
    sets = {}
    for r in rows:
        if r.description is None:
            continue
        words = {w for w in r.description.lower().split() if w}
        if len(words) >= 10:
            sets[r.object_key] = words
    keys = sorted(sets)
    want = set()
    for i, a in enumerate(keys):
        for b in keys[i + 1 :]:
            if len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= 0.9:
                want.add((a, b))
    got = {(r.object_key_a, r.object_key_b): r.jaccard for r in posts.near_duplicate_descriptions(spark, folder).collect()}
    assert len(want & set(got)) >= 0.9 * len(want)
    assert all(j >= 0.5 for j in got.values())


def test_landing_resumes_on_its_state(spark, data_dir):
    folder = tempfile.mkdtemp(prefix="landing-")
    messages = spark.read.parquet(f"{data_dir}/sf0.001/pin_messages.parquet")
    middle = messages.agg(F.expr("percentile_approx(offset, 0.5)")).first()[0]
    daily.land_new_messages(messages.where(F.col("offset") <= middle), f"{folder}/two")
    for _ in range(2):  # the second time there is nothing new
        daily.land_new_messages(messages, f"{folder}/two")
    daily.land_new_messages(messages, f"{folder}/one")
    two, one = (sorted(map(tuple, daily.landing_accounts(spark, f"{folder}/{n}").collect())) for n in ("two", "one"))
    assert two == one
    stored = spark.read.schema(daily.LANDED_RUN_SCHEMA).parquet(f"{folder}/two/raw")
    assert stored.count() == messages.dropDuplicates(["partition", "offset"]).count()


def test_clean_changes_add_up_to_the_current_clean(spark, data_dir):
    table = {}
    changes = daily.daily_clean_changes(spark, f"{data_dir}/odd").orderBy("run_at").collect()
    for r in changes:
        assert (r.object_key in table) == (r.change != "added")
        table[r.object_key] = None if r.change == "removed" else tuple(r)[3:]
        if r.change == "removed":
            del table[r.object_key]
    assert table == {r.object_key: tuple(r)[1:] for r in lake.batch_clean_lake(spark, f"{data_dir}/odd").collect()}


def test_serving_stream_restart_adds_nothing(spark, data_dir):
    folder = tempfile.mkdtemp(prefix="serving-")
    src = f"{data_dir}/sf0.001/pin_messages.[p]arquet"
    stream = spark.readStream.schema(ENVELOPE_SCHEMA).parquet(src)
    topic_jobs.clean_to_serving_stream(stream, f"{folder}/serving", f"{folder}/checkpoint")
    first = topic_jobs.read_serving(spark, f"{folder}/serving").count()
    stream = spark.readStream.schema(ENVELOPE_SCHEMA).parquet(src)
    topic_jobs.clean_to_serving_stream(stream, f"{folder}/serving", f"{folder}/checkpoint")
    assert topic_jobs.read_serving(spark, f"{folder}/serving").count() == first
    distinct = spark.read.parquet(f"{data_dir}/sf0.001/pin_messages.parquet").dropDuplicates(["topic", "partition", "offset"]).count()
    assert first == distinct


def test_empty_topic_gives_empty_serving_table(spark):
    folder = tempfile.mkdtemp(prefix="empty-")
    spark.createDataFrame([], ENVELOPE_SCHEMA).write.parquet(f"{folder}/topic")
    stream = spark.readStream.schema(ENVELOPE_SCHEMA).parquet(f"{folder}/topic")
    topic_jobs.clean_to_serving_stream(stream, f"{folder}/serving", f"{folder}/checkpoint")
    out = topic_jobs.read_serving(spark, f"{folder}/serving")
    assert out.count() == 0
    assert out.columns[:3] == ["partition", "offset", "unique_id"] and len(out.columns) == 13


def test_drain_then_clean_rerun_changes_nothing(spark, data_dir):
    folder = tempfile.mkdtemp(prefix="drain-")
    root = f"{data_dir}/sf0.001"
    lake_objects = spark.read.parquet(f"{root}/lake_objects.parquet")

    def run():
        stream = spark.readStream.schema(ENVELOPE_SCHEMA).parquet(f"{root}/pin_messages.[p]arquet")
        return sorted(map(tuple, topic_jobs.drain_then_clean_from(spark, stream, lake_objects, folder).collect()), key=str)

    first = run()
    assert run() == first
    untouched = {r.object_key: tuple(r) for r in lake.clean_lake_from(lake_objects).collect()}
    got = {r[0]: r for r in first}
    assert set(untouched) <= set(got)


def test_drain_reads_the_lake_once_and_landed_posts_win(spark):
    """A made-up lake with a version dated far ahead, an unreadable document and an object that is no post."""
    folder = tempfile.mkdtemp(prefix="drain-")
    post = lambda uid, title: json.dumps(dict.fromkeys(POST_FIELDS, "x") | {"unique_id": uid, "title": title, "index": 1, "downloaded": 1})
    at = dt.datetime(2026, 3, 2, 12)
    sent = [("a", "first", 0), ("a", "second", 1), ("a", "second", 1), ("new", "new", 2), ("bad", "repaired", 3)]
    topic_rows = [(None, post(u, t).encode(), "posts_raw", 0, o, at + dt.timedelta(minutes=o), 0) for u, t, o in sent]
    spark.createDataFrame([*topic_rows, (None, None, "posts_raw", 0, 4, at, 0)], ENVELOPE_SCHEMA).write.parquet(f"{folder}/topic")
    kept = [("a", post("a", "ahead"), 2999), ("b", post("b", "old"), 2024), ("b", post("b", "kept"), 2025), ("bad", "{", 2025), ("worse", "{", 2025)]
    versions = [(f"v{i}", f"events/event-{u}.json", at.replace(year=y), 1, body) for i, (u, body, y) in enumerate(kept)]
    versions.append(("v9", "notes.txt", at, 1, post("n", "stray")))
    read = spark.sparkContext.accumulator(0)
    counted = F.udf(lambda t: read.add(1) or t, "timestamp")
    objects = spark.createDataFrame(versions, LAKE_OBJECT_SCHEMA).withColumn("last_modified", counted("last_modified"))

    stream = spark.readStream.schema(ENVELOPE_SCHEMA).parquet(f"{folder}/topic")
    cleaned = topic_jobs.drain_then_clean_from(spark, stream, objects, f"{folder}/drain").collect()
    assert {(r.object_key, r.title) for r in cleaned} == {
        (f"events/event-{u}.json", t) for u, t in [("a", "second"), ("b", "kept"), ("new", "new"), ("bad", "repaired")]
    }
    assert len(cleaned) == 4 and read.value <= len(versions)


def test_agreement_check_reports_a_difference(spark):
    """A made-up post whose index is sent as text: the lake reads it as a number, the stream does not."""
    folder = tempfile.mkdtemp(prefix="agreement-")
    rows = []
    for offset, index in enumerate([7, "8"]):
        post = dict.fromkeys(POST_FIELDS, "x") | {"unique_id": f"u{offset}", "index": index, "downloaded": 1}
        at = dt.datetime(2026, 3, 2, 12, offset)
        rows.append((None, json.dumps(post).encode(), "posts_raw", 0, offset, at, 0))
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).write.parquet(f"{folder}/topic")
    found = topic_jobs.agreement_from(spark, f"{folder}/topic", folder).collect()
    assert [tuple(r) for r in found] == [("u1", "index_id", "8", None)]


def test_agreement_check_takes_times_from_the_served_rows(spark):
    """Made-up posts: redelivered copies, an older version at a later offset, and a message without an offset."""
    folder = tempfile.mkdtemp(prefix="agreement-")
    rows = []
    for offset, minute, uid, index in [(0, 9, "late", "1"), (1, 5, "late", 2), (1, 5, "late", 2), (2, 7, "tie", 3), (3, 7, "tie", "4"), (None, 8, "lost", 5)]:
        post = dict.fromkeys(POST_FIELDS, "x") | {"unique_id": uid, "index": index, "downloaded": 1}
        rows.append((None, json.dumps(post).encode(), "posts_raw", 0, offset, dt.datetime(2026, 3, 2, 12, minute), 0))
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).write.parquet(f"{folder}/topic")
    found = topic_jobs.agreement_from(spark, f"{folder}/topic", folder)
    assert not [f for f in found.inputFiles() if f"{folder}/topic/" in f]
    got = {tuple(r) for r in found.collect()}
    assert {r for r in got if r[0] != "lost"} == {("late", "index_id", "1", None), ("tie", "index_id", "4", None)}
    # The stream side does not count a message without a position, so all cells of its post differ.
    assert {r[1:] for r in got if r[0] == "lost"} >= {("index_id", "5", None), ("title", "x", None)}


def test_deep_pages_hold_the_same_rows(spark, data_dir, monkeypatch):
    page = lambda: sorted(source.page_source_rows(spark, f"{data_dir}/sf0.01", position=150, count=40).collect())
    shallow = page()
    monkeypatch.setattr(rows_module, "_SHALLOW_PAGE", 0)
    assert len(shallow) == 40 and page() == shallow
