"""Operators on small rows built here (made-up data), including odd rows and laws."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from postflow.operators.clean import clean_posts, nullify_placeholders
from postflow.operators import components
from postflow.operators.components import connected_components
from postflow.operators.latest import latest_by_key
from postflow.operators.rows import bernoulli_sample, page_rows, sample_with_replacement, with_positions
from postflow.operators.sequences import change_versions, prior_running_max


def test_nullify_placeholders_exact_only(spark):
    # Placeholders and near misses, made up for the test.
    rows = [
        ("No Title Data Available", "No description available", "User Info Error", "N,o, ,T,a,g,s, ,A,v,a,i,l,a,b,l,e", "Image src error."),
        ("no title data available", "User Info Error", "5k", "No Tags Available", "Image src error"),
        ("No Title Data Available ", "No description available yet", None, "", "x"),
        (None, "No description available Story format", "", "a", None),
    ]
    df = spark.createDataFrame(rows, "title string, description string, follower_count string, tag_list string, image_src string")
    once = nullify_placeholders(df)
    got = [tuple(r) for r in once.collect()]
    assert got[0] == (None, None, None, None, None)
    assert got[1] == rows[1]
    assert got[2] == rows[2]
    assert got[3] == (None, None, "", "a", None)
    assert sorted(map(str, nullify_placeholders(once).collect())) == sorted(map(str, once.collect()))


def test_clean_posts_modes_and_order(spark):
    df = spark.createDataFrame(
        [("c", 1, "u", "t", "d", "1.5k", "g", "image", "s", 1, "l")],
        "category string, index int, unique_id string, title string, description string, follower_count string, "
        "tag_list string, is_image_or_video string, image_src string, downloaded int, save_location string",
    )
    exact = clean_posts(df, "exact")
    assert exact.columns[:2] == ["unique_id", "index_id"] and exact.first().follower_count == 1500
    assert clean_posts(df, "compat").first().follower_count == 1
    assert clean_posts(df, "raw").first().follower_count == "1.5k"


def test_latest_by_key_is_order_free_and_idempotent(spark):
    t = dt.datetime(2026, 3, 2, 12, 0)
    # A key with a late message: higher offset, older time (made up).
    rows = [("a", t, 0, 1, "v1"), ("a", t + dt.timedelta(hours=1), 0, 2, "v2"), ("a", t - dt.timedelta(hours=5), 0, 3, "late"),
            ("b", t, 1, 1, "x"), ("b", t, 2, 1, "y"), ("b", t, 2, 1, "y")]
    df = spark.createDataFrame(rows, "k string, ts timestamp, p int, o int, v string")
    order = ["ts", "p", "o"]
    once = latest_by_key(df, ["k"], order)
    assert {r.k: r.v for r in once.collect()} == {"a": "v2", "b": "y"}
    again = latest_by_key(once, ["k"], order)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, once.collect()))
    shuffled = latest_by_key(df.repartition(5).orderBy(F.rand(3)), ["k"], order)
    assert sorted(map(tuple, shuffled.collect())) == sorted(map(tuple, once.collect()))


def test_positions_paging_and_draws(spark):
    df = spark.range(0, 1000, 3).withColumnRenamed("id", "index")
    numbered = with_positions(df, ["index"], partitions=7)
    assert sorted((r["position"], r["index"]) for r in numbered.collect()) == [(i, 3 * i) for i in range(334)]
    assert [r["index"] for r in page_rows(df, ["index"], 37, 2).collect()] == [111, 114]
    assert page_rows(df, ["index"], 400, 1).count() == 0
    deep = page_rows(df, ["index"], 200_000, 1)
    assert deep.count() == 0
    draws = sample_with_replacement(df, ["index"], seed=100, draws=50).collect()
    assert len(draws) == 50 and all(r["index"] == 3 * r["position"] for r in draws)


def test_bernoulli_sample_is_stable(spark):
    df = spark.range(20000).select(F.lit("t").alias("topic"), (F.col("id") % 3).cast("int").alias("partition"), F.col("id").alias("offset"))
    a = bernoulli_sample(df, 0.01, 7, ["topic", "partition", "offset"])
    b = bernoulli_sample(df.repartition(11), 0.01, 7, ["topic", "partition", "offset"])
    ka = sorted(r.offset for r in a.collect())
    assert ka == sorted(r.offset for r in b.collect())
    assert abs(len(ka) - 200) <= 4 * (0.0099 * 20000) ** 0.5 + 1


def test_prior_running_max_across_chunks(spark):
    t0 = dt.datetime(2026, 3, 2)
    times = [0, 5, 3, 9, 1, 10, 2]
    rows = [("t", 0, i, t0 + dt.timedelta(minutes=m)) for i, m in enumerate(times)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, ts timestamp")
    out = prior_running_max(df, ["topic", "partition"], "offset", "ts", chunk_size=2)
    got = {r.offset: r.prior_max for r in out.collect()}
    for i in range(len(times)):
        want = max(times[:i]) if i else None
        assert got[i] == (t0 + dt.timedelta(minutes=want) if want is not None else None)


def test_change_versions_across_chunks(spark):
    t0 = dt.datetime(2026, 3, 2)
    contents = ["a", "a", "b", "b", None, None, "a"]
    rows = [("k", t0 + dt.timedelta(hours=i), c) for i, c in enumerate(contents)]
    df = spark.createDataFrame(rows, "id string, ts timestamp, c string")
    chunk = F.floor(F.unix_seconds("ts") / 7200)
    out = change_versions(df, "id", ["ts"], F.struct("c"), chunk)
    got = [r.version for r in out.orderBy("ts").collect()]
    assert got == [1, 1, 2, 2, 3, 3, 4]


def test_long_chains_are_one_component(spark, monkeypatch):
    draw = random.Random(5)
    names = draw.sample(range(1000), 300)
    rounds = []
    stars = components._stars
    monkeypatch.setattr(components, "_stars", lambda links: rounds.append(1) or stars(links))
    links = spark.createDataFrame([(a, b) for a, b in zip(names, names[1:])] + [(5000, 5001), (1, 1), (2, None)], "a int, b int")
    found = {r["item"]: r["component"] for r in components.linked_components(links.coalesce(1), "a", "b").collect()}
    assert found == {n: min(names) for n in names} | {5000: 5000, 5001: 5000}
    assert len(rounds) <= 16


def test_connected_components_links_through_groups(spark):
    # Made-up memberships: a-b share g1, b-c share g2, d-e share g3, f alone.
    rows = [("a", "g1"), ("b", "g1"), ("b", "g2"), ("c", "g2"), ("d", "g3"), ("e", "g3"), ("f", "g4")]
    out = connected_components(spark.createDataFrame(rows, "item string, grp string"), "item", "grp")
    got = {r.item: (r.component, r.component_size) for r in out.collect()}
    assert got["c"] == ("a", 3) and got["a"] == ("a", 3) and got["e"] == ("d", 2) and got["f"] == ("f", 1)


def test_hot_split_join_equals_plain_join(spark):
    from postflow.operators.skew import hot_keys, hot_split_join

    # Made-up rows: key "hot" holds a third of all rows, one key is NULL.
    big = spark.createDataFrame(
        [("hot", i) for i in range(300)] + [(f"k{i % 200}", i) for i in range(600)] + [(None, 1)],
        "k string, v int",
    )
    small = spark.createDataFrame([("hot", "H"), ("k1", "A"), ("k7", "B"), ("zz", "C")], "k string, label string")
    assert [r.k for r in hot_keys(big, "k", max_hot_keys=10).collect()] == ["hot"]
    for how in ("inner", "left", "left_anti", "left_semi"):
        got = sorted(map(repr, hot_split_join(big, small, "k", how, max_hot_keys=10).collect()))
        want = sorted(map(repr, big.join(small, "k", how).collect()))
        assert got == want, how


def test_split_valid_partitions_the_input(spark):
    from postflow.operators.validate import split_valid

    # Made-up payloads: one valid post, one with a wrong type, one broken.
    good = (
        '{"category": "c", "index": 1, "unique_id": "u", "title": "t", "description": "d", "follower_count": "1k", '
        '"tag_list": "a", "is_image_or_video": "image", "image_src": "s", "downloaded": 0, "save_location": "/x"}'
    )
    rows = [(1, good), (2, good.replace('"index": 1', '"index": true')), (3, "{broken"), (4, None)]
    df = spark.createDataFrame(rows, "id int, body string")
    accepted, rejected = split_valid(df, "body", ["id"])
    assert [r.id for r in accepted.collect()] == [1]
    assert accepted.first().unique_id == "u"
    got = {r.id: r.reasons for r in rejected.collect()}
    assert got == {2: ["type:index"], 3: ["malformed"], 4: ["malformed"]}
