"""Laws the jobs promise: reruns, idempotence and exact round trips (on the odd tables and built rows)."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from postflow.functions.payload import decode_post, parse_payload
from postflow.operators.rows import where_computed
from postflow.plans import api, lake, posts, serving, source
from postflow.schema import ENVELOPE_SCHEMA, POST_FIELDS
from postflow.streaming import topic_jobs


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_upsert_twice_equals_once(spark, data_dir):
    folder = f"{data_dir}/odd"
    table = spark.read.parquet(f"{folder}/serving_posts.parquet")
    msgs = spark.read.parquet(f"{folder}/pin_messages.parquet")
    once = serving.upsert_latest_from(table, msgs)
    twice = serving.upsert_latest_from(once, msgs)
    assert _rows(once) == _rows(twice)
    touched = once.where(F.col("unique_id").isNotNull()).groupBy("unique_id").count()
    winners = set(r.unique_id for r in serving.upsert_latest_from(table.limit(0), msgs).collect())
    assert all(r["count"] == 1 for r in touched.where(F.col("unique_id").isin(list(winners))).collect())


def test_partitioned_rewrite_replaces(spark, data_dir):
    path = f"{tempfile.mkdtemp(prefix='parts-')}/posts"
    cleaned = lake.batch_clean_lake(spark, f"{data_dir}/odd")
    posts.write_partitioned(cleaned, path, "category")
    posts.write_partitioned(cleaned, path, "category")
    back = spark.read.schema(lake.CLEANED_LAKE_SCHEMA).parquet(path)
    assert back.count() == cleaned.count()
    assert any(d.startswith("category_key=") for d in os.listdir(path))


def test_partitioned_table_keeps_every_category(spark):
    path = f"{tempfile.mkdtemp(prefix='parts-')}/posts"
    rows = [("", 1), (None, 2), ("travel", 3), ("none", 4), ("a=b/c", 5)]
    posts.write_partitioned(spark.createDataFrame(rows, "category string, n int"), path, "category")
    assert {tuple(r) for r in spark.read.parquet(path).select("category", "n").collect()} == set(rows)


def test_raw_landing_rerun_adds_nothing(spark, data_dir):
    folder = tempfile.mkdtemp(prefix="raw-")
    src = f"{data_dir}/odd/pin_messages.[p]arquet"
    for _ in range(2):
        stream = spark.readStream.schema(ENVELOPE_SCHEMA).parquet(src)
        topic_jobs.land_raw_stream(stream, f"{folder}/raw", f"{folder}/checkpoint")
    landed = topic_jobs.read_landed(spark, f"{folder}/raw")
    distinct = spark.read.parquet(f"{data_dir}/odd/pin_messages.parquet").dropDuplicates(["topic", "partition", "offset"])
    assert landed.count() == distinct.count()
    assert landed.dropDuplicates(["topic", "partition", "offset"]).count() == landed.count()
    assert any(d.startswith("ingest_date=") for d in os.listdir(f"{folder}/raw"))


def test_published_values_decode_to_the_posts(spark, data_dir):
    folder = f"{data_dir}/odd"
    published = source.topic_messages_from(spark.read.parquet(f"{folder}/pin_source.parquet"))
    src = {r["index"]: r for r in spark.read.parquet(f"{folder}/pin_source.parquet").collect()}
    decoded = published.select("index", "key", decode_post(parse_payload(F.col("value"))).alias("d"), "value")
    rows = decoded.collect()
    assert rows
    for r in rows:
        assert bytes(r.value).isascii()
        assert bytes(r.key).decode("utf-8") == src[r["index"]]["unique_id"]
        assert r.d.asDict() == {f: src[r["index"]][f] for f in POST_FIELDS}
    complete = [r for r in src.values() if all(r[f] is not None for f in POST_FIELDS)]
    assert len(rows) == len(complete)


def test_api_messages_decode_to_the_validated_fields(spark, data_dir):
    checked = api.validate_requests_from(spark.read.parquet(f"{data_dir}/odd/api_requests.parquet"))
    published = api.accepted_messages_from(checked)
    accepted = where_computed(checked, F.col("accepted"))
    joined = published.join(accepted, "request_id")
    out = joined.select(decode_post(parse_payload(F.col("value"))).alias("d"), *POST_FIELDS).collect()
    assert len(out) == accepted.count()
    for r in out:
        assert r.d.asDict() == {f: r[f] for f in POST_FIELDS}


def test_keyed_table_compaction_keeps_the_content(spark):
    from pyspark.sql import types as T

    from postflow.streaming.sinks import compact_keyed, epoch_writer, read_keyed

    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])
    path = f"{tempfile.mkdtemp(prefix='keyed-')}/state"
    write = epoch_writer(path)
    # Made-up updates: each epoch carries the new value of the keys it touched.
    updates = [[("a", 1), ("b", 1)], [("a", 2)], [("c", 1), ("b", 3)]]
    for epoch, rows in enumerate(updates):
        write(spark.createDataFrame(rows, schema), epoch)
    before = _rows(read_keyed(spark, path, ["k"], schema))
    assert before == [("a", 2), ("b", 3), ("c", 1)]
    assert compact_keyed(spark, path, ["k"], schema) == 2
    assert _rows(read_keyed(spark, path, ["k"], schema)) == before
    write(spark.createDataFrame([("a", 5)], schema), 3)
    assert _rows(read_keyed(spark, path, ["k"], schema)) == [("a", 5), ("b", 3), ("c", 1)]
    assert compact_keyed(spark, path, ["k"], schema) == 3
    assert compact_keyed(spark, path, ["k"], schema) == 3
    assert _rows(read_keyed(spark, path, ["k"], schema)) == [("a", 5), ("b", 3), ("c", 1)]
