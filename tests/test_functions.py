"""Column functions on small rows built here (all values are made up for the tests)."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from postflow.functions.counts import parse_count_compat, parse_count_exact
from postflow.functions.encode import ascii_json, indented_json, indented_variant_object
from postflow.functions.payload import decode_post, parse_payload
from postflow.operators.validate import with_validation
from postflow.schema import POST_FIELDS

# (text, compat result, exact result)
COUNT_VECTORS = [
    ("25k", 25000, 25000),
    ("3M", 3000000, 3000000),
    ("0k", 0, 0),
    (" 5k", 5000, 5000),
    ("5k ", None, 5000),
    ("250", None, 250),
    ("1.5k", 1, 1500),
    ("1.2345k", 1, 1234),
    ("2147M", 2147000000, 2147000000),
    ("3000M", None, 3000000000),
    ("-2k", -2000, None),
    ("5K", None, None),
    ("5m", None, None),
    ("1kk", 1000000, None),
    ("k", 0, None),
    ("1,2k", None, None),
    ("7.k", 7, None),
    ("12 k", None, None),
    ("１２k", None, None),
    ("5k\u2028", None, None),
    ("\u20285k", None, None),
    ("5k\u0085", None, None),
    ("\u00855k", None, None),
    ("5\u2028k", None, None),
    ("5k\n", None, 5000),
    ("User Info Error", None, None),
    ("", None, None),
    (None, None, None),
]


def test_count_rules(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in COUNT_VECTORS], "t string")
    out = df.select("t", parse_count_compat(F.col("t")).alias("c"), parse_count_exact(F.col("t")).alias("e"))
    got = {r.t: (r.c, r.e) for r in out.collect()}
    for text, compat, exact in COUNT_VECTORS:
        assert got[text] == (compat, exact), text
    types = dict(out.dtypes)
    assert types["c"] == "int" and types["e"] == "bigint"


def _payload_rows(spark, payloads):
    df = spark.createDataFrame([(p,) for p in payloads], "p string")
    checked = with_validation(df, "p", ["p"])
    post = F.struct(*POST_FIELDS).alias("post")
    return checked.select(
        "p", decode_post(parse_payload(F.col("p"))).alias("d"), F.struct("accepted", "reasons", post).alias("c")
    ).collect()


def _valid(**changes):
    post = {
        "category": "travel",
        "index": 7,
        "unique_id": "u-1",
        "title": "Café ✨",
        "description": "No description available",
        "follower_count": "25k",
        "tag_list": "a,b",
        "is_image_or_video": "image",
        "image_src": "https://img.example.net/x.jpg",
        "downloaded": 1,
        "save_location": "/media/x",
    }
    post.update(changes)
    return {k: v for k, v in post.items() if v is not _DROP}


_DROP = object()


def test_decoding_and_validation_vectors(spark):
    # Made-up payloads, each a valid post with one thing changed.
    cases = {
        "valid": (json.dumps(_valid()), [], {"index": 7}),
        "extra": (json.dumps(_valid(extra=1)), [], {"index": 7}),
        "missing": (json.dumps(_valid(index=_DROP)), ["missing:index"], {"index": None}),
        "renamed": (json.dumps({**_valid(index=_DROP), "Index": 7}), ["missing:index"], {"index": None}),
        "null": (json.dumps(_valid(index=None)), ["null:index"], {"index": None}),
        "text": (json.dumps(_valid(index="7")), [], {"index": None}),
        "fraction": (json.dumps(_valid(index=1.5)), ["type:index"], {"index": None}),
        "boolean": (json.dumps(_valid(index=True)), ["type:index"], {"index": None}),
        "range": (json.dumps(_valid(index=3000000000)), ["range:index"], {"index": None}),
        "number_for_text": (json.dumps(_valid(follower_count=25)), ["type:follower_count"], {"follower_count": "25"}),
        "two": (json.dumps(_valid(title=None, downloaded="x")), ["null:title", "type:downloaded"], {"title": None}),
        "bad": ("{bad", ["malformed"], {"index": None}),
        "array": ("[1, 2]", ["not_object"], {"index": None}),
        "empty": ("", ["malformed"], {"index": None}),
    }
    rows = {r.p: r for r in _payload_rows(spark, [p for p, _, _ in cases.values()])}
    for name, (payload, reasons, decoded) in cases.items():
        row = rows[payload]
        assert row.c.reasons == sorted(reasons), name
        assert row.c.accepted == (not reasons), name
        for field, value in decoded.items():
            assert row.d[field] == value, (name, field)
    accepted_text = rows[cases["text"][0]].c
    assert accepted_text.post["index"] == 7
    assert rows[cases["valid"][0]].d["title"] == "Café ✨"


def test_null_payload_is_malformed(spark):
    (row,) = _payload_rows(spark, [None])
    assert row.c.reasons == ["malformed"]
    assert all(row.d[f] is None for f in POST_FIELDS)


def test_payloads_are_one_strict_json_value(spark):
    # Made-up payloads: a valid post followed by other text, and odd ways to write a number.
    good = json.dumps(_valid())
    malformed = [good + " xyz", good + "}", good + good, good + ",1", "", " ", good[:-1] + ', "title": "again"}']
    reasons = {p: ["malformed"] for p in malformed} | {f" {good}\n": []}
    reasons |= {json.dumps(_valid(index="7\n")): ["type:index"], json.dumps(_valid(index=1.0)): ["type:index"]}
    reasons |= {json.dumps(_valid(index=10**25)): ["range:index"], json.dumps(_valid(index="-7")): []}
    assert {r.p: r.c.reasons for r in _payload_rows(spark, list(reasons))} == reasons


def test_nested_values_are_written_in_ascii(spark):
    payload = json.dumps({"meta": {"x": 'é "q" \\ \n', "y": ["✨"]}, "n": 1}, ensure_ascii=False)
    df = spark.createDataFrame([(payload,)], "p string")
    doc = df.select(indented_variant_object(parse_payload(F.col("p"))).alias("doc")).first().doc
    assert doc.isascii() and json.loads(doc) == json.loads(payload)


def test_encodings_round_trip(spark):
    # A made-up post with non-ASCII text, an emoji above U+FFFF and a NULL.
    row = ("ct", 3, "u-é", "Smörgås 🌿", None, "1k", "a,b", "image", "s", 0, "/x")
    df = spark.createDataFrame([row], ", ".join(f"{f} {'int' if f in ('index', 'downloaded') else 'string'}" for f in POST_FIELDS))
    s = F.struct(*[F.col(f) for f in POST_FIELDS])
    out = df.select(ascii_json(s).alias("line"), indented_json(s).alias("doc")).first()
    assert out.line.isascii() and "\n" not in out.line
    assert json.loads(out.line) == dict(zip(POST_FIELDS, row))
    assert out.doc.isascii() and json.loads(out.doc) == dict(zip(POST_FIELDS, row))
    lines = out.doc.split("\n")
    assert lines[0] == "{" and lines[-1] == "}" and all(line.startswith('    "') for line in lines[1:-1])
    decoded = spark.createDataFrame([(out.line,)], "p string").select(decode_post(parse_payload(F.col("p"))).alias("d")).first().d
    assert decoded.asDict() == dict(zip(POST_FIELDS, row))


def test_indented_variant_object_keeps_every_key(spark):
    payload = '{"a": 1, "b": "x\\u00e9\\ud83c\\udf3f", "c": null, "d": [1, {"e": true}], "f": 1.5, "g": {}, "h": ["a, b: [c]"]}'
    doc = spark.createDataFrame([(payload,)], "p string").select(
        indented_variant_object(parse_payload(F.col("p"))).alias("d")
    ).first().d
    assert doc.isascii()
    assert json.loads(doc) == json.loads(payload)
    # Escapes may differ in the case of their digits only.
    assert doc.lower() == json.dumps(json.loads(payload), indent=4).lower()
