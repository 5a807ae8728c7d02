"""Property tests: column rules against plain-Python statements of the same rules.

Every example is a batch of generated values checked in one Spark job.
"""

from __future__ import annotations

import decimal
import json
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postflow.functions.counts import parse_count_compat, parse_count_exact
from postflow.functions.encode import ascii_json, indented_json
from postflow.functions.payload import decode_post, parse_payload
from postflow.operators.clean import nullify_placeholders
from postflow.schema import PLACEHOLDERS, POST_FIELDS

_BLANK = "[ \t]*"
INT32 = (-(2**31), 2**31 - 1)
INT64 = (-(2**63), 2**63 - 1)


def exact_rule(s):
    if s is None:
        return None
    m = re.fullmatch(_BLANK + r"([0-9]+)(?:\.([0-9]+))?([kM]?)" + _BLANK, s)
    if not m:
        return None
    number = decimal.Decimal(m.group(1) + "." + (m.group(2) or "0"))
    value = int((number * {"k": 1000, "M": 1000000, "": 1}[m.group(3)]).to_integral_value(rounding=decimal.ROUND_FLOOR))
    return value if INT64[0] <= value <= INT64[1] else None


def compat_rule(s):
    if s is None:
        return None
    if s.endswith("k"):
        e = s.replace("k", "000")
    elif s.endswith("M"):
        e = s.replace("M", "000000")
    else:
        return None
    m = re.fullmatch(_BLANK + r"([+-]?)([0-9]+)(?:\.[0-9]+)?" + _BLANK, e)
    if not m:
        return None
    value = int(("-" if m.group(1) == "-" else "") + m.group(2))
    return value if INT32[0] <= value <= INT32[1] else None


count_text = st.one_of(
    st.none(),
    st.text(alphabet=list("0123456789.kMKm -+,\t１"), max_size=12),
    st.builds(
        lambda a, b, c, d, e: f"{a}{b}{c}{d}{e}",
        st.sampled_from(["", " ", "\t"]),
        st.integers(min_value=0, max_value=10**20).map(str),
        st.sampled_from(["", ".5", ".25", ".999999999", ".0001", "."]),
        st.sampled_from(["", "k", "M", "kk", "K"]),
        st.sampled_from(["", " "]),
    ),
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(count_text, min_size=20, max_size=80))
def test_count_rules_match_their_statements(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    rows = df.select("t", parse_count_exact("t").alias("e"), parse_count_compat("t").alias("c")).collect()
    for r in rows:
        assert r.e == exact_rule(r.t), r.t
        assert r.c == compat_rule(r.t), r.t


# Any text without lone surrogates, including quotes, backslashes, controls and emoji.
field_text = st.one_of(st.none(), st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=30))
post = st.fixed_dictionaries(
    {
        f: (st.one_of(st.none(), st.integers(min_value=INT32[0], max_value=INT32[1])) if f in ("index", "downloaded") else field_text)
        for f in POST_FIELDS
    }
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(posts=st.lists(post, min_size=5, max_size=40))
def test_encoding_then_decoding_gives_the_post_back(spark, posts):
    schema = ", ".join(f"{f} {'int' if f in ('index', 'downloaded') else 'string'}" for f in POST_FIELDS)
    df = spark.createDataFrame([tuple(p[f] for f in POST_FIELDS) for p in posts], schema)
    s = F.struct(*[F.col(f) for f in POST_FIELDS])
    enc = df.select(s.alias("orig"), ascii_json(s).alias("line"), indented_json(s).alias("doc"))
    out = enc.select(
        "orig", "line", "doc",
        decode_post(parse_payload(F.col("line"))).alias("from_line"),
        decode_post(parse_payload(F.col("doc"))).alias("from_doc"),
    ).collect()
    for r in out:
        assert r.line.isascii() and "\n" not in r.line
        assert r.doc.isascii()
        assert r.from_line == r.orig
        assert r.from_doc == r.orig
        assert json.loads(r.doc) == r.orig.asDict()


placeholder_or_text = st.one_of(
    st.none(),
    st.sampled_from([p for ps in PLACEHOLDERS.values() for p in ps] + ["", "User Info Error ", "no title data available"]),
    st.text(max_size=10),
)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(*[placeholder_or_text] * 5), min_size=5, max_size=40))
def test_nullify_is_exact_and_idempotent(spark, rows):
    cols = ["title", "description", "follower_count", "tag_list", "image_src"]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    once = nullify_placeholders(df)
    got = once.collect()
    assert len(got) == len(rows)
    for before, after in zip(rows, got):
        for c, b, a in zip(cols, before, after):
            assert a == (None if b in PLACEHOLDERS[c] else b)
    assert [tuple(r) for r in nullify_placeholders(once).collect()] == [tuple(r) for r in got]
