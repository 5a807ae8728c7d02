"""The corpus pipeline on small tables with odd rows. All texts, addresses and labels are made up."""

from __future__ import annotations

import random
import tempfile

import pytest

import corpus_pipeline

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, component_id string, score string, bits string"
GOOD = "the river runs past old stone houses where people talk about weather bread music and long slow winters".split()


def _texts() -> dict[int, str]:
    draw = random.Random(2)
    good = lambda n: " ".join(draw.choice(GOOD) + draw.choice("abcdefgh") for _ in range(n)) + "."
    bad = lambda n: " ".join(draw.choice(["BUY $$$", "WIN!!!", "###", "CLICK | HERE"]) for _ in range(n))
    texts = {i: good(80) for i in range(60)} | {100 + i: bad(60) for i in range(60)}
    passage = good(60)
    texts |= {i: f"{good(40)} {passage} {good(40)}" for i in (200, 201)}
    texts |= {300: texts[5], 301: texts[5], 400: f"{good(70)} write to some.body@example.com today"}
    return texts | {500: good(30_000)}


@pytest.fixture(scope="module")
def folder(spark):
    """A table folder with repeated rows, rows without id or text, and columns named like the operators' own."""
    at = tempfile.mkdtemp(prefix="corpus-")
    rows = [(i, t, "en", None, len(t), "c", "s", "b") for i, t in _texts().items()]
    rows += [rows[0], rows[0], (None, _texts()[7] + " again", None, None, None, None, None, None)]
    rows += [(600, None, None, None, None, None, None, None), (601, "", "en", "x", 0, None, None, None)]
    spark.createDataFrame(rows, DOCS).repartition(4).write.parquet(f"{at}/documents.parquet")
    labels = [(i, int(i < 100 or i >= 200)) for i in _texts()] + [(7000, 1), (None, 0), (601, None)]
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(f"{at}/labels.parquet")
    return at


def test_each_stage_takes_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    texts, seen = _texts(), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        at = f"{folder}/{len(seen)}"
        stage(spark, docs, folder).write.parquet(at)
        docs = spark.read.parquet(at)
        assert docs.columns == [c.split()[0] for c in DOCS.split(", ")], name
        seen.append([(r["doc_id"], r["text"]) for r in docs.collect()])
    good, single, cut, clean = seen
    ids = {i for i, _ in good}
    assert ids.isdisjoint(range(100, 160)) and set(range(60)) | {200, 201, 300, 301, 400, 500, None} <= ids
    ids = [i for i, _ in single]
    assert len(ids) == len(set(ids)) and {300, 301}.isdisjoint(ids) and set(range(60)) | {200, 201, 400, 500, None} <= set(ids)
    assert dict(cut)[200] == texts[200] and len(dict(cut)[201].split()) == 80
    assert dict(clean)[400] == texts[400].replace("some.body@example.com", "[email]") and dict(clean)[500] == texts[500]


def test_run_packs_what_was_kept(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    assert {r["doc_id"] for r in rows} >= {*range(60), 200, 201, 400, 500, None}
    assert max(r["offset"] + r["length"] for r in rows) <= 1024


def test_empty_tables(spark, folder):
    at = tempfile.mkdtemp(prefix="corpus-")
    for table in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{table}.parquet").limit(0).write.parquet(f"{at}/{table}.parquet")
    assert corpus_pipeline.run(spark, at).collect() == []
