"""The dataset manifest against plain Python, on small tables with odd rows. All texts are made up."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from postflow.llm import merkle

SCHEMA = "doc_id bigint, text string, lang string, leaf string, path int, digest int"
FIELDS = ["doc_id", "lang", "text"]


def _h(*digests: str) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def _leaf(*values) -> str:
    return _h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _levels(nodes: list[str], arity: int) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        last = levels[-1]
        levels.append([_h(*last[i : i + arity]) for i in range(0, len(last), arity)])
    return levels


def _manifest(rows: list[tuple], arity: int) -> set[tuple]:
    """(doc_id, leaf, subroot, root, proof) of each row (doc_id, text, lang)."""
    groups: dict = {}
    for doc_id, text, lang in rows:
        groups.setdefault((lang is not None, lang or ""), []).append((doc_id is not None, doc_id or 0, _leaf(doc_id, lang, text), doc_id))
    trees = {g: _levels([leaf for _, _, leaf, _ in sorted(found)], arity) for g, found in groups.items()}
    order = sorted(trees, key=lambda g: (g[0], g[1].encode()))
    top = _levels([trees[g][-1][0] for g in order], arity)
    made = set()
    for at, g in enumerate(order):
        for i, (_, _, leaf, doc_id) in enumerate(sorted(groups[g])):
            others = []
            for levels, k in ((trees[g], i), (top, at)):
                for level in levels[:-1]:
                    run = range(k - k % arity, min(len(level), k - k % arity + arity))
                    others += [level[j] for j in run if j != k]
                    k //= arity
            made.add((doc_id, leaf, trees[g][-1][0], top[-1][0], _h(*others)))
    return made


def _found(made) -> set[tuple]:
    text = [F.lower(F.hex(c)) for c in ("leaf", "subroot", "root")]
    return {tuple(r) for r in made.select("doc_id", *text, F.sha2(F.lower(F.hex(merkle.proof(F.col("path")))), 256)).collect()}


ROWS = [(i, f"text {i}", "en") for i in range(37)] + [(i, "é" * i, "Ünd") for i in range(5)]
ODD = [(None, None, None), (None, "", None), (7, None, "en"), (7, "text 7", "en"), (-3, "alone", "de"), (9, "x" * 100_000, "")]


@pytest.mark.parametrize("arity", [2, 3])
def test_manifest_is_that_of_a_plain_tree(spark, arity):
    rows = ROWS + ODD
    docs = spark.createDataFrame([(*r, "clash", 1, 2) for r in rows], SCHEMA).repartition(5)
    made = merkle.manifest(docs, FIELDS, arity=arity)
    assert made.count() == len(rows)
    assert _found(made) == _manifest(rows, arity)


@pytest.mark.parametrize("rows", [[(1, "only", "en")], [(1, "a", "en"), (2, "b", "de")], [(1, "a", None), (2, "b", None)]])
def test_manifest_of_very_small_tables(spark, rows):
    docs = spark.createDataFrame([(*r, None, None, None) for r in rows], SCHEMA)
    assert _found(merkle.manifest(docs, FIELDS)) == _manifest(rows, 2)


def test_an_empty_table_has_no_rows(spark):
    assert merkle.manifest(spark.createDataFrame([], SCHEMA), FIELDS).collect() == []


def test_only_an_unchanged_row_folds_to_the_root(spark):
    docs = spark.createDataFrame([(*r, None, None, None) for r in ROWS], SCHEMA)
    changed = merkle.leaf_digest([F.col("doc_id"), F.col("lang"), F.concat("text", F.lit("."))])
    made = merkle.manifest(docs, FIELDS, carry={"changed": changed})
    same = made.select((merkle.folded(F.col("leaf"), F.col("path")) == F.col("root")).alias("own"),
                       (merkle.folded(F.col("changed"), F.col("path")) == F.col("root")).alias("other"))
    assert {tuple(r) for r in same.collect()} == {(True, False)}
