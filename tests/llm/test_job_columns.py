"""The corpus jobs' own columns, digests included, against plain Python over whole small tables."""

from __future__ import annotations

import hashlib
import re

import pytest

from postflow.llm import jobs

_KINDS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir) -> str:
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def texts(spark, folder) -> list[tuple]:
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    return [(r.doc_id, r.text or "") for r in rows]


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _holds(kind: str, found: str) -> bool:
    digits = [int(c) for c in found if c.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in found.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_personal_data_columns(spark, folder, texts):
    want = []
    for doc_id, text in texts:
        found = [(m.start(), k, m.end()) for k, p in enumerate(_KINDS.values()) for m in re.finditer(p, text)]
        held = sorted((s, k, e) for s, k, e in found if _holds(list(_KINDS)[k], text[s:e]))
        spans = [f"{list(_KINDS)[k]}:{s}:{e}" for s, k, e in held]
        want.append((doc_id, *(sum(k == i for _, k, _ in held) for i in range(4)), _sha(",".join(spans)), set(spans)))
    got = {r.doc_id: r for r in jobs.personal_data_spans(spark, folder).collect()}
    assert len(got) == len(want) and sum(sum(w[1:5]) for w in want)
    for doc_id, *counts, digest, spans in want:
        r = got[doc_id]
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == counts and r.base_sha256 == digest
        assert spans <= set(r.spans.split(","))


def test_repeated_passage_columns(spark, folder, texts):
    words = {doc_id: re.findall(r"[^\x20\x09-\x0D]+", text) for doc_id, text in texts}
    first: dict[tuple, int] = {}
    for doc_id in sorted(words):
        for at in range(len(words[doc_id]) - 12):
            first.setdefault(tuple(words[doc_id][at : at + 13]), doc_id)
    want = set()
    for doc_id, own in words.items():
        gone = {at + k for at in range(len(own) - 12) if first[tuple(own[at : at + 13])] < doc_id for k in range(13)}
        want.add((doc_id, len(own), len(gone), _sha(" ".join(w for i, w in enumerate(own) if i not in gone))))
    assert {tuple(r) for r in jobs.repeated_passages(spark, folder).collect()} == want
