"""Personal data in texts: strict patterns, extended by a skip-chain conditional random field.

Patterns find addresses, IP numbers, payment cards and phone numbers that are
written in full. The same number often comes back in another form that no
strict pattern can accept: without its plus sign, with other separators, or as
its last digits only. So every number and every word with an at sign becomes a
node of a random field over the labels none, email, ip, card and phone:

* its own shape speaks for a label;
* nodes that follow each other closely influence each other;
* nodes of a document that are equal, end in the same seven digits or name the
  same mailbox are linked however far apart they are, each to the next one like
  it, so that a number is labelled alike throughout the document.

All weights are learned together, from texts whose finds are repeated in looser
forms that keep their label, beside other numbers of the same looks that have
none. Loopy message passing settles the labels of a document. What a pattern
found keeps its label; other nodes are added when the field is sure and a chain
of links leads to such a find.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.llm.texts import map_texts

KINDS = ("email", "ip", "card", "phone")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# No match can begin inside a run of digits whose start failed, so none is tried there.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ANY = re.compile("[0-9@]")
#: A word with an at sign, or digits with at most two separators between them.
_NODE = re.compile(r"(?<!\S)[^\s@]*@\S*|[+(]*[0-9](?:[ ()./-]{0,2}[0-9])*")
_SURE = 0.9
#: Nodes with at most so many characters between them follow each other closely.
_NEAR = 12


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _luhn(digits: str) -> bool:
    doubled = (int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits)))
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of full matches, sorted; kind is an index into ``KINDS``, ends are exclusive."""
    found, after = [], 0
    at = text.find("@")
    while at >= 0:
        before = text[after:at]
        start = after + len(before.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append((start, 0, after := domain.end()))
        else:
            after = at + 1
        at = text.find("@", max(after, at + 1))
    found += [
        (m.start(), 1, m.end())
        for m in _IP.finditer(text)
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))
    ]
    for kind, pattern, low, high in ((2, _CARD, 12, 19), (3, _PHONE, 9, 15)):
        for m in pattern.finditer(text):
            digits = _digits(m[0])
            if low <= len(digits) <= high and (kind == 3 or _luhn(digits)):
                found.append((m.start(), kind, m.end()))
    return sorted(found)


FEATURES = 13


@dataclass
class _Nodes:
    """The nodes of one text and their links."""

    spans: list[tuple[int, int]]
    features: list[list[float]]
    labels: list[int]  # 0 where no pattern matched, else 1 + kind
    beside: list[tuple[int, int]]
    alike: list[tuple[int, int]]


def _nodes(text: str, strict: list[tuple[int, int, int]]) -> _Nodes:
    nodes = _Nodes([], [], [], [], [])
    last: dict[str, int] = {}
    at = 0
    for m in _NODE.finditer(text):
        word = m[0].strip(".,;:!?\"'<>")
        if not word:
            continue
        start = m.start() + m[0].index(word)
        end, i = start + len(word), len(nodes.spans)
        while at < len(strict) and strict[at][2] <= start:
            at += 1
        label = next((1 + kind for a, kind, b in strict[at : at + 4] if a < end and b > start), 0)
        digits, mail = _digits(word), "@" in word
        n = 0 if mail else len(digits)
        inner = text[start - 1 : start].isalpha() or text[end : end + 1].isalpha()  # part of a name or code
        nodes.features.append(
            [1, mail, inner, word[0] == "+", "(" in word, "-" in word, not mail and word.count(".") == 3]
            + [0 < n <= 6, 7 <= n <= 8, 9 <= n <= 11, 12 <= n <= 19, 12 <= n <= 19 and _luhn(digits), n > 19]
        )
        if nodes.spans and start - nodes.spans[-1][1] <= _NEAR:
            nodes.beside.append((i - 1, i))
        nodes.spans.append((start, end))
        nodes.labels.append(label)
        key = word.lower().partition("@")[0] + "@" if mail else digits[-7:] if n >= 7 else word
        if key in last:
            nodes.alike.append((last[key], i))
        last[key] = i
    return nodes


def _looser(word: str, kind: int) -> list[str]:
    """Other ways to write a find that no pattern accepts."""
    if KINDS[kind] == "email":
        name, _, domain = word.partition("@")
        return [f"{name}@{domain.partition('.')[0]}", f"{name.upper()}@"]
    digits = _digits(word)
    if KINDS[kind] == "ip":
        return [word.replace(".", "-")]
    if KINDS[kind] == "card":
        return ["/".join(digits[i : i + 4] for i in range(0, len(digits), 4)), digits[-8:]]
    return [digits, "0" + digits[2:], f"{digits[-7:-4]}-{digits[-4:]}", f"0{digits[2:5]}/{digits[5:]}"]


def _rewritten(text: str, most: int = 4) -> tuple[str, list[tuple[int, int, int]]]:
    """``text`` with up to ``most`` finds repeated behind it in looser forms, and where which label belongs.

    Beside each stands another number of the same form, its digits changed, which is nobody's.
    """
    strict = strict_spans(text)
    labels = [*strict]
    for turn, (start, kind, end) in enumerate(strict[:most]):
        forms = _looser(text[start:end], kind)
        form = forms[(start + turn) % len(forms)]
        other = re.sub("[0-9]", lambda m: str((int(m[0]) * 3 + start + m.start()) % 10), form)
        text += " and again "
        labels.append((len(text), kind, len(text) + len(form)))
        text += f"{form} while there are"
        text += f" {other} more" if kind else " others"
    return text, labels


@dataclass
class SkipChain:
    """Weights by feature and label, and the agreement of neighbouring and of similar words."""

    shape: np.ndarray
    beside: np.ndarray
    alike: np.ndarray

    def marginals(self, words: _Nodes, turns: int = 12) -> np.ndarray:
        """The probability of each label for each node, after loopy message passing."""
        own = np.array(words.features, dtype=float) @ self.shape
        known = np.array(words.labels)
        own[known > 0] = np.where(np.arange(own.shape[1]) == known[known > 0, None], 0.0, -30.0)
        pairs = np.array(words.beside + words.alike, dtype=np.int64).reshape(-1, 2)
        bond = np.concatenate([np.repeat(self.beside[None], len(words.beside), 0), np.repeat(self.alike[None], len(words.alike), 0)])
        source, target = np.r_[pairs[:, 0], pairs[:, 1]], np.r_[pairs[:, 1], pairs[:, 0]]
        bond = np.concatenate([bond, bond.transpose(0, 2, 1)])
        back = np.r_[len(pairs) : 2 * len(pairs), : len(pairs)]
        sent = np.zeros((len(source), own.shape[1]))
        for _ in range(turns if len(pairs) else 0):
            belief = own.copy()
            np.add.at(belief, target, sent)
            told = np.logaddexp.reduce((belief[source] - sent[back])[:, :, None] + bond, axis=1)
            sent = 0.5 * sent + 0.5 * (told - told.max(axis=1, keepdims=True))
        belief = own
        np.add.at(belief, target, sent)
        belief = np.exp(belief - belief.max(axis=1, keepdims=True))
        return belief / belief.sum(axis=1, keepdims=True)


def _learned(x: np.ndarray, y: np.ndarray, beside: np.ndarray, alike: np.ndarray, turns: int = 400) -> SkipChain:
    """Fit all potentials together: each label given its node's shape and the labels it is linked with."""
    labels = 1 + len(KINDS)
    truth = np.eye(labels)[y]
    shape, near, far = np.zeros((FEATURES, labels)), np.zeros((labels, labels)), np.zeros((labels, labels))
    before, after, linked = (np.zeros((len(x), labels)) for _ in range(3))
    np.add.at(before, beside[:, 1], truth[beside[:, 0]])
    np.add.at(after, beside[:, 0], truth[beside[:, 1]])
    np.add.at(linked, alike[:, 1], truth[alike[:, 0]])
    np.add.at(linked, alike[:, 0], truth[alike[:, 1]])
    for _ in range(turns if len(x) else 0):
        guess = x @ shape + before @ near + after @ near.T + linked @ far
        guess = np.exp(guess - guess.max(axis=1, keepdims=True))
        miss = (truth - guess / guess.sum(axis=1, keepdims=True)) / len(x)
        shape += 2 * x.T @ miss - 1e-4 * shape
        near += before.T @ miss + (after.T @ miss).T - 1e-4 * near
        both = linked.T @ miss  # the order of a link's ends means nothing
        far += both + both.T - 1e-4 * far
    return SkipChain(shape, near, far)


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = 2000) -> SkipChain:
    """Learn the field from at most ``sample`` different texts with digits or at signs, chosen by hash.

    Texts are chosen by their hashes and ids alone; only the chosen ones are fetched.
    """
    texts = docs.select(F.coalesce(F.col(id_col).cast("bigint"), F.lit(-1)).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    texts = texts.where(F.col("text").rlike("[0-9@]")).withColumn("hash", F.xxhash64("text"))
    # One row per different text; no more than ``sample`` of them are sent to all tasks.
    chosen = texts.groupBy("hash").agg(F.min("doc_id").alias("doc_id")).orderBy("hash").limit(sample)
    fetched = texts.join(F.broadcast(chosen), ["hash", "doc_id"]).dropDuplicates(["hash"])

    def run(batch: list[str | None]) -> dict:
        found = []
        for text in batch:
            longer, labels = _rewritten(text)
            found.append(_nodes(longer, sorted(labels)))
        link = lambda pairs: [i for pair in pairs for i in pair]
        return {
            "features": [link(n.features) for n in found],
            "labels": [n.labels for n in found],
            "beside": [link(n.beside) for n in found],
            "alike": [link(n.alike) for n in found],
        }

    rows = map_texts(fetched, run, "features array<float>, labels array<int>, beside array<int>, alike array<int>").collect()
    begins = np.cumsum([0, *(len(r["labels"]) for r in rows)])

    def pairs(name: str) -> np.ndarray:
        return np.concatenate([np.empty((0, 2), int), *(np.array(r[name], int).reshape(-1, 2) + b for r, b in zip(rows, begins))])

    x = np.array([v for r in rows for v in r["features"]], dtype=float).reshape(-1, FEATURES)
    y = np.array([v for r in rows for v in r["labels"]], dtype=int)
    return _learned(x, y, pairs("beside"), pairs("alike"))


def all_spans(text: str | None, model: SkipChain) -> list[tuple[int, int, int, bool]]:
    """(start, kind, end, strict) of all personal data in a text, sorted by start and kind."""
    if not text or not _ANY.search(text):
        return []
    strict = strict_spans(text)
    found = [(*s, True) for s in strict]
    if strict:  # without a find there is nothing to be consistent with
        words = _nodes(text, strict)
        sure = model.marginals(words)
        best = sure.argmax(axis=1)
        linked = {i for pair in _closed(words) for i in pair}
        for i, (start, end) in enumerate(words.spans):
            if not words.labels[i] and best[i] and sure[i, best[i]] >= _SURE and i in linked:
                found.append((start, int(best[i]) - 1, end, False))
    return sorted(found)


def _closed(words: _Nodes) -> list[tuple[int, int]]:
    """Links between similar words of which at least one, or one they lead to, was found by a pattern."""
    root = list(range(len(words.labels)))
    for a, b in words.alike:  # links lead from each word to the next one like it
        root[b] = root[a]
    known = {root[i] for i, label in enumerate(words.labels) if label}
    return [(a, b) for a, b in words.alike if root[a] in known]


def find_personal_data(
    docs: DataFrame, model: SkipChain, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(doc_id, spans), one row per row of ``docs``; spans holds (kind, start, end, strict) in order of the text.

    Positions count characters from 0, ends are exclusive. NULL and empty texts have no spans.
    """

    def run(texts: list[str | None]) -> dict:
        return {
            "spans": [
                [{"kind": KINDS[k], "start": a, "end": b, "strict": s} for a, k, b, s in all_spans(t, model)] for t in texts
            ]
        }

    return map_texts(docs, run, "spans array<struct<kind:string,start:bigint,end:bigint,strict:boolean>>", id_col, text_col)


def redact(docs: DataFrame, model: SkipChain, text_col: str = "text") -> DataFrame:
    """``docs`` with each piece of personal data replaced by its kind in brackets; all else stays."""

    @F.pandas_udf("string")
    def redacted(texts: pd.Series) -> pd.Series:
        def one(text: str | None) -> str | None:
            parts, at = [], 0
            for start, kind, end, _ in all_spans(text, model):
                if end > at:
                    parts += [text[at : max(at, start)], f"[{KINDS[kind]}]" if start >= at else ""]
                    at = end
            return "".join([*parts, text[at:]]) if parts else text

        return texts.map(one, na_action="ignore")

    return docs.withColumn(text_col, redacted(F.col(text_col)))
