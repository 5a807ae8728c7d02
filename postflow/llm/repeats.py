"""Removal of passages that an earlier document already holds.

The corpus is read as a de Bruijn graph of words: every window of ``window``
consecutive words is an edge, and documents are walks along edges. An edge that
several documents walk is a repeat. Edges next to each other in a document that
are both repeats belong to one path, so each document's repeats compact into a
few maximal paths, given by the positions of their first and last words. Words
on a path go, unless no smaller document walks its edges.

Edges are compared between ranges of documents (see ``ranges``): as ranges are
ordered, it is enough to know which ranges hold an edge. Each range lists its
different edges once, as sorted 64-bit hashes stored by their differences, and
edge tasks, each responsible for a share of the hash space, answer which of
them an earlier range holds, and which is the last one before it that does. An
edge that a third of the corpus shares thus occurs once per range, not once per
document.

Hashes only propose. A range joins its proposed edges into paths that lead
through one document and to one source range, and sends their words there. The
source looks up where its own documents hold a path's first edge and compares
word by word from there on; where the path branches off, it looks up the next
edge. Edges that fail are struck off before anything is removed. As each range
asks the last holder before it, no source is asked for an edge more than once.
Repeats within a range are found where its documents are.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.llm.ranges import in_ranges, range_bounds
from postflow.llm.texts import run_hashes

_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def _pack(edges: np.ndarray) -> bytes:
    """Sorted hashes as compressed differences, byte by byte of all."""
    steps = np.diff(edges, prepend=np.uint64(0))
    return zstandard.compress(steps.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpack(packed: bytes) -> np.ndarray:
    steps = np.frombuffer(zstandard.decompress(packed), dtype=np.uint8).reshape(8, -1).T
    return np.cumsum(np.ascontiguousarray(steps).view(np.uint64).ravel(), dtype=np.uint64)


def _pack_spans(spans: np.ndarray) -> bytes:
    return zstandard.compress(spans.astype(np.int32).tobytes(), 1)


def _raw(texts: pa.ChunkedArray) -> list[bytes]:
    return [t or b"" for t in texts.cast(pa.binary()).to_pylist()]


def _different(edges: np.ndarray) -> np.ndarray:
    """Each edge once, sorted."""
    edges = np.sort(edges)
    return edges[np.r_[True, edges[1:] != edges[:-1]][: len(edges)]]


def _found(known: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of edges that are among the ``known`` sorted ones, and where there."""
    order = np.argsort(edges)  # looked up in order, which is several times quicker
    ordered = edges[order]
    at = np.minimum(np.searchsorted(known, ordered), len(known) - 1)
    held = known[at] == ordered
    here = order[held]
    back = np.argsort(here)
    return here[back], at[held][back]


def _agreeing(a: list[bytes], i: int, b: list[bytes], j: int) -> int:
    """How many words of ``a`` from i on equal those of ``b`` from j on."""
    n, step = 0, 32
    while True:
        x, y = a[i + n : i + n + step], b[j + n : j + n + step]
        if x != y or not x:
            return n + next((k for k, (p, q) in enumerate(zip(x, y)) if p != q), min(len(x), len(y)))
        n, step = n + step, 2 * step


class _Words(dict):
    """The words of texts by number, split when they are first asked for."""

    def __init__(self, texts: list[bytes]) -> None:
        super().__init__()
        self._texts = texts

    def __missing__(self, i: int) -> list[bytes]:
        made = self[i] = self._texts[i].split()
        return made


def differing_edges(
    asked: list[bytes], edges: np.ndarray, words: Mapping[int, list[bytes]], known: np.ndarray, window: int
) -> list[int]:
    """Positions of the asked path's edges that the source's ``words`` do not hold where their hashes lead.

    ``known`` has (hash, document, first word) of each of the source's edges, sorted.
    """
    wrong, at = [], 0
    places = np.minimum(np.searchsorted(known["edge"], edges), len(known) - 1)
    while at < len(edges):
        _, doc, start = known[places[at]].item()
        same = _agreeing(words[doc], start, asked, at)
        if same < window:
            wrong.append(at)
        at += max(1, same - window + 1)
    return wrong


def held_within(texts: list[bytes], edges: list[np.ndarray], keys: np.ndarray, window: int) -> np.ndarray:
    """For the edges of all texts, whether a text with a smaller key has the same words.

    ``keys`` has the key of each edge's text. Equal hashes propose; the words
    at the source's place decide.
    """
    every = np.concatenate([np.empty(0, np.uint64), *edges])
    # The first in order of hash and key is the source of its hash.
    order = np.lexsort((keys, every))
    ordered = every[order]
    first = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]][: len(ordered)])
    least = np.repeat(keys[order][first], np.diff(np.r_[first, len(ordered)]))
    repeated = np.zeros(len(every), dtype=bool)
    repeated[order] = least < keys[order]
    if not repeated.any():
        return repeated
    known = np.empty(len(first), dtype=[("edge", np.uint64), ("doc", np.int32), ("start", np.int32)])
    known["edge"] = ordered[first]
    known["doc"] = np.repeat(np.arange(len(edges)), [len(e) for e in edges])[order[first]]
    known["start"] = np.concatenate([np.arange(len(e)) for e in edges])[order[first]]
    words, begins = _Words(texts), 0
    for i, own in enumerate(edges):
        here = np.flatnonzero(repeated[begins : begins + len(own)])
        stops = np.flatnonzero(np.diff(here) > 1)
        for a, b in zip(here[np.r_[0, stops + 1]].tolist(), here[np.r_[stops, -1]].tolist()) if len(here) else ():
            wrong = differing_edges(words[i][a : b + window], own[a : b + 1], words, known, window)
            repeated[[begins + a + w for w in wrong]] = False
        begins += len(own)
    return repeated


def _paths(repeated: np.ndarray, window: int) -> list[tuple[int, int]]:
    """(first word, end) of the maximal paths made of the given edges, by position; touching paths are one."""
    if not len(repeated):
        return []
    gaps = np.flatnonzero(np.diff(repeated) > window)
    return list(zip(repeated[np.r_[0, gaps + 1]].tolist(), (repeated[np.r_[gaps, -1]] + window).tolist()))


def _cut(text: bytes | None, paths: list[tuple[int, int]]) -> bytes | None:
    """A text without the words of the paths and the white space after each."""
    if not paths:
        return text
    starts = [m.start() for m in _WORD.finditer(text)] + [len(text)]
    parts, at = [], 0
    for start, end in paths:
        parts.append(text[at : starts[start]])
        at = starts[end]
    return b"".join([*parts, text[at:]])


def remove_repeats(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = 13,
    layout: bool = False,
    carry: list[str] | None = None,
) -> DataFrame:
    """(doc_id, n_words, n_removed, kept, paths[, carried]), one row per row of ``docs``.

    Words are what stands between ASCII white space. A word is removed if it
    lies in a run of ``window`` words that also starts in a document with a
    smaller id; runs are judged on the texts as given. ``kept`` holds the other
    words joined by single spaces, ``paths`` the removed (first, end) positions.
    With ``layout`` the kept words keep the white space after them, and ``carry``
    names columns that are returned in one struct.
    NULL and short texts keep all words. Rows that repeat an id do not affect
    each other, and a NULL id orders before every number.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = in_ranges(docs, id_col, text_col, range_bounds(docs, id_col), carry)

    def list_edges(rows: pa.Table) -> pa.Table:
        found = _different(np.concatenate(run_hashes(_raw(rows["text"]), window)))
        starts = [-(-(i << 64) // parts) for i in range(parts)]
        cuts = np.searchsorted(found, np.array(starts, dtype=np.uint64)).tolist() + [len(found)]
        own = [(i, _pack(found[a:b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
        return pa.table(
            {
                "part": pa.array([i for i, _ in own], pa.int32()),
                "span": pa.array([rows["span"][0].as_py()] * len(own), pa.int32()),
                "edges": pa.array([e for _, e in own], pa.binary()),
            }
        )

    def held_earlier(rows: pa.Table) -> pa.Table:
        lists = sorted(zip(rows["span"].to_pylist(), rows["edges"].to_pylist()))
        unpacked = [_unpack(e) for _, e in lists]
        edges = np.concatenate(unpacked)
        order = np.argsort(edges, kind="stable")
        ordered = edges[order]
        again = np.zeros(len(edges), dtype=bool)
        again[order[1:]] = ordered[1:] == ordered[:-1]
        spans = np.repeat(np.array([s for s, _ in lists], dtype=np.int32), [len(e) for e in unpacked])
        holder = np.zeros(len(edges), dtype=np.int32)
        holder[order[1:]] = spans[order[:-1]]
        ends = np.cumsum([len(e) for e in unpacked])[:-1]
        found = [
            (span, _pack(e[flags]), _pack_spans(held[flags]))
            for (span, _), e, flags, held in zip(lists, unpacked, np.split(again, ends), np.split(holder, ends))
            if flags.any()
        ]
        return pa.table(
            {
                "span": pa.array([s for s, _, _ in found], pa.int32()),
                "edges": pa.array([e for _, e, _ in found], pa.binary()),
                "holders": pa.array([h for _, _, h in found], pa.binary()),
            }
        )

    def ask(rows: pa.Table, earlier: pa.Table) -> pa.Table:
        """The words of the proposed paths, by the range that should hold them."""
        asked: dict[int, list[bytes]] = {}
        if rows.num_rows and earlier.num_rows:
            known = np.concatenate([_unpack(e) for e in earlier["edges"].to_pylist()])
            holders = [np.frombuffer(zstandard.decompress(h), np.int32) for h in earlier["holders"].to_pylist()]
            order = np.argsort(known)
            known, holder = known[order], np.concatenate(holders)[order]
            new = np.ones(len(known), dtype=bool)  # each edge is asked for where it occurs first
            texts = _raw(rows["text"])
            edges = run_hashes(texts, window)
            here, at = _found(known, np.concatenate(edges))
            ends = np.cumsum([len(e) for e in edges])
            cuts = np.searchsorted(here, ends)
            for text, first, a, b in zip(texts, ends - [len(e) for e in edges], np.r_[0, cuts[:-1]], cuts):
                fresh = np.flatnonzero(new[at[a:b]]) + a
                if not len(fresh):
                    continue
                new[at[fresh]] = False
                words, source, found = text.split(), holder[at[fresh]], here[fresh] - first
                stops = np.flatnonzero((np.diff(found) > 1) | (np.diff(source) != 0))
                for i, j in zip(np.r_[0, stops + 1].tolist(), np.r_[stops, len(found) - 1].tolist()):
                    asked.setdefault(int(source[i]), []).append(b" ".join(words[found[i] : found[j] + window]))
        return pa.table(
            {
                "holder": pa.array(list(asked), pa.int32()),
                "span": pa.array([rows["span"][0].as_py()] * len(asked), pa.int32()),
                "asked": pa.array([zstandard.compress(b"\n".join(a), 1) for a in asked.values()], pa.binary()),
            }
        )

    def refute(rows: pa.Table, questions: pa.Table) -> pa.Table:
        """The edges whose words this range does not hold after all, by the range that asked."""
        found: list[tuple[int, bytes]] = []
        if rows.num_rows and questions.num_rows:
            texts = _raw(rows["text"])
            edges, words = run_hashes(texts, window), _Words(texts)
            known = np.empty(sum(map(len, edges)), dtype=[("edge", np.uint64), ("doc", np.int32), ("start", np.int32)])
            every = np.concatenate(edges)
            order = np.argsort(every)
            known["edge"] = every[order]
            known["doc"] = np.repeat(np.arange(len(edges)), [len(e) for e in edges])[order]
            known["start"] = np.concatenate([np.arange(len(e)) for e in edges])[order]
            for span, packed in zip(questions["span"].to_pylist(), questions["asked"]):
                wrong = []
                paths = zstandard.decompress(packed.as_py()).split(b"\n")
                for path, hashes in zip(paths, run_hashes(paths, window)):
                    asked = path.split(b" ")
                    wrong += hashes[differing_edges(asked, hashes, words, known, window)].tolist()
                if wrong:
                    found.append((span, _pack(np.unique(np.array(wrong, dtype=np.uint64)))))
        return pa.table(
            {"span": pa.array([s for s, _ in found], pa.int32()), "edges": pa.array([e for _, e in found], pa.binary())}
        )

    def remove(rows: pa.Table, earlier: pa.Table) -> pa.Table:
        texts = rows["text"].cast(pa.binary()).to_pylist()
        edges = run_hashes([t or b"" for t in texts], window)
        every = np.concatenate([np.empty(0, np.uint64), *edges])
        keys = np.repeat(rows["key"].to_numpy(), [len(e) for e in edges])
        repeated = held_within([t or b"" for t in texts], edges, keys, window)
        held, struck = ([np.empty(0, np.uint64)] for _ in range(2))
        for packed, wrong in zip(earlier["edges"].to_pylist(), earlier["refuted"].to_pylist()):
            (struck if wrong else held).append(_unpack(packed))
        known = np.sort(np.concatenate(held))
        if len(struck) > 1:
            known = np.setdiff1d(known, np.concatenate(struck))
        if len(known):
            order = np.argsort(every)  # looked up in order, which is several times quicker
            at = np.minimum(np.searchsorted(known, every[order]), len(known) - 1)
            repeated[order] |= known[at] == every[order]
        made: dict[str, list] = {"n_words": [], "n_removed": [], "kept": [], "paths": []}
        flags = np.split(repeated, np.cumsum([len(e) for e in edges])[:-1]) if edges else []
        for text, flag in zip(texts, flags):
            words = (text or b"").split()
            paths = _paths(np.flatnonzero(flag), window)
            kept, at = [], 0
            for start, end in paths:
                kept += words[at:start]
                at = end
            kept += words[at:]
            made["n_words"].append(len(words))
            made["n_removed"].append(len(words) - len(kept))
            made["kept"].append(_cut(text, paths) if layout else b" ".join(kept))
            made["paths"].append([{"start": a, "end": b} for a, b in paths])
        return pa.table(
            {
                "doc_id": rows["doc_id"],
                "n_words": pa.array(made["n_words"], pa.int64()),
                "n_removed": pa.array(made["n_removed"], pa.int64()),
                "kept": pa.array(made["kept"], pa.binary()).cast(pa.string()),
                "paths": pa.array(made["paths"], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
            }
            | ({"carried": rows["carried"]} if carry else {})
        )

    listed = dealt.groupBy("span").applyInArrow(list_edges, "part int, span int, edges binary")
    earlier = listed.groupBy("part").applyInArrow(held_earlier, "span int, edges binary, holders binary")
    by_range = dealt.groupBy("span")
    asked = by_range.cogroup(earlier.groupBy("span")).applyInArrow(ask, "holder int, span int, asked binary")
    refuted = by_range.cogroup(asked.groupBy("holder")).applyInArrow(refute, "span int, edges binary")
    checked = earlier.select("span", "edges", F.lit(False).alias("refuted")).unionByName(
        refuted.withColumn("refuted", F.lit(True))
    )
    columns = "doc_id bigint, n_words bigint, n_removed bigint, kept string, paths array<struct<start:bigint,end:bigint>>"
    if carry:
        columns += f", carried {dict(dealt.dtypes)['carried']}"
    return by_range.cogroup(checked.groupBy("span")).applyInArrow(remove, columns)
