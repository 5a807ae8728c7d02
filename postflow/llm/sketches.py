"""Document fingerprints whose size follows the document: threshold-scaled sketches.

Of all hashes of a text's word shingles, those below a fixed fraction of the
hash range are kept. The same hash is kept in every document or in none, so the
sketch of a union is the union of sketches, and the share of one sketch found
in another estimates how much of one document the other contains, however
different their lengths are. Sketches of fixed size cannot do that.

As text, a fingerprint is the hash of the whole text, then the kept hashes in
ascending order, 8 hex digits each. Equal texts have equal fingerprints; the
first part tells short texts apart whose sketch is empty.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame

from postflow.llm.texts import add_columns, map_texts, word_runs

#: One shingle in so many is kept.
SCALE = 4
SHINGLE_WORDS = 3
_HEAD = 16


def sketch(text: str | None, scale: int = SCALE, shingle_words: int = SHINGLE_WORDS) -> str:
    """The fingerprint of a text; NULL counts as empty. A text of fewer words is one shingle."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.lower().split()
    hashes = word_runs(words, min(shingle_words, max(1, len(words))))
    kept = np.unique((hashes[hashes < np.uint64((1 << 64) // scale)] >> np.uint64(30)).astype(">u4"))
    return f"{xxhash.xxh64_intdigest(raw):016x}{kept.tobytes().hex()}"


def _kept(fingerprint: str) -> np.ndarray:
    return np.frombuffer(bytes.fromhex(fingerprint[_HEAD:]), dtype=">u4")


def likeness(a: str, b: str) -> float:
    """The share of the smaller sketch that the other one holds; 1 for equal texts, 0 if a sketch is empty."""
    if a == b:
        return 1.0
    x, y = _kept(a), _kept(b)
    if not len(x) or not len(y):
        return 0.0
    return len(np.intersect1d(x, y, assume_unique=True)) / min(len(x), len(y))


def merged(a: str, b: str) -> str:
    """The sketch of two documents together; its head mixes theirs."""
    head = int(a[:_HEAD], 16) ^ int(b[:_HEAD], 16)
    return f"{head:016x}{np.union1d(_kept(a), _kept(b)).astype('>u4').tobytes().hex()}"


def fingerprint_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", scale: int = SCALE
) -> DataFrame:
    """(doc_id, fingerprint), one row per row of ``docs``."""
    return map_texts(
        docs, lambda texts: {"fingerprint": [sketch(t, scale) for t in texts]}, "fingerprint string", id_col, text_col
    )


def compare_texts(
    rows: DataFrame, text_col: str, others: list[str], scale: int = SCALE
) -> DataFrame:
    """``rows`` with the fingerprints of a text and of others, and how like the first one each other is.

    Adds ``fingerprint``, and for each column in ``others`` ``<column>_fingerprint``
    and ``near_<column>``.
    """
    names = ["fingerprint", *(f"{c}_fingerprint" for c in others)]

    def run(*texts: list[str | None]) -> dict:
        marks = [[sketch(t, scale) for t in column] for column in texts]
        near = {f"near_{c}": list(map(likeness, marks[0], other)) for c, other in zip(others, marks[1:])}
        return dict(zip(names, marks)) | near

    schema = [f"{name} string" for name in names] + [f"near_{c} double" for c in others]
    return add_columns(rows, [text_col, *others], run, ", ".join(schema))
