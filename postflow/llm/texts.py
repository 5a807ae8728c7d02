"""Running a function over the texts of a table, a bounded number at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Texts handed over together.
GROUP = 200
_ODD = np.uint64(0x9E3779B97F4A7C15)


def map_texts(
    docs: DataFrame,
    run: Callable[[list], dict],
    schema: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    as_bytes: bool = False,
) -> DataFrame:
    """(doc_id, *schema) with one row per row of ``docs``.

    ``run`` gets a list of whole texts (None for NULL; UTF-8 bytes with
    ``as_bytes``) and returns one list or array per column named in ``schema``.
    Ids pass by untouched, NULL and repeated ones included.
    """
    spark = docs.sparkSession
    columns = to_arrow_schema(spark.createDataFrame([], schema).schema)

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            for at in range(0, batch.num_rows, GROUP):
                part = batch.slice(at, GROUP)
                made = run(part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.array(made[c.name], c.type) for c in columns)],
                    names=["doc_id", *columns.names],
                )

    text = F.col(text_col).cast("binary") if as_bytes else F.col(text_col).cast("string")
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), text.alias("text"))
    return rows.mapInArrow(batches, f"doc_id bigint, {schema}")


def add_columns(rows: DataFrame, inputs: list[str], run: Callable[..., dict], schema: str) -> DataFrame:
    """``rows`` with the columns of ``schema`` added, computed from the ``inputs`` of a few rows at a time.

    ``run`` gets one list per input and returns one list per new column. Few
    texts are in memory at once, however many rows Spark hands over together.
    """
    added = rows.sparkSession.createDataFrame([], schema).schema
    columns = to_arrow_schema(added)

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            for at in range(0, batch.num_rows, GROUP):
                part = batch.slice(at, GROUP)
                made = run(*(part.column(c).to_pylist() for c in inputs))
                arrays = [*part.columns, *(pa.array(made[c.name], c.type) for c in columns)]
                yield pa.RecordBatch.from_arrays(arrays, names=[*part.schema.names, *columns.names])

    return rows.mapInArrow(batches, StructType([*rows.schema.fields, *added.fields]))


def word_runs(words: list[bytes], length: int) -> np.ndarray:
    """The 64-bit hash of every run of ``length`` consecutive words, by its first word.

    Each word is hashed where it stands: looking it up among remembered hashes
    takes longer, as texts hold too many different words.
    """
    if len(words) < length:
        return np.empty(0, dtype=np.uint64)
    each = np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words))
    n = len(words) - length + 1
    made = np.zeros(n, dtype=np.uint64)
    for i in range(length):
        made = made * _ODD + each[i : i + n]
    made ^= made >> np.uint64(31)
    return made * _ODD


#: The lowest 0 to 8 bytes of a number.
_LOWEST = np.array([(1 << 8 * i) - 1 for i in range(9)], dtype=np.uint64)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_LONG = 64


def _word_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts, and its 64-bit hash, taken from eight bytes of all words at a time."""
    padded = text + bytes(8)
    raw = np.frombuffer(padded, dtype=np.uint8)[: len(text)]
    ends = np.flatnonzero(np.diff((raw == 32) | (raw - np.uint8(9) < 5), prepend=True, append=True))
    start, size = ends[::2], ends[1::2] - ends[::2]
    eight = np.ndarray(len(text) + 1, dtype="<u8", buffer=padded, strides=(1,))
    made = size.astype(np.uint64)
    left, done = np.flatnonzero(size <= _LONG), 0
    while len(left):
        part = eight[start[left] + done] & _LOWEST[np.minimum(size[left] - done, 8)]
        mixed = (made[left] * _ODD ^ part) * _MIX
        made[left] = mixed ^ mixed >> np.uint64(32)
        done += 8
        left = left[size[left] > done]
    for i in np.flatnonzero(size > _LONG).tolist():
        made[i] = xxhash.xxh64_intdigest(text[start[i] : start[i] + size[i]])
    return start, made


def run_hashes(texts: list[bytes], length: int) -> list[np.ndarray]:
    """For each text the hashes of all runs of ``length`` consecutive words, by their first word."""
    found = []
    for at in range(0, len(texts), GROUP):
        group = texts[at : at + GROUP]
        start, each = _word_hashes(b" ".join(group))
        made = np.zeros(max(0, len(each) - length + 1), dtype=np.uint64)
        for i in range(length):
            made *= _ODD
            made += each[i : i + len(made)]
        made ^= made >> np.uint64(31)
        made *= _ODD
        ends = np.searchsorted(start, np.cumsum([len(t) + 1 for t in group])).tolist()
        found += [made[a : max(a, b - length + 1)] for a, b in zip([0, *ends], ends)]
    return found
