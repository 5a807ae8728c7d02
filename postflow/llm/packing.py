"""Packing documents into fixed-length training sequences.

Each document is tokenised, ended by a separator and, only if longer than a
sequence, cut into full pieces; its first piece takes the remainder. The pieces
are then packed into as few sequences as possible without splitting any.

The number of pieces grows with the corpus, but their lengths do not: there are
at most ``capacity`` different ones. So the instance is reduced to a count per
length, which is all that reaches the driver, and solved there in groups of
equal sequences:

1. Dominance reduction. A set of pieces that is at least as good as every other
   set containing the same largest piece can be fixed for good. That holds for a
   full piece alone, a piece nothing fits beside, two pieces that fill a
   sequence exactly, and the largest companion where only one companion fits.
   Fixing a set shrinks the instance and may make more sets dominant.
2. Best fit. What is left goes, longest first, into the open sequence with the
   least room that still takes it.

Pieces are then numbered within their length, in parallel, and a piece's number
gives its sequence and offset.
"""

from __future__ import annotations

import os
import re
import struct
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from zlib import crc32

from postflow.llm.texts import map_texts
from postflow.llm.word_bpe import byte_letters
from postflow.session import checkpointed

FILE = "byte_bpe_50k.json"
MEMO = 500_000
_PARTS = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"  # how a text is split before merging
)
#: A space at either end of a text or next to other white space.
_RUNS = re.compile(r"^ | $| \s|\s ")


def default_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], FILE)


class ByteBpe:
    """A byte-level BPE vocabulary, read from the tokenizers library's ``path``.

    The vocabulary's split rule starts a new part at every space between two
    non-blank characters, and merges never cross parts, so such texts are
    encoded word by word, remembering up to ``MEMO`` words. Texts with longer
    runs of white space are encoded as they are.
    """

    def __init__(self, path: str) -> None:
        library = Tokenizer.from_file(path)
        special = {t.content: i for i, t in library.get_added_tokens_decoder().items()}
        letter = {c: b for b, c in byte_letters().items()}
        ranks = {
            bytes(map(letter.__getitem__, token)): i
            for token, i in library.get_vocab(with_added_tokens=False).items()
        }
        # Entries are numbered in the order of their merges, so ids serve as ranks.
        self._bpe = tiktoken.Encoding("bytes", pat_str=_PARTS, mergeable_ranks=ranks, special_tokens=special)
        self._memo: dict[str, bytes] = {}

    def _encoded(self, text: str) -> bytes:
        ids = self._bpe.encode(text, allowed_special="all") if "<|" in text else self._bpe.encode_ordinary(text)
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        # The first word has no space before it.
        split = [[t or ""] if _RUNS.search(t or "") else (t or "").split(" ") for t in texts]
        new = {w for words in split for w in words[1:] if w not in self._memo}
        if len(self._memo) + len(new) > MEMO:
            self._memo = {}
            new = {w for words in split for w in words[1:]}
        for word in new:
            self._memo[word] = self._encoded(" " + word)
        return [b"".join([self._encoded(words[0]), *map(self._memo.__getitem__, words[1:])]) for words in split]


@lru_cache(maxsize=2)
def load(path: str) -> ByteBpe:
    return ByteBpe(path)


def token_pieces(
    docs: DataFrame,
    path: str,
    capacity: int = 1024,
    end_id: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
    with_ids: bool = False,
) -> DataFrame:
    """(doc_id, piece, start, length, checksum[, ids]), one row per piece of every document.

    A NULL or empty text is the separator alone. checksum is the CRC-32 of the
    piece's packed ids, so that a writer of sequences can verify them.
    """

    def run(texts: list[str | None]) -> dict:
        made = []
        for ids in load(path).encode(texts):
            ids += end_id.to_bytes(4, "little")
            n = len(ids) // 4
            cuts = [0, *range(n % capacity or capacity, n + 1, capacity)] if n > capacity else [0, n]
            made.append(
                [
                    {"piece": i, "start": a, "length": b - a, "checksum": crc32(ids[4 * a : 4 * b])}
                    | ({"ids": ids[4 * a : 4 * b]} if with_ids else {})
                    for i, (a, b) in enumerate(zip(cuts, cuts[1:]))
                ]
            )
        return {"pieces": made}

    columns = "piece int, start bigint, length bigint, checksum bigint" + ", ids binary" * with_ids
    return map_texts(docs, run, f"pieces array<struct<{columns.replace(' ', ':').replace(',:', ',')}>>", id_col, text_col).select(
        "doc_id", F.inline("pieces")
    )


def _dominant(counts: Counter, capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """Fix dominating sets and take them out of ``counts``: (how many, lengths) each."""
    fixed: list[tuple[int, tuple[int, ...]]] = []
    sizes = sorted(counts)

    def take(n: int, lengths: tuple[int, ...]) -> None:
        fixed.append((n, lengths))
        for length in lengths:
            counts[length] -= n
            if not counts[length]:
                del counts[length]
                sizes.pop(bisect_left(sizes, length))

    changed = True
    while changed:
        changed = False
        for length in sorted(sizes, reverse=True):
            while counts.get(length):
                room = capacity - length
                own = counts[length] - 1  # further pieces of this length count as companions
                near = [s for s in sizes[: bisect_left(sizes, room + 1)] if s != length or own]
                if not near:
                    take(counts[length] if length > room else 1, (length,))
                    continue
                low, best = near[0], near[-1]
                more = counts[low] - (low == length) > 1
                second = low if more else near[1] if len(near) > 1 else capacity
                if best < room and low + second <= room:
                    break  # two companions fit and none fills the sequence: nothing dominates
                take(own + 1 >> 1 if best == length else min(own + 1, counts[best]), (length, best))
                changed = True
    return fixed


def _best_fit(counts: Counter, capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """Best fit, longest first, over groups of equal open sequences."""
    open_: dict[int, list[tuple[int, tuple[int, ...]]]] = {}
    rooms: list[int] = []

    def put(n: int, lengths: tuple[int, ...], room: int) -> None:
        if room not in open_:
            open_[room] = []
            insort(rooms, room)
        open_[room].append((n, lengths))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                fit = min(left, capacity // length)
                groups = left // fit
                put(groups, (length,) * fit, capacity - fit * length)
                left -= groups * fit
                continue
            room = rooms[at]
            n, lengths = open_[room].pop()
            if not open_[room]:
                del open_[room]
                rooms.pop(at)
            fit = min(left, room // length)  # once chosen, a sequence keeps the least room
            groups = min(n, left // fit)
            put(groups, lengths + (length,) * fit, room - fit * length)
            if groups < n:
                put(n - groups, lengths, room)
            left -= groups * fit
    return [group for groups in open_.values() for group in groups]


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """(how many sequences, the lengths in each) for so many pieces of each length."""
    if any(not 0 < length <= capacity for length in counts):
        raise ValueError("every length must lie between 1 and the capacity")
    rest = Counter({k: v for k, v in counts.items() if v})
    return _dominant(rest, capacity) + _best_fit(rest, capacity)


def _slots(plan: list[tuple[int, tuple[int, ...]]]) -> np.ndarray:
    """Rows (length, first number, sequence, offset, per sequence), sorted: where the numbered pieces of a length go."""
    rows, used, sequence = [], Counter(), 0
    for n, lengths in plan:
        offset = 0
        for length, times in Counter(lengths).items():
            rows.append((length, used[length], sequence, offset, times))
            used[length] += n * times
            offset += length * times
        sequence += n
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


def pack_documents(
    docs: DataFrame,
    path: str,
    capacity: int = 1024,
    end_id: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
    with_ids: bool = False,
) -> DataFrame:
    """The pieces of all documents with their sequence_id and offset (see ``token_pieces``).

    Repeated rows are packed as often as they occur; an empty table packs into
    nothing.
    """
    pieces = checkpointed(token_pieces(docs, path, capacity, end_id, id_col, text_col, with_ids))
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    slots = _slots(plan_sequences(counts, capacity))

    # Number the pieces of a length: within shares of it, then after the shares before.
    shares = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = pieces.withColumn("share", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shares)))
    own = Window.partitionBy("length", "share").orderBy("doc_id", "piece", "checksum")
    sizes = dealt.groupBy("length", "share").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("length", "share", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    numbered = dealt.withColumn("number", F.row_number().over(own) - 1).join(firsts, ["length", "share"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = (slots[:, 0] << 48) + slots[:, 1]
        for batch in batches:
            length, number = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "number"))
            slot = slots[np.searchsorted(keys, (length << 48) + number, side="right") - 1]
            nth = number - slot[:, 1]
            sequence, offset = slot[:, 2] + nth // slot[:, 4], slot[:, 3] + nth % slot[:, 4] * length
            kept = [batch.column(c) for c in columns]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(sequence), pa.array(offset)], names=[*columns, "sequence_id", "offset"]
            )

    columns = pieces.columns
    schema = ", ".join(f"{c} {t}" for c, t in pieces.dtypes)
    rows = numbered.select(*columns, (F.col("first") + F.col("number")).cast("bigint").alias("number"))
    return rows.mapInArrow(place, f"{schema}, sequence_id bigint, offset bigint")
