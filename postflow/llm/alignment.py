"""Which tokens of one vocabulary stand for which tokens of another.

A text is encoded with a byte-level vocabulary (A) and a piece vocabulary (B).
Wherever a token of each ends at the same byte, both sequences are cut; the
tokens between two cuts form a group, and every A token of a group is linked
with every B token of it. A pair of ids is as common as the documents that hold
it linked.

Corpora repeat themselves, so texts are shuffled by their whole content first
and each distinct one is encoded and aligned once; its pairs count as often as
the text occurs. Aligned texts are written in blocks of bounded size. A block
asks for the counts of its own pairs only, each once, so neither the table of
all pairs nor the links of all texts ever has to be in one place. The results
go back to the documents by the SHA-256 of their text.

Neither vocabulary joins text across a single space between two words, so the
alignment of a word is remembered per task, up to ``MEMO`` words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from postflow.llm.texts import GROUP
from postflow.llm.word_bpe import byte_letters
from postflow.operators.skew import hot_split_join
from postflow.session import checkpointed, run_folder

MEMO = 500_000
#: A text's alignment has these columns; without tokens the numbers are 0 and the digest is empty.
MEASURES = {"n_a": "bigint", "n_b": "bigint", "n_groups": "bigint", "n_links": "bigint", "groups_sha256": "string"}
#: How the byte-level vocabulary splits a text before merging.
_PARTS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: A space between two words.
_BETWEEN = re.compile(r" (?<=\S )(?=\S)")

_NO_PAIRS = np.empty(0, dtype=np.int64)


class Aligner:
    """The two vocabularies and the alignments of the words met last."""

    def __init__(self, path_a: str, path_b: str) -> None:
        letter = {c: b for b, c in byte_letters().items()}
        vocab = Tokenizer.from_file(path_a).get_vocab(with_added_tokens=False)
        ranks = {bytes(map(letter.__getitem__, token)): i for token, i in vocab.items()}
        self._a = tiktoken.Encoding("a", pat_str=_PARTS, mergeable_ranks=ranks, special_tokens={})
        self._bytes_a = {i: token for token, i in ranks.items()}
        self._b = SentencePieceProcessor(model_file=path_b)
        self.size_b = self._b.get_piece_size()
        pieces = [(i, self._b.id_to_piece(i)) for i in range(self.size_b)]
        self._bytes_b = [bytes([int(p[3:5], 16)]) if self._b.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces]
        self._memo: dict[str, tuple[bytes, bytes, int, int] | None] = {}

    def _align(self, text: bytes, a: list[int], b: list[int]) -> tuple[bytes, bytes, int, int] | None:
        """(groups as text, packed pairs, tokens of A, tokens of B); None if the tokens do not spell ``text``."""
        of_a, of_b = [self._bytes_a[i] for i in a], [self._bytes_b[i] for i in b]
        if b"".join(of_a) != text or b"".join(of_b) != text:
            return None
        groups, pairs, i, j = [], [], 0, 0
        while i < len(a):
            from_a, from_b, ahead = i, j, len(of_a[i]) - len(of_b[j])
            i, j = i + 1, j + 1
            while ahead:
                if ahead < 0:
                    ahead += len(of_a[i])
                    i += 1
                else:
                    ahead -= len(of_b[j])
                    j += 1
            one, other = a[from_a:i], b[from_b:j]
            groups.append(f"{','.join(map(str, one))}|{','.join(map(str, other))}")
            pairs += [x * self.size_b + y for x in one for y in other]
        return ";".join(groups).encode(), np.array(pairs, dtype=np.int64).tobytes(), len(a), len(b)

    def _learn(self, words: list[str]) -> None:
        for word, b in zip(words, self._b.encode(words, num_threads=1)):
            text = " " + word
            self._memo[word] = self._align(text.encode(), self._a.encode_ordinary(text), b)

    def align(self, texts: list[str]) -> Iterator[dict]:
        """The measures of each text, which is not empty, with its different pairs and how often it holds each."""
        split = [_BETWEEN.split(text) for text in texts]
        met = set().union(*split)
        new = met.difference(self._memo)
        if len(self._memo) + len(new) > MEMO:
            self._memo, new = {}, met
        self._learn(list(new))
        for words in split:
            found = [self._memo[word] for word in words]
            if None in found:
                yield dict.fromkeys(MEASURES, 0) | {"groups_sha256": "", "pairs": _NO_PAIRS, "times": _NO_PAIRS}
                continue
            groups, pairs, n_a, n_b = zip(*found)
            listed = b";".join(groups)
            links = np.frombuffer(b"".join(pairs), dtype=np.int64)
            different, times = np.unique(links, return_counts=True)
            yield {
                "n_a": sum(n_a),
                "n_b": sum(n_b),
                "n_groups": listed.count(b";") + 1,
                "n_links": len(links),
                "groups_sha256": sha256(listed).hexdigest(),
                "pairs": different,
                "times": times,
            }


@lru_cache(maxsize=2)
def load(path_a: str, path_b: str) -> Aligner:
    return Aligner(path_a, path_b)


def _aligned(texts: DataFrame, path_a: str, path_b: str, block_pairs: int) -> DataFrame:
    """(block, key, copies, *measures, pairs, times) of each distinct text with its number of copies."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, filled = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            for at in range(0, batch.num_rows, GROUP):
                part = batch.slice(at, GROUP)
                made = list(load(path_a, path_b).align(part.column("text").to_pylist()))
                blocks = []
                for row in made:
                    if filled and filled + len(row["pairs"]) > block_pairs:
                        block, filled = block + 1, 0
                    filled += len(row["pairs"])
                    blocks.append(block)
                columns = {name: [row[name] for row in made] for name in (*MEASURES, "pairs", "times")}
                types = [pa.string() if t == "string" else pa.int64() for t in MEASURES.values()]
                types += [pa.list_(pa.int64()), pa.list_(pa.int32())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(blocks), part.column("key"), part.column("copies"), *map(pa.array, columns.values(), types)],
                    names=["block", "key", "copies", *columns],
                )

    measures = ", ".join(f"{name} {kind}" for name, kind in MEASURES.items())
    return texts.select("key", "copies", "text").mapInArrow(
        run, f"block bigint, key binary, copies bigint, {measures}, pairs array<bigint>, times array<int>"
    )


def _weigh(texts: pa.Table, pairs: pa.Table) -> pa.Table:
    """One block: its texts with the sum of their links' counts and how many links are the most common of their A token."""
    order = np.argsort(known := pairs["pair"].to_numpy())
    held = texts["pairs"].combine_chunks()
    at = order[np.searchsorted(known, held.flatten().to_numpy(), sorter=order)]
    times = texts["times"].combine_chunks().flatten().to_numpy().astype(np.int64)
    ends = np.cumsum(held.value_lengths().to_numpy())

    def total(values: np.ndarray) -> np.ndarray:
        sums = np.append(0, np.cumsum(values * times))[np.append(0, ends)]
        return np.diff(sums)

    counts, best = pairs["count"].to_numpy(), pairs["best"].to_numpy()
    kept = texts.select(["key", *MEASURES])
    return kept.append_column("n_best", pa.array(total(best[at]))).append_column("count_sum", pa.array(total(counts[at])))


def align_vocabularies(
    docs: DataFrame,
    path_a: str,
    path_b: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_pairs: int = 2_000_000,
) -> DataFrame:
    """(doc_id, *MEASURES, n_best, count_sum), one row per row of ``docs``.

    n_best counts the links whose pair is the most common one of its A token in
    the corpus, ties included; count_sum adds up the counts of all links.

    NULL and empty texts have no tokens, nor have texts that either vocabulary
    does not spell exactly, such as those that hold its sign for a space.
    Repeated rows count as often as they occur.

    ``block_pairs`` bounds the size of a block: the different pairs of its texts,
    summed up. A text that has more is a block of its own.
    """
    text = F.col(text_col).cast("string")
    key = F.unhex(F.sha2(text, 256))
    distinct = docs.select(text.alias("text")).where("text != ''").groupBy("text").agg(F.count(F.lit(1)).alias("copies"))
    folder = run_folder(docs.sparkSession, "alignment")
    _aligned(distinct.withColumn("key", F.unhex(F.sha2("text", 256))), path_a, path_b, block_pairs).write.parquet(folder)
    texts = docs.sparkSession.read.parquet(folder)

    asked = checkpointed(
        texts.select("block", "copies", F.explode("pairs").alias("pair")).groupBy("block", "pair").agg(F.sum("copies").alias("held"))
    )
    counts = asked.groupBy("pair").agg(F.sum("held").alias("count"))
    size_b = SentencePieceProcessor(model_file=path_b).get_piece_size()
    id_a = F.floor(F.col("pair") / size_b).alias("id_a")
    most = counts.groupBy(id_a).agg(F.max("count").alias("most"))
    # One row per token of A: no more than its vocabulary holds.
    known = counts.withColumn("id_a", id_a).join(F.broadcast(most), "id_a")
    known = known.select("pair", "count", (F.col("count") == F.col("most")).cast("bigint").alias("best"))
    told = asked.select("block", "pair").join(known, "pair")

    weighed = texts.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(
        _weigh, ", ".join(["key binary", *(f"{n} {t}" for n, t in MEASURES.items()), "n_best bigint", "count_sum bigint"])
    )
    ids = checkpointed(docs.select(F.col(id_col).cast("bigint").alias("doc_id"), key.alias("key")))
    joined = hot_split_join(ids, checkpointed(weighed), "key", "left")
    numbers = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")]
    return joined.select("doc_id", *numbers, F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))
