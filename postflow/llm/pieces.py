"""Encoding and decoding with a merge-type piece vocabulary, by an agenda of adjacent symbol pairs.

The vocabulary file is a public sentencepiece model. A text starts as its single
letters, with one more space before it. The agenda holds every two neighbours
that form a piece together, in order of that piece's score. The best pair, the
leftmost of equals, is joined and gives way to the pairs it now forms, until the
agenda is empty. Letters without a piece are spelled in bytes.

No piece has a space behind another sign, or letters beside signs. Nothing is
ever joined across such borders, so texts are encoded in parts: words with the
spaces before them, cut between letters and signs. The new parts of a batch
share one agenda, on which each joins its best pair per turn, and every encoding is
compared with that of the sentencepiece library. Parts are remembered per task, up to
``MEMO`` of them.
"""

from __future__ import annotations

import codecs
import heapq
import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from postflow.llm.texts import add_columns, map_texts

FILE = "piece_bpe_32k.model"
MEMO = 900_000
#: How the vocabulary writes a space.
_SPACE = "▁"
#: Longer parts have an agenda of their own.
_LONG = 64
_NEVER = np.iinfo(np.int64).max
#: Signs and digits: what lies below the letters of Latin-1, and general punctuation.
_SIGNS = r"\x00-\x1f!-@\[-`{-\xbf\u2000-\u206f"
#: A stretch of signs or of anything else, with the spaces before it.
_PART = re.compile(rf" *[{_SIGNS}]+| *[^ {_SIGNS}]+| +")

# Each byte that belongs to no letter is shown as one replacement character.
codecs.register_error("each byte", lambda e: ("�" * (e.end - e.start), e.end))


def default_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], FILE)


class PieceBpe:
    """A merge-type vocabulary, read from the sentencepiece model at ``path``."""

    def __init__(self, path: str) -> None:
        self._library = library = SentencePieceProcessor(model_file=path)
        self._size = size = library.get_piece_size()
        texts = [library.id_to_piece(i).replace(_SPACE, " ") for i in range(size)]
        self._bytes = {int(t[3:5], 16): i for i, t in enumerate(texts) if library.is_byte(i)}
        marks = {i for i in range(size) if library.is_control(i) or library.is_unknown(i) or library.is_unused(i)}
        ids = {t: i for i, t in enumerate(texts) if i not in marks and not library.is_byte(i)}
        if any(len(_PART.findall(t)) > 1 or "\n" in t for t in ids) or len(self._bytes) < 256:
            raise ValueError("the vocabulary must keep words, signs and lines apart and spell unknown letters in bytes")
        self.end_id = library.eos_id()
        #: What each id stands for; nothing for control ids.
        self.spelled = [b""] * size
        self.spelled[library.unk_id()] = library.decode([library.unk_id()]).encode()
        for text, i in ids.items():
            self.spelled[i] = text.encode()
        for byte, i in self._bytes.items():
            self.spelled[i] = bytes([byte])

        self._spaced = {i for t, i in ids.items() if t.startswith(" ")}

        self._letter = -1 - np.arange(0x110000)  # a letter without a piece stays its code, below zero
        self._pairs: dict[int, int] = {}
        for text, i in ids.items():
            if len(text) == 1:
                self._letter[ord(text)] = i
            for k in range(1, len(text)):
                if text[:k] in ids and text[k:] in ids:
                    self._pairs[ids[text[:k]] * size + ids[text[k:]]] = i
        self._keys, self._formed = np.array([*sorted(self._pairs.items()), (_NEVER, -1)], dtype=np.int64).T
        scores = np.array([library.get_score(i) for i in range(size)])
        self._turn = np.unique(-scores, return_inverse=True)[1].astype(np.int64)  # equal scores share a turn
        self._memo: dict[str, bytes] = {}
        self._corrected: set[str] = set()

    def _forms(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The piece that each two symbols form together, or -1."""
        key = np.where((a >= 0) & (b >= 0), a * self._size + b, -1)
        at = np.searchsorted(self._keys, key)
        return np.where(self._keys[at] == key, self._formed[at], -1)

    def _packed(self, symbols: np.ndarray) -> bytes:
        """The ids of symbols, letters without a piece spelled in bytes."""
        spelled = ([s] if s >= 0 else [self._bytes[b] for b in chr(-1 - s).encode()] for s in symbols.tolist())
        return np.array([*chain.from_iterable(spelled)], dtype="<i4").tobytes()

    def _letters(self, text: str) -> np.ndarray:
        return self._letter[np.frombuffer(text.encode("utf-32-le"), dtype="<u4")]

    def _merge(self, words: list[str]) -> list[bytes]:
        """The encodings of parts that share an agenda: in each turn every part joins its best pair."""
        if not words:
            return []
        found = [b""] * len(words)
        number, lengths = np.arange(len(words)), np.array([len(w) for w in words], dtype=np.int64)
        symbols = self._letters("".join(words))
        pair = np.append(self._forms(symbols[:-1], symbols[1:]), -1)  # what a symbol forms with the next one
        pair[np.cumsum(lengths) - 1] = -1
        while len(number):
            starts = np.cumsum(lengths) - lengths
            agenda = np.where(pair >= 0, self._turn[pair] << 32 | np.arange(len(pair)), _NEVER)
            best = np.minimum.reduceat(agenda, starts)
            left = best != _NEVER
            ids, plain = symbols.astype("<i4").tobytes(), np.minimum.reduceat(symbols, starts) >= 0
            for i, a, n, ok in zip(*(x[~left].tolist() for x in (number, starts, lengths, plain))):
                found[i] = ids[4 * a : 4 * (a + n)] if ok else self._packed(symbols[a : a + n])

            at = best[left] & 0xFFFFFFFF
            symbols[at] = pair[at]
            kept = np.repeat(left, lengths)
            kept[at + 1] = False
            number, lengths, at = number[left], lengths[left] - 1, (np.cumsum(kept) - 1)[at]
            symbols, pair = symbols[kept], pair[kept]
            last = np.cumsum(lengths) - 1
            inner = at < last
            pair[at] = -1
            pair[at[inner]] = self._forms(symbols[at[inner]], symbols[at[inner] + 1])
            at = at[at > last - lengths + 1]
            pair[at - 1] = self._forms(symbols[at - 1], symbols[at])
        return found

    def _merge_long(self, word: str) -> bytes:
        """The same for one long part, whose agenda is a queue."""
        ids = self._letters(word).tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        queue: list[tuple[int, int, int, int]] = []

        def note(i: int, j: int) -> None:
            if i >= 0 and j < len(ids) and min(ids[i], ids[j]) >= 0:
                piece = self._pairs.get(ids[i] * self._size + ids[j])
                if piece is not None:
                    heapq.heappush(queue, (int(self._turn[piece]), i, ids[i], ids[j]))

        for i in range(len(ids) - 1):
            note(i, i + 1)
        while queue:
            _, i, a, b = heapq.heappop(queue)
            j = after[i]
            if j >= len(ids) or (ids[i], ids[j]) != (a, b):
                continue  # one of the two has been joined meanwhile
            ids[i], after[i] = self._pairs[a * self._size + b], after[j]
            ids[j], after[j] = None, len(ids)
            if after[i] < len(ids):
                before[after[i]] = i
            note(before[i], i)
            note(i, after[i])
        return self._packed(np.array([i for i in ids if i is not None]))

    def _learn(self, parts: list[str]) -> None:
        """Encode new parts and compare the results with the library's."""
        short = [part for part in parts if len(part) <= _LONG]
        long = [part for part in parts if len(part) > _LONG]
        made = [*self._merge(short), *map(self._merge_long, long)]
        # The library puts a space before a text; behind a line's end, which joins with nothing, a part stays as it is.
        before = len(self._library.encode("\n"))
        expected = [ids[before:] for ids in self._library.encode(["\n" + part for part in short + long], num_threads=1)]
        if b"".join(made) != np.fromiter(chain.from_iterable(expected), dtype="<i4").tobytes():
            right = [np.array(ids, dtype="<i4").tobytes() for ids in expected]
            self._corrected |= {part for part, a, b in zip(short + long, made, right) if a != b}
            made = right
        self._memo.update(zip(short + long, made))

    def encode(self, texts: list[str | None], end: bool = True) -> tuple[list[np.ndarray], list[int]]:
        """The ids of each text, and how many of its parts the library corrected."""
        split = [_PART.findall(" " + text.replace(_SPACE, " ")) if text else [] for text in texts]
        met = set().union(*split)
        new = met.difference(self._memo)
        if len(self._memo) + len(new) > MEMO:
            self._memo, self._corrected, new = {}, set(), met
        if new:
            self._learn(list(new))
        ends = np.array([self.end_id] if end else [], dtype="<i4").tobytes()
        ids = [np.frombuffer(b"".join([*map(self._memo.__getitem__, parts), ends]), dtype="<i4") for parts in split]
        return ids, [sum(part in self._corrected for part in parts) if self._corrected else 0 for parts in split]

    def decode(self, ids: list[int] | None) -> str:
        """The text that the ids spell, without the space put before it."""
        text = b"".join(map(self.spelled.__getitem__, ids or [])).decode("utf-8", "each byte")
        first = next((i for i in ids or [] if self.spelled[i]), None)
        return text[1:] if first in self._spaced else text


@lru_cache(maxsize=2)
def load(path: str) -> PieceBpe:
    return PieceBpe(path)


def encode_texts(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text", end: bool = True) -> DataFrame:
    """(doc_id, ids, corrected) for every row; the ids end in the end id unless ``end`` is false.

    NULL texts count as empty. corrected is the number of its parts on which the
    sentencepiece library disagreed; its encoding is then the one returned.
    """

    def run(texts: list[str | None]) -> dict:
        ids, corrected = load(path).encode(texts, end)
        return {"ids": ids, "corrected": corrected}

    return map_texts(docs, run, "ids array<int>, corrected int", id_col, text_col)


def decode_ids(encoded: DataFrame, path: str, ids_col: str = "ids", into: str = "decoded") -> DataFrame:
    """``encoded`` with a text column made from its ids; NULL ids give an empty text."""
    return add_columns(
        encoded, [ids_col], lambda rows: {into: [load(path).decode(ids) for ids in rows]}, f"{into} string"
    )
