"""Encoding and decoding with a word-level BPE vocabulary, by speculation and verification.

The vocabulary file is a public tokenizer definition (JSON with ``vocab`` and
``merges``) whose words are lower-cased, drop white space and end in ``</w>``.

Encoding a word the exact way applies merges one by one. Most words have an
easier answer: take the longest vocabulary entry at each position (the
proposal) and check it. A sequence of entries is the exact encoding if and only
if no merge rule would have joined text across any boundary between two
neighbours, and that depends on the two neighbours alone. Each pair of entries
is therefore tested once, many pairs at a time with numpy, and only words with
a failing pair are merged exactly.

What lies between two spaces is remembered per task, up to ``MEMO`` entries, so
memory stays bounded whatever the corpus holds.
"""

from __future__ import annotations

import heapq
import json
import os
import struct
from functools import lru_cache
from itertools import groupby

import numpy as np
import regex
from pyspark.sql import DataFrame
from tokenizers import Regex, normalizers, pre_tokenizers

from postflow.llm.texts import add_columns, map_texts

FILE = "word_bpe_49k.json"
END = "</w>"
MEMO = 300_000
#: What a word is depends on the version of Unicode, so the tokenizers library's own tables decide it.
_PLAIN = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
_SPLIT = pre_tokenizers.Split(Regex(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"), "removed", invert=True)
#: The same for ASCII, where it is quicker.
_ASCII = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\x20\x09-\x0Da-z0-9]+")
#: Words wider than this are merged one by one; the others in tables of so many cells.
_WIDE, _CELLS = 64, 1 << 20
_NEVER = np.iinfo(np.int64).max


def default_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], FILE)


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte: itself if printable, else the next one from U+0100."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = (b for b in range(256) if b not in set(own))
    return {b: chr(b) for b in own} | {b: chr(0x100 + i) for i, b in enumerate(others)}


def _words(text: str) -> list[str]:
    if text.isascii():
        return _ASCII.findall(text.lower())
    return [w for w, _ in _SPLIT.pre_tokenize_str(_PLAIN.normalize_str(text))]


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordBpe:
    """A vocabulary with its merge rules, read from ``path``."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab: dict[str, int] = spec["model"]["vocab"]
        pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in spec["model"]["merges"]]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.token = np.array([""] * (1 + max([*vocab.values(), *self.special.values()])), dtype=object)
        for text, i in (vocab | self.special).items():
            self.token[i] = text
        self._cut = regex.compile("|".join(map(regex.escape, self.special))) if self.special else None
        self._letters = byte_letters()
        self._ids = vocab
        self.rank = {(vocab[a], vocab[b]): r for r, (a, b) in enumerate(pairs)}
        self._joined = np.array([vocab[a + b] for a, b in pairs], dtype=np.int64)
        self._prepare(len(self.token))
        self._fits: dict[tuple[int, int], bool] = {}
        self._known: dict[str, bytes] = {}
        self._memo: dict[str, bytes] = {}

    def _prepare(self, size: int) -> None:
        """Arrays over token ids: the halves of a token and when it is born, and the sorted merge rules."""
        left, right = np.array(list(self.rank), dtype=np.int64).reshape(-1, 2).T
        self._size = size
        self._born = np.full(size, -1, dtype=np.int64)
        self._left, self._right = np.full(size, -1, dtype=np.int64), np.full(size, -1, dtype=np.int64)
        made = self._joined
        self._born[made], self._left[made], self._right[made] = np.arange(len(made)), left, right
        keys = left * size + right
        order = np.argsort(keys)
        self._keys, self._ranks = keys[order], order.astype(np.int64)
        # An entry that its own letters would not merge into can never appear in an encoding.
        broken = {int(t) for t in made[self._crossed(left, right, inner=True)]}
        for t in made.tolist():  # in order of birth, so halves come before wholes
            if int(self._left[t]) in broken or int(self._right[t]) in broken:
                broken.add(t)
        self._inside, self._final = {}, {}
        for text, i in self._ids.items():
            if i not in broken:
                if text.endswith(END) and len(text) > len(END):
                    self._final[text[: -len(END)]] = i
                else:
                    self._inside[text] = i
        self._reach: dict[str, int] = {}  # the longest entry that begins with these two letters
        for text in (*self._inside, *self._final):
            self._reach[text[:2]] = max(len(text), self._reach.get(text[:2], 1))

    def _merge_rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        key = a * self._size + b
        at = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
        return np.where((self._keys[at] == key) & (a >= 0) & (b >= 0), self._ranks[at], _NEVER)

    def _crossed(self, a: np.ndarray, b: np.ndarray, inner: bool = False) -> np.ndarray:
        """Whether a merge would join text across the boundary of each pair (a, b).

        While a word is merged, the piece left of the boundary is one of the
        right-hand parts of a, each from its own birth until it is used up, and
        likewise on the other side. A rule for two such pieces fires if both
        exist at its turn; at the same turn the leftmost pair goes first.
        ``inner`` leaves out the rule that joins a and b themselves.
        """
        hit = np.zeros(len(a), dtype=bool)
        r, r_used = a.copy(), np.full(len(a), _NEVER)
        while (r >= 0).any():
            s, s_used = b.copy(), np.full(len(b), _NEVER)
            while (s >= 0).any():
                turn = self._merge_rank(r, s)
                fires = (turn < r_used) & (turn <= s_used) & (turn != _NEVER)
                hit |= fires & ~((r == a) & (s == b)) if inner else fires
                s_used, s = np.where(s >= 0, self._born[s], s_used), np.where(s >= 0, self._left[s], -1)
            r_used, r = np.where(r >= 0, self._born[r], r_used), np.where(r >= 0, self._right[r], -1)
        return hit

    def _propose(self, letters: str) -> list[int]:
        """The longest entry at each position; empty where nothing matches."""
        found, at, n, reach = [], 0, len(letters), self._reach
        while at < n:
            for end in range(min(n, at + reach.get(letters[at : at + 2], 1)), at, -1):
                token = (self._final if end == n else self._inside).get(letters[at:end])
                if token is not None:
                    found.append(token)
                    at = end
                    break
            else:
                return []
        return found

    def _merge(self, words: list[str]) -> list[list[int]]:
        """Exact encodings, words of similar length together: merge rules by rank, leftmost first."""
        done: dict[str, list[int]] = {}
        sizes = sorted(words, key=len)
        for size, group in groupby(sizes, key=lambda w: 1 << (len(w) - 1).bit_length()):
            rows = list(group)
            step = max(1, _CELLS // size)
            for at in range(0, len(rows), step):
                part = rows[at : at + step]
                done.update(zip(part, self._merge_rows(part, size) if size <= _WIDE else map(self._merge_long, part)))
        return [done[w] for w in words]

    def _merge_rows(self, words: list[str], width: int) -> list[list[int]]:
        """One row per word; in each turn every row applies its best rule and closes the gap."""
        ids = np.full((len(words), width + 1), -1, dtype=np.int64)
        for row, word in enumerate(words):
            ids[row, : len(word)] = self._letter_ids(word)
        ranks = self._merge_rank(ids[:, :-1], ids[:, 1:])
        out, rows = ids.copy(), np.arange(len(words))
        while len(rows):
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(rows)), at]
            more = best != _NEVER
            out[rows[~more]] = ids[~more]
            rows, ids, ranks, at, best = rows[more], ids[more], ranks[more], at[more], best[more]
            if not len(rows):
                break
            each, column = np.arange(len(rows)), np.arange(width)
            ids[each, at] = self._joined[best]
            keep = column + (column > at[:, None])
            ids = np.concatenate([np.take_along_axis(ids, keep, axis=1), np.full((len(rows), 1), -1)], axis=1)
            ranks = np.concatenate([ranks, np.full((len(rows), 1), _NEVER)], axis=1)
            ranks = np.take_along_axis(ranks, keep, axis=1)
            ranks[each, at] = self._merge_rank(ids[each, at], ids[each, at + 1])
            left = np.maximum(at - 1, 0)
            ranks[each, left] = np.where(at > 0, self._merge_rank(ids[each, left], ids[each, at]), ranks[each, left])
        return [row[: n.item()].tolist() for row, n in zip(out, (out >= 0).sum(axis=1))]

    def _letter_ids(self, word: str) -> list[int]:
        """The entries of single letters; letters without one are left out."""
        return [self._ids[t] for t in (*word[:-1], word[-1] + END) if t in self._ids]

    def _merge_long(self, word: str) -> list[int]:
        """The same for one very long word, with a queue of the rules that apply."""
        ids = self._letter_ids(word)
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        queue = [(self.rank[p], i, p) for i, p in enumerate(zip(ids, ids[1:])) if p in self.rank]
        heapq.heapify(queue)
        while queue:
            rank, i, pair = heapq.heappop(queue)
            j = after[i]
            if j >= len(ids) or (ids[i], ids[j]) != pair:
                continue
            ids[i], ids[j], after[i] = int(self._joined[rank]), -1, after[j]
            if after[j] < len(ids):
                before[after[j]] = i
            for x, y in ((before[i], i), (i, after[i])):
                if x >= 0 and y < len(ids) and (ids[x], ids[y]) in self.rank:
                    heapq.heappush(queue, (self.rank[ids[x], ids[y]], x, (ids[x], ids[y])))
        return [i for i in ids if i >= 0]

    def _learn(self, chunks: set[str]) -> None:
        """Encode new stretches of text together and remember them."""
        if len(self._known) > MEMO:
            self._known, self._fits = {}, {}
        split: dict[str, list[str | int]] = {}
        for chunk in chunks:
            split[chunk], at = [], 0
            for mark in self._cut.finditer(chunk) if self._cut else ():
                split[chunk] += [*_words(chunk[at : mark.start()]), self.special[mark[0]]]
                at = mark.end()
            split[chunk] += _words(chunk[at:])
        words = list({w for found in split.values() for w in found if isinstance(w, str) and w not in self._known})
        letters = [w.encode("utf-8", "replace").decode("latin-1").translate(self._letters) for w in words]
        proposed = [self._propose(t) for t in letters]
        new = {p for ids in proposed for p in zip(ids, ids[1:]) if p not in self._fits}
        if new:
            a, b = np.array(list(new), dtype=np.int64).T
            self._fits.update(zip(new, (~self._crossed(a, b)).tolist()))
        fits = [bool(ids) and all(map(self._fits.__getitem__, zip(ids, ids[1:]))) for ids in proposed]
        exact = iter(self._merge([t for t, fit in zip(letters, fits) if not fit]))
        for word, ids, fit in zip(words, proposed, fits):
            self._known[word] = _packed(ids if fit else next(exact))
        for chunk, found in split.items():
            self._memo[chunk] = b"".join([self._known[w] if isinstance(w, str) else _packed([w]) for w in found])

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Token ids as little-endian unsigned 32-bit integers; nothing for NULL and empty texts."""
        split = [(t or "").split(" ") for t in texts]  # no word, mark or composed letter spans a space
        new = {c for chunks in split for c in chunks if c not in self._memo}
        if len(self._memo) + len(new) > MEMO:
            self._memo = {}
            new = {c for chunks in split for c in chunks}
        if new:
            self._learn(new)
        return [b"".join(map(self._memo.__getitem__, chunks)) for chunks in split]

    def decode(self, ids: bytes | None) -> str:
        """The entries' own texts joined by single spaces, special ones included."""
        return " ".join(self.token[np.frombuffer(ids or b"", dtype="<u4")].tolist())


@lru_cache(maxsize=2)
def load(path: str) -> WordBpe:
    return WordBpe(path)


def encode_texts(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, ids) for every row; ids are packed little-endian unsigned 32-bit integers, empty for NULL texts."""

    return map_texts(docs, lambda texts: {"ids": load(path).encode(texts)}, "ids binary", id_col, text_col)


def decode_ids(encoded: DataFrame, path: str, ids_col: str = "ids", into: str = "decoded") -> DataFrame:
    """``encoded`` with a text column made from its packed ids; NULL ids give an empty text."""

    return add_columns(
        encoded, [ids_col], lambda rows: {into: [load(path).decode(ids) for ids in rows]}, f"{into} string"
    )
