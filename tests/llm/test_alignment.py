"""Alignment of two vocabularies against a plain count over all documents. All texts are made up."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from postflow.llm import alignment, packing, pieces
from postflow.llm.word_bpe import byte_letters


def _spans(tokens: list[tuple[int, bytes]]) -> list[tuple[int, int, int]]:
    spans, at = [], 0
    for i, text in tokens:
        spans.append((i, at, at + len(text)))
        at += len(text)
    return spans


def _plain(texts: dict) -> dict:
    a = Tokenizer.from_file(packing.default_path())
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=pieces.default_path())
    letter = {c: x for x, c in byte_letters().items()}
    linked, groups, sizes = {}, {}, {}
    for doc, text in texts.items():
        of_a = [(i, bytes(letter[c] for c in a.id_to_token(i))) for i in a.encode(" " + (text or ""), add_special_tokens=False).ids]
        of_b = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text or "")]
        whole = (" " + (text or "")).encode()
        if not text or any(b"".join(t for _, t in of) != whole for of in (of_a, of_b)):
            of_a = of_b = []
        one, other = _spans(of_a), _spans(of_b)
        cuts = sorted({e for _, _, e in one} & {e for _, _, e in other})
        found = [([i for i, _, e in one if low < e <= high], [i for i, _, e in other if low < e <= high]) for low, high in zip([0, *cuts], cuts)]
        groups[doc] = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in found)
        linked[doc] = [(x, y) for xs, ys in found for x in xs for y in ys]
        sizes[doc] = (len(of_a), len(of_b), len(found))
    count = Counter(pair for links in linked.values() for pair in set(links))
    best: dict[int, int] = defaultdict(int)
    for (x, _), n in count.items():
        best[x] = max(best[x], n)
    return {
        doc: (*sizes[doc], len(links), sum(count[p] == best[p[0]] for p in links), sum(count[p] for p in links),
              sha256(groups[doc].encode()).hexdigest() if links else "")
        for doc, links in linked.items()
    }


@pytest.mark.parametrize("block", [50, 1_000_000])
def test_measures_are_those_of_a_plain_count(spark, block):
    draw = random.Random(7)
    words = "the tokeniser naïve Überraschung don't 1234 🧿 </s> <|endoftext|> x\ty end.\nStart a  b".split(" ")
    some = lambda n: " ".join(draw.choices(words, k=n))
    texts = dict(enumerate([some(draw.randrange(1, 40)) for _ in range(60)] + ["the same text"] * 30))
    texts |= {100: None, 101: "", 102: " ", 103: "  two", 104: "end \n", 105: "a▁b", 106: some(3000), 107: "\n", 108: "x" * 3000}
    rows = [(i, t, "clash", 1, 1) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id int, text string, key string, copies int, block int").repartition(4)
    made = alignment.align_vocabularies(docs, packing.default_path(), pieces.default_path(), block_pairs=block).collect()
    names = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
    assert len(made) == len(texts)
    assert {r["doc_id"]: tuple(r[n] for n in names) for r in made} == _plain(texts)


def test_an_empty_table_gives_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id int, text string")
    assert alignment.align_vocabularies(docs, packing.default_path(), pieces.default_path()).collect() == []
