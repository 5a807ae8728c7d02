"""Piece encoding against the sentencepiece library itself. All texts are made up."""

from __future__ import annotations

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from postflow.llm import pieces

ODD = [None, "", " ", "  ", "\n", " a", "a ", "a  b", "▁a▁", "</s> <s>", "x" * 5000, "the " * 3000, "é🧿\x00", "don't,stop…”", "1234.5"]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], pieces.FILE))


def _random_texts(n: int) -> list[str]:
    draw = random.Random(5)
    letters = [chr(c) for c in range(0x2100)] + list("etaoin shrdlu .,'\n") * 400 + [" ", "▁", "中", "🧿"] * 100
    return ["".join(draw.choices(letters, k=draw.randrange(90))) for _ in range(n)]


def test_texts_are_encoded_and_decoded_as_by_the_library(spark, library):
    texts = ODD + _random_texts(3000) + ["one", "one"]
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)], "doc_id int, text string, ids string, corrected int")
    path = pieces.default_path()
    rows = pieces.decode_ids(pieces.encode_texts(docs, path), path).collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected = library.encode(texts[row["doc_id"]] or "", add_eos=True)
        assert (row["ids"], row["decoded"], row["corrected"]) == (expected, library.decode(expected), 0)


def test_the_agenda_alone_finds_the_library_encoding(library):
    """Without the comparison, which would put any difference right."""
    vocabulary = pieces.load(pieces.default_path())
    words = sorted({w for t in _random_texts(3000) for w in t.replace("▁", " ").split(" ") if w})
    expected = [library.encode(w) for w in words]
    spelled = [w for w in (" " + w for w in words)]
    packed = [b"".join(i.to_bytes(4, "little") for i in ids) for ids in expected]
    assert vocabulary._merge(spelled) == packed
    assert [vocabulary._merge_long(w) for w in spelled] == packed


def test_a_wrong_encoding_is_put_right_and_counted():
    vocabulary = pieces.PieceBpe(pieces.default_path())
    right, _ = vocabulary.encode(["some words"])
    broken = pieces.PieceBpe(pieces.default_path())
    broken._merge = lambda parts: [b"\x05\x00\x00\x00"] * len(parts)
    ids, corrected = broken.encode(["some words", ""])
    assert ids[0].tolist() == right[0].tolist() and corrected == [2, 0]


def test_single_bytes_and_marks_are_decoded_as_by_the_library(library):
    draw = random.Random(6)
    vocabulary = pieces.load(pieces.default_path())
    rows = [[draw.choice([draw.randrange(3, 259), draw.randrange(259, 32000), 0]) for _ in range(6)] for _ in range(3000)]
    assert [vocabulary.decode(ids) for ids in rows] == [library.decode(ids) for ids in rows]
    assert vocabulary.decode(None) == ""


def test_an_empty_table_gives_no_rows(spark):
    assert pieces.encode_texts(spark.createDataFrame([], "doc_id int, text string"), pieces.default_path()).collect() == []
