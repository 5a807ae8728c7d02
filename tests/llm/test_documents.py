"""The document operators against brute force on small tables with odd rows. All texts are made up."""

from __future__ import annotations

import os
import random
import re
import textwrap
import tracemalloc

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from postflow.llm import licenses, packing, personal_data, quality, repeats, simhash, sketches, word_bpe

WORDS = "the of and to in copy train éclair data, line. end! 7 x9".split()
SCHEMA = "doc_id bigint, text string, component_id string, kept int, ids string"


def _texts() -> dict[int | None, str | None]:
    """Random texts, near and exact copies, a shared passage, and odd ones; columns clash with results."""
    draw = random.Random(4)
    some = lambda n: " ".join(draw.choices(WORDS, k=n))
    long, passage = some(3000), some(40)
    texts: dict[int | None, str | None] = {i: some(draw.randrange(60)) for i in range(60)}
    texts |= {70: long, 71: long, 72: long + " more", 73: None, 74: "", 75: " \n\t ", 76: "one", 77: "one"}
    texts |= {80 + i: f"{some(20)}\n{passage} {some(9)}" for i in range(15)}
    return texts | {-5: passage, None: some(30)}


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "c", 1, None) for i, t in _texts().items()], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _fingerprint(text: str | None) -> int:
    words = [w for w in (text or "").encode().lower().replace(b"\n", b" ").replace(b"\t", b" ").split(b" ") if w]
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(ids: list, linked) -> dict:
    least = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if least[a] < least[b] and linked(a, b):
                    least[b], changed = least[a], True
    return least


def test_simhash_groups(docs, empty):
    got = {r["doc_id"]: r for r in simhash.near_duplicate_groups(docs).collect()}
    texts = _texts()
    marks = {i: _fingerprint(t) for i, t in texts.items()}
    assert {i: int(r["fingerprint"], 16) for i, r in got.items()} == marks
    ids = [i for i in texts if i is not None]
    want = _components(ids, lambda a, b: (marks[a] ^ marks[b]).bit_count() <= 2)
    assert {i: got[i]["component_id"] for i in ids} == want
    assert simhash.near_duplicate_groups(empty).collect() == []


@pytest.mark.parametrize("crowd", [2, 200])
def test_close_pairs_link_all_within_the_distance(spark, crowd):
    draw = random.Random(1)
    centre = draw.getrandbits(63)
    marks = {centre} | {centre ^ 1 << draw.randrange(63) ^ 1 << draw.randrange(63) for _ in range(150)}
    marks |= {draw.getrandbits(63) for _ in range(50)} | {0, 3, -1, -4}
    pairs = simhash.close_pairs(spark.createDataFrame([(m,) for m in marks], "bits bigint"), 2, crowd).collect()
    near = lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 2
    assert all(near(a, b) for a, b in pairs)
    linked = {(a, b) for a, b in pairs} | {(b, a) for a, b in pairs}
    assert _components(sorted(marks), near) == _components(sorted(marks), lambda a, b: (a, b) in linked)


def test_repeated_passages_are_cut(docs, empty):
    texts = {i: (t or "").split() for i, t in _texts().items()}
    order = lambda i: float("-inf") if i is None else i
    first: dict[tuple, float] = {}
    for i, words in texts.items():
        for at in range(len(words) - 12):
            run = tuple(words[at : at + 13])
            first[run] = min(order(i), first.get(run, float("inf")))
    got = {r["doc_id"]: r for r in repeats.remove_repeats(docs).collect()}
    assert len(got) == len(texts)
    for i, words in texts.items():
        gone = {at + k for at in range(len(words) - 12) if first[tuple(words[at : at + 13])] < order(i) for k in range(13)}
        assert got[i]["kept"] == " ".join(w for k, w in enumerate(words) if k not in gone)
        assert (got[i]["n_words"], got[i]["n_removed"]) == (len(words), len(gone))
        assert sum(p["end"] - p["start"] for p in got[i]["paths"]) == len(gone)
    laid = {r["doc_id"]: r for r in repeats.remove_repeats(docs, layout=True, carry=["kept"]).collect()}
    assert laid[75]["kept"] == " \n\t " and laid[75]["carried"]["kept"] == 1
    assert laid[80]["kept"].split() == got[80]["kept"].split()
    assert repeats.remove_repeats(empty).collect() == []


def test_edges_with_equal_hashes_but_other_words_are_struck_off():
    source = [b"a b c d e f".split(), b"x c d e y".split()]
    # Made-up hashes: 9 stands for "a b c" in the source and for "z b c" in the path asked for.
    places = [(1, 0, 2), (2, 0, 3), (5, 1, 2), (9, 0, 0)]
    known = np.array(places, dtype=[("edge", np.uint64), ("doc", np.int32), ("start", np.int32)])
    asked, edges = b"z b c d e y".split(), np.array([9, 7, 1, 5], dtype=np.uint64)
    assert repeats.differing_edges(asked, edges, source, known, 3) == [0, 1]
    whole = np.array([1, 2], dtype=np.uint64)
    assert repeats.differing_edges(b"c d e f".split(), whole, source, known, 3) == []


def test_packing_keeps_every_token_once(docs, empty):
    path = packing.default_path()
    rows = packing.pack_documents(docs, path, capacity=64, with_ids=True).collect()
    library = Tokenizer.from_file(path)
    found: dict = {}
    for r in sorted(rows, key=lambda r: r["piece"]):
        assert r["start"] == len(found.get(r["doc_id"], b"")) // 4 and len(r["ids"]) == 4 * r["length"]
        found[r["doc_id"]] = found.get(r["doc_id"], b"") + r["ids"]
    for i, text in _texts().items():
        assert np.frombuffer(found[i], "<u4").tolist() == library.encode(text or "", add_special_tokens=False).ids + [2]
    used: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == used.get(r["sequence_id"], 0)
        used[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(used.values()) <= 64
    assert len(used) <= 11 / 9 * -(-sum(used.values()) // 64) + 1  # what best fit, longest first, guarantees
    assert packing.pack_documents(empty, path).collect() == []


def test_dominance_never_costs_a_sequence():
    draw = random.Random(6)
    for _ in range(200):
        counts = {draw.randrange(1, 65): draw.randrange(1, 9) for _ in range(draw.randrange(1, 30))}
        plan = packing.plan_sequences(counts, 64)
        placed: dict[int, int] = {}
        for n, lengths in plan:
            assert sum(lengths) <= 64
            for length in lengths:
                placed[length] = placed.get(length, 0) + n
        assert placed == counts
        assert sum(n for n, _ in plan) <= sum(n for n, _ in packing._best_fit(counts, 64))


def test_word_bpe_equals_the_library(docs, empty):
    path = word_bpe.default_path()
    library, own = Tokenizer.from_file(path), word_bpe.load(path)
    draw = random.Random(8)
    letters = "abcdefgihnost'éßΣİ!?<|> \n\x85012"
    texts = ["".join(draw.choices(letters, k=draw.randrange(50))) for _ in range(3000)]
    texts += ["ab<|endoftext|>c <|startoftext|>", "a" * 5000, "ha" * 40, "!" * 300]
    # Letters and numbers that only some versions of Unicode know.
    texts += [f"a{c}a!{c}! 1{c}" for c in map(chr, [*range(1, 0xD800, 7), 0xA7DC, 0x10940, 0x10D50, 0x12550, 0x18E00, 0x323B0])]
    for text, ids in zip(texts, own.encode(texts)):
        want = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == want
        assert own.decode(ids) == library.decode(want, skip_special_tokens=False)
    rows = word_bpe.decode_ids(word_bpe.encode_texts(docs, path), path).collect()
    assert {r["doc_id"]: r["decoded"] for r in rows}[76] == "one</w>"
    assert word_bpe.encode_texts(empty, path).collect() == []


def _plain_sketch(text):
    """The fingerprint in plain integers: shingles of three words, one in four kept."""
    raw, odd, top = (text or "").encode(), 0x9E3779B97F4A7C15, 1 << 64
    words = [xxhash.xxh64_intdigest(w) for w in raw.lower().split()]
    length, kept = min(3, max(1, len(words))), set()
    for at in range(len(words) - length + 1):
        made = 0
        for word in words[at : at + length]:
            made = (made * odd + word) % top
        made = (made ^ made >> 31) * odd % top
        kept |= {made >> 30 & 0xFFFFFFFF} if made < top // 4 else set()
    return f"{xxhash.xxh64_intdigest(raw):016x}" + "".join(f"{k:08x}" for k in sorted(kept))


def test_sketches_are_exact_and_keep_no_words():
    many = " ".join(f"Word{i}" for i in range(50_000))
    for text in (None, "", " \n", "One", "one TWO", "a b c a b c a b c", "\u00c9t\u00e9 \u00e9t\u00e9\x0b\x1c x \u00a0 y", many[:5000]):
        assert sketches.sketch(text) == _plain_sketch(text)
    tracemalloc.start()
    sketches.sketch(many)
    held, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert held < 1_000_000


def test_sketches_estimate_containment(docs, empty):
    draw = random.Random(3)
    words = [f"w{draw.randrange(10**6)}" for _ in range(8000)]
    whole, part = " ".join(words), " ".join(words[:800] + [f"v{i}" for i in range(800)])
    assert sketches.likeness(sketches.sketch(whole), sketches.sketch(part)) == pytest.approx(0.5, abs=0.08)
    both = sketches.merged(sketches.sketch(whole), sketches.sketch("one two three four"))
    assert sketches.likeness(both, sketches.sketch(whole)) == 1
    assert sketches.likeness(sketches.sketch("a"), sketches.sketch("b")) == 0
    rows = {r["doc_id"]: r["fingerprint"] for r in sketches.fingerprint_documents(docs).collect()}
    assert rows[70] == rows[71] != rows[72] and rows[73] == rows[74]
    assert sketches.fingerprint_documents(empty).collect() == []


#: The known sentences, with the first of the words to choose from.
KNOWN = {name: re.sub(r"\(([^()|]*)\|[^()]*\)", r"\1", text) for name, text in licenses.SENTENCES.items()}


def test_licenses(spark, empty):
    mit = [KNOWN[s] for s in ("mit-grant", "mit-condition", "mit-warranty")]
    wrapped = " ".join(mit).replace(" of ", "\nof ")
    texts = ["Some line without a stop\nReleased under the MIT license.", wrapped, mit[2] + " " + mit[0], "", None]
    texts.append(" ".join(KNOWN[s] for s in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")))
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, licenses string")
    got = {r["doc_id"]: r["licenses"] for r in licenses.scan_licenses(rows).collect()}
    assert got == {0: ["MIT"], 1: ["MIT"], 2: [], 3: [], 4: [], 5: ["BSD-3-Clause"]}
    assert licenses.scan_licenses(empty).collect() == []
    assert "Python" not in licenses.scan_licenses(rows)._jdf.queryExecution().toString()


def _licenses(spark, texts: list[str]) -> list[list[str]]:
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    return [r["licenses"] for r in licenses.scan_licenses(rows).orderBy("doc_id").collect()]


def test_every_license_rule_holds_for_its_own_sentences(spark):
    for between in (" ", "\n\n"):
        texts = [between.join(KNOWN[s] for s in order) for _, order in licenses.RULES]
        assert _licenses(spark, texts) == [[licence] for licence, _ in licenses.RULES]


def test_wrapped_licenses_in_comments_after_a_copyright_line(spark):
    texts, want = [], []
    for licence, order in licenses.RULES:
        lines = ["Copyright (c) 2020 J. Doe"]  # made up
        for name in order:
            lines += [*textwrap.wrap(KNOWN[name], 60), ""]
        for sign in (" * ", "# ", "// ", ""):
            for first in (lines[:1], [*lines[:1], ""], ["Some title", *lines[:1]]):
                texts.append("\n".join(sign + line for line in first + lines[1:]))
                want.append([licence])
    assert _licenses(spark, texts) == want


def test_repeats_within_a_range_are_compared_word_by_word():
    """Forced equal hashes for different words, and true repeats beside them."""
    texts = [b"a b c d e", b"p q r s t", b"x a b c d"]
    edges = [np.array(e, dtype=np.uint64) for e in ([1, 2, 3], [1, 2, 3], [9, 1, 2])]
    keys = np.repeat([5, 6, 7], 3)
    assert repeats.held_within(texts, edges, keys, 3).tolist() == [False] * 7 + [True, True]


@pytest.mark.parametrize("repeat", [1, 2])
def test_documents_that_share_an_id_are_both_kept(spark, repeat):
    rows = [(5, "one text about rivers and hills"), (5, "quite another story of ships at sea"), (7, "one text about rivers and hills"), (None, "no id")]
    docs = spark.createDataFrame(rows * repeat, "doc_id bigint, text string")
    kept = sorted(tuple(r) for r in simhash.drop_near_duplicates(docs.where("doc_id IS NOT NULL")).collect())
    assert kept == sorted(rows[:2])
    assert simhash.drop_near_duplicates(docs).count() == 2 + repeat


def test_licenses_of_named_owners_and_programs(spark):
    bsd = [KNOWN[s] for s in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")]
    owners = ["the copyright holder", "Example Corp", "Example, Inc.", "the University of\n * Examples"]  # made up
    texts = [" ".join(bsd).replace(licenses.OWNER, owner) for owner in owners] + [" ".join(bsd[:3])]
    assert _licenses(spark, texts) == [["BSD-3-Clause"]] * len(owners) + [["BSD-2-Clause"]]
    notice = """# {0} is free software{1} you can redistribute it and/or modify
# it under the terms of the GNU {2} as published by
# the Free Software Foundation{3} either version {4} of the License, or
# (at your option) any later version.
#
# {0} is distributed in the hope that it will be useful,
# but WITHOUT ANY WARRANTY; without even the implied warranty of
# MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
# GNU {2} for more details."""
    gpl = "General Public License"
    texts = [
        notice.format("This program", ":", gpl, ",", 3),
        notice.format("This program", ";", gpl, ";", 2),
        notice.format("This library", ";", f"Lesser {gpl}", ";", 2.1),
        notice.format("Example", ":", f"Lesser {gpl}", ",", 3),
        notice.format("Example", ":", f"Affero {gpl}", ",", 3),
        "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL",
    ]
    want = ["GPL-3.0-or-later", "GPL-2.0-or-later", "LGPL-2.1-or-later", "LGPL-3.0-or-later", "AGPL-3.0-or-later", "MPL-2.0"]
    assert _licenses(spark, texts) == [[x] for x in want]


def test_license_notices_in_other_words(spark):
    want = {
        "This project is licensed under the MIT License.": ["MIT"],
        "This project is not licensed under the MIT License.": [],
        "// SPDX-License-Identifier: Apache-2.0\nint x;": ["Apache-2.0"],
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.": ["ISC"],
        "   Apache License\n   Version 2.0, January 2004\n   http://www.apache.org/licenses/": ["Apache-2.0"],
        "GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\n Copyright (C) 2007": ["GPL-3.0-only"],
        "This is free and unencumbered software released into the public domain.\n\nAnyone": ["Unlicense"],
        "Distributed under the Boost Software License, Version 1.0.": ["BSL-1.0"],
        "The museum is licensed under the city's rules.": [],
    }
    assert dict(zip(want, _licenses(spark, list(want)))) == want
    bsd = [KNOWN[s].replace(licenses.OWNER, "Example Corp") for s in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")]
    two, three = " ".join(bsd[:3]), " ".join(bsd)
    assert _licenses(spark, [f"{two}\n\n{three}", f"{three}\n\n{two}"]) == [["BSD-3-Clause", "BSD-2-Clause"]] * 2


def test_licenses_of_spdx_expressions(spark):
    want = {
        "# SPDX-License-Identifier: MIT OR Apache-2.0\nx = 1": ["MIT", "Apache-2.0"],
        "/* SPDX-License-Identifier: GPL-2.0 WITH Linux-syscall-note */": ["GPL-2.0-only"],
        "// SPDX-License-Identifier: ((GPL-2.0+ WITH Linux-syscall-note) OR BSD-3-Clause)": ["BSD-3-Clause", "GPL-2.0-or-later"],
        "SPDX-License-Identifier: MIT AND (Zlib OR ISC)": ["MIT", "ISC", "Zlib"],
        "SPDX-License-Identifier: LGPL-2.1": ["LGPL-2.1-only"],
        "SPDX-License-Identifier: MIT\nor Zlib and more": ["MIT"],
        "SPDX-License-Identifier: Unheard-Of-1.0": [],
        "Choose this or that and go with MIT": [],
    }
    assert dict(zip(want, _licenses(spark, list(want)))) == want


#: Texts with a find, the same in a looser form, and a number that is nobody's. All are made up.
REPEATED = [
    ("Call +1 555 010 4477 before noon. If nobody answers, {} is the same line; order {} is not.", "phone", "5550104477", "5550198231"),
    ("Call +49 30 901 820 11 today, or {} from the city, and quote {} there.", "phone", "030/90182011", "030/77182654"),
    ("Pay with 4111 1111 1111 1111 now. The card {} was charged for item {} twice.", "card", "4111/1111/1111/1111", "4929/5010/2201/7743"),
    ("Write to jo.doe@example.com soon. The mailbox {} is full since {} o'clock.", "email", "jo.doe@example", "12"),
]


@pytest.mark.parametrize("text, kind, again, other", REPEATED)
def test_a_find_is_also_found_in_another_form(spark, data_dir, text, kind, again, other):
    model = _personal_model(spark, data_dir)
    text = text.format(again, other)
    added = [(text[a:b], personal_data.KINDS[k]) for a, k, b, strict in personal_data.all_spans(text, model) if not strict]
    assert added == [(again, kind)]
    # Without links nothing is added, nor where the full form is missing.
    unlinked = personal_data.SkipChain(model.shape, model.beside, 0 * model.alike)
    assert all(strict for *_, strict in personal_data.all_spans(text, unlinked))
    assert personal_data.all_spans(f"only {again} and {other}", model) == []


_MODELS: list = []


def _personal_model(spark, data_dir):
    if not _MODELS:
        _MODELS.append(personal_data.train(spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")))
    return _MODELS[0]


def test_personal_data_is_labelled_alike(spark, docs, empty):
    phone = "+1 (555) 555-0142"  # made up, as all numbers here
    texts = [f"call {phone} or {i} mail a.b{i}@example.com from 10.0.0.{i} now" for i in range(50)]
    texts += ["card 4111 1111 1111 1111 and 4111111111111112", "10.0.0.300 is none", None, ""]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, spans string")
    model = personal_data.train(rows)
    got = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["spans"] if s["strict"]] for r in
           personal_data.find_personal_data(rows, model).collect()}
    assert [texts[7][a:b] for _, a, b in got[7]] == [phone, "a.b7@example.com", "10.0.0.7"]
    assert [k for k, *_ in got[50]] == ["card"] and got[51] == got[52] == got[53] == []
    clean = {r["doc_id"]: r["text"] for r in personal_data.redact(rows, model).collect()}
    assert clean[7] == "call [phone] or 7 mail [email] from [ip] now" and clean[51] == texts[51] and clean[52] is None
    assert personal_data.find_personal_data(empty, personal_data.train(empty)).collect() == []


def test_quality_learns_held_out_documents(spark, data_dir, empty):
    folder = os.path.join(data_dir, "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    model = quality.train(docs, labels.where("doc_id % 2 = 0"))
    held = quality.score_quality(docs, model).join(labels.where("doc_id % 2 = 1"), "doc_id").collect()
    assert sum((r["score"] >= 0.5) == (r["quality"] == 1) for r in held) >= 0.97 * len(held)
    nothing = quality.train(empty, labels)
    assert {r["score"] for r in quality.score_quality(docs.limit(5), nothing).collect()} == {0.5}

