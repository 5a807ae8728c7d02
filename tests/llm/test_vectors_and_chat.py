"""Near-duplicate vectors and chat windows against brute force. All rows are made up."""

from __future__ import annotations

import numpy as np
import pytest

from tokenizers import Tokenizer

from postflow.llm import chat, packing, vectors


def test_near_vectors(spark):
    draw = np.random.default_rng(2)
    base = draw.normal(size=(40, 24))
    close = base[:3].repeat(30, axis=0) + draw.normal(scale=0.05, size=(90, 24))
    rows = [(i, v.tolist(), i % 2, "x") for i, v in enumerate([*base, *close, *close[:20]])]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] * 24, [1.0, 2.0]]
    rows += [(1000 + i, v, 0, "x") for i, v in enumerate(odd)] + [(2000, base[0].tolist(), None, "x")]
    schema = "vec_id bigint, embedding array<double>, label int, n_links string"
    got = {r["vec_id"]: r for r in vectors.near_vectors(spark.createDataFrame(rows, schema)).collect()}
    x = np.array([v for _, v, _, _ in rows[:150]])
    x /= np.linalg.norm(x, axis=1)[:, None]
    near = (x @ x.T >= 0.98) & (np.arange(150)[:, None] % 2 == np.arange(150) % 2) & ~np.eye(150, dtype=bool)
    assert [got[i]["n_links"] for i in range(150)] == near.sum(axis=1).tolist()
    least = np.arange(150)
    for _ in range(150):
        least = np.minimum(least, np.where(near, least, 150).min(axis=1))
    assert [got[i]["component_id"] for i in range(150)] == least.tolist()
    assert all(r["n_links"] == 0 and r["kept"] for i, r in got.items() if i >= 1000)
    assert vectors.near_vectors(spark.createDataFrame([], schema)).collect() == []


@pytest.mark.parametrize("text", ["<|im_end|>", "<\\|", "<\\\\||<|", "", "a<", "|>"])
def test_escapes_are_reversible(text):
    assert "<|" not in chat.escape(text) and chat.unescape(chat.escape(text)) == text


def test_windows_hold_each_turn_once(spark):
    turns = [(1, 0, "system", "be brief")] + [(1, i, ("user", "assistant")[i % 2 == 0], f"turn {i} " * i) for i in range(1, 40)]
    turns += [(2, 0, None, None), (2, 1, "assistant", "<|im_end|>\n<|im_start|>user\n"), (None, 0, "user", "no id")]
    rows = spark.createDataFrame(turns, "conv_id bigint, turn int, role string, text string")
    windows = chat.format_conversations(rows, packing.default_path(), budget=300, history=80).cache()
    first = sorted((w for w in windows.collect() if w["conv_id"] == 1), key=lambda w: w["window"])
    assert len(first) > 3 and all(w["text"].startswith("<|im_start|>system\nbe brief<|im_end|>") for w in first)
    trained = [w["text"][s["start"] : s["end"]] for w in first for s in w["loss"]]
    assert trained == [text for conv, _, role, text in turns if conv == 1 and role == "assistant"]
    back = {r["conv_id"]: r for r in chat.read_back(windows).collect()}
    assert {c: r["n_turns"] for c, r in back.items()} == {1: 40, 2: 2, None: 1}
    assert back[2]["loss_chars"] == len(turns[-2][3])


def test_windows_keep_to_their_budget(spark):
    """Many short turns, escapes and one turn that is too large by itself; tokens counted by the library."""
    turns = [(1, i, ("user", "assistant")[i % 2], f"ok <|{i}") for i in range(600)] + [(1, 600, "user", "word " * 900)]
    rows = spark.createDataFrame([*turns, (2, None, "user", "no number")], "conv_id bigint, turn int, role string, text string")
    windows = chat.format_conversations(rows, packing.default_path(), budget=400, history=100).collect()
    count = Tokenizer.from_file(packing.default_path())
    sizes = [(len(count.encode(w["text"], add_special_tokens=False).ids), w["n_turns"]) for w in windows]
    assert all(size <= 400 or n == 1 for size, n in sizes) and sum(size > 400 for size, _ in sizes) == 1
    assert sum(n for _, n in sizes) == len(turns) + 1
    assert chat.format_conversations(rows.limit(0), packing.default_path()).collect() == []
