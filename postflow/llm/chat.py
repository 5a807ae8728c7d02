"""Conversations as training text, in windows of a bounded number of tokens.

A turn is written as ``<|im_start|>role``, a new line, its text and
``<|im_end|>``. Control strings inside roles and texts are escaped, reversibly,
so only real turns carry marks.

Running totals of the turns' tokens decide where a window ends: it takes whole
turns while they fit the budget. The next window repeats the system turn and as
much of the latest history as its own limit allows, then goes on. Only
assistant texts are trained on, and only where they first appear: repeated ones
are masked. A turn larger than a window's room gets a window of its own.

Conversations are dealt out by id and read turn by turn in order, so a task
holds one window and its history at a time, however long a conversation is.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.llm.packing import load

START, END = "<|im_start|>", "<|im_end|>"
_MARKED = re.compile(re.escape(START) + "(.*?)\n(.*?)" + re.escape(END) + "\n", re.DOTALL)
#: Rows of a batch that a task puts out.
_ROWS = 500
WINDOW = "conv_id bigint, window int, text string, new_from bigint, n_turns int, loss array<struct<start:bigint,end:bigint>>"


def escape(text: str) -> str:
    """No ``<|`` is left: each gets one backslash more between its two signs than it had."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def _write(role: str, text: str) -> tuple[str, int]:
    """A turn as written, and where its text begins."""
    head = f"{START}{escape(role.encode('unicode_escape').decode())}\n"
    return f"{head}{escape(text)}{END}\n", len(head)


@dataclass
class _Turn:
    role: str
    text: str
    start: int
    before: int  # tokens of all earlier turns of the conversation
    tokens: int


@dataclass
class _Conversation:
    """What has to be remembered of a conversation while its turns pass by."""

    conv_id: int | None
    budget: int
    history: int
    system: _Turn | None = None
    past: list[_Turn] = field(default_factory=list)  # the latest turns already written
    new: list[_Turn] = field(default_factory=list)
    total: int = 0
    windows: int = 0

    def _repeated(self) -> list[_Turn]:
        """The system turn and the latest turns within the history's limit, whole turns only."""
        system = [self.system] if self.system and self.windows else []
        since = self.past[-1].before + self.past[-1].tokens if self.past else 0
        recent = [t for t in self.past if since - t.before <= self.history]
        return system + [t for t in recent if t is not self.system]

    def add(self, role: str, written: str, start: int, tokens: int) -> dict | None:
        """Take the next turn as written; returns the window that it no longer fits in."""
        turn = _Turn(role, written, start, self.total, tokens)
        self.total += tokens
        full = None
        if self.new:
            again = sum(t.tokens for t in self._repeated())
            if again + self.total - self.new[0].before > self.budget:
                full = self.close()
        if role == "system" and not self.total - tokens:
            self.system = turn
        self.new.append(turn)
        return full

    def close(self) -> dict:
        repeated = self._repeated()
        room = self.budget - sum(t.tokens for t in self.new)
        while repeated and sum(t.tokens for t in repeated) > room:  # a large turn leaves less room for history
            repeated.pop(1 if repeated[0] is self.system and len(repeated) > 1 else 0)
        at = new_from = sum(len(t.text) for t in repeated)
        loss = []
        for turn in self.new:
            if turn.role == "assistant":
                loss.append({"start": at + turn.start, "end": at + len(turn.text) - len(END) - 1})
            at += len(turn.text)
        made = {
            "conv_id": self.conv_id,
            "window": self.windows,
            "text": "".join(t.text for t in repeated + self.new),
            "new_from": new_from,
            "n_turns": len(self.new),
            "loss": loss,
        }
        written = self.past + self.new
        end = written[-1].before + written[-1].tokens
        self.past = [t for t in written if end - t.before <= self.history]
        self.new, self.windows = [], self.windows + 1
        return made


def format_conversations(
    turns: DataFrame, path: str, budget: int = 2048, history: int = 512, columns: tuple[str, str, str, str] = ("conv_id", "turn", "role", "text")
) -> DataFrame:
    """(conv_id, window, text, new_from, n_turns, loss), one row per window.

    ``columns`` names the conversation, the turn's number, the role and the
    text; ``path`` is the vocabulary that counts tokens. ``new_from`` is where
    the turns begin that no earlier window holds, ``n_turns`` their number, and
    ``loss`` lists the texts to train on, in characters of ``text``. The
    windows of a conversation follow each other in one partition.

    No window has more than ``budget`` tokens, unless a single turn has.

    NULL roles and texts are empty. Turns without a number come first, and those
    with the same one are ordered by role and text. Rows without a conversation
    id form one conversation. An empty table gives no windows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, now, made = load(path), None, []
        for batch in batches:
            rows = list(zip(*(batch.column(i).to_pylist() for i in range(3))))
            written = [_write(role, text) for _, role, text in rows]
            # Marks and escapes are counted too; no token spans the line's end between two turns.
            sizes = [len(ids) // 4 for ids in bpe.encode([text for text, _ in written])]
            for (conv_id, role, _), (text, start), size in zip(rows, written, sizes):
                if now is None or now.conv_id != conv_id:
                    made += [now.close()] if now else []
                    now = _Conversation(conv_id, budget, history)
                full = now.add(role, text, start, size)
                made += [full] if full else []
                if len(made) >= _ROWS:
                    yield pa.RecordBatch.from_pylist(made, schema)
                    made = []
        made += [now.close()] if now else []
        yield pa.RecordBatch.from_pylist(made, schema)

    schema = pa.schema(
        [("conv_id", pa.int64()), ("window", pa.int32()), ("text", pa.string()), ("new_from", pa.int64())]
        + [("n_turns", pa.int32()), ("loss", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))]
    )
    conv, turn, role, text = columns
    rows = turns.select(
        F.col(conv).cast("bigint").alias("conv_id"),
        F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
        F.col(turn).alias("turn"),
    )
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.drop("turn").mapInArrow(run, WINDOW)


def read_back(windows: DataFrame) -> DataFrame:
    """One row per conversation, from its windows alone, in the order ``format_conversations`` leaves them.

    (conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars):
    digests of all turns (role, new line, text, new line) and of all text to
    train on, both unescaped, and the characters of all windows. Reading stops
    with an error if a window does not hold the turns it announces.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, made = None, []
        for batch in batches:
            for w in batch.to_pylist():
                if now is None or now["conv_id"] != w["conv_id"]:
                    made += [finished(now)] if now else []
                    now = {"conv_id": w["conv_id"], "n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
                    now |= {"turns": hashlib.sha256(), "loss": hashlib.sha256()}
                found = _MARKED.findall(w["text"], w["new_from"])
                if len(found) != w["n_turns"]:
                    raise ValueError(f"conversation {w['conv_id']}, window {w['window']}: {len(found)} turns found")
                for role, text in found:
                    role = unescape(role).encode().decode("unicode_escape")
                    now["turns"].update(f"{role}\n{unescape(text)}\n".encode())
                for span in w["loss"]:
                    text = unescape(w["text"][span["start"] : span["end"]])
                    now["loss_chars"] += len(text)
                    now["loss"].update(text.encode())
                now["n_turns"] += len(found)
                now["formatted_chars"] += len(w["text"])
            if len(made) >= _ROWS:
                yield pa.RecordBatch.from_pylist(made, schema)
                made = []
        made += [finished(now)] if now else []
        yield pa.RecordBatch.from_pylist(made, schema)

    def finished(now: dict) -> dict:
        return now | {"turns_sha256": now["turns"].hexdigest(), "loss_sha256": now["loss"].hexdigest()}

    columns = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    kinds = {"bigint": pa.int64(), "string": pa.string()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in columns.split(", "))])
    return windows.mapInArrow(run, columns)
