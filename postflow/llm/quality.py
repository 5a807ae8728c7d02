"""A document quality classifier that learns from document labels which passages matter.

Labels mark whole documents, though often a few passages decide. Each document
is a bag of passages (multiple-instance learning). Every passage is encoded; a
gated attention network, learned from the document labels alone, weighs the
passages of a document; the weighted mean of their codes is scored.

The model sees only the shares of character kinds and of repeated words in a
passage, so it judges the form of a text in any language. It is small: it is
fitted on the driver to a bounded sample of labelled documents and sent to the
tasks, which score every passage of every document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.llm.texts import map_texts

#: Words to a passage.
PASSAGE = 50
_UPPER = bytes(range(65, 91))
_DIGIT = b"0123456789"
_SIGNS = b"#$%&*+<=>@^_`~\\{}[]"
_KINDS = (_UPPER, _DIGIT, _SIGNS, b"!?", b"|/", b".,;:", b"'\"()-")
FEATURES = len(_KINDS) + 4


def passages(text: bytes | None) -> np.ndarray:
    """One row of features per passage of a UTF-8 text; a text without words is one empty passage."""
    words = (text or b"").split()
    rows = []
    for at in range(0, len(words), PASSAGE):
        part = words[at : at + PASSAGE]
        joined = b"".join(part)
        size, n = len(joined), len(part)
        shares = [(size - len(joined.translate(None, kind))) / size for kind in _KINDS]
        again = sum(map(bytes.__eq__, part, part[1:])) / n
        rows.append([*shares, again, len(set(part)) / n, min(size / n, 40) / 10, n / PASSAGE])
    return np.array(rows or [[0.0] * FEATURES])


@dataclass
class AttentionModel:
    """Weights of the encoder, the two attention gates and the scorer, and the scale of the features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def score(self, bags: list[np.ndarray]) -> np.ndarray:
        """The probability of label 1 for each bag of passages."""
        sizes = [len(b) for b in bags]
        x = (np.concatenate(bags) - self.mean) / self.scale
        return _forward(self.weights, x, np.cumsum([0, *sizes[:-1]]), np.repeat(np.arange(len(bags)), sizes))[-1]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _forward(w: dict[str, np.ndarray], x: np.ndarray, starts: np.ndarray, bag: np.ndarray) -> tuple[np.ndarray, ...]:
    code = np.tanh(x @ w["encode"] + w["encode_0"])
    view, gate = np.tanh(code @ w["view"]), _sigmoid(code @ w["gate"])
    weight = np.exp(np.clip((view * gate) @ w["attend"], -30, 30))
    weight /= np.add.reduceat(weight, starts)[bag]
    whole = np.add.reduceat(weight[:, None] * code, starts)
    return code, view, gate, weight, whole, _sigmoid(whole @ w["score"] + w["score_0"])


def fit(bags: list[np.ndarray], labels: np.ndarray, steps: int = 400, width: int = 12, seed: int = 3) -> AttentionModel:
    """Gradient descent on the log loss of the documents. With fewer than two labels present, their share is the score."""
    x = np.concatenate(bags) if bags else np.zeros((1, FEATURES))
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-3
    draw = np.random.default_rng(seed)
    shapes = {"encode": (x.shape[1], width), "encode_0": (width,), "view": (width, width), "gate": (width, width)}
    shapes |= {"attend": (width,), "score": (width,), "score_0": ()}
    w = {k: np.asarray(draw.normal(0, 0.3, shape)) for k, shape in shapes.items()}
    if len(set(labels.tolist())) < 2:
        share = np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99)
        return AttentionModel(mean, scale, w | {"score": np.zeros(width), "score_0": np.log(share / (1 - share))})
    x = (x - mean) / scale
    sizes = [len(b) for b in bags]
    starts, bag = np.cumsum([0, *sizes[:-1]]), np.repeat(np.arange(len(bags)), sizes)
    first, second = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    for step in range(1, steps + 1):
        code, view, gate, weight, whole, score = _forward(w, x, starts, bag)
        off = (score - labels) / len(labels)
        from_whole = (off[:, None] * w["score"])[bag]
        # Through the softmax: how far each passage's code lies from its document's mean.
        from_weight = weight * ((code - whole[bag]) * from_whole).sum(axis=1)
        on_view = from_weight[:, None] * w["attend"] * gate * (1 - view**2)
        on_gate = from_weight[:, None] * w["attend"] * view * gate * (1 - gate)
        on_code = weight[:, None] * from_whole + on_view @ w["view"].T + on_gate @ w["gate"].T
        on_code *= 1 - code**2
        slope = {
            "encode": x.T @ on_code,
            "encode_0": on_code.sum(axis=0),
            "view": code.T @ on_view,
            "gate": code.T @ on_gate,
            "attend": (view * gate).T @ from_weight,
            "score": whole.T @ off,
            "score_0": off.sum(),
        }
        for k in w:  # Adam
            g = slope[k] + 1e-4 * w[k]
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.99 * second[k] + 0.01 * g**2
            w[k] = w[k] - 0.03 * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
    return AttentionModel(mean, scale, w)


def train(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    sample: int = 3000,
) -> AttentionModel:
    """Fit to at most ``sample`` labelled documents, chosen by a hash of their ids.

    Labels other than 0 and 1 are ignored, and so are ids with both labels.
    """
    marks = labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("double").alias("label"))
    marks = marks.where("doc_id IS NOT NULL AND label IN (0, 1)").groupBy("doc_id").agg(F.avg("label").alias("label"))
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    # Chosen among the ids that have a document, then broadcast: at most ``sample`` rows.
    known = marks.where("label IN (0, 1)").join(texts.select("doc_id").distinct(), "doc_id", "left_semi")
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    found = map_texts(
        texts.join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_semi"),
        lambda batch: {"features": [passages(t).ravel().tolist() for t in batch]},
        "features array<double>",
        as_bytes=True,
    ).join(F.broadcast(chosen), "doc_id")
    rows = sorted(found.select("doc_id", "label", "features").collect())
    return fit([np.reshape(r["features"], (-1, FEATURES)) for r in rows], np.array([r["label"] for r in rows]))


def score_quality(docs: DataFrame, model: AttentionModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, score), one row per row of ``docs``; the score of a NULL text is that of an empty one."""

    def run(texts: list[bytes | None]) -> dict:
        return {"score": model.score([passages(t) for t in texts])}

    return map_texts(docs, run, "score double", id_col, text_col, as_bytes=True)


def keep_good(docs: DataFrame, model: AttentionModel, text_col: str = "text", least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``least``, as they are."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score([passages(t) for t in texts]) if len(texts) else [], dtype=float)

    return docs.where(score(F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))) >= least)
