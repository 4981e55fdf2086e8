"""Keep or reject documents: counts of junk, and a classifier trained on labelled documents.

The classifier is a logistic regression over hashed words, word pairs and four-byte
pieces. It is fitted on a bounded sample of labelled documents, its probability is
calibrated on rows held out from the fit, and a fixed threshold decides.
"""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bronzeflow.llm.batches import map_slices
from bronzeflow.session import ship_package

# Labelled documents of each class that the classifier is fitted on at most.
SAMPLE = 600
# Reject a document whose calibrated probability of low quality reaches this.
REJECT = 0.5
BITS = 14
SYMBOLS = "#*$%&|<>"
MIN_WORDS, MAX_REPEATED, WINDOW = 20, 0.3, 8
SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long,"
    " n_repeat_words long, base_failed boolean, kept boolean, p_low double"
)
_MIX = np.random.default_rng(7).integers(1, 2**63, WINDOW, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def words_of(text: str | None) -> list[bytes]:
    """Words between spaces, tabs and line breaks, in UTF-8; no other character parts them."""
    return (text or "").encode().split()


def repeated_words(words: list[bytes]) -> int:
    """Words inside runs of eight words that the text has twice or more, the first included."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    ids = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    runs = sum(ids[i : i + n] * _MIX[i] for i in range(WINDOW))
    _, at, counts = np.unique(runs, return_inverse=True, return_counts=True)
    if len(counts) == n:
        return 0
    edges = np.zeros(len(words) + 1, np.int64)
    twice = np.flatnonzero(counts[at] > 1)
    edges[twice] += 1
    edges[twice + WINDOW] -= 1
    return int((np.cumsum(edges) > 0).sum())


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.encode().split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def features(text: str | None, words: list[bytes]) -> np.ndarray:
    """Slots of the hashed words, word pairs and four-byte pieces, each with its own weight table."""
    ids = np.fromiter(map(crc32, words), np.uint32, len(words))
    raw = np.frombuffer((text or "").encode(), np.uint8).astype(np.uint32)
    pieces = raw[:-3] | raw[1:-2] << 8 | raw[2:-1] << 16 | raw[3:] << 24 if len(raw) > 3 else raw[:0]
    mix, shift = np.uint32(0x9E3779B1), np.uint32(32 - BITS)
    kinds = (ids, ids[:-1] * np.uint32(31) + ids[1:], pieces)
    return [(kind * mix >> shift) + np.uint32(i << BITS) for i, kind in enumerate(kinds)]


@dataclass
class Classifier:
    """Logistic regression whose ``low`` is the calibrated probability of low quality."""

    weights: np.ndarray
    slope: float
    shift: float

    def score(self, slots: list[np.ndarray]) -> float:
        return float(sum(self.weights[s].mean() for s in slots if len(s)))

    def low(self, text: str | None, words: list[bytes]) -> float:
        return float(_sigmoid(self.slope * self.score(features(text, words)) + self.shift))


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit(labelled: pd.DataFrame, steps: int = 80, rate: float = 4.0) -> Classifier | None:
    """Fit on rows of (is_low, slots, shares); every fourth row of a class is held out to calibrate.

    Without two rows of each class there is nothing to tell apart, and the result is null.
    """
    low = labelled["is_low"].to_numpy(bool)
    if min(low.sum(), (~low).sum()) < 2:
        return None
    held = np.zeros(len(low), bool)
    for kind in (low, ~low):
        held[np.flatnonzero(kind)[1::4]] = True
    sizes = labelled["slots"].map(len).to_numpy() // 4
    rows = np.repeat(np.arange(len(low)), sizes)
    slots = np.frombuffer(b"".join(labelled["slots"]), "<u4")
    shares = np.frombuffer(b"".join(labelled["shares"]), "<f4")
    each = np.where(low, 0.5 / (low & ~held).sum(), 0.5 / (~low & ~held).sum()) * ~held
    weights, sums = np.zeros(3 << BITS), np.full(3 << BITS, 1e-12)
    for _ in range(steps):
        error = (low - _sigmoid(np.bincount(rows, weights[slots] * shares, len(low)))) * each
        slope = np.bincount(slots, error[rows] * shares, len(weights)) - 1e-9 * weights
        sums += slope**2
        weights += rate * slope / np.sqrt(sums)
    scores = np.bincount(rows, weights[slots] * shares, len(low))
    spread = scores.std() or 1.0
    x, y = np.stack([scores[held] / spread, np.ones(held.sum())], 1), low[held]
    line = np.zeros(2)
    for _ in range(25):  # Newton's method on two parameters, with a small penalty
        p = _sigmoid(x @ line)
        line += np.linalg.solve((x.T * (p * (1 - p))) @ x + 0.05 * np.eye(2), x.T @ (y - p) - 0.05 * line)
    return Classifier(weights.astype(np.float32), float(line[0] / spread), float(line[1]))


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Classifier | None:
    """Fit on at most ``sample`` labelled documents of each class, chosen by a hash of their id.

    Rows without an id, label or text are passed over; of documents that share an id the
    least text counts.
    """
    ids = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    texts = docs.where("text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ids = ids.join(texts, "doc_id", "left_semi")  # labels of other documents don't use up the sample
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = ids.where("quality = 0").orderBy(*order).limit(sample).unionAll(ids.where("quality > 0").orderBy(*order).limit(sample))
    rows = texts.join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "quality").agg(F.min("text").alias("text"))

    def make():
        def work(part):
            out = {"slots": [], "shares": []}
            for text in part.column("text").to_pylist():
                found = [np.unique(s, return_counts=True) for s in features(text, words_of(text)) if len(s)]
                out["slots"].append(b"".join(s.astype("<u4").tobytes() for s, _ in found))
                out["shares"].append(b"".join((n / n.sum()).astype("<f4").tobytes() for _, n in found))
            ids, quality = part.column("doc_id"), part.column("quality").to_pylist()
            return out | {"doc_id": ids, "is_low": [q == 0 for q in quality]}

        return work

    found = map_slices(rows, "doc_id long, is_low boolean, slots binary, shares binary", make).toPandas()
    return fit(found.sort_values("doc_id", ignore_index=True))


def verdict(text: str | None, model: Classifier | None, reject: float = REJECT) -> dict:
    """The counts of one text, and whether it is kept."""
    text = text or ""
    words = words_of(text)
    repeats = repeated_words(words)
    failed = len(words) < MIN_WORDS or repeats > MAX_REPEATED * len(words)
    p_low = None if model is None else model.low(text, words)
    return {
        "n_words": len(words),
        "word_chars": len(b"".join(words).decode()),
        "n_symbols": sum(map(text.count, SYMBOLS)),
        "n_dup_lines": repeated_lines(text),
        "n_repeat_words": repeats,
        "base_failed": failed,
        "kept": not failed and (p_low is None or p_low < reject),
        "p_low": p_low,
    }


def judge_quality(docs: DataFrame, labels: DataFrame, reject: float = REJECT) -> DataFrame:
    """Per row of ``docs`` (doc_id, text) its counts and whether it is kept.

    Null and empty texts have no words, and so are not kept. Repeated rows and null ids
    each get their own row; other columns are not read. Without labels of both classes the
    counts alone decide.
    """
    model = docs.sparkSession.sparkContext.broadcast(train(docs, labels))

    def make():
        def work(part):
            found = [verdict(text, model.value, reject) for text in part.column("text").to_pylist()]
            return {name: [row[name] for row in found] for name in found[0]} | {"doc_id": part.column("doc_id")}

        return work

    return map_slices(docs.select(F.col("doc_id").cast("long"), "text"), SCHEMA, make)


def keep_good(docs: DataFrame, labels: DataFrame, reject: float = REJECT) -> DataFrame:
    """The rows of ``docs`` that are kept, with all their columns.

    Rows with null or empty texts go. Repeated rows and those without an id are judged by their
    texts like all others.
    """
    ship_package(docs.sparkSession)
    model = docs.sparkSession.sparkContext.broadcast(train(docs, labels))

    @F.pandas_udf("boolean")
    def kept(texts: pd.Series) -> pd.Series:
        return pd.Series([verdict(text, model.value, reject)["kept"] for text in texts], dtype=bool)

    return docs.where(kept("text"))
