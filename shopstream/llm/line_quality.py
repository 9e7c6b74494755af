"""Quality of documents from a linear-chain conditional random field over their lines.

Every line is labelled good or bad.  A line's features are statistics of itself and of
its neighbours, and the chain adds how likely labels are to follow each other.  The
forward-backward algorithm gives each line's chance of being good, and the mean over
lines, weighted by length, is mapped to a score by a logistic curve.

Only documents have labels, so in training each line carries its document's.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.samples import least_hashed
from shopstream.llm.text_arrays import flat, slices, span_hashes, words

TRAINING_DOCS = 4000
TRAINING_CHARS = 20_000
STEPS = 300
_CLASSES = {"upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "mark": b".,;:!?'\"()-", "symbol": b"#*$%&|<>{}[]=+~^@\\/_"}
_TABLE = np.zeros((256, len(_CLASSES)), np.float32)
for _i, _chars in enumerate(_CLASSES.values()):
    _TABLE[list(_chars), _i] = 1
FEATURES = 4 + 2 + len(_CLASSES)


def line_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per line its features with those of the lines around it, and its bytes; and each text's first line.

    Every text has at least one line, an empty one if need be.
    """
    data, offsets = flat(column)
    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
    # A break that ends a text opens a line before the next text's, at the same place.
    first = np.searchsorted(breaks, offsets[:-1]) + np.arange(len(column))
    ends = np.empty(len(starts), np.int64)
    ends[:-1], ends[-1:] = starts[1:], len(data)
    size = ends - starts
    total = np.zeros((len(data) + 1, len(_CLASSES)), np.int64)
    np.cumsum(_TABLE[data], axis=0, out=total[1:], dtype=np.int64)
    share = (total[ends] - total[starts]) / np.maximum(size, 1)[:, None]
    begin, end, bounds = words(data, np.append(starts, len(data)))
    count = np.diff(bounds)
    line = np.repeat(np.arange(len(starts)), count)
    keys = np.sort((line.astype(np.uint64) << np.uint64(32)) | (span_hashes(data, begin, end) >> np.uint64(32)))
    new = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
    distinct = np.bincount((keys[new] >> np.uint64(32)).astype(np.int64), minlength=len(starts))
    some = np.maximum(count, 1)
    own = np.column_stack([np.ones(len(starts)), np.log1p(size) / 8, np.log1p(count) / 6, distinct / some - 1, np.bincount(line, end - begin, len(starts)) / some / 10,
                           np.minimum(np.bincount(line, end - begin == 1, len(starts)) / some, 1), share]).astype(np.float32)
    near = np.zeros((len(starts), 2 * FEATURES), np.float32)
    near[1:, :FEATURES], near[:-1, FEATURES:] = own[:-1], own[1:]
    near[first, :FEATURES] = 0
    near[first[1:] - 1, FEATURES:] = 0
    return np.column_stack([own, near]), size, first


def chances(lean: np.ndarray, first: np.ndarray, follow: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many chains at once: per line the chance of good, and per line of both labels with the line before.

    ``lean`` is each line's log-odds of good by its features, ``follow`` the 2 x 2 log-weights
    of label pairs.  Chains are handled side by side, so the loop is as long as the longest.
    """
    lengths = np.diff(np.append(first, len(lean)))
    order = np.argsort(-lengths, kind="stable")
    running = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), "left")
    emit = np.column_stack([np.ones(len(lean)), np.exp(np.clip(lean, -30, 30))])
    emit /= emit.sum(1, keepdims=True)
    step = np.exp(follow - follow.max())
    ahead, back = emit.copy(), np.ones_like(emit)
    for t in range(1, len(running)):
        at = first[order[: running[t]]] + t
        ahead[at] *= ahead[at - 1] @ step
        ahead[at] /= ahead[at].sum(1, keepdims=True)
    for t in range(len(running) - 1, 0, -1):
        at = first[order[: running[t]]] + t
        back[at - 1] = (emit[at] * back[at]) @ step.T
        back[at - 1] /= back[at - 1].sum(1, keepdims=True)
    both = ahead * back
    pairs = np.zeros((len(lean), 2, 2))
    later = np.setdiff1d(np.arange(len(lean)), first)
    pairs[later] = ahead[later - 1][:, :, None] * step * (emit[later] * back[later])[:, None, :]
    pairs[later] /= pairs[later].sum((1, 2), keepdims=True)
    return both[:, 1] / both.sum(1), pairs


@dataclass(frozen=True)
class QualityModel:
    """Weights of the features and of label pairs, and the curve from mean chance to score."""

    weights: np.ndarray
    follow: np.ndarray
    curve: tuple[float, float]

    def mean_chance(self, features: np.ndarray, size: np.ndarray, first: np.ndarray) -> np.ndarray:
        good = chances(features @ self.weights, first, self.follow)[0]
        weight = size + 1.0
        return np.add.reduceat(good * weight, first) / np.add.reduceat(weight, first)

    def score(self, column: pa.Array) -> np.ndarray:
        """Each text's chance of being good, from 0 to 1."""
        a, b = self.curve
        return 1 / (1 + np.exp(-(a * self.mean_chance(*line_features(column)) + b)))


def _ascend(gradient, start: np.ndarray, steps: int, rate: float) -> np.ndarray:
    """Adam: steps along the gradient, each weight scaled by its recent size."""
    x, m, v = start.astype(np.float64), 0.0, 0.0
    for t in range(1, steps + 1):
        g = gradient(x)
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        x = x + rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.99**t)) + 1e-8)
    return x


def fit_quality_model(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCS) -> QualityModel:
    """Fit on at most ``most`` labelled documents, taken whole, of at most ``TRAINING_CHARS`` characters.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and ``quality`` (0 or 1);
    rows with a null label don't count.  The sample is the distinct texts of least hashes, with
    half its room for each label.  Labels are joined to hashes, and only the sample's texts are fetched.
    """
    text = F.coalesce("text", F.lit(""))
    short = docs.where(F.length(text) <= TRAINING_CHARS)
    known = labels.where(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("int").alias("label"))
    sample = least_hashed(short.select("doc_id", F.xxhash64(text).alias("draw")).join(known, "doc_id"), most)
    # At most ``most`` ids, so they are broadcast.
    rows = short.select("doc_id", text.alias("text")).join(F.broadcast(sample), "doc_id").dropDuplicates(["label", "draw"]).collect()
    rows.sort(key=lambda r: (r["draw"], r["label"]))
    labels = np.array([r["label"] for r in rows], np.float64)
    if len(set(labels)) < 2:
        return QualityModel(np.zeros(3 * FEATURES), np.zeros((2, 2)), (0.0, 3.0 if labels.all() else -3.0))
    # A few texts at a time, since reading features takes many times the memory of the text.
    parts = [line_features(pa.array([r["text"] for r in rows[i : i + 64]], pa.large_string())) for i in range(0, len(rows), 64)]
    before = np.cumsum([0, *(len(size) for _, size, _ in parts)])
    features, size = np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
    first = np.concatenate([p[2] + n for p, n in zip(parts, before)])
    line_label = np.repeat(labels, np.diff(np.append(first, len(size))))
    # Both labels weigh the same, however rare one is.
    weight = np.where(line_label == 1, 0.5 / max(line_label.sum(), 1), 0.5 / max((1 - line_label).sum(), 1))
    later = np.setdiff1d(np.arange(len(size)), first)
    seen = np.zeros((2, 2))
    np.add.at(seen, (line_label[later].astype(int), line_label[later].astype(int)), weight[later])

    def gradient(x: np.ndarray) -> np.ndarray:
        good, pairs = chances(features @ x[:-4], first, x[-4:].reshape(2, 2))
        expected = (pairs * weight[:, None, None]).sum(0)
        return np.append(features.T @ ((line_label - good) * weight), (seen - expected).ravel()) - 1e-4 * x

    found = _ascend(gradient, np.zeros(features.shape[1] + 4), STEPS, 0.1)
    model = QualityModel(found[:-4], found[-4:].reshape(2, 2), (1.0, 0.0))
    mean = model.mean_chance(features, size, first)
    balance = np.where(labels == 1, 0.5 / labels.sum(), 0.5 / (1 - labels).sum())

    def slope(x: np.ndarray) -> np.ndarray:
        error = (labels - 1 / (1 + np.exp(-(x[0] * mean + x[1])))) * balance
        return np.array([error @ mean, error.sum()]) - 1e-4 * x

    a, b = _ascend(slope, np.array([4.0, -2.0]), 1000, 0.05)
    return QualityModel(found[:-4], found[-4:].reshape(2, 2), (float(a), float(b)))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher is better) and ``predicted`` (1 from 0.5) of each whole text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null or empty text
    is scored as one empty line.  Repeated rows get equal scores.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 2 << 20):
                score = shared.value.score(part.column(1)).astype(np.float64)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(score), pa.array((score >= 0.5).astype(np.int32))], ["doc_id", "score", "predicted"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double, predicted int")
