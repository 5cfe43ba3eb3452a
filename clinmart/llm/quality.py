"""A quality classifier: histogram gradient-boosted trees over document statistics.

Statistics of whole texts are computed per Arrow batch with numpy. The trees are grown on
a bounded sample of labelled documents, where every statistic is cut into at most 64 bins
and splits are found from histograms of gradients. A finished model is a few flat arrays
that all documents walk through at once, level by level.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinmart.llm.words import Words, slices, split_words

#: At most so many labelled documents are used for fitting, chosen by a hash of their id.
MOST_LABELLED = 20_000
BINS, TREES, DEPTH, RATE, LEAST_WEIGHT, PENALTY = 64, 80, 4, 0.15, 2.0, 1.0


def _class_table(*codes: str) -> np.ndarray:
    table = np.zeros((256, len(codes)), np.float32)
    for i, chars in enumerate(codes):
        table[[ord(c) for c in chars], i] = 1
    return table


_CLASSES = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789", ".,;:?", "!", "#$%&*@^~", "|<>{}[]\\/=_+", " ", "\n", "'\"()-")
_MEMBER = _class_table(*_CLASSES).argmax(axis=1).astype(np.uint8)
_MEMBER[_class_table(*_CLASSES).sum(axis=1) == 0] = len(_CLASSES)


def statistics(words: Words, bounds: np.ndarray) -> np.ndarray:
    """One row of statistics per text; a text without words has zeros."""
    n, size, counts = len(bounds) - 1, np.diff(bounds), words.counts()
    kinds = len(_CLASSES) + 1
    owner = np.repeat(np.arange(n), size)
    shares = np.bincount(owner * kinds + _MEMBER[words.data], minlength=n * kinds).reshape(n, kinds) / np.maximum(size, 1)[:, None]
    length = words.end - words.begin
    of = words.owner()
    per_word = np.maximum(counts, 1)
    mean = np.bincount(of, length, n) / per_word
    spread = np.sqrt(np.maximum(np.bincount(of, length.astype(float) ** 2, n) / per_word - mean**2, 0))
    last = words.data[words.end - 1]
    endings = [np.bincount(of, _MEMBER[last] == kind, n) / per_word for kind in (3, 4, 5)]
    first = np.bincount(of, _MEMBER[words.data[words.begin]] == 0, n) / per_word
    again = np.zeros(len(of), bool)
    again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (of[1:] == of[:-1])
    distinct, most = np.zeros(n), np.zeros(n)
    for i, (a, b) in enumerate(zip(words.first[:-1], words.first[1:])):
        if b > a:
            own = np.sort(words.hashes[a:b])
            begin = np.flatnonzero(np.r_[True, own[1:] != own[:-1]])
            distinct[i], most[i] = len(begin), np.diff(np.r_[begin, len(own)]).max()
    columns = [np.log1p(size), np.log1p(counts), mean, spread, *endings, first, np.bincount(of, again, n) / per_word]
    return np.column_stack([shares, *columns, distinct / per_word, distinct / np.sqrt(per_word), most / per_word]).astype(np.float32)


def _batch_statistics(part: pa.RecordBatch) -> np.ndarray:
    words = split_words(part.column("text"))
    return statistics(words, words.bounds)


@dataclass
class Trees:
    """All trees end to end: node i splits ``feature[i]`` at ``limit[i]``, its left child is 2i + 1 within the tree."""

    start: float
    feature: np.ndarray
    limit: np.ndarray
    leaf: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each row."""
        total = np.full(len(x), self.start)
        rows = np.arange(len(x))
        for feature, limit, leaf in zip(self.feature, self.limit, self.leaf):
            node = np.zeros(len(x), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[rows, feature[node]] > limit[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray) -> Trees:
    """Grow trees for labels 0 and 1 by Newton steps on the logistic loss. Without both labels, a constant."""
    mean = float(np.clip(y.mean() if len(y) else 0.5, 0.01, 0.99))
    inner = 2**DEPTH - 1
    model = Trees(float(np.log(mean / (1 - mean))), *(np.zeros((TREES, k), t) for k, t in ((inner, np.int64), (inner, np.float32), (inner + 1, float))))
    if len(set(y.tolist())) < 2:
        return model
    cuts = [np.unique(np.quantile(x[:, j], np.arange(1, BINS) / BINS).astype(np.float32)) for j in range(x.shape[1])]
    bins = np.column_stack([np.searchsorted(c, x[:, j], "left") for j, c in enumerate(cuts)])
    total = np.full(len(y), model.start)
    for t in range(TREES):
        chance = 1 / (1 + np.exp(-total))
        slope, bend = y - chance, chance * (1 - chance)
        node = np.zeros(len(y), np.int64)
        for depth in range(DEPTH):
            low, width = 2**depth - 1, 2**depth
            best = np.full(width, 1e-6)
            pick, limit = np.zeros(width, np.int64), np.full(width, np.inf, np.float32)
            for j, own in enumerate(cuts):
                at = (node - low) * BINS + bins[:, j]
                g = np.bincount(at, slope, width * BINS).reshape(width, BINS).cumsum(axis=1)
                h = np.bincount(at, bend, width * BINS).reshape(width, BINS).cumsum(axis=1)
                gain = g**2 / (h + PENALTY) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + PENALTY) - g[:, -1:] ** 2 / (h[:, -1:] + PENALTY)
                gain[(h < LEAST_WEIGHT) | (h[:, -1:] - h < LEAST_WEIGHT)] = 0
                gain = gain[:, : len(own)]
                if not gain.size:
                    continue
                cut = gain.argmax(axis=1)
                value = gain[np.arange(width), cut]
                better = value > best
                best[better], pick[better], limit[better] = value[better], j, own[cut[better]]
            model.feature[t, low : low + width], model.limit[t, low : low + width] = pick, limit
            node = 2 * node + 1 + (x[np.arange(len(y)), pick[node - low]] > limit[node - low])
        leaf = node - inner
        model.leaf[t] = RATE * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + PENALTY)
        total += model.leaf[t][leaf]
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, most_labelled: int = MOST_LABELLED) -> Trees:
    """Fit on the labelled documents: ``labels`` has ``doc_id`` and ``quality`` (0 or 1); others are ignored.

    Labels without a document, null labels and null ids are left out.
    """
    chosen = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("quality"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(most_labelled)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                rows = pa.array(_batch_statistics(part).astype(float).tolist(), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("quality"), rows], ["doc_id", "quality", "x"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    measured = texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "quality").mapInArrow(measure, "doc_id long, quality int, x array<double>")
    table = measured.toArrow().sort_by("doc_id")
    x = np.array(table.column("x").to_pylist(), np.float32) if len(table) else np.zeros((0, 1), np.float32)
    return fit(x, table.column("quality").to_numpy().astype(float))


def score_quality(docs: DataFrame, model: Trees) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: better) of every input row, in one pass without a shuffle.

    Reads ``doc_id`` and ``text`` and ignores other columns. Null and empty texts are scored as texts
    without words; null ids and repeated rows are scored like others.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(model.score(_batch_statistics(part)))], ["doc_id", "score"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(score, "doc_id long, score double")
