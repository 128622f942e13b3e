"""A quality score from gradient-boosted trees over statistics of a document.

Features are cut into quantile bins; each tree finds its splits in histograms of
the bins.  All trees have the same depth, so they flatten into arrays: the child
of node ``i`` is ``2 i + 1`` or ``2 i + 2``, and scoring walks all documents of a
batch down all trees at once.

Trees are fitted on the driver, on statistics of a bounded sample of labelled
documents.  Scoring runs on the executors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindle.llm.line_crf import FEATURES as LINE_FEATURES
from spindle.llm.line_crf import measure
from spindle.llm.text_batches import Slice, slices

#: Labelled documents that the fit reads at most, chosen by a hash of their id.
FIT_DOCUMENTS = 20_000
TREES, DEPTH, BINS, RATE, RIDGE = 60, 4, 32, 0.2, 5.0


def document_statistics(part: Slice) -> np.ndarray:
    """A row per document: sizes, shares of symbols and repeats, and the mean and most of its line features."""
    found = measure(part)
    words = np.maximum(found.n_words, 1)
    chars = np.maximum(found.word_chars, 1)
    lines = np.bincount(found.doc, minlength=part.n)
    mean = np.column_stack([np.bincount(found.doc, f, part.n) for f in found.features.T]) / np.maximum(lines, 1)[:, None]
    most = np.zeros((part.n, LINE_FEATURES))
    np.maximum.at(most, found.doc, found.features)
    return np.column_stack([
        np.log1p(found.n_words), chars / words, found.n_symbols / chars, found.n_dup_lines / np.maximum(lines, 1),
        found.n_repeat_words / words, np.log1p(lines), mean[:, 1:], most[:, 1:],
    ])


@dataclass
class FlatTrees:
    """``feature`` and ``cut`` of each inner node, ``leaf`` values, by tree; ``start`` is the score before any tree."""

    feature: np.ndarray
    cut: np.ndarray
    leaf: np.ndarray
    start: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        inner = self.feature.shape[1]
        trees = np.arange(len(self.feature))
        node = np.zeros((len(x), len(trees)), np.int64)
        for _ in range(DEPTH):
            value = np.take_along_axis(x, self.feature[trees, node], 1)
            node = 2 * node + 1 + (value > self.cut[trees, node])
        total = self.start + self.leaf[trees, node - inner].sum(1)
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray) -> FlatTrees:
    """Boost trees for labels 0 and 1; without both, the score is one half everywhere."""
    inner = 2**DEPTH - 1
    feature = np.zeros((TREES, inner), np.int64)
    cut = np.full((TREES, inner), np.inf)
    leaf = np.zeros((TREES, inner + 1))
    if len(y) == 0 or y.min() == y.max():
        return FlatTrees(feature, cut, leaf, 0.0)
    edges = np.quantile(x, np.arange(1, BINS) / BINS, axis=0)
    bins = np.column_stack([np.searchsorted(e, f, "left") for e, f in zip(edges.T, x.T)])
    width = x.shape[1] * BINS
    flat = bins + np.arange(x.shape[1]) * BINS
    start = float(np.log(y.mean() / (1 - y.mean())))
    total = np.full(len(y), start)
    for tree in range(TREES):
        p = 1 / (1 + np.exp(-total))
        slope, curve = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        for depth in range(DEPTH):
            first, many = 2**depth - 1, 2**depth
            cell = ((node - first)[:, None] * width + flat).ravel()
            g, h = (
                np.bincount(cell, np.repeat(v, x.shape[1]), many * width).reshape(many, -1, BINS).cumsum(2)
                for v in (slope, curve)
            )
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + RIDGE) + (all_g - g) ** 2 / (all_h - h + RIDGE) - all_g**2 / (all_h + RIDGE)
            gain = gain[:, :, :-1].reshape(many, -1)
            best = gain.argmax(1)
            split = gain[np.arange(many), best] > 1e-6
            f, b = np.divmod(best, BINS - 1)
            feature[tree, first : first + many] = f
            cut[tree, first : first + many] = np.where(split, edges[b, f], np.inf)
            node = 2 * node + 1 + (x[np.arange(len(y)), feature[tree, node]] > cut[tree, node])
        end = node - inner
        leaf[tree] = RATE * np.bincount(end, slope, inner + 1) / (np.bincount(end, curve, inner + 1) + RIDGE)
        total += leaf[tree, end]
    return FlatTrees(feature, cut, leaf, start)


def fit_quality(docs: DataFrame, labels: DataFrame, documents: int = FIT_DOCUMENTS) -> FlatTrees:
    """Fit on up to ``documents`` rows of ``labels`` (``doc_id``, ``quality``) and their texts in ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch["text"]):
                yield pa.RecordBatch.from_pydict({
                    "x": pa.array(list(document_statistics(part)), pa.list_(pa.float64())),
                    "y": batch["quality"].slice(part.first, part.n).cast(pa.int64()),
                })

    chosen = labels.select("doc_id", "quality").dropna().orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(documents)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "quality")
    rows = sorted((r.y, r.x) for r in sample.mapInArrow(run, "x array<double>, y long").collect())
    return fit_trees(np.array([x for _, x in rows], float), np.array([y for y, _ in rows], float))


def score_quality(docs: DataFrame, trees: FlatTrees) -> DataFrame:
    """Score the whole ``text`` of every row: ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from one half).

    Null and empty texts are scored as texts without words.  Repeated rows each come back; other
    columns are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch["text"]):
                score = trees.score(document_statistics(part))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"].slice(part.first, part.n),
                    "score": score, "predicted": (score >= 0.5).astype(np.int32),
                })

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double, predicted int")
