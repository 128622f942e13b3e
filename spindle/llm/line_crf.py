"""Quality rules: a line model tells content from boilerplate, and its share decides.

A linear-chain conditional random field labels the lines of a document: each line
has a score from its features, neighbouring lines a score for keeping or changing
the label, and Viterbi decoding finds the best sequence.  Documents that fail a
base rule, or whose lines are mostly boilerplate, are rejected.

The model is fitted on a bounded sample of documents with a quality label.  Lines
have no labels of their own, so they start with their document's and are fitted
again with the labels that the first fit decodes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindle.llm.text_batches import RunHashes, Slice, counts_by, covered, mix, slices

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
#: Documents with a label that the fit reads at most, chosen by a hash of their id.
FIT_DOCUMENTS = 2000
#: Lines of a training sequence; longer documents are several sequences.
FIT_LINES = 40
#: Share of word characters that must lie in content lines.
CONTENT_SHARE = 0.5
FEATURES = 11

_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True
_LOWER = np.zeros(256, bool)
_LOWER[97:123] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True
_MARK = np.zeros(256, bool)
_MARK[list(SYMBOLS)] = True
_LOUD = np.zeros(256, bool)
_LOUD[list(b"!?")] = True


@dataclass
class SliceLines:
    """Counts per document and features per line (lines without a word have none)."""

    n_words: np.ndarray
    word_chars: np.ndarray
    n_symbols: np.ndarray
    n_dup_lines: np.ndarray
    n_repeat_words: np.ndarray
    doc: np.ndarray
    chars: np.ndarray
    features: np.ndarray


def measure(part: Slice) -> SliceLines:
    """Count words, symbols and repeats of each document, and describe its lines."""
    data, at, n = part.data, part.at, part.n
    starts, ends, doc = part.words()
    hashes = RunHashes(part.byte_values())
    # the start of each code point that belongs to a word
    point = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    chars = point[ends] - point[starts]
    marks = np.concatenate([[0], np.cumsum(_MARK[data])])

    words = hashes.of(starts, ends)
    grams = max(0, len(words) - REPEAT_WINDOW + 1)
    first = np.flatnonzero(doc[:grams] == doc[REPEAT_WINDOW - 1 :]) if grams else np.zeros(0, np.int64)
    gram = RunHashes(words).of(first, first + REPEAT_WINDOW) ^ mix(doc[first].astype(np.uint64))
    _, which, times = np.unique(gram, return_inverse=True, return_counts=True)
    again = first[times[which] > 1]
    repeated = covered(again, again + REPEAT_WINDOW, len(words))

    # lines that hold a word: from their first byte to the newline, the document's start or its end
    breaks = np.unique(np.concatenate([at, np.flatnonzero(data == 10) + 1]))
    line_of = np.searchsorted(breaks, starts, "right") - 1
    lines, head, size = np.unique(line_of, return_index=True, return_counts=True)
    line_doc = doc[head]
    begin = breaks[lines]
    stop = breaks[np.minimum(lines + 1, len(breaks) - 1)]
    stop = stop - ((stop > begin) & (data[np.maximum(stop, 1) - 1] == 10) if len(stop) else 0)
    key = hashes.of(begin, stop) ^ mix(line_doc.astype(np.uint64))
    _, earliest = np.unique(key, return_index=True)
    repeat = np.ones(len(lines), bool)
    repeat[earliest] = False

    def per_line(kind: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(kind[data])])
        return total[stop] - total[begin]

    line_chars = np.add.reduceat(chars, head) if len(head) else np.zeros(0, np.int64)
    repeat_words = np.add.reduceat(repeated.astype(np.int64), head) if len(head) else np.zeros(0, np.int64)
    length = np.maximum(line_chars, 1)
    upper, lower = per_line(_UPPER), per_line(_LOWER)
    features = np.column_stack([
        np.ones(len(lines)),
        upper / np.maximum(upper + lower, 1),
        per_line(_DIGIT) / length,
        np.minimum(1, 8 * per_line(_MARK) / length),
        np.minimum(1, 8 * per_line(_LOUD) / length),
        repeat,
        repeat_words / np.maximum(size, 1),
        np.log1p(size) / 5,
        size < 4,
        line_chars / np.maximum(size, 1) / 10,
        upper > lower,
    ]).astype(np.float64) if len(lines) else np.zeros((0, FEATURES))
    return SliceLines(
        counts_by(doc, n),
        np.bincount(doc, chars, n).astype(np.int64),
        marks[at[1:]] - marks[at[:-1]],
        np.bincount(line_doc, repeat, n).astype(np.int64),
        np.bincount(doc, repeated, n).astype(np.int64),
        line_doc, line_chars, features,
    )


@dataclass
class LineModel:
    """Weights of a line being content, and of neighbouring lines having the labels ``[before, after]``."""

    weights: np.ndarray
    moves: np.ndarray

    def decode(self, features: np.ndarray, doc: np.ndarray) -> np.ndarray:
        """Viterbi: the best label sequence of each document, true for content; ties go to content."""
        scores = (features @ self.weights).tolist()
        (bb, bc), (cb, cc) = self.moves.tolist()
        labels = np.zeros(len(scores), bool)
        bounds = [*np.flatnonzero(np.diff(doc, prepend=-1)), len(scores)]
        for begin, end in zip(bounds[:-1], bounds[1:]):
            junk, content, back = 0.0, scores[begin], []
            for score in scores[begin + 1 : end]:
                back.append((junk + bb < content + cb + 1e-12, junk + bc <= content + cc + 1e-12))
                junk, content = max(junk + bb, content + cb), max(junk + bc, content + cc) + score
            label = content >= junk
            labels[end - 1] = label
            for i in range(len(back) - 1, -1, -1):
                label = back[i][label]
                labels[begin + i] = label
        return labels


#: Used where no document has a label: loud, symbol-ridden and repeated lines are boilerplate.
DEFAULT = LineModel(np.array([2.0, -2, -3, -3, -3, -1, -2, 0, 0, 0, -2]), np.array([[0.5, -0.5], [-0.5, 0.5]]))


def _fit(sequences: list[tuple[np.ndarray, np.ndarray]], steps: int = 80, rate: float = 0.3) -> LineModel:
    """Maximize the conditional likelihood by gradient steps; the sequences run side by side, long ones in pieces."""
    pieces = [(x[i : i + FIT_LINES], y[i : i + FIT_LINES]) for x, y in sequences for i in range(0, len(y), FIT_LINES)]
    order = sorted(pieces, key=lambda s: -len(s[1]))
    longest, many = len(order[0][1]), len(order)
    x = np.zeros((longest, many, FEATURES))
    y = np.zeros((longest, many), np.int64)
    live = np.zeros((longest, many), bool)
    for i, (features, labels) in enumerate(order):
        x[: len(labels), i], y[: len(labels), i], live[: len(labels), i] = features, labels, True
    seen = np.zeros((2, 2))
    both = live[1:]
    np.add.at(seen, (y[:-1][both], y[1:][both]), 1)
    weights, moves = np.zeros(FEATURES), np.zeros((2, 2))
    speed_w, speed_m = np.full(FEATURES, 1e-8), np.full((2, 2), 1e-8)
    total = live.sum()
    for _ in range(steps):
        node = np.zeros((longest, many, 2))
        node[:, :, 1] = x @ weights
        ahead, behind = np.zeros((longest, many, 2)), np.zeros((longest, many, 2))
        ahead[0] = node[0]
        for t in range(1, longest):
            ahead[t] = np.logaddexp.reduce(ahead[t - 1][:, :, None] + moves, axis=1) + node[t]
        for t in range(longest - 2, -1, -1):
            step = np.logaddexp.reduce(moves + (node[t + 1] + behind[t + 1])[:, None, :], axis=2)
            behind[t] = np.where(live[t + 1][:, None], step, 0)
        whole = np.logaddexp.reduce(ahead + behind, axis=2)
        content = np.exp(ahead[:, :, 1] + behind[:, :, 1] - whole)
        slope_w = np.einsum("tm,tmf->f", (y - content) * live, x) / total - 1e-3 * weights
        pair = ahead[:-1, :, :, None] + moves + (node[1:] + behind[1:])[:, :, None, :] - whole[1:, :, None, None]
        slope_m = (seen - np.where(both[:, :, None, None], np.exp(pair), 0).sum((0, 1))) / total - 1e-3 * moves
        speed_w += slope_w**2
        speed_m += slope_m**2
        weights += rate * slope_w / np.sqrt(speed_w)
        moves += rate * slope_m / np.sqrt(speed_m)
    return LineModel(weights, moves)


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch["text"]):
            found = measure(part)
            rows = [found.features[found.doc == i].ravel() for i in range(part.n)]
            yield pa.RecordBatch.from_pydict({
                "quality": batch["quality"].slice(part.first, part.n).cast(pa.int64()),
                "lines": pa.array(rows, pa.list_(pa.float64())),
            })


def fit_line_model(docs: DataFrame, labels: DataFrame, documents: int = FIT_DOCUMENTS) -> LineModel:
    """Fit the line model on up to ``documents`` labelled documents, with all their lines.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad).
    Without labels of both kinds the model is :data:`DEFAULT`.
    """
    chosen = labels.select("doc_id", "quality").dropna().orderBy(F.xxhash64("doc_id"), "quality").limit(documents)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "quality")
    rows = [
        (np.array(r.lines).reshape(-1, FEATURES), r.quality)
        for r in sample.mapInArrow(_lines, "quality long, lines array<double>").collect() if r.lines
    ]
    if len({q for _, q in rows}) < 2:
        return DEFAULT
    rows.sort(key=lambda r: (r[1], r[0].tobytes()))
    model = _fit([(x, np.full(len(x), q)) for x, q in rows])
    relabelled = [
        (x, np.ones(len(x), np.int64) if q else model.decode(x, np.zeros(len(x), np.int64)).astype(np.int64))
        for x, q in rows
    ]
    return _fit(relabelled)


def _verdicts(part: Slice, model: LineModel) -> tuple[SliceLines, np.ndarray, np.ndarray]:
    """Counts, failures of a base rule and the content share of each document."""
    found = measure(part)
    content = model.decode(found.features, found.doc)
    share = np.bincount(found.doc, found.chars * content, part.n) / np.maximum(found.word_chars, 1)
    failed = (found.n_words < MIN_WORDS) | (100 * found.n_repeat_words > MAX_REPEAT_PERCENT * found.n_words)
    return found, failed, share


def keep_good_documents(docs: DataFrame, model: LineModel) -> DataFrame:
    """The rows of ``docs`` that pass the base rules and are mostly content, with all their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch["text"]):
                _, failed, share = _verdicts(part, model)
                yield batch.slice(part.first, part.n).filter(pa.array(~failed & (share >= CONTENT_SHARE)))

    return docs.mapInArrow(run, docs.schema)


def judge_lines(docs: DataFrame, model: LineModel) -> DataFrame:
    """Count what the base rules need and keep documents that are mostly content.

    Reads ``doc_id`` and ``text``; other columns are left out.  Returns ``doc_id``, ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed``, ``kept`` and
    ``content_share``.  Null and empty texts have no words and fail.  Every row comes back, repeated
    ones each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch["text"]):
                found, failed, share = _verdicts(part, model)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"].slice(part.first, part.n),
                    "n_words": found.n_words, "word_chars": found.word_chars, "n_symbols": found.n_symbols,
                    "n_dup_lines": found.n_dup_lines, "n_repeat_words": found.n_repeat_words,
                    "base_failed": failed, "kept": ~failed & (share >= CONTENT_SHARE), "content_share": share,
                })

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, (
        f"doc_id {kind}, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, kept boolean, content_share double"
    ))
