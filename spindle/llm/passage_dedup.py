"""Remove passages that occur more than once, as paths of a de Bruijn graph.

Windows of words are the edges of the graph.  Runs of edges without a branch are
compacted into paths, which meet in a Spark shuffle; repeated paths count as a
whole and only branching ones edge by edge (see :mod:`spindle.llm.repeats`).  The
places found are joined back to the source texts, which yields what to cut.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindle.llm.repeats import Rule, removals, repeated_windows
from spindle.llm.storage import numbered
from spindle.llm.text_batches import RunHashes, Slice

WINDOW_WORDS = 35
SEED_WORDS = 8


def _words(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, doc = part.words()
    return RunHashes(part.byte_values()).of(starts, ends), doc


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS, with_text: bool = False) -> DataFrame:
    """Remove each word that a window covers whose words also start anywhere else in the corpus.

    Words are runs without ASCII white space, compared as they are; all copies go, the first one too.
    Reads ``doc_id`` and ``text``; returns ``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256`` (of
    the kept words joined by one space) and, on request, that ``text``.  Null, empty and short texts
    keep all words.  Repeated rows are documents of their own, so long ones remove each other.
    """
    rows = numbered(docs)
    rule = Rule(_words, window, min(SEED_WORDS, window), earlier=False)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, removed in removals(batch["text"], batch["ranges"], window):
                words = text.encode().split()
                n, gone = len(words), 0
                if removed:
                    away = removed(n)
                    gone = int(away.sum())
                    words = [w for w, a in zip(words, away.tolist()) if not a]
                kept = b" ".join(words)
                out.append((n, gone, hashlib.sha256(kept).hexdigest(), kept.decode() if with_text else None))
            n, gone, digest, kept = zip(*out) if out else ((), (), (), ())
            columns = {"doc_id": batch["doc_id"], "n_words": pa.array(n, pa.int64()), "n_removed": pa.array(gone, pa.int64()),
                       "kept_sha256": pa.array(digest, pa.string())}
            yield pa.RecordBatch.from_pydict(columns | ({"text": pa.array(kept, pa.string())} if with_text else {}))

    found = repeated_windows(rows, rule)
    return rows.join(found, F.col("row") == F.col("found"), "left").select("doc_id", "text", "ranges").mapInArrow(
        run, f"doc_id {kind}, n_words long, n_removed long, kept_sha256 string" + ", text string" * with_text
    )
