"""Remove later copies of long byte strings and keep the first.

The longest previous factor of a position is the longest string there that also
starts earlier.  Sorted by suffix, the nearest entries that lie earlier in the
corpus hold that match.  A string of the minimum length must be removed where
this factor reaches that length, so it is enough to order suffixes by their
first bytes up to it: equal prefixes stand together, and the least document among
them is the earlier match.  Suffixes are sampled at content-defined places first
(see :mod:`spindle.llm.repeats`), and taken one by one where contexts differ.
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
from spindle.llm.text_batches import Slice

MATCH_BYTES = 50
SEED_BYTES = 20
#: Passes over texts whose suffixes are compared one by one; each takes its share.
PASSES = 2


def _bytes(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    return part.byte_values(), np.repeat(np.arange(part.n), np.diff(part.at))


def remove_later_copies(docs: DataFrame, length: int = MATCH_BYTES) -> DataFrame:
    """Remove each byte in a string of ``length`` bytes that also starts in a document with a smaller id.

    Texts are compared as UTF-8; matches never cross documents, and matches inside one document don't
    count.  Reads ``doc_id`` and ``text``; returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``
    (maximal removed runs), ``kept_sha256`` and the ``kept`` bytes, which may cut a character.  Null
    and empty texts have no bytes.  Of rows that share an id, the least text counts as the earlier one.
    """
    rows = numbered(docs)
    rule = Rule(_bytes, length, min(SEED_BYTES, length), earlier=True, passes=PASSES)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, removed in removals(batch["text"], batch["ranges"], length):
                data = text.encode()
                n, gone, spans = len(data), 0, 0
                if removed:
                    away = removed(n)
                    gone, spans = int(away.sum()), int((np.diff(away.astype(np.int8), prepend=0) == 1).sum())
                    data = np.frombuffer(data, np.uint8)[~away].tobytes()
                out.append((n, gone, spans, hashlib.sha256(data).hexdigest(), data))
            n, gone, spans, digest, kept = zip(*out) if out else ((), (), (), (), ())
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "n_bytes": pa.array(n, pa.int64()), "n_removed": pa.array(gone, pa.int64()),
                "n_spans": pa.array(spans, pa.int64()), "kept_sha256": pa.array(digest, pa.string()),
                "kept": pa.array(kept, pa.binary()),
            })

    found = repeated_windows(rows, rule)
    return rows.join(found, F.col("row") == F.col("found"), "left").select("doc_id", "text", "ranges").mapInArrow(
        run, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    )
