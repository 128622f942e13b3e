"""Near-duplicate documents by SuperMinHash signatures.

A document is the set of its distinct five-word shingles.  Each shingle visits all
slots of the signature in an order of its own, with a value that grows from slot to
slot, so one shingle can win many slots of a short text but none twice; a text is
done as soon as no later value can win.  Documents with equal values in a band of
the signature share a bucket.

Equal sets are one class from the start.  In a bucket every class is first compared
with the least one, which joins groups of any size with one pair per class.  What is
still apart in a bucket is then compared across components.  A pair first compares
sketches of a fixed size; only pairs that pass compare their full sets, and only sets
that are similar enough become links.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindle.llm.components import components
from spindle.llm.storage import numbered, settled
from spindle.llm.text_batches import RunHashes, Slice, mix, signed, slices

SHINGLE_WORDS = 5
#: Least similarity (shared over all shingles) in percent.
SIMILAR = 75
#: Slots of a signature (a power of two) and slots in a band: two texts with a similarity of 0.75 miss
#: each other in all bands once in 200,000 times.
SLOTS, BAND = 128, 4
#: A sketch is a bitmap of the set with one bit per hashed shingle.
MAP_BITS = 1536
#: Rows that meet the same row in one task; beyond that the row is sent to several tasks.
BLOCK_ROWS = 200
#: Rows of a bucket in a block; each block meets all rows outside of the bucket's main component.
BUCKET_ROWS = 2000
#: Bits in which the rows of pairs are marked; with so many, 30 million rows still leave out more than a third of the others.
MARKS = 1 << 25
#: Bytes of text whose shingles a task holds at a time; each byte takes some dozen bytes of arrays.
TEXT_BYTES = 1 << 19

_LOWERED = np.arange(256, dtype=np.uint8)
_LOWERED[65:91] += 32
_NONE = np.uint32(0xFFFFFFFF)


def shingles(part: Slice, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed shingles of each document and its index, sorted by index; fewer words than ``size`` are one."""
    lowered = Slice(_LOWERED[part.data], part.at, part.first)
    starts, ends, doc = lowered.words()
    words = RunHashes(RunHashes(lowered.byte_values()).of(starts, ends))
    n = np.bincount(doc, minlength=part.n)
    first = np.cumsum(n) - n
    many = np.where(n == 0, 0, np.maximum(1, n - size + 1))
    doc = np.repeat(np.arange(part.n), many)
    begin = np.arange(len(doc)) - np.repeat(np.cumsum(many) - many, many) + first[doc]
    hashes = words.of(begin, begin + np.minimum(size, n)[doc])
    order = np.lexsort((hashes, doc))
    hashes, doc = hashes[order], doc[order]
    new = np.ones(len(doc), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (doc[1:] != doc[:-1])
    return hashes[new], doc[new]


def signatures(hashes: np.ndarray, doc: np.ndarray, n: int) -> np.ndarray:
    """A row of slots per document: the least value that any of its shingles leaves there."""
    least = np.full((n, SLOTS), _NONE, np.uint32)
    flat = least.reshape(-1)
    stride, offset = (hashes >> np.uint64(8)) | np.uint64(1), hashes >> np.uint64(32)
    for step in range(SLOTS):
        slot = (offset + stride * np.uint64(step)) & np.uint64(SLOTS - 1)
        value = (mix(hashes + np.uint64(step)) >> np.uint64(40)).astype(np.uint32) | np.uint32(step << 24)
        np.minimum.at(flat, doc * SLOTS + slot.astype(np.int64), value)
        # later steps only bring greater values
        waits = least.max(1) == _NONE
        if not waits.any():
            break
        on = waits[doc]
        hashes, doc, stride, offset = hashes[on], doc[on], stride[on], offset[on]
        if not len(doc):
            break
    return least


def sketches(hashes: np.ndarray, doc: np.ndarray, n: int) -> np.ndarray:
    """The bitmap of each set, as a row of 64-bit words."""
    bitmap = np.zeros((n, MAP_BITS), bool)
    bitmap[doc, (hashes >> np.uint64(20)).astype(np.int64) % MAP_BITS] = True
    return np.ascontiguousarray(np.packbits(bitmap, axis=1)).view(np.int64)


def _may_be_similar(n1: Column, sketch1: Column, n2: Column, sketch2: Column) -> Column:
    """Whether the sizes of two sets and their sketches allow the similarity.

    A bit that only one bitmap has stands for at least one shingle that only this set has, which
    bounds what the two can share.  No similar pair is refused.
    """
    def total(counts: list[Column]) -> Column:
        return reduce(Column.__add__, counts)

    maps = range(MAP_BITS // 64)
    own1, own2 = (
        total([F.bit_count(x[i].bitwiseAND(F.bitwise_not(y[i]))) for i in maps]) for x, y in ((sketch1, sketch2), (sketch2, sketch1))
    )
    # shared / (n1 + n2 - shared) >= SIMILAR / 100, for the most that either set can share
    enough = SIMILAR * (n1 + n2)
    return (
        (100 * F.least(n1, n2) >= SIMILAR * F.greatest(n1, n2))
        & ((100 + SIMILAR) * (n1 - own1) >= enough) & ((100 + SIMILAR) * (n2 - own2) >= enough)
    )


def _lists(values: np.ndarray) -> pa.ListArray:
    """Each row of a table of 64-bit integers as a list."""
    return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]), pa.array(values.ravel()))


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch["text"], TEXT_BYTES):
            hashes, doc = shingles(part)
            size = np.bincount(doc, minlength=part.n)
            total = np.zeros(part.n, np.uint64)
            np.add.at(total, doc, mix(hashes ^ np.uint64(0x5851F42D4C957F2D)))
            least = signatures(hashes, doc, part.n)
            slots = least.reshape(part.n, -1, BAND).astype(np.uint64)
            key = np.broadcast_to(np.arange(slots.shape[1], dtype=np.uint64), slots.shape[:2])
            for i in range(BAND):
                key = mix(key * np.uint64(0x9E3779B97F4A7C15) + slots[:, :, i])
            yield pa.RecordBatch.from_arrays(
                [batch["row"].slice(part.first, part.n), batch["doc_id"].slice(part.first, part.n),
                 pa.array(size), pa.array(signed(total)), _lists(signed(np.ascontiguousarray(key))), _lists(sketches(hashes, doc, part.n))],
                ["row", "doc_id", "n_shingles", "set_hash", "bands", "sketch"],
            )


def _similar(words: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Keep the pairs whose texts share ``percent`` of their shingles of so many ``words``."""

    def sets(texts: pa.Array) -> list[np.ndarray]:
        found = []
        for part in slices(texts, TEXT_BYTES):
            hashes, doc = shingles(part, words)
            found += np.split(hashes, np.searchsorted(doc, np.arange(1, part.n)))
        return found

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 500):
                some = batch.slice(i, 500)
                ok = []
                for a, b in zip(sets(some["text_a"]), sets(some["text_b"])):
                    both = len(np.intersect1d(a, b, assume_unique=True))
                    ok.append(100 * both >= percent * (len(a) + len(b) - both))
                yield pa.RecordBatch.from_arrays([some["a"], some["b"]], ["a", "b"]).filter(pa.array(ok, pa.bool_()))

    return run


def with_both(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` with the other columns of ``rows`` for each, as in ``text_a`` and ``text_b``.

    A row in very many pairs goes to several tasks, each with a share of its pairs.
    """
    full = pairs
    for x in ("b", "a"):
        crowded = pairs.groupBy(F.col(x).alias("crowd")).count().where(F.col("count") > BLOCK_ROWS).select(
            "crowd", F.ceil(F.col("count") / BLOCK_ROWS).alias("blocks")
        )
        blocks = F.coalesce("blocks", F.lit(1))
        side = rows.join(crowded, F.col("row") == F.col("crowd"), "left").select(
            F.col("row").alias("r"), *(F.col(c).alias(f"{c}_{x}") for c in rows.columns if c != "row"),
            F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("block")
        )
        dealt = full.join(crowded, F.col(x) == F.col("crowd"), "left").withColumn(
            "share", F.pmod(F.xxhash64("a", "b"), blocks)
        ).drop("crowd", "blocks")
        full = dealt.join(side, (F.col(x) == F.col("r")) & (F.col("share") == F.col("block"))).drop("r", "share", "block")
    return full


def texts_of(rows: DataFrame, texts: DataFrame) -> DataFrame:
    """The ``texts`` whose ``row`` is an ``r`` of ``rows``, with a few others whose hash falls on the same bit.

    The rows are marked in bitmaps of a bounded size, which go to the texts, so that no text moves to another task.
    """
    def bit(row: str) -> Column:
        return F.pmod(F.xxhash64(row), F.lit(MARKS))

    bits = rows.select(bit("r").alias("bit")).distinct().select(
        F.bitmap_bucket_number("bit").alias("bucket"), F.bitmap_bit_position("bit").alias("place")
    )
    # one task makes the whole of a bitmap, since a part of it takes as much memory
    marks = bits.repartition("bucket").groupBy("bucket").agg(F.bitmap_construct_agg("place").alias("marks"))
    at = F.bitmap_bit_position(bit("row"))
    byte = F.conv(F.hex(F.substring("marks", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("long")
    marked = F.getbit(byte, (at % 8).cast("int")) == 1
    return texts.join(F.broadcast(marks), (F.bitmap_bucket_number(bit("row")) == F.col("bucket")) & marked, "left_semi")


def confirmed(pairs: DataFrame, texts: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILAR) -> DataFrame:
    """The pairs ``a``, ``b`` whose full shingle sets are similar enough."""
    pairs = settled(pairs, "near")
    needed = settled(texts_of(pairs.select(F.col("a").alias("r")).union(pairs.select("b")), texts), "near")
    full = with_both(pairs, needed).select("a", "b", "text_a", "text_b")
    return settled(full.mapInArrow(_similar(words, percent), "a long, b long"), "near")


def _apart(buckets: DataFrame, joined: DataFrame, known: DataFrame) -> DataFrame:
    """Pairs that share a bucket but no component and may be similar.

    In each bucket the largest component is only met by what lies outside of it.  Large buckets are
    compared in blocks, each with all that lies outside.
    """
    placed = settled(
        buckets.join(joined, F.col("row") == F.col("node"), "left").select("band", "row", F.coalesce("component", "row").alias("c")), "near"
    )
    counts = placed.groupBy("band", "c").count().groupBy("band").agg(
        F.max(F.struct("count", "c")).alias("most"), F.count("*").alias("parts"), F.sum("count").alias("n")
    ).where("parts > 1").select(
        F.col("band").alias("k"), F.col("most.c").alias("main"), F.ceil(F.col("n") / BUCKET_ROWS).alias("blocks")
    )
    split = placed.join(counts, F.col("band") == F.col("k")).drop("k")
    split = settled(split.join(known.withColumnRenamed("row", "r"), F.col("row") == F.col("r")).drop("r"), "near")
    outside = split.where("c != main").select(
        F.col("band").alias("k2"), F.col("row").alias("b"), F.col("n_shingles").alias("n2"), F.col("sketch").alias("sketch2"),
        F.col("c").alias("c2"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block2")
    )
    block = F.pmod(F.xxhash64("row"), F.col("blocks"))
    pairs = split.withColumn("block", block).join(outside, (F.col("band") == F.col("k2")) & (F.col("block") == F.col("block2"))).where(
        (F.col("c") != F.col("c2")) & ((F.col("c") == F.col("main")) | (F.col("row") < F.col("b")))
        & _may_be_similar(F.col("n_shingles"), F.col("sketch"), F.col("n2"), F.col("sketch2"))
    )
    return pairs.select(F.least("row", "b").alias("a"), F.greatest("row", "b").alias("b")).distinct()


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The same columns with one row of each group of near duplicates: the one with the least ``doc_id``."""
    rows = numbered(docs)
    kept = _grouped(rows).where("kept").select(F.col("row").alias("stays"))
    return rows.join(kept, F.col("row") == F.col("stays"), "left_semi").select("source.*")


def group_near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents that are linked, directly or through others, by similar shingle sets.

    Words are runs without ASCII white space, A-Z lower-cased.  Reads ``doc_id`` and ``text``; returns
    ``doc_id``, ``n_shingles``, ``component_id`` (the least ``doc_id`` of the group) and ``kept`` (true for
    that document).  Null and empty texts have no shingles and stay alone.  Repeated rows are documents
    of their own, of which one is kept.
    """
    return _grouped(numbered(docs)).drop("row")


def _grouped(rows: DataFrame) -> DataFrame:
    kind = rows.schema["doc_id"].dataType.simpleString()
    signed_rows = settled(
        rows.select("row", "doc_id", "text").mapInArrow(_sign, f"row long, doc_id {kind}, n_shingles long, set_hash long, bands array<long>, sketch array<long>"), "near"
    )
    full = signed_rows.where("n_shingles > 0")
    classes = full.groupBy("set_hash", "n_shingles").agg(F.min("row").alias("least"))
    least = settled(full.join(classes.select("least"), F.col("row") == F.col("least"), "left_semi").drop("doc_id", "set_hash", "least"), "near")
    buckets = least.select("row", F.explode("bands").alias("band"))
    centres = buckets.groupBy("band").agg(F.min("row").alias("a"), F.count("*").alias("n")).where("n > 1")
    shared = settled(buckets.join(centres.select(F.col("band").alias("k"), "a"), F.col("band") == F.col("k")).drop("k"), "near")
    known = least.select("row", "n_shingles", "sketch")
    stars = with_both(settled(shared.where("row != a").select("a", F.col("row").alias("b")).distinct(), "near"), known).where(
        _may_be_similar(F.col("n_shingles_a"), F.col("sketch_a"), F.col("n_shingles_b"), F.col("sketch_b"))
    ).select("a", "b")
    texts = rows.select("row", "text")
    links = confirmed(stars, texts)
    joined = components(links)
    links = links.union(confirmed(_apart(shared.drop("a"), joined, known), texts))
    joined = components(links)

    named = signed_rows.select(F.col("row").alias("first"), F.col("doc_id").alias("component_id"))
    owner = (
        classes.join(joined, F.col("least") == F.col("node"), "left")
        .select("set_hash", F.col("n_shingles").alias("size"), F.coalesce("component", "least").alias("owner"))
        .withColumnRenamed("set_hash", "hash")
    )
    grouped = signed_rows.drop("bands", "sketch").join(
        owner, (F.col("set_hash") == F.col("hash")) & (F.col("n_shingles") == F.col("size")), "left"
    ).withColumn("owner", F.when(F.col("n_shingles") > 0, F.col("owner")).otherwise(F.col("row")))
    return grouped.join(named, F.col("owner") == F.col("first")).select(
        "row", "doc_id", "n_shingles", "component_id", (F.col("row") == F.col("owner")).alias("kept")
    )
