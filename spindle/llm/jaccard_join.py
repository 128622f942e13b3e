"""An exact similarity join on shingle sets, with signature trees.

A document is the set of its distinct three-word shingles.  Two sets that are similar enough differ in few
shingles.  Cut all shingles, by hash, into one part more than that: in some part the two are equal.  So
sets with an equal part go to one tree, and sets that are merely alike in places seldom meet.

A tree's nodes hold the OR of the bitmaps below them and the range of set sizes.  Two trees are walked together
from their tops: a pair of nodes goes on to its children only if the bits that both have
leave room for enough shared shingles.  What is left at the bottom is compared in full.

Equal sets are one class from the start.  Before any walk the members of a tree are compared
with the one that shares most parts with others, which joins large groups of copies with one pair each;
a walk then only looks for links between groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindle.llm.components import components
from spindle.llm.near_dedup import confirmed, shingles, with_both
from spindle.llm.storage import numbered, settled
from spindle.llm.text_batches import mix, signed, slices

SHINGLE_WORDS = 3
#: Least similarity (shared over all shingles) in percent.
SIMILAR = 90
#: Bytes of text whose shingles a task holds at a time.
TEXT_BYTES = 1 << 19
MAP_BITS = 2048
#: Children of a node, and sets of a tree; larger trees are cut into several that meet in pairs.
CHILDREN, TREE_ROWS = 8, 1000
#: Pairs of nodes that are compared at a time.
PAIRS = 1 << 14
#: With fewer parts than this it can happen that two similar sets are equal only in parts where they have nothing.
FEW_PARTS = 25


def size_steps(limit: int = 1 << 40) -> np.ndarray:
    """Where classes of set sizes begin: the first size that allows any difference, then half as many again."""
    steps = [-(-100 // (100 - SIMILAR))]
    while steps[-1] < limit:
        steps.append(steps[-1] * 3 // 2)
    return np.array(steps)


STEPS = size_steps()
#: Parts for sets below the next step: one more than the shingles in which two of them can differ.
PARTS = 2 * (STEPS[1:] - 1) * (100 - SIMILAR) // (100 + SIMILAR) + 1


def part_keys(hashes: np.ndarray, doc: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of which any two similar, unequal sets share one, and the index of the set of each.

    A set follows the parts of its own size class and, near its upper end, those of the next.
    """
    own = np.searchsorted(STEPS, size, "right") - 1
    keys, owners, sparse = [], [], np.zeros(len(size), bool)
    for ahead in (0, 1):
        step = own + ahead
        member = (size > 0) & (step >= 0) & (True if not ahead else 100 * size >= SIMILAR * STEPS[step])
        parts = np.where(member, PARTS[np.maximum(step, 0)], 0)
        first = np.cumsum(parts) - parts
        on = member[doc]
        token, owner = mix(hashes[on]), doc[on]
        at = first[owner] + (((token >> np.uint64(32)) * parts[owner].astype(np.uint64)) >> np.uint64(32)).astype(np.int64)
        content, filled = np.zeros(parts.sum(), np.uint64), np.zeros(parts.sum(), bool)
        np.add.at(content, at, mix(token))
        filled[at] = True
        of = np.repeat(np.arange(len(size)), parts)
        number = (np.arange(len(of)) - first[of]).astype(np.uint64) + (step[of].astype(np.uint64) << np.uint64(40))
        keys.append(mix(content ^ mix(number + np.uint64(1)))[filled])
        owners.append(of[filled])
        sparse[of[~filled]] |= parts[of[~filled]] < FEW_PARTS
    # these few sets also share one of their least shingles with any similar set
    start = np.searchsorted(doc, np.arange(len(size)))
    least = size - -(-SIMILAR * size // 100) + 1
    some = sparse[doc] & (np.arange(len(doc)) - start[doc] < least[doc])
    return np.concatenate([*keys, hashes[some]]), np.concatenate([*owners, doc[some]])


def bitmaps(hashes: np.ndarray, doc: np.ndarray, n: int) -> np.ndarray:
    """A row of 64-bit words per set, with one bit per hashed shingle."""
    bits = np.zeros((n, MAP_BITS), bool)
    bits[doc, (hashes >> np.uint64(13)).astype(np.int64) % MAP_BITS] = True
    return np.packbits(bits, axis=1).view(np.uint64)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch["text"], TEXT_BYTES):
            hashes, doc = shingles(part, SHINGLE_WORDS)
            size, total = np.bincount(doc, minlength=part.n), np.zeros(part.n, np.uint64)
            np.add.at(total, doc, mix(hashes ^ np.uint64(0x5851F42D4C957F2D)))
            keys, owner = part_keys(hashes, doc, size)
            order = np.argsort(owner, kind="stable")
            ends = np.searchsorted(owner[order], np.arange(part.n + 1)).astype(np.int32)
            maps = bitmaps(hashes, doc, part.n)
            yield pa.RecordBatch.from_arrays(
                [batch["row"].slice(part.first, part.n), batch["doc_id"].slice(part.first, part.n), pa.array(size), pa.array(signed(total)),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(signed(keys[order]))), pa.array([m.tobytes() for m in maps], pa.binary())],
                ["row", "doc_id", "n_shingles", "set_hash", "keys", "bitmap"],
            )


class Nodes:
    """One level of a tree: bitmaps, least and greatest set size, and how many shingles share a bit at most."""

    def __init__(self, maps: np.ndarray, low: np.ndarray, high: np.ndarray, spare: np.ndarray):
        self.maps, self.low, self.high, self.spare = maps, low, high, spare

    @classmethod
    def of(cls, maps: np.ndarray, size: np.ndarray) -> Nodes:
        return cls(maps, size, size, size - np.bitwise_count(maps).sum(1, dtype=np.int64))

    def parents(self) -> Nodes:
        at = np.arange(0, len(self.low), CHILDREN)
        return Nodes(np.bitwise_or.reduceat(self.maps, at), np.minimum.reduceat(self.low, at),
                     np.maximum.reduceat(self.high, at), np.maximum.reduceat(self.spare, at))

    def may_link(self, i: np.ndarray, other: Nodes, j: np.ndarray) -> np.ndarray:
        """Whether a set below ``i`` and one below ``j`` of ``other`` can be similar enough; never wrongly refused."""
        shared = np.bitwise_count(self.maps[i] & other.maps[j]).sum(1, dtype=np.int64) + np.minimum(self.spare[i], other.spare[j])
        shared = np.minimum(shared, np.minimum(self.high[i], other.high[j]))
        return (100 + SIMILAR) * shared >= SIMILAR * (self.low[i] + other.low[j])


def walk(a: Nodes, b: Nodes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of leaves of two trees that may be similar enough."""
    levels = [(a, b)]
    while len(levels[-1][0].low) > 1 or len(levels[-1][1].low) > 1:
        levels.append((levels[-1][0].parents(), levels[-1][1].parents()))
    waiting = [(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    child = np.arange(CHILDREN)
    while waiting:
        level, i, j = waiting.pop()
        if len(i) > PAIRS:
            waiting += [(level, i[PAIRS:], j[PAIRS:]), (level, i[:PAIRS], j[:PAIRS])]
            continue
        left, right = levels[level]
        near = left.may_link(i, right, j)
        i, j = i[near], j[near]
        if not level:
            yield i, j
        elif len(i):
            shape = (len(i), CHILDREN, CHILDREN)
            i = np.broadcast_to((i[:, None] * CHILDREN + child)[:, :, None], shape).ravel()
            j = np.broadcast_to((j[:, None] * CHILDREN + child)[:, None, :], shape).ravel()
            real = (i < len(levels[level - 1][0].low)) & (j < len(levels[level - 1][1].low))
            waiting.append((level - 1, i[real], j[real]))


def _walked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        start = batch["sets"].offsets.to_numpy()
        sets = batch["sets"].values
        row, group, size = (sets.field(name).to_numpy() for name in ("row", "group", "n_shingles"))
        second = sets.field("second").to_numpy(zero_copy_only=False)
        for begin, end in zip(start[:-1], start[1:]):
            sides = []
            for side in (False, True):
                at = begin + np.flatnonzero(second[begin:end] == side)
                at = at[np.lexsort((row[at], size[at]))]
                maps = np.frombuffer(b"".join(sets.field("bitmap").take(pa.array(at)).to_pylist()), np.uint64).reshape(-1, MAP_BITS // 64)
                sides.append((at, Nodes.of(maps, size[at])))
            (a, left), (b, right) = sides
            for i, j in walk(left, right) if len(a) and len(b) else ():
                x, y = a[i], b[j]
                apart = group[x] != group[y]
                x, y = row[x[apart]], row[y[apart]]
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(x, y)), pa.array(np.maximum(x, y))], ["a", "b"])


def _between_groups(shared: DataFrame, joined: DataFrame, known: DataFrame) -> DataFrame:
    """Pairs that have a tree in common but no group, and may be similar.

    In each tree the largest group is only met by the sets outside of it.  A large tree is cut into trees of
    ``TREE_ROWS`` sets, and so are the sets outside; each of these meets each of those.
    """
    placed = settled(
        shared.join(joined, F.col("row") == F.col("node"), "left").select("key", "row", F.coalesce("component", "row").alias("group")), "jaccard"
    )
    trees = placed.groupBy("key", "group").count().groupBy("key").agg(
        F.max(F.struct("count", "group")).alias("most"), F.sum("count").alias("n"), F.count("*").alias("groups")
    ).where("groups > 1").select(
        "key", F.col("most.group").alias("main"), F.ceil(F.col("n") / TREE_ROWS).alias("cuts"),
        F.ceil((F.col("n") - F.col("most.count")) / TREE_ROWS).alias("outer_cuts"),
    )
    members = settled(placed.join(trees, "key"), "jaccard")

    def all_of(cuts: str):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(cuts) - 1))

    first = members.select("key", "row", "group", F.pmod(F.xxhash64("row"), "cuts").alias("cut"), all_of("outer_cuts").alias("outer"), F.lit(False).alias("second"))
    second = members.where("group != main").select(
        "key", "row", "group", all_of("cuts").alias("cut"), F.pmod(F.xxhash64("row"), "outer_cuts").alias("outer"), F.lit(True).alias("second")
    )
    sets = first.union(second).join(known, "row").groupBy("key", "cut", "outer").agg(
        F.collect_list(F.struct("row", "group", "n_shingles", "bitmap", "second")).alias("sets")
    )
    return sets.select("sets").mapInArrow(_walked, "a long, b long").distinct()


def join_similar(docs: DataFrame) -> DataFrame:
    """Group documents that are linked, directly or through others, by very similar shingle sets.

    Words are runs without ASCII white space, A-Z lower-cased; a text of one or two words is one shingle.  Reads
    ``doc_id`` and ``text``; returns ``doc_id``, ``n_shingles`` and ``component_id`` (the least ``doc_id`` of the group).
    Null and empty texts have no shingles and stay alone.  Repeated rows are documents of their own.
    """
    rows = numbered(docs)
    kind = rows.schema["doc_id"].dataType.simpleString()
    sets = settled(
        rows.select("row", "doc_id", "text").mapInArrow(_sign, f"row long, doc_id {kind}, n_shingles long, set_hash long, keys array<long>, bitmap binary"), "jaccard"
    )
    classes = sets.where("n_shingles > 0").groupBy("set_hash", "n_shingles").agg(F.min("row").alias("least"))
    least = sets.join(classes.select("least"), F.col("row") == F.col("least"), "left_semi")
    keys = settled(least.select("row", F.explode("keys").alias("key")), "jaccard")
    common = keys.groupBy("key").count().where("count > 1")
    shared = settled(keys.join(common, "key"), "jaccard")
    # the set whose parts others have most often stands in the middle of its copies
    weight = shared.groupBy("row").agg(F.sum("count").alias("weight"))
    weighed = shared.join(weight, "row")
    centres = weighed.groupBy("key").agg(F.min_by("row", F.struct(-F.col("weight"), "row")).alias("centre"))
    pairs = shared.join(centres, "key").where("row != centre").select(F.least("row", "centre").alias("a"), F.greatest("row", "centre").alias("b")).distinct()
    texts, known = rows.select("row", "text"), sets.select("row", "n_shingles", "bitmap")
    links = confirmed(pairs, texts, SHINGLE_WORDS, SIMILAR)
    more = confirmed(_between_groups(shared.select("key", "row"), components(links), known), texts, SHINGLE_WORDS, SIMILAR)
    joined = components(links.union(more))

    owners = classes.join(joined, F.col("least") == F.col("node"), "left").select(
        "set_hash", "n_shingles", F.coalesce("component", "least").alias("owner")
    )
    named = sets.select(F.col("row").alias("owner"), F.col("doc_id").alias("component_id"))
    grouped = sets.select("row", "doc_id", "set_hash", "n_shingles").join(owners, ["set_hash", "n_shingles"], "left")
    return grouped.withColumn("owner", F.coalesce("owner", "row")).join(named, "owner").select("doc_id", "n_shingles", "component_id")
