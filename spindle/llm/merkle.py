"""A Merkle manifest of a dataset: one digest that changes when any document does.

Every document is a leaf.  The leaves of a group (a source, say) form a tree in which up to
``ARITY`` neighbours share a parent, and the tops of all groups form one more tree.

A tree is built in aligned blocks of ``BLOCK`` leaves.  Each block is an append-only log: a node
is written as soon as its last leaf is, so children come before parents (postorder).  Where a
node stands follows from the sizes of the full subtrees before it, so a proof finds its
siblings by address and no node stores a link.  The tops of blocks are the leaves of
the next tier of blocks, until a group has one top.  No task ever holds more than one
block, however large a group is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spindle.llm.storage import settled

ARITY = 3
#: Levels of a block above its leaves, and its leaves.
LEVELS = 6
BLOCK = ARITY**LEVELS

#: What a leaf states of a document, in this order.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

Level = tuple[str, str]


def _digest(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def height(n: int) -> int:
    """Levels above ``n`` leaves until one node is left."""
    levels = 0
    while n > 1:
        n, levels = -(-n // ARITY), levels + 1
    return levels


def position(level: int, node: int, n: int, levels: int) -> int:
    """Where the log of ``n`` leaves and ``levels`` levels holds a node.

    Before it stand all nodes that end no later than it does, but for those above it.
    """
    end = min((node + 1) * ARITY**level, n)
    below = sum(-(-end // ARITY**i) for i in range(level + 1))
    above = sum((end - 1) // ARITY**i for i in range(level + 1, levels + 1))
    return below + above - 1


@lru_cache(maxsize=64)
def _positions(n: int, levels: int) -> list[list[int]]:
    return [[position(level, i, n, levels) for i in range(-(-n // ARITY**level))] for level in range(levels + 1)]


def append_log(leaves: list[str], levels: int) -> list[str]:
    """All nodes over ``leaves`` in the order in which they are complete; the last one is the top."""
    log: list[str] = []
    waiting: list[list[str]] = [[] for _ in range(levels + 1)]

    def add(level: int, digest: str) -> None:
        log.append(digest)
        waiting[level].append(digest)
        if level < levels and len(waiting[level]) == ARITY:
            close(level)

    def close(level: int) -> None:
        run, waiting[level] = waiting[level], []
        add(level + 1, _digest(*run))

    for leaf in leaves:
        add(0, leaf)
    for level in range(levels):
        if waiting[level]:
            close(level)
    return log


def proofs(log: list[str], n: int, levels: int, above: list[Level]) -> list[list[Level]]:
    """For each leaf, level by level, the siblings left and right of its path; ``above`` follows the log's top."""
    places = _positions(n, levels)
    paths = [above]
    for level in reversed(range(levels)):
        row = [log[p] for p in places[level]]
        runs = [row[i : i + ARITY] for i in range(0, len(row), ARITY)]
        paths = [
            [("".join(run[:i]), "".join(run[i + 1 :])), *path] for run, path in zip(runs, paths) for i in range(len(run))
        ]
    return paths


def leaf_digest(values: list[Column]) -> Column:
    """SHA-256 over the values, each as its length in bytes, a colon and itself; a null is a dash."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``at``, their place within ``tree`` in the given order from 0, and ``n``, the size of the tree.

    Rows are sorted across tasks; a small table of counts then says where each task's share of a tree begins.
    """
    in_order = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    # sorted once and written: sorting again could cut the tasks elsewhere
    dealt = settled(in_order.withColumn("task", F.spark_partition_id()).withColumn("nth", F.monotonically_increasing_id()), "merkle")
    before = Window.partitionBy("tree").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    counts = dealt.groupBy("tree", "task").agg(F.min("nth").alias("first"), F.count("*").alias("size")).select(
        "tree", "task", (F.coalesce(F.sum("size").over(before), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("size").over(Window.partitionBy("tree")).alias("n"),
    )
    return dealt.join(counts, ["tree", "task"]).withColumn("at", F.col("nth") + F.col("shift")).drop("task", "nth", "shift")


def _append(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(len(batch)):
            block = batch.slice(i, 1)
            digests = block["leaves"].values.field("digest")
            at = block["leaves"].offsets.to_pylist()
            log = append_log(digests[at[0] : at[1]].to_pylist(), block["levels"][0].as_py())
            yield pa.RecordBatch.from_arrays(
                [*block.columns, pa.array([log], pa.list_(pa.string())), pa.array([log[-1]])], [*block.schema.names, "log", "top"]
            )


def _tiers(leaves: DataFrame) -> list[DataFrame]:
    """Blocks of every tier: ``tree``, ``block``, ``n``, ``levels``, ``leaves``, their ``log`` and its ``top``.

    ``leaves`` has ``tree``, ``at``, ``n``, ``digest`` and ``name``.  In the last tier each tree is one block.
    """
    widest, tiers = leaves.agg(F.max("n")).first()[0] or 0, []
    while True:
        members = F.array_sort(F.collect_list(F.struct("at", "digest", "name")))
        # a tree of one block ends with one node; other blocks all have the same height
        levels = F.when(F.col("n") > BLOCK, LEVELS).otherwise(sum((F.col("n") > ARITY**i).cast("int") for i in range(LEVELS)))
        blocks = leaves.groupBy("tree", "n", levels.alias("levels"), F.floor(F.col("at") / BLOCK).alias("block")).agg(members.alias("leaves"))
        schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in blocks.schema) + ", log array<string>, top string"
        tiers.append(settled(blocks.mapInArrow(_append, schema), "merkle"))
        if widest <= BLOCK:
            return tiers
        widest = -(-widest // BLOCK)
        leaves = tiers[-1].select(
            "tree", F.col("block").alias("at"), F.ceil(F.col("n") / BLOCK).alias("n"), F.col("top").alias("digest"), F.lit("").alias("name")
        )


_PATH = "array<struct<before: string, after: string>>"
_ARROW_PATH = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def _proven(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, list[list[Level]]]]:
    """Each block, and for each of its leaves the path to the root."""
    for batch in batches:
        for i in range(len(batch)):
            block = batch.slice(i, 1).to_pylist()[0]
            above = [(level["before"], level["after"]) for level in block["above"]]
            yield block, proofs(block["log"], len(block["leaves"]), block["levels"], above)


def _down(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block, paths in _proven(batches):
        leaves, size = block["leaves"], len(block["leaves"])
        above = [[{"before": before, "after": after} for before, after in path] for path in paths]
        yield pa.RecordBatch.from_pydict({
            "tree": [block["tree"]] * size, "at": [leaf["at"] for leaf in leaves], "subroot": pa.array([block["subroot"]] * size, pa.string()),
            "above": pa.array(above, _ARROW_PATH), "name": [leaf["name"] for leaf in leaves], "digest": [leaf["digest"] for leaf in leaves],
        })


def _descend(tiers: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Blocks of the lowest tier with ``above``, the path from their top to the root.

    ``tops`` has ``tree``, ``subroot`` and ``above`` for each tree.
    """
    blocks = tiers[-1].join(tops, "tree")
    for tier in reversed(tiers[:-1]):
        blocks = tier.join(_leaves(blocks).select("tree", F.col("at").alias("block"), "subroot", "above"), ["tree", "block"])
    return blocks


def _leaves(blocks: DataFrame) -> DataFrame:
    return blocks.select("tree", "levels", "leaves", "log", "subroot", "above").mapInArrow(
        _down, f"tree string, at long, subroot string, above {_PATH}, name string, digest string"
    )


def verify_documents(docs: DataFrame, text_now: Column | None = None, group: str = "source", order: str = "doc_id") -> DataFrame:
    """Build the manifest of ``docs`` and check every document against its root.

    ``text_now`` is the text as found later, an expression over the columns of ``docs``; by default it is
    unchanged.  Each document is folded with its proof, and stands verified when that gives the root.

    Returns ``doc_id``, ``leaf``, ``subroot`` (the top of its group), ``root``, ``proof_sha256`` (over all
    siblings, level by level), ``folded_root`` and ``verified``.  Nulls in any field are leaves like others; a null
    group comes first.  Documents with the same ``doc_id`` are leaves of their own, ordered by digest, and null ids come
    first.  An empty table gives no rows.  Columns other than those of ``FIELDS`` take no part.
    """
    values = {name: F.col(name) for name in FIELDS}
    now = values | {"text": F.col("text") if text_now is None else text_now}
    kind = docs.schema[order].dataType.simpleString()
    # a mark before each name keeps the null group apart from any name, and first
    leaves = settled(docs.select(
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"), F.col(order).alias("id"),
        leaf_digest(list(values.values())).alias("digest"), leaf_digest(list(now.values())).alias("now"),
    ), "merkle")
    placed = _placed(leaves, ["id", "digest"]).select("tree", "at", "n", "digest", F.struct("id", "now").alias("name"))
    tiers = _tiers(placed)
    subroots = tiers[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("top").alias("digest"))
    summit = _tiers(_placed(subroots, ["name"]))
    top = summit[-1].select("top").first()
    root = top[0] if top else ""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, paths in _proven(batches):
            rows = []
            for leaf, path in zip(block["leaves"], paths):
                folded = leaf["name"]["now"]
                for before, after in path:
                    folded = _digest(before, folded, after)
                siblings = _digest(*[digest for level in path for digest in level])
                rows.append((leaf["name"]["id"], leaf["digest"], block["subroot"], root, siblings, folded, folded == root))
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows))), names)

    names = ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    start = summit[-1].select("tree", F.lit("").alias("subroot"), F.array().cast(_PATH).alias("above"))
    tops = _leaves(_descend(summit, start)).select(F.col("name").alias("tree"), F.col("digest").alias("subroot"), "above")
    return _descend(tiers, tops).select("levels", "leaves", "log", "subroot", "above").mapInArrow(
        check, f"doc_id {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    )
