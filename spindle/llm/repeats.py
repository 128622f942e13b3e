"""Find repeated windows of a corpus without shuffling every window.

A window is a fixed number of consecutive units (words or bytes) of one document.
In each window the least hash of a shorter run, its *seed*, picks one position.
Equal windows pick the same seed at the same place, so only seeds have to meet.
Neighbouring windows mostly share their seed and form a *path*: about one row for
a dozen windows crosses the network.

* A path that occurs again is repeated as a whole.
* Where one seed leads to different paths, the graph branches.  Only there are the
  windows compared one by one, by the hash of all their units.

Every task first settles what it sees itself: of equal paths it sends one on, and
of the paths that branch at one seed as well.  A seed that holds a third of all
rows thus sends a row or two per slice of text, not one per occurrence.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindle.llm.storage import settled
from spindle.llm.text_batches import RunHashes, Slice, covered, mix, signed, slices

#: What is known of a row: still to be compared, repeated here, branching here; or final.
OPEN, AGAIN, BRANCHES, COVERED, DETAIL = 0, 1, 2, 8, 16


@dataclass(frozen=True)
class Rule:
    """``units`` gives the hashed units of a slice and the document of each; ``earlier`` asks for a
    match in a document with a smaller row number, else any other place counts.

    ``passes`` splits the single windows into that many passes over their texts, which divides the disk
    that they take.
    """

    units: Callable[[Slice], tuple[np.ndarray, np.ndarray]]
    window: int
    seed: int
    earlier: bool
    passes: int = 1


def first_least(values: np.ndarray, width: int) -> np.ndarray:
    """For each start, the position of the leftmost least of the next ``width`` values."""
    at, span = np.arange(len(values)), 1
    while span < width:
        step = min(span, width - span)
        left, right = at[:-step], at[step:]
        at = np.where(values[right] < values[left], right, left)
        span += step
    return at


def _settle(seed: np.ndarray, path: np.ndarray, row: np.ndarray, state: np.ndarray, rule: Rule, local: bool) -> np.ndarray:
    """New states of rows that share a task.

    ``local``: other tasks hold more rows, so one row of each group stays open to tell them.
    """
    order = np.lexsort((row, path, seed))
    s, p, r, old = seed[order], path[order], row[order], state[order]
    new_seed = np.ones(len(s), bool)
    new_seed[1:] = s[1:] != s[:-1]
    new_path = new_seed.copy()
    new_path[1:] |= p[1:] != p[:-1]
    heads = np.flatnonzero(new_path)
    path_of = np.cumsum(new_path) - 1
    size = np.diff(np.append(heads, len(s)))
    again = np.bitwise_or.reduceat(old, heads) & AGAIN > 0
    again |= size > 1
    seeds = np.flatnonzero(new_seed)
    seed_of = np.cumsum(new_seed) - 1
    branches = np.bitwise_or.reduceat(old, seeds) & BRANCHES > 0
    branches |= np.add.reduceat(new_path.astype(np.int64), seeds) > 1
    branches = branches[seed_of]
    first = r[heads][path_of]
    repeated = r > first if rule.earlier else again[path_of]
    # a source for the comparison of single windows: what is first of its path
    source = (r == first) if rule.earlier else new_path
    if local:
        speaks = new_path & (~branches | new_seed)
        keep = AGAIN * again[path_of] | BRANCHES * branches
        final = np.where(repeated, COVERED, 0) | np.where(branches & source, DETAIL, 0)
        out = np.where(speaks | (final == 0), keep, final)
    else:
        out = np.where(repeated, COVERED, 0) | np.where(branches & source, DETAIL, 0)
    back = np.empty(len(order), np.int64)
    back[order] = out
    return back


SCHEMA = "seed long, path long, row long, start int, n int, state int"


def _batch(seed, path, row, start, n, state) -> pa.RecordBatch:
    # settled rows have nobody to meet: they spread over all partitions
    seed = np.where(state < COVERED, seed, mix((row * 1_000_003 + start).astype(np.uint64)))
    return pa.RecordBatch.from_arrays(
        [pa.array(signed(seed)), pa.array(signed(path)), pa.array(row), *(pa.array(x.astype(np.int32)) for x in (start, n, state))],
        ["seed", "path", "row", "start", "n", "state"],
    )


def _paths(rule: Rule) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch["row"].to_numpy(zero_copy_only=False)
            for part in slices(batch["text"]):
                values, doc = rule.units(part)
                if len(values) < rule.window:
                    continue
                hashes = RunHashes(values)
                starts = np.arange(len(values) - rule.seed + 1)
                seeds = hashes.of(starts, starts + rule.seed)
                at = first_least(seeds, rule.window - rule.seed + 1)
                whole = doc[: len(at)] == doc[rule.window - 1 :]
                begins = whole.copy()
                begins[1:] &= ~whole[:-1] | (at[1:] != at[:-1]) | (doc[1 : len(at)] != doc[: len(at) - 1])
                begin = np.flatnonzero(begins)
                if not len(begin):
                    continue
                n = np.add.reduceat(whole.astype(np.int64), begin)
                seed, path = seeds[at[begin]], hashes.of(begin, begin + n - 1 + rule.window)
                row = rows[part.first + doc[begin]]
                state = _settle(seed, path, row, np.zeros(len(row), np.int64), rule, True)
                yield _batch(seed, path, row, begin - np.searchsorted(doc, doc[begin]), n, state)

    return run


def _meet(rule: Rule) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered = [b for b in batches if len(b)]
        if not gathered:
            return
        table = pa.Table.from_batches(gathered)
        seed, path, row, start, n, state = (c.to_numpy() for c in table.columns)
        state = state.astype(np.int64)
        open_ = state < COVERED
        if open_.any():
            state[open_] = _settle(seed[open_], path[open_], row[open_], state[open_], rule, False)
        for kind in (COVERED, DETAIL):
            some = state & kind > 0
            yield _batch(seed[some], path[some], row[some], start[some], n[some], np.full(some.sum(), kind))

    return run


def _windows(rule: Rule, turn: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch["row"].to_numpy(zero_copy_only=False)
            for part in slices(batch["text"]):
                values, doc = rule.units(part)
                ranges = batch["ranges"].slice(part.first, part.n)
                flat = ranges.flatten()
                begin, n = (flat.field(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in (0, 1))
                of = np.repeat(np.arange(part.n), ranges.value_lengths().to_numpy(zero_copy_only=False))
                first = np.searchsorted(doc, np.arange(part.n))
                within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                start, of = np.repeat(begin, n) + within, np.repeat(of, n)
                at = start + first[of]
                edge = RunHashes(values).of(at, at + rule.window)
                mine = edge % np.uint64(rule.passes) == turn
                edge, start, of, at = edge[mine], start[mine], of[mine], at[mine]
                if not len(at):
                    continue
                row, same = rows[part.first + of], np.zeros(len(at), np.uint64)
                state = _settle(edge, same, row, np.zeros(len(at), np.int64), rule, True)
                yield _batch(edge, same, row, start, np.ones(len(at), np.int64), state)

    return run


def _by_row(found: DataFrame, kind: int) -> DataFrame:
    return (
        found.where(F.col("state") == kind).groupBy(F.col("row").alias("found"))
        .agg(F.collect_list(F.struct("start", "n")).alias("ranges"))
    )


def repeated_windows(docs: DataFrame, rule: Rule) -> DataFrame:
    """Starts of all repeated windows: ``docs`` has a unique long ``row`` and ``text``.

    Returns ``found`` (a row) and ``ranges``, an array of the ``start`` of the first window and the
    number ``n`` of windows, for the documents that have any.
    """
    texts = docs.select("row", "text")
    met = texts.mapInArrow(_paths(rule), SCHEMA).repartition("seed").mapInArrow(_meet(rule), SCHEMA)
    found = settled(met.select("row", "start", "n", "state"), "repeats")
    detail = texts.join(_by_row(found, DETAIL), F.col("row") == F.col("found")).select("row", "text", "ranges")
    detail = settled(detail, "repeats") if rule.passes > 1 else detail
    for turn in range(rule.passes):
        single = detail.mapInArrow(_windows(rule, turn), SCHEMA).repartition("seed").mapInArrow(_meet(rule), SCHEMA)
        single = single.where(F.col("state") == COVERED).select("row", "start", "n", "state")
        found = found.union(settled(single, "repeats"))
    return _by_row(found, COVERED)


def removals(texts: pa.Array, ranges: pa.Array, window: int) -> Iterator[tuple[str, Callable[[int], np.ndarray] | None]]:
    """Each text with a function that tells which of its ``n`` units lie in a repeated window, or None."""
    flat = ranges.flatten()
    start, n = (flat.field(i).to_numpy(zero_copy_only=False) for i in (0, 1))
    bounds = np.concatenate([[0], np.cumsum(ranges.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))]).tolist()

    def removed(begin: int, end: int, units: int) -> np.ndarray:
        return covered(start[begin:end], start[begin:end] + n[begin:end] - 1 + window, units)

    for text, begin, end in zip(texts, bounds[:-1], bounds[1:]):
        yield text.as_py() or "", partial(removed, begin, end) if end > begin else None
