"""The manifest against a plain recursive tree."""

import hashlib

import pytest
from pyspark.sql import functions as F

from spindle.llm import merkle

FIELDS = "doc_id long, source string, lang string, n_chars long, text string, tree string"


def _h(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def _climb(row):
    """The top of a row of nodes, and each node's siblings on the way."""
    owners, proofs = [[i] for i in range(len(row))], [[] for _ in row]
    while len(row) > 1:
        for i, who in enumerate(owners):
            run = range(i // 3 * 3, min(i // 3 * 3 + 3, len(row)))
            for leaf in who:
                proofs[leaf].append(([row[j] for j in run if j < i], [row[j] for j in run if j > i]))
        owners = [sum(owners[i : i + 3], []) for i in range(0, len(row), 3)]
        row = [_h(*row[i : i + 3]) for i in range(0, len(row), 3)]
    return row[0], proofs


def _leaf(row, text):
    values = (row[0], row[1], row[2], row[3], text)
    return _h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


@pytest.mark.parametrize("levels", [1, 6])
def test_manifest(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    monkeypatch.setattr(merkle, "BLOCK", 3**levels)
    sizes = {None: 4, "": 1, "ä": 2, "a": 29, "Z": 28, "b": 27, "c": 9, "d": 3}
    rows = [(i * 7 % 1009, source, "x" if i % 5 else None, i % 3 or None, ["a\nb", None, "", "é"][i % 4], "clash")
            for i, source in enumerate(s for s, n in sizes.items() for _ in range(n))]
    docs = spark.createDataFrame(rows, FIELDS).repartition(3)
    now = F.when(F.col("doc_id") % 2 == 0, F.translate("text", "\n", "")).otherwise(F.col("text"))
    found = {r.doc_id: tuple(r[1:]) for r in merkle.verify_documents(docs, now).collect()}

    groups = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    members = {s: sorted((r for r in rows if r[1] == s), key=lambda r: r[0]) for s in groups}
    trees = {s: _climb([_leaf(r, r[4]) for r in members[s]]) for s in groups}
    root, tops = _climb([trees[s][0] for s in groups])
    for s, above in zip(groups, tops):
        for row, proof in zip(members[s], trees[s][1]):
            path = proof + above
            changed = row[0] % 2 == 0 and "\n" in (row[4] or "")
            folded = _leaf(row, "ab" if changed else row[4])
            for before, after in path:
                folded = _h(*before, folded, *after)
            siblings = _h(*[x for before, after in path for x in before + after])
            assert found.pop(row[0]) == (_leaf(row, row[4]), trees[s][0], root, siblings, folded, not changed)
    assert not found


def test_repeated_and_null_ids_and_an_empty_table(spark):
    docs = spark.createDataFrame([(1, None, None, None, "a", "")] * 2 + [(None, None, None, None, None, "")], FIELDS)
    rows = merkle.verify_documents(docs).collect()
    assert len(rows) == 3 and all(r.verified for r in rows) and len({r.root for r in rows}) == 1
    assert merkle.verify_documents(docs.limit(0)).isEmpty()


@pytest.mark.parametrize("n", range(1, 30))
def test_nodes_stand_where_the_closed_form_says(n):
    levels = merkle.height(n)
    log = merkle.append_log([str(i) for i in range(n)], levels)
    row = [str(i) for i in range(n)]
    for level in range(levels + 1):
        assert [log[merkle.position(level, i, n, levels)] for i in range(len(row))] == row
        row = [_h(*row[i : i + 3]) for i in range(0, len(row), 3)]
