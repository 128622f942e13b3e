"""The similarity join against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest

from spindle.llm import jaccard_join, near_dedup


def _sets(texts):
    found = {}
    for doc, text in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        found[doc] = {tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))} if w else set()
    return found


def _similar(a, b):
    both = len(a & b)
    return both > 0 and 100 * both >= 90 * len(a | b)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts of many lengths with a few words changed, cut off or added, and odd rows."""
    rng, found = random.Random(8), {}
    for _ in range(60):
        base = [f"w{rng.randrange(10**6)}" for _ in range(rng.choice([3, 9, 11, 12, 13, 14, 20, 30, 60, 200]))]
        for _ in range(rng.randrange(1, 12)):
            words = base[rng.randrange(3):] + ["END"] * rng.randrange(3)
            if rng.random() < 0.3:
                words[rng.randrange(len(words))] = "Changed"
            found[len(found)] = " ".join(words)
    return found | {9000: None, 9001: "", 9002: "one", 9003: "ONE", 9004: "w " * 5000, 9005: " \n"}


@pytest.mark.parametrize("tree_rows", [None, 3])
def test_groups(spark, texts, monkeypatch, tree_rows):
    if tree_rows:  # most trees are then cut into several
        monkeypatch.setattr(jaccard_join, "TREE_ROWS", tree_rows)
    sets = _sets(texts)
    group = {doc: doc for doc in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            if a < b and group[a] != group[b] and _similar(sets[a], sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    docs = spark.createDataFrame([(i, text, "clash") for i, text in texts.items()], "doc_id long, text string, key string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.join_similar(docs.repartition(4)).collect()}
    assert found == {doc: (len(sets[doc]), g) for doc, g in group.items()}
    assert len(set(group.values())) < len(group) - 100


def test_repeated_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d"), (1, "a b c d"), (None, "x y"), (2, None)], "doc_id long, text string")
    assert sorted((str(r.doc_id), str(r.component_id)) for r in jaccard_join.join_similar(docs).collect()) == [
        ("1", "1"), ("1", "1"), ("2", "2"), ("None", "None")]
    assert jaccard_join.join_similar(docs.limit(0)).isEmpty()


def test_similar_sets_always_share_a_key():
    # small sets, where a part without shingles is common
    rng = np.random.default_rng(5)
    for size in (10, 12, 14, 21, 22, 33, 50, 75):
        for _ in range(300):
            whole = np.sort(rng.integers(0, 1 << 63, size, dtype=np.uint64))
            fewer = np.sort(rng.choice(whole, size - size // 10, replace=False))
            doc = np.repeat([0, 1], [len(whole), len(fewer)])
            keys, owner = jaccard_join.part_keys(np.concatenate([whole, fewer]), doc, np.bincount(doc))
            assert np.intersect1d(keys[owner == 0], keys[owner == 1]).size


def test_walk_finds_all_similar_sets():
    rng = np.random.default_rng(6)
    tokens = rng.integers(0, 1 << 63, 400, dtype=np.uint64)
    sets = [np.sort(rng.choice(tokens[:rng.choice([40, 60, 400])], rng.integers(20, 40), replace=False)) for _ in range(150)]
    doc, size = np.repeat(np.arange(150), [len(s) for s in sets]), np.array([len(s) for s in sets])
    nodes = jaccard_join.Nodes.of(jaccard_join.bitmaps(np.concatenate(sets), doc, 150), size)
    found = {(int(a), int(b)) for i, j in jaccard_join.walk(nodes, nodes) for a, b in zip(i, j)}
    expected = {(a, b) for a in range(150) for b in range(150) if _similar(set(sets[a].tolist()), set(sets[b].tolist()))}
    assert expected <= found and len(found) < 150 * 150 / 4


def test_texts_of_pairs_are_found_where_they_are(spark, monkeypatch):
    texts = spark.range(-500, 20000).selectExpr("id AS row", "concat('text ', id) AS text")
    wanted = spark.range(-500, 20000, 7).selectExpr("id AS r")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with more rows than Spark sends to every task
    try:
        found = near_dedup.texts_of(wanted.union(wanted), texts)
        rows = [r.row for r in found.collect()]
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert set(range(-500, 20000, 7)) <= set(rows) and len(rows) == len(set(rows)) < 3000
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    monkeypatch.setattr(near_dedup, "MARKS", 64)  # full bitmaps leave nothing out
    assert near_dedup.texts_of(wanted, texts).count() == 20500
