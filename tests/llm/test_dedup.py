"""Passage, byte and near-duplicate removal and benchmark matches against brute force."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from spindle.llm import decontaminate, near_dedup, passage_dedup, suffix_dedup


def _lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


@pytest.fixture(scope="module")
def texts():
    """Made-up texts that share passages, with edits, and odd rows."""
    rng = random.Random(3)
    words = "a b c d ee".split()
    passages = [" ".join(rng.choice(words) + str(rng.randrange(9)) for _ in range(60)) for _ in range(4)]

    def piece():
        return rng.choice([rng.choice(words), "zz" + str(rng.randrange(99)), rng.choice(passages)[rng.randrange(40):]])

    found = {i: " ".join(piece() for _ in range(rng.choice([0, 3, 20, 40]))) for i in range(120)}
    for i in range(120, 200):
        parts = rng.choice(passages).split()
        for _ in range(rng.randrange(5)):
            parts[rng.randrange(len(parts))] = rng.choice("XYZ")
        found[i] = " ".join(parts)
    return found | {900: None, 901: "", 902: "x" * 200, 903: "X" * 100, 904: "w " * 80, 905: "One", 906: " \n"}


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, text, "clash") for i, text in texts.items()]
    # the extra column has the name of an intermediate one
    return spark.createDataFrame(rows, "doc_id long, text string, row string").repartition(5)


def test_repeated_passages(docs, texts):
    size = 35
    split = {i: (text or "").encode().split() for i, text in texts.items()}
    seen = Counter(tuple(w[i:i + size]) for w in split.values() for i in range(len(w) - size + 1))
    expected = {}
    for doc, w in split.items():
        gone = np.zeros(len(w), bool)
        for i in range(len(w) - size + 1):
            if seen[tuple(w[i:i + size])] > 1:
                gone[i:i + size] = True
        kept = b" ".join(x for x, g in zip(w, gone) if not g)
        expected[doc] = (len(w), int(gone.sum()), hashlib.sha256(kept).hexdigest())
    assert {r[0]: tuple(r[1:]) for r in passage_dedup.remove_repeated_passages(docs).collect()} == expected
    assert sum(n for _, n, _ in expected.values()) > 1000


def test_later_byte_copies(docs, texts):
    size, first, expected = 50, {}, {}
    for doc in sorted(texts):
        data = (texts[doc] or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - size + 1):
            if first.setdefault(data[i:i + size], doc) < doc:
                gone[i:i + size] = True
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        expected[doc] = (len(data), int(gone.sum()), spans, bytes(np.frombuffer(data, np.uint8)[~gone]))
    found = suffix_dedup.remove_later_copies(docs).drop("kept_sha256").collect()
    assert {r[0]: (*r[1:4], bytes(r[4])) for r in found} == expected


@pytest.mark.parametrize("rows_together", [None, 4])
def test_near_duplicates(docs, texts, monkeypatch, rows_together):
    if rows_together:  # nearly every group is then dealt to several tasks
        monkeypatch.setattr(near_dedup, "BLOCK_ROWS", rows_together)
        monkeypatch.setattr(near_dedup, "BUCKET_ROWS", rows_together)
    sets = {}
    for doc, text in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", _lower(text))
        sets[doc] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    group = {doc: doc for doc in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    found = near_dedup.group_near_duplicates(docs).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == {d: (len(sets[d]), g, g == d) for d, g in group.items()}
    kept = near_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(group.values())


def test_near_duplicates_with_unlike_signatures(spark):
    # Made-up texts that share exactly three quarters of their shingles, but fewer slots than nearly all such texts.
    rows = []
    for i in (7914, 58985, 61006, 109846):
        words = [f"{c}{i}" for c in "abcdefgh"]
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(words[:-1]))]
    found = near_dedup.group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - i % 2 for i, _ in rows}


def test_benchmark_passages(spark, docs, texts):
    items = {1: "b", 2: "", 3: None, 4: texts[150], 5: texts[150], 6: texts[160].upper() + " x", 7: "qq qq"}
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = {}
    for item, text in items.items():
        w = word.findall(_lower(text))
        for i in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[i:i + 10]), set()).add(item)
    expected = {}
    for doc, text in texts.items():
        w, hit, of = word.findall(_lower(text)), set(), set()
        for phrase, ids in windows.items():
            for i in range(len(w) - len(phrase) + 1):
                if tuple(w[i:i + len(phrase)]) == phrase:
                    hit.update(range(i, i + len(phrase)))
                    of |= ids
        digest = hashlib.sha256(",".join(sorted(map(str, of))).encode()).hexdigest()
        expected[doc] = (len(w), len(hit), len(of), digest, bool(hit))
    bench = spark.createDataFrame(list(items.items()), "item_id long, text string")
    assert {r[0]: tuple(r[1:6]) for r in decontaminate.find_contamination(docs, bench).collect()} == expected
    clean = {r.doc_id for r in decontaminate.drop_contaminated(docs, bench).collect()}
    assert clean == {d for d, e in expected.items() if not e[4]}


def test_proximity_matches(spark):
    docs = spark.createDataFrame([(1, "red extra fox"), (2, "red fox"), (3, "red a b c fox")], "row long, text string")
    items = spark.createDataFrame([(7, "red fox")], "item_id long, text string")
    found = decontaminate.phrase_matches(docs, items, slack=1).select("row", "exact").collect()
    assert sorted(map(tuple, found)) == [(1, False), (2, True)]


def test_near_phrases(spark, texts):
    slack, size = 1, 10
    split = {i: _lower(text).split() for i, text in texts.items() if i < 200}
    items = {1: "b5 c3 zz4", 2: " ".join(split[150]), 3: " ".join(split[160]) + " absent", 4: "unseen " + " ".join(split[130][:9])}
    phrases = {tuple(w[i:i + size]) for w in map(str.split, items.values()) for i in range(max(1, len(w) - size + 1))}
    expected = set()
    for doc, w in split.items():
        for phrase in phrases:
            n = len(phrase)
            if any(tuple(w[s:s + n]) == phrase for s in range(len(w))):
                expected.add((doc, phrase, True))
            elif any(
                sum(x in w[max(0, s + i - slack):max(0, s + i + slack + 1)] for i, x in enumerate(phrase)) >= n - (n == size)
                for s in range(-n, len(w) + n)
            ):
                expected.add((doc, phrase, False))
    docs = spark.createDataFrame([(i, texts[i]) for i in split], "row long, text string")
    bench = spark.createDataFrame(list(items.items()), "item_id long, text string")
    listed, _ = decontaminate.benchmark_phrases(bench)
    found = decontaminate.phrase_places(docs, listed, slack=slack).join(listed, "w").collect()
    assert {(r.row, tuple(r.phrase), r.exact) for r in found} == expected
    assert sum(not exact for *_, exact in expected) > 100


def test_equal_items_are_matched_once(spark):
    docs = spark.createDataFrame([(1, "yes yes no"), (2, "no"), (3, "Yes")], "doc_id long, text string")
    items = spark.range(1000).selectExpr("id as item_id", "'yes' as text")
    listed, owners = decontaminate.benchmark_phrases(items)
    assert (listed.count(), owners.count()) == (1, 1000)
    assert decontaminate.phrase_places(docs.withColumnRenamed("doc_id", "row"), listed).count() == 3
    found = decontaminate.find_contamination(docs, items).select("doc_id", "n_hit", "n_items").collect()
    assert sorted(map(tuple, found)) == [(1, 2, 1000), (2, 0, 0), (3, 1, 1000)]


def test_repeated_ids_nulls_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a " * 40), (1, "a " * 40), (None, "b " * 10), (2, None)], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert sorted(r.n_removed for r in passage_dedup.remove_repeated_passages(docs).collect()) == [0, 0, 40, 40]
    assert sorted(r.n_removed for r in suffix_dedup.remove_later_copies(docs).collect()) == [0, 0, 0, 80]
    assert sorted(r.kept for r in near_dedup.group_near_duplicates(docs).collect()) == [False, True, True, True]
    assert decontaminate.find_contamination(docs, items).where("contaminated").isEmpty()
    none = docs.limit(0)
    assert passage_dedup.remove_repeated_passages(none).isEmpty()
    assert suffix_dedup.remove_later_copies(none).isEmpty()
    assert near_dedup.group_near_duplicates(none).isEmpty()
