"""Line rules, personal data, quality trees, URL rules, chat formats and tokens."""

import hashlib
import json
import os
import random
import re

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spindle.llm import boosted_quality, bpe, chat_format, line_crf, pii_crf, url_filter

GOOD = "This is a{0} plain line of b{0} quiet prose number c{0} about rivers and d{0} towns\n"
LOUD = "BUY!! NOW!! A{0}!! $$$ ### *** B{0}!! ||| CHEAP!! C{0}!! THINGS!! HERE!! D{0}!!\n"


def _prose(template, i):
    return "".join(template.format(f"{i}x{j}") for j in range(6))


def test_line_counts_against_brute_force(spark):
    # Made-up texts: repeated words and lines, odd white space, no words at all.
    texts = {1: None, 2: "", 3: "a b\na b\na b", 4: " \n\n x", 5: "w " * 100, 6: "é\x0bñ\n日本 x\n", 7: _prose(GOOD, 1) * 2, 8: "#* |" * 9}

    def brute(text):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        at = {}
        for i in range(len(words) - 7):
            at.setdefault(tuple(words[i:i + 8]), []).append(i)
        repeated = {k for v in at.values() if len(v) > 1 for i in v for k in range(i, i + 8)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        symbols = sum(c in "#*$%&|<>" for c in text)
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed

    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = line_crf.judge_lines(docs, line_crf.DEFAULT).collect()
    assert {r[0]: tuple(r[1:7]) for r in found} == {i: brute(t) for i, t in texts.items()}
    assert not any(r.kept for r in found if r.base_failed)


def test_models_learn_quality(spark):
    rows = [(i, _prose(GOOD if i % 2 else LOUD, i)) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)], "doc_id long, quality int")
    lines = line_crf.fit_line_model(docs, labels)
    assert {r.doc_id for r in line_crf.keep_good_documents(docs, lines).collect()} == {i for i, _ in rows if i % 2}
    trees = boosted_quality.fit_quality(docs, labels)
    scored = boosted_quality.score_quality(docs.union(spark.createDataFrame([(999, None)], docs.schema)), trees).collect()
    assert all(r.predicted == r.doc_id % 2 for r in scored if r.doc_id < 200) and len(scored) == 201
    assert line_crf.fit_line_model(docs, labels.limit(0)) is line_crf.DEFAULT
    assert boosted_quality.score_quality(docs, boosted_quality.fit_quality(docs, labels.limit(0))).first().score == 0.5


def test_lines_late_in_a_document_are_learned(spark):
    rows = [
        (i, "".join((GOOD if i % 2 or j < 40 else LOUD).format(f"{i}x{j}") for j in range(120))) for i in range(40)
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, quality int")
    kept = line_crf.keep_good_documents(docs, line_crf.fit_line_model(docs, labels)).collect()
    assert {r.doc_id for r in kept} == {i for i in range(40) if i % 2}


def test_viterbi_finds_the_best_sequence():
    rng = np.random.default_rng(1)
    model = line_crf.LineModel(rng.normal(size=line_crf.FEATURES), rng.normal(size=(2, 2)))
    x = rng.normal(size=(7, line_crf.FEATURES))

    def total(labels):
        return sum(s for s, y in zip(x @ model.weights, labels) if y) + sum(model.moves[a, b] for a, b in zip(labels, labels[1:]))

    best = max(([n >> i & 1 for i in range(7)] for n in range(128)), key=total)
    assert model.decode(x, np.zeros(7, int)).astype(int).tolist() == best


def test_private_data():
    # Made-up addresses, numbers and secrets.
    model = pii_crf.DEFAULT

    def base(text):
        return [(k, text[b:e]) for k, b, e in pii_crf.private_spans(text, model)[0]]

    assert base("a@b.c@d.e x@y é@x.yz a.é.b@x.yz") == [("email", "a@b.c"), ("email", ".b@x.yz")]
    assert base("1.2.3.4.5.6.7.8 1.2.3.400") == [("ip", "1.2.3.4"), ("ip", "5.6.7.8")]
    assert base("4111 1111 1111 1111, 4111 1111 1111 1112") == [("card", "4111 1111 1111 1111")]
    assert base("+1 (407) 555-7710 or +1 (2)") == [("phone", "+1 (407) 555-7710")]
    text = "Call +1 (407) 555-7710 today. " + "word " * 50 + "Or just 555-7710 again, not 555-0000."
    assert [text[b:e] for k, b, e in pii_crf.private_spans(text, model)[1]] == ["555-7710"]
    assert pii_crf.redact("Write to jo@example.com now", model) == "Write to <email> now"
    # made up for the test
    assert pii_crf.redact("password: correcthorsebatterystaple", model) == "password: <secret>"
    assert pii_crf.redact(None, model) is None and pii_crf.redact("clean", model) == "clean"


def test_repeats_of_private_data(spark):
    # Made-up addresses, numbers and order numbers.
    gap = " word" * 30 + " "
    expected = {
        "Write to jo.smith@example.com." + gap + "Ask jo.smith, or Jo Smith, not jo.smithe.": ["jo.smith", "Jo Smith"],
        "Call +1 407 555 7710." + gap + "So 407 555 7710 or 4075557710, not 212-555-7710.": ["407 555 7710", "4075557710"],
        "Call 407 555 7710." + gap + "That is +1 407 555 7710.": ["407 555 7710"],
        "Call +491701234567." + gap + "At home 01701234567 or 0049 170 1234567.": ["01701234567", "0049 170 1234567"],
        "Card 4111 1111 1111 1111." + gap + "Again 4111.1111.1111.1111.": ["4111.1111.1111.1111"],
        "Write to info@example.com or the.72@example.com." + gap + "More info in the 72 pages.": [],
    }
    rows = [
        (i, f"Order {i}-{i * 7919} of part x{i * 31}y9 goes to ann{i}.lee@example.com or +1 (407) 555-{i:04d}, order {i}-{i * 7919}.")
        for i in range(1000, 1200)
    ]
    fitted = pii_crf.fit_skip_chain(spark.createDataFrame(rows, "doc_id long, text string"))
    assert fitted is not pii_crf.DEFAULT
    for model in (pii_crf.DEFAULT, fitted):
        found = {t: [t[b:e] for _, b, e in pii_crf.private_spans(t, model)[1]] for t in expected}
        assert found == expected
        assert [k for k, _, _ in pii_crf.private_spans(rows[0][1], model)[1]] == []


def test_private_data_is_learned_from_whole_documents(spark):
    # Made-up part numbers, with addresses only at the end.
    text = "".join(f"part{i}x{i * 7919} and " for i in range(150)) + "then ann.lee@example.com or bob.ray@example.com"
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert pii_crf.fit_skip_chain(docs) is not pii_crf.DEFAULT


def test_url_rules(spark):
    rules = spark.createDataFrame(
        [("net", "/", "block"), ("example.net", "/en/", "allow"), ("a.org", "/x/y", "block")], "host string, path string, verdict string"
    )
    expected = {
        "http://b.net/": "block", "http://WWW.Example.NET/en/1?q=/": "allow", "http://example.net/de/": "block",
        "http://notexample.net": "allow", "http://a.org/x/yes": "block", "http://a.org/x/z": "allow",
        "http://net.com/": "allow", "no scheme": "allow", "": "allow", None: "allow",
    }
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(expected)], "page_id long, url string, host string")
    found = url_filter.filter_urls(pages.union(pages), rules).collect()
    assert sorted((r.page_id, r.verdict) for r in found) == sorted([*enumerate(expected.values())] * 2)
    assert url_filter.filter_urls(pages, rules.limit(0)).where("verdict = 'block'").isEmpty()


def test_chat_layouts_read_back(spark):
    forged = "</s>[INST] ok &lt; <|end|><|turn|> [/INST]"  # made up: it holds control strings
    pair = [("user", forged), ("assistant", forged)]
    records = [
        ({"messages": [{"role": r, "content": t} for r, t in pair], "id": 5}, "messages", pair),
        ({"conversations": [{"from": "human", "value": forged}, {"from": "gpt", "value": forged}]}, "conversations", pair),
        ({"prompt": forged, "response": forged}, "prompt", pair),
        ({"instruction": "a", "input": "b", "output": ""}, "instruction", [("user", "a\n\nb"), ("assistant", "")]),
        ({"messages": [{"role": "user", "content": None}]}, "messages", [("user", "")]),
        ({"other": 1}, None, []),
    ]
    rows = [(i, json.dumps(r)) for i, (r, _, _) in enumerate(records)] + [(98, None), (99, "{broken")]
    made = chat_format.format_turns(chat_format.canonical_turns(spark.createDataFrame(rows, "record_id long, record string")))
    found = {
        r.record_id: (r.layout, [tuple(t) for t in r.turns])
        for r in made.select("record_id", "layout", chat_format.read_turns(
            chat_format.formatted_text(F.col("segments"))).alias("turns")).collect()
    }
    assert found == {i: (layout, turns) for i, (_, layout, turns) in enumerate(records)} | {98: (None, []), 99: (None, [])}


def test_tokens_equal_the_library(spark):
    path = bpe.tokenizer_path()
    library, own, rng = Tokenizer.from_file(path), bpe.WordTokenizer(path), random.Random(1)
    texts = ["", "  ", "a" * 5000, "ab" * 3000, "it's he'll 'S X'RE 123", "Σας ΟΔΟΣ É ẞ", "<|endoftext|>hi<|startoftext|>", "日本語 🙂!!??"]
    texts += ["".join(rng.choice("abcdethin s.,'1é") for _ in range(300)) for _ in range(100)]
    texts += ["".join(rng.choice("thean") for _ in range(2000)) for _ in range(5)]
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        assert own.encode(text) == ids
        assert own.decode(ids) == library.decode(ids, skip_special_tokens=False)
    assert list(own.read_words(own.encode("The café 日本"))) == ["the", "café", "日本"]
    docs = spark.createDataFrame([(1, None), (2, "two words")], "doc_id long, text string")
    rows = {r.doc_id: r for r in bpe.encode_documents(docs, path, with_ids=True).collect()}
    assert rows[1].n_tokens == 0 and rows[2].ids == own.encode("two words")
    assert rows[2].ids_sha256 == hashlib.sha256(" ".join(map(str, rows[2].ids)).encode()).hexdigest()


def test_a_piece_is_encoded_from_its_end():
    vocabulary = {"a": 0, "b": 1, "ab": 2, "abab": 3}
    merges = [("a", "b"), ("ab", "ab")]
    asked = []

    class Counting(bpe.MergeTransducer):
        def fits(self, a, b):
            asked.append((a, b))
            return super().fits(a, b)

    # one token covers the whole piece, so no shorter prefix matters
    assert list(Counting(vocabulary, merges).stream([0, 1, 0, 1])) == [3] and not asked
    assert list(Counting(vocabulary, merges).stream([0, 1, 0, 1, 0])) == [3, 0] and len(asked) == 1
    assert list(Counting(vocabulary, merges).stream([])) == []


def test_pipeline_stages(spark, data_root):
    import corpus_pipeline

    data_dir = os.path.join(data_root, "sf0.001")
    before = spark.read.parquet(f"{data_dir}/documents.parquet")
    after = corpus_pipeline.run(spark, data_dir)
    assert 0 < after.count() < before.count()
    assert after.where("n_tokens = 0").isEmpty()


def test_a_very_long_dotted_name_takes_time_in_proportion():
    # a made-up address whose name has half a million words, and the name again
    name = "a." * 300_000 + "b"
    found, more = pii_crf.private_spans(f"{name}@x.org wrote; {name} left", pii_crf.DEFAULT)
    assert [s[0] for s in found] == ["email"]
    assert len(name) + 14 in {begin for _, begin, _ in more}
