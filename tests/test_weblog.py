"""Log queries against their SQL statement, and unit cases of the parser."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from oracle import assert_same, duck
from spindle.operators import sequences as S
from spindle.operators import weblog as W
from spindle.plans import weblog, weblog_sql
from spindle.sources import ACCESS_LINES_SCHEMA

QUERIES = sorted(n[:-4].lower() for n in dir(weblog_sql) if n.endswith("_SQL"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    sql = getattr(weblog_sql, name.upper() + "_SQL")
    assert_same(getattr(weblog, name)(spark, data_dir), data_dir, sql)


PREFIX = "a.example.org - - [02/Mar/2020:10:00:00 -0400]"
# Log lines made up for the test, one per parsing rule.
CASES = [
    (f'{PREFIX} "GET /a HTTP/1.0" 200 120', "/a", 200, 120),
    (f'{PREFIX} "GET /b HTTP/1.0" 404 -', "/b", 404, 0),
    (f'{PREFIX} "GET /c" 304 0', "/c", 304, 0),
    (f'{PREFIX} "GET /d e HTTP/1.0" 200 7', "/d", 200, 7),
    (f'{PREFIX} "" 400 -', "0", 400, 0),
    (f'{PREFIX} "GET /f HTTP/1.0" 200', "/f", 200, 200),
    (f'{PREFIX} "GET /g HTTP/1.0" OK 5', "/g", 0, 5),
    (f'{PREFIX} "GET /h HTTP/1.0" 200 3000000000', "/h", 200, 3000000000),
    (f'{PREFIX} "GET /a HTTP/1.0" 200 9 "-" "curl/8"', "/a", 0, 0),
    ('b.example.org - - [02/Mar/2020:10:00:00 +0200] "GET /a HTTP/1.0" 200 1', "/a", 200, 1),
    ("corrupt", "0", 0, 0),
    ("", "0", 0, 0),
    (f'{PREFIX} "GET /r HTTP/1.0" 200 12\r', "/r", 200, 12),
    (f'{PREFIX} "GET /z HTTP/1.0" 200 99999999999999999999999', "/z", 200, 0),
]


def _lines(spark, texts):
    ts = datetime.datetime(2020, 3, 2, 14, 0, 0)
    rows = [(i + 1, "/f", i + 1, t, ts) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, ACCESS_LINES_SCHEMA)


def test_parse_cases(spark):
    parsed = W.parse_access_log(_lines(spark, [c[0] for c in CASES])).orderBy("line_id").collect()
    for row, (_, path, status, size) in zip(parsed, CASES):
        assert (row["path"], row["status"], row["bytes"]) == (path, status, size), row
    assert parsed[9]["time_text"] == "02/Mar/2020:10:00:00 +0200"
    assert parsed[10]["host"] == "0" and parsed[10]["time_text"] == "0"
    assert parsed[0]["host"] == "a.example.org"


def test_event_time_applies_offset(spark):
    line = 'h - - [02/Mar/2026:06:07:54 +0200] "GET / HTTP/1.0" 200 1'
    row = W.ingest_rows(_lines(spark, [line, "junk"])).orderBy("line_id").collect()
    assert row[0]["event_time"] == datetime.datetime(2026, 3, 2, 4, 7, 54)
    assert row[0]["event_date"] == datetime.date(2026, 3, 2)
    assert row[1]["event_time"] is None and row[1]["event_date"] is None


def test_replays_count_once(spark):
    lines = _lines(spark, [c[0] for c in CASES])
    doubled = lines.unionByName(lines.where("line_id % 2 = 0"))
    assert W.parse_access_log(doubled).count() == len(CASES)
    counts = W.line_counts(doubled).first()
    assert counts["lines"] == len(CASES) and counts["delivered_rows"] == len(CASES) + len(CASES) // 2


def test_approx_host_count_within_bound(spark, sf001):
    approx = weblog.approx_unique_host_count(spark, sf001).first()[0]
    exact = weblog.unique_host_count(spark, sf001).first()[0]
    assert abs(approx - exact) <= 0.05 * exact


def test_approx_quantiles_rank_bound(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    got = {r["quantile"]: r["bytes"] for r in weblog.approx_content_size_quantiles(spark, data_dir).collect()}
    sizes = duck(data_dir, weblog_sql.PARSE_ACCESS_LOG_SQL)["bytes"]
    n = len(sizes)
    assert sorted(got) == [0.5, 0.9, 0.99]
    for q, b in got.items():
        assert b in set(sizes)
        assert (sizes < b).sum() <= (q + 0.01) * n and (sizes <= b).sum() >= (q - 0.01) * n


def test_collapse_runs_examples_and_idempotence(spark):
    # a c b b a c -> a c b a c ; c c d e e a a -> c d e a
    seqs = {"k1": list("acbbac"), "k2": list("ccdeeaa")}
    rows = [(k, i, v, i // 2) for k, vals in seqs.items() for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "key string, t int, value string, chunk int")
    for chunk in [F.col("chunk"), F.lit(0), F.col("t")]:
        out = S.collapse_runs(df, "key", ["t"], "value", chunk).orderBy("key", "position").collect()
        got = {k: [r["value"] for r in out if r["key"] == k] for k in seqs}
        assert got == {"k1": list("acbac"), "k2": list("cdea")}
        assert [r["position"] for r in out if r["key"] == "k1"] == [1, 2, 3, 5, 6]
    once = S.collapse_runs(df, "key", ["t"], "value", F.col("chunk")).withColumn("t", F.col("position"))
    twice = S.collapse_runs(once, "key", ["t"], "value", F.lit(0))
    assert twice.count() == once.count()


def test_penultimate_skips_single_row_keys(spark):
    df = spark.createDataFrame(
        [("a", 1, 1), ("a", 2, 2), ("a", 3, 3), ("a", 4, 4), ("a", 5, 5), ("b", 1, 9)],
        "key string, t int, v int",
    )
    out = S.penultimate_by_key(df, "key", ["t"], ["v"]).collect()
    assert [(r["key"], r["v"]) for r in out] == [("a", 4)]


def test_kgram_rules(spark):
    df = spark.createDataFrame([(1, "aaa"), (2, "a"), (3, ""), (4, "x\U0001F600y")], "id long, text string")
    got = sorted((r["id"], r["position"], r["gram"]) for r in S.kgrams(df, "text", 2, ["id"]).collect())
    assert got == [(1, 1, "aa"), (1, 2, "aa"), (2, 1, "a"), (4, 1, "x\U0001F600"), (4, 2, "\U0001F600y")]
    words = spark.createDataFrame([("abcd",), ("xwyuzfs",), ("klmbco",)], "text string")
    assert S.most_frequent_kgram(words, "text", 2).first()["gram"] == "bc"


def test_failure_samples_keep_raw_text(spark):
    texts = ["nospace", " \r", "", "ok line", "\t"]
    out = W.parse_failure_samples(_lines(spark, texts)).collect()
    host = [r["line"] for r in sorted(out, key=lambda r: r["rank"]) if r["field"] == "host"]
    assert host == ["nospace", " \r", ""]


def test_report_plan_has_partial_aggregation(spark, sf001):
    plan = weblog.status_histogram(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_sessions_do_not_depend_on_chunks(spark):
    base = datetime.datetime(2026, 3, 2)
    minutes = {"a": [0, 10, 50, 55, 200, 201, 260], "b": [5], "c": [0, 31, 62, 63]}
    rows = [(k, i + 1, base + datetime.timedelta(minutes=m)) for k, ms in minutes.items() for i, m in enumerate(ms)]
    df = spark.createDataFrame(rows, "host string, line_id long, event_time timestamp")
    expected = {"a": [1, 1, 2, 2, 3, 3, 4], "b": [1], "c": [1, 2, 3, 3]}
    for width in [60, 1800, 3600, 10 ** 6]:
        chunk = F.floor(F.unix_seconds("event_time") / width)
        out = S.sessionize(df, "host", "event_time", "line_id", 1800, chunk).orderBy("host", "line_id").collect()
        got = {k: [r["session"] for r in out if r["host"] == k] for k in minutes}
        assert got == expected, width


def test_ingest_rerun_gives_same_table(spark, sf001, tmp_path):
    from spindle.sources import read_access_lines

    table = str(tmp_path / "requests")
    lines = read_access_lines(spark, sf001)
    weblog.write_ingest_table(lines, table)
    first = sorted(weblog.read_ingest_table(spark, table).collect())
    weblog.write_ingest_table(lines, table)
    second = weblog.read_ingest_table(spark, table)
    assert sorted(second.collect()) == first
    assert second.count() == lines.select("line_id").distinct().count()
    snapshots = sorted(n for n in os.listdir(table) if n.startswith("snapshot="))
    assert len(snapshots) == 2
    assert os.path.isdir(os.path.join(table, snapshots[-1], "event_date=__HIVE_DEFAULT_PARTITION__")) or all(
        r["event_date"] is not None for r in first
    )


@pytest.mark.parametrize("name", ["collapse_repeated_paths", "host_sessions"])
def test_busy_hosts_get_narrow_chunks(spark, sf001, monkeypatch, name):
    monkeypatch.setattr(weblog, "SEQUENCE_CHUNK_SECONDS", 1)
    rows = W.distinct_lines(weblog.read_access_lines(spark, sf001), ["host", "event_time"]).where(
        "event_time is not null"
    )
    chunked = weblog.sequence_chunks(rows)
    assert chunked.select("host", "_seq_chunk").distinct().count() > rows.select(
        "host", F.floor(F.unix_seconds("event_time") / 3600)
    ).distinct().count()
    assert_same(getattr(weblog, name)(spark, sf001), sf001, getattr(weblog_sql, name.upper() + "_SQL"))


def test_smallest_distinct_with_a_hot_group_of_copies(spark):
    from spindle.operators.ranking import smallest_distinct

    # One key copied 3000 times next to a long tail of single rows, spread over tasks.
    rows = [("g1", "a", 1)] * 3000 + [(f"g{i % 3}", f"k{i:04d}", i) for i in range(900)]
    df = spark.createDataFrame(rows, "grp string, key string, n long").repartition(7)
    got = sorted(tuple(r) for r in smallest_distinct(df, ["key", "n"], 4, group=["grp"]).collect())
    distinct = sorted(set(rows))
    want = sorted(r for g in {r[0] for r in rows} for r in [x for x in distinct if x[0] == g][:4])
    assert got == want
    top = [tuple(r) for r in smallest_distinct(df.select("key"), ["key"], 3).collect()]
    assert top == [("a",), ("k0000",), ("k0001",)]


@pytest.mark.parametrize("name", ["hourly_traffic", "host_sessions"])
def test_byte_sums_beyond_a_bigint_are_null(spark, tmp_path, name):
    at = datetime.datetime(2020, 3, 2, 14, 0, 1)
    # Log lines made up for the test.
    lines = [f'{PREFIX} "GET /a HTTP/1.0" 200 {size}' for size in (9 * 10**18, 9 * 10**18 - 1)]
    rows = [(i, "f", i, line, at) for i, line in enumerate(lines, 1)]
    spark.createDataFrame(rows, ACCESS_LINES_SCHEMA).write.parquet(str(tmp_path / "access_lines.parquet"))
    found = getattr(weblog, name)(spark, str(tmp_path)).select("requests", "bytes").collect()
    assert [tuple(r) for r in found] == [(2, None)]


@pytest.mark.parametrize("seconds", [1, 60, 10**9])
def test_next_request_is_found_across_chunks(spark, seconds):
    start = datetime.datetime(2026, 3, 2)
    moves = [("a", 0, "x"), ("a", 5, "y"), ("a", 5, "y"), ("a", 1804, "x"), ("a", 3604, "y"), ("b", 0, "x"), ("b", 61, "y"), ("c", 7, "x")]
    rows = [(i, host, path, start + datetime.timedelta(seconds=at)) for i, (host, at, path) in enumerate(moves)]
    df = spark.createDataFrame(rows, "line_id long, host string, path string, event_time timestamp").repartition(3)
    chunk = F.floor(F.unix_seconds("event_time") / seconds)
    following = S.with_next(df, "host", ["event_time", "line_id"], ["path", "event_time"], chunk)
    assert {r.line_id: r.next_path for r in following.collect()} == {0: "y", 1: "y", 2: "x", 3: "y", 4: None, 5: "y", 6: None, 7: None}
    # exactly thirty minutes apart is no transition
    found = {tuple(r) for r in W.path_transitions(following, 1800).collect()}
    assert found == {("x", "y", 2, 2), ("y", "y", 1, 1), ("y", "x", 1, 1)}


def test_sections_keep_missing_apart_from_zero(spark):
    # Log lines made up for the test.
    line = PREFIX + ' "GET %s HTTP/1.0" 200 %s'
    texts = [line % x for x in [("/a/b", 10), ("/a/c?/x", "-"), ("/a/", 0), ("/a", 5), ("/?q=/z/", 7), ("//x", 1), ("0", 2), ("*", "-")]] + ["junk"]
    found = {r[0]: tuple(r[1:]) for r in W.section_transfer(_lines(spark, texts)).collect()}
    assert found == {"a": (3, 1, 10, 5.0, 10), "/": (4, 1, 14, 14 / 3, 7), "": (1, 0, 1, 1.0, 1), None: (1, 1, None, None, None)}


def test_retention(spark):
    monday = datetime.date(2026, 3, 2)
    visits = [("a", 0), ("a", 0), ("a", 2), ("b", 0), ("c", 1), ("c", 2), ("A", 1)]
    df = spark.createDataFrame([(h, monday + datetime.timedelta(weeks=w)) for h, w in visits], "host string, week date")
    assert {(r.first_week.day, r.weeks_later, r.hosts, r.share) for r in W.retention(df).collect()} == {
        (2, 0, 2, 1.0), (2, 2, 1, 0.5), (9, 0, 2, 1.0), (9, 1, 1, 0.5)}


def test_path_probing_counts_each_path_once_in_any_hour(spark):
    def at(host, path, minute, second=0):
        return host, path, datetime.datetime(2026, 3, 2, 9) + datetime.timedelta(minutes=minute, seconds=second)

    # made-up requests: /a returns within the hour, and the hour of 09:50 ends before 10:50
    rows = [at("h", "/a?x=1", 0), at("h", "/a?x=2", 30), at("h", "/b", 50), at("h", "/a", 55), at("h", "/c", 109, 59),
            at("h", "/d", 110), at("h", "/d", 110), at("k", "0", 5), at("k", "?q", 65)]
    found = W.path_probing(spark.createDataFrame(rows, "host string, path string, event_time timestamp"))
    assert sorted(map(tuple, found.collect())) == [
        ("h", 7, 4, 3, datetime.datetime(2026, 3, 2, 9, 50)),
        ("k", 2, 2, 1, datetime.datetime(2026, 3, 2, 9, 5)),
    ]


def test_first_lines_are_found_without_python_workers(spark, sf001):
    for query in (weblog.log_preview, weblog.parse_failure_samples):
        plan = query(spark, sf001)._jdf.queryExecution().toString()
        assert "InPandas" not in plan and "InArrow" not in plan
