"""Folder readers and the streaming jobs (replays across batches, restarts)."""

import datetime

from spindle.operators import weblog as W
from spindle.sources import ACCESS_LINES_SCHEMA, scan_text_lines
from spindle.streaming import access_log as S


def test_text_files_keep_odd_lines(spark, tmp_path):
    # Made-up log files with junk, blank, tab-only and CRLF-terminated lines.
    root = tmp_path / "logs"
    (root / "srv" / "a").mkdir(parents=True)
    lines_a = ["first", "", "\t", "junk \x01\x02 é", "crlf\r", "lone \r mid", "last"]
    with open(root / "srv" / "a" / "x.log", "w", encoding="utf-8", newline="") as f:
        f.write("\n".join(lines_a) + "\n")
    with open(root / "b.log", "w", encoding="utf-8", newline="") as f:
        f.write("only\n")
    got = sorted((r["source_file"], r["line_no"], r["line"]) for r in scan_text_lines(spark, str(root)).collect())
    expected = sorted(
        [("/srv/a/x.log", i + 1, t[:-1] if t.endswith("\r") else t) for i, t in enumerate(lines_a)]
        + [("/b.log", 1, "only")]
    )
    assert got == expected


def _write_batches(spark, folder, batches):
    for rows in batches:
        spark.createDataFrame(rows, ACCESS_LINES_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _row(line_id, text, received_hour):
    return (line_id, "/f", line_id, text, datetime.datetime(2026, 3, 2, received_hour))


LINE = 'h{} - - [02/Mar/2026:0{}:00:00 -0400] "GET /p{} HTTP/1.0" {} 10'


def test_stream_replays_and_restart(spark, tmp_path):
    src, table, ck = str(tmp_path / "src"), str(tmp_path / "table"), str(tmp_path / "ck")
    b1 = [_row(1, LINE.format(1, 1, 1, 200), 5), _row(2, LINE.format(2, 1, 2, 404), 6)]
    # The replay of line 2 arrives in a later batch; line 3 is days late in event time.
    b2 = [_row(2, LINE.format(2, 1, 2, 404), 6), _row(3, LINE.format(3, 1, 3, 404).replace("02/Mar", "27/Feb"), 7)]
    _write_batches(spark, src, [b1])
    S.start_ingest(spark, src, table, ck).awaitTermination()
    _write_batches(spark, src, [b2])
    S.start_ingest(spark, src, table, ck).awaitTermination()
    S.start_ingest(spark, src, table, ck).awaitTermination()
    out = S.read_ingest_table(spark, table)
    assert sorted(r["line_id"] for r in out.collect()) == [1, 2, 3]
    batch = W.ingest_rows(spark.read.parquet(src))
    assert sorted(out.collect()) == sorted(batch.select(*W.INGEST_COLUMNS).collect())

    counts_q, counts = S.start_status_counts(spark, src, str(tmp_path / "sc"), str(tmp_path / "sck"))
    counts_q.awaitTermination()
    assert {r["status"]: r["requests"] for r in S.status_counts(spark, counts).collect()} == {200: 1, 404: 2}
    stats_q, stats = S.start_content_size_stats(spark, src, str(tmp_path / "cs"), str(tmp_path / "csk"))
    stats_q.awaitTermination()
    assert S.content_size_stats(spark, stats).first()["avg_bytes"] == 10.0


def test_price_stream_keeps_latest_publication(spark, tmp_path):
    from spindle.sources import PRICE_WEEKS_SCHEMA
    from spindle.streaming import prices as SP

    def rec(row_id, week, day, price):
        return (row_id, "M1", week, 1.0, price, price, price, None, datetime.datetime(2020, 1, day))

    src, table = str(tmp_path / "src"), str(tmp_path / "current")
    quarantine, ck = str(tmp_path / "quarantine"), str(tmp_path / "ck")
    batches = [
        [rec(1, "6/1/2020", 2, 10.0), rec(2, "13/1/2020", 2, 11.0)],
        [rec(3, "06/01/2020", 5, 20.0), rec(3, "06/01/2020", 5, 20.0), rec(9, "bad", 5, 1.0)],
        # An older publication of week 6/1 arriving after the newer one.
        [rec(4, "6/1/2020", 3, 30.0), rec(5, "3/2/2021", 4, 40.0)],
    ]
    for rows in batches:
        spark.createDataFrame(rows, PRICE_WEEKS_SCHEMA).coalesce(1).write.mode("append").parquet(src)
        SP.start_price_upsert(spark, src, table, quarantine, ck).awaitTermination()
    SP.start_price_upsert(spark, src, table, quarantine, ck).awaitTermination()
    got = sorted((r["week_date"], r["row_id"], r["unleaded_95"]) for r in SP.read_current_prices(spark, table).collect())
    assert got == [
        (datetime.date(2020, 1, 6), 3, 20.0),
        (datetime.date(2020, 1, 13), 2, 11.0),
        (datetime.date(2021, 2, 3), 5, 40.0),
    ]
    assert [r["row_id"] for r in SP.read_price_quarantine(spark, quarantine).collect()] == [9]


def test_price_batch_written_again_changes_nothing(spark, tmp_path):
    from spindle.sources import PRICE_WEEKS_SCHEMA
    from spindle.streaming import prices as SP

    table, quarantine = str(tmp_path / "current"), str(tmp_path / "quarantine")

    def rec(row_id, week, day):
        return row_id, "M1", week, 1.0, 1.0, 1.0, 1.0, None, datetime.datetime(2020, 1, day)

    batches = [[rec(1, "6/1/2020", 2), rec(2, "4/1/2021", 2)], [rec(3, "6/1/2020", 5), rec(4, "bad", 5)]]
    for batch_id in (0, 1, 1):
        SP.merge_batch(spark.createDataFrame(batches[batch_id], PRICE_WEEKS_SCHEMA), batch_id, table, quarantine)
    assert sorted(r["row_id"] for r in SP.read_current_prices(spark, table).collect()) == [2, 3]
    assert [r["row_id"] for r in SP.read_price_quarantine(spark, quarantine).collect()] == [4]


def test_watermark_closes_hours_and_drops_late_lines(spark, tmp_path):
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "hours"), str(tmp_path / "ck")

    def line(i, hour, minute=0):
        text = f'h{i} - - [02/Mar/2026:{hour:02d}:{minute:02d}:00 +0000] "GET /p HTTP/1.0" 200 1'
        return _row(i, text, min(hour, 23))

    # Spark drops a row as late against the watermark of the batch before, so
    # line 6 (for 01:00-02:00) arrives two batches after the watermark passed 02:00.
    _write_batches(spark, src, [
        [line(1, 1), line(2, 1, 30), line(3, 2)],
        [line(4, 6)],
        [line(5, 9)],
        [line(6, 1, 45), line(7, 13)],
        [line(8, 20)],
    ])
    S.start_hourly_traffic_watermark(spark, src, out, ck, lateness="2 hours").awaitTermination()
    got = {r["hour"].hour: r["requests"] for r in spark.read.parquet(out).collect()}
    assert got.get(1) == 2 and got.get(2) == 1
    assert set(got) <= {1, 2, 6, 9, 13}


def test_lines_far_out_of_order_are_taken_once(spark, tmp_path):
    src, table, ck = str(tmp_path / "src"), str(tmp_path / "table"), str(tmp_path / "ck")

    def row(i, day):
        return (i, "/f", i, LINE.format(i, 1, i, 200), datetime.datetime(2026, 3, day, 5))

    # Line 4 arrived days before the newest line, and line 1 is replayed in a later batch.
    for rows in ([row(1, 9), row(2, 9)], [row(3, 10), row(1, 9)], [row(4, 2), row(3, 10)]):
        _write_batches(spark, src, [rows])
        S.start_ingest(spark, src, table, ck).awaitTermination()
        query, counts = S.start_status_counts(spark, src, str(tmp_path / "sc"), str(tmp_path / "sck"))
        query.awaitTermination()
    assert sorted(r["line_id"] for r in S.read_ingest_table(spark, table).collect()) == [1, 2, 3, 4]
    assert [tuple(r) for r in S.status_counts(spark, counts).collect()] == [(200, 4)]


def test_price_csv_files_with_their_own_columns(spark, tmp_path):
    from spindle.sources.price_csv import scan_price_csv

    (tmp_path / "a.csv").write_text("Week (d/m/yyyy),Unleaded 95 (€/1000L) (I),Automotive Diesel (€/1000L) (I)\n6/1/2020,1.0,2.0\n")
    (tmp_path / "b.csv").write_text("Automotive Diesel (€/1000L) (I),Week (d/m/yyyy),Unleaded 95 (€/1000L) (I)\n4.0,13/1/2020,3.0\n")
    rows = scan_price_csv(spark, str(tmp_path)).select("week", "unleaded_95", "automotive_diesel", "market").collect()
    assert sorted(map(tuple, rows)) == [("13/1/2020", 3.0, 4.0, None), ("6/1/2020", 1.0, 2.0, None)]


def test_a_late_batch_reads_only_its_own_dates(spark, tmp_path, monkeypatch):
    from spindle.streaming import tables
    from spindle.workspace import subfolders

    listed = []

    def counted(session, path):
        listed.append(path)
        return subfolders(session, path)

    monkeypatch.setattr(tables, "subfolders", counted)
    ledger, day = tables.Ledger(str(tmp_path / "ledger")), datetime.date(2026, 3, 1)
    for batch in range(12):
        rows = spark.createDataFrame([(batch, day + datetime.timedelta(days=batch // 4))], "line_id long, arrival_date date")
        ledger.enter(rows, batch)
    taken = ledger.taken(spark, [day + datetime.timedelta(days=2)], before=11)
    assert len(listed) == 1
    assert sorted(r["line_id"] for r in taken.collect()) == [8, 9, 10]
    assert all("arrival_date=2026-03-03" in f for f in taken.inputFiles())


def test_requests_of_an_attempt_that_stopped_or_was_repeated_are_read_once(spark, tmp_path):
    from spindle.streaming.tables import AppendTable

    table, rows = AppendTable(str(tmp_path / "t")), spark.range(5)
    table.write(rows, 0)
    table.write(rows, 0)
    # rows of a third attempt, which stopped before it was recorded
    unfinished = rows.selectExpr("id", "1L AS _batch", "7L AS _attempt")
    unfinished.write.mode("append").parquet(table.rows)
    assert sorted(r[0] for r in table.read(spark).collect()) == list(range(5))
