"""Folders of price files, each with its own columns."""

import datetime

import pytest

from spindle.sources import MARKET_FILE_HEADERS, load_market_files
from spindle.sources import price_csv

DATE, RATE, UNLEADED, DIESEL, HEATING, FUEL_OIL = MARKET_FILE_HEADERS


def _file(root, folder, *lines):
    (root / folder).mkdir(parents=True)
    (root / folder / "prices.csv").write_bytes(("﻿" + "\r\n".join(lines) + "\r\n").encode())


def test_each_file_keeps_its_own_order_of_columns(spark, tmp_path):
    _file(tmp_path, "market=007", f"{DATE},{RATE},{UNLEADED},{DIESEL},{HEATING},{FUEL_OIL}", "3/2/2014,1.0,10.5,20,30,40", "27/1/2014,1,,2,3,")
    _file(tmp_path, "market=1e3", f"{FUEL_OIL},{UNLEADED},{DATE},{HEATING},{RATE}", "4,1,3/2/2014,3,0.1")
    found = sorted(tuple(r) for r in load_market_files(spark, str(tmp_path)).collect())
    day = datetime.date(2014, 2, 3)
    assert found == [("007", datetime.date(2014, 1, 27), 1.0, None, 2.0, 3.0, None), ("007", day, 1.0, 10.5, 20.0, 30.0, 40.0),
                     ("1e3", day, 0.1, 1.0, None, 3.0, 4.0)]


def test_market_codes_are_exact_text(spark, tmp_path):
    codes = ["a/b", "50%", "x y+z", "é=1", "null", "2020-01-01", "c:d%2Fe"]
    rows = spark.createDataFrame([(c, f"{DATE}\n3/2/2014") for c in codes], "market string, value string")
    rows.write.partitionBy("market").text(str(tmp_path / "files"))
    assert sorted(r.market for r in load_market_files(spark, str(tmp_path / "files")).collect()) == sorted(codes)


def test_unknown_header_is_refused_with_its_file(spark, tmp_path):
    _file(tmp_path, "market=a", f"{DATE},{RATE}", "3/2/2014,1")
    _file(tmp_path, "market=b", f"{DATE},Kerosene", "3/2/2014,1")
    with pytest.raises(ValueError, match=r"Kerosene.*market=b/prices\.csv"):
        load_market_files(spark, str(tmp_path))


def test_more_files_take_no_more_requests_of_the_driver(spark, tmp_path, monkeypatch):
    client = type(spark.sparkContext._gateway._gateway_client)
    send, sent = client.send_command, []
    monkeypatch.setattr(client, "send_command", lambda self, command, *a, **k: sent.append(not command.startswith("m\n")) or send(self, command, *a, **k))
    counts = []
    for n in (2, 2, 40):
        folder = tmp_path / f"{len(counts)}"
        for i in range(n):
            (folder / f"market=ä {i}%").mkdir(parents=True)
            (folder / f"market=ä {i}%" / "a b.csv").write_text(f"﻿Date,x{i % 2}\r\n1/2/2020,{i}\r\n", encoding="utf-8")
        sent.clear()
        found = price_csv._files_by_header(spark, str(folder))
        counts.append(sum(sent))
        assert {h: len(files) for h, files in found.items()} == {("Date", "x0"): n // 2, ("Date", "x1"): n // 2}
        assert sorted(f.partition(":")[2].lstrip("/") for files in found.values() for f in files) == sorted(str(p).lstrip("/") for p in folder.rglob("*.csv"))
    assert counts[2] <= counts[1]
