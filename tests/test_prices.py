"""Price records: current table, series preparation, windows and splits."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from spindle.operators import prices as PR
from spindle.operators import splits as SP
from spindle.plans import prices, prices_sql
from spindle.sources import PRICE_WEEKS_SCHEMA, read_price_weeks

QUERIES = sorted(n[:-4].lower() for n in dir(prices_sql) if n.endswith("_SQL"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    assert_same(getattr(prices, name)(spark, data_dir), data_dir, getattr(prices_sql, name.upper() + "_SQL"))


def _record(row_id, week, published_day, price=1.0, market="M1"):
    return (row_id, market, week, 1.0, price, price, price, None, datetime.datetime(2020, 1, published_day))


def test_week_dates(spark):
    texts = ["3/2/2014", "03/02/2014", " 3/2/2014 ", "31/2/2014", "3/2/14", "x", "3/2/20140"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "row_id long, week string")
    got = [r["week_date"] for r in PR.parse_week_dates(df).orderBy("row_id").collect()]
    d = datetime.date(2014, 2, 3)
    assert got == [d, d, d, None, None, None, None]


def test_latest_publication_wins_in_any_order(spark):
    recs = [_record(1, "6/1/2020", 2, 10.0), _record(2, "06/01/2020", 5, 20.0), _record(3, "6/1/2020", 3, 30.0),
            _record(2, "06/01/2020", 5, 20.0), _record(4, "bad", 9, 40.0)]
    df = spark.createDataFrame(recs, PRICE_WEEKS_SCHEMA)
    for ordered in [df, df.orderBy(F.desc("row_id")).repartition(3)]:
        cur = PR.merge_current(None, ordered).collect()
        assert [(r["row_id"], r["unleaded_95"]) for r in cur] == [(2, 20.0)]
    older_later = PR.merge_current(PR.merge_current(None, df), spark.createDataFrame([_record(1, "6/1/2020", 2, 10.0)], PRICE_WEEKS_SCHEMA))
    assert [r["row_id"] for r in older_later.collect()] == [2]
    audit = PR.revision_audit(df).first()
    assert (audit["records"], audit["double_loads"], audit["weeks"], audit["revised_weeks"]) == (5, 1, 1, 1)


def test_upsert_rerun_keeps_table(spark, sf001, tmp_path):
    records = read_price_weeks(spark, sf001)
    table, quarantine = str(tmp_path / "current"), str(tmp_path / "quarantine")
    first = sorted(prices.upsert_price_table(spark, records, table, quarantine).collect())
    second = sorted(prices.upsert_price_table(spark, records, table, quarantine).collect())
    assert first == second


def _series(spark, feats, targets, market="M"):
    rows = [(market, datetime.date(2020, 1, 6) + datetime.timedelta(weeks=i), i + 1, [float(f)], [float(t)])
            for i, (f, t) in enumerate(zip(feats, targets))]
    return spark.createDataFrame(rows, "market string, week_date date, position int, features array<double>, targets array<double>")


def test_window_split_sizes(spark):
    weeks = [datetime.date(2000, 1, 3) + datetime.timedelta(weeks=i) for i in range(610)]
    df = spark.createDataFrame([("M", w) for w in weeks], "market string, target_week date")
    out = SP.holdout_and_validation_split(df, ["market"], ["target_week"])
    counts = {r["split"]: r["count"] for r in out.groupBy("split").count().collect()}
    assert counts == {"fit": 390, "validation": 98, "test": 122}
    test_only = SP.holdout_split(df, ["market"], ["target_week"])
    assert {r["target_week"] for r in test_only.where("split = 'test'").collect()} == {
        r["target_week"] for r in out.where("split = 'test'").collect()
    }


def test_unshuffled_holdout_takes_the_last_rows(spark):
    df = spark.createDataFrame([("A", k) for k in range(11)] + [("B", k) for k in range(3)], "market string, week int")
    out = SP.holdout_split(df, ["market"], ["week"], shuffle=False)
    assert {tuple(r) for r in out.where("split = 'test'").select("market", "week").collect()} == {
        ("A", 8), ("A", 9), ("A", 10), ("B", 2)
    }
    assert out.where("split = 'train'").count() == 10


def test_week_gaps_with_missing_weeks(spark):
    base = datetime.date(2020, 1, 6)
    weeks = [0, 1, 4, 5, 9]
    rows = [("M", base + datetime.timedelta(weeks=k), 1.0, 1.0, 1.0, 1.0) for k in weeks]
    df = spark.createDataFrame(rows, "market string, week_date date, exchange_rate_to_eur double, unleaded_95 double, automotive_diesel double, heating_gas_oil double")
    g = PR.week_gaps(df).first()
    assert (g["weeks_present"], g["weeks_missing"], g["longest_gap"]) == (5, 5, 3)
