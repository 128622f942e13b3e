"""Physical-plan properties that matter at scale."""


import pytest

from spindle.plans import prices, regression, weblog


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(weblog.status_histogram(spark, sf001))
    assert "ReadSchema: struct<line_id:bigint,line:string>" in plan or "struct<line_id:bigint,line:string>" in plan
    assert "TakeOrderedAndProject" in plan


def test_penultimate_limits_each_host_before_the_shuffle(spark, sf001):
    plan = _plan(weblog.penultimate_path_by_host(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_first_k_reports_ship_bounded_candidates(spark, sf001):
    for df in [weblog.log_preview(spark, sf001), weblog.parse_failure_samples(spark, sf001)]:
        # rows beyond the bound of the first k fall out in the join, before the copies are shuffled
        plan = _plan(df)
        assert any("Join" in step and "_bound" in step for step in plan.splitlines())
        assert "InPandas" not in plan
    assert "TakeOrderedAndProject" in _plan(weblog.distinct_not_found_paths(spark, sf001))


def test_price_chain_shuffles_twice(spark, sf001):
    plan = _plan(prices.sliding_sequences(spark, sf001))
    assert plan.count("Exchange hashpartitioning") == 2


@pytest.mark.parametrize("fn", [
    weblog.web_log_report, weblog.collapse_repeated_paths, weblog.host_sessions, weblog.most_frequent_path_kgram,
    regression.split_sizes, regression.quadratic_features, prices.future_windows, prices.tail_validation_split,
])
def test_no_row_at_a_time_python(spark, sf001, fn):
    plan = _plan(fn(spark, sf001))
    assert "BatchEvalPython" not in plan and "PythonUDF" not in plan
