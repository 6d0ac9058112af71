"""Plan checks: date ranges reach the scan, windows are partitioned, Python runs only where intended."""

from __future__ import annotations

import pytest

from tests.conftest import data_dir
from tickpanel.plans import jobs
from tickpanel.sources import sinks
from tickpanel.sources import tables as st
from tickpanel.sources.workspace import run_dir

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonMapInArrow")


def _physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def _top_lists(text: str) -> list[str]:
    """The top-level [...] groups of one plan line, in order."""
    out, depth, start = [], 0, None
    for i, ch in enumerate(text):
        if ch == "[":
            if depth == 0:
                start = i + 1
            depth += 1
        elif ch == "]":
            depth -= 1
            if depth == 0:
                out.append(text[start:i])
    return out


@pytest.mark.parametrize("name", ["forward_target", "rolling_lag_features", "sample_weights", "tick_returns",
                                  "intraday_lags", "daily_lags", "session_marks", "feed_coverage"])
def test_feature_jobs_stay_in_the_jvm_with_partitioned_windows(spark, name):
    df = getattr(jobs, name)(spark, data_dir("sf0.001"))
    plan = _physical(df)
    assert not any(p in plan for p in PYTHON_NODES), f"{name} runs Python"
    for line in _optimized(df).splitlines():
        line = line.strip().lstrip(":+- ")
        if line.startswith("Window ["):
            lists = _top_lists(line)
            assert len(lists) >= 3 and lists[1].strip(), f"{name} has a window without partition key: {line[:200]}"


def test_python_only_in_regime_models(spark):
    plan = _physical(jobs.regime_decode(spark, data_dir("sf0.001")))
    assert "FlatMapGroupsInPandas" in plan


def test_file_date_range_reaches_the_scan(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    df = jobs.scan_bars_by_file_date(spark, data_dir("sf0.001"), "2024-02-01", "2024-02-10")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(file_name,2024-02-01.csv)" in plan
    assert "LessThanOrEqual(file_name,2024-02-10.csv)" in plan


def test_trade_date_range_prunes_written_days(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    d = data_dir("sf0.001")
    out = run_dir(spark, "prune-test")
    sinks.write_feature_days(st.scan_feature_days(st.read_table(spark, d, "feature_rows")), out)
    df = sinks.read_feature_days(spark, out, "2024-03-20", "2024-03-22")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(trade_date" in plan
    assert df.select("trade_date").distinct().count() == 3


def test_intraday_lags_carry_no_event_time(spark):
    """Date and time of day order the bars, so the shuffles need no third column for it."""
    from tickpanel.operators.bars import intraday_lags

    cutoff = 55_800_000_000
    rows = [("a", 1, cutoff, 1.0), ("a", 1, cutoff + 1, 2.0), ("a", 2, 5, 3.0), ("a", 2, cutoff, 4.0), ("b", 2, cutoff, 5.0)]
    ticks = spark.createDataFrame(rows, "id string, day int, micros long, tick_return double").selectExpr(
        "id", "date_add(date'2024-01-01', day) as trade_date", "micros", "tick_return", "-tick_return as tick_volume")
    found = {(r.id, r.trade_date.day): (r.ret_t_4, r.ret_t_3, r.ret_t_2, r.ret_t_1, r.vol_t_2) for r in intraday_lags(ticks).collect()}
    assert found == {("a", 2): (None, None, None, 1.0, None), ("a", 3): (1.0, 2.0, 3.0, 4.0, -3.0), ("b", 3): (None, None, None, 5.0, None)}
