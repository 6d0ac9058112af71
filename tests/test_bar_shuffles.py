"""Bars are shuffled once on their way to marks and lags, and lags don't depend on how a day is split."""

from __future__ import annotations

import datetime as dt

from tickpanel.operators import bars as ob
from tickpanel.operators import features as of
from tickpanel.plans import feature_build as pl

FIRST, SECOND = dt.date(2024, 1, 2), dt.date(2024, 1, 3)


def bars(spark):
    # Made-up bars: a day with more ticks than lags, a null value, and a copy from a later file.
    rows = [(FIRST, f"10:{m:02d}:00", "A", m / 100, float(m), f"{FIRST}.csv") for m in range(40)]
    rows += [(FIRST, "16:00:00", "A", None, 50.0, f"{FIRST}.csv"), (SECOND, "15:30:00", "A", 0.5, 7.0, f"{FIRST}.csv"), (SECOND, "15:30:00.0", "A", 0.25, 8.0, f"{SECOND}.csv")]
    return spark.createDataFrame(rows, "trade_date date, bar_time string, id string, cum_return_resid double, cum_volume double, file_name string")


def test_bars_are_shuffled_once(spark):
    plan = pl.marked_ticks(bars(spark), pl.DEFAULT)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_days_are_sorted_once_in_parts_of_bounded_size(spark):
    marked = pl.marked_ticks(bars(spark), pl.DEFAULT)
    assert marked._jdf.queryExecution().executedPlan().toString().count("Sort [") == 1
    # Spark must not join small parts: their bars take far more room than their packed size tells.
    assert marked.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_lags_reach_into_the_day_before(spark):
    (row,) = ob.lags_of_days(pl.marked_ticks(bars(spark), pl.DEFAULT)).collect()
    assert (row.id, row.trade_date, row.ret_t_1, row.vol_t_1) == ("A", SECOND, 0.25, 8.0)
    assert (row.ret_t_2, row.vol_t_2) == (0.0, 11.0)  # the null bar after the cutoff of the first day
    assert [row[f"vol_t_{k}"] for k in range(3, 27)] == [1.0] * 24
    assert abs(row.ret_t_3 - (1.39 / 1.38 - 1)) < 1e-12


def test_times_are_parsed_once(spark):
    schema = "id string, trade_date date, bar_time string, cum_return_resid double, cum_volume double, file_name string"
    plan = ob.distinct_bars(spark.createDataFrame([], schema))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Filter") == 1
    assert plan.index("Filter") < plan.index("Aggregate")


def test_lags_join_the_days_without_another_shuffle(spark):
    # Made-up days: one with both kinds of lags, one with intraday lags that are all null, one with none.
    days = spark.createDataFrame([("A", FIRST, 1.0), ("A", SECOND, 2.0), ("B", FIRST, 3.0)], "id string, trade_date date, target double")
    daily = spark.createDataFrame([("A", SECOND, 0.5)], "id string, trade_date date, ret_d_1 double")
    intraday = spark.createDataFrame([("A", FIRST, None, None), ("A", SECOND, 0.1, 9.0), ("C", FIRST, 0.2, 8.0)], "id string, trade_date date, ret_t_1 double, vol_t_1 double")
    rows = of.with_lags(days, daily.hint("merge"), intraday.hint("merge"), 1, 1)
    assert sorted(map(tuple, rows.collect())) == [("A", FIRST, 1.0, [None], [None], [None]), ("A", SECOND, 2.0, [0.5], [0.1], [9.0])]
    plan = rows._jdf.queryExecution().executedPlan()
    assert plan.toString().split("== Initial Plan ==")[-1].count("Exchange hashpartitioning") == 3
