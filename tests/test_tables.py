"""The feature build, its restartable form, the writers and the upserts."""

from __future__ import annotations

import csv
import glob

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from tests.conftest import data_dir
from tickpanel.plans import feature_build as pl
from tickpanel.plans import jobs, modes
from tickpanel.plans.resume import resume_build
from tickpanel.sources import sinks
from tickpanel.sources import tables as st
from tickpanel.sources.workspace import run_dir

KEY = ["id", "trade_date"]


@pytest.fixture(scope="module")
def tables():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def built(spark, tables):
    return jobs.build_feature_table(spark, tables).cache()


def test_build_is_the_join_of_its_parts(spark, tables, built):
    """Lags, weights and targets meet on (id, trade_date); the date's regime joins; returns become bps."""
    rolling = jobs.rolling_lag_features(spark, tables)
    weights = jobs.sample_weights(spark, tables)
    target = jobs.forward_target(spark, tables)
    regime = jobs.market_regime(spark, tables)
    bps = F.lit(1e4)
    expected = (
        rolling.join(weights, KEY).join(target, KEY).join(regime, "trade_date", "left")
        .select("id", "trade_date",
                F.transform("ret_d", lambda x: x * bps).alias("ret_d"),
                F.transform("ret_t", lambda x: x * bps).alias("ret_t"),
                "vol_t", "regime", "sample_weight", (F.col("target") * bps).alias("target"))
    )
    assert_same(built, expected.toPandas(), KEY)


def test_written_table_has_the_stored_column_order(spark, built):
    out = run_dir(spark, "order-test")
    sinks.write_feature_days(built, out)
    cols = [c for c in spark.read.parquet(out).columns if c != "trade_date"]
    stored = [c for c in spark.read.parquet(f"{data_dir('sf0.001')}/feature_rows.parquet").columns
              if c != "trade_date"]
    assert cols == stored
    assert len(cols) + 1 == 77


@pytest.mark.parametrize("stop", ["panel", "target", "rolling", "table", "publish"])
def test_resumed_build_equals_one_run(spark, tables, built, stop):
    out = run_dir(spark, "resume-test")
    assert resume_build(spark, tables, out, stop_after=stop) is False
    while not resume_build(spark, tables, out):
        pass
    assert resume_build(spark, tables, out) is True
    assert_same(sinks.read_feature_days(spark, out), built.toPandas(), KEY)


def test_resume_leaves_other_dates(spark, tables, built):
    out = run_dir(spark, "resume-range")
    sinks.write_feature_days(built, out)
    before = sinks.read_feature_days(spark, out).where("trade_date < '2024-02-01'").toPandas()
    while not resume_build(spark, tables, out, "2024-02-01", "2024-03-28"):
        pass
    after = sinks.read_feature_days(spark, out).where("trade_date < '2024-02-01'")
    assert_same(after, before, KEY)


def test_resumed_build_follows_its_input(spark, tables, tmp_path):
    """A delivery added after completion changes the table; while that build runs, readers see the whole old one."""
    source, out = str(tmp_path / "tables"), run_dir(spark, "resume-input")
    for name in ("bars", "daily_risk", "regime_models"):
        late = F.col("file_name") >= ("2024-03" if name == "bars" else "RSKD202403") if name != "regime_models" else F.lit(False)
        st.read_table(spark, tables, name).where(~late).write.parquet(f"{source}/{name}.parquet")
    assert resume_build(spark, source, out)
    first = sinks.read_feature_days(spark, out).toPandas()
    more = st.read_table(spark, tables, "bars").where("file_name between '2024-03' and '2024-03-08.csv'")
    more.write.mode("append").parquet(f"{source}/bars.parquet")
    assert resume_build(spark, source, out, stop_after="table") is False
    assert_same(sinks.read_feature_days(spark, out), first, KEY)
    assert resume_build(spark, source, out)
    expected = modes.build_table(spark, source)
    assert expected.count() > len(first)
    assert_same(sinks.read_feature_days(spark, out), expected.toPandas(), KEY)


def test_write_replaces_only_given_dates(spark, tables):
    stored = st.scan_feature_days(st.read_table(spark, tables, "feature_rows"))
    out = run_dir(spark, "write-test")
    sinks.write_feature_days(stored, out)
    last = [r[0] for r in stored.select("trade_date").distinct().orderBy(F.desc("trade_date")).limit(2).collect()]
    # Made-up revision for the test: the last two dates, fewer rows, doubled targets.
    new = stored.where(F.col("trade_date").isin(last)).where(F.col("regime").isNotNull()) \
        .withColumn("target", F.col("target") * 2)
    sinks.write_feature_days(new, out)
    sinks.write_feature_days(new, out)
    expected = stored.where(~F.col("trade_date").isin(last)).unionByName(new)
    assert_same(sinks.read_feature_days(spark, out), expected.toPandas(), KEY)


def test_upsert_feature_rows(spark, tables, built):
    stored = st.scan_feature_days(st.read_table(spark, tables, "feature_rows"))
    out = run_dir(spark, "upsert-test")
    sinks.write_feature_days(stored, out)
    sinks.upsert_feature_rows(spark, built, out)
    sinks.upsert_feature_rows(spark, built, out)
    expected = built.unionByName(stored.join(built.select(*KEY), KEY, "left_anti"))
    assert_same(sinks.read_feature_days(spark, out), expected.toPandas(), KEY)


def test_daily_upsert_step_by_step_equals_all_at_once(spark, tables):
    daily = st.read_table(spark, tables, "daily_risk")
    one = run_dir(spark, "daily-one")
    # Stop after a few files, then resume; then apply everything again.
    first = daily.where(F.col("file_name") < "RSKD20240110.csv")
    sinks.apply_daily_files(spark, first, one, files_per_step=1)
    sinks.apply_daily_files(spark, daily, one, files_per_step=7)
    assert sinks.apply_daily_files(spark, daily, one) == 0
    every = run_dir(spark, "daily-all")
    sinks.apply_daily_files(spark, daily, every)
    assert_same(sinks.read_daily_table(spark, one), sinks.read_daily_table(spark, every).toPandas(),
                ["trade_date", "id"])


def test_predictions_file_is_ordered_with_header(spark, tables):
    out = run_dir(spark, "pred-test")
    features = st.scan_feature_days(st.read_table(spark, tables, "feature_rows"))
    preds, rep = modes.score_table(features, st.read_table(spark, tables, "tree_nodes"))
    sinks.write_predictions(preds, out, single_file=True)
    files = glob.glob(f"{out.removeprefix('file:')}/part-*.csv")
    assert len(files) == 1
    with open(files[0], newline="") as fh:
        rows = list(csv.reader(fh))
    assert rows[0] == ["trade_date", "bar_time", "id", "pred"]
    keys = [(r[2], r[0]) for r in rows[1:]]
    assert keys == sorted(keys)
    assert {r[1] for r in rows[1:]} == {"15:30:00"}
    assert rep.n_used + rep.n_skipped == len(keys)


def test_score_fails_on_empty_range(spark, tables):
    with pytest.raises(ValueError):
        modes.score(spark, f"{tables}/feature_rows.parquet", f"{tables}/tree_nodes.parquet",
                    run_dir(spark, "none"), "2030-01-01", "2030-01-31")


@pytest.mark.parametrize("bad", ["2024-1-02", "20240102", "2024-W01-2", "2024-02-30"])
def test_rejects_other_date_forms(bad):
    with pytest.raises(ValueError):
        st.parse_day(bad)


def test_build_and_score_equals_build_then_score(spark, tables, built):
    direct = jobs.build_and_score(spark, tables)
    trees = st.read_table(spark, tables, "tree_nodes")
    scored = pl.score_features(st.to_flat(built), trees)
    expected = pl.predictions(scored)
    assert_same(direct, expected.toPandas(), KEY)
