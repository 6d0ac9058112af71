"""Folders of dated CSV files: columns by name, ids as written, whole files replaced. All rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from tests.conftest import data_dir
from tickpanel.plans import jobs
from tickpanel.sources import csv_files


def test_bars_are_found_by_name_and_file_date(spark, tmp_path):
    (tmp_path / "2024-01-02.csv").write_text("Date,Time,Id,CumReturnResid,CumVolume\n2024-01-02,10:00:00, 007 ,0.1,\n")
    (tmp_path / "2024-01-03.csv").write_text('Id,Note,CumVolume,Time,Date,CumReturnResid\n"a,""b",x,5,10:00:00,2024-01-02,-inf\n')
    (tmp_path / "2024-01-04.csv").write_text("Date,Time,Id,CumReturnResid,CumVolume\n")
    day = dt.date(2024, 1, 2)
    early = (day, "10:00:00", " 007 ", 0.1, None, "2024-01-02.csv")
    late = (day, "10:00:00", 'a,"b', float("-inf"), 5.0, "2024-01-03.csv")
    assert {tuple(r) for r in csv_files.read_bars(spark, str(tmp_path)).collect()} == {early, late}
    assert [tuple(r) for r in csv_files.read_bars(spark, str(tmp_path), "2024-01-03", "2024-01-09").collect()] == [late]
    with pytest.raises(ValueError):
        csv_files.read_bars(spark, str(tmp_path), "2025-01-01")


def test_a_column_that_is_missing_is_an_error(spark, tmp_path):
    (tmp_path / "PPPP20240102.csv").write_text("Date,ID,EST_VOL\n2024-01-02,a,0.1\n")
    with pytest.raises(ValueError, match="MDV_63"):
        csv_files.read_daily(spark, str(tmp_path))


def test_feature_files_replace_their_own_days_only(spark, tmp_path):
    stored = jobs.scan_feature_days(spark, data_dir("sf0.001"))
    folder = str(tmp_path)
    csv_files.write_features(stored, folder)
    assert_same(csv_files.read_features(spark, folder), stored.toPandas(), ["id", "trade_date"])
    days = sorted(r[0] for r in stored.select("trade_date").distinct().collect())
    assert sorted(p.name for p in tmp_path.glob("[!.]*")) == [f"{day}.csv" for day in days]

    revised = stored.where(F.col("trade_date") == days[0]).withColumn("target", F.lit(7.0))
    csv_files.write_features(revised, folder)
    expected = stored.where(F.col("trade_date") > days[0]).unionByName(revised)
    assert_same(csv_files.read_features(spark, folder), expected.toPandas(), ["id", "trade_date"])


def test_unscaled_target_is_the_clipped_raw_return(spark):
    tables = data_dir("sf0.001")
    raw = jobs.raw_forward_return(spark, tables).toPandas()
    low, high = raw["raw_target"].quantile([0.01, 0.99])
    raw["target"] = raw.pop("raw_target").clip(low, high)
    assert_same(jobs.forward_target_unscaled(spark, tables), raw, ["id", "trade_date"])
