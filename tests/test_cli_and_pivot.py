"""The command line's argument rules, and the wide pivot of a per-instrument series."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tickpanel.__main__ import parser
from tickpanel.plans import jobs


def test_build_needs_every_option():
    with pytest.raises(SystemExit):
        parser().parse_args(["build", "-i", "in", "-o", "out", "-s", "2024-01-02"])


@pytest.mark.parametrize("bad", ["2024/01/02", "20240102", "2024-1-2", "2024-02-30"])
def test_dates_must_be_iso_days(bad):
    with pytest.raises(SystemExit):
        parser().parse_args(["build", "-i", "in", "-o", "out", "-s", bad, "-e", "2024-03-28"])


def test_score_takes_trees_and_single_file():
    a = parser().parse_args(["score", "-i", "f", "-p", "t", "-o", "o", "-s", "2024-01-02", "-e", "2024-03-28",
                             "--single-file"])
    assert a.trees == "t" and a.single_file and str(a.start) == "2024-01-02"


def test_pivot_has_a_row_per_date_and_a_column_per_id(spark):
    d = data_dir("sf0.001")
    long = spark.read.parquet(f"{d}/feature_rows.parquet")
    wide = jobs.pivot_panel(spark, d)
    ids = sorted(r[0] for r in long.select("id").distinct().collect())
    assert wide.columns == ["trade_date"] + ids
    assert wide.count() == long.select("trade_date").distinct().count()
    row = long.where(F.col("target").isNotNull()).orderBy("id", "trade_date").first()
    got = wide.where(F.col("trade_date") == F.lit(row["trade_date"])).select(F.col(f"`{row['id']}`")).first()[0]
    assert got == pytest.approx(row["target"])
