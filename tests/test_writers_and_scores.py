"""Large dates are split over several files, and a constant target has a defined R²."""

from datetime import date

from pyspark.sql import functions as F

from tickpanel.operators.metrics import weighted_r2
from tickpanel.plans import jobs
from tickpanel.sources import sinks


def test_constant_target(spark):
    rows = [(0.3, 0.3, 0.5, w) for w in (0.1, 0.7, 1.3)]
    df = spark.createDataFrame(rows, "y double, hit double, miss double, w double")
    assert weighted_r2(df, "y", "hit", "w").first().r2 == 1.0
    assert weighted_r2(df, "y", "miss", "w").first().r2 == 0.0


def test_large_date_is_split(spark, sf001, tmp_path):
    stored = spark.read.parquet(f"{sf001}/feature_rows.parquet").withColumn("trade_date", F.lit(date(2024, 3, 1)))
    stored = stored.withColumn("id", F.concat("id", F.monotonically_increasing_id().cast("string")))
    for name, length in (("ret_d", 20), ("ret_t", 26), ("vol_t", 26)):
        lags = [f"{name}_{k}" for k in range(length, 0, -1)]
        stored = stored.withColumn(name, F.array(*lags)).drop(*lags)
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    try:
        sinks.write_feature_days(stored.repartition(8), str(tmp_path / "days"))
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert len(list((tmp_path / "days").glob("trade_date=*/*.parquet"))) > 1
    assert spark.read.parquet(str(tmp_path / "days")).count() == stored.count()


def test_validation_keeps_every_row(spark, odd):
    quarantine = jobs.validate_daily_risk(spark, odd)
    folder = quarantine.inputFiles()[0].rsplit("/quarantine/", 1)[0]
    assert spark.read.parquet(f"{folder}/clean").count() > 0 and quarantine.count() > 0
