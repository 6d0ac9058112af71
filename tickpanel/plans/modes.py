"""The two batch entry points: build the feature table, and score it.

Mode 1 (``build``) scans bar and daily risk files by the date in their name,
builds the 77-column feature table and writes it by trade date, replacing
only the dates it produces. Mode 2 (``score``) reads stored feature rows for
a trade-date range, scores them with a tree table, reports the weighted R²
of the scores against the targets and writes one prediction per row.

Both are plain functions, and ``python -m tickpanel`` wraps them in a
command line.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpanel.config import DEFAULT, PanelConfig
from tickpanel.plans import feature_build as pl
from tickpanel.sources import csv_files, sinks
from tickpanel.sources import tables as st
from tickpanel.sources.workspace import cut_lineage

log = logging.getLogger("tickpanel")


@dataclass(frozen=True)
class ScoreReport:
    """Weighted R² of scores against targets and the rows it used."""

    r2: float | None
    n_used: int
    n_skipped: int

    def __str__(self) -> str:
        r2 = "undefined" if self.r2 is None else f"{self.r2:.6f}"
        return f"weighted R2 = {r2} over {self.n_used} rows ({self.n_skipped} incomplete rows skipped)"


def build_table(
    spark: SparkSession, tables_dir: str, start=None, end=None, cfg: PanelConfig = DEFAULT
) -> DataFrame:
    """The feature table (array form, basis points) from the bar and daily files dated in [start, end]."""
    s, e = st.parse_day(start, "start"), st.parse_day(end, "end")
    bars = st.scan_bars(st.read_table(spark, tables_dir, "bars"), s, e)
    daily = st.scan_daily(st.read_table(spark, tables_dir, "daily_risk"), s, e, check=False)
    models = st.read_table(spark, tables_dir, "regime_models")
    return pl.build_features(bars, daily, models, cfg)


def build(spark: SparkSession, tables_dir: str, output: str, start=None, end=None, cfg: PanelConfig = DEFAULT) -> None:
    """Mode 1: build the feature table and write it to ``output`` by trade date."""
    sinks.write_feature_days(build_table(spark, tables_dir, start, end, cfg), output, cfg)


def build_csv(
    spark: SparkSession, input_dir: str, models_path: str, output: str, start=None, end=None, cfg: PanelConfig = DEFAULT
) -> None:
    """Mode 1 on raw files: dated CSV files below ``input_dir`` in, one feature file per trade date out.

    Bars lie in ``intraday_data`` and daily risk rows in ``daily_data``.
    """
    bars = csv_files.read_bars(spark, f"{input_dir}/intraday_data", start, end)
    daily = csv_files.read_daily(spark, f"{input_dir}/daily_data", start, end)
    csv_files.write_features(pl.build_features(bars, daily, spark.read.parquet(models_path), cfg), output, cfg)


def report(scored: DataFrame) -> ScoreReport:
    row = pl.score_report(scored).first()
    return ScoreReport(row["r2"], int(row["n_used"]), int(row["n_skipped"]))


def score_table(features: DataFrame, tree_nodes: DataFrame, cfg: PanelConfig = DEFAULT) -> tuple[DataFrame, ScoreReport]:
    """Score array-form feature rows: the predictions and the weighted R² report.

    The scored rows are checkpointed once, so the report and the predictions
    do not score the rows twice.
    """
    flat = st.to_flat(features, cfg.daily_lags, cfg.intraday_lags)
    scored = cut_lineage(pl.score_features(flat, tree_nodes, cfg).select(
        "id", "trade_date", "sample_weight", "target", "score"))
    rep = report(scored)
    log.info("%s", rep)
    return pl.predictions(scored, cfg), rep


def score(
    spark: SparkSession,
    features_path: str,
    trees_path: str,
    output: str,
    start=None,
    end=None,
    single_file: bool = False,
    cfg: PanelConfig = DEFAULT,
) -> ScoreReport:
    """Mode 2: score the stored rows with trade_date in [start, end] and write the predictions.

    ``features_path`` is a stored feature table (flat Parquet, partitioned
    by date or not). Fails when no row lies in the range.
    """
    s, e = st.parse_day(start, "start"), st.parse_day(end, "end")
    features = st.scan_feature_days(spark.read.parquet(sinks.current_version(spark, features_path)), s, e)
    preds, rep = score_table(features, spark.read.parquet(trees_path), cfg)
    sinks.write_predictions(preds, output, single_file)
    return rep


def score_csv(
    spark: SparkSession, features_dir: str, trees_path: str, output: str, start=None, end=None, cfg: PanelConfig = DEFAULT
) -> ScoreReport:
    """Mode 2 on feature files: score those dated in [start, end] and write the predictions as CSV."""
    features = csv_files.read_features(spark, features_dir, start, end, cfg)
    preds, rep = score_table(features, spark.read.parquet(trees_path), cfg)
    csv_files.write_predictions(preds, output)
    return rep


def build_and_score(
    spark: SparkSession, tables_dir: str, trees_path: str, start=None, end=None, cfg: PanelConfig = DEFAULT
) -> tuple[DataFrame, ScoreReport]:
    """Build the feature table and score it directly, without storing it in between."""
    built = build_table(spark, tables_dir, start, end, cfg)
    return score_table(built, spark.read.parquet(trees_path), cfg)


def prediction_columns(preds: DataFrame) -> DataFrame:
    return preds.select("trade_date", "bar_time", "id", F.col("pred").cast("double"))
