"""Training data without look-ahead: the feature rows that each day's own build would have written.

``operators.replay`` gives every instrument-day's versions. From these come, for each build date, the bounds at which that build
winsorises, the total liquidity of the day, and the market series that its regime models read. Each build clips at
its own bounds; so that no value has to meet every later build, weights and values are summed
between neighbouring bounds first, and those sums, one set per date and interval, are clipped instead.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickpanel.config import DEFAULT, PanelConfig
from tickpanel.operators.joins import broadcast_if_small
from tickpanel.operators.quantiles import ALWAYS, clip, day_number, quantiles_while_live
from tickpanel.operators.regime import latest_regimes
from tickpanel.operators.replay import known_days, replayed
from tickpanel.sources.workspace import cut_lineage

_EPOCH = dt.date(1970, 1, 1)


def replay_builds(bars: DataFrame, daily: DataFrame, models: DataFrame, cfg: PanelConfig = DEFAULT) -> DataFrame:
    """(id, trade_date, ret_d, ret_t, vol_t, regime, sample_weight): each day's rows as built from the files dated up to that day.

    Lags are in basis points. A day without any bars of its own by its end has no rows. Files dated later never change a row.
    """
    versions = cut_lineage(replayed(known_days(bars, daily, cfg), cfg))
    life = versions.withColumns({"born": day_number("since"), "gone": F.coalesce(day_number("until"), F.lit(ALWAYS))})
    builds = sorted(r[0] for r in life.where("trade_date = since").select("born").distinct().collect())
    targets = life.select(F.col("target").alias("value"), F.col("born").alias("since"), F.col("gone").alias("until"))
    _, bounds = quantiles_while_live(targets, builds, [cfg.clip_low, cfg.clip_high])
    series, liquidity = _market_series(life, builds, bounds)
    spark = bars.sparkSession
    regimes = latest_regimes(spark.createDataFrame(series, "build date, trade_date date, market_return double"), models)
    of_day = pd.DataFrame({"trade_date": [_EPOCH + dt.timedelta(days=b) for b in builds], "lo": bounds[:, 0], "hi": bounds[:, 1], "liquidity_sum": liquidity})
    of_day = spark.createDataFrame(of_day, "trade_date date, lo double, hi double, liquidity_sum double").replace(float("nan"), None)
    of_day = of_day.join(regimes.withColumnRenamed("build", "trade_date"), "trade_date", "left")
    rows = versions.where("listed").join(broadcast_if_small(of_day), "trade_date")
    return rows.select(
        "id", "trade_date",
        F.transform("ret_d", lambda x: clip(x, "lo", "hi") * F.lit(cfg.bps)).alias("ret_d"),
        F.transform("ret_t", lambda x: x * F.lit(cfg.bps)).alias("ret_t"),
        "vol_t", "regime", F.try_divide("liquidity", "liquidity_sum").alias("sample_weight"),
    )


def _market_series(life: DataFrame, builds: list[int], bounds: np.ndarray) -> tuple[pd.DataFrame, np.ndarray]:
    """For each build, the market return of every date that it knows, and the total liquidity of its own date."""
    edges = np.unique(bounds[~np.isnan(bounds)])
    splits = [-np.inf, *edges.tolist(), np.inf] if len(edges) else [-np.inf, 0.0, np.inf]
    binned = Bucketizer(splits=splits, inputCol="previous", outputCol="bin", handleInvalid="keep").transform(life.withColumn("day", day_number("trade_date")))
    sums = binned.groupBy("day", "born", "gone", F.when(F.col("previous").isNotNull(), F.col("bin")).cast("int").alias("bin")).agg(
        F.coalesce(F.sum("liquidity"), F.lit(0.0)).alias("s"), F.coalesce(F.sum(F.col("liquidity") * F.col("previous")), F.lit(0.0)).alias("sx")
    ).toPandas()
    low = np.array(splits)[sums["bin"].fillna(0).astype(int)]
    high = np.array(splits)[sums["bin"].fillna(0).astype(int) + 1]
    some = sums["bin"].notna().to_numpy()
    s, sx, day, born, gone = (sums[c].to_numpy() for c in ("s", "sx", "day", "born", "gone"))
    frames, totals = [], []
    for build, (lo, hi) in zip(builds, bounds, strict=True):
        live = (born <= build) & (build < gone)
        value = np.where(high <= lo, lo * s, np.where(low >= hi, hi * s, sx)) if not np.isnan(lo) else sx
        days, at = np.unique(day[live], return_inverse=True)
        weight = np.bincount(at, s[live], len(days))
        market = np.bincount(at, np.where(some, value, 0.0)[live], len(days))
        frames.append(pd.DataFrame({"build": build, "trade_date": days, "market_return": np.divide(market, weight, out=np.zeros(len(days)), where=weight > 0)}))
        totals.append(weight[days == build].sum())
    series = pd.concat(frames) if frames else pd.DataFrame({"build": [], "trade_date": [], "market_return": []})
    for column in ("build", "trade_date"):
        series[column] = [_EPOCH + dt.timedelta(days=int(d)) for d in series[column]]
    return series, np.array(totals)
