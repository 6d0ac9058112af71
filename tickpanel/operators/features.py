"""Day-grain features: daily lags, rolling features, liquidity weights, market series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickpanel.config import DEFAULT, ret_d_cols, ret_t_cols, vol_t_cols
from tickpanel.functions import safe_div
from tickpanel.operators.joins import broadcast_if_small

KEY = ["id", "trade_date"]


def daily_lags(lagged: DataFrame, n_lags: int = DEFAULT.daily_lags) -> DataFrame:
    """Per lagged-target row, the last ``n_lags`` previous targets that exist, oldest first.

    ``ret_d_k`` is ``prev_target`` of the k-th most recent row of the
    instrument up to and including this one; fewer rows give null. Rows
    with a null previous target were already dropped, so they are skipped
    rather than left as holes.
    """
    w = Window.partitionBy("id").orderBy("trade_date")
    cols = [
        (F.col("prev_target") if k == 1 else F.lag("prev_target", k - 1).over(w)).alias(name)
        for k, name in zip(range(n_lags, 0, -1), ret_d_cols(n_lags))
    ]
    return lagged.select("id", "trade_date", *cols)


def rolling_features(
    daily: DataFrame,
    intraday: DataFrame,
    n_daily: int = DEFAULT.daily_lags,
    n_intraday: int = DEFAULT.intraday_lags,
) -> DataFrame:
    """Full outer alignment of daily and intraday lags as three arrays (oldest first).

    One row per instrument-day present in either part; the absent part is
    all null.
    """
    return daily.join(intraday, KEY, "full").select(*KEY, *lag_arrays(n_daily, n_intraday))


def with_lags(
    days: DataFrame,
    daily: DataFrame,
    intraday: DataFrame,
    n_daily: int = DEFAULT.daily_lags,
    n_intraday: int = DEFAULT.intraday_lags,
) -> DataFrame:
    """The instrument-days of ``days`` present in either part, with the lags of ``rolling_features``.

    These joins keep the rows of ``days`` where they are, so the lags are shuffled once; a full outer join's would be
    shuffled again by whatever follows.
    """
    parts = [part.withColumn(f"_{i}", F.lit(True)) for i, part in enumerate((daily, intraday))]
    both = days.join(parts[0], KEY, "left").join(parts[1], KEY, "left").where("_0 or _1")
    return both.select(*days.columns, *lag_arrays(n_daily, n_intraday))


def lag_arrays(n_daily: int = DEFAULT.daily_lags, n_intraday: int = DEFAULT.intraday_lags) -> list[F.Column]:
    """The single lag columns as the arrays ``ret_d``, ``ret_t`` and ``vol_t``, oldest first."""
    names = {"ret_d": ret_d_cols(n_daily), "ret_t": ret_t_cols(n_intraday), "vol_t": vol_t_cols(n_intraday)}
    return [F.array(*columns).alias(name) for name, columns in names.items()]


def sample_weights(day_values: DataFrame) -> DataFrame:
    """Each instrument's share of the day's total square-root liquidity.

    ``s = sqrt(mdv_63)`` when ``mdv_63 >= 0``, else null; the weight is ``s``
    over the day's sum of non-null ``s``. The day sums are a grouped
    aggregate (one row per date), broadcast back after a size check, so no
    window ever holds all instruments of a date.
    """
    s = day_values.select(*KEY, F.when(F.col("mdv_63") >= 0, F.sqrt("mdv_63")).alias("_s"))
    sums = s.groupBy("trade_date").agg(F.sum("_s").alias("_sum"))
    return s.join(broadcast_if_small(sums), "trade_date", "left").select(
        *KEY, safe_div(F.col("_s"), F.col("_sum")).alias("sample_weight")
    )


def market_series_from_lagged(lagged: DataFrame, weights: DataFrame) -> DataFrame:
    """Per date, the sum of sample_weight x previous target over instruments in either input.

    A missing row, null weight or null return counts as 0; weights are not
    renormalised. Values are fractions (before any basis-point scaling).
    """
    j = lagged.select(*KEY, "prev_target").join(weights, KEY, "full")
    return j.groupBy("trade_date").agg(
        F.sum(F.coalesce(F.col("sample_weight") * F.col("prev_target"), F.lit(0.0))).alias("market_return")
    )


def scale_bps(df: DataFrame, factor: float = DEFAULT.bps) -> DataFrame:
    """Multiply the return lags and the target by ``factor``; volumes, regime and weight stay."""
    return df.withColumns(
        {
            "ret_d": F.transform("ret_d", lambda x: x * F.lit(factor)),
            "ret_t": F.transform("ret_t", lambda x: x * F.lit(factor)),
            "target": F.col("target") * F.lit(factor),
        }
    )
