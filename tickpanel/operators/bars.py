"""Bar-grain operators: clean bars, attach daily risk, per-bar tick values.

Scale notes. All bars are shuffled once, by instrument and day:
``distinct_bars`` deals them that way, and the per-bar scans, the session
marks and the latest ticks of a day all work within an instrument-day, so
Spark adds no further shuffle of bars. An instrument may carry a large share
of all bars, so none is ever gathered whole: across days only the latest
``L`` ticks of each instrument-day on either side of the cutoff are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickpanel.config import DEFAULT, ret_t_cols, vol_t_cols
from tickpanel.functions import bar_file_date, cutoff_micros, event_ts, finite, safe_div, time_micros

KEY = ["id", "trade_date"]


def delivery_order(file_name: str | F.Column = "file_name", bar_time: str | F.Column = "bar_time") -> F.Column:
    """A long that orders copies of one bar: later delivery file first, then spelling of the time.

    Files are ordered by the date in their name (a malformed name counts as
    older than any dated file). Among spellings of one time of day, the
    order is that of the strings: a missing leading zero ranks above one
    (``9:45`` above ``09:45``), and a longer fraction above a shorter one.
    """
    t = F.col(bar_time) if isinstance(bar_time, str) else bar_time
    day = F.coalesce(F.datediff(bar_file_date(file_name), F.lit("1970-01-01")), F.lit(-1)).cast("long")
    spelling = F.when(F.substring(t, 2, 1) == ":", F.lit(16)).otherwise(F.lit(0)) + F.least(F.length(t), F.lit(15))
    return (day + 1) * F.lit(64) + spelling


def distinct_bars(bars: DataFrame) -> DataFrame:
    """One row per (id, trade_date, time of day), with its event time.

    Copies of a bar, and the same bar spelt differently (``15:30:00`` and
    ``15:30:00.000``), are taken once; if deliveries disagree the latest
    file wins (``delivery_order``). NaN and infinite values become null.
    Bars whose time cannot be parsed are left out (``validate_bars`` reports
    them). Rows are dealt by instrument and day, which later steps build on, into
    ``spark.sql.shuffle.partitions`` parts. Spark would join these parts by their packed size; but all bars of
    a part are held and sorted several times as large, and large parts would spill.
    """
    b = bars.select(
        "id",
        "trade_date",
        time_micros("bar_time").alias("micros"),
        finite("cum_return_resid").alias("cum_return_resid"),
        finite("cum_volume").alias("cum_volume"),
        delivery_order().alias("_order"),
    )
    parts = int(bars.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    g = b.repartition(parts, *KEY).groupBy(*KEY, "micros").agg(
        F.max_by("cum_return_resid", "_order").alias("cum_return_resid"),
        F.max_by("cum_volume", "_order").alias("cum_volume"),
        F.max("micros").alias("_time"),
    )
    # A condition on ``micros`` itself would be moved to the scan, where every time would be parsed once more.
    return g.where(F.col("_time").isNotNull()).select(
        "id",
        "trade_date",
        "micros",
        event_ts("trade_date", "micros").alias("ts"),
        "cum_return_resid",
        "cum_volume",
    )


def latest_daily_risk(daily: DataFrame) -> DataFrame:
    """One daily risk row per (trade_date, id): the row of the latest delivery file.

    Values are copied as stored. Ids are compared exactly. The file order is
    the date in the file name, then the name itself.
    """
    from tickpanel.functions import daily_file_date

    g = daily.groupBy("trade_date", "id").agg(
        F.max_by(
            F.struct("est_vol", "mdv_63", "sector", "file_name"),
            F.struct(daily_file_date("file_name"), F.col("file_name")),
        ).alias("v")
    )
    return g.select(
        "trade_date",
        "id",
        F.col("v.est_vol").alias("est_vol"),
        F.col("v.mdv_63").alias("mdv_63"),
        F.col("v.sector").alias("sector"),
        F.col("v.file_name").alias("file_name"),
    )


def risk_values(daily: DataFrame) -> DataFrame:
    """(id, trade_date, est_vol, mdv_63) of the latest daily row, NaN and infinities as null."""
    r = latest_daily_risk(daily)
    return r.select("id", "trade_date", finite("est_vol").alias("est_vol"), finite("mdv_63").alias("mdv_63"))


def enrich(bars_clean: DataFrame, risk: DataFrame) -> DataFrame:
    """Give each bar its instrument's daily risk values (left join: no bar is dropped or repeated).

    ``risk`` holds one row per key, so the join cannot repeat a bar. The
    join shuffles on (id, trade_date); adaptive execution splits a skewed
    bar partition of a busy instrument-day.
    """
    return bars_clean.join(risk, KEY, "left")


def tick_values(bars_clean: DataFrame) -> DataFrame:
    """Per-bar tick return and tick volume, restarting each day.

    Within an instrument-day in time order, with ``c`` the cumulative return
    and ``L`` the latest non-null ``c`` of an earlier bar of the day:
    ``tick_return = c`` when there is no ``L``, else ``(1 + c') / (1 + L) - 1``
    where ``c'`` is ``c`` or, when ``c`` is null, ``L`` (so a null bar after a
    valid one gives 0). ``tick_volume`` is the cumulative volume minus the
    previous bar's, or the cumulative volume itself when there is no previous
    bar or its volume is null. ``prev_cum_volume`` is the previous bar's value.
    """
    w = Window.partitionBy(*KEY).orderBy("micros")
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    x = bars_clean.select(
        "*",
        F.last("cum_return_resid", ignorenulls=True).over(earlier).alias("_prev_valid"),
        F.lag("cum_volume").over(w).alias("prev_cum_volume"),
    )
    c, lv = F.col("cum_return_resid"), F.col("_prev_valid")
    tick_return = F.when(lv.isNull(), c).otherwise(safe_div(1 + F.coalesce(c, lv), 1 + lv) - 1)
    v = F.col("cum_volume")
    tick_volume = F.coalesce(v - F.col("prev_cum_volume"), v)
    return x.withColumn("tick_return", tick_return).withColumn("tick_volume", tick_volume).drop("_prev_valid")


def tick_days(ticks: DataFrame, *also: F.Column, cutoff: str = DEFAULT.cutoff, n_lags: int = DEFAULT.intraday_lags) -> DataFrame:
    """One row per instrument-day: ``ticks``, in time order, and any further aggregates of its bars.

    ``ticks`` holds ``micros``, ``tick_return`` and ``tick_volume`` of the latest ``n_lags`` bars on each side of the
    cutoff; no other bar can be a lag of a bar stamped at the cutoff.
    """
    late = F.lit(cutoff_micros(cutoff))
    # In the order of the tick values, so that a day is sorted once: a bar is too early to be kept if as many follow it on its side.
    following = F.lead("micros", n_lags).over(Window.partitionBy(*KEY).orderBy("micros"))
    latest = ticks.withColumn("_following", following)
    kept = F.col("_following").isNull() | ((F.col("_following") > late) & (F.col("micros") <= late))
    tick = F.when(kept, F.struct("micros", "tick_return", "tick_volume"))
    return latest.groupBy(*KEY).agg(*also, F.sort_array(F.collect_list(tick)).alias("ticks"))


def intraday_lags(ticks: DataFrame, cutoff: str = DEFAULT.cutoff, n_lags: int = DEFAULT.intraday_lags) -> DataFrame:
    """The lags of ``lags_of_days``, from the ticks of all bars."""
    return lags_of_days(tick_days(ticks, cutoff=cutoff, n_lags=n_lags), cutoff, n_lags)


def lags_of_days(days: DataFrame, cutoff: str = DEFAULT.cutoff, n_lags: int = DEFAULT.intraday_lags) -> DataFrame:
    """For each bar stamped exactly at the cutoff, the last ``n_lags`` tick returns and volumes.

    ``days`` holds the ``ticks`` of each instrument-day (``tick_days``). Lag
    ``k`` is the ``k``-th most recent bar of the instrument up to and
    including the cutoff bar, reaching back into earlier days; bars with
    null values keep their place and missing history is null. Output columns
    are ``ret_t_n ... ret_t_1, vol_t_n ... vol_t_1`` (oldest first).
    """
    kept = days.select(*KEY, "ticks").repartition("id").select(*KEY, F.inline("ticks"))
    w = Window.partitionBy("id").orderBy("trade_date", "micros")

    def lagged(c: str, k: int):
        return F.col(c) if k == 1 else F.lag(c, k - 1).over(w)

    rets = [lagged("tick_return", k).alias(n) for k, n in zip(range(n_lags, 0, -1), ret_t_cols(n_lags))]
    vols = [lagged("tick_volume", k).alias(n) for k, n in zip(range(n_lags, 0, -1), vol_t_cols(n_lags))]
    out = kept.select("id", "trade_date", "micros", *rets, *vols)
    return out.where(F.col("micros") == F.lit(cutoff_micros(cutoff))).drop("micros")


def cutoff_snapshot(enriched: DataFrame, cutoff: str = DEFAULT.cutoff) -> DataFrame:
    """The bar stamped exactly at the cutoff, per instrument-day (no as-of fallback)."""
    cut = cutoff_micros(cutoff)
    return enriched.where(F.col("micros") == F.lit(cut)).select(
        "id", "trade_date", "cum_return_resid", "cum_volume", "est_vol", "mdv_63"
    )


def regrid(bars_clean: DataFrame, first: str = "09:45:00", step_minutes: int = 15, points: int = 26) -> DataFrame:
    """Each instrument-day on a fixed grid of times: the last known values at each grid time.

    Returns ``points`` rows for every (id, trade_date) with a bar: ``bar_time``, the latest non-null ``cum_return_resid`` and ``cum_volume`` of the
    day up to that time (found apart from each other; null if there is none yet) and ``n_bars``, the bars since the grid time before. Later bars
    reach no row. Bars are reduced to one row per grid interval before they meet, so a busy day is never in one task.
    """
    start, step = cutoff_micros(first), step_minutes * 60_000_000
    slot = F.greatest(F.ceil((F.col("micros") - F.lit(start)) / F.lit(step)), F.lit(0)).cast("int")
    latest = [F.max_by(c, F.when(F.col(c).isNotNull(), F.col("micros"))).alias(c) for c in ("cum_return_resid", "cum_volume")]
    cells = bars_clean.groupBy(*KEY, F.least(slot, F.lit(points)).alias("slot")).agg(*latest, F.count("*").alias("n_bars"))
    days = cells.groupBy(*KEY).agg(F.map_from_entries(F.collect_list(F.struct("slot", F.struct("cum_return_resid", "cum_volume", "n_bars")))).alias("cells"))
    grid = days.select(*KEY, "cells", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("slot"))
    grid = grid.select(*KEY, "slot", F.try_element_at("cells", F.col("slot")).alias("cell"))
    upto = Window.partitionBy(*KEY).orderBy("slot")
    seconds = F.lit(start // 1_000_000) + F.col("slot") * (step // 1_000_000)
    time = F.format_string("%02d:%02d:%02d", F.floor(seconds / 3600), F.floor(seconds / 60) % 60, seconds % 60)
    return grid.select(
        *KEY, time.alias("bar_time"),
        *(F.last(f"cell.{c}", ignorenulls=True).over(upto).alias(c) for c in ("cum_return_resid", "cum_volume")),
        F.coalesce("cell.n_bars", F.lit(0)).cast("long").alias("n_bars"),
    )
