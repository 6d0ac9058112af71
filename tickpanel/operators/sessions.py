"""Day-grain operators: session marks and the forward return built from them.

Every operator here reads one row per instrument-day, so its windows are
partitioned by instrument and hold at most one row per trading date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickpanel.config import DEFAULT
from tickpanel.functions import cutoff_micros, safe_div

KEY = ["id", "trade_date"]


def session_marks(bars_clean: DataFrame, cutoff: str = DEFAULT.cutoff) -> DataFrame:
    """Per instrument-day: last non-null cumulative return at or before the cutoff and after it.

    ``pre``/``post`` come from the latest bar with a non-null value on each
    side; ``has_pre``/``has_post`` say whether any bar lies on that side.
    """
    return bars_clean.groupBy(*KEY).agg(*mark_columns(cutoff))


def mark_columns(cutoff: str = DEFAULT.cutoff) -> list[F.Column]:
    """The session marks as aggregates over the clean bars of an instrument-day."""
    cut = F.lit(cutoff_micros(cutoff))
    early = F.col("micros") <= cut
    valid = F.col("cum_return_resid").isNotNull()
    return [
        F.max_by("cum_return_resid", F.when(early & valid, F.col("micros"))).alias("pre"),
        F.max_by("cum_return_resid", F.when(~early & valid, F.col("micros"))).alias("post"),
        F.bool_or(early).alias("has_pre"),
        F.bool_or(~early).alias("has_post"),
    ]


def daily_first_values(marks: DataFrame, risk: DataFrame) -> DataFrame:
    """Attach (est_vol, mdv_63) of the latest daily row to each instrument-day with bars.

    Every bar of an instrument-day carries the same daily row, so the first
    non-null value among its bars is the daily row's value; joining at day
    grain gives the same result without touching each bar.
    """
    return marks.join(risk, KEY, "left")


def next_morning(marks: DataFrame) -> DataFrame:
    """Add ``next_pre``: ``pre`` of the instrument's next later day that has a bar at or before the cutoff.

    Rows are the days with ``has_pre``; calendar gaps are bridged by row
    order and an instrument's last day gets null.
    """
    w = Window.partitionBy("id").orderBy("trade_date")
    return marks.where(F.col("has_pre")).withColumn("next_pre", F.lead("pre").over(w))


def closing_return_col() -> F.Column:
    """(1 + post) / (1 + pre) - 1, using pre for post when every late value is null."""
    return safe_div(1 + F.coalesce(F.col("post"), F.col("pre")), 1 + F.col("pre")) - 1


def closing_rows(marked: DataFrame) -> DataFrame:
    """Keep the days that get a closing return: a bar after the cutoff and a non-null pre."""
    return marked.where(F.col("has_post") & F.col("pre").isNotNull()).withColumn("close_ret", closing_return_col())


def forward_returns(marks_risk: DataFrame) -> DataFrame:
    """Raw 15:30-to-15:30 return per instrument-day with its normalised form.

    Columns: id, trade_date, close_ret, next_pre, raw_target, partial_target,
    partial, est_vol, mdv_63, norm_target. ``raw_target`` is null when the
    next-morning leg is missing; ``partial_target`` falls back to the
    closing return alone in that case (``partial`` marks it).
    """
    rows = closing_rows(next_morning(marks_risk))
    raw = (1 + F.col("close_ret")) * (1 + F.col("next_pre")) - 1
    return (
        rows.withColumn("raw_target", raw)
        .withColumn("partial", F.col("next_pre").isNull())
        .withColumn("partial_target", F.when(F.col("partial"), F.col("close_ret")).otherwise(raw))
        .withColumn("norm_target", safe_div("raw_target", "est_vol"))
    )


def lagged_target(target: DataFrame) -> DataFrame:
    """Per instrument-day, the previous row's target; rows whose previous target is null are dropped."""
    w = Window.partitionBy("id").orderBy("trade_date")
    return (
        target.select("id", "trade_date", F.lag("target").over(w).alias("prev_target"))
        .where(F.col("prev_target").isNotNull())
    )
