"""Feed checks and reports on the raw bar and daily risk deliveries.

Repeated rows are counted with grouped aggregates, never with a window over
the copies, so a row delivered millions of times collapses map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickpanel.config import DEFAULT, lag_cols
from tickpanel.functions import (
    BAR_FILE_RE,
    DAILY_FILE_RE,
    TIME_RE,
    bar_file_date,
    cutoff_micros,
    daily_file_date,
    event_ts,
    finite,
    is_missing,
    time_micros,
)
from tickpanel.operators.joins import broadcast_if_small

BAR_COLS = ["trade_date", "bar_time", "id", "cum_return_resid", "cum_volume", "file_name"]
DAILY_COLS = ["trade_date", "id", "est_vol", "mdv_63", "sector", "file_name"]


def _not_finite(c: str):
    x = F.col(c)
    return x.isNotNull() & (F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))


def _reasons(checks: list[tuple[str, F.Column]]) -> F.Column:
    arr = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    return F.array_sort(F.array_compact(arr))


def _split_by_reasons(df: DataFrame, cols: list[str], checks: list[tuple[str, F.Column]]) -> tuple[DataFrame, DataFrame]:
    """Clean rows (each distinct row once) and quarantined rows with their sorted reasons.

    ``n`` identical rows give one row judged on its own reasons and ``n - 1``
    rows that also carry 'repeat'.
    """
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).withColumn("_why", _reasons(checks))
    clean = counted.where(F.size("_why") == 0).select(*cols)
    first = counted.where(F.size("_why") > 0).select(*cols, F.col("_why").alias("reasons"))
    repeats = counted.where(F.col("_n") > 1).select(
        *cols,
        F.array_sort(F.array_union(F.col("_why"), F.array(F.lit("repeat")))).alias("reasons"),
        F.explode(F.sequence(F.lit(2), F.col("_n"))).alias("_copy"),
    ).drop("_copy")
    return clean, first.unionByName(repeats)


def validate_bars(bars: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split bars into clean rows and quarantined rows with reasons.

    Reasons: 'bad_time' (not H:MM:SS or HH:MM:SS with an optional 1-6 digit
    fraction), 'bad_file' (not YYYY-MM-DD.csv of a real date), 'not_finite'
    (NaN or infinite value), 'repeat' (each copy after the first). Nulls,
    late delivery and falling volume are not reasons.
    """
    return _split_by_reasons(bars.select(*BAR_COLS), BAR_COLS, _bar_checks())


def _bar_checks() -> list[tuple[str, F.Column]]:
    return [
        ("bad_time", ~F.coalesce(F.col("bar_time").rlike(TIME_RE), F.lit(False))),
        ("bad_file", ~F.coalesce(F.col("file_name").rlike(BAR_FILE_RE), F.lit(False)) | bar_file_date("file_name").isNull()),
        ("not_finite", _not_finite("cum_return_resid") | _not_finite("cum_volume")),
    ]


def bar_row_reasons() -> F.Column:
    """The sorted reasons that a single bar row is invalid, repeats aside (empty when valid)."""
    return _reasons(_bar_checks())


def validate_daily_risk(daily: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split daily risk rows into clean rows and quarantined rows with reasons.

    Reasons: 'bad_file', 'not_finite', 'zero_vol', 'negative_mdv',
    'id_space' (leading or trailing white space), 'repeat', and 'revised'
    (the same trade_date and id arrives in a later file).
    """
    d = daily.select(*DAILY_COLS).withColumn("_fd", daily_file_date("file_name"))
    latest = d.groupBy("trade_date", "id").agg(F.max("_fd").alias("_latest"))
    d = d.join(latest, ["trade_date", "id"], "left")
    checks = [
        ("bad_file", ~F.coalesce(F.col("file_name").rlike(DAILY_FILE_RE), F.lit(False)) | F.col("_fd").isNull()),
        ("not_finite", _not_finite("est_vol") | _not_finite("mdv_63")),
        ("zero_vol", F.coalesce(F.col("est_vol") == 0, F.lit(False))),
        ("negative_mdv", F.coalesce(F.col("mdv_63") < 0, F.lit(False))),
        ("id_space", F.col("id").rlike(r"^\s|\s$")),
        ("revised", F.coalesce(F.col("_fd") < F.col("_latest"), F.lit(False))),
    ]
    clean, bad = _split_by_reasons(d, DAILY_COLS + ["_fd", "_latest"], checks)
    return clean.select(*DAILY_COLS), bad.select(*DAILY_COLS, "reasons")


def _distinct_bars(bars: DataFrame) -> DataFrame:
    return bars.select(*BAR_COLS).distinct().withColumn("micros", time_micros("bar_time"))


def late_bar_report(bars: DataFrame) -> DataFrame:
    """Distinct rows and instruments delivered in a file dated after their trading day."""
    b = _distinct_bars(bars).withColumn("file_date", bar_file_date("file_name"))
    return (
        b.where(F.col("file_date") > F.col("trade_date"))
        .groupBy("file_date", "trade_date")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("id").alias("n_ids"))
    )


def feed_coverage(bars: DataFrame, daily: DataFrame, cutoff: str = DEFAULT.cutoff) -> DataFrame:
    """Per trading day: distinct bars, instruments with bars, with daily rows, with both, with a cutoff bar."""
    cut = cutoff_micros(cutoff)
    per_bar_id = _distinct_bars(bars).groupBy("trade_date", "id").agg(
        F.count(F.lit(1)).alias("_nb"), F.bool_or(F.col("micros") == F.lit(cut)).alias("_cut")
    ).withColumn("_bar", F.lit(True))
    per_daily_id = daily.select("trade_date", "id").distinct().withColumn("_daily", F.lit(True))
    j = per_bar_id.join(per_daily_id, ["trade_date", "id"], "full")
    has_bar = F.coalesce(F.col("_bar"), F.lit(False))
    has_daily = F.coalesce(F.col("_daily"), F.lit(False))
    return j.groupBy("trade_date").agg(
        F.coalesce(F.sum("_nb"), F.lit(0)).cast("long").alias("n_bars"),
        F.count_if(has_bar).alias("bar_ids"),
        F.count_if(has_daily).alias("daily_ids"),
        F.count_if(has_bar & has_daily).alias("both_ids"),
        F.count_if(F.coalesce(F.col("_cut"), F.lit(False))).alias("cutoff_ids"),
    )


def volume_corrections(ticks: DataFrame) -> DataFrame:
    """Bars whose cumulative volume fell below the previous bar's (a negative tick volume)."""
    return ticks.where(F.col("prev_cum_volume").isNotNull() & (F.col("tick_volume") < 0)).select(
        "id", "ts", "cum_volume", "prev_cum_volume", F.col("tick_volume").alias("decrease")
    )


def feature_null_profile(features: DataFrame, daily: int = 20, intraday: int = 26) -> DataFrame:
    """Per trade date and stored value column: rows of the date and how many are null or NaN."""
    cols = lag_cols(daily, intraday) + ["regime", "sample_weight", "target"]
    wide = features.groupBy("trade_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(F.col(c).isNull() | F.isnan(F.col(c).cast("double"))).alias(c) for c in cols],
    )
    long = wide.unpivot(["trade_date", "n_rows"], cols, "column_name", "n_missing")
    return long.select("trade_date", "column_name", "n_rows", F.col("n_missing").cast("long"))


def weight_sum_by_date(features: DataFrame) -> DataFrame:
    """Per trade date: rows, missing weights and the total of the other weights (0 if none)."""
    w = F.col("sample_weight")
    return features.groupBy("trade_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(is_missing(w)).alias("n_null"),
        F.coalesce(F.sum(finite(w)), F.lit(0.0)).alias("weight_sum"),
    )


def daily_key_conflicts(daily: DataFrame) -> DataFrame:
    """Daily keys delivered as more than one distinct row, with the files that carried them."""
    d = daily.select(*DAILY_COLS).distinct()
    return (
        d.groupBy("trade_date", "id")
        .agg(F.count(F.lit(1)).alias("n_versions"), F.array_sort(F.collect_set("file_name")).alias("files"))
        .where(F.col("n_versions") >= 2)
    )


def id_mismatch_report(bars: DataFrame, daily: DataFrame) -> DataFrame:
    """Daily ids that match no bar id exactly but do after trimming white space and upper-casing."""
    bar_ids = bars.select("id").distinct()
    daily_ids = daily.groupBy("id").agg(F.count(F.lit(1)).alias("n_rows"))
    unmatched = daily_ids.join(bar_ids, "id", "left_anti")
    norm = F.upper(F.regexp_replace(F.col("id"), r"^\s+|\s+$", ""))
    return unmatched.withColumn("_norm", norm).join(
        bar_ids.select(F.col("id").alias("matched_id")), F.col("_norm") == F.col("matched_id"), "inner"
    ).select("id", "matched_id", F.col("n_rows").cast("long"))


def bars_without_risk(bars: DataFrame, daily: DataFrame) -> DataFrame:
    """Instrument-days with bars but no daily risk row of the same date and exact id."""
    per_day = bars.select(*BAR_COLS).distinct().groupBy("id", "trade_date").agg(F.count(F.lit(1)).alias("n_bars"))
    keys = daily.select("id", "trade_date").distinct()
    return per_day.join(keys, ["id", "trade_date"], "left_anti")


def instrument_activity(bars: DataFrame) -> DataFrame:
    """Per instrument: first and last day, active days, distinct bars, and table dates it skipped."""
    b = bars.select(*BAR_COLS).distinct()
    per_id = b.groupBy("id").agg(
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        F.count_distinct("trade_date").alias("n_days"),
        F.count(F.lit(1)).alias("n_bars"),
    )
    dates = b.select("trade_date").distinct()
    idx = broadcast_if_small(dates.select("trade_date", F.row_number().over(Window.orderBy("trade_date")).alias("_i")))
    j = per_id.join(idx.select(F.col("trade_date").alias("first_date"), F.col("_i").alias("_fi")), "first_date")
    j = j.join(idx.select(F.col("trade_date").alias("last_date"), F.col("_i").alias("_li")), "last_date")
    return j.select(
        "id",
        "first_date",
        "last_date",
        F.col("n_days").cast("long"),
        F.col("n_bars").cast("long"),
        (F.col("_li") - F.col("_fi") + 1 - F.col("n_days")).cast("long").alias("n_missing_days"),
    )


def _day_summary(bars: DataFrame, cutoff: str) -> DataFrame:
    cut = F.lit(cutoff_micros(cutoff))
    b = _distinct_bars(bars).withColumn("ts", event_ts("trade_date", "micros"))
    return b.groupBy("id", "trade_date").agg(
        F.count(F.lit(1)).alias("n_bars"),
        F.bool_or(F.col("micros") == cut).alias("_has_cut"),
        F.bool_or(F.col("micros") > cut).alias("_has_after"),
        F.max(F.when(F.col("micros") < cut, F.col("ts"))).alias("last_before"),
        F.min(F.when(F.col("micros") > cut, F.col("ts"))).alias("first_after"),
        F.max("ts").alias("last_ts"),
    )


def missing_cutoff_days(bars: DataFrame, cutoff: str = DEFAULT.cutoff) -> DataFrame:
    """Instrument-days with bars but none stamped exactly at the cutoff."""
    s = _day_summary(bars, cutoff)
    return s.where(~F.col("_has_cut")).select("id", "trade_date", "n_bars", "last_before", "first_after")


def sessions_without_close(bars: DataFrame, cutoff: str = DEFAULT.cutoff) -> DataFrame:
    """Instrument-days with no bar after the cutoff (half days), with their last bar time."""
    s = _day_summary(bars, cutoff)
    return s.where(~F.col("_has_after")).select("id", "trade_date", "n_bars", "last_ts")
