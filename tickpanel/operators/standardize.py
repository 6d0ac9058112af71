"""Per-instrument standardisation with a fallback for instruments never seen.

Fitting gives, per instrument, the mean and sample standard deviation of a
value, and one fallback pair: the unweighted average of the per-instrument
means and of the per-instrument deviations. Transforming uses three cases:

* a seen instrument with a deviation: ``(x - mean) / std``;
* a seen instrument without one (a single value): ``x`` unchanged;
* an unseen instrument: ``(x - fallback mean) / fallback std``.

A zero deviation gives null. Statistics are grouped aggregates keyed by
instrument and joined back, so no instrument's rows meet in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickpanel.functions import finite, safe_div
from tickpanel.operators.joins import broadcast_if_small, with_scalars


def fit_stats(df: DataFrame, cols: Sequence[str], group_cols: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Per (group, id) statistics and per-group fallback statistics for each column.

    Returns ``(per_id, fallback)``: ``per_id`` has ``_m_<c>``, ``_s_<c>``,
    ``_n_<c>`` per column; ``fallback`` has ``_fm_<c>``, ``_fs_<c>`` and
    ``n_ids``. NaN counts as null.
    """
    groups = list(group_cols)
    aggs = []
    for c in cols:
        x = finite(c)
        aggs += [F.avg(x).alias(f"_m_{c}"), F.stddev_samp(x).alias(f"_s_{c}"), F.count(x).alias(f"_n_{c}")]
    per_id = df.groupBy(*groups, "id").agg(*aggs)
    fb_aggs = []
    for c in cols:
        fb_aggs += [F.avg(f"_m_{c}").alias(f"_fm_{c}"), F.avg(f"_s_{c}").alias(f"_fs_{c}")]
    fallback = per_id.groupBy(*groups).agg(*fb_aggs, F.count(F.lit(1)).alias("n_ids"))
    return per_id, fallback


def standardize_fit(df: DataFrame, col: str = "target") -> DataFrame:
    """Rows ``(id, is_fallback, mean, std, n_values)``: one per instrument plus the fallback row."""
    per_id, fallback = fit_stats(df, [col])
    ids = per_id.select(
        "id",
        F.lit(False).alias("is_fallback"),
        F.col(f"_m_{col}").alias("mean"),
        F.col(f"_s_{col}").alias("std"),
        F.col(f"_n_{col}").cast("long").alias("n_values"),
    )
    fb = fallback.select(
        F.lit(None).cast("string").alias("id"),
        F.lit(True).alias("is_fallback"),
        F.col(f"_fm_{col}").alias("mean"),
        F.col(f"_fs_{col}").alias("std"),
        F.col("n_ids").cast("long").alias("n_values"),
    )
    return ids.unionByName(fb)


def _z(value, seen, mean, std, fmean, fstd):
    return (
        F.when(seen & std.isNotNull(), safe_div(value - mean, std))
        .when(seen, value)
        .otherwise(safe_div(value - fmean, fstd))
    )


def apply_stats(
    rows: DataFrame,
    per_id: DataFrame,
    fallback: DataFrame,
    cols: Sequence[str],
    group_cols: Sequence[str] = (),
    out: dict[str, str] | None = None,
) -> DataFrame:
    """Standardise ``cols`` of ``rows`` with fitted statistics (three cases).

    ``out`` maps a column to the name of its result (default: replace it).
    """
    groups = list(group_cols)
    out = out or {c: c for c in cols}
    stats = per_id.withColumn("_seen", F.lit(True))
    j = rows.join(stats, groups + ["id"], "left")
    j = j.join(broadcast_if_small(fallback), groups, "left") if groups else with_scalars(j, fallback)
    seen = F.coalesce(F.col("_seen"), F.lit(False))
    new = {
        out[c]: _z(finite(c), seen, F.col(f"_m_{c}"), F.col(f"_s_{c}"), F.col(f"_fm_{c}"), F.col(f"_fs_{c}"))
        for c in cols
    }
    res = j.withColumns(new)
    drop = [c for c in res.columns if c.startswith("_") or c == "n_ids"]
    return res.drop(*drop)


def standardize_panel(fit_rows: DataFrame, apply_rows: DataFrame, col: str = "target") -> DataFrame:
    """Fit on ``fit_rows`` and standardise ``col`` of ``apply_rows``: (id, trade_date, value, z)."""
    per_id, fallback = fit_stats(fit_rows, [col])
    rows = apply_rows.select("id", "trade_date", finite(col).alias(col))
    z = apply_stats(rows, per_id, fallback, [col], out={col: "z"})
    return z.select("id", "trade_date", F.col(col).alias("value"), "z")


def walk_forward_standardize(rows: DataFrame, col: str = "target", window: int = 20) -> DataFrame:
    """Standardise each date's values with statistics fitted on the ``window`` previous table dates.

    Each row is copied to the ``window`` dates that follow it in the
    table's date list (a fixed fan-out), so every target date's fit is an
    ordinary grouped aggregate; the first date has nothing to fit on and
    gets null.
    """
    dates = rows.select("trade_date").distinct()
    idx = dates.select("trade_date", (F.row_number().over(Window.orderBy("trade_date")) - 1).alias("_di"))
    idx = broadcast_if_small(idx)
    v = rows.select("id", "trade_date", finite(col).alias(col)).join(idx, "trade_date")
    fan = v.withColumn("_target_di", F.explode(F.sequence(F.col("_di") + 1, F.col("_di") + window)))
    fan = fan.join(idx.select(F.col("_di").alias("_target_di"), F.col("trade_date").alias("_fit_for")), "_target_di")
    per_id, fallback = fit_stats(fan, [col], ["_fit_for"])
    target_rows = v.withColumn("_fit_for", F.col("trade_date"))
    z = apply_stats(target_rows, per_id, fallback, [col], ["_fit_for"], out={col: "z"})
    return z.select("id", "trade_date", F.col(col).alias("value"), "z")


def pivot_panel(rows: DataFrame, col: str = "target") -> DataFrame:
    """Long (id, trade_date, value) to wide: one row per date, one column per instrument.

    The instrument list is read first, since every instrument becomes a column; a duplicate (id, trade_date) is an error.
    """
    dup = rows.groupBy("id", "trade_date").count().where("count > 1").limit(1).count()
    if dup:
        raise ValueError("duplicate (id, trade_date) rows cannot be pivoted")
    ids = sorted(r[0] for r in rows.select("id").distinct().collect())
    return rows.groupBy("trade_date").pivot("id", ids).agg(F.first(finite(col)))
