"""Exact, linearly interpolated quantiles by counting, so that no task ever ranks a whole column.

Values are counted in bins. The counts tell which bin holds a wanted rank, and only that bin is cut into finer bins, until the
bins in question hold few distinct values, which are then counted one by one. Each pass is a
grouped count that Spark combines before the shuffle; repeated values, however many, stay one row.

A value may count for some periods only (the dates it belongs to, or the dates on which it was known). All periods share the
passes, so no value is paired with every date that it counts for. What reaches the driver is bounded by bins x periods.

The q-quantile of n sorted values v_0..v_{n-1} is v_i + f (v_{i+1} - v_i) with i, f the integer and
fractional parts of q (n - 1).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINS = 1024
#: Rows in the wanted bins up to which their values are counted one by one.
FEW_ROWS = 200_000
#: The end of a period that lasts.
ALWAYS = 10_000_000
_EPOCH = dt.date(1970, 1, 1)


def day_number(col: str | F.Column) -> F.Column:
    """A date as days since 1970, as ``quantiles_while_live`` counts periods."""
    return F.datediff(F.col(col) if isinstance(col, str) else col, F.lit(_EPOCH))


def quantiles_while_live(
    values: DataFrame, periods: Sequence[int], probs: Sequence[float], bins: int = BINS, few_rows: int = FEW_ROWS
) -> tuple[np.ndarray, np.ndarray]:
    """For each period, how many values count and their quantiles (NaN without values).

    ``values`` has ``value`` (double; null is ignored), ``since`` and ``until``: a value counts for the periods p with
    since <= p < until. Returns arrays of shape (periods,) and (periods, probs).
    """
    # Bins are equally wide on a scale that is logarithmic on both sides of zero.
    scale = F.least(F.log1p(F.abs("value") * 1e9), F.lit(1e3)) * F.signum("value")
    rows = values.where("value is not null").select("value", "since", "until", scale.alias("place")).persist()
    periods = np.asarray(sorted(periods), dtype=np.int64)
    try:
        return _selected(rows, periods, probs, bins, few_rows)
    finally:
        rows.unpersist()


def _selected(rows: DataFrame, periods: np.ndarray, probs: Sequence[float], bins: int, few_rows: int) -> tuple[np.ndarray, np.ndarray]:
    edges = np.linspace(-60.0, 60.0, bins)  # up to magnitudes of about 1e17; what lies beyond is in the outer bins
    counts = _counted(rows, edges)
    live = _live(counts, periods)
    n = live.sum(axis=0)
    spot = np.outer(np.maximum(n - 1, 0), probs)
    low = np.floor(spot + 0.0).astype(np.int64)
    rank = np.stack((low, np.minimum(low + 1, np.maximum(n - 1, 0)[:, None])), axis=-1)
    period = np.broadcast_to(np.arange(len(periods))[:, None, None], rank.shape)[n > 0].ravel()
    wanted = rank[n > 0].ravel()
    found = np.zeros(len(wanted))
    group = np.zeros(len(wanted), np.int64)  # the wide bin in which the last pass looked
    of_bin = np.zeros(len(live), np.int64)
    while len(wanted):
        # Find the bin of each wanted rank, and the rank within that bin.
        chosen = np.empty(len(wanted), np.int64)
        for g in np.unique(group):
            members, mine = np.flatnonzero(of_bin == g), np.flatnonzero(group == g)
            upto = np.cumsum(live[members], axis=0)
            for k in mine:
                column = upto[:, period[k]]
                at = np.searchsorted(column, wanted[k], side="right")
                chosen[k] = members[at]
                wanted[k] -= column[at - 1] if at else 0
        needed = np.unique(chosen)
        inside = counts[counts["bin"].isin(needed)].groupby("bin").agg(n=("n", "sum"), lo=("lo", "min"), hi=("hi", "max")).reindex(needed)
        lo, hi = inside["lo"].to_numpy(), inside["hi"].to_numpy()
        rows = _within(rows, lo, hi)
        if inside["n"].sum() <= few_rows or (lo == hi).all():
            single = rows.groupBy("place", "value", "since", "until").agg(F.count("*").alias("n")).toPandas()
            single["bin"] = np.searchsorted(lo, single["place"].to_numpy(), side="right") - 1
            for b in needed:
                part = single[single["bin"] == np.searchsorted(needed, b)].sort_values("value")
                values, number = np.unique(part["value"].to_numpy(), return_inverse=True)
                upto = np.cumsum(_live(part.assign(bin=number), periods), axis=0)
                for k in np.flatnonzero(chosen == b):
                    found[k] = values[np.searchsorted(upto[:, period[k]], wanted[k], side="right")]
            break
        share = max(2, bins // len(needed))
        cuts = [np.unique(np.linspace(a, b, share + 1)[1:]) if a < b else np.array([]) for a, b in zip(lo, hi, strict=True)]
        edges = np.unique(np.concatenate((lo, *cuts)))
        counts = _counted(rows, edges)
        live = _live(counts, periods)
        group = np.searchsorted(needed, chosen)
        start = np.full(len(live), np.inf)
        np.minimum.at(start, counts["bin"].to_numpy(), counts["lo"].to_numpy())
        of_bin = np.where(np.isinf(start), -1, np.searchsorted(lo, np.where(np.isinf(start), 0, start), side="right") - 1)
    out = np.full((len(periods), len(probs)), np.nan)
    pairs = found.reshape(-1, len(probs), 2)
    share = (spot - low)[n > 0]
    out[n > 0] = pairs[..., 0] + np.where(share > 0, share * (pairs[..., 1] - pairs[..., 0]), 0.0)
    return n, out


def _counted(rows: DataFrame, edges: np.ndarray):
    """How many values of each lifetime lie in each bin, and the bin's least and largest place."""
    splits = [-np.inf, *edges.tolist(), np.inf]
    binned = Bucketizer(splits=splits, inputCol="place", outputCol="bin", handleInvalid="keep").transform(rows)
    found = binned.groupBy(F.col("bin").cast("int").alias("bin"), "since", "until").agg(F.count("*").alias("n"), F.min("place").alias("lo"), F.max("place").alias("hi"))
    return found.toPandas()


def _live(counts, periods: np.ndarray) -> np.ndarray:
    """Values that count, by bin and period."""
    change = np.zeros((int(counts["bin"].max()) + 1 if len(counts) else 1, len(periods) + 1), np.int64)
    for column, sign in (("since", 1), ("until", -1)):
        at = np.searchsorted(periods, counts[column].to_numpy(dtype=np.int64))
        np.add.at(change, (counts["bin"].to_numpy(dtype=np.int64), at), sign * counts["n"].to_numpy(dtype=np.int64))
    return np.cumsum(change, axis=1)[:, :-1]


def _within(rows: DataFrame, lo: np.ndarray, hi: np.ndarray) -> DataFrame:
    """The rows in any of the ranges, which are in order and don't overlap."""
    bounds = F.array(*(F.struct(F.lit(float(a)).alias("lo"), F.lit(float(b)).alias("hi")) for a, b in zip(lo, hi, strict=True)))
    near = (F.col("place") >= float(lo[0])) & (F.col("place") <= float(hi[-1]))
    return rows.where(near & F.exists(bounds, lambda r: (F.col("place") >= r["lo"]) & (F.col("place") <= r["hi"])))


def exact_quantiles(
    values: DataFrame, value_col: str, probs: Sequence[float], names: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """One row per date, or one for all, with ``n_values`` and one column per probability.

    ``group_cols`` is empty or names one date column. Null values are ignored; a date without values
    gets no row.
    """
    date_col = group_cols[0] if group_cols else None
    day = day_number(date_col) if date_col else F.lit(0)
    rows = values.select(F.col(value_col).cast("double").alias("value"), day.alias("since"), (day + 1).alias("until"))
    periods = [r[0] for r in rows.where("value is not null").select("since").distinct().collect()] if date_col else [0]
    n, q = quantiles_while_live(rows, periods, probs)
    return _table(values, sorted(periods), n, q, names, date_col, [k for k in range(len(periods)) if n[k]])


def expanding_quantiles(values: DataFrame, date_col: str, value_col: str, probs: Sequence[float], names: Sequence[str]) -> DataFrame:
    """For each date, exact quantiles of the values of strictly earlier dates.

    One row per date of ``values`` with ``n_values`` (the count of earlier non-null values) and one column
    per probability, null when there are none.
    """
    day = day_number(date_col)
    periods = sorted(r[0] for r in values.select(day).distinct().collect())
    rows = values.select(F.col(value_col).cast("double").alias("value"), (day + 1).alias("since"), F.lit(ALWAYS).alias("until"))
    n, q = quantiles_while_live(rows, periods, probs)
    return _table(values, periods, n, q, names, date_col, range(len(periods)))


def _table(values: DataFrame, periods: list[int], n: np.ndarray, q: np.ndarray, names: Sequence[str], date_col: str | None, keep) -> DataFrame:
    rows = []
    for k in keep:
        day = [_EPOCH + dt.timedelta(days=periods[k])] if date_col else []
        rows.append((*day, int(n[k]), *(None if np.isnan(x) else float(x) for x in q[k])))
    columns = ([f"`{date_col}` date"] if date_col else []) + ["n_values bigint"] + [f"`{name}` double" for name in names]
    return values.sparkSession.createDataFrame(rows, ", ".join(columns))


def clip_bounds(values: DataFrame, value_col: str, low: float, high: float) -> DataFrame:
    """One row: exact ``lo`` and ``hi`` quantiles of a column, and the count of its non-null values."""
    rows = values.select(F.col(value_col).cast("double").alias("value"), F.lit(0).alias("since"), F.lit(1).alias("until"))
    n, q = quantiles_while_live(rows, [0], [low, high])
    lo, hi = (None if np.isnan(x) else float(x) for x in q[0])
    return values.sparkSession.createDataFrame([(lo, hi, int(n[0]))], "lo double, hi double, n_values bigint")


def clip(col: str | F.Column, lo: str | F.Column, hi: str | F.Column) -> F.Column:
    """Winsorise to [lo, hi]; null stays null."""
    x = F.col(col) if isinstance(col, str) else col
    lo_c = F.col(lo) if isinstance(lo, str) else lo
    hi_c = F.col(hi) if isinstance(hi, str) else hi
    return F.when(x.isNotNull(), F.least(F.greatest(x, lo_c), hi_c))
