"""Readers for the panel tables and date-range scans by delivery file.

Bars arrive in one file per delivery day (``YYYY-MM-DD.csv``) and daily risk
rows in one file per day (``PPPPYYYYMMDD.csv``); each row remembers its file
in ``file_name``. A range scan selects files by the date in their name, not
by ``trade_date``, so a bar delivered late is found under its delivery day.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpanel.config import ret_d_cols, ret_t_cols, vol_t_cols
from tickpanel.functions import bar_file_date, daily_file_date

TABLES = ("bars", "daily_risk", "feature_rows", "regime_models", "tree_nodes")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that arrives in fewer partitions than there are cores, in a session on one machine.

    There a table of one file with one row group would be read, and all its rows parsed, by a single
    core. On a cluster the scan stays as it is: large tables have many files, and a
    shuffle of all rows would cost more than it gains. Filters do not pass a repartition, so callers spread
    after their scan filters.
    """
    context = df.sparkSession.sparkContext
    if not context.master.startswith("local[") or df.rdd.getNumPartitions() >= context.defaultParallelism:
        return df
    return df.repartition(context.defaultParallelism)


def parse_day(value: str | dt.date | None, what: str = "date") -> dt.date | None:
    """Parse a YYYY-MM-DD bound; any other form is rejected."""
    if value is None or isinstance(value, dt.date):
        return value
    try:
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", value):
            raise ValueError
        return dt.date.fromisoformat(value)
    except ValueError:
        raise ValueError(f"{what} must be YYYY-MM-DD, got {value!r}") from None


def _between(c, start: dt.date | None, end: dt.date | None):
    cond = F.lit(True)
    if start is not None:
        cond = cond & (c >= F.lit(start))
    if end is not None:
        cond = cond & (c <= F.lit(end))
    return cond


def _require_rows(df: DataFrame, what: str) -> DataFrame:
    if df.isEmpty():
        raise ValueError(f"no {what} in the requested range")
    return df


def scan_bars(bars: DataFrame, start=None, end=None, check: bool = True) -> DataFrame:
    """Bar rows of the delivery files whose name date lies in [start, end].

    Both bounds are inclusive and optional. Rows are returned unchanged,
    repeats included. An empty result is an error unless ``check`` is off.
    """
    s, e = parse_day(start, "start"), parse_day(end, "end")
    out = bars
    if s is not None or e is not None:
        # The name has a fixed width, so a string range on it selects the same
        # files; Parquet can prune row groups with it before the exact test.
        if s is not None:
            out = out.where(F.col("file_name") >= F.lit(f"{s.isoformat()}.csv"))
        if e is not None:
            out = out.where(F.col("file_name") <= F.lit(f"{e.isoformat()}.csv"))
        out = out.where(_between(bar_file_date("file_name"), s, e))
    out = spread(out)
    return _require_rows(out, "bar file") if check else out


def scan_daily(daily: DataFrame, start=None, end=None, check: bool = True) -> DataFrame:
    """Daily risk rows of the files whose name date (after a 4-character prefix) lies in range."""
    s, e = parse_day(start, "start"), parse_day(end, "end")
    out = daily
    if s is not None or e is not None:
        out = out.where(_between(daily_file_date("file_name"), s, e))
    return _require_rows(out, "daily risk file") if check else out


def regime_as_int(c="regime"):
    """Stored regimes are doubles such as 1.0; read them as integer categories."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(col.cast("double")), col.cast("double").try_cast("int"))


def to_arrays(flat: DataFrame, daily: int = 20, intraday: int = 26) -> DataFrame:
    """Flat stored feature columns -> ret_d, ret_t, vol_t arrays (oldest first)."""
    return flat.select(
        "id",
        "trade_date",
        F.array(*[F.col(c) for c in ret_d_cols(daily)]).alias("ret_d"),
        F.array(*[F.col(c) for c in ret_t_cols(intraday)]).alias("ret_t"),
        F.array(*[F.col(c) for c in vol_t_cols(intraday)]).alias("vol_t"),
        regime_as_int("regime").alias("regime"),
        F.col("sample_weight").cast("double").alias("sample_weight"),
        F.col("target").cast("double").alias("target"),
    )


def to_flat(arrays: DataFrame, daily: int = 20, intraday: int = 26) -> DataFrame:
    """ret_d, ret_t, vol_t arrays -> the flat stored columns, in stored order."""
    cols = [F.col("id"), F.col("trade_date")]
    for name, names in (("ret_d", ret_d_cols(daily)), ("ret_t", ret_t_cols(intraday)), ("vol_t", vol_t_cols(intraday))):
        cols += [F.col(name)[i].alias(c) for i, c in enumerate(names)]
    cols += [F.col("regime").cast("int").alias("regime"), F.col("sample_weight"), F.col("target")]
    return arrays.select(*cols)


def scan_feature_days(features: DataFrame, start=None, end=None, check: bool = True) -> DataFrame:
    """Stored feature rows with trade_date in [start, end], regime as an integer.

    The date predicate is a plain column comparison, so it reaches the
    Parquet scan (and prunes ``trade_date=`` partitions of a written table).
    """
    s, e = parse_day(start, "start"), parse_day(end, "end")
    out = features.where(_between(F.col("trade_date"), s, e)) if (s or e) else features
    out = to_arrays(spread(out))
    return _require_rows(out, "feature row") if check else out
