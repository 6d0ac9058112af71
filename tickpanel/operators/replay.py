"""What was known on each day: an instrument's history replayed delivery by delivery.

A build that runs at the end of day d knows only the files delivered by then. Late bars and revised risk rows
change what later builds know of a day, so a day's values have versions, each valid from one delivery date until the
next that changes it. Nearly all days have a single version; so replaying all deliveries once costs little
more than one build, where a build for each day would read the history again and again.
"""

from __future__ import annotations

import datetime as dt
import sys
from bisect import bisect_left, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickpanel.config import DEFAULT, PanelConfig
from tickpanel.functions import bar_file_date, cutoff_micros, daily_file_date, finite
from tickpanel.functions.workers import ship_to_workers
from tickpanel.operators import bars as ob
from tickpanel.operators.sessions import mark_columns

ship_to_workers(sys.modules[__name__])

VERSIONS = (
    "id string, trade_date date, since date, until date, liquidity double, previous double, target double, "
    "listed boolean, ret_d array<double>, ret_t array<double>, vol_t array<double>"
)


def bar_views(bars: DataFrame) -> DataFrame:
    """The bars as each delivery left them: ``id`` becomes a struct of the instrument and a file date, ``view``.

    A view holds the bars of a trading day that lie in files dated up to it. Only days whose bars came in several files have several views.
    """
    dated = bars.withColumn("filed", bar_file_date("file_name")).where("filed is not null")
    files = dated.groupBy("id", "trade_date").agg(F.collect_set("filed").alias("files")).where(F.size("files") > 1)
    views = F.coalesce(F.filter("files", lambda f: f >= F.col("filed")), F.array("filed"))
    seen = dated.join(files, ["id", "trade_date"], "left").withColumn("view", F.explode(views))
    return seen.withColumn("id", F.struct("id", "view")).drop("filed", "files", "view")


def known_days(bars: DataFrame, daily: DataFrame, cfg: PanelConfig = DEFAULT) -> DataFrame:
    """Per instrument, day and delivery: session marks with the day's last ticks, or the risk values delivered."""
    ticks = ob.tick_values(ob.distinct_bars(bar_views(bars)))
    marked = ob.tick_days(ticks, *mark_columns(cfg.cutoff), cutoff=cfg.cutoff, n_lags=cfg.intraday_lags).select(
        "id.id", "trade_date", F.col("id.view").alias("filed"), F.struct("pre", "post", "has_pre", "has_post", "ticks").alias("marks"), F.lit(None).cast("struct<est_vol:double,mdv_63:double>").alias("risk")
    )
    risk = daily.withColumn("filed", daily_file_date("file_name")).where("filed is not null")
    risk = risk.groupBy("id", "trade_date", "filed").agg(
        F.max_by(F.struct(finite("est_vol").alias("est_vol"), finite("mdv_63").alias("mdv_63")), "file_name").alias("risk")
    )
    return marked.unionByName(risk, allowMissingColumns=True)


def replayed(days: DataFrame, cfg: PanelConfig = DEFAULT) -> DataFrame:
    """All versions of every instrument-day with bars.

    A version holds for builds from ``since`` until before ``until`` (null: until today). ``liquidity`` is the square root of the day's
    liquidity, ``target`` its unclipped forward target and ``previous`` that of the row before. ``listed`` marks the day's own row in the
    feature table of that very day, with its lags as the build of that day knew them, targets unclipped. One task replays one instrument at a time, with a few dozen numbers a day.
    """
    return days.groupBy("id").applyInArrow(lambda table: _replay(table, cfg), VERSIONS)


def _replay(table: pa.Table, cfg: PanelConfig) -> pa.Table:
    history = History(cfg)
    rows = sorted(table.select(["trade_date", "filed", "marks", "risk"]).to_pylist(), key=lambda r: r["filed"])
    out, at = [], 0
    while at < len(rows):
        end = at
        while end < len(rows) and rows[end]["filed"] == rows[at]["filed"]:
            end += 1
        out.extend(history.deliver(rows[at]["filed"], rows[at:end]))
        at = end
    out.extend(history.versions.values())
    names = [part.split()[0] for part in VERSIONS.split(", ")][1:]
    types = [pa.date32()] * 3 + [pa.float64()] * 3 + [pa.bool_()] + [pa.list_(pa.float64())] * 3
    ids = pa.array([table.column("id")[0].as_py()] * len(out), pa.string())
    return pa.Table.from_arrays([ids, *(pa.array([r[n] for r in out], t) for n, t in zip(names, types, strict=True))], ["id", *names])


class History:
    """One instrument's days as known after the deliveries so far."""

    def __init__(self, cfg: PanelConfig) -> None:
        self.cfg, self.cutoff = cfg, cutoff_micros(cfg.cutoff)
        self.days: list[dt.date] = []
        self.marks: dict[dt.date, dict] = {}
        self.risk: dict[dt.date, dict] = {}
        self.versions: dict[dt.date, dict] = {}

    def deliver(self, filed: dt.date, rows: list[dict]) -> Iterator[dict]:
        """Take in one date's files; yield the versions that they replace."""
        for row in rows:
            day = row["trade_date"]
            if row["marks"] is None:
                self.risk[day] = row["risk"]
                continue
            if day not in self.marks:
                insort(self.days, day)
            self.marks[day] = row["marks"]
        touched = [row["trade_date"] for row in rows if row["trade_date"] in self.marks]
        if not touched:
            return
        # A day's target also depends on the next morning, so the day before the first change may change too.
        first = bisect_left(self.days, min(touched)) - 1
        while first > 0 and not self.marks[self.days[first]]["has_pre"]:
            first -= 1
        first = max(first, 0)
        morning, targets = None, {}
        for day in reversed(self.days[first:]):
            marks = self.marks[day]
            targets[day] = self._target(day, morning)
            if marks["has_pre"]:
                morning = marks
        earlier = (self.versions[d]["target"] for d in reversed(self.days[:first]) if self._has_row(d))
        previous = next(earlier, None)
        for day in self.days[first:]:
            liquidity = (self.risk.get(day) or {}).get("mdv_63")
            now = {
                "liquidity": liquidity**0.5 if liquidity is not None and liquidity >= 0 else None,
                "previous": previous if self._has_row(day) else None,
                "target": targets[day],
            }
            if self._has_row(day):
                previous = targets[day]
            old = self.versions.get(day)
            if old and all(old[k] == v for k, v in now.items()):
                continue
            if old:
                yield old | {"until": filed}
            self.versions[day] = now | {"trade_date": day, "since": filed, "until": None, "listed": False, "ret_d": None, "ret_t": None, "vol_t": None}
        if filed in touched:
            self._list(filed)

    def _has_row(self, day: dt.date) -> bool:
        marks = self.marks[day]
        return marks["has_pre"] and marks["has_post"] and marks["pre"] is not None

    def _target(self, day: dt.date, morning: dict | None) -> float | None:
        """The return to the next morning, by volatility if so configured; null without one of its parts."""
        if not self._has_row(day) or morning is None or morning["pre"] is None:
            return None
        marks = self.marks[day]
        close = marks["pre"] if marks["post"] is None else marks["post"]
        if 1 + marks["pre"] == 0:
            return None
        raw = (1 + ((1 + close) / (1 + marks["pre"]) - 1)) * (1 + morning["pre"]) - 1
        if not self.cfg.normalize_by_vol:
            return raw
        vol = (self.risk.get(day) or {}).get("est_vol")
        return raw / vol if vol else None

    def _list(self, day: dt.date) -> None:
        """Fill in the lags of today's row, if the feature table has one."""
        version, at = self.versions[day], bisect_left(self.days, day)
        stamped = any(t["micros"] == self.cutoff for t in self.marks[day]["ticks"])
        if not self._has_row(day) or (version["previous"] is None and not stamped):
            return
        past: list[float] = []
        if version["previous"] is not None:
            for d in reversed(self.days[:at]):
                target = self.versions[d]["target"]
                if target is not None:
                    past.append(target)
                if len(past) == self.cfg.daily_lags:
                    break
        ticks: list[dict] = []
        if stamped:
            ticks = [t for t in reversed(self.marks[day]["ticks"]) if t["micros"] <= self.cutoff]
            for d in reversed(self.days[:at]):
                if len(ticks) >= self.cfg.intraday_lags:
                    break
                ticks += reversed(self.marks[d]["ticks"])
        version["listed"] = True
        version["ret_d"] = _oldest_first(past, self.cfg.daily_lags)
        version["ret_t"] = _oldest_first([t["tick_return"] for t in ticks], self.cfg.intraday_lags)
        version["vol_t"] = _oldest_first([t["tick_volume"] for t in ticks], self.cfg.intraday_lags)


def _oldest_first(latest_first: list, n: int) -> list:
    return [None] * (n - len(latest_first)) + latest_first[:n][::-1]
