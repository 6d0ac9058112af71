"""Replayed builds against real builds over the files of each date."""

from __future__ import annotations

import datetime as dt

from tests.compare import _norm
from tickpanel.plans import jobs, modes
from tickpanel.plans.replay import replay_builds
from tickpanel.sources import tables as st

COLUMNS = ["id", "trade_date", "ret_d", "ret_t", "vol_t", "regime", "sample_weight"]


def close(a, b) -> bool:
    if isinstance(a, tuple):
        return len(a) == len(b) and all(map(close, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= 1e-9 * max(1, abs(a), abs(b))
    return a == b


def by_key(rows):
    return {(r["id"], r["trade_date"]): tuple(_norm(r[c]) for c in COLUMNS) for r in rows}


def test_rows_equal_those_of_the_days_own_build(spark, odd):
    found = by_key(jobs.replay_daily_builds(spark, odd).select(COLUMNS).collect())
    for day in (dt.date(2024, 1, 2), dt.date(2024, 1, 4), dt.date(2024, 2, 7), dt.date(2024, 3, 28)):
        built = by_key(modes.build_table(spark, odd, end=day).where(f"trade_date = '{day}'").select(COLUMNS).collect())
        mine = {k: v for k, v in found.items() if k[1] == day}
        assert mine.keys() == built.keys()
        assert not [(k, mine[k], built[k]) for k in built if not close(mine[k], built[k])]


def test_later_files_change_no_earlier_row(spark, odd):
    tables = [st.read_table(spark, odd, t) for t in ("bars", "daily_risk", "regime_models")]
    day = dt.date(2024, 2, 1)
    bars, daily = st.scan_bars(tables[0], end=day), st.scan_daily(tables[1], end=day)
    before = by_key(replay_builds(bars, daily, tables[2]).collect())
    after = by_key(replay_builds(*tables).where(f"trade_date <= '{day}'").collect())
    assert before.keys() == after.keys() and all(close(before[k], after[k]) for k in before)
