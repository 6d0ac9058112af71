"""Grid, drift, signal, reliance and revision reports against plain Python over the same tables."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from tickpanel.config import feature_cols
from tickpanel.operators.ranks import counts_below, signal_by_date
from tickpanel.operators.revisions import compare_builds
from tickpanel.operators.trees import score_rows
from tickpanel.plans import jobs
from tickpanel.plans.feature_build import flat_features
from tickpanel.plans.modes import build_table
from tickpanel.sources.tables import parse_day, read_table, regime_as_int


def fine(x) -> bool:
    return x is not None and math.isfinite(x)


def seconds(text: str) -> float:
    h, m, s = text.split(":")
    return int(h) * 3600 + int(m) * 60 + float(s)


def test_regrid_bars(spark, odd):
    days = defaultdict(dict)
    for r in read_table(spark, odd, "bars").collect():
        days[r.id, r.trade_date][round(seconds(r.bar_time), 6)] = (r.cum_return_resid, r.cum_volume)
    expected = {}
    for key, bars in days.items():
        before = -1.0
        for k in range(26):
            at = 35_100 + 900 * k
            known = [max(((t, v[j]) for t, v in bars.items() if t <= at and fine(v[j])), default=(0, None))[1] for j in (0, 1)]
            expected[(*key, f"{at // 3600:02d}:{at // 60 % 60:02d}:00")] = (*known, sum(before < t <= at for t in bars))
            before = at
    found = {(r.id, r.trade_date, r.bar_time): (r.cum_return_resid, r.cum_volume, r.n_bars) for r in jobs.regrid_bars(spark, odd).collect()}
    assert found == expected


def test_counts_below_over_several_partitions(spark):
    rows = [(f"g{i % 3}", float((i * 7919) % 50), 1) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, v double, n int")
    for r in counts_below(df, "g", "v", ["n"]).collect():
        assert r.n_below == sum(1 for g, v, _ in rows if g == r.g and v < r.v)


def test_feature_drift_report(spark, odd):
    table = pd.read_parquet(f"{odd}/feature_rows.parquet")
    recent = table["trade_date"].isin(sorted(table["trade_date"].unique())[-5:])
    found = {r.feature: r for r in jobs.feature_drift_report(spark, odd).collect()}
    assert list(sorted(found)) == sorted(feature_cols())
    for name, r in found.items():
        sides = [x[np.isfinite(x)] for x in (table.loc[side, name].to_numpy(dtype=float) for side in (recent, ~recent))]
        steps = np.concatenate(sides)
        shares = [np.searchsorted(np.sort(x), steps, side="right") / len(x) for x in sides]
        assert (r.n_recent, r.n_earlier) == tuple(map(len, sides))
        assert r.ks == pytest.approx(np.abs(shares[0] - shares[1]).max())


def test_signal_by_date(spark):
    # Made-up scores and targets with ties, gaps, a constant date and a date of one row.
    rng = np.random.default_rng(4)
    rows = [("2024-01-01", float(rng.integers(0, 12)), float(rng.normal())) for _ in range(60)]
    rows += [("2024-01-02", 1.0000001 + k * 1e-8, float(k)) for k in range(12)] + [("2024-01-03", 5.0, 1.0)]
    rows += [("2024-01-01", None, 1.0), ("2024-01-01", 3.0, math.nan), ("2024-01-04", math.inf, 1.0)]
    df = spark.createDataFrame(rows, "d string, score double, target double").selectExpr("date(d) trade_date", "score", "target")
    found = {str(r.trade_date): r for r in signal_by_date(df).collect()}
    assert set(found) == {"2024-01-01", "2024-01-02", "2024-01-03"}
    for day, r in found.items():
        used = pd.DataFrame([(round(s, 6), t) for d, s, t in rows if d == day and fine(s) and fine(t)], columns=["s", "t"])
        rank, n = used["s"].rank(), len(used)
        assert r.n_used == n
        constant = used["s"].nunique() < 2
        assert r.rank_ic is None if constant else r.rank_ic == pytest.approx(rank.corr(used["t"].rank()))
        top, bottom = used["t"][10 * (n + 1 - rank) <= n], used["t"][10 * rank <= n]
        assert r.long_short is None if top.empty or bottom.empty else r.long_short == pytest.approx(top.mean() - bottom.mean())


def test_feature_reliance(spark, odd):
    found = {r.feature: r for r in jobs.feature_reliance(spark, odd).collect()}
    assert set(found) == set(feature_cols())
    nodes = read_table(spark, odd, "tree_nodes")
    rows = read_table(spark, odd, "feature_rows").withColumn("regime", regime_as_int("regime"))
    splits = nodes.groupBy("feature").count().where("feature is not null").toPandas().set_index("feature")["count"]

    def r2(df) -> float:
        p = score_rows(df, nodes, keep=["target", "sample_weight"]).toPandas().dropna()
        mean = np.average(p["target"], weights=p["sample_weight"])
        return 1 - (p["sample_weight"] * (p["target"] - p["score"]) ** 2).sum() / (p["sample_weight"] * (p["target"] - mean) ** 2).sum()

    full = r2(rows)
    for name in ["regime", "ret_d_1", "vol_t_26", splits.idxmax()]:
        assert found[name].r2 == pytest.approx(r2(rows.withColumn(name, rows[name] * None)))
    for name, r in found.items():
        assert r.full_r2 == pytest.approx(full)
        assert r.n_splits == splits.get(name, 0)
        assert r.n_splits or r.r2 == r.full_r2


def test_compare_builds(spark):
    schema = "id string, trade_date string, a double, b int, c double"
    old = spark.createDataFrame([("x", "1", 1.0, 1, None), ("y", "1", 1.0, 1, 2.0), ("z", "1", 0.0, None, 1e9), ("gone", "1", 1.0, 1, 1.0)], schema)
    new = spark.createDataFrame([("x", "1", 1.0000001, 1, None), ("y", "1", 1.1, 1, None), ("z", "1", 1e-300, 2, 1e9 + 1), ("new", "1", 1.0, 1, 1.0)], schema)
    found = {r.id: (r.change, r.changed_columns) for r in compare_builds(old, new).collect()}
    assert found == {"y": ("changed", ["a", "c"]), "z": ("changed", ["a", "b"]), "gone": ("removed", []), "new": ("added", [])}
    assert compare_builds(new, new).isEmpty()


def test_feature_revision_report(spark, odd):
    day = parse_day("2024-03-20")
    tables = [{(r.id, r.trade_date): r for r in flat_features(build_table(spark, odd, end=end)).collect()} for end in (day, None)]
    old, new = tables
    found = {(r.id, r.trade_date): (r.change, r.changed_columns) for r in jobs.feature_revision_report(spark, odd, day).collect()}
    expected = {}
    for key in old.keys() | new.keys():
        a, b = old.get(key), new.get(key)
        if a is None or b is None:
            expected[key] = ("added" if a is None else "removed", [])
            continue
        same = [x == y or (x is not None and y is not None and abs(x - y) <= 1e-6 * max(abs(x), abs(y))) for x, y in zip(a[2:], b[2:])]
        if not all(same):
            expected[key] = ("changed", [c for c, s in zip(a.__fields__[2:], same) if not s])
    assert found == expected
