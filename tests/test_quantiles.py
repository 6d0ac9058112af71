"""Exact quantiles against NumPy on made-up values with ties, nulls and tails."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np

from tickpanel.operators.quantiles import exact_quantiles, expanding_quantiles, quantiles_while_live


def _rows(seed: int = 7):
    # Made-up values: heavy tails, repeated values, nulls, and one date holding only a null.
    rnd = random.Random(seed)
    rows = []
    for day in range(12):
        d = dt.date(2024, 1, 1) + dt.timedelta(days=day)
        for _ in range(rnd.randint(0, 40)):
            x = rnd.choice([rnd.gauss(0, 1), rnd.gauss(0, 1) ** 3 * 50, 1.0, -2.0, None])
            rows.append((d, x))
    rows.append((dt.date(2024, 1, 20), None))
    return rows


def test_expanding_quantiles_match_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "d date, x double")
    got = {r["d"]: r for r in expanding_quantiles(df, "d", "x", [0.01, 0.5, 0.99], ["a", "b", "c"]).collect()}
    assert set(got) == {d for d, _ in rows}
    for d in got:
        earlier = np.array([x for e, x in rows if e < d and x is not None])
        assert got[d]["n_values"] == len(earlier)
        for name, q in (("a", 0.01), ("b", 0.5), ("c", 0.99)):
            if len(earlier) == 0:
                assert got[d][name] is None
            else:
                assert abs(got[d][name] - float(np.quantile(earlier, q))) < 1e-9


def test_grouped_exact_quantiles_match_brute_force(spark):
    rows = _rows(11)
    df = spark.createDataFrame(rows, "d date, x double")
    got = {r["d"]: r for r in exact_quantiles(df, "x", [0.01, 0.99], ["lo", "hi"], ["d"]).collect()}
    for d in {d for d, _ in rows}:
        vals = np.array([x for e, x in rows if e == d and x is not None])
        if len(vals) == 0:
            assert d not in got
            continue
        assert abs(got[d]["lo"] - float(np.quantile(vals, 0.01))) < 1e-9
        assert abs(got[d]["hi"] - float(np.quantile(vals, 0.99))) < 1e-9


def test_passes_narrow_down_to_the_value(spark):
    # Made-up values: nine in ten are equal, the rest lie close together or far out; tiny limits force several passes.
    rnd = random.Random(3)
    rows = [(rnd.choice([2.5] * 18 + [2.5 + rnd.random() * 1e-9, rnd.gauss(0, 1) * 1e12]), since, since + rnd.randint(1, 6))
            for since in range(8) for _ in range(400)]
    df = spark.createDataFrame(rows, "value double, since int, until int")
    probs = [0.0, 0.01, 0.04, 0.5, 0.96, 1.0]
    for few in (1, 100_000):
        n, q = quantiles_while_live(df, range(-1, 15), probs, bins=8, few_rows=few)
        for k, period in enumerate(range(-1, 15)):
            live = [v for v, since, until in rows if since <= period < until]
            assert n[k] == len(live)
            assert np.isnan(q[k]).all() if not live else np.allclose(q[k], np.quantile(live, probs), rtol=1e-15)
