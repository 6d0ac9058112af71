"""Regime models: decoding against brute force, votes, causal labels and re-estimation."""

from __future__ import annotations

import datetime as dt
import itertools
import math

import numpy as np
import pytest

from tests.conftest import data_dir
from tickpanel.operators import regime as orr
from tickpanel.plans import jobs

# A made-up 3-state model and a short made-up series.
START = [0.5, 0.3, 0.2]
TRANS = [[0.8, 0.15, 0.05], [0.1, 0.8, 0.1], [0.2, 0.2, 0.6]]
MEAN = [-0.01, 0.0, 0.02]
VAR = [1e-4, 4e-5, 2e-4]
SERIES = [0.003, -0.012, 0.0005, 0.021, 0.018, -0.002, 0.0]


def _log_joint(path, x):
    lp = math.log(START[path[0]])
    for t, s in enumerate(path):
        if t:
            lp += math.log(TRANS[path[t - 1]][s])
        lp += -0.5 * (math.log(2 * math.pi * VAR[s]) + (x[t] - MEAN[s]) ** 2 / VAR[s])
    return lp


def test_viterbi_matches_brute_force():
    x = np.array(SERIES)
    path, causal = orr.viterbi(x, *map(np.array, (START, TRANS, MEAN, VAR)))
    best = max(itertools.product(range(3), repeat=len(x)), key=lambda p: _log_joint(p, x))
    assert list(path) == list(best)
    for t in range(len(x)):
        prefix = max(itertools.product(range(3), repeat=t + 1), key=lambda p: _log_joint(p, x[: t + 1]))
        assert causal[t] == prefix[-1]


def _series_and_models(spark):
    d0 = dt.date(2024, 1, 2)
    series = spark.createDataFrame([(d0 + dt.timedelta(days=i), v) for i, v in enumerate(SERIES)],
                                   "trade_date date, market_return double")
    # Made-up models: the one above, the same with its states listed in another order, and a 2-state one.
    perm = [2, 0, 1]
    models = spark.createDataFrame([
        (1, 3, START, TRANS, MEAN, VAR),
        (2, 3, [START[p] for p in perm], [[TRANS[a][b] for b in perm] for a in perm],
         [MEAN[p] for p in perm], [VAR[p] for p in perm]),
        (3, 2, [0.5, 0.5], [[0.9, 0.1], [0.1, 0.9]], [-0.005, 0.01], [1e-4, 1e-4]),
    ], "model_id bigint, n_states int, start_prob array<double>, trans_prob array<array<double>>, "
       "emit_mean array<double>, emit_var array<double>")
    return series, models


def test_decode_and_vote(spark):
    series, models = _series_and_models(spark)
    states = orr.regime_decode(series, models).toPandas()
    assert len(states) == 3 * len(SERIES)
    path, _ = orr.viterbi(np.array(SERIES), *map(np.array, (START, TRANS, MEAN, VAR)))
    m1 = states[states.model_id == 1].sort_values("trade_date").state.tolist()
    assert m1 == list(path)
    votes = orr.regime_vote(orr.regime_decode(series, models)).toPandas().sort_values("trade_date")
    for (_, v), day in zip(votes.iterrows(), sorted(states.trade_date.unique())):
        counts = states[states.trade_date == day].state.value_counts()
        top = counts.max()
        assert v.regime == min(s for s, c in counts.items() if c == top)
        assert v.n_agree == top


def test_causal_labels_ignore_later_dates(spark):
    series, models = _series_and_models(spark)
    full = orr.regime_vote(orr.regime_decode(series, models, causal=True)).toPandas()
    cut = series.orderBy("trade_date").limit(4)
    part = orr.regime_vote(orr.regime_decode(cut, models, causal=True)).toPandas()
    merged = part.merge(full, on="trade_date", suffixes=("_p", "_f"))
    assert len(merged) == 4 and (merged.regime_p == merged.regime_f).all()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fit_regime_models_improves_likelihood(spark, folder):
    d = data_dir(folder)
    fitted = jobs.fit_regime_models(spark, d).toPandas()
    series = jobs.market_index_return(spark, d).toPandas().sort_values("trade_date")
    x = series.market_return.to_numpy(dtype=float)
    start_models = spark.read.parquet(f"{d}/regime_models.parquet").toPandas()
    for _, m in fitted.iterrows():
        s0 = start_models[start_models.model_id == m.model_id].iloc[0]
        ll0 = orr._loglik(x, *orr._params(s0))
        assert m.log_likelihood >= ll0 - 1e-9
        assert abs(sum(m.start_prob) - 1) < 1e-9
        assert all(abs(sum(r) - 1) < 1e-9 for r in m.trans_prob)
        assert all(v > 0 for v in m.emit_var)
