"""Market regimes from hidden Markov models with Gaussian emissions.

The market series has one value per trading date, so it is small however
many instruments feed it. Each model is one group of a grouped
``applyInPandas`` that sees the whole series of that model (one row per
date); models are decoded in parallel. Log probabilities are used
throughout and exact ties go to the lower state number.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickpanel.functions.workers import ship_to_workers
from tickpanel.operators.joins import broadcast_if_small

ship_to_workers(sys.modules[__name__])

MODEL_COLS = ["model_id", "n_states", "start_prob", "trans_prob", "emit_mean", "emit_var"]


def _log(x) -> np.ndarray:
    with np.errstate(divide="ignore"):
        return np.log(np.asarray(x, dtype=float))


def _params(row) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    k = int(row["n_states"])
    start = np.asarray(row["start_prob"], dtype=float)[:k]
    trans = np.vstack([np.asarray(r, dtype=float)[:k] for r in row["trans_prob"]])[:k]
    mean = np.asarray(row["emit_mean"], dtype=float)[:k]
    var = np.asarray(row["emit_var"], dtype=float)[:k]
    return start, trans, mean, var


def _log_emission(x: np.ndarray, mean: np.ndarray, var: np.ndarray) -> np.ndarray:
    """T x K log densities of N(mean_k, var_k) at each x_t."""
    d = x[:, None] - mean[None, :]
    return -0.5 * (np.log(2.0 * np.pi * var)[None, :] + d * d / var[None, :])


def viterbi(x: np.ndarray, start, trans, mean, var) -> tuple[np.ndarray, np.ndarray]:
    """Most probable state path, and the per-date argmax of the forward scores.

    The second array is the last state of the most probable path over the
    dates up to each date, which uses no later data.
    """
    t_len, k = len(x), len(start)
    le = _log_emission(x, mean, var)
    lt = _log(trans)
    delta = np.empty((t_len, k))
    back = np.zeros((t_len, k), dtype=np.int64)
    delta[0] = _log(start) + le[0]
    for t in range(1, t_len):
        cand = delta[t - 1][:, None] + lt
        back[t] = np.argmax(cand, axis=0)
        delta[t] = cand[back[t], np.arange(k)] + le[t]
    path = np.empty(t_len, dtype=np.int64)
    path[-1] = int(np.argmax(delta[-1]))
    for t in range(t_len - 1, 0, -1):
        path[t - 1] = back[t, path[t]]
    return path, np.argmax(delta, axis=1)


def _series_with_models(series: DataFrame, models: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The day-grain series once per model, each row carrying its model's parameters.

    The model ids (parameters, a handful of rows) are listed on the driver;
    each series row is repeated once per id and meets its model in an equi-join.
    """
    ids = [int(r[0]) for r in models.select("model_id").distinct().collect()]
    per_model = series.select(
        *keys,
        "trade_date",
        F.col("market_return").cast("double").alias("m"),
        F.explode(F.array(*[F.lit(i).cast("long") for i in ids]) if ids else F.array().cast("array<bigint>"))
        .alias("model_id"),
    )
    return per_model.join(broadcast_if_small(models.select(*MODEL_COLS)), "model_id")


def regime_decode(series: DataFrame, models: DataFrame, causal: bool = False) -> DataFrame:
    """(model_id, trade_date, state) for every model and date of the series.

    With ``causal`` the state of a date comes from the best path over the
    dates up to it only, so adding later dates never changes it.
    """

    def decode(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("trade_date")
        start, trans, mean, var = _params(pdf.iloc[0])
        path, filtered = viterbi(pdf["m"].to_numpy(dtype=float), start, trans, mean, var)
        return pd.DataFrame(
            {
                "model_id": pdf["model_id"].to_numpy(),
                "trade_date": pdf["trade_date"].to_numpy(),
                "state": (filtered if causal else path).astype("int32"),
            }
        )

    return (
        _series_with_models(series, models)
        .groupBy("model_id")
        .applyInPandas(decode, "model_id long, trade_date date, state int")
    )


def latest_regimes(series: DataFrame, models: DataFrame) -> DataFrame:
    """(build, regime): the regime of the last date of each build's own market series, by majority over the models.

    ``series`` has ``build``, ``trade_date`` and ``market_return``. One group holds one build's series under one model.
    """

    def decode(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("trade_date")
        path, _ = viterbi(pdf["m"].to_numpy(dtype=float), *_params(pdf.iloc[0]))
        return pdf[["build", "model_id"]].tail(1).assign(state=int(path[-1]))

    states = _series_with_models(series, models, ["build"]).groupBy("build", "model_id").applyInPandas(decode, "build date, model_id long, state int")
    return regime_vote(states.withColumnRenamed("build", "trade_date")).select(F.col("trade_date").alias("build"), "regime")


def regime_vote(states: DataFrame) -> DataFrame:
    """Per date, the state given by most models (ties to the smallest) and how many gave it."""
    counts = states.groupBy("trade_date", "state").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("trade_date").agg(
        F.max_by("state", F.struct(F.col("n"), -F.col("state"))).alias("regime"),
        F.max("n").cast("int").alias("n_agree"),
    )


def _forward_backward(x, start, trans, mean, var):
    """Scaled forward-backward: log-likelihood, state posteriors and summed transition posteriors."""
    t_len, k = len(x), len(start)
    le = _log_emission(x, mean, var)
    shift = le.max(axis=1, keepdims=True)
    b = np.exp(le - shift)
    alpha = np.empty((t_len, k))
    scale = np.empty(t_len)
    a = start * b[0]
    scale[0] = a.sum()
    alpha[0] = a / scale[0]
    for t in range(1, t_len):
        a = (alpha[t - 1] @ trans) * b[t]
        scale[t] = a.sum()
        alpha[t] = a / scale[t]
    loglik = float(np.sum(np.log(scale)) + shift.sum())
    beta = np.empty((t_len, k))
    beta[-1] = 1.0
    for t in range(t_len - 2, -1, -1):
        beta[t] = (trans @ (b[t + 1] * beta[t + 1])) / scale[t + 1]
    gamma = alpha * beta
    gamma /= gamma.sum(axis=1, keepdims=True)
    xi = np.zeros((k, k))
    for t in range(t_len - 1):
        m = alpha[t][:, None] * trans * (b[t + 1] * beta[t + 1])[None, :] / scale[t + 1]
        xi += m
    return loglik, gamma, xi


def _loglik(x, start, trans, mean, var) -> float:
    return _forward_backward(x, start, trans, mean, var)[0]


def baum_welch(x, start, trans, mean, var, max_rounds=100, tol=1e-6, var_floor=1e-12):
    """EM re-estimation from the given parameters; returns params, log-likelihood and rounds."""
    params = (np.asarray(start, float), np.asarray(trans, float), np.asarray(mean, float), np.asarray(var, float))
    ll = _loglik(x, *params)
    rounds = 0
    while rounds < max_rounds:
        _, gamma, xi = _forward_backward(x, *params)
        new_start = gamma[0] / gamma[0].sum()
        rows = xi.sum(axis=1, keepdims=True)
        new_trans = np.where(rows > 0, xi / np.where(rows > 0, rows, 1.0), params[1])
        new_trans = new_trans / new_trans.sum(axis=1, keepdims=True)
        w = gamma.sum(axis=0)
        safe_w = np.where(w > 0, w, 1.0)
        new_mean = np.where(w > 0, (gamma * x[:, None]).sum(axis=0) / safe_w, params[2])
        d = x[:, None] - new_mean[None, :]
        new_var = np.where(w > 0, (gamma * d * d).sum(axis=0) / safe_w, params[3])
        new_var = np.maximum(new_var, var_floor)
        candidate = (new_start, new_trans, new_mean, new_var)
        new_ll = _loglik(x, *candidate)
        rounds += 1
        if not np.isfinite(new_ll) or new_ll < ll:
            break
        gain = new_ll - ll
        params, ll = candidate, new_ll
        if gain < tol:
            break
    return params, ll, rounds


def fit_regime_models(series: DataFrame, models: DataFrame, max_rounds: int = 100, tol: float = 1e-6) -> DataFrame:
    """Re-estimate every model on the market series with Baum-Welch, one model per group."""

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("trade_date")
        row = pdf.iloc[0]
        start, trans, mean, var = _params(row)
        x = pdf["m"].to_numpy(dtype=float)
        (s, a, mu, v), ll, rounds = baum_welch(x, start, trans, mean, var, max_rounds, tol)
        return pd.DataFrame(
            {
                "model_id": [int(row["model_id"])],
                "n_states": [int(row["n_states"])],
                "start_prob": [s.tolist()],
                "trans_prob": [[r.tolist() for r in a]],
                "emit_mean": [mu.tolist()],
                "emit_var": [v.tolist()],
                "log_likelihood": [float(ll)],
                "n_rounds": [int(rounds)],
            }
        )

    schema = (
        "model_id long, n_states int, start_prob array<double>, trans_prob array<array<double>>, "
        "emit_mean array<double>, emit_var array<double>, log_likelihood double, n_rounds int"
    )
    return _series_with_models(series, models).groupBy("model_id").applyInPandas(fit, schema)
