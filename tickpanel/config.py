"""Job parameters shared by the feature and scoring jobs."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class PanelConfig:
    """Parameters of the feature build.

    The defaults are the published method: features are taken at 15:30,
    with 20 daily and 26 intraday lags, and the target is winsorised at its
    1% and 99% quantiles and stored in basis points.
    """

    cutoff: str = "15:30:00"
    daily_lags: int = 20
    intraday_lags: int = 26
    # Divide the forward target by the instrument's estimated volatility.
    normalize_by_vol: bool = True
    clip_low: float = 0.01
    clip_high: float = 0.99
    bps: float = 1e4


DEFAULT = PanelConfig()


def ret_d_cols(n: int = DEFAULT.daily_lags) -> list[str]:
    """Daily lag column names, oldest first: ret_d_n ... ret_d_1."""
    return [f"ret_d_{k}" for k in range(n, 0, -1)]


def ret_t_cols(n: int = DEFAULT.intraday_lags) -> list[str]:
    """Intraday return lag column names, oldest first: ret_t_n ... ret_t_1."""
    return [f"ret_t_{k}" for k in range(n, 0, -1)]


def vol_t_cols(n: int = DEFAULT.intraday_lags) -> list[str]:
    """Intraday volume lag column names, oldest first: vol_t_n ... vol_t_1."""
    return [f"vol_t_{k}" for k in range(n, 0, -1)]


def lag_cols(daily: int = DEFAULT.daily_lags, intraday: int = DEFAULT.intraday_lags) -> list[str]:
    """All lag columns in stored order."""
    return ret_d_cols(daily) + ret_t_cols(intraday) + vol_t_cols(intraday)


def feature_cols(daily: int = DEFAULT.daily_lags, intraday: int = DEFAULT.intraday_lags) -> list[str]:
    """The model inputs: the lag columns and the regime."""
    return lag_cols(daily, intraday) + ["regime"]


def flat_table_cols(daily: int = DEFAULT.daily_lags, intraday: int = DEFAULT.intraday_lags) -> list[str]:
    """Columns of the stored feature table, in order (77 with the defaults)."""
    return ["id", "trade_date"] + lag_cols(daily, intraday) + ["regime", "sample_weight", "target"]
