"""The feature build (Mode 1) and scoring (Mode 2) as compositions of operators.

Feature build, over bars and daily risk rows scanned by delivery date:

1. bars are de-duplicated and reduced to session marks per instrument-day
   (a map-side combined aggregate), and daily risk rows are reduced to the
   latest delivery per key; both meet at day grain;
2. the forward target: closing return, next observed morning, raw return,
   division by volatility, winsorising at exact quantiles;
3. rolling features: previous targets (daily lags) and the last tick
   returns and volumes up to the cutoff (intraday lags, across days);
4. liquidity weights, the weighted market series, and a regime per date
   from the hidden Markov models;
5. the inner join of features, weights and targets, with the regime, and
   basis-point scaling.

The marks and latest ticks of each instrument-day and the day-grain values are each read by several
later steps, so they are stored in the shared checkpoint folder: the raw bars are read and shuffled once, and a
lost executor recomputes from there.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickpanel.config import DEFAULT, PanelConfig, flat_table_cols
from tickpanel.operators import bars as ob
from tickpanel.operators import features as of
from tickpanel.operators import regime as orr
from tickpanel.operators import sessions as os_
from tickpanel.operators.joins import broadcast_if_small, with_scalars
from tickpanel.operators.metrics import weighted_r2
from tickpanel.operators.quantiles import clip, clip_bounds
from tickpanel.operators.trees import score_rows
from tickpanel.sources.tables import to_flat
from tickpanel.sources.workspace import cut_lineage, stored

KEY = ["id", "trade_date"]


@dataclass
class DayPanel:
    """Day-grain results of the first pipeline steps."""

    ticks: DataFrame | None  # the latest ticks of each instrument-day, if asked for
    day: DataFrame  # session marks with est_vol and mdv_63, one row per instrument-day with bars
    forward: DataFrame  # closing rows with raw and normalised targets


def day_panel(bars: DataFrame, daily: DataFrame, cfg: PanelConfig = DEFAULT, checkpoint: bool = True, with_ticks: bool = False) -> DayPanel:
    """The day-grain steps. ``with_ticks`` also finds the latest ticks of each day, for the intraday lags."""
    marks = stored(marked_ticks(bars, cfg), "marked-ticks") if with_ticks else os_.session_marks(ob.distinct_bars(bars), cfg.cutoff)
    ticks = marks.select(*KEY, "ticks") if with_ticks else None
    risk = ob.risk_values(daily)
    day = os_.daily_first_values(marks.drop("ticks"), risk)
    if checkpoint:
        day = cut_lineage(day)
    return DayPanel(ticks, day, os_.forward_returns(day))


def marked_ticks(bars: DataFrame, cfg: PanelConfig = DEFAULT) -> DataFrame:
    """Session marks and latest ticks of every instrument-day, in one shuffle of the bars."""
    ticks = ob.tick_values(ob.distinct_bars(bars))
    return ob.tick_days(ticks, *os_.mark_columns(cfg.cutoff), cutoff=cfg.cutoff, n_lags=cfg.intraday_lags)


def clipped_target(forward: DataFrame, cfg: PanelConfig = DEFAULT, bounds: DataFrame | None = None) -> DataFrame:
    """(id, trade_date, target): the forward target winsorised at exact quantiles (or given bounds)."""
    value = "norm_target" if cfg.normalize_by_vol else "raw_target"
    if bounds is None:
        bounds = clip_bounds(forward, value, cfg.clip_low, cfg.clip_high)
    return with_scalars(forward, bounds.select("lo", "hi")).select(*KEY, clip(value, "lo", "hi").alias("target"))


def rolling_features(panel: DayPanel, target: DataFrame, cfg: PanelConfig = DEFAULT) -> DataFrame:
    """(id, trade_date, ret_d, ret_t, vol_t) as fractions, one row per instrument-day in either part."""
    return of.rolling_features(*_lags(panel.ticks, target, cfg), cfg.daily_lags, cfg.intraday_lags)


def _lags(ticks: DataFrame, target: DataFrame, cfg: PanelConfig) -> tuple[DataFrame, DataFrame]:
    daily = of.daily_lags(os_.lagged_target(target), cfg.daily_lags)
    return daily, ob.lags_of_days(ticks, cfg.cutoff, cfg.intraday_lags)


def market_regime(target: DataFrame, weights: DataFrame, models: DataFrame) -> DataFrame:
    """(trade_date, regime): majority state over the models, decoded on the weighted market series."""
    series = of.market_series_from_lagged(os_.lagged_target(target), weights)
    return orr.regime_vote(orr.regime_decode(series, models)).select("trade_date", "regime")


def build_features(
    bars: DataFrame,
    daily: DataFrame,
    models: DataFrame,
    cfg: PanelConfig = DEFAULT,
) -> DataFrame:
    """The feature table in array form, target and return lags in basis points.

    Columns: id, trade_date, ret_d, ret_t, vol_t, regime, sample_weight, target.
    """
    panel = day_panel(bars, daily, cfg, with_ticks=True)
    target = clipped_target(panel.forward, cfg)
    weights = of.sample_weights(panel.day)
    return assemble_table(feature_rows(panel.ticks, weights, target, cfg), market_regime(target, weights, models), cfg)


def feature_rows(ticks: DataFrame, weights: DataFrame, target: DataFrame, cfg: PanelConfig = DEFAULT) -> DataFrame:
    """The rows of the feature table but for the regime, as fractions: days with a weight, a target and any lags."""
    days = target.join(weights, KEY)
    return of.with_lags(days, *_lags(ticks, target, cfg), cfg.daily_lags, cfg.intraday_lags)


def assemble_table(rows: DataFrame, regimes: DataFrame, cfg: PanelConfig = DEFAULT) -> DataFrame:
    """Give each row its date's regime, then scale to basis points."""
    out = rows.join(broadcast_if_small(regimes), "trade_date", "left").select(
        "id", "trade_date", "ret_d", "ret_t", "vol_t", F.col("regime").cast("int"), "sample_weight", "target"
    )
    return of.scale_bps(out, cfg.bps)


def flat_features(arrays: DataFrame, cfg: PanelConfig = DEFAULT) -> DataFrame:
    """Array form -> the 77 stored columns, in order."""
    return to_flat(arrays, cfg.daily_lags, cfg.intraday_lags).select(*flat_table_cols(cfg.daily_lags, cfg.intraday_lags))


def score_features(flat: DataFrame, tree_nodes: DataFrame, cfg: PanelConfig = DEFAULT) -> DataFrame:
    """Add ``score`` (tree ensemble, in basis points) to flat feature rows; regime is read as an integer."""
    from tickpanel.sources.tables import regime_as_int

    f = flat.withColumn("regime", regime_as_int("regime"))
    return score_rows(f, tree_nodes)


def predictions(scored: DataFrame, cfg: PanelConfig = DEFAULT) -> DataFrame:
    """(trade_date, bar_time, id, pred): score divided by the basis-point factor, stamped at the cutoff."""
    return scored.select(
        "trade_date",
        F.lit(cfg.cutoff).alias("bar_time"),
        "id",
        (F.col("score") / F.lit(cfg.bps)).alias("pred"),
    )


def score_report(scored: DataFrame) -> DataFrame:
    """Weighted R² of score against target (both in basis points), with row counts."""
    return weighted_r2(scored, "target", "score", "sample_weight")
