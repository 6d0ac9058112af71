"""Batch jobs over a folder of panel tables, one function per published query.

Each job takes a Spark session and the folder holding the tables
(``bars.parquet``, ``daily_risk.parquet``, ``feature_rows.parquet``,
``regime_models.parquet``, ``tree_nodes.parquet``) and returns a DataFrame.
Jobs that write tables write below the session's ``spark.checkpoint.dir``
and return what they wrote, read back.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpanel.config import DEFAULT, feature_cols, lag_cols
from tickpanel.functions import bar_file_date
from tickpanel.operators import approx as oa
from tickpanel.operators import bars as ob
from tickpanel.operators import features as of
from tickpanel.operators import quality as oq
from tickpanel.operators import regime as orr
from tickpanel.operators import sessions as os_
from tickpanel.operators import standardize as ost
from tickpanel.operators.boosting import BoostParams
from tickpanel.operators.joins import broadcast_if_small
from tickpanel.operators.metrics import weighted_r2
from tickpanel.operators.quantiles import clip_bounds, exact_quantiles
from tickpanel.operators import explain, factors, trees
from tickpanel.operators.portfolio import backtest
from tickpanel.operators.ranks import feature_drift, signal_by_date
from tickpanel.operators.revisions import compare_builds
from tickpanel.operators.trees import score_rows
from tickpanel.plans import feature_build as pl
from tickpanel.sources import tables as st
from tickpanel.sources.workspace import cut_lineage

KEY = ["id", "trade_date"]


def _bars(spark: SparkSession, d: str) -> DataFrame:
    return st.spread(st.read_table(spark, d, "bars"))


def _daily(spark: SparkSession, d: str) -> DataFrame:
    return st.read_table(spark, d, "daily_risk")


def _features(spark: SparkSession, d: str) -> DataFrame:
    return st.spread(st.read_table(spark, d, "feature_rows"))


def _panel(spark: SparkSession, d: str) -> pl.DayPanel:
    return pl.day_panel(_bars(spark, d), _daily(spark, d))


# ---------------------------------------------------------------- scans


def scan_bars_by_file_date(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Bar rows of the delivery files dated in [start, end] (default: all), unchanged."""
    return st.scan_bars(st.read_table(spark, tables_dir, "bars"), start, end)


def scan_daily_by_file_date(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Daily risk rows of the delivery files dated in [start, end] (default: all), unchanged."""
    return st.scan_daily(_daily(spark, tables_dir), start, end)


def scan_feature_days(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Stored feature rows with trade_date in [start, end], lags as arrays and regime as an integer."""
    return st.scan_feature_days(_features(spark, tables_dir), start, end)


# ---------------------------------------------------------------- bars and sessions


def load_enriched_bars(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Each distinct bar with its event time and its instrument's latest daily risk values."""
    b = st.scan_bars(st.read_table(spark, tables_dir, "bars"), start, end)
    d = st.scan_daily(_daily(spark, tables_dir), start, end, check=False)
    e = ob.enrich(ob.distinct_bars(b), ob.risk_values(d))
    return e.select("id", "trade_date", "ts", "cum_return_resid", "cum_volume", "est_vol", "mdv_63")


def dedupe_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct bar row once, all six columns unchanged."""
    return _bars(spark, tables_dir).select(*oq.BAR_COLS).distinct()


def cutoff_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bar stamped exactly 15:30 per instrument-day, with its daily risk values."""
    b = _bars(spark, tables_dir)
    e = ob.enrich(ob.distinct_bars(b).where(F.col("micros") == F.lit(ob.cutoff_micros(DEFAULT.cutoff))),
                  ob.risk_values(_daily(spark, tables_dir)))
    return ob.cutoff_snapshot(e)


def regrid_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every instrument-day on the 15-minute grid from 09:45 to 16:00, with the values last known at each time."""
    return ob.regrid(ob.distinct_bars(_bars(spark, tables_dir)))


def session_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last known cumulative return at or before 15:30 and after it, with flags, per instrument-day."""
    clean = ob.distinct_bars(_bars(spark, tables_dir))
    return os_.session_marks(clean).select("id", "trade_date", "pre", "post", "has_pre", "has_post")


def daily_first_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per instrument-day with bars, the estimated volatility and liquidity of its latest daily row."""
    p = pl.day_panel(_bars(spark, tables_dir), _daily(spark, tables_dir), checkpoint=False)
    return p.day.select("id", "trade_date", "est_vol", "mdv_63")


def closing_return(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per instrument-day, the residual return from 15:30 to the last bar of the day."""
    clean = ob.distinct_bars(_bars(spark, tables_dir))
    rows = os_.closing_rows(os_.session_marks(clean))
    return rows.select("id", "trade_date", "close_ret")


def next_morning_return(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per instrument-day with a bar by 15:30, the cumulative return by 15:30 of its next observed day."""
    clean = ob.distinct_bars(_bars(spark, tables_dir))
    return os_.next_morning(os_.session_marks(clean)).select("id", "trade_date", "next_pre")


def raw_forward_return(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per instrument-day, the raw residual return from 15:30 to 15:30 of the next observed day."""
    p = pl.day_panel(_bars(spark, tables_dir), _daily(spark, tables_dir), checkpoint=False)
    return p.forward.select("id", "trade_date", "raw_target")


def partial_forward_return(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw forward return, falling back to the closing return when the morning leg is missing."""
    p = pl.day_panel(_bars(spark, tables_dir), _daily(spark, tables_dir), checkpoint=False)
    return p.forward.select("id", "trade_date", F.col("partial_target").alias("raw_target"), "partial")


def vol_normalized_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per instrument-day, the raw forward return divided by the day's estimated volatility."""
    p = pl.day_panel(_bars(spark, tables_dir), _daily(spark, tables_dir), checkpoint=False)
    return p.forward.select("id", "trade_date", "norm_target")


def target_clip_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact 1% and 99% quantiles of the normalised target over all instrument-days."""
    p = _panel(spark, tables_dir)
    return clip_bounds(p.forward, "norm_target", DEFAULT.clip_low, DEFAULT.clip_high)


def forward_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The normalised forward target winsorised at its exact 1% and 99% quantiles."""
    p = _panel(spark, tables_dir)
    return pl.clipped_target(p.forward)


def forward_target_unscaled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The forward target without the division by volatility, winsorised at its own 1% and 99% quantiles."""
    marks = os_.session_marks(ob.distinct_bars(_bars(spark, tables_dir)))
    day = cut_lineage(marks.withColumn("est_vol", F.lit(None).cast("double")))
    return pl.clipped_target(os_.forward_returns(day), replace(DEFAULT, normalize_by_vol=False))


def causal_clip_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date, exact 1%/99% quantiles of the normalised targets of strictly earlier dates."""
    from tickpanel.operators.quantiles import expanding_quantiles

    p = _panel(spark, tables_dir)
    vals = p.forward.select("trade_date", "norm_target")
    q = expanding_quantiles(vals, "trade_date", "norm_target", [DEFAULT.clip_low, DEFAULT.clip_high], ["lo", "hi"])
    return q.select("trade_date", "lo", "hi", "n_values")


def lagged_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per instrument-day, the previous row's forward target, where it exists."""
    p = _panel(spark, tables_dir)
    return os_.lagged_target(pl.clipped_target(p.forward))


# ---------------------------------------------------------------- tick features


def _ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ob.tick_values(ob.distinct_bars(_bars(spark, tables_dir)))


def tick_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per bar, the return since the previous valid bar of the same day."""
    return _ticks(spark, tables_dir).select("id", "ts", "tick_return")


def tick_volumes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per bar, the volume traded since the previous bar of the same day."""
    return _ticks(spark, tables_dir).select("id", "ts", "tick_volume")


def volume_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars whose cumulative volume fell, for review of feed corrections."""
    return oq.volume_corrections(_ticks(spark, tables_dir))


def intraday_lags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per instrument-day with a 15:30 bar, the last 26 tick returns and volumes up to it, across days."""
    return ob.intraday_lags(_ticks(spark, tables_dir))


def daily_lags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per lagged-target row, the last 20 previous targets that exist, oldest first."""
    p = _panel(spark, tables_dir)
    return of.daily_lags(os_.lagged_target(pl.clipped_target(p.forward)))


def rolling_lag_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per instrument-day, 20 daily lags and 26 intraday return and volume lags, as fractions."""
    p = pl.day_panel(_bars(spark, tables_dir), _daily(spark, tables_dir), with_ticks=True)
    return pl.rolling_features(p, pl.clipped_target(p.forward))


def sample_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per instrument-day with bars, its share of the day's square-root liquidity."""
    p = pl.day_panel(_bars(spark, tables_dir), _daily(spark, tables_dir), checkpoint=False)
    return of.sample_weights(p.day)


# ---------------------------------------------------------------- regimes


def _series(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _panel(spark, tables_dir)
    lagged = os_.lagged_target(pl.clipped_target(p.forward))
    return of.market_series_from_lagged(lagged, of.sample_weights(p.day))


def market_index_return(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date, the liquidity-weighted sum of previous daily targets (the regime models' input)."""
    return _series(spark, tables_dir)


def regime_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most probable state of every date under each pre-trained hidden Markov model (Viterbi)."""
    models = st.read_table(spark, tables_dir, "regime_models")
    return orr.regime_decode(_series(spark, tables_dir), models)


def regime_vote(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date, the majority state over the models and how many models agree."""
    models = st.read_table(spark, tables_dir, "regime_models")
    return orr.regime_vote(orr.regime_decode(_series(spark, tables_dir), models))


def market_regime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date, the market regime label used by the feature table."""
    return regime_vote(spark, tables_dir).select("trade_date", "regime")


def causal_regime_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date, the majority over models of the last state of the best path up to that date."""
    models = st.read_table(spark, tables_dir, "regime_models")
    states = orr.regime_decode(_series(spark, tables_dir), models, causal=True)
    return orr.regime_vote(states).select("trade_date", "regime")


def fit_regime_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Baum-Welch re-estimation of each regime model on the market series, from its stored parameters."""
    models = st.read_table(spark, tables_dir, "regime_models")
    return orr.fit_regime_models(_series(spark, tables_dir), models)


# ---------------------------------------------------------------- scoring


def _scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pl.score_features(_features(spark, tables_dir), st.read_table(spark, tables_dir, "tree_nodes"))


def score_trees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored feature row scored by the tree ensemble, in basis points."""
    return _scored(spark, tables_dir).select("id", "trade_date", "score")


def _scored_for_r2(spark: SparkSession, tables_dir: str) -> DataFrame:
    # R² reads the scores twice (weighted mean, then sums of squares): score once.
    keep = ["trade_date", "regime", "sample_weight", "target"]
    f = _features(spark, tables_dir).withColumn("regime", st.regime_as_int("regime"))
    return cut_lineage(score_rows(f, st.read_table(spark, tables_dir, "tree_nodes"), keep=keep))


def weighted_r2_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample-weighted R² of the tree scores against the stored targets."""
    return weighted_r2(_scored_for_r2(spark, tables_dir))


def r2_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted R² of the tree scores per trading date."""
    return weighted_r2(_scored_for_r2(spark, tables_dir), group_cols=["trade_date"])


def r2_by_regime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted R² of the tree scores within each stored regime (null regime is its own group)."""
    return weighted_r2(_scored_for_r2(spark, tables_dir), group_cols=["regime"])


def signal_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date, the rank correlation of tree scores and targets, and the spread between the best and worst tenth."""
    return signal_by_date(_scored(spark, tables_dir).select("trade_date", "score", "target"))


def feature_reliance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feature, the weighted R² of the tree scores when that feature is missing everywhere."""
    f = _features(spark, tables_dir).withColumn("regime", st.regime_as_int("regime"))
    return trees.feature_reliance(f, st.read_table(spark, tables_dir, "tree_nodes"), feature_cols())


def explain_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored feature row's tree score, split into one contribution per feature."""
    f = _features(spark, tables_dir).withColumn("regime", st.regime_as_int("regime"))
    return explain.explain_scores(f, st.read_table(spark, tables_dir, "tree_nodes"), feature_cols())


def backtest_portfolio(spark: SparkSession, tables_dir: str, cost: float = 0.0005) -> DataFrame:
    """Per date, what a portfolio weighted by tree scores would have earned, after a cost per unit of turnover."""
    return backtest(score_trees(spark, tables_dir), raw_forward_return(spark, tables_dir), cost)


def common_factors(spark: SparkSession, tables_dir: str, n_factors: int = 5) -> DataFrame:
    """The strongest common factors of the forward targets, and the dates on which they acted."""
    return factors.common_factors(forward_target(spark, tables_dir), n_factors=n_factors)


# ---------------------------------------------------------------- stored feature table


def feature_drift_report(spark: SparkSession, tables_dir: str, recent_dates: int = 5) -> DataFrame:
    """Per feature, how far the latest dates' values have moved from the earlier ones."""
    return feature_drift(_features(spark, tables_dir), recent_dates)


def feature_revision_report(spark: SparkSession, tables_dir: str, old_end=None) -> DataFrame:
    """What a build over all files changes against one over the files up to ``old_end`` (default: the sixth-latest file date)."""
    from tickpanel.plans import modes

    if old_end is None:
        dates = _bars(spark, tables_dir).select(bar_file_date("file_name").alias("d")).where("d is not null").distinct()
        old_end = min(r["d"] for r in dates.orderBy(F.desc("d")).limit(6).collect())
    old, new = (pl.flat_features(modes.build_table(spark, tables_dir, end=end)) for end in (old_end, None))
    return compare_builds(old, new)


def feature_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date and value column of the stored table, how many values are missing."""
    return oq.feature_null_profile(_features(spark, tables_dir))


def weight_sum_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date of the stored table, the total stored weight and the count of missing weights."""
    return oq.weight_sum_by_date(_features(spark, tables_dir))


def standardize_fit(spark: SparkSession, tables_dir: str, col: str = "target") -> DataFrame:
    """Per-instrument mean and sample deviation of a stored column, plus the fallback row."""
    return ost.standardize_fit(_features(spark, tables_dir), col)


def standardize_panel(
    spark: SparkSession, tables_dir: str, col: str = "target", fit_range=(None, None), apply_range=(None, None)
) -> DataFrame:
    """Fit per-instrument statistics on one date range and standardise another."""
    f = _features(spark, tables_dir)

    def in_range(df, r):
        s, e = st.parse_day(r[0]), st.parse_day(r[1])
        cond = F.lit(True)
        if s:
            cond = cond & (F.col("trade_date") >= F.lit(s))
        if e:
            cond = cond & (F.col("trade_date") <= F.lit(e))
        return df.where(cond)

    return ost.standardize_panel(in_range(f, fit_range), in_range(f, apply_range), col)


def standardize_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each of the 72 stored lag columns standardised per instrument, other values unchanged."""
    f = _features(spark, tables_dir)
    cols = lag_cols()
    per_id, fallback = ost.fit_stats(f, cols)
    z = ost.apply_stats(f, per_id, fallback, cols)
    return st.to_arrays(z)


def walk_forward_standardize(spark: SparkSession, tables_dir: str, col: str = "target", window: int = 20) -> DataFrame:
    """Standardise each date's values with statistics of the previous 20 table dates only."""
    return ost.walk_forward_standardize(_features(spark, tables_dir), col, window)


def pivot_panel(spark: SparkSession, tables_dir: str, col: str = "target") -> DataFrame:
    """The stored target as a wide table: one row per date, one column per instrument."""
    return ost.pivot_panel(_features(spark, tables_dir).select("id", "trade_date", col), col)


# ---------------------------------------------------------------- feed reports


def validate_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write clean and quarantined bar rows to a table each; returns the quarantine with its reasons."""
    return _validated(spark, "validated-bars", *oq.validate_bars(_bars(spark, tables_dir)))


def validate_daily_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write clean and quarantined daily risk rows to a table each; returns the quarantine with its reasons."""
    return _validated(spark, "validated-daily-risk", *oq.validate_daily_risk(_daily(spark, tables_dir)))


def _validated(spark: SparkSession, name: str, clean: DataFrame, quarantine: DataFrame) -> DataFrame:
    from tickpanel.sources.workspace import run_dir

    folder = run_dir(spark, name)
    clean.write.parquet(f"{folder}/clean")
    quarantine.write.parquet(f"{folder}/quarantine")
    return spark.read.parquet(f"{folder}/quarantine")


def late_bar_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bar rows delivered after their trading day, per delivery date and trading day."""
    return oq.late_bar_report(_bars(spark, tables_dir))


def feed_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trading day, instruments with bars, daily rows, both, and an exact 15:30 bar."""
    return oq.feed_coverage(_bars(spark, tables_dir), _daily(spark, tables_dir))


def daily_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily risk keys delivered as more than one distinct row."""
    return oq.daily_key_conflicts(_daily(spark, tables_dir))


def id_mismatch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily risk ids that only match a bar id after trimming and upper-casing."""
    return oq.id_mismatch_report(_bars(spark, tables_dir), _daily(spark, tables_dir))


def bars_without_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Instrument-days with bars but no daily risk row."""
    return oq.bars_without_risk(_bars(spark, tables_dir), _daily(spark, tables_dir))


def instrument_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per instrument, first and last day, active days, bars and skipped table dates."""
    return oq.instrument_activity(_bars(spark, tables_dir))


def missing_cutoff_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Instrument-days with bars but no bar stamped exactly 15:30."""
    return oq.missing_cutoff_days(_bars(spark, tables_dir))


def sessions_without_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Instrument-days with no bar after 15:30."""
    return oq.sessions_without_close(_bars(spark, tables_dir))


# ---------------------------------------------------------------- approximate statistics


def approx_clip_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 1% and 99% quantiles of the normalised target (rank error 0.1% at most)."""
    p = _panel(spark, tables_dir)
    return oa.approx_bounds(p.forward, "norm_target", DEFAULT.clip_low, DEFAULT.clip_high)


def approx_winsorize_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The normalised target clipped to approximate 1% and 99% quantile bounds."""
    p = _panel(spark, tables_dir)
    bounds = oa.approx_bounds(p.forward, "norm_target", DEFAULT.clip_low, DEFAULT.clip_high)
    return pl.clipped_target(p.forward, bounds=bounds)


def approx_target_quantiles_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date, outer deciles and median of the normalised target across instruments."""
    p = _panel(spark, tables_dir)
    return oa.quantiles_by_date(p.forward, "norm_target")


def approx_distinct_instruments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trading day, an approximate count of distinct instruments with bars."""
    return oa.distinct_ids_by_date(_bars(spark, tables_dir))


def approx_busiest_instruments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Instruments carrying more than about 1/150 of all bar rows, with their row counts."""
    return oa.busiest_ids(_bars(spark, tables_dir))



# ---------------------------------------------------------------- the two modes and their tables


def build_feature_table(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Mode 1 over the files dated in [start, end]: write the feature table, return it as written."""
    from tickpanel.plans import modes
    from tickpanel.sources import sinks
    from tickpanel.sources.workspace import run_dir

    out = run_dir(spark, "feature-table")
    modes.build(spark, tables_dir, out, start, end)
    return sinks.read_feature_days(spark, out)


def replay_daily_builds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature rows as each day's own build would have written them, from the files delivered by that day."""
    from tickpanel.plans.replay import replay_builds

    return replay_builds(_bars(spark, tables_dir), _daily(spark, tables_dir), st.read_table(spark, tables_dir, "regime_models"))


def score_feature_table(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Mode 2 over trade dates [start, end]: score, report weighted R², write and return the predictions."""
    from tickpanel.plans import modes
    from tickpanel.sources import sinks
    from tickpanel.sources.workspace import run_dir

    out = run_dir(spark, "predictions")
    rep = modes.score(spark, f"{tables_dir.rstrip('/')}/feature_rows.parquet",
                      f"{tables_dir.rstrip('/')}/tree_nodes.parquet", out, start, end)
    print(rep)
    return sinks.read_predictions(spark, out)


def write_predictions(spark: SparkSession, tables_dir: str, single_file: bool = False) -> DataFrame:
    """The scoring job's predictions written as CSV with a header, in one file only if asked, and read back."""
    from tickpanel.plans import modes
    from tickpanel.sources import sinks
    from tickpanel.sources.workspace import run_dir

    out = run_dir(spark, "predictions")
    features = st.scan_feature_days(_features(spark, tables_dir))
    preds, rep = modes.score_table(features, st.read_table(spark, tables_dir, "tree_nodes"))
    print(rep)
    sinks.write_predictions(preds, out, single_file)
    return sinks.read_predictions(spark, out)


def build_and_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the feature table from all files and score it without storing it; report weighted R²."""
    from tickpanel.plans import modes

    preds, rep = modes.build_and_score(spark, tables_dir, f"{tables_dir.rstrip('/')}/tree_nodes.parquet")
    print(rep)
    return preds


def upsert_daily_risk(spark: SparkSession, tables_dir: str, files_per_step: int = 16) -> DataFrame:
    """Apply the daily risk files in file-date order to a clean table; return the table."""
    from tickpanel.sources import sinks
    from tickpanel.sources.workspace import run_dir

    out = run_dir(spark, "daily-risk")
    sinks.apply_daily_files(spark, _daily(spark, tables_dir), out, files_per_step)
    return sinks.read_daily_table(spark, out)


def resume_feature_build(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """The feature table built in restartable stages; returns the table once complete."""
    from tickpanel.plans.resume import resume_build
    from tickpanel.sources import sinks
    from tickpanel.sources.workspace import run_dir

    out = run_dir(spark, "feature-table")
    while not resume_build(spark, tables_dir, out, start, end):
        pass
    return sinks.read_feature_days(spark, out)


# ---------------------------------------------------------------- training


def train_return_trees_params(
    spark: SparkSession, tables_dir: str, depth: int = 4, trees: int = 50, learning_rate: float = 0.1, min_child_weight: float = 0.02
) -> DataFrame:
    """As ``train_return_trees``, with chosen parameters; tree 0 is the mean target alone.

    ``min_child_weight`` is the least share of the training weight that a leaf holds.
    """
    params = BoostParams(n_trees=trees, max_depth=depth, learning_rate=learning_rate, min_child_share=min_child_weight, mean_tree=True)
    return train_return_trees(spark, tables_dir, params)


def train_return_trees(spark: SparkSession, tables_dir: str, params: BoostParams = BoostParams()) -> DataFrame:
    """Train a tree ensemble on all but the latest 5 dates, report R², write and return the tree table."""
    from tickpanel.plans import training
    from tickpanel.sources.workspace import run_dir

    nodes, rep = training.train_return_trees(_features(spark, tables_dir), params=params)
    print(rep)
    out = run_dir(spark, "trees")
    nodes.write.parquet(out)
    return spark.read.parquet(out)


def walk_forward_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Out-of-sample scores of every stored row from models retrained on a rolling window of dates."""
    from tickpanel.plans import training

    return training.walk_forward_backtest(_features(spark, tables_dir))
