"""Each job equals its reference SQL (DuckDB) on the small tables, including the odd copy."""

from __future__ import annotations

import pytest

from tests.compare import assert_same, assert_same_rows, duck
from tickpanel.plans import jobs
from tickpanel.plans.reference_sql import BY_QUERY

KEYS = {
    "session_marks": ["id", "trade_date"],
    "daily_first_values": ["id", "trade_date"],
    "closing_return": ["id", "trade_date"],
    "next_morning_return": ["id", "trade_date"],
    "raw_forward_return": ["id", "trade_date"],
    "partial_forward_return": ["id", "trade_date"],
    "vol_normalized_target": ["id", "trade_date"],
    "target_clip_bounds": [],
    "forward_target": ["id", "trade_date"],
    "causal_clip_bounds": ["trade_date"],
    "lagged_target": ["id", "trade_date"],
    "daily_lags": ["id", "trade_date"],
    "tick_returns": ["id", "ts"],
    "tick_volumes": ["id", "ts"],
    "volume_corrections": ["id", "ts"],
    "intraday_lags": ["id", "trade_date"],
    "sample_weights": ["id", "trade_date"],
    "load_enriched_bars": ["id", "ts"],
    "cutoff_snapshot": ["id", "trade_date"],
    "market_index_return": ["trade_date"],
    "dedupe_bars": ["id", "trade_date", "bar_time", "file_name"],
    "late_bar_report": ["file_date", "trade_date"],
    "feed_coverage": ["trade_date"],
    "bars_without_risk": ["id", "trade_date"],
    "instrument_activity": ["id"],
    "missing_cutoff_days": ["id", "trade_date"],
    "sessions_without_close": ["id", "trade_date"],
    "daily_key_conflicts": ["trade_date", "id"],
    "id_mismatch_report": ["id"],
    "weight_sum_by_date": ["trade_date"],
    "standardize_fit": ["id", "is_fallback"],
    "standardize_panel": ["id", "trade_date"],
    "walk_forward_standardize": ["id", "trade_date"],
    "feature_null_profile": ["trade_date", "column_name"],
    "standardize_features": ["id", "trade_date"],
    "score_trees": ["id", "trade_date"],
    "weighted_r2": [],
    "r2_by_date": ["trade_date"],
    "r2_by_regime": ["regime"],
    "score_feature_table": ["id", "trade_date"],
    "write_predictions": ["id", "trade_date"],
    "upsert_daily_risk": ["trade_date", "id"],
}

JOB = {name: getattr(jobs, name) for name in KEYS if hasattr(jobs, name)}
JOB["weighted_r2"] = jobs.weighted_r2_job


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(KEYS))
def test_matches_reference(spark, name, folder):
    from tests.conftest import data_dir

    d = data_dir(folder)
    got = JOB[name](spark, d)
    ref = duck(d, BY_QUERY[name])
    assert_same(got, ref, KEYS[name])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["validate_bars", "validate_daily_risk"])
def test_quarantine_matches_reference(spark, name, folder):
    from tests.conftest import data_dir

    d = data_dir(folder)
    assert_same_rows(getattr(jobs, name)(spark, d), duck(d, BY_QUERY[name]))
