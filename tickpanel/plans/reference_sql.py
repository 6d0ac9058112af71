"""Reference SQL for the jobs, for checking them on small tables with DuckDB.

Each constant computes what the job of the same name returns, over views
named after the tables (``bars``, ``daily_risk``, ``feature_rows``,
``tree_nodes``). The SQL is deliberately the plain formulation: whole-day
and whole-instrument windows, exact quantiles and a recursive walk down the
trees, with none of the splitting the Spark jobs do for scale. Tests run
both and compare.
"""

from __future__ import annotations

from tickpanel.config import ret_d_cols, ret_t_cols, vol_t_cols

# 15:30:00 in microseconds since midnight.
_CUT = 55_800_000_000

_MICROS = r"""CASE WHEN regexp_full_match(bar_time, '([01]?[0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])(\.[0-9]{1,6})?') THEN
    (CAST(split_part(bar_time, ':', 1) AS BIGINT) * 3600 + CAST(split_part(bar_time, ':', 2) AS BIGINT) * 60
     + CAST(split_part(split_part(bar_time, ':', 3), '.', 1) AS BIGINT)) * 1000000
    + COALESCE(CAST(rpad(NULLIF(split_part(split_part(bar_time, ':', 3), '.', 2), ''), 6, '0') AS BIGINT), 0) END"""

# Shared steps: distinct bars, latest daily row, session marks, forward target.
_BASE = f"""
b0 AS (
  SELECT id, trade_date, file_name, bar_time,
         CASE WHEN isfinite(cum_return_resid) THEN cum_return_resid END AS c,
         CASE WHEN isfinite(cum_volume) THEN cum_volume END AS v,
         {_MICROS} AS us
  FROM bars
),
cb AS (
  SELECT id, trade_date, us, CAST(trade_date AS TIMESTAMP) + to_microseconds(us) AS ts, c, v
  FROM (SELECT *, row_number() OVER (PARTITION BY id, trade_date, us
                                     ORDER BY coalesce(CASE WHEN regexp_full_match(file_name, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[.]csv')
                                                       THEN try_strptime(file_name, '%Y-%m-%d.csv') END,
                                                       TIMESTAMP '1900-01-01') DESC,
                                              regexp_matches(bar_time, '^[0-9]:') DESC, length(bar_time) DESC) AS rn
        FROM b0 WHERE us IS NOT NULL)
  WHERE rn = 1
),
risk AS (
  SELECT trade_date, id,
         CASE WHEN isfinite(est_vol) THEN est_vol END AS est_vol,
         CASE WHEN isfinite(mdv_63) THEN mdv_63 END AS mdv_63
  FROM (SELECT *, row_number() OVER (PARTITION BY trade_date, id
                                     ORDER BY try_strptime(substr(file_name, 5, 8), '%Y%m%d') DESC, file_name DESC) AS rn
        FROM daily_risk)
  WHERE rn = 1
),
marks AS (
  SELECT id, trade_date,
         arg_max(c, us) FILTER (WHERE us <= {_CUT} AND c IS NOT NULL) AS pre,
         arg_max(c, us) FILTER (WHERE us > {_CUT} AND c IS NOT NULL) AS post,
         bool_or(us <= {_CUT}) AS has_pre,
         bool_or(us > {_CUT}) AS has_post
  FROM cb GROUP BY id, trade_date
),
day AS (SELECT m.*, r.est_vol, r.mdv_63 FROM marks m LEFT JOIN risk r USING (id, trade_date)),
nm AS (SELECT *, lead(pre) OVER (PARTITION BY id ORDER BY trade_date) AS next_pre FROM day WHERE has_pre),
closing AS (
  SELECT *, (1 + coalesce(post, pre)) / NULLIF(1 + pre, 0) - 1 AS close_ret
  FROM nm WHERE has_post AND pre IS NOT NULL
),
fwd AS (
  SELECT *, (1 + close_ret) * (1 + next_pre) - 1 AS raw_target,
         ((1 + close_ret) * (1 + next_pre) - 1) / NULLIF(est_vol, 0) AS norm_target
  FROM closing
),
bounds AS (
  SELECT quantile_cont(norm_target, 0.01) AS lo, quantile_cont(norm_target, 0.99) AS hi,
         count(norm_target) AS n_values
  FROM fwd
),
target AS (
  SELECT id, trade_date,
         CASE WHEN norm_target IS NOT NULL THEN least(greatest(norm_target, lo), hi) END AS target
  FROM fwd CROSS JOIN bounds
),
lagged AS (
  SELECT * FROM (SELECT id, trade_date, lag(target) OVER (PARTITION BY id ORDER BY trade_date) AS prev_target FROM target)
  WHERE prev_target IS NOT NULL
),
tv AS (
  SELECT *,
         last_value(c IGNORE NULLS) OVER (PARTITION BY id, trade_date ORDER BY us
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS lv,
         lag(v) OVER (PARTITION BY id, trade_date ORDER BY us) AS pv
  FROM cb
),
ticks AS (
  SELECT id, trade_date, us, ts, v AS cum_volume, pv AS prev_cum_volume,
         CASE WHEN lv IS NULL THEN c ELSE (1 + coalesce(c, lv)) / NULLIF(1 + lv, 0) - 1 END AS tick_return,
         coalesce(v - pv, v) AS tick_volume
  FROM tv
),
sw AS (SELECT id, trade_date, CASE WHEN mdv_63 >= 0 THEN sqrt(mdv_63) END AS s FROM day),
weights AS (
  SELECT id, trade_date, s / NULLIF(sum(s) OVER (PARTITION BY trade_date), 0) AS sample_weight FROM sw
)"""


def _with(extra: str = "") -> str:
    return "WITH " + _BASE + ("," + extra if extra else "") + "\n"


_INTRADAY_COLS = ",\n  ".join(
    [
        f"{'tick_return' if k == 1 else f'lag(tick_return, {k - 1}) OVER w'} AS {n}"
        for k, n in zip(range(26, 0, -1), ret_t_cols(26))
    ]
    + [
        f"{'tick_volume' if k == 1 else f'lag(tick_volume, {k - 1}) OVER w'} AS {n}"
        for k, n in zip(range(26, 0, -1), vol_t_cols(26))
    ]
)

_INTRADAY = f"""
intraday AS (
  SELECT * EXCLUDE (us) FROM (
    SELECT id, trade_date, us,
  {_INTRADAY_COLS}
    FROM ticks WINDOW w AS (PARTITION BY id ORDER BY ts))
  WHERE us = {_CUT}
)"""

_DAILY_COLS = ",\n  ".join(
    f"{'prev_target' if k == 1 else f'lag(prev_target, {k - 1}) OVER w'} AS {n}"
    for k, n in zip(range(20, 0, -1), ret_d_cols(20))
)

_DAILY = f"""
dlags AS (
  SELECT id, trade_date,
  {_DAILY_COLS}
  FROM lagged WINDOW w AS (PARTITION BY id ORDER BY trade_date)
)"""

SESSION_MARKS_SQL = _with() + "SELECT id, trade_date, pre, post, has_pre, has_post FROM marks"
DAILY_FIRST_VALUES_SQL = _with() + "SELECT id, trade_date, est_vol, mdv_63 FROM day"
CLOSING_RETURN_SQL = _with() + "SELECT id, trade_date, close_ret FROM closing"
NEXT_MORNING_RETURN_SQL = _with() + "SELECT id, trade_date, next_pre FROM nm"
RAW_FORWARD_RETURN_SQL = _with() + "SELECT id, trade_date, raw_target FROM fwd"
PARTIAL_FORWARD_RETURN_SQL = _with() + (
    "SELECT id, trade_date, CASE WHEN next_pre IS NULL THEN close_ret ELSE raw_target END AS raw_target, "
    "next_pre IS NULL AS partial FROM fwd"
)
VOL_NORMALIZED_TARGET_SQL = _with() + "SELECT id, trade_date, norm_target FROM fwd"
TARGET_CLIP_BOUNDS_SQL = _with() + "SELECT lo, hi, n_values FROM bounds"
FORWARD_TARGET_SQL = _with() + "SELECT id, trade_date, target FROM target"
CAUSAL_CLIP_BOUNDS_SQL = _with() + """SELECT d.trade_date,
  (SELECT quantile_cont(norm_target, 0.01) FROM fwd f WHERE f.trade_date < d.trade_date) AS lo,
  (SELECT quantile_cont(norm_target, 0.99) FROM fwd f WHERE f.trade_date < d.trade_date) AS hi,
  (SELECT count(norm_target) FROM fwd f WHERE f.trade_date < d.trade_date) AS n_values
FROM (SELECT DISTINCT trade_date FROM fwd) d"""
LAGGED_TARGET_SQL = _with() + "SELECT id, trade_date, prev_target FROM lagged"
DAILY_LAGS_SQL = _with(_DAILY) + "SELECT * FROM dlags"
TICK_RETURNS_SQL = _with() + "SELECT id, ts, tick_return FROM ticks"
TICK_VOLUMES_SQL = _with() + "SELECT id, ts, tick_volume FROM ticks"
TICK_VALUES_SQL = _with() + "SELECT id, ts, tick_return, tick_volume FROM ticks"
FORWARD_RETURNS_SQL = _with() + "SELECT id, trade_date, raw_target, norm_target FROM fwd"
VOLUME_CORRECTIONS_SQL = _with() + (
    "SELECT id, ts, cum_volume, prev_cum_volume, tick_volume AS decrease FROM ticks "
    "WHERE prev_cum_volume IS NOT NULL AND tick_volume < 0"
)
INTRADAY_LAGS_SQL = _with(_INTRADAY) + "SELECT * FROM intraday"
SAMPLE_WEIGHTS_SQL = _with() + "SELECT id, trade_date, sample_weight FROM weights"
LOAD_ENRICHED_BARS_SQL = _with() + (
    "SELECT b.id, b.trade_date, b.ts, b.c AS cum_return_resid, b.v AS cum_volume, r.est_vol, r.mdv_63 "
    "FROM cb b LEFT JOIN risk r USING (id, trade_date)"
)
CUTOFF_SNAPSHOT_SQL = _with() + (
    "SELECT b.id, b.trade_date, b.c AS cum_return_resid, b.v AS cum_volume, r.est_vol, r.mdv_63 "
    f"FROM cb b LEFT JOIN risk r USING (id, trade_date) WHERE b.us = {_CUT}"
)
MARKET_INDEX_RETURN_SQL = _with(
    _INTRADAY
    + """,
keys AS (
  SELECT id, trade_date FROM lagged UNION SELECT id, trade_date FROM intraday
  UNION SELECT id, trade_date FROM weights
)"""
) + (
    "SELECT k.trade_date, coalesce(sum(w.sample_weight * l.prev_target), 0) AS market_return "
    "FROM keys k LEFT JOIN lagged l USING (id, trade_date) LEFT JOIN weights w USING (id, trade_date) "
    "GROUP BY k.trade_date"
)

_DB = r"""
db AS (SELECT DISTINCT trade_date, bar_time, id, cum_return_resid, cum_volume, file_name FROM bars),
dbu AS (SELECT *, """ + _MICROS + """ AS us FROM db)"""

DEDUPE_BARS_SQL = "WITH " + _DB + "\nSELECT trade_date, bar_time, id, cum_return_resid, cum_volume, file_name FROM db"
LATE_BAR_REPORT_SQL = "WITH " + _DB + """
SELECT strptime(substr(file_name, 1, 10), '%Y-%m-%d')::DATE AS file_date, trade_date,
       count(*) AS n_rows, count(DISTINCT id) AS n_ids
FROM db WHERE strptime(substr(file_name, 1, 10), '%Y-%m-%d')::DATE > trade_date
GROUP BY 1, 2"""
FEED_COVERAGE_SQL = "WITH " + _DB + f""",
bi AS (SELECT trade_date, id, count(*) AS nb, bool_or(us = {_CUT}) AS cut FROM dbu GROUP BY 1, 2),
di AS (SELECT DISTINCT trade_date, id FROM daily_risk),
j AS (SELECT coalesce(bi.trade_date, di.trade_date) AS trade_date, bi.id IS NOT NULL AS has_bar,
             di.id IS NOT NULL AS has_daily, coalesce(bi.cut, false) AS cut, coalesce(bi.nb, 0) AS nb
      FROM bi FULL JOIN di ON bi.trade_date = di.trade_date AND bi.id = di.id)
SELECT trade_date, sum(nb)::BIGINT AS n_bars, count(*) FILTER (WHERE has_bar) AS bar_ids,
       count(*) FILTER (WHERE has_daily) AS daily_ids, count(*) FILTER (WHERE has_bar AND has_daily) AS both_ids,
       count(*) FILTER (WHERE cut) AS cutoff_ids
FROM j GROUP BY trade_date"""
BARS_WITHOUT_RISK_SQL = "WITH " + _DB + """
SELECT id, trade_date, count(*) AS n_bars FROM db
WHERE NOT EXISTS (SELECT 1 FROM daily_risk d WHERE d.id = db.id AND d.trade_date = db.trade_date)
GROUP BY id, trade_date"""
INSTRUMENT_ACTIVITY_SQL = "WITH " + _DB + """,
dates AS (SELECT DISTINCT trade_date FROM db),
per AS (SELECT id, min(trade_date) AS first_date, max(trade_date) AS last_date,
               count(DISTINCT trade_date) AS n_days, count(*) AS n_bars FROM db GROUP BY id)
SELECT id, first_date, last_date, n_days, n_bars,
       (SELECT count(*) FROM dates WHERE trade_date BETWEEN first_date AND last_date) - n_days AS n_missing_days
FROM per"""
MISSING_CUTOFF_DAYS_SQL = "WITH " + _DB + f"""
SELECT id, trade_date, count(*) AS n_bars,
       max(CAST(trade_date AS TIMESTAMP) + to_microseconds(us)) FILTER (WHERE us < {_CUT}) AS last_before,
       min(CAST(trade_date AS TIMESTAMP) + to_microseconds(us)) FILTER (WHERE us > {_CUT}) AS first_after
FROM dbu GROUP BY id, trade_date HAVING NOT bool_or(us = {_CUT})"""
SESSIONS_WITHOUT_CLOSE_SQL = "WITH " + _DB + f"""
SELECT id, trade_date, count(*) AS n_bars, max(CAST(trade_date AS TIMESTAMP) + to_microseconds(us)) AS last_ts
FROM dbu GROUP BY id, trade_date HAVING NOT bool_or(us > {_CUT})"""
DAILY_KEY_CONFLICTS_SQL = """
WITH d AS (SELECT DISTINCT trade_date, id, est_vol, mdv_63, sector, file_name FROM daily_risk)
SELECT trade_date, id, count(*) AS n_versions, list_sort(list(DISTINCT file_name)) AS files
FROM d GROUP BY trade_date, id HAVING count(*) >= 2"""
ID_MISMATCH_REPORT_SQL = r"""
WITH bi AS (SELECT DISTINCT id FROM bars),
     di AS (SELECT id, count(*) AS n_rows FROM daily_risk GROUP BY id)
SELECT di.id, bi.id AS matched_id, di.n_rows
FROM di JOIN bi ON upper(regexp_replace(di.id, '^\s+|\s+$', '', 'g')) = bi.id
WHERE di.id NOT IN (SELECT id FROM bi)"""
WEIGHT_SUM_BY_DATE_SQL = """
SELECT trade_date, count(*) AS n_rows,
       count(*) FILTER (WHERE sample_weight IS NULL OR NOT isfinite(sample_weight)) AS n_null,
       coalesce(sum(sample_weight) FILTER (WHERE isfinite(sample_weight)), 0) AS weight_sum
FROM feature_rows GROUP BY trade_date"""
STANDARDIZE_FIT_SQL = """
WITH v AS (SELECT id, CASE WHEN isfinite(target) THEN target END AS x FROM feature_rows),
     per AS (SELECT id, avg(x) AS mean, stddev_samp(x) AS std, count(x) AS n_values FROM v GROUP BY id)
SELECT id, false AS is_fallback, mean, std, n_values FROM per
UNION ALL
SELECT NULL, true, avg(mean), avg(std), count(*) FROM per"""
STANDARDIZE_PANEL_SQL = """
WITH v AS (SELECT id, trade_date, CASE WHEN isfinite(target) THEN target END AS x FROM feature_rows),
     per AS (SELECT id, avg(x) AS mean, stddev_samp(x) AS std FROM v GROUP BY id),
     fb AS (SELECT avg(mean) AS fm, avg(std) AS fs FROM per)
SELECT v.id, v.trade_date, v.x AS value,
       CASE WHEN per.id IS NOT NULL AND per.std IS NOT NULL THEN (v.x - per.mean) / NULLIF(per.std, 0)
            WHEN per.id IS NOT NULL THEN v.x
            ELSE (v.x - fb.fm) / NULLIF(fb.fs, 0) END AS z
FROM v LEFT JOIN per USING (id) CROSS JOIN fb"""

VALIDATE_BARS_SQL = r"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY trade_date, bar_time, id, cum_return_resid, cum_volume, file_name) AS k
           FROM bars),
c AS (SELECT *, list_sort(list_filter([
        CASE WHEN NOT coalesce(regexp_full_match(bar_time, '([01]?[0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])(\.[0-9]{1,6})?'), false)
             THEN 'bad_time' END,
        CASE WHEN NOT coalesce(regexp_full_match(file_name, '[0-9]{4}-[0-9]{2}-[0-9]{2}\.csv'), false)
                  OR try_strptime(file_name, '%Y-%m-%d.csv') IS NULL THEN 'bad_file' END,
        CASE WHEN (cum_return_resid IS NOT NULL AND NOT isfinite(cum_return_resid))
                  OR (cum_volume IS NOT NULL AND NOT isfinite(cum_volume)) THEN 'not_finite' END,
        CASE WHEN k > 1 THEN 'repeat' END], lambda x: x IS NOT NULL)) AS reasons
      FROM r)
SELECT trade_date, bar_time, id, cum_return_resid, cum_volume, file_name, reasons FROM c WHERE len(reasons) > 0"""
VALIDATE_DAILY_RISK_SQL = r"""
WITH d AS (SELECT *, CASE WHEN regexp_full_match(file_name, '.{4}[0-9]{8}\.csv')
                          THEN try_strptime(substr(file_name, 5, 8), '%Y%m%d') END AS fd FROM daily_risk),
latest AS (SELECT trade_date, id, max(fd) AS lf FROM d GROUP BY trade_date, id),
r AS (SELECT d.*, latest.lf, row_number() OVER (PARTITION BY d.trade_date, d.id, est_vol, mdv_63, sector, file_name) AS k
      FROM d JOIN latest ON d.trade_date = latest.trade_date AND d.id = latest.id),
c AS (SELECT *, list_sort(list_filter([
        CASE WHEN fd IS NULL THEN 'bad_file' END,
        CASE WHEN (est_vol IS NOT NULL AND NOT isfinite(est_vol)) OR (mdv_63 IS NOT NULL AND NOT isfinite(mdv_63))
             THEN 'not_finite' END,
        CASE WHEN est_vol = 0 THEN 'zero_vol' END,
        CASE WHEN mdv_63 < 0 THEN 'negative_mdv' END,
        CASE WHEN regexp_matches(id, '^\s|\s$') THEN 'id_space' END,
        CASE WHEN fd < lf THEN 'revised' END,
        CASE WHEN k > 1 THEN 'repeat' END], lambda x: x IS NOT NULL)) AS reasons
      FROM r)
SELECT trade_date, id, est_vol, mdv_63, sector, file_name, reasons FROM c WHERE len(reasons) > 0"""
FEATURE_NULL_PROFILE_SQL = """
WITH f AS (SELECT * EXCLUDE (id) FROM feature_rows),
long AS (SELECT * FROM f UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (trade_date)))))
SELECT trade_date, column_name, count(*) AS n_rows, count(*) FILTER (WHERE v IS NULL OR isnan(v)) AS n_missing
FROM long GROUP BY trade_date, column_name"""
WALK_FORWARD_STANDARDIZE_SQL = """
WITH v AS (SELECT id, trade_date, CASE WHEN isfinite(target) THEN target END AS x FROM feature_rows),
dates AS (SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS di FROM (SELECT DISTINCT trade_date FROM v)),
vd AS (SELECT v.*, dates.di FROM v JOIN dates USING (trade_date)),
fit AS (SELECT t.trade_date AS fit_for, s.id, avg(s.x) AS mean, stddev_samp(s.x) AS std
        FROM dates t JOIN vd s ON s.di >= t.di - 20 AND s.di < t.di GROUP BY t.trade_date, s.id),
fb AS (SELECT fit_for, avg(mean) AS fm, avg(std) AS fs FROM fit GROUP BY fit_for)
SELECT v.id, v.trade_date, v.x AS value,
       CASE WHEN f.id IS NOT NULL AND f.std IS NOT NULL THEN (v.x - f.mean) / NULLIF(f.std, 0)
            WHEN f.id IS NOT NULL THEN v.x
            ELSE (v.x - fb.fm) / NULLIF(fb.fs, 0) END AS z
FROM v LEFT JOIN fit f ON f.fit_for = v.trade_date AND f.id = v.id
LEFT JOIN fb ON fb.fit_for = v.trade_date"""


def _standardize_features_sql() -> str:
    cols = ret_d_cols(20) + ret_t_cols(26) + vol_t_cols(26)
    clean = ", ".join(f"CASE WHEN isfinite({c}) THEN {c} END AS {c}" for c in cols)
    stats = ", ".join(f"avg({c}) AS m_{c}, stddev_samp({c}) AS s_{c}" for c in cols)

    def z(c: str) -> str:
        return f"CASE WHEN s_{c} IS NOT NULL THEN ({c} - m_{c}) / NULLIF(s_{c}, 0) ELSE {c} END"

    def arr(names: list[str]) -> str:
        return "[" + ", ".join(z(c) for c in names) + "]"

    return f"""
WITH v AS (SELECT id, trade_date, {clean}, regime, sample_weight, target FROM feature_rows),
per AS (SELECT id, {stats} FROM v GROUP BY id)
SELECT id, trade_date, {arr(ret_d_cols(20))} AS ret_d, {arr(ret_t_cols(26))} AS ret_t,
       {arr(vol_t_cols(26))} AS vol_t,
       CASE WHEN NOT isnan(regime) THEN CAST(regime AS INTEGER) END AS regime, sample_weight, target
FROM v JOIN per USING (id)"""


# Every id is seen by a fit over all rows, so only the first two cases occur.
STANDARDIZE_FEATURES_SQL = _standardize_features_sql()

_SCORES = """
fr AS (SELECT * FROM feature_rows),
fv AS (SELECT * FROM fr UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (id, trade_date))))),
walk(id, trade_date, tree_id, node_id) AS (
  SELECT fr.id, fr.trade_date, t.tree_id, 0 FROM fr CROSS JOIN (SELECT DISTINCT tree_id FROM tree_nodes) t
  UNION ALL
  SELECT w.id, w.trade_date, w.tree_id,
         CASE WHEN fv.x IS NULL OR isnan(fv.x) THEN (CASE WHEN n.missing_left THEN n.left_child ELSE n.right_child END)
              WHEN n.categories IS NOT NULL THEN
                   (CASE WHEN list_contains(n.categories, CAST(trunc(fv.x) AS INTEGER)) THEN n.left_child ELSE n.right_child END)
              WHEN fv.x <= n.threshold THEN n.left_child ELSE n.right_child END
  FROM walk w JOIN tree_nodes n ON n.tree_id = w.tree_id AND n.node_id = w.node_id
  LEFT JOIN fv ON fv.id = w.id AND fv.trade_date = w.trade_date AND fv.feature = n.feature
  WHERE n.feature IS NOT NULL
),
scores AS (
  SELECT w.id, w.trade_date, sum(n.value) AS score
  FROM walk w JOIN tree_nodes n ON n.tree_id = w.tree_id AND n.node_id = w.node_id
  WHERE n.feature IS NULL GROUP BY w.id, w.trade_date
),
scored AS (
  SELECT f.id, f.trade_date, f.target, f.sample_weight, coalesce(s.score, 0.0) AS score,
         CASE WHEN isnan(f.regime) THEN NULL ELSE CAST(f.regime AS INTEGER) END AS regime,
         f.target IS NOT NULL AND isfinite(f.target) AND isfinite(coalesce(s.score, 0.0))
         AND f.sample_weight IS NOT NULL AND isfinite(f.sample_weight) AS ok
  FROM feature_rows f LEFT JOIN scores s USING (id, trade_date)
)"""


def _r2(group: str = "") -> str:
    """Weighted R² of the scores, overall or per ``group`` (a null group is a group of its own)."""
    sel = f"{group}, " if group else ""
    by = f"GROUP BY {group}" if group else ""
    on_m = f"ON scored.{group} IS NOT DISTINCT FROM m.{group}" if group else "ON true"
    on_s = f"ON m.{group} IS NOT DISTINCT FROM s.{group}" if group else "ON true"
    out = f"m.{group}, " if group else ""
    return f"""WITH RECURSIVE {_SCORES},
m AS (SELECT {sel}sum(sample_weight * target) FILTER (WHERE ok) / NULLIF(sum(sample_weight) FILTER (WHERE ok), 0) AS ybar,
             sum(sample_weight) FILTER (WHERE ok) AS sw, count(*) FILTER (WHERE ok) AS n_used,
             count(*) FILTER (WHERE NOT ok) AS n_skipped
      FROM scored {by}),
s AS (SELECT {"scored." + group + ", " if group else ""}sum(sample_weight * (target - score) ^ 2) AS ss_res,
             sum(sample_weight * (target - ybar) ^ 2) AS ss_tot
      FROM scored JOIN m {on_m} WHERE ok {by.replace("BY ", "BY scored.") if group else ""})
SELECT {out}CASE WHEN n_used < 2 OR sw IS NULL OR sw = 0 THEN NULL
            WHEN ss_tot = 0 THEN (CASE WHEN ss_res = 0 THEN 1.0 ELSE 0.0 END)
            ELSE 1 - ss_res / ss_tot END AS r2, n_used, n_skipped
FROM m LEFT JOIN s {on_s}"""


SCORE_TREES_SQL = f"WITH RECURSIVE {_SCORES}\nSELECT id, trade_date, score FROM scored"
WEIGHTED_R2_SQL = _r2()
R2_BY_DATE_SQL = _r2("trade_date")
R2_BY_REGIME_SQL = _r2("regime")

SCORE_FEATURE_TABLE_SQL = (
    f"WITH RECURSIVE {_SCORES}\nSELECT trade_date, '15:30:00' AS bar_time, id, score / 1e4 AS pred FROM scored"
)
UPSERT_DAILY_RISK_SQL = """
SELECT trade_date, id, est_vol, mdv_63, sector, file_name
FROM (SELECT *, row_number() OVER (PARTITION BY trade_date, id
                                   ORDER BY try_strptime(substr(file_name, 5, 8), '%Y%m%d') DESC, file_name DESC) AS rn
      FROM daily_risk)
WHERE rn = 1"""

# Query name -> reference SQL.
BY_QUERY = {
    "session_marks": SESSION_MARKS_SQL,
    "daily_first_values": DAILY_FIRST_VALUES_SQL,
    "closing_return": CLOSING_RETURN_SQL,
    "next_morning_return": NEXT_MORNING_RETURN_SQL,
    "raw_forward_return": RAW_FORWARD_RETURN_SQL,
    "partial_forward_return": PARTIAL_FORWARD_RETURN_SQL,
    "vol_normalized_target": VOL_NORMALIZED_TARGET_SQL,
    "target_clip_bounds": TARGET_CLIP_BOUNDS_SQL,
    "forward_target": FORWARD_TARGET_SQL,
    "causal_clip_bounds": CAUSAL_CLIP_BOUNDS_SQL,
    "lagged_target": LAGGED_TARGET_SQL,
    "daily_lags": DAILY_LAGS_SQL,
    "tick_returns": TICK_RETURNS_SQL,
    "tick_volumes": TICK_VOLUMES_SQL,
    "volume_corrections": VOLUME_CORRECTIONS_SQL,
    "intraday_lags": INTRADAY_LAGS_SQL,
    "sample_weights": SAMPLE_WEIGHTS_SQL,
    "load_enriched_bars": LOAD_ENRICHED_BARS_SQL,
    "cutoff_snapshot": CUTOFF_SNAPSHOT_SQL,
    "market_index_return": MARKET_INDEX_RETURN_SQL,
    "dedupe_bars": DEDUPE_BARS_SQL,
    "late_bar_report": LATE_BAR_REPORT_SQL,
    "feed_coverage": FEED_COVERAGE_SQL,
    "bars_without_risk": BARS_WITHOUT_RISK_SQL,
    "instrument_activity": INSTRUMENT_ACTIVITY_SQL,
    "missing_cutoff_days": MISSING_CUTOFF_DAYS_SQL,
    "sessions_without_close": SESSIONS_WITHOUT_CLOSE_SQL,
    "daily_key_conflicts": DAILY_KEY_CONFLICTS_SQL,
    "id_mismatch_report": ID_MISMATCH_REPORT_SQL,
    "weight_sum_by_date": WEIGHT_SUM_BY_DATE_SQL,
    "standardize_fit": STANDARDIZE_FIT_SQL,
    "standardize_panel": STANDARDIZE_PANEL_SQL,
    "walk_forward_standardize": WALK_FORWARD_STANDARDIZE_SQL,
    "feature_null_profile": FEATURE_NULL_PROFILE_SQL,
    "validate_bars": VALIDATE_BARS_SQL,
    "validate_daily_risk": VALIDATE_DAILY_RISK_SQL,
    "standardize_features": STANDARDIZE_FEATURES_SQL,
    "score_trees": SCORE_TREES_SQL,
    "weighted_r2": WEIGHTED_R2_SQL,
    "r2_by_date": R2_BY_DATE_SQL,
    "r2_by_regime": R2_BY_REGIME_SQL,
    "score_feature_table": SCORE_FEATURE_TABLE_SQL,
    "write_predictions": SCORE_FEATURE_TABLE_SQL,
    "upsert_daily_risk": UPSERT_DAILY_RISK_SQL,
}
