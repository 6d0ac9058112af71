"""Compare a Spark result with a DuckDB reference result, row by row on a key."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ("bars", "daily_risk", "feature_rows", "regime_models", "tree_nodes")


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def _key(v) -> str:
    """A key value as text, so that 1, 1.0 and a nullable 1 match, as do None, NaN and NA."""
    if v is None or v is pd.NA or (isinstance(v, float) and math.isnan(v)):
        return "None"
    if hasattr(v, "isoformat"):
        return str(pd.Timestamp(v))
    if isinstance(v, float) and v.is_integer():
        return str(int(v))
    return str(_norm(v))


def _same(a, b, rel=1e-9, abs_=1e-12) -> bool:
    # toPandas turns a null double into NaN, so null and NaN count as the same.
    a, b = _norm(a), _norm(b)
    a = None if a == "NaN" else a
    b = None if b == "NaN" else b
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(pd.Timestamp(a)) == str(pd.Timestamp(b))
    return a == b


def assert_same(spark_df, ref: pd.DataFrame, key: list[str], cols: list[str] | None = None) -> None:
    got = spark_df.toPandas()
    cols = cols or list(got.columns)
    assert list(got.columns) == cols, f"columns {list(got.columns)} != {cols}"
    ref = ref[cols]
    assert len(got) == len(ref), f"row count {len(got)} != reference {len(ref)}"

    def keyed(df):
        out = {}
        for row in df.itertuples(index=False):
            d = dict(zip(df.columns, row))
            k = tuple(_key(d[c]) for c in key)
            assert k not in out, f"duplicate key {k}"
            out[k] = d
        return out

    g, r = keyed(got), keyed(ref)
    assert g.keys() == r.keys(), f"keys differ: {list(g.keys() - r.keys())[:3]} / {list(r.keys() - g.keys())[:3]}"
    bad = []
    for k in g:
        for c in cols:
            if not _same(g[k][c], r[k][c]):
                bad.append((k, c, g[k][c], r[k][c]))
    assert not bad, f"{len(bad)} values differ, e.g. {bad[:3]}"


def assert_same_rows(spark_df, ref: pd.DataFrame) -> None:
    """Equal as multisets of rows (for results without a key, where rows may repeat)."""
    from collections import Counter

    got = spark_df.toPandas()
    cols = list(got.columns)
    assert list(ref.columns) == cols, f"columns {cols} != {list(ref.columns)}"

    def bag(df):
        return Counter(tuple(_key(v) if not isinstance(_norm(v), tuple) else str(_norm(v)) for v in row)
                       for row in df[cols].itertuples(index=False))

    g, r = bag(got), bag(ref)
    assert g == r, f"{sum((g - r).values())} rows only in the job, {sum((r - g).values())} only in SQL"
