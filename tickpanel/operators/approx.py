"""Approximate statistics for monitoring the whole feed cheaply.

All of them are single grouped aggregates with mergeable sketches
(``percentile_approx``, HyperLogLog++) or map-side combined counts, so
their cost is one pass over the input.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickpanel.operators.joins import with_scalars
from tickpanel.operators.quantiles import exact_quantiles

# Relative rank error of percentile_approx is about 1/accuracy.
ACCURACY = 10_000
# Relative standard deviation of the HyperLogLog++ distinct counts.
DISTINCT_RSD = 0.01


def approx_bounds(values: DataFrame, col: str, low: float, high: float, accuracy: int = ACCURACY) -> DataFrame:
    """One row: approximate ``lo``/``hi`` quantiles and the exact count of non-null values.

    The sketch gives the two stored values next to each quantile's rank, and the quantile lies between them.
    """
    n = values.agg(F.count(col)).first()[0]
    ranks = [q * max(n - 1, 0) for q in (low, high)]
    shares = [min(1.0, (math.floor(r) + k + 0.5) / max(n, 1)) for r in ranks for k in (0, 1)]
    found = values.agg(F.percentile_approx(col, F.array(*map(F.lit, shares)), accuracy).alias("_q"))
    v = F.col("_q")
    lo, hi = (v[2 * j] + (r - math.floor(r)) * (v[2 * j + 1] - v[2 * j]) for j, r in enumerate(ranks))
    return found.select(lo.alias("lo"), hi.alias("hi"), F.lit(n).cast("long").alias("n_values"))


def quantiles_by_date(values: DataFrame, col: str) -> DataFrame:
    """Per date with values: their count and their 0.1, 0.5 and 0.9 quantiles.

    A date may have few values, where a sketch's stored values lie too far from the quantile, so these are exact.
    """
    return exact_quantiles(values, col, [0.1, 0.5, 0.9], ["q10", "q50", "q90"], ["trade_date"])


def distinct_ids_by_date(bars: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per trading day, a HyperLogLog++ estimate of the distinct instruments with bars."""
    return bars.groupBy("trade_date").agg(F.approx_count_distinct("id", rsd).cast("long").alias("approx_ids"))


def busiest_ids(bars: DataFrame, share: float = 1.0 / 150) -> DataFrame:
    """Instruments whose row count exceeds ``share`` of all rows, with their counts.

    Counts are exact (a map-side combined count per id), so the reported
    set and counts are well inside any approximation tolerance.
    """
    counts = bars.groupBy("id").agg(F.count(F.lit(1)).alias("approx_rows"))
    total = bars.select(F.count(F.lit(1)).alias("_n"))
    return (
        with_scalars(counts, total)
        .where(F.col("approx_rows") > F.col("_n") * F.lit(share))
        .select("id", F.col("approx_rows").cast("long"))
    )
