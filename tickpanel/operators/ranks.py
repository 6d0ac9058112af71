"""Ranks and distributions over whole groups, without any group in one task.

Equal values are counted first. The counts are then dealt to partitions by ranges of (group, value), so
running totals need only each partition's own rows and what the partitions before it hold of the group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickpanel.config import feature_cols
from tickpanel.functions import is_missing
from tickpanel.sources.workspace import cut_lineage


def counts_below(values: DataFrame, group: str, value: str, counts: Sequence[str]) -> DataFrame:
    """Sum ``counts`` by group and value, and add for each the group's sum over all smaller values as ``<name>_below``."""
    summed = values.groupBy(group, value).agg(*(F.sum(c).alias(c) for c in counts))
    dealt = cut_lineage(summed.repartitionByRange(group, value).withColumn("part", F.spark_partition_id()))
    earlier = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = dealt.groupBy(group, "part").agg(*(F.sum(c).alias(c) for c in counts))
    parts = parts.select(F.col(group).alias("_group"), F.col("part").alias("_part"), *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_{c}") for c in counts))
    before = Window.partitionBy(group, "part").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    within = dealt.withColumns({f"{c}_below": F.coalesce(F.sum(c).over(before), F.lit(0)) for c in counts})
    joined = within.join(parts, (F.col(group) == F.col("_group")) & (F.col("part") == F.col("_part")))
    return joined.select(group, value, *counts, *((F.col(f"{c}_below") + F.col(f"_{c}")).alias(f"{c}_below") for c in counts))


def feature_drift(features: DataFrame, recent_dates: int = 5) -> DataFrame:
    """Per feature, the largest gap between the distributions of the latest dates' values and of all earlier ones.

    Columns: ``feature``, ``ks`` (the two-sample Kolmogorov-Smirnov distance, from 0 to 1; null when a side has no value), ``n_recent`` and
    ``n_earlier``. Missing and infinite values are left out; every other stored value counts.
    """
    names = feature_cols()
    latest = [r[0] for r in features.select("trade_date").distinct().orderBy(F.desc("trade_date")).limit(recent_dates).collect()]
    recent = F.col("trade_date").isin(latest) if latest else F.lit(False)
    pairs = F.array(*(F.struct(F.lit(n).alias("feature"), F.col(n).cast("double").alias("value")) for n in names))
    values = features.select(recent.cast("long").alias("recent"), (~recent).cast("long").alias("earlier"), F.inline(pairs)).where(~is_missing("value"))
    steps = counts_below(values, "feature", "value", ["recent", "earlier"])
    upto = {c: F.col(c) + F.col(f"{c}_below") for c in ("recent", "earlier")}
    sizes = steps.groupBy("feature").agg(F.sum("recent").alias("n_recent"), F.sum("earlier").alias("n_earlier"))
    gap = F.abs(F.try_divide(upto["recent"], F.col("n_recent")) - F.try_divide(upto["earlier"], F.col("n_earlier")))
    found = steps.join(F.broadcast(sizes), "feature").groupBy("feature").agg(F.max(gap).alias("ks"), F.first("n_recent").alias("n_recent"), F.first("n_earlier").alias("n_earlier"))
    every = features.sparkSession.createDataFrame([(n,) for n in names], "feature string")
    return every.join(found, "feature", "left").fillna(0, ["n_recent", "n_earlier"]).select("feature", "ks", "n_recent", "n_earlier")


def mean_ranks(rows: DataFrame, group: str, value: str) -> DataFrame:
    """``group``, ``value`` and the value's ``rank`` within its group from 1 up; equal values share the mean of their ranks."""
    below = counts_below(rows.select(group, value, F.lit(1).alias("n")), group, value, ["n"])
    return below.select(group, value, (F.col("n_below") + (F.col("n") + 1) / 2).alias("rank"))


def signal_by_date(scored: DataFrame, decimals: int = 6) -> DataFrame:
    """Per date, how well scores rank the instruments by their later return.

    ``scored`` has ``trade_date``, ``score`` and ``target``; rows that lack a finite score or target are left out. Scores count as equal if they
    are to ``decimals`` decimals. Columns: ``trade_date``, ``n_used``, ``rank_ic`` (correlation of the two rankings; null with fewer than two
    rows or a constant side) and ``long_short`` (mean target of the top tenth minus that of the bottom tenth; null if these are empty).
    """
    used = scored.where(~is_missing("score") & ~is_missing("target")).select("trade_date", F.round("score", decimals).alias("score"), "target")
    used = cut_lineage(used)
    sizes = used.groupBy("trade_date").agg(F.count("*").alias("n_used"))
    ranked = used.join(sizes, "trade_date")
    for side in ("score", "target"):
        ranked = ranked.join(mean_ranks(used, "trade_date", side).withColumnRenamed("rank", f"{side}_rank"), ["trade_date", side])
    n, rank = F.col("n_used"), F.col("score_rank")
    top = F.avg(F.when(10 * (n + 1 - rank) <= n, F.col("target")))
    bottom = F.avg(F.when(10 * rank <= n, F.col("target")))
    rank_ic = F.try_divide(F.covar_pop("score_rank", "target_rank"), F.stddev_pop("score_rank") * F.stddev_pop("target_rank"))
    return ranked.groupBy("trade_date").agg(
        F.count("*").alias("n_used"), rank_ic.alias("rank_ic"), (top - bottom).alias("long_short")
    )
