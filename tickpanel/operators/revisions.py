"""Compare two builds of the feature table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = ["id", "trade_date"]


def differs(a: Column, b: Column, tolerance: float) -> Column:
    """True if only one is null, or if they are further apart than ``tolerance`` times the larger magnitude."""
    far = F.abs(a - b) > F.greatest(F.abs(a), F.abs(b)) * tolerance
    return ~F.when(a.isNull() | b.isNull(), a.isNull() & b.isNull()).otherwise(a.eqNullSafe(b) | ~far)


def compare_builds(old: DataFrame, new: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """The rows that ``new`` adds to ``old``, removes from it or changes: id, trade_date, ``change`` and ``changed_columns``.

    Both have the same columns and at most one row per (id, trade_date). ``changed_columns`` lists the differing columns in
    table order, and is empty for 'added' and 'removed'.
    """
    values = [c for c in new.columns if c not in KEY]

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select(*KEY, F.struct(*(F.col(c).cast("double").alias(c) for c in values)).alias(name))

    both = side(old, "old").join(side(new, "new"), KEY, "full")
    changed = F.array_compact(F.array(*(F.when(differs(F.col("old")[c], F.col("new")[c], tolerance), F.lit(c)) for c in values)))
    matched = F.col("old").isNotNull() & F.col("new").isNotNull()
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(F.size("changed_columns") > 0, "changed")
    listed = both.withColumn("changed_columns", F.when(matched, changed).otherwise(F.array().cast("array<string>")))
    return listed.select(*KEY, change.alias("change"), "changed_columns").where("change is not null")
