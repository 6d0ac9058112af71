"""Sample-weighted R², overall or per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickpanel.functions import is_missing
from tickpanel.operators.joins import with_scalars


def weighted_r2(
    df: DataFrame,
    y: str = "target",
    yhat: str = "score",
    w: str = "sample_weight",
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """``1 - Σw(y-ŷ)² / Σw(y-ȳ)²`` with ȳ the weighted mean, per group.

    A row is used when y, ŷ and w are all present and finite; ``n_used`` and
    ``n_skipped`` count the rows. A zero denominator gives 1 when the
    numerator is also 0 and 0 otherwise; fewer than two rows or a zero
    weight total give null.
    """
    return r2_statistics(df, y, yhat, w, group_cols).select(*group_cols, r2_value().alias("r2"), "n_used", "n_skipped")


def r2_value() -> Column:
    """The weighted R² from the columns of ``r2_statistics``."""
    undefined = (F.col("n_used") < 2) | F.col("weight").isNull() | (F.col("weight") == 0)
    # Rounding in the mean leaves a constant target a tiny denominator, so constancy is told by the extremes.
    constant = (F.col("lowest") == F.col("highest")) | (F.col("ss_tot") == 0)
    return (
        F.when(undefined, F.lit(None).cast("double"))
        .when(constant, F.when(F.col("ss_res") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(1 - F.col("ss_res") / F.col("ss_tot"))
    )


def r2_statistics(df: DataFrame, y: str, yhat: str, w: str, group_cols: Sequence[str] = ()) -> DataFrame:
    """What a weighted R² is made of, per group; ``merged_statistics`` adds up those of several batches.

    Columns: ``n_used``, ``n_skipped``, ``weight``, ``mean`` (weighted), ``lowest`` and ``highest`` (target of rows with weight), ``ss_res`` and
    ``ss_tot``. Two aggregate passes (weighted mean, then the sums of squares) keep the result free of
    cancellation error; group keys are matched null-safely so a null group is a group of its own.
    """
    groups = list(group_cols)
    ok = ~(is_missing(y) | is_missing(yhat) | is_missing(w))
    base = df.select(*groups, F.col(y).alias("_y"), F.col(yhat).alias("_p"), F.col(w).alias("_w"), ok.alias("_ok"))
    weighed = F.when(F.col("_ok") & (F.col("_w") != 0), F.col("_y"))
    first = base.groupBy(*groups).agg(
        F.count_if("_ok").alias("n_used"),
        F.count_if(~F.col("_ok")).alias("n_skipped"),
        F.sum(F.when(F.col("_ok"), F.col("_w"))).alias("weight"),
        F.sum(F.when(F.col("_ok"), F.col("_w") * F.col("_y"))).alias("_swy"),
        F.min(weighed).alias("lowest"),
        F.max(weighed).alias("highest"),
    ).withColumn("mean", F.try_divide(F.col("_swy"), F.col("weight"))).drop("_swy")

    def with_group(left: DataFrame, right: DataFrame, columns: list[str]) -> DataFrame:
        if not groups:
            return with_scalars(left, right.select(*columns))
        named = right.select(*[right[g].alias(f"_g_{g}") for g in groups], *columns)
        return left.join(named, [left[g].eqNullSafe(F.col(f"_g_{g}")) for g in groups], "left").drop(*[f"_g_{g}" for g in groups])

    sums = with_group(base, first, ["mean"]).where("_ok").groupBy(*groups).agg(
        F.sum(F.col("_w") * (F.col("_y") - F.col("_p")) ** 2).alias("ss_res"),
        F.sum(F.col("_w") * (F.col("_y") - F.col("mean")) ** 2).alias("ss_tot"),
    )
    return with_group(first, sums, ["ss_res", "ss_tot"])


def merged_statistics(parts: DataFrame) -> DataFrame:
    """The statistics of all rows, one row, from those of their batches.

    Deviations are moved from each batch's mean to the common one, so no large sums are subtracted from each other.
    """
    mean = parts.agg(F.try_divide(F.sum(F.col("weight") * F.col("mean")), F.sum("weight")).alias("common"))
    moved = F.coalesce("ss_tot", F.lit(0.0)) + F.coalesce(F.col("weight") * (F.col("mean") - F.col("common")) ** 2, F.lit(0.0))
    return with_scalars(parts, mean).agg(
        F.sum("n_used").alias("n_used"), F.sum("n_skipped").alias("n_skipped"), F.sum("weight").alias("weight"), F.first("common").alias("mean"),
        F.min("lowest").alias("lowest"), F.max("highest").alias("highest"), F.sum("ss_res").alias("ss_res"), F.sum(moved).alias("ss_tot"),
    )
