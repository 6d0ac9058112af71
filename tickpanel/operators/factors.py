"""Common factors of a panel: the movements that many instruments share."""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickpanel.functions import is_missing
from tickpanel.operators.joins import broadcast_if_small
from tickpanel.sources.workspace import cut_lineage

# Factors that hold less than this share of all movement are rounding errors.
MIN_SHARE = 1e-9


def common_factors(panel: DataFrame, value: str = "target", n_factors: int = 5) -> DataFrame:
    """(factor, trade_date, loading, share): the strongest factors of ``value``, numbered from 1, with a row for each date that has a value.

    ``panel`` has one row per ``id`` and ``trade_date``; missing values count as 0, and no mean is taken off. Loadings are the right singular vectors
    of the table of instruments by dates, each of length 1 and with its largest entry positive; ``share`` is the factor's part of the sum of squares. There are
    fewer factors if the rest hold no more than ``MIN_SHARE``, and none if all values are 0. The table's rows stay distributed; the driver holds a few numbers per date.
    """
    spark = panel.sparkSession
    known = cut_lineage(panel.where(~is_missing(value)).select("id", "trade_date", F.col(value).cast("double").alias("x")))
    dates = [r[0] for r in known.select("trade_date").distinct().orderBy("trade_date").collect()]
    total = known.agg(F.sum(F.col("x") * F.col("x"))).first()[0]
    if not total:
        return spark.createDataFrame([], "factor int, trade_date date, loading double, share double")
    numbered = spark.createDataFrame(list(enumerate(dates)), "i int, trade_date date")
    series = known.join(broadcast_if_small(numbered), "trade_date").groupBy("id").agg(F.array_sort(F.collect_list(F.struct("i", "x"))).alias("seen"))
    vectors = cut_lineage(series.select(array_to_vector(_with_gaps(F.col("seen"), len(dates))).alias("series")))
    table = RowMatrix(MLUtils.convertVectorColumnsFromML(vectors, "series"))
    found = table.computeSVD(min(n_factors, len(dates)))
    rows = []
    for k, (size, loading) in enumerate(zip(found.s.toArray(), found.V.toArray().T, strict=True), 1):
        share = float(size**2 / total)
        if share > MIN_SHARE:
            # Entries that differ by rounding alone are tied; the earliest of them gives the sign.
            largest = np.argmax(np.abs(loading) >= np.abs(loading).max() * (1 - 1e-9))
            rows += [(k, d, float(x), share) for d, x in zip(dates, loading * np.sign(loading[largest]), strict=True)]
    return spark.createDataFrame(rows, "factor int, trade_date date, loading double, share double")


def _with_gaps(seen, length: int):
    """All ``length`` values of a series from its sorted (i, x) pairs, 0 where there is none."""
    seen = F.concat(seen, F.array(F.struct(F.lit(length).alias("i"), F.lit(0.0).alias("x"))))

    def filled(pair, k):
        before = F.when(k > 0, F.get(seen, k - 1)["i"]).otherwise(-1)
        return F.concat(F.array_repeat(F.lit(0.0), pair["i"] - before - 1), F.array(pair["x"]))

    return F.slice(F.flatten(F.transform(seen, filled)), 1, length)
