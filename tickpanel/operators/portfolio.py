"""What trading on scores would have earned."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickpanel.functions import is_missing
from tickpanel.operators.joins import broadcast_if_small
from tickpanel.sources.workspace import cut_lineage

# Scores of a date that lie closer together than this say nothing about the instruments.
MIN_SPAN = 1e-6


def positions(scores: DataFrame) -> DataFrame:
    """(id, trade_date, position) for each finite score: its distance from the date's mean, scaled so that a date's positions have a total size of 1.

    All positions of a date are 0 if its scores span less than ``MIN_SPAN``.
    """
    held = scores.where(~is_missing("score")).select("id", "trade_date", "score")
    of_date = held.groupBy("trade_date").agg(F.avg("score").alias("mean"), (F.max("score") - F.min("score")).alias("span"))
    off = held.join(broadcast_if_small(of_date), "trade_date").withColumn("off", F.col("score") - F.col("mean"))
    size = off.groupBy("trade_date").agg(F.sum(F.abs("off")).alias("size"))
    position = F.when(F.col("span") < MIN_SPAN, F.lit(0.0)).otherwise(F.col("off") / F.col("size"))
    return off.join(broadcast_if_small(size), "trade_date").select("id", "trade_date", position.alias("position"))


def backtest(scores: DataFrame, returns: DataFrame, cost: float = 0.0005) -> DataFrame:
    """Per date of ``scores``, the result of a portfolio that is moved to that date's ``positions``.

    ``scores`` has ``id``, ``trade_date`` and ``score``, one row per instrument and date; ``returns`` has ``raw_target``, what an instrument earns until
    the next rebalancing. ``cost`` is paid per unit of ``turnover``, which sums all changes of position since the date before, entries and exits included. Held
    instruments without a return earn 0 and count in ``n_unpriced``. ``value`` starts from 1; ``drawdown`` is its distance below its highest point so far.
    """
    scores = cut_lineage(scores.select("id", "trade_date", "score"))
    next_date = F.lead("trade_date").over(Window.orderBy("trade_date"))
    dates = cut_lineage(scores.select("trade_date").distinct().withColumn("next_date", next_date))
    held = cut_lineage(positions(scores))
    priced = held.join(returns.select("id", "trade_date", "raw_target"), ["id", "trade_date"], "left")
    earned = priced.groupBy("trade_date").agg(
        F.count("*").alias("n_held"), F.count_if(is_missing("raw_target")).alias("n_unpriced"),
        F.sum(F.when(is_missing("raw_target"), 0.0).otherwise(F.col("position") * F.col("raw_target"))).alias("gross_return"),
    )
    # Each position is bought on its date and sold on the next; what an instrument buys and sells on one date is netted.
    orders = F.array(F.struct("trade_date", F.col("position").alias("change")), F.struct(F.col("next_date").alias("trade_date"), (-F.col("position")).alias("change")))
    trades = held.join(broadcast_if_small(dates), "trade_date").select("id", F.inline(orders)).where("trade_date is not null")
    turnover = trades.groupBy("trade_date", "id").agg(F.sum("change").alias("change")).groupBy("trade_date").agg(F.sum(F.abs("change")).alias("turnover"))
    daily = dates.select("trade_date").join(earned, "trade_date", "left").join(turnover, "trade_date", "left")
    daily = daily.fillna(0).withColumn("net_return", F.col("gross_return") - F.lit(cost) * F.col("turnover"))
    # One row per date is left, so running results need no more than one task.
    so_far = Window.orderBy("trade_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    valued = daily.withColumn("value", F.product(1 + F.col("net_return")).over(so_far))
    drawdown = 1 - F.col("value") / F.greatest(F.lit(1.0), F.max("value").over(so_far))
    return valued.select("trade_date", "n_held", "n_unpriced", "gross_return", "turnover", "net_return", "value", drawdown.alias("drawdown"))
