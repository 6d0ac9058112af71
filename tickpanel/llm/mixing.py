"""Mix documents of several sources to target weights by weighted fair queueing.

Each source's documents stand in a queue in shuffled order. A document's virtual finish time is
the number of words its queue has served when it is done, divided by the source's target.
Taking documents of all queues in order of finish time keeps every source at its share at
any moment, so the mixture may be cut anywhere; it is cut at the word budget.

Running totals within a queue are taken in slices, so the largest source is spread over as many tasks
as its size asks for.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickpanel.llm.text import word_count
from tickpanel.operators.joins import broadcast_if_small
from tickpanel.sources.workspace import cut_lineage

SLICE_ROWS = 20_000
LEAST_SLICES = 64


def cyclic_weights(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1)) -> DataFrame:
    """Weights for the sources of ``docs`` by code point, null last, repeating: ``source``, ``weight``.

    One task numbers the sources; there is one row for each.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return docs.select("source").distinct().select("source", F.get(F.array(*map(F.lit, weights)), place % len(weights)).alias("weight"))


def plan_mixture(
    docs: DataFrame, weights: DataFrame, budget: float = 1.5, repeats: int = 2, seed: int = 17, keep: list[str] | None = None
) -> DataFrame:
    """Decide how often the mixture takes each document.

    ``docs`` needs ``doc_id``, ``source`` and ``text``; ``weights`` gives each ``source`` (null is a source
    too) a positive ``weight``. The budget is a share of all words. A source's target is its share of the budget by
    weight, but at most ``repeats`` times its size; what that leaves over goes to the others by weight.

    Returns one row per input row: the input's columns (or those that ``keep`` names) in the struct ``row``, ``size`` (words; null or
    blank text: 0), ``source_size``, ``target``, ``copies`` (0 to ``repeats``) and ``finish`` (the virtual time of
    the first copy; each further one comes ``source_size / target`` later). The order within a source depends on
    ``doc_id`` and ``seed`` only, so reruns agree. Repeated rows are taken as documents of their own.
    """
    rows = docs.select(F.struct(keep or docs.columns).alias("row"), "source", "doc_id", word_count(F.col("text")).alias("size"))
    queues, slices, last = _plan(docs, weights, budget, repeats, seed)
    copies = sum((F.when(_finish(k) <= last, 1).otherwise(0) for k in range(repeats)), F.lit(0))
    timed = _timed(_dealt(rows, slices, seed), queues)
    return timed.select("row", "size", "source_size", "target", copies.alias("copies"), _finish(0).alias("finish"))


def mix_sources(docs: DataFrame, weights: DataFrame, budget: float = 1.5, repeats: int = 2, seed: int = 17) -> DataFrame:
    """The mixture itself: rows of ``docs`` in order of virtual finish time, as often as ``plan_mixture`` takes them."""
    planned = plan_mixture(docs, weights, budget, repeats, seed).where("copies > 0")
    taken = planned.withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
    at = F.when(F.col("target") > 0, F.col("finish") + F.col("copy") * F.col("source_size") / F.col("target")).otherwise(0.0)
    return taken.select("row", at.alias("at")).sort("at", "row.doc_id").select("row.*")


def _plan(docs: DataFrame, weights: DataFrame, budget: float, repeats: int, seed: int) -> tuple[DataFrame, int, float]:
    """The start of each slice of each queue, the number of slices, and the finish time at which the mixture ends."""
    narrow = cut_lineage(docs.select("source", "doc_id", word_count(F.col("text")).alias("size")))
    slices = max(LEAST_SLICES, math.ceil(narrow.count() / SLICE_ROWS))
    dealt = _dealt(narrow, slices, seed)
    by_slice = dealt.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    targets = _targets(narrow, weights, budget, repeats)
    queues = cut_lineage(
        by_slice.withColumn("before", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)))
        .alias("q").join(targets.alias("t"), F.expr("q.source <=> t.source"))
        .select(F.col("q.source").alias("queue"), F.col("slice").alias("part"), "before", "source_size", "target")
    )
    # Few enough rows to broadcast up to some billions of documents; a shuffle join would move the texts once more.
    queues = broadcast_if_small(queues)
    return queues, slices, _cut(_timed(dealt, queues), slices, budget, repeats)


def _targets(sizes: DataFrame, weights: DataFrame, budget: float, repeats: int) -> DataFrame:
    """``source``, ``source_size`` and ``target``, over one row per source.

    Sources reach their cap in order of cap / weight. The words per weight that the others get are
    ``(budget - caps before) / (weights from here on)``, which rises until no further source reaches its cap
    and falls from there on.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).alias("s")
    sources = sources.join(weights.alias("w"), F.expr("s.source <=> w.source")).select("s.source", "source_size", "weight")
    everything = Window.partitionBy(F.lit(0))
    order = everything.orderBy(F.expr("source_size / weight"), F.col("source").asc_nulls_last())
    cap = F.col("source_size") * repeats
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (budget * F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0))) / F.sum("weight").over(rest)
    shared = F.max("level").over(everything) * F.col("weight")
    return sources.withColumn("level", level).select("source", "source_size", F.least(shared, cap.cast("double")).alias("target"))


def _dealt(rows: DataFrame, slices: int, seed: int) -> DataFrame:
    """Draw a place in its queue for each row: a slice, and an order within the slice."""
    rows = rows.withColumn("draw", F.xxhash64("doc_id", F.lit(seed)))
    return rows.withColumn("slice", F.pmod("draw", F.lit(slices)))


def _with_queue(rows: DataFrame, queues: DataFrame) -> DataFrame:
    return rows.join(queues, rows["source"].eqNullSafe(queues["queue"]) & (rows["slice"] == queues["part"])).drop("source", "part")


def _timed(rows: DataFrame, queues: DataFrame) -> DataFrame:
    """Add ``served``: the words of the row's queue up to and including it, in the first round."""
    order = Window.partitionBy("queue", "slice").orderBy("draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    return _with_queue(rows, queues).withColumn("served", F.col("before") + F.sum("size").over(order))


def _finish(copy: int) -> Column:
    """The virtual time at which a row is served in the round ``copy``."""
    return F.when(F.col("target") > 0, (F.col("source_size") * copy + F.col("served")) / F.col("target")).otherwise(0.0)


def _cut(timed: DataFrame, slices: int, budget: float, repeats: int) -> float:
    """The latest finish time up to which the mixture stays within the budget."""
    times = timed.select("size", F.explode(F.array(*[_finish(k) for k in range(repeats)])).alias("at"))
    times = times.withColumn("bin", F.floor(F.col("at") * slices * 16))
    total = timed.agg(F.coalesce(F.sum("size"), F.lit(0)) * F.lit(budget)).first()[0]
    bins = times.groupBy("bin").agg(F.sum("size").alias("size"), F.max("at").alias("at"))
    running = F.sum("size").over(Window.orderBy("bin"))
    full = bins.withColumn("upto", running).where(F.col("upto") <= total).agg(F.max("bin"), F.max("upto"), F.max("at")).first()
    bin_, upto, at = (full[0], full[1], full[2]) if full[0] is not None else (-1, 0, 0.0)
    following = times.where(F.col("bin") > bin_).agg(F.min("bin")).first()[0]
    if following is None:
        return at
    running = F.sum("size").over(Window.orderBy("at"))
    last = times.where(F.col("bin") == following).withColumn("upto", running + upto).where(F.col("upto") <= total).agg(F.max("at")).first()[0]
    return at if last is None else last


def mixing_query(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document a mixture of one and a half times the corpus takes."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "source", "text")
    planned = plan_mixture(docs, cyclic_weights(docs), keep=["doc_id"])
    return planned.select("row.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
