"""Near-duplicate embeddings: all pairs above a cosine threshold, found by traversing two cover trees at once.

Vectors are put on the unit sphere, where a cosine threshold is a distance. A cover tree holds them in nested balls
whose radii halve from level to level. Two balls whose centres lie too far apart for their radii are skipped with all
they hold; two that lie so close that every pair must qualify are counted without looking further; only what remains
is compared vector by vector.

Equal vectors are one vector with a weight. A label's vectors are dealt to blocks of bounded size, and each pair of blocks is
one group of work, so every pair of vectors meets exactly once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpanel.llm.components import connected_components
from tickpanel.sources.workspace import run_dir

BLOCK_VECTORS = 4096
LEAF_VECTORS = 32
#: Keeps rounding from pruning or accepting a pair that the comparison itself would decide otherwise.
SLACK = 1e-9


@dataclass
class Ball:
    """Vectors ``members`` within ``radius`` of vector ``centre``; a leaf has no ``parts``."""

    centre: int
    radius: float
    members: np.ndarray
    parts: list[Ball]


def cover_tree(x: np.ndarray, members: np.ndarray, reach: float = 2.0) -> Ball:
    """Cover ``members`` (rows of ``x`` within ``reach`` of the first one) by balls of half the reach, and so on down."""
    apart = _distance(x[members] @ x[members[0]])
    ball = Ball(int(members[0]), float(apart.max()), members, [])
    if len(members) > LEAF_VECTORS and ball.radius > SLACK:
        while reach / 2 >= ball.radius:
            reach /= 2
        rest = members
        while len(rest):
            near = _distance(x[rest] @ x[rest[0]]) <= reach / 2
            near[0] = True
            ball.parts.append(cover_tree(x, rest[near], reach / 2))
            rest = rest[~near]
    return ball


def _distance(cosine: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0.0, 2.0 - 2.0 * cosine))


class Links:
    """Counts each vector's links and joins linked vectors, over the unit vectors ``x`` with ``weight``."""

    def __init__(self, x: np.ndarray, weight: np.ndarray, least: float) -> None:
        self.x, self.weight, self.least = x, weight, least
        self.limit = float(_distance(np.array(least)))
        self.count = np.zeros(len(x), np.int64)
        self.group = np.arange(len(x))

    def join(self, some: np.ndarray) -> None:
        groups = self.group[some]
        if (groups != groups[0]).any():
            self.group[np.isin(self.group, groups)] = groups[0]

    def within(self, ball: Ball) -> None:
        """Find all links between members of one ball."""
        if 2 * ball.radius <= self.limit - SLACK:
            self.count[ball.members] += self.weight[ball.members].sum() - self.weight[ball.members]
            self.join(ball.members)
        elif not ball.parts:
            self.compare(ball.members, ball.members)
        else:
            for part in ball.parts:
                self.within(part)
            self.across(ball.parts, ball.parts)

    def across(self, left: list[Ball], right: list[Ball]) -> None:
        """Find all links between balls of ``left`` and of ``right``; if both are one list, between different balls of it."""
        same = left is right
        theirs, their_radii = self.x[[b.centre for b in right]], np.array([b.radius for b in right])
        for lo in range(0, len(left), 1024):
            some = left[lo : lo + 1024]
            apart = _distance(self.x[[a.centre for a in some]] @ theirs.T)
            radii = np.array([a.radius for a in some])[:, None] + their_radii
            for i, j in np.argwhere(apart <= radii + self.limit + SLACK):
                if same and lo + i >= j:
                    continue
                a, b = some[i], right[j]
                if apart[i, j] + radii[i, j] <= self.limit - SLACK:
                    self.count[a.members] += self.weight[b.members].sum()
                    self.count[b.members] += self.weight[a.members].sum()
                    self.join(np.concatenate((a.members, b.members)))
                elif a.parts or b.parts:
                    self.across(a.parts or [a], b.parts or [b])
                else:
                    self.compare(a.members, b.members)

    def compare(self, a: np.ndarray, b: np.ndarray) -> None:
        linked = self.x[a] @ self.x[b].T >= self.least
        if a is b:
            np.fill_diagonal(linked, False)
        else:
            self.count[b] += self.weight[a] @ linked
        self.count[a] += linked @ self.weight[b]
        for i in np.flatnonzero(linked.any(axis=1)):
            self.join(np.append(b[linked[i]], a[i]))


def _block_links(rows: pd.DataFrame, least: float) -> pd.DataFrame:
    """Links of one pair of blocks: each linked vector's count, and one vector it is connected to."""
    x = np.stack(rows["embedding"].to_numpy()).astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)  # keeps squares of very large and very small numbers finite
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    found = Links(x, rows["weight"].to_numpy(), least)
    first = rows["block"].to_numpy() == rows["low"].to_numpy()
    trees = [cover_tree(x, part) for part in (np.flatnonzero(first), np.flatnonzero(~first)) if len(part)]
    if len(trees) == 2:
        found.across(trees[:1], trees[1:])
    elif (rows["low"] == rows["high"]).all():
        found.within(trees[0])
    linked = found.count > 0
    ids = rows["class_id"].to_numpy()
    return pd.DataFrame({"a": ids[linked], "b": ids[found.group[linked]], "n": found.count[linked]})


def vector_duplicates(vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """Link vectors of equal label with a cosine of ``least`` or more, in double precision.

    ``vectors`` needs ``vec_id`` (long), ``embedding`` and ``label``; other columns are ignored. Returns one row per input row:
    ``vec_id``, ``n_links`` (other vectors linked with it), ``component_id`` (the smallest id reachable over links, itself
    included) and ``kept`` (it is that smallest id).

    Null, empty and zero vectors, vectors with a null or non-finite component and vectors without a label or id link
    with nothing and are kept. Only vectors of equal length are compared. Repeated rows are vectors of their own and link with each other.
    """
    spark = vectors.sparkSession
    folder = run_dir(spark, "vector-duplicates")
    numbers = F.col("embedding").cast("array<double>")
    sound = ~F.exists(numbers, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf"))) & F.exists(numbers, lambda v: v != 0)
    usable = F.coalesce(sound & F.col("vec_id").isNotNull() & F.col("label").isNotNull(), F.lit(False))
    keys = ["label", "length", "k1", "k2"]
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), numbers.alias("embedding"), "label", usable.alias("usable"),
        F.size("embedding").alias("length"), F.xxhash64(numbers).alias("k1"), F.hash(numbers).alias("k2"),
    )
    equal = rows.where("usable").groupBy(keys).agg(
        F.min("vec_id").alias("class_id"), F.count("*").alias("weight"), F.first("embedding").alias("embedding")
    )
    equal.write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")

    sizes = classes.groupBy("label", "length").agg(F.ceil(F.count("*") / BLOCK_VECTORS).cast("int").alias("blocks"))
    dealt = classes.join(sizes, ["label", "length"]).withColumn("block", F.pmod(F.xxhash64("class_id"), F.col("blocks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
    dealt.groupBy("label", "length", "low", "high").applyInPandas(
        lambda group: _block_links(group, least), "a long, b long, n long"
    ).write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")

    reached = connected_components(links.select("a", "b")).select(F.col("node").alias("class_id"), "component")
    found = classes.select(*keys, "class_id", "weight").join(links.groupBy(F.col("a").alias("class_id")).agg(F.sum("n").alias("n")), "class_id", "left")
    found = found.join(reached, "class_id", "left").withColumn("n_links", F.coalesce("n", F.lit(0)) + F.col("weight") - 1)
    found = found.select(*keys, F.lit(True).alias("usable"), "n_links", F.coalesce("component", "class_id").alias("component"))
    component = F.coalesce("component", "vec_id")
    return rows.drop("embedding").join(found, [*keys, "usable"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )


def vector_duplicates_query(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of all embeddings with equal labels."""
    return vector_duplicates(spark.read.parquet(f"{tables}/embeddings.parquet"))
