"""Why a row got its tree score: one contribution per feature, adding up to the score.

A feature's contribution is its Shapley value: what knowing the feature adds to the expected score, averaged over all orders in which
features may become known. Where a split's feature is unknown, the split is worth the mean of its sides, weighted by the rows that take each.

Orders are not tried one by one. A leaf counts with the product, over the features on its path, of 1 or 0 (known: the row goes there or not) or
of the share of rows that go there (unknown). If every feature is known with probability t, that product is a polynomial in t. The average
over all orders is an integral of it from 0 to 1, which a few Gauss-Legendre points give exactly.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickpanel.functions.workers import ship_to_workers
from tickpanel.operators.trees import FlatEnsemble, feature_matrix, load_trees, used_features

ship_to_workers(sys.modules[__name__])


def explain_scores(flat: DataFrame, tree_nodes: DataFrame, names: Sequence[str], keep: Sequence[str] = ("id", "trade_date")) -> DataFrame:
    """``keep`` columns of flat feature rows, ``score``, ``base`` (the expected score with no feature known) and ``contributions``.

    ``contributions`` has one number for each of ``names``, 0 for features that no tree tests; ``names`` must hold all that are tested. Splits that lack
    their feature, condition, children or rule for missing values are leaves worth 0. Rows are read twice: to count them at each node, and to explain them.
    """
    trees = {t: {n: _whole(node) for n, node in nodes.items()} for t, nodes in load_trees(tree_nodes).items()}
    features = used_features(trees)
    ensemble = FlatEnsemble(trees, features)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(ensemble.feat), dtype=np.int64)
        for pdf in batches:
            total += ensemble.visits(feature_matrix(pdf, features))
        yield pd.DataFrame({"node": np.arange(len(total)), "n": total})

    rows = np.zeros(len(ensemble.feat))
    inputs = flat.select(*features) if features else flat.select(F.lit(0).alias("none"))
    for r in inputs.mapInPandas(count, "node long, n long").groupBy("node").agg(F.sum("n").alias("n")).collect():
        rows[r["node"]] = r["n"]
    paths = [leaf_paths(ensemble, rows, int(root)) for root in ensemble.roots]
    base = float(sum(value * np.prod([share for _, _, share in steps]) for tree in paths for value, steps in tree))
    place = [list(names).index(f) for f in features]

    def explain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            x = feature_matrix(pdf, features)
            found = np.zeros((len(pdf), len(names)))
            found[:, place] = contributions(ensemble, paths, x)
            yield pdf[list(keep)].assign(score=ensemble.score(x), base=base, contributions=list(found))

    schema = flat.select(*keep, *(F.lit(0.0).alias(c) for c in ("score", "base")), F.array(F.lit(0.0)).alias("contributions")).schema
    return flat.select(*keep, *(f for f in features if f not in keep)).mapInPandas(explain, schema)


def _whole(node: dict) -> dict:
    """The node itself if it is a leaf or a complete split, else a leaf worth 0."""
    needed = [node.get(c) for c in ("feature", "missing_left", "left_child", "right_child")]
    condition = node.get("threshold") is not None or node.get("categories") is not None
    if node.get("value") is None and condition and None not in needed:
        return node
    return {"feature": None, "value": node.get("value")}


def leaf_paths(ensemble: FlatEnsemble, rows: np.ndarray, root: int) -> list[tuple[float, list[tuple[int, list[tuple[int, bool]], float]]]]:
    """The leaves below ``root`` that are not worth 0: value, and for each feature on the path its (node, goes left) turns and the share of rows taking them."""
    leaves, open_nodes = [], [(root, {})]
    while open_nodes:
        node, steps = open_nodes.pop()
        feature = int(ensemble.feat[node])
        if feature < 0:
            if ensemble.value[node]:
                leaves.append((float(ensemble.value[node]), [(f, turns, share) for f, (turns, share) in steps.items()]))
            continue
        sides = int(ensemble.left[node]), int(ensemble.right[node])
        # Index 0 stands for every child that the table lacks, so its rows are those that the other child doesn't get.
        came = [rows[side] if side else max(rows[node] - rows[other], 0) for side, other in (sides, sides[::-1])]
        if sides == (0, 0) or not sum(came):
            came = [1, 1]
        turns, share = steps.get(feature, ([], 1.0))
        for side, n, left in zip(sides, came, (True, False), strict=True):
            open_nodes.append((side, steps | {feature: ([*turns, (node, left)], share * n / sum(came))}))
    return leaves


def contributions(ensemble: FlatEnsemble, paths: list, x: np.ndarray) -> np.ndarray:
    """Shapley values of the ensemble's features for the rows of ``x`` (rows x features)."""
    out = np.zeros((len(ensemble.features), len(x)))
    for leaves in paths:
        nodes = sorted({node for _, steps in leaves for _, turns, _ in steps for node, _ in turns})
        left = dict(zip(nodes, ensemble.goes_left(x, np.broadcast_to(np.array(nodes, dtype=np.int64), (len(x), len(nodes)))).T, strict=True))
        for value, steps in leaves:
            if not steps:
                continue
            known = np.array([np.all([left[node] == side for node, side in turns], axis=0) for _, turns, _ in steps], dtype=np.float64)
            share = np.array([s for _, _, s in steps])[:, None]
            points, weights = np.polynomial.legendre.leggauss((len(steps) + 1) // 2)
            t = (points[:, None, None] + 1) / 2
            others = _product_of_others(t * known + (1 - t) * share)
            out[[f for f, _, _ in steps]] += value * (known - share) * np.tensordot(weights / 2, others, 1)
    return out.T


def _product_of_others(factors: np.ndarray) -> np.ndarray:
    """For each entry along the middle axis, the product of all others."""
    before, after = np.ones_like(factors), np.ones_like(factors)
    before[:, 1:] = np.cumprod(factors[:, :-1], axis=1)
    after[:, :-1] = np.cumprod(factors[:, :0:-1], axis=1)[:, ::-1]
    return before * after
