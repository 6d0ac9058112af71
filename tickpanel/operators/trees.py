"""Scoring with a regression-tree ensemble stored as a table.

A tree table has one row per node: splits name a feature and either a
threshold (go left when value <= threshold) or a list of categories (go
left when the value, as an integer, is in the list); a null or NaN value
goes left exactly when ``missing_left`` is true. Leaves carry a value, and
a row's score is the sum of the leaves it reaches, one per tree. A split
whose chosen child is missing from the table ends that tree's path, and the
tree then adds nothing to the score.

The node table is model parameters, not data: it is read once on the driver
and flattened into node arrays that travel with the tasks. Each Arrow batch
is pushed down all trees at once with vectorised NumPy (``mapInPandas``).
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tickpanel.functions import is_missing
from tickpanel.functions.workers import ship_to_workers
from tickpanel.operators.joins import with_scalars
from tickpanel.operators.metrics import r2_statistics, r2_value

ship_to_workers(sys.modules[__name__])

def load_trees(tree_nodes: DataFrame) -> dict[int, dict[int, dict]]:
    """The node table as {tree_id: {node_id: node}}."""
    trees: dict[int, dict[int, dict]] = {}
    for r in tree_nodes.collect():
        trees.setdefault(int(r["tree_id"]), {})[int(r["node_id"])] = r.asDict()
    return trees


def _is_leaf(node: dict) -> bool:
    return node.get("feature") is None


def _child(node: dict, side: str) -> int | None:
    c = node.get(side)
    return None if c is None else int(c)


def used_features(trees: dict[int, dict[int, dict]]) -> list[str]:
    names = {n["feature"] for t in trees.values() for n in t.values() if not _is_leaf(n)}
    return sorted(names)


class FlatEnsemble:
    """All trees as parallel node arrays with global indices."""

    def __init__(self, trees: dict[int, dict[int, dict]], features: list[str]):
        fidx = {f: i for i, f in enumerate(features)}
        roots, firsts = [], []
        # Index 0 is a leaf worth 0: where a path leads to a child missing
        # from the table, or a tree has no root.
        feat, thr, left, right, miss, value, cat_rows = [-1], [0.0], [0], [0], [False], [0.0], [None]
        for t in sorted(trees):
            nodes = trees[t]
            base = len(feat)
            firsts.append(base)
            order = sorted(nodes)
            local = {nid: base + k for k, nid in enumerate(order)}
            roots.append(local.get(0, 0))
            for nid in order:
                n = nodes[nid]
                if _is_leaf(n):
                    feat.append(-1)
                    thr.append(0.0)
                    left.append(local[nid])
                    right.append(local[nid])
                    miss.append(False)
                    value.append(float(n["value"]) if n.get("value") is not None else 0.0)
                    cat_rows.append(None)
                else:
                    feat.append(fidx[n["feature"]])
                    thr.append(float(n["threshold"]) if n.get("threshold") is not None else np.nan)
                    left.append(local.get(_child(n, "left_child"), 0))
                    right.append(local.get(_child(n, "right_child"), 0))
                    miss.append(bool(n["missing_left"]))
                    value.append(0.0)
                    cats = n.get("categories")
                    cat_rows.append(None if cats is None else [int(c) for c in cats])
        self.features = features
        self.feat = np.asarray(feat, dtype=np.int64)
        self.thr = np.asarray(thr, dtype=np.float64)
        self.left = np.asarray(left, dtype=np.int64)
        self.right = np.asarray(right, dtype=np.int64)
        self.miss = np.asarray(miss, dtype=bool)
        self.value = np.asarray(value, dtype=np.float64)
        self.roots = np.asarray(roots, dtype=np.int64)
        self.firsts = np.asarray(firsts, dtype=np.int64)  # where each tree's nodes begin
        self.is_cat = np.asarray([c is not None for c in cat_rows], dtype=bool)
        all_cats = [c for row in cat_rows if row for c in row]
        self.cat_lo = min(all_cats) if all_cats else 0
        width = (max(all_cats) - self.cat_lo + 1) if all_cats else 1
        table = np.zeros((len(feat), width), dtype=bool)
        for i, row in enumerate(cat_rows):
            for c in row or []:
                table[i, c - self.cat_lo] = True
        self.cat_table = table
        self.depth = self._max_depth(trees)

    @staticmethod
    def _max_depth(trees) -> int:
        best = 0
        for nodes in trees.values():
            stack = [(0, 0)]
            while stack:
                nid, d = stack.pop()
                if d > 512:
                    raise ValueError("tree deeper than 512 levels or cyclic")
                n = nodes.get(nid)
                if n is None or _is_leaf(n):
                    best = max(best, d)
                else:
                    stack += [(_child(n, "left_child"), d + 1), (_child(n, "right_child"), d + 1)]
        return best

    def score(self, x: np.ndarray) -> np.ndarray:
        """Scores of the rows of ``x`` (rows x features, NaN for missing)."""
        return self.leaves(x, self.roots).sum(axis=1)

    def score_without_each(self, x: np.ndarray) -> np.ndarray:
        """Scores with one feature missing (rows x features); only the trees that test the feature are redone."""
        by_tree = self.leaves(x, self.roots)
        out = np.repeat(by_tree.sum(axis=1)[:, None], len(self.features), axis=1)
        owner = np.searchsorted(self.firsts, np.arange(len(self.feat)), side="right") - 1
        for f in range(len(self.features)):
            tested = np.unique(owner[self.feat == f])
            gone = x.copy()
            gone[:, f] = np.nan
            again = by_tree.copy()
            again[:, tested] = self.leaves(gone, self.roots[tested])
            out[:, f] = again.sum(axis=1)
        return out

    def leaves(self, x: np.ndarray, roots: np.ndarray) -> np.ndarray:
        """The values of the leaves that each row reaches from ``roots``."""
        node = np.broadcast_to(roots, (x.shape[0], len(roots)))
        for _ in range(self.depth):
            node = np.where(self.goes_left(x, node), self.left[node], self.right[node])
        return self.value[node]

    def visits(self, x: np.ndarray) -> np.ndarray:
        """How many rows come through each node."""
        node = np.broadcast_to(self.roots, (x.shape[0], len(self.roots)))
        count = np.bincount(node.ravel(), minlength=len(self.feat))
        for _ in range(self.depth):
            moves = self.feat[node] >= 0
            node = np.where(self.goes_left(x, node), self.left[node], self.right[node])
            count += np.bincount(node[moves], minlength=len(self.feat))
        return count

    def goes_left(self, x: np.ndarray, node: np.ndarray) -> np.ndarray:
        """Whether each row turns left at the nodes given for it (rows x nodes); of no meaning at leaves."""
        f = self.feat[node]
        v = x[np.arange(x.shape[0])[:, None], np.maximum(f, 0)] if x.shape[1] else np.full(node.shape, np.nan)
        missing = np.isnan(v)
        left = v <= self.thr[node]
        cat = self.is_cat[node]
        if cat.any():
            with np.errstate(invalid="ignore"):
                iv = np.where(missing, self.cat_lo, np.trunc(v)).astype(np.int64) - self.cat_lo
            inside = (iv >= 0) & (iv < self.cat_table.shape[1])
            member = np.zeros_like(missing)
            member[inside] = self.cat_table[node[inside], iv[inside]]
            left = np.where(cat, member, left)
        return np.where(missing, self.miss[node], left)


def feature_matrix(pdf: pd.DataFrame, features: list[str]) -> np.ndarray:
    """The features of a batch as numbers, NaN for missing."""
    columns = [pd.to_numeric(pdf[f], errors="coerce").to_numpy(dtype=np.float64, na_value=np.nan) for f in features]
    return np.column_stack(columns) if features else np.zeros((len(pdf), 0))


def score_rows(flat: DataFrame, tree_nodes: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns of flat feature rows plus ``score``, the ensemble's sum of leaf values."""
    trees = load_trees(tree_nodes)
    keep = list(keep if keep is not None else flat.columns)
    features = used_features(trees)
    ensemble = FlatEnsemble(trees, features)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = pdf[keep].copy()
            out["score"] = ensemble.score(feature_matrix(pdf, features))
            yield out

    cols = keep + [f for f in features if f not in keep]
    schema = StructType([f for f in flat.select(*keep).schema.fields] + [StructField("score", DoubleType())])
    return flat.select(*cols).mapInPandas(run, schema)


def feature_reliance(flat: DataFrame, tree_nodes: DataFrame, names: list[str]) -> DataFrame:
    """How much the ensemble relies on each feature: its weighted R² when that feature is missing everywhere.

    ``flat`` has the features, ``target`` and ``sample_weight``. Returns a row for each of ``names``: ``feature``, ``r2`` (feature missing), ``full_r2`` (none missing) and
    ``n_splits`` (nodes that test it). Rows are scored once for all features; only sums of squares leave the tasks.
    """
    trees = load_trees(tree_nodes)
    features = used_features(trees)
    ensemble = FlatEnsemble(trees, features)

    def squares(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            x, y, w = feature_matrix(pdf, features), pdf["target"].to_numpy(), pdf["sample_weight"].to_numpy()
            scores = np.column_stack((ensemble.score(x), ensemble.score_without_each(x)))
            yield pd.DataFrame({"feature": ["", *features], "ss_res": w @ (y[:, None] - scores) ** 2})

    usable = flat.where(~is_missing("target") & ~is_missing("sample_weight")).select(*{*features, "target", "sample_weight"})
    residual = usable.mapInPandas(squares, "feature string, ss_res double").groupBy("feature").agg(F.sum("ss_res").alias("ss_res"))
    found = {r["feature"]: r["ss_res"] for r in residual.collect()}
    splits = Counter(n["feature"] for t in trees.values() for n in t.values() if not _is_leaf(n))
    rows = [(n, found.get(n, found.get("")), found.get(""), splits[n]) for n in names]
    each = flat.sparkSession.createDataFrame(rows, "feature string, ss_res double, full_res double, n_splits long")
    total = r2_statistics(flat.withColumn("score", F.lit(0.0)), "target", "score", "sample_weight").drop("ss_res")
    each = with_scalars(each, total).withColumn("r2", r2_value())
    return each.withColumn("ss_res", F.col("full_res")).select("feature", "r2", r2_value().alias("full_r2"), "n_splits")
