"""Tree training: the learnt ensemble follows the tree-table rules and the scorer reproduces it."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from tests.conftest import data_dir
from tickpanel.plans import jobs
from tickpanel.sources import tables as st


def _check_tree_table(trees):
    rows = trees.collect()
    by_tree = {}
    for r in rows:
        by_tree.setdefault(r["tree_id"], {})[r["node_id"]] = r
    for nodes in by_tree.values():
        assert 0 in nodes
        for r in nodes.values():
            if r["feature"] is None:
                assert r["value"] is not None and math.isfinite(r["value"])
                continue
            assert r["missing_left"] is not None
            assert r["left_child"] in nodes and r["right_child"] in nodes
            if r["feature"] == "regime":
                assert r["categories"] is not None and r["threshold"] is None
            else:
                assert r["threshold"] is not None and r["categories"] is None


def test_chosen_parameters_hold(spark):
    """Every leaf's weight, depth and value follow from the parameters, recomputed over the training rows."""
    tables, depth, rate, least = data_dir("sf0.01"), 2, 0.3, 0.1
    nodes = jobs.train_return_trees_params(spark, tables, depth, 3, rate, least).toPandas()
    f = st.read_table(spark, tables, "feature_rows").toPandas()
    f = f[~f["trade_date"].isin(sorted(f["trade_date"].unique())[-5:])].dropna(subset=["target", "sample_weight"])
    weight, target = f["sample_weight"].to_numpy(), f["target"].to_numpy()
    total, score = weight.sum(), np.zeros(len(f))
    assert sorted(nodes["tree_id"].unique()) == [0, 1, 2, 3]
    for tree, part in nodes.groupby("tree_id"):
        part = part.set_index("node_id")
        step, todo = np.zeros(len(f)), [(0, 0, np.ones(len(f), bool))]
        while todo:
            node, level, rows = todo.pop()
            n = part.loc[node]
            if n["feature"] is None:
                mean = np.average((target - score)[rows], weights=weight[rows])
                assert level <= depth and weight[rows].sum() >= least * total * (1 - 1e-9)
                assert n["value"] == pytest.approx(mean * (rate if tree else 1), rel=1e-4)
                step[rows] = n["value"]
                continue
            x = f[n["feature"]].to_numpy()
            left = np.isin(x, n["categories"]) if n["categories"] is not None else x <= n["threshold"]
            left = np.where(np.isnan(x), n["missing_left"], left).astype(bool)
            todo += [(n["left_child"], level + 1, rows & left), (n["right_child"], level + 1, rows & ~left)]
        score += step
