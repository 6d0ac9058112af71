"""Explained scores, the score portfolio and common factors against plain Python."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from tickpanel.config import feature_cols
from tickpanel.operators.explain import explain_scores
from tickpanel.operators.factors import common_factors
from tickpanel.operators.portfolio import backtest
from tickpanel.plans import jobs
from tickpanel.sources.tables import read_table

NODES = "tree_id int, node_id int, feature string, threshold double, categories array<int>, missing_left boolean, left_child int, right_child int, value double"


def whole(node) -> bool:
    condition = node.threshold is not None or node.categories is not None
    return condition and None not in (node.feature, node.missing_left, node.left_child, node.right_child)


def side(node, row) -> int:
    v = row[node.feature]
    if v is None or math.isnan(v):
        left = node.missing_left
    else:
        left = int(v) in node.categories if node.categories is not None else v <= node.threshold
    return node.left_child if left else node.right_child


def worth(tree, at, row, known, reached) -> float:
    node = tree[at]
    if node.value is not None:
        return node.value
    if not whole(node):
        return 0.0
    if node.feature in known:
        return worth(tree, side(node, row), row, known, reached)
    sides = [node.left_child, node.right_child]
    counts = [reached[node.tree_id, s] for s in sides]
    counts = counts if sum(counts) else [1, 1]
    return sum(n * worth(tree, s, row, known, reached) for n, s in zip(counts, sides)) / sum(counts)


def by_tree(nodes):
    trees = defaultdict(dict)
    for n in nodes:
        trees[n.tree_id][n.node_id] = n
    return trees


def visits(trees, rows) -> Counter:
    reached = Counter()
    for tree_id, tree in trees.items():
        for row in rows:
            at = 0
            while True:
                reached[tree_id, at] += 1
                if tree[at].value is not None or not whole(tree[at]):
                    break
                at = side(tree[at], row)
    return reached


def test_contributions_equal_the_mean_over_all_orders(spark):
    # Made-up trees: a feature tested twice on a path, categories, a side that no row takes, and a split without a rule for missing values.
    nodes = spark.createDataFrame([
        (0, 0, "a", 0.5, None, True, 1, 2, None), (0, 1, "b", 0.0, None, False, 3, 4, None), (0, 2, "a", 0.8, None, False, 5, 6, None),
        (0, 3, None, None, None, None, None, None, 3.0), (0, 4, "c", None, [1, 2], False, 7, 8, None), (0, 5, None, None, None, None, None, None, -2.0),
        (0, 6, None, None, None, None, None, None, 5.0), (0, 7, None, None, None, None, None, None, 1.5), (0, 8, None, None, None, None, None, None, -4.0),
        (1, 0, "d", 99.0, None, True, 1, 2, None), (1, 1, "b", 0.3, None, None, 3, 4, None), (1, 2, "c", 0.0, None, True, 5, 6, None),
        (1, 3, None, None, None, None, None, None, 1.0), (1, 4, None, None, None, None, None, None, 2.0), (1, 5, None, None, None, None, None, None, 7.0),
        (1, 6, None, None, None, None, None, None, 9.0), (2, 0, None, None, None, None, None, None, 0.25),
    ], NODES)
    rng = np.random.default_rng(5)
    data = [(str(i), *(None if rng.random() < 0.2 else float(v) for v in (rng.random(), rng.normal(), rng.integers(0, 4), rng.random()))) for i in range(40)]
    rows = spark.createDataFrame([*data, ("far", 0.1, 0.1, 1.0, 100.0)][:40], "id string, a double, b double, c double, d double")
    names = ["unused", "d", "c", "b", "a"]
    trees, plain = by_tree(nodes.collect()), {r.id: r.asDict() for r in rows.collect()}
    reached = visits(trees, plain.values())

    def v(row, known):
        return sum(worth(tree, 0, row, known, reached) for tree in trees.values())

    found = explain_scores(rows.repartition(3), nodes, names, keep=["id"]).collect()
    assert len(found) == 40
    for r in found:
        row, orders = plain[r.id], list(permutations(names))
        expected = dict.fromkeys(names, 0.0)
        for order in orders:
            for k, name in enumerate(order):
                expected[name] += (v(row, order[: k + 1]) - v(row, order[:k])) / len(orders)
        assert r.contributions == pytest.approx([expected[n] for n in names], abs=1e-9)
        assert (r.base, r.score) == (pytest.approx(v(row, ())), pytest.approx(v(row, names)))


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_contributions_add_up_to_the_score(spark, tables, request):
    folder = request.getfixturevalue(tables)
    trees = by_tree(read_table(spark, folder, "tree_nodes").collect())
    rows = {(r.id, r.trade_date): r.asDict() for r in read_table(spark, folder, "feature_rows").collect()}
    reached = visits(trees, rows.values())
    base = sum(worth(tree, 0, {}, (), reached) for tree in trees.values())
    found = jobs.explain_scores(spark, folder).collect()
    assert len(found) == len(rows)
    for r in found:
        assert r.base == pytest.approx(base, abs=1e-6)
        assert r.score == pytest.approx(sum(worth(t, 0, rows[r.id, r.trade_date], feature_cols(), reached) for t in trees.values()), abs=1e-6)
        assert r.base + sum(r.contributions) == pytest.approx(r.score, abs=1e-6)


def plain_backtest(scores, returns, cost=0.0005):
    by_date = defaultdict(dict)
    for i, d, s in scores:
        by_date[d][i] = s
    before, value, highest, out = {}, 1.0, 1.0, {}
    for d in sorted(by_date):
        held = {i: s for i, s in by_date[d].items() if s is not None and math.isfinite(s)}
        mean = sum(held.values()) / len(held) if held else 0.0
        size = sum(abs(s - mean) for s in held.values())
        flat = not held or max(held.values()) - min(held.values()) < 1e-6
        now = {i: 0.0 if flat else (s - mean) / size for i, s in held.items()}
        gross = sum(p * (returns.get((i, d)) or 0.0) for i, p in now.items())
        turnover = sum(abs(now.get(i, 0.0) - before.get(i, 0.0)) for i in now.keys() | before.keys())
        value *= 1 + gross - cost * turnover
        highest = max(highest, value)
        out[d] = (len(held), sum(returns.get((i, d)) is None for i in now), gross, turnover, gross - cost * turnover, value, 1 - value / highest)
        before = now
    return out


def test_backtest_with_odd_scores(spark):
    nan = math.nan
    # Made-up scores: an instrument leaves, a date of equal scores, one without any finite score, and one instrument alone.
    scores = [("a", 1, 1.0), ("b", 1, 3.0), ("c", 1, -2.0), ("a", 2, 5.0), ("b", 2, None), ("d", 2, 1.0), ("a", 3, 2.0), ("b", 3, 2.0), ("a", 4, nan), ("c", 5, 1.0), ("a", 6, 1.0), ("c", 6, 2.0)]
    returns = {("a", 1): 0.1, ("b", 1): -0.2, ("a", 2): None, ("d", 2): 0.05, ("a", 6): -0.3, ("c", 6): 0.2, ("x", 6): 1.0}
    df = spark.createDataFrame(scores, "id string, day int, score double").selectExpr("id", "date_add(date'2020-01-01', day) trade_date", "score")
    earned = spark.createDataFrame([(*k, v) for k, v in returns.items()], "id string, day int, raw_target double").selectExpr("id", "date_add(date'2020-01-01', day) trade_date", "raw_target")
    found = backtest(df, earned).orderBy("trade_date").collect()
    expected = plain_backtest(scores, returns)
    assert [r.trade_date.day - 1 for r in found] == sorted(expected)
    for r, day in zip(found, sorted(expected)):
        assert tuple(r)[1:] == pytest.approx(expected[day])


def test_backtest_portfolio_over_tables(spark, odd):
    scores = [tuple(r) for r in jobs.score_trees(spark, odd).collect()]
    returns = {(r.id, r.trade_date): r.raw_target for r in jobs.raw_forward_return(spark, odd).collect()}
    expected = plain_backtest(scores, returns)
    found = {r.trade_date: tuple(r)[1:] for r in jobs.backtest_portfolio(spark, odd).collect()}
    assert found.keys() == expected.keys()
    for d, row in found.items():
        assert row == pytest.approx(expected[d])


@pytest.mark.parametrize("n_dates", [2, 12, 130])
def test_common_factors_equal_eigenvectors(spark, n_dates):
    rng = np.random.default_rng(n_dates)
    x = rng.normal(size=(40, 3)) @ (rng.normal(size=(3, n_dates)) * [[5], [3], [1.5]]) + 0.3 * rng.normal(size=(40, n_dates))
    x[rng.random(x.shape) < 0.2] = 0
    cells = [(f"i{i}", d, float(v) if v else None) for (i, d), v in np.ndenumerate(x) if v or d % 2]
    panel = spark.createDataFrame(cells, "id string, day int, target double").selectExpr("id", "date_add(date'2020-01-01', day) trade_date", "target")
    values, vectors = np.linalg.eigh(x.T @ x)
    found = common_factors(panel).orderBy("factor", "trade_date").collect()
    assert len(found) == min(5, n_dates) * n_dates
    for k in range(min(5, n_dates)):
        vector = vectors[:, -1 - k]
        rows = found[k * n_dates : (k + 1) * n_dates]
        assert [r.loading for r in rows] == pytest.approx(vector * np.sign(vector[np.argmax(np.abs(vector))]), abs=1e-6)
        assert [r.share for r in rows] == pytest.approx([values[-1 - k] / values.sum()] * n_dates)


def test_common_factors_of_few_or_no_movements(spark):
    one = spark.sql("select id, date_add(date'2020-01-01', int(d)) trade_date, double(d) * id target from range(1, 4) cross join (select id d from range(1, 6))")
    assert {r.factor for r in common_factors(one).collect()} == {1}
    assert common_factors(one.withColumn("target", one.target * 0)).isEmpty()
    assert common_factors(one.where("id > 9")).isEmpty()
