"""The hidden Markov language model against sums over all state paths, and its scores on made-up texts."""

import math
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tickpanel.llm import language_model
from tickpanel.llm.language_model import CLASSES, STEPS, Chain, score_texts
from tickpanel.sources.workspace import shared_dir


@pytest.fixture
def chain():
    rng = np.random.default_rng(5)
    return Chain.fitted(rng.random(3), rng.random((3, 3)), rng.random((CLASSES, 3)) * 1000)


def paths(chain, classes):
    """The probability of each path of states together with the classes."""
    for path in product(range(3), repeat=len(classes)):
        p = chain.start[path[0]] * chain.emit[classes[0], path[0]]
        for before, state, c in zip(path, path[1:], classes[1:]):
            p *= chain.move[before, state] * chain.emit[c, state]
        yield path, float(p)


def test_likelihood_and_expected_counts(chain):
    texts = [np.array(t) for t in ([7], [1, 2, 3, 4, 5, 6, 1], [9, 9], [3, 1, CLASSES - 1, 8, 2])]
    starts, moves, emitted = np.zeros(3), np.zeros((3, 3)), np.zeros((CLASSES, 3))
    likelihood = []
    for classes in texts:
        total = sum(p for _, p in paths(chain, classes))
        likelihood.append(math.log10(total))
        for path, p in paths(chain, classes):
            starts[path[0]] += p / total
            for c, state in zip(classes, path):
                emitted[c, state] += p / total
            for move in zip(path, path[1:]):
                moves[move] += p / total
    for stretch in (2, 3, 1000):  # however texts are cut, the result stays
        run = chain.filtered(np.concatenate(texts), np.array([len(t) for t in texts]), stretch)
        np.testing.assert_allclose(run.likelihood, likelihood, rtol=1e-4)
        for found, expected in zip(run.expected(), (starts, moves, emitted)):
            np.testing.assert_allclose(found, expected, atol=1e-4)


def test_words_lie_side_by_side_for_each_state(chain):
    run = chain.filtered(np.arange(12), np.array([2, 7, 3]), stretch=3)
    assert run.classes.tolist() == [2, 5, 9, 0, 8, 3, 6, 10, 1, 4, 7, 11]  # the first word of every stretch, longest first, then the second
    assert run.states.shape == (3, 12) and run.states.flags.c_contiguous


def test_scores(spark):
    one, other = "red green blue Green ", "eins zwei drei vier "
    rows = [(i, (one if i % 2 else other) * (5 + i % 7), -1.0) for i in range(60)] + [(60, None, 0.0), (60, "", 0.0), (None, "red  zwei\tnew", 0.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    held = F.col("doc_id") % 10 == 0
    found = score_texts(docs, held).collect()
    assert len(found) == len(rows)

    def tokens(text):
        return [*(text or "").lower().split(), None]

    count = {}
    for i, text, _ in rows:
        for token in tokens(text) if i is not None and i % 10 else []:
            count[token] = count.get(token, 0) + 1
    total = sum(count.values())
    base = {(i, len(tokens(t))): sum(math.log10((count.get(x, 0) + 0.1) / (total + 0.1 * (len(count) + 1))) for x in tokens(t)) for i, t, _ in rows}
    for r in found:
        assert r.held_out == (r.doc_id is None or r.doc_id % 10 == 0)
        assert r.train_tokens == total
        assert r.base_score == pytest.approx(base[r.doc_id, r.n_tokens])
    assert next(r for r in found if r.doc_id is None).n_known == 3
    assert all(r.score > r.base_score for r in found if r.held_out and r.n_tokens > 4)  # it has learned that the languages don't mix


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    row = score_texts(docs, F.lit(True)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score, row.score) == (3, 0, 0, 0, 0)
    assert score_texts(docs.where("false"), F.lit(True)).collect() == []


def test_every_step_learns_from_all_texts(spark, monkeypatch):
    learned = []

    def improved(texts, chain):
        learned.append(texts.where("size(ids) > 0").selectExpr("sum(aggregate(sizes, 0, (a, b) -> a + b))").first()[0])
        return chain

    monkeypatch.setattr(language_model, "_improved", improved)
    score_texts(spark.range(5000).selectExpr("id as doc_id", "'one two' as text"), F.lit(False))
    assert learned == [15_000] * STEPS


def test_tasks_hold_few_bundles(spark, monkeypatch):
    monkeypatch.setattr(language_model, "_improved", lambda texts, chain: chain)
    before = set(Path(shared_dir(spark).removeprefix("file:")).glob("tickpanel/language-model-*"))
    score_texts(spark.range(0, 120, 1, 1).selectExpr("id as doc_id", "repeat('a ', 100000) as text"), F.lit(False))
    (folder,) = set(Path(shared_dir(spark).removeprefix("file:")).glob("tickpanel/language-model-*")) - before
    for file in folder.glob("texts/*.parquet"):
        stored = pq.ParquetFile(file).metadata
        assert stored.num_rows > language_model.GROUP_BUNDLES
        assert all(stored.row_group(i).num_rows <= language_model.GROUP_BUNDLES for i in range(stored.num_row_groups))
