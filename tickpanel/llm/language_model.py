"""Score texts with a hidden Markov language model trained on the corpus itself.

A latent state stands for what a stretch of text is like: its language, or boilerplate. A state emits the class of the next word
(hashed from the word's first bytes), and the class emits the word, so every word that occurs in training has a
probability of its own while the trained part stays small enough for every worker.

1. Texts are stored once as numbers: bundles of about a million words, each with the list of its distinct words.
2. Baum-Welch steps: workers add up expected emissions and transitions, Spark sums them over all partitions. Every
   step sees the whole corpus.
3. Word counts of the corpus are joined to each bundle's distinct words, and the scaled forward recursion gives every
   text's exact probability.

Long texts are cut into stretches. Products of transition matrices give the state at each cut, so all
stretches run side by side and the result is that of one run over the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpanel.llm.words import word_hashes
from tickpanel.sources.workspace import run_dir

STATES = 8
#: Word classes; a class is the hash of a word's first STEM bytes.
CLASSES, STEM = 1 << 16, 4
STEPS = 8
BUNDLE_WORDS = 1 << 20
#: Bundles in a row group. Parquet's writer first looks at its size after 100 rows, which would be hundreds of megabytes in every task.
GROUP_BUNDLES = 8
STRETCH = 1 << 10
#: What ends every text, as a word. No word's hash is expected to meet it.
END = np.int64(CLASSES - 1)

_ENCODED = "ids array<long>, held array<boolean>, sizes array<int>, places array<int>, words array<long>, seen array<int>"


@dataclass
class Chain:
    """A hidden Markov model over word classes."""

    start: np.ndarray  # (states,)
    move: np.ndarray  # (states, states), from row to column
    emit: np.ndarray  # (CLASSES + 1, states); the last row stands for words unknown in training

    @classmethod
    def initial(cls, states: int) -> Chain:
        """States that keep to themselves and prefer classes at random, the same at every call."""
        move = np.full((states, states), 0.05 / max(states - 1, 1)) + np.eye(states) * 0.95
        liking = np.exp(np.random.default_rng(8).normal(0, 0.5, (CLASSES, states)))
        return cls._of(np.ones(states), move, liking)

    @classmethod
    def _of(cls, start: np.ndarray, move: np.ndarray, emit: np.ndarray) -> Chain:
        emit = np.vstack((emit / emit.sum(axis=0), np.ones(emit.shape[1])))
        return cls((start / start.sum()).astype(np.float32), (move / move.sum(axis=1, keepdims=True)).astype(np.float32), emit.astype(np.float32))

    @classmethod
    def fitted(cls, start: np.ndarray, move: np.ndarray, emit: np.ndarray) -> Chain:
        """The model for expected counts; classes that a state hardly shows lean on their share of the whole corpus."""
        overall = emit.sum(axis=1, keepdims=True) + 0.01
        return cls._of(start + 0.1, move + 0.1, emit + 20 * overall / overall.sum())

    def filtered(self, classes: np.ndarray, sizes: np.ndarray, stretch: int = STRETCH) -> Stretches:
        return Stretches(self, classes, sizes, stretch)


def _scaled(x: np.ndarray) -> np.ndarray:
    """Divide each column by its sum, in place; return the sums."""
    total = np.add.reduce(x, axis=0)
    x /= total
    return total


class Stretches:
    """Texts, joined in ``classes``, run through a chain from front to back.

    ``likelihood`` holds the log10 probability of each text's classes. Arrays have a row per state and a column per stretch or word, so
    that every operation runs along many stretches. Words are kept in the order in which they are visited: the first of every stretch, then the second.
    """

    def __init__(self, chain: Chain, classes: np.ndarray, sizes: np.ndarray, stretch: int) -> None:
        self.chain = chain
        count = -(-sizes // stretch)
        self.text = np.repeat(np.arange(len(sizes)), count)
        number = np.arange(len(self.text)) - np.repeat(np.cumsum(count) - count, count)
        begin = (np.cumsum(sizes) - sizes)[self.text] + number * stretch
        length = np.minimum(sizes[self.text] - number * stretch, stretch)
        order = np.argsort(-length, kind="stable")  # those still running are then always the first ones
        begin, self.length = begin[order], length[order]
        running = np.searchsorted(-self.length, -np.arange(self.length[0] if len(length) else 0), side="left")
        self.place = np.empty(len(order), np.int64)
        self.place[order] = np.arange(len(order))
        self.first = np.cumsum(count) - count
        self.count = count
        ends = np.cumsum(running)
        self.visits = [slice(end - n, end) for n, end in zip(running.tolist(), ends.tolist(), strict=True)]
        self.classes = np.concatenate([classes[begin[:n] + t] for t, n in enumerate(running)] or [classes])

        before = np.repeat(chain.start[:, None], len(order), axis=1)
        self.through = self._through() if (count > 1).any() else None
        for k in range(1, count.max(initial=0)):  # the state at each cut
            at = self.place[self.first[count > k] + k - 1]
            state = np.einsum("in,ijn->jn", before[:, at], self.through[:, :, at])
            before[:, self.place[self.first[count > k] + k]] = state / state.sum(axis=0)
        self.states = np.empty((len(chain.start), len(self.classes)), np.float32)  # after each word, given all words up to it
        self.odds = np.empty(len(self.classes), np.float32)  # of each word, given all words before it
        for visit in self.visits:
            state = before[:, : visit.stop - visit.start] * self._emit(self.classes[visit])
            self.odds[visit] = _scaled(state)
            self.states[:, visit] = state
            before = chain.move.T @ state

    @property
    def likelihood(self) -> np.ndarray:
        logs, odds = np.zeros(len(self.length)), np.log10(self.odds)
        for visit in self.visits:
            logs[: visit.stop - visit.start] += odds[visit]
        return np.bincount(self.text, logs[self.place], len(self.count))

    def _emit(self, classes: np.ndarray) -> np.ndarray:
        return np.ascontiguousarray(self.chain.emit.take(classes, axis=0).T)

    def _through(self) -> np.ndarray:
        """For each stretch, where each state before it leads, up to a factor; only texts with several stretches need it."""
        states = len(self.chain.start)
        many = np.zeros(len(self.length), bool)
        many[self.place] = np.repeat(self.count > 1, self.count)
        at = np.flatnonzero(many)
        lead = np.repeat(np.eye(states, dtype=np.float32)[:, :, None], len(at), axis=2)
        for visit in self.visits[: self.length[at[0]]]:
            n = np.searchsorted(at, visit.stop - visit.start)
            step = self.chain.move.T @ (lead[:, :, :n] * self._emit(self.classes[visit][at[:n]]))
            _scaled(step.reshape(-1, n))
            lead[:, :, :n] = step
        out = np.zeros((states, states, len(many)), np.float32)
        out[:, :, at] = lead
        return out

    def expected(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expected starts, moves and emissions, given the whole texts."""
        chain, states = self.chain, len(self.chain.start)
        ahead = np.ones((states, len(self.length)), np.float32)  # how well each next state explains the words to come
        for k in range(self.count.max(initial=0) - 1, 0, -1):
            at = self.place[self.first[self.count > k] + k]
            seen = np.einsum("ijn,jn->in", self.through[:, :, at], ahead[:, at])
            ahead[:, self.place[self.first[self.count > k] + k - 1]] = seen / seen.max(axis=0)
        last = np.zeros(len(self.length), bool)
        last[self.place[self.first + self.count - 1]] = True
        moves, posterior, later = np.zeros((states, states)), np.empty_like(self.states), 0
        for visit in reversed(self.visits):
            n = visit.stop - visit.start
            state, reached = self.states[:, visit], chain.move @ ahead[:, :n]
            both = state * reached
            left = state / _scaled(both)
            posterior[:, visit] = both
            left[:, later:][:, last[later:n]] = 0  # nothing follows the end of a text
            moves += left @ ahead[:, :n].T
            reached *= self._emit(self.classes[visit])
            _scaled(reached)
            ahead[:, :n], later = reached, n
        starts = posterior[:, self.place[self.first]].sum(axis=1)
        emitted = np.stack([np.bincount(self.classes, row, CLASSES) for row in posterior], axis=1)
        return starts, moves * chain.move, emitted


def score_texts(docs: DataFrame, held_out: Column, states: int = STATES) -> DataFrame:
    """Log10 probability of every text, under the trained model and by word frequency alone.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored. Rows where ``held_out`` is true (or null) are scored, but
    nothing is learned from them. Words are parted at white space, A-Z counts as a-z, and an end token follows the last word, so a null
    or empty text has one token.

    Returns a row per input row: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens that occur in training), ``train_tokens``
    (size of the training text), ``base_score`` (word frequencies, 0.1 added to each count and to that of an unknown word) and ``score``. Repeated rows count and are scored each.
    Without any training text all tokens are unknown and both scores are 0.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "language-model")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(held_out, F.lit(True)).alias("held"))
    docs.mapInArrow(_encoded, _ENCODED).withColumn("bundle", F.monotonically_increasing_id()).write.option(
        "parquet.block.row.count.limit", GROUP_BUNDLES
    ).parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")

    words = texts.select(F.explode(F.arrays_zip("words", "seen")).alias("w")).where("w.seen > 0")
    words.groupBy(F.col("w.words").alias("word")).agg(F.sum("w.seen").alias("n")).write.parquet(f"{folder}/words")
    counts = spark.read.parquet(f"{folder}/words")

    number = F.pmod("word", F.lit(CLASSES))
    classes = counts.groupBy(number.cast("int").alias("class")).agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).toPandas()
    size, kinds = np.zeros(CLASSES), np.zeros(CLASSES)
    size[classes["class"]], kinds[classes["class"]] = classes["n"], classes["kinds"]

    chain = Chain.initial(states)
    for _ in range(STEPS):
        chain = _improved(texts, chain)
    shared = spark.sparkContext.broadcast((chain.start, chain.move, chain.emit, size, kinds))
    places = texts.select("bundle", F.posexplode("words").alias("place", "word"))
    found = places.join(counts, "word").groupBy("bundle").agg(F.collect_list("place").alias("at"), F.collect_list("n").alias("n"))
    return texts.select("bundle", "ids", "held", "sizes", "places", "words").join(found, "bundle", "left").drop("bundle").mapInArrow(
        lambda batches: _scored(batches, Chain(*shared.value[:3]), *shared.value[3:]),
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )


def _encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bundle texts: for each token, its place in the bundle's sorted distinct words, and each word's count in training."""
    parts: list[tuple] = []

    def bundle() -> pa.RecordBatch:
        ids, held, sizes, tokens = (pa.concat_arrays(p) if isinstance(p[0], pa.Array) else np.concatenate(p) for p in zip(*parts, strict=True))
        words, places = np.unique(tokens, return_inverse=True)
        seen = np.bincount(places[np.repeat(~held, sizes)], minlength=len(words))
        columns = [ids, pa.array(held), *(pa.array(x.astype(np.int32)) for x in (sizes, places)), pa.array(words), pa.array(seen.astype(np.int32))]
        lists = [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in columns]
        return pa.RecordBatch.from_arrays(lists, ["ids", "held", "sizes", "places", "words", "seen"])

    for batch in batches:
        held = np.array(batch.column("held").to_pylist(), bool)
        stems = word_hashes(batch.column("text"), STEM)
        for (first, hashes, bounds), (_, stem, _) in zip(word_hashes(batch.column("text")), stems, strict=True):
            tokens = (hashes & ~np.uint64(CLASSES - 1) | stem & np.uint64(CLASSES - 1)).view(np.int64)
            tokens, n = np.insert(tokens, bounds[1:], END), len(bounds) - 1
            parts.append((batch.column("doc_id").slice(first, n), held[first : first + n], np.diff(bounds) + 1, tokens))
            if sum(len(p[3]) for p in parts) >= BUNDLE_WORDS:
                yield bundle()
                parts.clear()
    if parts:
        yield bundle()


def _improved(texts: DataFrame, chain: Chain) -> Chain:
    """One Baum-Welch step over all texts that are not held out."""
    shared, states = texts.sparkSession.sparkContext.broadcast((chain.start, chain.move, chain.emit)), len(chain.start)
    names = [f"s{k}" for k in range(states)]

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, total = Chain(*shared.value), np.zeros((CLASSES + states + 1, states))  # emissions, then moves, then starts
        for held, sizes, places, words in _bundles(batches, ["held", "sizes", "places", "words"]):
            learn = np.repeat(~held, sizes)
            if learn.any():
                starts, moves, emitted = model.filtered((words % CLASSES)[places[learn]], sizes[~held]).expected()
                total += np.vstack((emitted, moves, starts))
        used = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, total[used].T)], ["row", *names])

    rows = texts.select("held", "sizes", "places", "words").mapInArrow(counted, ", ".join(["row long", *(f"{n} double" for n in names)]))
    found = rows.groupBy("row").agg(*(F.sum(n).alias(n) for n in names)).toPandas()
    total = np.zeros((CLASSES + states + 1, states))
    total[found["row"]] = found[names]
    shared.unpersist()
    return Chain.fitted(total[-1], total[CLASSES:-1], total[:CLASSES])


def _bundles(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[list[np.ndarray]]:
    """The arrays of one bundle after the other; a missing array is empty."""
    for batch in batches:
        for row in range(batch.num_rows):
            values = [batch.column(name)[row].values for name in names]
            yield [np.empty(0, np.int64) if v is None else v.to_numpy(zero_copy_only=False) for v in values]


def _scored(batches: Iterator[pa.RecordBatch], chain: Chain, size: np.ndarray, kinds: np.ndarray) -> Iterator[pa.RecordBatch]:
    total, vocabulary = size.sum(), kinds.sum()
    unknown = 0.1 / (total + 0.1 * (vocabulary + 1))
    for batch in batches:
        for row in range(batch.num_rows):
            one = batch.slice(row, 1)
            held, sizes, places, words, at, n = next(_bundles(iter([one]), ["held", "sizes", "places", "words", "at", "n"]))
            count = np.zeros(len(words))
            count[at] = n
            known, group = count > 0, words % CLASSES
            base = np.log10((count + 0.1) / (total + 0.1 * (vocabulary + 1)))
            within = (count + 0.1) / np.maximum(size[group] + 0.1 * kinds[group], 0.1)
            word = np.log10(np.where(known, (1 - unknown) * within, unknown))
            text = np.repeat(np.arange(len(sizes)), sizes)
            hidden = chain.filtered(np.where(known, group, CLASSES)[places], sizes).likelihood
            summed = [np.bincount(text, x[places], len(sizes)) for x in (known, base, word)]
            columns = [sizes.astype(np.int64), summed[0].astype(np.int64), np.full(len(sizes), int(total)), summed[1], summed[2] + hidden]
            names = ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
            yield pa.RecordBatch.from_arrays([one.column("ids").flatten(), one.column("held").flatten(), *map(pa.array, columns)], names)


def language_model_query(spark: SparkSession, tables: str) -> DataFrame:
    """Scores of all documents; one in ten, chosen by its id, is held out."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 10 == 0)
