"""Score texts for toxicity by their highest-scoring passages.

Every word has a log-odds score between toxic and clean training documents, smoothed by Dirichlet
priors: a word's prior comes from its stem, a stem's from the corpus. Scores get a constant taken off, so an
ordinary text drifts downwards and a toxic passage stands out as a climb. One scan finds all maximal climbs.
By extreme-value theory the chance of a climb of height S in a clean text of n words falls as n exp(-S), so
the passages of a text add up as ``log(sum(exp(S)))`` and are weighed against ``log(n)``; a logistic
fit on training documents, each scored without its own counts, turns both into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpanel.llm.words import word_hashes

#: Words and stems are counted in this many buckets each, whatever the corpus size: the model takes 16 MB.
BUCKET_BITS = 20
STEM_BYTES = 5
STEM_PRIOR = WORD_PRIOR = 20.0
DRIFT = 1.5
#: At most this many labelled documents are trained on; of more, those with the least id hashes.
MOST_TRAINED = 200_000


@dataclass
class ToxicityModel:
    """Documents with a word or stem, by bucket: toxic words, clean words, toxic stems, clean stems."""

    counts: np.ndarray
    share: float
    fit: np.ndarray

    def passages(self, texts: pa.Array, labels: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """For each text: its word count, and the passages' first words, last words and scores.

        With ``labels`` each text's own counts are left out.
        """
        shift = np.uint64(64 - BUCKET_BITS)
        base = np.log(self.share / (1 - self.share)) + DRIFT
        for (first, words, bounds), (_, stems, _) in zip(word_hashes(texts), word_hashes(texts, STEM_BYTES), strict=True):
            toxic, clean, toxic_stem, clean_stem = (
                row[(h >> shift).astype(np.int64)].astype(np.float64) for row, h in zip(self.counts, (words, words, stems, stems), strict=True)
            )
            if labels is not None:
                own = np.repeat(labels[first : first + len(bounds) - 1], np.diff(bounds))
                toxic, toxic_stem = toxic - own, toxic_stem - own
                clean, clean_stem = clean - (1 - own), clean_stem - (1 - own)
            prior = (toxic_stem + STEM_PRIOR * self.share) / (toxic_stem + clean_stem + STEM_PRIOR)
            scores = np.log((toxic + WORD_PRIOR * prior) / (clean + WORD_PRIOR * (1 - prior))) - base
            for lo, hi in zip(bounds[:-1], bounds[1:], strict=True):
                yield hi - lo, *_climbs(scores[lo:hi])

    def features(self, texts: pa.Array, labels: np.ndarray | None = None) -> np.ndarray:
        rows = [(1.0, np.log(1.0 + np.exp(peaks).sum()), np.log1p(n)) for n, _, _, peaks in self.passages(texts, labels)]
        return np.array(rows).reshape(-1, 3)

    def deciding(self, n: int, peaks: np.ndarray) -> np.ndarray:
        """Which of the passages of a text of ``n`` words suffice, strongest first, to predict it toxic; none if it is predicted clean."""
        strongest = np.argsort(-peaks, kind="stable")
        evidence = np.log(1.0 + np.cumsum(np.exp(peaks[strongest])))
        toxic = self.fit[0] + self.fit[1] * evidence + self.fit[2] * np.log1p(n) >= 0
        chosen = np.zeros(len(peaks), bool)
        if toxic.any() and toxic[-1]:
            chosen[strongest[: toxic.argmax() + 1]] = True
        return chosen


def _climbs(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, last word and score of all maximal scoring passages, in text order (Ruzzo and Tompa's search).

    No passage can be made longer or shorter for a higher score, so a strong one does not hide weaker ones behind it.
    """
    total = np.concatenate(([0.0], np.cumsum(scores)))
    # Neighbouring words above zero always belong together, so the search goes over runs of them.
    edges = np.flatnonzero(np.diff(np.concatenate(([False], scores > 0, [False]))))
    found: list[tuple[int, int, float, float, int]] = []  # start, end, total before and after, and the last one that starts lower
    for start, end, low, high in zip(edges[::2].tolist(), edges[1::2].tolist(), total[edges[::2]].tolist(), total[edges[1::2]].tolist(), strict=True):
        lower = len(found) - 1
        while True:
            while lower >= 0 and found[lower][2] >= low:
                lower = found[lower][4]
            if lower < 0 or found[lower][3] >= high:
                break
            start, _, low, _, before = found[lower]
            del found[lower:]
            lower = before
        found.append((start, end, low, high, lower))
    starts, ends, lows, highs, _ = np.array(found).reshape(-1, 5).T
    return starts.astype(int), ends.astype(int) - 1, highs - lows


def train_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from the documents of ``docs`` (``doc_id``, ``text``) that ``labels`` (``doc_id``, ``toxic`` 0 or 1) names.

    Rows without an id or label are left out. Without any labelled document every text scores low.
    """
    spark = docs.sparkSession
    labels = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("double").alias("toxic"))
    labels = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_TRAINED)
    trained = docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id").select("text", "toxic")

    # As Arrow: millions of row objects would take much of the driver's memory.
    rows = trained.mapInArrow(_counts, "kind int, bucket int, n int").groupBy("kind", "bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((6, 1 << BUCKET_BITS), np.int32)
    counts[rows["kind"].to_numpy(), rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    clean, toxic = counts[4:, 0].tolist()
    model = ToxicityModel(counts[:4], (toxic + 0.5) / (toxic + clean + 10), np.zeros(3))

    shared = spark.sparkContext.broadcast((model.counts, model.share, model.fit))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = ToxicityModel(*shared.value)
        for batch in batches:
            label = batch.column("toxic").to_numpy()
            found = own.features(batch.column("text"), label)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (label, *found.T[1:])], ["toxic", "evidence", "length"])

    rows = trained.mapInArrow(features, "toxic double, evidence double, length double").toPandas()
    model.fit = _logistic(np.column_stack((np.ones(len(rows)), rows["evidence"], rows["length"])), rows["toxic"].to_numpy(), model.share)
    return model


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents with each word (kinds 0 toxic, 1 clean) and stem (2, 3), and all clean (4) and toxic (5) documents."""
    counts = np.zeros((6, 1 << BUCKET_BITS), np.int32)
    shift = np.uint64(64 - BUCKET_BITS)
    for batch in batches:
        label = batch.column("toxic").to_numpy().astype(int)
        counts[4:, 0] += np.bincount(label, minlength=2)
        for kind, stem in ((0, None), (2, STEM_BYTES)):
            for first, hashes, bounds in word_hashes(batch.column("text"), stem):
                buckets = (hashes >> shift).astype(np.int64)
                for i, (lo, hi) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
                    row = counts[kind + 1 - label[first + i]]
                    row[buckets[lo:hi]] += 1  # an index that repeats counts once
    kind, bucket = np.nonzero(counts)
    for lo in range(0, len(kind), 100_000):
        part = slice(lo, lo + 100_000)
        arrays = [kind[part].astype(np.int32), bucket[part].astype(np.int32), counts[kind[part], bucket[part]]]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in arrays], ["kind", "bucket", "n"])


def _logistic(x: np.ndarray, y: np.ndarray, share: float) -> np.ndarray:
    """Newton's method with a weak pull towards the plain share of toxic documents."""
    start = np.array([np.log(share / (1 - share)), 0.0, 0.0])
    fit = start.copy()
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        pull = np.array([0.01, 0.01, 1.0])
        slope = x.T @ (y - p) - pull * (fit - start)
        fit += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(pull), slope)
    return fit


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every text: ``doc_id``, ``score`` (0 to 1), ``predicted`` (1 from 0.5 on) and ``passages``.

    ``passages`` lists climbs by first word, last word (from 0) and score: those that a clean text of the same length would show
    less than once in a hundred, and for a text predicted toxic also its strongest ones, as many as suffice for that prediction.
    Null, empty and blank texts have none and score low.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.counts, model.share, model.fit))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = ToxicityModel(*shared.value)
        for batch in batches:
            found, spans = [], []
            for n, first, last, peaks in own.passages(batch.column("text")):
                found.append((1.0, np.log(1.0 + np.exp(peaks).sum()), np.log1p(n)))
                listed = peaks >= np.log(100.0 * (n + 1))
                listed |= own.deciding(n, peaks)
                spans.append([{"first": int(a), "last": int(b), "score": float(s)} for a, b, s in zip(first[listed], last[listed], peaks[listed], strict=True)])
            score = 1 / (1 + np.exp(-np.clip(np.array(found).reshape(-1, 3) @ own.fit, -30, 30)))
            kind = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32()), ("score", pa.float64())]))
            arrays = [batch.column("doc_id"), pa.array(score), pa.array((score >= 0.5).astype(np.int32)), pa.array(spans, kind)]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "score", "predicted", "passages"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scored, f"doc_id {kind}, score double, predicted int, passages array<struct<first: int, last: int, score: double>>"
    )


def toxicity_query(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of all documents, learned from four fifths of the labelled ones; the rest are marked as held out."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(f"{tables}/labels.parquet").where(~held_out)
    model = train_toxicity(docs, labels)
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted", "passages")
