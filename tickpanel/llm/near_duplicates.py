"""Near-duplicate documents by MinHash, confirmed on full shingle sets.

1. Every text's set of word shingles gets 150 universal-hash minima. Documents
   with equal sets form a class, and only its smallest id goes on.
2. Minima are cut into 30 bands of 5. Each shared band suggests a link to one
   document of that band; pairs whose signatures agree too little are dropped.
   What stays connected is a cluster of candidates.
3. Inside a cluster, documents are compared on their full sets, but only while they are
   not yet connected: a large group of copies costs little more than one pass. A cluster
   too large for one task is split into parts that share a few anchor documents;
   what the anchors leave apart is then compared with all other parts.
4. Components come from alternating large-star and small-star steps.

A pair at similarity 0.8 shares no band with a probability of about 7 in a million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpanel.llm.components import connected_components
from tickpanel.llm.words import mixed, shingle_sets
from tickpanel.sources.workspace import run_dir

BANDS, ROWS = 30, 5
MINIMA = BANDS * ROWS
#: Share of equal minima below which two documents of a band are not linked. Documents at 0.8 with a
#: common neighbour are at 0.6 or more to each other's neighbours, so this leaves a wide margin.
SIGNATURE_FLOOR = 0.4
#: Shingles that one task compares at a time; a document counts for DOC_WEIGHT more.
PART_WEIGHT, DOC_WEIGHT = 600_000, 200
#: Documents, on average, that all parts of a split cluster share.
ANCHORS = 16

_rng = np.random.default_rng(150)
_FACTOR = (_rng.integers(0, 1 << 31, MINIMA, dtype=np.uint64) * 2 + 1).astype(np.uint32)[:, None]
_SHIFT = _rng.integers(0, 1 << 32, MINIMA, dtype=np.uint64).astype(np.uint32)[:, None]


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored. Returns one row per
    input row: ``doc_id``, ``n_shingles`` (size of its set), ``component_id`` (the smallest id
    reachable over links, itself included) and ``kept`` (it is that smallest id).

    A text with fewer than ``width`` words has its whole sequence as one shingle. Null, empty and
    blank texts have no shingles, link with nothing and are kept. Rows that repeat an id share
    its component. A row with a null id is never linked, has a null component and is kept.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "near-duplicates")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    docs.mapInArrow(
        lambda batches: _signatures(batches, width),
        "doc_id long, n_shingles long, set_a long, set_b long, minima array<tinyint>, bands array<long>",
    ).write.parquet(f"{folder}/signatures")
    signed = spark.read.parquet(f"{folder}/signatures")

    same = ["n_shingles", "set_a", "set_b"]
    linkable = signed.where("doc_id is not null and n_shingles > 0")
    classes = linkable.groupBy(same).agg(F.min("doc_id").alias("class_id"))
    linkable.join(classes, same).select("doc_id", "class_id", "n_shingles", "minima", "bands").write.parquet(f"{folder}/classes")
    members = spark.read.parquet(f"{folder}/classes")

    clusters = connected_components(_candidates(members.where("doc_id = class_id")))
    # An id that stands on several texts ties their classes together; copies follow their class.
    first = members.groupBy("doc_id").agg(F.min("class_id").alias("first_class"))
    ties = members.join(first, "doc_id").where("class_id <> first_class").select("class_id", "first_class")
    classes = _confirmed(docs, members, clusters, ties, folder, width, percent).withColumnRenamed("node", "class_id")
    components = members.join(classes, "class_id", "left").groupBy("doc_id").agg(F.min(F.coalesce("component", "class_id")).alias("component"))
    found = signed.select("doc_id", "n_shingles").join(components, "doc_id", "left")
    component = F.coalesce("component", "doc_id")
    return found.select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")
    )


def _signatures(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n = batch.num_rows
        sizes, sums = np.zeros(n, np.int64), np.zeros((2, n), np.uint64)
        least = np.zeros((n, MINIMA), np.uint32)
        for i, found in enumerate(shingle_sets(batch.column("text"), width)):
            sizes[i] = len(found)
            if len(found):
                sums[:, i] = found.sum(), mixed(found).sum()
                least[i] = _minima((found >> np.uint64(32)).astype(np.uint32))
        bands = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (n, BANDS))
        for k in range(ROWS):
            bands = mixed(bands * np.uint64(0x9E3779B97F4A7C15) + least[:, k::ROWS])
        arrays = [batch.column("doc_id"), sizes, *sums.view(np.int64), _lists(least.astype(np.uint8).view(np.int8)), _lists(bands.view(np.int64))]
        yield pa.RecordBatch.from_arrays([pa.array(x) if isinstance(x, np.ndarray) else x for x in arrays], ["doc_id", "n_shingles", "set_a", "set_b", "minima", "bands"])


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32), rows.ravel())


def _minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of each hash ``factor * x + shift`` modulo 2^32 over the shingles."""
    out = np.full(MINIMA, 0xFFFFFFFF, np.uint32)
    for lo in range(0, len(shingles), 16_384):  # hashed values stay in the processor's cache
        part = shingles[lo : lo + 16_384]
        step = max(1, 16_384 // len(part))
        for k in range(0, MINIMA, step):
            hashed = _FACTOR[k : k + step] * part
            hashed += _SHIFT[k : k + step]
            np.minimum(out[k : k + step], hashed.min(axis=1), out=out[k : k + step])
    return out


def _candidates(docs: DataFrame) -> DataFrame:
    """Links ``(a, b)`` from each document to one document of each band it shares, signatures compared."""
    banded = docs.select("doc_id", F.explode("bands").alias("band"))
    centre = F.min(F.struct(F.xxhash64("doc_id", "band"), "doc_id"))["doc_id"]
    shared = banded.groupBy("band").agg(centre.alias("centre"), F.count("*").alias("n")).where("n > 1").drop("n")
    pairs = banded.join(shared, "band").where("doc_id <> centre").select("doc_id", "centre").distinct()
    signs = docs.select("doc_id", "minima")
    equal = F.size(F.filter(F.zip_with("minima", "theirs", lambda x, y: x == y), lambda same: same))
    return (
        pairs.join(signs, "doc_id")
        .join(signs.select(F.col("doc_id").alias("centre"), F.col("minima").alias("theirs")), "centre")
        .where(equal >= SIGNATURE_FLOOR * MINIMA)
        .select(F.col("doc_id").alias("a"), F.col("centre").alias("b"))
    )


def _confirmed(
    docs: DataFrame, members: DataFrame, clusters: DataFrame, ties: DataFrame, folder: str, width: int, percent: int
) -> DataFrame:
    """Components by the links that hold on full sets, and by ``ties``."""
    spark = docs.sparkSession
    clusters = clusters.union(clusters.select("component", "component").distinct())
    weight = F.col("n_shingles") + DOC_WEIGHT
    sized = clusters.join(members.select(F.col("doc_id").alias("node"), "n_shingles"), "node")
    parts = sized.groupBy("component").agg(F.ceil(F.sum(weight) / PART_WEIGHT).alias("parts"), F.count("*").alias("docs"))
    # One row for each document and part: documents are dealt by hash, anchors go to every part.
    draw = F.xxhash64("node")
    anchor = F.pmod(draw, F.col("docs")) < ANCHORS
    part = F.when(F.col("parts") == 1, F.array(F.lit(0))).when(anchor, F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array(F.pmod(F.hash("node"), F.col("parts"))))
    sized.join(parts, "component").select(F.col("node").alias("doc_id"), "component", "parts", "n_shingles", part.cast("array<long>").alias("part")).write.parquet(f"{folder}/parts")
    dealt = spark.read.parquet(f"{folder}/parts")
    # Both comparisons need the texts of clustered documents only.
    docs.join(dealt.select("doc_id"), "doc_id").write.parquet(f"{folder}/clustered")
    texts = spark.read.parquet(f"{folder}/clustered")

    def compared(rows: DataFrame, keys: list[str]) -> DataFrame:
        """``rows`` has doc_id, the keys, ``known`` (its component so far) and ``asks`` (to be compared with all others)."""
        return (
            rows.join(texts, "doc_id").groupBy(keys).applyInPandas(lambda group: _links(group, width, percent), "a long, b long")
        )

    one_each = dealt.select("doc_id", "component", F.explode("part").alias("part"), F.col("doc_id").alias("known"), F.lit(True).alias("asks"))
    compared(one_each, ["component", "part"]).write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")

    so_far = connected_components(links.union(ties))
    split = dealt.where("parts > 1")
    if split.isEmpty():
        return so_far
    split = split.join(so_far.select(F.col("node").alias("doc_id"), F.col("component").alias("known")), "doc_id", "left")
    split = split.withColumn("known", F.coalesce("known", "doc_id"))
    groups = split.groupBy("component", "known").count()
    largest = groups.groupBy("component").agg(F.max_by("known", F.struct("count", "known")).alias("largest"))
    split = split.join(largest, "component").withColumn("asks", F.col("known") != F.col("largest"))
    asking = split.where("asks").groupBy("component").agg(F.ceil(F.sum(weight) / PART_WEIGHT).alias("askers"))
    split = split.join(asking, "component")
    home, ask_home = F.pmod(F.hash("doc_id"), F.col("parts")), F.pmod(F.hash("doc_id"), F.col("askers"))
    answering = split.select("doc_id", "component", "known", F.lit(False).alias("asks"), home.alias("part"), F.explode(F.sequence(F.lit(0), F.col("askers") - 1)).alias("asker"))
    asked = split.where("asks").select("doc_id", "component", "known", "asks", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), ask_home.alias("asker"))
    compared(answering.union(asked), ["component", "part", "asker"]).write.parquet(f"{folder}/more-links")
    more = spark.read.parquet(f"{folder}/more-links")
    return so_far if more.isEmpty() else connected_components(so_far.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))


def _links(group: pd.DataFrame, width: int, percent: int) -> pd.DataFrame:
    """Compare each asking document with all that are not yet connected to it.

    ``known`` is the smallest id of a document's component so far. Returns those that join a component with a smaller one.
    """
    sets = list(shingle_sets(pa.array(group["text"], pa.string()), width))
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    shingles, number = np.unique(np.concatenate(sets), return_inverse=True)
    before = group["known"].to_numpy()
    known, mine = before.copy(), np.zeros(len(shingles), bool)
    for i in np.flatnonzero(group["asks"].to_numpy()):
        others = np.flatnonzero((known != known[i]) & (100 * np.minimum(sizes, sizes[i]) >= percent * np.maximum(sizes, sizes[i])))
        if not len(others):
            continue
        own = number[starts[i] : starts[i] + sizes[i]]
        mine[own] = True
        if 2 * len(others) > len(sizes):
            common = np.add.reduceat(mine[number], starts, dtype=np.int64)[others]
        else:
            common = np.array([np.count_nonzero(mine[number[starts[j] : starts[j] + sizes[j]]]) for j in others])
        mine[own] = False
        hits = others[100 * common >= percent * (sizes[i] + sizes[others] - common)]
        joined = np.append(known[hits], known[i])
        known[np.isin(known, joined)] = joined.min()
    return pd.DataFrame({"a": before, "b": known})[before != known].drop_duplicates()


def near_duplicates_query(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of all documents on four-word shingles."""
    return near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"), width=4)
