"""The trie of conversation prefixes, built by halving depths as in a van Emde Boas layout.

Every prefix gets a name, a digest of its turns. A sequence of up to 2L turns is cut after L: its upper half, merged with equal ones,
goes on to the upper trie, and its lower half to the forest below the named cut. Both are halved again, all of one length in the
same step, until single turns are left: the nodes. The number of steps is the logarithm of the longest conversation.

Totals come back up in one step: the forest below a cut is summed up as a whole and grafted onto all
nodes between that cut and the one above it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickpanel.llm.text import word_count
from tickpanel.sources.workspace import run_dir

ROOT = b""
#: Characters of conversation ids that are hashed at a time.
BLOCK_CHARS = 1 << 20

_SEGMENT = "above binary, depth long, steps array<struct<name:binary,words:long>>, conv_id long, n_convs long, cuts array<binary>, length int"


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One node for each distinct sequence of first turns, from the empty one on.

    ``turns`` needs ``conv_id`` (long), ``turn``, ``role`` and ``text``; other columns are ignored. ``conversations`` may name more
    ``conv_id``, of conversations without turns. Turns are ordered by ``turn`` (null first), then role and content; a null role or
    text equals an empty one. Repeated rows are turns of their own. Rows without a ``conv_id`` belong to no conversation and are left out. Without any conversation the result is empty.

    A node is known by ``conv_id``, its smallest member, and ``depth``. Further columns: ``parent_conv_id`` (null for the root), ``n_convs`` (members),
    ``n_children``, ``n_leaves`` (childless nodes from here down), ``saved_tokens`` (words that need not be processed again when members share
    their common turns, from here down) and ``ends_sha256`` (digest of the ids of members that end here, ascending, joined by commas).

    One task holds the digests of a conversation's turns, never their texts.
    """
    spark = turns.sparkSession
    folder = run_dir(spark, "prefix-trie")
    _named(turns, conversations).write.parquet(f"{folder}/named")
    named = spark.read.parquet(f"{folder}/named")

    last = F.try_element_at("steps", F.lit(-1))["name"]
    ends = named.select("conv_id", F.coalesce(last, F.lit(ROOT)).alias("name"))
    whole = named.where(F.size("steps") > 0).select(
        F.lit(ROOT).alias("above"), F.lit(0).cast("long").alias("depth"), "steps", "conv_id", F.lit(1).cast("long").alias("n_convs"), F.array(F.lit(ROOT)).alias("cuts")
    )
    _store(whole, f"{folder}/segments")
    length = named.agg(F.max(_length())).first()[0] or 0
    halved = []
    while length > 1:
        half = length // 2
        _merged(_segments(spark, folder, length)).write.parquet(f"{folder}/halved-{length}")
        rows = spark.read.parquet(f"{folder}/halved-{length}")
        halved.append(rows.select(F.slice("steps", 1, half)["name"].alias("path")))
        cut = F.col("steps")[half - 1]["name"]
        upper = F.struct("above", "depth", F.slice("steps", 1, half).alias("steps"), "conv_id", "n_convs", "cuts")
        lower = F.struct(
            cut.alias("above"), (F.col("depth") + half).alias("depth"), F.slice("steps", half + 1, half).alias("steps"),
            "conv_id", "n_convs", F.concat("cuts", F.array(cut)).alias("cuts"),
        )
        _store(rows.select(F.inline(F.array(upper, lower))), f"{folder}/segments")
        length = half

    single = _merged(_segments(spark, folder, 1)).select(
        last.alias("name"), F.col("above").alias("parent"), (F.col("depth") + 1).alias("depth"), "conv_id", "n_convs", "cuts",
        ((F.col("n_convs") - 1) * F.col("steps")[0]["words"]).alias("saved"),
    )
    root = named.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        F.lit(ROOT).alias("name"), F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("long").alias("depth"), "conv_id", "n_convs",
        F.array().cast("array<binary>").alias("cuts"), F.lit(0).cast("long").alias("saved"),
    )
    single.union(root).write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")
    return _with_totals(nodes, halved).join(_end_digests(ends), "name", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )


def _named(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Per conversation, ``steps``: the name of each of its prefixes and the words of its last turn."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    content = F.unhex(F.substring(F.sha2(F.concat_ws(":", F.length(role), role, text), 256), 1, 32))
    said = turns.select("conv_id", F.struct("turn", role.alias("role"), content.alias("content"), word_count(text).alias("words")).alias("said"))
    if conversations is not None:
        said = said.union(conversations.select("conv_id", F.lit(None)))
    whole = said.where("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list("said")).alias("said"))

    def names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = []
            for contents in batch.column("content").to_pylist():
                name, row = ROOT, []
                for content in contents:
                    name = hashlib.blake2b(name + content, digest_size=16).digest()
                    row.append(name)
                steps.append(row)
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(steps, pa.list_(pa.binary())), batch.column("words")], ["conv_id", "name", "words"])

    digests = whole.select("conv_id", F.col("said.content").alias("content"), F.col("said.words").alias("words"))
    return digests.mapInArrow(names, "conv_id long, name array<binary>, words array<long>").select("conv_id", F.arrays_zip("name", "words").alias("steps"))


def _length() -> F.Column:
    """The power of two up to which a segment counts, so that cuts of all conversations lie at the same depths."""
    return F.when(F.size("steps") > 0, F.pow(F.lit(2), F.ceil(F.log2(F.size("steps")))).cast("int"))


def _store(segments: DataFrame, path: str) -> None:
    segments.where(F.size("steps") > 0).withColumn("length", _length()).write.mode("append").partitionBy("length").parquet(path)


def _segments(spark, folder: str, length: int) -> DataFrame:
    return spark.read.schema(_SEGMENT).parquet(f"{folder}/segments").where(F.col("length") == length)


def _merged(segments: DataFrame) -> DataFrame:
    """Equal segments as one; the name after the last turn tells whether two are equal."""
    same = ("above", "depth", "steps", "cuts")
    rows = segments.groupBy(F.element_at("steps", -1)["name"].alias("name")).agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), *(F.any_value(c).alias(c) for c in same)
    )
    return rows.select("above", "depth", "steps", "conv_id", "n_convs", "cuts")


def _with_totals(nodes: DataFrame, halved: list[DataFrame]) -> DataFrame:
    """Add each node's children and parent, and the totals of all that lies below it."""
    children = nodes.groupBy(F.col("parent").alias("name")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "name", "left").fillna(0, ["n_children"]).withColumn("leaf", (F.col("n_children") == 0).cast("long"))
    forests = nodes.select(F.explode("cuts").alias("cut"), "leaf", "saved").groupBy("cut").agg(F.sum("leaf").alias("leaf"), F.sum("saved").alias("saved"))
    paths = nodes.sparkSession.createDataFrame([([bytearray(ROOT)],)], "path array<binary>")
    for level in halved:
        paths = paths.union(level)
    paths = paths.groupBy(F.element_at("path", -1).alias("cut")).agg(F.any_value("path").alias("path"))
    grafts = forests.join(paths, "cut").select(F.explode("path").alias("name"), "leaf", "saved")
    grafts = grafts.groupBy("name").agg(F.sum("leaf").alias("more_leaves"), F.sum("saved").alias("more_saved"))
    parents = nodes.select(F.col("name").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(grafts, "name", "left").fillna(0, ["more_leaves", "more_saved"]).join(parents, "parent", "left")
        .withColumn("n_leaves", F.col("leaf") + F.col("more_leaves")).withColumn("saved_tokens", F.col("saved") + F.col("more_saved"))
    )


def _end_digests(ends: DataFrame) -> DataFrame:
    """``name`` and ``ends_sha256``: the digest of the ids that end at each node.

    Ids are sorted and joined over all partitions; then one task hashes a node's text block by block, as SHA-256 can't be split.
    """

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, ids, size = None, [], 0
        for batch in batches:
            for next_name, conv_id in zip(batch.column("name").to_pylist(), batch.column("conv_id").to_pylist(), strict=True):
                if ids and (next_name != name or size > BLOCK_CHARS):
                    yield block(name, ids)
                    ids, size = [], 0
                name = next_name
                ids.append(conv_id)
                size += 20
        if ids:
            yield block(name, ids)

    def block(name: bytes, ids: list[int]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"name": name, "first": ids[0], "ids": ",".join(map(str, ids))}])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, digest = None, None
        for batch in batches:
            done = []
            for next_name, ids in zip(batch.column("name").to_pylist(), batch.column("ids").to_pylist(), strict=True):
                if digest is not None and next_name == name:
                    digest.update(b"," + ids.encode())
                    continue
                if digest is not None:
                    done.append((name, digest.hexdigest()))
                name, digest = next_name, hashlib.sha256(ids.encode())
            yield result(done)
        if digest is not None:
            yield result([(name, digest.hexdigest())])

    def result(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())], ["name", "ends_sha256"])

    blocks = ends.repartitionByRange("name", "conv_id").sortWithinPartitions("name", "conv_id").mapInArrow(joined, "name binary, first long, ids string")
    return blocks.repartition("name").sortWithinPartitions("name", "first").mapInArrow(hashed, "name binary, ends_sha256 string")
