"""Deal documents into shards under a byte limit by extendible hashing.

A directory over the leading bits of a document hash names each document's shard. A shard over
the limit splits on one more bit, and only that shard does, so shards differ in depth.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickpanel.operators.joins import broadcast_if_small
from tickpanel.sources.workspace import cut_lineage

SHARD_BYTES = 64 << 20
#: Directory bits beyond what evenly filled shards would need, and bits added while one is still too full.
SPARE_BITS, MORE_BITS, MOST_BITS = 4, 4, 62


def assign_shards(docs: DataFrame, limit: int = SHARD_BYTES, keep: list[str] | None = None) -> DataFrame:
    """Name a shard for every document so that no shard holds more than ``limit`` bytes of text.

    ``docs`` needs ``doc_id`` and ``text``. Returns one row per input row: the input's columns (or those that
    ``keep`` names) in the struct ``row``, ``n_bytes`` (UTF-8 bytes of the text; null: 0), ``shard`` (its hash prefix in bits; empty while all
    fits in one), ``shard_bytes`` and ``shard_docs``.

    A document longer than the limit gets a shard of its own. Rows equal in id and text stay together if they fit in a
    shard; else they are numbered and dealt by number. The shards depend on the rows only, not on their order or partitions.
    """
    hashed = docs.select(
        F.struct(keep or docs.columns).alias("row"),
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - MOST_BITS).alias("hash"),
    )
    narrow = cut_lineage(hashed.select("hash", "n_bytes"))
    total = narrow.agg(F.coalesce(F.sum("n_bytes"), F.lit(0))).first()[0]
    bits = min(MOST_BITS, max(0, math.ceil(math.log2(max(1, total / limit)))) + SPARE_BITS)
    numbered = False
    while True:
        cells = cut_lineage(narrow.groupBy(_prefix(bits).alias("cell")).agg(F.sum("n_bytes").alias("n_bytes"), F.count("*").alias("n_docs")))
        too_full = cells.where((F.col("n_bytes") > limit) & (F.col("n_docs") > 1))
        if too_full.isEmpty() or numbered and bits == MOST_BITS:
            break
        if not numbered:
            hashed, numbered = _number_repeated(hashed, narrow, limit), True
            narrow = cut_lineage(hashed.select("hash", "n_bytes"))
            continue
        bits = min(MOST_BITS, bits + MORE_BITS)
    directory = _directory(cells, bits, limit)
    found = hashed.withColumn("cell", _prefix(bits)).join(directory, "cell")
    return found.select("row", "n_bytes", "shard", "shard_bytes", "shard_docs")


def write_shards(docs: DataFrame, path: str, limit: int = SHARD_BYTES) -> None:
    """Write the columns of ``docs`` below ``path``, one folder with one file per shard."""
    dealt = assign_shards(docs, limit).select("row.*", F.concat(F.lit("s"), "shard").alias("shard_prefix"))
    dealt.repartition("shard_prefix").write.partitionBy("shard_prefix").parquet(path)


def _number_repeated(hashed: DataFrame, narrow: DataFrame, limit: int) -> DataFrame:
    """``hashed`` with new hashes for equal rows that together exceed the limit, from their numbers.

    Each partition numbers its own rows, from where those before it end, so no task has to hold all rows of a group.
    """
    sizes = narrow.groupBy("hash").agg(F.sum("n_bytes").alias("n_bytes"), F.count("*").alias("n_docs"))
    repeated = cut_lineage(sizes.where((F.col("n_bytes") > limit) & (F.col("n_docs") > 1)).select("hash"))
    if repeated.isEmpty():
        return hashed
    repeated = broadcast_if_small(repeated)
    rows = cut_lineage(hashed.join(repeated, "hash", "left_semi").withColumn("part", F.spark_partition_id()))
    earlier = Window.partitionBy("hash").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("hash", "part").agg(F.count("*").alias("n"))
    parts = parts.select("hash", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    number = F.col("before") + F.row_number().over(Window.partitionBy("hash", "part").orderBy("n_bytes"))
    rows = rows.join(parts, ["hash", "part"]).withColumn("number", number)
    rows = rows.withColumn("hash", F.shiftrightunsigned(F.xxhash64("hash", "number"), 64 - MOST_BITS))
    return hashed.join(repeated, "hash", "left_anti").select(hashed.columns).union(rows.select(hashed.columns))


def _prefix(bits: int) -> Column:
    return F.shiftright("hash", MOST_BITS - bits)


def _directory(cells: DataFrame, bits: int, limit: int) -> DataFrame:
    """The shard of each cell: its shortest prefix whose documents fit, one row per cell."""
    depths = cells.select("cell", "n_bytes", "n_docs", F.explode(F.sequence(F.lit(0), F.lit(bits))).alias("depth"))
    depths = depths.withColumn("prefix", F.expr(f"shiftright(cell, {bits} - depth)"))
    buckets = depths.groupBy("depth", "prefix").agg(F.sum("n_bytes").alias("shard_bytes"), F.sum("n_docs").alias("shard_docs"))
    final = (F.col("shard_bytes") <= limit) | (F.col("shard_docs") == 1) | (F.col("depth") == bits)
    shard = F.when(F.col("depth") == 0, "").otherwise(F.expr("lpad(bin(prefix), depth, '0')"))
    leaf = F.min(F.struct("depth", shard.alias("shard"), "shard_bytes", "shard_docs")).alias("leaf")
    return depths.select("cell", "depth", "prefix").join(buckets.where(final), ["depth", "prefix"]).groupBy("cell").agg(leaf).select("cell", "leaf.*")


def sharding_query(spark: SparkSession, tables: str) -> DataFrame:
    """The shard of every document, with the shard's size."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return assign_shards(docs, keep=["doc_id"]).select("row.doc_id", "n_bytes", "shard", "shard_bytes", "shard_docs")
