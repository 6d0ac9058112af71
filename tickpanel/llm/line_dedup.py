"""Remove lines that many documents share, with a levelled store of line hashes.

The store keeps runs: tables sorted by line key with the number of documents that hold the line
and the largest of their ids. Each batch of documents adds one run, without the keys
that earlier runs have settled. When a level holds FANOUT runs they are merged into one run of the next
level, so a key is rewritten only a logarithmic number of times as batches come in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpanel.llm.text import SPACES, lines_of, lower_ascii
from tickpanel.sources.workspace import run_dir

FANOUT = 3
KEY = ["k1", "k2"]


class LineRuns:
    """Sorted runs of line keys below one folder, in levels."""

    def __init__(self, spark: SparkSession, folder: str, min_docs: int) -> None:
        self.spark, self.folder, self.min_docs = spark, folder, min_docs
        self.levels: list[list[str]] = []
        self.written = 0

    def add(self, lines: DataFrame) -> None:
        """Add a batch: ``lines`` has one row per document and distinct line key. Batches share no document."""
        run = lines.groupBy(KEY).agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_doc"))
        if any(self.levels):
            settled = self.merged().where(F.col("n_docs") >= self.min_docs).withColumnRenamed("last_doc", "settled_doc").drop("n_docs")
            run = run.join(settled, [*[run[k] == settled[k] for k in KEY], run.last_doc <= settled.settled_doc], "left_anti")
        self._keep(run, 0)

    def merged(self) -> DataFrame:
        """All runs as one: a row per line key."""
        runs = self.spark.read.schema("k1 long, k2 int, n_docs long, last_doc long").parquet(*[r for level in self.levels for r in level])
        return runs.groupBy(KEY).agg(F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc"))

    def _keep(self, run: DataFrame, level: int) -> None:
        path = f"{self.folder}/run-{self.written}"
        self.written += 1
        run.sortWithinPartitions(KEY).write.parquet(path)
        self.levels += [[] for _ in range(level + 1 - len(self.levels))]
        self.levels[level].append(path)
        if len(self.levels[level]) == FANOUT:
            full, self.levels[level] = self.levels[level], []
            together = self.spark.read.parquet(*full).groupBy(KEY)
            self._keep(together.agg(F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc")), level + 1)


def dedup_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3, batches: int = 4) -> DataFrame:
    """Drop lines that ``min_docs`` or more documents share, except in the largest ``doc_id`` that holds them.

    Lines are compared after white space at both ends is stripped and A-Z lower-cased; only keys of at
    least ``min_chars`` code points count. Returns one row per input row: the input's columns in the struct
    ``row``, ``new_text`` (the remaining lines joined by line feeds), ``n_lines`` (before dropping) and
    ``n_dropped``. All copies of a line within one document share its fate.

    A null or empty text has one empty line and keeps it. A document without an id is neither counted
    nor changed. Rows that repeat an id count as one document.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "line-dedup")
    keys = F.transform(F.filter(lines_of(F.col("text")), lambda x: F.length(x) >= min_chars), _stripped)
    keys = F.array_distinct(F.transform(F.filter(keys, lambda x: F.length(x) >= min_chars), _key))
    lines = docs.where("doc_id is not null").select("doc_id", F.inline(keys)).distinct()
    lines.withColumn("batch", F.pmod(F.hash("doc_id"), F.lit(batches))).write.partitionBy("batch").parquet(f"{folder}/lines")
    lines = spark.read.schema("doc_id long, k1 long, k2 int, batch int").parquet(f"{folder}/lines")

    runs = LineRuns(spark, f"{folder}/runs", min_docs)
    for batch in range(batches):
        runs.add(lines.where(F.col("batch") == batch))
    shared = runs.merged().where(F.col("n_docs") >= min_docs).drop("n_docs")
    dropped = lines.join(shared, KEY).where("doc_id < last_doc").groupBy("doc_id").agg(F.collect_list(F.struct(KEY)).alias("dropped"))

    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("doc_id"))
    gone = lambda x: (F.length(x) >= min_chars) & F.array_contains("dropped", _key(_stripped(x)))
    rows = rows.join(dropped, "doc_id", "left").withColumn("all", lines_of(F.col("row.text")))
    rows = rows.withColumn(
        "left", F.when(F.col("dropped").isNull(), F.col("all")).otherwise(F.filter("all", lambda x: ~gone(x)))
    )
    return rows.select(
        "row",
        F.array_join("left", "\n").alias("new_text"),
        F.size("all").cast("long").alias("n_lines"),
        (F.size("all") - F.size("left")).cast("long").alias("n_dropped"),
    )


def _stripped(line: Column) -> Column:
    return F.btrim(line, F.lit(SPACES))


def _key(stripped: Column) -> Column:
    """96 bits of hash, so that unequal lines of even a very large corpus don't meet."""
    low = lower_ascii(stripped)
    return F.struct(F.xxhash64(low).alias("k1"), F.hash(low).alias("k2"))


def line_dedup_query(spark: SparkSession, tables: str) -> DataFrame:
    """Line counts, dropped lines and the digest of what remains, for all documents."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return dedup_lines(docs).select("row.doc_id", "n_lines", "n_dropped", F.sha2("new_text", 256).alias("kept_sha256"))
