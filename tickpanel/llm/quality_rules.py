"""Quality rules on documents, and verdicts on the hosts they come from.

Every document is held against a few plain rules. Failures are added up by host, each
host's failure rate is shrunk towards the corpus with a beta prior fitted to all
hosts, and a host that fails nearly always takes its remaining documents with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpanel.llm.text import SPACES, WORD, lines_of
from tickpanel.operators.joins import broadcast_if_small, with_scalars
from tickpanel.sources.workspace import cut_lineage

WINDOW = 5
SYMBOLS = "#*$%&|<>"
#: A host is rejected when its failure rate is above this even at the low end of what its documents allow.
HOST_LIMIT = 0.8
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def apply_quality_rules(docs: DataFrame, host: str = "source", keep: list[str] | None = None) -> DataFrame:
    """Judge every document by its own text and by its host.

    ``docs`` needs ``text`` and the column named by ``host``. Returns one row per input row with
    the input's columns (or those that ``keep`` names) in the struct ``row`` and beside it ``n_words``, ``word_chars``
    (code points in words), ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an earlier
    line), ``n_repeat_words`` (words in five-word windows that occur twice or more),
    ``base_failed`` (under 10 words, or over a fifth of them repeated) and ``kept``.

    Null and empty texts have no words and fail. Documents without a host are judged alone.
    """
    judged = _statistics(docs.select(F.struct(keep or docs.columns).alias("row"), F.col(host).alias("host"), F.col("text").alias("text")))
    n = F.col("n_words")
    judged = judged.withColumn("base_failed", (n < 10) | (100 * F.col("n_repeat_words") > 20 * n))
    # Looser signs of boilerplate and junk: they count against a host, never against one document.
    suspect = (
        F.col("base_failed")
        | (10 * F.col("n_symbols") > n)
        | (10 * F.col("n_dup_lines") > 3 * F.col("n_lines"))
        | ~F.expr("word_chars between 2 * n_words and 15 * n_words")
    )
    # The statistics are computed once for the hosts and once for the result: that takes less than storing all texts.
    judged = judged.withColumn("suspect", suspect)
    rejected = broadcast_if_small(cut_lineage(_rejected_hosts(judged)))
    kept = ~F.col("base_failed") & F.col("rejected").isNull()
    return judged.join(rejected, "host", "left").select("row", *STATISTICS, "base_failed", kept.alias("kept"))


def _statistics(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(lines_of(text), lambda line: line.rlike(WORD))
    docs = docs.select(
        "row",
        "host",
        F.array_remove(F.split(text, r"[ \t-\r]+"), "").alias("words"),
        F.length(F.translate(text, SPACES, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        lines.alias("lines"),
    )
    docs = docs.select(
        "row",
        "host",
        "word_chars",
        "n_symbols",
        F.size("words").cast("long").alias("n_words"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _windows(F.col("words")).alias("windows"),
    )
    repeats = F.size("windows") > F.size(F.array_distinct("windows"))
    return docs.withColumn("n_repeat_words", F.when(repeats, _covered(F.col("windows"))).otherwise(0).cast("long")).drop("windows")


def _windows(words: Column) -> Column:
    """A hash of each run of WINDOW words; empty for shorter texts."""
    starts = F.sequence(F.lit(0), F.size(words) - WINDOW)
    hashes = F.transform(starts, lambda at: F.xxhash64(*[F.get(words, at + k) for k in range(WINDOW)]))
    return F.when(F.size(words) >= WINDOW, hashes).otherwise(F.array().cast("array<long>"))


def _covered(windows: Column) -> Column:
    """How many words lie in windows whose hash occurs twice or more."""
    placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def twice(one: Column, k: Column, all_: Column) -> Column:
        same = lambda other: F.coalesce(F.get(all_, other)["h"] == one["h"], F.lit(False))
        return same(k - 1) | same(k + 1)

    # A one-element array binds the sorted windows to a name, so they are sorted once.
    repeated = F.flatten(F.transform(F.array(placed), lambda p: F.filter(p, lambda one, k: twice(one, k, p))))
    starts = F.array_sort(F.transform(repeated, lambda one: one["i"]))
    step = lambda done, at: F.struct(
        (done["n"] + F.least(F.lit(WINDOW), at + WINDOW - done["end"])).alias("n"), (at + WINDOW).alias("end")
    )
    return F.aggregate(starts, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), step)["n"]


def _rejected_hosts(judged: DataFrame) -> DataFrame:
    """Hosts whose shrunk failure rate is surely above HOST_LIMIT, with a column ``rejected``."""
    hosts = judged.where("host is not null").groupBy("host").agg(F.count("*").alias("n"), F.sum(F.col("suspect").cast("long")).alias("k"))
    rate = F.sum("k") / F.sum("n")
    hosts = cut_lineage(hosts)
    # Spread of the hosts' rates beyond what chance alone gives; it sets the prior's weight in documents.
    totals = hosts.agg(
        F.coalesce(rate, F.lit(0.0)).alias("mean"),
        (F.sum(F.col("k") * F.col("k") / F.col("n")) / F.sum("n") - rate * rate).alias("spread"),
        (rate * (1 - rate)).alias("chance"),
        (F.count("*") / F.sum("n")).alias("hosts_per_doc"),
    )
    prior = F.greatest(F.lit(1.0), F.least(F.lit(1000.0), F.expr("chance / greatest(spread - chance * hosts_per_doc, 1e-9) - 1")))
    totals = totals.select("mean", F.coalesce(prior, F.lit(1.0)).alias("prior"))
    shrunk = with_scalars(hosts, totals).withColumn("rate", F.expr("(k + prior * mean) / (n + prior)"))
    return shrunk.where(F.expr("rate - 2 * sqrt(rate * (1 - rate) / (n + prior + 1))") > HOST_LIMIT).select("host", F.lit(True).alias("rejected"))


def quality_rules_query(spark: SparkSession, tables: str) -> DataFrame:
    """Word statistics, rule failures and verdicts of all documents."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "source", "text")
    judged = apply_quality_rules(docs, keep=["doc_id"])
    return judged.select("row.doc_id", *STATISTICS, "base_failed", "kept")
