"""Turn raw documents into token ids for training, in five stages.

Documents that fail the quality rules go; lines that many documents share go; of near-duplicate documents one stays; sources
are mixed to their target weights, so a document may then occur twice; what is left is encoded, and decoded again for comparison. Every stage's result
is written to the shared folder and read back, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpanel.llm.bpe import encode_documents
from tickpanel.llm.line_dedup import dedup_lines
from tickpanel.llm.mixing import cyclic_weights, mix_sources
from tickpanel.llm.near_duplicates import near_duplicates
from tickpanel.llm.quality_rules import apply_quality_rules
from tickpanel.sources.workspace import run_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, each row judged by itself."""
    judged = apply_quality_rules(docs).select("row", "kept")
    # Spark moves no filter past a partition number. Without it, the filter would part the text into words again for every word.
    return judged.withColumn("part", F.spark_partition_id()).where("kept and part >= 0").select("row.*")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that they share with two or more others."""
    new = {"text": F.col("new_text"), "n_chars": F.length("new_text").cast("long")}
    return dedup_lines(docs).select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id; ids may be missing or repeat."""
    if docs.groupBy("doc_id").count().where("doc_id is null or count > 1").isEmpty():
        return docs.join(near_duplicates(docs).where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)
    # Rows get keys of their own, stored with them: numbers given anew at each reading could differ.
    folder = run_dir(spark, "row-keys")
    docs.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("row")).write.parquet(folder)
    keyed = spark.read.parquet(folder)
    groups = near_duplicates(keyed.select(F.col("key").alias("doc_id"), "row.text")).select(F.col("doc_id").alias("key"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "key"))["key"]
    kept = groups.join(keyed.select("key", "row.doc_id"), "key").groupBy("component_id").agg(first.alias("key"))
    return keyed.join(kept, "key", "left_semi").select("row.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mixture: documents in training order, some of them twice, some not at all."""
    return mix_sources(docs, cyclic_weights(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mixture with its token ids, and with the text that these decode to."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return encode_documents(docs, vocabulary, decode=True)


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_shared_lines),
    ("near-duplicates", keep_one_of_each),
    ("source mixing", mix),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a tables folder."""
    folder = run_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
