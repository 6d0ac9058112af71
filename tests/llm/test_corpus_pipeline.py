"""Stages of the corpus pipeline on rows whose ids are missing or repeat."""

import corpus_pipeline

LONG = " ".join(f"word{n}" for n in range(60))
OTHER = " ".join(f"other{n}" for n in range(60))


def test_quality_rules_judge_rows(spark):
    docs = spark.createDataFrame([(1, LONG, "a"), (1, "short", "a"), (None, "short", "a"), (None, OTHER, None)], "doc_id long, text string, source string")
    kept = corpus_pipeline.keep_good(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.text for r in kept.collect()) == [OTHER, LONG]


def test_one_row_of_each_group_stays(spark):
    rows = [(9, LONG), (3, LONG), (3, LONG), (None, LONG), (9, OTHER), (None, OTHER), (None, None), (4, "")]
    kept = corpus_pipeline.keep_one_of_each(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(str, kept.collect())) == sorted(map(str, spark.createDataFrame([(3, LONG), (9, OTHER), (None, None), (4, "")], kept.schema).collect()))


def test_token_ids_decode_to_text(spark):
    docs = spark.createDataFrame([(1, LONG), (2, "l'été 😀"), (3, "")], "doc_id long, text string")
    assert all(r.decoded == r.text and bool(r.ids) == bool(r.text) for r in corpus_pipeline.encode(spark, docs, "").collect())
