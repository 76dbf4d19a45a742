"""The corpus pipeline on small made-up rows."""

import hashlib

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.rows import sentence


def test_one_copy_of_repeated_rows_reaches_the_end(spark, tmp_path):
    texts = [sentence(seed, 100) for seed in range(20, 24)]
    ids = [(1, 1), (2, None), (None, None), (4, 5)]
    rows = [(k, text, "aa", "s", len(text)) for text, own in zip(texts, ids) for k in own]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((row.text, row.doc_id or 0) for row in kept.collect()) == sorted(zip(texts, (1, 2, 0, 4)))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = [row.decoded_sha256 for row in corpus_pipeline.run(spark, str(tmp_path)).collect()]
    assert sorted(found) == sorted(hashlib.sha256(text.encode()).hexdigest() for text in texts)


def test_corpora_without_languages_or_ids_pass_through(spark):
    rows = [(None, sentence(seed, 60), None, "s", 1, "own", "column") for seed in range(200, 500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, size string, copies string")
    kept = corpus_pipeline.recognise_language(spark, docs, "")
    assert kept.count() == 300
    # three sources share the words by weight, so that some documents come twice and some not at all
    sources = docs.withColumn("source", F.concat(F.lit("s"), F.length("text") % 3))
    mixed = corpus_pipeline.mix_sources(spark, sources, "")
    copies = [row["count"] for row in mixed.groupBy("text").count().collect()]
    assert mixed.columns == docs.columns and {tuple(row) for row in mixed.select("size", "copies").distinct().collect()} == {("own", "column")}
    assert 240 < sum(copies) < 360 and len(set(copies)) > 1


def test_a_shared_passage_survives_once(spark):
    passage = sentence(600, 90)
    rows = [(k, f"{sentence(600 + k, 60)} {passage}" if k < 3 else sentence(600 + k, 60), "aa", "s", 1) for k in range(1, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = [row.text for row in corpus_pipeline.drop_repeated_strings(spark, docs, "").collect()]
    assert len(kept) == 8 and sum(passage[5:-5] in text for text in kept) == 1
