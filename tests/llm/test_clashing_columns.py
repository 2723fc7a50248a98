"""Columns that the caller brought along keep their values, whatever they are called. All rows are made up."""

import corpus_pipeline
from pyspark.sql import Observation
from pyspark.sql import functions as F

from surfrank.llm import language_divergence, url_filter
from surfrank.llm.url_examples import labelled_urls


def test_measuring_keeps_other_columns(spark):
    extra = {"n": 1, "words": 2, "classes": 3, "common": 4, "long": 5, "a.b": 6}
    docs = spark.createDataFrame([("Some words.",)], "text string").withColumns({k: F.lit(v) for k, v in extra.items()})
    row = language_divergence.measure(docs).first()
    assert {k: row[k] for k in extra} == extra
    assert row["n_words"] == 2


def test_dropping_toxic_documents_keeps_other_columns(spark, scratch_dir):
    docs = spark.createDataFrame([(i, f"plain text {i}", 42, 7) for i in range(9)], "doc_id long, text string, score int, predicted int")
    spark.createDataFrame([(i, 0) for i in range(9)], "doc_id long, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    kept = corpus_pipeline.drop_toxic(spark, docs, scratch_dir)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == sorted(map(tuple, docs.collect()))


def test_addresses_are_judged_in_a_session_that_observed_a_query(spark):
    seen = Observation("rows")
    spark.range(3).observe(seen, F.count("*").alias("n")).collect()
    assert seen.get == {"n": 3}
    model = url_filter.fit_url_model(spark.createDataFrame(labelled_urls(), "url string, label int"))
    pages = spark.createDataFrame([("http://lucky-casino-slots.org/en/4",)], "url string")
    assert url_filter.judge_urls(pages, model).first()["verdict"] == "block"
