"""The five stages in a row, judged by what is left."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from velotide.llm import decontaminate, similar


@pytest.fixture(scope="module")
def left(spark, small_dir):
    return corpus_pipeline.run(spark, small_dir).persist()


def test_every_stage_takes_effect(spark, small_dir, left):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    assert set(docs.columns) < set(left.columns)
    assert left.join(docs, "doc_id", "left_anti").count() == 0
    assert docs.count() / 2 < left.count() < docs.count()
    found = decontaminate.find_benchmark(left.select(docs.columns), spark.read.parquet(f"{small_dir}/benchmark.parquet"))
    assert found.where("contaminated").count() == 0
    assert similar.one_of_each(left.select(docs.columns)).count() == left.count()


def test_token_ids_give_the_texts_back(left):
    assert left.where(~F.col("exact") | (F.col("n_chars") != F.length("text"))).count() == 0
