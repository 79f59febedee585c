"""From crawled documents to token ids for training, in five stages.

Each stage reads what the one before has written, so a lost executor costs at
most one stage's work.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from velotide.llm import decontaminate, lines, pieces, quality, similar
from velotide.llm.common import read_table
from velotide.session import materialize


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that fail the plain rules or read unlike trusted ones."""
    judged = quality.judge_quality(docs, quality.trusted_documents(spark, sf_dir))
    return judged.where("kept").select(docs.columns)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes lines that stand on many sites."""
    left = lines.remove_boilerplate(docs).select(docs.columns)
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return similar.one_of_each(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold benchmark passages."""
    found = decontaminate.find_benchmark(docs, read_table(spark, sf_dir, "benchmark"))
    return found.where("not contaminated").select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds token ids, and whether they decode to the very text."""
    model = pieces.PieceModel.load(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE))
    coded = pieces.decode(pieces.encode(docs, model), model)
    return coded.withColumn("exact", F.col("decoded") == F.col("text")).drop("decoded")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", keep_good),
    ("line dedup", strip_boilerplate),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", keep_uncontaminated),
    ("SentencePiece encoding and decoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents that pass all stages, with their token ids."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
