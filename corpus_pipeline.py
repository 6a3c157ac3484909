"""From raw documents to packed token sequences for training a language model.

``STAGES`` lists the steps in order. Each takes (spark, docs, base_dir) and returns the
documents that go on, with all their columns; the last returns the packed pieces.
``run`` applies them to the ``documents`` table below a folder and writes each
step's result to the cluster's shared folder, from where the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.llm import decontaminate, exact_dedup, language, near_dedup, packing
from lotline.llm.shared import saved


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drops texts without letters and those unlike every language that the labels name."""
    return language.keep_identified(docs, language.fit_classifier(docs, F.lit(True)))


def drop_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keeps the latest of equal texts, and one of rows that are equal in all columns.

    Rows without an id cannot be told apart and stay.
    """
    return exact_dedup.drop_exact_duplicates(docs, exact_dedup.earlier_half(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates; rows without an id stay."""
    groups = near_dedup.near_duplicates(docs)
    return docs.join(groups.where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_questions(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drops documents that hold a question of the ``benchmark`` table; rows without an id stay."""
    found = decontaminate.find_benchmark_questions(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token sequences of 2048 with the vocabulary in the folder ``TOKENIZER_DIR``."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("decontaminate", drop_benchmark_questions),
    ("pack", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the packed pieces."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, base_dir), name)
    return docs
