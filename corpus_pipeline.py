"""From raw documents to packed training sequences.

Every stage takes (spark, documents, tables folder) and works on all that the stage before it
kept. Stages but the last return the columns of ``documents``. Each result is written as Parquet
under ``spark.checkpoint.dir`` before the next stage reads it, so a lost executor never costs
more than the stage at work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.contamination import find_benchmark_passages
from tillhouse.llm.language_id import train_language_model
from tillhouse.llm.ngram_join import link_near_copies
from tillhouse.llm.packing import pack_documents
from tillhouse.llm.personal_data import mask_personal_data
from tillhouse.session import new_work_path

#: Documents whose likeliest language is less probable than this are rejected.
LEAST_LANGUAGE_SCORE = 0.3


def identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that can be told; texts without letters go."""
    return train_language_model(docs).keep_known(docs, LEAST_LANGUAGE_SCORE)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near copies.

    Rows without an id can't be told apart and stay; rows that share an id stay or go together.
    """
    copies = link_near_copies(docs, size=5, percent=80).where("doc_id != component_id")
    return docs.join(copies.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    leaks = find_benchmark_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, their personal data replaced by its kind in brackets."""
    return mask_personal_data(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of training sequences that hold every token of the documents once."""
    return pack_documents(docs, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", end_id=2)


STAGES = [
    ("language identification", identified),
    ("near-copy removal", without_near_copies),
    ("benchmark decontamination", without_benchmark_passages),
    ("personal data masking", without_personal_data),
    ("sequence packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents`` table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
